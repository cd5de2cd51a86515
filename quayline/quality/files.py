"""File-level checks: missing subjects, schema drift, column types and data loss on load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from quayline.functions import paths
from quayline.functions.values import is_placeholder, matches, parse_as
from quayline.plans import load
from quayline.schemas import SUBJECTS, as_string_layout, declared_fields
from quayline.sources.text_files import TextFiles
from quayline.sources.year_folders import subject_files, with_location
from quayline.storage import materialize


def coverage(files: TextFiles) -> DataFrame:
    """Report each subject's file as `missing`, `empty` or `present` for every root and year.

    A root's years range from its first to its last with a subject file, so gaps are reported.
    """
    expected = (
        subject_files(files)
        .groupBy("root_name")
        .agg(sequence(F.min("ano"), F.max("ano")).alias("years"))
        .select("root_name", explode("years").alias("ano"))
        .withColumn("subject_name", explode(lit(list(SUBJECTS))))
        .withColumn(
            "expected_path", paths.subject_path("root_name", "ano", "subject_name")
        )
    )
    actual = files.of_subjects().shapes()
    state = (
        when(col("file_path").isNull(), "missing")
        .when(col("header").isNull(), "empty")
        .otherwise("present")
    )
    return expected.join(
        actual, col("expected_path") == col("file_path"), "left"
    ).select(
        *expected.columns,
        state.alias("file_state"),
        when(col("header").isNotNull(), col("data_rows")).alias("data_rows"),
    )


def detect_header_changes(files: TextFiles) -> DataFrame:
    """Return files whose columns differ from the previous available year, per root and subject."""
    lowercase_names = transform("header", lambda name: lower(name))
    headers = with_location(files.of_subjects().headers()).withColumn(
        "names", array_distinct(array_remove(lowercase_names, ""))
    )
    # A root has at most one file per subject and four-digit year.
    year_window = Window.partitionBy("root_name", "subject_name").orderBy("ano")
    current = col("names")
    previous = col("previous.names")

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ";")

    return (
        headers.withColumn(
            "previous", lag(struct("file_path", "names")).over(year_window)
        )
        .where(current != previous)
        .select(
            "file_path",
            col("previous.file_path").alias("previous_path"),
            format_difference(current, previous).alias("added_columns"),
            format_difference(previous, current).alias("removed_columns"),
            (
                array_intersect(current, previous) != array_intersect(previous, current)
            ).alias("reordered"),
        )
    )


def infer_column_types(files: TextFiles) -> DataFrame:
    """Infer the narrowest type per file and column, and flag types that would drop leading zeros.

    Unlike Spark's schema inference, this runs one job for all files rather than one per file.
    """
    files = files.of_subjects()
    cells = files.records().select(
        "file_path", posexplode("fields").alias("position", "text")
    )
    text = col("text")
    integer_type = when(
        text.try_cast("bigint").between(-(2**31), 2**31 - 1), "int"
    ).otherwise("bigint")
    value_type = (
        when(matches(text, "-?[0-9]{1,18}"), integer_type)
        .when(matches(text, "-?[0-9]++(?:[.][0-9]++)?"), "double")
        .when(matches(text, "(?i)true|false"), "boolean")
        .otherwise("string")
    )

    def all_types_in(*types: str) -> Column:
        return bool_and(col("kind").isin(*types))

    is_numeric = all_types_in("int", "bigint", "double")
    inferred_type = (
        when(all_types_in("int"), "int")
        .when(all_types_in("int", "bigint"), "bigint")
        .when(is_numeric, "double")
        .when(all_types_in("boolean"), "boolean")
    )
    column_stats = (
        cells.where(text != "")
        .withColumn("kind", value_type)
        .groupBy("file_path", "position")
        .agg(
            count("*").alias("filled_values"),
            inferred_type.alias("inferred_type"),
            (is_numeric & bool_or(text.rlike("^0[0-9]"))).alias("loses_zeros"),
        )
    )
    return (
        files.headers()
        .select("file_path", posexplode("header").alias("position", "column_name"))
        .join(column_stats, ["file_path", "position"], "left")
        .fillna({"filled_values": 0, "inferred_type": "string", "loses_zeros": False})
        .withColumn("position", col("position") + 1)
        .withColumnRenamed("position", "column_no")
    )


def profile_load_losses(files: TextFiles, dataset: str) -> DataFrame:
    """Count the values a load would lose, per column of a curated dataset's readable files.

    `empty_cells` are already null. The load nulls `placeholder_cells` by design and
    `malformed_cells` because they do not parse as the column's type. Any `overlong_cells` fail
    the load.
    """
    table = load.DATASETS[dataset]
    parts = load.dataset_parts(files, dataset)
    accepted = materialize(load.judge_parts(parts).where(load.is_accepted()))
    rows = parts.only(accepted).by_name(as_string_layout(declared_fields(table.layout)))
    cells = rows.unpivot([], rows.columns, "column_name", "text")

    name = col("column_name")
    has_placeholder = is_placeholder("text")
    typed_fields = (
        field for field in declared_fields(table.layout) if field.type != "string"
    )
    is_malformed = coalesce(
        *(when(name == f.name, parse_as("text", f.type).isNull()) for f in typed_fields)
    )
    limits = (
        when(name == column, limit) for column, limit in table.max_lengths.items()
    )
    exceeds_max_length = length("text") > coalesce(*limits, lit(None))
    return cells.groupBy("column_name").agg(
        count("*").alias("cells"),
        count_if(col("text").isNull()).alias("empty_cells"),
        count_if(has_placeholder).alias("placeholder_cells"),
        count_if(~has_placeholder & is_malformed).alias("malformed_cells"),
        count_if(exceeds_max_length).alias("overlong_cells"),
    )
