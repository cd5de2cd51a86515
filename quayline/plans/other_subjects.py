"""Typed fact tables for subjects with no declared schema: cargo by location and occupancy rates."""

import itertools
from collections.abc import Callable, Mapping
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    lit,
    lower,
    replace,
    translate,
    when,
)

from quayline.functions import paths, values
from quayline.operators.cleaning import nullify_placeholders, expand_undeclared_columns
from quayline.schemas import (
    SUBJECT_LAYOUTS,
    SUBJECTS,
    UNDECLARED,
    Field,
    fields_from_headers,
    names,
)
from quayline.sinks.stored_table import publish
from quayline.sources.text_files import TextFiles, undeclared_columns
from quayline.storage import scratch_folder

OTHER_SUBJECTS = tuple(
    subject for subject in SUBJECTS if subject not in SUBJECT_LAYOUTS
)

_NO_LEADING_ZERO = "-?(?!0[0-9])"
_THOUSANDS_PATTERN = r"-?[1-9][0-9]{0,2}(?:[.][0-9]{3})+"

Parser = Callable[[Column], Column]


def _parse_integer(text: Column) -> Column:
    return when(
        values.matches(text, _NO_LEADING_ZERO + "[0-9]{1,18}"), text.try_cast("bigint")
    )


def _parse_comma_decimal(text: Column) -> Column:
    """Parse a number with a decimal comma and optional dots as thousands separators."""
    has_thousands_sep = values.matches(text, f"{_THOUSANDS_PATTERN}(?:,[0-9]+)?")
    normalized = when(has_thousands_sep, replace(text, lit("."))).otherwise(text)
    return when(
        text.rlike(f"^{_NO_LEADING_ZERO}[0-9]"), values.parse_number(normalized)
    )


def _parse_dot_decimal(text: Column) -> Column:
    return when(~text.contains(","), _parse_comma_decimal(translate(text, ".", ",")))


def _parse_boolean(text: Column) -> Column:
    return values.parse_flag(lower(text))


# In priority order. Numbers with a leading zero match none of these, so codes remain strings.
_PARSERS: tuple[Parser, ...] = (
    _parse_integer,
    _parse_comma_decimal,
    _parse_dot_decimal,
    _parse_boolean,
    values.parse_month,
    values.parse_time,
)


def build_typed_facts(files: TextFiles) -> dict[str, DataFrame]:
    """Build a cleaned, typed fact table for each delivered subject.

    Each table has `subject_name`, `root_name` and `ano_pasta`, then every column found in any file,
    with no limit on their number. A column gets the first type that parses all its values in all
    files, so casting never introduces nulls. It remains a string if no type does, or if its single
    decimal separator is ambiguous (e.g. only `1.234`). All subjects are parsed in one pass and
    profiled in another.
    """
    files = files.of_subjects(OTHER_SUBJECTS)
    lineage_columns = {
        "subject_name": paths.extract_subject("file_path"),
        "root_name": paths.extract_root("file_path"),
        "ano_pasta": paths.year_of("file_path"),
    }
    rows = nullify_placeholders(files.by_name([UNDECLARED], **lineage_columns))
    rows = publish(rows, scratch_folder(rows.sparkSession, "cells"), ["subject_name"])
    parsers = _infer_parsers(rows)
    source_columns = undeclared_columns(
        files.headers().withColumns(lineage_columns), (), "subject_name"
    ).collect()

    def build_fact(subject: str, columns: list[Row]) -> DataFrame:
        headers = [column.header for column in columns]
        reserved = [
            Field(name, "") for name in (*lineage_columns, UNDECLARED.name, "commit")
        ]
        column_names = names(fields_from_headers(headers, beside=reserved))
        typed_columns = (
            parsers.get((subject, column.column_name), values.column)(col(name)).alias(
                name
            )
            for name, column in zip(column_names, columns)
        )
        subject_rows = rows.where(col("subject_name") == subject)
        return expand_undeclared_columns(
            subject_rows, dict(zip(column_names, headers))
        ).select(*lineage_columns, *typed_columns)

    sorted_columns = sorted(
        source_columns, key=attrgetter("subject_name", "position", "header")
    )
    by_subject = itertools.groupby(sorted_columns, attrgetter("subject_name"))
    return {
        subject: build_fact(subject, list(columns)) for subject, columns in by_subject
    }


def publish_facts(files: TextFiles, folder: str) -> dict[str, DataFrame]:
    """Publish each subject's typed fact table, partitioned by year."""
    return {
        subject: publish(fact, f"{folder}/{subject}", ["ano_pasta"])
        for subject, fact in build_typed_facts(files).items()
    }


def union_facts(spark: SparkSession, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Union fact tables by name, suffixing a column with its subject if its type conflicts."""
    combined = spark.range(0).selectExpr(
        "'' AS subject_name", "'' AS root_name", "0 AS ano_pasta"
    )
    for subject, fact in facts.items():
        types = dict(combined.dtypes)
        conflicts = (
            name for name, dtype in fact.dtypes if types.get(name, dtype) != dtype
        )
        renamed = fact.withColumnsRenamed(
            {name: f"{name}_{subject.lower()}" for name in conflicts}
        )
        combined = combined.unionByName(renamed, allowMissingColumns=True)
    return combined


def _infer_parsers(rows: DataFrame) -> dict[tuple[str, str], Parser]:
    """Infer a parser for each (subject, lowercase header) whose values all parse unambiguously."""
    cells = rows.select(
        "subject_name", explode(UNDECLARED.name).alias("column_name", "text")
    )
    parse_checks = (bool_and(parse(col("text")).isNotNull()) for parse in _PARSERS)
    columns = (
        cells.dropna()
        .groupBy("subject_name", "column_name")
        .agg(*parse_checks)
        .collect()
    )
    candidates = {
        column[:2]: list(itertools.compress(_PARSERS, column[2:])) for column in columns
    }
    ambiguous = [_parse_comma_decimal, _parse_dot_decimal]
    return {
        key: parsers[0]
        for key, parsers in candidates.items()
        if parsers not in ([], ambiguous)
    }
