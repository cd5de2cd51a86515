"""Column and key profiling: how cleaning, parsing and joining would affect the data."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    length,
    lit,
    struct,
    when,
    year,
)

from quayline.functions.values import (
    OUTLIER_MARKER,
    is_missing_token,
    is_placeholder,
    parse_time,
    sum_where,
)
from quayline.operators.joins import skew_safe_join
from quayline.operators.quantiles import (
    nearest_rank_quantile,
    group_ranked_values,
    value_count,
)
from quayline.schemas import CALL_TIMES, names


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as `label_column`."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return functools.reduce(DataFrame.unionByName, labelled_dfs)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Count nulls, outlier markers and missing-value tokens in each string column.

    Also report the distinct count and maximum length of the remaining values.
    """
    columns = [name for name, data_type in df.dtypes if data_type == "string"]
    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("cells"))
    )
    # Add a zero-count row per column so every column is profiled even if the table is empty.
    zero_counts = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("cells")
    )
    cleaned_value = when(~is_placeholder("value"), col("value"))
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            sum_where(col("value").isNull(), "cells").alias("null_count"),
            sum_where(col("value") == OUTLIER_MARKER, "cells").alias("marker_count"),
            sum_where(is_missing_token("value"), "cells").alias("token_count"),
            count(cleaned_value).alias("distinct_values"),
            F.max(length(cleaned_value)).alias("max_length"),
        )
    )


def profile_event_times(calls: DataFrame) -> DataFrame:
    """Count null, invalid and valid timestamps per year folder and event time column."""
    unpivoted = calls.unpivot("ano_pasta", names(CALL_TIMES), "column_name", "text")
    return (
        unpivoted.withColumn("time", parse_time("text"))
        .groupBy("ano_pasta", "column_name")
        .agg(
            (count("*") - count("text")).alias("null_count"),
            (count("text") - count("time")).alias("invalid_count"),
            count("time").alias("valid_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def profile_join(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Return a one-row profile of a parent-to-child left join, using only per-key row counts."""
    join_keys = parent.selectExpr(key, "true AS is_parent").union(
        child.selectExpr(key, "false")
    )
    key_counts = join_keys.groupBy(key).agg(
        count_if("is_parent").alias("parents"),
        count_if(~col("is_parent")).alias("children"),
    )
    has_key = col(key).isNotNull()
    has_parent = col("parents") > 0
    match_count = when(has_key & has_parent, col("children")).otherwise(0)
    return key_counts.agg(
        F.sum("parents").alias("parent_rows"),
        F.sum("children").alias("child_rows"),
        sum_where(match_count == 0, "parents").alias("unmatched_parents"),
        sum_where(~has_key, "children").alias("null_children"),
        sum_where(has_key & ~has_parent, "children").alias("orphan_children"),
        F.max(match_count).alias("max_matches"),
        F.sum(col("parents") * greatest(match_count, lit(1))).alias("left_join_rows"),
    ).fillna(0)


def find_missing_parents(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Return each foreign key with no parent row as `missing_id`, with its `orphan_rows` count."""
    child_keys = (
        child.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("orphan_rows"),
            F.min("recebido_em").alias("first_received"),
        )
    )
    unmatched_keys = child_keys.join(parent.select(key).distinct(), key, "anti")
    return unmatched_keys.withColumnRenamed(key, "missing_id")


def find_duplicate_ids(
    df: DataFrame, key: str, compare_columns: Iterable[str]
) -> DataFrame:
    """Find duplicate ids and count the distinct `versions` of `compare_columns` for each."""
    return (
        _filter_to_duplicate_ids(df, key)
        .groupBy(col(key).alias("record_id"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*compare_columns)).alias("versions"),
            count_distinct("ano_pasta").alias("year_folders"),
            F.min("recebido_em").alias("first_received"),
            F.max("recebido_em").alias("last_received"),
        )
    )


def count_column_revisions(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count, per column, the ids whose value differs between their first and latest record.

    `filled_ids` counts changes from null, `cleared_ids` counts changes to null, and `max_days` is
    the longest revision delay. Ties on received time are broken by the column values.
    """
    record = struct("recebido_em", *columns)
    by_id = _filter_to_duplicate_ids(df, key).groupBy(key)
    first_and_last = by_id.agg(
        F.min(record).alias("first"), F.max(record).alias("last")
    )
    stack_args = ", ".join(
        f"'{name}', string(first.{name}), string(last.{name})" for name in columns
    )
    unpivoted = first_and_last.selectExpr(
        "datediff(date(last.recebido_em), date(first.recebido_em)) AS days",
        f"stack({len(columns)}, {stack_args}) AS (column_name, before, after)",
    )
    return (
        unpivoted.where("NOT before <=> after")
        .groupBy("column_name")
        .agg(
            count("*").alias("revised_ids"),
            count_if(col("before").isNull()).alias("filled_ids"),
            count_if(col("after").isNull()).alias("cleared_ids"),
            F.max("days").alias("max_days"),
        )
    )


def compute_reporting_lag(calls: DataFrame) -> DataFrame:
    """Summarise the days from unberthing to a call's first report, per port and unberthing year.

    The lag indicates how long to wait before treating a month's figures as complete.
    """
    first_reports = (
        calls.dropna(subset=["cdtup", "id_atracacao"])
        .groupBy("cdtup", "id_atracacao")
        .agg(
            F.max(parse_time("data_desatracacao")).alias("left_at"),
            F.min("recebido_em").alias("received_at"),
        )
    )
    lag_days = datediff(col("received_at").cast("date"), col("left_at").cast("date"))
    lags = first_reports.select(
        "cdtup", year("left_at").alias("ano"), lag_days.alias("days")
    )
    return group_ranked_values(lags, ["cdtup", "ano"], "days").agg(
        value_count().alias("calls"),
        *(
            nearest_rank_quantile(Fraction(p, 100)).alias(f"p{p}_days")
            for p in (50, 95)
        ),
        nearest_rank_quantile(Fraction(1)).alias("max_days"),
    )


def _filter_to_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    # Most ids are unique. Detecting duplicates by key alone avoids comparing all the wide rows.
    duplicate_ids = (
        df.where(col(key).isNotNull()).groupBy(key).count().where("count > 1")
    )
    return skew_safe_join(df, duplicate_ids, key, how="semi")
