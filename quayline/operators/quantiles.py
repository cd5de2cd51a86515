"""Exact quantiles for groups of any size.

Spark's `percentile` collects a group's distinct values in one task's memory. Here the values stay
distributed and only their ranks are computed.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from quayline.operators.running import (
    magnitude_block,
    sum_after,
    sum_before,
    with_running_aggregates,
)


def group_ranked_values(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> GroupedData:
    """Rank the non-null values within each group and return them grouped by `keys`.

    Aggregate the result with `value_count`, `nearest_rank_quantile` or `interpolated_quantile`.
    """
    frequencies = (
        df.where(col(value_column).isNotNull())
        .groupBy(*keys, col(value_column).alias("_value"))
        .agg(count("*").alias("_copies"))
    )
    ranked = with_running_aggregates(
        frequencies,
        keys,
        order=["_value"],
        block=magnitude_block("_value"),
        _below=sum_before("_copies"),
        _above=sum_after("_copies"),
    )
    return ranked.withColumn("_size", expr("_below + _copies + _above")).groupBy(*keys)


def value_count() -> Column:
    """Return n, the number of non-null values in the group."""
    return F.sum("_copies")


def nearest_rank_quantile(quantile: Fraction) -> Column:
    """Return the value at 1-based rank ceil(quantile * n)."""
    return _value_at(
        expr(f"(_size * {quantile.numerator} - 1) div {quantile.denominator}")
    )


def interpolated_quantile(quantile: Fraction) -> Column:
    """Return the value at 0-based position quantile * (n - 1), using linear interpolation."""
    position_numerator = f"((_size - 1) * {quantile.numerator})"
    position = expr(f"{position_numerator} div {quantile.denominator}")
    weight = (
        F.max(expr(f"{position_numerator} % {quantile.denominator}"))
        / quantile.denominator
    )
    lower = _value_at(position)
    upper = _value_at(position + 1)
    return lower.cast("double") + zeroifnull(upper - lower).cast("double") * weight


def _value_at(position: Column) -> Column:
    return F.min(when(col("_below") + col("_copies") > position, col("_value")))
