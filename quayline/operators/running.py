"""Running aggregates and previous/next values for groups of any size.

A window partitioned by group sorts each whole group in one task. Here each group is split into
blocks along its sort order. One window runs within each block, another runs over one summary row
per block, and the two results are combined. No window partition is larger than one block or one
group's block summaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    log2,
    signum,
    spark_partition_id,
    struct,
    zeroifnull,
)

from quayline.functions.values import column
from quayline.storage import materialize

_SECONDS_PER_BLOCK = 2**20
_BLOCKS_PER_DOUBLING = 64


class RunningAggregate(NamedTuple):
    """An aggregate over the rows that precede or follow the current row within its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum `value` over all preceding rows; 0 for the first row."""
    return RunningAggregate(column(value), F.sum, _null_safe_add)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum `value` over all following rows; 0 for the last row."""
    return RunningAggregate(column(value), F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum non-null `value` over all preceding rows."""
    return RunningAggregate(column(value), F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum non-null `value` over all following rows."""
    return RunningAggregate(column(value), F.min, least, looks_ahead=True)


def time_block(seconds: Column | str) -> Column:
    """Bucket times into blocks of about twelve days, or roughly a million distinct seconds."""
    return floor(column(seconds) / _SECONDS_PER_BLOCK)


def magnitude_block(value: Column | str) -> Column:
    """Bucket numbers of any sign and scale into logarithmic blocks about 1% wide."""
    value = column(value).cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * _BLOCKS_PER_DOUBLING)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each group of `keys`, in ascending `order`.

    `order` must be unique within a group, and `block` must be non-decreasing in that order.
    """
    with_block = df.withColumn("_block", struct(*keys, block.alias("_number")))
    group_keys = [f"_block.{key}" for key in keys]
    within_block_exprs = {}
    summary_exprs = []
    cross_block_exprs = []
    combined_exprs = {}
    for name, spec in aggregates.items():
        row_window = _preceding_rows_window(["_block"], order, spec.looks_ahead)
        block_window = _preceding_rows_window(
            group_keys, ["_block._number"], spec.looks_ahead
        )
        within_block_exprs[name] = spec.aggregate(spec.value).over(row_window)
        summary_exprs.append(spec.aggregate(spec.value).alias(name))
        cross_block_exprs.append(
            spec.aggregate(col(name)).over(block_window).alias(name)
        )
        combined_exprs[name] = spec.combine(col(name), col(f"_outside.{name}"))
    block_summaries = with_block.groupBy("_block").agg(*summary_exprs)
    cross_block_aggregates = block_summaries.select(
        "_block", struct(*cross_block_exprs).alias("_outside")
    )
    joined = with_block.withColumns(within_block_exprs).join(
        cross_block_aggregates, "_block"
    )
    return joined.withColumns(combined_exprs).drop("_block", "_outside")


def with_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Apply `with_running_aggregates` using range partitions over the full sort order as blocks.

    Use this when no block expression splits the data evenly, such as when there are many ties.
    Range boundaries are sampled, so the partitions are materialized to keep them stable for all
    downstream steps. This triggers a Spark job.
    """
    repartitioned = df.repartitionByRange(*keys, *order)
    with_range_id = materialize(
        repartitioned.withColumn("_range", spark_partition_id())
    )
    return with_running_aggregates(
        with_range_id, keys, order, col("_range"), **aggregates
    ).drop("_range")


def _preceding_rows_window(
    partition_by: Sequence[str], order: Sequence[Column | str], reverse: bool
) -> WindowSpec:
    # Spark recomputes an unbounded-following frame for every row, so sort descending to look ahead.
    sort_columns = [
        column(sort_key).desc() if reverse else column(sort_key) for sort_key in order
    ]
    window = Window.partitionBy(*partition_by).orderBy(*sort_columns)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(first: Column, second: Column) -> Column:
    return zeroifnull(first) + zeroifnull(second)
