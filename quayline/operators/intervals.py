"""Operators on half-open time intervals, given as `start` and `end` in wall-clock seconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from quayline.functions.times import (
    from_seconds,
    month_from_number,
    month_number,
    to_seconds,
)
from quayline.operators.joins import skew_safe_join
from quayline.operators.running import (
    max_before,
    sum_before,
    time_block,
    with_running_aggregates,
)
from quayline.storage import materialize

_INTERVALS_PER_RUN = 32


def count_open_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the open intervals per group at each `instant` where an interval starts or ends.

    `open_before` and `open_after` are the counts on either side of the instant, with all events at
    that instant applied together. `last_end` is the latest end strictly before it.
    """
    events = intervals.selectExpr(
        *keys, "stack(2, start, 1, end, -1) AS (instant, step)"
    )
    deltas = events.groupBy(*keys, "instant").agg(
        F.sum("step").alias("change"), bool_or(col("step") < 0).alias("is_end")
    )
    running_counts = with_running_aggregates(
        deltas,
        keys,
        order=["instant"],
        block=time_block("instant"),
        open_before=sum_before("change"),
        last_end=max_before(when(col("is_end"), col("instant"))),
    )
    return running_counts.selectExpr(
        *keys,
        "instant",
        "open_before",
        "open_before + change AS open_after",
        "last_end",
    )


def compute_monthly_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `covered_seconds` per group and `month_start`, counting overlapping time once.

    Intervals are split into monthly segments and reduced to one per start second, so a window
    partition never holds more rows than there are seconds in a month.
    """
    first_month = month_number(from_seconds("start"))
    last_month = month_number(from_seconds(col("end") - 1))
    segments = (
        intervals.where(col("end") > col("start"))
        .withColumn("month", explode(sequence(first_month, last_month)))
        .withColumn("month_start", month_from_number("month"))
        .withColumn("start", greatest("start", to_seconds("month_start")))
        .groupBy(*keys, "month_start", "start")
        .agg(F.max(least("end", to_seconds(add_months("month_start", 1)))).alias("end"))
    )
    preceding_window = (
        Window.partitionBy(*keys, "month_start")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start", F.max("end").over(preceding_window))
    return (
        segments.withColumn("added", greatest(col("end") - uncovered_start, lit(0)))
        .groupBy(*keys, "month_start")
        .agg(F.sum("added").alias("covered_seconds"))
    )


def with_spells(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each group's intervals and add the enclosing `spell_start` and `spell_end`.

    Spells within a group never overlap. Intervals that start in the same time block share a spell,
    so the window holds one row per block regardless of how many intervals the group has.
    """
    with_block = intervals.select(
        *keys, "start", "end", time_block("start").alias("block")
    )
    block_bounds = with_block.groupBy(*keys, "block").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spells = (
        _with_island_start(block_bounds, keys)
        .withColumn(
            "spell_end", F.max("end").over(Window.partitionBy(*keys, "spell_start"))
        )
        .select(*keys, "block", "spell_start", "spell_end")
    )
    return skew_safe_join(with_block.distinct(), spells, *keys, "block").drop("block")


def contested(intervals: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return the intervals that directly or transitively overlap one with a different `label`.

    Intervals must be non-empty and have a label. Duplicates are kept. Each group is sorted in a
    single task, so the caller must exclude groups that are too large for that.
    """
    island_window = Window.partitionBy(*keys, "spell_start")
    return (
        _with_island_start(intervals, keys)
        .withColumn(
            "is_contested",
            F.min(label).over(island_window) != F.max(label).over(island_window),
        )
        .where("is_contested")
        .select(intervals.columns)
    )


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Find all overlapping pairs among each group's distinct intervals.

    The result has `keys`, the `earlier` and `later` labels, and `overlap_seconds`.

    Intervals are numbered by start time. Those that start while a given interval is open have
    consecutive numbers, so they can be matched with an equi-join on small buckets (`run`) of
    numbers. Cost scales with the number of actual overlaps, regardless of group size or interval
    length.
    """
    interval_columns = ["start", "end", label]
    events = (
        intervals.where(col("end") > col("start"))
        .select(*keys, *interval_columns)
        .distinct()
        .selectExpr("*", "stack(2, start, 1, end, 0) AS (instant, starts)")
    )
    running_counts = with_running_aggregates(
        events,
        keys,
        order=["instant", "starts", *interval_columns],
        block=time_block("instant"),
        started=sum_before("starts"),
    )
    numbered = materialize(
        running_counts.groupBy(*keys, *interval_columns).agg(
            F.min("started").alias("number"),
            (F.max("started") - 1).alias("last_partner"),
        )
    )

    first_bucket = floor((col("number") + 1) / _INTERVALS_PER_RUN)
    last_bucket = floor(col("last_partner") / _INTERVALS_PER_RUN)
    earlier = numbered.where("last_partner > number").withColumn(
        "run", explode(sequence(first_bucket, last_bucket))
    )
    later = numbered.withColumn("run", floor(col("number") / _INTERVALS_PER_RUN))
    # Force a sort-merge join: the planner uses the pre-explode size and could wrongly broadcast.
    pairs = earlier.alias("a").hint("merge").join(later.alias("b"), [*keys, "run"])
    return pairs.where("b.number > a.number AND b.number <= a.last_partner").selectExpr(
        *keys,
        f"a.{label} AS earlier",
        f"b.{label} AS later",
        "least(a.end, b.end) - b.start AS overlap_seconds",
    )


def _with_island_start(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `spell_start`, the start of each interval's island of overlapping intervals per group."""
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(
        coalesce(col("start") >= max_previous_end, lit(True)), col("start")
    )
    with_boundaries = intervals.withColumn("opening", island_start)
    return with_boundaries.withColumn(
        "spell_start", F.max("opening").over(window)
    ).drop("opening")
