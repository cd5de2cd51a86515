"""Berth utilisation reports: occupancy, double bookings, downtime and productivity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    expr,
    greatest,
    last_day,
    least,
    lit,
    lower,
    nullif,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from quayline.functions.text import compose
from quayline.functions.times import DAY_SECONDS, parse_seconds
from quayline.functions.values import (
    is_missing_token,
    parse_positive_number,
    safe_divide,
    total,
)
from quayline.operators.cleaning import with_columns_no_pushdown
from quayline.operators.intervals import (
    contested,
    compute_monthly_coverage,
    find_overlapping_pairs,
    with_spells,
)
from quayline.operators.joins import skew_safe_join
from quayline.operators.running import sum_before, with_running_aggregates_by_range
from quayline.plans.dimensions import with_port
from quayline.storage import materialize

# Maximum rows per berth to sort in a single task; allows one ship per hour for over ten years.
MAX_ROWS_PER_BERTH = 100_000


def monthly_occupancy(calls: DataFrame) -> DataFrame:
    """Compute the fraction of each month that each berth was occupied by at least one ship."""
    month_seconds = dayofmonth(last_day("month_start")) * DAY_SECONDS
    return compute_monthly_coverage(_stay_intervals(calls), ["id_berco"]).select(
        "id_berco",
        "month_start",
        col("covered_seconds").alias("occupied_seconds"),
        (col("covered_seconds") / month_seconds).alias("occupancy"),
    )


def find_double_bookings(calls: DataFrame) -> DataFrame:
    """Find pairs of calls that overlap at the same berth, with each pair's longest overlap.

    Pairing needs many shuffles, so stays that overlap no other call are filtered out first. Each
    call's remaining stays are merged into disjoint intervals (spells) so that its revisions do not
    pair with each other. Only stays in overlapping spells are then compared.
    """
    stays = _stay_intervals(calls.where(col("id_atracacao").isNotNull()))
    stays = materialize(_filter_overlap_candidates(stays, _find_skewed_berths(calls)))
    stays = materialize(with_spells(stays, ["id_berco", "id_atracacao"]))
    spell_key = struct("id_atracacao", "spell_start")
    merged_intervals = stays.select("id_berco", spell_key, "spell_start", "spell_end")
    merged_intervals = merged_intervals.toDF("id_berco", "spell", "start", "end")
    pairs = find_overlapping_pairs(merged_intervals, ["id_berco"], label="spell")
    for side in ("earlier", "later"):
        side_stays = stays.select("id_berco", spell_key.alias(side), "start", "end")
        # Use a sort-merge join: stays grow with the input, and broadcasting would hold two copies
        # in a task's memory.
        pairs = pairs.join(
            side_stays.alias(f"{side}_stay").hint("merge"), ["id_berco", side]
        )
    overlap_seconds = expr(
        "least(earlier_stay.end, later_stay.end) - greatest(earlier_stay.start, later_stay.start)"
    )
    return (
        pairs.where(overlap_seconds > 0)
        .groupBy(
            "id_berco",
            least("earlier.id_atracacao", "later.id_atracacao").alias("first_id"),
            greatest("earlier.id_atracacao", "later.id_atracacao").alias("second_id"),
        )
        .agg(F.max(overlap_seconds).alias("overlap_seconds"))
    )


def net_work_time(calls: DataFrame, stoppages: DataFrame) -> DataFrame:
    """Compute each call's operating time net of stoppages, counting overlapping stoppages once."""
    work_intervals = (
        _valid_intervals(
            calls, "id_atracacao", "data_inicio_operacao", "data_termino_operacao"
        )
        .groupBy("id_atracacao")
        .agg(F.min("start").alias("work_start"), F.max("end").alias("work_end"))
    )
    clipped_stoppages = skew_safe_join(
        _stoppage_intervals(stoppages), work_intervals, "id_atracacao"
    ).withColumns(
        {"start": greatest("start", "work_start"), "end": least("end", "work_end")}
    )
    downtime = (
        compute_monthly_coverage(clipped_stoppages, ["id_atracacao"])
        .groupBy("id_atracacao")
        .agg(F.sum("covered_seconds").alias("stopped_seconds"))
    )
    return (
        work_intervals.selectExpr(
            "id_atracacao", "work_end - work_start AS work_seconds"
        )
        .join(downtime, "id_atracacao", "left")
        .fillna({"stopped_seconds": 0})
        .withColumn("net_seconds", col("work_seconds") - col("stopped_seconds"))
    )


def rank_stoppage_causes(calls: DataFrame, stoppages: DataFrame) -> DataFrame:
    """Normalise stoppage causes and rank them by total downtime within each port."""
    reported_cause = _clean_cause("motivo").alias("stated")
    # Unicode normalisation runs in Python, so apply it only to distinct values.
    cause_lookup = (
        stoppages.select(reported_cause)
        .distinct()
        .withColumn("cause", lower(compose("stated")))
    )
    intervals = _stoppage_intervals(stoppages).select(
        "id_atracacao", reported_cause, "start", "end"
    )
    normalised = skew_safe_join(intervals, cause_lookup, "stated").drop("stated")
    cause_totals = (
        with_port(normalised.distinct(), calls)
        .groupBy("cdtup", "cause")
        .agg(
            count("*").alias("stoppages"),
            F.sum(col("end") - col("start")).alias("lost_seconds"),
        )
    )
    # Causes are free text, so a busy port can have too many for a single window partition.
    sort_order = [-col("lost_seconds"), "cause"]
    ranked = with_running_aggregates_by_range(
        cause_totals, ["cdtup"], sort_order, cause_rank=sum_before(lit(1))
    )
    return ranked.withColumn("cause_rank", (col("cause_rank") + 1).cast("int"))


def productivity(calls: DataFrame, durations: DataFrame, cargo: DataFrame) -> DataFrame:
    """Compute tonnes per operating hour for each berth, using only calls with both values."""
    berths = calls.select("id_atracacao", "id_berco")
    hours = durations.select(
        "id_atracacao", parse_positive_number("t_operacao").alias("hours")
    )
    tonnes = cargo.select(
        "id_atracacao", parse_positive_number("peso_bruto").alias("tonnes")
    )
    call_metrics = (
        berths.groupBy("id_atracacao")
        .agg(F.min("id_berco").alias("id_berco"))
        .join(
            hours.groupBy("id_atracacao").agg(F.max("hours").alias("hours")),
            "id_atracacao",
        )
        .join(
            tonnes.groupBy("id_atracacao").agg(total("tonnes").alias("tonnes")),
            "id_atracacao",
        )
    )
    return (
        call_metrics.dropna()
        .groupBy("id_berco")
        .agg(
            count("*").alias("calls"),
            total("tonnes").alias("tonnes"),
            total("hours").alias("work_hours"),
        )
        .withColumn("tonnes_per_hour", safe_divide("tonnes", "work_hours"))
    )


def _valid_intervals(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Add parsed `start` and `end` columns, keeping rows with a non-null key and `end > start`."""
    intervals = with_columns_no_pushdown(
        df, start=parse_seconds(start), end=parse_seconds(end)
    )
    return intervals.where(col(key).isNotNull() & (col("end") > col("start")))


def _stay_intervals(calls: DataFrame) -> DataFrame:
    return _valid_intervals(calls, "id_berco", "data_atracacao", "data_desatracacao")


def _find_skewed_berths(calls: DataFrame) -> DataFrame:
    """Find berths with too many rows for a single task.

    The result is materialized so that the query planner knows its size.
    """
    row_counts = calls.groupBy("id_berco").agg(count("id_berco").alias("reports"))
    return materialize(
        row_counts.where(col("reports") > MAX_ROWS_PER_BERTH).select("id_berco")
    )


def _filter_overlap_candidates(stays: DataFrame, skewed_berths: DataFrame) -> DataFrame:
    """Keep stays that may overlap another call's, plus all stays at `skewed_berths`."""
    stays = stays.select("id_berco", "id_atracacao", "start", "end")
    if skewed_berths.isEmpty():
        return contested(stays, ["id_berco"], label="id_atracacao")
    unskewed, skewed = (
        skew_safe_join(stays, skewed_berths, "id_berco", how=how)
        for how in ("anti", "semi")
    )
    return contested(unskewed, ["id_berco"], label="id_atracacao").unionByName(skewed)


def _stoppage_intervals(stoppages: DataFrame) -> DataFrame:
    return _valid_intervals(stoppages, "id_atracacao", "data_inicio", "data_fim")


def _clean_cause(name: str) -> Column:
    """Strip any remark after a colon, normalise spaces and default missing causes to `unknown`."""
    cause = when(~is_missing_token(name), substring_index(name, ":", 1))
    trimmed = trim(translate(cause, "\N{NO-BREAK SPACE}", " "))
    return coalesce(nullif(trimmed, lit("")), lit("unknown"))
