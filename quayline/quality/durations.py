"""Reconciliation of reported durations against their event timestamps."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    when,
    zeroifnull,
)

from quayline.functions.times import HOUR_SECONDS, parse_seconds
from quayline.functions.values import NUMBER_TYPE, parse_number, sum_where
from quayline.operators.joins import skew_safe_join
from quayline.operators.latest import latest_per_key
from quayline.schemas import CALL_EVENTS
from quayline.storage import materialize

# The (start, end) event columns for each reported duration.
DURATION_SPANS = {
    "t_espera_atracacao": ("data_chegada", "data_atracacao"),
    "t_espera_inicio_op": ("data_atracacao", "data_inicio_operacao"),
    "t_operacao": ("data_inicio_operacao", "data_termino_operacao"),
    "t_espera_desatracacao": ("data_termino_operacao", "data_desatracacao"),
    "t_atracado": ("data_atracacao", "data_desatracacao"),
    "t_estadia": ("data_chegada", "data_desatracacao"),
}


def reconcile_durations(
    calls: DataFrame, durations: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Count reported hours that mismatch or are recoverable from event times, by port and duration.

    Counts cover every pair of call report and duration report with the same id, but avoid the
    many-to-many join. A computed span within tolerance of its call's minimum and maximum reported
    values matches all of them, so matches are counted only for the few remaining `disputed` spans.
    """
    seconds = col("seconds")
    min_seconds, max_seconds = (
        col(bound) * HOUR_SECONDS for bound in ("least", "greatest")
    )
    exceeds_tolerance = (
        greatest(seconds - min_seconds, max_seconds - seconds) > tolerance_seconds
    )
    counts = materialize(
        _join_spans_to_reports(calls, durations)
        .groupBy(
            "cdtup",
            "duration_name",
            when(exceeds_tolerance, col("id_atracacao")).alias("id_atracacao"),
            when(exceeds_tolerance, seconds).alias("disputed_seconds"),
        )
        .agg(
            count("*").alias("spans"),
            F.sum("reports").alias("pair_count"),
            sum_where(seconds.isNotNull(), "numbers").alias("comparable"),
            sum_where(seconds >= 0, col("reports") - col("numbers")).alias(
                "recoverable"
            ),
        )
    )
    is_disputed = col("disputed_seconds").isNotNull()
    match_counts = _count_pairs_within_tolerance(
        counts.where(is_disputed), durations, tolerance_seconds
    )
    mismatched = sum_where(is_disputed, "comparable") - zeroifnull(F.sum("agreeing"))
    return (
        counts.unionByName(match_counts, allowMissingColumns=True)
        .groupBy("cdtup", "duration_name")
        .agg(
            F.sum("pair_count").alias("pair_count"),
            F.sum("comparable").alias("comparable"),
            mismatched.alias("mismatched"),
            F.sum("recoverable").alias("recoverable"),
        )
    )


def impute_durations(calls: DataFrame, durations: DataFrame) -> DataFrame:
    """Return each port call's six durations in hours, based on its latest reports.

    Missing, non-numeric or negative durations are imputed from the call's event times, provided
    those are in chronological order. `restored` lists the imputed durations.
    """
    event_times = _with_event_seconds(_latest_reports(calls, CALL_EVENTS))
    reported = _with_hours(_latest_reports(durations, DURATION_SPANS))
    hour_columns, imputed_names = [], []
    for name, (start, end) in DURATION_SPANS.items():
        reported_hours = when(col(name) >= 0, col(name))
        seconds = (col(end) - col(start)).cast(NUMBER_TYPE)
        computed_hours = when(seconds >= 0, (seconds / HOUR_SECONDS).cast(NUMBER_TYPE))
        hour_columns.append(coalesce(reported_hours, computed_hours).alias(name))
        imputed_names.append(
            when(reported_hours.isNull() & computed_hours.isNotNull(), name)
        )
    return event_times.join(reported, "id_atracacao", "left").select(
        "id_atracacao", *hour_columns, concat_ws(",", *imputed_names).alias("restored")
    )


def _join_spans_to_reports(calls: DataFrame, durations: DataFrame) -> DataFrame:
    """Return one row per call report and duration, with its computed `seconds`.

    Each row includes the call's duration report count (`reports`), how many of those are numeric
    (`numbers`), and their minimum and maximum in hours (`least`, `greatest`).
    """
    agg_exprs = (
        expr(f"{aggregate}({name}) AS {aggregate}_{name}")
        for name in DURATION_SPANS
        for aggregate in ("count", "min", "max")
    )
    by_call = _with_hours(durations).groupBy("id_atracacao")
    report_stats = by_call.agg(count("*").alias("reports"), *agg_exprs)
    event_times = _with_event_seconds(calls.where(col("cdtup").isNotNull()))
    spans = ", ".join(
        f"'{name}', {end} - {start}, count_{name}, min_{name}, max_{name}"
        for name, (start, end) in DURATION_SPANS.items()
    )
    columns = "duration_name, seconds, numbers, least, greatest"
    return skew_safe_join(event_times, report_stats, "id_atracacao").selectExpr(
        "id_atracacao",
        "cdtup",
        "reports",
        f"stack({len(DURATION_SPANS)}, {spans}) AS ({columns})",
    )


def _count_pairs_within_tolerance(
    disputed: DataFrame, durations: DataFrame, tolerance: int
) -> DataFrame:
    """Count the (disputed span, report) pairs that are within tolerance, as `agreeing`.

    Each report matches a short range of whole seconds. Identical ranges are aggregated and joined
    on the one or two buckets they overlap. This bucketed range join compares each span only with
    nearby ranges.
    """
    join_keys = ["id_atracacao", "duration_name"]
    bucket_seconds = 2 * tolerance + 1
    reported_seconds = col("hours") * HOUR_SECONDS
    disputed_calls = disputed.select("id_atracacao").distinct()
    ranges = (
        _with_hours(
            skew_safe_join(durations, disputed_calls, "id_atracacao", how="semi")
        )
        .unpivot("id_atracacao", list(DURATION_SPANS), "duration_name", "hours")
        .groupBy(
            *join_keys,
            ceil(reported_seconds - tolerance).cast("bigint").alias("low"),
            floor(reported_seconds + tolerance).cast("bigint").alias("high"),
        )
        .agg(count("*").alias("reports"))
    )
    buckets = expr(f"sequence(low div {bucket_seconds}, high div {bucket_seconds})")
    return (
        disputed.withColumn("bucket", expr(f"disputed_seconds div {bucket_seconds}"))
        .join(ranges.withColumn("bucket", explode(buckets)), [*join_keys, "bucket"])
        .where("disputed_seconds BETWEEN low AND high")
        .selectExpr("cdtup", "duration_name", "spans * reports AS agreeing")
    )


def _with_event_seconds(calls: DataFrame) -> DataFrame:
    return calls.withColumns({event: parse_seconds(event) for event in CALL_EVENTS})


def _with_hours(durations: DataFrame) -> DataFrame:
    return durations.withColumns({name: parse_number(name) for name in DURATION_SPANS})


def _latest_reports(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    reports = df.dropna(subset="id_atracacao").select(
        "id_atracacao", "recebido_em", *columns
    )
    return latest_per_key(reports, ["id_atracacao"], ["recebido_em"])
