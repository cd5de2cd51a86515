"""Row-level checks: call validation, weight reconciliation and outlier detection."""

import functools
import operator
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, length, when

from quayline.functions.values import TOTAL_TYPE, parse_number, parse_time, total
from quayline.operators.joins import skew_safe_join
from quayline.operators.quantiles import nearest_rank_quantile, group_ranked_values
from quayline.plans.dimensions import with_port
from quayline.plans.facts import is_containerised
from quayline.plans.load import PORT_CALL_TABLE
from quayline.schemas import CALL_EVENTS, CALLS, names
from quayline.sinks.stored_table import publish
from quayline.storage import materialize


class ValidationResult(NamedTuple):
    """Stored records, split by whether they passed validation."""

    passed: DataFrame
    quarantined: DataFrame


def with_failure_reasons(calls: DataFrame) -> DataFrame:
    """Return call records with `reasons`: comma-separated failed checks, or empty if all pass."""
    times = {event: col(f"parsed_{event}") for event in CALL_EVENTS}
    parse_failures = (
        col(event).isNotNull() & time.isNull() for event, time in times.items()
    )
    limits = PORT_CALL_TABLE.max_lengths
    failure_checks = {
        "no_id": col("id_atracacao").isNull(),
        "bad_time": _any_of(parse_failures),
        "time_order": _any_of(
            start > end for start, end in combinations(times.values(), 2)
        ),
        "too_long": _any_of(
            length(name) > limits[name] for name in names(CALLS) if name in limits
        ),
    }
    reasons = concat_ws(
        ",", *(when(failed, reason) for reason, failed in failure_checks.items())
    )
    parsed = calls.withColumns(
        {f"parsed_{event}": parse_time(event) for event in CALL_EVENTS}
    )
    return parsed.select(*names(CALLS), reasons.alias("reasons"))


def validate_and_store_calls(calls: DataFrame, output_path: str) -> ValidationResult:
    """Validate call records and store them partitioned by outcome.

    A single write ensures each record is stored as exactly one of passed or quarantined.
    """
    outcome = when(col("reasons") == "", "passed").otherwise("quarantined")
    stored = publish(
        with_failure_reasons(calls).withColumn("outcome", outcome),
        output_path,
        ["outcome"],
    )
    return ValidationResult(
        passed=stored.where("outcome = 'passed'").drop("outcome", "reasons"),
        quarantined=stored.where("outcome = 'quarantined'").drop("outcome"),
    )


def reconcile_container_weights(cargo: DataFrame, contents: DataFrame) -> DataFrame:
    """Compare each containerised movement's gross weight with its declared content weight."""
    gross_weights = (
        cargo.where(is_containerised() & col("id_carga").isNotNull())
        .groupBy("id_carga")
        .agg(F.max(parse_number("peso_bruto")).cast(TOTAL_TYPE).alias("gross_tonnes"))
    )
    content_weights = contents.groupBy("id_carga").agg(
        count("*").alias("content_rows"),
        total(parse_number("peso_conteinerizado")).alias("content_tonnes"),
    )
    is_overweight = col("content_tonnes") > col("gross_tonnes")
    verdict = (
        when(col("content_rows") == 0, "no_contents")
        .when(is_overweight.isNull(), "unknown")
        .when(is_overweight, "overweight")
        .otherwise("ok")
    )
    joined = gross_weights.join(content_weights, "id_carga", "left").fillna(
        {"content_rows": 0}
    )
    return joined.withColumn("verdict", verdict)


def find_stay_outliers(calls: DataFrame, durations: DataFrame) -> DataFrame:
    """Find reported stays more than 1.5 * IQR outside their port's exact quartiles."""
    reported_stays = durations.select(
        "id_atracacao", parse_number("t_estadia").alias("stay_hours")
    )
    stays = materialize(with_port(reported_stays, calls))
    quartiles = group_ranked_values(stays, ["cdtup"], "stay_hours").agg(
        nearest_rank_quantile(Fraction(1, 4)).alias("q1_hours"),
        nearest_rank_quantile(Fraction(3, 4)).alias("q3_hours"),
    )
    hour_columns = (
        col(name).cast(TOTAL_TYPE) for name in ("stay_hours", "q1_hours", "q3_hours")
    )
    hours_outside_iqr = expr("greatest(stay_hours - q3_hours, q1_hours - stay_hours)")
    return (
        skew_safe_join(stays, quartiles, "cdtup")
        .where(hours_outside_iqr > expr("1.5 * (q3_hours - q1_hours)"))
        .select("id_atracacao", "cdtup", *hour_columns)
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)
