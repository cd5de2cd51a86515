"""Per-port anomaly detection to find candidate calls for the publisher's outlier marker."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    asinh,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    tanh,
    try_divide,
    when,
)

from quayline.functions.times import HOUR_SECONDS
from quayline.functions.values import (
    OUTLIER_MARKER,
    parse_number,
    parse_positive_number,
    safe_divide,
)
from quayline.operators.joins import skew_safe_join
from quayline.plans.dimensions import get_call_ports
from quayline.reports.berths import net_work_time
from quayline.schemas import CALL_HOURS, names
from quayline.storage import materialize

# The six reported durations, in `CALL_HOURS` order, followed by three operational measures.
_DURATIONS = (
    "wait_hours",
    "idle_hours",
    "work_hours",
    "exit_hours",
    "berth_hours",
    "stay_hours",
)
MEASURES = (*_DURATIONS, "stopped_hours", "tonnes", "tonnes_per_hour")

# Standard threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5
# Weight of the global prior in each port's baseline, as a pseudo-count of calls.
PRIOR_CALLS = 5

# Median absolute deviation (MAD) and two-sided 95% critical value of the standard normal.
_NORMAL_MAD, _NORMAL_95 = 0.6745, 1.96
# Floor on the log-scale spread, so that small deviations are not flagged at low-variance ports.
_MIN_SPREAD = 0.5
# Floor on the correlation matrix eigenvalues, since some durations are sums of others.
_MIN_VARIANCE = 0.25
_ACCURACY = 1_000


def compute_measures(
    calls: DataFrame, durations: DataFrame, stoppages: DataFrame, cargo: DataFrame
) -> DataFrame:
    """Return the `MEASURES` and the publisher's outlier flag for each call that has a port."""
    duration_aliases = zip(names(CALL_HOURS), _DURATIONS)
    reported_hours = durations.groupBy("id_atracacao").agg(
        *(F.max(parse_number(column)).alias(name) for column, name in duration_aliases),
        bool_or(array_contains(array(*names(CALL_HOURS)), OUTLIER_MARKER)).alias(
            "marked"
        ),
    )
    stopped_hours = net_work_time(calls, stoppages).select(
        "id_atracacao", (col("stopped_seconds") / HOUR_SECONDS).alias("stopped_hours")
    )
    tonnage = cargo.groupBy("id_atracacao").agg(
        F.sum(parse_positive_number("peso_bruto")).alias("tonnes")
    )
    return (
        get_call_ports(calls)
        .join(reported_hours, "id_atracacao", "left")
        .join(stopped_hours, "id_atracacao", "left")
        .join(tonnage, "id_atracacao", "left")
        .withColumn("tonnes_per_hour", safe_divide("tonnes", "work_hours"))
        .select(
            "id_atracacao",
            "cdtup",
            coalesce("marked", lit(False)).alias("already_marked"),
            *(col(name).cast("double") for name in MEASURES),
        )
    )


def score(measures_df: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each call's multivariate distance from its port's baseline, in standard deviations.

    Each measure is standardised on a log scale using the port's median and spread. Both are shrunk
    towards the global values, more strongly for ports with fewer calls. The deviations are combined
    using the Mahalanobis distance, which also detects unusual combinations of individually typical
    values. Null measures are ignored; the score is null if all of a call's measures are null.
    """
    measures_df = materialize(measures_df)
    deviations = materialize(_with_deviations(measures_df))
    scales, correlations = _fit_joint_statistics(deviations)
    z_scores = {
        name: col(f"{name}_deviation") / scale for name, scale in zip(MEASURES, scales)
    }

    def describe_measure(name: str) -> Column:
        details = struct(
            F.abs(z_scores[name]).alias("distance"),
            lit(name).alias("main_measure"),
            col(name).alias("observed"),
            col(f"{name}_median").alias("port_median"),
        )
        return when(z_scores[name].isNotNull(), details)

    scored = deviations.withColumns(
        {
            "score": _joint_score(array(*z_scores.values()), correlations),
            "main": greatest(*map(describe_measure, MEASURES)),
        }
    )
    return scored.select(
        "id_atracacao",
        "cdtup",
        "score",
        "main.*",
        coalesce(col("score") > threshold, lit(False)).alias("is_unusual"),
        "already_marked",
    ).drop("distance")


def _with_deviations(df: DataFrame) -> DataFrame:
    """Add each measure's port `_median` and its `_deviation` from the smoothed port baseline."""

    def median(value: Column | str) -> Column:
        return percentile_approx(value, 0.5, _ACCURACY)

    # `asinh` is a log-like transform that is also defined for zero and negative values.
    def scaled_mad(name: str, centre: Column | str) -> Column:
        return median(F.abs(asinh(name) - asinh(centre))) / _NORMAL_MAD

    median_row = df.agg(*map(median, MEASURES)).first()
    medians = [lit(value).cast("double") for value in median_row]
    spreads = df.agg(*map(scaled_mad, MEASURES, medians)).first()
    port_medians = df.groupBy("cdtup").agg(
        *(median(m).alias(f"{m}_median") for m in MEASURES)
    )
    joined = skew_safe_join(df, materialize(port_medians), "cdtup")

    def compute_baseline(
        name: str, global_median: Column, global_spread: float | None
    ) -> Column:
        weight = count(name) / (count(name) + PRIOR_CALLS)
        centre = weight * asinh(F.max(f"{name}_median")) + (1 - weight) * asinh(
            global_median
        )
        spread = (
            weight * scaled_mad(name, f"{name}_median") + (1 - weight) * global_spread
        )
        return array(centre, greatest(spread, lit(_MIN_SPREAD))).alias(f"{name}_norm")

    def robust_z_score(name: str) -> Column:
        return (asinh(name) - col(f"{name}_norm")[0]) / col(f"{name}_norm")[1]

    baselines = joined.groupBy("cdtup").agg(
        *map(compute_baseline, MEASURES, medians, spreads)
    )
    return skew_safe_join(joined, baselines, "cdtup").select(
        *joined.columns,
        *(robust_z_score(name).alias(f"{name}_deviation") for name in MEASURES),
    )


def _fit_joint_statistics(deviations: DataFrame) -> tuple[list[float], np.ndarray]:
    """Estimate per-measure tail scale factors and the correlation matrix of the measures.

    A scale factor is a measure's tail width relative to a normal distribution. Without it, a
    zero-inflated measure such as stopped hours would dominate the score.
    """
    columns = [col(f"{name}_deviation") for name in MEASURES]
    p95_exprs = (
        percentile_approx(F.abs(column), 0.95, _ACCURACY) for column in columns
    )
    # Soft-clip with tanh to limit the influence of outliers on the correlations.
    clipped = [tanh(column / 3) for column in columns]
    corr_exprs = (
        try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b)))
        for a, b in combinations(clipped, 2)
    )
    p95_values, corr_values = deviations.agg(
        array(*p95_exprs), array(*corr_exprs)
    ).first()
    matrix = np.eye(len(MEASURES))
    matrix[np.triu_indices_from(matrix, 1)] = [value or 0 for value in corr_values]
    eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="U")
    scales = [max((p95 or 0) / _NORMAL_95, 1.0) for p95 in p95_values]
    return scales, eigenvectors * eigenvalues.clip(min=_MIN_VARIANCE) @ eigenvectors.T


def _joint_score(deviations: Column, correlations: np.ndarray) -> Column:
    """Return each row's Mahalanobis distance converted to a z-score (Wilson and Hilferty, 1931)."""

    @arrow_udf("double")
    def joint_score(batch: pa.Array) -> pa.Array:
        values = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(correlations))
        )
        patterns, pattern_ids = np.unique(
            ~np.isnan(values), axis=0, return_inverse=True
        )
        scores = np.full(len(values), np.nan)
        for pattern_id in np.flatnonzero(patterns.any(axis=1)):
            col_mask = patterns[pattern_id]
            row_mask = pattern_ids == pattern_id
            x = values[row_mask][:, col_mask]
            dof = col_mask.sum()
            sq_distances = (
                x @ np.linalg.inv(correlations[col_mask][:, col_mask]) * x
            ).sum(axis=1)
            variance = 2 / (9 * dof)
            scores[row_mask] = (np.cbrt(sq_distances / dof) - 1 + variance) / np.sqrt(
                variance
            )
        return pa.array(scores, from_pandas=True)

    return joint_score(deviations)
