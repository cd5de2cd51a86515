"""Net weight imputation for containerised movements with no declared contents."""

import itertools
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quayline.functions.values import TOTAL_TYPE, parse_positive_number, total
from quayline.operators.cleaning import with_columns_no_pushdown
from quayline.plans.facts import is_containerised
from quayline.sinks.stored_table import publish
from quayline.storage import materialize

_DECIMAL_SCALE_FACTOR = 10**6
_SPLIT_BASE = 10**9


class Coefficients(NamedTuple):
    """net tonnes = intercept + per_gross_tonne * gross tonnes + per_teu * TEU"""

    intercept: float | None = None
    per_gross_tonne: float | None = None
    per_teu: float | None = None


def build_movements(cargo: DataFrame, contents: DataFrame) -> DataFrame:
    """Return `gross_tonnes`, `teu_units` and `net_tonnes` for each containerised movement.

    `net_tonnes` is null if no net weight was declared.
    """
    features = {
        "gross_tonnes": parse_positive_number("peso_bruto"),
        "teu_units": parse_positive_number("teu"),
    }
    movements = (
        with_columns_no_pushdown(cargo.where(is_containerised()), **features)
        .dropna(subset=["id_carga", *features])
        .groupBy("id_carga")
        .agg(*(F.max(name).cast(TOTAL_TYPE).alias(name) for name in features))
    )
    declared_weights = contents.groupBy("id_carga").agg(
        total(parse_positive_number("peso_conteinerizado")).alias("net_tonnes")
    )
    return movements.join(declared_weights, "id_carga", "left")


def fit(movements: DataFrame) -> Coefficients:
    """Fit ordinary least squares on movements whose net weight does not exceed their gross weight.

    All coefficients are None if the solution is not unique. The normal equations are aggregated and
    solved in exact arithmetic, so rounding errors cannot mask a singular system, e.g. when every
    movement has the same TEU count.
    """
    sums = _product_sums(movements.where(col("net_tonnes") <= col("gross_tonnes")))
    xtx = [row[:3] for row in sums[:3]]
    xty = sums[3][:3]
    determinant = _determinant(xtx)
    if not determinant:
        return Coefficients()
    cramer_matrices = ([*xtx[:index], xty, *xtx[index + 1 :]] for index in range(3))
    return Coefficients(
        *(float(_determinant(matrix) / determinant) for matrix in cramer_matrices)
    )


def impute(cargo: DataFrame, contents: DataFrame, model_dir: str) -> DataFrame:
    """Fit the model, save its coefficients to `model_dir` and impute every missing net weight."""
    movements = materialize(build_movements(cargo, contents))
    coefs = {
        name: lit(value).cast("double")
        for name, value in fit(movements)._asdict().items()
    }
    publish(
        cargo.sparkSession.range(0, 1, numPartitions=1).withColumns(coefs).drop("id"),
        model_dir,
    )
    gross = col("gross_tonnes").cast("double")
    net = (
        coefs["intercept"]
        + coefs["per_gross_tonne"] * gross
        + coefs["per_teu"] * col("teu_units")
    )
    clamped_net = when(net < 0, 0.0).when(net > gross, gross).otherwise(net)
    return movements.where(col("net_tonnes").isNull()).select(
        "id_carga",
        "gross_tonnes",
        "teu_units",
        clamped_net.alias("estimated_net_tonnes"),
    )


def _product_sums(df: DataFrame) -> list[list[Fraction]]:
    """Compute the exact Gram matrix of the columns (1, gross tonnes, TEU, net tonnes).

    Values have up to 18 digits, so a sum of products could overflow the 38-digit decimal precision.
    Each value is therefore split into high and low nine-digit parts.
    """
    values = ["1", "gross_tonnes", "teu_units", "net_tonnes"]
    parts = [
        (
            index,
            scale,
            f"bigint({value} * {_DECIMAL_SCALE_FACTOR}) {operator} {_SPLIT_BASE}",
        )
        for index, value in enumerate(values)
        for operator, scale in (("div", _SPLIT_BASE), ("%", 1))
    ]
    pairs = list(itertools.combinations_with_replacement(range(len(parts)), 2))
    parts_df = df.selectExpr(
        *(f"{expr} AS h{i}" for i, (_, _, expr) in enumerate(parts))
    )
    sum_exprs = (f"sum(CAST(h{a} * h{b} AS decimal(38,0)))" for a, b in pairs)
    sums_by_pair = dict(zip(pairs, parts_df.selectExpr(*sum_exprs).first()))

    sums = [[Fraction(0)] * len(values) for _ in values]
    for a, b in itertools.product(range(len(parts)), repeat=2):
        (row, row_scale, _), (column, column_scale, _) = parts[a], parts[b]
        pair_sum = int(sums_by_pair[min(a, b), max(a, b)] or 0)
        sums[row][column] += Fraction(
            pair_sum * row_scale * column_scale, _DECIMAL_SCALE_FACTOR**2
        )
    return sums


def _determinant(matrix: list[list[Fraction]]) -> Fraction:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
