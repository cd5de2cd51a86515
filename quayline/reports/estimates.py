"""Single-pass approximate cargo aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    instr,
    left,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    substr,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from quayline.functions.values import parse_positive_number

# 2^13 hashes per sketch: exact below that many distinct calls, about 1.1% standard error above.
_SKETCH_LOG_SIZE = 13
_QUANTILE_ACCURACY = 2_000
_MERGE_GROUPS = 256


def build_call_sketches(cargo: DataFrame) -> DataFrame:
    """Count `cargo_rows` and build a theta `sketch` of call ids per commodity and year.

    A theta sketch retains the smallest hashes, so it is unaffected by duplicates or row order.
    """
    return (
        cargo.dropna(subset=["cd_mercadoria", "id_atracacao"])
        .groupBy("cd_mercadoria", "ano_pasta")
        .agg(
            count("*").alias("cargo_rows"),
            theta_sketch_agg("id_atracacao", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_distinct_calls(sketches: DataFrame) -> DataFrame:
    """Estimate distinct calls per commodity and year, plus an all-years row with a null year."""
    all_years = sketches.groupBy("cd_mercadoria").agg(
        F.sum("cargo_rows").alias("cargo_rows"),
        theta_union_agg("sketch", _SKETCH_LOG_SIZE).alias("sketch"),
    )
    return (
        sketches.unionByName(all_years, allowMissingColumns=True)
        .withColumn("approx_calls", theta_sketch_estimate("sketch"))
        .drop("sketch")
    )


def weight_quantiles(cargo: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 gross weight per year and cargo type, within 0.05% rank error."""
    probabilities = {"p50_tonnes": 0.5, "p90_tonnes": 0.9, "p99_tonnes": 0.99}
    quantiles = percentile_approx(
        "tonnes", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        cargo.withColumn("tonnes", parse_positive_number("peso_bruto").cast("double"))
        .groupBy("ano_pasta", "natureza_carga")
        .agg(
            count("tonnes").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
        .where(col("value_count") > 0)
    )


def find_frequent_routes(cargo: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all routes with at least `min_share` of movements, and none below half that share.

    A frequent-items sketch tracking k routes has an error below 3/k of the row count. Sketches are
    merged in two stages so that no single task receives one from every input partition.
    """
    max_tracked = round(12 / min_share)
    top_k = round(2 / min_share)
    partial_sketches = (
        cargo.dropna(subset=["origem", "destino"])
        .select(
            concat_ws(":", length("origem"), concat("origem", "destino")).alias("route")
        )
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(route, {max_tracked}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no groups; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    routes = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (route, approx_rows)",
        "total_rows",
    )
    origin_length = substring_index("route", ":", 1).cast("int")
    origin_destination = substr("route", instr("route", ":") + 1)
    return routes.where(
        col("approx_rows") >= col("total_rows") * min_share * 0.75
    ).select(
        left(origin_destination, origin_length).alias("origem"),
        substr(origin_destination, origin_length + 1).alias("destino"),
        "approx_rows",
        "total_rows",
    )
