"""Cluster ports by cargo mix so that each can be compared with similar ports."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quayline.functions.values import parse_positive_number, total
from quayline.operators.joins import skew_safe_join
from quayline.operators.running import sum_before, with_running_aggregates
from quayline.storage import (
    escape_glob_path,
    materialize,
    scratch_folder,
    write_parquet,
)


def cluster_by_cargo_mix(
    cargo: DataFrame, call_ports: DataFrame, k: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each port's `tonnes` and `segment_no`, using k-means on tonnage shares by cargo type.

    Cargo types are free text and may have high cardinality, so port profiles are sparse vectors.
    K-means can converge to a poor local optimum, so the best of `num_runs` seeded runs is kept.
    """
    tonnes_by_type = materialize(
        cargo.groupBy("id_atracacao", "natureza_carga")
        .agg(total(parse_positive_number("peso_bruto")).alias("tonnes"))
        .dropna()
        .join(call_ports, "id_atracacao")
        .groupBy("cdtup", "natureza_carga")
        .agg(total("tonnes").alias("tonnes"))
    )
    return _cluster(_build_profiles(tonnes_by_type), k, num_runs).select(
        "cdtup", "tonnes", "segment_no"
    )


def _build_profiles(tonnes_by_type: DataFrame) -> DataFrame:
    """Return each port's `tonnes`, cargo share vector (`features`) and vector hash (`mix`)."""
    type_hash = xxhash64("natureza_carga")
    cargo_types = materialize(
        with_running_aggregates(
            tonnes_by_type.select("natureza_carga").distinct(),
            keys=[],
            order=[type_hash, "natureza_carga"],
            block=shiftright(type_hash, 54),
            kind_no=sum_before(lit(1)),
        )
    )
    grouped_by_port = skew_safe_join(
        tonnes_by_type, cargo_types, "natureza_carga"
    ).groupBy("cdtup")
    totals = grouped_by_port.agg(
        total("tonnes").alias("tonnes"),
        sort_array(collect_list(struct("kind_no", "tonnes"))).alias("kinds"),
    )
    # Decimal division gives identical shares for identical mixes, regardless of total tonnage.
    shares = transform("kinds.tonnes", lambda x: (x / col("tonnes")).cast("double"))
    # No Spark SQL function builds a sparse vector, so write its Parquet layout and read it back.
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(cargo_types.count()).alias("size"),
        col("kinds.kind_no").cast("array<int>").alias("indices"),
        shares.alias("values"),
    )
    spark = tonnes_by_type.sparkSession
    profiles = totals.withColumn("mix", xxhash64(vector))
    scratch_dir = scratch_folder(spark, "profiles")
    write_parquet(profiles.withColumn("features", vector).drop("kinds"), scratch_dir)
    schema = profiles.drop("kinds").schema.add("features", VectorUDT())
    return spark.read.schema(schema).parquet(escape_glob_path(scratch_dir))


def _cluster(profiles: DataFrame, k: int, num_runs: int) -> DataFrame:
    mix_hashes = sorted(mix for (mix,) in profiles.select("mix").distinct().take(k + 1))
    if len(mix_hashes) <= k:
        mix_position = array_position(lit(mix_hashes).cast("array<bigint>"), col("mix"))
        return profiles.withColumn("segment_no", (mix_position - 1).cast("int"))
    models = (
        KMeans(k=k, seed=seed, predictionCol="segment_no").fit(profiles)
        for seed in range(num_runs)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(profiles)
