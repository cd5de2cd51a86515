"""Skew-resistant joins that distribute a hot key across many tasks.

Adaptive query execution (AQE) automatically splits a skewed partition on the left side of a join,
provided that both sides come directly from a shuffle; `skew_safe_join` ensures that they do. AQE
detects skew from input bytes rather than output rows, and never splits the right side of a left
join, so `left_join` explicitly salts the keys that produce many row pairs.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from quayline.storage import materialize

PAIRS_PER_TILE = 1_000_000

# Approximate number of rows sampled per side of a square tile.
_SAMPLES_PER_SIDE = 20


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: Literal["inner", "left", "semi", "anti"] = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table, typically a per-key aggregate.

    Join keys appear once in the result, and null keys never match. A plain join would reuse the
    aggregate's partitioning and send all rows for a hot key to one task. Null-safe equality
    partitions differently, so the lookup table is reshuffled and AQE can split the join. A lookup
    table that turns out to be small is still broadcast.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    non_null_lookup = lookup_df.where(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        non_null_lookup.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def left_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Perform a left outer join, salting any number of hot keys on either side.

    The keys on both sides are sampled first, which triggers a Spark job. The row pairs for each hot
    key are then split into a grid of tiles. Each left row gets one `_line` salt and each right row
    one `_column` salt, and both are replicated along the other axis, so every pair matches exactly
    once. Other keys have a single tile and join as usual. Duplicate keys multiply rows, as in a
    regular join.
    """
    output_columns = [*left.columns, *(name for name in right.columns if name != key)]
    salt_grids = materialize(_estimate_salt_grids(left, right, key, pairs_per_tile))
    if salt_grids.isEmpty():
        return left.join(right, key, "left").select(output_columns)

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        with_grid_size = df.join(salt_grids, key, "left").fillna(
            {"_lines": 1, "_columns": 1}
        )
        replica_ids = sequence(lit(0), col(f"{replica_column}s") - 1)
        return with_grid_size.withColumn(
            salt_column, deterministic_salt(df, col(f"{salt_column}s"))
        ).withColumn(replica_column, explode(replica_ids))

    salted_right = salt_and_replicate(right, "_column", "_line").select(
        *right.columns, "_line", "_column"
    )
    # Force a sort-merge join: a broadcast would keep all of a hot key's pairs in the task that
    # read its left row.
    salted_right = salted_right.withColumn("_matched", lit(True)).hint("merge")
    joined = salt_and_replicate(left, "_line", "_column").join(
        salted_right, [key, "_line", "_column"], "left"
    )
    # Keys with `_columns` > 1 are known to exist on the right, so drop their unmatched replicas.
    return joined.where("_matched OR _columns = 1").select(output_columns)


def deterministic_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt in [0, `num_salts`) by hashing each row together with its partition ID.

    The partition ID spreads out duplicates read by different tasks. Unlike a random salt, the hash
    does not depend on row order, so a task retried after executor loss assigns the same salts.
    """
    hashable_columns = (
        name for name, data_type in df.dtypes if not data_type.startswith("map")
    )
    salt = pmod(F.hash(*hashable_columns, spark_partition_id()), num_salts)
    return when(num_salts > 1, salt).otherwise(0)


def _estimate_salt_grids(
    left: DataFrame, right: DataFrame, key: str, pairs_per_tile: int
) -> DataFrame:
    """Estimate the grid size (`_lines` by `_columns`) for each key that needs more than one tile.

    Sampling affects only load balancing, never the join result.
    """
    tile_side = math.isqrt(pairs_per_tile)
    sample_weight = max(tile_side // _SAMPLES_PER_SIDE, 1)
    keys = left.select(key, lit(True).alias("_left")).union(
        right.select(key, lit(False))
    )
    sampled_keys = keys.where(col(key).isNotNull()).sample(1 / sample_weight, seed=0)
    left_count, right_count = (
        (count_if(col("_left") == is_left) + 1) * sample_weight
        for is_left in (True, False)
    )

    def estimate_num_salts(row_count: Column, other_count: Column) -> Column:
        return ceil(
            row_count / greatest(lit(tile_side), pairs_per_tile / other_count)
        ).cast("int")

    salt_grids = sampled_keys.groupBy(key).agg(
        estimate_num_salts(left_count, right_count).alias("_lines"),
        estimate_num_salts(right_count, left_count).alias("_columns"),
    )
    return salt_grids.where("_lines > 1 OR _columns > 1")
