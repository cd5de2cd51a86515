"""Exact top-k inner-product search with the threshold algorithm.

Candidates are partitioned into shards and queries into blocks, and each (block, shard) tile is
searched within a task. The task sorts the shard by every dimension and scans each sorted list from
the top for positive query weights and from the bottom for negative ones, scoring each vector when
first seen. The values at the current depth give an upper bound on the score of any unseen vector,
so a query stops once that bound falls below its kth score (Fagin, Lotem and Naor, "Optimal
aggregation algorithms for middleware", 2001).

Early termination helps when a few dimensions dominate. When all contribute equally, nearly every
vector is scored, but at most once per query.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from quayline.llm import arrays

SHARD_ROWS = 8192
BLOCK_ROWS = 4096

_SCORES_PER_STEP = 2**19


class Hits(NamedTuple):
    """Parallel arrays of query row indices, candidate row indices and scores."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x).

    Components that are null, non-finite or would overflow a long become null.
    """

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Self-matches are excluded, and ties go to
    the smaller id. Shorter vectors are zero-padded. Rows are dropped if the id, vector or any
    component is null, or if the squared norm is at least 2**62, which guards against score
    overflow. Ids are deduplicated, keeping the minimum vector. An empty input produces no rows.
    """

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        matrix = _pad_vectors(
            pa.concat_tables([block, shard])["vector"].combine_chunks()
        )
        excluded_rows = np.where(
            np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
        )
        hits, _ = threshold_search(
            matrix[: len(block)], matrix[len(block) :], excluded_rows, k
        )
        return pa.table(
            {
                "query_id": query_ids[hits.query],
                "vec_id": ids[hits.candidate],
                "score": hits.score,
            }
        )

    partition_counts = {
        "block": max(math.ceil(queries.count() / block_rows), 1),
        "shard": max(math.ceil(candidates.count() / shard_rows), 1),
    }
    blocks = _replicate_to_tiles(queries, partition_counts, "block").groupBy(
        *partition_counts
    )
    shards = _replicate_to_tiles(candidates, partition_counts, "shard").groupBy(
        *partition_counts
    )
    tiles = blocks.cogroup(shards)
    hits = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def threshold_search(
    queries: np.ndarray, vectors: np.ndarray, excluded_rows: np.ndarray, k: int
) -> tuple[Hits, int]:
    """Return the top `k` rows of `vectors` for each query, and the number of rows scored.

    `excluded_rows` gives the row to skip for each query, or -1 for none. All queries scan the
    sorted lists together, doubling the depth each round, so random access becomes a matrix product.
    Ties go to the lower row index.
    """
    hits = Hits(*np.empty((3, 0), np.int64))
    kth_scores = np.full(len(queries), np.iinfo(np.int64).min)
    ascending = np.argsort(vectors, axis=0)
    descending = ascending[::-1]
    dims = np.arange(vectors.shape[1])
    seen = np.zeros(len(vectors), bool)
    active, depth = np.arange(len(queries)), 0
    while len(active) and not seen.all():
        prev_depth = depth
        depth = min(2 * depth + 1, len(vectors))
        weights = queries[active]
        top_rows = descending[
            prev_depth:depth, (weights > 0).any(axis=0) | (not weights.any())
        ]
        bottom_rows = ascending[prev_depth:depth, (weights < 0).any(axis=0)]
        scanned_rows = np.union1d(top_rows, bottom_rows)
        new_rows = scanned_rows[~seen[scanned_rows]]
        seen[new_rows] = True
        batch_size = max(_SCORES_PER_STEP // len(active), 1)
        for rows in np.split(new_rows, range(batch_size, len(new_rows), batch_size)):
            scores = _inner_products(weights, vectors[rows])
            query_idx, row_idx = np.nonzero(
                (scores >= kth_scores[active, None])
                & (rows != excluded_rows[active, None])
            )
            hits = _merge_top_k(
                hits,
                Hits(active[query_idx], rows[row_idx], scores[query_idx, row_idx]),
                k,
                kth_scores,
            )
        max_values = vectors[descending[depth - 1], dims]
        min_values = vectors[ascending[depth - 1], dims]
        upper_bound = (weights * np.where(weights > 0, max_values, min_values)).sum(
            axis=1
        )
        # An unseen vector that ties the kth score could still win the tie-break on id.
        active = active[upper_bound >= kth_scores[active]]
    return hits, int(seen.sum())


def _merge_top_k(
    current_hits: Hits, new_hits: Hits, k: int, kth_scores: np.ndarray
) -> Hits:
    """Merge hits and keep the top `k` per query.

    Updates `kth_scores` in place for queries with at least `k` hits.
    """
    query, candidate, score = map(np.concatenate, zip(current_hits, new_hits))
    order = np.lexsort((candidate, -score, query))
    ranks = arrays.concat_ranges(0, np.bincount(query))
    kth_idx = order[ranks == k - 1]
    top_k_idx = order[ranks < k]
    kth_scores[query[kth_idx]] = score[kth_idx]
    return Hits(query[top_k_idx], candidate[top_k_idx], score[top_k_idx])


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 if partial sums stay below 2**53."""
    if (
        float(np.abs(queries).sum(axis=1).max()) * np.abs(vectors).max(initial=0)
        < 2**53
    ):
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _replicate_to_tiles(
    df: DataFrame, partition_counts: dict[str, int], side: str
) -> DataFrame:
    """Hash-partition valid rows on `side` and replicate them across the other side's partitions."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    tiles = (
        df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .where(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    for name, count in partition_counts.items():
        partition_id = pmod(F.hash("vec_id", lit(name)), lit(count))
        all_partition_ids = explode(sequence(lit(0), lit(count - 1)))
        tiles = tiles.withColumn(
            name, coalesce(partition_id, lit(0)) if name == side else all_partition_ids
        )
    return tiles
