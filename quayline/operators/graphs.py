"""Graph algorithms over a DataFrame of edges from `source` to `target`.

Node IDs are strings. No step collects a node's full adjacency list: every step is a join followed
by an aggregation with a map-side combine. Lineage is truncated by writing to shared storage.
"""

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quayline.operators.joins import skew_safe_join
from quayline.sinks.stored_table import publish
from quayline.storage import materialize, scratch_folder

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000
_STEPS_PER_CHECKPOINT = 5


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` with its `component` (the minimum node ID in it) and `component_size`.

    The graph is contracted until no edges remain (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). In each iteration, tasks merge the nodes connected by their local
    edges using freshly hashed priorities, so even a long chain needs only O(log n) iterations.
    """

    def merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(
            _find_local_representatives, _rechunk_batches(batches, edges_per_chunk)
        )

    remaining_edges = materialize(edges.select("source", "target").distinct())
    contractions = []
    for iteration in itertools.count():
        ranked_edges = remaining_edges.withColumns(
            {
                f"{endpoint}_rank": xxhash64(endpoint, lit(iteration))
                for endpoint in ("source", "target")
            }
        )
        representatives = materialize(
            ranked_edges.mapInPandas(
                merge_locally, "node string, rank bigint, leader string"
            )
            .groupBy("node")
            .agg(F.min(struct("rank", "leader"))["leader"].alias("leader"))
        )
        contractions.append(representatives)
        remaining_edges = materialize(_contract_edges(remaining_edges, representatives))
        if remaining_edges.isEmpty():
            break

    assignments = _resolve_representatives(contractions)
    components = assignments.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return skew_safe_join(assignments, components, "leader").drop("leader")


def hop_counts(
    edges: DataFrame, origin: str | None, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Compute the shortest directed distance, in `hops`, from `origin` to each reachable `node`.

    In each iteration, tasks relax their local edges until no distance improves, and the minimum
    distance per node is kept. Iterations run until convergence, so there is no depth limit. Edges
    are written once, range-partitioned by source, and each iteration reads only the partitions in
    which a distance has just improved. The more of a path lies in one partition, the fewer
    iterations it takes.
    """

    def relax_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_compute_local_hops, _rechunk_batches(batches, edges_per_chunk))

    partitioned_edges = RangePartitionedEdges(edges)
    distances = frontier = edges.sparkSession.range(0, 1, numPartitions=1).select(
        lit(origin).cast("string").alias("node"), lit(0).alias("hops")
    )
    while active_ranges := partitioned_edges.ranges_of(frontier):
        candidate_distances = partitioned_edges.with_starts(
            frontier, active_ranges
        ).mapInPandas(relax_locally, "node string, offered int")
        min_distances = materialize(
            distances.unionByName(candidate_distances, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("offered").alias("offered"))
        )
        distances = min_distances.select("node", least("hops", "offered").alias("hops"))
        frontier = min_distances.where("hops IS NULL OR offered < hops").select(
            "node", "offered"
        )
    return distances


class RangePartitionedEdges:
    """Edges written to shared storage, range-partitioned by source with one directory per range."""

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        repartitioned = edges.select("source", "target").repartitionByRange(
            "source", "target"
        )
        with_range_id = repartitioned.withColumn("range", spark_partition_id())
        self._edges = publish(
            with_range_id, scratch_folder(spark, "edges"), partition_by=["range"]
        )
        # Safe to collect: there is only one row per shuffle partition.
        bounds = (
            self._edges.groupBy("range").agg(F.min("source"), F.max("source")).collect()
        )
        self._limits = pd.DataFrame(sorted(bounds), columns=["range", "first", "last"])

    def ranges_of(self, nodes: DataFrame) -> list[int]:
        """Return the IDs of the ranges that may contain outgoing edges of `nodes`."""
        bounds = self._limits

        def find_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                searchsorted = batch["node"].sort_values().searchsorted
                yield bounds.loc[
                    searchsorted(bounds["last"], "right")
                    > searchsorted(bounds["first"]),
                    ["range"],
                ]

        matching_ranges = (
            nodes.select("node").dropna().mapInPandas(find_ranges, "range int")
        )
        return sorted(row.range for row in matching_ranges.distinct().collect())

    def with_starts(self, frontier: DataFrame, range_ids: list[int]) -> DataFrame:
        """Read edges in `range_ids`, add `hops` for frontier sources and repartition by range."""
        edges = self._edges.where(f"range IN ({', '.join(map(str, range_ids))})")
        return edges.join(
            frontier.toDF("source", "hops"), "source", "left"
        ).repartition("range")


def pagerank(
    edges: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` after `num_iterations`, from uniform scores.

    Edges must be distinct and have a `weight`. Dangling nodes (those with no outgoing edges)
    distribute their score uniformly.
    """
    transitions, scores = _build_transitions(materialize(edges), damping)
    for iteration in range(1, num_iterations + 1):
        scores = (
            transitions.join(scores, col("source").eqNullSafe(col("node")))
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("share") * col("score")).alias("score"))
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < num_iterations:
            scores = materialize(scores)
    return scores.where(col("node").isNotNull())


def _build_transitions(edges: DataFrame, damping: float) -> tuple[DataFrame, DataFrame]:
    """Build the source-to-target transition probabilities (`share`) and the initial scores.

    A virtual node with a null ID holds the teleport mass: the score that the next iteration
    distributes uniformly. Whenever a node receives score, the fraction that it will not pass along
    its own edges is also credited to the virtual node. Each iteration is therefore one join and one
    sum, and needs no global total from the previous iteration.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (node, weight)"
    )
    nodes = materialize(endpoints.groupBy("node").agg(F.sum("weight").alias("out")))
    uniform_share = lit(1 / max(nodes.count(), 1))
    teleport_node = lit(None).cast("string")
    teleport_share = when(col("out") > 0, 1 - damping).otherwise(1.0)

    edge_transitions = edges.join(nodes, col("source") == col("node")).select(
        "source", "target", (damping * col("weight") / col("out")).alias("share")
    )
    to_nodes = edge_transitions.union(
        nodes.select(teleport_node, "node", uniform_share)
    )
    to_teleport_node = (
        to_nodes.join(nodes, col("target") == col("node"))
        .groupBy("source")
        .agg(teleport_node, F.sum(col("share") * teleport_share))
    )
    scores = nodes.select("node", uniform_share.alias("score")).union(
        nodes.agg(teleport_node, F.sum(uniform_share * teleport_share))
    )
    return materialize(to_nodes.union(to_teleport_node)), scores


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives.toDF("source", "first"), "source")
        .join(representatives.toDF("target", "second"), "target")
        .where("first <> second")
        .selectExpr(
            "least(first, second) AS source", "greatest(first, second) AS target"
        )
        .distinct()
    )


def _resolve_representatives(contractions: list[DataFrame]) -> DataFrame:
    """Map nodes to final representatives, joining contractions from last (smallest) to first."""
    assignments = contractions[-1]
    for representatives in reversed(contractions[:-1]):
        joined = representatives.join(
            assignments.toDF("leader", "final"), "leader", "left"
        )
        assignments = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return assignments


def _rechunk_batches(
    batches: Iterable[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    """Regroup a task's batches into DataFrames of at most `max_rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, len(batch), max_rows):
            batch_slice = batch.iloc[offset : offset + max_rows]
            if buffered_rows + len(batch_slice) > max_rows:
                yield pd.concat(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(batch_slice)
            buffered_rows += len(batch_slice)
    if buffer:
        yield pd.concat(buffer)


def _find_local_representatives(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a chunk of edges to the minimum-rank node of its local component."""
    endpoints = pd.DataFrame(
        {
            "node": np.concatenate([edges["source"], edges["target"]]),
            "rank": np.concatenate([edges["source_rank"], edges["target_rank"]]),
        }
    )
    nodes = endpoints.drop_duplicates("node").sort_values("rank", ignore_index=True)
    sources, targets = np.split(
        pd.Index(nodes["node"]).get_indexer(endpoints["node"]), 2
    )
    parent = np.arange(len(nodes))
    while (parent[sources] != parent[targets]).any():
        source_roots = parent[sources]
        target_roots = parent[targets]
        np.minimum.at(
            parent,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    roots = nodes.iloc[parent].reset_index(drop=True)
    return pd.DataFrame(
        {"node": nodes["node"], "rank": roots["rank"], "leader": roots["node"]}
    )


def _compute_local_hops(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute candidate distances in a chunk of edges, starting from sources with known `hops`."""
    codes, nodes = pd.factorize(np.concatenate([edges["source"], edges["target"]]))
    sources, targets = np.split(codes, 2)
    hops = np.full(len(nodes), np.inf)
    hops[sources] = edges["hops"].to_numpy(dtype=float, na_value=np.inf)
    out_degrees = np.bincount(sources, minlength=len(nodes))
    adjacency = pa.ListArray.from_arrays(
        np.r_[0, out_degrees.cumsum()], targets[sources.argsort()]
    )
    frontier = np.flatnonzero(np.isfinite(hops))
    while len(frontier):
        neighbours = adjacency.take(frontier).flatten().to_numpy()
        candidate_hops = np.repeat(hops[frontier] + 1, out_degrees[frontier])
        frontier = np.unique(neighbours[candidate_hops < hops[neighbours]])
        np.minimum.at(hops, neighbours, candidate_hops)
    is_reachable = np.isfinite(hops)
    return pd.DataFrame(
        {"node": nodes[is_reachable], "offered": hops[is_reachable].astype("int32")}
    )
