"""Connected components of a graph whose nodes are ids or addresses."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from quayline.operators.joins import skew_safe_join
from quayline.storage import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's smallest node.

    `edges` holds undirected edges (`first`, `second`). In each iteration, every task merges the
    nodes connected by a bounded batch of its edges, and the graph is contracted to the edges
    between different leaders. Leaders are chosen with a new hash seed each time, so a chain
    converges in a logarithmic number of iterations. No task collects all neighbours of a node, and
    each iteration is materialized to shared storage.
    """
    remaining_edges = materialize(edges.select("first", "second"))
    leader_mappings = []
    for iteration in itertools.count():
        leader_mappings.append(
            materialize(
                _find_representatives(remaining_edges, iteration, edges_per_task)
            )
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, leader_mappings[-1])
        )
        if not (edge_count := remaining_edges.count()):
            break
        remaining_edges = remaining_edges.coalesce(
            math.ceil(edge_count / edges_per_task)
        )

    members = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = mapping.join(members.toDF("leader", "last"), "leader", "left")
        members = materialize(
            joined.select("node", coalesce("last", "leader").alias("leader"))
        )
    component_ids = members.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_safe_join(members, component_ids, "leader").select("node", "component")


def _find_representatives(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _merge_locally(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _merge_locally(pa.concat_batches(buffer))

    node_type = edges.schema["first"].dataType.simpleString()
    rank_columns = {
        f"{endpoint}_rank": xxhash64(endpoint, lit(seed))
        for endpoint in ("first", "second")
    }
    local_leaders = edges.withColumns(rank_columns).mapInArrow(
        merge_partition, f"node {node_type}, rank long, leader {node_type}"
    )
    return local_leaders.groupBy("node").agg(
        F.min(struct("rank", "leader"))["leader"].alias("leader")
    )


def _merge_locally(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node it is connected to within this batch of edges."""
    endpoints = pa.concat_arrays([edges["first"], edges["second"]]).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate(
        [edges["first_rank"], edges["second_rank"]]
    )
    order = ranks.argsort()
    first, second = np.split(order.argsort()[endpoints.indices], 2)
    parent = np.arange(len(order))
    while (parent[first] != parent[second]).any():
        roots = parent[first], parent[second]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch(
        {"node": nodes, "rank": ranks[order][parent], "leader": nodes.take(parent)}
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("first", "one"), "first")
        .join(leaders.toDF("second", "other"), "second")
        .where("one <> other")
        .selectExpr("least(one, other) AS first", "greatest(one, other) AS second")
        .distinct()
    )
