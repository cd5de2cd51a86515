"""Tests for top-k threshold search against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayline.llm import top_k
from tests.llm.support import table
from tests.support import assert_same_rows

VECTORS = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=40
)


def reference_top_k(query, candidates, k):
    scores = (
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
    )
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


def create_vectors_df(spark, rows):
    return table(spark, rows, vec_id="int64", vector=pa.list_(pa.int64()))


@settings(deadline=None, max_examples=300)
@given(VECTORS, st.integers(1, 4), st.integers(1, 3), st.sampled_from([1, 2**29 + 1]))
def test_early_termination_preserves_results_and_ties(vectors, k, num_queries, scale):
    matrix = np.array(vectors) * scale
    query_indices = np.arange(len(matrix))[:num_queries]
    hits, _ = top_k.threshold_search(matrix[query_indices], matrix, query_indices, k)
    rows = list(enumerate(matrix.tolist()))
    expected = [
        (q, *hit)
        for q in query_indices
        for hit in reference_top_k(rows[q][1], rows[:q] + rows[q + 1 :], k)
    ]
    assert list(zip(*hits)) == expected


def test_sparse_query_prunes_most_candidates():
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (8_000, 16))
    query = np.array([[5, -3] + [0] * 14])
    _, num_scored = top_k.threshold_search(query, vectors, np.array([-1]), 10)
    assert num_scored < len(vectors) / 4


def test_search_across_multiple_tiles_with_edge_case_rows(spark):
    rng = random.Random(3)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(rng.randint(0, 4))])
        for n in range(-20, 40)
    ]
    rows += [(n, [3, 3, 3, 3]) for n in range(40, 70)]
    invalid_rows = [(None, [9]), (100, None), (105, [9, None]), (110, [2**40])]
    vectors = create_vectors_df(spark, rows + rows[:9] + invalid_rows)
    result = top_k.search(
        vectors.where("vec_id % 5 = 0"), vectors, 4, shard_rows=7, block_rows=2
    )
    expected = [
        (query_id, rank, *hit)
        for query_id, query in rows
        if query_id % 5 == 0
        for rank, hit in enumerate(
            reference_top_k(query, [row for row in rows if row[0] != query_id], 4), 1
        )
    ]
    assert_same_rows(result, expected)


def test_search_with_fewer_than_k_candidates_or_empty_input(spark):
    vectors = create_vectors_df(spark, [(0, [1]), (1, [-2])])
    empty_df = create_vectors_df(spark, [])
    assert_same_rows(top_k.search(vectors, vectors), [(0, 1, 1, -2), (1, 1, 0, -2)])
    assert (
        top_k.search(vectors, empty_df).count()
        == top_k.search(empty_df, vectors).count()
        == 0
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_overflow(spark):
    values = [0.5, -0.0001, float("nan"), float("-inf"), None, 1e30]
    df = table(spark, [(values,)], embedding=pa.list_(pa.float32()))
    assert df.select(top_k.quantize("embedding", 1024)).first()[0] == [
        512,
        -1,
        *[None] * 4,
    ]
