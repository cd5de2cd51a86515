"""Compare skew-resistant operators with brute force on random rows with hot keys and many ties."""

import itertools
import random
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from quayline.operators import graphs, intervals, quantiles, running
from quayline.operators.baskets import mine_pair_rules
from quayline.operators.joins import left_join
from quayline.operators.latest import latest_per_key
from tests.support import assert_same_rows

KEYS = st.lists(st.sampled_from([None, 0, 1, 2, 3]), max_size=12)


@pytest.mark.parametrize("hot_rows", [1, 1000], ids=["salted", "plain"])
@settings(max_examples=10, deadline=None, database=None)
@given(KEYS, KEYS)
@example([0, 0, 1, 2, None], [0, 0, 0, 1, 3, 3, None, None])
def test_left_join_returns_all_matches_and_unmatched_rows(
    spark, hot_rows, left_keys, right_keys
):
    left = spark.createDataFrame(list(enumerate(left_keys)), "a int, key int")
    right = spark.createDataFrame(list(enumerate(right_keys)), "b int, key int")
    expected = []
    for a, key in enumerate(left_keys):
        matches = [
            b
            for b, right_key in enumerate(right_keys)
            if key is not None and key == right_key
        ]
        expected += [(a, key, b) for b in matches or [None]]
    assert_same_rows(left_join(left, right, "key", hot_rows), expected)


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [(1, 2, None), (1, 1, "z"), (1, None, "z"), (None, 5, "a"), (None, 5, "b")]
    latest = latest_per_key(
        spark.createDataFrame(rows, "key int, at int, v string"), ["key"], ["at"]
    )
    assert_same_rows(latest, [(1, 2, None), (None, 5, "b")])


def test_running_aggregates_cross_block_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "hot", "hot", "cold"]),
            position,
            rng.choice([None, *range(-3, 50)]),
        )
        for position in rng.sample(range(-500, 500), 300)
    ]
    result = running.with_running_aggregates(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        floor(col("place") / 20),
        a=running.sum_before("value"),
        b=running.sum_after("value"),
        c=running.max_before("value"),
        d=running.min_after("value"),
    )
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append(
            (key, position, value, sum(preceding), sum(following), *extremes)
        )
    assert_same_rows(result, expected)


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [
            Decimal(rng.randrange(-9, 99)) * rng.choice([1, 10**6, Decimal("0.001")])
            for _ in range(size)
        ]
        for size in (1, 2, 3, 4, 5, 101, 400)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    ranked = quantiles.group_ranked_values(
        spark.createDataFrame(rows, "g int, v decimal(18,6)"), ["g"], "v"
    )
    result = ranked.agg(
        quantiles.value_count(),
        quantiles.nearest_rank_quantile(Fraction(3, 4)),
        quantiles.interpolated_quantile(Fraction(99, 100)),
    )
    expected = [
        (
            size,
            size,
            sorted(values)[-(-3 * size // 4) - 1],
            np.quantile(np.array(values, float), 0.99),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(result, expected)


@pytest.fixture(scope="module")
def spans():
    """Whole-hour intervals over three months around the epoch; some empty, adjacent or very long."""
    rng = random.Random(3)
    rows = []
    for label in range(300):
        start = rng.randrange(-80, 80) * 12
        hours = rng.choice([0, 1, 12, 12, 24, 36, 900])
        rows.append((rng.choice("aab"), label, start * 3600, (start + hours) * 3600))
    return rows + rows[:20]


def create_spans_df(spark, spans):
    return spark.createDataFrame(
        spans, "key string, label int, start bigint, end bigint"
    )


def test_counts_open_intervals_at_each_endpoint(spark, spans):
    expected = []
    for key, instant in {(row[0], endpoint) for row in spans for endpoint in row[2:]}:
        key_spans = [
            (start, end) for span_key, _, start, end in spans if span_key == key
        ]
        open_before = sum(start < instant <= end for start, end in key_spans)
        open_after = sum(start <= instant < end for start, end in key_spans)
        last_end = max((end for _, end in key_spans if end < instant), default=None)
        expected.append((key, instant, open_before, open_after, last_end))
    assert_same_rows(
        intervals.count_open_intervals(create_spans_df(spark, spans), ["key"]), expected
    )


def test_monthly_coverage_does_not_double_count_overlaps(spark, spans):
    hours = {
        (key, hour) for key, _, start, end in spans for hour in range(start, end, 3600)
    }
    hours_per_month = Counter(
        (key, datetime.fromtimestamp(hour, UTC).date().replace(day=1))
        for key, hour in hours
    )
    assert_same_rows(
        intervals.compute_monthly_coverage(create_spans_df(spark, spans), ["key"]),
        [(*group_key, count * 3600) for group_key, count in hours_per_month.items()],
    )


def test_contested_returns_only_overlap_groups_with_multiple_labels(spark):
    chained = [("a", 1, 0, 3), ("a", 1, 2, 6), ("a", 2, 5, 7), ("a", 2, 5, 7)]
    nested = [("b", 3, -9, 90), ("b", 4, 1, 2), ("b", 5, 80, 81)]
    tied = [("c", 6, 0, 1), ("c", 7, 0, 1)]
    adjacent = [("a", 8, 7, 9), ("b", 8, -20, -9)]
    same_label = [("d", 9, 0, 5), ("d", 9, 0, 5), ("d", 9, 1, 6)]
    df = create_spans_df(spark, chained + nested + tied + adjacent + same_label)
    assert_same_rows(intervals.contested(df, ["key"], "label"), chained + nested + tied)


def test_overlapping_pairs(spark, spans):
    sorted_spans = sorted(
        {(start, end, label, key) for key, label, start, end in spans}
    )
    expected = [
        (a[3], a[2], b[2], min(a[1], b[1]) - b[0])
        for a, b in itertools.combinations(sorted_spans, 2)
        if a[3] == b[3] and min(a[1], b[1]) > b[0]
    ]
    assert_same_rows(
        intervals.find_overlapping_pairs(
            create_spans_df(spark, spans), ["key"], "label"
        ),
        expected,
    )


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges], "source string, target string"
    )


@pytest.mark.parametrize("edges_per_chunk", [1, 25, graphs.EDGES_PER_CHUNK])
def test_connected_components_are_independent_of_chunk_size(spark, edges_per_chunk):
    chain = random.Random(4).sample(range(100, 400), 300)
    star = [(500, leaf) for leaf in range(501, 600)]
    edges = create_edges_df(
        spark, [*itertools.pairwise(chain), *star, (701, 700), (700, 701), (800, 800)]
    )
    components = [chain, range(500, 600), [700, 701], [800]]
    assert_same_rows(
        graphs.connected_components(edges, edges_per_chunk),
        [
            (str(node), str(min(nodes)), len(nodes))
            for nodes in components
            for node in nodes
        ],
    )


@pytest.mark.parametrize(("edges_per_chunk", "length"), [(1, 5), (3, 9), (1000, 150)])
def test_hop_counts_use_shortest_directed_paths(spark, edges_per_chunk, length):
    edges = create_edges_df(
        spark, [*itertools.pairwise(range(length)), (0, 3), (2, 0), ("upstream", 0)]
    )
    assert_same_rows(
        graphs.hop_counts(edges.coalesce(1), "0", edges_per_chunk),
        [(str(node), node if node < 3 else node - 2) for node in range(length)],
    )


@pytest.mark.parametrize("wide_basket", [1, 4, 1000])
def test_association_rules_are_exact_for_any_wide_basket_threshold(spark, wide_basket):
    rng = random.Random(5)
    baskets = [
        {int(rng.expovariate(0.15)) for _ in range(rng.randrange(1, 6))}
        for _ in range(200)
    ]
    baskets += [set(range(60)), set(range(40)), set(range(30, 50))]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            count / support[a],
            count / support[a] * len(baskets) / support[b],
        )
        for (a, b), count in pair_counts.items()
        if count >= 3 and count * 10 >= support[a]
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rules = mine_pair_rules(
        spark.createDataFrame(rows * 2, "basket int, item int"),
        min_baskets=2,
        min_support=Fraction(1, 100),
        min_confidence=Fraction(1, 10),
        wide_basket=wide_basket,
    )
    assert_same_rows(rules, expected)
