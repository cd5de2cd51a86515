"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayline.llm import arrays
from quayline.llm.jaccard import join, screen
from quayline.llm.jaccard.segments import Segments, Similarity
from quayline.llm.jaccard.shingles import ShingleSets
from tests.llm.support import make_documents_df, generate_text, generate_words
from tests.support import assert_same_rows


def make_shingles(text, width):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall(r"[^ \t-\r]+", lowered)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold_pct):
    pairs = itertools.combinations(sorted(shingle_sets.items()), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters with many pairs near the threshold, plus edge cases."""
    rng, corpus = random.Random(5), []
    passage = generate_words(rng, 40)
    for size in (1, 4, 5, 8, 9, 13, 24, 40, 70, 120, 300):
        cluster = [generate_words(rng, size)]
        for _ in range(14):
            variant = list(rng.choice(cluster))
            pos = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[pos : pos + rng.randint(0, 2)] = generate_words(
                rng, rng.randint(0, 1 + size // 6)
            )
            cluster.append(variant)
        corpus += [" ".join(words) for words in cluster]
    corpus += [" ".join(passage + generate_words(rng, extra)) for extra in range(1, 30)]
    corpus += [None, "", " \t\n", "", "A\x0bb", "a  B", "É", "é", "a\xa0b", "\0"]
    corpus += [generate_text("long", 30_000), generate_text("long", 27_000)]
    rng.shuffle(corpus)
    return dict(enumerate(corpus, start=-7))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 200),
    st.sampled_from([40, 80, 95, 100]),
    st.randoms(use_true_random=True),
)
def test_any_allocation_finds_candidate_at_threshold(overlap, threshold_pct, rng):
    max_diff = overlap * (100 - threshold_pct) // threshold_pct
    only_smaller = rng.randint(0, max_diff // 2)
    shingles = arrays.mix64(np.arange(overlap + max_diff) + rng.getrandbits(40))
    larger = shingles[only_smaller:]
    smaller = shingles[: overlap + only_smaller]
    probe, indexed = (
        Segments(
            ShingleSets(hashes, np.array([len(hashes)])),
            Similarity(percent=threshold_pct),
        )
        for hashes in (larger, smaller)
    )
    signatures = indexed.signatures[indexed.slot_is_resident]
    deletions = indexed.deletions[indexed.slot_is_resident[indexed.shingle_slot]]
    exact_match = np.isin(probe.signatures, signatures)
    near_match = np.isin(probe.signatures, deletions)
    near_match[probe.shingle_slot[np.isin(probe.deletions, signatures)]] = True
    allocation = probe.allocate(exact_match * 1.0, near_match * 1.0)
    assert (exact_match & (allocation >= 1) | near_match & (allocation == 2)).any()
    shared_slots = np.isin(
        probe.signatures[probe.slot_is_filled], indexed.signatures
    ).sum()
    assert shared_slots > max(probe.spare_slots()[0], indexed.spare_slots()[0])


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 55)], ids=str)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts, similarity):
    min_ids = {
        make_shingles(text, similarity.width): doc_id
        for doc_id, text in reversed(texts.items())
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_ids.items()}, similarity.percent
    )
    assert len(expected) > 100
    assert_same_rows(
        join.links(make_documents_df(spark, texts.items()), similarity, 5_000), expected
    )


def test_components_include_transitive_duplicates(spark, texts, monkeypatch):
    monkeypatch.setattr(screen, "SHINGLES_PER_BUCKET", 10_000)
    shingle_sets = {doc_id: make_shingles(text, 5) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for pair in brute_force_similar_pairs(shingle_sets, 80):
        min_id, max_id = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = {
            doc_id: min_id if label == max_id else label
            for doc_id, label in component_ids.items()
        }
    rows = [*texts.items(), (3, texts[3])]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    ]
    result = join.find_duplicate_components(
        make_documents_df(spark, [*rows, (None, texts[3])]), shingles_per_block=5_000
    )
    assert_same_rows(result, [*expected, (None, len(shingle_sets[3]), None)])


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_verify = join._verified
    base = generate_words(rng, 200)
    variants = [
        (n, " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 :]]))
        for n in range(3_000)
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(join, "_verified", verify_spy)
    result = join.find_duplicate_components(make_documents_df(spark, variants))
    assert_same_rows(result.groupBy("component_id").count(), [(0, len(variants))])
    assert sum(pair_counts) < 4 * len(variants)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1)
    expected = [
        (1, text),
        (4, generate_text(2)),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    docs = make_documents_df(
        spark, [*expected, (1, text), (2, text.upper()), (3, f"{text} more")]
    )
    result = join.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_duplicate_ids_are_resolved_independently_of_row_order(spark):
    rows = [(1, "pear"), (1, "apple"), (2, "fig"), (2, "plum"), (3, "lime"), (3, None)]
    docs = make_documents_df(spark, rows)
    result = join.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "text"), [(1, "apple"), (2, "fig"), (3, None)]
    )
