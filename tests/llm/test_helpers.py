"""Tests for text chunking, filtering and sampling by ID, and connected components."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayline.llm import texts
from quayline.llm.components import connected_components
from quayline.llm.selection import bounded_sample, labelled_sample, split_by_ids
from tests.llm.support import make_documents_df, table
from tests.support import assert_same_rows


@given(st.lists(st.none() | st.text("aA b\né\N{SHIP}1", max_size=12), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    tokens, hashes = [], []
    for rows, chunk in texts.iter_chunks(pa.array(batch, pa.string()), max_bytes=16):
        words = texts.Words(chunk, texts.alphanumeric)
        expected = [
            (text or "").replace("\N{SHIP}", " ").lower().split()
            for text in batch[rows]
        ]
        assert words.counts.tolist() == list(map(len, expected))
        tokens += itertools.chain(*expected)
        hashes += words.hashes().tolist()
    assert len({*tokens}) == len({*hashes}) == len({*zip(tokens, hashes)})


def test_invalid_utf8_bytes_are_replaced():
    assert texts.to_strings(pa.array([b"a\xff", None]).view(pa.string())) == [
        "a\ufffd",
        "",
    ]


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-5_000, 5_000).toDF("doc_id")
    candidates_df, unmatched_df = split_by_ids(df, df.where("doc_id % 10 = 0"))
    assert unmatched_df.where("doc_id % 10 = 0").count() == 0
    assert 10_000 - unmatched_df.count() == candidates_df.count() < 1_010


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    expected_df, actual_df = (
        bounded_sample(spark.range(0, 5_000, 1, n).toDF("doc_id"), 100) for n in (1, 7)
    )
    assert expected_df.count() == 100
    assert_same_rows(actual_df, expected_df.collect())


def test_labelled_sample_deduplicates_by_id(spark):
    docs = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)]
    labels = table(spark, label_rows, doc_id="int64", label="int32")
    assert_same_rows(labelled_sample(docs, labels, 10), [(1, "a", 1), (2, None, 0)])


@pytest.mark.parametrize("edges_per_task", [20, 1_000])
def test_connected_components_of_chain_and_star_graphs(spark, set_conf, edges_per_task):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_task})
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((599, leaf) for leaf in range(500, 599)),
        (700, 700),
    ]
    actual_df = connected_components(
        table(spark, edges * 2, first="int64", second="int64"), edges_per_task
    )
    components = [chain, range(500, 600), [700]]
    assert_same_rows(
        actual_df, [(node, min(nodes)) for nodes in components for node in nodes]
    )
