"""Tests for sequence packing: subset sum against brute force and lossless token ID round trips."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayline.llm import packing, queries
from quayline.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, WordEncoder
from tests.llm.support import make_documents_df, generate_text
from tests.support import get_physical_plan

FRAGMENTS = [
    *"aZ Σİ.,!'\t\n\x0b\x1c\xa0\u0301\0é山9",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
]


def vocabulary_path(name=queries.VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    return WordEncoder(vocabulary_path(), cached_words=20), Tokenizer.from_file(
        vocabulary_path()
    )


def make_pieces(lengths):
    return (
        packing.Piece(n, length, 0, np.arange(length))
        for n, length in enumerate(lengths)
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_word_encoder_matches_full_text_tokenization(encoders, texts):
    word_encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in word_encoder.encode(pa.array(texts, pa.string()))
    ] == expected


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_is_optimal_within_available_counts(length_counts, capacity):
    selected = packing.solve_subset_sum(length_counts.items(), capacity)
    choices = itertools.product(*(range(count + 1) for count in length_counts.values()))
    sums = (
        sum(length * count for length, count in zip(length_counts, counts))
        for counts in choices
    )
    best_sum = max(total for total in sums if total <= capacity)
    assert sum(length * count for length, count in selected.items()) == best_sum
    assert all(count <= length_counts[length] for length, count in selected.items())


@given(
    st.lists(st.integers(1, 150), max_size=60), st.integers(0, 3), st.integers(0, 500)
)
def test_sequence_padding_stays_within_limit(lengths, max_slack, pool_tokens):
    packed = packing.pack_sequences(make_pieces(lengths), 64, max_slack, pool_tokens)
    sizes = [sum(len(piece.ids) for piece in pieces) for pieces in packed]
    assert sum(sizes) == sum(lengths)
    assert all(
        size <= 64 and (size >= 64 - max_slack or size.bit_count() == 1)
        for size in sizes
    )


def test_packing_rarely_splits_documents():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 4096) for _ in range(5_000)]
    packed = list(packing.pack_sequences(make_pieces(lengths), 4096, 8, 2**20))
    assert sum(map(len, packed)) < 1.01 * len(lengths)


@pytest.mark.parametrize(
    ("encoder", "name"),
    [(WordEncoder, queries.VOCABULARY), (TextEncoder, "byte_bpe_50k.json")],
)
def test_every_token_is_packed_exactly_once(spark, encoder, name):
    texts = dict(
        enumerate(
            [
                None,
                "",
                generate_text("long", 9_000),
                *(generate_text(n, n) for n in range(80)),
            ]
        )
    )
    texts |= {None: "no id", 100: texts[50]}
    docs = make_documents_df(spark, texts.items())
    packed = packing.pack_documents(
        docs, encoder(vocabulary_path(name)), end_id=2, capacity=256
    )
    pieces = packed.collect()
    sequence_lengths = defaultdict(int)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert max(sequence_lengths.values()) == 256
    assert "Exchange" not in get_physical_plan(packed)


def test_packing_preserves_duplicate_rows(spark):
    packed = packing.pack_documents(
        make_documents_df(spark, [(1, "a")] * 6), queries.load_encoder(), 2
    )
    assert sum(piece.length for piece in packed.collect()) == 12
