"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayline.llm.pii import detector, examples, patterns, semi_crf
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *"a_@.-+ (1",
    "b.c",
    "25",
    "256",
    "007.",
    "1.2.",
    "4111 1111 ",
    "1111 1111",
    "+1 555",
]


@pytest.fixture(scope="module")
def model(spark):
    corpus = (
        f"{generate_text(n, 5)}. {generate_text(-n, 5).capitalize()},\n{generate_text(n, 3)}"
        for n in range(500)
    )
    return detector.fit(
        examples.generate_examples(make_documents_df(spark, enumerate(corpus)))
    )


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            str(d * (1 + pos % 2))
            for pos, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(extract_digits("".join(luhn_terms))) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    for kind, (pattern, is_valid) in rules.items():
        matches = re.finditer(pattern, text)
        yield from ((kind, *match.span()) for match in matches if is_valid(match[0]))


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(patterns.find_base_spans(text)) == list(reference_spans(text))


def enumerate_labellings(segments, num_tokens, start=0):
    """Yield every labelling of the tokens from `start` as a list of (segment index or None, label)."""
    if start == num_tokens:
        yield []
        return
    steps = [(None, 0, 1)] + [
        (segment_idx, label, segments.length[segment_idx])
        for segment_idx in np.flatnonzero(segments.first == start)
        for label in (1, 2)
    ]
    for segment_idx, label, length in steps:
        yield from (
            [(segment_idx, label), *rest]
            for rest in enumerate_labellings(segments, num_tokens, start + length)
        )


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_gradients_match_brute_force(seed):
    rng, num_tokens = np.random.default_rng(seed), 6
    starts, lengths = np.array(
        [(start, n) for n in (1, 2, 3) for start in range(num_tokens - n)]
    ).T
    gold_labels = np.where((starts == 1) & (lengths == 2), 2, 0)
    segments = semi_crf.Segments(
        starts, lengths, np.arange(len(starts))[:, None], gold_labels
    )
    crf = semi_crf.SemiCrf(
        rng.normal(-1, 2, (len(starts), 3)), rng.normal(0, 1, (3, 3))
    )

    paths = list(enumerate_labellings(segments, num_tokens))
    segment_counts = np.zeros((len(paths), len(starts), 3))
    transition_counts = np.zeros((len(paths), 3, 3))
    for path_idx, path in enumerate(paths):
        for (_, prev_label), (segment_idx, label) in zip([(None, 0), *path], path):
            transition_counts[path_idx, prev_label, label] += 1
            if label:
                segment_counts[path_idx, segment_idx, label] = 1
    scores = (segment_counts * crf.weights).sum(axis=(1, 2)) + (
        transition_counts * crf.transitions
    ).sum(axis=(1, 2))

    candidates = [
        entity
        for n in (1, 2, 3)
        for entity in crf.viable(
            starts[lengths == n], n, segments.features[lengths == n]
        )
    ]
    best_spans = [
        (starts[n], starts[n] + lengths[n], label)
        for n, label in paths[scores.argmax()]
        if label
    ]
    assert crf.decode(candidates) == best_spans

    is_gold_path = (segment_counts.argmax(axis=2) == gold_labels).all(axis=1)
    residuals = is_gold_path - np.exp(scores) / np.exp(scores).sum()
    segment_grads, transition_grads = semi_crf.gradients(
        crf, segments, 0 * starts, np.array([num_tokens])
    )
    assert segment_grads == pytest.approx(
        np.tensordot(residuals, segment_counts, 1), abs=1e-9
    )
    assert transition_grads == pytest.approx(
        np.tensordot(residuals, transition_counts, 1), abs=1e-9
    )


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        ("person", "We asked Mrs. «Odile Varnhagen» about the ship."),
        ("person", "Yesterday Dr «Quillfeather» left early."),
        ("address", "Send it to «418 Marlowe Avenue» by noon."),
        ("phone", "You can reach us on «(212) 555-0147» after lunch."),
        ("birth_date", "The pilot was born on «14 March 1971» near the coast."),
        ("id_number", "The form gives SSN: «000-12-3456» twice."),
        ("email", "Write to «odile at example dot com» for more."),
        ("password", "She logged in with password=«0badc0ffee0ddf00d1» and left."),
        ("card", "Mistyped as «4111 1111 1111 1112» it was refused."),
    ],
)
def test_model_detects_entities_missed_by_patterns(model, kind, text):
    prefix, entity, suffix = re.split("[«»]", text)
    (spans,) = model.find([prefix + entity + suffix])
    assert spans == [(kind, len(prefix), len(prefix + entity), False)]


def test_non_pii_numbers_are_not_flagged(model):
    texts = [
        "Released under the Example Public License, version 3.",
        "The port handled 1,250.50 tonnes on 12 March 2021, up 14% from 2019-2020.",
        "See Table 12 and pages 140-162 of Volume 2. The name of the ship is lost.",
        'Build 4.12.7 has checksum = "04dbebab91ab85687d33eeaaf9ac699e" since 10:45.',
    ]
    assert model.find(texts) == [[]] * len(texts)


def test_detects_held_out_entities_with_correct_kinds_and_offsets(model):
    held_out = [
        examples._build_example(seed, generate_text(seed))
        for seed in range(10**6, 10**6 + 1_000)
    ]
    expected = {
        (n, *span.values())
        for n, example in enumerate(held_out)
        for span in example["spans"]
    }
    predicted = model.find([example["text"] for example in held_out])
    predicted = {(n, *span[:3]) for n, spans in enumerate(predicted) for span in spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redacts_full_text_and_leaves_clean_text_unchanged(spark, model):
    long_text = "x" * 300_000 + " 7" * 20_000
    cases = {
        None: None,
        "": "",
        "\N{SHIP} a@b.example, 10.0.0.1": "\N{SHIP} [EMAIL], [IP]",
        "1.2.3.4@b.example": "[EMAIL]",
        f"{long_text} a@b.example": f"{long_text} [EMAIL]",
    }
    docs = make_documents_df(spark, [(None, text) for text in cases] * 2)
    assert_same_rows(
        docs.select(model.redact("text")), [(text,) for text in cases.values()] * 2
    )
    spans = dict(docs.select("text", model.spans("text")).collect())
    assert spans[None] == spans[""] == []
    assert spans["1.2.3.4@b.example"] == [("email", 0, 17, True), ("ip", 0, 7, True)]
    assert spans["\N{SHIP} a@b.example, 10.0.0.1"][0] == ("email", 2, 13, True)


def test_empty_training_set_yields_only_pattern_matches(spark):
    empty_model = detector.fit(
        examples.generate_examples(make_documents_df(spark, []), count=0)
    )
    assert empty_model.find(["Mr Smith, 1.2.3.4"]) == [[("ip", 10, 17, True)]]
