"""Tests for secret scanning. All credentials are fake and grant no access."""

import random
import re

from quayline.llm import secret_scan
from tests.llm.support import make_documents_df
from tests.support import get_physical_plan

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUpKey/" * 3 + "0123456789"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def scan_texts(spark, texts):
    return dict(
        secret_scan.find_secrets(make_documents_df(spark, enumerate(texts))).collect()
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    fragments = [
        *"=: '\"\né\N{SHIP}",
        "Token",
        "secret",
        "API_KEY=",
        "AKIA",
        "0123456",
        "deadbeef",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    expected = {}
    for doc_id, text in enumerate(texts):
        spans = [
            (kind, *match.span(), True)
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        expected[doc_id] = sorted(spans, key=lambda span: span[1])
    assert {span[0] for spans in expected.values() for span in spans} == set(
        REFERENCE_RULES
    )
    assert {
        n: [s for s in spans if s.base] for n, spans in scan_texts(spark, texts).items()
    } == expected


def test_weak_matches_require_nearby_complementary_match(spark):
    max_gap = " " * secret_scan.MAX_LINK_DISTANCE
    cases = {
        "pwd=hunter2": [],
        FAKE_SECRET_KEY: [],
        "user=odile host=db.test": [],
        "user=odile\npwd=hunter2": ["user=odile", "pwd=hunter2"],
        "user=odile\n \npwd=hunter2": [],
        "user=odile\n[other]\npwd=hunter2": [],
        f"user=odile{max_gap}pwd=hunter2": ["user=odile", "pwd=hunter2"],
        f"user=odile{max_gap} pwd=hunter2": [],
        f"\N{SHIP} {FAKE_SECRET_KEY} {FAKE_ACCESS_KEY_ID}": [
            FAKE_SECRET_KEY,
            FAKE_ACCESS_KEY_ID,
        ],
        "postgres://db.test:5432 password=made-up-for-tests": [
            "postgres://db.test:5432",
            "password=made-up-for-tests",
        ],
        "login: odile password=${FROM_VAULT}": [],
        "\N{SHIP} postgres://odile:hunt%32@db.test:5432/x": [
            "odile",
            "hunt%32",
            "db.test:5432",
        ],
        "redis://:hunter2@cache.test": ["hunter2", "cache.test"],
        f"https://odile:{'0a' * 10}@git.test": ["odile", "0a" * 10, "git.test"],
        "postgres://odile:${FROM_VAULT}@db.test ssh://odile@git.test": [],
        "https://site.test:8080/@odile https://site.test:8080?to=odile@mail.test": [],
    }
    spans_by_doc = scan_texts(spark, cases)
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            text[span.start : span.end] for span in spans_by_doc[doc_id]
        ] == expected


def test_handles_edge_case_rows_and_text_with_many_credentials(spark):
    credential_dump = "user=odile pwd=hunter2\n" * 10_000
    rows = [
        (1, None),
        (2, ""),
        (3, credential_dump),
        (4, "clean"),
        *[(4, FAKE_ACCESS_KEY_ID), (None, FAKE_ACCESS_KEY_ID)] * 2,
    ]
    result = secret_scan.find_secrets(make_documents_df(spark, rows))
    counts = sorted((row.doc_id or 0, len(row.spans)) for row in result.collect())
    assert counts == [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 20_000),
        (4, 0),
        (4, 1),
        (4, 1),
    ]
    assert not re.search("Python|Arrow|NestedLoop", get_physical_plan(result))
