"""Tests for language profiles against a reference implementation and on edge cases."""

from collections import Counter

import numpy as np
import pytest

from quayline.llm import language
from tests.llm.support import make_documents_df, generate_text, table
from tests.support import assert_same_rows

SYLLABLES = {"el": "κα λο μη νυ πε", "fi": "kä lö mi nu pe", "ja": "か ろ み ぬ 山 川"}


def make_examples_df(spark, rows):
    return table(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(n, syllables=SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(5)
    ]
    edge_cases = [(None, "ignored"), ("fi", None), ("digits", "123")]
    return language.fit(make_examples_df(spark, rows + edge_cases))


def reference_profile(text):
    normalized = "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
    trigrams = Counter(
        normalized[i : i + 3] for i in range(len(text)) if normalized[i + 1] != " "
    )
    profile = np.zeros(language.DIMENSIONS)
    for trigram, count in trigrams.items():
        a, b, c = language.letter_vectors(
            np.array(list(map(ord, trigram))), language.DIMENSIONS
        )
        profile += float(round(4 * count**0.5)) * np.roll(a, 2) * np.roll(b, 1) * c
    return profile / np.linalg.norm(profile)


def predict_languages(spark, profiles, texts):
    docs = make_documents_df(spark, enumerate(texts))
    return docs.select("doc_id", profiles.predict("text").alias("p")).select(
        "doc_id", "p.*"
    )


def test_scores_match_cosine_similarity_of_trigram_profiles(spark, profiles):
    texts = [
        generate_text("unseen", 12, syllables=syllables).title()
        for syllables in SYLLABLES.values()
    ]
    expected = []
    for doc_id, (lang, syllables) in enumerate(SYLLABLES.items()):
        training_text = " ".join(
            generate_text(n, syllables=syllables) for n in range(5)
        )
        cosine = reference_profile(training_text) @ reference_profile(texts[doc_id])
        expected.append((doc_id, lang, float(cosine)))
    assert_same_rows(predict_languages(spark, profiles, texts), expected)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, profiles):
    long_text = generate_text(1, 30, syllables=SYLLABLES["fi"]) + generate_text(
        2, 60_000, syllables=SYLLABLES["el"]
    )
    result = predict_languages(
        spark, profiles, [None, "", "12 ?!", long_text, long_text]
    ).drop("score")
    assert_same_rows(result, enumerate(["und", "und", "und", "el", "el"]))


def test_ties_are_broken_alphabetically(spark):
    tied_profiles = language.fit(
        make_examples_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert_same_rows(
        predict_languages(spark, tied_profiles, ["Same, words"]), [(0, "a", 1.0)]
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_profiles = language.fit(make_examples_df(spark, []))
    assert_same_rows(
        predict_languages(spark, empty_profiles, ["words"]), [(0, "und", 0.0)]
    )
