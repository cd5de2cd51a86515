"""Quality and toxicity models on held-out texts. The abusive words are made up for the tests."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from quayline.llm import additive_model, classifier_chain, quality, toxicity
from quayline.llm.classifier_chain import SparseFeatures
from tests.llm.support import make_documents_df, generate_text, table
from tests.support import assert_same_rows


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (6_000, 4)) * [1, 1, 1, 0]
    labels = (features[:, 0] * features[:, 2] > 0).astype(float)
    accuracy = {}
    for num_pairs in (0, 1):
        config = additive_model.BoostingConfig(pairs=num_pairs)
        model = additive_model.fit(features[:4_000], labels[:4_000], config)
        accuracy[num_pairs] = np.mean(
            (model.log_odds(features[4_000:]) > 0) == labels[4_000:]
        )
    assert model.terms[-1].features == (0, 2)
    assert accuracy[0] < 0.6 < 0.95 < accuracy[1]


def test_additive_model_fits_non_monotonic_function():
    rng = np.random.default_rng(1)
    features = rng.uniform(0, 6, (20_000, 1))
    true_logits = 2 * np.sin(2 * features[:, 0])
    model = additive_model.fit(
        features, (rng.logistic(size=len(true_logits)) < true_logits).astype(float)
    )
    assert np.abs(model.log_odds(features) - true_logits).mean() < 0.2


def test_quality_features_match_worked_example():
    batch = pa.array([None, "Go go go go #1.\n\ngo go go go #1.\nend", ""])
    null_features, text_features, empty_features = quality.extract_features(batch)
    assert not null_features.any() and not empty_features.any()
    assert dict(zip(quality.FEATURE_NAMES, text_features)) == pytest.approx(
        {
            "words": 11,
            "word_length": 25 / 11,
            "short_words": 1,
            "long_words": 0,
            "small_letters": 18 / 36,
            "capitals": 1 / 36,
            "digits": 2 / 36,
            "punctuation": 2 / 36,
            "symbols": 2 / 36,
            "words_with_symbols": 2 / 11,
            "distinct_words": 3 / 11,
            "commonest_word": 8 / 11,
            "doubled_words": 6 / 11,
            "repeated_trigrams": 4 / 11,
            "words_per_line": 11 / 3,
            "repeated_lines": 1 / 3,
            "finished_lines": 2 / 3,
        }
    )


def test_quality_filter_detects_junk_anywhere_in_document(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:20] * 30,
    ]
    transforms = [str, str, str, *corruptions]
    rows = [(n, transforms[n % 6](generate_text(n, 20 + n % 97))) for n in range(600)]
    label_rows = [(n, int(n % 6 < 3)) for n in range(400)]
    labels = table(spark, label_rows, doc_id="int64", quality="int32")
    docs = make_documents_df(
        spark, [*rows, (605, generate_text(0, 500) + " $$$ BUY" * 40_000)]
    )
    filtered_df = quality.fit(docs, labels, max_examples=300).keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n in range(600) if n % 6 < 3]
    )


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, None)], 0.75)])
def test_quality_score_is_constant_without_both_classes(spark, marks, score):
    docs = make_documents_df(spark, [(1, None), (2, ""), (None, "text")])
    model = quality.fit(docs, table(spark, marks, doc_id="int64", quality="int32"))
    assert_same_rows(docs.select(model.score("text")), [(score,)] * 3)


def test_chain_weights_earlier_classifier_by_out_of_fold_performance():
    count = 900
    labels = (
        np.repeat((np.random.default_rng(0).random(count) < 0.3)[:, None], 2, axis=1)
        * 1.0
    )
    positives = np.flatnonzero(labels[:, 0])
    folds = np.arange(count) % 3

    def fit_chain_weight(columns):
        chain = classifier_chain.fit(
            SparseFeatures(positives, columns, (count, 30)), labels, folds
        )
        return chain[1].earlier_weights[0]

    # In the second case each feature occurs in only one fold, so it cannot predict the others.
    assert (
        fit_chain_weight(positives // 3 % 30)
        > 3
        > 0.5
        > fit_chain_weight(positives % 30)
    )


def test_toxicity_model_generalises_to_unseen_texts_and_word_forms(spark):
    rng = random.Random(2)

    def make_text(doc_id, suffixes, length=40):
        stems = itertools.compress(["grubb", "smyth"], get_labels(doc_id))
        return " ".join(
            [
                generate_text(doc_id, length),
                *(stem + rng.choice(suffixes) for stem in stems),
            ]
        )

    def get_labels(doc_id):
        return doc_id % 5 == 0, doc_id % 7 == 0

    train_rows = [(n, make_text(n, ["er", "ing", "ed", "o"])) for n in range(700)]
    label_rows = [(n, *get_labels(n), any(get_labels(n))) for n in range(700)] + [
        (1, None, True, True)
    ]
    labels = table(
        spark, label_rows, doc_id="int64", insult="bool", threat="bool", toxic="bool"
    )
    categories = ["insult", "threat", "toxic"]
    model = toxicity.fit(
        make_documents_df(spark, train_rows * 2),
        labels,
        categories,
        seeds={"mild": "grubbo"},
    )
    assert model.categories == ("mild", *categories)

    test_rows = [(n, make_text(n, ["ish"]).upper()) for n in range(700, 800)]
    test_rows += [
        (801, None),
        (802, ""),
        *((n, make_text(n, ["y"], 60_000)) for n in (803, 805)),
    ]
    test_rows += [(806, "grubbenstone smythologically")]
    scored_rows = (
        make_documents_df(spark, test_rows)
        .select("doc_id", model.probabilities("text"))
        .collect()
    )
    predictions = [
        (n, *(probs[name] > 0.5 for name in categories)) for n, probs in scored_rows
    ]
    assert_same_rows(
        predictions, [(n, *get_labels(n), any(get_labels(n))) for n, _ in test_rows]
    )
