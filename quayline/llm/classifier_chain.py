"""Classifier chain over sparse binary features, with one logistic regression per category.

Each classifier also takes the probabilities from earlier classifiers as input (Read, Pfahringer,
Holmes and Frank, "Classifier chains for multi-label classification", 2011). Training uses
out-of-fold predictions, so each classifier learns how reliable the earlier ones are on unseen text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quayline.llm.arrays import prior_log_odds, sigmoid

FOLDS = 3

_STEPS = 120
_LEARNING_RATE = 0.4
# In units of one example's loss: a feature gets a nonzero weight only if it reduces the loss by
# more than this.
_L1_PENALTY = 1.0
_L2_PENALTY = 0.02


class SparseFeatures(NamedTuple):
    """Sparse binary matrix in COO format, with a row per example and a column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights.take(self.columns), self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values.take(self.rows), self.shape[1])


@dataclass(frozen=True)
class BinaryClassifier:
    bias: float
    earlier_weights: np.ndarray
    cue_weights: np.ndarray

    def predict(
        self, features: SparseFeatures, earlier_probs: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            self.bias
            + earlier_probs @ self.earlier_weights
            + features.times(self.cue_weights)
        )


def predict(chain: list[BinaryClassifier], features: SparseFeatures) -> np.ndarray:
    """Predict probabilities, with one row per example and one column per category."""
    probs = np.zeros((features.shape[0], len(chain)))
    for index, classifier in enumerate(chain):
        probs[:, index] = classifier.predict(features, probs[:, :index])
    return probs


def fit(
    features: SparseFeatures, labels: np.ndarray, folds: np.ndarray
) -> list[BinaryClassifier]:
    """Fit one classifier per column of `labels`, given each example's fold assignment."""
    chain = []
    out_of_fold_probs = np.zeros(labels.shape)
    for index, targets in enumerate(labels.T):
        earlier_probs = out_of_fold_probs[:, :index]
        chain.append(
            _fit_classifier(
                features, earlier_probs, targets, np.ones(len(targets), bool)
            )
        )
        for fold in np.unique(folds) if index + 1 < labels.shape[1] else ():
            classifier = _fit_classifier(
                features, earlier_probs, targets, folds != fold
            )
            out_of_fold_probs[folds == fold, index] = classifier.predict(
                features, earlier_probs
            )[folds == fold]
    return chain


def _fit_classifier(
    features: SparseFeatures,
    earlier_probs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> BinaryClassifier:
    """Minimize the regularized log loss over the examples in `train_mask` using Adam.

    Feature weights are constrained to be non-negative, so no amount of benign text can cancel out
    a positive signal.
    """
    feature_offset = 1 + earlier_probs.shape[1]
    weights = np.zeros(feature_offset + features.shape[1])
    weights[0] = prior_log_odds(labels[train_mask])
    first_moment, second_moment = np.zeros((2, len(weights)))

    def build_classifier() -> BinaryClassifier:
        return BinaryClassifier(
            float(weights[0]), weights[1:feature_offset], weights[feature_offset:]
        )

    for step in range(1, _STEPS + 1) if labels[train_mask].any() else ():
        errors = (
            build_classifier().predict(features, earlier_probs) - labels
        ) * train_mask
        feature_gradient = features.transposed_times(errors) + _L1_PENALTY
        gradient = np.concatenate(
            [[errors.sum()], errors @ earlier_probs, feature_gradient]
        )
        gradient[1:] += _L2_PENALTY * weights[1:]
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9
        weights -= (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * first_moment
            / (1 - 0.8**step)
            / scale
        )
        weights[feature_offset:] = weights[feature_offset:].clip(min=0)
    return build_classifier()
