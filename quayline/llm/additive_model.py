"""Generalized additive model (GAM) with pairwise interactions for binary classification.

The log odds are a sum of table lookups: one table per feature and one per selected feature pair.
Tables are trained by cyclic gradient boosting, which updates each in turn with a small step from a
shallow tree fitted to the residuals. Pairs are ranked by the gain on the residuals from one split
on each feature (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with
pairwise interactions", 2013).
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from quayline.llm.arrays import prior_log_odds, sigmoid

# L2 regularization added to each leaf's Hessian sum to damp updates for leaves with few examples.
_SHRINKAGE = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for boosting the main effects and then the pairwise interactions.

    Boosting uses learning rate `rate` and stops early once a cycle improves the mean log loss by
    less than `tolerance`.
    """

    tolerance: float = 2e-5
    max_cycles: int = 500
    rate: float = 0.1
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup `table` over one or two binned `features`, with upper bin boundaries in `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(e, matrix[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        total = np.full(len(matrix), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(matrix))
        return total


def fit(
    matrix: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit on one feature row per label. The model is intercept-only unless both classes occur."""
    intercept = prior_log_odds(labels)
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])

    def init_terms(order: int, num_bins: int) -> list[Term]:
        edges = [_bin_edges(values, num_bins) for values in matrix.T]
        return [
            Term(
                features,
                tuple(edges[f] for f in features),
                np.zeros([len(edges[f]) + 1 for f in features]),
            )
            for features in combinations(range(matrix.shape[1]), order)
        ]

    def score_interaction(pair: Term) -> float:
        return _find_best_splits(
            _build_histogram(pair, pair.cells(matrix), labels, log_odds)
        )[0]

    log_odds = np.full(len(labels), intercept)
    main_effects = init_terms(1, config.bins)
    _boost(main_effects, matrix, labels, log_odds, config, depth=2)
    interactions = sorted(
        init_terms(2, config.pair_bins), key=score_interaction, reverse=True
    )[: config.pairs]
    _boost(interactions, matrix, labels, log_odds, config, depth=1)
    return AdditiveModel(intercept, main_effects + interactions)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, each midway between adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    matrix: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
    depth: int,
) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    cells_by_term = [term.cells(matrix) for term in terms]
    loss = np.inf
    for _ in range(config.max_cycles):
        for term, cells in zip(terms, cells_by_term):
            step = config.rate * _fit_tree(
                _build_histogram(term, cells, labels, log_odds), depth
            )
            term.table[...] += step
            log_odds += step.take(cells)
        loss, previous_loss = np.logaddexp(0, (1 - 2 * labels) * log_odds).mean(), loss
        if previous_loss - loss < config.tolerance:
            return


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the per-cell sums of residuals and Hessians, stacked along the first axis."""
    probs = sigmoid(log_odds)
    weights = labels - probs, probs * (1 - probs)
    sums = [np.bincount(cells, values, term.table.size) for values in weights]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree that splits every axis once per level and return each cell's Newton step."""
    shape = histogram.shape[1:]
    if depth == 0 or min(shape) < 2:
        return np.full(shape, histogram[0].sum() / (histogram[1].sum() + _SHRINKAGE))
    steps = np.empty(shape)
    for leaf in product(
        *(
            (slice(split), slice(split, None))
            for split in _find_best_splits(histogram)[1]
        )
    ):
        steps[leaf] = _fit_tree(histogram[:, *leaf], depth - 1)
    return steps


def _find_best_splits(histogram: np.ndarray) -> tuple[float, list[int]]:
    """Return the maximum gain from one split per axis, and the first bin after each split."""
    leaves = [histogram]
    for axis in range(1, histogram.ndim):
        cumulative_sums = [np.split(leaf.cumsum(axis), [-1], axis) for leaf in leaves]
        leaves = [
            child for left, total in cumulative_sums for child in (left, total - left)
        ]
    gains = sum(residual**2 / (hessian + _SHRINKAGE) for residual, hessian in leaves)
    return float(gains.max()), [
        split + 1 for split in np.unravel_index(gains.argmax(), gains.shape)
    ]
