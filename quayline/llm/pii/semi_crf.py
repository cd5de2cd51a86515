"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation splits a sequence into bounded-length entities and single non-entity tokens. Its
score is the sum of each entity's feature weights for its label and the label transition weights.
Label 0 (`OUTSIDE`) marks non-entity tokens and has no features.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quayline.llm import arrays

OUTSIDE = 0

_IMPOSSIBLE = -1e9
_EPOCHS = 4
_SEQUENCES_PER_STEP = 48
_LEARNING_RATE = 0.6


class Segments(NamedTuple):
    """Candidate entities: start token index, length, feature indices and gold label."""

    first: np.ndarray
    length: np.ndarray
    features: np.ndarray
    label: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with `weights` (feature x label) and `transitions` (label x next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def viable(
        self, starts: np.ndarray, length: int, features: np.ndarray
    ) -> list[tuple]:
        """Return (end, start, label, gain) for entities that could be in an optimal segmentation.

        The gain is the entity's score relative to labelling its tokens `OUTSIDE`. Entities that
        cannot beat `OUTSIDE` even with the best incoming and outgoing transitions are pruned.
        """
        transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_incoming = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
        max_outgoing = (transitions - transitions[OUTSIDE]).max(axis=1)
        gains = (
            self.scores(features) - (length - 1) * self.transitions[OUTSIDE, OUTSIDE]
        )
        gains[:, OUTSIDE] = _IMPOSSIBLE
        segment, label = np.nonzero(gains + max_incoming + max_outgoing > 0)
        candidates = (
            starts[segment] + length,
            starts[segment],
            label,
            gains[segment, label],
        )
        return list(zip(*(column.tolist() for column in candidates)))

    def decode(self, entities: list[tuple]) -> list[tuple[int, int, int]]:
        """Return (start, end, label) for each entity in the best segmentation.

        Runs Viterbi decoding over the candidates from `viable`, visiting only boundaries where an
        entity starts or ends. Each path is stored as a score and a linked list of entities.
        """
        transitions = (self.transitions - self.transitions[OUTSIDE, OUTSIDE]).tolist()
        entities_by_start = defaultdict(list)
        paths_by_end = defaultdict(dict)
        for end, start, label, gain in entities:
            entities_by_start[start].append((end, label, gain))
        outside_path = (0.0, None)
        for boundary in sorted({pos for entity in entities for pos in entity[:2]}):
            paths = {OUTSIDE: outside_path, **paths_by_end.pop(boundary, {})}

            def get_best_path(label: int) -> tuple:
                prev = max(
                    paths, key=lambda prev: paths[prev][0] + transitions[prev][label]
                )
                return paths[prev][0] + transitions[prev][label], paths[prev][1]

            for end, label, gain in entities_by_start[boundary]:
                score, backpointer = get_best_path(label)
                if (
                    label not in paths_by_end[end]
                    or score + gain > paths_by_end[end][label][0]
                ):
                    paths_by_end[end][label] = (
                        score + gain,
                        ((boundary, end, label), backpointer),
                    )
            outside_path = get_best_path(OUTSIDE)
        decoded, backpointer = [], outside_path[1]
        while backpointer:
            entity, backpointer = backpointer
            decoded.append(entity)
        return decoded[::-1]


def fit(
    segments: Segments, offsets: np.ndarray, n_features: int, n_labels: int
) -> SemiCrf:
    """Maximise the likelihood of the gold segmentations with AdaGrad.

    Sequence i spans tokens `offsets[i]` to `offsets[i + 1]`; its last token must be `OUTSIDE`.
    """
    model = SemiCrf(
        np.zeros((n_features, n_labels), np.float32), np.zeros((n_labels, n_labels))
    )
    weight_sq_sum = np.full_like(model.weights, 0.1)
    trans_sq_sum = np.ones((n_labels, n_labels))
    seq_lengths = np.diff(offsets)
    seq_ids = np.searchsorted(offsets, segments.first, "right") - 1
    length_ranks = seq_lengths.argsort(kind="stable").argsort()
    batch_ids, batch_rows = np.divmod(length_ranks, _SEQUENCES_PER_STEP)
    rng = np.random.default_rng(0)
    for batch_id in np.concatenate(
        [rng.permutation(np.unique(batch_ids)) for _ in range(_EPOCHS)]
    ):
        segment_ids = np.flatnonzero(batch_ids[seq_ids] == batch_id)
        batch = Segments(*(column[segment_ids] for column in segments))
        batch = batch._replace(first=batch.first - offsets[seq_ids[segment_ids]])
        segment_grad, trans_grad = gradients(
            model,
            batch,
            batch_rows[seq_ids[segment_ids]],
            np.sort(seq_lengths[batch_ids == batch_id]),
        )
        features, inverse = np.unique(batch.features.ravel(), return_inverse=True)
        feature_grads = np.repeat(segment_grad.T, batch.features.shape[1], axis=1)
        weight_grad = np.column_stack(
            [np.bincount(inverse, values) for values in feature_grads]
        )
        weight_sq_sum[features] += weight_grad**2
        model.weights[features] += (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_sum[features])
        )
        trans_sq_sum += trans_grad**2
        model.transitions[...] += _LEARNING_RATE * trans_grad / np.sqrt(trans_sq_sum)
    return model


def gradients(
    model: SemiCrf, segments: Segments, seq_ids: np.ndarray, seq_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected counts for segment labels and for transitions.

    `seq_ids` maps each segment to its sequence, and `segments.first` is relative to that sequence.
    Expected counts come from the forward-backward algorithm, vectorised across sequences.
    """
    batch_size = len(seq_lengths)
    n_tokens = seq_lengths.max()
    n_labels = len(model.transitions)
    max_span = segments.length.max(initial=1)
    scores = np.full((batch_size, n_tokens, max_span, n_labels), _IMPOSSIBLE)
    segment_indices = seq_ids, segments.first, segments.length - 1
    scores[segment_indices] = model.scores(segments.features)
    scores[..., OUTSIDE] = _IMPOSSIBLE
    scores[:, :, 0, OUTSIDE] = np.where(
        np.arange(n_tokens) < seq_lengths[:, None], 0, _IMPOSSIBLE
    )

    # Forward (alpha) and backward (beta) log scores at each boundary. The `_in` variants are taken
    # after the transition into the next segment, so `alpha_in` includes it and `beta_in` does not.
    alpha, alpha_in, beta_in, beta = np.full(
        (4, batch_size, n_tokens + max_span + 1, n_labels), _IMPOSSIBLE
    )
    alpha[:, 0, OUTSIDE] = 0
    for t in range(n_tokens):
        alpha_in[:, t] = _logsumexp(alpha[:, t, :, None] + model.transitions, axis=1)
        lengths = np.arange(min(max_span, t + 1))
        alpha[:, t + 1] = _logsumexp(
            alpha_in[:, t - lengths] + scores[:, t - lengths, lengths], 1
        )
    for t in reversed(range(n_tokens)):
        beta[seq_lengths == t + 1, t + 1] = 0
        beta_in[:, t] = _logsumexp(
            scores[:, t] + beta[:, t + 1 : t + 1 + max_span], axis=1
        )
        beta[:, t] = _logsumexp(model.transitions + beta_in[:, t, None], axis=2)
    log_z = beta[:, 0, OUTSIDE]

    context_scores = (
        alpha_in[seq_ids, segments.first]
        + beta[seq_ids, segments.first + segments.length]
    )
    marginals = np.exp(context_scores + scores[segment_indices] - log_z[seq_ids, None])
    segment_grad = np.eye(n_labels)[segments.label] - marginals
    segment_grad[:, OUTSIDE] = 0
    boundary_scores = (alpha - log_z[:, None, None])[:, :n_tokens, :, None] + beta_in[
        :, :n_tokens, None
    ]
    expected_counts = np.exp(boundary_scores + model.transitions).sum(axis=(0, 1))
    return (
        segment_grad,
        _count_true_transitions(segments, seq_ids, seq_lengths, n_labels)
        - expected_counts,
    )


def _count_true_transitions(
    segments: Segments, seq_ids: np.ndarray, seq_lengths: np.ndarray, n_labels: int
) -> np.ndarray:
    """Count the label transitions in the gold segmentations."""
    is_entity = segments.label != OUTSIDE
    starts = (arrays.bounds(seq_lengths)[seq_ids] + segments.first)[is_entity]
    labels = np.full(seq_lengths.sum(), OUTSIDE)
    labels[starts] = segments.label[is_entity]
    labels = np.delete(
        labels, arrays.concat_ranges(starts + 1, segments.length[is_entity] - 1)
    )
    counts = np.zeros((n_labels, n_labels))
    np.add.at(counts, (np.append(OUTSIDE, labels[:-1]), labels), 1)
    return counts


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    maxima = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp((values - maxima).clip(min=-50)).sum(axis=axis)
    ) + maxima.squeeze(axis)
