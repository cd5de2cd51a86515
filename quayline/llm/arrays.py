"""NumPy helpers for hashing and for flat arrays of contiguous groups."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to unsigned 64-bit hashes using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays into element-wise hashes. Argument order matters."""
    hashes = mix64(first)
    for values in others:
        hashes = mix64(hashes + values.astype(np.uint64, copy=False))
    return hashes


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values, indexed by its start position."""
    num_windows = max(len(values) - window_size + 1, 0)
    return combine(
        *(values[offset : offset + num_windows] for offset in range(window_size))
    )


def bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of the hashes followed by the total, modulo 2**64."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=sums[1:])
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a boolean mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the positive-class log odds, smoothed to stay finite; 0 if `labels` is empty."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
