"""Build shingle sets from text: hashed sets for indexing and exact sets for verification.

Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the
shingle width produces a single shingle of all its words. A text with no words produces none.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayline.llm import arrays, texts

PARITY_WORDS = 8


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text in a batch, concatenated in row order."""

    hashes: np.ndarray
    sizes: np.ndarray

    def fingerprints(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        sums = arrays.prefix_sums(arrays.mix64(self.hashes + np.uint64(seed)))
        return np.diff(sums[arrays.bounds(self.sizes)]).view(np.int64)

    def parities(self) -> np.ndarray:
        """Return a 512-bit parity bitmap per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets'
        symmetric difference.
        """
        bitmaps = np.zeros((len(self.sizes), PARITY_WORDS), np.uint64)
        word_indices = ((self.hashes >> 6) % PARITY_WORDS).astype(np.int64)
        np.bitwise_xor.at(
            bitmaps,
            (arrays.group_indices(self.sizes), word_indices),
            1 << (self.hashes & 63),
        )
        return bitmaps


def hash_shingle_sets(batch: pa.Array, width: int) -> ShingleSets:
    """Return the hashed shingle set of each text. The batch must not be empty."""
    chunk_sets = [_hash_chunk(chunk, width) for _, chunk in texts.iter_chunks(batch)]
    return ShingleSets(*map(np.concatenate, zip(*chunk_sets)))


def exact_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def _encode_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def _hash_chunk(chunk: texts.Chunk, width: int) -> ShingleSets:
    words = texts.Words(chunk, _encode_character)
    # Zero-pad each text so that one with fewer than `width` words still forms a shingle.
    offsets = arrays.bounds(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = arrays.rolling_hashes(padded, width)[
        arrays.concat_ranges(offsets[:-1], shingle_counts)
    ]
    for start, end in pairwise(arrays.bounds(shingle_counts).tolist()):
        hashes[start:end].sort()
    rows = arrays.group_indices(shingle_counts)
    distinct_mask = arrays.changes(rows, hashes)
    return ShingleSets(
        hashes[distinct_mask], np.bincount(rows[distinct_mask], minlength=len(chunk))
    )
