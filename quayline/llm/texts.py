"""Convert Arrow string batches to code point arrays, in small chunks that never split a text."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayline.llm import arrays

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 128 * 1024


def slice_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with at most `max_bytes` of text. An oversized text gets its own slice."""
    offsets = arrays.bounds(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, "Chunk"]]:
    """Iterate over a batch as (row slice, chunk) pairs."""
    return (
        (rows, Chunk(to_strings(texts[rows])))
        for rows in slice_by_bytes(texts, max_bytes)
    )


class Chunk:
    """Texts concatenated into a single code point array, `codes`.

    Each text is newline-terminated so that words never cross text boundaries.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join([*texts, ""]).encode("utf-32-le")
        self.codes = np.frombuffer(joined, np.uint32).astype(np.int64)
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.bounds = arrays.bounds(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each character belongs to."""
        return arrays.group_indices(self.lengths + 1)

    def translate(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `function` over all characters, calling it once per distinct character."""
        lookup = np.zeros(max(self._alphabet, default=0) + 1, dtype)
        lookup[self._alphabet] = [function(chr(code)) for code in self._alphabet]
        return lookup.take(self.codes)

    @cached_property
    def _alphabet(self) -> list[int]:
        return np.flatnonzero(np.bincount(self.codes)).tolist()


class Words:
    """A chunk tokenized into words: runs of characters that `encode_char` maps to nonzero codes.

    Words are compared by these codes, so `encode_char` also controls case sensitivity. `starts`
    and `ends` are offsets into the chunk's codes, and `counts` is the word count per text.
    """

    def __init__(self, chunk: Chunk, encode_char: Callable[[str], int]):
        codes = chunk.translate(encode_char, np.int32)
        is_word_char = codes != 0
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, chunk.bounds))
        self.rows = arrays.group_indices(self.counts)
        positional_codes = (
            arrays.concat_ranges(0, self.lengths) << 21 | codes[is_word_char]
        )
        self._sums = arrays.prefix_sums(arrays.mix64(positional_codes))
        self._firsts = arrays.bounds(self.lengths)[:-1]

    def hashes(self, without_last: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, excluding its final `without_last` characters."""
        lengths = (
            np.maximum(self.lengths - without_last, 0) if without_last else self.lengths
        )
        return self._sums[self._firsts + lengths] - self._sums[self._firsts]


def casefold_code(character: str) -> int:
    """Return the first code point of the case-folded character."""
    return ord(character.casefold()[0])


def alphanumeric(character: str) -> int:
    """Return the case-folded code point of a letter or digit, or 0 for any other character."""
    return casefold_code(character) if character.isalnum() else 0


def word_hashes(words: str) -> np.ndarray:
    """Tokenize `words` with the `alphanumeric` mapping and return the hash of each word."""
    return Words(Chunk([words]), alphanumeric).hashes()
