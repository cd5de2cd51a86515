"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by rotating each letter
vector by its position and multiplying the three element-wise (binding). A profile is a sum of
trigram vectors (bundling). A text is assigned the language whose profile has the highest cosine
similarity to its own (Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).

Trigrams are centred on a letter, and non-letters are treated as spaces. Each trigram is weighted
by the square root of its count, so that a few frequent words do not dominate the profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from quayline.llm import arrays, texts

DIMENSIONS = 2048
UNDETERMINED = "und"

_SPACE = ord(" ")
_LETTER_BITS = 21
_TRIGRAMS_PER_STEP = 256
_CHUNK_BYTES = 512 * 1024
_PROFILES_PER_STEP = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalised prototype vector for each of the sorted `languages`."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and `score` (cosine similarity clipped at 0).

        Ties go to the language that sorts first. Returns `und` with score 0 if the text is null or
        has no letters, or if the model has no languages. Does not trigger a shuffle.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        @arrow_udf("lang string, score double")
        def predict_language(batch: pa.Array) -> pa.Array:
            label_ids = np.full(len(batch), len(self.languages))
            scores = np.zeros(len(batch))
            for offset in range(
                0, len(batch) if self.languages else 0, _PROFILES_PER_STEP
            ):
                valid_rows, similarities = self._cosines(
                    batch.slice(offset, _PROFILES_PER_STEP)
                )
                label_ids[offset + valid_rows] = similarities.argmax(axis=1)
                scores[offset + valid_rows] = (
                    similarities.max(axis=1).clip(0, 1).round(9)
                )
            return pa.StructArray.from_arrays(
                [labels.take(label_ids), scores], ["lang", "score"]
            )

        return predict_language(text)

    def _cosines(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows with letters and their cosine similarity to each prototype."""
        profiles = np.zeros((len(batch), self.prototypes.shape[1]))
        for rows, chunk in texts.iter_chunks(batch, _CHUNK_BYTES):
            _accumulate_trigram_vectors(
                profiles[rows], *_count_trigrams(chunk, np.arange(len(chunk)))
            )
        valid_rows = np.flatnonzero(profiles.any(axis=1))
        return valid_rows, _l2_normalize(profiles[valid_rows]) @ self.prototypes.T


def fit(examples: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Fit a profile for each non-null `lang` on the full `text` of all its rows.

    Trigrams are counted, aggregated and encoded on the executors, so only one vector per language
    is collected to the driver. Rows are not deduplicated. Languages whose texts contain no letters
    are omitted.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for rows, chunk in texts.iter_chunks(batch["text"], _CHUNK_BYTES):
                lang_ids, trigrams, counts = _count_trigrams(
                    chunk, langs.indices[rows].to_numpy()
                )
                labels = langs.dictionary.take(lang_ids)
                yield pa.record_batch(
                    {"lang": labels, "trigram": trigrams, "n": counts}
                )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            partial_sums = np.zeros((len(langs.dictionary), dimensions))
            _accumulate_trigram_vectors(
                partial_sums,
                *map(np.asarray, (langs.indices, batch["trigram"], batch["n"]))
            )
            lang_ids, axes = np.indices(partial_sums.shape).reshape(2, -1)
            labels = langs.dictionary.take(lang_ids)
            yield pa.record_batch(
                {"lang": labels, "axis": axes, "value": partial_sums.ravel()}
            )

    profile_table = (
        examples.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(count_partition, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(encode_partition, "lang string, axis long, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("axis", "ascending")])
    )
    prototypes = profile_table["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        profile_table["lang"].unique().to_pylist(), _l2_normalize(prototypes)
    )


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom vector per code point, derived from a hash to support any script."""
    hashes = arrays.mix64(code_points[:, None] << 32 | np.arange(-(-dimensions // 64)))
    bits = np.unpackbits(hashes.view(np.uint8), axis=1, count=dimensions)
    return 2 * bits.view(np.int8) - 1


def _count_trigrams(
    chunk: texts.Chunk, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count trigrams per group, given the group id of each text.

    Returns arrays of group ids, trigrams and counts, ordered so that equal trigrams are adjacent.
    """
    letters = chunk.translate(
        lambda c: texts.casefold_code(c) if c.isalpha() else _SPACE, np.int64
    )
    packed = (np.roll(letters, 1) << _LETTER_BITS | letters) << _LETTER_BITS | np.roll(
        letters, -1
    )
    is_letter = letters != _SPACE
    trigram_ids, trigrams = pd.factorize(packed[is_letter])
    keys = trigram_ids << 32 | np.repeat(group_ids, chunk.lengths + 1)[is_letter]
    keys, counts = np.unique(keys, return_counts=True)
    return keys & 0xFFFFFFFF, trigrams[keys >> 32], counts


def _accumulate_trigram_vectors(
    profiles: np.ndarray,
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add weighted trigram vectors to each group's profile, in place."""
    is_run_start = arrays.changes(trigrams)
    columns = is_run_start.cumsum() - 1
    offsets = arrays.bounds(arrays.run_lengths(is_run_start))
    code_points = (
        trigrams[is_run_start] >> _LETTER_BITS * np.arange(3)[:, None]
        & 2**_LETTER_BITS - 1
    )
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    vectors = letter_vectors(alphabet, profiles.shape[1])
    rotated = [np.roll(vectors, shift, axis=1) for shift in range(3)]
    # Integer weights keep the sums exact, so results do not depend on how rows are batched.
    weights = np.rint(4 * np.sqrt(counts))
    exact_dtype = (
        np.float32
        if weights.max(initial=0) * _TRIGRAMS_PER_STEP < 2**24
        else np.float64
    )
    for start in range(0, code_points.shape[1], _TRIGRAMS_PER_STEP):
        last, middle, first = letter_ids[:, start : start + _TRIGRAMS_PER_STEP]
        trigram_vectors = rotated[2][first] * rotated[1][middle] * rotated[0][last]
        entries = slice(offsets[start], offsets[start + len(trigram_vectors)])
        weight_matrix = np.zeros((len(profiles), len(trigram_vectors)), exact_dtype)
        weight_matrix[group_ids[entries], columns[entries] - start] = weights[entries]
        profiles += weight_matrix @ trigram_vectors.astype(exact_dtype)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
