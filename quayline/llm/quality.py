"""Text quality classification with an additive model over character, word and line features.

The features need no vocabulary, so one model covers all languages. Each feature has its own lookup
table, which makes the scores interpretable.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from quayline.llm import additive_model, arrays, texts
from quayline.llm.additive_model import AdditiveModel, BoostingConfig
from quayline.llm.selection import labelled_sample

MAX_EXAMPLES = 40_000
MIN_QUALITY_SCORE = 0.3

FEATURE_NAMES = (
    "words",
    "word_length",
    "short_words",
    "long_words",
    "small_letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "words_with_symbols",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)

_SPACE, _LINE_FEED, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _CLASSES = range(
    7
)
_PUNCTUATION_MARKS = ".,;:?'\"()-‘’“”«»¿。、"


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier over the features in `FEATURE_NAMES`, in that order."""

    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a document is high quality. Null text is scored as empty."""

        @arrow_udf("double")
        def quality_score(batch: pa.Array) -> pa.Array:
            return pa.array(
                arrays.sigmoid(self.model.log_odds(extract_features(batch)))
            )

        return quality_score(text)

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to rows whose text scores at least `min_score`, preserving all columns."""
        return docs.where(self.score("text") >= min_score)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Train on `labels`, which maps `doc_id` to a `quality` of 1 (high) or 0 (low).

    Executors extract features from at most `max_examples` labelled documents, so no text is
    collected to the driver. Null ids and labels are ignored, and ids are deduplicated. With no
    labels, every text scores 0.5.
    """

    @arrow_udf("array<double>")
    def extract_features_udf(batch: pa.Array) -> pa.Array:
        offsets = np.arange(len(batch) + 1) * len(FEATURE_NAMES)
        return pa.ListArray.from_arrays(offsets, extract_features(batch).ravel())

    binary_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("label")
    )
    sample = labelled_sample(docs, binary_labels, max_examples)
    features = sample.select(
        "doc_id", "label", extract_features_udf("text").alias("measures")
    )
    table = features.toArrow().sort_by("doc_id")
    matrix = np.asarray(table["measures"].combine_chunks().flatten()).reshape(
        -1, len(FEATURE_NAMES)
    )
    return QualityModel(
        additive_model.fit(matrix, np.asarray(table["label"], float), boosting)
    )


def extract_features(batch: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order.

    Most features are ratios, which are 0 for empty text.
    """
    matrix = np.zeros((len(batch), len(FEATURE_NAMES)))
    for row_slice, chunk in texts.iter_chunks(batch):
        features = _extract_chunk_features(chunk)
        matrix[row_slice] = np.column_stack([features[name] for name in FEATURE_NAMES])
    return matrix


def _extract_chunk_features(chunk: texts.Chunk) -> dict[str, np.ndarray]:
    classes = chunk.translate(_character_class, np.int8)
    counts = np.bincount(
        chunk.rows * len(_CLASSES) + classes, minlength=len(chunk) * len(_CLASSES)
    )
    class_ratios = counts.reshape(len(chunk), -1).T / np.maximum(chunk.lengths, 1)

    words = texts.Words(
        chunk, lambda c: 0 if c.isspace() else 1 + texts.casefold_code(c)
    )
    rows, hashes = words.rows, words.hashes()
    symbol_word_indices = np.searchsorted(
        words.ends, np.flatnonzero(classes == _SYMBOL), "right"
    )
    word_rows, word_counts = _count_values_per_row(rows, hashes)
    is_same_doc = rows[2:] == rows[:-2]
    trigrams = arrays.rolling_hashes(hashes, 3)[is_same_doc]
    trigram_rows, trigram_counts = _count_values_per_row(
        rows[2:][is_same_doc], trigrams
    )

    line_feeds = np.flatnonzero(classes == _LINE_FEED)
    line_offsets = np.unique(np.append(0, np.searchsorted(words.starts, line_feeds)))
    last_words = line_offsets[1:] - 1
    line_rows = rows[last_words]
    distinct_line_rows, line_counts = _count_values_per_row(
        line_rows, np.diff(arrays.prefix_sums(hashes)[line_offsets])
    )
    ends_with_punct = classes[words.ends[last_words] - 1] == _PUNCTUATION
    n_lines = np.maximum(np.bincount(line_rows, minlength=len(chunk)), 1)

    def average_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(chunk)) / np.maximum(
            words.counts, 1
        )

    max_word_counts = np.zeros(len(chunk), np.int64)
    np.maximum.at(max_word_counts, word_rows, word_counts)
    return {
        "words": words.counts,
        "word_length": average_per_word(rows, words.lengths),
        "short_words": average_per_word(rows[words.lengths <= 3]),
        "long_words": average_per_word(rows[words.lengths >= 12]),
        "small_letters": class_ratios[_SMALL],
        "capitals": class_ratios[_CAPITAL],
        "digits": class_ratios[_DIGIT],
        "punctuation": class_ratios[_PUNCTUATION],
        "symbols": class_ratios[_SYMBOL],
        "words_with_symbols": average_per_word(rows[np.unique(symbol_word_indices)]),
        "distinct_words": average_per_word(word_rows),
        "commonest_word": max_word_counts / np.maximum(words.counts, 1),
        "doubled_words": average_per_word(rows[~arrays.changes(rows, hashes)]),
        "repeated_trigrams": average_per_word(trigram_rows, trigram_counts - 1),
        "words_per_line": words.counts / n_lines,
        "repeated_lines": np.bincount(distinct_line_rows, line_counts - 1, len(chunk))
        / n_lines,
        "finished_lines": np.bincount(line_rows[ends_with_punct], minlength=len(chunk))
        / n_lines,
    }


def _count_values_per_row(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct (row, hash) pair."""
    keys, counts = np.unique(
        rows << 43 | (hashes >> 21).view(np.int64), return_counts=True
    )
    return keys >> 43, counts


def _character_class(character: str) -> int:
    if character.isspace():
        return _LINE_FEED if character == "\n" else _SPACE
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _PUNCTUATION_MARKS else _SYMBOL
