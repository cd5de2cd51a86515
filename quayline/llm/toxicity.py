"""Per-category toxicity scoring with a classifier chain over document-level word and stem features.

A feature is a word or stem that is much more likely in toxic examples than in non-toxic ones. Stems
are built by stripping a short suffix, which lets the model generalise to unseen word forms without
matching long words that only share a prefix. Features are binary per document, so one abusive
sentence carries the same weight in a book as in a comment.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count_if,
    desc,
    lit,
    log,
    pmod,
    xxhash64,
)

from quayline.llm import arrays, classifier_chain, texts
from quayline.llm.classifier_chain import SparseFeatures, BinaryClassifier
from quayline.llm.selection import labelled_sample
from quayline.storage import materialize

MAX_EXAMPLES = 40_000
MAX_FEATURES = 16_384
SUFFIX_LENGTHS = (1, 2, 3)
MIN_STEM_LETTERS = 4

# English seed words used to assign a category to texts labelled as toxic.
CATEGORY_SEEDS = {
    "obscene": "fuck fucking shit bitch bastard asshole crap damn",
    "threat": "kill murder shoot stab strangle hurt destroy",
    "insult": "idiot stupid moron loser dumb fool pathetic worthless ugly jerk",
}

_MIN_TOXIC_EXAMPLES = 2
_MIN_LIKELIHOOD_RATIO = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier `chain`, its `categories` in chain order, and feature hashes (`cues`)."""

    categories: tuple[str, ...]
    cues: np.ndarray
    chain: list[BinaryClassifier]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null text is treated as empty."""

        @arrow_udf(", ".join(f"`{name}` double" for name in self.categories))
        def toxicity_scores(batch: pa.Array) -> pa.Array:
            probs = classifier_chain.predict(
                self.chain, _extract_features(batch, self.cues)
            )
            return pa.StructArray.from_arrays(list(probs.T), self.categories)

        return toxicity_scores(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, str] | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model from `labels`, which has a `doc_id` and one 0/1 column per category.

    When the labels only distinguish toxic from non-toxic, `seeds` prepends finer categories to the
    chain: an example is positive for one if it has any positive label and contains one of that
    category's seed words.

    Terms from at most `max_examples` labelled documents are counted and ranked in Spark. Only the
    top `MAX_FEATURES` terms and their per-example occurrences are collected to the driver. Label
    rows containing a null are ignored, and ids are deduplicated. A category with no examples gets
    its smoothed base rate, which is 0.5 if there are no labels at all.
    """
    seeds = seeds or {}
    flags = array(*(col(name).cast("int") > 0 for name in categories)).alias("label")
    valid_labels = labels.dropna(subset=list(categories)).select("doc_id", flags)
    examples = materialize(labelled_sample(docs, valid_labels, max_examples))
    vocab = _select_features(examples.select("text", array_max("label").alias("toxic")))
    seed_hashes = [texts.word_hashes(words) for words in seeds.values()]
    vocab = np.unique(np.concatenate([vocab, *seed_hashes]))

    @arrow_udf("array<int>")
    def encode_text(batch: pa.Array) -> pa.Array:
        features = _extract_features(batch, vocab)
        offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        return pa.ListArray.from_arrays(offsets, features.columns.astype(np.int32))

    # Assign duplicate texts to the same fold to avoid train/test leakage within the chain.
    fold = pmod(xxhash64("text"), lit(classifier_chain.FOLDS)).alias("fold")
    table = examples.select(
        "doc_id", "label", fold, encode_text("text").alias("cues")
    ).toArrow()
    table = table.sort_by("doc_id")
    indices = table["cues"].combine_chunks()
    rows = arrays.group_indices(np.asarray(indices.value_lengths()))
    features = SparseFeatures(
        rows, np.asarray(indices.flatten(), int), (len(table), len(vocab))
    )
    y_true = np.asarray(table["label"].combine_chunks().flatten()).reshape(
        -1, len(categories)
    )
    y_seed = [
        y_true.any(axis=1) & (features.times(np.isin(vocab, h)) > 0)
        for h in seed_hashes
    ]
    targets = np.column_stack([*y_seed, y_true]).astype(float)
    chain = classifier_chain.fit(features, targets, table["fold"].to_numpy())
    return ToxicityModel((*seeds, *categories), vocab, chain)


def _select_features(examples: DataFrame) -> np.ndarray:
    """Return the hashes of the words and stems that best separate toxic from non-toxic examples."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in texts.iter_chunks(
                batch["text"], 8 * texts.CHUNK_BYTES
            ):
                rows, hashes = _extract_terms(chunk)
                term_ids, terms = pd.factorize(hashes.view(np.int64))
                term_ids, rows = np.divmod(
                    pd.unique(term_ids * len(chunk) + rows), len(chunk)
                )
                is_toxic = np.asarray(batch["toxic"][row_slice])[rows]
                toxic_counts = np.bincount(term_ids[is_toxic], minlength=len(terms))
                clean_counts = np.bincount(term_ids[~is_toxic], minlength=len(terms))
                yield pa.record_batch(
                    {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
                )

    num_toxic, num_clean = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    ratio = (col("toxic") / max(num_toxic, 1)) / (
        (col("clean") + 0.1) / max(num_clean, 1)
    )
    top_terms = (
        examples.mapInArrow(count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((col("toxic") >= _MIN_TOXIC_EXAMPLES) & (ratio >= _MIN_LIKELIHOOD_RATIO))
        .orderBy(desc(col("toxic") * log(ratio)), "term")
        .limit(MAX_FEATURES)
    )
    return top_terms.toArrow()["term"].to_numpy().view(np.uint64)


def _extract_terms(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each word and stem.

    A stem hashes differently from a whole word with the same spelling.
    """
    words = texts.Words(chunk, texts.alphanumeric)
    rows, hashes = [words.rows], [words.hashes()]
    for suffix_length in SUFFIX_LENGTHS:
        long_enough = words.lengths >= MIN_STEM_LETTERS + suffix_length
        rows.append(words.rows[long_enough])
        hashes.append(~words.hashes(without_last=suffix_length)[long_enough])
    return np.concatenate(rows), np.concatenate(hashes)


def _extract_features(batch: pa.Array, vocab: np.ndarray) -> SparseFeatures:
    vocab_index = pd.Index(vocab)
    coords = [np.empty(0, np.int64)]
    for row_slice, chunk in texts.iter_chunks(batch):
        rows, hashes = _extract_terms(chunk)
        term_ids = vocab_index.get_indexer(hashes)
        coords.append(
            np.unique(((row_slice.start + rows) << 32 | term_ids)[term_ids >= 0])
        )
    return SparseFeatures(
        *np.divmod(np.concatenate(coords), 2**32), (len(batch), len(vocab))
    )
