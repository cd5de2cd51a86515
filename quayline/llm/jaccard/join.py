"""Find near duplicates as the connected components of an exact Jaccard join.

1. Texts with the same shingle set are exact duplicates, represented by their smallest id.
2. Sets with enough unique segments need no probing and are pruned (`screen`).
3. Each remaining set is verified against the most central set in the posting lists of its leading
   segments. This merges a family of near duplicates into one group with about one comparison per
   member.
4. The full index finds all remaining similar pairs across groups (`index`).

Candidates are verified on their words, not on hashes. The only similar pairs skipped are those
within a group that is already connected.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    min_by,
    struct,
    when,
)

from quayline.llm import texts
from quayline.llm.components import connected_components
from quayline.llm.jaccard import index, packets, screen, shingles
from quayline.llm.jaccard.segments import Segments, Similarity
from quayline.llm.selection import split_by_ids, select_text_columns
from quayline.operators.joins import skew_safe_join
from quayline.storage import materialize

_SET_KEY_COLUMNS = ("fingerprint", "checksum")
_LEADING_SEGMENTS = 8


def find_duplicate_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shingles_per_block: int = index.SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Texts that are null or contain no words have no shingles and match nothing. Rows with a null id
    are excluded from matching and get a null component. Duplicate rows are all returned, and
    different texts with the same id share their matches.
    """
    docs = select_text_columns(docs)
    profiles, distinct_sets, sets = _find_candidate_sets(docs, similarity)
    members = materialize(_group_by_centre(sets, similarity))
    group_edges = members.where("doc_id <> group").selectExpr(
        "doc_id AS first", "group AS second"
    )
    pairs = index.candidate_pairs(sets, members, similarity, shingles_per_block)
    components = connected_components(
        group_edges.unionByName(_verified(pairs, sets, similarity))
    )

    labels = distinct_sets.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(*_SET_KEY_COLUMNS, coalesce("component", "doc_id").alias("component"))
    component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    labelled = skew_safe_join(profiles, labels, *_SET_KEY_COLUMNS, how="left")
    return labelled.select("doc_id", "n_shingles", component_id.alias("component_id"))


def links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shingles_per_block: int = index.SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return all similar pairs of distinct sets by their smallest ids, with `first` < `second`.

    Unlike `find_duplicate_components`, the output grows quadratically with the size of a family of
    near duplicates.
    """
    _, _, sets = _find_candidate_sets(select_text_columns(docs), similarity)
    singleton_groups = _sizes(sets).withColumns(
        {"group": col("doc_id"), "family": col("doc_id")}
    )
    pairs = index.candidate_pairs(
        sets, singleton_groups, similarity, shingles_per_block
    )
    return _verified(pairs, sets, similarity).selectExpr(
        "least(first, second) AS first", "greatest(first, second) AS second"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Ties on id are broken by the smallest text, nulls first. Rows with a null id are all kept. Only
    documents that are candidates for removal are shuffled.
    """
    components_by_id = find_duplicate_components(docs, similarity).groupBy("doc_id")
    duplicate_ids = materialize(
        components_by_id.agg(
            count("*").alias("rows"), F.max("component_id").alias("component_id")
        ).where("doc_id IS NOT NULL AND (rows > 1 OR component_id < doc_id)")
    )
    candidate_docs, unaffected_docs = split_by_ids(docs, duplicate_ids)
    retained_docs = candidate_docs.join(
        duplicate_ids.where("component_id < doc_id").select("doc_id"), "doc_id", "anti"
    )
    has_id = col("doc_id").isNotNull()
    min_text_row = min_by(struct("*"), struct("text")).alias("row")
    deduplicated_docs = (
        retained_docs.where(has_id).groupBy("doc_id").agg(min_text_row).select("row.*")
    )
    return unaffected_docs.unionByName(deduplicated_docs).unionByName(
        candidate_docs.where(~has_id)
    )


def _find_candidate_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, ...]:
    """Return all row profiles, the distinct set profiles, and the texts that may have matches."""
    profiles = materialize(screen.profiles(docs, similarity))
    distinct_sets = (
        profiles.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles", "spare")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    num_buckets = packets.count_partitions(profiles, screen.SHINGLES_PER_BUCKET)
    shared_counts = screen.count_shared_segments(docs, similarity, num_buckets)
    candidate_ids = materialize(
        distinct_sets.join(shared_counts, "fingerprint", "left")
        .where("coalesce(shared, 0) > spare")
        .select("doc_id", "n_shingles")
    )
    candidate_docs, _ = split_by_ids(docs, candidate_ids)
    return (
        profiles,
        distinct_sets,
        materialize(candidate_docs.join(candidate_ids, "doc_id").distinct()),
    )


def _sizes(sets: DataFrame) -> DataFrame:
    return sets.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))


def _group_by_centre(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each id a `family` (top candidate centre) and a `group` (top verified centre).

    Centres are ranked by centrality. Both default to the id itself if there is no such centre.
    """
    pairs = materialize(_pairs_with_centres(sets, similarity))
    verified_pairs = _verified(pairs, sets, similarity)

    def select_top_centre(column_name: str) -> Column:
        return coalesce(F.max(column_name)["first"], "doc_id")

    return (
        _sizes(sets)
        .unionByName(pairs.selectExpr("first AS doc_id", "centre AS met"), True)
        .unionByName(
            verified_pairs.selectExpr("first AS doc_id", "centre AS linked"), True
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            select_top_centre("met").alias("family"),
            select_top_centre("linked").alias("group"),
        )
    )


def _pairs_with_centres(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set (`first`) with the `centre` of each of its leading segments' posting lists.

    `second` is the centre's id. A set's centrality increases with the length of those lists.
    """

    def extract_leading_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in texts.slice_by_bytes(batch["text"]):
                sets = shingles.hash_shingle_sets(batch["text"][rows], similarity.width)
                segments = Segments(sets, similarity)
                slots = segments.leading_slots(_LEADING_SEGMENTS)
                yield pa.record_batch(
                    {
                        "first": batch["doc_id"][rows].take(segments.slot_set[slots]),
                        "signature": segments.signatures[slots].view(np.int64),
                    }
                )

    postings = materialize(
        sets.mapInArrow(extract_leading_segments, "first long, signature long")
    )
    signature_counts = postings.groupBy("signature").count().where("count > 1")
    scored_postings = (
        skew_safe_join(postings, signature_counts, "signature")
        .groupBy("first")
        .agg(
            F.sum("count").alias("centrality"),
            collect_set("signature").alias("signatures"),
        )
        .select("first", "centrality", explode("signatures").alias("signature"))
    )
    centre = F.max(struct("centrality", "first")).alias("centre")
    return (
        skew_safe_join(
            postings, scored_postings.groupBy("signature").agg(centre), "signature"
        )
        .select("first", col("centre.first").alias("second"), "centre")
        .where("first <> second")
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    @arrow_udf("boolean")
    def is_similar(first_texts: pa.Array, second_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(
            lambda text: shingles.exact_shingle_set(text, similarity.width)
        )
        results = []
        for first_text, second_text in zip(first_texts, second_texts):
            first_set = get_shingles(first_text.as_py())
            second_set = get_shingles(second_text.as_py())
            overlap = len(first_set & second_set)
            results.append(
                100 * overlap
                >= similarity.percent * (len(first_set) + len(second_set) - overlap)
            )
        return pa.array(results, pa.bool_())

    encoded_texts = sets.select("doc_id", col("text").cast("binary"))
    return (
        pairs.join(encoded_texts.toDF("first", "first_text"), "first")
        .join(encoded_texts.toDF("second", "second_text"), "second")
        .where(is_similar("first_text", "second_text"))
        .select(pairs.columns)
    )
