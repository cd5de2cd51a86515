"""Prune sets that can fill their entire probe allocation with segments no other set has.

This covers most of a corpus. Finding these sets requires only each set's count of shared segments,
not deletion variants or posting lists. Every approximation here can only overestimate that count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayline.llm import arrays, texts
from quayline.llm.jaccard import packets, shingles
from quayline.llm.jaccard.segments import Segments, Similarity

SHINGLES_PER_BUCKET = 2_000_000

_PACKET_TEXT_BYTES = 2 * 1024 * 1024
# Signatures are truncated to 32 bits. The bucket id substitutes for the remaining bits, and the
# number of buckets grows with the corpus.
_ENTRY_DTYPE = np.dtype([("signature", "<u4"), ("fingerprint", "<i8")])
_COUNT_DTYPE = np.dtype([("fingerprint", "<i8"), ("shared", "<u4")])
_KNOWN_SHARED = 0


def profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `spare` segment count and 128-bit set hash."""

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in texts.slice_by_bytes(batch["text"], _PACKET_TEXT_BYTES):
                sets = shingles.hash_shingle_sets(batch["text"][rows], similarity.width)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_shingles": sets.sizes,
                        "spare": Segments(sets, similarity).spare_slots(),
                        "fingerprint": sets.fingerprints(),
                        "checksum": sets.fingerprints(seed=1),
                    }
                )

    schema = "doc_id long, n_shingles long, spare long, fingerprint long, checksum long"
    return docs.mapInArrow(compute_profiles, schema)


def count_shared_segments(
    docs: DataFrame, similarity: Similarity, num_buckets: int
) -> DataFrame:
    """Return the `fingerprint` and `shared` segment count of each set that shares any segments."""

    def emit_segment_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in texts.slice_by_bytes(batch["text"], _PACKET_TEXT_BYTES):
                sets = shingles.hash_shingle_sets(batch["text"][rows], similarity.width)
                yield from _build_bucket_entries(
                    sets, Segments(sets, similarity), num_buckets
                ).to_batches()

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        entries = packets.unpack_records(bucket["records"], _ENTRY_DTYPE)
        is_known_shared = entries["signature"] == _KNOWN_SHARED
        colliding_fingerprints = np.concatenate(
            [
                entries["fingerprint"][is_known_shared],
                _find_colliding_fingerprints(entries[~is_known_shared]),
            ]
        )
        fingerprints, counts = np.unique(colliding_fingerprints, return_counts=True)
        partial_counts = packets.records(
            _COUNT_DTYPE, fingerprint=fingerprints, shared=counts
        )
        return packets.pack_by_address(partial_counts, fingerprints % num_buckets)

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        partial_counts = packets.unpack_records(bucket["records"], _COUNT_DTYPE)
        fingerprints, inverse_indices = np.unique(
            partial_counts["fingerprint"], return_inverse=True
        )
        shared_counts = np.bincount(inverse_indices, partial_counts["shared"]).astype(
            np.int64
        )
        return pa.table({"fingerprint": fingerprints, "shared": shared_counts})

    return (
        docs.select("text")
        .mapInArrow(emit_segment_entries, packets.SCHEMA)
        .groupBy("address")
        .applyInArrow(compute_partial_counts, packets.SCHEMA)
        .groupBy("address")
        .applyInArrow(sum_partial_counts, "fingerprint long, shared long")
    )


def _build_bucket_entries(
    sets: shingles.ShingleSets, segments: Segments, num_buckets: int
) -> pa.Table:
    """Pack the sets' non-empty slots by bucket.

    Two sets are enough for a bucket to detect that a signature is shared. Further occurrences are
    marked as known to be shared and salted by set fingerprint, so a hot signature does not skew one
    bucket.
    """
    fingerprints = sets.fingerprints()
    is_first_occurrence = np.zeros(len(fingerprints), bool)
    is_first_occurrence[np.unique(fingerprints, return_index=True)[1]] = True
    slot_mask = segments.slot_is_filled & is_first_occurrence[segments.slot_set]
    signatures = segments.signatures[slot_mask]
    slot_fingerprints = fingerprints[segments.slot_set[slot_mask]]
    order = signatures.argsort()
    is_known_shared = np.empty(len(order), bool)
    is_known_shared[order] = (
        arrays.concat_ranges(0, arrays.run_lengths(arrays.changes(signatures[order])))
        >= 2
    )
    addresses = (
        np.where(
            is_known_shared, signatures + slot_fingerprints.view(np.uint64), signatures
        )
        % num_buckets
    )
    truncated_signatures = np.where(is_known_shared, _KNOWN_SHARED, signatures >> 32)
    return packets.pack_by_address(
        packets.records(
            _ENTRY_DTYPE, signature=truncated_signatures, fingerprint=slot_fingerprints
        ),
        addresses,
    )


def _find_colliding_fingerprints(entries: np.ndarray) -> np.ndarray:
    """Return the fingerprint of each distinct entry whose signature also occurs in another set."""
    order = entries["signature"].argsort()
    run_lengths = arrays.run_lengths(arrays.changes(entries["signature"][order]))
    repeated_entries = entries.take(order[np.repeat(run_lengths > 1, run_lengths)])
    repeated_entries = repeated_entries.take(
        np.lexsort((repeated_entries["fingerprint"], repeated_entries["signature"]))
    )
    distinct_entries = repeated_entries[
        arrays.changes(repeated_entries["signature"], repeated_entries["fingerprint"])
    ]
    run_lengths = arrays.run_lengths(arrays.changes(distinct_entries["signature"]))
    return distinct_entries["fingerprint"][np.repeat(run_lengths > 1, run_lengths)]
