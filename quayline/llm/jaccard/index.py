"""Generate candidate pairs from an index of segments and their one-deletion neighbourhoods.

Each set has a `group`, and pairs within a group are skipped. Sets are partitioned into blocks of
bounded size. Each block sends its signature counts to the index buckets and gets back the number of
*collisions* with other groups. It uses these costs to allocate each set's probes. A hot signature
adds only one entry per block to its bucket, and its posting lists stay partitioned by block.

Each set also has a `family`, a locality hint for sets that are likely to be similar. It does not
affect results, but a family is placed in as few blocks as its size allows, so its lists have few
fragments to join.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from quayline.llm import arrays
from quayline.llm.jaccard import packets, shingles
from quayline.llm.jaccard.segments import Segments, Similarity
from quayline.llm.selection import split_by_ids
from quayline.operators.joins import skew_safe_join
from quayline.storage import materialize

SHINGLES_PER_BLOCK = 200_000

_PAIRS_PER_STEP = 2**16
# Occurrences of a signature as a full slot and as a one-deletion variant, both overall (`all`) and
# in its dominant group (`in_group`). Requests hold one block's counts; replies cover all blocks.
_KEY_FIELDS = [("signature", "<u8"), ("group", "<i8")]
_REQUEST_DTYPE = np.dtype(
    [*_KEY_FIELDS, ("all", "<u4", 2), ("in_group", "<u4", 2), ("block", "<u4")]
)
_REPLY_DTYPE = np.dtype([*_KEY_FIELDS, ("all", "<i8", 2), ("in_group", "<i8", 2)])
_POSTING_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("size", "<i8"),
        ("group", "<i8"),
        ("parity", "<u8", shingles.PARITY_WORDS),
    ]
)
_POSTING_LIST_SCHEMA = pa.schema(
    {"address": "int64", "records": "binary", "probing": "bool", "block": "int64"}
)


def candidate_pairs(
    sets: DataFrame, members: DataFrame, similarity: Similarity, shingles_per_block: int
) -> DataFrame:
    """Return distinct id pairs (`first`, `second`) that include every similar pair across groups.

    `sets` has a `doc_id`, a `text` with at least one word, and `n_shingles`. `members` has one row
    for each of these ids, with `n_shingles`, `group` and `family`.
    """
    num_blocks = packets.count_partitions(sets, shingles_per_block)

    def build_cost_requests(block: pa.Table) -> pa.Table:
        requests = _IndexBlock(block, similarity).requests(block["address"][0].as_py())
        return packets.pack_by_address(requests, requests["signature"] % num_blocks)

    def build_index_lists(block: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(replies):
            return _POSTING_LIST_SCHEMA.empty_table()
        block_lists = _IndexBlock(block, similarity).lists(
            packets.unpack_records(replies["records"], _REPLY_DTYPE)
        )
        return block_lists.append_column(
            "block", pa.repeat(block["address"][0], len(block_lists))
        )

    def generate_pairs(block_pair: pa.Table) -> pa.Table:
        list_pairs = _deduplicate(block_pair.select(["probes", "postings"]))
        pairs = pa.schema({"first": pa.int64(), "second": pa.int64()}).empty_table()
        for new_pairs in _filter_candidate_pairs(
            list_pairs["probes"], list_pairs["postings"], similarity
        ):
            pairs = pa.concat_tables([pairs, new_pairs])
            if len(pairs) > 2 * len(pairs["first"].chunk(0)) + _PAIRS_PER_STEP:
                pairs = _deduplicate(pairs)
        return _deduplicate(pairs)

    by_block = _assign_blocks(sets, members, num_blocks, shingles_per_block).groupBy(
        "address"
    )
    requests = by_block.applyInArrow(build_cost_requests, packets.SCHEMA)
    replies = requests.groupBy("address").applyInArrow(
        _count_signature_collisions, packets.SCHEMA
    )
    blocks_with_replies = by_block.cogroup(replies.groupBy("address"))
    index_lists = materialize(
        blocks_with_replies.applyInArrow(
            build_index_lists, from_arrow_schema(_POSTING_LIST_SCHEMA)
        )
    )
    probes = index_lists.where("probing").selectExpr(
        "address", "block AS asking", "records AS probes"
    )
    postings = index_lists.where("NOT probing").selectExpr(
        "address", "block", "records AS postings"
    )
    probed_postings, _ = split_by_ids(postings, probes, "address")
    # Two sets can collide in many lists, but always in the same block pair, which emits them once.
    by_block_pair = (
        probes.join(probed_postings, "address")
        .drop("address")
        .groupBy("asking", "block")
    )
    return by_block_pair.applyInArrow(generate_pairs, "first long, second long")


def _deduplicate(table: pa.Table) -> pa.Table:
    return (
        table.group_by(table.column_names, use_threads=False)
        .aggregate([])
        .combine_chunks()
    )


def _assign_blocks(
    sets: DataFrame, members: DataFrame, num_blocks: int, shingles_per_block: int
) -> DataFrame:
    """Return the sets with their group and block `address`, salting large families."""
    num_salts = ceil(2 * F.sum("n_shingles") / shingles_per_block).alias("parts")
    salt = pmod(xxhash64("doc_id"), "parts")
    address = coalesce(pmod(xxhash64("family", salt), lit(num_blocks)), lit(0))
    members_with_parts = skew_safe_join(
        members, members.groupBy("family").agg(num_salts), "family"
    )
    assignments = members_with_parts.select("doc_id", "group", address.alias("address"))
    return sets.select("doc_id", "text").join(assignments, "doc_id")


class _IndexBlock:
    """Index entries for one block of sets: all full slots, then all their one-deletion variants."""

    def __init__(self, block: pa.Table, similarity: Similarity):
        self._ids = block["doc_id"].to_numpy()
        self._groups = block["group"].to_numpy()
        self._sets = shingles.hash_shingle_sets(
            block["text"].combine_chunks(), similarity.width
        )
        self._segments = segments = Segments(self._sets, similarity)
        self._slot_count = len(segments.signatures)
        self._signature = np.concatenate([segments.signatures, segments.deletions])
        self._slot = np.concatenate(
            [np.arange(self._slot_count), segments.shingle_slot]
        )
        self._is_cut = np.arange(len(self._slot)) >= self._slot_count
        self._set = segments.slot_set[self._slot]
        self._group = self._groups[self._set]

    def requests(self, block: int) -> np.ndarray:
        """Build one request record per distinct signature."""
        counts = np.column_stack([~self._is_cut, self._is_cut]).astype(np.uint32)
        signature_counts = _aggregate_signature_counts(
            self._signature, self._group, counts, counts
        )
        return packets.records(_REQUEST_DTYPE, **signature_counts, block=block)

    def lists(self, replies: np.ndarray) -> pa.Table:
        """Build this block's probe lists and posting lists.

        Each signature has four posting lists: full slots and one-deletion variants, each with and
        without the dominant group. That group probes the lists that exclude it, so its sets are
        never paired with each other.
        """
        reply_indices = pd.Index(replies["signature"]).get_indexer(self._signature)
        entries = np.flatnonzero(reply_indices >= 0)
        signature_counts = replies[reply_indices[entries]]
        slot = self._slot[entries]
        is_deletion = self._is_cut[entries]
        is_dominant = self._group[entries] == signature_counts["group"]
        own_counts = np.where(
            is_dominant[:, None],
            signature_counts["in_group"],
            np.column_stack([~is_deletion, is_deletion]),
        )
        full_collisions, deletion_collisions = (signature_counts["all"] - own_counts).T
        deletion_cost = np.where(is_deletion, full_collisions, deletion_collisions)
        equality_cost = np.where(is_deletion, 0, full_collisions)
        slot_costs = (
            np.bincount(slot, cost, self._slot_count)
            for cost in (equality_cost, deletion_cost)
        )
        allocation = self._segments.allocate(*slot_costs)[slot]

        set_records = packets.records(
            _POSTING_DTYPE,
            doc_id=self._ids,
            size=self._sets.sizes,
            group=self._groups,
            parity=self._sets.parities(),
        )

        def pack_lists(
            probing: bool, *selections: tuple[np.ndarray, np.ndarray]
        ) -> pa.Table:
            selected_entries = np.concatenate([entries[mask] for mask, _ in selections])
            list_ids = np.concatenate([list_id[mask] for mask, list_id in selections])
            addresses = arrays.combine(self._signature[selected_entries], list_ids)
            table = packets.pack_by_address(
                set_records.take(self._set[selected_entries]), addresses
            )
            return table.append_column("probing", pa.repeat(probing, len(table)))

        is_resident = self._segments.slot_is_resident[slot]
        probes = pack_lists(
            True,
            ((allocation >= 1) & (equality_cost > 0), 2 * is_dominant),
            ((allocation == 2) & (deletion_cost > 0), 2 * is_dominant + ~is_deletion),
        )
        postings = pack_lists(
            False,
            (is_resident, 0 + is_deletion),
            (is_resident & ~is_dominant, 2 + is_deletion),
        )
        return pa.concat_tables([probes, postings])


def _count_signature_collisions(bucket: pa.Table) -> pa.Table:
    """Reply with total counts for signatures found in multiple groups and in some full slot."""
    requests = packets.unpack_records(bucket["records"], _REQUEST_DTYPE)
    counts = (requests[name].astype(np.int64) for name in ("all", "in_group"))
    totals = packets.records(
        _REPLY_DTYPE,
        **_aggregate_signature_counts(
            requests["signature"], requests["group"], *counts
        ),
    )
    has_collision = (totals["all"] > totals["in_group"]).any(axis=1) & (
        totals["all"][:, 0] > 0
    )
    totals = totals[has_collision]
    reply_indices = pd.Index(totals["signature"]).get_indexer(requests["signature"])
    return packets.pack_by_address(
        totals[reply_indices[reply_indices >= 0]], requests["block"][reply_indices >= 0]
    )


def _aggregate_signature_counts(
    signatures: np.ndarray,
    groups: np.ndarray,
    total_counts: np.ndarray,
    group_counts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Sum counts by signature and find each signature's dominant (most frequent) group."""
    order = np.lexsort((groups, signatures))
    group_starts = np.flatnonzero(arrays.changes(signatures[order], groups[order]))
    signatures = signatures[order[group_starts]]
    groups = groups[order[group_starts]]
    total_counts, group_counts = (
        np.add.reduceat(counts[order], group_starts)
        for counts in (total_counts, group_counts)
    )
    signature_starts = np.flatnonzero(arrays.changes(signatures))
    ranks = group_counts.sum(axis=1, dtype=np.int64) * len(group_starts) + np.arange(
        len(group_starts)
    )
    dominant_indices = np.maximum.reduceat(ranks, signature_starts) % len(group_starts)
    return {
        "signature": signatures[signature_starts],
        "group": groups[dominant_indices],
        "all": np.add.reduceat(total_counts, signature_starts),
        "in_group": group_counts[dominant_indices],
    }


def _filter_candidate_pairs(
    probe_lists: pa.ChunkedArray, posting_lists: pa.ChunkedArray, similarity: Similarity
) -> Iterator[pa.Table]:
    """Yield cross-group pairs that pass the size and parity filters, with the larger set first."""
    probes, postings = (
        packets.unpack_records(blobs, _POSTING_DTYPE)
        for blobs in (probe_lists, posting_lists)
    )
    probe_counts, posting_counts = (
        pc.binary_length(blobs).to_numpy() // _POSTING_DTYPE.itemsize
        for blobs in (probe_lists, posting_lists)
    )
    posting_offsets = np.repeat(arrays.bounds(posting_counts)[:-1], probe_counts)
    pair_offsets = arrays.bounds(np.repeat(posting_counts, probe_counts))
    for start in range(0, pair_offsets[-1], _PAIRS_PER_STEP):
        pair_indices = np.arange(start, min(start + _PAIRS_PER_STEP, pair_offsets[-1]))
        probe_indices = np.searchsorted(pair_offsets, pair_indices, "right") - 1
        left = probes.take(probe_indices)
        right = postings.take(
            posting_offsets[probe_indices] + pair_indices - pair_offsets[probe_indices]
        )
        size_diff = left["size"] - right["size"]
        parity_distance = np.bitwise_count(left["parity"] ^ right["parity"]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = (
            (left["group"] != right["group"])
            & ((size_diff > 0) | (size_diff == 0) & (left["doc_id"] > right["doc_id"]))
            & (
                np.maximum(size_diff, parity_distance)
                <= similarity.max_difference(left["size"], right["size"])
            )
        )
        yield pa.table(
            {
                "first": left["doc_id"][is_candidate],
                "second": right["doc_id"][is_candidate],
            }
        )
