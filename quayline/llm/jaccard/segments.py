"""Partition shingle sets into segments and select the segments to probe for candidate pairs.

Similar sets differ in at most H shingles, where H depends on their sizes. If both are
hash-partitioned into the same segments, at least one of any H + 1 segments matches exactly
(pigeonhole principle). A segment counts as two probes if it is also compared with one shingle
deleted on either side, since a mismatch then implies two differences. Any H + 1 probes are
therefore sufficient, and each set selects those that produce the fewest candidates.

Sets in the same size band are partitioned identically. Each set is assigned to its own band, and
also to the band below if it could be similar to a set in that band.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quayline.llm import arrays
from quayline.llm.jaccard.shingles import ShingleSets

_BAND_GROWTH = 1.6
# Use more segments than the pigeonhole bound requires, so empty and frequent ones can be skipped.
_SEGMENTS_PER_DIFFERENCE = 1.25
_EXTRA_SEGMENTS = 6


@dataclass(frozen=True)
class Similarity:
    """Texts match if their `width`-word shingles have a Jaccard index of at least `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for matching sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return 100 * size // self.percent

    @cached_property
    def band_limits(self) -> np.ndarray:
        """The maximum set size of each band. Matching sets fall in the same or adjacent bands."""
        limits = [1]
        while (last := limits[-1]) < 2**32:
            limits.append(
                max(math.ceil(last * _BAND_GROWTH), self.largest_partner(last))
            )
        return np.array(limits)


class Segments:
    """Segment signatures for a batch of shingle sets.

    A *member* is a (set, band) pair, and a *slot* is one segment of a member. A slot's signature
    is the sum of its shingle hashes and a hash of its band and segment index, so a shingle can be
    deleted by subtracting its hash.
    """

    def __init__(self, sets: ShingleSets, similarity: Similarity):
        limits = similarity.band_limits
        own_band = np.searchsorted(limits, sets.sizes)
        min_band = np.searchsorted(limits, similarity.smallest_partner(sets.sizes))
        nonempty_sets = np.flatnonzero(sets.sizes)
        cross_band_sets = np.flatnonzero(min_band < own_band)
        bands = np.concatenate([own_band[nonempty_sets], min_band[cross_band_sets]])
        self._similarity = similarity
        self._set_count = len(sets.sizes)
        self._member_set = np.concatenate([nonempty_sets, cross_band_sets])
        self._resident = np.arange(len(bands)) < len(nonempty_sets)
        self._sizes = sets.sizes[self._member_set]
        self._limits = limits[bands]

        max_diff = similarity.max_difference(
            self._limits, similarity.largest_partner(self._limits)
        )
        self._slots = (
            np.ceil(max_diff * _SEGMENTS_PER_DIFFERENCE).astype(np.int64)
            + _EXTRA_SEGMENTS
        )
        self._slot_member = arrays.group_indices(self._slots)
        starts = arrays.bounds(sets.sizes)[self._member_set]
        self._shingles = sets.hashes[arrays.concat_ranges(starts, self._sizes)]
        segment_ids = (self._shingles >> 33).view(np.int64) * np.repeat(
            self._slots, self._sizes
        ) >> 31
        self.shingle_slot = (
            np.repeat(arrays.bounds(self._slots)[:-1], self._sizes) + segment_ids
        )
        self.signatures = arrays.mix64(
            bands[self._slot_member] << 40 | arrays.concat_ranges(0, self._slots)
        )
        np.add.at(self.signatures, self.shingle_slot, self._shingles)

    @property
    def slot_set(self) -> np.ndarray:
        return self._member_set[self._slot_member]

    @property
    def slot_is_resident(self) -> np.ndarray:
        """Whether each slot belongs to its set's own size band."""
        return self._resident[self._slot_member]

    @property
    def slot_is_filled(self) -> np.ndarray:
        return np.bincount(self.shingle_slot, minlength=len(self.signatures)) > 0

    @property
    def deletions(self) -> np.ndarray:
        """For each shingle, the signature of its slot with that shingle deleted."""
        return self.signatures[self.shingle_slot] - self._shingles

    def leading_slots(self, count: int) -> np.ndarray:
        """Return the first `count` non-empty slots of each member."""
        filled_slots = np.flatnonzero(self.slot_is_filled)
        return filled_slots[
            arrays.concat_ranges(0, np.bincount(self._slot_member[filled_slots]))
            < count
        ]

    def spare_slots(self) -> np.ndarray:
        """Return how many non-empty slots each set can share while guaranteed to have no match."""
        max_sizes = self._similarity.largest_partner(self._sizes)
        partner_sizes = np.where(self._resident, max_sizes, self._limits)
        filled_counts = np.bincount(
            self._slot_member[self.slot_is_filled], minlength=len(partner_sizes)
        )
        spare_counts = (
            filled_counts
            - self._similarity.max_difference(self._sizes, partner_sizes)
            - 1
        )
        min_spare = np.full(self._set_count, np.iinfo(np.int64).max)
        np.minimum.at(min_spare, self._member_set, spare_counts)
        return min_spare

    def allocate(self, exact_cost: np.ndarray, deletion_cost: np.ndarray) -> np.ndarray:
        """Select the lowest-cost probes that find every match no larger than the set itself.

        Costs are candidate counts per slot. Each slot is allocated 0 probes (skipped), 1 (exact
        matches only) or 2 (also matches slots that are one deletion away).
        """
        partner_sizes = np.minimum(self._sizes, self._limits)
        required_probes = (
            self._similarity.max_difference(self._sizes, partner_sizes) + 1
        )
        # A slot's deletion probe must never sort before its exact-match probe.
        costs = np.concatenate([exact_cost, np.maximum(exact_cost, deletion_cost)])
        order = np.lexsort((costs, np.tile(self._slot_member, 2)))
        selected = order[
            arrays.concat_ranges(arrays.bounds(2 * self._slots)[:-1], required_probes)
        ]
        return np.bincount(selected % len(exact_cost), minlength=len(exact_cost))
