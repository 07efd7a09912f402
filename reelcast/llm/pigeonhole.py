"""Pigeonhole signatures for exact Jaccard similarity joins.

Two sets with similarity at least t differ in at most H elements, where H is (1 - t) / t times the
smaller size. Each size band hash-partitions the shingle universe into more than H segments, and a
pair is found in the band of its smaller set. A set allocates a budget of H + 1 units across its
segments: the first unit on a segment finds sets that match it exactly, and a second finds sets
that differ there by one shingle, using single-deletion signatures. A pair could only be missed if
it had H + 1 differences, so each set can choose the allocation that generates the fewest
candidates without causing false negatives.

See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins".
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelcast.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from reelcast.llm.shingles import ShingleSets

# A segment signature shared by more texts than this is too expensive for plain probing.
CROWDED_BUCKET_THRESHOLD = 32

_BAND_LIMITS = np.unique(np.ceil(1.5 ** np.arange(56)).astype(np.int64))


@dataclass(frozen=True)
class SignatureAllocation:
    """Each set's index signatures and probe signatures, and whether its probes cover all matches.

    ``company`` is the mean number of other sets that share one of its segment signatures.
    """

    indexed: pa.ListArray
    probes: pa.ListArray
    complete: np.ndarray
    company: np.ndarray


class Segments:
    """Sets partitioned into segments for every size band in which they can have a match.

    A visit is a (set, band) pair, and a cell is one segment of one visit. ``visitor`` maps visits
    to sets, ``visit`` maps cells to visits, and ``owner`` maps cells to sets. A signature is the
    sum of a cell's shingle hashes and a positional salt, so a deletion is a single subtraction.
    """

    def __init__(self, sets: ShingleSets, threshold: Fraction, seed: int):
        self.sets = sets
        numerator = threshold.numerator
        denominator = threshold.denominator
        min_band = np.searchsorted(
            _BAND_LIMITS, -(-sets.sizes * numerator // denominator)
        )
        band_counts = (np.searchsorted(_BAND_LIMITS, sets.sizes) - min_band + 1) * (
            sets.sizes > 0
        )
        self.visitor = lengths_to_segment_ids(band_counts)
        bands = concat_ranges(min_band, band_counts)

        def compute_budget(size: np.ndarray) -> np.ndarray:
            return size * (denominator - numerator) // numerator + 1

        sizes = sets.sizes[self.visitor]
        max_units = compute_budget(_BAND_LIMITS[bands])
        self.units = np.minimum(compute_budget(sizes), max_units)
        # Extra segments let a set skip empty and high-frequency ones without needing deletions.
        self.widths = max_units + max_units // 8 + 2
        self.visit = lengths_to_segment_ids(self.widths)
        self.owner = self.visitor[self.visit]

        self.members = sets.shingles[concat_ranges(sets.offsets[self.visitor], sizes)]
        segment = (self.members >> 33).astype(np.int64) * np.repeat(
            self.widths, sizes
        ) >> 31
        self.member_cell = (
            np.repeat(lengths_to_offsets(self.widths)[:-1], sizes) + segment
        )
        self.signatures = splitmix64_mix(
            concat_ranges(seed << 56 | bands << 40, self.widths)
        )
        np.add.at(self.signatures, self.member_cell, self.members)

    def cheapest(self, costs: np.ndarray) -> np.ndarray:
        """Return a mask selecting the lowest-cost units within each visit's budget.

        ``costs`` has one row for each cell's first unit and, optionally, one for its second.
        """
        units_per_cell = len(costs)
        visit_ids = np.tile(self.visit, len(costs))
        order = np.lexsort((np.maximum.accumulate(costs).ravel(), visit_ids))
        selected = np.zeros(costs.size, bool)
        selected[
            order[
                concat_ranges(
                    lengths_to_offsets(self.widths * units_per_cell)[:-1], self.units
                )
            ]
        ] = True
        return selected.reshape(costs.shape)

    def in_visits_of(self, cell_mask: np.ndarray) -> np.ndarray:
        """Expand a cell mask to all cells of the visits that have at least one selected cell."""
        return (np.bincount(self.visit[cell_mask], minlength=len(self.widths)) > 0)[
            self.visit
        ]

    def mean(self, cell_values: np.ndarray) -> np.ndarray:
        """Return the mean cell value for each set, or 0 for an empty set."""
        cell_counts = np.bincount(self.owner, minlength=len(self.sets.sizes))
        return np.bincount(self.owner, cell_values, len(cell_counts)) / np.maximum(
            cell_counts, 1
        )

    def by_set(self, keys: np.ndarray, set_ids: np.ndarray) -> pa.ListArray:
        """Group keys into one list per set."""
        offsets = lengths_to_offsets(
            np.bincount(set_ids, minlength=len(self.sets.sizes))
        )
        sorted_keys = keys[np.argsort(set_ids, kind="stable")]
        return pa.ListArray.from_arrays(offsets, sorted_keys.view(np.int64))


class PlainProbing:
    """Exact-match probing, with at most one unit per segment.

    The allocation is complete for a set with enough segments in uncrowded buckets. Either set in a
    pair can find the other, so only pairs of two incomplete sets are left unresolved.
    """

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self._cells = Segments(sets, threshold, seed=1)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys to count across all sets, and the weight of each occurrence."""
        keys = np.concatenate(
            [self._cells.signatures, self._cells.sets.fingerprints()[:, 0]]
        )
        return keys, np.ones(len(keys))

    def allocate(self, key_counts: np.ndarray) -> SignatureAllocation:
        """Allocate units from the global key counts. Exact duplicates of a set add no cost."""
        cells = self._cells
        key_counts, copy_counts = np.split(key_counts, [len(cells.signatures)])
        candidate_counts = key_counts - copy_counts[cells.owner]
        is_crowded = key_counts > CROWDED_BUCKET_THRESHOLD
        has_candidates = cells.cheapest(candidate_counts[None])[0] & (
            candidate_counts > 0
        )
        is_complete = cells.mean(has_candidates & is_crowded) == 0
        probe_mask = has_candidates & is_complete[cells.owner]
        # A visit whose selected units have no candidates has no match, so it need not be indexed.
        index_mask = (
            cells.in_visits_of(has_candidates) & (candidate_counts > 0) & ~is_crowded
        )
        key_lists = [
            cells.by_set(cells.signatures[mask], cells.owner[mask])
            for mask in (index_mask, probe_mask)
        ]
        return SignatureAllocation(
            *key_lists, is_complete, cells.mean(candidate_counts)
        )


class DeletionProbing:
    """Single-deletion probing over distinct sets, with up to two units per segment.

    Requires two additional keys per shingle.
    """

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self._cells = Segments(sets, threshold, seed=2)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys to count across all sets, and the weight of each occurrence.

        Segments are indexed by their signature, and deletions by the bitwise complement of theirs.
        The last two groups of keys have zero weight and only look up segments that are one shingle
        longer and one shingle shorter, respectively.
        """
        segment_signatures = self._cells.signatures
        deletion_signatures = (
            segment_signatures[self._cells.member_cell] - self._cells.members
        )
        index_keys = np.concatenate([segment_signatures, ~deletion_signatures])
        return np.concatenate([index_keys, ~index_keys]), np.repeat(
            [1, 0], len(index_keys)
        )

    def allocate(self, key_counts: np.ndarray) -> SignatureAllocation:
        """Allocate units from the global key counts."""
        cells = self._cells
        member_cell = self._cells.member_cell
        split_points = np.cumsum([len(cells.owner), len(member_cell), len(cells.owner)])
        n_equal, _, n_longer, n_shorter = np.split(key_counts, split_points)
        n_equal = n_equal - 1
        costs = np.array(
            [n_equal, n_longer + np.bincount(member_cell, n_shorter, len(n_longer))]
        )
        first_unit, second_unit = selected = cells.cheapest(costs)
        needs_index = cells.in_visits_of((selected * costs).any(axis=0))

        no_segments = np.zeros(len(n_equal), bool)
        no_deletions = np.zeros(len(member_cell), bool)
        index_masks = [
            needs_index & costs.any(0),
            needs_index[member_cell] & (n_shorter > 0),
            no_segments,
            no_deletions,
        ]
        probe_masks = [
            first_unit & (n_equal > 0),
            no_deletions,
            second_unit & (n_longer > 0),
            second_unit[member_cell] & (n_shorter > 0),
        ]
        keys = self.keys()[0]
        set_ids = np.concatenate([cells.owner, cells.owner[member_cell]] * 2)
        key_lists = [
            cells.by_set(keys[mask], set_ids[mask])
            for mask in map(np.concatenate, (index_masks, probe_masks))
        ]
        return SignatureAllocation(
            *key_lists, np.ones(len(cells.sets.sizes), bool), cells.mean(n_equal)
        )
