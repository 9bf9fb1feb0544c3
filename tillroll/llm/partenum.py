"""PartEnum signatures for word-shingle sets, and exact verification of pairs that share a signature.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). The shingle domain is hashed into
*parts*, and each part into three *thirds*. A signature hashes a set's content in two of a part's thirds, giving
three signatures per part. One differing shingle leaves one signature of its part intact, so it takes two to change
all three. The number of parts is fixed per size band, and exceeds what the differences between similar sets can
change completely.

The extra parts allow prefix filtering: a set drops its most frequent signatures, such as those that are empty or
contain only boilerplate, and keeps just enough of the rarest that no similar set can differ in all of them. All sets
use the same signature ordering, so two similar sets both keep the rarest signature they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    run_start_mask,
    slice_batches,
    segment_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_true_runs,
    utf8_bytes,
)
from tillroll.llm.hashing import (
    ascii_lower,
    is_white_space,
    mix_bits,
    hash_spans,
    hash_windows,
)

_THIRDS = 3
# Any value above 1/2 keeps the join exact. Higher values give more signatures to choose from, each with fewer shingles.
_PARTS_PER_DIFFERENCE = 0.75
_EMPTY_PART_LEVEL = 255


class PackedSets(NamedTuple):
    """Sets of integers stored as a flat values array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> PackedSets:
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return PackedSets(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> PackedSets:
        return PackedSets(self.values[mask], lengths_to_offsets(mask)[self.offsets])


def shingle_sets(docs: pa.Table, width: int) -> PackedSets:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``width`` words forms one shingle."""
    sets = []
    for batch in slice_batches(docs.to_batches()):
        text, offsets = utf8_bytes(batch["text"])
        starts, ends, word_offsets = find_true_runs(~is_white_space(text), offsets)
        word_hashes = hash_spans(ascii_lower(text), starts, ends)
        shingles = mix_bits(hash_windows(word_hashes, width))
        for start, end in pairwise(word_offsets.tolist()):
            if end - start >= width:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                sets.append(doc_shingles[run_start_mask(doc_shingles)])
            else:
                sets.append(
                    mix_bits(hash_windows(word_hashes[start:end], max(end - start, 1)))
                )
    return PackedSets(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))


class Signatures:
    """All signatures for a batch of sets. Pairs are matched in the larger set's size band, so a set may be in several."""

    def __init__(self, sets: PackedSets, threshold: Fraction):
        sizes = sets.sizes
        band = _size_band(sizes)
        last_band = _size_band(sizes + _max_symmetric_difference(sizes, threshold))
        n_bands = np.where(sizes > 0, last_band - band + 1, 0)
        self.n_sets = len(sizes)
        self.entrant = parent_indices(n_bands)
        band = concat_ranges(band, n_bands)
        self.allowed = _max_symmetric_difference(sizes, threshold)[self.entrant]
        self.n_parts = (
            _max_symmetric_difference((1 << band) - 1, threshold)
            * _PARTS_PER_DIFFERENCE
        ).astype(np.int64) + 1

        # The thirds are equal-width hash ranges, so each covers a contiguous run of the sorted shingles.
        entry_sets = sets.take(self.entrant)
        n_thirds = _THIRDS * self.n_parts
        third_ids = (
            (entry_sets.values >> np.uint64(33)).view(np.int64)
            * np.repeat(n_thirds, entry_sets.sizes)
        ) >> 31
        third_ids += np.repeat(lengths_to_offsets(n_thirds)[:-1], entry_sets.sizes)
        third_hashes = np.zeros(n_thirds.sum(), np.uint64)
        run_starts = np.flatnonzero(run_start_mask(third_ids))
        third_hashes[third_ids[run_starts]] = np.add.reduceat(
            entry_sets.values, run_starts
        )
        third_hashes = third_hashes.reshape(-1, _THIRDS)
        pair_hashes = (third_hashes + np.roll(third_hashes, 1, axis=1)).ravel()
        self.filled = pair_hashes != 0
        self.hashes = pair_hashes + mix_bits(concat_ranges(band << 40, n_thirds))

    def kept(self, levels: np.ndarray) -> PackedSets:
        """Return each set's rarest signatures, excluding unique ones. ``levels`` ranks non-empty ones by frequency."""
        all_levels = np.full(len(self.hashes), _EMPTY_PART_LEVEL, np.uint8)
        all_levels[self.filled] = levels
        # Most sets have too many unique signatures to be similar to any other set.
        n_unique = (all_levels == 0).reshape(-1, _THIRDS).sum(axis=1)
        part_offsets = lengths_to_offsets(self.n_parts)
        is_candidate = (
            segment_sums(n_unique > 0, part_offsets)
            + segment_sums(n_unique == _THIRDS, part_offsets)
            <= self.allowed
        )

        selected = [self.hashes[:0]]
        sizes = np.zeros(self.n_sets, np.int64)
        for entry in np.flatnonzero(is_candidate):
            span = slice(
                _THIRDS * part_offsets[entry], _THIRDS * part_offsets[entry + 1]
            )
            selected.append(
                _select_rarest_signatures(
                    self.hashes[span], all_levels[span], self.allowed[entry]
                )
            )
            sizes[self.entrant[entry]] += len(selected[-1])
        return PackedSets(np.concatenate(selected), lengths_to_offsets(sizes))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _max_symmetric_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the largest possible symmetric difference between a set of each size and a similar set."""
    return sizes * threshold.denominator // threshold.numerator - sizes


def _select_rarest_signatures(
    hashes: np.ndarray, levels: np.ndarray, max_diff: int
) -> np.ndarray:
    """Return the shared signatures in the shortest rarest-first prefix that ``max_diff`` differences cannot fully change."""
    order = np.lexsort((hashes, levels))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    ranks_by_part = rank.reshape(-1, _THIRDS)
    # The number of differences needed goes up by one at a part's first signature, and again at its last.
    steps = np.concatenate([ranks_by_part.min(axis=1), ranks_by_part.max(axis=1)])
    prefix = order[: np.partition(steps, max_diff)[max_diff] + 1]
    return hashes[prefix[levels[prefix] > 0]]


def merge_similar(
    shingles: PackedSets,
    signatures: PackedSets,
    labels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Assign similar sets their lowest label. Only sets with a shared signature and different labels are compared."""
    labels = labels.copy()
    for index, similar in _iter_similar_sets(shingles, signatures, labels, threshold):
        linked_labels = np.append(labels[similar], labels[index])
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels


def count_similar(
    shingles: PackedSets,
    signatures: PackedSets,
    sides: np.ndarray,
    n_copies: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """For each set, sum ``n_copies`` over the similar sets on a different side of the join."""
    counts = np.zeros(len(sides), np.int64)
    for index, similar in _iter_similar_sets(shingles, signatures, sides, threshold):
        counts[index] += n_copies[similar].sum()
        counts[similar] += n_copies[index]
    return counts


def _iter_similar_sets(
    shingles: PackedSets,
    signatures: PackedSets,
    labels: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the indices of later, similar sets that have a different label.

    The caller may merge ``labels`` in place during iteration.
    """
    sizes = shingles.sizes
    shingles = _OverlapCounter(shingles)
    signatures = _OverlapCounter(signatures)
    num = threshold.numerator
    denom = threshold.denominator
    for index in range(len(labels) - 1):
        candidates = index + 1 + np.flatnonzero(labels[index + 1 :] != labels[index])
        max_overlap = np.minimum(
            shingles.n_shared[candidates], shingles.n_shared[index]
        )
        candidates = candidates[
            (num + denom) * max_overlap >= num * (sizes[index] + sizes[candidates])
        ]
        if len(candidates):
            candidates = candidates[signatures.count(index, candidates) > 0]
            yield index, candidates[
                (num + denom) * shingles.count(index, candidates)
                >= num * (sizes[index] + sizes[candidates])
            ]


class _OverlapCounter:
    """Computes set intersection sizes, storing only the values that occur in more than one set."""

    def __init__(self, sets: PackedSets):
        _, value_ids, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self.sets = PackedSets(value_ids, sets.offsets).where(counts[value_ids] > 1)
        self.n_shared = self.sets.sizes
        self.marked = np.zeros(len(counts), bool)

    def count(self, index: int, candidates: np.ndarray) -> np.ndarray:
        candidate_sets = self.sets.take(candidates)
        self.marked[self.sets.of(index)] = True
        overlaps = segment_sums(
            self.marked[candidate_sets.values], candidate_sets.offsets
        )
        self.marked[self.sets.of(index)] = False
        return overlaps
