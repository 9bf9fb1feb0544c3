"""Deep-shallow suffix sorting for one partition of a suffix array.

See Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004). Each step
is vectorized across all groups that are still tied, so the per-suffix work runs in NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sliding_byte_keys(text: np.ndarray) -> np.ndarray:
    """Return a view of each 8-byte window as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(
        max(len(text) - KEY_BYTES + 1, 0),
        ">u8",
        np.ascontiguousarray(text),
        strides=(1,),
    )


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
    max_trie: int = 32,
) -> np.ndarray:
    """Return the suffix array: ``starts`` sorted by bucket, then by each suffix's first ``depth`` bytes (8 or more).

    Multikey quicksort sorts by the first ``shallow_depth`` bytes, and a blind trie sorts each group still tied.
    As in the paper, groups larger than ``max_trie`` (at most 256) are partitioned further before using a trie.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    suffixes = starts[bucket_order]
    keys = sliding_byte_keys(text)
    offsets = np.flatnonzero(run_start_mask(buckets[bucket_order]))
    sizes = np.diff(offsets, append=len(starts))
    prefix_lengths = np.zeros(len(offsets), np.int64)
    deep_offsets = [offsets[:0]]
    deep_sizes = [sizes[:0]]
    rng = np.random.default_rng(0)
    while len(offsets):
        is_tied = (sizes > 1) & (prefix_lengths < depth)
        is_deep = is_tied & (prefix_lengths >= shallow_depth) & (sizes <= max_trie)
        deep_offsets.append(offsets[is_deep])
        deep_sizes.append(sizes[is_deep])
        shallow_idx = np.flatnonzero(is_tied & ~is_deep)
        offsets = offsets[shallow_idx]
        sizes = sizes[shallow_idx]
        prefix_lengths = prefix_lengths[shallow_idx]
        # The last key overlaps the known common prefix to avoid reading past the depth.
        offsets, sizes = _partition(
            suffixes,
            keys,
            offsets,
            sizes,
            np.minimum(prefix_lengths, depth - KEY_BYTES),
            rng,
        )
        prefix_lengths = np.concatenate(
            [prefix_lengths, prefix_lengths + KEY_BYTES, prefix_lengths]
        )
    offsets = np.concatenate(deep_offsets)
    sizes = np.concatenate(deep_sizes)
    if len(offsets):
        tied_suffixes = suffixes[concat_ranges(offsets, sizes)]
        tails = sliding_window_view(text, depth - shallow_depth)[
            tied_suffixes + shallow_depth
        ]
        suffixes[np.repeat(offsets, sizes) + _BlindTries(tails, sizes).ranks()] = (
            tied_suffixes
        )
    return suffixes


def differs_from_previous(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose common prefix with the previous suffix is shorter than ``depth``."""
    keys = sliding_byte_keys(text)
    matching_idx = np.arange(1, len(suffixes))
    for offset in [*range(0, depth - KEY_BYTES, KEY_BYTES), depth - KEY_BYTES]:
        matching_idx = matching_idx[
            keys[suffixes[matching_idx] + offset]
            == keys[suffixes[matching_idx - 1] + offset]
        ]
    differs = np.ones(len(suffixes), bool)
    differs[matching_idx] = False
    return differs


def _partition(
    suffixes: np.ndarray,
    keys: np.ndarray,
    offsets: np.ndarray,
    size: np.ndarray,
    key_offsets: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Partition each group in place around a pivot. Return offsets and sizes: all lower parts, equal, then higher."""
    group_ids = parent_indices(size)
    group_suffixes = suffixes[concat_ranges(offsets, size)]
    sort_keys = keys[group_suffixes + key_offsets[group_ids]].astype(np.uint64)
    pivots = sort_keys[lengths_to_offsets(size)[:-1] + rng.integers(size)][group_ids]
    part_offsets, part_sizes = [], []
    for part_idx in map(
        np.flatnonzero, (sort_keys < pivots, sort_keys == pivots, sort_keys > pivots)
    ):
        counts = np.bincount(group_ids[part_idx], minlength=len(size))
        suffixes[concat_ranges(offsets, counts)] = group_suffixes[part_idx]
        part_offsets.append(offsets)
        part_sizes.append(counts)
        offsets = offsets + counts
    return np.concatenate(part_offsets), np.concatenate(part_sizes)


class _BlindTries:
    """A batch of binary blind tries, one per group of ``size`` consecutive strings.

    A node stores only its branching bit position. An insert follows those bits to a leaf, compares the full
    string with that leaf, and branches at the first differing bit. String ``i`` owns leaf ``n + i`` and internal
    node ``i``. The first string of a trie needs no internal node, so that node's left link points to the root.
    """

    def __init__(self, strings: np.ndarray, size: np.ndarray):
        self.n = len(strings)
        self.head = np.repeat(lengths_to_offsets(size)[:-1], size)
        index_in_group = np.arange(self.n) - self.head
        # Append a unique tie-breaker byte to distinguish duplicate strings.
        self.strings = np.column_stack([strings, index_in_group.astype(np.uint8)])
        self.beyond_all_bits = 8 * self.strings.shape[1]
        self.bit = np.full(2 * self.n, self.beyond_all_bits)
        self.n_leaves = np.ones(2 * self.n, np.int64)
        self.links = np.repeat(self.n + np.arange(self.n), 2)
        for index in range(1, size.max()):
            self._insert(np.flatnonzero(index_in_group == index))

    def ranks(self) -> np.ndarray:
        """Return each string's rank within its trie, i.e. the number of leaves to the left of its leaf."""
        rank = np.zeros(self.n, np.int64)
        string_ids = np.arange(self.n)
        node = self.links[2 * self.head]
        while len(string_ids):
            side = self._bit_of(string_ids, self.bit[node])
            rank[string_ids] += side * self.n_leaves[self.links[2 * node]]
            node = self.links[2 * node + side]
            string_ids = string_ids[node < self.n]
            node = node[node < self.n]
        return rank

    def _insert(self, ids: np.ndarray) -> None:
        leaf = self.links[
            self._descend(ids, np.full(len(ids), self.beyond_all_bits), added=0)
        ]
        difference = self.strings[ids] ^ self.strings[leaf - self.n]
        byte = (difference != 0).argmax(axis=1)
        bit = 8 * byte + _LEADING_ZEROS[difference[np.arange(len(ids)), byte]]
        link = self._descend(ids, bit, added=1)
        side = self._bit_of(ids, bit)
        subtree = self.links[link]
        self.bit[ids], self.n_leaves[ids] = bit, self.n_leaves[subtree] + 1
        self.links[2 * ids + side], self.links[2 * ids + 1 - side], self.links[link] = (
            self.n + ids,
            subtree,
            ids,
        )

    def _descend(
        self, string_ids: np.ndarray, stop_bit: np.ndarray, added: int
    ) -> np.ndarray:
        """Return the link to the first node on each string's path that does not branch before its ``stop_bit``."""
        link = 2 * self.head[string_ids]
        active = np.arange(len(string_ids))
        while len(
            active := active[self.bit[self.links[link[active]]] < stop_bit[active]]
        ):
            node = self.links[link[active]]
            self.n_leaves[node] += added
            link[active] = 2 * node + self._bit_of(string_ids[active], self.bit[node])
        return link

    def _bit_of(self, string_ids: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return (self.strings[string_ids, bit >> 3] >> (7 - (bit & 7))) & 1
