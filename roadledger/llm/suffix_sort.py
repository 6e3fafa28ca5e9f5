"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all buckets of a task.

Multikey quicksort sorts the suffixes to a shallow depth, which resolves most of them. The groups that
are still tied have long common prefixes. Each is inserted into a blind trie, which tests only the bits where
its members differ instead of repeatedly comparing the common prefix. Both steps process all groups together,
so every operation is vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roadledger.llm.batches import sizes_to_offsets, sliding_8byte_view

SHALLOW_DEPTH = 32

_COMPARISON_CHUNK_SIZE = 4096


def rank_suffixes(
    content: np.ndarray, starts: np.ndarray, buckets: np.ndarray, length: int
) -> np.ndarray:
    """Rank the suffixes by bucket number, then by their first ``length`` bytes.

    Ties share the minimum rank. Each suffix must have at least ``length`` bytes, and ``length`` must be at least 8.
    """
    # Randomize the order so that the last member of each group is a random pivot.
    permutation = np.random.default_rng(0).permutation(len(starts))
    starts = starts[permutation]
    ranks = sizes_to_offsets(np.bincount(buckets))[buckets[permutation]]
    depth = min(SHALLOW_DEPTH, length) // 8 * 8
    tied = _multikey_quicksort(content, starts, ranks, depth)
    if depth < length and len(tied):
        ranks[tied] += _BlindTries(
            content, starts[tied] + depth, ranks[tied], length - depth
        ).places()
    result = np.empty_like(ranks)
    result[permutation] = ranks
    return result


def _multikey_quicksort(
    content: np.ndarray, starts: np.ndarray, ranks: np.ndarray, shallow_depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place, eight bytes per key, and return the suffixes still tied at ``shallow_depth``.

    Suffixes with the same rank form a group. Each group is three-way partitioned around its pivot, and only
    the suffixes equal to the pivot advance to the next key.
    """
    keys_by_offset = sliding_8byte_view(content, ">u8").astype(np.uint64)
    pivots = np.empty(len(starts), np.uint64)
    is_tied = np.zeros(len(starts), bool)
    sizes = np.zeros(3 * len(starts), np.int64)
    active = np.arange(len(starts))
    depths = np.zeros(len(starts), np.int64)
    while len(active):
        groups = ranks[active]
        keys = keys_by_offset[starts[active] + depths]
        pivots[groups] = keys
        pivot = pivots[groups]
        ge_pivot, gt_pivot = keys >= pivot, keys > pivot
        partitions = 3 * groups + ge_pivot + gt_pivot
        np.add.at(sizes, partitions, 1)
        ranks[active] = (
            groups + ge_pivot * sizes[3 * groups] + gt_pivot * sizes[3 * groups + 1]
        )
        depths += 8 * (keys == pivot)
        unresolved = sizes[partitions] > 1
        at_max_depth = depths == shallow_depth
        sizes[partitions] = 0
        is_tied[active[unresolved & at_max_depth]] = True
        active = active[unresolved & ~at_max_depth]
        depths = depths[unresolved & ~at_max_depth]
    return np.flatnonzero(is_tied)


class _BlindTries:
    """One binary trie per group, whose internal nodes store only the position of the bit they test.

    String i is leaf i, and the internal node created by inserting it is node n + i. ``_edges`` stores the two
    children of each internal node, followed by the root of each group.
    """

    def __init__(
        self, content: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int
    ) -> None:
        self._content = content
        self._starts = starts
        self._length = length
        self._n = len(starts)
        self._roots = 2 * self._n + groups
        self._edges = np.empty(self._roots.max() + 1, np.int64)
        self._tested_bit = np.empty(self._n, np.int64)
        self._leaf = np.arange(self._n)
        self._edges[self._roots] = self._leaf
        pending = np.flatnonzero(self._edges[self._roots] != self._leaf)
        while len(pending):
            pending = self._insert(pending)

    def places(self) -> np.ndarray:
        """Return each string's rank within its group: the number of smaller strings."""
        leaf_counts = np.bincount(self._leaf, minlength=self._n)
        leaves = np.flatnonzero(leaf_counts)
        subtree_sizes = np.zeros(2 * self._n, np.int64)
        ranks = np.zeros(self._n, np.int64)
        for active, edges in self._walk(leaves):
            np.add.at(subtree_sizes, edges, leaf_counts[leaves[active]])
        for active, edges in self._walk(leaves):
            ranks[leaves[active]] += (edges & 1) * subtree_sizes[edges ^ 1]
        return ranks[self._leaf]

    def _insert(self, strings: np.ndarray) -> np.ndarray:
        """Insert one string per target edge, and return the strings still to be inserted."""
        nearest_leaves = self._edges[self._last_edge(strings)]
        bits = self._first_difference(strings, nearest_leaves)
        is_duplicate = bits < 0
        self._leaf[strings[is_duplicate]] = nearest_leaves[is_duplicate]
        strings = strings[~is_duplicate]
        bits = bits[~is_duplicate]

        edges = self._last_edge(strings, bits)
        old_children = self._edges[edges]
        self._edges[edges] = self._n + strings
        is_inserted = self._edges[edges] == self._n + strings
        new_leaves = strings[is_inserted]
        bits = bits[is_inserted]
        leaf_edges = 2 * new_leaves + self._bit(new_leaves, bits)
        (
            self._tested_bit[new_leaves],
            self._edges[leaf_edges],
            self._edges[leaf_edges ^ 1],
        ) = (bits, new_leaves, old_children[is_inserted])
        return strings[~is_inserted]

    def _walk(
        self, strings: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each level's active strings and their edges, traversing only nodes that test a bit before ``stop_bits``."""
        active = np.arange(len(strings))
        edges = self._roots[strings]
        while len(active):
            nodes = self._edges[edges] - self._n
            can_descend = nodes >= 0
            if stop_bits is not None:
                can_descend &= self._tested_bit[nodes] < stop_bits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges = 2 * nodes + self._bit(strings[active], self._tested_bit[nodes])
            yield active, edges

    def _last_edge(
        self, strings: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> np.ndarray:
        last_edges = self._roots[strings]
        for active, edges in self._walk(strings, stop_bits):
            last_edges[active] = edges
        return last_edges

    def _bit(self, strings: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._content[self._starts[strings] + (bits >> 3)] >> (7 - (bits & 7)) & 1
        )

    def _first_difference(
        self, strings: np.ndarray, other_strings: np.ndarray
    ) -> np.ndarray:
        """Return the position of the first differing bit of each pair, or -1 if they are equal."""
        windows = sliding_window_view(self._content, self._length)
        left_starts = self._starts[strings]
        right_starts = self._starts[other_strings]
        byte_offsets = np.empty(len(strings), np.int64)
        for start in range(0, len(strings), _COMPARISON_CHUNK_SIZE):
            chunk = slice(start, start + _COMPARISON_CHUNK_SIZE)
            byte_offsets[chunk] = (
                windows[left_starts[chunk]] != windows[right_starts[chunk]]
            ).argmax(axis=1)
        diff_bits = (
            self._content[left_starts + byte_offsets]
            ^ self._content[right_starts + byte_offsets]
        )
        _, bit_length = np.frexp(diff_bits)
        return np.where(diff_bits > 0, 8 * byte_offsets + 8 - bit_length, -1)
