"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the passages of one shard.

Multikey quicksort orders most suffixes by their first few bytes. Groups that remain tied have
long common prefixes, which quicksort would scan repeatedly, so they are sorted with blind tries.
Both steps are vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orbitlake.llm import arrays

_KEY_BYTES = 8


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = 16
) -> np.ndarray:
    """Return the suffix array rank for each start offset, comparing the first `depth` bytes.

    Tied suffixes share the lowest rank of their group. Every suffix must be at least `depth`
    bytes long.
    """
    shallow_depth = min(shallow_depth, depth)
    ranks = _multikey_quicksort(data, starts, shallow_depth)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied) and depth > shallow_depth:
        tails = sliding_window_view(data, depth - shallow_depth)[
            starts[tied] + shallow_depth
        ]
        ranks[tied] += BlindTries(tails, arrays.factorize(ranks[tied])).ranks()
    return ranks


def _multikey_quicksort(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank suffixes by three-way partitioning each group around an eight-byte pivot key.

    Only the partition equal to the pivot advances to the next key.
    """
    padded = np.pad(data, (0, 2 * _KEY_BYTES))
    key_at = np.ndarray(len(data) + _KEY_BYTES, ">u8", padded, strides=1)

    def read_keys(suffixes: np.ndarray, key_offsets: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.clip(key_offsets + _KEY_BYTES - depth, 0, _KEY_BYTES - 1)
        return key_at[starts[suffixes] + key_offsets] >> excess_bits.astype(np.uint64)

    ranks = np.zeros(len(starts), np.int64)
    indices = np.arange(len(starts))
    keys = read_keys(indices, np.zeros(1, np.int64))
    sizes, base_ranks, depths = np.array([len(starts)]), np.array([0]), np.array([0])
    rng = np.random.default_rng(0)
    while len(indices):
        offsets = arrays.lengths_to_offsets(sizes)[:-1]
        a, b, c = keys[offsets + (rng.random((3, len(sizes))) * sizes).astype(np.int64)]
        pivots = np.repeat(np.clip(c, np.minimum(a, b), np.maximum(a, b)), sizes)
        below, above = keys < pivots, keys > pivots
        n_lt, n_gt = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (below, above)
        )
        partitions = [np.flatnonzero(mask) for mask in (below, above, ~(below | above))]
        order = np.concatenate(partitions)
        indices, keys = indices[order], keys[order]

        equal = slice(len(order) - len(partitions[2]), None)
        keys[equal] = read_keys(
            indices[equal], np.repeat(depths + _KEY_BYTES, sizes - n_lt - n_gt)
        )
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + sizes - n_gt, base_ranks + n_lt]
        )
        depths = np.concatenate([depths, depths, depths + _KEY_BYTES])
        sizes = np.concatenate([n_lt, n_gt, sizes - n_lt - n_gt])

        unsorted = (sizes > 1) & (depths < depth)
        active = np.repeat(unsorted, sizes)
        ranks[indices[~active]] = np.repeat(base_ranks, sizes * ~unsorted)
        indices, keys = indices[active], keys[active]
        sizes, base_ranks, depths = (
            arr.compress(unsorted) for arr in (sizes, base_ranks, depths)
        )
    return ranks


class BlindTries:
    """One binary Patricia trie per group, over byte strings of equal length.

    A node stores only the index of the bit at which its subtrees differ. To insert a string, its
    bits are followed to a leaf, and a single comparison with that leaf gives the branching bit.
    Insertions are vectorized; when several target the same link, all but one are retried.

    The link array holds the roots, then two links per node. A link `~i` is the leaf of string `i`.
    """

    def __init__(self, strings: np.ndarray, groups: np.ndarray):
        first_indices = arrays.first_occurrence_indices(groups)
        self._strings = strings
        self._roots = len(first_indices)
        self._nodes = 0
        self._bit = np.zeros(len(strings), np.int64)
        self._links = np.concatenate(
            [~first_indices, np.zeros(2 * len(strings), np.int64)]
        )
        self._leaf_of = np.arange(len(strings))
        pending = np.delete(self._leaf_of, first_indices)
        links = groups[pending]
        while len(pending):
            pending, links = self._insert(pending, links)

    def ranks(self) -> np.ndarray:
        """Count the smaller strings in each string's group, using left-to-right leaf order."""
        levels, links = [], np.arange(self._roots)
        while len(inner := links[self._links[links] >= 0]):
            left = self._roots + 2 * self._links[inner]
            levels.append((inner, left))
            links = np.concatenate([left, left + 1])

        leaves = np.flatnonzero(self._links < 0)
        subtree_sizes, offsets = np.zeros((2, len(self._links)), np.int64)
        subtree_sizes[leaves] = np.bincount(self._leaf_of)[~self._links[leaves]]
        for inner, left in reversed(levels):
            subtree_sizes[inner] = subtree_sizes[left] + subtree_sizes[left + 1]
        for inner, left in levels:
            offsets[left], offsets[left + 1] = (
                offsets[inner],
                offsets[inner] + subtree_sizes[left],
            )
        ranks = np.zeros(len(self._strings), np.int64)
        ranks[~self._links[leaves]] = offsets[leaves]
        return ranks[self._leaf_of]

    def _insert(
        self, pending: np.ndarray, links: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert strings at or below their links, and return conflicting insertions to retry."""
        bit_limits = np.full(len(pending), 8 * self._strings.shape[1])
        leaves = ~self._links[self._descend(pending, links, bit_limits)]
        diff = self._strings.take(pending, axis=0) ^ self._strings.take(leaves, axis=0)
        byte_idx = (diff != 0).argmax(axis=1)
        first_diff = diff[np.arange(len(pending)), byte_idx]
        is_new = first_diff > 0
        self._leaf_of[pending[~is_new]] = leaves[~is_new]

        pending = pending[is_new]
        bits = 8 * byte_idx[is_new] + 8 - np.frexp(first_diff[is_new])[1]
        links = self._descend(pending, links[is_new], bits)
        target_links, selected = np.unique(links, return_index=True)
        nodes = self._nodes + np.arange(len(target_links))
        side = self._bits_of(pending[selected], bits[selected])
        self._bit[nodes] = bits[selected]
        self._links[self._roots + 2 * nodes + side] = ~pending[selected]
        self._links[self._roots + 2 * nodes + 1 - side] = self._links[target_links]
        self._links[target_links] = nodes
        self._nodes += len(nodes)
        return np.delete(pending, selected), np.delete(links, selected)

    def _descend(
        self, strings: np.ndarray, links: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Follow each string to a leaf, or to the first node testing a bit at or past its limit."""
        links, idx = links.copy(), np.arange(len(strings))
        while len(idx):
            nodes = self._links[links[idx]]
            active = (nodes >= 0) & (self._bit[nodes] < limits[idx])
            idx, nodes = idx[active], nodes[active]
            links[idx] = (
                self._roots + 2 * nodes + self._bits_of(strings[idx], self._bit[nodes])
            )
        return links

    def _bits_of(self, strings: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._strings[strings, bits >> 3] >> (7 - (bits & 7)) & 1
