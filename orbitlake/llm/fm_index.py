"""A compressed FM-index over the passages of one shard. Search is vectorised across patterns."""

import numpy as np

from orbitlake.llm import arrays

_SEPARATOR = 0


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        remaining_bits = self._words.take(word_idx) >> (positions & 63).view(np.uint64)
        return self._before[1:].take(word_idx) - np.bitwise_count(remaining_bits)


class WaveletTree:
    """A wavelet tree that stores a sequence of symbols `0 .. k` in space close to its entropy.

    Each node splits its symbol range into halves of about equal frequency, so frequent symbols
    have short paths. A node's id is the first symbol of its right half, and 0 denotes a leaf.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = arrays.lengths_to_offsets(np.bincount(sequence, minlength=2))
        alphabet_size = len(self.smaller) - 1
        self._start = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros(2 * alphabet_size, np.int64)
        low = np.array([0])
        high = np.array([alphabet_size])
        child_idx = np.array([0])
        levels, self.size_in_bits = [], 0
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            middle = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2)
            nodes = np.clip(middle, low + 1, high - 1)
            self._children[child_idx] = nodes
            self._start[nodes] = (
                self.size_in_bits + arrays.lengths_to_offsets(sizes)[:-1]
            )
            is_right = sequence >= np.repeat(nodes, sizes)
            levels.append(is_right)
            self.size_in_bits += len(is_right)

            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )
            low = np.concatenate([low, nodes])
            high = np.concatenate([nodes, high])
            child_idx = np.concatenate([2 * nodes, 2 * nodes + 1])
            is_internal = high - low > 1
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            child_idx = child_idx[is_internal]
        self._bits = BitVector(np.concatenate(levels))
        self._ones_before = self._bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each position in `positions[:, i]`."""
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        nodes = np.full(len(symbols), self._children[0])
        while len(query_idx):
            ones = (
                self._bits.rank(self._start[nodes] + positions)
                - self._ones_before[nodes]
            )
            is_right = symbols >= nodes
            zeros = positions - ones
            positions = zeros + is_right * (ones - zeros)
            nodes = self._children[2 * nodes + is_right]
            if not nodes.all():
                done = np.flatnonzero(nodes == 0)
                active = np.flatnonzero(nodes != 0)
                ranks[:, query_idx[done]] = positions.take(done, axis=1)
                query_idx = query_idx[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks


class RangeMinimum:
    """A segment tree of pairwise minima for range-minimum queries over non-empty ranges."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range `[low, high)` contains a value below its limit."""
        found = np.zeros(len(low), bool)
        query_idx = np.arange(len(low))
        for level in self._levels:
            active = np.flatnonzero((low < high) & ~found[query_idx])
            if not len(active):
                break
            query_idx = query_idx[active]
            low = low[active]
            high = high[active]
            found[query_idx] = (
                np.minimum(level[low], level[high - 1]) < limits[query_idx]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


class FmIndex:
    """An FM-index that stores the Burrows-Wheeler transform of its texts in a wavelet tree.

    Texts are the rows of a zero-padded matrix of positive symbols. Each position has a logical
    timestamp: its row's timestamp plus its offset. A search can be restricted to matches that
    start before a timestamp. Neither the texts nor their suffix array are stored.
    """

    def __init__(self, texts: np.ndarray, timestamps: np.ndarray):
        sizes = np.count_nonzero(texts, axis=1) + 1
        terminated = np.pad(texts, ((0, 0), (0, 1)), constant_values=_SEPARATOR)
        text = terminated[np.arange(terminated.shape[1]) < sizes[:, None]]
        suffix_array, self._common = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._dates = RangeMinimum(
            arrays.concat_ranges(timestamps, sizes)[suffix_array]
        )
        self._wider_from = _previous_smaller(self._common)
        self._wider_to = self._size - _previous_smaller(self._common[::-1])[::-1]

    def matching_statistics(
        self, patterns: np.ndarray, timestamps: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest earlier match starting at each pattern position.

        Patterns are padded and timestamped like the texts, and scanned right to left. Each
        backward-search step extends a match by one symbol. If no earlier occurrence remains, the
        match is truncated to its longest prefix with more occurrences, and the step is retried.
        """
        statistics = np.zeros(patterns.shape, np.int32)
        rows = np.arange(len(patterns))
        positions = np.count_nonzero(patterns, axis=1) - 1
        match_lengths = np.zeros(len(rows), np.int64)
        intervals = np.stack([match_lengths, match_lengths + self._size])
        while len(active := np.flatnonzero(positions >= 0)):
            rows = rows[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, axis=1)
            extended = self._step_back(patterns[rows, positions], intervals)
            can_extend = self._dates.any_below(*extended, timestamps[rows] + positions)
            should_advance = can_extend | (match_lengths == 0)
            parent_lengths, parent_intervals = self._shorten(*intervals)
            intervals = np.where(can_extend, extended, parent_intervals)
            match_lengths = np.where(can_extend, match_lengths + 1, parent_lengths)
            statistics[rows, positions] = match_lengths
            positions = positions - should_advance
        return statistics

    def _step_back(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Return the suffix array intervals after prepending each symbol to its current match."""
        in_alphabet = symbols < len(self._transform.smaller) - 1
        symbols = symbols * in_alphabet
        return (
            self._transform.smaller[symbols] + self._transform.rank(symbols, intervals)
        ) * in_alphabet

    def _shorten(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and bounds of each interval's parent LCP interval."""
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return self._common[boundary], np.stack(
            [self._wider_from[boundary], self._wider_to[boundary]]
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and its longest common prefix (LCP) array.

    The LCP array is zero-padded at both ends. Separators are treated as distinct symbols, so no
    common prefix crosses one.
    """
    size = len(text)
    separators = np.flatnonzero(text == _SEPARATOR)
    keys = text.astype(np.int64) + len(separators)
    keys[separators] = np.arange(len(separators))
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int32)
    rank_history = []
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = tied_suffixes = suffix_array[tied][order]
        starts, counts = arrays.runs(keys[order])
        ranks[tied_suffixes] = np.repeat(tied[starts], counts)
        tied = tied[np.repeat(counts > 1, counts)]
        tied_suffixes = suffix_array[tied]
        keys = (
            ranks[tied_suffixes].astype(np.int64) * size
            + ranks[tied_suffixes + (1 << len(rank_history))]
        )
        rank_history.append(ranks.copy())

    lcp = np.zeros(size - 1, np.int32)
    for level, ranks in reversed(list(enumerate(rank_history[:-1]))):
        equal = ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        lcp += equal.astype(np.int32) << level
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each position, or 0 if there is none."""
    nearest = np.maximum(np.arange(len(values), dtype=np.int32) - 1, 0) * (values > 0)
    active = np.flatnonzero(values)
    while len(active := active[values[nearest[active]] >= values[active]]):
        nearest[active] = nearest[nearest[active]]
    return nearest
