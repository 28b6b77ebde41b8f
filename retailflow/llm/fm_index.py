"""An FM-index (Ferragina and Manzini, 2000) over passages tagged with integer owner ids.

Matching statistics use backward search, as in Ohlebusch, Gog and Kügel (2010): a match is extended
to the left by one rank query, and on failure is truncated on the right to its longest prefix with
more occurrences. All searches in a shard are vectorized, with one array operation per step.
"""

from __future__ import annotations

import numpy as np

from retailflow.llm.wavelet import WaveletTree

SEPARATOR = 0


class FMIndex:
    """Stores the Burrows-Wheeler transform of `symbols` in a wavelet tree, without the source text.

    `SEPARATOR` must precede and follow every passage, and `owners` has one owner id per symbol.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray):
        suffix_array, lcp = _build_suffix_and_lcp_arrays(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._common = _MinSegmentTree(lcp)
        self._owners = _MinSegmentTree(owners[suffix_array])

    def matching_statistics(
        self, symbols: np.ndarray, query_owners: np.ndarray, min_length: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match from each position among lower owner ids.

        `symbols` holds query passages of indexed symbols, delimited as in the index, and
        `query_owners` has one owner id per passage. Lengths below `min_length` may be reported as 0.
        """
        separators = np.flatnonzero(symbols == SEPARATOR)
        match_lengths = np.zeros(len(symbols), np.int32)
        zeros = np.zeros(len(query_owners), np.intp)
        searches = np.stack(
            [
                separators[:-1],
                separators[1:] - 1,
                query_owners,
                zeros,
                zeros,
                zeros + self._size,
            ]
        )
        while True:
            left_separator, position, _, length = searches[:4]
            is_active = (position > left_separator) & (
                position - left_separator + length >= min_length
            )
            searches = searches.compress(is_active, axis=1)
            if not searches.size:
                return match_lengths
            (_, position, query_owner, length), intervals = searches[:4], searches[4:]

            next_symbols = symbols[position]
            extended = self._transform.below[next_symbols] + self._transform.rank(
                next_symbols, intervals
            )
            can_extend = self._owners.any_below(*extended, query_owner)
            np.copyto(intervals, extended, where=can_extend)
            length += can_extend
            is_resolved = can_extend | (length == 0)
            match_lengths[position[is_resolved]] = length[is_resolved]
            position -= is_resolved
            unresolved = np.flatnonzero(~is_resolved)
            length[unresolved], intervals[:, unresolved] = self._widened(
                *intervals[:, unresolved]
            )

    def _widened(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and suffix array bounds of each match's parent LCP interval."""
        length = np.maximum(self._common.at(low), self._common.at(high))
        intervals = np.tile([[0], [self._size]], len(low))
        non_root = np.flatnonzero(length)
        intervals[0, non_root] = self._common.nearest_below(
            low[non_root], length[non_root], -1
        )
        intervals[1, non_root] = self._common.nearest_below(
            high[non_root], length[non_root], 1
        )
        return length, intervals


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Each separator is treated as a unique symbol, so the longest passage bounds the iteration count.
    """
    size = len(symbols)
    is_separator = symbols == SEPARATOR
    ranks = [
        np.where(is_separator, is_separator.cumsum(), symbols + size).astype(np.int32)
    ]
    while True:
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffix_array = np.argsort(keys)
        is_new_rank = np.diff(keys[suffix_array], prepend=-1) > 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = is_new_rank.cumsum()

    lcp = np.zeros(size - 1, np.intp)
    for power, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) << power
    return suffix_array, np.pad(lcp, 1)


class _MinSegmentTree:
    """A range-minimum segment tree over non-negative integers, stored in the smallest dtype."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        self._tree = tree = np.zeros(2 * self._leaves, np.min_scalar_type(values.max()))
        tree[self._leaves : self._leaves + len(values)] = values
        for level_start in reversed(
            [1 << depth for depth in range(len(values).bit_length())]
        ):
            children = tree[2 * level_start : 4 * level_start]
            tree[level_start : 2 * level_start] = np.minimum(
                children[::2], children[1::2]
            )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._tree[positions + self._leaves]

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range `[low, high)` contains a value less than its bound."""
        found = np.zeros(len(low), bool)
        active = np.flatnonzero(low < high)
        first = low[active] + self._leaves
        last = high[active] + self._leaves - 1
        while len(active):
            found[active] = hit = (
                np.minimum(self._tree[first], self._tree[last]) < bounds[active]
            )
            first, last = (first + 1) >> 1, (last - 1) >> 1
            remaining = np.flatnonzero(~hit & (first <= last))
            active = active[remaining]
            first = first[remaining]
            last = last[remaining]
        return found

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the first value below its bound from each position, in direction `step` (1 or -1).

        The search includes the starting position and returns the index of the value found.
        """
        nearest = positions.copy()
        active = np.arange(len(positions))
        nodes = positions + self._leaves
        near_child = int(step < 0)
        while len(active):
            has_match = self._tree[nodes] < bounds[active]
            nearest[active] = nodes - self._leaves
            remaining = np.flatnonzero(~has_match | (nodes < self._leaves))
            neighbors = nodes + step
            next_nodes = np.where(
                has_match,
                2 * nodes + near_child,
                neighbors >> (neighbors & 1 == near_child),
            )
            active = active[remaining]
            nodes = next_nodes[remaining]
        return nearest
