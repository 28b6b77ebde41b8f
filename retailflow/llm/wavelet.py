"""A compressed wavelet tree with vectorized rank queries."""

from __future__ import annotations

import numpy as np

_LEAF = -1


class WaveletTree:
    """Stores a symbol sequence using at most its entropy plus two bits per symbol.

    Every symbol from 0 to the maximum must occur, and the maximum must be at least 1. Each node
    splits its symbol range at the point that best balances the counts, so frequent symbols have
    short paths. The bits of all nodes are stored in a single bit vector in level order.
    """

    def __init__(self, symbols: np.ndarray):
        # For each symbol, the total count of all smaller symbols.
        self.below = cum_counts = np.append(0, np.bincount(symbols).cumsum())
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits, pivots, sizes, children = [], [], [], []
        while len(low):
            midpoint = (cum_counts[low] + cum_counts[high]) / 2
            pivot = np.searchsorted(cum_counts, midpoint)
            pivot -= midpoint - cum_counts[pivot - 1] < cum_counts[pivot] - midpoint
            pivots.append(pivot.clip(low + 1, high - 1))
            sizes.append(cum_counts[high] - cum_counts[low])
            bits.append(symbols >= np.repeat(pivots[-1], sizes[-1]))

            low = np.append(low, pivots[-1])
            high = np.append(pivots[-1], high)
            is_internal = high - low > 1
            node_ids = sum(map(len, pivots)) + is_internal.cumsum() - 1
            children.append(
                np.where(is_internal, node_ids, _LEAF).reshape(2, -1).T.ravel()
            )
            symbols = np.append(symbols[~bits[-1]], symbols[bits[-1]])
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

        self._middles, self._children, sizes = map(
            np.concatenate, (pivots, children, sizes)
        )
        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = np.append(0, np.bitwise_count(self._words).cumsum(dtype=np.int64))
        self._starts = sizes.cumsum() - sizes
        self._ones_at_start = self._ones_before(self._starts)

    @property
    def bit_count(self) -> int:
        """The length of the bit vector."""
        return 8 * self._words.nbytes

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its positions, given as one column per symbol."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.intp)
        while len(query_ids):
            ones = (
                self._ones_before(self._starts[nodes] + positions)
                - self._ones_at_start[nodes]
            )
            goes_right = symbols >= self._middles[nodes]
            positions = np.where(goes_right, ones, positions - ones)
            nodes = self._children[2 * nodes + goes_right]
            if len(finished := np.flatnonzero(nodes == _LEAF)):
                ranks[:, query_ids[finished]] = positions[:, finished]
                pending = np.flatnonzero(nodes != _LEAF)
                query_ids = query_ids[pending]
                nodes = nodes[pending]
                symbols = symbols[pending]
                positions = positions.take(pending, axis=1)
        return ranks

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        high_bits = self._words[word_indices] >> (positions & 63).view(np.uint64)
        return self._ones[word_indices + 1] - np.bitwise_count(high_bits)
