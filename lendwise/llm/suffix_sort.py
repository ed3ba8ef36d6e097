"""Sort suffixes by comparing hashes of their prefixes.

Two suffixes are compared by a binary search for the length of their common
start: equal polynomial hashes mean equal bytes up to there.  That takes a number
of steps that grows with the logarithm of their length.  A mergesort does all
comparisons of a level at once, and the bytes themselves confirm each final
neighbour, so colliding hashes can't make different strings equal.
"""

from __future__ import annotations

import numpy as np

from lendwise.llm.arrow_text import byte_codes, prefix_hash, range_hash


class Suffixes:
    """Suffixes of `data`, from `starts` up to `ends`."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.lengths = data, starts, ends - starts
        self.prefix = prefix_hash(byte_codes(data))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes a[i] and b[i]."""
        low, high = np.zeros(len(a), dtype=np.int64), np.minimum(self.lengths[a], self.lengths[b])
        x, y = self.starts[a], self.starts[b]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = range_hash(self.prefix, x, x + middle) == range_hash(self.prefix, y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether a[i] sorts before b[i]; a suffix follows its own prefixes."""
        n = self.common(a, b)
        a_ends, b_ends = n == self.lengths[a], n == self.lengths[b]
        last = len(self.data) - 1
        smaller = self.data[np.minimum(self.starts[a] + n, last)] < self.data[np.minimum(self.starts[b] + n, last)]
        return np.where(a_ends & b_ends, or_equal, np.where(a_ends, True, np.where(b_ends, False, smaller)))

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of suffixes within each group (`groups` must be sorted), and the
        length that each shares with the one before it; -1 for the first of a group."""
        n = len(groups)
        order = np.arange(n)
        first = np.searchsorted(groups, groups, side="left")
        end = np.searchsorted(groups, groups, side="right")
        width = 1
        while width < n:
            middles = np.arange(width, n, 2 * width)
            middles = middles[groups[middles - 1] == groups[middles]]
            if len(middles):
                lows = np.maximum(middles - width, first[middles])
                self._merge(order, lows, middles, np.minimum(middles + width, end[middles]))
            width *= 2
        shared = np.full(n, -1, dtype=np.int64)
        inner = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        shared[inner] = self._confirmed(order[inner - 1], order[inner])
        return order, shared

    def _merge(self, order: np.ndarray, lows: np.ndarray, middles: np.ndarray, highs: np.ndarray) -> None:
        sizes = highs - lows
        run = np.repeat(np.arange(len(lows)), sizes)
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lows[run]
        left = at < middles[run]
        low, high = np.where(left, middles[run], lows[run]), np.where(left, highs[run], middles[run])
        base = low.copy()
        while len(todo := np.flatnonzero(low < high)):
            middle = (low[todo] + high[todo]) // 2
            # equal suffixes keep their order: those of the left run come first
            less = self.before(order[middle], order[at[todo]], or_equal=~left[todo])
            low[todo], high[todo] = np.where(less, middle + 1, low[todo]), np.where(less, high[todo], middle)
        own = np.where(left, at - lows[run], at - middles[run])
        order[lows[run] + own + low - base] = order[at]

    def _confirmed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common lengths, checked byte by byte."""
        claimed = self.common(a, b)
        total = np.cumsum(claimed)
        pair = np.repeat(np.arange(len(a)), claimed)
        step = np.arange(len(pair)) - (total - claimed)[pair]
        wrong = np.flatnonzero(self.data[self.starts[a][pair] + step] != self.data[self.starts[b][pair] + step])
        np.minimum.at(claimed, pair[wrong], step[wrong])
        return claimed
