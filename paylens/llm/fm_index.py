"""A compressed full-text index over word numbers, searched in batches."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a position, on one packed bit row per symbol
    bit with the number of ones before every 64 of them."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.levels = []
        self.n_bits = n_bits
        for bit in range(n_bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            room = np.zeros(-(-(len(ones) + 1) // 64) * 64, bool)
            room[:len(ones)] = ones
            packed = np.packbits(room, bitorder="little").view(np.uint64)
            before = np.cumsum(np.append(0, np.bitwise_count(packed)),
                               dtype=np.int32)
            self.levels.append((packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where ``at`` ends up after following each symbol's bits down."""
        for level, (packed, before, n_zeros) in enumerate(self.levels):
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            one = symbols >> (self.n_bits - 1 - level) & 1
            at = np.where(one == 1, n_zeros + ones, at - ones)
        return at


class FMIndex:
    """Backward search over ``text``, an array of word numbers in which 0
    separates passages. Matches are followed up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        self.depth = depth
        rank, width = text.astype(np.int64), 1
        at_depth = None
        while True:
            # Ranks by the first ``width`` words; two overlapping ranks order
            # by the first ``depth`` words once they reach that far.
            if width < depth <= 2 * width or (width == 1 and depth == 1):
                at_depth = self._pair(rank, depth - width)
            pair = self._pair(rank, width)
            order = np.argsort(pair, kind="stable")
            ranked = pair[order]
            new = np.append(0, np.cumsum(ranked[1:] != ranked[:-1]))
            rank = np.empty(n, np.int64)
            rank[order] = new
            width *= 2
            if new[-1] == n - 1:
                break
        if at_depth is None:  # fewer words already tell all suffixes apart
            at_depth = rank
        self.suffixes = order
        before = text[order - 1]
        n_bits = max(1, int(text.max()).bit_length())
        self.first = np.searchsorted(np.sort(text), np.arange(text.max() + 1))
        self.tree = WaveletMatrix(before, n_bits)
        self.origin = self.tree.place(np.arange(text.max() + 1),
                                      np.zeros(text.max() + 1, np.int64))
        # Suffixes that share their first ``depth`` words form a class.
        same = at_depth[order]
        self.starts = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
        self.of_suffix = np.repeat(np.arange(len(self.starts)),
                                   np.diff(np.append(self.starts, n)))
        self.stops = np.append(self.starts[1:], n)

    @staticmethod
    def _pair(rank: np.ndarray, shift: int) -> np.ndarray:
        later = np.zeros(len(rank), np.int64)
        later[:len(rank) - shift] = rank[shift:] + 1
        return rank * (int(rank.max()) + 2) + later

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Suffix ranges of the matches with ``words`` put before them."""
        base = self.first[words] - self.origin[words]
        return (base + self.tree.place(words, low),
                base + self.tree.place(words, high))

    def match_classes(self, text: np.ndarray, begins: np.ndarray,
                      ends: np.ndarray):
        """Stream passages ``text[begin:end]`` backwards through the index.

        Yields ``(passage, offset, class)`` arrays for every place from which
        a passage matches the index over at least ``depth`` words. Matching
        lengths are followed up to ``depth``: a longer match is cut back to
        the suffixes that share its first ``depth`` words.
        """
        active = np.arange(len(begins))
        low, high = np.zeros(len(begins), np.int64), np.full(
            len(begins), len(self.of_suffix), np.int64)
        length = 0
        while len(active):
            at = ends[active] - 1 - length
            inside = at >= begins[active]
            active, at = active[inside], at[inside]
            low, high = self.extend(text[at], low[inside], high[inside])
            found = high > low
            active, at, low, high = (active[found], at[found], low[found],
                                     high[found])
            length += 1
            if length >= self.depth and len(active):
                classes = self.of_suffix[low]
                low, high = self.starts[classes], self.stops[classes]
                yield active, at - begins[active], classes
