"""A compressed full-text index over number sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Symbols as one bit vector per level, with a running count for every 64 bits."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bits = (symbols >> level) & 1 == 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))[:-1]
            self.levels.append((packed, before, int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each symbol and position: where the symbol's occurrences before the position end, in the last level's order."""
        for level, (packed, before, zeros) in zip(reversed(range(len(self.levels))), self.levels, strict=True):
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((symbols >> level) & 1 == 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Counts occurrences of patterns in texts, each text weighing as much as it has copies.

    Suffixes are sorted by their first `context` symbols, which is exact for patterns
    shorter than that.  Symbols are any 64-bit numbers.
    """

    def __init__(self, texts: np.ndarray, ends: np.ndarray, weights: np.ndarray, context: int):
        self.alphabet, coded = np.unique(texts, return_inverse=True)
        lengths = np.diff(ends, prepend=0)
        # Every text is followed by a 0, which no pattern holds.
        joined = np.zeros(len(texts) + len(ends), np.int64)
        joined[np.arange(len(texts)) + np.repeat(np.arange(len(ends)), lengths)] = coded + 1
        rank, width = joined, 1
        while width < context:
            pairs = rank * (len(joined) + 2) + np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))[: len(rank)]
            rank, width = np.unique(pairs, return_inverse=True)[1], 2 * width
        order = np.argsort(rank, kind="stable")
        last = joined[order - 1]
        levels = max(1, int(len(self.alphabet)).bit_length())
        self.tree = WaveletTree(last, levels)
        self.weight = np.append(0, np.cumsum(np.repeat(weights, lengths + 1)[order]))
        self.before = np.searchsorted(np.sort(joined), np.arange(len(self.alphabet) + 2))
        self.origin = self.tree.place(np.arange(len(self.alphabet) + 2), np.zeros(len(self.alphabet) + 2, np.int64))
        self.size = len(joined)

    def encode(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols as the index numbers them; -1 for those it does not hold."""
        if not len(self.alphabet):
            return np.full(len(symbols), -1)
        at = np.minimum(np.searchsorted(self.alphabet, symbols), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == symbols, at + 1, -1)

    def match_backwards(self, patterns: np.ndarray, begin: np.ndarray, stop: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far left from `stop`, but not past `begin`, each pattern still occurs `least` times.

        Returns the smallest start s for which patterns[s:stop] has that many occurrences.
        """
        reached = stop.copy()
        active = np.flatnonzero(reached > begin)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), self.size)
        while len(active):
            symbol = patterns[reached[active] - 1]
            known = symbol > 0
            active, low, high, symbol = active[known], low[known], high[known], symbol[known]
            both = self.tree.place(np.append(symbol, symbol), np.append(low, high)) - np.tile(self.origin[symbol] - self.before[symbol], 2)
            low, high = both[: len(active)], both[len(active) :]
            found = self.weight[high] - self.weight[low] >= least[active]
            reached[active[found]] -= 1
            found &= reached[active] > begin[active]
            active, low, high = active[found], low[found], high[found]
        return reached
