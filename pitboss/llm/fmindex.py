"""An FM-index over sequences of numbers: finds where long patterns occur in compressed text.

The text's Burrows-Wheeler transform is kept as a wavelet tree of packed bits.  Searches go
backwards, one symbol at a step, and numpy takes the step for many patterns at once.
"""

from __future__ import annotations

import numpy as np

ONE, LOW = np.uint64(1), np.uint64(63)


class FMIndex:
    """Index of sequences of numbers from 1 on, each closed by a 0 that no search passes."""

    def __init__(self, text: np.ndarray):
        self.order = suffix_order(text)
        symbols = text[self.order - 1]
        self.levels = []
        n_symbols = int(text.max(initial=0)) + 1
        starts = np.zeros(n_symbols, dtype=np.int64)
        for level in range(n_symbols.bit_length() - 1, -1, -1):
            bits = (symbols >> level) & 1
            packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, np.uint8)).astype(np.uint8), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            zeros = len(bits) - int(bits.sum())
            self.levels.append((level, packed, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
            starts = self._descend(starts, np.arange(n_symbols), self.levels[-1])
        counts = np.bincount(text, minlength=n_symbols)
        # From a place in the tree's last level to the place in the order of suffixes.
        self.shift = np.cumsum(counts) - counts - starts

    @staticmethod
    def _descend(at: np.ndarray, symbol: np.ndarray, level: tuple) -> np.ndarray:
        """Where places go on one level of the tree for searched symbols."""
        shift, packed, before, zeros = level
        word = at >> 6
        mask = (ONE << (at.astype(np.uint64) & LOW)) - ONE
        ones = before[word] + np.bitwise_count(packed[word] & mask)
        return np.where((symbol >> shift) & 1, zeros + ones, at - ones)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each symbol and go on as in the given ranges."""
        both, symbols = np.concatenate([low, high]), np.concatenate([symbol, symbol])
        for level in self.levels:
            both = self._descend(both, symbols, level)
        both = both + self.shift[symbols]
        return both[: len(low)], both[len(low) :]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, each read up to its closing 0; equal ones by place.  Doubles the length read."""
    places = np.arange(len(text))
    zeros = np.flatnonzero(text == 0)
    last = zeros[np.searchsorted(zeros, places)]
    rank, step = text.astype(np.int64), 1
    while True:
        follow = places + step
        inside = follow <= last
        second = np.where(inside, rank[np.where(inside, follow, 0)] + 1, 0)
        key = rank * (int(second.max()) + 1) + second
        order = np.argsort(key, kind="stable")
        if not inside.any():
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        step *= 2
