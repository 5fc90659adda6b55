"""An FM-index over a sequence of small integers, searched for many phrases at once with numpy.

The index keeps the Burrows-Wheeler transform of the sequence as a wavelet matrix (one bit vector per
bit of a symbol, with running counts) and every eighth suffix position. Backward search narrows a range
of suffixes per phrase, one symbol at a time; occurrences are located by walking back to the next kept
position.
"""

from __future__ import annotations

import numpy as np

STEP = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.r_[0, np.cumsum(key[1:] != key[:-1])]
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Search structure over ``symbols`` (each at least 1)."""

    def __init__(self, symbols: np.ndarray):
        text = np.r_[symbols, 0].astype(np.int64)
        order = suffix_array(text)
        last = text[order - 1]
        self.size = int(text.max()) + 1
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=self.size))]
        self.last = last
        self.bits = range(max(1, int(self.size - 1).bit_length()) - 1, -1, -1)
        self.ones = []
        for bit in self.bits:
            one = (last >> bit) & 1
            self.ones.append(np.r_[0, np.cumsum(one)])
            last = np.r_[last[one == 0], last[one == 1]]
        kept = order % STEP == 0
        self.kept, self.place = kept, np.cumsum(kept) - 1
        self.positions = order[kept]

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        start = np.zeros_like(upto)
        for bit, ones in zip(self.bits, self.ones, strict=True):
            zeros = len(ones) - 1 - ones[-1]
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            upto = np.where(one, zeros + ones[upto], upto - ones[upto])
        return upto - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges ``[low, high)`` of phrases, given as rows of symbols padded on the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = live[(lengths[live] >= back) & (low[live] < high[live])]
            symbol = phrases[live, lengths[live] - back]
            known = symbol < self.size
            symbol = np.where(known, symbol, 0)
            base = self.before[symbol]
            low[live], high[live] = (np.where(known, base + self.rank(symbol, x[live]), 0) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            hit = self.kept[at]
            found[open_[hit]] = self.positions[self.place[at[hit]]] + steps
            open_, at = open_[~hit], at[~hit]
            symbol = self.last[at]
            rows[open_] = self.before[symbol] + self.rank(symbol, at)
            steps += 1
        return found
