"""FM-index over integer symbols: backward search through a wavelet matrix.

The index answers where phrases occur in a text without scanning it. Symbol 0
separates runs of text; phrases never contain it, so no match crosses one. All
searches run over arrays: every phrase takes its next backward step at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; every 0 sorts before the rest, in text order.

    Distinct zeros end every comparison, so the rounds follow the longest
    repeat within a run and not the length of the text.
    """
    zeros = text == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, text.astype(np.int64) + np.count_nonzero(zeros))
    order, step = np.argsort(rank, kind="stable"), 1
    while True:
        following = np.full(len(text), -1, np.int64)
        following[:-step] = rank[step:]
        if step == 1:
            order = np.lexsort((following, rank))
        else:
            # Only suffixes that still share a rank need another look.
            tied = rank[order]
            same = np.zeros(len(text), bool)
            same[1:] = tied[1:] == tied[:-1]
            same[:-1] |= same[1:].copy()
            at = np.flatnonzero(same)
            part = order[at]
            order[at] = part[np.lexsort((following[part], rank[part]))]
        first, second = rank[order], following[order]
        new = np.ones(len(text), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        # A rank is the position of the first suffix that shares it.
        at = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
        rank = np.empty(len(text), np.int64)
        rank[order] = at
        if new.all():
            return order
        step *= 2
        if step >= len(text):
            return order


class WaveletMatrix:
    """Counts of a symbol before a position, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in reversed(range(self.depth)):
            bit = (symbols >> level & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))).astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[~bit], symbols[bit]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start, at = np.zeros_like(at), at.copy()
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = (symbol >> (self.depth - 1 - level) & 1).astype(bool)
            for place in (start, at):
                one = ones[place]
                place[:] = np.where(bit, zeros + one, place - one)
        return at - start


class FMIndex:
    """Phrase search over one text; every ``sample``-th suffix position is kept."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.concatenate((text, [0])).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.symbols = len(self.first) - 1
        self.wavelet = WaveletMatrix(self.last)
        # Steps back stop at a kept position at the latest where a run begins.
        kept = (order % sample == 0) | (self.last == 0)
        self.kept_before = np.concatenate(([0], np.cumsum(kept)))
        self.kept, self.positions = kept, order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase (a row of symbols)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.flatnonzero((phrases < self.symbols).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), alive)] = 0
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low[alive] = self.first[symbol] + self.wavelet.rank(symbol, low[alive])
            high[alive] = self.first[symbol] + self.wavelet.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
            if not len(alive):
                break
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to a kept position."""
        rows, found = rows.copy(), np.empty(len(rows), np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            here = rows[walking]
            done = self.kept[here]
            found[walking[done]] = self.positions[self.kept_before[here[done]]] + steps
            walking, here = walking[~done], here[~done]
            symbol = self.last[here]
            rows[walking] = self.first[symbol] + self.wavelet.rank(symbol, here)
            steps += 1
        return found
