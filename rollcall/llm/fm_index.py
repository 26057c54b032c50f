"""An FM-index over a sequence of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the rotations of ``text`` in sorted order.

    The last symbol must occur once. The known order of prefixes doubles in
    length with each pass, until all ranks differ.
    """
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, step = len(text), 1
    order = np.argsort(rank, kind="stable")
    while rank.max() < n - 1:
        key = rank * n + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        step *= 2
    return order


class FMIndex:
    """Finds where patterns occur. Symbols are above 0; 0 ends the text."""

    def __init__(self, text: np.ndarray, sample: int = 16):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Every sample-th text position is kept; others are reached by steps.
        self.sampled = order % sample == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        # The wavelet matrix: for each bit from the top, the zeros before each
        # place; then zeros go first and ones after, in their order.
        self.zeros, column = [], self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            zero = (column >> bit & 1) == 0
            self.zeros.append((bit, np.concatenate([[0], np.cumsum(zero)]).astype(np.int32)))
            column = np.concatenate([column[zero], column[~zero]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place in the last column."""
        start = np.zeros_like(place)
        for bit, zeros in self.zeros:
            one = (symbol >> bit & 1) == 1
            place, start = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (place, start))
        return place - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of each pattern (rows of a 2-d array of symbols in the text)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        for symbol in patterns.T[::-1]:
            low = self.first[symbol] + self.rank(symbol, low)
            high = self.first[symbol] + self.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows."""
        rows, out, steps = rows.copy(), np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64)
        todo = np.arange(len(rows))
        while len(todo):
            here = rows[todo]
            done = self.sampled[here]
            out[todo[done]] = self.samples[self.sample_rank[here[done]]] + steps[todo[done]]
            todo, here = todo[~done], here[~done]
            symbol = self.last[here]
            rows[todo] = self.first[symbol] + self.rank(symbol, here)
            steps[todo] += 1
        return out
