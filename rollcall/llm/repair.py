"""Re-Pair grammar compression of sequences of token ids, with random access.

Pairs of neighbours that occur often are replaced by new symbols, and pairs
of those again. Each pass replaces all pairs above a threshold, which then
falls to a quarter, until a pass saves little. A rule keeps the length of
what it stands for, so a range of ids is found and decoded without the rest.

Layout of a packed sequence: six little-endian 64-bit numbers (format, first
symbol for rules, rules, symbols, ids, bytes a symbol), then the rules as two
columns of 32-bit symbols and one of 32-bit lengths, then the symbols.
"""

from __future__ import annotations

import numpy as np

FORMAT = 0x52505231
SLOT_BITS = 20


def frequent_pairs(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at which pairs that occur at least ``least`` times begin, and the pairs there.

    Counts by a hash leave few places over, and pairs there are counted exactly.
    """
    pair = text[:-1] << 32 | text[1:]
    slot = (pair * 0x2545F4914F6CDD1D >> 64 - SLOT_BITS) + (1 << SLOT_BITS - 1)
    heavy = np.bincount(slot, minlength=1 << SLOT_BITS) >= least
    at = np.flatnonzero(heavy[slot])
    _, number, counts = np.unique(pair[at], return_inverse=True, return_counts=True)
    often = counts[number] >= least
    return at[often], pair[at[often]]


def compress(ids: np.ndarray, least: int = 64) -> tuple[int, np.ndarray, np.ndarray]:
    """First new symbol, rules (pairs of symbols) and the shortened sequence."""
    first = symbols = int(ids.max()) + 1 if len(ids) else 0
    text, rules, threshold = ids.astype(np.int64), [], max(least, len(ids) >> 6)
    while threshold and len(text) > 1:
        size = len(text)
        at, pair = frequent_pairs(text, threshold)
        if len(at):
            # Where chosen pairs overlap, every second one is taken.
            start = np.concatenate([[True], np.diff(at) > 1])
            run = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
            taken = (np.arange(len(at)) - run) % 2 == 0
            at = at[taken]
            used, number = np.unique(pair[taken], return_inverse=True)
            text[at] = symbols + number
            keep = np.ones(len(text), bool)
            keep[at + 1] = False
            text = text[keep]
            rules.append(np.stack([used >> 32, used & 0xFFFFFFFF], axis=1))
            symbols += len(used)
        if threshold > least:
            threshold = max(threshold // 4, least)
        elif size - len(text) < size // 16:
            threshold = 0
    return first, np.concatenate(rules) if rules else np.empty((0, 2), np.int64), text


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        part = lambda s: np.where(s >= first, lengths[np.maximum(s - first, 0)], 1)
        new = part(rules[:, 0]) + part(rules[:, 1]) if len(rules) else lengths
        if (new == lengths).all():
            return lengths
        lengths = new


def pack(ids: np.ndarray) -> bytes:
    first, rules, text = compress(ids)
    width = 2 if first + len(rules) <= 1 << 16 else 3 if first + len(rules) <= 1 << 24 else 4
    head = np.array([FORMAT, first, len(rules), len(text), len(ids), width], "<u8")
    columns = np.concatenate([rules.T.ravel(), expansion_lengths(first, rules)]).astype("<u4")
    return head.tobytes() + columns.tobytes() + text.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()


class Packed:
    """A packed sequence, of which any range can be read."""

    def __init__(self, data: bytes):
        kind, first, n_rules, n_symbols, self.n_ids, width = (int(x) for x in np.frombuffer(data, "<u8", 6))
        if kind != FORMAT:
            raise ValueError("not a packed sequence")
        columns = np.frombuffer(data, "<u4", 3 * n_rules, 48).reshape(3, n_rules).astype(np.int64)
        self.first, self.rules, self.lengths = first, columns[:2], columns[2]
        raw = np.zeros((n_symbols, 4), np.uint8)
        raw[:, :width] = np.frombuffer(data, np.uint8, n_symbols * width, 48 + 12 * n_rules).reshape(n_symbols, width)
        self.text = raw.view("<u4").ravel().astype(np.int64)
        self.end = np.cumsum(self._length(self.text))

    def _length(self, text: np.ndarray) -> np.ndarray:
        out = np.ones(len(text), np.int64)
        rule = text >= self.first
        out[rule] = self.lengths[text[rule] - self.first]
        return out

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from start to stop. Only symbols that reach into the range are expanded."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.empty(0, np.uint32)
        a, b = np.searchsorted(self.end, start, "right"), np.searchsorted(self.end, stop, "left") + 1
        skip = start - (self.end[a - 1] if a else 0)
        text = self.text[a:b]
        while (rule := text >= self.first).any():
            place = np.cumsum(1 + rule) - 1 - rule
            out = np.empty(len(text) + np.count_nonzero(rule), np.int64)
            out[place] = text
            left, right = self.rules[:, text[rule] - self.first]
            out[place[rule]], out[place[rule] + 1] = left, right
            text = out
        return text[skip : skip + stop - start].astype(np.uint32)
