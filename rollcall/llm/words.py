"""Words of many texts at once, as 64-bit hashes.

A word is a run of ASCII letters and digits and of characters beyond ASCII;
A to Z count as a to z. Texts are read as UTF-8 bytes in pieces that fit the
processor's cache, and all steps work on whole pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

PIECE_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)

_random = np.random.default_rng(20240229)
#: A random value for each byte of a word, 0 for all others.
BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUE[: ord("0")] = BYTE_VALUE[ord("9") + 1 : ord("A")] = BYTE_VALUE[ord("Z") + 1 : ord("a")] = BYTE_VALUE[ord("z") + 1 : 128] = 0
BYTE_VALUE[ord("A") : ord("Z") + 1] = BYTE_VALUE[ord("a") : ord("z") + 1]

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2 ** 64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE_BYTES * 2)
        for name, base in (("up", int(BASE)), ("down", pow(int(BASE), -1, 2**64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _powers[name] = np.cumprod(out, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over all bits; equal values stay equal."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def pieces(texts: Sequence[bytes], size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes together."""
    first = held = 0
    for i, t in enumerate(texts):
        held += len(t) + 1
        if held >= size:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte in its text of each word, and words per text."""
    hashes, starts, ends, counts = [], [], [], []
    for a, b in pieces(texts):
        buffer = np.frombuffer(b"\n".join(texts[a:b]) + b"\n", np.uint8)
        value = BYTE_VALUE[buffer]
        inside = np.empty(len(buffer) + 1, bool)
        inside[0] = False
        np.not_equal(value, 0, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        up, down = powers(len(buffer))
        value *= up
        np.cumsum(value, out=value)
        before = np.where(start > 0, value[start - 1], np.uint64(0))
        hashes.append(mixed((value[end - 1] - before) * down[start]))
        base = np.zeros(b - a + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts[a:b]], out=base[1:])
        n = np.diff(np.searchsorted(start, base))
        offset = np.repeat(base[:-1], n)
        starts.append(start - offset)
        ends.append(end - offset)
        counts.append(n)
    join = lambda x, kind: np.concatenate(x) if x else np.empty(0, kind)
    return join(hashes, np.uint64), join(starts, np.int64), join(ends, np.int64), join(counts, np.int64)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive values."""
    out = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for i in range(n):
        out = out * BASE + hashes[i : i + len(out)]
    return mixed(out)
