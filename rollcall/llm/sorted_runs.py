"""Sorted runs of byte strings: front coding, cutting and merging.

A run is kept as blocks. In a block each string is stored as the number of
bytes it shares with its predecessor and the bytes after them. Those shared
lengths also steer the merge, so bytes known to be equal are not compared again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

BLOCK = 1000
#: A block of a run: its place in the run, first and last string, size, code.
BLOCK_COLUMNS = "run long, place int, head binary, tail binary, n int, shared binary, sizes binary, bytes binary, tags binary"


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes are equal, given that the first ``known`` are."""
    n = min(len(a), len(b))
    differs = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differs.bit_length() + 7) // 8


def encode(keys: list[bytes], tags: np.ndarray, run: int, place: int) -> dict:
    """One block of sorted strings of up to 255 bytes; ``tags`` has a row of numbers for each."""
    shared = [0, *map(shared_prefix, keys, keys[1:])]
    return {
        "run": run, "place": place, "head": keys[0], "tail": keys[-1], "n": len(keys), "shared": bytes(shared),
        "sizes": bytes(map(len, keys)), "bytes": b"".join(k[s:] for k, s in zip(keys, shared)), "tags": tags.astype(np.int64).tobytes(),
    }


def blocks(keys: list[bytes], tags: np.ndarray, run: int) -> Iterator[dict]:
    """A sorted run as blocks."""
    for place, at in enumerate(range(0, len(keys), BLOCK)):
        yield encode(keys[at : at + BLOCK], tags[at : at + BLOCK], run, place)


def decode(block: dict) -> tuple[list[bytes], list[int], np.ndarray]:
    """The strings of a block, their shared lengths and their tags."""
    keys, key, at, code = [], b"", 0, block["bytes"]
    for shared, size in zip(block["shared"], block["sizes"]):
        end = at + size - shared
        key = key[:shared] + code[at:end]
        keys.append(key)
        at = end
    return keys, list(block["shared"]), np.frombuffer(block["tags"], np.int64).reshape(len(keys), -1)


def cut(block: dict, bounds: list[bytes]) -> Iterator[tuple[int, dict]]:
    """The block's pieces between sorted bounds; equal strings get the same number."""
    first, last = bisect_left(bounds, block["head"]), bisect_left(bounds, block["tail"])
    if first == last:
        yield first, block
        return
    keys, _, tags = decode(block)
    numbers = np.array([bisect_left(bounds, k) for k in keys])
    for number in np.unique(numbers):
        lo, hi = np.searchsorted(numbers, [number, number + 1])
        yield int(number), encode(keys[lo:hi], tags[lo:hi], block["run"], block["place"])


def joined(run: list[dict]) -> tuple[list[bytes], list[int], np.ndarray]:
    """Consecutive blocks of one run as one piece."""
    keys, shared, tags = [], [], []
    for block in sorted(run, key=lambda b: b["place"]):
        k, s, t = decode(block)
        if keys:
            s[0] = shared_prefix(keys[-1], k[0])
        keys += k
        shared += s
        tags.append(t)
    return keys, shared, np.concatenate(tags)


def merge(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merges sorted runs: (run, index in it, bytes shared with the string before).

    A loser tree. Each waiting string knows how much it shares with the one that
    beat it. Of two strings that lost to the same one, that which shares more
    comes first; only if they share equally much are later bytes compared.
    """
    leaves = 1 << (len(runs) - 1).bit_length()
    known = [0 if r < len(runs) and runs[r][0] else -1 for r in range(leaves)]
    heads = [runs[r][0][0] if known[r] == 0 else b"" for r in range(leaves)]
    index = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        same = known[a]
        if same != known[b]:
            return (a, b) if same > known[b] else (b, a)
        if same < 0:
            return a, b
        x, y = heads[a], heads[b]
        same = shared_prefix(x, y, same)
        if same == len(x) or same < len(y) and x[same] < y[same]:
            known[b] = same
            return a, b
        known[a] = same
        return b, a

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while known[best] >= 0:
        at = index[best]
        yield best, at, known[best]
        keys, shared = runs[best]
        index[best] = at = at + 1
        if at < len(keys):
            heads[best], known[best] = keys[at], shared[at]
        else:
            known[best] = -1
        node = (best + leaves) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1
