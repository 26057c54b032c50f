"""Documents packed into training sequences of several context sizes.

Each document, as token ids, gives whole windows of the longest context; what
is left of it is routed to the shortest context that holds it. Contexts are
packed from the longest to the shortest. A window is opened by a document of
its own tier, and its gap is filled from shorter tiers: the longest rests that
fit go in whole, and one more is cut to fill the window exactly. Contexts are
powers of two, so a short window needs no padding. Sequences are dealt into
steps of about equal numbers of tokens.

Documents are packed where they are read, some megabytes at a time: nothing is
shuffled, and no task holds more than such a pool.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.spaced_words import words_of
from rollcall.llm.words import pieces

CONTEXTS = (1024, 512, 256, 128)
POOL_BYTES = 4 << 20
PACKED = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context long, step long"
)


class Piece(NamedTuple):
    """``length`` tokens of a document from ``start`` on."""

    document: int
    start: int
    length: int


class Rests:
    """Pieces by length, with the longest or shortest of a range at hand."""

    def __init__(self, longest: int):
        self.by_length: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.has = 0  # bit n is set if there are pieces of length n

    def put(self, piece: Piece) -> None:
        if piece.length:
            self.by_length[piece.length].append(piece)
            self.has |= 1 << piece.length

    def _take(self, length: int) -> Piece:
        held = self.by_length[length]
        piece = held.pop()
        if not held:
            self.has ^= 1 << length
        return piece

    def longest(self, most: int) -> Piece | None:
        """The longest piece of at most ``most`` tokens."""
        n = (self.has & ((2 << most) - 1)).bit_length() - 1
        return self._take(n) if n > 0 else None

    def shortest(self) -> Piece | None:
        n = (self.has & -self.has).bit_length() - 1
        return self._take(n) if n > 0 else None

    def cut(self, length: int, below: int) -> Piece | None:
        """The first ``length`` tokens of the shortest piece longer than that, at best one of at most ``below``."""
        above = self.has >> (length + 1) << (length + 1)
        within = above & ((2 << below) - 1)
        n = ((within or above) & -(within or above)).bit_length() - 1
        if n <= 0:
            return None
        document, start, _ = self._take(n)
        self.put(Piece(document, start + length, n - length))
        return Piece(document, start, length)


def pack(lengths: Sequence[int], contexts: Sequence[int] = CONTEXTS) -> Iterator[list[Piece]]:
    """Sequences that hold each token of documents of these ``lengths`` once.

    All are as long as one of ``contexts`` (powers of two, falling), but for
    the last few, which are shorter powers of two.
    """
    top, rests = contexts[0], Rests(contexts[0])
    for document, n in enumerate(lengths):
        whole = n - n % top
        for start in range(0, whole, top):
            yield [Piece(document, start, top)]
        rests.put(Piece(document, whole, n - whole))
    for context, shorter in zip(contexts, [*contexts[1:], 0], strict=True):
        while rests.has >> (shorter + 1):
            window = [rests.longest(context)]
            gap = context - window[0].length
            while gap and (piece := rests.longest(min(gap, shorter or gap)) or rests.cut(gap, shorter or context) or rests.longest(gap)):
                window.append(piece)
                gap -= piece.length
            if gap:
                # Nothing is left to fill it: part what there is into shorter sequences.
                yield from _parted(window, context - gap)
            else:
                yield window


def _parted(window: list[Piece], size: int) -> Iterator[list[Piece]]:
    held = window[::-1]
    for bit in reversed(range(size.bit_length())):
        need, out = size & (1 << bit), []
        while need:
            document, start, length = held.pop()
            own = min(need, length)
            out.append(Piece(document, start, own))
            if own < length:
                held.append(Piece(document, start + own, length - own))
            need -= own
        if out:
            yield out


def steps(sizes: Sequence[int], step_tokens: int) -> list[int]:
    """A step for each sequence; the longest go first, each to the step with the fewest tokens."""
    filled = [(0, i) for i in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, step = filled[0]
        out[i] = step
        heapq.heapreplace(filled, (tokens + sizes[i], step))
    return out


def packed_sequences(
    documents: DataFrame, tokenizer: str, end_id: int = 0, contexts: Sequence[int] = CONTEXTS, step_tokens: int = 1 << 17
) -> DataFrame:
    """Packs ``documents`` (``doc_id``, ``text``, ...); one row per piece of a document.

    ``tokenizer`` is the path of a tokenizers file on every machine; each
    text is followed by ``end_id``, so a null or empty one is that id alone.
    A row tells the document, where the piece starts in it, its ``length``
    and ``ids`` (little-endian unsigned 32-bit numbers), the tokens of the
    whole document, and the piece's sequence, ``offset`` in it, ``context``
    (length of the sequence) and training ``step``. The pieces of a sequence
    stand together, without gaps, from offset 0 on. Rows with the same or no
    ``doc_id`` are packed each on its own. Other columns are not read.
    """
    if any(c & (c - 1) or c < 1 for c in contexts) or sorted(set(contexts), reverse=True) != list(contexts):
        raise ValueError("contexts must be falling powers of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = words_of(tokenizer)
        sequence = step = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            sizes = [range(n) for n in pa.compute.binary_length(texts).to_pylist()]
            for a, b in pieces(sizes, POOL_BYTES):
                ids, counts = encoder.encode(texts.slice(a, b - a).to_pylist())
                lengths = counts + 1
                ends = np.cumsum(lengths)
                all_ids, text = np.full(ends[-1], end_id, "<u4"), np.ones(ends[-1], bool)
                text[ends - 1] = False
                all_ids[text] = ids
                sequences = list(pack(lengths.tolist(), contexts))
                own = [sum(p.length for p in s) for s in sequences]
                dealt = steps(own, step_tokens)
                yield _rows(batch["doc_id"].slice(a, b - a), lengths, ends - lengths, all_ids, sequences, own, sequence, np.array(dealt) + step)
                sequence += len(sequences)
                step += max(dealt) + 1

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, PACKED)


def _rows(doc_ids, lengths, firsts, ids, sequences, own, first_sequence, dealt) -> pa.RecordBatch:
    document, start, length = np.array([p for s in sequences for p in s], np.int64).T
    number = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    ends = np.cumsum(length)
    own = np.array(own, np.int64)
    # The ids in the order of the pieces, cut by their lengths.
    order = np.repeat(firsts[document] + start - (ends - length), length) + np.arange(ends[-1])
    offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids[order])])
    return pa.RecordBatch.from_arrays(
        [
            doc_ids.take(pa.array(document)), pa.array(start), pa.array(length), data, pa.array(lengths[document]),
            pa.array(first_sequence + number), pa.array(ends - length - (np.cumsum(own) - own)[number]), pa.array(own[number]), pa.array(dealt[number]),
        ],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"],
    )
