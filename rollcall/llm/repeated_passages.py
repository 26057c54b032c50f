"""Removal of passages that occur earlier in the corpus, byte for byte.

Of every stretch of ``LENGTH`` bytes the same place is picked by its content,
so equal stretches meet at equal anchors. The suffixes from anchors that recur
are sorted by a distributed merge sort: each task writes front-coded sorted
runs, ranges of them are exchanged and merged by loser trees. Neighbours in the
sorted order then show which texts repeat. Suffixes that agree only in part
with a neighbour are compared stretch by stretch: at once where all suffixes
with the same beginning have met, else after the stretches are sorted once more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rollcall.llm.sorted_runs import BLOCK_COLUMNS, blocks, cut, joined, merge
from rollcall.session import new_work_dir

#: A stretch of this many bytes that occurs earlier is removed.
LENGTH = 100
#: Bytes that are hashed to pick an anchor, and how many places a stretch offers.
SEED = LENGTH // 2
PLACES = LENGTH - SEED + 1
#: Long texts are searched for anchors in parts of this many bytes.
PART_BITS = 18
#: Strings that are sorted or merged at once, some 500 bytes of memory each.
RUN = 40_000
#: Strings looked at per range when ranges are laid out. They only balance the work.
SAMPLE = 40

_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []

SPANS = ArrayType(StructType().add("start", "long").add("end", "long"))
#: Starts ``first`` to ``last`` of stretches that occur earlier, or a block.
ROWS = f"doc long, twin long, first long, last long, {BLOCK_COLUMNS}"
FIELDS = pa.schema(
    [(c, pa.int64()) for c in ("doc", "twin", "first", "last", "run")] + [("place", pa.int32()), ("head", pa.binary()), ("tail", pa.binary()), ("n", pa.int32())]
    + [(c, pa.binary()) for c in ("shared", "sizes", "bytes", "tags")]
)


def anchors(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash and place of each anchor, with the first and last start of the stretches it stands for.

    A stretch is held by its place of the smallest hash, the leftmost if equal.
    """
    size = (1 << PART_BITS) + LENGTH
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            _powers.append(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]).cumprod(dtype=np.uint64))
    up, down = _powers
    low = np.uint64((1 << PART_BITS + 1) - 1)
    for at in range(0, len(text) - LENGTH + 1, 1 << PART_BITS):
        part = np.frombuffer(text, np.uint8, min(len(text) - at, (1 << PART_BITS) + LENGTH - 1), at)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((part + np.uint64(1)) * up[: len(part)], dtype=np.uint64)])
        hashes = (sums[SEED:] - sums[:-SEED]) * down[: len(part) - SEED + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        least, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * width <= PLACES:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < PLACES:
            least = np.minimum(least[: width - PLACES], least[PLACES - width :])
        held = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(held, prepend=-1))
        yield hashes[held[first]].view(np.int64), held[first] + at, first + at, np.append(first[1:], len(held)) - 1 + at


def _anchor_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each document's anchors and how often they occur."""
    for batch in batches:
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
            for hashes, *_ in anchors(text.as_py()):
                hashes, times = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"hash": hashes, "doc": np.full(len(hashes), doc), "times": times})


def _touching(marks: np.ndarray) -> list[np.ndarray]:
    """The columns of marks, of which those whose stretches touch are made one."""
    doc, twin, first, last = marks[np.lexsort(marks.T[2::-1])].T
    apart = (np.diff(doc) != 0) | (np.diff(twin) != 0) | (first[1:] > last[:-1] + LENGTH)
    starts = np.flatnonzero(np.append(True, apart))
    return [doc[starts], twin[starts], first[starts], np.maximum.reduceat(last, starts)]


class _Output:
    """Collects marks and strings; strings leave as sorted runs without repeats.

    ``source`` tells the runs of one output from those of others.
    """

    def __init__(self, source: int) -> None:
        self.marks, self.strings, self.next_run = [], [], source << 32

    def mark(self, owner: tuple[int, int, int], size: int) -> None:
        self.marks.append((*owner, owner[2] + size - LENGTH - 1))

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        """What is collected, if that is at least so much."""
        if len(self.strings) >= least:
            self.strings.sort()
            keys, tags = [], []
            for key, doc, twin, first, before in self.strings:
                if keys and keys[-1] == key:
                    if tags[-1][:3] != (doc, twin, first):
                        self.mark((doc, twin, first), len(key))
                else:
                    keys.append(key)
                    tags.append((doc, twin, first, before))
            self.strings.clear()
            yield pa.RecordBatch.from_pylist(list(blocks(keys, np.array(tags, np.int64), self.next_run)), FIELDS)
            self.next_run += 1
        if len(self.marks) >= least:
            columns = dict(zip(("doc", "twin", "first", "last"), _touching(np.array(self.marks, np.int64))))
            self.marks.clear()
            n = len(columns["doc"])
            yield pa.record_batch([pa.array(columns[f.name]) if f.name in columns else pa.nulls(n, f.type) for f in FIELDS], schema=FIELDS)


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of the texts around recurring anchors.

    A string is the text from the anchor on, then that before it and, last, the
    length of the former. It spans all stretches that the anchor stands for.
    """
    out = _Output(TaskContext.get().partitionId())
    for batch in batches:
        for doc, twin, text, recurring in zip(batch["doc"].to_pylist(), batch["twin"].to_pylist(), batch["text"], batch["hashes"]):
            text, found = text.as_py(), recurring.values.to_numpy()
            for hashes, *places in anchors(text):
                wanted = np.isin(hashes, found)
                for at, first, last in zip(*(p[wanted].tolist() for p in places)):
                    end = last + LENGTH
                    out.strings.append((text[at:end] + text[first:at] + bytes([end - at]), doc, twin, first, at - first))
                yield from out.batches(RUN)
    yield from out.batches()


def _merged(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges one range of all runs and marks what occurs earlier.

    Unless ``whole``, the stretches that a string may share with a neighbour
    that differs elsewhere are compared as well. Equal ones begin with the same
    SEED bytes from their anchor on. Where the range may lack some strings with
    this beginning, or has very many, its stretches are given out as strings.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: r["run"])
        runs = [joined(list(run)) for _, run in groupby(rows, key=lambda r: r["run"])]
        tags = [t.tolist() for *_, t in runs]
        out = _Output(rows[0]["range"])
        alike: list[tuple[bytes, int, int, int]] = []  # stretches with the same beginning
        complete = False

        def settle() -> None:
            """Marks repeats among the stretches held, or gives them out."""
            if complete:
                alike.sort()
                for (text, *early), (other, *late) in zip(alike, alike[1:]):
                    if text == other and early != late:
                        out.mark(tuple(late), LENGTH + 1)
            else:
                out.strings += [(text + bytes([LENGTH]), *owner, 0) for text, *owner in alike]
            alike.clear()

        def split(key: bytes, owner: list[int], agreed: int) -> None:
            """Holds the stretches that end within the bytes agreed on from the anchor."""
            doc, twin, first, before = owner
            text = key[-1 - before : -1] + key[: -1 - before]
            for at in range(min(len(text), agreed + before) - LENGTH + 1):
                alike.append((text[at : at + LENGTH], doc, twin, first + at))

        key, owner, above = None, None, 255
        for run, at, shared in merge([(k, s) for k, s, _ in runs]):
            new, tag = runs[run][0][at], tags[run][at]
            if key is not None and shared == len(key) == len(new):
                early, late = sorted((owner, tag))
                if early[:3] != late[:3]:
                    out.mark(tuple(late[:3]), len(key))
                owner = early
                continue
            if key is not None and not whole:
                split(key, owner, max(above, shared))
                if shared < SEED:
                    settle()
                    complete = True
                elif len(alike) > RUN:
                    complete = False
                    settle()
            above = shared if key is not None else 255
            key, owner = new, tag
            yield from out.batches(RUN)
        if key is not None and not whole:
            split(key, owner, 255)
            complete = False
            settle()
        yield from out.batches()

    return merged


def _cut(bounds: list[bytes]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks in pieces, each with the number of its range."""
    schema = pa.schema([("range", pa.int32()), *list(FIELDS)[4:]])

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([{"range": number, **piece} for number, piece in cut(block, bounds)], schema)

    return pieces


def _merge_runs(written: DataFrame, whole: bool) -> DataFrame:
    """Deals the runs out by ranges of their strings and merges each range."""
    runs = written.where("n is not null").select(*FIELDS.names[4:])
    ranges = ceil((runs.agg(F.sum("n")).first()[0] or 0) / RUN)
    heads = sorted(r[0] for r in runs.select("head").orderBy(F.xxhash64("head")).limit(SAMPLE * ranges).collect()) if ranges > 1 else []
    bounds = sorted({heads[len(heads) * i // ranges] for i in range(1, ranges)}) if heads else []
    return runs.mapInArrow(_cut(bounds), f"range int, {BLOCK_COLUMNS}").groupBy("range").applyInArrow(_merged(whole), ROWS)


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the marked stretches out of each text."""
    for batch in batches:
        kept, removed = [], []
        for text, marks in zip(batch["row"].field("text"), batch["marks"].to_pylist()):
            text, spans = (text.as_py() or "").encode(), []
            for mark in sorted((m["first"], m["last"] + LENGTH) for m in marks or ()):
                if spans and mark[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], mark[1])
                else:
                    spans.append(list(mark))
            edges = [0, *(x for s in spans for x in s), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.binary()), spans], ["row", "kept", "removed"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each row with its text's bytes that do not repeat earlier ones.

    Takes ``doc_id`` (an integer) and ``text``. Returns the row as ``row``, the
    remaining UTF-8 bytes as ``kept`` and the removed runs of bytes as
    ``removed`` (start, end). Earlier is a smaller ``doc_id`` or, within a
    document, an earlier start; stretches are judged on the texts as given.
    Null texts are empty. Null ids come last. Rows with the same id and text
    are one document and lose the same; different texts with one id follow
    each other in the order of a hash.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "repeats")
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(text).alias("twin")
    texts = documents.select(*key, F.encode(text, "UTF-8").alias("text"))
    found = texts.select("doc", "text").mapInArrow(_anchor_hashes, "hash long, doc long, times long")
    recurring = found.groupBy("hash").agg(F.sum("times").alias("times")).where("times > 1").select("hash")
    by_document = found.join(recurring, "hash", "left_semi").groupBy("doc").agg(F.collect_set("hash").alias("hashes"))
    texts.join(by_document, "doc").mapInArrow(_suffixes, ROWS).write.parquet(f"{folder}/suffixes")
    suffixes = spark.read.parquet(f"{folder}/suffixes")
    _merge_runs(suffixes, whole=False).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    _merge_runs(stretches, whole=True).write.parquet(f"{folder}/last")
    marks = suffixes.union(stretches).union(spark.read.parquet(f"{folder}/last")).where("doc is not null")
    marks = marks.groupBy("doc", "twin").agg(F.collect_list(F.struct("first", "last")).alias("marks"))
    rows = documents.select(*key, F.struct(*documents.columns).alias("row")).join(marks, ["doc", "twin"], "left")
    schema = rows.select("row").schema.add("kept", "binary").add("removed", SPANS)
    return rows.select("row", "marks").mapInArrow(_without, schema)
