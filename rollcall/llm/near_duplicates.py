"""Documents that share most of their five-word shingles.

Each text gets a MinHash signature. Texts that agree in a band of it become
candidates, and are compared value by value: as soon as the posterior chance
of reaching the threshold falls below a tolerance, the pair is dropped. The
pairs left tie texts into groups, and within a group the shingles of the texts
are compared exactly. Texts with the same words are one text with copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.pairs import components, expand, linked_classes, meetings, pairs, roots, whole_groups
from rollcall.llm.words import windows, words

VALUES, BAND, STEP = 64, 4, 8
#: Texts whose words are laid out at once.
ROWS = 512
FACTORS = np.random.default_rng(11).integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts and how many each has; a text of fewer words is one shingle."""
    has = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    start = np.cumsum(counts) - counts
    long = counts >= n
    out = np.empty(has.sum(), np.uint64)
    place = np.cumsum(has) - has
    out[expand(place[long], has[long])] = windows(hashes, n)[expand(start[long], has[long])]
    for i in np.flatnonzero(~long & (counts > 0)):
        out[place[i]] = windows(hashes[start[i] : start[i] + counts[i]], counts[i])[0]
    return out, has


def signatures(shingle: np.ndarray, has: np.ndarray) -> np.ndarray:
    """The least of each text's shingles in VALUES orders; texts without shingles are left out."""
    has = has[has > 0]
    start = np.cumsum(has) - has
    out = np.empty((len(has), VALUES), np.uint32)
    # Some texts at a time, so that their shingles stay in the cache.
    cuts = np.unique(np.searchsorted(start, np.arange(0, start[-1] + 1, 1 << 15))) if len(has) else []
    for a, b in zip(cuts, [*cuts[1:], len(has)] if len(has) else [], strict=True):
        part = shingle[start[a] : start[b] if b < len(start) else len(shingle)]
        for i, factor in enumerate(FACTORS):
            out[a:b, i] = np.minimum.reduceat(part * factor, start[a:b] - start[a]) >> np.uint64(32)
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each STEP values compared, the matches a pair needs to stay.

    With m of n values equal and no prior knowledge, the similarity follows a
    beta distribution; its tail above the threshold is a binomial sum.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return [next(m for m in range(n + 1) if chance(m, n) >= tolerance) for n in range(STEP, VALUES + 1, STEP)]


def promising(a: np.ndarray, b: np.ndarray, signature: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that still can reach the threshold after all comparisons."""
    matches = np.zeros(len(a), np.int64)
    for i, least in enumerate(needed):
        part = signature[:, i * STEP : (i + 1) * STEP]
        matches += (part[a] == part[b]).sum(axis=1)
        stays = matches >= least
        a, b, matches = a[stays], b[stays], matches[stays]
    return a, b


def digests(hashes: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """What tells the sequence of words of each text; None for texts without words."""
    end, data = np.cumsum(counts), memoryview(hashes.tobytes())
    return [hashlib.blake2b(data[8 * (e - c) : 8 * e], digest_size=16).digest() if c else None for c, e in zip(counts.tolist(), end.tolist(), strict=True)]


def _signature_column(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)


def near_duplicates(documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5, tolerance: float = 1e-4, part_rows: int = 2048, part_bytes: int = 2 << 20) -> DataFrame:
    """Links between ``documents`` (``doc_id``, ``text``, ...) of Jaccard ``threshold`` or more.

    Returns per document ``doc_id``, ``class_id`` (the smallest ``doc_id``
    reached by links, itself included) and ``n_links`` (other documents it is
    linked with). Words are runs of letters and digits, A to Z as a to z. A text
    of fewer than ``shingle_words`` words is one shingle; texts without words,
    empty or null, have no links. Rows with the same ``doc_id`` count as
    documents of their own with that number; rows without one are compared with
    nothing and have no class. Other columns are not read.

    Within the job a text goes by the digest of its words.
    """
    needed = least_matches(threshold, tolerance)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                piece = batch.slice(a, ROWS)
                hashes, _, _, counts = words([t or b"" for t in piece["text"].cast(pa.binary()).to_pylist()])
                known = digests(hashes, counts)
                rows = iter(signatures(*shingles(hashes, counts, shingle_words)))
                signed = [next(rows).tobytes() if d else None for d in known]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(known, pa.binary()), pa.array(signed, pa.binary())], ["doc_id", "words", "signature"])

    signed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, words binary, signature binary").withColumn("words", F.when(F.col("doc_id").isNotNull(), F.col("words"))).checkpoint()
    texts = signed.where("words is not null").groupBy("words").agg(F.min(F.struct("doc_id", "signature")).alias("first"), F.count(F.lit(1)).alias("copies"))
    texts = texts.select("words", "first.*", "copies").checkpoint()

    bands = F.transform(F.sequence(F.lit(0), F.lit(VALUES // BAND - 1)), lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * BAND * 4 + 1, F.lit(BAND * 4))))
    banded = texts.select("words", F.explode(bands).alias("band"))
    shared = banded.join(banded.groupBy("band").count().where("count > 1").select("band"), "band")
    candidates = meetings(shared.join(texts.select("words", "signature"), "words"), "band", "words", F.lit(1), part_rows)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, ["band", "low", "high"]):
            signature, label = _signature_column(batch), np.arange(len(batch))
            for a, b in pairs(batch, starts):
                label = roots(*promising(a, b, signature, needed), label)
            tied = np.flatnonzero(label != np.arange(len(batch)))
            yield pa.RecordBatch.from_arrays([batch["words"].take(pa.array(tied)), batch["words"].take(pa.array(label[tied]))], ["a", "b"])

    groups = components(candidates.mapInArrow(tie, "a binary, b binary"))
    members = groups.join(texts, F.col("node") == F.col("words")).select("doc_id", "words", "signature", "copies", "component")
    bodies = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    compared = meetings(members.join(bodies, "doc_id"), "component", "words", F.coalesce(F.octet_length("text"), F.lit(0)) + 1000, part_bytes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, ["component", "low", "high"], ROWS // 4):
            batch, starts = own_texts(batch, starts)
            signature, copies = _signature_column(batch), batch["copies"].to_numpy()
            hashes, _, _, counts = words(batch["text"].cast(pa.binary()).to_pylist())
            sets = Sets(*shingles(hashes, counts, shingle_words))
            label, links = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for a, b in pairs(batch, starts):
                a, b = promising(a, b, signature, needed)
                near = sets.jaccard(a, b) >= threshold
                a, b = a[near], b[near]
                links += np.bincount(a, copies[b], len(batch)).astype(np.int64) + np.bincount(b, copies[a], len(batch)).astype(np.int64)
                label = roots(a, b, label)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([batch["words"].take(pa.array(found)), batch["words"].take(pa.array(label[found])), pa.array(links[found])], ["a", "b", "links"])

    linked = compared.mapInArrow(compare, "a binary, b binary, links long").checkpoint()
    return linked_classes(signed.select("doc_id", "words"), texts.select("doc_id", "words", "copies"), linked)


def own_texts(batch: pa.RecordBatch, starts: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Leaves out rows that met a text by a ``doc_id`` that several rows have."""
    hashes, _, _, counts = words([t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()])
    expected, first, seen = batch["words"].to_pylist(), set(starts.tolist()), set()
    keep = np.zeros(len(batch), bool)
    for i, (own, wanted) in enumerate(zip(digests(hashes, counts), expected, strict=True)):
        seen = set() if i in first else seen
        keep[i] = own == wanted and wanted not in seen
        seen.add(own)
    if keep.all():
        return batch, starts
    starts = np.unique((np.cumsum(keep) - keep)[starts])
    batch = batch.filter(pa.array(keep))
    return batch, starts[starts < len(batch)]


class Sets:
    """Sets of numbers, each given as a run of one long array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        _, number = np.unique(values, return_inverse=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        key = np.unique(owner * (len(values) + 1) + number)
        self.values = key % (len(values) + 1)
        self.sizes = np.bincount(key // (len(values) + 1), minlength=len(sizes))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.mark = np.zeros(len(values) + 1, bool)

    def jaccard(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Similarity of each pair; pairs with the same a stand together."""
        out = np.zeros(len(a))
        runs = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else []
        for start, end in zip(runs, [*runs[1:], len(a)], strict=True):
            own = self.values[self.starts[a[start]] :][: self.sizes[a[start]]]
            self.mark[own] = True
            others = b[start:end]
            size = self.sizes[others]
            both = np.add.reduceat(self.mark[self.values[expand(self.starts[others], size)]], np.cumsum(size) - size, dtype=np.int64)
            out[start:end] = both / (len(own) + size - both)
            self.mark[own] = False
        return out


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, of each group of near copies only the one with the smallest ``doc_id``.

    Documents without a ``doc_id`` all stay.
    """
    repeats = near_duplicates(documents).groupBy(F.col("doc_id").alias("_repeat")).agg(F.bool_or(F.col("doc_id") == F.col("class_id")).alias("kept")).where("not kept")
    return documents.join(repeats.select("_repeat"), F.col("doc_id") == F.col("_repeat"), "left_anti")
