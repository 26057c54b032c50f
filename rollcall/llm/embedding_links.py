"""Embeddings that point almost the same way.

Iterative quantisation learns rotations that turn centred vectors into balanced
binary codes. Vectors whose codes agree in one of many short pieces meet in a
Hamming table. Those with almost equal codes form cells; cells that hold a pair
of near codes are compared by their original vectors, and no others.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.pairs import components, linked_classes, meetings, pairs, roots, whole_groups

#: Bits a rotation gives, and bits by which two codes are compared.
BITS, CODE_BITS = 64, 256
CODE = [f"code{i}" for i in range(CODE_BITS // BITS)]
#: Share of pairs at the threshold that must meet in a table.
RECALL = 0.98
MOST_ROTATIONS = 32
MEETING = ["low", "low_part", "high", "high_part"]


def rotations(centred: np.ndarray, count: int, r: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """``count`` learned rotations, as a matrix from vectors to count * BITS signs.

    In turn, signs are taken of the rotated vectors, and the rotation that
    brings the vectors closest to those signs (Procrustes). Vectors are first
    brought to BITS dimensions: by their main directions if they have more, by
    a random map if they have fewer.
    """
    size = centred.shape[1]
    if size > BITS:
        down = np.linalg.eigh(centred.T @ centred)[1][:, -BITS:]
    else:
        down = np.linalg.qr(r.normal(size=(BITS, BITS)))[0][:size]
    short, out = centred @ down, []
    for _ in range(count):
        rotation = np.linalg.qr(r.normal(size=(BITS, BITS)))[0]
        for _ in range(rounds if len(short) else 0):
            u, _, v = np.linalg.svd(short.T @ np.where(short @ rotation > 0, 1.0, -1.0))
            rotation = u @ v
        out.append(down @ rotation)
    return np.hstack(out)


class Codes(NamedTuple):
    """How vectors become codes, and how near two codes must be."""

    mean: np.ndarray
    matrix: np.ndarray
    tables: int
    width: int
    same_bits: int
    near_bits: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.matrix > 0

    def places(self, bits: np.ndarray) -> np.ndarray:
        """One number per table: the table's piece of the code, and the table."""
        pieces = bits[:, : self.tables * self.width].reshape(len(bits), self.tables, self.width)
        return pieces @ (1 << np.arange(self.width)) + (np.arange(self.tables) << self.width)


def learn_codes(sample: np.ndarray, rows: int, threshold: float, place_rows: int, seed: int = 1) -> Codes:
    """Codes fit for ``rows`` vectors like those of ``sample``.

    Tables have about one place for ``place_rows`` vectors. Pairs made up from
    the sample, with a cosine of just ``threshold``, tell how many tables it
    takes until RECALL of them meet. Where too many would be needed, the
    pieces get shorter.
    """
    r = np.random.default_rng(seed)
    mean = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
    one = sample[r.integers(len(sample), size=4000)] if len(sample) else np.empty_like(sample)

    def partners(cosine: float) -> np.ndarray:
        """Vectors at this cosine from ``one``, each on the way to another of the sample."""
        other = r.permutation(one) + r.normal(size=one.shape) * 1e-3
        other -= np.sum(other * one, axis=1, keepdims=True) * one
        other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
        return cosine * one + math.sqrt(1 - cosine**2) * other

    width = max(math.ceil(math.log2(max(rows, 1) / place_rows)), 0)
    matrix = rotations(sample - mean, CODE_BITS // BITS, r)
    edge, close = partners(threshold), partners((1 + threshold) / 2)
    while True:
        codes = Codes(mean, matrix, 1, width, 0, 0)
        own = codes.bits(one)
        differ = own != codes.bits(edge)
        tables = differ.shape[1] // width if width and len(one) else 1
        meet = ~differ[:, : tables * width].reshape(len(one), tables, width).any(axis=2)
        share = np.logical_or.accumulate(meet, axis=1).mean(axis=0) if len(one) else np.ones(1)
        if share[-1] >= RECALL:
            break
        if matrix.shape[1] < MOST_ROTATIONS * BITS:
            matrix = np.hstack([matrix, rotations(sample - mean, CODE_BITS // BITS, r)])
        else:
            width -= 1
    near = np.quantile(differ[:, :CODE_BITS].sum(axis=1), 0.998) if len(one) else 0
    same = np.median((own != codes.bits(close))[:, :CODE_BITS].sum(axis=1)) if len(one) else 0
    return codes._replace(tables=int(np.argmax(share >= RECALL)) + 1, same_bits=int(same), near_bits=int(near))


def directions(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one in double precision, and which rows have one.

    Null, zero or empty vectors and those with null or non-finite components
    have none. Shorter vectors are filled up with zeros.
    """
    lengths = np.array([len(x) if x is not None else 0 for x in column.to_pylist()]) if column.null_count else np.diff(column.offsets.to_numpy())
    size = size or max(lengths.max(initial=1), 1)
    out = np.zeros((len(column), size))
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out[np.repeat(np.arange(len(column)), lengths), np.concatenate([np.arange(n) for n in lengths] or [np.empty(0, int)])] = flat
    scale = np.abs(out).max(axis=1)
    good = np.isfinite(scale) & (scale > 0)
    out[~good] = 0
    out[good] /= scale[good, None]
    out[good] /= np.linalg.norm(out[good], axis=1)[:, None]
    return out, good


def near_cells(items: DataFrame, codes: Codes, size: int, part_rows: int) -> tuple[DataFrame, DataFrame]:
    """Cells of vectors with almost equal codes, and the pairs of cells to compare.

    The first result has ``key`` and ``cell`` of each item that shares its cell;
    others are cells of their own. The second has ``low`` and ``high``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                bits = codes.bits(np.frombuffer(b"".join(batch["vector"].to_pylist())).reshape(-1, size))
                code = np.packbits(bits[:, :CODE_BITS], axis=1).view(np.int64)
                places = codes.places(bits)
                lists = pa.ListArray.from_arrays(np.arange(0, places.size + 1, codes.tables, dtype=np.int32), places.ravel())
                yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, code.T.copy()), lists], ["key", *CODE, "places"])

    coded = items.select("key", "vector").mapInArrow(encode, f"key binary, {', '.join(f'{c} long' for c in CODE)}, places array<long>")
    tables = coded.select("key", *CODE, F.explode("places").alias("place")).checkpoint()

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, ["place", "low", "high"]):
            # Unsigned, as the bits of negative numbers are not counted as stored.
            code = [batch[c].to_numpy().view(np.uint64) for c in CODE]
            n, label, near = len(batch), np.arange(len(batch)), [np.empty(0, np.int64)]
            for a, b in pairs(batch, starts):
                apart = sum(np.bitwise_count(c[a] ^ c[b]).astype(np.int16) for c in code)
                same = apart <= codes.same_bits
                label = roots(a[same], b[same], label)
                loose = (apart <= codes.near_bits) & (label[a] != label[b])
                near.append(a[loose] * n + b[loose])
            a, b = np.divmod(np.concatenate(near), n)
            a, b = np.divmod(np.unique(label[a] * n + label[b]), n)
            tied, apart = np.flatnonzero(label != np.arange(n)), a != b
            a, b = np.concatenate([tied, a[apart]]), np.concatenate([label[tied], b[apart]])
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(a)), batch["key"].take(pa.array(b)), pa.array(np.arange(len(a)) < len(tied))], ["a", "b", "same"])

    ties = meetings(tables, "place", "key", F.lit(1), part_rows).mapInArrow(tie, "a binary, b binary, same boolean").checkpoint()
    cells = components(ties.where("same")).select(F.col("node").alias("key"), F.col("component").alias("cell")).checkpoint()
    near = ties.where("not same").select("a", "b").distinct()
    for end in ("a", "b"):
        near = near.join(cells.withColumnRenamed("key", end), end, "left").withColumn(end, F.coalesce("cell", end)).drop("cell")
    return cells, near.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()


def seats(items: DataFrame, cells: DataFrame, near: DataFrame, part_rows: int) -> DataFrame:
    """The items with the meetings in which they are compared, each pair of items in one at most.

    Cells are cut into parts of about ``part_rows``. Two parts of one cell or of
    two near ones meet: ``low``, ``low_part``, ``high``, ``high_part``. Items of
    the second part have ``side`` 1; a part that meets itself has ``own``.
    """
    parts = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
    numbers = lambda first, parts: F.explode(F.sequence(first, F.coalesce(parts, F.lit(1).cast("long")) - 1))
    zero = F.lit(0).cast("long")
    within = parts.select(F.col("cell").alias("low"), F.col("cell").alias("high"), "parts", numbers(zero, F.col("parts")).alias("low_part"))
    met = within.select("low", "high", "low_part", numbers(F.col("low_part"), F.col("parts")).alias("high_part"))
    for end in ("low", "high"):
        near = near.join(parts.withColumnRenamed("cell", end), end, "left").withColumn(f"{end}_part", numbers(zero, F.col("parts"))).drop("parts")
    met = met.unionByName(near).withColumn("own", F.expr("low = high and low_part = high_part"))
    first = met.withColumns({"side": F.lit(0), "cell": F.col("low"), "part": F.col("low_part")})
    second = met.where("not own").withColumns({"side": F.lit(1), "cell": F.col("high"), "part": F.col("high_part")})
    members = items.join(cells, "key", "left").withColumn("cell", F.coalesce("cell", "key")).join(parts, "cell", "left")
    members = members.withColumn("part", F.pmod(F.xxhash64(F.lit(7), "key"), F.coalesce("parts", F.lit(1)))).drop("parts")
    return first.unionByName(second).join(members, ["cell", "part"]).drop("cell", "part")


def embedding_links(embeddings: DataFrame, threshold: float = 0.9, sample: int = 20_000, part_rows: int = 2048, place_rows: int = 256) -> DataFrame:
    """Links between ``embeddings`` (``vec_id``, ``embedding``, ...) with a cosine of ``threshold`` or more.

    Returns per vector ``vec_id``, ``n_links`` (others linked directly),
    ``component_id`` (the smallest ``vec_id`` reached by links, itself
    included) and ``kept`` (it is that vector). The cosine is taken in double
    precision; vectors without a direction link with nothing, and vectors of
    unequal length compare as if the shorter ended in zeros. Repeated rows are
    vectors of their own. Other columns are not read.

    Mean and rotations are learned from at most ``sample`` different vectors,
    chosen by their digest; every vector is then indexed. The tables' width
    follows from the number of vectors, with about ``place_rows`` in a place,
    and their number from the cosines, so that nearly all pairs at the
    threshold meet, also where all vectors share a common direction.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    size = max(rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1)).alias("n")).first()["n"], 1)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, good = directions(batch["embedding"], size)
            raw = [v.tobytes() if g else None for v, g in zip(vectors, good, strict=True)]
            keys = [hashlib.blake2b(v, digest_size=16).digest() if v else None for v in raw]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(keys, pa.binary()), pa.array(raw, pa.binary())], ["vec_id", "key", "vector"])

    vectors = rows.mapInArrow(normalise, "vec_id long, key binary, vector binary").checkpoint()
    items = vectors.where("key is not null").groupBy("key").agg(F.min(F.struct("vec_id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies")).select("key", "first.*", "copies").checkpoint()
    chosen = items.orderBy("key").limit(sample).select("vector").toArrow()["vector"].to_pylist()
    codes = learn_codes(np.frombuffer(b"".join(chosen)).reshape(-1, size), items.count(), threshold, place_rows)
    cells, near = near_cells(items, codes, size, part_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, MEETING):
            vectors = np.frombuffer(b"".join(batch["vector"].to_pylist())).reshape(-1, size)
            copies, label, links = batch["copies"].to_numpy(), np.arange(len(batch)), np.zeros(len(batch), np.int64)
            own, side = batch["own"].to_numpy(zero_copy_only=False), batch["side"].to_numpy()
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                second = start if own[start] else start + np.count_nonzero(side[start:end] == 0)
                first_end = end if own[start] else second
                close = vectors[start:first_end] @ vectors[second:end].T >= threshold
                if own[start]:
                    np.fill_diagonal(close, False)
                else:
                    links[second:end] += copies[start:first_end] @ close
                links[start:first_end] += close @ copies[second:end]
                a, b = np.nonzero(close)
                label = roots(a + start, b + second, label)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(found)), batch["key"].take(pa.array(label[found])), pa.array(links[found])], ["a", "b", "links"])

    met = seats(items.select("key", "vector", "copies"), cells, near, part_rows).repartition(*MEETING).sortWithinPartitions(*MEETING, "side", "key")
    linked = met.mapInArrow(compare, "a binary, b binary, links long").checkpoint()
    out = linked_classes(vectors.select("vec_id", "key"), items.select("vec_id", "key", "copies"), linked)
    return out.select("vec_id", "n_links", F.col("class_id").alias("component_id"), (F.col("vec_id") == F.col("class_id")).alias("kept"))
