"""Pairs within groups of any size, and the groups that links make.

A large group is cut into parts, and each two parts meet in a task of their
own. Tasks return a row per member, not a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS_AT_ONCE = 1 << 18


def meetings(rows: DataFrame, key: str, member: str, weight: Column, most: int) -> DataFrame:
    """Deals rows into meetings so that each two rows of a key share exactly one.

    Parts of a key weigh about ``most``. Adds ``low``, ``high`` (the parts
    that meet) and ``side``; keys with a single row are left out. The result
    is partitioned and sorted by meeting.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum(weight) / most).alias("parts")).where("n > 1")
    dealt = rows.join(sizes.drop("n"), key).withColumn("part", F.pmod(F.xxhash64(F.lit(7), member), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other"), "side": (F.col("part") > F.col("other")).cast("int")})
    return dealt.drop("parts", "part", "other").repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "side", member)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that end where a group of sorted rows ends, with the starts of their groups."""
    held: list[pa.RecordBatch] = []

    def cut(last: bool) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        batch = pa.concat_batches(held)
        held.clear()
        change = np.zeros(max(len(batch) - 1, 0), bool)
        for k in keys:
            column = batch[k].to_numpy(zero_copy_only=False)
            change |= column[1:] != column[:-1]
        starts = np.concatenate([[0], np.flatnonzero(change) + 1])
        end = len(batch) if last else starts[-1]
        if end < len(batch):
            held.append(batch.slice(end))
        if end:
            yield batch.slice(0, end), starts if last else starts[:-1]

    for batch in batches:
        for a in range(0, len(batch), rows):
            held.append(batch.slice(a, rows))
            # A group that spans many batches is put together once.
            if sum(map(len, held)) >= rows * min(len(held), 8):
                yield from cut(last=False)
    if held:
        yield from cut(last=True)


def expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, start + count), one range after the other."""
    end = np.cumsum(count)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(start - end + count, count)


def pairs(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs that meet, in slices of about PAIRS_AT_ONCE."""
    n = len(batch)
    same = batch["low"].to_numpy() == batch["high"].to_numpy()
    side = batch["side"].to_numpy()
    end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    # The first row of the other side; side 0 stands before side 1.
    first = np.add.reduceat(side == 0, starts) + starts
    partner = np.where(same, np.arange(n) + 1, np.repeat(first, np.diff(np.append(starts, n))))
    count = np.where(same | (side == 0), end - partner, 0)
    done = np.cumsum(count)
    cuts = np.unique(np.searchsorted(done, np.arange(0, done[-1], PAIRS_AT_ONCE)[1:])) if n else []
    for a, b in zip([0, *cuts], [*cuts, n], strict=True):
        if count[a:b].any():
            yield np.repeat(np.arange(a, b), count[a:b]), expand(partner[a:b], count[a:b])


def roots(a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Joins the groups of linked rows a and b; ``label`` is the lowest row of each group."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return label
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def components(edges: DataFrame) -> DataFrame:
    """The lowest node that each linked node reaches: ``node``, ``component``.

    ``edges`` has ``a`` and ``b``. Each round hangs every node's greater
    neighbours, then its smaller ones, on its lowest neighbour, until only
    stars are left. Rounds grow with the logarithm of the longest chain; a
    checkpoint after each cuts the lineage.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    last = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        last = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = small.where("a != b").distinct().checkpoint()


def linked_classes(rows: DataFrame, items: DataFrame, linked: DataFrame) -> DataFrame:
    """Class and number of links of every row, from the links between distinct items.

    ``rows`` has a number and the key of its item (null: no links), ``items``
    the smallest number with a key, the key and how many rows have it, and
    ``linked`` keys ``a`` and ``b`` of linked items and the ``links`` of ``a``
    with rows of other items. Returns the number, ``class_id`` (the smallest
    number reached) and ``n_links``.
    """
    number, key = rows.columns
    links = linked.groupBy(F.col("a").alias(key)).agg(F.sum("links").alias("links"))
    items = items.join(links, key, "left").join(components(linked.select("a", "b")).withColumnRenamed("node", key), key, "left")
    items = items.withColumn("component", F.coalesce("component", key))
    smallest = items.groupBy("component").agg(F.min(number).alias("class_id"))
    items = items.join(smallest, "component").select(key, "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(items, key, "left").select(number, F.coalesce("class_id", number).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
