"""Embeddings projected on their strongest directions, at unit variance.

One pass over the vectors adds up whole numbers, a second one the covariance
around their mean. The covariance has as many entries as a vector squared; the
driver splits its spectrum (``rollcall.llm.spectrum``) and sends the few
directions back to the tasks. No step holds more vectors than a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.spectrum import leading

SCALE, OFFSET = 1024, 100_000


def whole_numbers(vector: str) -> Column:
    """A vector as 64-bit whole numbers: each entry floor(1024 * entry) + 100,000."""
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * SCALE).cast("long") + OFFSET)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _moments(y: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean and sum of products around the mean."""
    mean = y.mean(axis=0)
    around = y - mean
    return len(y), mean, around.T @ around


def _joined(parts: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Moments of all rows from those of parts of them."""
    total = None
    for n, mean, products in parts:
        if total is None:
            total = n, mean, products
            continue
        m, old, held = total
        step = mean - old
        total = m + n, old + step * (n / (m + n)), held + products + np.outer(step, step) * (m * n / (m + n))
    return total


MOMENTS = "part long, n long, mean array<double>, products array<double>"


def covariance(rows: DataFrame, of, parts: int = 64) -> tuple[int, np.ndarray]:
    """Number of rows, and their covariance (divisor: that number).

    ``of`` turns an Arrow batch into a matrix with a row for each of its
    rows. Tasks return one small row each; these are joined in ``parts``
    groups before the driver joins the rest.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _joined(_moments(of(b)) for b in batches if len(b))
        if found:
            yield _moment_row(TaskContext.get().partitionId() % parts, found)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _joined(_moments_of(r) for b in batches for r in b.to_pylist())
        if found:
            yield _moment_row(0, found)

    measured = rows.mapInArrow(measure, MOMENTS).repartition(parts, "part").sortWithinPartitions("part", "n", "mean")
    total = _joined(_moments_of(r.asDict()) for r in measured.mapInArrow(join, MOMENTS).collect())
    if total is None:
        return 0, np.empty((0, 0))
    return total[0], total[2] / total[0]


def _moment_row(part: int, found: tuple[int, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    n, mean, products = found
    return pa.RecordBatch.from_pydict({"part": [part], "n": [n], "mean": [mean], "products": [products.ravel()]}, schema=pa.schema([("part", pa.int64()), ("n", pa.int64()), ("mean", pa.list_(pa.float64())), ("products", pa.list_(pa.float64()))]))


def _moments_of(row: dict) -> tuple[int, np.ndarray, np.ndarray]:
    mean = np.array(row["mean"])
    return row["n"], mean, np.array(row["products"]).reshape(len(mean), len(mean))


def usable(embeddings: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there and has only finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """``embeddings`` (``vec_id``, ``embedding``, ...) on their leading directions.

    Returns a row per vector and component, numbered from 1 by falling
    variance: ``n`` (vectors fitted), ``deviation`` (the exact sum of squares
    of n * x - S, with S the sum of all x), ``whitened`` (the projection at
    unit variance), ``explained`` (the component's part of the variance) and
    ``identity_error`` (how far the covariance of all whitened rows is from
    the identity). Vectors count as whole numbers, see ``whole_numbers``.

    Rows without a vector, or with an entry that is null or not finite, are
    left out; so are components without variance, and with them all rows if no
    vector differs from another. All vectors must have the same length. Equal
    rows, and rows without a ``vec_id``, each count. Other columns are not read.
    """
    rows = usable(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x")), "x").select("vec_id", whole_numbers("x").alias("x"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                n, total = n + len(batch), total + _matrix(batch["x"]).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n] * len(total), "place": list(range(len(total))), "total": total.tolist()})

    sums = rows.select("x").mapInArrow(add, "n long, place long, total long").groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    n, total = (sums[0]["n"], np.array([r["total"] for r in sums], np.int64)) if sums else (0, np.empty(0, np.int64))
    if any(r["n"] != n for r in sums):
        raise ValueError("embeddings have vectors of different lengths")

    def around_mean(batch: pa.RecordBatch) -> np.ndarray:
        # Whole numbers until the last step: n * x and S lie close together.
        return (_matrix(batch["x"]) * n - total) / n

    _, spread = covariance(rows.select("x"), around_mean)
    values, vectors = leading(spread, components)
    to_unit = vectors / np.sqrt(values)[:, None]
    _, after = covariance(rows.select("x"), lambda batch: around_mean(batch) @ to_unit.T)
    identity_error = float(np.abs(after - np.eye(len(after))).max()) if len(values) and after.size else 0.0
    explained = values / np.trace(spread) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not len(batch) or not k:
                continue
            off = _matrix(batch["x"]) * n - total
            size = len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(size), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * k, n)), pa.array(np.repeat(_sum_of_squares(off), k)),
                    pa.array((off / n @ to_unit.T).ravel()), pa.array(np.tile(explained, size)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )

    return rows.mapInArrow(project, WHITENED).withColumn("identity_error", F.lit(identity_error))


def _sum_of_squares(off: np.ndarray) -> np.ndarray:
    """The sum over each row, exact; a sum beyond 64 bits is an error, not a wrong number."""
    if (off.astype(np.float64) ** 2).sum(axis=1).max() >= 2.0**63:
        raise OverflowError("the sum of squared deviations does not fit a 64-bit number")
    return (off * off).sum(axis=1)
