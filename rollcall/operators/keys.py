"""Record numbering and id allocation.

Both are done without a single-partition window. Rows are dealt into ordered
buckets by range, sorted there and written with their place in the bucket, which
is then shifted by the row counts of the buckets before it. As the
places are stored, a recomputed partition gets exactly the same numbers, and a
hot leading key (one file holding most rows) is still spread over many buckets
because the ranges use the whole order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import new_work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder
    and read it back, cutting its lineage.

    Unlike an eager ``checkpoint()``, which computes the plan once for the
    action and again for the write, this computes it once. The session must
    name a checkpoint folder.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dense_number(
    df: DataFrame,
    order: Sequence[str],
    name: str = "seq",
    start: int | Column = 1,
    buckets: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order``.

    ``order`` names columns forming a total order (unique per row), so the
    numbering does not depend on how the input is partitioned. With
    ``distinct``, copies of a row count as one. The rows are exchanged once and
    written once.
    """
    order = list(order)
    ranged = df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order)
    if distinct:
        ranged = ranged.distinct()  # copies are in one bucket already
    # Other ranges could be drawn at the next read, so the places are written.
    placed = materialize(
        ranged.sortWithinPartitions(*order).withColumns({"__bucket": F.spark_partition_id(), "__place": F.monotonically_increasing_id()})
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    counts = placed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"), F.min("__place").alias("__first_place"))
    # One row per bucket: a window over it is small by construction.
    w = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", (F.coalesce(F.sum("__n").over(w), F.lit(0)) - F.col("__first_place")).alias("__off"))
    return (
        placed.join(F.broadcast(offsets), "__bucket")
        .withColumn(name, (F.col("__off") + F.col("__place") + start_col).cast("long"))
        .drop("__bucket", "__place", "__off")
    )


def number_within(df: DataFrame, group: Sequence[str], order: str, name: str) -> DataFrame:
    """1-based position of each row inside its ``group``, in ``order``.

    Uses the global dense numbering and subtracts each group's first number,
    so one very large group is still spread over many tasks.
    """
    numbered = dense_number(df, [*group, order], "__g")
    firsts = numbered.groupBy(*group).agg(F.min("__g").alias("__first"))
    return numbered.join(firsts, list(group)).withColumn(name, F.col("__g") - F.col("__first") + 1).drop("__g", "__first")


def allocate_ids(
    rows: DataFrame,
    existing: DataFrame,
    order: Sequence[str],
    name: str = "id",
    id_column: str = "id",
) -> DataFrame:
    """Give each row a new id above every id in ``existing``.

    Ids are dense from ``max(existing.id) + 1`` in ``order``, which must be
    unique per row. The maximum is a scalar subquery, evaluated once.
    Assumes one writer per table at a time.
    """
    top = existing.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).scalar()
    return dense_number(rows, order, name, start=top + F.lit(1))
