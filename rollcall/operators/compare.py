"""Two versions of a table compared by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fingerprint(df: DataFrame) -> Column:
    """128 bits that tell a row's values; nulls count as equal, and lists in any order.

    The first value says which columns are null, since hashing skips those.
    """
    values = [F.sort_array(f"`{f.name}`") if isinstance(f.dataType, T.ArrayType) else F.col(f"`{f.name}`") for f in sorted(df.schema, key=lambda f: f.name)]
    nulls = F.concat(*[F.when(v.isNull(), F.lit("1")).otherwise(F.lit("0")) for v in values])
    return F.struct(F.xxhash64(nulls, *values).alias("a"), F.xxhash64(F.lit(1), nulls, *values).alias("b"))


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``inserted``, ``updated``, ``deleted`` and ``rows_after``.

    Ids are unique in both. Only ids and fingerprints are exchanged.
    """
    old = before.select(F.col("id").alias("_old"), fingerprint(before).alias("_before"))
    new = after.select(F.col("id").alias("_new"), fingerprint(after).alias("_after"))
    both = old.join(new, F.col("_old") == F.col("_new"), "full")
    return both.agg(
        F.count("_old").alias("rows_before"),
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_before") != F.col("_after")).alias("updated"),
        F.count_if(F.col("_new").isNull()).alias("deleted"),
        F.count("_new").alias("rows_after"),
    )


def compare_tables(before, after, names: list[str]) -> DataFrame:
    """``compare`` for each of ``names``, with ``table_name``."""
    out = None
    for name in names:
        part = compare(before[name], after[name]).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
