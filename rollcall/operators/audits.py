"""Integrity audits over the stored tables.

Spark does not enforce keys on Parquet, so references are checked by
queries: an anti-join of each referring column against its parent's ids,
head counts against attendance, and ids left behind by a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, column, parent table, is a tag list) for every checked reference.
REFERENCES = [
    ("orgs", "parent_id", "orgs", False),
    ("locations", "org_id", "orgs", False),
    ("users", "home_region_id", "orgs", False),
    ("series", "org_id", "orgs", False),
    ("event_instances", "org_id", "orgs", False),
    ("user_grants", "org_id", "orgs", False),
    ("series", "location_id", "locations", False),
    ("event_instances", "location_id", "locations", False),
    ("event_instances", "series_id", "series", False),
    ("attendance", "event_instance_id", "event_instances", False),
    ("attendance", "user_id", "users", False),
    ("slack_users", "user_id", "users", False),
    ("user_grants", "user_id", "users", False),
    ("series", "event_type_ids", "event_types", True),
    ("event_instances", "event_type_ids", "event_types", True),
]


def dangling_references(tables) -> DataFrame:
    """(table, column, missing id, referring rows) for ids with no parent row."""
    out = None
    for table, column, parent, is_list in REFERENCES:
        df = tables[table]
        if is_list:
            # A row naming one missing tag twice is one referring row.
            ids = df.select("id", F.explode(F.array_distinct(column)).alias("ref")).select("ref")
        else:
            ids = df.select(F.col(column).alias("ref"))
        ids = ids.where(F.col("ref").isNotNull())
        per_id = ids.groupBy("ref").agg(F.count(F.lit(1)).alias("rows"))
        missing = per_id.join(tables[parent].select(F.col("id").alias("ref")), "ref", "left_anti")
        part = missing.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("ref").alias("id"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def head_counts(event_instances: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every instance with its stored and its actual head count."""
    per_instance = attendance.groupBy("event_instance_id").agg(F.count(F.lit(1)).alias("attendance_rows"))
    return event_instances.select("id", "pax_count").join(
        per_instance.withColumnRenamed("event_instance_id", "id"), "id", "left"
    ).select("id", "pax_count", F.coalesce("attendance_rows", F.lit(0)).cast("long").alias("attendance_rows"))


def pax_count_drift(event_instances: DataFrame, attendance: DataFrame) -> DataFrame:
    counts = head_counts(event_instances, attendance)
    return counts.where(F.col("pax_count").isNull() | (F.col("pax_count") != F.col("attendance_rows")))


def recompute_pax_count(event_instances: DataFrame, attendance: DataFrame) -> DataFrame:
    """(id, new pax_count, changed) for every instance."""
    counts = head_counts(event_instances, attendance)
    return counts.select(
        "id",
        F.col("attendance_rows").alias("pax_count"),
        (F.col("pax_count").isNull() | (F.col("pax_count") != F.col("attendance_rows"))).alias("changed"),
    )


def key_collisions(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys held by two or more rows; a key with a NULL part never collides.

    Spark does not enforce unique keys on Parquet, so an insert or remap that
    would repeat a key is found with this aggregate before writing.
    """
    return (
        df.dropna(subset=key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def used_ids(tables, parent: str) -> DataFrame:
    """The greatest ``id`` in a table and in each column that refers to it, dangling references included."""
    out = tables[parent].agg(F.max("id").alias("id"))
    for table, column, of, is_list in REFERENCES:
        if of == parent:
            value = F.array_max(column) if is_list else F.col(column)
            out = out.unionByName(tables[table].agg(F.max(value).alias("id")))
    return out
