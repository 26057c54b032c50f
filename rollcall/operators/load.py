"""Splitting a validated posts batch into linked parent and child rows.

One shuffle on (file, event key) gives the new event instances; one join back
gives each record its instance id; the leader tags are a projection. New ids
are dense above the current maximum of the target table and repeatable: they
follow the order of (file, first record) for instances and (file, record)
for attendance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import nullif_empty, parse_date, parse_id, preview
from rollcall.operators.keys import allocate_ids
from rollcall.operators.posts import (
    ATTENDANCE_TYPE_IDS,
    EVENT_KEY,
    RECORD,
    digest,
    with_event_key,
)

# Undo order: children before parents. (step, table, key column)
BACKOUT_STEPS = [
    (1, "attendance_types", "attendance_id"),
    (2, "attendance", "id"),
    (3, "event_instances", "id"),
]


def event_groups(records: DataFrame) -> DataFrame:
    """One row per (file, event key) with its record count and first record."""
    return (
        with_event_key(records)
        .groupBy("source_file", *EVENT_KEY)
        .agg(F.count(F.lit(1)).alias("pax_count"), F.min("row_no").alias("first_row_no"))
    )


def build_event_instances(records: DataFrame, existing_instances: DataFrame) -> DataFrame:
    """New event instance rows, ids above every existing instance id.

    Importing the same file twice creates its workouts twice: new rows never
    match stored instances.
    """
    groups = allocate_ids(event_groups(records), existing_instances, ["source_file", "first_row_no"], "id")
    return groups.select(
        "source_file",
        "first_row_no",
        "id",
        *EVENT_KEY,
        "pax_count",
    )


def instance_rows(instances: DataFrame) -> DataFrame:
    """Typed event_instances rows from ``build_event_instances`` output."""
    return instances.select(
        "source_file",
        "id",
        parse_id("org_id").alias("org_id"),
        parse_id("location_id").alias("location_id"),
        parse_id(nullif_empty("series_id")).alias("series_id"),
        parse_date("start_date").alias("start_date"),
        nullif_empty("start_time").alias("start_time"),
        F.col("key_name").alias("name"),
        nullif_empty("key_description").alias("description"),
        nullif_empty("backblast").alias("backblast"),
        F.col("pax_count").cast("long").alias("pax_count"),
    )


def stored_instances(instances: DataFrame) -> DataFrame:
    """Rows as written to event_instances: active, not highlighted, no tags."""
    return instance_rows(instances).select(
        "id",
        "org_id",
        "location_id",
        "series_id",
        F.lit(True).alias("is_active"),
        F.lit(False).alias("highlight"),
        "start_date",
        "start_time",
        "name",
        "description",
        "backblast",
        "pax_count",
        F.array().cast("array<bigint>").alias("event_type_ids"),
    )


def build_attendance(records: DataFrame, instances: DataFrame, existing_attendance: DataFrame) -> DataFrame:
    """One attendance row per record, linked to its event's new instance id."""
    # The key holds long texts; its digest stands for it from here on.
    event = digest(*EVENT_KEY).alias("event")
    keyed = with_event_key(records).select(*RECORD, "user_id", "post_type", event)
    links = instances.select("source_file", event, F.col("id").alias("event_instance_id"))
    joined = keyed.join(links, ["source_file", "event"]).drop("event")
    with_ids = allocate_ids(joined, existing_attendance, RECORD, "id")
    return with_ids.select(
        *RECORD,
        "id",
        "event_instance_id",
        parse_id("user_id").alias("user_id"),
        F.lit(False).alias("is_planned"),
        "post_type",
    )


def attendance_type() -> Column:
    """Type 2 for an exact 'Q', type 3 for an exact 'Co-Q'; others have none."""
    types = F.create_map(*[x for k, v in ATTENDANCE_TYPE_IDS.items() for x in (F.lit(k), F.lit(v).cast("long"))])
    return types[F.col("post_type")]


def build_attendance_types(attendance: DataFrame) -> DataFrame:
    return (
        attendance.select(*RECORD, F.col("id").alias("attendance_id"), attendance_type().alias("attendance_type_id"))
        .where(F.col("attendance_type_id").isNotNull())
    )


def stored_attendance(attendance: DataFrame) -> DataFrame:
    """Rows as written to attendance, with their type ids as a list."""
    return attendance.select(
        "id", "event_instance_id", "user_id", "is_planned", F.array_compact(F.array(attendance_type())).alias("attendance_type_ids")
    )


def event_preview(instances: DataFrame) -> DataFrame:
    """Review list of workouts to create, with head counts and shortened texts."""
    return instances.select(
        "source_file",
        "org_id",
        "location_id",
        F.when(F.col("series_id") == "", F.lit("None")).otherwise(F.col("series_id")).alias("series_id"),
        "start_date",
        F.when(F.col("start_time") == "", F.lit("N/A")).otherwise(F.col("start_time")).alias("start_time"),
        F.col("key_name").alias("name"),
        preview("key_description").alias("description_preview"),
        preview("backblast").alias("backblast_preview"),
        "pax_count",
    )


def backout_manifest(instances: DataFrame, attendance: DataFrame, types: DataFrame) -> DataFrame:
    """Every key an import created, with its undo step."""
    parts = {
        "attendance_types": types.select(F.col("attendance_id").alias("key")),
        "attendance": attendance.select(F.col("id").alias("key")),
        "event_instances": instances.select(F.col("id").alias("key")),
    }
    out = None
    for step, table, key_column in BACKOUT_STEPS:
        part = parts[table].select(
            F.lit(step).cast("int").alias("step"),
            F.lit(table).alias("table_name"),
            F.lit(key_column).alias("key_column"),
            "key",
        )
        out = part if out is None else out.unionByName(part)
    return out


def backout_statements(manifest: DataFrame, chunk: int = 1000, by: Sequence[str] = ()) -> DataFrame:
    """Chunked ``DELETE ... IN (...)`` statements per table, children first.

    With ``by``, each value of these columns gets statements of its own.

    Keys ascending are cut into consecutive chunks of at most ``chunk``; the
    chunk number comes from a dense per-table numbering, so each chunk's key
    list is bounded by ``chunk``.
    """
    from rollcall.operators.keys import number_within

    numbered = number_within(manifest, [*by, "step"], "key", "__pos")
    grouped = (
        numbered.withColumn("chunk", F.floor((F.col("__pos") - 1) / chunk).cast("long"))
        .groupBy(*by, "step", "table_name", "key_column", "chunk")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.sort_array(F.collect_list("key")).alias("__keys"))
    )
    statement = F.format_string(
        "DELETE FROM %s WHERE %s IN (%s);",
        F.col("table_name"),
        F.col("key_column"),
        F.array_join(F.transform("__keys", lambda k: k.cast("string")), ","),
    )
    return grouped.select(*by, "step", "table_name", "chunk", "n_keys", statement.alias("statement"))


def backout_scripts(statements: DataFrame) -> DataFrame:
    """The lines (``file``, ``step``, ``chunk``, ``value``) of an undo script per source file.

    ``statements`` come from ``backout_statements`` by ``source_file``.
    Comments at the top name the file and how many keys of each table go.
    """
    keys = lambda table: F.coalesce(F.sum(F.when(F.col("table_name") == table, F.col("n_keys"))), F.lit(0)).cast("string")
    totals = [x for _, table, _ in BACKOUT_STEPS for x in (F.lit(f"\n-- {table}: "), keys(table))]
    name = F.regexp_replace("source_file", r"\s", " ")
    heads = statements.groupBy("source_file").agg(F.concat(*totals).alias("totals")).select(
        "source_file", F.lit(0).alias("step"), F.lit(0).cast("long").alias("chunk"), F.concat(F.lit("-- Undoes the import of "), name, "totals").alias("value")
    )
    lines = heads.unionByName(statements.select("source_file", "step", "chunk", F.col("statement").alias("value")))
    return lines.withColumn("file", F.concat("source_file", F.lit(".undo.sql")))


def apply_backout(
    event_instances: DataFrame,
    attendance: DataFrame,
    manifest: DataFrame,
) -> dict[str, DataFrame]:
    """Remove the manifest's keys: type tags go with their attendance rows.

    Attendance type ids are stored on the attendance row itself, so removing
    an attendance row removes its tags, including ones added after the import.
    """
    def keys(table: str) -> DataFrame:
        return manifest.where(F.col("table_name") == table).select(F.col("key").alias("id"))

    return {
        "event_instances": event_instances.join(keys("event_instances"), "id", "left_anti"),
        "attendance": attendance.join(keys("attendance"), "id", "left_anti"),
    }
