"""Event instances that were stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip, text

EXACT = ["org_id", "location_id", "series_id", "start_date"]


def repeated_instances(instances: DataFrame) -> DataFrame:
    """(id, survivor_id) of active instances that repeat one with a lower id.

    They agree in site, location, series, date, time and texts; name and
    description without outer white space. NULL equals NULL, and a NULL text an
    empty one. Only a digest of these values is exchanged, never the texts.
    """
    # Absent fields stand for nulls, so no two different rows look the same.
    values = F.to_json(F.struct(*EXACT, text("start_time").alias("t"), strip(text("name")).alias("n"), strip(text("description")).alias("d"), text("backblast").alias("b")))
    keyed = instances.where("is_active").select("id", F.sha2(values.cast("binary"), 256).alias("same"))
    groups = keyed.groupBy("same").agg(F.min("id").alias("survivor_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(groups, "same").where(F.col("id") != F.col("survivor_id")).select("id", "survivor_id")


def moving_attendance(attendance: DataFrame, repeated: DataFrame) -> DataFrame:
    """The attendance rows of repeated instances, with ``survivor_id`` and whether each is ``moved``.

    One row moves for each person and flag that the survivor has no row of its
    own for: that with the lowest id.
    """
    key = ["survivor_id", "user_id", "flag"]
    flagged = attendance.withColumn("flag", F.coalesce(F.col("is_planned").cast("int"), F.lit(-1)))
    moving = flagged.join(repeated.withColumnRenamed("id", "event_instance_id"), "event_instance_id")
    survivors = repeated.select(F.col("survivor_id").alias("event_instance_id")).distinct()
    own = flagged.join(survivors, "event_instance_id", "left_semi").select(F.col("event_instance_id").alias("survivor_id"), "user_id", "flag").distinct()
    first = moving.groupBy(*key).agg(F.min("id").alias("id")).join(own, key, "left_anti").select("id", F.lit(True).alias("moved"))
    return moving.join(first, "id", "left").select(*attendance.columns, "survivor_id", F.coalesce("moved", F.lit(False)).alias("moved"))
