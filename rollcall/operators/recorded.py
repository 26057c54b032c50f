"""Workouts in import files that are stored already."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import parse_date, parse_id
from rollcall.operators.posts import EVENT_KEY, with_event_key


def already_recorded(staged: DataFrame, visits: DataFrame) -> DataFrame:
    """Pairs of a file's workout and a stored instance at the same site and date that share people.

    They are found through the people they share, never by pairing all
    workouts of a site and date. Returns ``source_file``, ``first_row_no``,
    ``event_instance_id`` and the people of each and of both.
    """
    # The key holds long texts; its digest stands for it.
    event = F.sha2(F.to_json(F.struct(*EVENT_KEY)).cast("binary"), 256).alias("event")
    cells = with_event_key(staged).select("source_file", "row_no", event, parse_id("org_id").alias("org_id"), parse_date("start_date").alias("start_date"), parse_id("user_id").alias("user_id"))
    people = cells.where("org_id is not null and start_date is not null").groupBy("source_file", "event", "org_id", "start_date", "user_id").agg(F.min("row_no").alias("row_no"))
    workouts = people.groupBy("source_file", "event").agg(F.min("row_no").alias("first_row_no"), F.count("user_id").alias("file_people"))
    shared = people.join(visits, ["org_id", "start_date", "user_id"]).groupBy("source_file", "event", "event_instance_id").agg(F.count(F.lit(1)).alias("shared"))
    stored = visits.groupBy("event_instance_id").agg(F.count(F.lit(1)).alias("stored_people"))
    return shared.join(workouts, ["source_file", "event"]).join(stored, "event_instance_id").select("source_file", "first_row_no", "event_instance_id", "file_people", "stored_people", "shared")
