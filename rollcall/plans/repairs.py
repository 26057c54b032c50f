"""Repairs of the stored tables, each written as part of a change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.accounts import link_accounts
from rollcall.operators.history import home_regions, visits
from rollcall.operators.repeated_instances import moving_attendance, repeated_instances
from rollcall.sources.database import Change


def merge_repeated_instances(change: Change) -> DataFrame:
    """Folds repeated instances into the first of each, with everyone's attendance.

    Survivors' head counts follow their attendance rows. Returns per removed
    instance its survivor and how many attendance rows were moved and dropped.
    """
    t = change.tables
    repeated = change.save("repeated_instances", repeated_instances(t["event_instances"]))
    rows = change.save("attendance_of_repeated_instances", moving_attendance(t["attendance"], repeated))
    change.put("attendance", rows.where("moved").withColumn("event_instance_id", F.col("survivor_id")))
    change.remove("attendance", rows.where("not moved"))
    change.remove("event_instances", repeated)

    survivors = repeated.select(F.col("survivor_id").alias("id")).distinct()
    counts = change.tables["attendance"].join(survivors.withColumnRenamed("id", "event_instance_id"), "event_instance_id", "left_semi").groupBy(F.col("event_instance_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    corrected = t["event_instances"].join(survivors, "id", "left_semi").join(counts, "id", "left").withColumn("pax_count", F.coalesce("_n", F.lit(0)))
    change.put("event_instances", corrected)

    per_instance = rows.groupBy(F.col("event_instance_id").alias("id")).agg(F.count_if("moved").alias("moved"), F.count_if(~F.col("moved")).alias("dropped"))
    return repeated.join(per_instance, "id", "left").fillna(0, ["moved", "dropped"]).select("id", "survivor_id", "moved", "dropped")


def link_chat_accounts(change: Change) -> DataFrame:
    """Gives chat accounts without a user theirs, new users included; returns the links made."""
    t = change.tables
    links = change.save("linked_accounts", link_accounts(t["slack_users"], t["users"]))
    created = links.where("created").select(F.col("user_id").alias("id"), "nickname", "email").distinct()
    others = {c: F.lit(None) for c in t["users"].columns if c not in created.columns}
    change.add("users", created.withColumns(others | {"status": F.lit("active"), "created_at": F.current_timestamp()}))
    linked = t["slack_users"].drop("user_id").join(links.select("id", "user_id"), "id")
    change.put("slack_users", linked)
    return links


def repair_home_regions(change: Change) -> DataFrame:
    """Gives users without a valid home region the one they attended most; returns a row for each."""
    t = change.tables
    found = change.save("home_regions", home_regions(t["users"], t["orgs"], visits(t["attendance"], t["event_instances"])))
    new = found.where("workouts > 0").select("id", F.col("home_region_id").alias("_region"))
    change.put("users", t["users"].join(new, "id").withColumn("home_region_id", F.col("_region")))
    return found
