"""What attendance tells about people and sites over time.

Only rows of people who came count (``is_planned`` false), and only those
whose event instance is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.keys import materialize

LEADER = 2


def visits(attendance: DataFrame, instances: DataFrame) -> DataFrame:
    """One row per person and instance: ``user_id``, ``event_instance_id``, ``org_id``, ``start_date``, ``led``."""
    came = attendance.where(~F.col("is_planned") & F.col("user_id").isNotNull()).groupBy("user_id", "event_instance_id").agg(
        F.max(F.coalesce(F.array_contains("attendance_type_ids", F.lit(LEADER).cast("long")), F.lit(False)).cast("int")).alias("led")
    )
    return came.join(instances.select(F.col("id").alias("event_instance_id"), "org_id", "start_date"), "event_instance_id")


def participant_records(visits: DataFrame) -> DataFrame:
    """Per person the first and last date, totals and the longest run of weeks without a gap."""
    # Days since a Monday, so that weeks run on across the turn of the year.
    week = F.floor(F.date_diff("start_date", F.lit("1970-01-05").cast("date")) / 7)
    weeks = visits.groupBy("user_id", week.alias("week")).agg(
        F.min("start_date").alias("first_date"), F.max("start_date").alias("last_date"), F.count(F.lit(1)).alias("workouts"), F.sum("led").alias("led")
    )
    # Consecutive weeks less their place in order give the same number.
    run = F.col("week") - F.row_number().over(Window.partitionBy("user_id").orderBy("week"))
    runs = weeks.withColumn("run", run).groupBy("user_id", "run").agg(
        F.count("week").alias("weeks"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("workouts").alias("workouts"), F.sum("led").alias("led")
    )
    totals = runs.groupBy("user_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("workouts").alias("workouts"), F.sum("led").alias("led"), F.max("weeks").alias("longest_streak")
    )
    sites = visits.select("user_id", "org_id").distinct().groupBy("user_id").agg(F.count("org_id").alias("sites"))
    return totals.join(sites, "user_id").select("user_id", "first_date", "last_date", "workouts", "led", "sites", "longest_streak")


def orgs_above(orgs: DataFrame) -> DataFrame:
    """(id, above) for each org and every org above it, itself included, once each.

    Steps double in length each time, so a chain of any depth takes few of
    them, and parents that form a circle end too.
    """
    known = orgs.select("id")
    parents = orgs.select("id", F.col("parent_id").alias("above")).join(known.withColumnRenamed("id", "above"), "above", "left_semi")
    pairs = materialize(known.withColumn("above", F.col("id")).unionByName(parents).distinct())
    n = pairs.count()
    while True:
        further = pairs.join(pairs.select(F.col("id").alias("above"), F.col("above").alias("top")), "above").select("id", F.col("top").alias("above"))
        pairs, before = materialize(further.distinct()), n
        n = pairs.count()
        if n == before:
            return pairs


def org_month_report(instances: DataFrame, visits: DataFrame, above: DataFrame) -> DataFrame:
    """Exact monthly figures of every org, with the orgs below it.

    Each person is counted once per org and month before the people are, so a
    hot site or nation is summed up where its rows lie.
    """
    above = above.select(F.col("id").alias("org_id"), "above")
    month = F.trunc("start_date", "month").alias("month")
    org = F.coalesce("above", "org_id").alias("org_id")
    held = instances.where("org_id is not null and start_date is not null").groupBy("org_id", month).agg(F.count(F.lit(1)).alias("workouts"))
    workouts = held.join(above, "org_id", "left").groupBy(org, "month").agg(F.sum("workouts").alias("workouts"))

    first = visits.groupBy("user_id").agg(F.min("start_date").alias("first_date"))
    at_site = visits.join(first, "user_id").groupBy("org_id", month, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("led").alias("led"), F.max((F.col("start_date") == F.col("first_date")).cast("int")).alias("new")
    )
    people = at_site.join(above, "org_id", "left").groupBy(org, "month", "user_id").agg(F.sum("n").alias("n"), F.max("led").alias("led"), F.max("new").alias("new"))
    figures = people.groupBy("org_id", "month").agg(
        F.sum("n").alias("attendances"), F.count(F.lit(1)).alias("participants"), F.sum("new").alias("newcomers"), F.sum("led").alias("leaders")
    )
    counts = ["attendances", "participants", "newcomers", "leaders"]
    return workouts.join(figures, ["org_id", "month"], "left").select("org_id", "month", "workouts", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def home_regions(users: DataFrame, orgs: DataFrame, visits: DataFrame) -> DataFrame:
    """A region for each user without a valid one: where they attended most, the lowest id in a tie.

    Returns ``id``, ``old_home_region_id``, ``home_region_id`` and ``workouts``,
    the instances attended there. Users who attended in no region keep theirs.
    """
    regions = orgs.where("org_type = 'region'").select(F.col("id").alias("region")).distinct()
    own = regions.select(F.col("region").alias("org_id"), "region")
    below = orgs.select(F.col("id").alias("org_id"), F.col("parent_id").alias("region")).join(regions, "region", "left_semi")
    # An org that is a region itself stands for no other.
    region_of = own.unionByName(below.join(own, "org_id", "left_anti").select("org_id", "region"))
    lost = users.join(regions, F.col("home_region_id") == F.col("region"), "left_anti").select("id", F.col("home_region_id").alias("old_home_region_id"))
    there = visits.join(lost.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(region_of, "org_id").groupBy("user_id", "region").agg(F.count(F.lit(1)).alias("n"))
    most = there.groupBy(F.col("user_id").alias("id")).agg(F.max(F.struct("n", (-F.col("region")).alias("lowest"))).alias("most"))
    best = most.select("id", "most.n", (-F.col("most.lowest")).alias("region"))
    return lost.join(best, "id", "left").select("id", "old_home_region_id", F.coalesce("region", "old_home_region_id").alias("home_region_id"), F.coalesce("n", F.lit(0)).cast("long").alias("workouts"))
