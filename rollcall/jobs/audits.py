"""Integrity audits and reports over the stored tables.

Each function takes a SparkSession and the folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators import audits as A
from rollcall.operators import history as H
from rollcall.sources.tables import TableSet

# Size of the distinct-count sketch: 2^14 registers, a relative standard
# error near 0.8%, so 5% is about six standard errors away. Below a few
# thousand users per group the sketch keeps exact coupons instead.
SKETCH_LG_K = 14


def dangling_references(spark: SparkSession, base: str) -> DataFrame:
    """Ids in stored tables that point at no row of their parent table."""
    return A.dangling_references(TableSet(spark, base))


def pax_count_drift(spark: SparkSession, base: str) -> DataFrame:
    """Instances whose stored head count differs from their attendance rows."""
    t = TableSet(spark, base)
    return A.pax_count_drift(t["event_instances"], t["attendance"])


def recompute_pax_count(spark: SparkSession, base: str) -> DataFrame:
    """Head counts recomputed from attendance for every instance."""
    t = TableSet(spark, base)
    return A.recompute_pax_count(t["event_instances"], t["attendance"])


def approx_distinct_pax_by_org_month(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct participants per AO and month.

    A HyperLogLog sketch per (org, month) is built map-side and merged, so a
    hot org costs no more than any other and only sketches are shuffled.
    Small groups are counted exactly (the sketch's coupon mode); the row
    count is exact.
    """
    t = TableSet(spark, base)
    inst = t["event_instances"].select(
        F.col("id").alias("event_instance_id"), "org_id", F.trunc("start_date", "month").alias("month")
    )
    rows = t["attendance"].select("event_instance_id", "user_id").join(inst, "event_instance_id", "inner")
    return rows.groupBy("org_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K)).cast("long").alias("distinct_pax"),
        F.count(F.lit(1)).alias("attendance_rows"),
    )


def participant_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many newcomers of each home region and month still attend in the months after."""
    t = TableSet(spark, base)
    months = t["event_instances"].select(F.col("id").alias("event_instance_id"), F.trunc("start_date", "month").alias("month"))
    attended = t["attendance"].where(~F.col("is_planned")).select("event_instance_id", "user_id").join(months, "event_instance_id").select("user_id", "month").distinct()
    first = attended.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    regions = t["users"].select(F.col("id").alias("user_id"), "home_region_id")
    active = attended.join(first.join(regions, "user_id", "left"), "user_id").groupBy(
        "home_region_id", "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later")
    ).agg(F.count(F.lit(1)).alias("participants"))
    # One row per region and month: each cohort's size is its count in month 0.
    cohort = Window.partitionBy("home_region_id", "cohort_month")
    return active.withColumn("cohort_size", F.max(F.when(F.col("months_later") == 0, F.col("participants"))).over(cohort))


def _visits(t: TableSet) -> DataFrame:
    return H.visits(t["attendance"], t["event_instances"])


def participant_records(spark: SparkSession, base: str) -> DataFrame:
    """Each participant's history: dates, totals, sites and the longest run of weeks."""
    return H.participant_records(_visits(TableSet(spark, base)))


def org_month_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly workouts, attendance, participants, newcomers and leaders of each site, region and nation."""
    t = TableSet(spark, base)
    return H.org_month_report(t["event_instances"], _visits(t), H.orgs_above(t["orgs"]))
