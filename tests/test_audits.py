"""Audits without oracle SQL, checked against exact versions."""

from pyspark.sql import functions as F

from rollcall.jobs.audits import approx_distinct_pax_by_org_month
from rollcall.sources.tables import TableSet


def test_approx_distinct_within_five_percent(spark, data_dir):
    for folder in ["sf0.001", "odd", "sf0.01"]:
        base = f"{data_dir}/{folder}"
        t = TableSet(spark, base)
        inst = t["event_instances"].select(F.col("id").alias("event_instance_id"), "org_id", F.trunc("start_date", "month").alias("month"))
        exact = (
            t["attendance"].join(inst, "event_instance_id")
            .groupBy("org_id", "month")
            .agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
        )
        got = approx_distinct_pax_by_org_month(spark, base).join(exact, ["org_id", "month"], "full")
        assert got.where(F.col("exact").isNull() | F.col("distinct_pax").isNull()).count() == 0
        assert got.where(F.col("rows") != F.col("attendance_rows")).count() == 0
        assert got.where(F.abs(F.col("distinct_pax") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
