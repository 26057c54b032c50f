"""Table maintenance jobs that rewrite a stored table."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollcall.operators import audits as A
from rollcall.sources.database import Change


def correct_pax_counts(change: Change) -> None:
    """Writes the event instances whose head count differs from their attendance rows, corrected."""
    instances = change.tables["event_instances"]
    wrong = A.recompute_pax_count(instances, change.tables["attendance"]).where("changed").select(F.col("id").alias("_id"), F.col("pax_count").alias("_pax"))
    corrected = instances.join(wrong, F.col("id") == F.col("_id")).withColumn("pax_count", F.col("_pax"))
    change.put("event_instances", corrected.select(*instances.columns))
