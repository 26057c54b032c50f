"""Jobs that write all changes of a run and report on the tables as written.

Each function takes a SparkSession and the folder holding the stored tables,
which stays as it is. The new tables are kept under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.compare import compare_tables
from rollcall.plans.merges import OrgMerge, TypeMerge, UserMerge, write_merge
from rollcall.plans.refresh import CHANGED, refresh
from rollcall.session import new_work_dir
from rollcall.sources.database import Database
from rollcall.sources.tables import TableSet

#: The tables that each merge can change.
MERGES = {
    "user": (UserMerge, ["slack_users", "user_grants", "attendance", "users"]),
    "event_type": (TypeMerge, ["series", "event_instances", "event_types"]),
    "org": (OrgMerge, ["series", "event_instances", "orgs"]),
}


def refresh_database(spark: SparkSession, base: str) -> DataFrame:
    """Applies all waiting batches; returns how many rows of each table that changed."""
    state = new_work_dir(spark, "refresh")
    database = Database(spark, base, state)
    refresh(database)
    return compare_tables(TableSet(spark, base), database.publish(f"{state}/tables", CHANGED), CHANGED).select(
        "table_name", "rows_before", "inserted", "updated", "deleted", "rows_after"
    )


def merge_write_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Writes each merge on its own and compares what it changed with its dry run."""
    given, out = TableSet(spark, base), None
    for kind, (merge, names) in MERGES.items():
        expected = merge(given).dry_run_rows()
        written = write_merge(merge, Database(spark, base, new_work_dir(spark, f"{kind}-merge"))).tables
        counted = compare_tables(given, written, names).withColumn("merge_kind", F.lit(kind))
        for action in ("update", "delete"):
            rows = expected.where(F.col("action") == action).select("table_name", F.col("row_count").alias(f"expected_{action}d"))
            counted = counted.join(rows, "table_name", "left").fillna(0, [f"expected_{action}d"])
        out = counted if out is None else out.unionByName(counted)
    same = (F.col("updated") == F.col("expected_updated")) & (F.col("deleted") == F.col("expected_deleted"))
    return out.select(
        "merge_kind", "table_name", "rows_before", "rows_after", "updated", "deleted", "expected_updated", "expected_deleted",
        (same & (F.col("rows_after") == F.col("rows_before") - F.col("deleted"))).alias("matches"),
    )
