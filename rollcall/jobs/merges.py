"""Jobs of the three merges (users, event types, orgs) and their audits.

Each function takes a SparkSession and the folder holding the stored tables.
Merge requests come from the ``merge_requests`` table; only passing requests
reach the mapping DataFrames that drive the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import merge_orgs as MO
from rollcall.operators import merge_users as MU
from rollcall.operators import requests as R
from rollcall.plans.merges import OrgMerge, TypeMerge, UserMerge, write_merge
from rollcall.session import new_work_dir
from rollcall.sources.database import Database
from rollcall.sources.tables import TableSet


def _t(spark: SparkSession, base: str) -> TableSet:
    return TableSet(spark, base)


def _written(spark: SparkSession, base: str, merge) -> Database:
    return write_merge(merge, Database(spark, base, new_work_dir(spark, "merge")))


# -- user merge -------------------------------------------------------------


def user_merge_request_errors(spark: SparkSession, base: str) -> DataFrame:
    """User merge requests rejected, with the first reason that applies."""
    return UserMerge(_t(spark, base)).errors


def user_merge_map(spark: SparkSession, base: str) -> DataFrame:
    """(old_id, new_id) of passing user merge requests."""
    return UserMerge(_t(spark, base)).map


def user_merge_slack_preview(spark: SparkSession, base: str) -> DataFrame:
    """Chat accounts of users about to be merged away."""
    t = _t(spark, base)
    return MU.slack_preview(t["slack_users"], UserMerge(t).map)


def slack_users_after_merge(spark: SparkSession, base: str) -> DataFrame:
    """slack_users without the merged-away users' accounts."""
    return UserMerge(_t(spark, base)).slack_after


def user_merge_role_preview(spark: SparkSession, base: str) -> DataFrame:
    """Role grants of old users and of their survivors."""
    t = _t(spark, base)
    return MU.role_preview(t["user_grants"], t["users"], t["orgs"], UserMerge(t).map)


def user_merge_position_preview(spark: SparkSession, base: str) -> DataFrame:
    """Positions and api keys of users about to be merged away."""
    t = _t(spark, base)
    return MU.position_preview(t["user_grants"], t["users"], t["orgs"], UserMerge(t).map)


def grants_after_user_merge(spark: SparkSession, base: str) -> DataFrame:
    """user_grants with old users' grants moved, redundant roles dropped."""
    return UserMerge(_t(spark, base)).grants_after


def attendance_after_user_merge(spark: SparkSession, base: str) -> DataFrame:
    """Every attendance row with its merge action and resulting user."""
    return UserMerge(_t(spark, base)).attendance_labelled.select("id", "event_instance_id", "user_id", "is_planned", "action")


def user_merge_attendance_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per survivor: attendance dropped, moved and actual attendance lost."""
    t = _t(spark, base)
    return MU.attendance_counts(t["attendance"], UserMerge(t).map)


def attendance_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Attendance keys repeated after the user merge."""
    t = _t(spark, base)
    return MU.attendance_collisions(t["attendance"], UserMerge(t).map)


def grant_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Role and position keys repeated after the user merge."""
    t = _t(spark, base)
    return MU.grant_collisions(t["user_grants"], UserMerge(t).map)


def retire_merged_users(spark: SparkSession, base: str) -> DataFrame:
    """Users before and after deleting merged-away users."""
    return UserMerge(_t(spark, base)).retire_report()


def merge_users(spark: SparkSession, base: str) -> DataFrame:
    """Writes the user merge; per table, rows before, kept, moved and dropped."""
    given, written = _t(spark, base), _written(spark, base, UserMerge)
    left = {name: written.tables[name].select(F.count(F.lit(1))).scalar() for name in ["slack_users", "users"]}
    out = None
    for name in ["slack_users", "user_grants", "attendance", "users"]:
        before = given[name].agg(F.count(F.lit(1)).alias("rows_before"))
        if name in left:
            counts = before.select("rows_before", F.lit(0).cast("long").alias("moved"), (F.col("rows_before") - left[name]).alias("dropped"))
        else:
            actions = written.report(f"merged_{name.removeprefix('user_')}")
            count = lambda moved: actions.where((F.col("action") == MU.MOVE) == moved).select(F.count(F.lit(1))).scalar()
            counts = before.select("rows_before", count(True).alias("moved"), count(False).alias("dropped"))
        part = counts.select(F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("moved") - F.col("dropped")).alias("kept"), "moved", "dropped")
        out = part if out is None else out.unionByName(part)
    return out


# -- event type merge ---------------------------------------------------------


def event_type_merge_errors(spark: SparkSession, base: str) -> DataFrame:
    """Event type merge requests rejected, with the first reason."""
    return TypeMerge(_t(spark, base)).errors


def event_type_merge_map(spark: SparkSession, base: str) -> DataFrame:
    """(old_id, new_id) of passing event type merge requests."""
    return TypeMerge(_t(spark, base)).map


def event_type_merge_preview(spark: SparkSession, base: str) -> DataFrame:
    """Both event types of each merge pair."""
    return TypeMerge(_t(spark, base)).preview()


def event_type_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Tag pairs of both types of a merge pair, per table."""
    return TypeMerge(_t(spark, base)).overlap()


def series_types_after_merge(spark: SparkSession, base: str) -> DataFrame:
    """Series tags after the merge, with dropped and retagged counts."""
    return TypeMerge(_t(spark, base)).series_report


def instance_types_after_merge(spark: SparkSession, base: str) -> DataFrame:
    """Event instance tags after the merge, with dropped and retagged counts."""
    return TypeMerge(_t(spark, base)).instances_report


def event_type_merge_summary(spark: SparkSession, base: str) -> DataFrame:
    """Four totals of the event type merge."""
    return TypeMerge(_t(spark, base)).summary()


def retire_event_types(spark: SparkSession, base: str) -> DataFrame:
    """Event types before and after deleting merged-away types."""
    return TypeMerge(_t(spark, base)).retired[1]


def merge_event_types(spark: SparkSession, base: str) -> DataFrame:
    """Writes the event type merge; per table, tags dropped and retagged, and types deleted."""
    given, written = _t(spark, base), _written(spark, base, TypeMerge)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    types = given["event_types"].join(written.tables["event_types"], "id", "left_anti")
    out = types.agg(F.count(F.lit(1)).alias("dropped")).select(F.lit("event_types").alias("table_name"), "dropped", F.lit(0).cast("long").alias("retagged"))
    for name in ["series", "event_instances"]:
        counts = written.report(f"retagged_{name}").agg(total("dropped"), total("retagged"))
        out = out.unionByName(counts.select(F.lit(name).alias("table_name"), "*"))
    return out


# -- org merge -----------------------------------------------------------------


def org_merge_errors(spark: SparkSession, base: str) -> DataFrame:
    """Org merge requests rejected, with the first reason."""
    return OrgMerge(_t(spark, base)).errors


def org_merge_map(spark: SparkSession, base: str) -> DataFrame:
    """(old_id, new_id) of passing org merge requests."""
    return OrgMerge(_t(spark, base)).map


def org_merge_impact(spark: SparkSession, base: str) -> DataFrame:
    """Instances and series each org merge would move."""
    return OrgMerge(_t(spark, base)).impact()


def instances_after_org_merge(spark: SparkSession, base: str) -> DataFrame:
    """Event instances moved to their surviving org."""
    return OrgMerge(_t(spark, base)).moved_instances()


def series_after_org_merge(spark: SparkSession, base: str) -> DataFrame:
    """Series moved to their surviving org."""
    return OrgMerge(_t(spark, base)).moved_series()


def retire_orgs(spark: SparkSession, base: str) -> DataFrame:
    """Per old org: rows still referring to it after the moves, and whether it goes."""
    return OrgMerge(_t(spark, base)).retired[0]


def merge_orgs(spark: SparkSession, base: str) -> DataFrame:
    """Writes the org merge; per pair, instances and series moved, and whether the old org was deleted."""
    written = _written(spark, base, OrgMerge)
    deleted = written.report("left_org_references").select("old_id", "deleted")
    return written.report("org_merge_impact").join(deleted, "old_id").select(
        F.col("old_id").alias("old_org"), F.col("new_id").alias("new_org"), F.col("instances").alias("instances_moved"), F.col("series").alias("series_moved"), "deleted"
    )


# -- across merges -----------------------------------------------------------


def residual_references(spark: SparkSession, base: str) -> DataFrame:
    """Rows still carrying an old id after all three merges (all must be 0)."""
    t = _t(spark, base)
    return UserMerge(t).residual().unionByName(TypeMerge(t).residual()).unionByName(OrgMerge(t).residual())


def blocking_references(spark: SparkSession, base: str) -> DataFrame:
    """For users and orgs about to be deleted, what still refers to them."""
    t = _t(spark, base)
    um, om = UserMerge(t), OrgMerge(t)
    old_users = um.map.select(F.col("old_id").alias("key"))
    user_parts = []
    for table, df in [("slack_users", um.slack_after), ("user_grants", um.grants_after), ("attendance", um.attendance_after)]:
        user_parts.append(
            df.join(old_users.withColumnRenamed("key", "user_id"), "user_id", "left_semi")
            .groupBy(F.col("user_id").alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("users").alias("parent_table"), "key", F.lit(table).alias("child_table"), F.lit("user_id").alias("child_column"), "rows")
        )
    after = dict(om.after)
    after["user_grants"] = um.grants_after
    orgs_part = MO.blocking_counts(after, om.map.select(F.col("old_id").alias("key"))).select(
        F.lit("orgs").alias("parent_table"), "key", "child_table", "child_column", "rows"
    )
    out = user_parts[0].unionByName(user_parts[1]).unionByName(user_parts[2]).unionByName(orgs_part)
    return out.where(F.col("rows") > 0)


def merge_dry_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows each merge would update or delete per table, writing nothing."""
    t = _t(spark, base)
    users, types, orgs = (merge(t, hold=DataFrame.persist).dry_run_rows() for merge in (UserMerge, TypeMerge, OrgMerge))
    return users.unionByName(types).unionByName(orgs)


def resolve_merge_chains(spark: SparkSession, base: str) -> DataFrame:
    """Every merged-away id with its final survivor and the hops to it."""
    t = _t(spark, base)
    edges = R.chain_edges(t["merge_requests"], t["users"], t["event_types"], t["orgs"])
    return R.resolve_chains(edges)
