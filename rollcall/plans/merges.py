"""The three merges as two-phase jobs with a dry run.

Phase one rewrites the child tables (chat accounts, grants, attendance; tags
on series and instances; the org of series and instances). Phase two
deletes the merged-away parent rows that nothing refers to any more. Both
phases are lazy DataFrames. ``apply`` writes the changed
rows and what a reviewer needs into a change of the database; the second phase
reads the tables as the first one wrote them. Remaps survive a blocked delete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators import merge_orgs as MO
from rollcall.operators import merge_types as MT
from rollcall.operators import merge_users as MU
from rollcall.operators import requests as R
from rollcall.operators.keys import materialize
from rollcall.sources.database import Change, Database
from rollcall.sources.tables import TableSet

#: How the merge map and other small parts are kept between uses: written once,
#: or with ``DataFrame.persist`` for a dry run, which writes nothing.
Hold = Callable[[DataFrame], DataFrame]


def write_merge(merge: type[UserMerge | TypeMerge | OrgMerge], database: Database) -> Database:
    """Applies one merge to the tables of a database, on its own."""
    change = database.change()
    merge(change.tables).apply(change)
    change.commit()
    return database


def _count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


class UserMerge:
    def __init__(self, tables: TableSet, hold: Hold = materialize):
        self.t = tables
        self.hold = hold

    @cached_property
    def errors(self) -> DataFrame:
        return R.user_request_errors(self.t["merge_requests"], self.t["users"], self.hold)

    @cached_property
    def map(self) -> DataFrame:
        # Small (bounded by the requests); kept for every use.
        return self.hold(R.user_merge_map(self.t["merge_requests"], self.t["users"], self.hold))

    @cached_property
    def slack_after(self) -> DataFrame:
        return MU.slack_after(self.t["slack_users"], self.map)

    @cached_property
    def grants_labelled(self) -> DataFrame:
        return MU.grants_labelled(self.t["user_grants"], self.map)

    @cached_property
    def grants_after(self) -> DataFrame:
        return MU.grants_after(self.t["user_grants"], self.map)

    @cached_property
    def attendance_labelled(self) -> DataFrame:
        return MU.attendance_labelled(self.t["attendance"], self.map)

    @cached_property
    def attendance_after(self) -> DataFrame:
        return MU.attendance_after(self.t["attendance"], self.map)

    @cached_property
    def retired(self):
        return MU.retire_users(self.t["users"], self.map, self.slack_after, self.grants_after, self.attendance_after)

    def retire_report(self) -> DataFrame:
        _, deleted, blocked = self.retired
        return MU.retire_report(self.t["users"], self.map, deleted, blocked)

    def residual(self) -> DataFrame:
        """Rows of each child table still carrying an old user id."""
        return self.left_references(self.map, {"slack_users": self.slack_after, "user_grants": self.grants_after, "attendance": self.attendance_after})

    @staticmethod
    def left_references(pairs: DataFrame, after: Mapping[str, DataFrame]) -> DataFrame:
        olds = pairs.select(F.col("old_id").alias("user_id"))
        parts = []
        for table in ["slack_users", "user_grants", "attendance"]:
            parts.append(
                after[table].join(olds, "user_id", "left_semi")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("user").alias("merge_kind"), F.lit(table).alias("table_name"), F.lit("user_id").alias("column_name"), "rows")
            )
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def _table_counts(self) -> DataFrame:
        """(table_name, rows_before, moved, dropped), one aggregate per table."""
        t = self.t
        olds = self.map.select(F.col("old_id").alias("user_id"), F.lit(True).alias("__old"))
        slack = t["slack_users"].join(olds, "user_id", "left").agg(
            F.count(F.lit(1)).alias("rows_before"), F.lit(0).cast("long").alias("moved"), F.count_if(F.col("__old").isNotNull()).alias("dropped")
        )
        grants = self.grants_labelled.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(F.col("action") == MU.MOVE).alias("moved"),
            F.count_if(F.col("action") == "drop").alias("dropped"),
        )
        att = self.attendance_labelled.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(F.col("action") == MU.MOVE).alias("moved"),
            F.count_if(F.col("action").startswith("drop")).alias("dropped"),
        )
        _, deleted, _ = self.retired
        users = t["users"].join(deleted.select(F.col("old_id").alias("id"), F.lit(True).alias("__gone")), "id", "left").agg(
            F.count(F.lit(1)).alias("rows_before"), F.lit(0).cast("long").alias("moved"), F.count_if(F.col("__gone").isNotNull()).alias("dropped")
        )
        parts = [("slack_users", slack), ("user_grants", grants), ("attendance", att), ("users", users)]
        out = None
        for name, df in parts:
            part = df.select(F.lit(name).alias("table_name"), "rows_before", "moved", "dropped")
            out = part if out is None else out.unionByName(part)
        return out

    def dry_run_rows(self) -> DataFrame:
        """(merge_kind, table_name, action, row_count) of this merge."""
        c = self._table_counts()
        rows = c.select(
            "table_name",
            F.explode(
                F.array(
                    F.struct(F.lit("update").alias("action"), F.col("moved").alias("row_count")),
                    F.struct(F.lit("delete").alias("action"), F.col("dropped").alias("row_count")),
                )
            ).alias("r"),
        )
        return rows.select(
            F.lit("user").alias("merge_kind"), "table_name", "r.action", F.col("r.row_count").cast("long").alias("row_count")
        ).where(F.col("row_count") > 0)

    def apply(self, change: Change) -> None:
        """Writes the merge, the rejected requests, previews and what it leaves to look at.

        The grants and attendance rows of old users are saved with what became
        of each (``merged_grants``, ``merged_attendance``).
        """
        t, pairs = self.t, change.save("user_merge_map", self.map)
        change.save("rejected_user_merges", self.errors)
        accounts = change.save("merged_slack_users", t["slack_users"].join(pairs.select(F.col("old_id").alias("user_id")), "user_id", "left_semi"))
        change.remove("slack_users", accounts)
        grants = change.save("merged_grants", MU.merged_grants(t["user_grants"], pairs))
        attendance = change.save("merged_attendance", MU.merged_attendance(t["attendance"], pairs))
        for name, rows in [("user_grants", grants), ("attendance", attendance)]:
            change.put(name, rows.where(F.col("action") == MU.MOVE))
            change.remove(name, rows.where(F.col("action") != MU.MOVE))
        after = change.tables
        _, deleted, blocked = MU.retire_users(t["users"], pairs, after["slack_users"], after["user_grants"], after["attendance"])
        change.save("blocked_user_merges", blocked)
        change.remove("users", deleted.select(F.col("old_id").alias("id")))
        change.save("repeated_attendance_keys", MU.attendance_collisions(t["attendance"], pairs))
        change.save("repeated_grant_keys", MU.grant_collisions(t["user_grants"], pairs))
        change.save("left_user_references", UserMerge.left_references(pairs, after))


class TypeMerge:
    def __init__(self, tables: TableSet, hold: Hold = materialize):
        self.t = tables
        self.hold = hold

    @cached_property
    def errors(self) -> DataFrame:
        return R.event_type_request_errors(self.t["merge_requests"], self.t["event_types"])

    @cached_property
    def map(self) -> DataFrame:
        # Small (bounded by the requests); kept for every use.
        return self.hold(R.event_type_merge_map(self.t["merge_requests"], self.t["event_types"]))

    def preview(self) -> DataFrame:
        et = self.t["event_types"].select("id", "name", "description")
        sides = self.map.select(F.col("old_id").alias("pair_old_id"), F.lit("old").alias("side"), F.col("old_id").alias("id")).unionByName(
            self.map.select(F.col("old_id").alias("pair_old_id"), F.lit("new").alias("side"), F.col("new_id").alias("id"))
        )
        return sides.join(et, "id", "inner").select("pair_old_id", "side", "id", "name", "description")

    def overlap(self) -> DataFrame:
        return MT.overlap(self.t["series"], self.map, "series").unionByName(
            MT.overlap(self.t["event_instances"], self.map, "event_instances")
        )

    @cached_property
    def series_report(self) -> DataFrame:
        return MT.retag_report(self.t["series"], self.map, hold=self.hold)

    @cached_property
    def instances_report(self) -> DataFrame:
        return MT.retag_report(self.t["event_instances"], self.map, hold=self.hold)

    @cached_property
    def series_after(self) -> DataFrame:
        return MT.retag_table(self.t["series"], self.map, hold=self.hold)

    @cached_property
    def instances_after(self) -> DataFrame:
        return MT.retag_table(self.t["event_instances"], self.map, hold=self.hold)

    @cached_property
    def retired(self):
        return MT.retire_types(self.t["event_types"], self.map, self.series_after, self.instances_after)

    def summary(self) -> DataFrame:
        s = self.series_report.agg(F.sum("dropped").alias("d"), F.sum("retagged").alias("r"))
        i = self.instances_report.agg(F.sum("dropped").alias("d"), F.sum("retagged").alias("r"))
        sd, sr = s.select(F.coalesce("d", F.lit(0))).scalar(), s.select(F.coalesce("r", F.lit(0))).scalar()
        idr, irr = i.select(F.coalesce("d", F.lit(0))).scalar(), i.select(F.coalesce("r", F.lit(0))).scalar()
        return self.t.spark.range(1).select(
            (sd + sr).cast("long").alias("series_affected"),
            (idr + irr).cast("long").alias("instances_affected"),
            (sd + idr).cast("long").alias("duplicates_removed"),
            (sr + irr).cast("long").alias("records_updated"),
        )

    def residual(self) -> DataFrame:
        parts = []
        for table, df in [("series", self.series_after), ("event_instances", self.instances_after)]:
            parts.append(
                MT.rows_with_old_tags(df, self.map).select(
                    F.lit("event_type").alias("merge_kind"), F.lit(table).alias("table_name"), F.lit("event_type_ids").alias("column_name"), "rows"
                )
            )
        return parts[0].unionByName(parts[1])

    def dry_run_rows(self) -> DataFrame:
        remaining, _ = self.retired
        def changed(rep):
            return _count(rep.where((F.col("dropped") + F.col("retagged")) > 0))

        parts = [
            ("series", "update", changed(self.series_report)),
            ("event_instances", "update", changed(self.instances_report)),
            ("event_types", "delete", _count(self.t["event_types"]) - _count(remaining)),
        ]
        return _labelled_counts(self.t.spark, "event_type", parts)

    def apply(self, change: Change) -> None:
        """Writes the merge, with the rejected requests, a preview and the tags left over."""
        t, pairs = self.t, change.save("event_type_merge_map", self.map)
        change.save("rejected_event_type_merges", self.errors)
        change.save("event_type_merge_preview", self.preview())
        for name in ["series", "event_instances"]:
            change.put(name, change.save(f"retagged_{name}", MT.retagged_rows(t[name], pairs)))
        after = change.tables
        remaining, _ = MT.retire_types(t["event_types"], pairs, after["series"], after["event_instances"])
        change.remove("event_types", t["event_types"].join(remaining, "id", "left_anti"))
        left = [MT.rows_with_old_tags(after[name], pairs).select(F.lit(name).alias("table_name"), "rows") for name in ["series", "event_instances"]]
        change.save("left_event_type_references", left[0].unionByName(left[1]))


class OrgMerge:
    def __init__(self, tables: TableSet, hold: Hold = materialize):
        self.t = tables
        self.hold = hold

    @cached_property
    def errors(self) -> DataFrame:
        return R.org_request_errors(self.t["merge_requests"], self.t["orgs"])

    @cached_property
    def map(self) -> DataFrame:
        # Small (bounded by the requests); kept for every use.
        return self.hold(R.org_merge_map(self.t["merge_requests"], self.t["orgs"]))

    def impact(self) -> DataFrame:
        return MO.impact(self.t["series"], self.t["event_instances"], self.map)

    def moved_instances(self) -> DataFrame:
        return MO.moved_rows(self.t["event_instances"], self.map)

    def moved_series(self) -> DataFrame:
        return MO.moved_rows(self.t["series"], self.map)

    @cached_property
    def after(self) -> dict[str, DataFrame]:
        t = self.t
        out = {name: t[name] for name, _ in MO.ORG_REFERENCES}
        out["series"] = MO.remap_org(t["series"], self.map)
        out["event_instances"] = MO.remap_org(t["event_instances"], self.map)
        return out

    @cached_property
    def retired(self):
        return MO.retire(self.after, self.map)

    def residual(self) -> DataFrame:
        olds = self.map.select(F.col("old_id").alias("org_id"))
        parts = []
        for table in ["series", "event_instances"]:
            parts.append(
                self.after[table]
                .join(olds, "org_id", "left_semi")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("org").alias("merge_kind"), F.lit(table).alias("table_name"), F.lit("org_id").alias("column_name"), "rows")
            )
        return parts[0].unionByName(parts[1])

    def dry_run_rows(self) -> DataFrame:
        report, _ = self.retired
        imp = self.impact().agg(F.sum("instances").alias("i"), F.sum("series").alias("s"))
        parts = [
            ("series", "update", imp.select(F.coalesce("s", F.lit(0))).scalar()),
            ("event_instances", "update", imp.select(F.coalesce("i", F.lit(0))).scalar()),
            ("orgs", "delete", _count(report.where("deleted"))),
        ]
        return _labelled_counts(self.t.spark, "org", parts)

    def apply(self, change: Change) -> None:
        """Writes the merge, with the rejected requests, its impact and the references that keep an org."""
        t, pairs = self.t, change.save("org_merge_map", self.map)
        change.save("rejected_org_merges", self.errors)
        change.save("org_merge_impact", self.impact())
        for name in ["series", "event_instances"]:
            change.put(name, MO.rows_on_new_org(t[name], pairs))
        after = change.tables
        report, _ = MO.retire({name: after[name] for name, _ in MO.ORG_REFERENCES}, pairs)
        report = change.save("left_org_references", report)
        change.remove("orgs", report.where("deleted").select(F.col("old_id").alias("id")))


def _labelled_counts(spark, kind: str, parts) -> DataFrame:
    out = None
    for table, action, n in parts:
        part = spark.range(1).select(
            F.lit(kind).alias("merge_kind"), F.lit(table).alias("table_name"), F.lit(action).alias("action"), n.cast("long").alias("row_count")
        )
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("row_count") > 0)
