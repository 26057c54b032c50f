"""Changes written to a database and read back."""

import os

import pytest
from pyspark.sql import functions as F

from rollcall.jobs.attendance import import_attendance_dry_run
from rollcall.jobs.merges import merge_dry_run_report
from rollcall.jobs.refresh import MERGES, merge_write_round_trip, refresh_database
from rollcall.operators.compare import compare
from rollcall.plans.maintenance import correct_pax_counts
from rollcall.plans.merges import TypeMerge, UserMerge, write_merge
from rollcall.sources.database import Database
from rollcall.sources.tables import TableSet


@pytest.fixture
def small(spark, scratch):
    """A database with one table of three rows, made up for the test."""
    rows = spark.createDataFrame([(1, "a", [2, 1]), (2, "b", None), (3, None, [5])], "id long, name string, tags array<long>")
    rows.write.parquet(f"{scratch}/given/things.parquet")
    return Database(spark, f"{scratch}/given", f"{scratch}/state")


def _things(tables):
    return {r.id: (r.name, r.tags) for r in tables["things"].collect()}


def test_steps_are_seen_at_once_or_not_at_all(spark, small):
    before = _things(small.tables)
    row = lambda *r: spark.createDataFrame([r], "id long, name string, tags array<long>")
    change = small.change()
    change.put("things", row(2, "B", [7]))
    change.add("things", row(4, "d", []))
    change.remove("things", change.tables["things"].where("id = 1"))
    change.put("things", change.tables["things"].where("id = 2").withColumn("name", F.lit("BB")))
    after = {2: ("BB", [7]), 3: (None, [5]), 4: ("d", [])}
    assert _things(change.tables) == after and _things(small.tables) == before
    other = small.change()
    change.commit()
    assert _things(small.tables) == after
    # Removed and added again; the given rows are never written to.
    back = small.change()
    back.add("things", row(1, "again", None))
    back.commit()
    assert _things(small.tables) == after | {1: ("again", None)}
    assert _things(small.publish(f"{small.state}/whole", ["things"])) == after | {1: ("again", None)}
    assert _things(TableSet(spark, small.given)) == before
    with pytest.raises(RuntimeError, match="another change"):
        other.commit()


def test_compare_ignores_the_order_of_lists(spark):
    schema = "id long, a string, b string, c array<long>"
    before = spark.createDataFrame([(1, None, "x", [1, 2]), (2, "x", None, [1]), (3, "q", "q", None), (4, "", "", [])], schema)
    after = spark.createDataFrame([(1, None, "x", [2, 1]), (2, None, "x", [1]), (3, "q", "q", []), (5, "", "", [])], schema)
    assert compare(before, after).first().asDict() == {"rows_before": 4, "inserted": 1, "updated": 2, "deleted": 1, "rows_after": 4}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_merges_equal_their_dry_runs(spark, data_dir, folder):
    rows = merge_write_round_trip(spark, f"{data_dir}/{folder}").collect()
    assert {(r.merge_kind, r.table_name) for r in rows} == {(kind, name) for kind, (_, names) in MERGES.items() for name in names}
    assert all(r.matches for r in rows) and sum(r.updated + r.deleted for r in rows) > 0


def test_merges_leave_no_old_ids(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    users = write_merge(UserMerge, Database(spark, base, f"{scratch}/users"))
    olds = users.report("user_merge_map").select(F.col("old_id").alias("user_id"))
    for name in ["slack_users", "user_grants", "attendance"]:
        assert users.tables[name].join(olds, "user_id", "left_semi").count() == 0
    types = write_merge(TypeMerge, Database(spark, base, f"{scratch}/types"))
    old = [r.old_id for r in types.report("event_type_merge_map").collect()]
    for name in ["series", "event_instances"]:
        assert types.tables[name].where(F.arrays_overlap("event_type_ids", F.lit(old).cast("array<bigint>"))).count() == 0


def test_corrected_head_counts(spark, data_dir, scratch):
    database = Database(spark, f"{data_dir}/sf0.001", f"{scratch}/state")
    given, change = database.tables, database.change()
    correct_pax_counts(change)
    change.commit()
    new = database.tables["event_instances"]
    per = given["attendance"].groupBy("event_instance_id").count().withColumnRenamed("event_instance_id", "id")
    assert new.join(per, "id", "left").where(F.coalesce("count", F.lit(0)) != F.col("pax_count")).count() == 0
    assert new.drop("pax_count").exceptAll(given["event_instances"].drop("pax_count")).count() == 0
    assert new.count() == given["event_instances"].count()


def test_refresh_adds_up(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = {r.table_name: r for r in refresh_database(spark, base).collect()}
    assert len(rows) == 8
    for r in rows.values():
        assert r.rows_after == r.rows_before + r.inserted - r.deleted
    dry = {r.table_name: r.row_count for r in import_attendance_dry_run(spark, base).collect()}
    assert rows["event_instances"].inserted == dry["event_instances"]
    assert 0 < rows["attendance"].inserted <= dry["attendance"]


def test_dry_runs_write_nothing(spark, data_dir):
    root = str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).removeprefix("file:")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(root) for f in names}
    before = files()
    assert import_attendance_dry_run(spark, f"{data_dir}/sf0.001").count() == 3
    assert merge_dry_run_report(spark, f"{data_dir}/sf0.001").count() > 0
    assert files() == before
