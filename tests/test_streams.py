"""Streaming jobs end where the batch jobs end."""

from pyspark.sql import functions as F

from rollcall.jobs import attendance, streams
from rollcall.operators import posts as P
from rollcall.plans.attendance_import import AttendanceImport, current_tables
from rollcall.sources.tables import TableSet
from rollcall.streaming import posts_stream as S


def test_stream_import_equals_batch_and_resumes(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    t = TableSet(spark, base)
    log = S.stream_attendance_import(t, base, f"{scratch}/state", glob="posts.parquet")
    again = S.stream_attendance_import(t, base, f"{scratch}/state", glob="posts.parquet")
    batch = AttendanceImport(t, t["posts"]).file_outcomes()
    cols = ["source_file", "outcome", "instances", "attendance", "attendance_types"]
    assert sorted(map(tuple, log.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, log.select(*cols).collect()))


def test_stream_validation_equals_batch(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    t = TableSet(spark, base)
    got = S.stream_post_validation(t, base, f"{scratch}/state", glob="posts.parquet")
    parents = [t[n].select("id") for n in ("orgs", "locations", "series", "users")]
    want = P.quarantine(P.staged_records(t["posts"]), *parents)
    cols = ["source_file", "row_no", "status", "reasons"]
    def norm(df):
        return sorted((r.source_file, r.row_no, r.status, tuple(r.reasons)) for r in df.select(*cols).collect())

    assert norm(got) == norm(want)


def test_files_that_arrive_in_parts_end_as_in_one_run(spark, data_dir, scratch):
    t = TableSet(spark, f"{data_dir}/sf0.001")
    posts = t["posts"].withColumn("part", F.pmod(F.xxhash64("source_file", "row_no"), F.lit(3)))
    for part in range(3):
        # A day and more may lie between the runs; each file gets records in all of them.
        posts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/arrived")
        log = S.stream_attendance_import(t, f"{scratch}/arrived", f"{scratch}/state")
    batch = AttendanceImport(t, t["posts"])
    cols = ["source_file", "outcome", "instances", "attendance", "attendance_types"]
    assert sorted(map(tuple, log.select(*cols).collect())) == sorted(map(tuple, batch.file_outcomes().select(*cols).collect()))
    batch.write(f"{scratch}/batch")
    once, parts = TableSet(spark, f"{scratch}/batch"), current_tables(t, f"{scratch}/state/import")
    stored = t["attendance"].agg(F.max("id")).first()[0]

    def people(tables):
        new = tables["attendance"].where(F.col("id") > stored)
        events = tables["event_instances"].withColumnRenamed("id", "event_instance_id")
        return new.join(events, "event_instance_id").select("user_id", "attendance_type_ids", "org_id", "start_date", "start_time", "name", "pax_count")

    assert people(once).exceptAll(people(parts)).count() == 0 and people(parts).exceptAll(people(once)).count() == 0


def _with_posts_in_parts(spark, data_dir, scratch) -> str:
    """The smallest tables, each as a folder of part files."""
    t = TableSet(spark, f"{data_dir}/sf0.001")
    for name in ("orgs", "locations", "series", "users", "event_instances", "attendance", "posts"):
        t[name].repartition(2).write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables"


def test_posts_table_of_several_files_is_imported(spark, data_dir, scratch):
    base = _with_posts_in_parts(spark, data_dir, scratch)
    got, want = streams.stream_attendance_import(spark, base), attendance.restart_attendance_import(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_posts_table_of_several_files_is_validated(spark, data_dir, scratch):
    base = _with_posts_in_parts(spark, data_dir, scratch)
    got, want = streams.stream_post_validation(spark, base), attendance.quarantine_bad_posts(spark, base)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
