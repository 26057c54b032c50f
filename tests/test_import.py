"""Attendance import: properties of the new rows, write and backout, restart."""

from pyspark.sql import functions as F

from rollcall.plans.attendance_import import AttendanceImport, backout, current_tables, resume
from rollcall.sources.tables import TableSet, read_table
from tests.conftest import first_files
from tests.oracle import duck, norm


def _tables(spark, data_dir, folder="sf0.001"):
    return TableSet(spark, f"{data_dir}/{folder}")


def test_new_rows_are_consistent(spark, data_dir):
    t = _tables(spark, data_dir)
    imp = AttendanceImport(t, t["posts"])
    inst = imp.instances
    att = imp.attendance
    max_inst = t["event_instances"].agg(F.max("id")).first()[0]
    max_att = t["attendance"].agg(F.max("id")).first()[0]
    n_inst, n_ids, lo = inst.agg(F.count("*"), F.countDistinct("id"), F.min("id")).first()
    assert n_inst == n_ids and lo > max_inst
    n_att, n_att_ids, lo_att = att.agg(F.count("*"), F.countDistinct("id"), F.min("id")).first()
    assert n_att == n_att_ids and lo_att > max_att
    # pax_count equals the attendance rows that point at each new instance.
    per = att.groupBy("event_instance_id").count().withColumnRenamed("event_instance_id", "id")
    bad = inst.join(per, "id", "left").where(F.coalesce("count", F.lit(0)) != F.col("pax_count"))
    assert bad.count() == 0
    assert inst.agg(F.sum("pax_count")).first()[0] == n_att


def test_new_instances_match_sql_apart_from_ids(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    t = _tables(spark, data_dir)
    imp = AttendanceImport(t, t["posts"])
    passing = [r.source_file for r in imp.staged.select("source_file").distinct().join(imp.gates, "source_file", "left_anti").collect()]
    cols = ["source_file", "org_id", "location_id", "series_id", "start_date", "start_time", "name", "description", "backblast", "pax_count"]
    got = sorted((tuple(norm(r[c]) for c in cols) for r in imp.instances.select(*cols).collect()), key=repr)
    files = ",".join(f"'{f}'" for f in passing) or "''"
    ws = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    sql = f"""
    WITH d AS (SELECT DISTINCT * FROM posts WHERE source_file IN ({files})),
    k AS (SELECT source_file, coalesce(org_id,'') o, coalesce(location_id,'') l, coalesce(series_id,'') s,
            coalesce(start_date,'') dt, coalesce(start_time,'') tm,
            regexp_replace(coalesce(name,''), '^{ws}+|{ws}+$', '', 'g') n,
            regexp_replace(coalesce(description,''), '^{ws}+|{ws}+$', '', 'g') ds, coalesce(backblast,'') b FROM d)
    SELECT source_file, CAST(trim(o) AS BIGINT), CAST(trim(l) AS BIGINT), CAST(nullif(trim(s),'') AS BIGINT),
      CAST(trim(dt) AS DATE), nullif(tm,''), CASE WHEN n='' THEN 'Imported Event' ELSE n END, nullif(ds,''), nullif(b,''), count(*)
    FROM k GROUP BY source_file, o, l, s, dt, tm, n, ds, b"""
    want = sorted((tuple(norm(x) for x in r) for r in duck(base).sql(sql).fetchall()), key=repr)
    assert got == want


def test_write_then_backout_restores_tables(spark, data_dir, scratch):
    t = _tables(spark, data_dir)
    imp = AttendanceImport(t, t["posts"])
    outcome = imp.write(f"{scratch}/imported")
    loaded = outcome.where("outcome = 'loaded'").agg(F.sum("instances"), F.sum("attendance")).first()
    imported = TableSet(spark, f"{scratch}/imported")
    assert imported["event_instances"].count() == t["event_instances"].count() + loaded[0]
    assert imported["attendance"].count() == t["attendance"].count() + loaded[1]
    restored = backout(t, f"{scratch}/imported", f"{scratch}/restored")
    for name in ["event_instances", "attendance"]:
        a, b = restored[name], t[name]
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_after_interruption_equals_one_run(spark, data_dir, scratch):
    t = _tables(spark, data_dir)
    posts = t["posts"]
    # A run that wrote its data but stopped before its log entry...
    resume(t, first_files(posts, 1), f"{scratch}/state", commit=False)
    # ...then a run that committed one file, then the rest.
    resume(t, first_files(posts, 1), f"{scratch}/state")
    log = resume(t, posts, f"{scratch}/state")
    again = resume(t, posts, f"{scratch}/state")
    one_shot = AttendanceImport(t, posts).file_outcomes()
    cols = ["source_file", "outcome", "instances", "attendance", "attendance_types"]
    assert sorted(map(tuple, log.select(*cols).collect())) == sorted(map(tuple, one_shot.select(*cols).collect()))
    assert again.count() == log.count()
    assert log.groupBy("source_file").count().where("count > 1").count() == 0
    final = current_tables(t, f"{scratch}/state")
    for name in ["event_instances", "attendance"]:
        ids = final[name].agg(F.count("*"), F.countDistinct("id")).first()
        assert ids[0] == ids[1]
    added = log.agg(F.sum("attendance")).first()[0]
    assert final["attendance"].count() == t["attendance"].count() + added


def test_stored_tables_unchanged_by_reports(spark, data_dir):
    before = read_table(spark, f"{data_dir}/sf0.001", "event_instances").count()
    t = _tables(spark, data_dir)
    AttendanceImport(t, t["posts"]).dry_run_report().collect()
    assert read_table(spark, f"{data_dir}/sf0.001", "event_instances").count() == before
