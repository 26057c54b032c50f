"""Jobs exchange few columns, no long text more than once, and broadcast few users."""

import re

import pytest
from pyspark.sql import functions as F

from rollcall.jobs import attendance
from rollcall.operators import posts as P
from rollcall.plans.attendance_import import AttendanceImport
from rollcall.sources.files import write_csv_files
from rollcall.sources.tables import TableSet, read_csv_rows

TEXTS = {"backblast", "description", "key_description"}


def exchanged(df) -> set[str]:
    """Names of the columns that the plan of ``df`` still has to exchange."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    rows = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {name.split("#")[0] for row in rows for name in row.split(", ")}


@pytest.mark.parametrize("job", ["quarantine_bad_posts", "quarantine_summary", "import_attendance_dry_run", "post_batch_gates"])
def test_checks_exchange_no_long_texts(spark, data_dir, job):
    columns = exchanged(getattr(attendance, job)(spark, f"{data_dir}/sf0.001"))
    assert columns and not columns & TEXTS


def test_numbered_records_are_not_exchanged_again(spark, data_dir):
    assert not exchanged(attendance.stage_posts(spark, f"{data_dir}/sf0.001")) & TEXTS


def test_csv_cells_are_not_exchanged(spark, scratch):
    # Made up for the test: three files, one record delivered twice.
    rows = spark.range(300).select(F.concat(F.lit("f"), F.col("id") % 3).alias("file"), F.col("id").alias("n"), F.concat(F.lit("a\n"), "id").alias("cell"))
    write_csv_files(rows.unionByName(rows.where("n = 7")), f"{scratch}/files", ["cell"], ["n"], distinct=True)
    read = read_csv_rows(spark, f"{scratch}/files")
    assert "cell" not in exchanged(read)
    want = {(f"f{n % 3}", n // 3 + 1, f"a\n{n}") for n in range(300)}
    got = [tuple(r) for r in read.select("source_file", "row_no", "cell").collect()]
    assert len(got) == 300 and set(got) == want


def test_checks_group_records_by_one_exchange(spark, data_dir):
    # Selected, as the plan over all posts may be held in memory by a dry run.
    posts = TableSet(spark, f"{data_dir}/sf0.001")["posts"].where("row_no > 0")
    checked = P.checked_records(posts, hold=lambda df: df)
    assert {"listed", "leaders"} <= set(checked.columns)
    assert checked._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    # Marking the records exchanges no more than the unknown ids and where they occur.
    assert exchanged(attendance.quarantine_bad_posts(spark, f"{data_dir}/sf0.001")) <= {"source_file", "row_no", "required", "malformed", "listed", "leaders"}


def test_records_to_load_lie_together_by_workout(spark, data_dir):
    records = AttendanceImport(t := TableSet(spark, f"{data_dir}/sf0.01"), t["posts"]).loaded_records
    place = P.with_event_key(records).withColumn("at", F.input_file_name()).groupBy("source_file", *P.EVENT_KEY).agg(F.count_distinct("at").alias("files"), F.count(F.lit(1)).alias("n"))
    assert place.where("n > 1").count() > 0 and place.where("files > 1").count() == 0
