"""CSV batches: read by header with record numbers, written back unchanged."""

from pathlib import Path

from pyspark.sql import functions as F

from rollcall.sources.tables import read_csv_rows, write_csv


def test_read_csv_counts_records_not_lines(spark, scratch):
    # Made-up rows for the test: quoted comma, doubled quote, embedded newline,
    # padded cell, leading zero, empty cells.
    text = (
        'org_id,name,backblast,start_time,user_id\n'
        '1,"Hill, Run","said ""go""",0530,7\n'
        '2,  Padded  ,"line one\nline two",,8\n'
        '3,,,0600,\n'
    )
    Path(scratch, "batch_a.csv").write_text(text, encoding="utf-8")
    Path(scratch, "batch_b.csv").write_text("org_id,name,backblast,start_time,user_id\n9,X,,0700,1\n", encoding="utf-8")
    df = read_csv_rows(spark, scratch)
    rows = {(r.source_file, r.row_no): r for r in df.collect()}
    assert set(rows) == {("batch_a.csv", 1), ("batch_a.csv", 2), ("batch_a.csv", 3), ("batch_b.csv", 1)}
    a1, a2, a3 = rows[("batch_a.csv", 1)], rows[("batch_a.csv", 2)], rows[("batch_a.csv", 3)]
    assert (a1.name, a1.backblast, a1.start_time) == ("Hill, Run", 'said "go"', "0530")
    assert (a2.name, a2.backblast, a2.start_time) == ("  Padded  ", "line one\nline two", "")
    assert (a3.name, a3.user_id) == ("", "")
    assert df.columns[:2] == ["source_file", "row_no"]


def test_write_csv_round_trip(spark, scratch):
    src = Path(scratch, "in")
    src.mkdir()
    Path(src, "f.csv").write_text('a,b\n"x, y",  z  \n"q""r","m\nn"\n', encoding="utf-8")
    df = read_csv_rows(spark, str(src))
    write_csv(df.withColumn("id", F.lit(5)), f"{scratch}/out", order_by=["source_file", "row_no"])
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/out")
    got = sorted((r.a, r.b, r.id) for r in back.collect())
    assert got == sorted([("x, y", "  z  ", "5"), ('q"r', "m\nn", "5")])
