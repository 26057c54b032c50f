"""Files written under exact names and read back."""

import os

from rollcall.jobs.attendance import backout_script_files, import_attendance_dry_run
from rollcall.sources.files import write_csv_files, write_text_files
from rollcall.sources.tables import read_csv_rows

# Made-up cells that are hard to keep in a CSV file.
CELLS = ["plain", " padded ", 'a "quoted", word', "line\nbreak", "line\r\nbreak", "\ttab", "007", '"', "#N/A", "é ", ",", ""]


def test_cells_and_names_survive(spark, scratch):
    names = ["my file.csv", "100%20.csv", "a=b+c, é#.csv", "x/y.csv"]
    rows = [(name, i, c, CELLS[-1 - i]) for name in names for i, c in enumerate(CELLS)]
    df = spark.createDataFrame(rows, "file string, at int, first string, second string").repartition(7)
    for folder in ("one", "the other"):
        write_csv_files(df, f"{scratch}/{folder}", ["second", "first"], ["at"])
    on_disk = {n for n in os.listdir(f"{scratch}/one") if not n.startswith((".", "_"))}
    assert on_disk == {n.replace("/", "%2F") for n in names}
    got = read_csv_rows(spark, f"{scratch}/*", with_folder=True).collect()
    want = {(folder, n.replace("/", "%2F"), i + 1, a, b) for folder in ("one", "the other") for n, i, a, b in rows}
    assert {(r.folder, r.source_file, r.row_no, r["first"], r.second) for r in got} == want and len(got) == len(want)


def test_long_files_keep_their_order(spark, scratch):
    lines = spark.range(0, 60_000, 1, 9).selectExpr("concat('f', id % 2) as file", "id as at", "cast(id as string) as value")
    write_text_files(lines.orderBy("value"), f"{scratch}/out", ["at"])
    for n in (0, 1):
        with open(f"{scratch}/out/f{n}", encoding="utf-8") as file:
            assert file.read().split() == [str(i) for i in range(n, 60_000, 2)]
    assert os.path.exists(f"{scratch}/out/_SUCCESS") and not os.path.exists(f"{scratch}/out/_parts")


def test_undo_scripts_delete_what_was_imported(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    totals = {}
    for r in backout_script_files(spark, base).collect():
        totals[r.table_name] = totals.get(r.table_name, 0) + r.n_keys
        assert r.statements == -(-r.n_keys // 1000) and r.step == ["attendance_types", "attendance", "event_instances"].index(r.table_name) + 1
    assert totals == {r.table_name: r.row_count for r in import_attendance_dry_run(spark, base).collect()}
