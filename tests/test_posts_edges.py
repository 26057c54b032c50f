"""Posts checks on small rows built here, including odd ones."""

import datetime as dt

import pytest

from rollcall.operators import posts as P

COLS = ["org_id", "location_id", "series_id", "start_date", "start_time", "name", "description", "backblast", "user_id", "post_type"]
SCHEMA = "source_file string, row_no bigint, received_at timestamp, " + ", ".join(f"{c} string" for c in COLS)
T0 = dt.datetime(2024, 1, 1)


def posts(spark, rows):
    full = []
    for i, r in enumerate(rows, 1):
        base = dict(org_id="1", location_id="2", series_id="", start_date="2024-06-01", start_time="0530",
                    name="W", description="", backblast="", user_id=str(100 + i), post_type="")
        base.update(r)
        full.append(tuple([base.get("source_file", "f.csv"), base.get("row_no", i), T0] + [base[c] for c in COLS]))
    return spark.createDataFrame(full, SCHEMA)


def test_blank_names_default_and_keys_compare_raw(spark):
    df = posts(spark, [
        {"name": ""}, {"name": "   "}, {"name": "\t"}, {"name": " X "},
        {"org_id": "07"}, {"org_id": "7"}, {"backblast": "a "}, {"backblast": "a"},
    ])
    keys = {r.row_no: r for r in P.post_event_keys(P.staged_records(df)).collect()}
    assert [keys[i].name for i in (1, 2, 3)] == ["Imported Event"] * 3
    assert keys[4].name == "X"
    groups = P.workout_leaders(P.staged_records(df)).count()
    # rows 1-3 share a key; 4, 07, 7, 'a ' and 'a' are each their own.
    assert groups == 6


def test_required_field_first_missing_column(spark):
    df = posts(spark, [{"org_id": "", "user_id": ""}, {"org_id": " #N/A "}, {"start_date": None}, {"location_id": "x"}])
    got = {r.row_no: (r.column_name, r.value) for r in P.required_field_errors(P.staged_records(df)).collect()}
    assert got == {1: ("org_id", ""), 2: ("org_id", " #N/A "), 3: ("start_date", "")}


def test_duplicate_uses_raw_name_and_ignores_time(spark):
    df = posts(spark, [
        {"user_id": "5", "start_time": "0530"}, {"user_id": "5", "start_time": "0600"},
        {"user_id": "6", "name": "X"}, {"user_id": "6", "name": "X "},
    ])
    got = P.duplicate_attendance(P.staged_records(df)).collect()
    assert [(r.user_id, r.n, r.row_nos) for r in got] == [("5", 2, [1, 2])]


@pytest.mark.parametrize(
    "types,without,multiple",
    [(["Co-Q", ""], 1, 0), (["q", "Q "], 1, 0), (["Q", "Q"], 0, 1), (["Q", "Co-Q"], 0, 0)],
)
def test_leader_rules(spark, types, without, multiple):
    df = posts(spark, [{"post_type": t} for t in types])
    staged = P.staged_records(df)
    assert P.events_without_leader(staged).count() == without
    assert P.events_with_multiple_leaders(staged).count() == multiple


def test_malformed_and_references(spark):
    df = posts(spark, [
        {"series_id": "x"}, {"series_id": "  "}, {"series_id": ""}, {"start_date": "2023-02-30"},
        {"start_date": "06/01/2023"}, {"org_id": "030017"}, {"user_id": "99999999999999999999"},
    ])
    got = {(r.row_no, r.column_name) for r in P.malformed_cells(P.staged_records(df)).collect()}
    assert got == {(1, "series_id"), (2, "series_id"), (4, "start_date"), (5, "start_date"), (7, "user_id")}
    ids = {(r.column_name, r.id) for r in P.referenced_ids(P.staged_records(df)).collect()}
    assert ("org_id", 30017) in ids and ("org_id", 1) in ids


def test_copies_count_once(spark):
    df = posts(spark, [{"row_no": 1, "user_id": "7"}, {"row_no": 1, "user_id": "7"}, {"row_no": 2, "post_type": "Q"}])
    staged = P.staged_records(df)
    assert staged.count() == 2
    summary = P.import_summary(staged).first()
    assert (summary.rows, summary.events, summary.q_rows) == (2, 1, 1)


def test_summary_of_header_only_file_has_no_dates(spark):
    df = posts(spark, [{"start_date": ""}])
    s = P.import_summary(P.staged_records(df)).first()
    assert s.first_date is None and s.last_date is None


def test_quarantine_reasons_sorted_and_complete(spark):
    df = posts(spark, [{"org_id": "#N/A", "post_type": "Q"}, {"post_type": ""}])
    got = {r.row_no: (r.status, r.reasons) for r in P.quarantine(
        P.staged_records(df), *[spark.createDataFrame([(1,), (2,)] + [(100 + i,) for i in range(1, 3)], "id bigint")] * 4
    ).collect()}
    # Row 1 is its own workout (its org differs) and leads it.
    assert got[1] == ("quarantined", ["malformed", "required"])
    assert got[2] == ("quarantined", ["no_leader"])


def test_name_padding_passes_duplicate_gate_but_collides(spark):
    from rollcall.plans.attendance_import import AttendanceImport
    from rollcall.sources.tables import TableSet

    df = posts(spark, [{"user_id": "5", "name": "X", "post_type": "Q"}, {"user_id": "5", "name": "X "}])
    staged = P.staged_records(df)
    assert P.duplicate_attendance(staged).count() == 0
    empty = spark.createDataFrame([], "id bigint")
    ids = spark.createDataFrame([(1,), (2,), (5,)], "id bigint")
    tables = TableSet(spark, None, {
        "orgs": ids, "locations": ids, "series": ids, "users": ids,
        "event_instances": empty, "attendance": empty,
    })
    clash = AttendanceImport(tables, df).attendance_key_collisions().collect()
    assert [(r.user_id, r.n) for r in clash] == [(5, 2)]


def test_gates_count_groups_once_and_copies_not_at_all(spark):
    df = posts(spark, [
        {"user_id": "1", "post_type": "Q"}, {"user_id": "1", "start_time": "0600"},  # one listing, two workouts
        {"user_id": "1", "start_time": "0600"}, {"user_id": "2", "name": " W "},
        {"source_file": "led.csv", "user_id": "1", "post_type": "Q"}, {"source_file": "led.csv", "user_id": "2"},
    ])
    checked = P.checked_records(df.unionByName(df)).orderBy("source_file", "row_no").collect()
    assert [(r.listed, r.leaders) for r in checked] == [(3, 1), (3, 0), (3, 0), (1, 1), (1, 1), (1, 1)]
    assert sum(r.first_listed for r in checked) == 4 and sum(r.first_of_workout for r in checked) == 3
    ids = spark.createDataFrame([(1,), (2,)], "id bigint")
    gates = P.batch_gates(df.unionByName(df), ids, ids, ids, ids).collect()
    assert [tuple(r) for r in gates] == [("f.csv", "duplicate", 1)]
