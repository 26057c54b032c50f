"""Merge rules on small rows built here, and row conservation on real tables."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.jobs.merges import merge_users
from rollcall.operators import merge_types as MT
from rollcall.operators import merge_users as MU
from rollcall.operators import requests as R
from rollcall.plans.merges import OrgMerge, TypeMerge, UserMerge
from rollcall.sources.tables import TableSet


PAIRS = "old_id long, new_id long"


def sequential_retag(tags, pairs):
    """One pair at a time in ascending old id: drop old tags if the row has the
    survivor, else turn them into the survivor."""
    tags = list(tags)
    for old, new in sorted(pairs):
        if new in tags:
            tags = [t for t in tags if t != old]
        else:
            tags = [new if t == old else t for t in tags]
    return sorted(tags)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 6), max_size=5), min_size=1, max_size=12),
    st.dictionaries(st.integers(1, 6), st.integers(7, 9), max_size=4),
)
def test_batch_retag_equals_sequential(spark, rows, mapping):
    pairs = sorted(mapping.items())
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id long, event_type_ids array<long>")
    got = {r.id: r.event_type_ids for r in MT.retag_report(df, spark.createDataFrame(pairs, PAIRS)).collect()}
    for i, r in enumerate(rows):
        assert got[i] == sequential_retag(r, pairs)


def test_retag_counts(spark):
    df = spark.createDataFrame([(1, [2, 3, 3]), (2, [1, 2]), (3, [])], "id long, event_type_ids array<long>")
    got = {r.id: (r.event_type_ids, r.dropped, r.retagged) for r in MT.retag_report(df, spark.createDataFrame([(2, 1), (3, 1)], PAIRS)).collect()}
    assert got == {1: ([1], 2, 1), 2: ([1], 1, 0), 3: ([], 0, 0)}


def test_more_than_100_000_pairs(spark):
    n = 100_001
    ids = spark.range(1, 2 * n + 1)
    requests = lambda kind: spark.range(1, n + 1).select(
        F.col("id").alias("request_id"), F.lit(kind).alias("kind"), F.col("id").cast("string").alias("old_value"),
        (F.col("id") + n).cast("string").alias("new_value"), F.lit(dt.datetime(2024, 1, 1)).alias("requested_at"),
    )
    rows = spark.createDataFrame([(1, [5, n + 5], 7), (2, [n, n], n), (3, None, None), (4, [2 * n], 2 * n)], "id long, event_type_ids array<long>, org_id long")
    tables = {"series": rows, "event_instances": rows, "event_types": ids, "orgs": ids}
    types = TypeMerge(TableSet(spark, None, tables | {"merge_requests": requests("event_type")}))
    assert {r.id: r.event_type_ids for r in types.series_after.collect()} == {1: [n + 5], 2: [2 * n] * 2, 3: [], 4: [2 * n]}
    orgs = OrgMerge(TableSet(spark, None, tables | {"merge_requests": requests("org")}))
    assert {(r.id, r.previous_org_id, r.org_id) for r in orgs.moved_series().collect()} == {(1, 7, n + 7), (2, n, 2 * n)}


def test_attendance_conflict_rules(spark):
    # (id, instance, user, is_planned); user 9 survives, 5 is merged into it.
    rows = [
        (1, 10, 9, True), (2, 10, 5, False),   # survivor planned, old actual -> drop_planned
        (3, 11, 9, True), (4, 11, 9, False), (5, 11, 5, True),  # survivor both flags -> drop_planned
        (6, 12, 9, None), (7, 12, 5, False),   # survivor NULL flag -> move
        (8, 13, 9, False), (9, 13, 5, True),   # survivor actual -> drop_actual
        (10, 14, 5, None),                     # survivor absent -> move
    ]
    att = spark.createDataFrame([r + ([],) for r in rows], "id long, event_instance_id long, user_id long, is_planned boolean, attendance_type_ids array<long>")
    m = spark.createDataFrame([(5, 9)], "old_id long, new_id long")
    got = {r.id: (r.action, r.user_id) for r in MU.attendance_labelled(att, m).collect()}
    assert got[2] == ("drop_planned", 5)
    assert got[5] == ("drop_planned", 5)
    assert got[7] == ("move", 9)
    assert got[9] == ("drop_actual", 5)
    assert got[10] == ("move", 9)
    counts = MU.attendance_counts(att, m).first()
    assert (counts.dropped_planned, counts.dropped_actual, counts.moved, counts.actual_lost) == (2, 1, 2, 1)


def _requests(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, k, o, n, t) for i, (k, o, n) in enumerate(rows, 1)],
                                 "request_id long, kind string, old_value string, new_value string, requested_at timestamp")


def test_user_request_reasons(spark):
    # Made-up addresses for the test.
    users = spark.createDataFrame(
        [(1, "a@x.test"), (2, "b@x.test"), (3, "c@x.test"), (4, "d@x.test"), (5, "e@x.test"), (6, None)], "id long, email string")
    req = _requests(spark, [
        ("user", "", "a@x.test"),                 # empty_list
        ("user", "a@x.test, b@x.test", "c@x.test"),  # space after comma: unresolved_old
        ("user", "a@x.test,a@x.test", "c@x.test"),   # repeated: unresolved_old
        ("user", "a@x.test", "zz@x.test"),        # unknown_survivor
        ("user", "a@x.test,c@x.test", "c@x.test"),   # self_merge
        ("user", "d@x.test", "e@x.test"),         # conflict: d also goes to b below
        ("user", "d@x.test", "b@x.test"),         # conflict
        ("user", "a@x.test", "b@x.test"),         # passes
        ("user", "A@x.test", "b@x.test"),         # case matters: unresolved_old
    ])
    got = {r.request_id: r.reason for r in R.user_request_errors(req, users).collect()}
    assert got == {1: "empty_list", 2: "unresolved_old", 3: "unresolved_old", 4: "unknown_survivor",
                   5: "self_merge", 6: "conflict", 7: "conflict", 9: "unresolved_old"}
    assert [tuple(r) for r in R.user_merge_map(req, users).collect()] == [(1, 2)]


def test_type_and_org_request_reasons(spark):
    types = spark.createDataFrame([(i, f"t{i}") for i in range(1, 10)], "id long, name string")
    req = _requests(spark, [
        ("event_type", "-1", "4"), ("event_type", "1.0", "4"), ("event_type", "", "4"), ("event_type", "07", "7"),
        ("event_type", "99", "4"), ("event_type", "2", "1"), ("event_type", "3", "2"), ("event_type", "0", "5"),
    ])
    got = {r.request_id: r.reason for r in R.event_type_request_errors(req, types).collect()}
    # 3 -> 2 names a survivor that is merged away itself (2 -> 1): a chain.
    assert got == {1: "not_digits", 2: "not_digits", 3: "not_digits", 4: "same_type", 5: "unknown_type",
                   7: "conflict", 8: "unknown_type"}
    orgs = spark.createDataFrame([(i,) for i in (10, 11, 12, 13)], "id long")
    oreq = _requests(spark, [("org", " 11 ", "10"), ("org", "12", "11"), ("org", "x", "10"), ("org", "99", "10"),
                             ("org", "10", "98"), ("org", "13", "13")])
    got = {r.request_id: r.reason for r in R.org_request_errors(oreq, orgs).collect()}
    assert got == {2: "conflict", 3: "not_integer", 4: "old_unknown", 5: "new_unknown", 6: "same_org"}


def test_chains_resolve_and_cycles_are_null(spark):
    edges = spark.createDataFrame(
        [("org", 1, 2), ("org", 2, 3), ("org", 3, 4), ("org", 7, 8), ("org", 8, 7), ("org", 9, 7), ("user", 1, 5)],
        "merge_kind string, old_id long, new_id long",
    )
    got = {(r.merge_kind, r.old_id): (r.final_id, r.hops) for r in R.resolve_chains(edges).collect()}
    assert got == {("org", 1): (4, 3), ("org", 2): (4, 2), ("org", 3): (4, 1), ("org", 7): (None, None),
                   ("org", 8): (None, None), ("org", 9): (None, None), ("user", 1): (5, 1)}


def test_user_merge_conserves_rows(spark, data_dir):
    for folder in ["sf0.001", "odd"]:
        um = UserMerge(TableSet(spark, f"{data_dir}/{folder}"))
        for r in merge_users(spark, f"{data_dir}/{folder}").collect():
            assert r.kept + r.moved + r.dropped == r.rows_before
        assert um.residual().where(F.col("rows") != 0).count() == 0
