"""Orgs above each other and repaired home regions, over small tables made up for the tests."""

import datetime as dt

from rollcall.operators.history import orgs_above
from rollcall.plans.repairs import repair_home_regions
from tests.test_repairs import _database


def test_orgs_above_with_a_circle_and_a_missing_parent(spark):
    # 1 < 2 < ... < 9; 20, 21 and 22 form a circle; 30 has a parent that is not stored.
    rows = [(i, i + 1 if i < 9 else None) for i in range(1, 10)] + [(20, 21), (21, 22), (22, 20), (30, 99)]
    got = sorted(map(tuple, orgs_above(spark.createDataFrame(rows, "id long, parent_id long")).collect()))
    circle = [(a, b) for a in (20, 21, 22) for b in (20, 21, 22)]
    assert got == [(i, j) for i in range(1, 10) for j in range(i, 10)] + circle + [(30, 30)]


def test_home_regions_are_written(spark, data_dir, scratch):
    orgs = [{"id": 1, "org_type": "region"}, {"id": 2, "org_type": "region"}, {"id": 3, "org_type": "ao", "parent_id": 2}, {"id": 4, "org_type": "Region"}]
    users = [{"id": 1, "home_region_id": 1, "email": "a"}, {"id": 2, "home_region_id": None, "email": "b"}, {"id": 3, "home_region_id": 3, "email": "c"}, {"id": 4, "home_region_id": 4}]
    instances = [{"id": i, "org_id": org, "start_date": dt.date(2024, 1, i)} for i, org in enumerate([1, 3, 3, 2, 1, 4], 1)]
    came = [(1, 2), (2, 1), (2, 1), (2, 2), (3, 1), (3, 2), (4, 6)]
    attendance = [{"id": n, "user_id": u, "event_instance_id": i, "is_planned": False} for n, (u, i) in enumerate(came)]
    attendance += [{"id": 50 + i, "user_id": 2, "event_instance_id": i, "is_planned": True} for i in (3, 4)]
    database = _database(spark, data_dir, scratch, orgs=orgs, users=users, event_instances=instances, attendance=attendance)
    change = database.change()
    report = repair_home_regions(change)
    change.commit()
    assert sorted(map(tuple, report.collect())) == [(2, None, 1, 1), (3, 3, 1, 1), (4, 4, 4, 0)]
    assert {(u.id, u.home_region_id, u.email) for u in database.tables["users"].collect()} == {(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, 4, None)}
