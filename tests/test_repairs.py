"""Repairs compared with plain Python over small tables made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from rollcall.plans.repairs import link_chat_accounts, merge_repeated_instances
from rollcall.sources.database import Database
from rollcall.sources.tables import read_table, table_path


def _database(spark, data_dir, folder, **tables):
    """A database of these rows, with the columns that the stored tables have."""
    for name, rows in tables.items():
        schema = read_table(spark, f"{data_dir}/sf0.001", name).schema
        filled = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(filled, schema).write.parquet(table_path(f"{folder}/given", name))
    return Database(spark, f"{folder}/given", f"{folder}/state")


def test_repeated_instances(spark, data_dir, scratch):
    r = random.Random(4)
    day = dt.date(2024, 1, 6)
    instances = [
        {"id": i, "org_id": r.choice([1, 2]), "series_id": r.choice([None, 5]), "start_date": day, "start_time": r.choice([None, "", "0530"]), "location_id": 1, "pax_count": 99,
         "name": r.choice(["Run", " Run ", "run"]), "description": r.choice([None, "", " "]), "backblast": r.choice([None, "", "x"]), "is_active": r.random() < 0.9, "highlight": False, "event_type_ids": []}
        for i in range(1, 120)
    ]
    attendance = [{"id": i, "event_instance_id": r.randint(1, 125), "user_id": r.randint(1, 9), "is_planned": r.choice([True, False, None]), "attendance_type_ids": [2]} for i in range(900)]
    groups = defaultdict(list)
    for row in instances:
        if row["is_active"]:
            groups[(row["org_id"], row["series_id"], row["start_time"] or "", row["name"].strip(), row["backblast"] or "")].append(row["id"])
    survivor = {i: min(ids) for ids in groups.values() for i in ids if i != min(ids)}
    own = {(a["event_instance_id"], a["user_id"], a["is_planned"]) for a in attendance if a["event_instance_id"] not in survivor}
    counts, after = {i: [s, 0, 0] for i, s in survivor.items()}, {}
    for a in attendance:
        old = a["event_instance_id"]
        key = (survivor.get(old, old), a["user_id"], a["is_planned"])
        if old not in survivor or key not in own:
            after[a["id"]] = key[0]
            own.add(key)
        if old in survivor:
            counts[old][1 if a["id"] in after else 2] += 1

    database = _database(spark, data_dir, scratch, event_instances=instances, attendance=attendance)
    change = database.change()
    report = {x.id: [x.survivor_id, x.moved, x.dropped] for x in merge_repeated_instances(change).collect()}
    change.commit()
    assert report == counts
    assert {x.id: x.event_instance_id for x in database.tables["attendance"].collect()} == after
    left = {x.id: x.pax_count for x in database.tables["event_instances"].collect()}
    assert set(left) == {row["id"] for row in instances} - set(survivor)
    for i in set(survivor.values()):
        assert left[i] == sum(x == i for x in after.values())
    again = database.change()
    assert merge_repeated_instances(again).count() == 0


def test_linked_accounts(spark, data_dir, scratch):
    account = lambda i, user, email, name="n", bot=False: {"id": i, "user_id": user, "email": email, "user_name": name, "is_bot": bot, "is_admin": False, "is_owner": False, "slack_team_id": "T"}
    accounts = [
        account(1, None, "a@x"), account(2, None, "A@x", "Big"), account(3, None, "new@x", "late"), account(9, None, "new@x", "later"), account(4, None, None), account(5, None, ""),
        account(6, None, "bot@x", bot=True), account(7, 900, "z@x"), account(8, None, "a@x "),
    ]
    users = [{"id": i, "email": e, "nickname": f"u{i}", "status": "active", "created_at": dt.datetime(2020, 1, 1)} for i, e in [(12, "a@x"), (11, "a@x"), (13, None), (14, "")]]
    database = _database(spark, data_dir, scratch, slack_users=accounts, users=users)
    stopped = database.change()
    link_chat_accounts(stopped)
    assert database.tables["users"].count() == 4
    change = database.change()
    got = {x.id: x for x in link_chat_accounts(change).collect()}
    change.commit()
    assert set(got) == {1, 2, 3, 8, 9}
    assert (got[1].user_id, got[1].nickname, got[1].created) == (11, "u11", False)
    assert got[3].user_id == got[9].user_id and got[3].nickname == got[9].nickname == "late"
    new = {got[i].user_id for i in (2, 3, 8)}
    assert len(new) == 3 and min(new) > 900 and all(got[i].created for i in (2, 3, 8))
    tables = database.tables
    assert {x.id: x.user_id for x in tables["slack_users"].collect()} == {a["id"]: got[a["id"]].user_id if a["id"] in got else a["user_id"] for a in accounts}
    assert {x.id: (x.email, x.nickname, x.status) for x in tables["users"].where("id > 900").collect()} == {got[i].user_id: (got[i].email, got[i].nickname, "active") for i in (2, 3, 8)}
    assert link_chat_accounts(database.change()).count() == 0


@pytest.mark.parametrize("repair", [link_chat_accounts, merge_repeated_instances])
def test_empty_tables(spark, data_dir, scratch, repair):
    database = _database(spark, data_dir, scratch, slack_users=[], users=[], event_instances=[], attendance=[])
    assert repair(database.change()).collect() == []
