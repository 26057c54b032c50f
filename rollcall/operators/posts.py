"""Staging and validation of raw attendance batches (``posts``).

A posts batch has one row per person per workout; every cell is text. A
record is identified by (source_file, row_no) and may be delivered twice.
Workouts are not given ids: the eight-part event key below decides which
rows belong to one workout, within one file.

All checks are grouped aggregates or joins over the staged records; nothing
is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import (
    DEFAULT_EVENT_NAME,
    is_blank,
    is_missing_required,
    parse_date,
    parse_id,
    strip,
    text,
)
from rollcall.operators.keys import dense_number, materialize

RECORD = ["source_file", "row_no"]
DATA_COLUMNS = [
    "org_id",
    "location_id",
    "series_id",
    "start_date",
    "start_time",
    "name",
    "description",
    "backblast",
    "user_id",
    "post_type",
]
# Required columns, in the order they are checked.
REQUIRED = ["org_id", "location_id", "start_date", "user_id"]
# Id columns and the stored table each one refers to.
ID_PARENTS = {"org_id": "orgs", "location_id": "locations", "series_id": "series", "user_id": "users"}
ID_COLUMNS = list(ID_PARENTS)
# The event key: raw texts except name and description, which are stripped.
EVENT_KEY = ["org_id", "location_id", "series_id", "start_date", "start_time", "key_name", "key_description", "backblast"]
# Columns of a workout as shown in reports (key_* renamed back).
EVENT_KEY_OUT = ["org_id", "location_id", "series_id", "start_date", "start_time", "name", "description", "backblast"]
# Raw columns that decide a repeated person on one workout. Time,
# description and backblast are not part of it, and name is not stripped.
DUPLICATE_KEY = ["org_id", "location_id", "series_id", "start_date", "name", "user_id"]
# Raw columns in both keys: where and when.
SITE_DAY = ["org_id", "location_id", "series_id", "start_date"]
# post_type values that tag a leader (2) and a co-leader (3); exact match.
LEADER_TYPE = "Q"
CO_LEADER_TYPE = "Co-Q"
ATTENDANCE_TYPE_IDS = {LEADER_TYPE: 2, CO_LEADER_TYPE: 3}


def _cells(posts: DataFrame) -> DataFrame:
    """The records as delivered, data cells as text with NULL read as ''."""
    return posts.select(*RECORD, "received_at", *[text(c).alias(c) for c in DATA_COLUMNS])


def staged_records(posts: DataFrame) -> DataFrame:
    """One row per distinct record; data cells as text with NULL read as ''.

    A record delivered twice arrives as an identical copy, so a row-level
    ``distinct`` removes it. That is a hash aggregate combined map-side:
    however many copies one record has, they collapse before the shuffle.
    """
    return _cells(posts).distinct()


def passing_by_workout(posts: DataFrame, gates: DataFrame) -> DataFrame:
    """``staged_records`` of the files that pass, those of a workout side by side.

    Grouping them by workout later exchanges little more than one row for each.
    """
    return passing_records(_cells(posts), gates).repartition("source_file", *SITE_DAY).distinct()


def stage_posts(posts: DataFrame) -> DataFrame:
    """Distinct records with ``seq``, a dense 1-based number in file order."""
    numbered = dense_number(_cells(posts), RECORD, "seq", distinct=True)
    return numbered.select("seq", *RECORD, "received_at", *DATA_COLUMNS)


def with_event_key(staged: DataFrame) -> DataFrame:
    """Add ``key_name`` and ``key_description``, the stripped key parts."""
    name = strip(F.col("name"))
    return staged.withColumns(
        {
            "key_name": F.when(name == "", F.lit(DEFAULT_EVENT_NAME)).otherwise(name),
            "key_description": strip(F.col("description")),
        }
    )


def post_event_keys(staged: DataFrame) -> DataFrame:
    keyed = with_event_key(staged)
    return keyed.select(*RECORD, *[F.col(k).alias(o) for k, o in zip(EVENT_KEY, EVENT_KEY_OUT)])


def required_field_errors(staged: DataFrame) -> DataFrame:
    """The first missing required column of each record, with its raw value."""
    first = F.coalesce(
        *[F.when(is_missing_required(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in REQUIRED]
    )
    return (
        staged.select(*RECORD, first.alias("f"))
        .where(F.col("f").isNotNull())
        .select(*RECORD, "f.column_name", "f.value")
    )


def duplicate_attendance(staged: DataFrame) -> DataFrame:
    """Groups of records naming one person twice on one workout of a file."""
    return (
        staged.groupBy("source_file", *DUPLICATE_KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("row_no")).alias("row_nos"))
        .where(F.col("n") > 1)
    )


def workout_leaders(staged: DataFrame) -> DataFrame:
    """Per file and event key: record count, leader count and leader rows."""
    keyed = with_event_key(staged)
    is_q = F.col("post_type") == F.lit(LEADER_TYPE)
    return keyed.groupBy("source_file", *EVENT_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(is_q).alias("q_count"),
        F.sort_array(F.collect_list(F.when(is_q, F.struct("row_no", "user_id")))).alias("leaders"),
    )


def _rename_key() -> list:
    return [F.col("source_file")] + [F.col(k).alias(o) for k, o in zip(EVENT_KEY, EVENT_KEY_OUT)]


def events_without_leader(staged: DataFrame) -> DataFrame:
    w = workout_leaders(staged).where(F.col("q_count") == 0)
    return w.select(*_rename_key(), "n_records")


def events_with_multiple_leaders(staged: DataFrame) -> DataFrame:
    w = workout_leaders(staged).where(F.col("q_count") >= 2)
    return w.select(*_rename_key(), "q_count", "leaders")


def id_cells(staged: DataFrame) -> DataFrame:
    """(source_file, row_no, column_name, id) for every integer id cell."""
    return _listed_ids(staged, {c: parse_id(c) for c in ID_COLUMNS})


def _listed_ids(records: DataFrame, ids: dict[str, Column]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), value.alias("id")) for c, value in ids.items()])
    return records.select(*RECORD, F.explode(cells).alias("c")).select(*RECORD, "c.column_name", "c.id").where(F.col("id").isNotNull())


def referenced_ids(staged: DataFrame) -> DataFrame:
    """Distinct ids per file and id column, with the records holding each."""
    return id_cells(staged).groupBy("source_file", "column_name", "id").agg(F.count(F.lit(1)).alias("records"))


def parent_ids(orgs: DataFrame, locations: DataFrame, series: DataFrame, users: DataFrame) -> DataFrame:
    """(column_name, parent_table, id) for every id an id column may name."""
    frames = {"orgs": orgs, "locations": locations, "series": series, "users": users}
    parts = [
        frames[table].select(F.lit(column).alias("column_name"), F.lit(table).alias("parent_table"), F.col("id"))
        for column, table in ID_PARENTS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_references(staged: DataFrame, orgs, locations, series, users) -> DataFrame:
    """Referenced ids that are absent from their parent table."""
    refs = referenced_ids(staged).select("source_file", "column_name", "id")
    parents = parent_ids(orgs, locations, series, users).select("column_name", "id")
    missing = refs.join(parents, ["column_name", "id"], "left_anti")
    table = F.create_map(*[x for c, t in ID_PARENTS.items() for x in (F.lit(c), F.lit(t))])
    return missing.select("source_file", "column_name", "id", table[F.col("column_name")].alias("parent_table"))


def _malformed_checks() -> list:
    """(column, is malformed) for each cell that must become a stored type."""
    checks = [(c, ~is_blank(c) & parse_id(c).isNull()) for c in ["org_id", "location_id", "user_id"]]
    checks.append(("series_id", (F.col("series_id") != "") & parse_id("series_id").isNull()))
    checks.append(("start_date", ~is_blank("start_date") & parse_date("start_date").isNull()))
    return checks


def malformed_cells(staged: DataFrame) -> DataFrame:
    """Cells that cannot become the stored type: bad ids and bad dates."""
    cells = F.array(
        *[F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, bad in _malformed_checks()]
    )
    return (
        staged.select(*RECORD, F.explode(F.array_compact(cells)).alias("m"))
        .select(*RECORD, "m.column_name", "m.value")
    )


def digest(*columns: str) -> Column:
    """16 bytes that stand for the texts in ``columns``."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)).cast("binary"), 256)), 1, 16)


def checked_records(posts: DataFrame, hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """One row per distinct record, with what the checks need in place of its texts.

    ``required`` tells whether a required value is missing, ``malformed`` counts
    malformed cells, and the id columns hold integers. ``listed`` counts the
    records naming this person on this workout (``DUPLICATE_KEY``), ``leaders``
    the leaders of the record's workout (event key). One record of each such
    group is marked in ``first_listed`` and ``first_of_workout``, to count groups.

    A person's listings and a workout's records share site, date and name, so one
    exchange by these, of short rows, serves both groups and removes copies. The
    rows are held, written once by default, as all checks read them.
    """
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | is_missing_required(c)
    malformed = F.lit(0)
    for _, bad in _malformed_checks():
        malformed = malformed + bad.cast("int")
    records = with_event_key(_cells(posts)).select(
        *RECORD,
        "post_type",
        missing.alias("required"),
        malformed.alias("malformed"),
        *[parse_id(c).alias(c) for c in ID_COLUMNS],
        F.xxhash64(*SITE_DAY, "key_name").alias("site_day"),
        # Read backwards, so that these agree by chance independently of site_day.
        F.xxhash64(*reversed(EVENT_KEY)).alias("workout"),
        F.xxhash64(*reversed(DUPLICATE_KEY)).alias("listing"),
        # Tells records from copies, should two share a file and number.
        F.xxhash64("received_at", *DATA_COLUMNS).alias("content"),
    )
    listing = Window.partitionBy("source_file", "site_day", "listing").orderBy("row_no")
    workout = Window.partitionBy("source_file", "site_day", "workout").orderBy("row_no")
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    return hold(
        records.repartition("source_file", "site_day")
        .distinct()
        .select(
            *RECORD,
            "post_type",
            "required",
            "malformed",
            *ID_COLUMNS,
            F.count(F.lit(1)).over(listing.rowsBetween(*whole)).alias("listed"),
            (F.row_number().over(listing) == 1).alias("first_listed"),
            F.count_if(F.col("post_type") == LEADER_TYPE).over(workout.rowsBetween(*whole)).alias("leaders"),
            (F.row_number().over(workout) == 1).alias("first_of_workout"),
        )
    )


def _unknown_ids(checked: DataFrame, orgs, locations, series, users, hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """(source_file, row_no, column_name, id) for every id cell that names no row of its parent table."""
    cells = _listed_ids(checked, {c: F.col(c) for c in ID_COLUMNS})
    parents = parent_ids(orgs, locations, series, users).select("column_name", "id")
    # Each id is looked up once, not once per file; held, so that few unknown ones are broadcast.
    unknown = hold(cells.select("column_name", "id").distinct().join(parents, ["column_name", "id"], "left_anti"))
    return cells.join(unknown, ["column_name", "id"], "left_semi")


# Gates of a posts file, in the order they are applied.
GATES = ["required", "duplicate", "leader", "reference", "malformed"]


def batch_gates(posts: DataFrame, orgs, locations, series, users) -> DataFrame:
    """Per file with any finding: the first failing gate and its finding count."""
    return gates_of(checked_records(posts), orgs, locations, series, users)


def gates_of(checked: DataFrame, orgs, locations, series, users, hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """``batch_gates`` of records from ``checked_records``."""
    one = F.lit(1).alias("found")
    findings = {
        "required": checked.where("required").select("source_file", one),
        "duplicate": checked.where("first_listed and listed > 1").select("source_file", one),
        "leader": checked.where("first_of_workout and leaders != 1").select("source_file", one),
        "reference": _unknown_ids(checked, orgs, locations, series, users, hold).select("source_file", "column_name", "id").distinct().select("source_file", one),
        "malformed": checked.where("malformed > 0").select("source_file", F.col("malformed").alias("found")),
    }
    counted = None
    for order, gate in enumerate(GATES):
        part = findings[gate].groupBy("source_file").agg(F.sum("found").alias("findings"))
        part = part.select("source_file", F.lit(order).alias("gate_order"), F.lit(gate).alias("gate"), "findings")
        counted = part if counted is None else counted.unionByName(part)
    first = counted.groupBy("source_file").agg(F.min(F.struct("gate_order", "gate", "findings")).alias("g"))
    return first.select("source_file", "g.gate", "g.findings")


def passing_records(staged: DataFrame, gates: DataFrame) -> DataFrame:
    """Records of files with no finding in any gate."""
    return staged.join(gates.select("source_file"), "source_file", "left_anti")


def quarantine(posts: DataFrame, orgs, locations, series, users) -> DataFrame:
    """Every record with status 'clean' or 'quarantined' and its sorted reasons."""
    checked = checked_records(posts)
    unknown = _unknown_ids(checked, orgs, locations, series, users).select(*RECORD).distinct()
    flagged = checked.select(*RECORD, "required", "malformed", "listed", "leaders").join(
        unknown.withColumn("missing_reference", F.lit(True)), RECORD, "left"
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("required"), F.lit("required")),
            F.when(F.col("malformed") > 0, F.lit("malformed")),
            F.when(F.col("missing_reference"), F.lit("missing_reference")),
            F.when(F.col("listed") > 1, F.lit("duplicate")),
            F.when(F.col("leaders") == 0, F.lit("no_leader")),
            F.when(F.col("leaders") >= 2, F.lit("multiple_leaders")),
        )
    )
    out = flagged.select(*RECORD, F.sort_array(reasons).alias("reasons"))
    return out.select(
        *RECORD,
        F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean")).alias("status"),
        "reasons",
    )


def import_summary(staged: DataFrame) -> DataFrame:
    """Nine figures per file, gates ignored. Distinct, min and max use raw text."""
    keyed = with_event_key(staged)
    date = F.when(F.col("start_date") != "", F.col("start_date"))
    event = F.struct(*EVENT_KEY)
    return keyed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(event).alias("events"),
        F.count_distinct(event, F.col("user_id")).alias("attendance_records"),
        F.count_if(F.col("post_type") == LEADER_TYPE).alias("q_rows"),
        F.count_if(F.col("post_type") == CO_LEADER_TYPE).alias("coq_rows"),
        F.count_distinct("org_id").alias("orgs"),
        F.count_distinct("location_id").alias("locations"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
