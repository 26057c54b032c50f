"""Jobs over raw posts batches: staging, validation and the attendance import.

Each function takes a SparkSession and the folder holding the stored tables
and returns a DataFrame. The stored tables stay as they are; jobs that write
keep the new ones under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import posts as P
from rollcall.operators.history import visits
from rollcall.operators.load import BACKOUT_STEPS
from rollcall.operators.recorded import already_recorded
from rollcall.plans.attendance_import import AttendanceImport, backout, resume
from rollcall.session import new_work_dir
from rollcall.sources.database import Database
from rollcall.sources.files import file_of
from rollcall.sources.tables import TableSet


def _staged(spark: SparkSession, base: str) -> DataFrame:
    return P.staged_records(TableSet(spark, base)["posts"])


def _parents(t: TableSet):
    return (
        t["orgs"].select("id"),
        t["locations"].select("id"),
        t["series"].select("id"),
        t["users"].select("id"),
    )


def _import(spark: SparkSession, base: str) -> AttendanceImport:
    t = TableSet(spark, base)
    return AttendanceImport(t, t["posts"])


def stage_posts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posts records as text, numbered densely in file order."""
    return P.stage_posts(TableSet(spark, base)["posts"])


def post_event_keys(spark: SparkSession, base: str) -> DataFrame:
    """The eight-part workout key of every posts record."""
    return P.post_event_keys(_staged(spark, base))


def post_required_field_errors(spark: SparkSession, base: str) -> DataFrame:
    """Records missing org, location, date or user (first missing column)."""
    return P.required_field_errors(_staged(spark, base))


def duplicate_post_attendance(spark: SparkSession, base: str) -> DataFrame:
    """A person listed more than once for one workout of a file."""
    return P.duplicate_attendance(_staged(spark, base))


def events_without_q(spark: SparkSession, base: str) -> DataFrame:
    """Workouts with no leader row."""
    return P.events_without_leader(_staged(spark, base))


def events_with_multiple_q(spark: SparkSession, base: str) -> DataFrame:
    """Workouts naming two or more leaders."""
    return P.events_with_multiple_leaders(_staged(spark, base))


def post_referenced_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct integer ids per file and id column."""
    return P.referenced_ids(_staged(spark, base))


def post_missing_references(spark: SparkSession, base: str) -> DataFrame:
    """Referenced ids absent from orgs, locations, series or users."""
    t = TableSet(spark, base)
    return P.missing_references(P.staged_records(t["posts"]), *_parents(t))


def post_malformed_values(spark: SparkSession, base: str) -> DataFrame:
    """Cells that cannot become their stored type."""
    return P.malformed_cells(_staged(spark, base))


def post_batch_gates(spark: SparkSession, base: str) -> DataFrame:
    """Per failing file, the first gate it fails and that gate's finding count."""
    t = TableSet(spark, base)
    return P.batch_gates(t["posts"], *_parents(t))


def quarantine_bad_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every record marked clean or quarantined, with all reasons that apply."""
    t = TableSet(spark, base)
    return P.quarantine(t["posts"], *_parents(t))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined records per posts file and reason."""
    reasons = quarantine_bad_posts(spark, base).select("source_file", F.explode("reasons").alias("reason"))
    return reasons.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("records"))


def import_summary(spark: SparkSession, base: str) -> DataFrame:
    """Nine figures per posts file, gates ignored."""
    return P.import_summary(_staged(spark, base))


def _imported(spark: SparkSession, base: str) -> Database:
    database = Database(spark, base, new_work_dir(spark, "import"))
    change = database.change()
    AttendanceImport(change.tables, change.tables["posts"]).apply(change)
    change.commit()
    return database


def import_attendance(spark: SparkSession, base: str) -> DataFrame:
    """Imports every passing file; returns the new event instances as written."""
    database = _imported(spark, base)
    return database.tables["event_instances"].join(database.report("import_files"), "id").select(
        "source_file", "id", "org_id", "location_id", "series_id", "start_date", "start_time", "name", "description", "backblast", "pax_count"
    )


def import_attendance_dry_run(spark: SparkSession, base: str) -> DataFrame:
    """Rows the import would add per table."""
    return _import(spark, base).dry_run_report()


def import_event_preview(spark: SparkSession, base: str) -> DataFrame:
    """Review list of workouts the import would create."""
    return _import(spark, base).preview()


def new_attendance(spark: SparkSession, base: str) -> DataFrame:
    """Attendance rows the import creates, one per loaded record."""
    return _import(spark, base).attendance.drop("post_type")


def new_attendance_types(spark: SparkSession, base: str) -> DataFrame:
    """Leader and co-leader tags of the new attendance rows."""
    return _import(spark, base).attendance_types


def import_backout_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every key the import creates, in undo order."""
    return _import(spark, base).manifest()


def backout_statements(spark: SparkSession, base: str) -> DataFrame:
    """The undo script of the import as chunked DELETE statements."""
    from rollcall.operators.load import backout_statements as render

    return render(_import(spark, base).manifest())


def backout_script_files(spark: SparkSession, base: str) -> DataFrame:
    """Imports every passing file; per file and table, what the undo script saved with it deletes."""
    path = _imported(spark, base).committed()["reports"]["backout_scripts"]
    lines = spark.read.text(path).select("value", file_of(F.input_file_name())[1].alias("file")).where(F.col("value").startswith("DELETE"))
    table = F.regexp_extract("value", r"^DELETE FROM (\w+) WHERE", 1)
    keys = F.size(F.split(F.regexp_extract("value", r"IN \((.*)\);$", 1), ","))
    step = F.create_map(*[x for n, name, _ in BACKOUT_STEPS for x in (F.lit(name), F.lit(n))])
    return lines.groupBy(F.regexp_replace("file", r"\.undo\.sql$", "").alias("source_file"), table.alias("table_name")).agg(
        F.sum(keys).cast("long").alias("n_keys"), F.count(F.lit(1)).alias("statements")
    ).select("source_file", step[F.col("table_name")].alias("step"), "table_name", "n_keys", "statements")


def backout_attendance_import(spark: SparkSession, base: str) -> DataFrame:
    """Import with a write, then undo it from the saved manifest.

    Writes under a fresh folder of the shared checkpoint root and reports the
    row counts before the import, after it and after the backout.
    """
    t = TableSet(spark, base)
    work = new_work_dir(spark, "backout")
    AttendanceImport(t, t["posts"]).write(f"{work}/imported")
    restored = backout(t, f"{work}/imported", f"{work}/restored")
    imported = TableSet(spark, f"{work}/imported")
    rows = []
    for name in ["event_instances", "attendance"]:
        rows.append(
            t[name].agg(F.count(F.lit(1)).alias("rows_before")).select(
                F.lit(name).alias("table_name"),
                "rows_before",
                imported[name].select(F.count(F.lit(1))).scalar().alias("rows_after_import"),
                restored[name].select(F.count(F.lit(1))).scalar().alias("rows_after_backout"),
            )
        )
    return rows[0].unionByName(rows[1])


def restart_attendance_import(spark: SparkSession, base: str) -> DataFrame:
    """Import every passing posts file exactly once through a durable log.

    Runs against a fresh state folder under the shared checkpoint root; a
    rerun on the same folder skips the files already committed.
    """
    t = TableSet(spark, base)
    state = new_work_dir(spark, "attendance-import")
    return resume(t, t["posts"], state).drop("attempt")


IMPORT_TABLES = ["posts", "sheet_posts"]


def _all_files(t: TableSet) -> DataFrame:
    """The records of both tables of import files; a file's name begins with its table's."""
    named = [t[name].withColumn("source_file", F.concat(F.lit(f"{name}/"), "source_file")) for name in IMPORT_TABLES]
    return named[0].unionByName(named[1])


def _table_and_file() -> list[Column]:
    return [F.substring_index("source_file", "/", 1).alias("table_name"), F.expr("substring(source_file, locate('/', source_file) + 1)").alias("source_file")]


def import_attendance_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """People whom the import would put on one workout twice although their file passes every check."""
    t = TableSet(spark, base)
    found = AttendanceImport(t, _all_files(t)).attendance_key_collisions()
    return found.select(*_table_and_file(), F.col("row_nos")[0].alias("first_row_no"), "event_instance_id", "user_id", "is_planned", "n", "row_nos")


def already_recorded_workouts(spark: SparkSession, base: str) -> DataFrame:
    """Workouts in the import files that the database seems to hold already."""
    t = TableSet(spark, base)
    found = already_recorded(P.staged_records(_all_files(t)), visits(t["attendance"], t["event_instances"]))
    return found.select(*_table_and_file(), *found.columns[1:])
