"""The attendance import: posts files become event instances, attendance rows
and leader tags, each file all or nothing.

``AttendanceImport`` holds the whole change as lazy DataFrames: the staged
records, the per-file gate results, the new rows, the summary and the
backout manifest. Nothing is written until ``write`` is called, so every
report doubles as a dry run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators import load
from rollcall.operators.keys import materialize
from rollcall.operators import posts as P
from rollcall.plans.commit_log import CommitLog
from rollcall.sources.files import exists, write_text_files
from rollcall.sources.database import Change
from rollcall.sources.tables import TableSet, read_table, table_path, write_tables

NEW_TABLES = ["event_instances", "attendance", "attendance_types"]


class AttendanceImport:
    """One import of every file in ``posts`` against the tables in ``tables``.

    ``existing`` may add rows that count as already stored when new ids are
    chosen (for example rows committed by an earlier, interrupted run).
    """

    def __init__(
        self,
        tables: TableSet,
        posts: DataFrame,
        extra_instances: DataFrame | None = None,
        extra_attendance: DataFrame | None = None,
    ):
        self.tables = tables
        self.posts = posts
        self.extra_instances = extra_instances
        self.extra_attendance = extra_attendance

    # -- staging and gates ---------------------------------------------------

    @cached_property
    def staged(self) -> DataFrame:
        return P.staged_records(self.posts)

    def _parents(self):
        t = self.tables
        return (
            t["orgs"].select("id"),
            t["locations"].select("id"),
            t["series"].select("id"),
            t["users"].select("id"),
        )

    @cached_property
    def gates(self) -> DataFrame:
        """Files that fail a gate: (source_file, gate, findings).

        One row per failing file; written once, since the load, the outcome
        report and the dry run all consult it.
        """
        return materialize(P.batch_gates(self.posts, *self._parents()))

    @cached_property
    def loaded_records(self) -> DataFrame:
        """Records of passing files, materialised once: every new row derives from them."""
        return materialize(P.passing_by_workout(self.posts, self.gates))

    # -- new rows ------------------------------------------------------------

    def _ids_of(self, name: str, extra: DataFrame | None) -> DataFrame:
        ids = self.tables[name].select("id")
        if extra is not None:
            ids = ids.unionByName(extra.select("id"))
        return ids

    @cached_property
    def instance_groups(self) -> DataFrame:
        """New instances with their ids, fixed once so every use agrees."""
        return materialize(
            load.build_event_instances(self.loaded_records, self._ids_of("event_instances", self.extra_instances))
        )

    @cached_property
    def instances(self) -> DataFrame:
        """New instances, typed, with the file each came from."""
        return load.instance_rows(self.instance_groups)

    @cached_property
    def attendance(self) -> DataFrame:
        """New attendance rows with their ids, fixed once so every use agrees."""
        return materialize(
            load.build_attendance(self.loaded_records, self.instance_groups, self._ids_of("attendance", self.extra_attendance))
        )

    @cached_property
    def attendance_types(self) -> DataFrame:
        return load.build_attendance_types(self.attendance)

    # -- reports -------------------------------------------------------------

    def preview(self) -> DataFrame:
        return load.event_preview(load.event_groups(self.loaded_records))

    def summary(self) -> DataFrame:
        return P.import_summary(self.staged)

    def manifest(self) -> DataFrame:
        return load.backout_manifest(self.instances, self.attendance, self.attendance_types)

    def dry_run_report(self) -> DataFrame:
        """Rows each table would gain; zero counts included."""
        # Counted by workout, without giving ids. What several checks need is
        # held in memory or on the executors' disks: nothing is written.
        checked = P.checked_records(self.posts, DataFrame.persist)
        records = P.passing_records(checked, P.gates_of(checked, *self._parents(), DataFrame.persist))
        totals = records.agg(
            F.count_if("first_of_workout").alias("event_instances"),
            F.count(F.lit(1)).alias("attendance"),
            F.count_if(F.col("post_type").isin(*P.ATTENDANCE_TYPE_IDS)).alias("attendance_types"),
        )
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("table_name"), F.lit("insert").alias("action"), F.col(c).alias("row_count")) for c in NEW_TABLES]))
        return totals.select(rows.alias("r")).select("r.*")

    def attendance_key_collisions(self) -> DataFrame:
        """New attendance keys (instance, user, flag) that would repeat, with their records.

        Records naming one person under names that differ only by outer
        white space pass the duplicate gate (raw names differ) but share a
        workout key, so they would give one person two rows on one workout.
        """
        keys = self.attendance.groupBy("source_file", "event_instance_id", "user_id", "is_planned")
        return keys.agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("row_no")).alias("row_nos")).where("n > 1")

    def file_outcomes(self) -> DataFrame:
        """Per distinct file: 'loaded' with the rows it adds, or 'rejected'."""
        return _outcomes(self.posts, self.gates, self.instances, self.attendance, self.attendance_types)

    # -- writing -------------------------------------------------------------

    def new_tables(self) -> dict[str, DataFrame]:
        """New rows in stored form, for appending to the stored tables."""
        return {
            "event_instances": load.stored_instances(self.instance_groups),
            "attendance": load.stored_attendance(self.attendance),
        }

    def _keys_by_file(self) -> DataFrame:
        """The manifest's keys with the file whose import created each."""
        frames = {"attendance_types": self.attendance.where(load.attendance_type().isNotNull()), "attendance": self.attendance, "event_instances": self.instance_groups}
        out = None
        for step, table, column in load.BACKOUT_STEPS:
            part = frames[table].select("source_file", F.lit(step).alias("step"), F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), F.col("id").alias("key"))
            out = part if out is None else out.unionByName(part)
        return out

    def apply(self, change: Change) -> None:
        """Writes the new rows, each file's outcome and findings, the undo manifest and a script per file."""
        for name, rows in self.new_tables().items():
            change.add(name, rows)
        change.save("import_manifest", self.manifest())
        statements = materialize(load.backout_statements(self._keys_by_file(), by=["source_file"]))
        write_text_files(load.backout_scripts(statements), change.keep("backout_scripts"), ["step", "chunk"])
        change.save("import_files", self.instance_groups.select("id", "source_file"))
        change.save("rejected_posts_files", self.gates)
        change.save("import_outcome", self.file_outcomes())

    def write(self, dest: str) -> DataFrame:
        """Write the changed tables, the manifest and the per-file outcome.

        ``dest/event_instances.parquet`` and ``dest/attendance.parquet`` hold
        the stored rows unchanged plus the new ones; ``dest/import_manifest``
        is the backout manifest saved with this write. Returns the outcomes
        as read back from ``dest``.
        """
        instances = self.instance_groups
        attendance = self.attendance
        types = self.attendance_types
        new = {
            "event_instances": load.stored_instances(instances),
            "attendance": load.stored_attendance(attendance),
        }
        full = {
            name: self.tables[name].unionByName(df.select(*self.tables[name].columns))
            for name, df in new.items()
        }
        full["import_manifest"] = load.backout_manifest(load.instance_rows(instances), attendance, types)
        # The manifest first: an import that stops part way can still be undone.
        write_tables({"import_manifest": full.pop("import_manifest")}, dest)
        write_tables(full, dest)
        outcomes = _outcomes(self.posts, self.gates, load.instance_rows(instances), attendance, types)
        write_tables({"import_outcome": outcomes}, dest)
        return read_table(self.tables.spark, dest, "import_outcome")


def _outcomes(posts, gates, instances, attendance, types) -> DataFrame:
    files = posts.select("source_file").distinct()
    out = files.join(gates.select("source_file", "gate"), "source_file", "left")
    for name, df in [("instances", instances), ("attendance", attendance), ("attendance_types", types)]:
        out = out.join(df.groupBy("source_file").agg(F.count(F.lit(1)).alias(name)), "source_file", "left")
    return out.select(
        "source_file",
        F.when(F.col("gate").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ["instances", "attendance", "attendance_types"]],
    )


def backout(tables: TableSet, import_dest: str, restored_dest: str) -> dict[str, DataFrame]:
    """Undo a written import from the manifest saved with it.

    Reads the tables and manifest under ``import_dest`` and writes the
    restored event_instances and attendance to ``restored_dest``.
    """
    spark = tables.spark
    manifest = spark.read.parquet(table_path(import_dest, "import_manifest"))
    restored = load.apply_backout(
        read_table(spark, import_dest, "event_instances"),
        read_table(spark, import_dest, "attendance"),
        manifest,
    )
    write_tables(restored, restored_dest)
    return {name: read_table(spark, restored_dest, name) for name in restored}


# -- resumable import ----------------------------------------------------------

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("instances", T.LongType()),
        T.StructField("attendance", T.LongType()),
        T.StructField("attendance_types", T.LongType()),
    ]
)


def _committed_new_rows(spark, log: CommitLog, name: str):
    """New rows of ``name`` written by committed attempts, or None."""
    paths = [
        table_path(log.attempt_dir(a), f"new_{name}")
        for a in log.committed_attempts()
        if exists(spark, table_path(log.attempt_dir(a), f"new_{name}") + "/_SUCCESS")
    ]
    return spark.read.parquet(*paths) if paths else None


def _replaced_instances(spark, log: CommitLog) -> DataFrame | None:
    """Ids of new instances whose file a later attempt judged again."""
    written = None
    for attempt in log.committed_attempts():
        files = spark.read.parquet(table_path(log.attempt_dir(attempt), "instance_files")).withColumn("attempt", F.lit(attempt))
        written = files if written is None else written.unionByName(files)
    if written is None:
        return None
    return written.join(log.latest().select("source_file", "attempt"), ["source_file", "attempt"], "left_anti").select("id")


def current_tables(tables: TableSet, state: str) -> dict[str, DataFrame]:
    """event_instances and attendance as left by the committed attempts."""
    spark = tables.spark
    log = CommitLog(spark, state, LOG_SCHEMA)
    replaced = _replaced_instances(spark, log)
    out = {}
    for name, instance in [("event_instances", "id"), ("attendance", "event_instance_id")]:
        extra = _committed_new_rows(spark, log, name)
        base = tables[name]
        if extra is not None:
            extra = extra.join(replaced.withColumnRenamed("id", instance), instance, "left_anti").select(*base.columns)
        out[name] = base if extra is None else base.unionByName(extra)
    return out


def resume(tables: TableSet, posts: DataFrame, state: str, commit: bool = True, again: bool = False) -> DataFrame:
    """Import every posts file not yet committed under ``state``; return the log.

    Each attempt writes the new rows of its files under its own folder and
    then one log entry naming those files; a rerun skips logged files and
    allocates ids above every committed row. With ``again``, logged files are
    judged anew as well, and the one new entry replaces what they had loaded.
    ``commit=False`` rehearses a run that stops part way.
    """
    spark = tables.spark
    log = CommitLog(spark, state, LOG_SCHEMA)
    pending = posts if again else posts.join(log.entries().select("source_file"), "source_file", "left_anti")
    if pending.isEmpty():
        return log.latest()
    imp = AttendanceImport(
        tables,
        pending,
        extra_instances=_committed_new_rows(spark, log, "event_instances"),
        extra_attendance=_committed_new_rows(spark, log, "attendance"),
    )
    attempt = log.next_attempt()
    out = log.attempt_dir(attempt)
    write_tables(
        {
            "new_event_instances": load.stored_instances(imp.instance_groups),
            "new_attendance": load.stored_attendance(imp.attendance),
            "import_manifest": imp.manifest(),
            "instance_files": imp.instance_groups.select("id", "source_file"),
        },
        out,
    )
    outcomes = imp.file_outcomes()
    if commit:
        log.commit(attempt, outcomes)
    return log.latest()
