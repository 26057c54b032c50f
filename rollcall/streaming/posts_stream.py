"""Continuous attendance import and validation over arriving posts files.

Posts records are read with Structured Streaming's file source. Each
micro-batch is first written to a staging table under the job's state folder
at a path named by its epoch id, so a replayed epoch overwrites its own
output and staging is exactly once. Checks that need a whole file (repeated
people, leaders per workout) then run over every staged record of the files
the batch touched, however late those records arrived.

A file is judged with every batch that brings records of it. When records
arrive for a file that was loaded or rejected before, the whole file is judged
again and one commit replaces its earlier rows. So the result depends on the
records that have arrived, and not on when they did or how often the job ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import posts as P
from rollcall.plans import attendance_import as AI
from rollcall.plans.commit_log import CommitLog
from rollcall.sources.files import children
from rollcall.sources.tables import TableSet


def _source(spark: SparkSession, posts_dir: str, glob: str | None, max_files_per_trigger: int | None):
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema = reader.parquet(posts_dir).schema
    stream = spark.readStream.schema(schema)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(posts_dir)


#: Staged records lie in this many groups by file, so that a batch reads only
#: the groups of the files it touches.
FILE_GROUPS = 64


def _grouped(df: DataFrame) -> DataFrame:
    return df.withColumn("file_group", F.pmod(F.xxhash64("source_file"), F.lit(FILE_GROUPS)).cast("int"))


def _stage(batch: DataFrame, staging: str, epoch_id: int) -> None:
    _grouped(batch).write.mode("overwrite").partitionBy("file_group").parquet(f"{staging}/epoch={epoch_id}")


def _touched(spark: SparkSession, staging: str, epoch_id: int) -> DataFrame | None:
    """All staged records of the files that have records in an epoch; None if it has none."""
    if not any(name.startswith("file_group=") for name in children(spark, f"{staging}/epoch={epoch_id}")):
        return None
    staged = spark.read.parquet(staging)
    files = staged.where(F.col("epoch") == epoch_id).select("file_group", "source_file").distinct()
    groups = [r.file_group for r in files.select("file_group").distinct().collect()]  # at most FILE_GROUPS
    return staged.where(F.col("file_group").isin(groups)).join(files, ["file_group", "source_file"], "left_semi").drop("epoch", "file_group")


def _run(spark, source, state: str, on_batch) -> None:
    query = (
        source.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{state}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_attendance_import(
    tables: TableSet,
    posts_dir: str,
    state: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Import posts files as they arrive; returns the per-file outcome log."""
    spark = tables.spark
    staging = f"{state}/staged"
    import_state = f"{state}/import"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        _stage(batch, staging, epoch_id)
        records = _touched(spark, staging, epoch_id)
        if records is not None:
            AI.resume(tables, records, import_state, again=True)

    _run(spark, _source(spark, posts_dir, glob, max_files_per_trigger), state, on_batch)
    return CommitLog(spark, import_state, AI.LOG_SCHEMA).latest().drop("attempt")


def stream_post_validation(
    tables: TableSet,
    posts_dir: str,
    state: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep every record's clean/quarantined status current as files arrive.

    Each batch re-judges the files it touched, over all their staged records,
    and writes those files' results under its epoch. The current result of a
    file is the one from the latest epoch that touched it. At the end the
    clean and quarantined sets are written under ``state/sets``.
    """
    spark = tables.spark
    staging = f"{state}/staged"
    results = f"{state}/results"
    parents = (
        tables["orgs"].select("id"),
        tables["locations"].select("id"),
        tables["series"].select("id"),
        tables["users"].select("id"),
    )

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        _stage(batch, staging, epoch_id)
        records = _touched(spark, staging, epoch_id)
        if records is None:
            return
        judged = P.quarantine(records, *parents)
        judged.write.mode("overwrite").parquet(f"{results}/epoch={epoch_id}")

    _run(spark, _source(spark, posts_dir, glob, max_files_per_trigger), state, on_batch)
    current = current_validation(spark, results)
    current.where(F.col("status") == "clean").write.mode("overwrite").parquet(f"{state}/sets/clean")
    current.where(F.col("status") == "quarantined").write.mode("overwrite").parquet(f"{state}/sets/quarantined")
    return spark.read.parquet(f"{state}/sets/clean").unionByName(spark.read.parquet(f"{state}/sets/quarantined"))


def current_validation(spark: SparkSession, results: str) -> DataFrame:
    """Per record, the result written by the latest epoch that judged its file."""
    if not children(spark, results):
        return spark.createDataFrame([], "source_file string, row_no bigint, status string, reasons array<string>")
    all_results = spark.read.parquet(results)
    latest = all_results.groupBy("source_file").agg(F.max("epoch").alias("epoch"))
    return all_results.join(latest, ["source_file", "epoch"], "left_semi").drop("epoch")
