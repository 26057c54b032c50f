"""Reading and writing the stored tables and the raw CSV batches.

A database here is a folder of Parquet tables, one ``<name>.parquet`` per
table. Nothing is updated in place: jobs that change a table write the new
version to a new folder, so a failed write leaves the old tables valid.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.sources.files import file_of


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Scan one stored table, restricted to ``columns`` when given."""
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class TableSet(Mapping):
    """Lazily opened tables of one folder: ``tables['users']``.

    Entries can be replaced with ``with_table`` to build a changed database
    without touching the stored one.
    """

    def __init__(self, spark: SparkSession, base: str | None, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def with_table(self, name: str, df: DataFrame) -> TableSet:
        out = TableSet(self.spark, self.base, self._frames)
        out._frames[name] = df
        return out


def read_csv_rows(spark: SparkSession, path: str, multiline: bool = True, with_folder: bool = False) -> DataFrame:
    """Read CSV batches by header name, every cell as text.

    Quoted commas, doubled quotes and embedded newlines are allowed; empty
    cells read as ''. Adds ``source_file`` (the file's name as it is on disk)
    and ``row_no``, the 1-based record number within that file, header
    excluded. Files of one name in different folders are numbered apart;
    ``with_folder`` adds the name of the last ``folder`` to tell them.

    With ``multiline`` a file cannot be split, so large inputs should arrive
    as many files; input known to hold no embedded newlines can turn it off.
    """
    from rollcall.operators.keys import materialize

    df = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cols = df.columns
    df = df.fillna("", subset=cols)
    # A row's place is taken at the scan: the byte at which its part of the file
    # begins, and a number that rises within the part. Another scan could number
    # the rows differently, so the places are written.
    df = materialize(
        df.withColumns({"_path": F.input_file_name(), "_part": F.input_file_block_start(), "_place": F.monotonically_increasing_id()})
    )
    before = Window.partitionBy("_path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy("_path", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    parts = parts.select("_path", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    # One row per part of a file, which the driver has listed already.
    df = df.join(F.broadcast(parts), ["_path", "_part"]).withColumn("row_no", F.col("_place") + F.col("_offset"))
    folder, name = file_of(F.col("_path"))
    return df.select(name.alias("source_file"), "row_no", *cols, *([folder.alias("folder")] if with_folder else []))


def read_import_files(spark: SparkSession, folders: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Import files from several folders: ``folder``, ``source_file``, ``record_no`` and ``columns``.

    Columns are found by the header, which is the same for all files of a
    folder but may differ between folders; others are left out.
    """
    out = None
    for path in folders:
        part = read_csv_rows(spark, path, with_folder=True).select("folder", "source_file", F.col("row_no").alias("record_no"), *columns)
        out = part if out is None else out.unionByName(part)
    return out


def write_csv(df: DataFrame, path: str, order_by: Iterable[str] = ()) -> None:
    """Write with a header, quoting as the reader expects, cells untrimmed."""
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_tables(tables: Mapping[str, DataFrame], dest: str) -> None:
    """Save each table as ``dest/<name>.parquet``; never overwrites."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(dest, name))
