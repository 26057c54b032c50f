"""Files and folders wherever Spark keeps its data."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as that system takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.getFileStatus(p).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def write_text_files(lines: DataFrame, dest: str, order: Sequence[str], distinct: bool = False) -> None:
    """One text file for each ``file`` in ``dest``, named exactly so, with its lines (``value``) in order.

    A file is written by one task, which sorts its lines on disk if need be and
    holds none of them. The files get their names at the end, then the empty
    file ``_SUCCESS`` says that all are there. A slash in a name becomes %2F,
    and a null name counts as an empty one, which is an error. With ``distinct``,
    lines of a file that agree in their text and place are written once.
    """
    spark, parts = lines.sparkSession, f"{dest}/_parts"
    # Not nullable, so that the writer has no reason to sort again.
    named = lines.withColumn("file", F.coalesce("file", F.lit("")))
    dealt = named.select("file", *order, "value").repartition("file")
    ordered = (dealt.distinct() if distinct else dealt).sortWithinPartitions("file", *order).select("file", "value")
    ordered.write.mode("errorifexists").option("maxRecordsPerFile", 0).partitionBy("file").text(parts)
    fs, root = file_system(spark, parts)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in children(spark, parts):
        if not folder.startswith("file="):
            continue
        (part,) = (name for name in children(spark, f"{parts}/{folder}") if name.startswith("part-"))
        name = unquote(folder.removeprefix("file=")).replace("/", "%2F")
        if not fs.rename(path(path(root, folder), part), path(path(dest), name)):
            raise OSError(f"could not name the file {name} in {dest}")
    fs.delete(root, True)
    fs.create(path(path(dest), "_SUCCESS"), False).close()


def csv_record(columns: Sequence[str]) -> Column:
    """A line of a CSV file; null and empty cells are both empty, others come back as they are."""

    def cell(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike(r'[",\s#]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(cell, columns))


def write_csv_files(rows: DataFrame, dest: str, columns: Sequence[str], order: Sequence[str], distinct: bool = False) -> None:
    """A CSV file with a header for each ``file`` of ``rows``; see ``write_text_files``."""
    records = rows.select("file", F.lit(1).alias("part"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(order)], csv_record(columns).alias("value"))
    places = records.columns[1:-1]
    headers = records.select("file").distinct().select(
        "file", F.lit(0).alias("part"), *[F.lit(None).cast(records.schema[p].dataType).alias(p) for p in places[1:]], F.lit(",".join(columns)).alias("value")
    )
    write_text_files(headers.unionByName(records), dest, places, distinct)


def file_of(path: Column) -> tuple[Column, Column]:
    """The last folder and the name in a file's address, as they are on disk."""
    parts = F.transform(F.slice(F.split(path, "/"), -2, 2), lambda p: F.url_decode(F.replace(p, F.lit("+"), F.lit("%2B"))))
    return parts[0], parts[1]
