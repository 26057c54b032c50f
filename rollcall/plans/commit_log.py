"""A durable log of committed input files, for jobs that must resume.

Each run ("attempt") writes its data under ``<state>/attempts/<n>/`` first
and then one log entry, ``<state>/log/<n>.parquet``, listing the files it
committed. Spark writes ``_SUCCESS`` only when a write job has finished, so
an entry without it, or data without an entry, belongs to a run that stopped
part way and is ignored. A rerun reads only complete entries, skips the
files they name and writes a new attempt for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.files import children, exists


class CommitLog:
    """Committed files and their results, kept under ``state``."""

    def __init__(self, spark: SparkSession, state: str, schema: T.StructType):
        self.spark = spark
        self.state = state.rstrip("/")
        self.schema = schema

    def _complete_attempts(self) -> list[int]:
        out = []
        for name in children(self.spark, f"{self.state}/log"):
            if name.endswith(".parquet") and exists(self.spark, f"{self.state}/log/{name}/_SUCCESS"):
                out.append(int(name.split(".")[0]))
        return sorted(out)

    def _entry_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("attempt", T.IntegerType())])

    def entries(self) -> DataFrame:
        """All committed (file, result) rows, with the attempt that wrote them."""
        attempts = self._complete_attempts()
        if not attempts:
            return self.spark.createDataFrame([], self._entry_schema())
        paths = [f"{self.state}/log/{a}.parquet" for a in attempts]
        return self.spark.read.schema(self._entry_schema()).parquet(*paths)

    def latest(self) -> DataFrame:
        """The entry that counts for each file: that of the last attempt that judged it."""
        entries = self.entries()
        last = entries.groupBy("source_file").agg(F.max("attempt").alias("attempt"))
        return entries.join(last, ["source_file", "attempt"], "left_semi").select(*[f.name for f in self._entry_schema()])

    def committed_attempts(self) -> list[int]:
        return self._complete_attempts()

    def next_attempt(self) -> int:
        taken = [int(n) for n in children(self.spark, f"{self.state}/attempts") if n.isdigit()]
        return max(taken + self._complete_attempts() + [0]) + 1

    def attempt_dir(self, attempt: int) -> str:
        return f"{self.state}/attempts/{attempt}"

    def commit(self, attempt: int, results: DataFrame) -> None:
        """Record ``results`` (rows of the log schema) as committed."""
        out = results.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            "attempt", F.lit(attempt).cast("int")
        )
        out.coalesce(1).write.mode("errorifexists").parquet(f"{self.state}/log/{attempt}.parquet")
