"""Stored tables that change together.

A database is a folder of given tables, which is never written to, plus
changes kept in a state folder. A change writes only the rows it adds and the
ids it removes, for any number of tables and in any number of steps. Later
steps read the tables as the earlier ones left them; everybody else sees the
whole change once it is committed, by one small file, or none of it.

The latest commit names everything that counts, so reading does not go through
the earlier ones. One change at a time may be made to a database.
"""

from __future__ import annotations

import copy
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.files import children, exists
from rollcall.sources.tables import TableSet, read_table, write_tables

STEP = "_step"


class Database:
    """The tables of folder ``given`` with the changes committed under ``state``."""

    def __init__(self, spark: SparkSession, given: str, state: str):
        self.spark = spark
        self.given = given
        self.state = state.rstrip("/")

    def _commits(self) -> list[int]:
        folder = f"{self.state}/commits"
        return sorted(int(n) for n in children(self.spark, folder) if n.isdigit() and exists(self.spark, f"{folder}/{n}/_SUCCESS"))

    def committed(self) -> dict:
        """What the latest commit names: the last step, files by table, and saved reports."""
        commits = self._commits()
        if not commits:
            return {"step": 0, "tables": {}, "reports": {}}
        return json.loads(self.spark.read.text(f"{self.state}/commits/{commits[-1]}").first()["value"])

    @property
    def tables(self) -> TableSet:
        return self._tables(self.committed()["tables"])

    def _tables(self, changed: dict) -> TableSet:
        return TableSet(self.spark, self.given, {name: self._read(name, files) for name, files in changed.items()})

    def _read(self, name: str, files: dict) -> DataFrame:
        """The given rows and the added ones, without those removed by a later step."""
        given = read_table(self.spark, self.given, name)
        rows = given.withColumn(STEP, F.lit(0).cast("long"))
        if files["added"]:
            rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(*files["added"]))
        if files["removed"]:
            removed = self.spark.read.schema(f"id long, {STEP} long").parquet(*files["removed"]).groupBy("id").agg(F.max(STEP).alias("_removed"))
            rows = rows.join(removed, "id", "left").where(F.col("_removed").isNull() | (F.col("_removed") <= F.col(STEP)))
        return rows.select(*given.columns)

    def report(self, name: str) -> DataFrame:
        """A report as it was saved with the last change that saved one of this name."""
        return self.spark.read.parquet(self.committed()["reports"][name])

    def change(self) -> Change:
        return Change(self)

    def publish(self, dest: str, names: list[str]) -> TableSet:
        """Writes the tables in ``names`` whole, as a new folder that needs no state."""
        tables = self.tables
        write_tables({name: tables[name] for name in names}, dest)
        return TableSet(self.spark, dest)


class Change:
    """Steps that become visible together."""

    def __init__(self, database: Database):
        self.database = database
        self.held = copy.deepcopy(database.committed())
        self.folder = f"{database.state}/changes/{uuid.uuid4().hex}"

    @property
    def tables(self) -> TableSet:
        """The tables with all steps so far."""
        return self.database._tables(self.held["tables"])

    def put(self, name: str, rows: DataFrame) -> None:
        """Adds rows; each takes the place of the one with its id, if there is any."""
        stored = read_table(self.database.spark, self.database.given, name).schema
        path = self._write(name, rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored]))
        self._files(name)["added"].append(path)
        self._files(name)["removed"].append(path)

    def add(self, name: str, rows: DataFrame) -> None:
        """Adds rows with new ids."""
        self.put(name, rows)
        self._files(name)["removed"].pop()

    def remove(self, name: str, ids: DataFrame) -> None:
        """Removes the rows with these ids (``id``)."""
        self._files(name)["removed"].append(self._write(name, ids.select(F.col("id").cast("long").alias("id"))))

    def _files(self, name: str) -> dict:
        return self.held["tables"].setdefault(name, {"added": [], "removed": []})

    def _write(self, name: str, rows: DataFrame) -> str:
        # Written before the step counts, so the rows may come from the table itself.
        path = f"{self.folder}/{name}/{self.held['step'] + 1}"
        rows.withColumn(STEP, F.lit(self.held["step"] + 1).cast("long")).write.mode("errorifexists").parquet(path)
        self.held["step"] += 1
        return path

    def save(self, name: str, report: DataFrame) -> DataFrame:
        """Keeps a report with the change, such as rejected input; returns it as written."""
        path = f"{self.folder}/reports/{name}/{uuid.uuid4().hex}"
        report.write.mode("errorifexists").parquet(path)
        self.held["reports"][name] = path
        return self.database.spark.read.parquet(path)

    def keep(self, name: str) -> str:
        """A folder for files that are written otherwise and kept with the change."""
        path = f"{self.folder}/files/{name}"
        self.held["reports"][name] = path
        return path

    def commit(self) -> None:
        """Makes all steps count at once. Fails if another change was committed meanwhile."""
        database = self.database
        number = max(database._commits(), default=0) + 1
        if number != self.held.get("number", 0) + 1:
            raise RuntimeError("another change was committed since this one began")
        self.held["number"] = number
        line = database.spark.createDataFrame([(json.dumps(self.held),)], "value string")
        line.coalesce(1).write.mode("errorifexists").text(f"{database.state}/commits/{number}")
