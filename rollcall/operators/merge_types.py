"""Folding duplicate event types into survivors.

Series and event instances carry their types as a tag list
(``event_type_ids``). The merge map (``old_id``, ``new_id``, one row per old id)
is joined to the distinct lists of a table, and each row gets the part of it
that its list needs. The retag rule then works on the list with higher-order
array functions:

* every tag is mapped through the merge map (unmapped tags stay);
* for each target id, if the row already has the target among its own
  (unmapped) tags, every tag mapped to it is dropped;
* otherwise every copy of the lowest old id mapping to it is retagged to the
  target and the tags of other old ids mapping to it are dropped.

This equals merging the pairs one at a time in ascending old id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.keys import materialize

KEEP, RETAG, DROP = 0, 1, 2


def _labelled_tags(tags: Column, m: Column) -> Column:
    """array<struct<tag, kind>>: each tag's result and whether kept/retagged/dropped."""
    own = F.filter(tags, lambda t: F.try_element_at(m, t).isNull())

    def label(t):
        target = F.try_element_at(m, t)
        lowest = F.array_min(F.filter(tags, lambda x: F.try_element_at(m, x) == target))
        kind = (
            F.when(target.isNull(), F.lit(KEEP))
            .when(F.array_contains(own, target), F.lit(DROP))
            .when(t == lowest, F.lit(RETAG))
            .otherwise(F.lit(DROP))
        )
        return F.struct(F.coalesce(target, t).alias("tag"), kind.alias("kind"))

    return F.transform(F.coalesce(tags, F.array().cast("array<bigint>")), label)


def _mapped_lists(df: DataFrame, pairs: DataFrame, column: str) -> DataFrame:
    """Each (distinct tag list with old tags, old_id, new_id), with the ``rows`` that have the list."""
    lists = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return lists.withColumn("old_id", F.explode(F.array_distinct(column))).join(pairs.select("old_id", "new_id"), "old_id")


def retag(df: DataFrame, pairs: DataFrame, column: str = "event_type_ids", hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Add ``new_tags`` (ascending, copies kept), ``dropped`` and ``retagged``."""
    maps = _mapped_lists(df, pairs, column).groupBy(column).agg(F.map_from_entries(F.collect_list(F.struct("old_id", "new_id"))).alias("__m"))
    labelled = _labelled_tags(F.col(column), F.col("__m"))
    # Held, so that Spark knows its size and can broadcast it: a list that
    # most rows have would otherwise go to one task.
    return df.join(hold(maps), column, "left").withColumn("__l", labelled).withColumns(
        {
            "new_tags": F.array_sort(F.transform(F.filter("__l", lambda x: x["kind"] != DROP), lambda x: x["tag"])),
            "dropped": F.size(F.filter("__l", lambda x: x["kind"] == DROP)).cast("long"),
            "retagged": F.size(F.filter("__l", lambda x: x["kind"] == RETAG)).cast("long"),
        }
    ).drop("__l", "__m")


def retag_report(df: DataFrame, pairs: DataFrame, column: str = "event_type_ids", hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    out = retag(df, pairs, column, hold)
    return out.select("id", F.col("new_tags").alias(column), "dropped", "retagged")


def retagged_rows(df: DataFrame, pairs: DataFrame, column: str = "event_type_ids") -> DataFrame:
    """The rows whose tags change, with the new ones and ``dropped`` and ``retagged``."""
    out = retag(df, pairs, column).where((F.col("dropped") > 0) | (F.col("retagged") > 0))
    return out.withColumn(column, F.col("new_tags")).drop("new_tags")


def retag_table(df: DataFrame, pairs: DataFrame, column: str = "event_type_ids", hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """The table with tags rewritten, every other column unchanged."""
    out = retag(df, pairs, column, hold)
    return out.withColumn(column, F.col("new_tags")).select(*df.columns)


def overlap(df: DataFrame, pairs: DataFrame, table_name: str, column: str = "event_type_ids") -> DataFrame:
    """Per pair: sum over rows of (#tags == old) x (#tags == new); zeros kept."""
    copies = lambda tag: F.size(F.filter(column, lambda t: t == F.col(tag)))
    sums = (
        _mapped_lists(df, pairs, column)
        .groupBy("old_id")
        .agg(F.sum(copies("old_id") * copies("new_id") * F.col("rows")).alias("pairs"))
    )
    return pairs.join(sums, "old_id", "left").select(
        F.lit(table_name).alias("table_name"), "old_id", "new_id", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs")
    )


def rows_with_old_tags(df: DataFrame, pairs: DataFrame, column: str = "event_type_ids") -> DataFrame:
    """One row: how many ``rows`` have a merged-away tag."""
    lists = _mapped_lists(df, pairs, column).select(column, "rows").distinct()
    return lists.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))


def retire_types(event_types: DataFrame, pairs: DataFrame, series_after: DataFrame, instances_after: DataFrame):
    """Delete old types that no tag refers to any more.

    Returns the new event_types table and the one-row report.
    """
    spark = event_types.sparkSession
    old = pairs.select(F.col("old_id").alias("id"))
    still = (
        series_after.select(F.explode("event_type_ids").alias("id"))
        .unionByName(instances_after.select(F.explode("event_type_ids").alias("id")))
        .join(old, "id", "left_semi")
        .distinct()
    )
    deletable = old.join(still, "id", "left_anti")
    remaining = event_types.join(deletable, "id", "left_anti")
    report = spark.range(1).select(
        event_types.select(F.count(F.lit(1))).scalar().alias("types_before"),
        remaining.select(F.count(F.lit(1))).scalar().alias("types_after"),
        remaining.join(old, "id", "left_semi").select(F.count(F.lit(1))).scalar().alias("old_types_left"),
    )
    return remaining, report
