"""Jobs that repair the stored tables and report what they wrote.

Each function takes a SparkSession and the folder holding the stored tables,
which stays as it is. The new tables are kept under the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import repairs
from rollcall.session import new_work_dir
from rollcall.sources.database import Change, Database


def _repaired(spark: SparkSession, base: str, repair: Callable[[Change], DataFrame]) -> DataFrame:
    change = Database(spark, base, new_work_dir(spark, "repair")).change()
    report = repair(change)
    change.commit()
    return report


def merge_repeated_instances(spark: SparkSession, base: str) -> DataFrame:
    """Folds workouts that were stored more than once into one; a row per instance removed."""
    return _repaired(spark, base, repairs.merge_repeated_instances)


def link_chat_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Gives every chat account without a user its user; a row per account linked."""
    return _repaired(spark, base, repairs.link_chat_accounts)


def repair_home_regions(spark: SparkSession, base: str) -> DataFrame:
    """Gives users without a valid home region the one they attended most; a row per such user."""
    return _repaired(spark, base, repairs.repair_home_regions)
