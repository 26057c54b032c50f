"""Folding duplicate user accounts into survivors.

``user_map`` is (old_id, new_id). Each child table is one join to the map
that labels every row 'keep', 'move' or a 'drop_*' action; the new table and
its counts both come from that label. The map is bounded by the number of
merge requests and is broadcast by adaptive execution when it is small; when
it is not, hot user ids on the large side are split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, MOVE = "keep", "move"
DROP_PLANNED, DROP_ACTUAL = "drop_planned", "drop_actual"
ROLE, POSITION, API_KEY = "role", "position", "api_key"


def _old_ids(user_map: DataFrame) -> DataFrame:
    return user_map.select(F.col("old_id").alias("user_id"), "new_id")


def slack_preview(slack_users: DataFrame, user_map: DataFrame) -> DataFrame:
    """Chat accounts of users about to be merged away."""
    return slack_users.join(_old_ids(user_map), "user_id", "left_semi").select("id", "user_id", "user_name", "workspace_name")


def slack_after(slack_users: DataFrame, user_map: DataFrame) -> DataFrame:
    """slack_users without the old users' accounts (they are not moved)."""
    return slack_users.join(_old_ids(user_map), "user_id", "left_anti").select(*slack_users.columns)


def _sides(user_map: DataFrame) -> DataFrame:
    old = user_map.select(F.col("old_id").alias("user_id"), F.lit("old").alias("side"))
    new = user_map.select(F.col("new_id").alias("user_id"), F.lit("new").alias("side"))
    return old.unionByName(new).distinct()


def _describe(grants: DataFrame, users: DataFrame, orgs: DataFrame) -> DataFrame:
    nick = users.select(F.col("id").alias("user_id"), "nickname")
    org = orgs.select(F.col("id").alias("org_id"), F.col("name").alias("org_name"), "org_type")
    return grants.join(nick, "user_id", "left").join(org, "org_id", "left")


def role_preview(user_grants: DataFrame, users: DataFrame, orgs: DataFrame, user_map: DataFrame) -> DataFrame:
    """Role grants of the old users ('old') and of their survivors ('new')."""
    roles = user_grants.where(F.col("grant_kind") == ROLE).join(_sides(user_map), "user_id", "inner")
    return _describe(roles, users, orgs).select(
        "id", "side", "user_id", "nickname", "org_name", "org_type", F.col("grant_name").alias("role")
    )


def position_preview(user_grants: DataFrame, users: DataFrame, orgs: DataFrame, user_map: DataFrame) -> DataFrame:
    """Positions and api keys held by users about to be merged away."""
    held = user_grants.where(F.col("grant_kind").isin(POSITION, API_KEY)).join(_old_ids(user_map), "user_id", "left_semi")
    described = _describe(held, users, orgs)
    is_key = F.col("grant_kind") == API_KEY
    return described.select(
        "id",
        "grant_kind",
        "user_id",
        "nickname",
        F.when(~is_key, F.col("org_name")).alias("org_name"),
        F.when(~is_key, F.col("org_type")).alias("org_type"),
        "grant_name",
    )


def merged_grants(user_grants: DataFrame, user_map: DataFrame) -> DataFrame:
    """The grants of old users with their action: move or drop.

    An old user's role is dropped when the survivor already holds a role
    with the same grant_id and an equal non-NULL org_id; everything else of
    an old user moves, duplicates included.
    """
    survivor_roles = (
        user_grants.where((F.col("grant_kind") == ROLE) & F.col("org_id").isNotNull())
        .join(user_map.select(F.col("new_id").alias("user_id")).distinct(), "user_id", "left_semi")
        .select(F.col("user_id").alias("new_id"), "grant_id", "org_id", F.lit(True).alias("__held"))
        .distinct()
    )
    g = user_grants.join(_old_ids(user_map), "user_id").join(survivor_roles, ["new_id", "grant_id", "org_id"], "left")
    drop = (F.col("grant_kind") == ROLE) & F.col("__held").isNotNull()
    return g.select(
        "id",
        "grant_kind",
        "grant_id",
        "grant_name",
        F.col("user_id").alias("previous_user_id"),
        F.when(drop, F.col("user_id")).otherwise(F.col("new_id")).alias("user_id"),
        "org_id",
        F.when(drop, F.lit("drop")).otherwise(F.lit(MOVE)).alias("action"),
    )


def grants_labelled(user_grants: DataFrame, user_map: DataFrame) -> DataFrame:
    """Every grant row with its action: keep, move or drop."""
    kept = user_grants.join(_old_ids(user_map), "user_id", "left_anti")
    kept = kept.withColumns({"previous_user_id": F.col("user_id"), "action": F.lit(KEEP)})
    merged = merged_grants(user_grants, user_map)
    return kept.select(*merged.columns).unionByName(merged)


def grants_after(user_grants: DataFrame, user_map: DataFrame) -> DataFrame:
    labelled = grants_labelled(user_grants, user_map)
    return labelled.where(F.col("action") != "drop").select(
        "id", "grant_kind", "grant_id", "grant_name", "user_id", "org_id", "action"
    )


def merged_attendance(attendance: DataFrame, user_map: DataFrame) -> DataFrame:
    """The attendance rows of old users with move / drop_planned / drop_actual.

    The survivor's own rows on the same instance decide: any planned row
    drops it as 'drop_planned', else any actual row as 'drop_actual', else it
    moves. Survivor rows with a NULL flag count for neither. Also carries the
    survivor flags used by the counts.
    """
    survivors = user_map.select(F.col("new_id").alias("user_id")).distinct()
    flags = (
        attendance.join(survivors, "user_id", "left_semi")
        .groupBy("event_instance_id", "user_id")
        .agg(
            F.coalesce(F.bool_or(F.col("is_planned")), F.lit(False)).alias("s_planned"),
            F.coalesce(F.bool_or(~F.col("is_planned")), F.lit(False)).alias("s_actual"),
        )
        .withColumnRenamed("user_id", "new_id")
    )
    a = attendance.join(_old_ids(user_map), "user_id").join(flags, ["event_instance_id", "new_id"], "left")
    action = (
        F.when(F.coalesce(F.col("s_planned"), F.lit(False)), F.lit(DROP_PLANNED))
        .when(F.coalesce(F.col("s_actual"), F.lit(False)), F.lit(DROP_ACTUAL))
        .otherwise(F.lit(MOVE))
    )
    return a.select(
        "id",
        "event_instance_id",
        F.when(action == MOVE, F.col("new_id")).otherwise(F.col("user_id")).alias("user_id"),
        "is_planned",
        "attendance_type_ids",
        action.alias("action"),
        "new_id",
        F.coalesce(F.col("s_actual"), F.lit(False)).alias("survivor_actual"),
    )


def attendance_labelled(attendance: DataFrame, user_map: DataFrame) -> DataFrame:
    """Every attendance row with its action: keep, move or a drop."""
    kept = attendance.join(_old_ids(user_map), "user_id", "left_anti")
    kept = kept.withColumns({"action": F.lit(KEEP), "new_id": F.lit(None).cast("long"), "survivor_actual": F.lit(False)})
    merged = merged_attendance(attendance, user_map)
    return kept.select(*merged.columns).unionByName(merged)


def attendance_after(attendance: DataFrame, user_map: DataFrame) -> DataFrame:
    """attendance with dropped rows removed and moved rows on the survivor."""
    labelled = attendance_labelled(attendance, user_map)
    return labelled.where(~F.col("action").startswith("drop")).select(*attendance.columns)


def attendance_counts(attendance: DataFrame, user_map: DataFrame) -> DataFrame:
    """Per survivor: rows dropped (planned, actual), moved, and actual lost.

    Actual attendance is lost when an old user's unplanned row is dropped
    only because the survivor planned to attend and never attended.
    """
    counts = merged_attendance(attendance, user_map).groupBy("new_id").agg(
        F.count_if(F.col("action") == DROP_PLANNED).alias("dropped_planned"),
        F.count_if(F.col("action") == DROP_ACTUAL).alias("dropped_actual"),
        F.count_if(F.col("action") == MOVE).alias("moved"),
        F.count_if(
            (F.col("action") == DROP_PLANNED) & (F.col("is_planned") == F.lit(False)) & ~F.col("survivor_actual")
        ).alias("actual_lost"),
    )
    survivors = user_map.select("new_id").distinct()
    return survivors.join(counts, "new_id", "left").select(
        "new_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["dropped_planned", "dropped_actual", "moved", "actual_lost"]]
    )


def attendance_collisions(attendance: DataFrame, user_map: DataFrame) -> DataFrame:
    """(instance, user, flag) keys held by two or more rows after the merge."""
    kept = attendance_labelled(attendance, user_map).where(~F.col("action").startswith("drop"))
    return (
        kept.where(F.col("is_planned").isNotNull())
        .groupBy("event_instance_id", "user_id", "is_planned")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("action") == MOVE).alias("moved"))
        .where(F.col("n") >= 2)
    )


def grant_collisions(user_grants: DataFrame, user_map: DataFrame) -> DataFrame:
    """(kind, grant, user, org) role and position keys repeated after the merge."""
    after = grants_after(user_grants, user_map)
    return (
        after.where(F.col("grant_kind").isin(ROLE, POSITION) & F.col("org_id").isNotNull())
        .groupBy("grant_kind", "grant_id", "user_id", "org_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("action") == MOVE).alias("moved"))
        .where(F.col("n") >= 2)
    )


def retire_users(
    users: DataFrame,
    user_map: DataFrame,
    slack_users_after: DataFrame,
    grants_after_df: DataFrame,
    attendance_after_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete old users nothing refers to any more.

    The old users of one survivor go together or not at all. Returns the new
    users table, the deleted (old_id, new_id) pairs and the blocked survivors.
    """
    olds = user_map.select(F.col("old_id").alias("user_id"))
    # Only references to old users matter: filter each table by the (small)
    # old-id set before combining them.
    refs = (
        slack_users_after.select("user_id").join(olds, "user_id", "left_semi")
        .unionByName(grants_after_df.select("user_id").join(olds, "user_id", "left_semi"))
        .unionByName(attendance_after_df.select("user_id").join(olds, "user_id", "left_semi"))
        .distinct()
    )
    referenced_old = user_map.join(refs.select(F.col("user_id").alias("old_id")), "old_id", "left_semi")
    blocked = referenced_old.select("new_id").distinct()
    deleted = user_map.join(blocked, "new_id", "left_anti")
    remaining = users.join(deleted.select(F.col("old_id").alias("id")), "id", "left_anti")
    return remaining, deleted, blocked


def retire_report(users: DataFrame, user_map: DataFrame, deleted: DataFrame, blocked: DataFrame) -> DataFrame:
    """One row: users before and after, old users left, blocked survivors."""
    flags = (
        users.select("id")
        .join(deleted.select(F.col("old_id").alias("id"), F.lit(True).alias("__del")), "id", "left")
        .join(user_map.select(F.col("old_id").alias("id"), F.lit(True).alias("__old")), "id", "left")
    )
    n_blocked = blocked.select(F.count(F.lit(1))).scalar()
    return flags.agg(
        F.count(F.lit(1)).alias("users_before"),
        F.count_if(F.col("__del").isNull()).alias("users_after"),
        F.count_if(F.col("__old").isNotNull() & F.col("__del").isNull()).alias("old_users_left"),
    ).select("users_before", "users_after", "old_users_left", n_blocked.alias("blocked_survivors"))
