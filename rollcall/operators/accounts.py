"""Linked insert: users and their chat accounts created together.

A batch of people (nickname, email) becomes new users; account rows
(email, slack_id, slack_team_id) joined to the new users on email become
their chat accounts, named after the user's nickname and with no admin,
owner or bot flag. An email that a stored user already has is a conflict,
never an update: that person gets nothing. A person without an account row
gets a user and no account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.keys import allocate_ids


def provision(
    users: DataFrame,
    slack_users: DataFrame,
    people: DataFrame,
    accounts: DataFrame,
    created_at=None,
) -> dict[str, DataFrame]:
    """New users, new chat accounts and the outcome per person.

    ``people`` must hold one row per email; ``accounts`` may hold several
    rows per email (one account per workspace).
    """
    known = users.where(F.col("email").isNotNull()).select("email", F.lit(True).alias("__known")).distinct()
    judged = people.join(known, "email", "left")
    conflicts = judged.where(F.col("__known").isNotNull()).select("email", "nickname")
    fresh = judged.where(F.col("__known").isNull()).select("email", "nickname")
    new_users = allocate_ids(fresh, users, ["email"], "id")
    stamp = created_at if created_at is not None else F.current_timestamp()
    user_rows = new_users.select(
        "id",
        "nickname",
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        "email",
        F.lit(None).cast("bigint").alias("home_region_id"),
        F.lit("active").alias("status"),
        stamp.cast(users.schema["created_at"].dataType).alias("created_at"),
    )
    linked = accounts.join(new_users.select("email", F.col("id").alias("user_id"), "nickname"), "email", "inner")
    # One row per known workspace: small whatever the number of accounts.
    workspaces = (
        slack_users.where(F.col("workspace_name").isNotNull())
        .groupBy("slack_team_id")
        .agg(F.min("workspace_name").alias("workspace_name"))
    )
    linked = linked.join(workspaces, "slack_team_id", "left")
    new_accounts = allocate_ids(linked, slack_users, ["email", "slack_team_id", "slack_id"], "id").select(
        "id",
        "user_id",
        "slack_id",
        F.col("nickname").alias("user_name"),
        "email",
        F.lit(False).alias("is_admin"),
        F.lit(False).alias("is_owner"),
        F.lit(False).alias("is_bot"),
        "slack_team_id",
        "workspace_name",
    )
    per_person_accounts = new_accounts.groupBy("user_id").agg(F.count(F.lit(1)).alias("accounts"))
    outcome = (
        new_users.select("email", F.col("id").alias("user_id"))
        .join(per_person_accounts, "user_id", "left")
        .select(
            "email",
            "user_id",
            F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
            F.when(F.col("accounts").isNull(), F.lit("created_without_account")).otherwise(F.lit("created")).alias("outcome"),
        )
        .unionByName(
            conflicts.select(
                "email",
                F.lit(None).cast("bigint").alias("user_id"),
                F.lit(0).cast("long").alias("accounts"),
                F.lit("conflict").alias("outcome"),
            )
        )
    )
    return {"users": user_rows, "slack_users": new_accounts, "outcome": outcome}


def link_accounts(slack_users: DataFrame, users: DataFrame) -> DataFrame:
    """The user for each chat account that has an email but no user; bots stay without.

    That is the user with exactly this email (the lowest id, if several have
    it), or a new one, which accounts with equal emails share. It is named
    after the account with the lowest id. Returns ``id`` (the account's),
    ``email``, ``nickname``, ``user_id`` and ``created``.
    """
    lone = slack_users.where(F.col("user_id").isNull() & ~F.col("is_bot") & (F.col("email") != "")).select("id", "email", "user_name")
    per_email = lone.groupBy("email").agg(F.min(F.struct("id", "user_name")).alias("first"))
    known = users.where(F.col("email").isNotNull()).groupBy("email").agg(F.min(F.struct("id", "nickname")).alias("user"))
    matched = per_email.join(known, "email", "left")
    used = users.agg(F.max("id").alias("id")).unionByName(slack_users.agg(F.max("user_id").alias("id")))
    created = allocate_ids(matched.where("user is null").select("email", F.col("first.user_name").alias("nickname")), used, ["email"], "user_id")
    found = matched.where("user is not null").select("email", F.col("user.nickname").alias("nickname"), F.col("user.id").alias("user_id"))
    targets = found.withColumn("created", F.lit(False)).unionByName(created.withColumn("created", F.lit(True)))
    return lone.join(targets, "email").select("id", "email", "nickname", "user_id", "created")
