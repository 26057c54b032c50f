"""Merge requests: validation, mapping DataFrames and chain resolution.

``merge_requests`` holds requests of three kinds. Each kind is checked in a
fixed order of reasons; the first that applies rejects the request. Passing
requests become a mapping DataFrame (old_id, new_id) in which no old id
appears twice and no new id is also an old id, so one join applies every
request at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import is_digits, parse_id, strip
from rollcall.operators.keys import materialize

USER, EVENT_TYPE, ORG = "user", "event_type", "org"


def _of_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("kind") == kind)


def _conflicts(pairs: DataFrame, exclude_same_request: bool) -> DataFrame:
    """Requests whose pairs conflict with the other candidate pairs.

    ``pairs`` is (request_id, old_id, new_id) of requests with no earlier
    reason. A request conflicts when one of its old ids goes to two different
    survivors, or when its survivor is an old id of a (different) request.
    """
    split_old = (
        pairs.groupBy("old_id").agg(F.count_distinct("new_id").alias("__targets")).where(F.col("__targets") > 1)
    )
    by_old = pairs.join(split_old, "old_id", "left_semi").select("request_id")
    olds = pairs.select(F.col("request_id").alias("__other"), F.col("old_id").alias("new_id"))
    chained = pairs.join(olds, "new_id", "inner")
    if exclude_same_request:
        chained = chained.where(F.col("__other") != F.col("request_id"))
    return by_old.unionByName(chained.select("request_id")).distinct()


def _finish(requests: DataFrame, first_reason, pairs: DataFrame, exclude_same_request: bool = False) -> DataFrame:
    """(request_id, reason) from a per-request reason and the conflict rule."""
    judged = requests.select("request_id", first_reason.alias("reason"))
    candidates = pairs.join(judged.where(F.col("reason").isNull()).select("request_id"), "request_id", "left_semi")
    conflict = _conflicts(candidates, exclude_same_request).withColumn("__conflict", F.lit(True))
    out = judged.join(conflict, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("reason"), F.when(F.col("__conflict"), F.lit("conflict"))).alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())


# -- users -------------------------------------------------------------------


def user_request_parts(requests: DataFrame, users: DataFrame, hold: Callable[[DataFrame], DataFrame] = materialize) -> tuple[DataFrame, DataFrame]:
    """Per user request: its checks; and its (request_id, old_id, new_id) pairs.

    The old list is split on ',' without trimming; emails match exactly.
    """
    req = _of_kind(requests, USER).select("request_id", "old_value", "new_value")
    elems = req.select("request_id", F.explode(F.split("old_value", ",", -1)).alias("email"))
    # Only the users that requests name, so that few are broadcast.
    named = elems.select("email").unionByName(req.select(F.col("new_value").alias("email"))).distinct()
    by_email = users.select("email", "id").join(named, "email", "left_semi")
    matched = elems.join(by_email, "email", "left")
    survivor = req.join(by_email.select(F.col("email").alias("new_value"), F.col("id").alias("new_id")), "new_value", "left")
    olds = matched.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_elems"),
        F.count_distinct("id").alias("n_users"),
    )
    checks = survivor.join(olds, "request_id", "left")
    pairs = matched.join(survivor.select("request_id", "new_id"), "request_id").select(
        "request_id", F.col("id").alias("old_id"), "new_id"
    )
    self_merge = pairs.where(F.col("old_id") == F.col("new_id")).select("request_id").distinct().withColumn("__self", F.lit(True))
    checks = checks.join(self_merge, "request_id", "left")
    # Both are as small as the requests; held, so that the checks and the
    # conflict rule do not each rescan users.
    return hold(checks), hold(pairs)


def _user_first_reason():
    return (
        F.when(F.col("old_value") == "", F.lit("empty_list"))
        .when(F.col("n_elems") != F.col("n_users"), F.lit("unresolved_old"))
        .when(F.col("new_id").isNull(), F.lit("unknown_survivor"))
        .when(F.col("__self").isNotNull(), F.lit("self_merge"))
    )


def user_request_errors(requests: DataFrame, users: DataFrame, hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    checks, pairs = user_request_parts(requests, users, hold)
    return _finish(checks, _user_first_reason(), pairs, exclude_same_request=True)


def user_merge_map(requests: DataFrame, users: DataFrame, hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """(old_id, new_id) of every passing user request, each pair once."""
    checks, pairs = user_request_parts(requests, users, hold)
    errors = _finish(checks, _user_first_reason(), pairs, exclude_same_request=True)
    return pairs.join(errors, "request_id", "left_anti").select("old_id", "new_id").distinct()


# -- event types ---------------------------------------------------------------


def _type_parts(requests: DataFrame, event_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    req = _of_kind(requests, EVENT_TYPE).select(
        "request_id",
        "old_value",
        "new_value",
        F.when(is_digits("old_value"), F.col("old_value").try_cast("bigint")).alias("old_id"),
        F.when(is_digits("new_value"), F.col("new_value").try_cast("bigint")).alias("new_id"),
    )
    per_id = event_types.groupBy("id").agg(F.count(F.lit(1)).alias("__n"))
    checks = (
        req.join(per_id.select(F.col("id").alias("old_id"), F.col("__n").alias("n_old")), "old_id", "left")
        .join(per_id.select(F.col("id").alias("new_id"), F.col("__n").alias("n_new")), "new_id", "left")
    )
    return checks, req.select("request_id", "old_id", "new_id")


def _type_first_reason():
    return (
        F.when(~is_digits("old_value") | ~is_digits("new_value"), F.lit("not_digits"))
        .when(F.col("old_id") == F.col("new_id"), F.lit("same_type"))
        .when(
            (F.coalesce(F.col("n_old"), F.lit(0)) != 1) | (F.coalesce(F.col("n_new"), F.lit(0)) != 1),
            F.lit("unknown_type"),
        )
    )


def event_type_request_errors(requests: DataFrame, event_types: DataFrame) -> DataFrame:
    checks, pairs = _type_parts(requests, event_types)
    return _finish(checks, _type_first_reason(), pairs)


def event_type_merge_map(requests: DataFrame, event_types: DataFrame) -> DataFrame:
    checks, pairs = _type_parts(requests, event_types)
    errors = _finish(checks, _type_first_reason(), pairs)
    return pairs.join(errors, "request_id", "left_anti").select("old_id", "new_id").distinct()


# -- orgs --------------------------------------------------------------------


def _org_parts(requests: DataFrame, orgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    req = _of_kind(requests, ORG).select(
        "request_id",
        "old_value",
        "new_value",
        parse_id("old_value").alias("old_id"),
        parse_id("new_value").alias("new_id"),
    )
    ids = orgs.select("id").distinct()
    checks = (
        req.join(ids.select(F.col("id").alias("old_id"), F.lit(True).alias("old_known")), "old_id", "left")
        .join(ids.select(F.col("id").alias("new_id"), F.lit(True).alias("new_known")), "new_id", "left")
    )
    return checks, req.select("request_id", "old_id", "new_id")


def _org_first_reason():
    return (
        F.when(~is_digits(strip("old_value")) | ~is_digits(strip("new_value")), F.lit("not_integer"))
        .when(F.col("old_known").isNull(), F.lit("old_unknown"))
        .when(F.col("new_known").isNull(), F.lit("new_unknown"))
        .when(F.col("old_id") == F.col("new_id"), F.lit("same_org"))
    )


def org_request_errors(requests: DataFrame, orgs: DataFrame) -> DataFrame:
    checks, pairs = _org_parts(requests, orgs)
    return _finish(checks, _org_first_reason(), pairs)


def org_merge_map(requests: DataFrame, orgs: DataFrame) -> DataFrame:
    checks, pairs = _org_parts(requests, orgs)
    errors = _finish(checks, _org_first_reason(), pairs)
    return pairs.join(errors, "request_id", "left_anti").select("old_id", "new_id").distinct()


# -- chains ------------------------------------------------------------------


def chain_edges(requests: DataFrame, users: DataFrame, event_types: DataFrame, orgs: DataFrame) -> DataFrame:
    """(merge_kind, old_id, new_id) edges of requests passing all but 'conflict'.

    An old id sent to two different survivors keeps no edge.
    """
    parts = []
    for kind, (checks, pairs), reason in [
        (USER, user_request_parts(requests, users), _user_first_reason()),
        (EVENT_TYPE, _type_parts(requests, event_types), _type_first_reason()),
        (ORG, _org_parts(requests, orgs), _org_first_reason()),
    ]:
        ok = checks.where(reason.isNull()).select("request_id")
        edges = pairs.join(ok, "request_id", "left_semi").select(F.lit(kind).alias("merge_kind"), "old_id", "new_id")
        parts.append(edges.distinct())
    edges = parts[0].unionByName(parts[1]).unionByName(parts[2])
    single = edges.groupBy("merge_kind", "old_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == 1)
    return edges.join(single.select("merge_kind", "old_id"), ["merge_kind", "old_id"], "left_semi")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow edges to the final survivor by pointer doubling.

    Each round joins every unfinished pointer with the pointer at its target,
    doubling the distance covered, so a chain of length L resolves in about
    log2(L) joins. Ids on or leading into a cycle get NULL final_id and hops.
    """
    key = ["merge_kind"]
    edges = materialize(edges)
    state = edges.select(*key, "old_id", F.col("new_id").alias("to"), F.lit(1).cast("long").alias("hops"))
    heads = edges.select(*key, F.col("old_id").alias("to"), F.lit(False).alias("__has_next"))
    state = state.join(heads, [*key, "to"], "left").select(
        *key, "old_id", "to", "hops", F.col("__has_next").isNull().alias("done")
    )
    n_edges = edges.count()
    covered = 1
    while covered <= n_edges:
        if state.where(~F.col("done")).isEmpty():
            break
        nxt = state.select(
            *key,
            F.col("old_id").alias("to"),
            F.col("to").alias("n_to"),
            F.col("hops").alias("n_hops"),
            F.col("done").alias("n_done"),
        )
        state = state.join(nxt, [*key, "to"], "left").select(
            *key,
            "old_id",
            F.when(F.col("done"), F.col("to")).otherwise(F.col("n_to")).alias("to"),
            F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("n_hops")).alias("hops"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.col("n_done")).alias("done"),
        )
        covered *= 2
        # One row per edge: materialise each round so lineage stays short.
        state = materialize(state)
    return state.select(
        *key,
        "old_id",
        F.when(F.col("done"), F.col("to")).alias("final_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )
