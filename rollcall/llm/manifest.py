"""A dataset's fingerprint, with a proof for each document that it belongs to it.

The documents of a source are the leaves of a hash tree, and the sources'
roots those of a last one. A tree is cut into aligned blocks. A task appends
the nodes of one block and keeps their witnesses as they grow
(``rollcall.llm.open_tree``); the roots of blocks are appended in the same way,
level by level. What they learn on the way up then extends the witnesses of
the blocks below. However many documents a source has, a task holds one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.open_tree import FANOUT, OpenTree
from rollcall.operators.keys import dense_number, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
WITNESS_SQL = "array<struct<left: string, right: string>>"


def row_digest(fields: Sequence[str | Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that none runs into the next."""

    def marked(field: str | Column) -> Column:
        value = (F.col(f"`{field}`") if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(marked, fields)).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]).cast("binary"), 256))


def _appended(nodes: pa.Table) -> tuple[pa.Table, OpenTree, list, object]:
    nodes = nodes.sort_by("place")
    tree = OpenTree()
    members = [tree.append(d) for d in nodes["digest"].to_pylist()]
    return nodes, tree, members, tree.close(BLOCK_LEVELS if nodes["nodes"][0].as_py() > BLOCK else None)


def _close(nodes: pa.Table) -> pa.Table:
    nodes, _, _, root = _appended(nodes)
    first = nodes.slice(0, 1)
    return pa.table({
        "tree": first["tree"], "place": pa.array([first["place"][0].as_py() // BLOCK]), "nodes": pa.array([-(-first["nodes"][0].as_py() // BLOCK)]), "digest": [root.digest],
    })


def _extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes with their witnesses up to the root of all."""
    nodes, _, members, _ = _appended(nodes)
    higher = [(s["left"], s["right"]) for s in above["proof"][0].as_py()]
    witnesses = [m.witness() + higher for m in members]
    ends = [0]
    for w in witnesses:
        ends.append(ends[-1] + len(w))
    sides = [pa.array([s[i] for w in witnesses for s in w], pa.string()) for i in (0, 1)]
    proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, fields=list(WITNESS.value_type)))
    out = nodes.drop_columns(["nodes", "block"]).append_column("proof", proof)
    return out.append_column("subroot", pa.array([above["subroot"][0].as_py()] * len(nodes), pa.string()))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK).cast("long"))


def _grown(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The nodes of all trees: ``leaves``, the roots of their blocks, and so on up to one root for each tree."""
    levels = [leaves]
    while most > 1 or len(levels) == 1:
        roots = _in_blocks(levels[-1].select("tree", "place", "nodes", "digest")).groupBy("tree", "block").applyInArrow(_close, "tree long, place long, nodes long, digest string")
        levels.append(materialize(roots))
        most = -(-most // BLOCK)
    return levels


def _proven(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with witnesses; ``roots`` has those of the trees' roots."""
    for nodes in levels[-2::-1]:
        above = roots.select("tree", F.col("place").alias("block"), "proof", "subroot")
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "nodes")
        roots = _in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_extend, f"{kept}, proof {WITNESS_SQL}, subroot string")
    return roots


def with_proofs(documents: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Proofs that ``documents`` (``doc_id``, ``source`` and the other ``fields``) belong to one dataset.

    Returns per document ``doc_id``, ``leaf`` (its digest), ``subroot`` (that
    of its source), ``root`` (that of the dataset), ``proof`` (the siblings to
    the left and right of each level), ``folded_root`` (where leaf and proof
    lead) and ``verified`` (whether that is the root). With ``received``, a
    column by field, the folded leaf takes these values instead: a copy of the
    documents is checked against the manifest.

    Documents stand in the order of source and ``doc_id``, nulls first and as a
    source of their own; rows with the same ``doc_id`` stand in the order of
    their digests. Other columns are not read. No documents have no root.
    """
    received = received or {}
    leaves = documents.select(
        F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(fields).alias("digest"),
        row_digest([received.get(f, f) for f in fields]).alias("received"),
    )
    # A tree goes by the number of its first leaf among all.
    placed = dense_number(leaves, ["source", "doc_id", "digest"], "_at", start=0)
    sources = materialize(placed.groupBy("source").agg(F.min("_at").alias("tree"), F.count(F.lit(1)).alias("nodes")))
    count, most = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("nodes"), F.lit(0))).first()
    own = placed.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    levels = _grown(own.select("tree", (F.col("_at") - F.col("tree")).alias("place"), "nodes", "digest", "doc_id", "received"), most)

    subroots = dense_number(levels[-1].select(F.col("tree").alias("source_tree"), "digest"), ["source_tree"], "place", start=0)
    top = _grown(subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(count).cast("long").alias("nodes"), "digest", "source_tree"), count)
    root = top[-1].select("digest").first()
    proven = _proven(top, top[-1].select("tree", "place", F.expr(f"cast(array() as {WITNESS_SQL})").alias("proof"), F.lit("").alias("subroot")))
    found = _proven(levels, proven.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot")))
    out = found.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "proof", folded(F.col("received"), F.col("proof")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
