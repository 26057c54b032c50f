"""A mix of text sources in given proportions.

Every source is a row of blocks of equally many words. Blocks are given to
sources by highest quotients (Sainte-Laguë), so that the mix has the wanted
size and no source is off by more than about a block. Each shard of a source
gets a whole number of blocks to take, and takes a run of blocks that starts at
a seeded place. Documents lie in seeded order, so runs are random documents,
most of them whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARD_BLOCKS = 1024
#: Documents of a source that are put in order together.
BUCKET_DOCUMENTS = 4000


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` times all sizes. A target stops at ``most`` times its
    source's size, and the others share the excess by weight.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size")).withColumn("total", share * F.sum("source_size").over(every))
    # By rising level at which a source is full: it is full if all later
    # ones at its level still leave something over.
    by_level = every.orderBy(F.col("cap") / F.col("weight"), "source")
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)) + F.col("cap") / F.col("weight") * F.sum("weight").over(later) <= F.col("total")
    rows = rows.withColumn("full", full)
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every)
    level = left / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    return rows.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * level))).drop("weight", "cap", "total", "full")


def apportion(sources: DataFrame, block_words: int) -> DataFrame:
    """Adds ``quota``, the blocks each source gets by Sainte-Laguë, from ``target``.

    Rounding ``target / block_words`` gives all quotients above a level. The
    few blocks still missing go to the next quotients, or those too many are
    taken from the last ones.
    """
    every = Window.partitionBy(F.lit(0))
    rows = sources.withColumn("sure", F.floor(F.col("target") / block_words + 0.5))
    rows = rows.withColumn("missing", (F.round(F.sum("target").over(every) / block_words) - F.sum("sure").over(every)).cast("long"))
    more = F.col("missing") > 0
    seat = F.when(more, F.col("sure") + F.col("i") - 1).otherwise(F.col("sure") - F.col("i"))
    steps = F.when(F.col("missing") != 0, F.sequence(F.lit(1), F.abs("missing"))).otherwise(F.array().cast("array<long>"))
    offers = rows.select("source", "missing", "target", "sure", F.explode(steps).alias("i")).where((seat >= 0) & (F.col("target") > 0))
    quotient = F.col("target") / (2 * seat + 1)
    chosen = F.row_number().over(every.orderBy(F.when(more, -quotient).otherwise(quotient), "source")) <= F.abs("missing")
    changes = offers.withColumn("chosen", chosen).where("chosen").groupBy("source").agg(F.sum(F.signum("missing")).cast("long").alias("change"))
    return rows.join(changes.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", (F.col("sure") + F.coalesce("change", F.lit(0))).alias("quota")
    )


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2, block_words: int = 64, seed: int = 1) -> DataFrame:
    """What a mix takes of each document of ``documents`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``parts``: its blocks
    as (``first_word``, ``end_word``, ``times``), times from 0 to ``most``.
    A null or empty text has no words and no parts. Null is a source of its
    own. Repeated rows count each; reruns give the same result.
    """
    sizes = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    n_buckets = max(1, sizes.count() // BUCKET_DOCUMENTS)
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = sizes.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(n_buckets)))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = apportion(source_targets(sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, float(most)), block_words)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
    buckets = sums.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), "bucket_start", "source_size", "target", "quota"
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = placed.join(buckets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    rows = rows.withColumn("start", F.col("bucket_start") + F.col("inside")).withColumn("blocks", F.ceil(F.col("source_size") / block_words))

    def part(block: Column) -> Column:
        first = F.greatest(block * block_words - F.col("start"), F.lit(0))
        end = F.least((block + 1) * block_words - F.col("start"), F.col("size"))
        return F.struct(first.alias("first_word"), end.alias("end_word"), _times(block, most, seed).alias("times"))

    covered = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))
    rows = rows.withColumn("parts", F.when(F.col("size") > 0, F.transform(covered, part)).otherwise(F.expr("cast(array() as array<struct<first_word: long, end_word: long, times: long>>)")))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + (p["end_word"] - p["first_word"]) * p["times"])
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "parts")


def _times(block: Column, most: int, seed: int) -> Column:
    """How often a block of its source is taken."""
    shard = F.floor(block / SHARD_BLOCKS)
    first, blocks = shard * SHARD_BLOCKS, F.col("blocks")
    end = F.least(first + SHARD_BLOCKS, blocks)
    # Rounded running totals: the shards' quotas add up to the source's.
    until = lambda n: F.floor(n * (F.col("quota") / blocks) + 0.5)
    quota = F.least(until(end) - until(first), most * (end - first))
    place = F.pmod(block - first + F.pmod(F.xxhash64(F.lit(seed), "source", shard), F.lit(SHARD_BLOCKS)), end - first)
    return F.floor(quota / (end - first)) + F.when(place < F.pmod(quota, end - first), 1).otherwise(0)


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix as documents: a row for each time that some of a document is taken.

    Has the columns of ``documents``, whatever their names. A text that is not
    taken whole keeps the white space between the words that are; texts without
    words are never taken. Rows with the same or no ``doc_id`` are documents of
    their own; those alike in source and length too are taken alike.
    """
    taken = mix(documents, **settings).where("taken > 0").groupBy("doc_id", "source", "size").agg(F.min("parts").alias("parts"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    held = documents.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.col("source").alias("_source"), size.alias("_size"))
    rows = held.join(taken, F.col("_id").eqNullSafe(F.col("doc_id")) & F.col("_source").eqNullSafe(F.col("source")) & (F.col("_size") == F.col("size")))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.array_max(F.transform("parts", lambda p: p["times"])))))
    rows = rows.withColumn("parts", F.filter("parts", lambda p: p["times"] >= F.col("copy")))
    kept = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"])
    words = F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    some = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(words, (p["first_word"] + 1).cast("int"), (p["end_word"] - p["first_word"]).cast("int")))), "")
    text = F.when(kept == F.col("size"), F.col("doc.text")).otherwise(some)
    return rows.select(*((text if c == "text" else F.col("doc").getField(c)).alias(c) for c in documents.columns))
