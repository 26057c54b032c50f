"""Each operator bound to a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.decontaminate import find_passages
from rollcall.llm.embedding_links import embedding_links
from rollcall.llm.main_text import extract
from rollcall.llm.mixing import mix
from rollcall.llm.manifest import with_proofs
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.packing import packed_sequences
from rollcall.llm.quality import held_out, train, with_scores
from rollcall.llm.repeated_passages import without_repeats
from rollcall.llm.token_files import read_tokens, write_tokens
from rollcall.llm.whitening import whiten
from rollcall.session import new_work_dir

WORD_VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
#: Documents with a lower score count as of low quality.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality; a fifth of the labels stays unseen."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = train(documents, _table(spark, folder, "labels").where(~held_out()))
    return with_scores(documents, model).select("doc.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, and how many others it is linked with."""
    return near_duplicates(_table(spark, folder, "documents"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors that point almost the same way, and the one to keep of each group."""
    return embedding_links(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages, with a checksum of the rest."""
    found = without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "row.doc_id", (F.length("kept") + size).alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(documents, _table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the written token files, with a checksum of its ids."""
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    write_tokens(_table(spark, folder, "documents"), path, WORD_VOCABULARY, end_id=2)
    return read_tokens(spark, path, with_ids=False).drop("ids")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the eight strongest directions of all, at unit variance."""
    return whiten(_table(spark, folder, "embeddings"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of at most 1,024 tokens, with a checksum of its ids."""
    packed = packed_sequences(_table(spark, folder, "documents"), BYTE_VOCABULARY)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step"
    )


def document_proofs(documents: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """The manifest's digests for each document, with one digest for all siblings in its proof."""
    proven = with_proofs(documents, received)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.withColumn("proof_sha256", F.sha2(siblings.cast("binary"), 256)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
