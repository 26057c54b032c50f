"""A training corpus from raw documents, stage by stage.

Low-quality documents go, then near copies, then passages of evaluation sets.
What is left is mixed by source and written as token ids. Each stage takes the
documents that its predecessor kept; its result is written and read again, so
a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.decontaminate import remove_passages
from rollcall.llm.mixing import mixed_documents
from rollcall.llm.near_duplicates import without_near_duplicates
from rollcall.llm.quality import held_out, train, with_scores
from rollcall.llm.queries import LEAST_QUALITY, WORD_VOCABULARY
from rollcall.llm.token_files import read_tokens, write_tokens
from rollcall.session import new_work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a text that was cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on ``labels`` does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train(docs.select("doc_id", "text"), labels.where(~held_out()))
    return with_scores(docs, model).where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages they share with ``benchmark``."""
    return _recounted(remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the proportions wanted; one that is taken twice has two rows."""
    return _recounted(mixed_documents(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token files' table of contents: place, length and checksum of each document."""
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    write_tokens(docs, path, WORD_VOCABULARY, end_id=2)
    return read_tokens(spark, path, with_ids=False).drop("ids")


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes ``documents`` through all stages and returns the last one's result."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
