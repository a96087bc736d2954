"""Prepares the documents table for training a language model.

Each stage works on all documents that the one before has kept. `run` writes
what a stage returns and reads it back for the next one. All stages but the last
keep all columns, whatever their names. A NULL text counts as empty; the quality
rules reject it, as they do every text of fewer than 50 words. Repeated rows are
near duplicates of each other. An empty table gives an empty table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, decontamination, quality, simhash, toxicity
from marketlens.llm.jobs import held_out, table
from marketlens.plans.workspace import checkpoint_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that the quality rules together find more likely bad than good."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that are more likely toxic than not."""
    labels = table(spark, sf_dir, "labels").where(~held_out())
    return toxicity.score_documents(docs, labels, output="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that contain an item of the benchmark, in whatever order."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    encoded = docs.withColumn("ids", byte_bpe.encode(F.col("text")))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").alias("n_tokens"),
        "ids",
        (byte_bpe.decode(F.col("ids")) == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
