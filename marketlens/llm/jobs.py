"""The operators of this subpackage applied to the tables of a folder.

Each job takes a session and the folder that holds `documents.parquet`,
`pages.parquet` and the other text tables, reads them whole and returns one row
per input row or conversation, with checksums in place of long texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_bpe,
    chat,
    decontamination,
    licenses,
    main_text,
    merkle,
    quality,
    simhash,
    token_counts,
    toxicity,
    url_filters,
    warc,
)
from marketlens.llm.components import materialized
from marketlens.plans.workspace import checkpoint_root

#: Which hosts and parts of hosts the corpus takes pages from: host, path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def conversation_checksums(conversations: DataFrame) -> DataFrame:
    """Formats conversations stored as (conv_id, turn, role, text) and reads them back."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    record = F.to_json(F.struct(role.alias("role"), text.alias("text")))
    return chat.read_back(chat.format_conversations(conversations.select("conv_id", "turn", record.alias("record"))))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives, a new folder each time, and reads them back."""
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, folder, "pages"), path)
    pages = warc.archived_pages(warc.read_archives(spark, path))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity, with a fifth of them held out from learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    scored = toxicity.score_documents(documents, labels.where(~held_out()))
    scored = scored.select("doc_id", held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document by byte-level BPE and decodes it again."""
    ranks = byte_bpe.default_ranks_path()
    encoded = table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_report(licenses.find_licenses(table(spark, folder, "documents")))


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Token counts of every document, and whether it exceeds a model's context of `limit` tokens."""
    counted = table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.n_tokens(F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    documents = table(spark, folder, "documents")
    counted = materialized(documents.select("doc_id", quality.statistics(F.col("text")).alias("counts")))
    odds = quality.fit_votes(counted)
    counts = F.col("counts")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counted.select(
        "doc_id",
        *(counts[name].alias(name) for name in names),
        quality.base_failed(counts).alias("base_failed"),
        quality.is_kept(counts, odds).alias("kept"),
        quality.good_probability(counts, odds).alias("probability"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_proofs(documents: DataFrame) -> DataFrame:
    """Checks documents against the Merkle tree over their former texts, with a digest of each proof."""
    return merkle.verify_documents(documents).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the address of every page by `URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
