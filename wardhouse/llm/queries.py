"""The corpus operators over a folder of tables, each with its usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import (decontamination, exact_dedup, jaccard_join, language, line_frequency, packing, phrases, quality,
                           token_counts, toxicity, warc)
from wardhouse.session import scratch_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.predict_languages(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = scratch_root(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"), "problem")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.predict_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), words=4, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    return quality.predict_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of them."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are too short, too repetitive, or mostly lines that their host repeats everywhere."""
    return line_frequency.judge(_table(spark, folder, "documents"))
