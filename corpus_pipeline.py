"""Cleans a text corpus and packs it for training: STAGES in order, each over all that the one
before it kept. `run` applies them to a folder's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.llm import decontamination, exact_dedup, jaccard_join, packing, toxicity
from wardhouse.llm.common import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of exact copies stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of documents stays that share 80 % of their five-word runs."""
    return jaccard_join.keep_one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of benchmark items are cut out; documents that consist mostly of them go."""
    return decontamination.remove_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written as Parquet and read
    again, so that a lost executor costs no earlier stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
