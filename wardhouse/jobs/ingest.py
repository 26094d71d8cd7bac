"""Raw CSV delivery ingestion: parsed rows and the quarantine of rejected lines, written
side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse import schemas
from wardhouse.session import scratch_root
from wardhouse.sources import csv_lines
from wardhouse.sources.tables import read_table
from wardhouse.sources.warehouse import SnapshotTable

PARSED = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
                      + list(schemas.struct(*schemas.ENCOUNTER_CSV_FIELDS).fields))
QUARANTINE = schemas.struct(("file_name", schemas.S), ("line_no", schemas.L), ("line", schemas.S),
                            ("reason", schemas.S))


def land_deliveries(lines: DataFrame, root: str, version: int = 1) -> tuple[SnapshotTable, SnapshotTable]:
    """Validate delivery lines once and write the parsed rows and the quarantine next to
    each other, as version `version` of both tables; rerunning a version replaces it."""
    spark = lines.sparkSession
    parsed = SnapshotTable(spark, f"{root}/encounters_parsed", PARSED)
    quarantine = SnapshotTable(spark, f"{root}/encounters_quarantine", QUARANTINE)
    validated = csv_lines.validate(lines).persist()
    parsed.write(csv_lines.parsed(validated), version)
    quarantine.write(csv_lines.quarantined(validated), version)
    validated.unpersist()
    return parsed, quarantine


def _landed(spark: SparkSession, folder: str) -> tuple[SnapshotTable, SnapshotTable]:
    return land_deliveries(read_table(spark, folder, "encounter_files"), scratch_root(spark, "deliveries"))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid data line of the encounter deliveries, typed with the encounter schema."""
    return _landed(spark, folder)[0].read()


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty data line the parser rejects, with the first failing check."""
    return _landed(spark, folder)[1].read()


def delivery_summary(lines: DataFrame) -> DataFrame:
    """One row per delivery file: its lines after the header, how many were empty, parsed or
    rejected for which reason, and how many repeat an earlier line of the file."""
    data = F.col("line_no") != 1
    read = lines.groupBy("file_name").agg(
        F.count_if(data).alias("lines_read"), F.count_if(data & (F.col("line") == "")).alias("empty_lines"))
    # Equal lines of a file parse alike, so they are counted before they are summed.
    texts = csv_lines.validate(lines).groupBy("file_name", "line", "reason").agg(F.count(F.lit(1)).alias("n"))

    def total(condition, name):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    reasons = (csv_lines.FIELD_COUNT, csv_lines.BAD_TIMESTAMP, csv_lines.BAD_NUMBER)
    parts = texts.groupBy("file_name").agg(
        total(F.col("reason").isNull(), "parsed_lines"), *(total(F.col("reason") == r, f"{r}_lines") for r in reasons),
        F.sum(F.col("n") - 1).alias("repeated_lines"))
    counts = [c for c in parts.columns if c != "file_name"]
    return read.join(parts, "file_name", "left").fillna(0, counts).withColumn(
        "repeated_share", F.when(F.col("lines_read") > 0, F.col("repeated_lines") / F.col("lines_read")))


def csv_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How each CSV delivery file fared."""
    return delivery_summary(read_table(spark, folder, "encounter_files"))
