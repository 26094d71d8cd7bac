"""Checks of a stored warehouse: rows held, the mart against its facts, and every gold table
against what the raw extracts give. They only read the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.temporal import as_date, date_range
from wardhouse.plans import gold
from wardhouse.sources.tables import Sources
from wardhouse.sources.warehouse import Warehouse

DATED = ["fact_encounter", "fact_procedure", "daily_encounter"]
DIMENSIONS = ["dim_patient", "dim_payer"]


def spine(spark: SparkSession, names: Sequence[str], start, end) -> DataFrame:
    """Every table and date, so that dates without rows are reported too."""
    return spark.createDataFrame([(n, d) for n in names for d in date_range(start, end)], "table_name string, date date")


def rows_held(wh: Warehouse, start, end) -> DataFrame:
    """Rows that the facts and the mart hold for each date, zeros included."""
    days, counts = date_range(start, end), None
    for name in DATED:
        held = wh.table(name).read(days).groupBy("date").agg(F.count(F.lit(1)).alias("row_count")).withColumn(
            "table_name", F.lit(name))
        counts = held if counts is None else counts.unionByName(held)
    return spine(wh.spark, DATED, start, end).join(counts, ["table_name", "date"], "left").select(
        "table_name", "date", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def reconcile_mart(wh: Warehouse, start, end) -> DataFrame:
    """Per date: encounters, claims and same-day procedures counted from the facts and from
    the mart, and whether all three agree."""
    days = date_range(start, end)
    encounters, procedures, daily = (wh.table(n).read(days) for n in DATED)
    same_day = procedures.join(encounters.select("date", "encounter_id"), ["date", "encounter_id"], "left_semi")
    parts = [
        encounters.groupBy("date").agg(F.count(F.lit(1)).alias("fact_encounters"), F.sum("claim_amount").alias("fact_claim")),
        same_day.groupBy("date").agg(F.count(F.lit(1)).alias("fact_procedures")),
        daily.groupBy("date").agg(F.sum("total_encounter_num").alias("mart_encounters"),
                                  F.sum("total_claim_amount").alias("mart_claim"),
                                  F.sum("total_procedure_num").alias("mart_procedures")),
    ]
    out = wh.spark.createDataFrame([(d,) for d in days], "date date")
    for part in parts:
        out = out.join(part, "date", "left")
    kinds = {"fact_encounters": "long", "mart_encounters": "long", "fact_claim": "decimal(18,2)",
             "mart_claim": "decimal(18,2)", "fact_procedures": "long", "mart_procedures": "long"}
    out = out.select("date", *(F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()))
    return out.withColumn("matches", (F.col("fact_encounters") == F.col("mart_encounters"))
                          & (F.col("fact_claim") == F.col("mart_claim"))
                          & (F.col("fact_procedures") == F.col("mart_procedures")))


def row_differences(expected: DataFrame, stored: DataFrame, date_col: str) -> DataFrame:
    """Per date: expected and stored rows, and how many of each have no equal on the other side.

    Rows are compared in all columns, NULL equal to NULL; a row stored twice matches once. Only
    their 128-bit fingerprints are brought together."""
    sides = [df.select(*expected.columns, F.lit(e).alias("_expected"), F.lit(s).alias("_stored"))
             for df, e, s in ((expected, 1, 0), (stored, 0, 1))]
    columns = expected.columns
    # Hashes skip NULLs, so which columns are NULL counts too.
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    rows = sides[0].unionByName(sides[1]).groupBy(
        F.col(date_col).alias("date"), F.xxhash64(nulls, *columns).alias("_a"), F.xxhash64(*reversed(columns), nulls).alias("_b")).agg(
        F.sum("_expected").alias("_expected"), F.sum("_stored").alias("_stored"))
    surplus = F.col("_expected") - F.col("_stored")
    return rows.groupBy("date").agg(
        F.sum("_expected").alias("expected_rows"), F.sum("_stored").alias("stored_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-surplus, F.lit(0))).alias("extra_rows"))


def audit_warehouse(wh: Warehouse, src: Sources, start, end) -> DataFrame:
    """Every gold table and date of [start, end], the dates loaded so far: rows that are missing,
    extra or altered against a fresh computation from the raw extracts. Dimension versions are
    dated by their start, and taken from the latest stored state."""
    fresh = gold.build_gold(src, start, end)
    for facts in (fresh.fact_encounter, fresh.fact_procedure):  # the mart is made from them too
        facts.persist()
    found = None
    for name in DATED + DIMENSIONS:
        table = wh.table(name)
        if name in DATED:
            stored, date_col = table.read(date_range(start, end)), "date"
        else:
            stored, date_col = table.read([d for d in table.committed_dates() if d <= as_date(end)][-1:]), "start_date"
        part = row_differences(getattr(fresh, name), stored, date_col).withColumn("table_name", F.lit(name))
        found = part if found is None else found.unionByName(part)
    counts = ["expected_rows", "stored_rows", "missing_rows", "extra_rows"]
    out = spine(wh.spark, DATED + DIMENSIONS, start, end).join(found, ["table_name", "date"], "left").fillna(0, counts)
    return out.select("table_name", "date", *counts, (F.col("missing_rows") + F.col("extra_rows") == 0).alias("matches"))
