"""Data-quality jobs: rerun guards, required-column and key checks, reconciliation and
snapshot diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import schemas
from wardhouse.functions.temporal import as_date, date_range, day_of, in_days
from wardhouse.functions import text
from wardhouse.jobs.loads import new_warehouse
from wardhouse.jobs.window import RUN_DATE, RUN_END, RUN_START
from wardhouse.operators.checks import null_counts_by
from wardhouse.plans import audit, dims, facts, loads
from wardhouse.plans.silver import silver_encounters, silver_procedures
from wardhouse.sources.tables import Sources, read_table
from wardhouse.sources.warehouse import Warehouse
from wardhouse.jobs import sqltext


def loaded_warehouse(spark: SparkSession, folder: str, start, end) -> Warehouse:
    """A fresh warehouse loaded for every date of [start, end]."""
    wh = new_warehouse(spark, "checked")
    loads.backfill_range(wh, Sources.read(spark, folder), start, end)
    return wh


def guard_day_loaded(spark: SparkSession, folder: str, loaded_through=RUN_DATE, run_date=RUN_DATE) -> DataFrame:
    """For a warehouse loaded through `loaded_through`: may each fact and the mart be
    loaded for `run_date`? Refused when the date already holds rows."""
    wh = loaded_warehouse(spark, folder, RUN_START, loaded_through)
    return audit.rows_held(wh, run_date, run_date).select(
        "table_name", F.col("date").alias("run_date"), F.col("row_count").alias("rows_on_day"),
        (F.col("row_count") == 0).alias("allowed"))


def count_on_day(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Rows per gold table and date after the backfill, zeros included."""
    return audit.rows_held(loaded_warehouse(spark, folder, start, end), start, end)


def check_not_null(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """NULL counts per required gold column and run date, over the rows each daily load
    would insert before quarantine."""
    src = Sources.read(spark, folder)
    pat_rows = dims.silver_snapshots(src.patients, dims.PATIENT, start, end).distinct()
    pat = null_counts_by(pat_rows.withColumnRenamed("load_date", "run_date"), schemas.REQUIRED["dim_patient"],
                         "dim_patient", "run_date")
    dp = dims.known_between(src.patients, dims.PATIENT, start, end)
    dy = dims.known_between(src.payers, dims.PAYER, start, end)
    enc = facts.encounter_fact_rows(facts.encounter_candidates(src.encounters, start, end), dp, dy, start, end)
    enc_n = null_counts_by(enc.withColumnRenamed("date", "run_date"), schemas.REQUIRED["fact_encounter"],
                           "fact_encounter", "run_date")
    proc = facts.procedure_fact_rows(facts.procedure_candidates(src.procedures, start, end), dp, start, end)
    proc_n = null_counts_by(proc.withColumnRenamed("date", "run_date"), schemas.REQUIRED["fact_procedure"],
                            "fact_procedure", "run_date")
    counts = pat.unionByName(enc_n).unionByName(proc_n)
    spine_rows = [(t, c, d) for t in ("dim_patient", "fact_encounter", "fact_procedure")
                  for c in schemas.REQUIRED[t] for d in date_range(start, end)]
    spine = spark.createDataFrame(spine_rows, "table_name string, column_name string, run_date date")
    return spine.join(counts, ["table_name", "column_name", "run_date"], "left").select(
        "table_name", "column_name", "run_date", F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count")
    )


def check_unique_key(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Fact keys held by two or more different candidate rows on any dates of the range."""
    enc = silver_encounters(read_table(spark, folder, "encounters")).where(in_days("stop_time", start, end)).distinct()
    proc = silver_procedures(read_table(spark, folder, "procedures")).where(in_days("stop_time", start, end)).distinct()

    def repeats(rows: DataFrame, name: str, keys: list[str]) -> DataFrame:
        agg = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(day_of("stop_time")).alias("first_date"),
            F.max(day_of("stop_time")).alias("last_date"),
        ).where(F.col("occurrences") >= 2)
        code = F.col("code") if "code" in keys else F.lit(None).cast("string")
        return agg.select(F.lit(name).alias("table_name"), "encounter_id", code.alias("code"),
                          F.col("occurrences").cast("long"), "first_date", "last_date")

    return repeats(enc, "fact_encounter", ["encounter_id"]).unionByName(
        repeats(proc, "fact_procedure", ["encounter_id", "code"]))


def mart_reconciliation(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Per date of the backfill: encounters, claims and same-day procedures counted from
    the stored facts and from the stored mart, and whether all three agree."""
    return audit.reconcile_mart(loaded_warehouse(spark, folder, start, end), start, end)


def _snapshots(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    return [("patients", read_table(spark, folder, "patients")), ("payers", read_table(spark, folder, "payers"))]


def snapshot_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids occurring more than once in a daily snapshot, with how many distinct rows they have."""
    out = None
    for name, df in _snapshots(spark, folder):
        rows = df.groupBy("extract_date", "id").agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
        ).where(F.col("total_rows") >= 2)
        rows = rows.select(F.lit(name).alias("table_name"), "extract_date", "id",
                           F.col("total_rows").cast("long"), F.col("distinct_rows").cast("long"))
        out = rows if out is None else out.unionByName(rows)
    return out


def snapshot_missing_keys(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Ids that enter (added) or leave (dropped) a snapshot from one date to the next."""
    first = as_date(start) + dt.timedelta(days=1)
    out = None
    for name, df in _snapshots(spark, folder):
        ids = df.select("extract_date", "id").distinct()
        today = ids.select(F.col("extract_date").alias("d"), "id", F.lit(True).alias("_now"))
        yesterday = ids.select(F.date_add("extract_date", 1).alias("d"), "id", F.lit(True).alias("_before"))
        both = today.join(yesterday, ["d", "id"], "full_outer").where(
            F.col("d").between(F.lit(first), F.lit(as_date(end))))
        change = F.when(F.col("_now").isNull(), F.lit("dropped")).when(F.col("_before").isNull(), F.lit("added"))
        rows = both.withColumn("change", change).where(F.col("change").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("d").alias("extract_date"), "id", "change")
        out = rows if out is None else out.unionByName(rows)
    return out


def _free_text_values(spark: SparkSession, folder: str) -> DataFrame:
    enc = read_table(spark, folder, "encounters")
    proc = read_table(spark, folder, "procedures")
    cols = [enc.select(F.col("DESCRIPTION").alias("source_value")),
            enc.select(F.col("REASONDESCRIPTION").alias("source_value")),
            proc.select(F.col("DESCRIPTION").alias("source_value")),
            proc.select(F.col("REASONDESCRIPTION").alias("source_value"))]
    values = cols[0]
    for c in cols[1:]:
        values = values.unionByName(c)
    return values.where(F.col("source_value").isNotNull()).distinct()


def clean_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct free-text value of the feeds with its cleaned form."""
    return _free_text_values(spark, folder).withColumn("cleaned_value", text.clean_text("source_value"))


def clean_text_first_only(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct free-text value with only its first disallowed character removed."""
    return _free_text_values(spark, folder).withColumn("cleaned_value", text.clean_text_first_only("source_value"))


# Reference SQL (DuckDB) for the default parameters.
GUARD_DAY_LOADED_SQL = sqltext.guard_day_loaded("2022-01-05", "2022-01-05")
CHECK_NOT_NULL_SQL = sqltext.check_not_null("2022-01-01", "2022-01-12")
CHECK_UNIQUE_KEY_SQL = sqltext.check_unique_key("2022-01-01", "2022-01-12")
COUNT_ON_DAY_SQL = sqltext.gold_rollups("2022-01-01", "2022-01-12", "count_on_day")
MART_RECONCILIATION_SQL = sqltext.gold_rollups("2022-01-01", "2022-01-12", "mart_reconciliation")
SNAPSHOT_KEY_CONFLICTS_SQL = sqltext.snapshot_key_conflicts()
SNAPSHOT_MISSING_KEYS_SQL = sqltext.snapshot_missing_keys("2022-01-01", "2022-01-12")
CLEAN_TEXT_VALUES_SQL = sqltext.free_text_values()
CLEAN_TEXT_FIRST_ONLY_SQL = sqltext.free_text_values(first_only=True)
