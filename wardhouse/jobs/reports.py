"""Reporting jobs over the feeds and the gold tables: latest versions, lateness,
open encounters, roll-ups, rankings, census, readmissions and care episodes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.temporal import as_date, date_range, day_of, in_days, ntz_literal, whole_hours
from wardhouse.functions.text import clean_text
from wardhouse.jobs.facts import gold_between
from wardhouse.jobs.window import RUN_END, RUN_START
from wardhouse.operators.episodes import episodes, previous_event
from wardhouse.operators.latest import latest_versions
from wardhouse.sources.tables import read_table
from wardhouse.jobs import sqltext


def _midnight_after(day) -> dt.datetime:
    return dt.datetime.combine(as_date(day) + dt.timedelta(days=1), dt.time())


def latest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return latest_versions(read_table(spark, folder, "encounters"), "id", "loaded_at")


def normalized_class(c: str = "ENCOUNTERCLASS") -> F.Column:
    """Encounter class upper-cased and trimmed of spaces (NULL stays NULL)."""
    return F.trim(F.upper(F.col(c)))


def encounter_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each encounter id, every column unchanged."""
    return latest_encounters(spark, folder)


def late_arrivals(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Encounter versions that arrived after the daily run of their stop date (the next
    day at 01:00), with how many whole hours late they were."""
    enc = read_table(spark, folder, "encounters").where(in_days("STOP", start, end))
    rows = enc.select("id", "loaded_at", day_of("STOP").alias("stop_date")).distinct()
    run_at = (F.date_add("stop_date", 1).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR"))
    return rows.where(F.col("loaded_at") > run_at).withColumn("hours_late", whole_hours(run_at, F.col("loaded_at")))


def open_encounters(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """Encounters whose latest version is still open at the end of the window."""
    cutoff = ntz_literal(_midnight_after(end))
    latest = latest_encounters(spark, folder)
    return latest.where(F.col("STOP").isNull() & (F.col("START") < cutoff)).select(
        "id", "PATIENT", "START", "ENCOUNTERCLASS",
        F.timestamp_diff("DAY", F.col("START"), cutoff).cast("int").alias("open_days"),
    )


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast("decimal(18,2)")


def payer_daily_totals(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """The mart rolled up to payer and day across payer versions, with a coverage ratio."""
    g = gold_between(spark, folder, start, end)
    payer_of_key = g.dim_payer.select("dim_payer_key", "payer_id")
    rolled = g.daily_encounter.join(payer_of_key, "dim_payer_key").groupBy("date", "payer_id").agg(
        F.sum("total_encounter_num").cast("long").alias("encounters"),
        _sum_money("total_claim_amount").alias("claim_amount"),
        _sum_money("total_coverage_amount").alias("coverage_amount"),
        _sum_money("total_patient_pay_amount").alias("patient_pay_amount"),
    )
    ratio = F.when((F.col("claim_amount").isNull()) | (F.col("claim_amount") == 0), F.lit(None)).otherwise(
        F.round(F.col("coverage_amount") / F.col("claim_amount"), 4))
    return rolled.withColumn("coverage_ratio", ratio.cast("decimal(9,4)"))


def patient_window_totals(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Per patient (all dimension versions together): encounters, procedures and money
    over the window."""
    g = gold_between(spark, folder, start, end)
    patient_of_key = g.dim_patient.select("dim_patient_key", "patient_id")
    enc = g.fact_encounter.join(patient_of_key, "dim_patient_key").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        _sum_money("claim_amount").alias("claim_amount"),
        _sum_money("patient_pay_amount").alias("patient_pay_amount"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    proc = g.fact_procedure.join(patient_of_key, "dim_patient_key").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("procedures"))
    return enc.join(proc, "patient_id", "left").select(
        "patient_id", "encounters", F.coalesce("procedures", F.lit(0)).cast("long").alias("procedures"),
        "claim_amount", "patient_pay_amount", "first_date", "last_date")


def encounter_class_daily(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Finished encounters, lengths of stay and claims per day and class as stored."""
    g = gold_between(spark, folder, start, end)
    return g.fact_encounter.groupBy("date", "encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("length_of_stay_num").cast("long").alias("total_stay_days"),
        F.max("length_of_stay_num").alias("max_stay_days"),
        _sum_money("claim_amount").alias("claim_amount"),
    )


def top_patients_by_patient_pay(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END,
                                top: int = 10) -> DataFrame:
    """The `top` patients left to pay the most over the window (a top-k report)."""
    g = gold_between(spark, folder, start, end)
    patient_of_key = g.dim_patient.select("dim_patient_key", "patient_id")
    sums = g.fact_encounter.join(patient_of_key, "dim_patient_key").groupBy("patient_id").agg(
        _sum_money("patient_pay_amount").alias("patient_pay_amount")).where(F.col("patient_pay_amount").isNotNull())
    # A distributed top-k (each task keeps its best rows); ranks are given to those rows only.
    best = sums.orderBy(F.col("patient_pay_amount").desc(), F.col("patient_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("patient_pay_amount").desc(), F.col("patient_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "patient_id", "patient_pay_amount")


def daily_census(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Encounters in progress, and distinct inpatients, at each midnight of the window.

    Each encounter is expanded to the midnights it spans inside the window (at most the
    window's length), so no encounter is compared with every date."""
    latest = latest_encounters(spark, folder)
    enc = latest.select(clean_text("PATIENT").alias("patient_id"), "START", "STOP",
                        normalized_class().alias("cls"))
    s, e = as_date(start), as_date(end)
    lo = F.greatest(F.date_add(day_of("START"), 1), F.lit(s + dt.timedelta(days=1)))
    hi = F.least(F.coalesce(day_of("STOP"), F.lit(e + dt.timedelta(days=1))), F.lit(e + dt.timedelta(days=1)))
    spans = enc.withColumn("midnight", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array())))
    per_day = spans.groupBy(F.date_sub("midnight", 1).alias("date")).agg(
        F.count(F.lit(1)).alias("in_progress"),
        F.count_distinct(F.when(F.col("cls") == "INPATIENT", F.col("patient_id"))).alias("inpatients"),
    )
    days = spark.createDataFrame([(d,) for d in date_range(s, e)], "date date")
    return days.join(per_day, "date", "left").select(
        "date", F.coalesce("in_progress", F.lit(0)).cast("long").alias("in_progress"),
        F.coalesce("inpatients", F.lit(0)).cast("long").alias("inpatients"))


def _stays(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_encounters(spark, folder)
    return latest.select(
        clean_text("id").alias("encounter_id"), clean_text("PATIENT").alias("patient_id"),
        "START", "STOP", normalized_class().alias("cls"),
    ).where(F.col("STOP").isNotNull() & (F.col("STOP") >= F.col("START")))


def readmissions_within_30_days(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Inpatient admissions that follow the same patient's previous inpatient discharge
    within `days` days."""
    stays = _stays(spark, folder).where(F.col("cls") == "INPATIENT")
    prev = previous_event(stays, "patient_id", "encounter_id", "START", "STOP")
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_stop"), F.col("START"))
    return prev.where(F.col("prev_id").isNotNull() & (gap <= F.lit(days * 86_400_000_000))).select(
        "encounter_id", "patient_id", F.col("prev_id").alias("previous_encounter_id"),
        whole_hours(F.col("prev_stop"), F.col("START")).alias("hours_since_discharge"))


def care_episodes(spark: SparkSession, folder: str, gap_hours: int = 24) -> DataFrame:
    """Each patient's encounters chained into episodes: a visit starting within
    `gap_hours` of the episode's latest discharge continues it."""
    return episodes(_stays(spark, folder), "patient_id", "encounter_id", "START", "STOP", gap_hours)


def procedure_code_daily(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Procedures, distinct encounters and cost per procedure code and completion day."""
    procs = read_table(spark, folder, "procedures").where(in_days("STOP", start, end)).distinct()
    return procs.groupBy(day_of("STOP").alias("date"), F.col("CODE").alias("code")).agg(
        F.count(F.lit(1)).alias("procedures"),
        F.count_distinct("ENCOUNTER").alias("encounters"),
        _sum_money("BASE_COST").alias("total_cost"),
    )


# Reference SQL (DuckDB) for the default parameters.
ENCOUNTER_LATEST_VERSIONS_SQL = sqltext.encounter_latest_versions()
LATE_ARRIVALS_SQL = sqltext.late_arrivals("2022-01-01", "2022-01-12")
OPEN_ENCOUNTERS_SQL = sqltext.open_encounters("2022-01-12")
PAYER_DAILY_TOTALS_SQL = sqltext.gold_rollups("2022-01-01", "2022-01-12", "payer_daily_totals")
PATIENT_WINDOW_TOTALS_SQL = sqltext.gold_rollups("2022-01-01", "2022-01-12", "patient_window_totals")
ENCOUNTER_CLASS_DAILY_SQL = sqltext.gold_rollups("2022-01-01", "2022-01-12", "encounter_class_daily")
TOP_PATIENTS_BY_PATIENT_PAY_SQL = sqltext.gold_rollups("2022-01-01", "2022-01-12", "top_patients_by_patient_pay")
DAILY_CENSUS_SQL = sqltext.daily_census("2022-01-01", "2022-01-12")
READMISSIONS_WITHIN_30_DAYS_SQL = sqltext.readmissions(30)
CARE_EPISODES_SQL = sqltext.care_episodes(24)
PROCEDURE_CODE_DAILY_SQL = sqltext.procedure_code_daily("2022-01-01", "2022-01-12")
