"""Approximate summaries (sketches) and reproducible sampling over the encounter and
procedure feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.temporal import date_range, day_of, in_days
from wardhouse.functions.text import clean_text
from wardhouse.jobs.reports import latest_encounters, normalized_class
from wardhouse.jobs.window import RUN_END, RUN_START
from wardhouse.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_patients(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Estimated distinct patients with a finished encounter per day (HyperLogLog++)."""
    latest = latest_encounters(spark, folder).where(in_days("STOP", start, end))
    est = latest.groupBy(day_of("STOP").alias("date")).agg(
        F.approx_count_distinct(clean_text("PATIENT"), DISTINCT_RSD).alias("approx_patients"))
    days = spark.createDataFrame([(d,) for d in date_range(start, end)], "date date")
    return days.join(est, "date", "left").select(
        "date", F.coalesce("approx_patients", F.lit(0)).cast("long").alias("approx_patients"))


def approx_length_of_stay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile length of stay in minutes per encounter class."""
    latest = latest_encounters(spark, folder).where(F.col("STOP").isNotNull() & (F.col("STOP") >= F.col("START")))
    minutes = F.timestamp_diff("MICROSECOND", F.col("START"), F.col("STOP")) / F.lit(60_000_000.0)
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = latest.groupBy(normalized_class().alias("class")).agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
    return agg.select("class", "stays", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"),
                      F.col("_q")[2].alias("p99_minutes"))


def approx_claim_quantiles_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile claim per payer over current encounter versions."""
    latest = latest_encounters(spark, folder).withColumn("payer_id", clean_text("PAYER")).where(
        F.col("payer_id").isNotNull())
    q = F.percentile_approx(F.col("TOTAL_CLAIM_COST"), [0.5, 0.95], QUANTILE_ACCURACY)
    agg = latest.groupBy("payer_id").agg(F.count(F.lit(1)).alias("encounters"), q.alias("_q"))
    return agg.select("payer_id", "encounters", F.col("_q")[0].cast("decimal(18,2)").alias("p50_claim"),
                      F.col("_q")[1].cast("decimal(18,2)").alias("p95_claim"))


def approx_top_procedure_codes(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The `top` most frequent procedure codes (exact copies once).

    Per-code counts are combined map-side, so they are exact at the cost of one small
    shuffle of (code, count) pairs; exact counts meet any approximation bound."""
    procs = read_table(spark, folder, "procedures").distinct()
    counts = procs.groupBy(F.col("CODE").alias("code")).agg(F.count(F.lit(1)).alias("approx_count"))
    best = counts.orderBy(F.col("approx_count").desc(), F.col("code").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("approx_count").desc(), F.col("code").asc()))
    return best.select(rank.cast("int").alias("rank"), "code", "approx_count")


SLICES = 1 << 20


def stratified_sample(rows: DataFrame, key: str, stratum: str, fraction: float, seed: int) -> DataFrame:
    """A reproducible sample of every stratum, of `fraction` of its rows, rounded; it falls short
    by less than one slice, about a millionth of the stratum.

    A seeded hash deals the keys into slices, and the first slices of a stratum that fit into
    its share are taken whole. Only counts per slice are ordered, never the rows."""
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SLICES)))
    sizes = dealt.groupBy(F.struct(stratum).alias("_stratum"), "_slice").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_stratum")
    upto = F.sum("_n").over(whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0))
    share = F.round(F.sum("_n").over(whole) * fraction)
    taken = sizes.select("_stratum", "_slice", (upto <= share).alias("_fits")).where("_fits").drop("_fits")
    # A struct, so that rows without a stratum form one of their own.
    return dealt.withColumn("_stratum", F.struct(stratum)).join(taken, ["_stratum", "_slice"], "left_semi").drop("_stratum", "_slice")


def stratified_encounter_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of the current encounters, `fraction` of each class."""
    latest = latest_encounters(spark, folder).withColumn("stratum", normalized_class())
    return stratified_sample(latest, "id", "stratum", fraction, seed)
