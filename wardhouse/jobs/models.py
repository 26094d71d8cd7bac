"""Learned models over the encounter feed, trained and scored with Spark ML.

Held-out encounters are chosen by a rule on the id, so the split is reproducible and
independent of partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.text import clean_text
from wardhouse.jobs.facts import gold_between
from wardhouse.jobs.reports import latest_encounters, normalized_class
from wardhouse.jobs.window import RUN_END, RUN_START
from wardhouse.plans import dims
from wardhouse.operators.pit import for_lookups, lookup_as_of
from wardhouse.sources.tables import read_table

SEED = 7


def held_out(id_col: str = "id") -> F.Column:
    """Test rows: ids whose last hex digit is 0 or 1 (about one in eight)."""
    return F.lower(F.substring(F.col(id_col), -1, 1)).isin("0", "1")


def _admission_features(enc: DataFrame) -> DataFrame:
    """Features known when an encounter starts (or, for claims, once it is recorded)."""
    return enc.select(
        "*",
        F.coalesce(normalized_class(), F.lit("(none)")).alias("cls"),
        F.hour("START").cast("double").alias("start_hour"),
        F.dayofweek("START").cast("double").alias("start_dow"),
        F.col("BASE_ENCOUNTER_COST").cast("double").alias("base_cost"),
        F.col("REASONCODE").isNotNull().cast("double").alias("has_reason"),
        F.coalesce(F.col("CODE"), F.lit("(none)")).alias("code_key"),
        F.coalesce(clean_text("PAYER"), F.lit("(none)")).alias("payer_key"),
    )


def claim_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    enc = latest_encounters(spark, folder).where(F.col("STOP").isNotNull())
    rows = _admission_features(enc).withColumn(
        "hours", (F.timestamp_diff("SECOND", F.col("START"), F.col("STOP")) / 3600.0).cast("double"))
    return rows.withColumn("label", F.col("TOTAL_CLAIM_COST").cast("double")).withColumn("is_test", held_out())


def fit_claim_offsets(train: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fit the claim model: per encounter class, the median of (claim - base cost).

    A claim is the encounter's base cost plus an add-on that is often zero, so the
    absolute-error-optimal prediction given the base cost is the base cost plus the
    median add-on. Medians come from a mergeable quantile sketch, so a class holding
    most encounters needs no more memory than a small one. A '*' row holds the median
    over all classes, used for classes not seen in training.
    """
    add_on = F.col("label") - F.col("base_cost")
    per_class = train.groupBy("cls").agg(F.percentile_approx(add_on, 0.5, accuracy).alias("offset"))
    overall = train.agg(F.percentile_approx(add_on, 0.5, accuracy).alias("offset")).select(
        F.lit("*").alias("cls"), "offset")
    return per_class.unionByName(overall)


def predict_claims(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Base cost plus the fitted add-on of the row's class (or the overall one). The
    offsets table has one row per class, a size bounded by the number of classes."""
    per_class = offsets.where(F.col("cls") != "*")
    overall = offsets.where(F.col("cls") == "*").select(F.col("offset").alias("_overall"))
    joined = rows.join(F.broadcast(per_class), "cls", "left").join(F.broadcast(overall), how="left")
    return joined.withColumn(
        "prediction", F.coalesce(F.col("base_cost"), F.lit(0.0)) + F.coalesce(F.col("offset"), F.col("_overall")))


def claim_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted total claim for each held-out finished encounter, from add-on medians
    learned on the other encounters."""
    rows = claim_training_rows(spark, folder).persist(StorageLevel.DISK_ONLY)
    offsets = fit_claim_offsets(rows.where(~F.col("is_test")))
    scored = predict_claims(rows.where(F.col("is_test")), offsets)
    return scored.select(F.col("id").alias("encounter_id"), F.col("prediction").cast("double").alias("predicted_claim"))


def class_median_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The reference predictor: the median training claim of the encounter's class."""
    rows = claim_training_rows(spark, folder)
    medians = rows.where(~F.col("is_test")).groupBy("ENCOUNTERCLASS").agg(
        F.percentile(F.col("label"), 0.5).alias("baseline"))
    return rows.where(F.col("is_test")).join(medians, rows["ENCOUNTERCLASS"].eqNullSafe(medians["ENCOUNTERCLASS"]),
                                              "left").select(F.col("id").alias("encounter_id"), "label", "baseline")


LONG_STAY_CLASSES = ["EMERGENCY", "INPATIENT"]

CODE_HASHES = 4096


def long_stay_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency and inpatient encounters with admission-time features and whether the
    stay lasted 24 hours or more."""
    enc = latest_encounters(spark, folder).where(
        F.col("STOP").isNotNull() & (F.col("STOP") >= F.col("START")) & normalized_class().isin(*LONG_STAY_CLASSES))
    rows = _admission_features(enc).withColumn("patient_id", clean_text("PATIENT"))
    patients = dims.history_between(read_table(spark, folder, "patients"), dims.PATIENT, RUN_START, RUN_END)
    rows = rows.withColumn("admit_date", F.to_date("START"))
    looked = lookup_as_of(rows, patients.select("patient_id", "dim_patient_key", "birth_date", "start_date",
                                                  "end_date", "is_active"),
                          "patient_id", "patient_id", "dim_patient_key", "admit_date")
    ages = patients.select("dim_patient_key", "birth_date")
    with_age = looked.join(ages, "dim_patient_key", "left").withColumn(
        "age_years", (F.datediff(F.col("admit_date"), F.col("birth_date")) / 365.25).cast("double"))
    with_age = with_age.withColumn("age_known", F.col("age_years").isNotNull().cast("double")).fillna(
        -1.0, ["age_years", "base_cost"])
    long_stay = F.timestamp_diff("HOUR", F.col("START"), F.col("STOP")) >= 24
    return with_age.withColumn("label", long_stay.cast("double")).withColumn("is_test", held_out())


def long_stay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """For each held-out emergency or inpatient encounter: the predicted chance that it
    lasts a day or more, the predicted class and the actual outcome."""
    rows = long_stay_rows(spark, folder).persist(StorageLevel.DISK_ONLY)
    # Codes are hashed to a number, so that a code list of any length can be learned from.
    rows = rows.withColumn("code_hash", F.pmod(F.xxhash64("code_key"), F.lit(CODE_HASHES)).cast("double"))
    indexers = [StringIndexer(inputCol="cls", outputCol="cls_ix", handleInvalid="keep")]
    assembler = VectorAssembler(
        inputCols=["cls_ix", "code_hash", "base_cost", "start_hour", "start_dow", "has_reason", "age_years",
                   "age_known"],
        outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, maxBins=64, seed=SEED)
    model = Pipeline(stages=[*indexers, assembler, gbt]).fit(rows.where(~F.col("is_test")))
    scored = model.transform(rows.where(F.col("is_test")))
    return scored.select(
        F.col("id").alias("encounter_id"), F.col("cls").alias("encounter_class"),
        vector_to_array("probability")[1].alias("long_stay_probability"),
        (F.col("prediction") == 1.0).alias("predicted_long_stay"),
        (F.col("label") == 1.0).alias("actual_long_stay"),
    )


SEGMENT_FEATURES = ["encounters", "procedures", "claim_total", "patient_pay_total", "coverage_share",
                    "inpatient_share", "mean_stay_days"]


def patient_cost_profiles(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Per patient over the window: volumes, money and care mix from the gold facts."""
    g = gold_between(spark, folder, start, end)
    key_to_id = for_lookups(g.dim_patient).select("dim_patient_key", "patient_id")
    enc = g.fact_encounter.join(key_to_id, "dim_patient_key").groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("double").alias("encounters"),
        F.coalesce(F.sum("claim_amount"), F.lit(0)).cast("double").alias("claim_total"),
        F.coalesce(F.sum("patient_pay_amount"), F.lit(0)).cast("double").alias("patient_pay_total"),
        F.coalesce(F.sum("coverage_amount"), F.lit(0)).cast("double").alias("_covered"),
        F.avg((F.trim("encounter_class") == "INPATIENT").cast("double")).alias("inpatient_share"),
        F.avg(F.col("length_of_stay_num").cast("double")).alias("mean_stay_days"),
    )
    proc = g.fact_procedure.join(key_to_id, "dim_patient_key").groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("double").alias("procedures"))
    prof = enc.join(proc, "patient_id", "left").fillna(0.0, ["procedures"])
    return prof.withColumn("coverage_share", F.when(F.col("claim_total") > 0, F.col("_covered") / F.col("claim_total"))
                           .otherwise(F.lit(0.0))).drop("_covered")


def patient_cost_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Patients clustered (k-means on standardised profiles) into cost segments; segment 0
    is the lowest mean claim, and segments are numbered by rising mean claim."""
    prof = patient_cost_profiles(spark, folder).persist(StorageLevel.DISK_ONLY)
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED)
    scored = Pipeline(stages=[assembler, scaler, kmeans]).fit(prof).transform(prof)
    order = scored.groupBy("cluster").agg(F.avg("claim_total").alias("_mean"))
    # One row per cluster (k rows): numbering them in one partition is bounded by k.
    ranked = order.select("cluster", F.row_number().over(Window.orderBy("_mean", "cluster")).alias("_rank"))
    return scored.join(F.broadcast(ranked), "cluster").select(
        "patient_id", (F.col("_rank") - 1).cast("int").alias("segment"), *SEGMENT_FEATURES)

