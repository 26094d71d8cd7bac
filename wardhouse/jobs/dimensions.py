"""Jobs over the type-2 patient and payer dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.temporal import as_date, date_range
from wardhouse.jobs.loads import dimension_warehouse
from wardhouse.jobs.window import RUN_DATE, RUN_END, RUN_START
from wardhouse.operators import scd2
from wardhouse.operators.pit import active, valid_on
from wardhouse.plans import dims
from wardhouse.sources.tables import read_table
from wardhouse.jobs import sqltext


def patient_history(spark: SparkSession, folder: str, end=RUN_END, append_only: bool = False) -> DataFrame:
    raw = read_table(spark, folder, "patients")
    return dims.order_columns(dims.history_between(raw, dims.PATIENT, RUN_START, end, append_only=append_only), dims.PATIENT)


def payer_history(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    raw = read_table(spark, folder, "payers")
    return dims.order_columns(dims.history_between(raw, dims.PAYER, RUN_START, end), dims.PAYER)


def dim_patient(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """The patient dimension after loading every snapshot from the window start to `end`."""
    return dimension_warehouse(spark, folder, [dims.PATIENT], end=end).dim_patient.read([end]).drop("as_of")


def dim_payer(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """The payer dimension after loading every snapshot from the window start to `end`."""
    return dimension_warehouse(spark, folder, [dims.PAYER], end=end).dim_payer.read([end]).drop("as_of")


def dim_patient_append_only(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """The insert-only patient load: new and changed rows are added, nothing is closed."""
    return patient_history(spark, folder, end, append_only=True)


def dim_patient_skipped(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """Ids left out of a date's load for conflicting rows or a NULL full name."""
    return dims.skipped_between(read_table(spark, folder, "patients"), dims.PATIENT, RUN_START, end)


def current_patients(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """Current version of every patient ever loaded, missing ids included."""
    return patient_history(spark, folder, end).where(active("is_active"))


def patients_as_of(spark: SparkSession, folder: str, as_of=RUN_DATE, end=RUN_END) -> DataFrame:
    """Versions valid on `as_of`, from the history through `end`."""
    return patient_history(spark, folder, end).where(valid_on(as_of))


def changed_attributes(history: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """(key, load_date, attribute, old_value, new_value) for every attribute in which a version
    differs from the one before it. NULL and the empty string count as equal."""
    before = Window.partitionBy(key).orderBy("start_date")
    pairs = history.select(
        key, F.col("start_date").alias("load_date"), F.row_number().over(before).alias("_place"),
        F.array(*(F.struct(F.lit(a).alias("attribute"), F.lag(F.col(a).cast("string")).over(before).alias("old_value"),
                           F.col(a).cast("string").alias("new_value")) for a in attributes)).alias("_values"))
    rows = pairs.where("_place > 1").select(key, "load_date", F.inline("_values"))
    return rows.where(F.coalesce("old_value", F.lit("")) != F.coalesce("new_value", F.lit("")))


def payer_changes(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """What changed about each payer on which load date, with old and new value."""
    return changed_attributes(payer_history(spark, folder, end), "payer_id", ["payer_name", "address", "city", "zip"])


def _prior_state(spark: SparkSession, folder: str, day) -> DataFrame | None:
    d = as_date(day)
    if d <= RUN_START:
        return None
    return patient_history(spark, folder, d - dt.timedelta(days=1))


def patient_changes(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Ids of the snapshot of `day` that are new or changed against the current versions."""
    raw = read_table(spark, folder, "patients")
    prepared = dims.prepare(dims.silver_snapshots(raw, dims.PATIENT, day, day), dims.PATIENT).rows
    prior = _prior_state(spark, folder, day)
    return scd2.detect_changes(prepared, prior, "patient_id", dims.PATIENT_ATTRS, dims.LOAD_DATE)


def superseded_versions(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Versions that the load of `day` closes because their patient changed."""
    prior = _prior_state(spark, folder, day)
    schema = "dim_patient_key bigint, patient_id string, start_date date, end_date date, is_active boolean"
    if prior is None:
        return spark.createDataFrame([], schema)
    changes = patient_changes(spark, folder, day)
    return scd2.superseded(prior, changes, "patient_id", "dim_patient_key", day)


def _active_days(history: DataFrame, end) -> DataFrame:
    """One row per (version, load date L) for each L whose state holds the version as
    active: L runs from its start date to the day before its end (or to `end`)."""
    last = F.coalesce(F.date_sub(F.col("end_date"), 1), F.lit(as_date(end)))
    return history.where(active("is_active") | F.col("end_date").isNotNull()).withColumn(
        "loaded_through", F.explode(F.sequence(F.col("start_date"), last))
    )


def last_load_dates(history: DataFrame, table_name: str, start, end) -> DataFrame:
    """For each L in [start, end]: the monotonic-guard date of the state after loading L."""
    spark = history.sparkSession
    per_day = _active_days(history, end).groupBy("loaded_through").agg(F.max("start_date").alias("last_date"))
    days = spark.createDataFrame([(d,) for d in date_range(start, end)], "loaded_through date")
    return days.join(per_day, "loaded_through", "left").select(
        F.lit(table_name).alias("table_name"), "loaded_through", "last_date"
    )


def dim_last_load_date(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Each dimension's last change date after each load date of the window."""
    pat = last_load_dates(patient_history(spark, folder, end), "dim_patient", start, end)
    pay = last_load_dates(payer_history(spark, folder, end), "dim_payer", start, end)
    return pat.unionByName(pay)


def guard_monotonic_load(spark: SparkSession, folder: str, loaded_through=RUN_DATE, run_date=RUN_DATE) -> DataFrame:
    """May each dimension be loaded for `run_date` when it holds dates up to `loaded_through`?"""
    L, D = as_date(loaded_through), as_date(run_date)
    out = None
    for name, hist in (("dim_patient", patient_history(spark, folder, L)), ("dim_payer", payer_history(spark, folder, L))):
        row = hist.where(active("is_active")).agg(
            F.greatest(F.max("start_date"), F.max("end_date")).alias("last_change_date")
        ).select(
            F.lit(name).alias("table_name"), F.lit(D).alias("run_date"), "last_change_date",
            F.lit(L).alias("loaded_through"), F.lit(D > L).alias("allowed"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def patient_version_counts(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """Per patient: number of versions, first and last start dates and the current key."""
    hist = patient_history(spark, folder, end)
    return hist.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("start_date").alias("first_start_date"),
        F.max("start_date").alias("last_start_date"),
        F.max(F.when(active("is_active"), F.col("dim_patient_key"))).alias("current_key"),
    )


def integrity_problems(dim: DataFrame, natural_key: str = "patient_id") -> DataFrame:
    """(id, problem, versions) for each kind of broken type-2 history an id shows.

    Overlaps are found per id with a window: sorted by start date, a version overlaps an
    earlier one when it starts before the latest end seen so far (an open end counts as
    infinite), so no pairs are formed.
    """
    by_id = Window.partitionBy(natural_key)
    ordered = by_id.orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    far = F.lit(dt.date(9999, 12, 31))
    end_or_far = F.coalesce(F.col("end_date"), far)
    flagged = (
        dim.withColumn("_versions", F.count(F.lit(1)).over(by_id))
        .withColumn("_actives", F.count(F.when(active("is_active"), 1)).over(by_id))
        .withColumn("_prev_end", F.max(end_or_far).over(ordered))
        .withColumn("_overlap", (F.col("_prev_end") > F.col("start_date")) & (end_or_far > F.col("start_date")))
    )
    problems = F.array_compact(F.array(
        F.when(F.col("_actives") >= 2, F.lit("many_active")),
        F.when(F.col("_overlap"), F.lit("overlap")),
        F.when(~active("is_active") & F.col("end_date").isNull(), F.lit("open_inactive")),
        F.when(active("is_active") & F.col("end_date").isNotNull(), F.lit("closed_active")),
        F.when(F.col("end_date") <= F.col("start_date"), F.lit("empty_range")),
    ))
    return (
        flagged.select(natural_key, F.explode(problems).alias("problem"), F.col("_versions").cast("long").alias("versions"))
        .distinct()
    )


def scd2_integrity_check(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """Broken-history report over the insert-only patient dimension."""
    return integrity_problems(patient_history(spark, folder, end, append_only=True))


# Reference SQL (DuckDB) for the default parameters.
DIM_PATIENT_SQL = sqltext.dim_patient("2022-01-12")
DIM_PAYER_SQL = sqltext.dim_payer("2022-01-12")
DIM_PATIENT_APPEND_ONLY_SQL = sqltext.dim_patient_append_only("2022-01-12")
CURRENT_PATIENTS_SQL = sqltext.dim_views("2022-01-12", "current_patients")
PATIENTS_AS_OF_SQL = sqltext.dim_views("2022-01-12", "patients_as_of", "2022-01-05")
PATIENT_VERSION_COUNTS_SQL = sqltext.dim_views("2022-01-12", "patient_version_counts")
SCD2_INTEGRITY_CHECK_SQL = sqltext.integrity_problems(DIM_PATIENT_APPEND_ONLY_SQL)
DIM_LAST_LOAD_DATE_SQL = sqltext.last_load_dates("2022-01-01", "2022-01-12")
GUARD_MONOTONIC_LOAD_SQL = sqltext.guard_monotonic("2022-01-05", "2022-01-05")
PATIENT_CHANGES_SQL = sqltext.patient_changes("2022-01-05", "2022-01-04")
SUPERSEDED_VERSIONS_SQL = sqltext.superseded_versions("2022-01-05", "2022-01-04")
