"""Gold facts: finished encounters and procedures with point-in-time dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse import schemas
from wardhouse.functions.temporal import as_date, day_of, duration_minutes, in_days, patient_pay, whole_days
from wardhouse.functions.text import clean
from wardhouse.operators.latest import latest_versions_touching, repeated_hashes
from wardhouse.operators.pit import lookup_as_of
from wardhouse.operators.scd2 import SEVERAL
from wardhouse.plans.silver import silver_encounters, silver_procedures

NO_PATIENT = "no_patient"
NO_PAYER = "no_payer"
NO_PATIENT_NO_PAYER = "no_patient_no_payer"
NULL_CLASS = "null_class"
KEY_CLASH = "key_clash"
SEVERAL_VERSIONS = "several_versions"


def _day_arg(start, end):
    """A single run date is passed as a literal (the dimension is cut first); a range
    uses each row's own date."""
    return as_date(start) if as_date(start) == as_date(end) else "date"


def encounter_candidates(encounters: DataFrame, start, end, first_only: bool = False) -> DataFrame:
    """The latest version of every encounter whose latest version stops in [start, end],
    in silver form, dated by its stop date. Only ids with a version stopping in the
    range are gathered, and all their versions are compared."""
    # Only the columns the fact uses travel through the latest-version shuffle.
    used = encounters.drop("ORGANIZATION")
    latest = latest_versions_touching(used, "id", "loaded_at", in_days("STOP", start, end))
    rows = silver_encounters(latest, first_only=first_only)
    return rows.withColumn("date", day_of("stop_time")).where(
        F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )


def encounter_fact_rows(candidates: DataFrame, dim_patient: DataFrame, dim_payer: DataFrame, start, end) -> DataFrame:
    """Candidates with both surrogate keys (NULL where no version is valid on the date)
    and the derived amounts, in fact column order."""
    day = _day_arg(start, end)
    with_keys = lookup_as_of(candidates, dim_patient, "patient_id", "patient_id", "dim_patient_key", day)
    with_keys = lookup_as_of(with_keys, dim_payer, "payer_id", "payer_id", "dim_payer_key", day)
    derived = (
        with_keys.withColumn("patient_pay_amount", patient_pay("claim_amount", "coverage_amount"))
        .withColumn("length_of_stay_num", whole_days("start_time", "stop_time"))
    )
    return derived.select(*schemas.names(schemas.FACT_ENCOUNTER), "patient_id", "payer_id")


def encounter_orphan_reason() -> F.Column:
    no_pat = F.col("dim_patient_key").isNull()
    no_pay = F.col("dim_payer_key").isNull()
    return (
        F.when(no_pat & no_pay, F.lit(NO_PATIENT_NO_PAYER))
        .when(no_pat, F.lit(NO_PATIENT))
        .when(no_pay, F.lit(NO_PAYER))
        .when(F.col("encounter_class").isNull(), F.lit(NULL_CLASS))
        .when((F.col("dim_patient_key") == SEVERAL) | (F.col("dim_payer_key") == SEVERAL), F.lit(SEVERAL_VERSIONS))
    )


def split_encounters(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows, quarantined rows with a reason)."""
    flagged = rows.withColumn("reason", encounter_orphan_reason())
    facts = flagged.where(F.col("reason").isNull()).select(*schemas.names(schemas.FACT_ENCOUNTER))
    quarantine = flagged.where(F.col("reason").isNotNull())
    return facts, quarantine


def fact_encounter(encounters: DataFrame, dim_patient: DataFrame, dim_payer: DataFrame, start, end) -> DataFrame:
    rows = encounter_fact_rows(encounter_candidates(encounters, start, end), dim_patient, dim_payer, start, end)
    return split_encounters(rows)[0]


def procedure_candidates(procedures: DataFrame, start, end, first_only: bool = False) -> DataFrame:
    """Distinct procedure rows stopping in [start, end], in silver form with their date,
    flagged when another distinct row anywhere in the feed has the same
    (encounter_id, code). Only rows whose key is repeated are compared; the others stay where
    they are."""
    in_range = in_days("STOP", start, end)
    key = F.xxhash64(clean("ENCOUNTER", first_only), "CODE")
    repeated = repeated_hashes(procedures, key, in_range)
    hashed = procedures.withColumn("_hash", key)
    single = silver_procedures(hashed.where(in_range).join(repeated, "_hash", "left_anti"), first_only=first_only)
    silver = silver_procedures(hashed.join(repeated, "_hash", "left_semi").drop("_hash").distinct(), first_only=first_only)
    clashes = (
        silver.groupBy("encounter_id", "code").agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1).select("encounter_id", "code", F.lit(True).alias("key_clash"))
    )
    several = silver.where(in_days("stop_time", start, end)).join(clashes, ["encounter_id", "code"], "left")
    return single.withColumn("key_clash", F.lit(False)).unionByName(
        several.withColumn("key_clash", F.coalesce(F.col("key_clash"), F.lit(False)))
    ).withColumn("date", day_of("stop_time"))


def procedure_fact_rows(candidates: DataFrame, dim_patient: DataFrame, start, end) -> DataFrame:
    day = _day_arg(start, end)
    with_key = lookup_as_of(candidates, dim_patient, "patient_id", "patient_id", "dim_patient_key", day)
    derived = with_key.withColumn("duration_minute_num", duration_minutes("start_time", "stop_time"))
    return derived.select(*schemas.names(schemas.FACT_PROCEDURE), "patient_id", "key_clash")


def procedure_reject_reason() -> F.Column:
    return (
        F.when(F.col("key_clash"), F.lit(KEY_CLASH))
        .when(F.col("dim_patient_key").isNull(), F.lit(NO_PATIENT))
        .when(F.col("dim_patient_key") == SEVERAL, F.lit(SEVERAL_VERSIONS))
    )


def split_procedures(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    flagged = rows.withColumn("reason", procedure_reject_reason())
    facts = flagged.where(F.col("reason").isNull()).select(*schemas.names(schemas.FACT_PROCEDURE))
    return facts, flagged.where(F.col("reason").isNotNull())


def fact_procedure(procedures: DataFrame, dim_patient: DataFrame, start, end) -> DataFrame:
    rows = procedure_fact_rows(procedure_candidates(procedures, start, end), dim_patient, start, end)
    return split_procedures(rows)[0]
