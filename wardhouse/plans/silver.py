"""Silver: cleaned and renamed projections of the bronze rows, row for row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.codes import decode_gender, decode_marital
from wardhouse.functions.text import clean, full_name, upper_case


def _cleaner(first_only: bool):
    def c(name: str):
        return clean(name, first_only)
    return c


def _keep(df: DataFrame, keep: Sequence[str]) -> list:
    return [F.col(c) for c in keep if c in df.columns]


def silver_patients(df: DataFrame, keep: Sequence[str] = (), first_only: bool = False, name_sep: str = " ") -> DataFrame:
    c = _cleaner(first_only)
    return df.select(
        *_keep(df, keep),
        c("id").alias("patient_id"),
        full_name("FIRST", "LAST", name_sep).alias("patient_fullname"),
        F.col("BIRTHDATE").alias("birth_date"),
        F.col("DEATHDATE").alias("death_date"),
        decode_marital("MARITAL").alias("marital_status"),
        c("RACE").alias("race"),
        c("ETHNICITY").alias("ethnicity"),
        decode_gender("GENDER").alias("gender"),
        c("BIRTHPLACE").alias("birth_place"),
        c("ADDRESS").alias("address"),
        c("CITY").alias("city"),
        c("STATE").alias("state"),
        c("COUNTY").alias("county"),
        c("ZIP").alias("zip"),
    )


def silver_payers(df: DataFrame, keep: Sequence[str] = (), first_only: bool = False) -> DataFrame:
    c = _cleaner(first_only)
    return df.select(
        *_keep(df, keep),
        c("id").alias("payer_id"),
        F.col("NAME").alias("payer_name"),
        c("ADDRESS").alias("address"),
        c("CITY").alias("city"),
        F.col("ZIP").alias("zip"),
    )


def silver_organizations(df: DataFrame, keep: Sequence[str] = (), first_only: bool = False) -> DataFrame:
    c = _cleaner(first_only)
    return df.select(
        *_keep(df, keep),
        c("id").alias("organization_id"),
        F.col("NAME").alias("organization_name"),
        c("CITY").alias("city"),
        c("TYPE").alias("organization_type"),
    )


def silver_encounters(df: DataFrame, keep: Sequence[str] = (), first_only: bool = False) -> DataFrame:
    c = _cleaner(first_only)
    return df.select(
        *_keep(df, keep),
        c("id").alias("encounter_id"),
        F.col("START").alias("start_time"),
        F.col("STOP").alias("stop_time"),
        c("PATIENT").alias("patient_id"),
        c("PAYER").alias("payer_id"),
        upper_case("ENCOUNTERCLASS").alias("encounter_class"),
        F.col("CODE").alias("code"),
        c("DESCRIPTION").alias("description"),
        F.col("BASE_ENCOUNTER_COST").alias("base_cost_amount"),
        F.col("TOTAL_CLAIM_COST").alias("claim_amount"),
        F.col("PAYER_COVERAGE").alias("coverage_amount"),
        F.col("REASONCODE").alias("reason_code"),
        c("REASONDESCRIPTION").alias("reason_description"),
        F.col("loaded_at"),
    )


def silver_procedures(df: DataFrame, keep: Sequence[str] = (), first_only: bool = False) -> DataFrame:
    c = _cleaner(first_only)
    return df.select(
        *_keep(df, keep),
        F.col("START").alias("start_time"),
        F.col("STOP").alias("stop_time"),
        c("PATIENT").alias("patient_id"),
        c("ENCOUNTER").alias("encounter_id"),
        F.col("CODE").alias("code"),
        c("DESCRIPTION").alias("description"),
        F.col("BASE_COST").alias("base_cost_amount"),
        F.col("REASONCODE").alias("reason_code"),
        c("REASONDESCRIPTION").alias("reason_description"),
        F.col("loaded_at"),
    )
