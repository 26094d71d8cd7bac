"""Which patients each payer had on each day, kept as bitmaps beside the mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.bitmaps import distinct_members, member_bitmaps
from wardhouse.sources.warehouse import Warehouse

PERIODS = {"patients_day": 1, "patients_week": 7, "patients_to_date": None}


def store_payer_patients(wh: Warehouse, days: Sequence[dt.date]) -> None:
    """Store the bitmaps of `days` from their encounter facts. A patient's number is the key of
    their first version, which no later load changes."""
    last = wh.dim_patient.committed_dates()[-1:]
    versions = wh.dim_patient.read(last).select("patient_id", "dim_patient_key")
    numbers = versions.groupBy("patient_id").agg(F.min("dim_patient_key").alias("number"))
    payers = wh.dim_payer.read(wh.dim_payer.committed_dates()[-1:]).select("dim_payer_key", "payer_id")
    rows = wh.fact_encounter.read(days).select("date", "dim_patient_key", "dim_payer_key").distinct().join(
        versions.join(numbers, "patient_id"), "dim_patient_key").join(payers, "dim_payer_key")
    wh.payer_patients.write(member_bitmaps(rows, ["date", "payer_id"], "number"), days)


def payer_active_patients(wh: Warehouse, days: Sequence[dt.date]) -> DataFrame:
    """date, payer_id and distinct patients on the day, over seven days and since the first of
    `days`; payer_id NULL stands for all payers together."""
    stored = wh.payer_patients.read(days)
    together = stored.groupBy("date", "bucket").agg(F.bitmap_or_agg("members").alias("members")).withColumn(
        "payer_id", F.lit(None).cast("string"))
    return distinct_members(stored.unionByName(together), "payer_id", "date", days, PERIODS).select("date", "payer_id", *PERIODS)
