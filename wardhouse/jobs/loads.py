"""Whole-warehouse load jobs over a fresh warehouse folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import schemas
from wardhouse.functions.temporal import as_date, date_range
from wardhouse.jobs.window import RUN_DATE, RUN_END, RUN_START
from wardhouse.operators.pit import for_lookups
from wardhouse.plans import active_patients, dims, erasure, loads
from wardhouse.session import scratch_root
from wardhouse.sources.tables import Sources, read_table
from wardhouse.sources.warehouse import Warehouse
from wardhouse.jobs import sqltext

MART_COLUMNS = schemas.names(schemas.DAILY_ENCOUNTER)


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_root(spark, name))


def dimension_warehouse(spark: SparkSession, folder: str, specs: list[dims.DimSpec], start=RUN_START, end=RUN_END) -> Warehouse:
    """A fresh warehouse that holds the given dimensions, loaded from the snapshots of
    [start, end] through bronze and silver, with one state for each date."""
    wh = new_warehouse(spark, specs[0].name)
    days = date_range(start, end)
    for spec in specs:
        table = f"{spec.name.removeprefix('dim_')}s"
        raw = read_table(spark, folder, table)
        loads.guard_dimension(wh, spec.name, days[0])
        loads.land_snapshots(wh, table, raw, days)
        loads.land_silver(wh, days, names=[table])
        loads.load_dimension(wh, spec, days).unpersist()
    return wh


def load_day(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Load every date before `day` from the window start, then run the daily load of
    `day` from raw extracts to mart; returns the mart rows of `day`."""
    d = as_date(day)
    wh = new_warehouse(spark, "load-day")
    src = Sources.read(spark, folder)
    if d > RUN_START:
        loads.backfill_range(wh, src, RUN_START, d - dt.timedelta(days=1))
    return loads.load_day(wh, src, d).select(*MART_COLUMNS)


def load_date(spark: SparkSession, folder: str, warehouse: str, day, rules: str = loads.CORRECTED) -> DataFrame:
    """The daily run: load `day` from the extracts in `folder` into the warehouse stored in the
    folder `warehouse`, which is begun if it is empty; returns the mart rows of `day`.

    A date that is loaded already, and rules other than those the warehouse was loaded by, are
    refused before anything is written."""
    if rules not in (loads.CORRECTED, loads.AS_WRITTEN):
        raise ValueError(f"unknown rules: {rules}")
    wh = Warehouse(spark, warehouse)
    return loads.load_day(wh, Sources.read(spark, folder), day, as_written=rules == loads.AS_WRITTEN).select(*MART_COLUMNS)


def backfill_range(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Load [start, end] from an empty warehouse; returns the mart rows of the range."""
    wh = new_warehouse(spark, "backfill")
    return loads.backfill_range(wh, Sources.read(spark, folder), start, end).select(*MART_COLUMNS)


def payer_active_patients(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Each payer's distinct patients per day, over seven days and to date, after a backfill."""
    wh, days = new_warehouse(spark, "active-patients"), date_range(start, end)
    loads.backfill_range(wh, Sources.read(spark, folder), start, end)
    active_patients.store_payer_patients(wh, days)
    return active_patients.payer_active_patients(wh, days)


def backfill_from_csv(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """The daily mart after loading the whole window from CSV extracts in `folder`."""
    wh = new_warehouse(spark, "backfill-csv")
    src = Sources.read_csv(spark, folder).stored(spark, scratch_root(spark, "extracts"))
    return loads.backfill_range(wh, src, start, end).select(*MART_COLUMNS)


def backfill_as_written(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """The daily mart under the simpler rules of the original reports, to see what the corrected
    rules change."""
    wh = new_warehouse(spark, "as-written")
    return loads.backfill_range(wh, Sources.read(spark, folder), start, end, as_written=True).select(*MART_COLUMNS)


def erase_patients(spark: SparkSession, folder: str, ending: str = "00", start=RUN_START, end=RUN_END) -> DataFrame:
    """Load the window, erase every patient whose id ends in `ending`, and return the mart."""
    wh, src = new_warehouse(spark, "erasure"), Sources.read(spark, folder)
    loads.backfill_range(wh, src, start, end)
    erasure.erase_patients(wh, src.patients.where(F.col("id").endswith(ending)).select(F.col("id").alias("patient_id")))
    return wh.daily_encounter.read().select(*MART_COLUMNS)


def resume_backfill(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END,
                    first_stop: int = 4, stop_after: str = "fact_encounter") -> DataFrame:
    """A backfill that stops twice, then finishes when restarted with the same range.

    The first run completes `first_stop` dates; the second stops after the `stop_after`
    step of the remaining dates; the third resumes, skipping completed dates and
    replacing the partial writes. The result equals an uninterrupted backfill.
    """
    wh = new_warehouse(spark, "resume")
    src = Sources.read(spark, folder)
    s = as_date(start)
    loads.backfill_range(wh, src, s, s + dt.timedelta(days=first_stop - 1))
    try:
        loads.backfill_range(wh, src, s, end, stop_after=stop_after)
    except loads.LoadInterrupted:
        pass
    return loads.backfill_range(wh, src, s, end).select(*MART_COLUMNS)


def fact_encounter_upsert(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END, cutoff=None,
                          batches: int = 3) -> DataFrame:
    """Apply the encounter feed (rows loaded up to `cutoff`, all by default) as upserts
    in `batches` batches in arbitrary order, then replay the first batch; returns the
    merged encounter fact, one current row per finished encounter."""
    from wardhouse.plans import gold
    from wardhouse.sources.warehouse import BucketedTable
    wh = new_warehouse(spark, "upsert")
    src = Sources.read(spark, folder)
    feed = src.encounters
    if cutoff is not None:
        feed = feed.where(F.col("loaded_at") <= F.lit(str(cutoff)).cast("timestamp_ntz"))
    dim_patient, dim_payer = gold.build_dimensions(src, RUN_START, end)
    dim_patient, dim_payer = for_lookups(dim_patient.persist()), for_lookups(dim_payer.persist())
    latest = BucketedTable(spark, f"{wh.root}/state/encounter_latest", schemas.ENCOUNTERS, "id")
    bucket = F.pmod(F.xxhash64("id", "loaded_at"), F.lit(batches))
    order = list(range(batches - 1, -1, -1)) + [batches - 1]
    for b in order:
        loads.upsert_encounter_facts(wh, latest, feed.where(bucket == b), dim_patient, dim_payer, start, end)
    return wh.fact_encounter.read(None).where(
        F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))).select(*schemas.names(schemas.FACT_ENCOUNTER))


def restate_late_days(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Build the warehouse from the rows that had arrived by the last run of the window,
    then restate the dates that missed late rows; returns the restated mart rows."""
    from wardhouse.functions.temporal import run_time
    wh = new_warehouse(spark, "restate")
    full = Sources.read(spark, folder)
    cut = F.lit(run_time(end).isoformat(sep=" ")).cast("timestamp_ntz")
    arrived = Sources(full.patients, full.payers, full.encounters.where(F.col("loaded_at") <= cut),
                      full.procedures.where(F.col("loaded_at") <= cut))
    loads.backfill_range(wh, arrived, start, end)
    return loads.restate_late_days(wh, full, start, end).select(*MART_COLUMNS)


# Reference SQL (DuckDB): the mart of the default run date, and of the whole window.
LOAD_DAY_SQL = sqltext.daily_encounter("2022-01-05", "2022-01-05")
BACKFILL_RANGE_SQL = sqltext.daily_encounter("2022-01-01", "2022-01-12")
FACT_ENCOUNTER_UPSERT_SQL = sqltext.fact_encounter_rows("2022-01-01", "2022-01-12")
LOAD_DAY_AS_WRITTEN_SQL = f"SELECT * FROM ({sqltext.mart_as_written('2022-01-01', '2022-01-05')}) WHERE date = DATE '2022-01-05'"
BACKFILL_AS_WRITTEN_SQL = sqltext.mart_as_written("2022-01-01", "2022-01-12")
PAYER_ACTIVE_PATIENTS_SQL = sqltext.payer_active_patients("2022-01-01", "2022-01-12")
ERASE_PATIENTS_SQL = sqltext.mart_without_patients("2022-01-01", "2022-01-12", "00")
RESTATE_LATE_DAYS_SQL = sqltext.restated_days("2022-01-01", "2022-01-12")
