"""Bronze and silver jobs: land one run date into a fresh warehouse and read it back.

The warehouse lives in a new folder under the session's checkpoint folder, so a job
never touches another run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse import schemas
from wardhouse.functions.temporal import as_date
from wardhouse.jobs.window import RUN_DATE
from wardhouse.plans import loads
from wardhouse.session import scratch_root
from wardhouse.sources.tables import Sources
from wardhouse.sources.warehouse import Warehouse
from wardhouse.jobs import sqltext


def landed(spark: SparkSession, folder: str, name: str, day=RUN_DATE, with_silver: bool = False) -> Warehouse:
    """A new warehouse holding one table's bronze (and optionally silver) partition of `day`."""
    wh = Warehouse(spark, scratch_root(spark, "layers"))
    days = [as_date(day)]
    loads.land_bronze(wh, Sources.read(spark, folder), days, [name])
    if with_silver:
        loads.land_silver(wh, days, names=[name])
    return wh


def _bronze(spark, folder, day, name, schema) -> DataFrame:
    return landed(spark, folder, name, day).table(f"bronze_{name}").read([day]).select(*schemas.names(schema))


def bronze_patients(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """The full patient snapshot of `day`, landed unchanged as bronze partition load_date=day."""
    return _bronze(spark, folder, day, "patients", schemas.PATIENTS)


def bronze_payers(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """The full payer snapshot of `day`, landed unchanged."""
    return _bronze(spark, folder, day, "payers", schemas.PAYERS)


def bronze_encounters(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Encounter rows that start or stop on `day`, landed unchanged."""
    return _bronze(spark, folder, day, "encounters", schemas.ENCOUNTERS)


def bronze_procedures(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Procedure rows that start or stop on `day`, landed unchanged."""
    return _bronze(spark, folder, day, "procedures", schemas.PROCEDURES)


def _silver(spark, folder, day, name, schema) -> DataFrame:
    wh = landed(spark, folder, name, day, with_silver=True)
    return wh.table(f"silver_{name}").read([day]).select(*schemas.names(schema))


def silver_patients(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Cleaned patient snapshot of `day`: ids and text cleaned, names title-cased and
    joined, marital status and gender decoded."""
    return _silver(spark, folder, day, "patients", schemas.SILVER_PATIENTS)


def silver_payers(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Cleaned payer snapshot of `day`."""
    return _silver(spark, folder, day, "payers", schemas.SILVER_PAYERS)


def silver_encounters(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Cleaned and renamed encounter increment of `day`."""
    return _silver(spark, folder, day, "encounters", schemas.SILVER_ENCOUNTERS)


def silver_procedures(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Cleaned and renamed procedure increment of `day`."""
    return _silver(spark, folder, day, "procedures", schemas.SILVER_PROCEDURES)


# Reference SQL (DuckDB) for the cleaned patient snapshot of the default run date.
SILVER_PATIENTS_SQL = ("SELECT * EXCLUDE (load_date) FROM (" + sqltext.silver_patients_select()
                       + ") WHERE load_date = DATE '2022-01-05'")

BRONZE_PATIENTS_SQL = sqltext.bronze_snapshot("patients", "2022-01-05")
BRONZE_PAYERS_SQL = sqltext.bronze_snapshot("payers", "2022-01-05")
BRONZE_ENCOUNTERS_SQL = sqltext.bronze_increment("encounters", "2022-01-05")
BRONZE_PROCEDURES_SQL = sqltext.bronze_increment("procedures", "2022-01-05")
SILVER_PAYERS_SQL = ("SELECT * EXCLUDE (load_date) FROM (" + sqltext.silver_payers_select()
                     + ") WHERE load_date = DATE '2022-01-05'")
SILVER_ENCOUNTERS_SQL = sqltext.silver_encounters_select(BRONZE_ENCOUNTERS_SQL)
SILVER_PROCEDURES_SQL = sqltext.silver_procedures_select(BRONZE_PROCEDURES_SQL)
