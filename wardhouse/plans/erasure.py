"""Erasing patients from every layer of a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import clean_text
from wardhouse.plans import mart
from wardhouse.plans.active_patients import store_payer_patients
from wardhouse.sources.warehouse import DatedTable, Warehouse

# The column that names the patient. The dimension comes last: it leads to the facts, so an
# erasure that stopped midway can simply be run again.
PATIENT_COLUMNS = {
    "bronze_patients": "id", "bronze_encounters": "PATIENT", "bronze_procedures": "PATIENT",
    "silver_patients": "patient_id", "silver_encounters": "patient_id", "silver_procedures": "patient_id",
    "fact_encounter_quarantine": "patient_id", "fact_procedure_quarantine": "patient_id",
    "dim_patient_skipped": "natural_key", "dim_patient": "patient_id",
}


def dates_with(table: DatedTable, condition, chosen: DataFrame) -> list:
    """The dates on which a table has rows that meet `condition` with a row of `chosen`."""
    return [r[0] for r in table.stored().join(chosen, condition, "left_semi").select(table.date_col).distinct().collect()]


def erase_patients(wh: Warehouse, patients: DataFrame) -> None:
    """Erase the patients whose ids are in the column `patient_id` of `patients`, compared after
    cleaning, and correct the mart of every date that counted them.

    Only dates with rows of these patients are rewritten. Keys aren't renumbered, and rows
    quarantined before stay out. An unknown id changes nothing. Readers no longer see the
    rows, but the replaced files still hold them until the folders that each table lists
    in superseded_folders() are deleted."""
    chosen = patients.select(clean_text("patient_id").alias("_chosen")).where("_chosen is not null").distinct().persist()
    states = wh.dim_patient.committed_dates()
    chosen.count()  # Once their size is known, joins with few patients leave the tables where they are.
    versions = wh.dim_patient.read(states[-1:]).join(chosen, F.col("patient_id") == F.col("_chosen"), "left_semi").select(
        F.col("dim_patient_key").alias("_version")).persist()
    versions.count()
    same_version = F.col("dim_patient_key") == F.col("_version")
    facts = [wh.fact_encounter, wh.fact_procedure]
    touched = [dates_with(table, same_version, versions) for table in facts]
    days = sorted(set(touched[0]) | set(touched[1]))
    if days:  # the mart first, from the facts that will be left: they still show what is to be done if this stops
        wh.daily_encounter.write(mart.daily_encounter(
            *(table.read(days).join(versions, same_version, "left_anti") for table in facts)), days)
    for table, dates in zip(facts, touched):
        if dates:
            table.write(table.read(dates).join(versions, same_version, "left_anti"), dates, in_place=True)
    counted = sorted(set(touched[0]) & set(wh.payer_patients.committed_dates()))
    if counted:
        store_payer_patients(wh, counted)
    for name, column in PATIENT_COLUMNS.items():
        table, same_patient = wh.table(name), clean_text(column) == F.col("_chosen")
        dates = dates_with(table, same_patient, chosen)
        if dates:
            table.write(table.stored(dates).join(chosen, same_patient, "left_anti"), dates, in_place=True)
    versions.unpersist()
    chosen.unpersist()
