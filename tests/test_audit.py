"""Checks and changes of a stored warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardhouse.operators.scd2 import SEVERAL, only_valid_versions
from wardhouse.plans import audit, erasure, loads
from wardhouse.session import scratch_root
from wardhouse.sources.tables import Sources
from wardhouse.sources.warehouse import Warehouse

DAYS = [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]


def contents(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


@pytest.fixture(scope="module")
def loaded(spark, small):
    wh = Warehouse(spark, scratch_root(spark, "test-audit"))
    loads.backfill_range(wh, Sources.read(spark, small), *DAYS)
    return wh


def test_a_lost_fact_row_is_found(loaded):
    assert all(r.matches for r in audit.reconcile_mart(loaded, *DAYS).collect())
    rows = loaded.fact_encounter.read([DAYS[1]])
    kept = contents(loaded.fact_encounter)
    loaded.fact_encounter.write(rows.where(F.col("encounter_id") != rows.agg(F.min("encounter_id")).first()[0]), [DAYS[1]])
    assert [r.matches for r in audit.reconcile_mart(loaded, *DAYS).orderBy("date").collect()] == [True, False]
    loaded.fact_encounter.write(rows, [DAYS[1]])
    assert contents(loaded.fact_encounter) == kept


def test_erasing_leaves_no_trace_and_repeats_safely(loaded, spark):
    names = ["fact_encounter", "fact_procedure", "daily_encounter", "dim_patient"]
    before = [contents(loaded.table(n)) for n in names]
    erasure.erase_patients(loaded, spark.createDataFrame([("nobody",), (None,)], "patient_id string"))
    assert [contents(loaded.table(n)) for n in names] == before
    key = loaded.fact_encounter.read([DAYS[0]]).agg(F.min("dim_patient_key")).first()[0]
    patient = loaded.dim_patient.read([DAYS[1]]).where(F.col("dim_patient_key") == key).select("patient_id")
    patient = spark.createDataFrame(patient.collect(), "patient_id string")
    erasure.erase_patients(loaded, patient)
    once = [contents(loaded.table(n)) for n in names]
    assert once != before
    assert all(r.matches for r in audit.reconcile_mart(loaded, *DAYS).collect())
    for name, column in erasure.PATIENT_COLUMNS.items():
        rows = loaded.table(name).read()
        assert not rows.join(patient, erasure.clean_text(rows[column]) == patient["patient_id"], "left_semi").count(), name
    erasure.erase_patients(loaded, patient)
    assert [contents(loaded.table(n)) for n in names] == once
    assert loaded.dim_patient.superseded_folders()


def test_removed_dates_are_gone_until_written_again(spark):
    table = Warehouse(spark, scratch_root(spark, "test-remove")).daily_encounter
    row = spark.createDataFrame([(d, 1, 1, 1, 0, 0) for d in DAYS], "date date, dim_patient_key long, dim_payer_key long, "
                                "total_encounter_num long, total_procedure_num long, total_diagnosis_num long").withColumns(
        {c: F.lit(1) for c in ("total_claim_amount", "total_coverage_amount", "total_patient_pay_amount")})
    table.write(row, DAYS)
    table.remove(DAYS[1:])
    assert table.committed_dates() == DAYS[:1] and table.read().count() == 1
    table.write(row, DAYS[1:])
    assert table.committed_dates() == DAYS and table.read().count() == 2


def test_a_second_open_version_hides_the_key(spark):
    rows = [(1, "a", DAYS[0]), (2, "a", DAYS[1]), (3, "a", DAYS[1] + dt.timedelta(1)), (4, "b", DAYS[1])]
    got = only_valid_versions(spark.createDataFrame(rows, "k long, id string, start_date date"), "id", "k").collect()
    assert {tuple(r) for r in got} == {("a", 1, DAYS[0], DAYS[1], False), ("a", SEVERAL, DAYS[1], None, True),
                                       ("b", 4, DAYS[1], None, True)}
