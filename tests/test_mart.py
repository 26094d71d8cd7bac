import datetime as dt
from decimal import Decimal

from wardhouse import schemas
from wardhouse.plans.mart import daily_encounter

D1, D3 = dt.date(2022, 1, 1), dt.date(2022, 1, 3)


def facts(spark):
    t = dt.datetime(2022, 1, 3, 10)
    enc = spark.createDataFrame(
        [(D3, "e1", 1, 1, "AMBULATORY", None, None, None, None, t, t, Decimal("50.00"), Decimal("100.00"),
          Decimal("60.00"), Decimal("40.00"), 0),
         (D3, "e2", 1, 1, "AMBULATORY", None, None, None, None, t, t, Decimal("5.00"), None, None, None, 0)],
        schemas.FACT_ENCOUNTER)
    proc = spark.createDataFrame(
        [(D3, 1, "e1", c, None, None, None, t, t, Decimal("1.00"), 1) for c in ("a", "b", "c")]
        + [(D1, 1, "e2", "x", None, None, None, t, t, Decimal("1.00"), 1)],
        schemas.FACT_PROCEDURE)
    return enc, proc


def test_money_counted_once_per_encounter(spark):
    enc, proc = facts(spark)
    r = daily_encounter(enc, proc).first()
    assert (r.total_encounter_num, r.total_procedure_num, r.total_diagnosis_num) == (2, 3, 3)
    assert r.total_claim_amount == Decimal("100.00")
    assert r.total_patient_pay_amount == Decimal("40.00")


def test_fan_out_repeats_money_per_procedure(spark):
    enc, proc = facts(spark)
    r = daily_encounter(enc, proc, fan_out=True).first()
    assert (r.total_encounter_num, r.total_procedure_num) == (2, 3)
    assert r.total_claim_amount == Decimal("300.00")
