"""The daily mart: encounter and procedure facts rolled up per day, patient version and
payer version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse import schemas

GROUP = ["date", "dim_patient_key", "dim_payer_key"]


def _money(c) -> F.Column:
    return F.sum(c).cast("decimal(18,2)")


def daily_encounter(fact_encounter: DataFrame, fact_procedure: DataFrame, fan_out: bool = False) -> DataFrame:
    """Per (date, patient key, payer key): encounters, same-day procedures and diagnoses,
    and claim, coverage and patient-pay totals.

    A procedure counts only on its encounter's fact date. Procedures are counted per
    (encounter, date) before the join, so each encounter's money is summed once. With
    fan_out=True each encounter is instead paired with every same-day procedure and its
    money repeats once per pair, the inflated totals of a join-then-sum mart.
    """
    enc = fact_encounter.select(*GROUP, "encounter_id", "claim_amount", "coverage_amount", "patient_pay_amount")
    if fan_out:
        procs = fact_procedure.select("date", "encounter_id", "code")
        joined = enc.join(procs, ["date", "encounter_id"], "left")
        out = joined.groupBy(*GROUP).agg(
            F.count_distinct("encounter_id").alias("total_encounter_num"),
            F.count("code").alias("total_procedure_num"),
            F.count("code").alias("total_diagnosis_num"),
            _money("claim_amount").alias("total_claim_amount"),
            _money("coverage_amount").alias("total_coverage_amount"),
            _money("patient_pay_amount").alias("total_patient_pay_amount"),
        )
    else:
        per_encounter = fact_procedure.groupBy("date", "encounter_id").agg(
            F.count(F.lit(1)).alias("_procedures"), F.count("code").alias("_diagnoses")
        )
        joined = enc.join(per_encounter, ["date", "encounter_id"], "left")
        out = joined.groupBy(*GROUP).agg(
            F.count(F.lit(1)).alias("total_encounter_num"),
            F.coalesce(F.sum("_procedures"), F.lit(0)).alias("total_procedure_num"),
            F.coalesce(F.sum("_diagnoses"), F.lit(0)).alias("total_diagnosis_num"),
            _money("claim_amount").alias("total_claim_amount"),
            _money("coverage_amount").alias("total_coverage_amount"),
            _money("patient_pay_amount").alias("total_patient_pay_amount"),
        )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DAILY_ENCOUNTER.fields])
