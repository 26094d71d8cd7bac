"""How the daily mart looked when each date was loaded, next to how it looks now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.temporal import date_range
from wardhouse.jobs import sqltext
from wardhouse.jobs.window import RUN_END, RUN_START
from wardhouse.plans import arrivals, facts, gold, mart
from wardhouse.sources.tables import Sources

MEASURES = {"encounter_num": "total_encounter_num", "procedure_num": "total_procedure_num",
            "claim_amount": "total_claim_amount", "coverage_amount": "total_coverage_amount",
            "patient_pay_amount": "total_patient_pay_amount"}


def _named(daily: DataFrame, prefix: str) -> DataFrame:
    return daily.select(*mart.GROUP, *(F.col(c).alias(f"{prefix}_{n}") for n, c in MEASURES.items()))


def mart_as_arrived(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Each date's mart from the rows that had arrived by its run, beside the mart from all
    rows: what late rows changed. A group that one of them lacks has counts of 0 there."""
    src = Sources.read(spark, folder)
    patient, payer = gold.build_dimensions(src, RUN_START, end)
    final = gold.build_facts(src, patient, payer, start, end).daily_encounter
    encounters = facts.split_encounters(facts.encounter_fact_rows(
        arrivals.arrived_encounters(src.encounters, start, end), patient, payer, start, end))[0]
    procedures = facts.split_procedures(facts.procedure_fact_rows(
        arrivals.arrived_procedures(src.procedures, start, end), patient, start, end))[0]
    both = _named(mart.daily_encounter(encounters, procedures), "arrived").join(_named(final, "final"), mart.GROUP, "full")
    return both.fillna(0, [f"{p}_{n}" for p in ("arrived", "final") for n in ("encounter_num", "procedure_num")])


def _as_arrived_sql(start: str, end: str) -> str:
    """Day by day: the mart of each date over tables cut to what had arrived."""
    days = []
    for d in date_range(start, end):
        cut = f"loaded_at <= DATE '{d}' + INTERVAL 1 DAY + INTERVAL 1 HOUR"
        days.append(f"""SELECT * FROM (WITH encounters AS (SELECT * FROM main.encounters WHERE {cut}),
procedures AS (SELECT * FROM main.procedures WHERE {cut}) SELECT * FROM ({sqltext.daily_encounter(str(d), str(d))}))""")
    picked = ", ".join(
        f"coalesce({p}.{c}, 0) AS {n}_{m}" if m.endswith("num") else f"{p}.{c} AS {n}_{m}"
        for p, n in (("a", "arrived"), ("f", "final")) for m, c in MEASURES.items())
    return f"""WITH a AS ({" UNION ALL ".join(days)}), f AS ({sqltext.daily_encounter(start, end)})
SELECT date, dim_patient_key, dim_payer_key, {picked}
FROM a FULL JOIN f USING (date, dim_patient_key, dim_payer_key)"""


MART_AS_ARRIVED_SQL = _as_arrived_sql("2022-01-01", "2022-01-12")
