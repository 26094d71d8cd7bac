"""The whole gold layer for a range of run dates as one lazy, set-based plan.

Loading dates S..E one at a time and this single pass give the same tables: each
dimension history is computed over all snapshot dates at once, and every fact row is
joined to the dimension version valid on its own date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardhouse.operators.pit import for_lookups
from wardhouse.plans import dims, facts, mart
from wardhouse.sources.tables import Sources


@dataclass
class Gold:
    dim_patient: DataFrame
    dim_payer: DataFrame
    fact_encounter: DataFrame
    fact_procedure: DataFrame
    daily_encounter: DataFrame
    encounter_quarantine: DataFrame
    procedure_quarantine: DataFrame


def build_dimensions(sources: Sources, start, end, prior_patient: DataFrame | None = None,
                     prior_payer: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    patient = dims.history_between(sources.patients, dims.PATIENT, start, end, prior_patient)
    payer = dims.history_between(sources.payers, dims.PAYER, start, end, prior_payer)
    return dims.order_columns(patient, dims.PATIENT), dims.order_columns(payer, dims.PAYER)


def build_facts(sources: Sources, dim_patient: DataFrame, dim_payer: DataFrame, start, end) -> Gold:
    patient_keys, payer_keys = for_lookups(dim_patient), for_lookups(dim_payer)
    enc_rows = facts.encounter_fact_rows(facts.encounter_candidates(sources.encounters, start, end),
                                         patient_keys, payer_keys, start, end)
    fact_enc, enc_q = facts.split_encounters(enc_rows)
    proc_rows = facts.procedure_fact_rows(facts.procedure_candidates(sources.procedures, start, end),
                                          patient_keys, start, end)
    fact_proc, proc_q = facts.split_procedures(proc_rows)
    daily = mart.daily_encounter(fact_enc, fact_proc)
    return Gold(dim_patient, dim_payer, fact_enc, fact_proc, daily, enc_q, proc_q)


def build_gold(sources: Sources, start, end, prior_patient: DataFrame | None = None,
               prior_payer: DataFrame | None = None) -> Gold:
    dim_patient, dim_payer = build_dimensions(sources, start, end, prior_patient, prior_payer)
    return build_facts(sources, dim_patient, dim_payer, start, end)
