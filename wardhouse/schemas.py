"""Declared schemas of the sources, the silver tables and the gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- sources (column names keep the extract's case) -------------------------------
PATIENTS = struct(
    ("extract_date", D), ("id", S), ("BIRTHDATE", D), ("DEATHDATE", D), ("PREFIX", S),
    ("FIRST", S), ("LAST", S), ("SUFFIX", S), ("MARITAL", S), ("RACE", S), ("ETHNICITY", S),
    ("GENDER", S), ("BIRTHPLACE", S), ("ADDRESS", S), ("CITY", S), ("STATE", S), ("COUNTY", S),
    ("ZIP", S), ("LAT", T.DoubleType()), ("LON", T.DoubleType()),
)
PAYERS = struct(
    ("extract_date", D), ("id", S), ("NAME", S), ("ADDRESS", S), ("CITY", S),
    ("STATE_HEADQUARTERED", S), ("ZIP", S), ("PHONE", S),
)
ENCOUNTER_CSV_FIELDS = [
    ("id", S), ("START", TS), ("STOP", TS), ("PATIENT", S), ("ORGANIZATION", S), ("PAYER", S),
    ("ENCOUNTERCLASS", S), ("CODE", S), ("DESCRIPTION", S), ("BASE_ENCOUNTER_COST", MONEY),
    ("TOTAL_CLAIM_COST", MONEY), ("PAYER_COVERAGE", MONEY), ("REASONCODE", S), ("REASONDESCRIPTION", S),
]
ENCOUNTERS = struct(*ENCOUNTER_CSV_FIELDS, ("loaded_at", TS))
PROCEDURES = struct(
    ("START", TS), ("STOP", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", S), ("DESCRIPTION", S),
    ("BASE_COST", MONEY), ("REASONCODE", S), ("REASONDESCRIPTION", S), ("loaded_at", TS),
)
ORGANIZATIONS = struct(("extract_date", D), ("id", S), ("NAME", S), ("CITY", S), ("TYPE", S))
ENCOUNTER_FILES = struct(("file_name", S), ("line_no", L), ("line", S))

SOURCES = {
    "patients": PATIENTS,
    "payers": PAYERS,
    "organizations": ORGANIZATIONS,
    "encounters": ENCOUNTERS,
    "procedures": PROCEDURES,
    "encounter_files": ENCOUNTER_FILES,
}

# --- silver ----------------------------------------------------------------------
SILVER_PATIENTS = struct(
    ("patient_id", S), ("patient_fullname", S), ("birth_date", D), ("death_date", D),
    ("marital_status", S), ("race", S), ("ethnicity", S), ("gender", S), ("birth_place", S),
    ("address", S), ("city", S), ("state", S), ("county", S), ("zip", S),
)
SILVER_PAYERS = struct(("payer_id", S), ("payer_name", S), ("address", S), ("city", S), ("zip", S))
SILVER_ORGANIZATIONS = struct(("organization_id", S), ("organization_name", S), ("city", S), ("organization_type", S))
SILVER_ENCOUNTERS = struct(
    ("encounter_id", S), ("start_time", TS), ("stop_time", TS), ("patient_id", S), ("payer_id", S),
    ("encounter_class", S), ("code", S), ("description", S), ("base_cost_amount", MONEY),
    ("claim_amount", MONEY), ("coverage_amount", MONEY), ("reason_code", S),
    ("reason_description", S), ("loaded_at", TS),
)
SILVER_PROCEDURES = struct(
    ("start_time", TS), ("stop_time", TS), ("patient_id", S), ("encounter_id", S), ("code", S),
    ("description", S), ("base_cost_amount", MONEY), ("reason_code", S), ("reason_description", S),
    ("loaded_at", TS),
)

# --- gold ------------------------------------------------------------------------
VALIDITY = [("start_date", D), ("end_date", D), ("is_active", B)]
DIM_PATIENT_ATTRS = [
    ("patient_id", S), ("patient_fullname", S), ("birth_date", D), ("death_date", D),
    ("marital_status", S), ("race", S), ("ethnicity", S), ("gender", S), ("birth_place", S),
    ("address", S), ("city", S), ("state", S), ("county", S), ("zip", I),
]
DIM_PATIENT = struct(("dim_patient_key", L), *DIM_PATIENT_ATTRS, *VALIDITY)
DIM_PAYER_ATTRS = [("payer_id", S), ("payer_name", S), ("address", S), ("city", S), ("zip", I)]
DIM_PAYER = struct(("dim_payer_key", L), *DIM_PAYER_ATTRS, *VALIDITY)
DIM_ORGANIZATION = struct(("dim_organization_key", L), *((f.name, f.dataType) for f in SILVER_ORGANIZATIONS.fields), *VALIDITY)
DIMENSIONS = {"dim_patient": DIM_PATIENT, "dim_payer": DIM_PAYER, "dim_organization": DIM_ORGANIZATION}
FACT_ENCOUNTER = struct(
    ("date", D), ("encounter_id", S), ("dim_patient_key", L), ("dim_payer_key", L),
    ("encounter_class", S), ("code", S), ("description", S), ("reason_code", S),
    ("reason_description", S), ("start_time", TS), ("stop_time", TS), ("base_cost_amount", MONEY),
    ("claim_amount", MONEY), ("coverage_amount", MONEY), ("patient_pay_amount", MONEY),
    ("length_of_stay_num", I),
)
FACT_PROCEDURE = struct(
    ("date", D), ("dim_patient_key", L), ("encounter_id", S), ("code", S), ("description", S),
    ("reason_code", S), ("reason_description", S), ("start_time", TS), ("stop_time", TS),
    ("base_cost_amount", MONEY), ("duration_minute_num", I),
)
DAILY_ENCOUNTER = struct(
    ("date", D), ("dim_patient_key", L), ("dim_payer_key", L), ("total_encounter_num", L),
    ("total_procedure_num", L), ("total_diagnosis_num", L), ("total_claim_amount", MONEY),
    ("total_coverage_amount", MONEY), ("total_patient_pay_amount", MONEY),
)

# Required (NOT NULL) columns of the gold tables, keys included.
REQUIRED = {
    "dim_patient": ["patient_id", "patient_fullname"],
    "dim_payer": ["payer_id", "payer_name"],
    "fact_encounter": ["encounter_id", "dim_patient_key", "dim_payer_key", "encounter_class"],
    "fact_procedure": ["encounter_id", "code", "dim_patient_key"],
    "daily_encounter": ["date", "dim_patient_key", "dim_payer_key"],
}
KEYS = {
    "dim_patient": ["dim_patient_key"],
    "dim_payer": ["dim_payer_key"],
    "fact_encounter": ["encounter_id"],
    "fact_procedure": ["encounter_id", "code"],
    "daily_encounter": ["date", "dim_patient_key", "dim_payer_key"],
}


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
