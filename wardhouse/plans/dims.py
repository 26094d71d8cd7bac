"""Gold dimensions: the patient, payer and organization type-2 histories built from silver snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse import schemas
from wardhouse.functions.text import digits_to_int
from wardhouse.operators import scd2
from wardhouse.plans.bronze import snapshots_between
from wardhouse.plans.silver import silver_organizations, silver_patients, silver_payers

PATIENT_ATTRS = [n for n, _ in schemas.DIM_PATIENT_ATTRS]
PAYER_ATTRS = [n for n, _ in schemas.DIM_PAYER_ATTRS]
LOAD_DATE = "load_date"


class DimSpec:
    def __init__(self, name, natural_key, surrogate, attrs, required, silver_fn):
        self.name, self.natural_key, self.surrogate = name, natural_key, surrogate
        self.attrs, self.required, self.silver_fn = attrs, required, silver_fn


PATIENT = DimSpec("dim_patient", "patient_id", "dim_patient_key", PATIENT_ATTRS, ["patient_fullname"], silver_patients)
PAYER = DimSpec("dim_payer", "payer_id", "dim_payer_key", PAYER_ATTRS, ["payer_name"], silver_payers)
ORGANIZATION = DimSpec("dim_organization", "organization_id", "dim_organization_key",
                       schemas.names(schemas.SILVER_ORGANIZATIONS), [], silver_organizations)


def conform(silver_rows: DataFrame, spec: DimSpec) -> DataFrame:
    """Cast silver rows to the dimension's types: the zip becomes an integer made from
    its digits (NULL stays NULL)."""
    return silver_rows.withColumn("zip", digits_to_int("zip")) if "zip" in spec.attrs else silver_rows


def prepare(silver_rows: DataFrame, spec: DimSpec) -> scd2.Prepared:
    """One fingerprinted row per (load date, id); conflicting ids and NULL names skipped."""
    return scd2.prepare_snapshots(conform(silver_rows, spec), spec.natural_key, spec.attrs, LOAD_DATE, spec.required)


def silver_snapshots(raw: DataFrame, spec: DimSpec, start, end) -> DataFrame:
    """Silver rows of every snapshot date in [start, end], tagged with load_date."""
    return spec.silver_fn(snapshots_between(raw, start, end, LOAD_DATE), keep=[LOAD_DATE])


def history(silver_rows: DataFrame, spec: DimSpec, prior: DataFrame | None = None, append_only: bool = False) -> DataFrame:
    """Apply the snapshots of silver_rows, date by date in order, to prior (or to empty)."""
    prepared = prepare(silver_rows, spec).rows
    fn = scd2.scd2_append_only if append_only else scd2.scd2_apply
    return fn(prepared, spec.natural_key, spec.attrs, spec.surrogate, LOAD_DATE, prior)


def history_between(raw: DataFrame, spec: DimSpec, start, end, prior: DataFrame | None = None,
                    append_only: bool = False) -> DataFrame:
    return history(silver_snapshots(raw, spec, start, end), spec, prior, append_only)


def known_between(raw: DataFrame, spec: DimSpec, start, end) -> DataFrame:
    """From which date on each id has a valid version, as one open version without a number. Enough
    to tell which facts find a version, and much cheaper than the history."""
    rows = prepare(silver_snapshots(raw, spec, start, end), spec).rows
    return rows.groupBy(spec.natural_key).agg(F.min(LOAD_DATE).alias("start_date")).select(
        spec.natural_key, F.lit(1).cast("long").alias(spec.surrogate), "start_date",
        F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("is_active"))


def skipped_between(raw: DataFrame, spec: DimSpec, start, end) -> DataFrame:
    return prepare(silver_snapshots(raw, spec, start, end), spec).skipped


def order_columns(dim: DataFrame, spec: DimSpec) -> DataFrame:
    return dim.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DIMENSIONS[spec.name].fields])
