"""Whole-warehouse loads: one run date (load_day) and a range of dates (backfill_range).

load_day runs the steps of one date in a fixed order: land and clean the four
extracts, update both dimensions, load both facts, then the mart. Every gold write is
preceded by its rerun guard and checks; the first failure stops the run, and tables
of later steps stay untouched.

backfill_range gives the same tables as load_day for each date in order, but runs
each step once for all pending dates: dimension histories come from one window pass,
facts join the version valid on their own date, and each table is written in one job.
Tables that don't need each other are written side by side and become visible in order.
Dates whose mart is committed are complete and never reloaded, so rerunning a stopped
backfill resumes it; partial writes of unfinished dates are replaced, never appended to.
A daily load that stopped midway is finished by backfill_range too.

reload_from takes a date and all later ones out and loads them again.

With as_written=True a load follows the simpler rules of the original reports: only the
first disallowed character of a text is deleted, dimension versions are never closed, and
the mart repeats an encounter's money for each of its procedures. Rows for which several
versions are valid are quarantined. A warehouse keeps to the rules of its first load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse import schemas
from wardhouse.functions.temporal import as_date, date_range
from wardhouse.operators import scd2
from wardhouse.operators.checks import DataQualityError, LoadRefused, ensure_new_keys
from wardhouse.operators.pit import for_lookups
from wardhouse.plans import bronze, dims, facts, mart, silver
from wardhouse.sources.tables import Sources
from wardhouse.sources.warehouse import Warehouse

LOAD_DATE = "load_date"
CORRECTED, AS_WRITTEN = "corrected", "as_written"  # the rules of a warehouse
STEPS = [
    "bronze_patients", "bronze_payers", "bronze_encounters", "bronze_procedures",
    "silver_patients", "silver_payers", "silver_encounters", "silver_procedures",
    "dim_patient", "dim_payer", "fact_encounter", "fact_procedure", "daily_encounter",
]


class LoadInterrupted(RuntimeError):
    """Raised when a load is told to stop after a given step."""


def _stop(step: str, stop_after: str | None) -> None:
    if stop_after == step:
        raise LoadInterrupted(f"stopped after {step}")


def _at_once() -> None:
    """The turn of a table that waits for no other."""


def in_turn(*loads: Callable[[Callable[[], None]], object]) -> list:
    """Run loads that don't read each other's tables side by side; returns their results.

    Each is given a function to call before it commits, which waits until all loads before it are
    done and raises if one failed. So of a failed load and those after it nothing is seen."""
    with ThreadPoolExecutor(len(loads)) as pool:
        running = []
        for load in loads:
            running.append(pool.submit(inheritable_thread_target(load), running[-1].result if running else _at_once))
    return [r.result() for r in running]


def _day_lit(day) -> F.Column:
    return F.lit(as_date(day))


# --- bronze and silver ---------------------------------------------------------------

def land_bronze(wh: Warehouse, src: Sources, days: list[dt.date], names: Sequence[str] | None = None) -> None:
    """Land the snapshots and increments of `days` (each table in one write); all tables, or
    only those named."""
    def land(name: str, turn: Callable[[], None]) -> None:
        raw = getattr(src, name)
        if name in ("patients", "payers"):
            land_snapshots(wh, name, raw, days, turn)
        else:
            rows = bronze.increments_between(raw, days[0], days[-1], date_col=LOAD_DATE)
            wh.table(f"bronze_{name}").write(rows, days, check=lambda _: turn(), in_place=True)

    in_turn(*(partial(land, name) for name in names or DAILY))


def land_snapshots(wh: Warehouse, name: str, raw: DataFrame, days: list[dt.date], turn: Callable[[], None] = _at_once) -> None:
    rows = bronze.snapshots_between(raw, days[0], days[-1], LOAD_DATE)
    wh.table(f"bronze_{name}").write(rows, days, check=lambda _: turn(), in_place=True)


DAILY = ["patients", "payers", "encounters", "procedures"]  # what a daily load takes
SILVER = {
    "patients": silver.silver_patients,
    "payers": silver.silver_payers,
    "organizations": silver.silver_organizations,
    "encounters": silver.silver_encounters,
    "procedures": silver.silver_procedures,
}


def land_silver(wh: Warehouse, days: list[dt.date], stop_after: str | None = None,
                names: Sequence[str] | None = None, as_written: bool = False) -> None:
    def land(name: str, turn: Callable[[], None]) -> None:
        rows = SILVER[name](wh.table(f"bronze_{name}").read(days), keep=[LOAD_DATE], first_only=as_written)
        wh.table(f"silver_{name}").write(rows, days, check=lambda _: turn(), in_place=True)

    names = list(names or DAILY)
    last = next((name for name in names if stop_after == f"silver_{name}"), names[-1])
    in_turn(*(partial(land, name) for name in names[:names.index(last) + 1]))
    _stop(f"silver_{last}", stop_after)


# --- dimensions ----------------------------------------------------------------------

def guard_dimension(wh: Warehouse, name: str, day) -> None:
    loaded = wh.table(name).committed_dates()
    if loaded and loaded[-1] >= as_date(day):
        raise LoadRefused(f"{name}: run date {as_date(day)} is not after the last loaded date {loaded[-1]}")


def load_dimension(wh: Warehouse, spec: dims.DimSpec, days: list[dt.date], as_written: bool = False,
                   turn: Callable[[], None] = _at_once) -> DataFrame:
    """Apply the silver snapshots of `days` to the state before them and store what changed on
    each day. Returns the resulting history."""
    table = wh.table(spec.name)
    _, prior = table.read_latest_before(days[0])
    if prior is not None:
        prior = prior.drop(table.date_col)
    rows = wh.table(f"silver_{spec.name.split('_')[1]}s").read(days)
    prepared = dims.prepare(rows, spec)
    prepared.judged.persist()
    apply = scd2.scd2_append_only if as_written else scd2.scd2_apply
    history = apply(prepared.rows, spec.natural_key, spec.attrs, spec.surrogate, LOAD_DATE, prior)
    history = dims.order_columns(history, spec).persist()
    table.write_changes(history, days, [spec.natural_key, spec.surrogate, *spec.required], lambda _: turn())
    skipped = prepared.skipped.select(LOAD_DATE, F.col(spec.natural_key).alias("natural_key"), "reason")
    wh.table(f"{spec.name}_skipped").write(skipped, days)
    prepared.judged.unpersist()
    return history


def load_dimensions(wh: Warehouse, days: list[dt.date], stop_after: str | None = None,
                    as_written: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load the patient and the payer dimension; returns their histories."""
    specs = [dims.PATIENT] if stop_after == "dim_patient" else [dims.PATIENT, dims.PAYER]
    histories = in_turn(*(partial(load_dimension, wh, spec, days, as_written) for spec in specs))
    _stop(specs[-1].name, stop_after)
    return tuple(histories)


# --- facts and mart --------------------------------------------------------------------

def guard_day_loaded(wh: Warehouse, name: str, days: list[dt.date]) -> None:
    """Refuse dates that already hold rows (a date that stored nothing may be rerun)."""
    held = wh.table(name).read(days).groupBy("date").count().where("count > 0").collect()
    if held:
        raise LoadRefused(f"{name}: dates already loaded {[r['date'] for r in held]}")


def _earlier(wh: Warehouse, name: str, days: list[dt.date]) -> DataFrame | None:
    table = wh.table(name)
    other = [d for d in table.committed_dates() if d not in days]
    return table.read(other) if other else None


def _write_facts(wh: Warehouse, name: str, rows: DataFrame, days: list[dt.date], among_days: bool,
                 turn: Callable[[], None]) -> None:
    """Write the rows without a `reason` as facts and the others to the quarantine, whose rows
    are there by the time the facts become visible. Facts are written where they lie: they are
    as spread over tasks as the feed was read."""
    def check(written: DataFrame) -> None:
        ensure_new_keys(written, schemas.KEYS[name], name, None if among_days else _earlier(wh, name, days))
        turn()
        wh.table(f"{name}_quarantine").write(rows.where(F.col("reason").isNotNull()), days)

    wh.table(name).write(rows.where(F.col("reason").isNull()), days, schemas.REQUIRED[name], check, in_place=True)


def load_encounter_facts(wh: Warehouse, src: Sources, dim_patient: DataFrame, dim_payer: DataFrame,
                         days: list[dt.date], replace: bool = False, among_days: bool = False,
                         as_written: bool = False, turn: Callable[[], None] = _at_once) -> None:
    """Load the encounter fact for `days` and quarantine orphans. Required columns and keys are
    checked before the rows become visible, keys also against the other loaded dates, unless
    `among_days`. Of a refused or failed load nothing is seen."""
    s, e = days[0], days[-1]
    if not replace:
        guard_day_loaded(wh, "fact_encounter", days)
    candidates = facts.encounter_candidates(src.encounters, s, e, as_written).where(F.col("date").isin(days))
    rows = facts.encounter_fact_rows(candidates, dim_patient, dim_payer, s, e)
    rows = rows.withColumn("reason", facts.encounter_orphan_reason()).persist()
    _write_facts(wh, "fact_encounter", rows, days, among_days, turn)
    rows.unpersist()


def load_procedure_facts(wh: Warehouse, src: Sources, dim_patient: DataFrame, days: list[dt.date],
                         replace: bool = False, among_days: bool = False, as_written: bool = False,
                         turn: Callable[[], None] = _at_once) -> None:
    """Load the procedure fact for `days`, likewise; key clashes are quarantined too."""
    s, e = days[0], days[-1]
    if not replace:
        guard_day_loaded(wh, "fact_procedure", days)
    candidates = facts.procedure_candidates(src.procedures, s, e, as_written).where(F.col("date").isin(days))
    rows = facts.procedure_fact_rows(candidates, dim_patient, s, e)
    rows = rows.withColumn("reason", facts.procedure_reject_reason()).persist()
    _write_facts(wh, "fact_procedure", rows, days, among_days, turn)
    rows.unpersist()


def load_facts(wh: Warehouse, src: Sources, dim_patient: DataFrame, dim_payer: DataFrame, days: list[dt.date],
               replace: bool = False, stop_after: str | None = None, as_written: bool = False) -> None:
    dim_patient, dim_payer = for_lookups(dim_patient), for_lookups(dim_payer)
    if as_written:
        dim_patient = scd2.only_valid_versions(dim_patient, "patient_id", "dim_patient_key")
        dim_payer = scd2.only_valid_versions(dim_payer, "payer_id", "dim_payer_key")
    loads = [lambda turn: load_encounter_facts(wh, src, dim_patient, dim_payer, days, replace, as_written=as_written, turn=turn),
             lambda turn: load_procedure_facts(wh, src, dim_patient, days, replace, as_written=as_written, turn=turn)]
    in_turn(*loads[:1 if stop_after == "fact_encounter" else 2])
    _stop("fact_encounter", stop_after)
    _stop("fact_procedure", stop_after)


def load_mart(wh: Warehouse, days: list[dt.date], replace: bool = False, as_written: bool = False) -> None:
    if not replace:
        guard_day_loaded(wh, "daily_encounter", days)
    daily = mart.daily_encounter(wh.fact_encounter.read(days), wh.fact_procedure.read(days), fan_out=as_written)
    wh.daily_encounter.write(daily, days, schemas.REQUIRED["daily_encounter"],
                             lambda written: ensure_new_keys(written, schemas.KEYS["daily_encounter"], "daily_encounter"))


# --- whole loads -------------------------------------------------------------------------

def guard_rules(wh: Warehouse, as_written: bool) -> str:
    """All dates of a warehouse are loaded by the same rules; refuse others."""
    rules = AS_WRITTEN if as_written else CORRECTED
    if wh.rules not in (None, rules):
        raise LoadRefused(f"the warehouse is loaded by the rules {wh.rules}, not {rules}")
    return rules


def load_day(wh: Warehouse, src: Sources, day, stop_after: str | None = None, as_written: bool = False) -> DataFrame:
    """Run one date from raw extracts to mart; returns the mart rows of that date."""
    d = as_date(day)
    days = [d]
    rules = guard_rules(wh, as_written)
    guard_dimension(wh, "dim_patient", d)
    guard_dimension(wh, "dim_payer", d)
    for name in ("fact_encounter", "fact_procedure", "daily_encounter"):
        guard_day_loaded(wh, name, days)
    wh.settle_rules(rules)
    land_bronze(wh, src, days)
    _stop("bronze_procedures", stop_after)
    land_silver(wh, days, stop_after, as_written=as_written)
    patient, payer = load_dimensions(wh, days, stop_after, as_written)
    load_facts(wh, src, patient, payer, days, stop_after=stop_after, as_written=as_written)
    load_mart(wh, days, as_written=as_written)
    patient.unpersist()
    payer.unpersist()
    return wh.daily_encounter.read(days)


def completed_dates(wh: Warehouse) -> list[dt.date]:
    """Dates whose last step, the mart, is committed."""
    return wh.daily_encounter.committed_dates()


def backfill_range(wh: Warehouse, src: Sources, start, end, stop_after: str | None = None,
                   as_written: bool = False) -> DataFrame:
    """Load [start, end] with the result of load_day for each date in order.

    Completed dates are skipped; the remaining dates, which must follow them, are loaded
    in one set-based pass that replaces any partial writes of an interrupted run.
    """
    wanted = date_range(start, end)
    rules = guard_rules(wh, as_written)
    done = set(completed_dates(wh))
    pending = [d for d in wanted if d not in done]
    if pending:
        later_done = [d for d in done if d > pending[0]]
        if later_done:
            raise LoadRefused(f"dates {sorted(later_done)} are loaded after the pending date {pending[0]}")
        wh.settle_rules(rules)
        land_bronze(wh, src, pending)
        _stop("bronze_procedures", stop_after)
        land_silver(wh, pending, stop_after, as_written=as_written)
        patient, payer = load_dimensions(wh, pending, stop_after, as_written)
        load_facts(wh, src, patient, payer, pending, replace=True, stop_after=stop_after, as_written=as_written)
        load_mart(wh, pending, replace=True, as_written=as_written)
        patient.unpersist()
        payer.unpersist()
    return wh.daily_encounter.read(wanted)


def reload_from(wh: Warehouse, src: Sources, day) -> DataFrame:
    """Load `day` and all later loaded dates again, for snapshots that were wrong; returns their
    mart rows. Versions begun earlier keep their keys, and facts of earlier dates stay.

    The mart is taken out first. If the load stops, backfill_range over the dates finishes it."""
    days = [d for d in completed_dates(wh) if d >= as_date(day)]
    if not days:
        return wh.daily_encounter.read([])
    for name in reversed(STEPS):
        wh.table(name).remove(d for d in wh.table(name).committed_dates() if d >= as_date(day))
    return backfill_range(wh, src, days[0], days[-1], as_written=wh.rules == AS_WRITTEN)


def interrupted_dates(wh: Warehouse) -> list[dt.date]:
    """Dates with some committed writes but no committed mart: an interrupted load."""
    done = set(completed_dates(wh))
    touched = set()
    for name in STEPS:
        touched.update(wh.table(name).committed_dates())
    return sorted(touched - done)


__all__ = [
    "DataQualityError", "LoadInterrupted", "LoadRefused", "backfill_range", "completed_dates", "interrupted_dates", "load_day",
    "reload_from", "STEPS",
]


# --- late data: upserts and restatements ------------------------------------------------

def run_time(date_col: F.Column) -> F.Column:
    """When the daily run of a date happens: the next day at 01:00."""
    return F.date_add(date_col, 1).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")


def upsert_encounter_facts(wh: Warehouse, latest_table, batch: DataFrame, dim_patient: DataFrame,
                           dim_payer: DataFrame, start, end) -> list[dt.date]:
    """Merge a batch of encounter versions into the encounter fact, by encounter id.

    `latest_table` (a BucketedTable of raw encounter rows keyed by id) keeps the newest
    version seen per id; only the buckets of incoming ids are read and rewritten. Ids whose newest version changed are re-derived: their old fact rows are
    removed from the dates they were on and their new rows written to the dates they now
    stop on, rewriting only those date partitions; all of them change at once. Finished
    encounters without a class or a valid version are quarantined likewise. Versions older than the stored one,
    and replays of rows already applied, change nothing. Returns the rewritten dates.
    """
    from wardhouse.operators.latest import latest_versions
    from wardhouse.functions.temporal import day_of
    incoming = latest_versions(batch, "id", "loaded_at").persist()
    buckets = [r["b"] for r in incoming.select(latest_table.bucket_of("id").alias("b")).distinct().collect()]
    current = latest_table.read(buckets)
    known = current.select("id", F.col("loaded_at").alias("_known_at"), day_of("STOP").alias("_old_date"))
    newer = incoming.join(known, "id", "left").where(
        F.col("_known_at").isNull() | (F.col("loaded_at") > F.col("_known_at"))).persist()
    changed = newer.select(*[c for c in incoming.columns])
    s, e = as_date(start), as_date(end)
    new_rows = facts.encounter_fact_rows(
        facts.silver_encounters(changed).withColumn("date", F.to_date("stop_time")).where(
            F.col("date").between(F.lit(s), F.lit(e))),
        dim_patient, dim_payer, s, e).persist()
    new_facts, refused = facts.split_encounters(new_rows)
    old_days = {r["_old_date"] for r in newer.select("_old_date").distinct().collect() if r["_old_date"]}
    new_days = {r["date"] for r in new_rows.select("date").distinct().collect()}
    days = sorted(d for d in old_days | new_days if s <= d <= e)
    if days:
        changed_ids = facts.silver_encounters(changed).select("encounter_id")
        for table, rows in ((wh.fact_encounter_quarantine, refused), (wh.fact_encounter, new_facts)):
            kept = table.read(days).join(changed_ids, "encounter_id", "left_anti")
            table.write(kept.unionByName(rows.select(*kept.columns)), days, in_place=True)
    if newer.limit(1).count():
        latest_table.upsert(changed)
    for df in (incoming, newer, new_rows):
        df.unpersist()
    return days


def stale_dates(src: Sources, start, end) -> DataFrame:
    """Dates of [start, end] whose mart missed rows: an encounter whose latest version
    stops on the date had some version loaded after the date's run, or a procedure
    stopping on the date was loaded after it."""
    from wardhouse.operators.latest import latest_versions_touching
    from wardhouse.functions.temporal import day_of, in_days
    s, e = as_date(start), as_date(end)
    # The latest version is also the one loaded last.
    latest = latest_versions_touching(src.encounters.select("id", "STOP", "loaded_at"), "id", "loaded_at", in_days("STOP", s, e))
    enc_late = latest.select(day_of("STOP").alias("date"), "loaded_at").where(
        F.col("date").between(F.lit(s), F.lit(e)) & (F.col("loaded_at") > run_time(F.col("date"))))
    proc_late = src.procedures.where(in_days("STOP", s, e)).select(day_of("STOP").alias("date"), "loaded_at").where(
        F.col("loaded_at") > run_time(F.col("date")))
    return enc_late.select("date").unionByName(proc_late.select("date")).distinct()


def restate_late_days(wh: Warehouse, src: Sources, start, end) -> DataFrame:
    """Recompute the facts and mart of the stale dates on all rows now known, replacing
    their partitions; other dates are left untouched. Returns the new mart rows.

    All stale dates are replaced in one pass, so an encounter may move between them. One that
    a late row moved away from a date that is not stale keeps its old row there."""
    done = set(completed_dates(wh))
    days = sorted(r["date"] for r in stale_dates(src, start, end).collect() if r["date"] in done)
    if not days:
        return wh.daily_encounter.read([])
    patient = wh.dim_patient.read([max(wh.dim_patient.committed_dates())])
    payer = wh.dim_payer.read([max(wh.dim_payer.committed_dates())])
    patient = patient.drop("as_of").persist()
    payer = payer.drop("as_of").persist()
    load_encounter_facts(wh, src, for_lookups(patient), for_lookups(payer), days, replace=True, among_days=True)
    load_procedure_facts(wh, src, for_lookups(patient), days, replace=True, among_days=True)
    load_mart(wh, days, replace=True)
    patient.unpersist()
    payer.unpersist()
    return wh.daily_encounter.read(days)
