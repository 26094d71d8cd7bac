"""Type-2 slowly changing dimensions, computed set-based over one or many load dates.

A daily load and a backfill are the same computation: the prior state (possibly
empty) plus the prepared snapshots of one or more dates, in date order. The new
versions of an id are the dates whose row fingerprint differs from the id's previous
present date (a window `lag` per id); a version ends where the next one starts (a
window `lead`). Keys number new versions by (start_date, natural key) after the
largest key already given, so loading dates one by one or all at once gives the same
keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.hashing import row_hash
from wardhouse.operators.keys import number_rows
from wardhouse.operators.latest import repeated_hashes
from wardhouse.operators.pit import active

CONFLICTING_ROWS = "conflicting_rows"
NULL_REQUIRED = "null_required"


@dataclass
class Prepared:
    rows: DataFrame      # one row per (date, natural key): date_col, attrs..., row_hash
    skipped: DataFrame   # date_col, natural key, reason
    judged: DataFrame    # what both are taken from, to be persisted if both are used


def prepare_snapshots(rows: DataFrame, natural_key: str, attrs: Sequence[str], date_col: str,
                      required: Sequence[str] = ()) -> Prepared:
    """Reduce snapshot rows to one row per (date, id) and fingerprint it.

    Exact repeats count once. An id with two different rows on a date, or with NULL in
    a required column, is skipped that date and reported. Ids that occur once on a date, nearly
    all, stay where they are. For the others, the min and max of the row struct per (date, id)
    tell one distinct row from several without collecting the group.
    """
    others = [a for a in attrs if a != natural_key]
    packed = F.struct(*[F.col(a) for a in others])
    key = F.xxhash64(date_col, natural_key)
    repeated = repeated_hashes(rows, key, F.lit(True))
    hashed = rows.withColumn("_hash", key)
    single = hashed.join(repeated, "_hash", "left_anti").select(date_col, natural_key, packed.alias("_lo"), packed.alias("_hi"))
    grouped = single.unionByName(hashed.join(repeated, "_hash", "left_semi").groupBy(date_col, natural_key).agg(
        F.min(packed).alias("_lo"), F.max(packed).alias("_hi")))
    missing = F.lit(False)
    for r in required:
        missing = missing | F.col(f"_lo.{r}").isNull()
    conflict = F.col("_lo") != F.col("_hi")
    flagged = grouped.select(
        date_col, natural_key, "_lo",
        F.when(conflict, F.lit(CONFLICTING_ROWS)).when(missing, F.lit(NULL_REQUIRED)).alias("_reason"),
    )
    kept = flagged.where(F.col("_reason").isNull()).select(
        date_col, *[F.col(a) if a == natural_key else F.col(f"_lo.{a}").alias(a) for a in attrs]
    )
    kept = kept.withColumn("row_hash", row_hash(list(attrs)))
    skipped = flagged.where(F.col("_reason").isNotNull()).select(date_col, natural_key, F.col("_reason").alias("reason"))
    return Prepared(kept, skipped, flagged)


def _max_key(prior: DataFrame | None, surrogate: str) -> int:
    if prior is None:
        return 0
    row = prior.agg(F.max(surrogate)).first()
    return int(row[0] or 0)


def _keyed(new_versions: DataFrame, prior: DataFrame | None, surrogate: str, natural_key: str,
           attrs: Sequence[str]) -> DataFrame:
    keyed = number_rows(new_versions, ["start_date", natural_key], surrogate, start=_max_key(prior, surrogate) + 1)
    return keyed.select(surrogate, *attrs, "start_date", "end_date", "is_active")


def scd2_apply(prepared: DataFrame, natural_key: str, attrs: Sequence[str], surrogate: str,
               date_col: str = "load_date", prior: DataFrame | None = None) -> DataFrame:
    """The dimension after applying every prepared date in order to `prior`.

    A present id whose fingerprint differs from its active version (or that has none)
    gets a new version starting that date, and the version it replaces ends that day.
    Equal fingerprints change nothing; ids missing from a date stay as they are.
    """
    attrs = list(attrs)
    events = prepared.select(natural_key, F.col(date_col).alias("_d"), "row_hash", *[a for a in attrs if a != natural_key],
                             F.lit(False).alias("_prior"))
    if prior is not None:
        prior_active = prior.where(active("is_active")).select(
            natural_key, F.col("start_date").alias("_d"), row_hash(attrs).alias("row_hash"),
            *[F.lit(None).cast(prepared.schema[a].dataType).alias(a) for a in attrs if a != natural_key],
            F.lit(True).alias("_prior"),
        )
        events = events.unionByName(prior_active)
    by_id = Window.partitionBy(natural_key).orderBy("_d")
    starts = (
        events.withColumn("_prev", F.lag("row_hash").over(by_id))
        .where(~F.col("_prior") & (F.col("_prev").isNull() | (F.col("_prev") != F.col("row_hash"))))
    )
    new_versions = (
        starts.withColumn("end_date", F.lead("_d").over(by_id))
        .select(*attrs, F.col("_d").alias("start_date"), "end_date",
                F.col("end_date").isNull().alias("is_active"))
    )
    keyed_new = _keyed(new_versions, prior, surrogate, natural_key, attrs)
    if prior is None:
        return keyed_new
    first_new = new_versions.groupBy(natural_key).agg(F.min("start_date").alias("_first_new"))
    closes = active("is_active") & F.col("_first_new").isNotNull()
    updated = (
        prior.join(first_new, natural_key, "left")
        .withColumn("end_date", F.when(closes, F.col("_first_new")).otherwise(F.col("end_date")))
        .withColumn("is_active", F.when(closes, F.lit(False)).otherwise(F.col("is_active")))
        .select(surrogate, *attrs, "start_date", "end_date", "is_active")
    )
    return updated.unionByName(keyed_new)


def scd2_append_only(prepared: DataFrame, natural_key: str, attrs: Sequence[str], surrogate: str,
                     date_col: str = "load_date", prior: DataFrame | None = None) -> DataFrame:
    """The insert-only variant: a row becomes a new version when no version of its id
    has the same fingerprint; nothing is ever closed, so an id can hold several active
    versions and a change A -> B -> A yields only two."""
    attrs = list(attrs)
    others = [a for a in attrs if a != natural_key]
    firsts = prepared.groupBy(natural_key, "row_hash").agg(
        F.min(F.struct(F.col(date_col).alias("_d"), *[F.col(a) for a in others])).alias("_f")
    )
    if prior is not None:
        seen = prior.select(natural_key, row_hash(attrs).alias("row_hash"))
        firsts = firsts.join(seen, [natural_key, "row_hash"], "left_anti")
    new_versions = firsts.select(
        *[F.col(a) if a == natural_key else F.col(f"_f.{a}").alias(a) for a in attrs],
        F.col("_f._d").alias("start_date"), F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("is_active"),
    )
    keyed_new = _keyed(new_versions, prior, surrogate, natural_key, attrs)
    return keyed_new if prior is None else prior.unionByName(keyed_new)


SEVERAL = 0  # stands for the key where several versions are valid; keys begin at 1


def only_valid_versions(history: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    """An insert-only history in a form for lookups by date, with one row valid at a time.

    As no version is closed, an id has one valid version until its second begins, and several
    from then on; for that time its key is SEVERAL."""
    by_id = Window.partitionBy(natural_key).orderBy("start_date")
    placed = history.select(natural_key, surrogate, "start_date", F.row_number().over(by_id).alias("_place"),
                            F.lead("start_date").over(by_id).alias("_next")).where("_place <= 2")
    first = F.col("_place") == 1
    end = F.when(first, F.col("_next"))
    return placed.select(natural_key, F.when(first, F.col(surrogate)).otherwise(F.lit(SEVERAL)).alias(surrogate),
                         "start_date", end.alias("end_date"), end.isNull().alias("is_active"))


def state_as_of(history: DataFrame, day) -> DataFrame:
    """The dimension as it stood after loading `day`, taken from a later history:
    versions started by then, with closes that happened later undone."""
    from wardhouse.functions.temporal import as_date
    d = F.lit(as_date(day))
    later_close = F.col("end_date").isNull() | (F.col("end_date") > d)
    return (
        history.where(F.col("start_date") <= d)
        .withColumn("is_active", F.when(later_close & (F.col("end_date").isNotNull() | active("is_active")), F.lit(True))
                    .otherwise(F.col("is_active")))
        .withColumn("end_date", F.when(later_close, F.lit(None).cast("date")).otherwise(F.col("end_date")))
    )


def detect_changes(prepared: DataFrame, prior: DataFrame | None, natural_key: str, attrs: Sequence[str],
                   date_col: str = "load_date") -> DataFrame:
    """Snapshot ids that are new (no active version) or changed (active version with a
    different fingerprint), with both fingerprints."""
    snap = prepared.select(natural_key, F.col("row_hash"), F.col(date_col).alias("start_date"))
    if prior is None:
        current = snap.sparkSession.createDataFrame([], f"{natural_key} string, previous_hash string")
    else:
        current = prior.where(active("is_active")).select(natural_key, row_hash(list(attrs)).alias("previous_hash"))
    joined = snap.join(current, natural_key, "left")
    return (
        joined.where(F.col("previous_hash").isNull() | (F.col("previous_hash") != F.col("row_hash")))
        .select(
            natural_key,
            F.when(F.col("previous_hash").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change_type"),
            "row_hash", "previous_hash", "start_date",
        )
    )


def superseded(prior: DataFrame, changes: DataFrame, natural_key: str, surrogate: str, day) -> DataFrame:
    """Active prior versions whose id changed on `day`, as they stand after the load."""
    from wardhouse.functions.temporal import as_date
    changed = changes.where(F.col("change_type") == "changed").select(natural_key)
    return (
        prior.where(active("is_active"))
        .join(changed, natural_key, "left_semi")
        .select(surrogate, natural_key, "start_date", F.lit(as_date(day)).alias("end_date"), F.lit(False).alias("is_active"))
    )
