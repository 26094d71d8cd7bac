"""Date-partitioned Parquet tables written copy-on-write, with a commit log.

Without a table format that supports in-place updates, each write of one or more
dates goes to fresh folders `<root>/<date_col>=<d>/write_id=<id>/`, and a small
commit log `<root>/_commits` records which write holds each date. Readers take, per
date, the latest committed write. This gives:

* reruns that replace a date (a newer write wins) without deleting anything;
* atomic loads: all dates of a write become visible at once, by one marker. Files of a
  failed or refused write are never committed, so readers never see them;
* readable, typed, empty dates: a commit with no files reads as zero rows;
* a state is never overwritten while it is read, since every write is new files.

Only the commit log (one row per written date) is read on the driver, never data.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse import schemas
from wardhouse.functions.temporal import as_date
from wardhouse.operators.checks import ensure_no_nulls, null_counts
from wardhouse.operators.latest import latest_versions
from wardhouse.sources import fs

WRITE_ID = "write_id"
COMMITS = "_commits"
WRITES = "_writes"  # one marker for each finished write; only these count
RULES = "_rules"  # holds one empty file, named after the rules of all loads
REMOVED = "-removed"  # ends the id of a write that takes dates out of the table


def new_write_id() -> str:
    """Time-ordered unique id: later writes sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class DatedTable:
    """A table partitioned by a date column (or, with part_type "int", by an integer such
    as a hash bucket), each partition replaced copy-on-write."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, date_col: str, part_type: str = "date"):
        self.spark, self.root, self.schema, self.date_col = spark, root.rstrip("/"), schema, date_col
        self.part_type = part_type

    def _parse(self, value: str):
        return int(value) if self.part_type == "int" else dt.date.fromisoformat(value)

    def _norm(self, value):
        return int(value) if self.part_type == "int" else as_date(value)

    def _spark_type(self):
        return T.IntegerType() if self.part_type == "int" else T.DateType()

    @property
    def commits_path(self) -> str:
        return f"{self.root}/{COMMITS}"

    def _full_schema(self) -> T.StructType:
        fields = [f for f in self.schema.fields if f.name != self.date_col]
        return T.StructType(fields + [T.StructField(self.date_col, self._spark_type()),
                                      T.StructField(WRITE_ID, T.StringType())])

    def pointers(self) -> dict:
        """Latest finished write per date, from the markers `<date>_<write id>`. Finished writes
        are listed first: all their date markers are there by then."""
        finished = set(fs.list_names(self.spark, f"{self.root}/{WRITES}"))
        latest: dict[dt.date, str] = {}
        for name in fs.list_names(self.spark, self.commits_path):
            day, _, wid = name.partition("_")
            d = self._parse(day)
            if wid in finished and wid > latest.get(d, ""):
                latest[d] = wid
        return {d: wid for d, wid in latest.items() if not wid.endswith(REMOVED)}

    def committed_dates(self) -> list[dt.date]:
        return sorted(self.pointers())

    def _leaf(self, d, wid: str) -> str:
        value = d if self.part_type == "int" else d.isoformat()
        return f"{self.root}/{self.date_col}={value}/{WRITE_ID}={wid}"

    def write(self, df: DataFrame, dates: Iterable, required: Sequence[str] = (),
              check: Callable[[DataFrame], None] | None = None, in_place: bool = False) -> str:
        """Write the rows of `dates` (df carries date_col) as one new version of each date,
        then commit it. Dates without rows are committed too and read back empty.

        NULLs in `required` columns are counted while the rows are written, and `check` is given
        the written rows. If either raises, the write is not committed and stays invisible.

        Rows are gathered by date first, for few and even files. With in_place=True every task
        writes its own rows: right for rows as they were read, whose files are of a fair size."""
        dates = sorted({self._norm(d) for d in dates})
        wid = new_write_id()
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields if f.name != self.date_col]
        out = df.select(*cols, F.col(self.date_col).cast(self._spark_type()), F.lit(wid).alias(WRITE_ID))
        out = out.where(F.col(self.date_col).isin(dates))
        # Rebalance by date: adaptive execution merges small outputs into few files and
        # splits a large date over several tasks, so file sizes follow the data.
        if not in_place:
            out = out.hint("rebalance", self.date_col)
        nulls = Observation()
        if required:
            out = out.observe(nulls, *null_counts(required))
        out.write.mode("append").partitionBy(self.date_col, WRITE_ID).option("compression", "zstd").parquet(self.root)
        if required:
            ensure_no_nulls(nulls.get, self.root.rpartition("/")[2])
        if check:
            check(self._rows({d: wid for d in dates}))
        self._commit(dates, wid)
        return wid

    def _commit(self, dates: list, wid: str) -> None:
        for d in dates:
            value = d if self.part_type == "int" else d.isoformat()
            fs.touch(self.spark, f"{self.commits_path}/{value}_{wid}")
        fs.touch(self.spark, f"{self.root}/{WRITES}/{wid}")

    def remove(self, dates: Iterable) -> None:
        """Take dates out of the table, as if they had never been loaded."""
        dates = sorted({self._norm(d) for d in dates} & set(self.pointers()))
        if dates:
            self._commit(dates, new_write_id() + REMOVED)

    def superseded_folders(self) -> list[str]:
        """Folders of replaced, removed or unfinished writes. Readers that began earlier may still
        use them; once none does, they can be deleted."""
        current = {self._leaf(d, wid) for d, wid in self.pointers().items()}
        days = [n for n in fs.list_names(self.spark, self.root) if n.startswith(f"{self.date_col}=")]
        leaves = [f"{self.root}/{day}/{n}" for day in days for n in fs.list_names(self.spark, f"{self.root}/{day}")]
        return sorted(set(leaves) - current)

    def read(self, dates: Iterable | None = None) -> DataFrame:
        """Committed rows of the given dates (all committed dates by default)."""
        ptr = self.pointers()
        wanted = ptr if dates is None else {d: ptr[d] for d in (self._norm(x) for x in dates) if d in ptr}
        return self._rows(wanted)

    def _rows(self, writes: dict) -> DataFrame:
        """What the given write of each date holds."""
        leaves = [self._leaf(d, w) for d, w in sorted(writes.items())]
        leaves = [p for p in leaves if fs.exists(self.spark, p)]
        if not leaves:
            return self.spark.createDataFrame([], self._full_schema()).select(*schemas.names(self.schema))
        data = self.spark.read.schema(self._full_schema()).option("basePath", self.root).parquet(*leaves)
        return data.select(*schemas.names(self.schema))

    def stored(self, dates: Iterable | None = None) -> DataFrame:
        """The rows as they are stored, to be written back after a correction."""
        return self.read(dates)

    def read_latest_before(self, day) -> tuple[dt.date | None, DataFrame | None]:
        """The latest committed date strictly before `day` and its rows."""
        d = as_date(day)
        earlier = [x for x in self.committed_dates() if x < d]
        if not earlier:
            return None, None
        last = earlier[-1]
        return last, self.read([last])


class HistoryTable(DatedTable):
    """A versioned dimension, stored as changes: a date holds only the versions that it opened or
    closed. `read` gives the whole dimension as it stood after each date, worked out from the
    changes up to then, so a date without changes stores no rows."""

    @property
    def key(self) -> str:
        return next(f.name for f in self.schema.fields if f.name != self.date_col)  # the surrogate key leads

    def stored(self, dates: Iterable | None = None) -> DataFrame:
        return DatedTable.read(self, dates)

    def write_changes(self, history: DataFrame, days: list[dt.date], required: Sequence[str] = (),
                      check: Callable[[DataFrame], None] | None = None) -> None:
        """Store what the versions of `history` that begin or end on `days` changed."""
        date, kept = self.date_col, [f.name for f in self.schema.fields if f.name not in (self.date_col, "end_date", "is_active")]
        opened = F.struct(F.col("start_date").alias(date), F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("is_active"))
        closed = F.struct(F.col("end_date").alias(date), "end_date", "is_active")
        self.write(history.select(*kept, F.inline(F.array(opened, closed))).where(F.col(date).isin(days)), days, required, check)

    def read(self, dates: Iterable | None = None) -> DataFrame:
        loaded = self.committed_dates()
        wanted = loaded if dates is None else sorted(set(loaded) & {self._norm(d) for d in dates})
        changes = self.stored([d for d in loaded if wanted and d <= wanted[-1]])
        later = F.filter(F.array(*map(F.lit, wanted)).cast("array<date>"), lambda d: d >= F.col(self.date_col))
        states = changes.withColumn("_state", F.explode(later))
        return latest_versions(states, [self.key, "_state"], self.date_col).withColumn(self.date_col, F.col("_state")).select(
            *schemas.names(self.schema))


class BucketedTable:
    """A keyed table split into hash buckets of its key; an upsert rewrites only the
    buckets its rows fall into (copy-on-write per bucket), so a micro-batch that touches
    a few keys does not rewrite the whole table."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = 64):
        self.key, self.buckets, self.schema = key, buckets, schema
        full = T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType())])
        self.table = DatedTable(spark, root, full, "bucket", part_type="int")

    def bucket_of(self, key_col: str | None = None) -> F.Column:
        return F.pmod(F.xxhash64(F.col(key_col or self.key)), F.lit(self.buckets)).cast("int")

    def read(self, buckets=None) -> DataFrame:
        return self.table.read(buckets).select(*schemas.names(self.schema))

    def upsert(self, rows: DataFrame) -> list[int]:
        """Replace the stored rows of the keys in `rows` (one row per key) and add new keys."""
        tagged = rows.withColumn("bucket", self.bucket_of()).persist()
        touched = sorted(r["bucket"] for r in tagged.select("bucket").distinct().collect())
        if touched:
            current = self.table.read(touched)
            kept = current.join(tagged.select(self.key), self.key, "left_anti")
            self.table.write(kept.unionByName(tagged.select(*kept.columns)), touched)
        tagged.unpersist()
        return touched


class SnapshotTable:
    """A whole table rewritten copy-on-write as numbered versions (for example one per
    streaming micro-batch). A version is visible once its commit marker exists; the
    greatest committed version is current, and replaying a version replaces it."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _versions(self) -> dict[int, str]:
        latest: dict[int, str] = {}
        for name in fs.list_names(self.spark, f"{self.root}/{COMMITS}"):
            v, _, wid = name.partition("_")
            if wid > latest.get(int(v), ""):
                latest[int(v)] = wid
        return latest

    def write(self, df: DataFrame, version: int) -> None:
        wid = new_write_id()
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(
            f"{self.root}/v={version:012d}/{WRITE_ID}={wid}")
        fs.touch(self.spark, f"{self.root}/{COMMITS}/{version:012d}_{wid}")

    def current_version(self) -> int | None:
        v = self._versions()
        return max(v) if v else None

    def read(self, before: int | None = None) -> DataFrame:
        """The current version, or the last one before the version `before`."""
        v = {k: wid for k, wid in self._versions().items() if before is None or k < before}
        if not v:
            return self.spark.createDataFrame([], self.schema)
        top = max(v)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={top:012d}/{WRITE_ID}={v[top]}")


def _with_date(schema: T.StructType, date_col: str) -> T.StructType:
    if date_col in schema.names:
        return schema
    return T.StructType([T.StructField(date_col, T.DateType())] + list(schema.fields))


QUARANTINE_ENCOUNTER = T.StructType(
    list(schemas.FACT_ENCOUNTER.fields)
    + [T.StructField("patient_id", T.StringType()), T.StructField("payer_id", T.StringType()),
       T.StructField("reason", T.StringType())]
)
QUARANTINE_PROCEDURE = T.StructType(
    list(schemas.FACT_PROCEDURE.fields)
    + [T.StructField("patient_id", T.StringType()), T.StructField("reason", T.StringType())]
)
SKIPPED = schemas.struct(("load_date", schemas.D), ("natural_key", schemas.S), ("reason", schemas.S))

PAYER_PATIENTS = schemas.struct(("date", schemas.D), ("payer_id", schemas.S), ("bucket", schemas.L), ("members", T.BinaryType()))

# name -> (layer folder, schema, date column)
TABLES = {
    "bronze_patients": ("bronze/patients", _with_date(schemas.PATIENTS, "load_date"), "load_date"),
    "bronze_payers": ("bronze/payers", _with_date(schemas.PAYERS, "load_date"), "load_date"),
    "bronze_organizations": ("bronze/organizations", _with_date(schemas.ORGANIZATIONS, "load_date"), "load_date"),
    "bronze_encounters": ("bronze/encounters", _with_date(schemas.ENCOUNTERS, "load_date"), "load_date"),
    "bronze_procedures": ("bronze/procedures", _with_date(schemas.PROCEDURES, "load_date"), "load_date"),
    "silver_patients": ("silver/patients", _with_date(schemas.SILVER_PATIENTS, "load_date"), "load_date"),
    "silver_payers": ("silver/payers", _with_date(schemas.SILVER_PAYERS, "load_date"), "load_date"),
    "silver_organizations": ("silver/organizations", _with_date(schemas.SILVER_ORGANIZATIONS, "load_date"), "load_date"),
    "silver_encounters": ("silver/encounters", _with_date(schemas.SILVER_ENCOUNTERS, "load_date"), "load_date"),
    "silver_procedures": ("silver/procedures", _with_date(schemas.SILVER_PROCEDURES, "load_date"), "load_date"),
    "dim_patient": ("gold/dim_patient", _with_date(schemas.DIM_PATIENT, "as_of"), "as_of"),
    "dim_payer": ("gold/dim_payer", _with_date(schemas.DIM_PAYER, "as_of"), "as_of"),
    "dim_organization": ("gold/dim_organization", _with_date(schemas.DIM_ORGANIZATION, "as_of"), "as_of"),
    "fact_encounter": ("gold/fact_encounter", schemas.FACT_ENCOUNTER, "date"),
    "fact_procedure": ("gold/fact_procedure", schemas.FACT_PROCEDURE, "date"),
    "daily_encounter": ("gold/daily_encounter", schemas.DAILY_ENCOUNTER, "date"),
    "payer_patients": ("gold/payer_patients", PAYER_PATIENTS, "date"),
    "fact_encounter_quarantine": ("quarantine/fact_encounter", QUARANTINE_ENCOUNTER, "date"),
    "fact_procedure_quarantine": ("quarantine/fact_procedure", QUARANTINE_PROCEDURE, "date"),
    "dim_patient_skipped": ("quarantine/dim_patient_skipped", SKIPPED, "load_date"),
    "dim_payer_skipped": ("quarantine/dim_payer_skipped", SKIPPED, "load_date"),
    "dim_organization_skipped": ("quarantine/dim_organization_skipped", SKIPPED, "load_date"),
}


class Warehouse:
    """The bronze, silver, gold and quarantine tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._tables = {n: (HistoryTable if c == "as_of" else DatedTable)(spark, f"{self.root}/{p}", s, c)
                        for n, (p, s, c) in TABLES.items()}

    def __getattr__(self, name: str) -> DatedTable:
        tables = self.__dict__.get("_tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def table(self, name: str) -> DatedTable:
        return self._tables[name]

    @property
    def rules(self) -> str | None:
        """By which rules the warehouse is loaded; None before its first load."""
        return next(iter(fs.list_names(self.spark, f"{self.root}/{RULES}")), None)

    def settle_rules(self, rules: str) -> None:
        if self.rules is None:
            fs.touch(self.spark, f"{self.root}/{RULES}/{rules}")
