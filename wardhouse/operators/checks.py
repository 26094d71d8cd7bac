"""Load guards and integrity checks, expressed as small verdict DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.pit import active


class LoadRefused(RuntimeError):
    """A rerun guard refused a load; nothing was written."""


class DataQualityError(RuntimeError):
    """A batch broke a required-column or key rule; nothing was written."""


def null_counts_by(df: DataFrame, cols: Sequence[str], table_name: str, group_col: str) -> DataFrame:
    """Null counts per column and per value of group_col (for example the run date)."""
    counts = df.groupBy(group_col).agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    long = counts.unpivot([group_col], list(cols), "column_name", "null_count")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", group_col, "null_count")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def keys_already_loaded(batch: DataFrame, loaded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is already held by loaded rows."""
    return batch.join(loaded.select(*keys).distinct(), list(keys), "left_semi")


def last_change_date(dim: DataFrame) -> DataFrame:
    """The greatest start or end date among active rows (NULL for none): the value a
    monotonic load guard compares a new run date with."""
    cur = dim.where(active("is_active"))
    return cur.agg(F.greatest(F.max("start_date"), F.max("end_date")).alias("last_date"))


def rows_on_day(table: DataFrame, date_col: str, day) -> DataFrame:
    from wardhouse.functions.temporal import as_date
    return table.where(F.col(date_col) == F.lit(as_date(day))).agg(F.count(F.lit(1)).alias("rows_on_day"))


def null_counts(cols: Sequence[str]) -> list[Column]:
    """Aggregates that count the NULLs of each column, to be observed while rows are written."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in cols]


def ensure_no_nulls(counts: Mapping[str, int], table_name: str) -> None:
    """Raise DataQualityError when a required column holds NULL."""
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise DataQualityError(f"{table_name}: NULL in required columns {bad}")


def ensure_new_keys(df: DataFrame, keys: Sequence[str], table_name: str, loaded: DataFrame | None = None) -> None:
    """Raise DataQualityError when rows of a batch share a key, or hold one of a row that is
    loaded already.

    Hashes are compared first: keys themselves are shuffled only if two hashes are equal."""
    hashed = df.select(F.xxhash64(*keys).alias("_hash"))
    if not repeated_keys(hashed, ["_hash"]).isEmpty():
        dup = repeated_keys(df, keys).limit(5).collect()
        if dup:
            raise DataQualityError(f"{table_name}: repeated key values {[tuple(r) for r in dup]}")
    if loaded is not None and not loaded.select(F.xxhash64(*keys).alias("_hash")).join(hashed, "_hash", "left_semi").isEmpty():
        clash = keys_already_loaded(df, loaded, keys).select(*keys).limit(5).collect()
        if clash:
            raise DataQualityError(f"{table_name}: key values already loaded {[tuple(r) for r in clash]}")
