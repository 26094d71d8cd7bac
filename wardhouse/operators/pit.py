"""Point-in-time lookups against type-2 dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.temporal import as_date


def active(is_active: Column | str = "is_active") -> Column:
    """Current-version test; a NULL flag counts as false."""
    col = F.col(is_active) if isinstance(is_active, str) else is_active
    return F.coalesce(col, F.lit(False))


def valid_on(day, start="start_date", end="end_date", is_active="is_active") -> Column:
    """A version is valid on a day if it started on or before it and ends after it or is
    still active. The version that ends on the day is not valid; the one starting is."""
    d = F.lit(as_date(day)) if not isinstance(day, Column) else day
    return (F.col(start) <= d) & ((F.col(end) > d) | active(is_active))


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.where(active("is_active"))


def versions_valid_on(dim: DataFrame, day) -> DataFrame:
    return dim.where(valid_on(day))


LOOKUP_ROWS = 4_000_000  # versions, of which a lookup needs an id, a key and two dates


def for_lookups(dim: DataFrame) -> DataFrame:
    """`dim`, sent to every task that looks up its keys as long as it has at most LOOKUP_ROWS
    versions. So facts, which are many more and wider, stay where they are."""
    return F.broadcast(dim) if dim.count() <= LOOKUP_ROWS else dim


def lookup_as_of(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, surrogate: str,
                 day, how: str = "left") -> DataFrame:
    """Add the surrogate key of the dimension version valid on `day` to each fact row.

    `day` is either a date (one run date) or the name of a date column of the facts
    (a per-row date, as in a backfill). With one date the dimension is first cut to the
    versions valid that day, at most one per key, so the join is a plain equi-join.
    With a per-row date the range test rides along the equi-join on the natural key;
    the dimension side has only a few versions per key, and adaptive execution splits
    a fact key that is much hotter than the rest.
    """
    if isinstance(day, str) and day in facts.columns:
        d = dim.select(
            F.col(dim_key).alias("_dk"), F.col(surrogate).alias("_sk"), "start_date", "end_date", "is_active"
        )
        cond = (
            (F.col(fact_key) == F.col("_dk"))
            & (F.col("start_date") <= F.col(day))
            & ((F.col("end_date") > F.col(day)) | active("is_active"))
        )
        joined = facts.join(d, cond, how)
        return joined.drop("_dk", "start_date", "end_date", "is_active").withColumnRenamed("_sk", surrogate)
    d = versions_valid_on(dim, day).select(F.col(dim_key).alias("_dk"), F.col(surrogate))
    return facts.join(d, F.col(fact_key) == F.col("_dk"), how).drop("_dk")
