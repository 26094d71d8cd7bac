"""Reduce a versioned feed to the current version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | Sequence[str], version_col: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest version_col.

    Rows with an equal key and version are taken to be identical. The max over a
    struct led by the version column is an ordinary aggregate, so Spark combines it
    map-side before the shuffle: a hot key that holds a large share of the rows is
    reduced in every task and never gathered into one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != version_col]
    packed = F.struct(F.col(version_col), *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns])


BROADCAST_ROWS = 2_000_000  # of one number each


def repeated_hashes(df: DataFrame, hashed: Column, touches: Column) -> DataFrame:
    """The values of `hashed` (column `_hash`) that several rows have, one of them matching
    `touches`.

    Only these numbers are shuffled, never the rows. They are worked out at once, so that joins
    with them can leave the other side where it is as long as they are few."""
    found = df.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("n"), F.bool_or(touches).alias("touched")).where(
        "n > 1 and touched").select("_hash").checkpoint()
    return F.broadcast(found) if found.count() <= BROADCAST_ROWS else found


def latest_versions_touching(df: DataFrame, key: str, version_col: str, touches: Column) -> DataFrame:
    """Latest versions of only those keys that have at least one row matching `touches`.

    A key's only row is its latest version and needs no comparison. Of the other keys every
    version is fetched, so the latest one is judged against the whole feed.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key))
    repeated = repeated_hashes(df, F.xxhash64(key), touches)
    single = hashed.where(touches & F.col(key).isNotNull()).join(repeated, "_hash", "left_anti").select(*df.columns)
    several = hashed.join(repeated, "_hash", "left_semi").select(*df.columns)
    touched = several.where(touches).select(key).distinct()
    return single.unionByName(latest_versions(several.join(touched, key, "left_semi"), key, version_col))
