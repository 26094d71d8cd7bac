"""Exact distinct counts that can be added up: bitmaps over dense numbers.

Counts of distinct members per day can't be summed to a week. Bitmaps can be merged, so each day is
read once, however many periods are asked for."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EMPTY = bytes(4096)  # a bitmap without members


def member_bitmaps(rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Per group of `keys`, the members `number` (from 1) as bitmaps, one for each 32,768 numbers."""
    placed = rows.withColumns({"bucket": F.bitmap_bucket_number(number), "_bit": F.bitmap_bit_position(number)})
    return placed.groupBy(*keys, "bucket").agg(F.bitmap_construct_agg("_bit").alias("members"))


def distinct_members(bitmaps: DataFrame, group: str, date: str, days: Sequence[dt.date], periods: dict[str, int | None]) -> DataFrame:
    """For each group and each of `days` (in a row, without gaps), distinct members over periods that
    end on that day: `periods` gives each column's length in days, None from the first day on."""
    blank = bitmaps.select(group, "bucket").distinct().select(
        group, "bucket", F.explode(F.array(*map(F.lit, days))).alias(date), F.lit(EMPTY).alias("members"))
    daily = bitmaps.select(*blank.columns).unionByName(blank).groupBy(group, "bucket", date).agg(F.bitmap_or_agg("members").alias("members"))
    by_day = Window.partitionBy(group, "bucket").orderBy(date)

    def count(length: int | None) -> Column:
        first = Window.unboundedPreceding if length is None else 1 - length
        return F.bitmap_count(F.bitmap_or_agg("members").over(by_day.rowsBetween(first, Window.currentRow)))

    return daily.select(group, date, *(count(n).alias(c) for c, n in periods.items())).groupBy(group, date).agg(
        *(F.sum(c).cast("long").alias(c) for c in periods))
