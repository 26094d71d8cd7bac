"""Bronze: the raw rows of each extract, selected for a run date and left unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.temporal import as_date, day_of, in_days, on_day


def snapshots_between(df: DataFrame, start, end, date_col: str = "load_date") -> DataFrame:
    """Snapshots of every date in [start, end], tagged with their load date."""
    rows = df.where(F.col("extract_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return rows.withColumn(date_col, F.col("extract_date"))


def increment_for(df: DataFrame, day, start: str = "START", stop: str = "STOP") -> DataFrame:
    """Rows that start or stop on `day` (not rows that merely span it). A NULL stop
    qualifies only through the start; a row that starts and stops that day appears once."""
    return df.where(on_day(start, day) | on_day(stop, day))


def increments_between(df: DataFrame, start_day, end_day, start: str = "START", stop: str = "STOP",
                       date_col: str = "load_date") -> DataFrame:
    """The increments of every date in [start_day, end_day] at once: each row tagged with
    its start date and, when different, its stop date, keeping dates in the range."""
    touching = df.where(in_days(start, start_day, end_day) | in_days(stop, start_day, end_day))
    days = F.array_distinct(F.filter(F.array(day_of(start), day_of(stop)), lambda d: d.isNotNull()))
    tagged = touching.withColumn(date_col, F.explode(days))
    return tagged.where(F.col(date_col).between(F.lit(as_date(start_day)), F.lit(as_date(end_day))))
