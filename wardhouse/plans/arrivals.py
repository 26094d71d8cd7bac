"""What each daily run could see: the encounters and procedures of a date, judged only on rows
that had arrived when the date's run began (the next day at 01:00).

All dates of a range are worked out at once. A row is known from the first date whose run it
reached, so "had arrived by the run of date D" is `known_from <= D`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.temporal import as_date, day_of, in_days
from wardhouse.functions.text import clean_text
from wardhouse.operators.latest import repeated_hashes
from wardhouse.plans.silver import silver_encounters, silver_procedures


def known_from(loaded_at: str = "loaded_at") -> Column:
    """The first date whose run, at 01:00 on the day after, found the row."""
    return F.to_date(F.col(loaded_at) - F.expr("INTERVAL '1:00:00.000001' HOUR TO SECOND"))


def arrived_encounters(encounters: DataFrame, start, end) -> DataFrame:
    """Per date of [start, end], the encounters whose latest version then known stops on it, in
    silver form. An encounter whose stop date was changed later can be on two dates."""
    used = encounters.drop("ORGANIZATION")
    others = [c for c in used.columns if c not in ("id", "loaded_at")]
    in_range, hashed = in_days("STOP", start, end), used.withColumn("_hash", F.xxhash64("id"))
    repeated = repeated_hashes(used, F.xxhash64("id"), in_range)
    # An encounter's only version is never replaced.
    single = hashed.where(in_range & F.col("id").isNotNull()).join(repeated, "_hash", "left_anti").withColumn(
        "date", day_of("STOP")).where(known_from() <= F.col("date"))
    versions = hashed.join(repeated, "_hash", "left_semi").where("id is not null").groupBy("id", "loaded_at").agg(
        F.min(F.struct(*others)).alias("_row")).select("id", "loaded_at", "_row.*")
    replaced = F.lead(known_from()).over(Window.partitionBy("id").orderBy("loaded_at"))
    dated = versions.withColumns({"date": day_of("STOP"), "_known": known_from(), "_replaced": replaced})
    current = dated.where(in_range & (F.col("_known") <= F.col("date"))
                          & (F.col("_replaced").isNull() | (F.col("_replaced") > F.col("date"))))
    return silver_encounters(current, keep=["date"]).unionByName(silver_encounters(single, keep=["date"]))


def arrived_procedures(procedures: DataFrame, start, end) -> DataFrame:
    """Distinct procedures that stop on a date of [start, end] and had arrived by its run, in
    silver form, flagged key_clash when another row then known has the same key.

    Rows are counted per key and first date known, at most one count for each date of the
    range, so a key of very many rows stays small."""
    key, in_range = F.xxhash64(clean_text("ENCOUNTER"), "CODE"), in_days("STOP", start, end)
    hashed, repeated = procedures.withColumn("_hash", key), repeated_hashes(procedures, key, in_range)
    # A key's only row clashes with none.
    single = silver_procedures(hashed.where(in_range).join(repeated, "_hash", "left_anti")).withColumn(
        "date", day_of("stop_time")).where(known_from() <= F.col("date"))
    rows = silver_procedures(hashed.join(repeated, "_hash", "left_semi").drop("_hash").distinct())
    first = F.greatest(known_from(), F.lit(as_date(start)))
    per_date = rows.where(first <= F.lit(as_date(end))).groupBy("encounter_id", "code", first.alias("known")).agg(
        F.count(F.lit(1)).alias("n"))
    counts = per_date.groupBy("encounter_id", "code").agg(F.collect_list(F.struct("known", "n")).alias("_counts"))
    arrived = rows.where(in_days("stop_time", start, end)).withColumn("date", day_of("stop_time")).where(
        known_from() <= F.col("date"))
    seen = F.aggregate(F.filter("_counts", lambda c: c["known"] <= F.col("date")), F.lit(0).cast("long"),
                       lambda n, c: n + c["n"])
    return arrived.join(counts, ["encounter_id", "code"], "left").withColumn(
        "key_clash", F.coalesce(seen > 1, F.lit(False))).drop("_counts").unionByName(single.withColumn("key_clash", F.lit(False)))
