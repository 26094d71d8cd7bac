"""Per-entity event sequences: previous-event lookups and gap-based episodes.

A busy entity (one patient with a large share of all rows) must not be sorted in one
task. Each entity's time line is therefore cut into day buckets, each bucket is
ordered in parallel, and the buckets are stitched together with small per-(entity,
day) carry tables: the latest stop seen in all earlier buckets, and the number of
episodes they opened. Those tables have one row per entity and day, so the running
windows over them stay small. No pairs of events are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISCHARGE, ADMISSION = 0, 1


def _earlier_buckets(entity: str) -> Window:
    return Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)


def episodes(events: DataFrame, entity: str, event_id: str, start: str, stop: str, gap_hours: int) -> DataFrame:
    """Chain each entity's events, ordered by (start, id), into episodes: an event
    continues the current episode when it starts at most `gap_hours` after the greatest
    stop so far; otherwise it opens a new one. Returns one row per episode."""
    ev = events.select(entity, event_id, start, stop).withColumn("_bucket", F.to_date(start))
    per_bucket = ev.groupBy(entity, "_bucket").agg(F.max(stop).alias("_bucket_max"))
    carry = per_bucket.withColumn("_carry_max", F.max("_bucket_max").over(_earlier_buckets(entity)))
    ev = ev.join(carry.select(entity, "_bucket", "_carry_max"), [entity, "_bucket"])
    in_bucket = Window.partitionBy(entity, "_bucket").orderBy(start, event_id)
    local_max = F.max(stop).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    prev_max = F.greatest(local_max, F.col("_carry_max"))
    gap = F.make_dt_interval(F.lit(0), F.lit(gap_hours))
    flagged = ev.withColumn("_new", F.when(prev_max.isNull() | (F.col(start) > prev_max + gap), 1).otherwise(0))
    flagged = flagged.withColumn("_local_no", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    opened = flagged.groupBy(entity, "_bucket").agg(F.sum("_new").alias("_opened"))
    offsets = opened.withColumn("_offset", F.coalesce(F.sum("_opened").over(_earlier_buckets(entity)), F.lit(0)))
    numbered = flagged.join(offsets.select(entity, "_bucket", "_offset"), [entity, "_bucket"]).withColumn(
        "_episode", F.col("_offset") + F.col("_local_no"))
    return numbered.groupBy(entity, "_episode").agg(
        F.min(start).alias("episode_start"),
        F.max(stop).alias("episode_end"),
        F.count(F.lit(1)).alias("encounters"),
        F.min(F.struct(F.col(start), F.col(event_id))).getField(event_id).alias("first_encounter_id"),
    ).select(entity, "episode_start", "episode_end", "encounters", "first_encounter_id")


def previous_event(stays: DataFrame, entity: str, event_id: str, start: str, stop: str) -> DataFrame:
    """For each stay, the same entity's other stay with the latest stop at or before its
    start (ties: the greatest id), as prev_id and prev_stop.

    Stops and starts form one time line per entity, ordered by (time, stops first, id).
    Within a day bucket a running `last` over the stop marks gives the latest stop so
    far; the latest stop of all earlier buckets comes from the carry table. Each stop
    mark also carries the stop before it, used when a stay's latest stop is its own (a
    zero-length stay).
    """
    ts_type = stays.schema[start].dataType
    stops = stays.select(entity, F.col(stop).alias("_t"), F.lit(DISCHARGE).alias("_kind"),
                         F.col(event_id).alias("_id"), F.lit(None).cast(ts_type).alias(start))
    starts = stays.select(entity, F.col(start).alias("_t"), F.lit(ADMISSION).alias("_kind"),
                          F.col(event_id).alias("_id"), F.col(start))
    timeline = stops.unionByName(starts).withColumn("_bucket", F.to_date("_t"))
    point = F.struct(F.col("_t").alias("t"), F.col("_id").alias("id"))
    per_bucket = timeline.groupBy(entity, "_bucket").agg(
        F.max(F.when(F.col("_kind") == DISCHARGE, point)).alias("_bucket_last"))
    carry = per_bucket.withColumn("_carry", F.max("_bucket_last").over(_earlier_buckets(entity)))
    timeline = timeline.join(carry.select(entity, "_bucket", "_carry"), [entity, "_bucket"])

    in_bucket_stops = Window.partitionBy(entity, "_bucket", "_kind").orderBy("_t", "_id")
    prev_stop = F.coalesce(F.lag(point).over(in_bucket_stops), F.col("_carry"))
    marked = timeline.withColumn(
        "_mark", F.when(F.col("_kind") == DISCHARGE, F.struct(point.alias("at"), prev_stop.alias("prev"))))
    running = Window.partitionBy(entity, "_bucket").orderBy("_t", "_kind", "_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_last = marked.withColumn("_last", F.last("_mark", ignorenulls=True).over(running))
    admissions = with_last.where(F.col("_kind") == ADMISSION)
    last_at = F.col("_last.at")
    own = last_at.getField("id") == F.col("_id")
    chosen = F.when(F.col("_last").isNull(), F.col("_carry")).when(own, F.col("_last.prev")).otherwise(last_at)
    return admissions.select(entity, F.col("_id").alias(event_id), F.col(start),
                             chosen.getField("id").alias("prev_id"), chosen.getField("t").alias("prev_stop"))


def preceding_value(events: DataFrame, entity: str, at: str, event_id: str, value: str, name: str) -> DataFrame:
    """Every event but an entity's first, with the `value` of the entity's event just before it
    (by time, then id) as `name`. Events are ordered within each day, and a day's last event
    is carried to the next one, so a very busy entity is spread over its days."""
    point = F.struct(F.col(at).alias("t"), F.col(event_id).alias("id"), F.col(value).alias("value"))
    dated = events.withColumn("_bucket", F.to_date(at))
    by_day = Window.partitionBy(entity).orderBy("_bucket")
    carry = dated.groupBy(entity, "_bucket").agg(F.max(point).alias("_last")).select(
        entity, "_bucket", F.lag("_last").over(by_day).alias("_carry"))
    in_day = Window.partitionBy(entity, "_bucket").orderBy(at, event_id)
    before = F.coalesce(F.lag(point).over(in_day), F.col("_carry"))
    found = dated.join(carry, [entity, "_bucket"]).withColumn("_before", before).where("_before is not null")
    return found.withColumn(name, F.col("_before.value")).drop("_bucket", "_carry", "_before")
