"""Jobs over the facts and the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.temporal import as_date, date_range, day_of
from wardhouse.jobs.loads import dimension_warehouse
from wardhouse.jobs.window import RUN_DATE, RUN_END, RUN_START
from wardhouse.operators.latest import latest_versions
from wardhouse.operators.pit import lookup_as_of
from wardhouse.plans import dims, facts, gold, loads, mart
from wardhouse.plans.silver import silver_encounters, silver_procedures
from wardhouse.sources.tables import Sources, read_table
from wardhouse.sources.warehouse import Warehouse
from wardhouse.jobs import sqltext


def gold_between(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> gold.Gold:
    """The gold tables after loading every date of [start, end] from empty."""
    return gold.build_gold(Sources.read(spark, folder), start, end)


def gold_for_day(spark: SparkSession, folder: str, day=RUN_DATE) -> gold.Gold:
    """Gold rows of one run date, with the dimensions as loaded through that date."""
    src = Sources.read(spark, folder)
    dim_patient, dim_payer = gold.build_dimensions(src, RUN_START, day)
    return gold.build_facts(src, dim_patient, dim_payer, day, day)


def load_window(spark: SparkSession, folder: str, start, end, procedures: bool = True, encounters: bool = True,
                daily: bool = False) -> Warehouse:
    """A fresh warehouse with both dimensions loaded through `end` and the chosen gold tables
    for the dates of [start, end], each behind its guards and checks."""
    wh = dimension_warehouse(spark, folder, [dims.PATIENT, dims.PAYER], end=end)
    src, days = Sources.read(spark, folder), date_range(start, end)
    patient, payer = (t.read([end]).drop("as_of") for t in (wh.dim_patient, wh.dim_payer))
    if encounters:
        loads.load_encounter_facts(wh, src, patient, payer, days)
    if procedures:
        loads.load_procedure_facts(wh, src, patient, days)
    if daily:
        loads.load_mart(wh, days)
    return wh


def fact_encounter(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Encounters that finished on `day`, with point-in-time patient and payer keys."""
    return load_window(spark, folder, day, day, procedures=False).fact_encounter.read([day])


def fact_procedure(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """Procedures that finished on `day`, with the point-in-time patient key."""
    return load_window(spark, folder, day, day, encounters=False).fact_procedure.read([day])


def daily_encounter(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """The daily mart rows of `day`."""
    return load_window(spark, folder, day, day, daily=True).daily_encounter.read([day])


def daily_encounter_fan_out(spark: SparkSession, folder: str, day=RUN_DATE) -> DataFrame:
    """The join-then-sum mart of `day`, whose money repeats once per same-day procedure."""
    g = gold_for_day(spark, folder, day)
    return mart.daily_encounter(g.fact_encounter, g.fact_procedure, fan_out=True)


def orphan_encounters(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Finished encounters with no patient or payer version valid on their stop date."""
    wh = load_window(spark, folder, start, end, procedures=False)
    q = wh.fact_encounter_quarantine.read().where(F.col("reason") != facts.NULL_CLASS)
    return q.select("encounter_id", "date", "patient_id", "payer_id", "reason")


def _orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Silver procedures with no known encounter or one of another patient, with the reason."""
    procs = silver_procedures(read_table(spark, folder, "procedures").distinct())
    enc = silver_encounters(read_table(spark, folder, "encounters"))
    latest_patient = latest_versions(enc.select("encounter_id", "loaded_at", "patient_id"), "encounter_id")
    joined = procs.join(
        latest_patient.select("encounter_id", F.col("patient_id").alias("_enc_patient"), F.lit(True).alias("_known")),
        "encounter_id", "left",
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_encounter"))
        .when(~F.col("_enc_patient").eqNullSafe(F.col("patient_id")), F.lit("other_patient"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull())


def orphan_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Procedures naming no known encounter, or an encounter of a different patient."""
    return _orphans(spark, folder).select("encounter_id", "code", "start_time", "stop_time", "patient_id", "reason")


def match_orphan_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """For each procedure of an unknown encounter, how many encounters of the same patient and
    reason were under way when it began, and which one if there is just one."""
    orphans = _orphans(spark, folder).where(F.col("reason") == "no_encounter").select(
        "encounter_id", "code", "start_time", "stop_time", "patient_id", "reason_code")
    stays = silver_encounters(latest_versions(read_table(spark, folder, "encounters"), "id"))
    # The answer depends on patient, reason and time alone, so it is found once for each of these.
    found = encounters_under_way(orphans.select("patient_id", "reason_code", "start_time").distinct(), stays)
    same = [orphans[c].eqNullSafe(found[c]) for c in ("patient_id", "reason_code", "start_time")]
    n = F.coalesce(found["candidates"], F.lit(0))
    return orphans.join(found, same, "left").select(
        *(orphans[c] for c in ("encounter_id", "code", "start_time", "stop_time", "patient_id")), n.alias("candidates"),
        F.when(n == 1, found["any_id"]).alias("matched_encounter_id"))


def encounters_under_way(moments: DataFrame, stays: DataFrame) -> DataFrame:
    """For each (patient_id, reason_code, start_time) with any: the number of the patient's stays
    for that reason going on at that time, and one of their ids.

    Finished stays meet the moments day by day. Open ones have no last day; a running count
    over the patient's time line finds those begun before."""
    reason = F.struct("reason_code").alias("_reason")  # in a struct, NULL equals NULL
    points = moments.select("patient_id", reason, F.col("start_time").alias("_at"), day_of("start_time").alias("_day"))
    finished = stays.where(F.col("stop_time") >= F.col("start_time")).select(
        "patient_id", reason, "encounter_id", "start_time", "stop_time",
        F.explode(F.sequence(day_of("start_time"), day_of("stop_time"))).alias("_day"))
    closed = finished.join(points, ["patient_id", "_reason", "_day"]).where(
        F.col("_at").between(F.col("start_time"), F.col("stop_time"))).groupBy("patient_id", "_reason", "_at").agg(
        F.count(F.lit(1)).alias("n"), F.min("encounter_id").alias("any_id"))
    begun = stays.where("stop_time is null").select("patient_id", reason, F.col("start_time").alias("_at"), "encounter_id",
                                                    F.lit(0).alias("_moment"))
    line = begun.unionByName(points.drop("_day").withColumns({"encounter_id": F.lit(None).cast("string"), "_moment": F.lit(1)}))
    so_far = Window.partitionBy("patient_id", "_reason").orderBy("_at", "_moment").rowsBetween(Window.unboundedPreceding, 0)
    still_open = line.select("patient_id", "_reason", "_at", "_moment", F.count("encounter_id").over(so_far).alias("n"),
                             F.min("encounter_id").over(so_far).alias("any_id")).where("_moment = 1 and n > 0").drop("_moment")
    return closed.unionByName(still_open).groupBy("patient_id", "_reason", "_at").agg(
        F.sum("n").alias("candidates"), F.min("any_id").alias("any_id")).select(
        "patient_id", F.col("_reason.reason_code").alias("reason_code"), F.col("_at").alias("start_time"), "candidates", "any_id")


def admission_patient_version(spark: SparkSession, folder: str, start=RUN_START, end=RUN_END) -> DataFrame:
    """Every encounter admitted in the window with the patient version valid on its
    admission date (NULL when none), a per-row point-in-time lookup."""
    from wardhouse.functions.temporal import in_days
    from wardhouse.operators.latest import latest_versions_touching
    enc = read_table(spark, folder, "encounters")
    latest = silver_encounters(latest_versions_touching(enc, "id", "loaded_at", in_days("START", start, end)))
    admitted = latest.withColumn("admit_date", day_of("start_time")).where(
        F.col("admit_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )
    hist = dims.history_between(read_table(spark, folder, "patients"), dims.PATIENT, RUN_START, end)
    looked = lookup_as_of(admitted, hist, "patient_id", "patient_id", "dim_patient_key", "admit_date")
    return looked.select("encounter_id", "admit_date", "patient_id", "dim_patient_key")


# Reference SQL (DuckDB) for the default run date.
FACT_ENCOUNTER_SQL = sqltext.fact_encounter_rows("2022-01-05", "2022-01-05")
FACT_PROCEDURE_SQL = sqltext.fact_procedure_rows("2022-01-05", "2022-01-05")
DAILY_ENCOUNTER_SQL = sqltext.daily_encounter("2022-01-05", "2022-01-05")
DAILY_ENCOUNTER_FAN_OUT_SQL = sqltext.daily_encounter("2022-01-05", "2022-01-05", fan_out=True)
ORPHAN_ENCOUNTERS_SQL = sqltext.orphan_encounters("2022-01-01", "2022-01-12")
ORPHAN_PROCEDURES_SQL = sqltext.orphan_procedures()
ADMISSION_PATIENT_VERSION_SQL = sqltext.admission_patient_version("2022-01-01", "2022-01-12")
MATCH_ORPHAN_PROCEDURES_SQL = f"""WITH e AS ({sqltext.silver_encounters_select(sqltext.latest_encounters())}),
p AS (SELECT *, row_number() OVER () AS n FROM ({sqltext.silver_procedures_select('SELECT DISTINCT * FROM procedures')})
      WHERE encounter_id IS NULL OR encounter_id NOT IN (SELECT encounter_id FROM e WHERE encounter_id IS NOT NULL))
SELECT any_value(p.encounter_id) AS encounter_id, any_value(p.code) AS code, any_value(p.start_time) AS start_time,
  any_value(p.stop_time) AS stop_time, any_value(p.patient_id) AS patient_id, count(e.encounter_id) AS candidates,
  CASE WHEN count(e.encounter_id) = 1 THEN min(e.encounter_id) END AS matched_encounter_id
FROM p LEFT JOIN e ON e.patient_id = p.patient_id AND e.reason_code IS NOT DISTINCT FROM p.reason_code
  AND e.start_time <= p.start_time AND (e.stop_time IS NULL OR e.stop_time >= p.start_time)
GROUP BY p.n"""
