"""Jobs over care providers: their type-2 dimension and how patients move between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import clean_text
from wardhouse.jobs import sqltext
from wardhouse.jobs.loads import dimension_warehouse
from wardhouse.jobs.window import RUN_END
from wardhouse.operators.episodes import preceding_value
from wardhouse.operators.latest import latest_versions
from wardhouse.operators.pit import current_versions
from wardhouse.plans import dims
from wardhouse.sources.tables import read_table


def dim_organization(spark: SparkSession, folder: str, end=RUN_END) -> DataFrame:
    """The organization dimension after loading every snapshot from the window start to `end`."""
    wh = dimension_warehouse(spark, folder, [dims.ORGANIZATION], end=end)
    return wh.dim_organization.read([end]).drop("as_of")


def organization_patient_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from the organization of a patient's encounter to that of the next one, counted
    per pair of organizations, with their current names."""
    visits = latest_versions(
        read_table(spark, folder, "encounters").select("id", "loaded_at", "START", "PATIENT", "ORGANIZATION"), "id"
    ).select("id", "START", clean_text("PATIENT").alias("patient_id"), clean_text("ORGANIZATION").alias("to_organization_id"))
    moves = preceding_value(visits, "patient_id", "START", "id", "to_organization_id", "from_organization_id")
    # Once per patient and pair first, so that a busy pair's patients aren't gathered.
    per_patient = moves.groupBy("from_organization_id", "to_organization_id", "patient_id").agg(F.count(F.lit(1)).alias("n"))
    flow = per_patient.groupBy("from_organization_id", "to_organization_id").agg(
        F.sum("n").alias("moves"), F.count("patient_id").alias("patients"))
    named = current_versions(dim_organization(spark, folder)).select("organization_id", "organization_name")
    for side in ("from", "to"):
        names = named.select(F.col("organization_id").alias(f"{side}_organization_id"), F.col("organization_name").alias(f"{side}_name"))
        flow = flow.join(names, f"{side}_organization_id", "left")
    return flow.select("from_organization_id", "to_organization_id", "from_name", "to_name", "moves", "patients")


DIM_ORGANIZATION_SQL = f"""WITH s AS (
  SELECT DISTINCT extract_date AS d, {sqltext.clean('id')} AS organization_id, NAME AS organization_name,
    {sqltext.clean('CITY')} AS city, {sqltext.clean('TYPE')} AS organization_type
  FROM organizations WHERE extract_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-12'
), one AS (
  SELECT *, concat_ws('::', organization_id, organization_name, coalesce(city, ''), coalesce(organization_type, '')) AS h
  FROM s QUALIFY count(*) OVER (PARTITION BY d, organization_id) = 1
), changed AS (
  SELECT * FROM one QUALIFY h IS DISTINCT FROM lag(h) OVER (PARTITION BY organization_id ORDER BY d)
), v AS (
  SELECT *, lead(d) OVER (PARTITION BY organization_id ORDER BY d) AS end_date FROM changed
)
SELECT row_number() OVER (ORDER BY d, organization_id) AS dim_organization_key, organization_id, organization_name, city,
  organization_type, d AS start_date, end_date, end_date IS NULL AS is_active FROM v"""

ORGANIZATION_PATIENT_FLOW_SQL = f"""WITH e AS (
  SELECT id, START, {sqltext.clean('PATIENT')} AS patient_id, {sqltext.clean('ORGANIZATION')} AS o
  FROM ({sqltext.latest_encounters()})
), m AS (
  SELECT patient_id, o AS t, lag(o) OVER w AS f, row_number() OVER w AS n FROM e
  WINDOW w AS (PARTITION BY patient_id ORDER BY START, id)
), names AS (SELECT organization_id, organization_name FROM ({DIM_ORGANIZATION_SQL}) WHERE is_active)
SELECT f AS from_organization_id, t AS to_organization_id, a.organization_name AS from_name, b.organization_name AS to_name,
  count(*) AS moves, count(DISTINCT patient_id) AS patients
FROM m LEFT JOIN names a ON a.organization_id = f LEFT JOIN names b ON b.organization_id = t
WHERE n > 1 GROUP BY ALL"""
