"""Patient identity resolution: ids that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import clean_text, title_case
from wardhouse.jobs.dimensions import patient_history
from wardhouse.operators.components import connected_components
from wardhouse.sources.tables import read_table


def identity_links(patients: DataFrame) -> DataFrame:
    """(patient_id, link) pairs: a link is equal title-cased first and last name with the
    birth date (both names present), or equal normalised address with the birth date
    (address not empty)."""
    rows = patients.select(
        clean_text("id").alias("patient_id"),
        title_case("FIRST").alias("first"), title_case("LAST").alias("last"),
        F.rtrim(F.lower(clean_text("ADDRESS"))).alias("address"), F.col("BIRTHDATE").cast("string").alias("born"),
    ).where(F.col("patient_id").isNotNull() & F.col("born").isNotNull())
    by_name = rows.where(F.col("first").isNotNull() & F.col("last").isNotNull()).select(
        "patient_id", F.concat_ws("\u0001", F.lit("n"), "first", "last", "born").alias("link"))
    by_address = rows.where(F.col("address").isNotNull() & (F.col("address") != "")).select(
        "patient_id", F.concat_ws("\u0001", F.lit("a"), "address", "born").alias("link"))
    return by_name.unionByName(by_address)


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of two or more patient ids linked, however long the chain, by name and
    birth date or by address and birth date."""
    comps = connected_components(identity_links(read_table(spark, folder, "patients")), "patient_id", "link")
    sized = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return comps.join(sized, "component").select(
        "patient_id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long"))


def surviving_ids(clusters: DataFrame, history: DataFrame) -> DataFrame:
    """(patient_id, surviving_id): of each cluster the id whose first version began earliest,
    ids without any version last, then the smallest id."""
    first = history.groupBy("patient_id").agg(F.min("start_date").alias("_first"))
    rank = F.struct(F.col("_first").isNull().alias("_new"), "_first", "patient_id")
    best = clusters.join(first, "patient_id", "left").groupBy("cluster_id").agg(
        F.min(rank)["patient_id"].alias("surviving_id"))
    return clusters.join(best, "cluster_id").select("patient_id", "surviving_id")


def patient_merge_map(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving id of every patient id that was registered more than once, so that facts
    of duplicate registrations can be rolled up together."""
    return surviving_ids(patient_identity_clusters(spark, folder), patient_history(spark, folder))
