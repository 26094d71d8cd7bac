from pyspark.sql import functions as F

from wardhouse.jobs import estimates, reports
from wardhouse.jobs.reports import normalized_class


def test_distinct_patients_within_five_percent(spark, medium):
    from wardhouse.functions.text import clean_text
    from wardhouse.functions.temporal import day_of, in_days
    est = {r.date: r.approx_patients for r in estimates.approx_daily_distinct_patients(spark, medium).collect()}
    latest = reports.latest_encounters(spark, medium).where(in_days("STOP", "2022-01-01", "2022-01-12"))
    exact = {r.d: r.c for r in latest.groupBy(day_of("STOP").alias("d")).agg(
        F.count_distinct(clean_text("PATIENT")).alias("c")).collect()}
    assert len(est) == 12
    for d, a in est.items():
        assert abs(a - exact.get(d, 0)) <= 0.05 * exact.get(d, 0)


def test_top_codes_are_exact_counts(spark, small):
    top = estimates.approx_top_procedure_codes(spark, small).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    from wardhouse.sources.tables import read_table
    counts = {r.CODE: r["count"] for r in read_table(spark, small, "procedures").distinct().groupBy("CODE").count().collect()}
    assert all(counts[r.code] == r.approx_count for r in top)


def test_sample_is_reproducible_and_sized(spark, medium):
    a = estimates.stratified_encounter_sample(spark, medium, seed=11)
    b = estimates.stratified_encounter_sample(spark, medium, seed=11)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    sizes = {r.stratum: r["count"] for r in a.groupBy("stratum").count().collect()}
    strata = {r.s: r["count"] for r in reports.latest_encounters(spark, medium).groupBy(
        normalized_class().alias("s")).count().collect()}
    for s, n in strata.items():
        assert abs(sizes.get(s, 0) - 0.01 * n) <= 1.5, (s, n)
