"""Held-out quality of the learned jobs."""

from pyspark.sql import functions as F

from wardhouse.jobs import models


def test_claim_model_beats_class_median_baseline(spark, medium):
    pred = models.claim_cost_model(spark, medium)
    base = models.class_median_baseline(spark, medium)
    r = base.join(pred, "encounter_id").agg(
        F.avg(F.abs(F.col("label") - F.col("predicted_claim"))).alias("mae"),
        F.avg(F.abs(F.col("label") - F.col("baseline"))).alias("base"),
        F.count(F.lit(1)).alias("n")).first()
    assert r.n == pred.count() == base.count() > 0
    assert r.mae <= 0.9 * r.base


def test_long_stay_classifier_beats_majority_class(spark, medium):
    p = models.long_stay_classifier(spark, medium)
    r = p.agg(F.avg((F.col("predicted_long_stay") == F.col("actual_long_stay")).cast("double")).alias("acc"),
              F.avg(F.col("actual_long_stay").cast("double")).alias("pos")).first()
    assert r.acc > max(r.pos, 1 - r.pos)
    assert p.where((F.col("long_stay_probability") < 0) | (F.col("long_stay_probability") > 1)).count() == 0


def test_cost_segments_cover_patients_and_rise_with_claims(spark, small):
    seg = models.patient_cost_segments(spark, small, k=3)
    prof = models.patient_cost_profiles(spark, small)
    assert seg.count() == prof.count() == seg.select("patient_id").distinct().count()
    means = [r["m"] for r in seg.groupBy("segment").agg(F.avg("claim_total").alias("m")).orderBy("segment").collect()]
    assert means == sorted(means)
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}
