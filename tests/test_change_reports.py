"""Small cases worked out by hand. All rows are made up for the tests."""

import datetime as dt

from wardhouse.jobs import dimensions, identity, ingest

DAY = [dt.date(2022, 1, d) for d in range(1, 9)]


def test_payer_changes_name_each_attribute(spark):
    history = spark.createDataFrame(
        [("a", "Old", "x", 1, DAY[0]), ("a", "New", "x", 1, DAY[2]), ("a", "New", None, 2, DAY[4]), ("b", "B", "", 7, DAY[0]), ("b", "b", None, 7, DAY[1])],
        "payer_id string, payer_name string, city string, zip int, start_date date")
    got = dimensions.changed_attributes(history, "payer_id", ["payer_name", "city", "zip"]).collect()
    assert {tuple(r) for r in got} == {
        ("a", DAY[2], "payer_name", "Old", "New"), ("a", DAY[4], "city", "x", None), ("a", DAY[4], "zip", "1", "2"),
        ("b", DAY[1], "payer_name", "B", "b")}


def test_earliest_registration_survives(spark):
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")], "patient_id string, cluster_id string")
    history = spark.createDataFrame([("b", DAY[3]), ("b", DAY[1]), ("c", DAY[1]), ("x", DAY[0])], "patient_id string, start_date date")
    got = {tuple(r) for r in identity.surviving_ids(clusters, history).collect()}
    assert got == {("a", "b"), ("b", "b"), ("c", "b"), ("d", "d"), ("e", "d")}


def test_delivery_summary_counts_every_line_once(spark):
    good = "e1,2022-01-01T10:00:00Z,,p,o,y,c,1,d,1.00,2.00,,,"
    lines = ["header", good, good, "", "a,b", good, good.replace("1.00", "x"), good.replace("10:00", "99:00")]
    df = spark.createDataFrame([("f", k + 1, t) for k, t in enumerate(lines)] + [("g", 1, "header")], "file_name string, line_no long, line string")
    got = {r.file_name: tuple(r)[1:] for r in ingest.delivery_summary(df).collect()}
    assert got == {"f": (7, 1, 3, 1, 1, 1, 2, 2 / 7), "g": (0, 0, 0, 0, 0, 0, 0, None)}
