import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse.operators import scd2
from wardhouse.schemas import D, struct
from wardhouse.session import scratch_root
from wardhouse.sources.warehouse import HistoryTable

D1, D2, D3 = dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 3)
ATTRS = ["key", "name", "city"]


def snapshots(spark, rows):
    df = spark.createDataFrame(rows, "load_date date, key string, name string, city string")
    return scd2.prepare_snapshots(df, "key", ATTRS, "load_date", required=["name"])


def apply(spark, rows, prior=None, append_only=False):
    prepared = snapshots(spark, rows).rows
    fn = scd2.scd2_append_only if append_only else scd2.scd2_apply
    return fn(prepared, "key", ATTRS, "sk", "load_date", prior)


def versions(df):
    return sorted((r.key, r.city, r.start_date, r.end_date, r.is_active) for r in df.collect())


def test_change_and_return(spark):
    rows = [(D1, "k", "n", "A"), (D2, "k", "n", "B"), (D3, "k", "n", "A")]
    assert versions(apply(spark, rows)) == [
        ("k", "A", D1, D2, False), ("k", "A", D3, None, True), ("k", "B", D2, D3, False)]


def test_change_and_return_append_only(spark):
    rows = [(D1, "k", "n", "A"), (D2, "k", "n", "B"), (D3, "k", "n", "A")]
    assert versions(apply(spark, rows, append_only=True)) == [("k", "A", D1, None, True), ("k", "B", D2, None, True)]


def test_missing_key_stays_active_and_unchanged_changes_nothing(spark):
    rows = [(D1, "k", "n", "A"), (D1, "j", "n", "A"), (D2, "j", "n", "A"), (D3, "j", "n", "A")]
    assert versions(apply(spark, rows)) == [("j", "A", D1, None, True), ("k", "A", D1, None, True)]


def test_null_becoming_empty_is_not_a_change(spark):
    rows = [(D1, "k", "n", None), (D2, "k", "n", "")]
    assert len(apply(spark, rows).collect()) == 1


def test_conflicts_and_null_required_are_skipped_and_repeats_count_once(spark):
    rows = [(D1, "k", "n", "A"), (D1, "k", "n", "A"), (D1, "c", "n", "A"), (D1, "c", "n", "B"), (D1, "z", None, "A")]
    prep = snapshots(spark, rows)
    assert sorted(r.key for r in prep.rows.collect()) == ["k"]
    assert sorted((r.key, r.reason) for r in prep.skipped.collect()) == [
        ("c", scd2.CONFLICTING_ROWS), ("z", scd2.NULL_REQUIRED)]


def test_keys_follow_start_date_then_id_and_continue_from_prior(spark):
    rows = [(D1, "b", "n", "A"), (D1, "a", "n", "A"), (D2, "c", "n", "A"), (D2, "a", "n", "B")]
    all_at_once = apply(spark, rows)
    keys = {(r.key, r.start_date): r.sk for r in all_at_once.collect()}
    assert keys == {("a", D1): 1, ("b", D1): 2, ("a", D2): 3, ("c", D2): 4}
    first = apply(spark, rows[:2])
    second = apply(spark, rows[2:], prior=first)
    assert sorted(map(tuple, second.select("sk", "key", "city", "start_date", "end_date", "is_active").collect())) == \
        sorted(map(tuple, all_at_once.select("sk", "key", "city", "start_date", "end_date", "is_active").collect()))


def test_one_active_version_and_no_overlap(spark, small):
    from wardhouse.jobs.dimensions import dim_patient, integrity_problems
    dim = dim_patient(spark, small)
    assert dim.groupBy("patient_id").agg(F.sum(F.col("is_active").cast("int")).alias("a")).where("a != 1").count() == 0
    assert integrity_problems(dim).count() == 0
    assert dim.select("dim_patient_key").distinct().count() == dim.count()


def test_states_per_day_match_state_as_of(spark):
    rows = [(D1, "k", "n", "A"), (D2, "k", "n", "B"), (D3, "k", "n", "A")]
    hist = apply(spark, rows)
    table = HistoryTable(spark, scratch_root(spark, "test-states"), T.StructType([*hist.schema.fields, *struct(("as_of", D)).fields]), "as_of")
    table.write_changes(hist, [D1, D2, D3])
    states = table.read()
    for d in (D1, D2, D3):
        got = versions(states.where(F.col("as_of") == d).drop("as_of"))
        assert got == versions(scd2.state_as_of(hist, d))


def test_numbering_follows_the_global_order(spark):
    from wardhouse.operators import keys
    df = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5000 as string) as k", "id % 3 as g")
    for partitions in (None, 7):
        got = [r.n for r in keys.number_rows(df, ["g", "k"], "n", start=10, partitions=partitions).orderBy("g", "k").collect()]
        assert got == list(range(10, 5010))


def test_ids_that_occur_once_stay_where_they_are(spark):
    day = F.lit(dt.date(2022, 1, 1)).alias("load_date")
    rows = spark.range(0, 400, 1, 4).select(day, F.concat(F.lit("p"), "id").alias("id"), F.expr("id div 100").alias("task"))
    kept = scd2.prepare_snapshots(rows, "id", ["id", "task"], "load_date").rows
    got = kept.select("task", F.spark_partition_id().alias("now")).collect()
    assert len(got) == 400 and all(r.task == r.now for r in got)
