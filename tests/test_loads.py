import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from wardhouse import schemas
from wardhouse.functions.text import clean_text
from wardhouse.jobs.loads import load_date
from wardhouse.operators import checks, scd2
from wardhouse.plans import loads
from wardhouse.session import scratch_root
from wardhouse.sources.tables import Sources
from wardhouse.sources.warehouse import Warehouse

S = dt.date(2022, 1, 1)
DAYS = [S + dt.timedelta(days=i) for i in range(4)]
GOLD = ["dim_patient", "dim_payer", "fact_encounter", "fact_procedure", "daily_encounter"]


def rows(table, days=None):
    df = table.read(days)
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def day_by_day(spark, small):
    wh = Warehouse(spark, scratch_root(spark, "test-r1"))
    src = Sources.read(spark, small)
    for d in DAYS:
        loads.load_day(wh, src, d)
    return wh


@pytest.fixture(scope="module")
def set_based(spark, small):
    wh = Warehouse(spark, scratch_root(spark, "test-r2"))
    loads.backfill_range(wh, Sources.read(spark, small), DAYS[0], DAYS[-1])
    return wh


@pytest.mark.parametrize("name", GOLD)
def test_backfill_equals_daily_loads(day_by_day, set_based, name):
    a, b = day_by_day.table(name), set_based.table(name)
    assert a.committed_dates() == b.committed_dates() == DAYS
    assert rows(a) == rows(b)


def test_mart_totals_equal_fact_totals(set_based):
    fe = set_based.fact_encounter.read().agg(F.count("*"), F.sum("claim_amount")).first()
    de = set_based.daily_encounter.read().agg(F.sum("total_encounter_num"), F.sum("total_claim_amount")).first()
    assert fe[0] == de[0] and fe[1] == de[1]


def test_rerun_is_refused_and_changes_nothing(spark, day_by_day, small):
    before = {n: rows(day_by_day.table(n)) for n in GOLD}
    with pytest.raises(loads.LoadRefused):
        loads.load_day(day_by_day, Sources.read(spark, small), DAYS[-1])
    assert {n: rows(day_by_day.table(n)) for n in GOLD} == before


def test_empty_day_loads_no_rows_and_reads_typed(spark, small):
    wh = Warehouse(spark, scratch_root(spark, "test-empty"))
    src = Sources.read(spark, small)
    empty = Sources(src.patients.limit(0), src.payers.limit(0), src.encounters.limit(0), src.procedures.limit(0))
    out = loads.load_day(wh, empty, S)
    assert out.count() == 0
    assert wh.bronze_encounters.read([S]).schema.names == schemas.names(wh.bronze_encounters.schema)
    assert wh.daily_encounter.committed_dates() == [S]


def test_bad_batch_is_rejected_before_any_write(spark, small):
    """Made-up damage: a wrong row in the stored fact holds the keys of the day to be loaded."""
    wh, src = Warehouse(spark, scratch_root(spark, "test-bad")), Sources.read(spark, small)
    loads.load_day(wh, src, S)
    coming = src.encounters.where(F.to_date("STOP") == DAYS[1]).select(clean_text("id").alias("_id"))
    wrong = wh.fact_encounter.read([S]).limit(1).drop("encounter_id").crossJoin(coming.select(F.col("_id").alias("encounter_id")))
    wh.fact_encounter.write(wrong, [S])
    with pytest.raises(loads.DataQualityError):
        loads.load_day(wh, src, DAYS[1])
    assert wh.fact_encounter.committed_dates() == wh.daily_encounter.committed_dates() == [S]


def test_missing_required_values_keep_a_write_invisible(spark):
    table = Warehouse(spark, scratch_root(spark, "test-null")).fact_procedure
    row = {"encounter_id": "e", "code": "c", "dim_patient_key": 1, "date": S}  # made up
    empty = {f.name: None for f in table.schema.fields}
    good, bad = (spark.createDataFrame([{**empty, **row, "code": code}], table.schema) for code in ("c", None))
    required = schemas.REQUIRED["fact_procedure"]
    with pytest.raises(loads.DataQualityError, match="'code': 1"):
        table.write(good.union(bad), [S], required)
    assert table.committed_dates() == [] and table.read().count() == 0
    table.write(good.where("false"), [DAYS[1]], required)
    table.write(good, [S], required, lambda written: written.collect())
    assert table.committed_dates() == DAYS[:2] and table.read().count() == 1


def test_dimensions_are_stored_as_changes(day_by_day, set_based):
    for wh in (day_by_day, set_based):
        table, last = wh.dim_patient, wh.dim_patient.read([DAYS[-1]]).drop("as_of")
        for day in DAYS:
            state = table.read([day]).drop("as_of")
            assert sorted(map(tuple, state.collect())) == sorted(map(tuple, scd2.state_as_of(last, day).select(*state.columns).collect()))
        changed = last.where(F.col("start_date").isin(DAYS)).count() + last.where(F.col("end_date").isin(DAYS)).count()
        assert table.stored().count() == changed < table.read().count()
        assert wh.dim_payer.stored([DAYS[1]]).count() == 0 < wh.dim_payer.read([DAYS[1]]).count()


def test_daily_loads_as_written_equal_the_backfill(spark, small):
    once, daily = (Warehouse(spark, scratch_root(spark, name)) for name in ("test-w1", "test-w2"))
    loads.backfill_range(once, Sources.read(spark, small), DAYS[0], DAYS[1], as_written=True)
    for day in DAYS[:2]:
        load_date(spark, small, daily.root, day, "as_written")
    for name in GOLD:
        assert rows(once.table(name)) == rows(daily.table(name))
    with pytest.raises(loads.LoadRefused, match="rules"):
        load_date(spark, small, daily.root, DAYS[2])
    assert daily.bronze_patients.committed_dates() == DAYS[:2]


def test_resume_after_interruption_equals_uninterrupted(spark, small, set_based):
    wh = Warehouse(spark, scratch_root(spark, "test-resume"))
    src = Sources.read(spark, small)
    loads.backfill_range(wh, src, DAYS[0], DAYS[1])
    with pytest.raises(loads.LoadInterrupted):
        loads.backfill_range(wh, src, DAYS[0], DAYS[-1], stop_after="fact_procedure")
    assert loads.completed_dates(wh) == DAYS[:2]
    assert loads.interrupted_dates(wh) == DAYS[2:]
    loads.backfill_range(wh, src, DAYS[0], DAYS[-1])
    for name in GOLD:
        assert rows(wh.table(name)) == rows(set_based.table(name))


def test_late_row_may_move_an_encounter_to_an_earlier_day(spark, small):
    src = Sources.read(spark, small)
    wh = Warehouse(spark, scratch_root(spark, "test-restate"))
    loads.backfill_range(wh, src, DAYS[1], DAYS[3])
    known = wh.dim_patient.read([DAYS[3]]).where(F.col("start_date") == DAYS[1]).select("patient_id")
    moved = wh.fact_encounter.read([DAYS[3]]).join(
        wh.dim_patient.read([DAYS[3]]).join(known, "patient_id", "left_semi"), "dim_patient_key", "left_semi").agg(
        F.min("encounter_id")).first()[0]
    # A made-up correction: the encounter stopped two days earlier than first recorded.
    late = src.encounters.where(clean_text("id") == moved).limit(1).withColumns({
        "STOP": F.lit("2022-01-02 10:00:00").cast("timestamp_ntz"), "loaded_at": F.lit("2022-02-25 00:00:00").cast("timestamp_ntz")})
    corrected = Sources(src.patients, src.payers, src.encounters.unionByName(late), src.procedures)
    assert moved not in {r.encounter_id for r in wh.fact_encounter.read([DAYS[1]]).collect()}
    loads.restate_late_days(wh, corrected, DAYS[1], DAYS[3])
    assert moved in {r.encounter_id for r in wh.fact_encounter.read([DAYS[1]]).collect()}


def test_loads_run_side_by_side_and_commit_in_turn():
    begun, done = threading.Event(), []

    def first(turn):
        assert begun.wait(30)
        turn()
        done.append("first")
        return 1

    def second(turn):
        begun.set()
        turn()
        done.append("second")
        return 2

    def refused(turn):
        turn()
        raise loads.LoadRefused("second")

    assert loads.in_turn(first, second) == [1, 2] and done == ["first", "second"]
    with pytest.raises(loads.LoadRefused):
        loads.in_turn(first, refused, second)
    assert done == ["first", "second", "first"]


def test_keys_are_shuffled_only_if_hashes_repeat(spark, monkeypatch):
    grouped, repeated = [], checks.repeated_keys
    monkeypatch.setattr(checks, "repeated_keys", lambda df, keys: grouped.append(list(keys)) or repeated(df, keys))
    batch = spark.createDataFrame([("a", "1"), ("a", None), (None, "a")], "id string, code string")
    checks.ensure_new_keys(batch.where("id = 'a'"), ["id", "code"], "t", batch.where("id is null"))
    assert grouped == [["_hash"]]
    with pytest.raises(checks.DataQualityError, match="repeated"):
        checks.ensure_new_keys(batch.union(batch.where("code is null")), ["id", "code"], "t")
    with pytest.raises(checks.DataQualityError, match="already loaded"):
        checks.ensure_new_keys(batch, ["id", "code"], "t", batch.where("code = '1'"))
