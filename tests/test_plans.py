"""Physical-plan properties: pushed filters, no Python evaluation, no all-pairs joins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardhouse.jobs import dimensions, facts, models, reports
from wardhouse.jobs.loads import new_warehouse
from wardhouse.operators.latest import latest_versions_touching
from wardhouse.plans import audit, bronze, erasure, gold, loads
from wardhouse.sources.tables import Sources, read_table
from wardhouse.sources.warehouse import DatedTable


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, small):
    df = bronze.increment_for(read_table(spark, small, "encounters"), "2022-01-05")
    p = plan(df)
    assert "PushedFilters" in p and "START" in p.split("PushedFilters")[1][:400]


def test_core_plans_have_no_python_or_cartesian(spark, small):
    for df in (dimensions.dim_patient(spark, small), facts.daily_encounter(spark, small),
               reports.care_episodes(spark, small), reports.readmissions_within_30_days(spark, small)):
        p = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p, bad


def test_projection_is_pruned_at_the_scan(spark, small):
    df = reports.procedure_code_daily(spark, small)
    assert "ReadSchema" in plan(df)


def stages_of_jobs(spark, name, action):
    """How many stages each Spark job of `action` has."""
    spark.sparkContext.setJobGroup(name, name)
    action()
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    return [len(tracker.getJobInfo(job).stageIds) for job in sorted(tracker.getJobIdsForGroup(name))]


def test_rows_are_landed_and_cleaned_without_a_shuffle(spark, small):
    wh, days = new_warehouse(spark, "landed"), [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]

    def land():
        loads.land_bronze(wh, Sources.read(spark, small), days)
        loads.land_silver(wh, days)

    assert set(stages_of_jobs(spark, "land", land)) == {1}
    assert wh.silver_encounters.read().count() == wh.bronze_encounters.read().count() > 0


def test_only_repeated_keys_are_compared(spark):
    rows = spark.range(2000).selectExpr("id", "0 AS at", "id < 1900 AS here", "'text' AS text").union(
        spark.createDataFrame([(5, 1, False, "later"), (6, 0, True, "text"), (1950, 1, False, "later")], "id long, at int, here boolean, text string"))
    latest = latest_versions_touching(rows, "id", "at", F.col("here"))
    found = {r.id: r.text for r in latest.collect()}
    assert len(found) == 1900 and latest.count() == 1900 and found[5] == "later" and found[6] == "text"
    single = plan(latest).split("SortAggregate")[0]
    assert "BroadcastHashJoin" in single and "LeftAnti" in single


def test_stale_dates_leave_texts_unread(spark, small):
    p = plan(loads.stale_dates(Sources.read(spark, small), "2022-01-01", "2022-01-12"))
    assert "ReadSchema" in p and "DESCRIPTION" not in p


def test_audit_shuffles_fingerprints_only(spark):
    rows = spark.createDataFrame([(dt.date(2022, 1, 1), "a", None), (dt.date(2022, 1, 1), None, "a")], "date date, x string, y string")
    other = rows.where("x IS NULL").union(rows.where("x IS NULL"))
    found = audit.row_differences(rows, other, "date")
    exchanges = [line for line in plan(found).splitlines() if "hashpartitioning" in line]
    assert exchanges and not any(" x#" in line or "(x#" in line for line in exchanges)
    assert tuple(found.first())[1:] == (2, 2, 1, 1)


def test_erasure_rewrites_tables_without_a_shuffle(spark, small, monkeypatch):
    wh, days = new_warehouse(spark, "erased"), [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]
    loads.land_bronze(wh, Sources.read(spark, small), days)
    wh.dim_patient.write(spark.createDataFrame([], wh.dim_patient.schema), days)
    rows = wh.bronze_patients.read().count()
    write, stages = DatedTable.write, []
    monkeypatch.setattr(DatedTable, "write", lambda table, *args, **more: stages.append(
        stages_of_jobs(spark, f"erase {table.root}", lambda: write(table, *args, **more))[-1]))
    erasure.erase_patients(wh, wh.bronze_patients.read().agg(F.min("id").alias("patient_id")))
    assert wh.bronze_patients.read().count() < rows
    assert stages and set(stages) == {1}


@pytest.fixture
def large_tables(spark):
    """Lets Spark take every table for one that is too large to be sent to all tasks."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_facts_stay_where_they_are_for_their_keys(spark, small, monkeypatch, large_tables):
    wh, src, day = new_warehouse(spark, "in-place"), Sources.read(spark, small), dt.date(2022, 1, 1)
    patient, payer = gold.build_dimensions(src, day, day)
    write, plans = DatedTable.write, {}
    monkeypatch.setattr(DatedTable, "write", lambda table, df, *args, **more: (
        plans.update({table.root.rpartition("/")[2]: (plan(df), more.get("in_place"))}) if "/gold/" in table.root else None,
        write(table, df, *args, **more)))
    loads.load_facts(wh, src, patient, payer, [day])
    for name in ("fact_encounter", "fact_procedure"):
        p, in_place = plans[name]
        assert in_place and "BroadcastHashJoin [patient_id" in p and "SortMergeJoin [patient_id" not in p
    assert wh.fact_encounter.read().count() > 0


def test_patient_ids_are_looked_up_without_moving_facts(spark, small, large_tables):
    p = plan(models.patient_cost_profiles(spark, small))
    assert "BroadcastHashJoin [dim_patient_key" in p and "SortMergeJoin [dim_patient_key" not in p


def test_persisted_rows_lie_in_few_partitions(spark):
    few = spark.range(100).groupBy(F.col("id") % 50).count().persist()
    assert few.count() == 50 and few.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    few.unpersist()
