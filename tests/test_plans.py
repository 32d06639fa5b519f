"""Physical plans: no Python UDFs anywhere, filters at the scan, broadcasts only of small sides."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tablehistory.operators.history import scd2_merge
from tablehistory.operators.latest import scd1_upsert
from tablehistory.operators.loads import key_conflicts, prepare_loads, repeated_keys
from tablehistory.operators.softdelete import scd2_soft_delete
from tablehistory.operators.versions import split_touched
from tablehistory.plans import fleet, fleet_gold, jobs
from tablehistory.sources.tables import publish

LAZY_REPORTS = [
    fleet.one_active_record,
    fleet.electric_fuel_violations,
    fleet.km_limit_non_electric,
    fleet.km_limit_electric,
    fleet.vehicle_contract_count_check,
    fleet.lease_coverage_check,
    fleet.consumption_outliers,
    fleet.consumption_outliers_centered,
    fleet.trip_duplicate_check,
    fleet.history_integrity_check,
    fleet.vehicle_batch_changes,
    fleet.vehicle_state_as_of,
    fleet.live_vehicles,
    fleet.scd2_soft_delete_day_before,
    fleet.scd2_soft_delete_reopen,
    fleet.scd2_soft_delete_guard,
    fleet.scd2_half_open,
    fleet.scd2_content_keyed_history,
    fleet.scd2_load_keyed_history,
    fleet.missing_run_dates,
    fleet.pending_vehicle_loads,
    fleet.batch_at_load,
    fleet.batch_on_day,
    fleet.shape_vehicle_batch,
    fleet.contract_business_keys,
    fleet.vehicle_version_keys,
    fleet.vehicle_content_keys,
    fleet.trip_load_keys,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", LAZY_REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, testdata, report):
    plan = physical(report(spark, f"{testdata}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_time_filters_reach_the_scan(spark, testdata):
    plan = physical(fleet.batch_at_load(spark, f"{testdata}/sf0.001"))
    assert "PushedFilters: [IsNotNull(meta_load_ts), EqualTo(meta_load_ts," in plan
    checks_plan = physical(fleet.km_limit_electric(spark, f"{testdata}/sf0.001"))
    assert "km_limit" in checks_plan and "180000" in checks_plan
    # Only the columns the check needs are read.
    assert "ReadSchema: struct<suk_vehicle_key:bigint,contract_type:string,km_limit:bigint,meta_is_current:boolean>" in checks_plan


def test_history_shuffles_only_on_keys(spark, testdata):
    feed = fleet.vehicle_feed(spark, f"{testdata}/sf0.001")
    for df in (
        scd2_merge(None, feed, "vehicle_code", time_column="meta_load_ts"),
        scd2_soft_delete(None, feed, "vehicle_code", time_column="meta_load_ts"),
    ):
        plan = physical(df)
        shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
        assert all("vehicle_code" in line or "_load" in line or "segment_code" in line for line in shuffles)
        assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_few_conflicts_are_found_without_shuffling_all_rows(spark, scratch):
    rows = spark.range(20000).select("id", F.lit("2025-01-01").cast("timestamp_ntz").alias("loaded"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.unionAll(rows.where("id = 7").withColumn("text", F.lit("other"))).write.parquet(f"{scratch}/feed")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50k")
    try:
        found = key_conflicts(spark.read.parquet(f"{scratch}/feed"), ["id"], "loaded")
        join = next(line for line in physical(found).split("\n") if "LeftSemi" in line)
        assert "BroadcastHashJoin" in join
        assert [(r["id"], r["rows_in_load"]) for r in found.collect()] == [(7, 2), (7, 2)]
    finally:
        spark.conf.set(setting, before)


def test_days_of_many_vehicle_versions_are_made_by_several_tasks(spark, testdata, monkeypatch):
    monkeypatch.setattr(fleet_gold, "VERSION_DAYS_PER_TASK", 100, raising=False)
    versions = spark.range(50).select(
        F.col("id").alias("suk_vehicle_key"), F.concat(F.lit("V"), "id").alias("buk_vehicle_code"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("meta_valid_from"), F.lit("9999-12-31").cast("timestamp_ntz").alias("meta_valid_to"),
    )
    days = fleet_gold.vehicle_days(spark, f"{testdata}/sf0.001", versions)
    tasks = re.search(r"hashpartitioning\(suk_vehicle_key#\d+L?, (\d+)\), REPARTITION_BY_NUM", physical(days))
    assert tasks and int(tasks[1]) > 10


def test_a_small_target_is_not_broadcast_to_find_touched_rows(spark):
    load = spark.range(5000).select("id", F.lit("2025-01-02").cast("timestamp_ntz").alias("loaded"))
    target = spark.range(4999, 5001)  # the last one of the load, and one that is absent
    touched, untouched = split_touched(target, prepare_loads(load, ["id"], "loaded"))
    assert "BuildLeft" not in physical(touched) + physical(untouched)
    assert [r["id"] for r in touched.collect()] == [4999] and [r["id"] for r in untouched.collect()] == [5000]


def loaded_rows(spark, folder, day):
    """Rows with a key, as a table that a load reads."""
    rows = spark.range(100).select(
        "id", F.lit(day).cast("timestamp_ntz").alias("loaded"), F.sha2(F.col("id").cast("string"), 256).alias("meta_row_hash")
    )
    rows.write.parquet(f"{folder}/{day}")
    return spark.read.parquet(f"{folder}/{day}").where("id is not null")


def planned(df) -> list:
    """All nodes of the physical plan as it is before the query runs."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def row_shuffles(df) -> list[str]:
    """What rows with a key are distributed by, for each shuffle of whole rows."""
    whole = [n.simpleString(99) for n in planned(df) if n.nodeName() == "Exchange" and re.search("meta_row_hash|_row|first", n.output().mkString())]
    by = [re.sub(r"#\d+L?", "", m[1]) for text in whole if (m := re.search(r"hashpartitioning\((.*?), \d+\)", text))]
    return [columns for columns in by if "meta_row_hash" not in columns]  # these compare rows without a key


def test_a_first_load_shuffles_whole_rows_once(spark, scratch):
    load = loaded_rows(spark, scratch, "2025-01-01")
    assert row_shuffles(scd1_upsert(None, load, "id", time_column="loaded")) == ["id"]


def test_a_large_load_and_its_target_are_not_shuffled_again_together(spark, scratch):
    target = scd1_upsert(None, loaded_rows(spark, scratch, "2025-01-01"), "id", time_column="loaded")
    target.write.parquet(f"{scratch}/target")
    target, load = spark.read.parquet(f"{scratch}/target"), loaded_rows(spark, scratch, "2025-01-02")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        # The load, and the target for its touched and for its untouched rows, which Spark shuffles as one.
        assert row_shuffles(scd1_upsert(target, load, "id", time_column="loaded")) == ["id"] * 3
    finally:
        spark.conf.set(setting, before)


def test_values_are_counted_without_shuffling_text(spark):
    rows = spark.sql(
        "SELECT * FROM VALUES (1L, 'a', 1.5D, 12345678901234567890123BD, array(1, NULL)), (2L, 'A', 1.5D, 12345678901234567890124BD, array(1)), "
        "(2L, NULL, NULL, NULL, NULL) AS t(id, text, number, wide, list)"
    )
    counts = fleet_gold.column_counts(rows)
    first = [n for n in planned(counts) if "Aggregate" in n.nodeName()][-1]
    assert {first.output().apply(i).dataType().simpleString() for i in range(first.output().size())} == {"int", "bigint"}
    assert {tuple(r) for r in counts.collect()} == {
        ("id", 3, 0, 2), ("text", 3, 1, 2), ("number", 3, 1, 1), ("wide", 3, 1, 2), ("list", 3, 1, 2)
    }


def test_rows_of_new_trips_are_not_shuffled(spark, testdata, scratch, monkeypatch):
    published = []
    monkeypatch.setattr(jobs, "publish", lambda spark, df, *a, **k: published.append(df) or publish(spark, df, *a, **k))
    for until in ("2025-01-15 06:00:00", None):
        fleet.trip_latest_job(spark, f"{testdata}/sf0.001", root=scratch, until=until)
        shuffles = [n for n in planned(published[-1]) if n.nodeName() == "Exchange" and "trip_id" in n.output().mkString()]
        # Only rows picked by their keys are shuffled, and rows without a key.
        assert shuffles and all("LeftSemi" in n.toString() or "isnull(trip_id" in n.toString() for n in shuffles)


def test_repeated_trips_and_their_table_are_shuffled_only_once_each(spark, scratch):
    target = scd1_upsert(None, loaded_rows(spark, scratch, "2025-01-01"), "id", time_column="loaded")
    target.write.parquet(f"{scratch}/target")
    target, load = spark.read.parquet(f"{scratch}/target"), loaded_rows(spark, scratch, "2025-01-02")
    repeated = repeated_keys(target, load, "id", "loaded")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        merged = scd1_upsert(target, load, "id", time_column="loaded", repeated=repeated)
        # The load and the target, each for its rows with these keys and for its others, which Spark shuffles as one.
        assert row_shuffles(merged) == ["id"] * 4
    finally:
        spark.conf.set(setting, before)
