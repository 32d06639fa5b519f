"""The gold layer: checks on its own tables, all tables shown together, and nothing shown after a blocking failure."""

from __future__ import annotations

import pytest

from compare import bag
from tablehistory.operators.checks import BlockingCheckFailed
from tablehistory.plans import fleet
from tablehistory.plans.gold_layer import GOLD_TABLES, LAYER_CHECKS, gold_layer, open_gold_layer


def test_layer_is_published_whole_or_not_at_all(spark, testdata, scratch):
    folder = f"{testdata}/odd"
    open_gold_layer(spark, "gold_first", scratch)
    report = gold_layer(spark, folder, "gold_first", until="2025-01-15 06:00:00").collect()
    assert {r["check_name"] for r in report} == set(LAYER_CHECKS)
    found = {name: bag(spark.table(f"gold_first.{name}").collect()) for name in GOLD_TABLES}
    assert all(found.values())
    failed = [r["check_name"] for r in report if r["status"] == "fail"]
    with pytest.raises(BlockingCheckFailed):
        gold_layer(spark, folder, "gold_first", blocking=failed)
    assert found == {name: bag(spark.table(f"gold_first.{name}").collect()) for name in GOLD_TABLES}
    assert spark.table(f"gold_first.violations_{failed[0]}").count() > 0

    again = {r["check_name"]: r["violations"] for r in gold_layer(spark, folder, "gold_first").collect()}
    at_once = {r["check_name"]: r["violations"] for r in gold_layer(spark, folder).collect()}
    assert again == at_once and again["history_integrity_check"] == 0
    earlier = {row[0] for row in found["dim_vehicle"]}
    vehicles = spark.table("gold_first.dim_vehicle")
    assert earlier <= {r["suk_vehicle_key"] for r in vehicles.collect()}
    assert bag(vehicles.collect()) == bag(fleet.vehicle_dimension(spark, folder).collect())

    # Another name over the same folder stands for a later application.
    open_gold_layer(spark, "gold_later", scratch)
    assert bag(spark.table("gold_later.dim_vehicle").collect()) == bag(vehicles.collect())
    runs = {(r["model"], r["status"]): r["count"] for r in spark.table("gold_later.run_log").groupBy("model", "status").count().collect()}
    assert runs == {(name, "success"): 3 for name in GOLD_TABLES} | {("gold_checks", "success"): 2, ("gold_checks", "error"): 1}
    assert {r["model"] for r in spark.table("gold_later.progress_marks").collect()} == set(GOLD_TABLES)
