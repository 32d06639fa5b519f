"""Catch-up paths: replays of keyless loads, and the gold date catch-up stopping at a failure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablehistory.operators.keyless import scd2_content_keyed, scd2_load_keyed
from tablehistory.plans import fleet
from tablehistory.plans.gold import gold_catch_up
from tablehistory.sources import schemas
from tablehistory.sources.tables import publish, read_published


def test_load_keyed_replay_closes_the_replayed_rows(spark, testdata):
    feed = fleet.vehicle_feed(spark, f"{testdata}/sf0.001")
    first = scd2_load_keyed(None, feed, time_column="meta_load_ts")
    assert first.where("meta_is_current = 0").count() == 0
    last_load = feed.where("meta_load_ts = '2025-01-30 06:00:00'")
    replayed = scd2_load_keyed(first, last_load, time_column="meta_load_ts")
    n = last_load.count()
    assert replayed.count() == first.count() + n
    closed = replayed.where("meta_is_current = 0")
    assert closed.count() == n
    assert closed.where(F.col("meta_valid_to") != F.lit("2025-01-29 00:00:00").cast("timestamp_ntz")).count() == 0


def test_content_keyed_replay_is_a_new_sighting(spark, testdata):
    feed = fleet.vehicle_feed(spark, f"{testdata}/sf0.001")
    once = scd2_content_keyed(None, feed, time_column="meta_load_ts")
    again = scd2_content_keyed(once, feed.where("meta_load_ts >= '2025-01-30'"), time_column="meta_load_ts")
    assert again.count() == once.count() + feed.where("meta_load_ts >= '2025-01-30'").count()
    assert again.where("meta_is_current = 1").count() == once.where("meta_is_current = 1").count()


def test_gold_catch_up_stops_at_the_first_failing_date(spark, testdata, scratch):
    source = fleet.contract_feed(spark, f"{testdata}/sf0.01")
    # The source fails to read from 2025-01-25 on, as a broken upstream day would.
    broken = source.withColumn(
        "km_limit",
        F.when(F.to_date("meta_load_ts") >= F.lit("2025-01-25").cast("date"), F.lit("not a number").cast("bigint"))
        .otherwise(F.col("km_limit")),
    )
    progress = spark.createDataFrame([("gold_contract", dt.date(2025, 1, 20))], schemas.PROGRESS)
    publish(spark, progress, f"{scratch}/progress", "given")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        gold_catch_up(
            spark, broken, f"{scratch}/gold", f"{scratch}/progress", f"{scratch}/run_log",
            model="gold_contract", exec_date="2025-01-30", keys="contract_code", time_column="meta_load_ts",
        )
    mark = read_published(spark, f"{scratch}/progress").where("model = 'gold_contract'").first()["last_date"]
    assert mark == dt.date(2025, 1, 24)
    log = {r["run_date"]: r["status"] for r in spark.read.parquet(f"{scratch}/run_log").collect()}
    assert [log[dt.date(2025, 1, d)] for d in range(21, 26)] == ["success"] * 4 + ["error"]
    assert dt.date(2025, 1, 26) not in log  # the run stopped at the failure
    # A restart with the source repaired retries from the day after the mark.
    gold_catch_up(
        spark, source, f"{scratch}/gold", f"{scratch}/progress", f"{scratch}/run_log",
        model="gold_contract", exec_date="2025-01-30", keys="contract_code", time_column="meta_load_ts",
    )
    mark = read_published(spark, f"{scratch}/progress").where("model = 'gold_contract'").first()["last_date"]
    assert mark == dt.date(2025, 1, 30)
