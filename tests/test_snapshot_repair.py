"""Repairing the soft-delete history after a snapshot that arrived in part."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import bag
from tablehistory.plans import fleet
from tablehistory.sources.tables import read_published

TABLE = "silver_vehicle_soft_delete"
BAD = "2025-01-15 06:00:00"


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_repaired_history_equals_one_that_never_broke(spark, testdata, scratch, scale):
    feed = fleet.vehicle_feed(spark, f"{testdata}/{scale}")
    is_bad, seen = F.col("meta_load_ts") == F.lit(BAD).cast("timestamp_ntz"), F.coalesce(F.crc32("vehicle_code") % 3 == 0, F.lit(False))
    applied = F.col("meta_load_ts") <= F.lit("2025-01-25").cast("timestamp_ntz")
    feed.where((~is_bad | seen) & applied).write.parquet(f"{scratch}/in/vehicle_feed.parquet")
    before = fleet.vehicle_history_soft_delete_job(spark, f"{scratch}/in", root=scratch, loads_per_commit=9)
    arrived = fleet.vehicle_feed(spark, f"{scratch}/in").where(is_bad)
    report = fleet.repair_vehicle_snapshot(spark, f"{testdata}/{scale}", scratch, arrived, BAD).collect()

    expected = fleet.vehicle_history_soft_delete_job(spark, f"{testdata}/{scale}", until="2025-01-25 00:00:00")
    after = read_published(spark, f"{scratch}/{TABLE}")
    assert bag(after.collect()) == bag(expected.collect())

    histories = []
    for table in (before, after):
        histories.append(defaultdict(list))
        for r in table.where("vehicle_code is not null").collect():
            histories[-1][r["vehicle_code"]].append(r)
    live = lambda rows: any(r["meta_is_current"] == 1 and r["meta_valid_to"].year == 9999 for r in rows)
    changed = {
        (k, len(histories[0][k]), len(histories[1][k]), live(histories[0][k]), live(histories[1][k]))
        for k in {**histories[0], **histories[1]} if bag(histories[0][k]) != bag(histories[1][k])
    }
    assert changed and {(r["vehicle_code"], r["rows_before"], r["rows_after"], r["live_before"], r["live_after"]) for r in report} == changed

    # Later loads go on from the repaired table.
    whole = fleet.vehicle_history_soft_delete_job(spark, f"{testdata}/{scale}", root=scratch)
    assert bag(whole.collect()) == bag(fleet.vehicle_history_soft_delete_job(spark, f"{testdata}/{scale}").collect())
