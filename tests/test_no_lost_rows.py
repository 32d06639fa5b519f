"""Rows that loads must not lose: NULL keys, repeated replays, second loads of a day, half-arrived snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import bag
from tablehistory.operators.history import scd2_merge
from tablehistory.operators.keyless import scd2_load_keyed
from tablehistory.operators.latest import gold_upsert, scd1_upsert
from tablehistory.plans import fleet
from tablehistory.plans.jobs import catch_up

SCHEMA = "code string, value int, meta_load_ts timestamp_ntz, meta_row_hash string"


def rows(spark, *values):
    return spark.createDataFrame([(k, v, t, f"{v:032x}") for k, v, t in values], SCHEMA)


def test_gold_upsert_inserts_rows_with_a_null_key(spark):
    day = dt.datetime(2025, 1, 1, 6)
    gold = gold_upsert(None, rows(spark, ("a", 1, day), (None, 2, day)), "code", time_column="meta_load_ts", flag_column=None)
    assert sorted((r["code"] or "", r["value"]) for r in gold.collect()) == [("", 2), ("a", 1)]


def test_each_replay_of_a_load_adds_its_rows(spark):
    load = rows(spark, *((f"k{i}", i, dt.datetime(2025, 1, 1, 6)) for i in range(8)))
    target = None
    for times in range(1, 5):
        target = scd2_load_keyed(target, load, time_column="meta_load_ts")
        assert target.count() == 8 * times
        assert target.where("meta_is_current = 1").count() == 8


def test_a_second_load_of_a_day_is_applied(spark, scratch):
    first, second = dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 1, 18)
    load = lambda target, batch: scd1_upsert(target, batch, "code", time_column="meta_load_ts")
    run = lambda bronze: catch_up(
        spark, bronze, f"{scratch}/t", load, time_column="meta_load_ts", name="t", description="", by_day=True
    )
    assert run(rows(spark, ("a", 1, first))).count() == 1
    assert run(rows(spark, ("a", 1, first), ("b", 2, second))).count() == 2


@pytest.mark.parametrize("split", [False, True])
def test_a_day_that_arrives_in_two_runs_gives_the_same_table(spark, scratch, split):
    day = lambda d, h: dt.datetime(2025, 1, d, h)
    before = [("a", 1, day(1, 6)), ("b", 1, day(1, 6)), ("a", 2, day(2, 6)), ("c", 5, day(2, 6))]
    after = [("a", 3, day(2, 18)), ("b", 4, day(2, 18)), ("c", 6, day(3, 6))]
    load = lambda target, batch: scd2_merge(target, batch, "code", time_column="meta_load_ts", mode="half_open")
    closed = F.col("meta_is_current") == 0 if split else None

    def run(root, *loads):
        options = {"time_column": "meta_load_ts", "name": "t", "description": "", "by_day": True, "closed": closed}
        return sorted(map(str, catch_up(spark, rows(spark, *loads), f"{scratch}/{root}", load, **options).collect()))

    run("twice", *before)
    assert run("twice", *before, *after) == run("once", *before, *after)


def test_streams_resume_read_part_files_and_wait_for_whole_snapshots(spark, scratch, testdata):
    feed = spark.read.parquet(f"{testdata}/sf0.001/vehicle_feed.parquet")
    times = [r[0] for r in feed.select("meta_load_ts").distinct().orderBy("meta_load_ts").limit(4).collect()]
    whole = feed.where(F.col("meta_load_ts") <= F.lit(times[2]))
    arriving = feed.where((F.col("meta_load_ts") == F.lit(times[3])) & (F.crc32("vehicle_code") % 2 == 0))
    columns = ["vehicle_code", "meta_load_ts", "meta_is_current", "meta_valid_to"]

    def stream(root, folder, final):
        found = fleet.vehicle_soft_delete_stream(spark, f"{scratch}/{folder}", f"{scratch}/{root}", final=final)
        return sorted(map(str, found.select(*[c for c in columns if c in found.columns]).collect()))

    whole.repartition(3).write.parquet(f"{scratch}/in/vehicle_feed.parquet")
    expected = stream("once", "in", True)
    arriving.write.mode("append").parquet(f"{scratch}/in/vehicle_feed.parquet")
    assert stream("waiting", "in", False) == expected


def test_streams_apply_a_load_that_arrives_in_two_halves_whole(spark, scratch, testdata):
    feed = spark.read.parquet(f"{testdata}/sf0.001/vehicle_feed.parquet")
    times = [r[0] for r in feed.select("meta_load_ts").distinct().orderBy("meta_load_ts").limit(3).collect()]
    early = F.crc32("vehicle_code") % 2 == 0
    newest = F.col("meta_load_ts") == F.lit(times[1])
    parts = [
        feed.where((F.col("meta_load_ts") == F.lit(times[0])) | (newest & early)),
        feed.where((newest & F.coalesce(~early, F.lit(True))) | (F.col("meta_load_ts") == F.lit(times[2]))),
    ]
    for part in parts:
        part.write.mode("append").parquet(f"{scratch}/in/vehicle_feed.parquet")
        found = fleet.vehicle_soft_delete_stream(spark, f"{scratch}/in", f"{scratch}/kept")
    expected = fleet.vehicle_history_soft_delete_job(spark, f"{scratch}/in", until=times[1])
    assert bag(found.collect()) == bag(expected.collect())
