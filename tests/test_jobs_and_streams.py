"""Jobs and streams: restarts, replays, quarantine, descriptions, seeds and the quality gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import sequential_model as M
from tablehistory.operators import checks
from tablehistory.operators.history import scd2_merge
from tablehistory.operators.softdelete import scd2_soft_delete
from tablehistory.plans import fleet
from tablehistory.plans.jobs import catch_up, read_quarantine
from tablehistory.sources import schemas
from tablehistory.sources.tables import load_seed, publish, read_published, states, table_descriptor
from tablehistory.streaming.stream_load import stream_append, stream_catch_up


def bag(df, cols=None):
    cols = cols or df.columns
    return M.as_bag([r.asDict(recursive=True) for r in df.select(*cols).collect()], cols)


def history_load(target, batch):
    return scd2_merge(target, batch, "vehicle_code", time_column="meta_load_ts", mode="day")


def run(spark, bronze, root, **kw):
    return catch_up(
        spark, bronze, root, history_load, time_column="meta_load_ts", name="silver_vehicle",
        description="vehicle history", **kw,
    )


@pytest.fixture(scope="module")
def feed(spark, testdata):
    return fleet.vehicle_feed(spark, f"{testdata}/sf0.001")


@pytest.mark.parametrize("split", [False, True])
def test_restart_resumes_and_equals_an_uninterrupted_run(spark, feed, scratch, split):
    closed = (F.col("meta_is_current") == 0) if split else None
    whole = run(spark, feed, f"{scratch}/whole")
    # A first run that only saw the loads up to 2025-01-12, as if it had stopped there.
    run(spark, feed.where("meta_load_ts < '2025-01-13'"), f"{scratch}/resumed", loads_per_commit=5, closed=closed)
    resumed = run(spark, feed, f"{scratch}/resumed", loads_per_commit=5, closed=closed)
    assert bag(resumed) == bag(whole)
    assert len(states(spark, f"{scratch}/resumed")) > 2
    from tablehistory.sources.tables import published_mark

    assert published_mark(spark, f"{scratch}/resumed") == (True, resumed.agg(F.max("meta_load_ts")).first()[0])
    if split:
        open_part = read_published(spark, f"{scratch}/resumed", part="open")
        assert open_part.where("meta_is_current = 0").count() == 0
        assert open_part.count() == whole.where("meta_is_current = 1").count()


def test_a_partial_state_is_never_read(spark, feed, scratch):
    root = f"{scratch}/t"
    run(spark, feed.where("meta_load_ts < '2025-01-05'"), root)
    # A state folder without _SUCCESS, as a stopped write leaves it.
    feed.limit(3).write.parquet(f"{root}/state-000099-partial")
    os.remove(f"{root}/state-000099-partial/_SUCCESS")
    assert read_published(spark, root).count() == run(spark, feed.where("meta_load_ts < '2025-01-05'"), f"{scratch}/u").count()


def test_replay_publishes_nothing(spark, feed, scratch):
    root = f"{scratch}/t"
    run(spark, feed, root)
    before = states(spark, root)
    run(spark, feed, root)
    assert states(spark, root) == before
    assert publish(spark, feed, root, before[-1][1]) is None


def test_quarantine_and_descriptions(spark, testdata, scratch):
    feed = fleet.vehicle_feed(spark, f"{testdata}/odd")
    root = f"{scratch}/silver"
    result = run(spark, feed, root, quarantine_root=f"{scratch}/q", conflict_keys=["vehicle_code"])
    quarantined = read_quarantine(spark, f"{scratch}/q")
    expected = fleet.vehicle_key_conflicts(spark, f"{testdata}/odd")
    assert bag(quarantined) == bag(expected)
    assert table_descriptor(spark, root)["name"] == "silver_vehicle"
    assert result.schema["meta_valid_to"].metadata["comment"].startswith("End of the version")


def test_seed_rejects_rows_that_do_not_fit(spark, scratch):
    # made-up seed rows for the test: a bad number and a missing required value
    os.makedirs(f"{scratch}/seed")
    with open(f"{scratch}/seed/segments.csv", "w", encoding="utf-8") as out:
        out.write("segment_code,segment_name,vehicle_class,default_km_limit,electric_only\n")
        out.write("S1,Small  ,car,15000,false\nS2,Van,van,lots,false\nS3,,car,1,true\n")
    valid, rejected = load_seed(spark, f"{scratch}/seed", schemas.SEGMENT_SEED, fmt="csv")
    assert [tuple(r) for r in valid.collect()] == [("S1", "Small  ", "car", 15000, False)]
    assert sorted(r["segment_code"] for r in rejected.collect()) == ["S2", "S3"]


def test_quality_gate_blocks_only_on_blocking_checks(spark, testdata):
    folder = f"{testdata}/sf0.01"
    report = {r["check_name"]: r for r in fleet.fleet_quality_gate(spark, folder).collect()}
    assert set(report) == set(fleet.FLEET_CHECKS)
    failing = [n for n, r in report.items() if r["status"] == "fail"]
    assert failing and not any(r["stops_job"] for r in report.values())
    with pytest.raises(checks.BlockingCheckFailed):
        fleet.fleet_quality_gate(spark, folder, blocking=[failing[0]])


def _split_by_load(feed, folder):
    """Write each load as its own file, in time order, as bronze files arrive."""
    loads = [r[0] for r in feed.select("meta_load_ts").distinct().orderBy("meta_load_ts").collect()]
    for i, t in enumerate(loads):
        feed.where(F.col("meta_load_ts") == F.lit(t).cast("timestamp_ntz")).coalesce(1).write.parquet(f"{folder}-load{i:03d}")
    return loads


def test_stream_in_two_phases_equals_the_job(spark, feed, scratch):
    source, target, ckpt = f"{scratch}/source", f"{scratch}/target", f"{scratch}/ckpt"
    loads = _split_by_load(feed.where("meta_load_ts < '2025-01-10'"), f"{source}/a")

    def stream(final):
        return stream_catch_up(
            spark, f"{source}/*", schemas.VEHICLE_FEED, target, ckpt,
            lambda t, b: scd2_soft_delete(t, b, "vehicle_code", time_column="meta_load_ts"),
            time_column="meta_load_ts", name="silver_vehicle_soft_delete", description="history",
            final=final, max_files_per_trigger=3,
        )

    first = stream(final=False)
    # The newest landed snapshot waits until a later one arrives.
    held_back = feed.where(F.col("meta_load_ts") < F.lit(loads[-1]).cast("timestamp_ntz"))
    assert bag(first) == bag(scd2_soft_delete(None, held_back, "vehicle_code", time_column="meta_load_ts"))
    rest = feed.where("meta_load_ts >= '2025-01-10'")
    _split_by_load(rest, f"{source}/b")
    final = stream(final=True)
    expected = scd2_soft_delete(None, feed, "vehicle_code", time_column="meta_load_ts")
    assert bag(final) == bag(expected)


def test_stream_append_is_exactly_once_across_restarts(spark, testdata, scratch):
    trips = fleet.trip_feed(spark, f"{testdata}/sf0.001")
    source, target, ckpt = f"{scratch}/source", f"{scratch}/target", f"{scratch}/ckpt"
    _split_by_load(trips.where("meta_load_ts < '2025-01-10'"), f"{source}/a")
    stream_append(spark, f"{source}/*", schemas.TRIP_FEED, target, ckpt, time_column="meta_load_ts", max_files_per_trigger=4)
    stream_append(spark, f"{source}/*", schemas.TRIP_FEED, target, ckpt, time_column="meta_load_ts")
    _split_by_load(trips.where("meta_load_ts >= '2025-01-10'"), f"{source}/b")
    out = stream_append(spark, f"{source}/*", schemas.TRIP_FEED, target, ckpt, time_column="meta_load_ts")
    assert out.count() == trips.count()
    assert out.where(F.col("meta_exec_date") != F.col("meta_load_ts")).count() == 0


def test_a_result_that_does_not_fit_the_table_raises(spark, feed, scratch):
    root = f"{scratch}/t"
    run(spark, feed.where("meta_load_ts < '2025-01-05'"), root)
    with pytest.raises(ValueError, match="does not fit"):
        catch_up(
            spark, feed, root, lambda t, b: history_load(t, b).drop("notes"), time_column="meta_load_ts",
            name="silver_vehicle", description="vehicle history",
        )
