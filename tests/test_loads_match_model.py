"""Each one-pass load equals the load-by-load model, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import sequential_model as M
from tablehistory.operators.history import scd2_merge
from tablehistory.operators.keyless import scd2_content_keyed, snapshot_replace
from tablehistory.operators.latest import gold_upsert, scd1_upsert
from tablehistory.operators.loads import repeated_keys
from tablehistory.operators.softdelete import scd2_soft_delete

SCALES = ["sf0.001", "odd"]


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(result, expected):
    cols = result.columns
    got = M.as_bag(rows_of(result), cols)
    want = M.as_bag(expected, cols)
    assert len(got) == len(want)
    assert got == want


@pytest.fixture(scope="module")
def feeds(spark, testdata):
    out = {}
    for scale in SCALES:
        for name in ("vehicle_feed", "contract_feed"):
            df = spark.read.parquet(f"{testdata}/{scale}/{name}.parquet")
            out[(scale, name)] = (df, rows_of(df))
    return out


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("mode", ["day", "millis", "half_open"])
def test_history(feeds, scale, mode):
    df, rows = feeds[(scale, "vehicle_feed")]
    result = scd2_merge(None, df, "vehicle_code", time_column="meta_load_ts", mode=mode)
    assert_same(result, M.scd2(rows, df.columns, ["vehicle_code"], "meta_load_ts", mode=mode))


@pytest.mark.parametrize("scale", SCALES)
def test_latest_state(feeds, scale):
    df, rows = feeds[(scale, "vehicle_feed")]
    result = scd1_upsert(None, df, "vehicle_code", time_column="meta_load_ts")
    assert_same(result, M.scd1(rows, df.columns, ["vehicle_code"], "meta_load_ts"))


def test_latest_state_with_repeated_keys_looked_up(spark):
    """Keys that are new, in the table, sent twice alike, sent twice with a difference, sent later again, or missing."""
    day = lambda d: dt.datetime(2025, 1, d)
    fields = "id int, loaded timestamp_ntz, meta_row_hash string"
    first = [(1, day(1), "a"), (2, day(1), "a"), (3, day(1), "a"), (4, day(1), "a")]
    second = [(2, day(2), "a"), (3, day(2), "b"), (4, day(2), "b"), (4, day(2), "c"), (5, day(2), "a"), (6, day(2), "a"), (6, day(2), "a"),
              (7, day(2), "a"), (7, day(2), "b"), (8, day(2), "a"), (8, day(3), "b"), (9, day(2), None), (None, day(2), "a"), (5, None, "a"), (1, None, "b")]
    target, load = scd1_upsert(None, spark.createDataFrame(first, fields), "id", time_column="loaded"), spark.createDataFrame(second, fields)
    repeated = repeated_keys(target, load, "id", "loaded")
    assert sorted(r["id"] for r in repeated.collect()) == [2, 3, 4, 6, 7, 8]
    result = scd1_upsert(target, load, "id", time_column="loaded", repeated=repeated)
    rows = [dict(zip(load.columns, r)) for r in first + second if r[1]]
    assert_same(result, M.scd1(rows, load.columns, ["id"], "loaded"))


@pytest.mark.parametrize("scale", SCALES)
def test_latest_state_composite_key(feeds, scale):
    df, rows = feeds[(scale, "contract_feed")]
    df = df.drop("meta_is_last_move")
    rows = [{k: v for k, v in r.items() if k != "meta_is_last_move"} for r in rows]
    result = scd1_upsert(None, df, ["contract_code", "vehicle_code"], time_column="meta_load_ts")
    expected = M.scd1(rows, df.columns, ["contract_code", "vehicle_code"], "meta_load_ts")
    assert_same(result.drop("business_key"), expected)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "variant",
    [
        {},
        {"delete_close": "day_before"},
        {"reopen_deleted": True},
        {"now": "2030-01-01 00:00:00"},
        {"now": "2025-01-10 12:00:00"},
        {"now": "2025-01-10 12:00:00", "reopen_deleted": True},
        {"conflicts_count_as_present": False},
        {"conflicts_count_as_present": False, "reopen_deleted": True},
    ],
    ids=["same_day", "day_before", "reopen", "guard", "guard_midway", "guard_midway_reopen", "conflict_absent",
         "conflict_absent_reopen"],
)
def test_soft_delete(feeds, scale, variant):
    df, rows = feeds[(scale, "vehicle_feed")]
    result = scd2_soft_delete(None, df, "vehicle_code", time_column="meta_load_ts", **variant)
    now = dt.datetime.fromisoformat(variant["now"]) if "now" in variant else None
    expected = M.soft_delete(
        rows,
        df.columns,
        ["vehicle_code"],
        "meta_load_ts",
        now=now,
        strategy=variant.get("delete_close", "same_day"),
        reopen=variant.get("reopen_deleted", False),
        conflicts_present=variant.get("conflicts_count_as_present", True),
    )
    assert_same(result, expected)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("by_day", [False, True])
def test_gold_upsert(feeds, scale, by_day):
    df, rows = feeds[(scale, "contract_feed")]
    result = gold_upsert(None, df, "contract_code", time_column="meta_load_ts", by_day=by_day)
    expected = M.gold_upsert(rows, df.columns, ["contract_code"], "meta_load_ts", by_day=by_day)
    assert_same(result, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_content_keyed(feeds, scale):
    df, rows = feeds[(scale, "vehicle_feed")]
    result = scd2_content_keyed(None, df, time_column="meta_load_ts").drop("content_key")
    assert_same(result, M.content_keyed(rows, df.columns, "meta_load_ts"))


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot(feeds, scale):
    df, rows = feeds[(scale, "vehicle_feed")]
    result = snapshot_replace(None, df, time_column="meta_load_ts").drop("content_key")
    assert_same(result, M.snapshot(rows, df.columns, "meta_load_ts"))


def _loads(df):
    return [r[0] for r in df.select("meta_load_ts").distinct().orderBy("meta_load_ts").collect()]


def _fold(df, apply, step):
    """Apply the loads ``step`` at a time, each step reading the previous result."""

    target = None
    loads = _loads(df)
    for i in range(0, len(loads), step):
        chunk = loads[i : i + step]
        batch = df.where(F.col("meta_load_ts").between(F.lit(chunk[0]).cast("timestamp_ntz"), F.lit(chunk[-1]).cast("timestamp_ntz")))
        # Each step reads the previous one's materialised result, as a job reads its last state.
        target = apply(target, batch).checkpoint()
    return target


@pytest.mark.parametrize(
    "apply",
    [
        lambda t, b: scd2_merge(t, b, "vehicle_code", time_column="meta_load_ts", mode="day"),
        lambda t, b: scd1_upsert(t, b, "vehicle_code", time_column="meta_load_ts"),
        lambda t, b: scd2_soft_delete(t, b, "vehicle_code", time_column="meta_load_ts"),
        lambda t, b: scd2_soft_delete(t, b, "vehicle_code", time_column="meta_load_ts", reopen_deleted=True),
        lambda t, b: scd2_content_keyed(t, b, time_column="meta_load_ts"),
        lambda t, b: snapshot_replace(t, b, time_column="meta_load_ts"),
    ],
    ids=["history", "latest", "soft_delete", "soft_delete_reopen", "content_keyed", "snapshot"],
)
def test_chunks_equal_one_pass(feeds, apply):
    df, _ = feeds[("sf0.001", "vehicle_feed")]
    one_pass = apply(None, df)
    folded = _fold(df, apply, 7)
    cols = one_pass.columns
    assert M.as_bag(rows_of(folded.select(*cols)), cols) == M.as_bag(rows_of(one_pass), cols)


def test_a_hot_key_is_loaded_whole(spark):
    """One key holds over a third of the rows: copies, conflicting rows and NULL hashes."""
    loads = [dt.datetime(2025, 1, d, 6) for d in range(1, 9)]
    rows = []
    for i, t in enumerate(loads):
        rows += [("hot", "a" if i % 3 else "b", t, "a" if i % 3 else "b")] * 40  # made-up copies of one row
        if i == 4:
            rows.append(("hot", "z", t, "z"))  # a second, different row: the key conflicts in this load
        rows += [(f"k{j}", f"v{(i + j) % 2}", t, None if j == 3 else f"v{(i + j) % 2}") for j in range(6) if (i + j) % 4]
        rows.append((None, "n", t, "n"))
    df = spark.createDataFrame(rows, "code string, name string, meta_load_ts timestamp_ntz, meta_row_hash string")
    model_rows = [dict(zip(df.columns, r)) for r in rows]
    assert sum(1 for r in rows if r[0] == "hot") * 3 > len(rows)
    assert_same(
        scd2_merge(None, df, "code", time_column="meta_load_ts", mode="millis"),
        M.scd2(model_rows, df.columns, ["code"], "meta_load_ts", mode="millis"),
    )
    assert_same(
        scd2_soft_delete(None, df, "code", time_column="meta_load_ts", reopen_deleted=True),
        M.soft_delete(model_rows, df.columns, ["code"], "meta_load_ts", reopen=True),
    )
    assert_same(scd1_upsert(None, df, "code", time_column="meta_load_ts"), M.scd1(model_rows, df.columns, ["code"], "meta_load_ts"))
    content = scd2_content_keyed(None, df, time_column="meta_load_ts").drop("content_key")
    assert_same(content, M.content_keyed(model_rows, df.columns, "meta_load_ts"))
