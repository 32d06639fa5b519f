"""A small worked example of every load, plus the odd cases, on rows built here.

Bronze is ``(id, name, meta_load_ts, meta_row_hash)`` with the hash equal to ``name``:

* 2024-01-01 06:00: (1, a), (2, b), (3, c)
* 2024-01-02 06:00: (1, a), (2, b2), (4, d)       -- same, changed, 3 missing, new
* 2024-01-03 06:00: (1, a), (2, b2), (3, c2), (4, d)  -- 3 returns changed
"""

from __future__ import annotations

import datetime as dt

import pytest

from tablehistory.operators.history import scd2_merge
from tablehistory.operators.keyless import append_batch, scd2_content_keyed, scd2_load_keyed, snapshot_replace
from tablehistory.operators.latest import gold_upsert, scd1_upsert
from tablehistory.operators.softdelete import scd2_soft_delete

T1, T2, T3 = (dt.datetime(2024, 1, d, 6) for d in (1, 2, 3))
OPEN = dt.datetime(9999, 12, 31)
SCHEMA = "id int, name string, meta_load_ts timestamp_ntz, meta_row_hash string"


@pytest.fixture()
def bronze(spark):
    rows = [(1, "a", T1), (2, "b", T1), (3, "c", T1), (1, "a", T2), (2, "b2", T2), (4, "d", T2)]
    rows += [(1, "a", T3), (2, "b2", T3), (3, "c2", T3), (4, "d", T3)]
    return spark.createDataFrame([(i, n, t, n) for i, n, t in rows], SCHEMA)


def by_name(df):
    return {r["name"]: r for r in df.collect()}


def test_latest(bronze):
    out = by_name(scd1_upsert(None, bronze, "id", time_column="meta_load_ts"))
    assert sorted(out) == ["a", "b2", "c2", "d"]
    assert out["a"]["meta_load_ts"] == T1 and out["b2"]["meta_load_ts"] == T2 and out["c2"]["meta_load_ts"] == T3


@pytest.mark.parametrize(
    "mode, b_end, c_end",
    [
        ("day", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
        ("millis", T2 - dt.timedelta(milliseconds=1), T3 - dt.timedelta(milliseconds=1)),
        ("half_open", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)),
    ],
)
def test_history(bronze, mode, b_end, c_end):
    out = scd2_merge(None, bronze, "id", time_column="meta_load_ts", mode=mode)
    rows = by_name(out)
    assert out.count() == 6 and out.where("meta_is_current = 1").count() == 4
    assert rows["b"]["meta_valid_to"] == b_end and rows["c"]["meta_valid_to"] == c_end
    assert rows["a"]["meta_valid_to"] == OPEN


def test_soft_delete(bronze):
    out = scd2_soft_delete(None, bronze, "id", time_column="meta_load_ts")
    rows = by_name(out)
    assert out.count() == 5 and out.where("meta_is_current = 1").count() == 4
    end = T2 - dt.timedelta(milliseconds=1)
    assert rows["b"]["meta_valid_to"] == end and rows["c"]["meta_valid_to"] == end
    assert rows["c"]["meta_is_current"] == 1 and rows["c"]["meta_exec_date"] == T2
    assert "c2" not in rows  # a deleted key is never loaded again


def test_soft_delete_day_before(bronze):
    rows = by_name(scd2_soft_delete(None, bronze, "id", time_column="meta_load_ts", delete_close="day_before"))
    assert rows["c"]["meta_valid_to"] == T1


def test_soft_delete_reopen(bronze):
    out = scd2_soft_delete(None, bronze, "id", time_column="meta_load_ts", reopen_deleted=True)
    rows = by_name(out)
    assert out.count() == 6 and out.where("meta_is_current = 1").count() == 4
    assert rows["c"]["meta_is_current"] == 0 and rows["c"]["meta_valid_to"] == T2 - dt.timedelta(milliseconds=1)
    assert rows["c2"]["meta_valid_from"] == T3 and rows["c2"]["meta_valid_to"] == OPEN


def test_soft_delete_guard(bronze):
    out = scd2_soft_delete(None, bronze, "id", time_column="meta_load_ts", now="2030-01-01 00:00:00")
    assert out.count() == 6 and out.where("meta_is_current = 1").count() == 4
    assert by_name(out)["c"]["meta_valid_to"] == T3 - dt.timedelta(milliseconds=1)


def test_snapshot_append_and_keyless(bronze):
    snap = snapshot_replace(None, bronze, time_column="meta_load_ts")
    assert snap.count() == 10 and snap.where("meta_is_current = 1").count() == 4
    appended = append_batch(None, bronze, time_column="meta_load_ts")
    assert appended.count() == 10 and appended.where("meta_is_current = 1").count() == 10
    load_keyed = scd2_load_keyed(None, bronze, time_column="meta_load_ts")
    assert load_keyed.count() == 10 and load_keyed.where("meta_is_current = 1").count() == 10
    content = scd2_content_keyed(None, bronze, time_column="meta_load_ts")
    assert content.count() == 10 and content.where("meta_is_current = 1").count() == 6


def test_snapshot_onto_a_stored_target(spark, bronze, scratch):
    first = snapshot_replace(None, bronze.where("meta_load_ts < '2024-01-03'"), time_column="meta_load_ts")
    first.write.parquet(f"{scratch}/snap")
    stored = spark.read.parquet(f"{scratch}/snap")
    out = snapshot_replace(stored, bronze.where("meta_load_ts = '2024-01-03 06:00:00'"), time_column="meta_load_ts")
    assert out.count() == 10 and out.where("meta_is_current = 1").count() == 4
    retiring = stored.withColumn("meta_is_current", stored["meta_is_current"] * 0)
    assert "Exchange" not in retiring._jdf.queryExecution().executedPlan().toString()


def test_odd_cases(spark):
    rows = [
        # made-up rows for the test: NULL key, NULL hash, a key twice in one load, exact repeats
        (None, "n1", T1, "n1"),
        (5, None, T1, None),
        (6, "x", T1, "x"),
        (6, "x", T1, "x"),
        (7, "p", T1, "p"),
        (7, "q", T1, "q"),
        (None, "n1", T2, "n1"),
        (5, "later", T2, "later"),
        (6, "y", T2, "y"),
        (7, "r", T2, "r"),
        (6, "x", T3, "x"),
    ]
    bronze = spark.createDataFrame(rows, SCHEMA)
    out = scd2_merge(None, bronze, "id", time_column="meta_load_ts", mode="millis")
    got = sorted(((r["id"], r["name"], r["meta_is_current"]) for r in out.collect()), key=repr)
    assert got == sorted([
        (5, None, 1),  # a stored NULL hash never changes again
        (6, "x", 0),
        (6, "x", 1),  # A-B-A gives three versions
        (6, "y", 0),
        (7, "r", 1),  # the conflicting first load is skipped
        (None, "n1", 1),
        (None, "n1", 1),  # NULL keys are inserted by every load
    ], key=repr)


def test_replay_changes_nothing(bronze):
    once = scd2_merge(None, bronze, "id", time_column="meta_load_ts")
    last = bronze.where("meta_load_ts = '2024-01-03 06:00:00'")
    again = scd2_merge(once, last, "id", time_column="meta_load_ts")

    def key(r):
        return (r["id"], r["name"], r["meta_valid_to"], r["meta_is_current"])

    assert sorted(map(key, again.collect())) == sorted(map(key, once.collect()))


def test_gold_upsert_stamps(spark):
    rows = [("k1", "a", T1, "a", "Y"), ("k1", "b", T2, "b", "Y"), ("k2", "c", T1, "c", "y"), ("k3", "d", T2, "d", "Y")]
    src = spark.createDataFrame(rows, "code string, name string, meta_load_ts timestamp_ntz, meta_row_hash string, meta_is_last_move string")
    out = {r["code"]: r for r in gold_upsert(None, src, "code", time_column="meta_load_ts").collect()}
    assert sorted(out) == ["k1", "k3"]  # only exactly 'Y' counts
    assert out["k1"]["name"] == "b" and out["k1"]["meta_created_at"] == T1 and out["k1"]["meta_updated_at"] == T2
    assert out["k3"]["meta_updated_at"] is None
    assert "meta_is_last_move" not in out["k1"].asDict()
