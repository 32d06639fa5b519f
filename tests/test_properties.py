"""Generated feeds: the one-pass loads equal the load-by-load model, and history invariants hold."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import sequential_model as M
from tablehistory.operators.history import scd2_merge
from tablehistory.operators.latest import scd1_upsert
from tablehistory.operators.softdelete import scd2_soft_delete

SCHEMA = "code string, name string, meta_load_ts timestamp_ntz, meta_row_hash string"
LOADS = [dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 1, 18), dt.datetime(2025, 1, 2, 6), dt.datetime(2025, 1, 4, 6)]

# Made-up feed rows: a few keys (one differing only by an outer space, and NULL), a few
# payloads, hashes that are sometimes NULL, and loads with repeats and conflicting rows.
row = st.tuples(
    st.sampled_from(["k1", "k2", "k3", " k1", None]),
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(LOADS),
    st.booleans(),
)
feeds = st.lists(row, min_size=1, max_size=18)


def frame(spark, rows):
    data = [(k, n, t, None if null_hash else n) for k, n, t, null_hash in rows]
    return spark.createDataFrame(data, SCHEMA), [dict(zip(["code", "name", "meta_load_ts", "meta_row_hash"], r)) for r in data]


def bag(df):
    return M.as_bag([r.asDict() for r in df.collect()], df.columns)


SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=feeds)
def test_history_and_latest_match_the_model(spark, rows):
    df, model_rows = frame(spark, rows)
    cols = df.columns
    history = scd2_merge(None, df, "code", time_column="meta_load_ts", mode="millis")
    assert bag(history) == M.as_bag(M.scd2(model_rows, cols, ["code"], "meta_load_ts", mode="millis"), history.columns)
    latest = scd1_upsert(None, df, "code", time_column="meta_load_ts")
    assert bag(latest) == M.as_bag(M.scd1(model_rows, cols, ["code"], "meta_load_ts"), latest.columns)
    # At most one current version per key, and versions of a key never overlap.
    current = history.where("code IS NOT NULL AND meta_is_current = 1").groupBy("code").count()
    assert current.where("count > 1").count() == 0
    spans = sorted((r["code"], r["meta_valid_from"], r["meta_valid_to"]) for r in history.where("code IS NOT NULL").collect())
    for (k1, _, end), (k2, start, _) in zip(spans, spans[1:]):
        assert k1 != k2 or end < start


@SLOW
@given(rows=feeds, reopen=st.booleans(), backfill=st.booleans())
def test_soft_delete_matches_the_model(spark, rows, reopen, backfill):
    df, model_rows = frame(spark, rows)
    now = dt.datetime(2025, 1, 2, 0) if backfill else None
    out = scd2_soft_delete(None, df, "code", time_column="meta_load_ts", reopen_deleted=reopen, now=now)
    expected = M.soft_delete(model_rows, df.columns, ["code"], "meta_load_ts", now=now, reopen=reopen)
    assert bag(out) == M.as_bag(expected, out.columns)
