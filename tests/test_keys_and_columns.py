"""Surrogate keys, batch slices and column shaping on rows built here."""

from __future__ import annotations

import datetime as dt

import xxhash
from pyspark.sql import functions as F

from tablehistory.functions.columns import batch_at, batch_on, shape_columns
from tablehistory.functions.keys import business_key, content_key, version_key


def signed(text: str) -> int:
    value = xxhash.xxh64(text.encode("utf-8"), seed=42).intdigest()
    return value - (1 << 64) if value >= 1 << 63 else value


def test_business_key_vector(spark):
    df = spark.createDataFrame([("a", 1), (" a", 1), ("A", None), (None, None)], "c string, v int")
    got = [r[0] for r in df.select(business_key(["c", "v"])).collect()]
    assert got[0] == -1226311247726162153 == signed("A,1")
    assert got[1] == signed("A,1")  # case and outer spaces of the whole text do not matter
    assert got[2] == signed("A")  # a NULL part is skipped with its comma
    assert got[3] == signed("")


def test_version_key_vector(spark):
    df = spark.createDataFrame([("1", dt.datetime(2024, 1, 1)), (None, dt.datetime(2024, 1, 1))], "k string, t timestamp_ntz")
    got = [r[0] for r in df.select(version_key(["k"], "t")).collect()]
    assert got[0] == -5155625271045570277 == signed("1|2024-01-01 00:00:00")
    assert got[1] == signed("|2024-01-01 00:00:00")


def test_content_key_laws(spark):
    rows = [("x", 1, "m1", "h1"), ("x", 1, "m2", "h2"), ("y", 1, "m1", "h1")]
    df = spark.createDataFrame(rows, "a string, b int, meta_load string, meta_row_hash string")
    keys = [r[0] for r in df.select(content_key(df)).collect()]
    assert keys[0] == keys[1]  # meta columns play no part
    assert keys[0] != keys[2]
    renamed = df.withColumnRenamed("a", "z")
    assert [r[0] for r in renamed.select(content_key(renamed)).collect()] == keys  # names play no part


def test_batch_slices(spark):
    ts = [dt.datetime(2025, 1, 15, 6), dt.datetime(2025, 1, 15, 18, 30), dt.datetime(2025, 1, 16), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    assert batch_at(df, "t", "2025-01-15 18:30:00").count() == 1
    assert batch_at(df, "t", "2025-01-15").count() == 0  # a bare date means midnight
    assert batch_on(df, "t", "2025-01-15").count() == 2


def test_batch_slice_reaches_the_scan(spark, scratch):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 15, 6), 1)], "t timestamp_ntz, v int")
    df.write.parquet(f"{scratch}/t")
    plan = batch_on(spark.read.parquet(f"{scratch}/t"), "t", "2025-01-15")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(t), GreaterThanOrEqual(t," in plan


def test_shape_columns(spark):
    df = spark.createDataFrame([("v1", " ab-1 ", "n", 1)], "code string, plate string, notes string, meta_x int")
    out = shape_columns(
        df, exclude=["notes", "Notes"], aliases={"code": "id", "plate": "plate_alias"},
        expressions={"plate": F.upper(F.trim("plate"))},
    )
    assert out.columns == ["id", "plate", "meta_x"]  # the expression overrides the alias
    assert out.collect()[0]["plate"] == "AB-1"
    only = shape_columns(df, only=["plate", "code"])
    assert only.columns == ["plate", "code"]
