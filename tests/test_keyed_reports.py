"""Reports carrying 64-bit keys: the keys recomputed in Python, the other columns against DuckDB."""

from __future__ import annotations

import xxhash
from pyspark.sql import functions as F

from compare import bag, duckdb_rows
from tablehistory.plans import fleet, fleet_sql


def signed64(text: str) -> int:
    value = xxhash.xxh64(text.encode("utf-8"), seed=42).intdigest()
    return value - (1 << 64) if value >= 1 << 63 else value


def business_text(*parts) -> str:
    return ",".join(str(p) for p in parts if p is not None).strip(" ").upper()


def test_business_keys(spark, testdata):
    rows = fleet.contract_business_keys(spark, f"{testdata}/sf0.01").collect()
    assert rows
    pairs = [(r["contract_code"], r["vehicle_code"]) for r in rows]
    assert len(pairs) == len(set(pairs))
    for r in rows:
        assert r["business_key"] == signed64(business_text(r["contract_code"], r["vehicle_code"]))
    _, expected = duckdb_rows(f"{testdata}/sf0.01", "SELECT DISTINCT contract_code, vehicle_code FROM contract_feed")
    assert sorted(pairs, key=repr) == sorted(expected, key=repr)


def test_version_keys(spark, testdata):
    rows = fleet.vehicle_version_keys(spark, f"{testdata}/odd").collect()
    for r in rows:
        text = (r["vehicle_code"] or "").strip(" ").upper() + "|" + r["meta_valid_from"].strftime("%Y-%m-%d %H:%M:%S")
        assert r["version_key"] == signed64(text)
    _, expected = duckdb_rows(
        f"{testdata}/odd", "SELECT DISTINCT vehicle_code, CAST(CAST(meta_load_ts AS DATE) AS TIMESTAMP) FROM vehicle_feed"
    )
    assert sorted(((r[0], r[1]) for r in rows), key=repr) == sorted(expected, key=repr)


def test_content_and_load_keys_follow_their_laws(spark, testdata):
    folder = f"{testdata}/odd"
    content = fleet.vehicle_content_keys(spark, folder)
    business = [c for c in content.columns if c != "content_key"]
    assert content.count() == content.select(*business).distinct().count()
    trips = fleet.trip_load_keys(spark, folder)
    others = [c for c in trips.columns if c != "load_key"]
    # Rows equal in every column share one key.
    assert trips.groupBy(*others).agg(F.count_distinct("load_key").alias("n")).where("n > 1").count() == 0
    assert trips.count() == spark.read.parquet(f"{folder}/trip_feed.parquet").count()


def test_snapshot_job(spark, testdata):
    folder = f"{testdata}/sf0.01"
    out = fleet.vehicle_snapshot_job(spark, folder)
    cols = [c for c in out.columns if c != "content_key"]
    _, expected = duckdb_rows(folder, fleet_sql.VEHICLE_SNAPSHOT_SQL)
    assert bag([tuple(r) for r in out.select(*cols).collect()]) == bag(expected)
    business = [c for c in cols if not c.startswith("meta")]
    assert out.groupBy(*business).agg(F.count_distinct("content_key").alias("n")).where("n > 1").count() == 0


def test_contract_latest_job(spark, testdata):
    folder = f"{testdata}/sf0.01"
    out = fleet.contract_latest_job(spark, folder).collect()
    for r in out:
        assert r["business_key"] == signed64(business_text(r["contract_code"], r["vehicle_code"]))
    keys = [(r["contract_code"], r["vehicle_code"]) for r in out if r["contract_code"] is not None and r["vehicle_code"] is not None]
    assert len(keys) == len(set(keys))


def test_vehicle_dimension_keeps_history_integrity(spark, testdata):
    from tablehistory.operators import checks

    dim = fleet.vehicle_dimension(spark, f"{testdata}/odd")
    history = fleet.vehicle_history_job(spark, f"{testdata}/odd")
    assert dim.count() == history.where("vehicle_code IS NOT NULL").count()
    assert checks.dimension_integrity(dim).count() == 0
    assert dim.select("suk_vehicle_key").distinct().count() == dim.count()


def test_vehicle_keys_stay_when_later_loads_arrive(spark, testdata, scratch, monkeypatch):
    keys = lambda dim: {(r["buk_vehicle_code"], r["meta_valid_from"], r["license_plate"]): r["suk_vehicle_key"] for r in dim.collect()}
    whole = keys(fleet.vehicle_dimension(spark, f"{testdata}/sf0.001"))
    job = fleet.vehicle_history_job
    monkeypatch.setattr(fleet, "vehicle_history_job", lambda spark, folder: job(spark, folder, until="2025-01-15 06:00:00"))
    earlier = keys(fleet.vehicle_dimension(spark, f"{testdata}/sf0.001"))
    assert earlier and earlier.items() <= whole.items()
