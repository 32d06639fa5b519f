"""Gold tables and load reports against their DuckDB statements, and a refresh in two steps."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import bag, duckdb_rows, same_rows, spark_rows
from tablehistory.plans import fleet, fleet_gold, fleet_gold_sql
from tablehistory.sources.catalog import open_database
from tablehistory.sources.tables import read_published

CASES = {
    "vehicle_day": (fleet_gold.vehicle_daily_snapshot, fleet_gold_sql.VEHICLE_DAY_SQL, []),
    "fleet_contract": (fleet_gold.fleet_contract_dimension, fleet_gold_sql.FLEET_CONTRACT_SQL, ["suk_contract_key"]),
    "contract_mileage": (fleet_gold.contract_mileage, fleet_gold_sql.CONTRACT_MILEAGE_SQL, []),
    "vehicle_change_log": (fleet_gold.vehicle_change_log, fleet_gold_sql.VEHICLE_CHANGE_LOG_SQL, []),
    "quarantine_summary": (fleet_gold.quarantine_summary, fleet_gold_sql.QUARANTINE_SUMMARY_SQL, []),
    "load_profile": (fleet_gold.bronze_load_monitor, fleet_gold_sql.LOAD_PROFILE_SQL, ["null_counts"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_table_matches_duckdb(spark, testdata, name, scale):
    query, sql, not_stated = CASES[name]
    columns, rows = spark_rows(query(spark, f"{testdata}/{scale}").drop(*not_stated))
    expected_columns, expected = duckdb_rows(f"{testdata}/{scale}", sql)
    assert columns == expected_columns
    assert same_rows(rows, expected)


def test_trips_without_a_status_count(spark, testdata, scratch):
    folder = f"{scratch}/in"
    os.mkdir(folder)
    for name in os.listdir(f"{testdata}/sf0.001"):  # contents only, as the given files may be read-only
        shutil.copyfile(f"{testdata}/sf0.001/{name}", f"{folder}/{name}")
    trips = pq.read_table(f"{folder}/trip_feed.parquet")
    trip = trips["trip_id"][0].as_py()
    at = trips.schema.get_field_index("trip_status")
    status = pc.if_else(pc.equal(trips["trip_id"], trip), None, trips["trip_status"])
    pq.write_table(trips.set_column(at, trips.schema.field(at), status), f"{folder}/trip_feed.parquet")
    assert fleet_gold.driven_trips(spark, folder).where(F.col("trip_id") == trip).count() == 1
    for name in ("vehicle_day", "contract_mileage"):
        query, sql, _ = CASES[name]
        assert same_rows(spark_rows(query(spark, folder))[1], duckdb_rows(folder, sql)[1])


def test_a_refresh_goes_on_where_the_last_one_ended(spark, testdata, scratch, monkeypatch):
    jobs = {n: fleet.FLEET_MODELS[n] for n in ("silver_vehicle", "silver_trip", "gold_contract")}
    monkeypatch.setattr(fleet, "FLEET_MODELS", jobs)
    folder = f"{testdata}/sf0.001"
    open_database(spark, "fleet_refreshed", scratch)
    first = fleet_gold.refresh_fleet(spark, folder, "fleet_refreshed", until="2025-01-15 06:00:00").collect()
    second = fleet_gold.refresh_fleet(spark, folder, "fleet_refreshed").collect()
    third = fleet_gold.refresh_fleet(spark, folder, "fleet_refreshed").collect()
    for (name, job), a, b, c in zip(jobs.items(), first, second, third):
        loads = fleet_gold.FEED_OF[name](spark, folder).select("meta_load_ts").distinct().count()
        assert a["loads_applied"] > 0 and a["loads_applied"] + b["loads_applied"] == loads
        assert c["loads_applied"] == 0 and c["table_rows"] == b["table_rows"]
        assert bag(read_published(spark, f"{scratch}/{name}").collect()) == bag(job(spark, folder).collect())
        assert bag(spark.table(f"fleet_refreshed.{name}").collect()) == bag(job(spark, folder).collect())
    assert spark.table("fleet_refreshed.run_log").where("status = 'success'").count() == 9
