"""Reports across the fleet's tables against their DuckDB statements, and usage kept up load by load."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, same_rows, spark_rows
from tablehistory.plans import fleet_reports, fleet_reports_sql

CASES = {
    "fleet_usage": (fleet_reports.fleet_usage_report, fleet_reports_sql.FLEET_USAGE_SQL),
    "silver_drift": (fleet_reports.silver_drift, fleet_reports_sql.SILVER_DRIFT_SQL),
    "usage_restatements": (fleet_reports.usage_restatements, fleet_reports_sql.USAGE_RESTATEMENTS_SQL),
    "vehicle_timeline": (fleet_reports.vehicle_contract_timeline, fleet_reports_sql.VEHICLE_TIMELINE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb(spark, testdata, name, scale):
    query, sql = CASES[name]
    columns, rows = spark_rows(query(spark, f"{testdata}/{scale}"))
    expected_columns, expected = duckdb_rows(f"{testdata}/{scale}", sql)
    assert columns == expected_columns
    assert same_rows(rows, expected) and rows


def test_restatements_are_the_same_in_steps_and_at_once(spark, testdata, scratch):
    folder = f"{testdata}/odd"
    whole = fleet_reports.usage_restatements(spark, folder).collect()
    first = fleet_reports.usage_restatements(spark, folder, root=scratch, until="2025-01-12 06:00:00").count()
    assert 0 < first < len(whole)
    assert same_rows(fleet_reports.usage_restatements(spark, folder, root=scratch).collect(), whole)
    assert same_rows(fleet_reports.usage_restatements(spark, folder, root=scratch).collect(), whole)


def test_empty_tables_give_no_rows(spark, testdata, scratch):
    for name in ("vehicle_feed", "contract_feed", "trip_feed", "segment_seed", "dim_vehicle", "fact_vehicle_daily_snapshot"):
        spark.read.parquet(f"{testdata}/odd/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for query, _ in CASES.values():
        assert query(spark, scratch).count() == 0
