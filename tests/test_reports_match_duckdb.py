"""Fleet reports computed by Spark equal their independent DuckDB statements."""

from __future__ import annotations

from functools import partial

import pytest

from compare import bag, duckdb_rows, spark_rows
from tablehistory.plans import fleet, fleet_sql

CASES = {
    "contract_last_move_duplicates": (fleet.one_active_record, fleet_sql.CONTRACT_LAST_MOVE_DUPLICATES_SQL),
    "electric_fuel_violations": (fleet.electric_fuel_violations, fleet_sql.ELECTRIC_FUEL_VIOLATIONS_SQL),
    "km_limit_non_electric": (fleet.km_limit_non_electric, fleet_sql.KM_LIMIT_NON_ELECTRIC_SQL),
    "km_limit_electric": (fleet.km_limit_electric, fleet_sql.KM_LIMIT_ELECTRIC_SQL),
    "vehicle_contract_count": (fleet.vehicle_contract_count_check, fleet_sql.VEHICLE_CONTRACT_COUNT_SQL),
    "lease_coverage": (fleet.lease_coverage_check, fleet_sql.LEASE_COVERAGE_SQL),
    "consumption_outliers": (fleet.consumption_outliers, fleet_sql.CONSUMPTION_OUTLIERS_SQL),
    "consumption_outliers_centered": (fleet.consumption_outliers_centered, fleet_sql.CONSUMPTION_OUTLIERS_CENTERED_SQL),
    "trip_duplicates": (fleet.trip_duplicate_check, fleet_sql.TRIP_DUPLICATES_SQL),
    "pending_loads": (fleet.pending_vehicle_loads, fleet_sql.PENDING_VEHICLE_LOADS_SQL),
    "missing_dates": (fleet.missing_run_dates, fleet_sql.MISSING_RUN_DATES_SQL),
    "advanced_progress": (fleet.advanced_progress, fleet_sql.ADVANCED_PROGRESS_SQL),
    "batch_at": (fleet.batch_at_load, fleet_sql.BATCH_AT_LOAD_SQL),
    "batch_on": (fleet.batch_on_day, fleet_sql.BATCH_ON_DAY_SQL),
    "shape_columns": (fleet.shape_vehicle_batch, fleet_sql.SHAPED_VEHICLE_BATCH_SQL),
    "dimension_integrity": (fleet.history_integrity_check, fleet_sql.DIMENSION_INTEGRITY_SQL),
    "key_conflicts": (fleet.vehicle_key_conflicts, fleet_sql.VEHICLE_KEY_CONFLICTS_SQL),
    "batch_changes": (fleet.vehicle_batch_changes, fleet_sql.VEHICLE_BATCH_CHANGES_SQL),
    "vehicle_history": (fleet.vehicle_history_job, fleet_sql.VEHICLE_HISTORY_SQL),
    "vehicle_half_open": (fleet.scd2_half_open, fleet_sql.VEHICLE_HALF_OPEN_HISTORY_SQL),
    "contract_history": (fleet.contract_history_job, fleet_sql.CONTRACT_HISTORY_SQL),
    "vehicle_latest": (fleet.vehicle_latest_job, fleet_sql.VEHICLE_LATEST_SQL),
    "trip_latest": (fleet.trip_latest_job, fleet_sql.TRIP_LATEST_SQL),
    "contract_gold": (fleet.contract_gold_job, fleet_sql.CONTRACT_GOLD_SQL),
    "trip_append": (fleet.trip_append_job, fleet_sql.TRIP_APPEND_SQL),
    "vehicle_state_as_of": (fleet.vehicle_state_as_of, fleet_sql.VEHICLE_STATE_AS_OF_SQL),
    "segment_lookup": (fleet.segment_seed_job, fleet_sql.SEGMENT_LOOKUP_SQL),
    "gold_from_history": (fleet.contract_history_to_gold, fleet_sql.GOLD_CONTRACT_FROM_HISTORY_SQL),
    "vehicle_history_stream": (partial(fleet.vehicle_history_stream, final=True), fleet_sql.VEHICLE_HISTORY_SQL),
    "contract_gold_stream": (partial(fleet.contract_gold_stream, final=True), fleet_sql.CONTRACT_GOLD_SQL),
    "trip_append_stream": (fleet.trip_append_stream, fleet_sql.TRIP_APPEND_SQL),
    "soft_delete": (fleet.vehicle_history_soft_delete_job, fleet_sql.VEHICLE_SOFT_DELETE_SQL),
    "soft_delete_day_before": (fleet.scd2_soft_delete_day_before, fleet_sql.VEHICLE_SOFT_DELETE_DAY_BEFORE_SQL),
    "soft_delete_reopen": (fleet.scd2_soft_delete_reopen, fleet_sql.VEHICLE_SOFT_DELETE_REOPEN_SQL),
    "soft_delete_backfill": (fleet.scd2_soft_delete_guard, fleet_sql.VEHICLE_SOFT_DELETE_BACKFILL_SQL),
    "live_vehicles": (fleet.live_vehicles, fleet_sql.LIVE_VEHICLES_SQL),
    "run_summary": (fleet.summarised_runs, fleet_sql.RUN_SUMMARY_SQL),
    "quality_gate": (fleet.fleet_quality_gate, fleet_sql.FLEET_QUALITY_GATE_SQL),
    "vehicle_daily_usage": (fleet.vehicle_daily_usage, fleet_sql.VEHICLE_DAILY_USAGE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb(spark, testdata, name, scale):
    query, sql = CASES[name]
    folder = f"{testdata}/{scale}"
    s_cols, s_rows = spark_rows(query(spark, folder))
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols
    assert bag(s_rows) == bag(d_rows)
