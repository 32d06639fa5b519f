"""Declared schemas and descriptions of the fleet lakehouse tables.

Bronze feeds are read with these schemas rather than inferred, so a feed that drifts fails at
the scan instead of loading silently with other types.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

EQUIPMENT = T.StructType(
    [
        T.StructField("has_telematics", T.BooleanType()),
        T.StructField("tank_l", T.DoubleType()),
        T.StructField("battery_kwh", T.DoubleType()),
    ]
)

VEHICLE_FEED = T.StructType(
    [
        T.StructField("vehicle_code", T.StringType()),
        T.StructField("license_plate", T.StringType()),
        T.StructField("segment_code", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("equipment", EQUIPMENT),
        T.StructField("notes", T.StringType()),
        T.StructField("meta_load_ts", TS),
        T.StructField("meta_row_hash", T.StringType()),
    ]
)

CONTRACT_FEED = T.StructType(
    [
        T.StructField("contract_code", T.StringType()),
        T.StructField("vehicle_code", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("contract_status", T.StringType()),
        T.StructField("contract_start_date", T.DateType()),
        T.StructField("contract_end_date", T.DateType()),
        T.StructField("km_limit", T.LongType()),
        T.StructField("monthly_fee", T.DecimalType(10, 2)),
        T.StructField("services", T.ArrayType(T.StringType())),
        T.StructField("lessor_name", T.StringType()),
        T.StructField("meta_load_ts", TS),
        T.StructField("meta_row_hash", T.StringType()),
        T.StructField("meta_is_last_move", T.StringType()),
    ]
)

TRIP_FEED = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vehicle_code", T.StringType()),
        T.StructField("driver_code", T.StringType()),
        T.StructField("trip_start", TS),
        T.StructField("trip_end", TS),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("fuel_l", T.DoubleType()),
        T.StructField("energy_kwh", T.DoubleType()),
        T.StructField("odometer_end_km", T.LongType()),
        T.StructField("trip_status", T.StringType()),
        T.StructField("meta_load_ts", TS),
        T.StructField("meta_row_hash", T.StringType()),
    ]
)

SEGMENT_SEED = T.StructType(
    [
        T.StructField("segment_code", T.StringType(), False),
        T.StructField("segment_name", T.StringType(), False),
        T.StructField("vehicle_class", T.StringType(), False),
        T.StructField("default_km_limit", T.LongType(), False),
        T.StructField("electric_only", T.BooleanType(), False),
    ]
)

PROGRESS = T.StructType([T.StructField("model", T.StringType(), False), T.StructField("last_date", T.DateType())])

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("elapsed", T.DoubleType()),
        T.StructField("logged_at", TS),
    ]
)

# Column descriptions shared by every table that carries the column.
COLUMN_DESCRIPTIONS = {
    "vehicle_code": "Business key of a vehicle",
    "license_plate": "Registration plate",
    "segment_code": "Vehicle segment, see the segment lookup",
    "fuel_type": "Fuel or energy type",
    "brand": "Manufacturer",
    "model_name": "Model",
    "registration_date": "First registration",
    "equipment": "Telematics unit, tank and battery capacity",
    "notes": "Free-text notes",
    "contract_code": "Business key of a contract",
    "contract_type": "Contract type",
    "contract_status": "Contract status",
    "contract_start_date": "Start of the contract",
    "contract_end_date": "End of the contract; NULL when open-ended",
    "km_limit": "Contracted kilometre limit",
    "monthly_fee": "Monthly fee",
    "services": "Services included",
    "lessor_name": "Lessor",
    "trip_id": "Identifier of a trip",
    "driver_code": "Driver",
    "trip_start": "Start of the trip",
    "trip_end": "End of the trip; NULL while in progress",
    "distance_km": "Distance driven",
    "fuel_l": "Fuel used",
    "energy_kwh": "Energy used",
    "odometer_end_km": "Odometer at the end of the trip",
    "trip_status": "Trip status",
    "segment_name": "Segment name",
    "vehicle_class": "Vehicle class",
    "default_km_limit": "Default kilometre limit of the segment",
    "electric_only": "Whether the segment is electric only",
    "meta_load_ts": "Time of the bronze load the row came from",
    "meta_row_hash": "Hash of the payload, computed upstream",
    "meta_is_last_move": "Y on a key's latest row",
    "meta_exec_date": "Processing time of the load that wrote the row",
    "meta_valid_from": "Start of the version's validity",
    "meta_valid_to": "End of the version's validity; 9999-12-31 when open",
    "meta_is_current": "1 on a key's newest version",
    "meta_created_at": "When the row was first inserted",
    "meta_updated_at": "When the row was last overwritten; NULL until then",
    "business_key": "Surrogate key of the business key",
    "content_key": "Surrogate key of the business columns",
    "load_key": "Surrogate key of the row and its load stamps",
    "run_id": "Identifier of a run",
    "stage": "Layer that a run works on: silver, gold or test",
    "model": "Job that keeps a table",
    "status": "How the job ended",
    "message": "Text of the error; NULL if there was none",
    "run_date": "Date that the run processed",
    "elapsed": "Seconds that the job took",
    "logged_at": "When the record was written",
    "last_date": "Last date processed with success; NULL if none was",
    "successful": "Seconds of each model that succeeded",
    "failed_models": "Models that did not succeed",
    "errors": "Shortened error text of each model that has one",
    "table_name": "Name of the table",
    "column_name": "Name of the column",
    "data_type": "Type of the column",
    "table_description": "What the table holds",
    "column_description": "What the column holds",
    "row_count": "Rows, repeats included",
    "null_count": "Rows in which the column is NULL",
    "distinct_count": "Different values that are not NULL",
    "trip_day": "Day on which the trips started",
    "trips_before": "Trips of the day before the load",
    "trips_after": "Trips of the day after the load",
    "km_before": "Distance of the day before the load",
    "km_after": "Distance of the day after the load",
    "is_restated": "Whether the day had been published before the load",
    "rows_in_load": "Distinct rows of the key in its load",
}

TABLE_DESCRIPTIONS = {
    "silver_vehicle": "Vehicle history, one version per change, day-granular validity",
    "silver_vehicle_soft_delete": "Vehicle history from full snapshots, with soft deletes",
    "silver_vehicle_latest": "Latest state of each vehicle, no history",
    "silver_vehicle_snapshot": "Every vehicle snapshot; the newest is current",
    "silver_contract": "Contract history, one version per changed row, millisecond validity",
    "silver_contract_latest": "Latest state of each contract and vehicle pair",
    "silver_trip": "Every trip row as loaded, stamped with its processing time",
    "silver_trip_latest": "Latest version of each trip",
    "gold_contract": "Each contract's last move, with created and updated stamps",
    "gold_vehicle_day": "Distance, fuel, energy, odometer and activity per vehicle version and day",
    "gold_fleet_contract": "Contract versions, each with the key of its vehicle's version",
    "silver_trip_history": "Every version of each trip, with the loads that brought and replaced it",
    "gold_vehicle_usage": "Trips and distance per vehicle and day after each load that changed them",
    "gold_vehicle_timeline": "Attributes, active contracts and monthly fee of each vehicle over time",
    "gold_layer": "The gold dimensions and the daily fact, as one complete state",
    "silver_drift": "Vehicles on which a silver table differs from the newest snapshot",
    "gold_contract_mileage": "Distance driven under each contract against its limit",
    "load_profile": "Volume, repeats and NULLs of each bronze load",
    "run_log": "One record per job and run",
    "run_summary": "What succeeded and failed in each run and stage",
    "progress_marks": "Last processed date of each model",
    "data_dictionary": "Tables and columns with their types, descriptions and counts",
    "segment_lookup": "Vehicle segments",
    "quarantine": "Bronze rows of keys with differing rows in one load, not applied",
    "check_report": "Verdict of each data check",
}
