"""The vehicle-fleet lakehouse jobs and reports, each a function of ``(spark, folder)``.

``folder`` holds the bronze feeds, the gold tables and the run bookkeeping as Parquet tables
named after them (``vehicle_feed.parquet`` and so on).  Jobs that keep a table write it under a
fresh folder in the session's shared work root (``spark.checkpoint.dir``) and return the
published table; reports return lazy DataFrames.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.functions.columns import (
    IS_CURRENT,
    LAST_MOVE,
    LOAD_TS,
    VALID_FROM,
    VALID_TO,
    batch_at,
    batch_on,
    business_columns,
    midnight,
    shape_columns,
    ts_literal,
)
from tablehistory.functions.keys import business_key, content_key, version_key
from tablehistory.operators import checks
from tablehistory.operators.catchup import (
    advance_progress,
    catalogue_models,
    missing_dates,
    pending_batches,
    run_summary,
)
from tablehistory.operators.history import scd2_merge
from tablehistory.operators.keyless import append_batch, scd2_content_keyed, scd2_load_keyed, snapshot_replace
from tablehistory.operators.latest import gold_upsert, scd1_upsert
from tablehistory.operators.loads import key_conflicts, repeated_keys
from tablehistory.operators.profiling import batch_change_summary, daily_usage, live_rows, state_as_of
from tablehistory.operators.softdelete import scd2_soft_delete
from tablehistory.operators.usage import running_usage, usage_changes
from tablehistory.plans.jobs import catch_up
from tablehistory.plans.repair import repair_snapshot
from tablehistory.sources import schemas
from tablehistory.sources.catalog import database_folder, name_table, open_database, save_table
from tablehistory.sources.tables import (
    describe_table,
    fresh_folder,
    init_table,
    load_seed,
    publish,
    read_declared,
    read_published,
    read_state,
    states,
    table_descriptor,
)
from tablehistory.streaming.stream_load import stream_append, stream_catch_up

log = logging.getLogger(__name__)

VEHICLE_KEY = "vehicle_code"
CONTRACT_KEY = "contract_code"
TRIP_KEY = "trip_id"

# Parameters of the fleet reports, as the daily schedule runs them.
EXEC_DATE_OF_RUN = "2025-01-30"  # the date a catch-up or check run processes
SECOND_LOAD = "2025-01-15 18:30:00"  # the second bronze load of 2025-01-15
LOAD_DAY = "2025-01-15"  # a day with two bronze loads
AS_OF = "2025-01-20"  # the look-up date of the vehicle state report
SILVER_MARK = "2025-01-15 06:00:00"  # the silver high-water mark of the pending-loads report
BACKFILL_NOW = "2030-01-01 00:00:00"  # processing time of a backfill after every load
GOLD_FROM_HISTORY_NOW = "2025-01-31 00:00:00"  # processing time of the gold feed from history
GOLD_MODEL = "gold_contract"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vehicle_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, f"{folder}/vehicle_feed.parquet", schemas.VEHICLE_FEED)


def contract_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, f"{folder}/contract_feed.parquet", schemas.CONTRACT_FEED)


def trip_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, f"{folder}/trip_feed.parquet", schemas.TRIP_FEED)


def contract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The contract feed without its last-move flag, as the silver contract loads take it."""
    return contract_feed(spark, folder).drop(LAST_MOVE)


# ---- catch-up jobs --------------------------------------------------------------------------


def superseded():
    """Rows no later load changes: versions already closed with flag 0."""
    return F.col(IS_CURRENT) == 0


# Every job below takes these options:
#   database          catalog database that keeps the job's table between runs (see ``sources.catalog``)
#   root              or a folder that does, without a name in the catalog; a new one by default
#   until             apply loads up to this time only
#   loads_per_commit  how many loads one published state may add; all pending ones by default


def _run_job(
    spark, bronze, name, load, *, database=None, root=None, until=None, loads_per_commit=None, conflict_keys=None, closed=None, take=None
) -> DataFrame:
    root = database_folder(spark, database) if database else root or fresh_folder(spark, name)
    if until is not None:
        bronze = bronze.where(F.col(LOAD_TS) <= ts_literal(until))
    table = catch_up(
        spark,
        bronze,
        f"{root}/{name}",
        load,
        time_column=LOAD_TS,
        name=name,
        description=schemas.TABLE_DESCRIPTIONS.get(name, name),
        quarantine_root=f"{root}/quarantine_{name}" if conflict_keys else None,
        conflict_keys=conflict_keys,
        loads_per_commit=loads_per_commit,
        closed=closed,
        take=take,
    )
    return name_table(spark, database, name) if database else table


def vehicle_history_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Vehicle history: a version per change, validity from midnight, closed the day before."""

    def load(target, batch):
        return scd2_merge(target, batch, VEHICLE_KEY, time_column=LOAD_TS, mode="day")

    return _run_job(
        spark, vehicle_feed(spark, folder), "silver_vehicle", load,
        conflict_keys=[VEHICLE_KEY], **options, closed=superseded(),
    )


def vehicle_history_soft_delete_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Vehicle history from full snapshots; vehicles missing from a snapshot are soft-deleted."""

    def load(target, batch):
        return scd2_soft_delete(target, batch, VEHICLE_KEY, time_column=LOAD_TS)

    return _run_job(
        spark, vehicle_feed(spark, folder), "silver_vehicle_soft_delete", load,
        conflict_keys=[VEHICLE_KEY], **options, closed=superseded(),
    )


def repair_vehicle_snapshot(spark: SparkSession, folder: str, root: str, arrived: DataFrame, load_time) -> DataFrame:
    """Put right the soft-delete history under ``root`` after the snapshot of ``load_time`` arrived incomplete.

    ``arrived`` holds the rows that came first; ``folder`` has the feed with the whole snapshot.  Returns a row for
    each vehicle whose history changed.
    """
    feed = vehicle_feed(spark, folder)
    return repair_snapshot(spark, root, "silver_vehicle_soft_delete", feed, arrived, load_time, VEHICLE_KEY, superseded())


def vehicle_latest_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Latest state per vehicle: new vehicles inserted, changed ones overwritten."""

    def load(target, batch):
        return scd1_upsert(target, batch, VEHICLE_KEY, time_column=LOAD_TS)

    return _run_job(
        spark, vehicle_feed(spark, folder), "silver_vehicle_latest", load,
        conflict_keys=[VEHICLE_KEY], **options,
    )


def vehicle_snapshot_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every vehicle snapshot kept without keys; only the newest load is current."""

    def load(target, batch):
        return snapshot_replace(target, batch, time_column=LOAD_TS)

    return _run_job(
        spark, vehicle_feed(spark, folder), "silver_vehicle_snapshot", load,
        **options, closed=superseded(),
    )


def contract_history_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Contract history from the change feed, millisecond validity."""

    def load(target, batch):
        return scd2_merge(target, batch, CONTRACT_KEY, time_column=LOAD_TS, mode="millis")

    return _run_job(
        spark, contract_changes(spark, folder), "silver_contract", load,
        conflict_keys=[CONTRACT_KEY], **options, closed=superseded(),
    )


def contract_latest_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Latest state per (contract, vehicle), with the pair's business surrogate key."""
    keys = [CONTRACT_KEY, VEHICLE_KEY]

    def load(target, batch):
        return scd1_upsert(target, batch, keys, time_column=LOAD_TS, surrogate_key="business_key")

    return _run_job(
        spark, contract_changes(spark, folder), "silver_contract_latest", load,
        conflict_keys=keys, **options,
    )


def trip_append_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every trip load appended whole, stamped with its processing time and a current flag."""

    def load(target, batch):
        return append_batch(target, batch, time_column=LOAD_TS)

    # Appended rows never change, so each commit writes only its own loads.
    return _run_job(
        spark, trip_feed(spark, folder), "silver_trip", load, **options, closed=F.lit(True)
    )


def trip_latest_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Latest version of each trip: corrected re-sends overwrite, unchanged ones change nothing."""

    def load(target, batch):
        # Nearly every trip is sent once.
        repeated = repeated_keys(target, batch, TRIP_KEY, LOAD_TS)
        return scd1_upsert(target, batch, TRIP_KEY, time_column=LOAD_TS, repeated=repeated)

    return _run_job(
        spark, trip_feed(spark, folder), "silver_trip_latest", load,
        conflict_keys=[TRIP_KEY], **options,
    )


def trip_history_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every version of each trip, with the loads that brought and replaced it."""

    def load(target, batch):
        return scd2_merge(target, batch, TRIP_KEY, time_column=LOAD_TS, mode="millis")

    return _run_job(
        spark, trip_feed(spark, folder), "silver_trip_history", load,
        conflict_keys=[TRIP_KEY], **options, closed=superseded(),
    )


def vehicle_usage_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Trips and distance per vehicle and day after each load that changed them.

    Rows with flag 1 are the daily usage as it is now; those with ``is_restated`` are the log of published
    days that a load changed.  Both are one table, so they are committed together.
    """
    if not options.get("database"):
        options["root"] = options.get("root") or fresh_folder(spark, "vehicle_usage")
    trips = trip_history_job(spark, folder, **options)
    return _run_job(spark, usage_changes(trips, VEHICLE_KEY), "gold_vehicle_usage", partial(running_usage, entity=VEHICLE_KEY), **options, closed=superseded())


def contract_gold_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Gold contracts: each contract's last move upserted with created and updated stamps."""

    def load(target, batch):
        return gold_upsert(target, batch, CONTRACT_KEY, time_column=LOAD_TS, flag_column=None)

    def last_moves(batch):
        return batch.where(F.col(LAST_MOVE) == F.lit("Y")).drop(LAST_MOVE)

    return _run_job(
        spark, contract_feed(spark, folder), "gold_contract", load,
        conflict_keys=[CONTRACT_KEY], **options, take=last_moves,
    )


def contract_history_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold contracts fed from the silver history: each contract's current version is its last move."""
    history = contract_history_job(spark, folder)
    cols = [c for c in schemas.CONTRACT_FEED.fieldNames() if c != LAST_MOVE]
    moves = history.where(F.col(IS_CURRENT) == 1).select(*cols, ts_literal(GOLD_FROM_HISTORY_NOW).alias("_batch"))
    gold = gold_upsert(None, moves, CONTRACT_KEY, time_column="_batch", flag_column=None).drop("_batch")
    root = fresh_folder(spark, "gold_contract_from_history")
    publish(spark, gold, f"{root}/gold_contract", "from-history")
    describe_table(spark, f"{root}/gold_contract", "gold_contract", schemas.TABLE_DESCRIPTIONS["gold_contract"], gold.schema)
    return read_published(spark, f"{root}/gold_contract")


#: The job that keeps each table, in the order a refresh runs them.
FLEET_MODELS = {
    "silver_vehicle": vehicle_history_job,
    "silver_vehicle_soft_delete": vehicle_history_soft_delete_job,
    "silver_vehicle_latest": vehicle_latest_job,
    "silver_vehicle_snapshot": vehicle_snapshot_job,
    "silver_contract": contract_history_job,
    "silver_contract_latest": contract_latest_job,
    "silver_trip": trip_append_job,
    "silver_trip_latest": trip_latest_job,
    "gold_contract": contract_gold_job,
}


# ---- lookups, initialisation and descriptions -------------------------------------------------


def segment_seed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The segment lookup loaded from its seed with the declared schema; the table is replaced whole."""
    valid, rejected = load_seed(spark, f"{folder}/segment_seed.parquet", schemas.SEGMENT_SEED)
    root = f"{fresh_folder(spark, 'segment_lookup')}/segment_lookup"
    publish(spark, valid, root, "seed")
    rejected.write.mode("overwrite").parquet(f"{root}_rejected")
    describe_table(spark, root, "segment_lookup", schemas.TABLE_DESCRIPTIONS["segment_lookup"], valid.schema)
    return read_published(spark, root)


def _silver_gold_schemas(spark: SparkSession, folder: str) -> dict:
    """Declared schema of each silver and gold target, derived from its bronze feed."""
    vehicle = vehicle_feed(spark, folder)
    contract = contract_changes(spark, folder)
    trip = trip_feed(spark, folder)
    return {
        "silver_vehicle": scd2_merge(None, vehicle.limit(0), VEHICLE_KEY, time_column=LOAD_TS).schema,
        "silver_vehicle_soft_delete": scd2_soft_delete(None, vehicle.limit(0), VEHICLE_KEY, time_column=LOAD_TS).schema,
        "silver_vehicle_latest": scd1_upsert(None, vehicle.limit(0), VEHICLE_KEY, time_column=LOAD_TS).schema,
        "silver_vehicle_snapshot": snapshot_replace(None, vehicle.limit(0), time_column=LOAD_TS).schema,
        "silver_contract": scd2_merge(None, contract.limit(0), CONTRACT_KEY, time_column=LOAD_TS, mode="millis").schema,
        "silver_contract_latest": scd1_upsert(
            None, contract.limit(0), [CONTRACT_KEY, VEHICLE_KEY], time_column=LOAD_TS, surrogate_key="business_key"
        ).schema,
        "silver_trip": append_batch(None, trip.limit(0), time_column=LOAD_TS).schema,
        "silver_trip_latest": scd1_upsert(None, trip.limit(0), TRIP_KEY, time_column=LOAD_TS).schema,
        "gold_contract": gold_upsert(None, contract_feed(spark, folder).limit(0), CONTRACT_KEY, time_column=LOAD_TS).schema,
    }


def target_table_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create every silver and gold target once, with declared columns and descriptions, and load it.

    The first loads go into the tables as created, so a load that gave other columns or types would fail.
    Returns one row per table and column as they are after these loads: whether this run created the table (a
    second initialisation changes nothing), its rows, and the rows with a value in the column.
    """
    root = fresh_folder(spark, "warehouse")
    rows = []
    for name, schema in _silver_gold_schemas(spark, folder).items():
        created = init_table(spark, f"{root}/{name}", name, schemas.TABLE_DESCRIPTIONS[name], schema)
        again = init_table(spark, f"{root}/{name}", name, schemas.TABLE_DESCRIPTIONS[name], schema)
        written = FLEET_MODELS[name](spark, folder, root=root)
        counts = written.agg(F.count("*"), *[F.count(c) for c in written.columns]).first()
        notes = {c["name"]: c["description"] for c in table_descriptor(spark, f"{root}/{name}")["columns"]}
        for pos, field in enumerate(written.schema.fields, 1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), notes[field.name], created and not again, counts[0], counts[pos]))
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, description string, created boolean, "
        "row_count bigint, value_count bigint",
    )


def table_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Table and column descriptions as stored with each written silver and gold table."""
    root = fresh_folder(spark, "described")
    rows = []
    for name, job in FLEET_MODELS.items():
        written = job(spark, folder, root=root)
        info = table_descriptor(spark, f"{root}/{name}")
        for field in written.schema.fields:
            rows.append((info["name"], info["description"], field.name, field.metadata.get("comment")))
    return spark.createDataFrame(rows, "table_name string, table_description string, column_name string, column_description string")


def publish_load_output(spark: SparkSession, folder: str) -> DataFrame:
    """Each load's new state published atomically; a replayed load changes nothing.

    Builds the vehicle history one load per commit, then replays the whole run against the
    same table, and reports every published state with its row count.
    """
    bronze = vehicle_feed(spark, folder)
    root = f"{fresh_folder(spark, 'publish')}/silver_vehicle"

    def load(target, batch):
        return scd2_merge(target, batch, VEHICLE_KEY, time_column=LOAD_TS, mode="day")

    for _ in range(2):
        catch_up(spark, bronze, root, load, time_column=LOAD_TS, name="silver_vehicle",
                 description=schemas.TABLE_DESCRIPTIONS["silver_vehicle"], loads_per_commit=1,
                 closed=superseded())
    parts = []
    for number, state_id, _ in states(spark, root):
        parts.append(
            read_state(spark, root, number).agg(
                F.lit(number).alias("state"),
                F.lit(state_id).alias("state_id"),
                F.count(F.lit(1)).alias("rows"),
                F.max(LOAD_TS).alias("last_load_ts"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- history variants without a job around them -----------------------------------------------


def scd2_soft_delete_day_before(spark: SparkSession, folder: str) -> DataFrame:
    return scd2_soft_delete(None, vehicle_feed(spark, folder), VEHICLE_KEY, time_column=LOAD_TS, delete_close="day_before")


def scd2_soft_delete_reopen(spark: SparkSession, folder: str) -> DataFrame:
    return scd2_soft_delete(None, vehicle_feed(spark, folder), VEHICLE_KEY, time_column=LOAD_TS, reopen_deleted=True)


def scd2_soft_delete_guard(spark: SparkSession, folder: str) -> DataFrame:
    return scd2_soft_delete(None, vehicle_feed(spark, folder), VEHICLE_KEY, time_column=LOAD_TS, now=BACKFILL_NOW)


def scd2_half_open(spark: SparkSession, folder: str) -> DataFrame:
    return scd2_merge(None, vehicle_feed(spark, folder), VEHICLE_KEY, time_column=LOAD_TS, mode="half_open")


def scd2_content_keyed_history(spark: SparkSession, folder: str) -> DataFrame:
    return scd2_content_keyed(None, vehicle_feed(spark, folder), time_column=LOAD_TS)


def scd2_load_keyed_history(spark: SparkSession, folder: str) -> DataFrame:
    return scd2_load_keyed(None, vehicle_feed(spark, folder), time_column=LOAD_TS)


def vehicle_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    history = scd2_merge(None, vehicle_feed(spark, folder), VEHICLE_KEY, time_column=LOAD_TS, mode="day")
    cols = schemas.VEHICLE_FEED.fieldNames() + [VALID_FROM, VALID_TO, IS_CURRENT]
    return state_as_of(history, VEHICLE_KEY, AS_OF).select(*cols)


def live_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    history = scd2_soft_delete(None, vehicle_feed(spark, folder), VEHICLE_KEY, time_column=LOAD_TS)
    return live_rows(history, VEHICLE_KEY).select(*schemas.VEHICLE_FEED.fieldNames(), VALID_FROM)


# ---- slices, shaping and keys ------------------------------------------------------------------


def batch_at_load(spark: SparkSession, folder: str) -> DataFrame:
    return batch_at(vehicle_feed(spark, folder), LOAD_TS, SECOND_LOAD)


def batch_on_day(spark: SparkSession, folder: str) -> DataFrame:
    return batch_on(vehicle_feed(spark, folder), LOAD_TS, LOAD_DAY)


def shape_vehicle_batch(spark: SparkSession, folder: str) -> DataFrame:
    return shape_columns(
        vehicle_feed(spark, folder),
        exclude=["notes"],
        aliases={VEHICLE_KEY: "vehicle_id"},
        expressions={"license_plate": F.upper(F.trim(F.col("license_plate")))},
    )


def contract_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    pairs = contract_feed(spark, folder).select(CONTRACT_KEY, VEHICLE_KEY).distinct()
    return pairs.select(CONTRACT_KEY, VEHICLE_KEY, business_key([CONTRACT_KEY, VEHICLE_KEY]).alias("business_key"))


def vehicle_version_keys(spark: SparkSession, folder: str) -> DataFrame:
    starts = vehicle_feed(spark, folder).select(VEHICLE_KEY, midnight(LOAD_TS).alias(VALID_FROM)).distinct()
    return starts.select(VEHICLE_KEY, VALID_FROM, version_key([VEHICLE_KEY], VALID_FROM).alias("version_key"))


def vehicle_content_keys(spark: SparkSession, folder: str) -> DataFrame:
    feed = vehicle_feed(spark, folder)
    content = business_columns(feed.columns)
    return feed.select(*content).distinct().select(*content, content_key(feed, content).alias("content_key"))


def trip_load_keys(spark: SparkSession, folder: str) -> DataFrame:
    return append_batch(None, trip_feed(spark, folder), time_column=LOAD_TS, key_column="load_key")


# ---- checks ---------------------------------------------------------------------------------


def one_active_record(spark: SparkSession, folder: str) -> DataFrame:
    return checks.contract_last_move_duplicates(contract_feed(spark, folder))


def electric_fuel_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.electric_fuel_violations(table(spark, folder, "fact_vehicle_daily_snapshot"), table(spark, folder, "dim_vehicle"))


def km_limit_non_electric(spark: SparkSession, folder: str) -> DataFrame:
    return checks.km_limit_non_electric(table(spark, folder, "dim_fleet_contract"), table(spark, folder, "dim_vehicle"))


def km_limit_electric(spark: SparkSession, folder: str) -> DataFrame:
    return checks.km_limit_electric(table(spark, folder, "dim_fleet_contract"), table(spark, folder, "dim_vehicle"))


def vehicle_contract_count_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.vehicle_contract_count_check(table(spark, folder, "dim_vehicle"), table(spark, folder, "dim_fleet_contract"))


def lease_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.lease_coverage_check(table(spark, folder, "dim_fleet_contract"), EXEC_DATE_OF_RUN)


def consumption_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return checks.consumption_outliers(table(spark, folder, "fact_vehicle_daily_snapshot"), table(spark, folder, "dim_vehicle"))


def consumption_outliers_centered(spark: SparkSession, folder: str) -> DataFrame:
    return checks.consumption_outliers(
        table(spark, folder, "fact_vehicle_daily_snapshot"), table(spark, folder, "dim_vehicle"), center=True
    )


def trip_duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.trip_duplicates(trip_feed(spark, folder))


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.dimension_integrity(table(spark, folder, "dim_vehicle"))


FLEET_CHECKS = {
    "one_active_record": one_active_record,
    "electric_fuel_violations": electric_fuel_violations,
    "km_limit_non_electric": km_limit_non_electric,
    "km_limit_electric": km_limit_electric,
    "vehicle_contract_count_check": vehicle_contract_count_check,
    "lease_coverage_check": lease_coverage_check,
    "consumption_outliers": consumption_outliers,
}


def fleet_quality_gate(spark: SparkSession, folder: str, blocking=()) -> DataFrame:
    """Run every fleet check, store its violating rows, write the report, and enforce it.

    Failed non-blocking checks are logged as warnings; a failed blocking check raises
    ``BlockingCheckFailed`` after the report is written.
    """
    root = fresh_folder(spark, "quality_gate")
    stored = {}
    for name, check in FLEET_CHECKS.items():
        path = f"{root}/violations/{name}"
        check(spark, folder).write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)
    report_root = f"{root}/check_report"
    publish(spark, checks.check_report(stored, blocking), report_root, "report")
    report = read_published(spark, report_root)
    checks.enforce(report.collect(), warn=log.warning)
    return report


# ---- catch-up bookkeeping ---------------------------------------------------------------------


def pending_vehicle_loads(spark: SparkSession, folder: str) -> DataFrame:
    return pending_batches(vehicle_feed(spark, folder), LOAD_TS, silver_max=SILVER_MARK)


def fleet_models(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_models(table(spark, folder, "progress_marks"), table(spark, folder, "run_log"))


def missing_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    return missing_dates(fleet_models(spark, folder), table(spark, folder, "progress_marks"), EXEC_DATE_OF_RUN)


def new_database(spark: SparkSession, name: str) -> str:
    """A database over a new folder, for a run that need not last."""
    root = fresh_folder(spark, name)
    database = root.rpartition("/")[2].replace("-", "_")
    open_database(spark, database, root)
    return database


def advanced_progress(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """New progress marks, which replace the table ``progress_marks`` of the database.

    The old marks are those of the database, or the given ones while it has none.
    """
    database = database or new_database(spark, "progress")
    kept = spark.catalog.tableExists(f"{database}.progress_marks")
    progress = spark.table(f"{database}.progress_marks") if kept else table(spark, folder, "progress_marks")
    runs = table(spark, folder, "run_log")
    marks = advance_progress(catalogue_models(progress, runs), progress, runs)
    return save_table(marks, database, "progress_marks", schemas.TABLE_DESCRIPTIONS["progress_marks"])


def summarised_runs(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Run summaries, appended to the table ``run_summary`` of the database; runs that it has are not added again."""
    database = database or new_database(spark, "run_summary")
    summary = run_summary(table(spark, folder, "run_log"))
    if spark.catalog.tableExists(f"{database}.run_summary"):
        summary = summary.join(spark.table(f"{database}.run_summary").select("run_id", "stage"), ["run_id", "stage"], "left_anti")
    return save_table(summary, database, "run_summary", schemas.TABLE_DESCRIPTIONS["run_summary"], append=True)


def vehicle_batch_changes(spark: SparkSession, folder: str) -> DataFrame:
    return batch_change_summary(vehicle_feed(spark, folder), VEHICLE_KEY, time_column=LOAD_TS)


def vehicle_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze vehicle rows quarantined because their key has differing rows in one load."""
    conflicts = key_conflicts(vehicle_feed(spark, folder), [VEHICLE_KEY], LOAD_TS)
    root = f"{fresh_folder(spark, 'quarantine')}/quarantine_vehicle"
    conflicts.write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)



# ---- streams ----------------------------------------------------------------------------------


# Each stream keeps its table and its progress under ``root``, so the next call with the same root goes
# on where this one ended; without one it starts afresh.  The newest load may still be arriving, so it is
# applied by the call that sees a later one; pass ``final=True`` only where the source is known to be complete.


def _stream_roots(spark: SparkSession, name: str, root: str | None) -> tuple[str, str]:
    root = root or fresh_folder(spark, f"{name}_stream")
    return f"{root}/{name}", f"{root}/_stream"


def vehicle_history_stream(spark: SparkSession, folder: str, root: str | None = None, final: bool = False) -> DataFrame:
    """The day-granular vehicle history kept up to date from the vehicle feed read as a stream."""
    target, checkpoint = _stream_roots(spark, "silver_vehicle", root)

    def load(t, batch):
        return scd2_merge(t, batch, VEHICLE_KEY, time_column=LOAD_TS, mode="day")

    return stream_catch_up(
        spark, folder, schemas.VEHICLE_FEED, target, checkpoint, load,
        time_column=LOAD_TS, name="silver_vehicle", description=schemas.TABLE_DESCRIPTIONS["silver_vehicle"],
        final=final, file_glob="vehicle_feed.parquet",
        quarantine_root=f"{checkpoint}/quarantine", conflict_keys=[VEHICLE_KEY], closed=superseded(),
    )


def vehicle_soft_delete_stream(spark: SparkSession, folder: str, root: str | None = None, final: bool = False) -> DataFrame:
    """Vehicle history with soft deletes from full snapshots arriving as a stream."""
    target, checkpoint = _stream_roots(spark, "silver_vehicle_soft_delete", root)

    def load(t, batch):
        return scd2_soft_delete(t, batch, VEHICLE_KEY, time_column=LOAD_TS)

    return stream_catch_up(
        spark, folder, schemas.VEHICLE_FEED, target, checkpoint, load,
        time_column=LOAD_TS, name="silver_vehicle_soft_delete",
        description=schemas.TABLE_DESCRIPTIONS["silver_vehicle_soft_delete"],
        final=final, file_glob="vehicle_feed.parquet",
        quarantine_root=f"{checkpoint}/quarantine", conflict_keys=[VEHICLE_KEY], closed=superseded(),
    )


def contract_gold_stream(spark: SparkSession, folder: str, root: str | None = None, final: bool = False) -> DataFrame:
    """The gold contract table kept up to date from the contract feed read as a stream."""
    target, checkpoint = _stream_roots(spark, "gold_contract", root)

    def load(t, batch):
        return gold_upsert(t, batch, CONTRACT_KEY, time_column=LOAD_TS)

    return stream_catch_up(
        spark, folder, schemas.CONTRACT_FEED, target, checkpoint, load,
        time_column=LOAD_TS, name="gold_contract", description=schemas.TABLE_DESCRIPTIONS["gold_contract"],
        final=final, file_glob="contract_feed.parquet",
    )


def trip_append_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trips appended to the silver trip table as they arrive, exactly once per row."""
    target, checkpoint = _stream_roots(spark, "silver_trip", root)
    return stream_append(
        spark, folder, schemas.TRIP_FEED, target, checkpoint, time_column=LOAD_TS, file_glob="trip_feed.parquet"
    )


# ---- gold facts -------------------------------------------------------------------------------


def vehicle_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily usage per vehicle from the latest state of each trip (re-sends replaced, repeats once)."""
    latest = scd1_upsert(None, trip_feed(spark, folder), TRIP_KEY, time_column=LOAD_TS)
    return daily_usage(
        latest,
        entity=VEHICLE_KEY,
        start="trip_start",
        distance="distance_km",
        status="trip_status",
        measures=["fuel_l", "energy_kwh"],
        odometer="odometer_end_km",
    )


def vehicle_dimension(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The gold vehicle dimension built from the day-granular vehicle history.

    One row per version with a non-NULL code: its version surrogate key, the business code, plate, segment, fuel type, brand, validity and a boolean
    current flag, as the fleet checks read it.  The key is made from the exact code and the load that
    brought the version, as two versions may start on the same day.
    """
    history = vehicle_history_job(spark, folder, **options)
    versions = history.where(F.col(VEHICLE_KEY).isNotNull())
    return versions.select(
        F.xxhash64(VEHICLE_KEY, LOAD_TS).alias("suk_vehicle_key"),
        F.col(VEHICLE_KEY).alias("buk_vehicle_code"),
        "license_plate",
        F.col("segment_code").alias("buk_segment_key"),
        "fuel_type",
        "brand",
        VALID_FROM,
        VALID_TO,
        (F.col(IS_CURRENT) == 1).alias("meta_is_current"),
    )
