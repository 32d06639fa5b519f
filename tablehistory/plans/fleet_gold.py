"""Gold tables of the fleet lakehouse and reports on its loads, each a function of ``(spark, folder)``.

They build on the silver jobs in ``fleet``.  Feeds are aggregated per vehicle and day, or per key and
load, before anything is joined, so a vehicle with a large share of all rows costs no more than others.
"""

from __future__ import annotations

import logging
import time
import uuid
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.functions.columns import IS_CURRENT, LOAD_TS, VALID_FROM, VALID_TO, business_columns, open_end, ts_literal
from tablehistory.operators.latest import scd1_upsert
from tablehistory.operators.loads import DIGEST, key_conflicts, told_apart, with_row_digest
from tablehistory.plans import fleet
from tablehistory.sources import schemas
from tablehistory.sources.catalog import database_folder, name_table, save_table
from tablehistory.sources.tables import describe_table, fresh_folder, publish, published_mark, read_published

log = logging.getLogger(__name__)

UNKNOWN_VEHICLE = -1
USUAL_LOADS = 7  # earlier loads that a load's volume is compared with
ALERT_DEVIATIONS = 3
VERSION_DAYS_PER_TASK = 500_000
#: Types of at most eight bytes, of which no two values have the same 64-bit hash.
HASHED_ONE_TO_ONE = (T.IntegralType, T.FloatType, T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def published_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table under a new folder, with its descriptions, and return it as written."""
    root = f"{fresh_folder(spark, name)}/{name}"
    publish(spark, df, root, "built")
    written = read_published(spark, root)
    describe_table(spark, root, name, schemas.TABLE_DESCRIPTIONS[name], written.schema)
    return written


def loaded_until(feed: DataFrame, until) -> DataFrame:
    return feed if until is None else feed.where(F.col(LOAD_TS) <= ts_literal(until))


def driven_trips(spark: SparkSession, folder: str, until=None) -> DataFrame:
    """The latest state of each trip that was not cancelled, with its ``day`` and the ``km`` that count."""
    latest = scd1_upsert(None, loaded_until(fleet.trip_feed(spark, folder), until), fleet.TRIP_KEY, time_column=LOAD_TS)
    km = F.when(F.col("distance_km") > 0, F.col("distance_km")).otherwise(0.0)
    return latest.where(~F.col("trip_status").eqNullSafe("cancelled")).withColumns({"day": F.to_date("trip_start"), "km": km})


def vehicle_days(spark: SparkSession, folder: str, vehicles: DataFrame, until=None) -> DataFrame:
    """The gold daily fact for a vehicle dimension: a row per vehicle version and day, idle days included.

    Days are those with a trip or a vehicle load.  Trips of vehicles without a version that day are
    summed under the key -1.
    """
    trips = driven_trips(spark, folder, until).select(
        fleet.VEHICLE_KEY, "day", "fuel_l", "energy_kwh", "km", "odometer_end_km", F.lit(1).alias("trips")
    )
    seen = loaded_until(fleet.vehicle_feed(spark, folder), until).select(fleet.VEHICLE_KEY, F.to_date(LOAD_TS).alias("day"))
    usage = trips.unionByName(seen, allowMissingColumns=True).groupBy(fleet.VEHICLE_KEY, "day").agg(
        *[F.sum(c).alias(c) for c in ("fuel_l", "energy_kwh", "km", "trips")], F.max("odometer_end_km").alias("odometer")
    )
    path = f"{fresh_folder(spark, 'vehicle_usage')}/usage"
    usage.write.parquet(path)
    usage = spark.read.parquet(path).withColumn("seen", F.lit(1))

    first, last = usage.agg(F.min("day"), F.max("day")).first()
    start = F.greatest(F.to_date(VALID_FROM), F.lit(first).cast("date"))
    end = F.least(F.to_date(VALID_TO), F.lit(last).cast("date"))
    # A small file of vehicles becomes many rows, one for each day, so they are dealt to several tasks first.
    version_days = vehicles.where(start <= end).agg(F.sum(F.date_diff(end, start) + 1)).first()[0] or 0
    valid = (
        vehicles.where(start <= end)
        .repartition(1 + version_days // VERSION_DAYS_PER_TASK, "suk_vehicle_key")
        .select(
            F.col("buk_vehicle_code").alias(fleet.VEHICLE_KEY),
            F.struct(VALID_FROM, "suk_vehicle_key").alias("version"),
            F.explode(F.sequence(start, end)).alias("day"),
        )
        .join(F.broadcast(usage.select("day").distinct()), "day")
    )
    so_far = Window.partitionBy(fleet.VEHICLE_KEY).orderBy("day")
    days = (
        usage.unionByName(valid, allowMissingColumns=True)
        .groupBy(fleet.VEHICLE_KEY, "day")
        .agg(F.max("version").alias("version"), *[F.max(c).alias(c) for c in ("fuel_l", "energy_kwh", "km", "trips", "odometer", "seen")])
        .withColumn("odometer", F.max("odometer").over(so_far))
    )
    known = days.where("version is not null").select(
        F.col("version.suk_vehicle_key").alias("suk_vehicle_key"),
        F.col("day").alias("snapshot_date"),
        F.col("fuel_l").alias("nm_fuel_l"),
        F.col("energy_kwh").alias("nm_energy_kwh"),
        F.coalesce("km", F.lit(0.0)).alias("nm_actual_km"),
        F.col("odometer").alias("nm_odometer_km"),
        F.coalesce("seen", F.lit(0)).alias("flg_is_active_vehicle"),
    )
    unknown = days.where("version is null and trips > 0").groupBy(F.col("day").alias("snapshot_date")).agg(
        F.lit(UNKNOWN_VEHICLE).cast("bigint").alias("suk_vehicle_key"),
        F.sum("fuel_l").alias("nm_fuel_l"),
        F.sum("energy_kwh").alias("nm_energy_kwh"),
        F.sum("km").alias("nm_actual_km"),
        F.lit(None).cast("bigint").alias("nm_odometer_km"),
        F.lit(1).alias("flg_is_active_vehicle"),
    )
    return known.unionByName(unknown)


def vehicle_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return published_table(spark, vehicle_days(spark, folder, fleet.table(spark, folder, "dim_vehicle")), "gold_vehicle_day")


def contract_versions(spark: SparkSession, folder: str, vehicles: DataFrame, **options) -> DataFrame:
    """The gold contract dimension for a vehicle dimension: every contract version, pointing at the vehicle version valid at its end.

    ``suk_contract_key`` hashes the exact code and start, so it stays the same when later loads arrive.
    """
    versions = vehicles.groupBy("buk_vehicle_code").agg(
        F.collect_list(F.struct(VALID_FROM, "suk_vehicle_key", VALID_TO)).alias("versions")
    )
    history = fleet.contract_history_job(spark, folder, **options)
    day = F.to_date(history[VALID_TO])
    fits = F.filter("versions", lambda v: (F.to_date(v[VALID_FROM]) <= day) & (day <= F.to_date(v[VALID_TO])))
    return history.join(versions, history[fleet.VEHICLE_KEY] == F.col("buk_vehicle_code"), "left").select(
        F.xxhash64(fleet.CONTRACT_KEY, VALID_FROM).alias("suk_contract_key"),
        F.col(fleet.CONTRACT_KEY).alias("buk_contract_code"),
        F.coalesce(F.array_max(fits)["suk_vehicle_key"], F.lit(UNKNOWN_VEHICLE)).alias("suk_vehicle_key"),
        "contract_type", "contract_status", "contract_start_date", "contract_end_date", "km_limit", VALID_FROM, VALID_TO,
        (F.col(IS_CURRENT) == 1).alias(IS_CURRENT),
    )


def fleet_contract_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return published_table(spark, contract_versions(spark, folder, fleet.table(spark, folder, "dim_vehicle")), "gold_fleet_contract")


def contract_mileage(spark: SparkSession, folder: str) -> DataFrame:
    """Distance driven under each gold contract, compared with its limit; contracts without trips too."""
    days = driven_trips(spark, folder).groupBy(fleet.VEHICLE_KEY, "day").agg(F.count("*").alias("trips"), F.sum("km").alias("km"))
    driven = days.groupBy(F.col(fleet.VEHICLE_KEY).alias("driven_by")).agg(F.collect_list(F.struct("day", "trips", "km")).alias("days"))
    contracts = fleet.contract_gold_job(spark, folder)
    start, end = F.col("contract_start_date"), F.col("contract_end_date")
    covered = F.filter("days", lambda d: (start <= d["day"]) & (end.isNull() | (d["day"] <= end)))
    rows = (
        contracts.join(driven, F.col(fleet.VEHICLE_KEY) == F.col("driven_by"), "left")
        .withColumn("covered", F.coalesce(covered, F.array().cast("array<struct<day:date,trips:bigint,km:double>>")))
        .select(
            fleet.CONTRACT_KEY, fleet.VEHICLE_KEY, "km_limit",
            F.aggregate("covered", F.lit(0).cast("bigint"), lambda total, d: total + d["trips"]).alias("trips"),
            F.aggregate("covered", F.lit(0.0), lambda total, d: total + d["km"]).alias("driven_km"),
        )
    )
    share = F.when(F.col("km_limit") != 0, F.col("driven_km") / F.col("km_limit"))
    rows = rows.withColumns({"limit_share": share, "over_limit": F.col("driven_km") > F.col("km_limit")})
    return published_table(spark, rows, "gold_contract_mileage")


def vehicle_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What happened to each vehicle and when: created, changed (and in which columns) or deleted."""
    history = fleet.vehicle_history_soft_delete_job(spark, folder).where(F.col(fleet.VEHICLE_KEY).isNotNull())
    by_time = Window.partitionBy(fleet.VEHICLE_KEY).orderBy(VALID_FROM)
    columns = sorted(business_columns(history.columns))
    before = history.withColumn("before", F.lag(F.struct(*columns)).over(by_time))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in columns]))
    is_first = F.col("before").isNull()
    nothing = F.array().cast("array<string>")
    began = F.struct(
        F.col(VALID_FROM).alias("event_ts"),
        F.when(is_first, "created").otherwise("changed").alias("event"),
        F.when(is_first, nothing).otherwise(differing).alias("changed_columns"),
    )
    ended = F.struct(F.col("meta_exec_date").alias("event_ts"), F.lit("deleted").alias("event"), nothing.alias("changed_columns"))
    deleted = (F.col(IS_CURRENT) == 1) & (F.col(VALID_TO) < open_end())
    events = F.when(deleted, F.array(began, ended)).otherwise(F.array(began))
    return before.select(fleet.VEHICLE_KEY, F.inline(events))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and key, how many different rows the silver jobs refused, with the job that refused them."""
    vehicles, contracts = fleet.vehicle_feed(spark, folder), fleet.contract_changes(spark, folder)
    refusing = [
        (vehicles, [fleet.VEHICLE_KEY], ["vehicle_history_job", "vehicle_history_soft_delete_job", "vehicle_latest_job"]),
        (contracts, [fleet.CONTRACT_KEY], ["contract_history_job"]),
        (contracts, [fleet.CONTRACT_KEY, fleet.VEHICLE_KEY], ["contract_latest_job"]),
        (fleet.trip_feed(spark, folder), [fleet.TRIP_KEY], ["trip_latest_job"]),
    ]
    parts = [
        key_conflicts(feed, keys, LOAD_TS)
        .select(LOAD_TS, F.array(*[F.col(k).cast("string") for k in keys]).alias("record_key"), F.col("rows_in_load").alias("refused_rows"))
        .distinct()
        .select(F.explode(F.array(*map(F.lit, jobs))).alias("job"), F.col(LOAD_TS).alias("load_ts"), "record_key", "refused_rows")
        for feed, keys, jobs in refusing
    ]
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first


def load_profile(bronze: DataFrame, feed: str, key: str) -> DataFrame:
    """One row per load of a feed: volume, repeated rows, keys, NULLs, and whether the volume is unusual.

    Copies of a row are counted first, then the rows of a key, then the keys of a load.
    """
    nulls = [f"null_{i}" for i in range(len(bronze.columns))]
    counted = with_row_digest(bronze).groupBy(F.col(LOAD_TS).alias("load_ts"), F.col(key).alias("key"), *DIGEST).agg(
        F.count("*").alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(bronze.columns, nulls)]
    )
    sums = [F.sum(c).alias(c) for c in ("row_count", *nulls)]
    by_key = counted.groupBy("load_ts", "key").agg(F.count("*").alias("different"), *sums)
    loads = by_key.groupBy("load_ts").agg(F.sum("different").alias("different"), F.count("key").alias("key_count"), *sums)
    by_time = Window.partitionBy(F.lit(feed)).orderBy("load_ts")  # as many rows as there are loads
    earlier = by_time.rowsBetween(-USUAL_LOADS, -1)
    enough = F.count("*").over(earlier) == USUAL_LOADS
    previous = F.lag("load_ts").over(by_time)
    second = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t).cast("double")
    hours = F.date_diff("load_ts", previous) * 24 + (second(F.col("load_ts")) - second(previous)) / 3600
    unusual = F.abs(F.col("row_count") - F.col("usual_rows")) > ALERT_DEVIATIONS * F.col("usual_deviation")
    return loads.select(
        F.lit(feed).alias("feed"), "load_ts", "row_count",
        (F.col("row_count") - F.col("different")).alias("repeated_rows"),
        "key_count",
        F.create_map(*[x for c, n in zip(bronze.columns, nulls) for x in (F.lit(c), F.col(n))]).alias("null_counts"),
        hours.alias("hours_since_previous"),
        F.when(enough, F.avg("row_count").over(earlier)).alias("usual_rows"),
        F.when(enough, F.stddev_samp("row_count").over(earlier)).alias("usual_deviation"),
    ).withColumn("volume_alert", unusual)


def bronze_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every load of the three feeds and log a warning for each of unusual volume."""
    profile = (
        load_profile(fleet.vehicle_feed(spark, folder), "vehicle_feed", fleet.VEHICLE_KEY)
        .unionByName(load_profile(fleet.contract_feed(spark, folder), "contract_feed", fleet.CONTRACT_KEY))
        .unionByName(load_profile(fleet.trip_feed(spark, folder), "trip_feed", fleet.TRIP_KEY))
    )
    written = published_table(spark, profile, "load_profile")
    for row in written.where("volume_alert").select("feed", "load_ts", "row_count", "usual_rows").toLocalIterator():
        log.warning("%s: load %s has %d rows, usually %.0f", *row)
    return written


#: The feed that each kept table is loaded from.
FEED_OF = {name: fleet.vehicle_feed for name in fleet.FLEET_MODELS if "vehicle" in name} | {
    name: fleet.contract_feed for name in fleet.FLEET_MODELS if "contract" in name
} | {name: fleet.trip_feed for name in fleet.FLEET_MODELS if "trip" in name}


@contextmanager
def recorded_run(spark: SparkSession, database: str, run_id: str, stage: str, model: str):
    """Append a record of the work inside to the database's ``run_log``; an error is recorded and raised."""
    started, status, message = time.time(), "success", None
    try:
        yield
    except Exception as err:
        status, message = "error", f"{type(err).__name__}: {err}"
        log.error("%s failed: %s", model, err)
        raise
    finally:
        now = datetime.now()
        record = (run_id, stage, model, status, message, now.date(), round(now.timestamp() - started, 3), now)
        save_table(spark.createDataFrame([record], schemas.RUN_LOG), database, "run_log", schemas.TABLE_DESCRIPTIONS["run_log"], append=True)


def refresh_fleet(spark: SparkSession, folder: str, database: str, until=None) -> DataFrame:
    """Bring every silver table and then the gold contract table of a catalog database up to date.

    Each table goes on after the newest load it has applied, and is read and written by name.  A record per
    table is appended to the database's ``run_log``; the first failure is logged there and raised, and the next
    call continues from it.  Returns a row per table: stage, model, status, loads_applied, table_rows.
    """
    run_id = uuid.uuid4().hex[:18]
    report = []
    for name, job in fleet.FLEET_MODELS.items():
        stage, model = name.split("_")[0], job.__name__
        loads = FEED_OF[name](spark, folder).select(LOAD_TS).distinct()
        _, mark = published_mark(spark, f"{database_folder(spark, database)}/{name}")
        for limit, after in ((mark, True), (until, False)):
            if limit is not None:
                loads = loads.where(F.col(LOAD_TS) > ts_literal(limit) if after else F.col(LOAD_TS) <= ts_literal(limit))
        with recorded_run(spark, database, run_id, stage, model):
            pending = loads.count()
            report.append((stage, model, "success", pending, job(spark, folder, database=database, until=until).count()))
    return spark.createDataFrame(report, "stage string, model string, status string, loads_applied bigint, table_rows bigint")


def column_counts(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and different values, from one aggregate over digests of the values.

    Every different value is shuffled, so it is kept small: its column's number and a 64-bit hash, NULL for a NULL.
    Types of which two values can have the same hash get 32 more bits from another one.
    """
    def entry(number, f):
        value = df[f"`{f.name}`"]
        parts = told_apart(value, f.dataType)
        more = F.lit(0) if isinstance(f.dataType, HASHED_ONE_TO_ONE) else F.hash(*parts)
        return F.struct(F.lit(number).alias("number"), F.when(value.isNotNull(), F.xxhash64(*parts)).alias("digest"), more.alias("more"))

    entries = F.array(*[entry(number, f) for number, f in enumerate(df.schema.fields)])
    values = df.select(F.inline(entries)).groupBy("number", "digest", "more").count()
    missing = F.col("digest").isNull()
    counts = values.groupBy("number").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(missing, F.col("count")).otherwise(0)).alias("null_count"),
        F.count_if(~missing).alias("distinct_count"),
    )
    return counts.select(F.array(*map(F.lit, df.columns))[F.col("number")].alias("column_name"), "row_count", "null_count", "distinct_count")


def data_dictionary(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Types, descriptions and counts of tables as the catalog has them, written as the table ``data_dictionary``."""
    found = None
    for name in tables:
        df = spark.table(f"{database}.{name}")
        about = spark.catalog.getTable(f"{database}.{name}").description
        notes = {c.name: (i, c.dataType, c.description) for i, c in enumerate(spark.catalog.listColumns(f"{database}.{name}"))}
        columns = spark.createDataFrame([(name, c, t, about, d) for c, (_, t, d) in notes.items()],
                                        "table_name string, column_name string, data_type string, table_description string, column_description string")
        counts = columns.join(column_counts(df), "column_name", "left").fillna(0, ["row_count", "null_count", "distinct_count"])
        found = counts if found is None else found.unionByName(counts)
    order = ["table_name", "column_name", "data_type", "table_description", "column_description", "row_count", "null_count", "distinct_count"]
    return save_table(found.select(*order), database, "data_dictionary", schemas.TABLE_DESCRIPTIONS["data_dictionary"])


def fleet_dictionary(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish every fleet table under the name of its job, and describe what a new session finds in the catalog."""
    database = database or fleet.new_database(spark, "dictionary")
    refresh_fleet(spark, folder, database)
    for table, job in fleet.FLEET_MODELS.items():
        name_table(spark, database, table, job.__name__)
    data_dictionary(spark.newSession(), database, [job.__name__ for job in fleet.FLEET_MODELS.values()])
    return spark.table(f"{database}.data_dictionary")
