"""Reports across the fleet's tables: usage, drift between silver and source, restated days, and timelines.

Each is a function of ``(spark, folder)``, as in ``fleet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehistory.functions.columns import IS_CURRENT, LOAD_TS, ROW_HASH, VALID_FROM, VALID_TO, business_columns, open_end, ts_literal
from tablehistory.operators.checks import ACTIVE
from tablehistory.plans import fleet
from tablehistory.plans.fleet_gold import published_table
from tablehistory.sources.tables import fresh_folder

UNKNOWN, ALL = "unknown", "all"


def fleet_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles, activity, distance and fuel per vehicle class and segment, with a total per class and for the fleet.

    Facts are summed per vehicle version before they meet the dimension; those without a version or segment
    count as ``unknown``.
    """
    rated = F.col("nm_fuel_l").isNotNull() & (F.col("nm_actual_km") > 0)
    sums = ("active_days", "km", "fuel_l", "energy_kwh", "rated_fuel", "rated_km")
    usage = fleet.table(spark, folder, "fact_vehicle_daily_snapshot").distinct().groupBy("suk_vehicle_key").agg(
        F.count_if(F.col("flg_is_active_vehicle") == 1).alias("active_days"),
        F.sum("nm_actual_km").alias("km"),
        F.sum("nm_fuel_l").alias("fuel_l"),
        F.sum("nm_energy_kwh").alias("energy_kwh"),
        F.sum(F.when(rated, F.col("nm_fuel_l"))).alias("rated_fuel"),
        F.sum(F.when(rated, F.col("nm_actual_km"))).alias("rated_km"),
    )
    versions = fleet.table(spark, folder, "dim_vehicle").select("suk_vehicle_key", "buk_vehicle_code", "buk_segment_key")
    segments = fleet.table(spark, folder, "segment_seed").select("segment_code", "vehicle_class")
    groups = ["vehicle_class", "segment_code"]
    return (
        usage.join(versions, "suk_vehicle_key", "left")
        .join(segments, F.col("buk_segment_key") == F.col("segment_code"), "left")
        .fillna(UNKNOWN, groups)
        .rollup(*groups)
        .agg(F.count_distinct("buk_vehicle_code").alias("vehicles"), *[F.sum(c).alias(c) for c in sums])
        .fillna(ALL, groups)
        .select(*groups, "vehicles", *sums[:4], (100 * F.col("rated_fuel") / F.col("rated_km")).alias("fuel_per_100km"))
    )


def silver_drift(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Where the silver vehicle tables differ from the newest snapshot, and why.

    A vehicle is ``missing`` from a table, ``extra`` in it, or ``stale``: some column differs.  A load can leave such a
    difference because it deleted the vehicle earlier, refused its contradicting rows, or saw no changed hash.
    The snapshot is reduced to the least and greatest value of each column per vehicle, which are equal
    unless the vehicle has several different rows.
    """
    key, feed = fleet.VEHICLE_KEY, fleet.vehicle_feed(spark, folder)
    newest = feed.agg(F.max(LOAD_TS)).first()[0]
    columns = sorted(business_columns(feed.columns))
    held = [*columns, ROW_HASH]
    wrapped = lambda c, source="": F.struct(F.col(f"{source}{c}").alias(c))  # NULL counts as a value inside a struct
    least, most = (lambda c: F.col(f"least_{c}")), (lambda c: F.col(f"most_{c}"))
    snapshot = feed.where((F.col(LOAD_TS) == ts_literal(newest)) & F.col(key).isNotNull()).groupBy(F.col(key).alias("code")).agg(
        *[F.min(wrapped(c)).alias(f"least_{c}") for c in held], *[F.max(wrapped(c)).alias(f"most_{c}") for c in held]
    )

    jobs = (fleet.vehicle_history_job, fleet.vehicle_history_soft_delete_job, fleet.vehicle_latest_job)
    silver = None
    for job in jobs:
        table = job(spark, folder, **options).where(F.col(key).isNotNull())
        deleted = F.lit(False)
        if IS_CURRENT in table.columns:
            table, deleted = table.where(F.col(IS_CURRENT) == 1), F.col(VALID_TO) < open_end()
        rows = table.select(F.lit(job.__name__).alias("model"), F.col(key).alias("code"), F.struct(*held).alias("kept"), deleted.alias("deleted"))
        silver = rows if silver is None else silver.unionByName(rows)

    def any_of(conditions: list[Column]) -> Column:
        return F.exists(F.array(*conditions), lambda x: x)

    in_source = least(ROW_HASH).isNotNull()
    in_silver = F.col("kept").isNotNull() & ~F.col("deleted")
    refused = any_of([~least(c).eqNullSafe(most(c)) for c in held])
    differs = lambda c: ~least(c).eqNullSafe(wrapped(c, "kept.")) | ~most(c).eqNullSafe(wrapped(c, "kept."))
    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    new_hash, old_hash = least(ROW_HASH)[ROW_HASH], F.col("kept")[ROW_HASH]
    drift = (
        F.when(in_source & ~F.coalesce(in_silver, F.lit(False)), "missing")
        .when(~in_source & in_silver, "extra")
        .when(in_source & in_silver & (F.size(differing) > 0), "stale")
    )
    reason = (
        F.when(F.col("drift") == "extra", F.lit(None).cast("string"))
        .when((F.col("drift") == "missing") & F.col("deleted"), "deleted")
        .when(refused, "refused")
        .when(new_hash.isNull() | old_hash.isNull(), "no_hash")
        .when(new_hash == old_hash, "same_hash")
    )
    compared = snapshot.withColumn("model", F.explode(F.array(*[F.lit(j.__name__) for j in jobs]))).join(silver, ["model", "code"], "full")
    report = compared.withColumn("drift", drift).where(F.col("drift").isNotNull()).select(
        "model",
        F.col("code").alias(key),
        "drift",
        reason.alias("reason"),
        F.when(F.col("drift") == "stale", differing).otherwise(F.array().cast("array<string>")).alias("differing_columns"),
    )
    return published_table(spark, report, "silver_drift")


def usage_restatements(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Which days with published usage a later load changed: a row per load, vehicle and day, with both totals."""
    usage = fleet.vehicle_usage_job(spark, folder, **options)
    return usage.where("is_restated").select(
        F.col(LOAD_TS).alias("load_ts"), fleet.VEHICLE_KEY, "trip_day", "trips_before", "trips_after", "km_before", "km_after"
    )


def vehicle_contract_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's attributes, active contracts and monthly fee for every period in which none of them changes.

    A vehicle's versions and contracts are cut at all times when any of them starts or ends, put together per
    piece, and joined again where nothing changed.  These times are times of loads, so a vehicle has no more pieces
    than there are loads.
    """
    key = fleet.VEHICLE_KEY
    vehicles = fleet.scd2_soft_delete_reopen(spark, folder).where(F.col(key).isNotNull())
    contracts = fleet.contract_history_job(spark, folder).where((F.col("contract_status") == ACTIVE) & F.col(key).isNotNull())
    end = F.when(F.col(VALID_TO) < open_end(), F.col(VALID_TO) + F.expr("INTERVAL 1 MILLISECOND")).alias("end")
    span = [key, F.col(VALID_FROM).alias("start"), end]
    spans = vehicles.select(*span, F.struct("license_plate", "segment_code", "fuel_type").alias("vehicle")).unionByName(
        contracts.select(*span, F.struct(fleet.CONTRACT_KEY, "monthly_fee").alias("contract")), allowMissingColumns=True
    )
    path = f"{fresh_folder(spark, 'timeline')}/spans"
    spans.write.parquet(path)
    spans = spark.read.parquet(path)

    times = spans.select(key, F.explode(F.array("start", "end")).alias("at")).where("at is not null")
    times = times.groupBy(key).agg(F.array_sort(F.collect_set("at")).alias("times"))
    piece = lambda at, i: F.struct(at.alias("period_from"), F.get("times", i + 1).alias("period_to"))
    inside = lambda p: (p["period_from"] >= F.col("start")) & (F.col("end").isNull() | (p["period_from"] < F.col("end")))
    pieces = (
        spans.join(times.select(key, F.transform("times", piece).alias("pieces")), key)
        .select(key, "vehicle", "contract", F.inline(F.filter("pieces", inside)))
        .groupBy(key, "period_from", "period_to")
        .agg(
            F.max("vehicle").alias("vehicle"),
            F.array_sort(F.collect_list(F.col("contract")[fleet.CONTRACT_KEY])).alias("contracts"),
            F.coalesce(F.sum(F.col("contract")["monthly_fee"]), F.lit(0)).cast("decimal(20,2)").alias("monthly_fee"),
        )
        .where("vehicle is not null")
    )
    by_time = Window.partitionBy(key).orderBy("period_from")
    shown = F.struct("vehicle", "contracts", "monthly_fee")
    goes_on = F.lag(shown).over(by_time).eqNullSafe(shown) & F.lag("period_to").over(by_time).eqNullSafe(F.col("period_from"))
    periods = (
        pieces.withColumn("is_new", F.when(goes_on, 0).otherwise(1))
        .withColumn("period", F.sum("is_new").over(by_time))
        .groupBy(key, "period")
        .agg(
            F.min("period_from").alias("period_from"),
            F.nullif(F.max(F.coalesce("period_to", open_end())), open_end()).alias("period_to"),
            F.first(shown).alias("shown"),
        )
    )
    timeline = periods.select(key, "period_from", "period_to", "shown.vehicle.*", "shown.contracts", "shown.monthly_fee")
    return published_table(spark, timeline, "gold_vehicle_timeline")
