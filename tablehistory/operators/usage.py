"""Daily usage kept up to date load by load, with what each load changed on days published before.

A version of a trip adds to its day from the load that brought it until the load that replaced it.  So the
history of trips gives a list of additions and removals, whose running sums are the totals after each load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehistory.functions.columns import IS_CURRENT, LOAD_TS, VALID_FROM, VALID_TO

DAY = "trip_day"


def usage_changes(history: DataFrame, entity: str) -> DataFrame:
    """What each load added to and took from a day: trips that are not cancelled, and distances above zero."""
    km = F.when(F.col("distance_km") > 0, F.col("distance_km")).otherwise(0.0)
    counted = history.where(~F.col("trip_status").eqNullSafe("cancelled")).withColumns({DAY: F.to_date("trip_start"), "km": km})
    added = counted.select(entity, DAY, F.col(VALID_FROM).alias(LOAD_TS), F.lit(1).alias("trips"), "km")
    replaced_at = F.col(VALID_TO) + F.expr("INTERVAL 1 MILLISECOND")
    taken = counted.where(F.col(IS_CURRENT) == 0).select(
        entity, DAY, replaced_at.alias(LOAD_TS), F.lit(-1).alias("trips"), (-F.col("km")).alias("km")
    )
    return added.unionByName(taken)


def running_usage(target: DataFrame | None, changes: DataFrame, entity: str) -> DataFrame:
    """Totals of each day before and after every load that changed it, going on from the newest row per day in ``target``.

    Changes are summed per load first, so a day has one row per load however many trips it has.
    """
    rows = changes.groupBy(entity, DAY, LOAD_TS).agg(F.sum("trips").alias("trips"), F.sum("km").alias("km"))
    if target is not None:
        earlier = F.struct("trips_before", "km_before", "is_restated").alias("earlier")
        kept = target.select(entity, DAY, LOAD_TS, F.col("trips_after").alias("trips"), F.col("km_after").alias("km"), earlier)
        rows = rows.unionByName(kept, allowMissingColumns=True)
    else:
        rows = rows.withColumn("earlier", F.lit(None).cast("struct<trips_before:bigint,km_before:double,is_restated:boolean>"))
    by_load = Window.partitionBy(entity, DAY).orderBy(LOAD_TS)
    totals = rows.withColumn("trips_after", F.sum("trips").over(by_load)).withColumn(
        "km_after", F.when(F.col("trips_after") > 0, F.sum("km").over(by_load)).otherwise(0.0)
    )
    before = lambda name, value, nothing: F.coalesce(F.col("earlier")[name], F.lag(value, 1, nothing).over(by_load))
    return totals.select(
        LOAD_TS,
        entity,
        DAY,
        before("trips_before", "trips_after", 0).alias("trips_before"),
        "trips_after",
        before("km_before", "km_after", 0.0).alias("km_before"),
        "km_after",
        F.coalesce(F.col("earlier")["is_restated"], F.row_number().over(by_load) > 1).alias("is_restated"),
        F.when(F.lead(LOAD_TS).over(by_load).isNull(), 1).otherwise(0).alias(IS_CURRENT),
    )
