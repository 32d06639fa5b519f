"""Profiles of bronze loads and look-ups over history tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehistory.functions.columns import IS_CURRENT, ROW_HASH, VALID_FROM, VALID_TO, changed, date_literal, open_end
from tablehistory.operators.loads import CONFLICT, LOAD, ROW, SEQ, prepare_loads


def batch_change_summary(
    bronze: DataFrame,
    keys: Sequence[str] | str,
    *,
    time_column: str,
    hash_column: str = ROW_HASH,
) -> DataFrame:
    """Per load, how its keys compare with the previous load.

    Counts ``new``, ``changed`` and ``unchanged`` keys (both hashes present and different counts as
    changed), ``missing`` keys of the previous load, ``conflicts`` (keys with several different
    rows in this load or the previous one) and ``null_keys`` (distinct rows with a NULL key).
    Each key's row in a load is paired with its row in the calendar's previous load by one
    equi-join on ``(key, load number)``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    loads = prepare_loads(bronze, keys, time_column)
    cal = loads.calendar.select(LOAD, SEQ)
    ev = loads.events.join(cal, LOAD, "inner").select(
        *keys, SEQ, CONFLICT, F.col(f"{ROW}.{hash_column}").alias("_hash")
    )
    cur = ev.select(*keys, F.col(SEQ).alias("_s"), F.col(CONFLICT).alias("_c"), F.col("_hash").alias("_h"))
    prev = ev.select(
        *keys, (F.col(SEQ) + 1).alias("_s"), F.col(CONFLICT).alias("_pc"), F.col("_hash").alias("_ph")
    )
    paired = cur.join(prev, keys + ["_s"], "full_outer")
    in_l = F.col("_c").isNotNull()
    in_p = F.col("_pc").isNotNull()
    conflict = in_l & (F.col("_c") | F.coalesce(F.col("_pc"), F.lit(False)))
    classified = paired.select(
        "_s",
        F.when(conflict, "conflicts")
        .when(in_l & ~in_p, "new")
        .when(in_l & changed(F.col("_ph"), F.col("_h")), "changed")
        .when(in_l, "unchanged")
        .otherwise("missing")
        .alias("_kind"),
    )
    counts = classified.groupBy("_s").agg(
        *[F.count_if(F.col("_kind") == k).alias(k) for k in ("new", "changed", "unchanged", "missing", "conflicts")]
    )
    nulls = loads.null_rows.groupBy(LOAD).agg(F.count(F.lit(1)).alias("null_keys"))
    out = (
        cal.join(counts, F.col(SEQ) == F.col("_s"), "left")
        .join(nulls, LOAD, "left")
    )
    return out.select(
        F.col(LOAD).alias("load_ts"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("new", "changed", "unchanged", "missing", "conflicts", "null_keys")],
    )


def state_as_of(history: DataFrame, keys: Sequence[str] | str, as_of: str | _dt.date) -> DataFrame:
    """Each key's version valid on ``as_of``, comparing the validity bounds as dates.

    Day-granular intervals end at the previous midnight, so dates, not times, are compared.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    day = date_literal(as_of)
    cond = (F.to_date(VALID_FROM) <= day) & (day <= F.to_date(VALID_TO))
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return history.where(cond)


def live_rows(history: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of a soft-delete history that are live: flag 1 and still open."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = (F.col(IS_CURRENT) == 1) & (F.col(VALID_TO) == open_end())
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return history.where(cond)


def daily_usage(
    trips: DataFrame,
    *,
    entity: str,
    start: str,
    distance: str,
    status: str,
    measures: Sequence[str] = (),
    odometer: str | None = None,
    excluded_status: Sequence[str] = ("cancelled",),
) -> DataFrame:
    """Per entity and day of ``start``: trips, distance and summed measures.

    Trips whose status is in ``excluded_status`` are left out.  Negative distances are not added
    and are counted in ``negative_distance_trips`` instead.  Every figure is a partial aggregate,
    so an entity with a large share of all trips (a pool vehicle) is combined map-side before
    the shuffle.
    """
    kept = trips.where(~F.col(status).isin(list(excluded_status)) & F.col(start).isNotNull())
    good = F.col(distance) >= 0
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(F.when(good, F.col(distance))), F.lit(0.0)).alias("km"),
        *[F.sum(F.col(m)).alias(m) for m in measures],
        F.count_if(F.col(status) == F.lit("in_progress")).alias("in_progress_trips"),
        F.count_if(~good).alias("negative_distance_trips"),
    ]
    if odometer:
        aggs.append(F.max(F.col(odometer)).alias("max_odometer_km"))
    return kept.groupBy(F.col(entity), F.to_date(start).alias("usage_date")).agg(*aggs)
