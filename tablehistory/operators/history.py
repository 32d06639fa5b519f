"""Slowly changing dimension type 2: one version per change, with validity intervals.

``scd2_merge`` applies one or many loads to a history table in a single pass.  The target's
superseded rows and NULL-key rows pass through untouched (no shuffle); only its current rows
are lined up with the pending loads per key, so the work grows with the batch and the live part
of the target, not with the whole history.

Validity modes (``t`` is the load time, ``day(t)`` its midnight):

==============  ====================  ==========================
mode            a version starts at   its predecessor ends at
==============  ====================  ==========================
``"day"``       ``day(t)``            ``day(t)`` minus one day
``"millis"``    ``t``                 ``t`` minus one millisecond
``"half_open"`` ``t``                 ``t`` (calendar-day loads)
==============  ====================  ==========================

With ``"day"`` two changes on one day give a version that ends before it starts; use
``"millis"`` where a key may change more than once a day.  Intervals under ``"day"`` end at the
previous midnight, so look-ups should compare dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehistory.functions.columns import (
    EXEC_DATE,
    IS_CURRENT,
    ROW_HASH,
    VALID_FROM,
    VALID_TO,
    any_null,
    midnight,
    minus_days,
    minus_millis,
    open_end,
)
from tablehistory.functions.keys import version_key
from tablehistory.operators.loads import NOW, ROW, Loads, prepare_loads
from tablehistory.operators.versions import (
    NEXT_NOW,
    NEXT_T,
    ORD,
    SEED,
    TROW,
    accepted_versions,
    seed_rows,
    split_touched,
)

MODES = ("day", "millis", "half_open")


def valid_from_of(t: Column, mode: str) -> Column:
    return midnight(t) if mode == "day" else t


def close_at(t: Column, mode: str) -> Column:
    if mode == "day":
        return minus_days(midnight(t), 1)
    if mode == "millis":
        return minus_millis(t, 1)
    if mode == "half_open":
        return t
    raise ValueError(f"unknown validity mode {mode!r}; expected one of {MODES}")


def history_columns(bronze_columns: Sequence[str], surrogate_key: str | None, add_exec_date: bool) -> list[str]:
    cols = ([surrogate_key] if surrogate_key else []) + list(bronze_columns)
    if add_exec_date:
        cols.append(EXEC_DATE)
    return cols + [VALID_FROM, VALID_TO, IS_CURRENT]


STAMP_TYPES = {
    EXEC_DATE: "timestamp_ntz",
    VALID_FROM: "timestamp_ntz",
    VALID_TO: "timestamp_ntz",
    IS_CURRENT: "int",
}


def empty_target(bronze: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """A target with no rows and the given columns, typed like ``bronze`` plus the stamps."""
    types = {**STAMP_TYPES, **(types or {})}
    return bronze.limit(0).select(
        *[F.col(c) if c in bronze.columns else F.lit(None).cast(types.get(c, "bigint")).alias(c) for c in columns]
    )


def scd2_merge(
    target: DataFrame | None,
    bronze: DataFrame,
    keys: Sequence[str] | str,
    *,
    time_column: str,
    mode: str = "day",
    now=None,
    by_day: bool | None = None,
    hash_column: str = ROW_HASH,
    surrogate_key: str | None = None,
    add_exec_date: bool = True,
) -> DataFrame:
    """Fold every load of ``bronze`` into the history ``target``, oldest first, in one pass.

    ``bronze`` holds one or more loads told apart by ``time_column`` (by its calendar day when
    ``by_day``, the default for ``"half_open"``).  ``now`` is the processing time written to
    ``meta_exec_date``; None means each load's own time.  ``target=None`` is an empty target.
    Keys match exactly; rows with a NULL key part never match and are inserted by every load.
    Exact repeats count once; a key with several different rows in one load is left as it is
    by that load.  ``surrogate_key`` names an optional version key column.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if mode not in MODES:
        raise ValueError(f"unknown validity mode {mode!r}; expected one of {MODES}")
    if by_day is None:
        by_day = mode == "half_open"
    if surrogate_key and mode == "half_open":
        raise ValueError("the half-open history has no surrogate key")
    loads = prepare_loads(bronze, keys, time_column, by_day=by_day, now=now)
    out_cols = history_columns(loads.columns, surrogate_key, add_exec_date)

    if target is None:
        target = empty_target(bronze, out_cols)
    missing = [c for c in out_cols if c not in target.columns]
    if missing:
        raise ValueError(f"target lacks columns {missing}")
    target = target.select(*out_cols)
    live = (F.col(IS_CURRENT) == 1) & ~any_null(keys)
    touched, untouched = split_touched(target.where(live), loads)
    seeds = seed_rows(touched, keys, hash_column)
    passthrough = target.where(~live).unionByName(untouched)

    versions = accepted_versions(loads, seeds, hash_column)
    has_next = F.col(NEXT_T).isNotNull()
    new_from = valid_from_of(F.col(ORD), mode)
    closed_to = close_at(F.col(NEXT_T), mode)

    def value(c: str) -> Column:
        if c == VALID_TO:
            fresh = F.when(has_next, closed_to).otherwise(open_end())
            kept = F.when(has_next, closed_to).otherwise(F.col(f"{TROW}.{c}"))
            return F.when(F.col(SEED), kept).otherwise(fresh)
        if c == IS_CURRENT:
            fresh = F.when(has_next, F.lit(0)).otherwise(F.lit(1))
            kept = F.when(has_next, F.lit(0)).otherwise(F.col(f"{TROW}.{c}"))
            return F.when(F.col(SEED), kept).otherwise(fresh).cast("int")
        if c == VALID_FROM:
            return F.when(F.col(SEED), F.col(f"{TROW}.{c}")).otherwise(new_from)
        if c == EXEC_DATE:
            return F.when(F.col(SEED), F.col(f"{TROW}.{c}")).otherwise(F.col(NOW))
        if c == surrogate_key:
            return F.when(F.col(SEED), F.col(f"{TROW}.{c}")).otherwise(version_key(keys, new_from))
        return F.when(F.col(SEED), F.col(f"{TROW}.{c}")).otherwise(F.col(f"{ROW}.{c}"))

    merged = versions.select(*[value(c).alias(c) for c in out_cols])

    null_rows = loads.null_rows
    inserted_nulls = null_rows.select(
        *[
            (
                F.lit(1).cast("int")
                if c == IS_CURRENT
                else open_end()
                if c == VALID_TO
                else valid_from_of(F.col("_load"), mode)
                if c == VALID_FROM
                else F.col(NOW)
                if c == EXEC_DATE
                else version_key(keys, valid_from_of(F.col("_load"), mode))
                if c == surrogate_key
                else F.col(c)
            ).alias(c)
            for c in out_cols
        ]
    )
    return merged.unionByName(inserted_nulls).unionByName(passthrough)
