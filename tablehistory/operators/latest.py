"""Latest-state loads: type 1 upserts and the gold upsert with created / updated stamps.

Both keep one row per key.  A load inserts new keys and overwrites a key whose hash changed
(both hashes present and different); unchanged and absent keys keep every value.  Applied to
many loads at once, the surviving row of a key is the last accepted version of the change
sequence (see ``versions``), which is the *first* row of the last run of equal hashes, not the
last row seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehistory.functions.columns import (
    CREATED_AT,
    EXEC_DATE,
    LAST_MOVE,
    ROW_HASH,
    UPDATED_AT,
    any_null,
)
from tablehistory.functions.keys import business_key
from tablehistory.operators.history import empty_target
from tablehistory.operators.loads import NOW, ROW, prepare_loads
from tablehistory.operators.versions import (
    FIRST,
    NEXT_T,
    SEED,
    TROW,
    accepted_versions,
    seed_rows,
    split_touched,
)

LAST_MOVE_FLAG = "Y"


def _as_keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def scd1_upsert(
    target: DataFrame | None,
    bronze: DataFrame,
    keys: Sequence[str] | str,
    *,
    time_column: str,
    now=None,
    hash_column: str = ROW_HASH,
    surrogate_key: str | None = None,
    add_exec_date: bool = True,
    by_day: bool = False,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Fold every load of ``bronze`` into the latest-state ``target``, oldest first.

    A changed key gets all non-key columns from the load and ``meta_exec_date = now``; its
    ``surrogate_key`` (the business key of a composite key) is set at insert and never updated.
    Rows with a NULL key part never match and are inserted by every load.
    ``repeated``, the ``repeated_keys`` of this target and load, spares the rows of all other keys a shuffle;
    it pays where most keys of a load are new.
    """
    keys = _as_keys(keys)
    if surrogate_key and len(keys) < 2:
        raise ValueError("a business surrogate key needs a composite key")
    loads = prepare_loads(bronze, keys, time_column, by_day=by_day, now=now, repeated=repeated)
    out_cols = ([surrogate_key] if surrogate_key else []) + loads.columns + ([EXEC_DATE] if add_exec_date else [])
    if target is None:
        target = empty_target(bronze, out_cols, {surrogate_key: "bigint"} if surrogate_key else None)
    target = target.select(*out_cols)
    matchable = ~any_null(keys)
    touched, untouched = split_touched(target.where(matchable), loads)
    seeds = seed_rows(touched, keys, hash_column)
    passthrough = target.where(~matchable).unionByName(untouched)

    last = accepted_versions(loads, seeds, hash_column).where(F.col(NEXT_T).isNull())

    def value(c: str) -> Column:
        if c == EXEC_DATE:
            fresh = F.col(NOW)
        elif c == surrogate_key:
            fresh = business_key(keys)
        else:
            fresh = F.col(f"{ROW}.{c}")
        return F.when(F.col(SEED), F.col(f"{TROW}.{c}")).otherwise(fresh)

    merged = last.select(*[value(c).alias(c) for c in out_cols])
    unmatched = loads.null_rows if repeated is None else loads.null_rows.unionByName(loads.single_rows)
    inserted = unmatched.select(
        *[
            (F.col(NOW) if c == EXEC_DATE else business_key(keys) if c == surrogate_key else F.col(c)).alias(c)
            for c in out_cols
        ]
    )
    return merged.unionByName(inserted).unionByName(passthrough)


def last_moves(source: DataFrame, flag_column: str = LAST_MOVE) -> DataFrame:
    """Rows flagged exactly ``'Y'`` as a key's latest move, without the flag column."""
    return source.where(F.col(flag_column) == F.lit(LAST_MOVE_FLAG)).drop(flag_column)


def gold_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str] | str,
    *,
    time_column: str,
    now=None,
    by_day: bool = False,
    hash_column: str = ROW_HASH,
    flag_column: str | None = LAST_MOVE,
) -> DataFrame:
    """Upsert last-move rows into a gold table, oldest load first.

    Only rows whose ``flag_column`` is exactly ``'Y'`` are applied, and the flag column is
    dropped (pass ``flag_column=None`` when the source is already the last moves).  A new key
    gets ``meta_created_at = now`` and a NULL ``meta_updated_at``; a changed key gets every column
    overwritten and ``meta_updated_at = now``, keeping its creation time.  Nothing is deleted.
    Rows with a NULL key part never match and are inserted by every load.
    """
    keys = _as_keys(keys)
    if flag_column is not None:
        source = last_moves(source, flag_column)
    loads = prepare_loads(source, keys, time_column, by_day=by_day, now=now)
    out_cols = loads.columns + [CREATED_AT, UPDATED_AT]
    if target is None:
        target = empty_target(source, out_cols, {CREATED_AT: "timestamp_ntz", UPDATED_AT: "timestamp_ntz"})
    target = target.select(*out_cols)
    touched, untouched = split_touched(target.where(~any_null(keys)), loads)
    seeds = seed_rows(touched, keys, hash_column)
    passthrough = target.where(any_null(keys)).unionByName(untouched)

    versions = accepted_versions(loads, seeds, hash_column)
    w = Window.partitionBy(*keys).orderBy(F.col("_ord").asc_nulls_first())
    created = F.first(
        F.when(F.col(SEED), F.col(f"{TROW}.{CREATED_AT}")).otherwise(F.col(NOW))
    ).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stamped = versions.select("*", created.alias("_created")).where(F.col(NEXT_T).isNull())

    def value(c: str) -> Column:
        if c == CREATED_AT:
            return F.col("_created")
        if c == UPDATED_AT:
            return (
                F.when(F.col(SEED), F.col(f"{TROW}.{c}"))
                .when(F.col(FIRST), F.lit(None).cast("timestamp_ntz"))
                .otherwise(F.col(NOW))
            )
        return F.when(F.col(SEED), F.col(f"{TROW}.{c}")).otherwise(F.col(f"{ROW}.{c}"))

    merged = stamped.select(*[value(c).alias(c) for c in out_cols])
    unmatched = loads.null_rows.select(
        *loads.columns, F.col(NOW).alias(CREATED_AT), F.lit(None).cast("timestamp_ntz").alias(UPDATED_AT)
    )
    return merged.unionByName(passthrough).unionByName(unmatched)

