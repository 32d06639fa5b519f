"""Type 2 history from full snapshots, with soft deletes.

Every load is a complete snapshot, so a key missing from it has left.  A row is in one of three
states: *live* (flag 1, open), *deleted* (flag 1, ended) and *superseded* (flag 0, ended).

Per load ``t`` with processing time ``now``:

* a key with no flag-1 row is inserted, open from ``t``;
* a live row whose hash changed (both present and different) is superseded at ``t - 1 ms``
  and the load's row opens at ``t``;
* a live row whose key is absent, and whose ``meta_exec_date`` is before ``t``, is deleted: it
  ends at ``t - 1 ms`` (``"same_day"``) or ``t - 1 day`` (``"day_before"``), gets
  ``meta_exec_date = now`` and keeps flag 1.  The guard means a backfill whose processing time
  lies after the loads never deletes;
* a deleted key that returns stays deleted, unless ``reopen_deleted``: then the deleted row gets
  flag 0, keeping its end, and the load's row opens at ``t``.

A key with several different rows in one load is present but left as it is by that load, so it
is neither changed nor deleted there.  NULL keys never match and are inserted by every load.

All pending loads are applied in one pass.  Per key, the loads it appears in are lined up in
time order; a gap between two of them (or after the last one) is where it went missing.  The
load at which the delete lands is looked up in the load calendar, a table with one row per
load, so no key-by-load grid is ever built.  Deletes split a key's sequence into *segments*; a
segment with a usable row is one life of the key, with versions by change as in ``versions``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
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
    ts_literal,
)
from tablehistory.functions.keys import version_key
from tablehistory.operators.history import empty_target, history_columns
from tablehistory.operators.loads import CONFLICT, LOAD, NOW, ROW, SEQ, load_calendar, prepare_loads

DELETE_CLOSES = ("same_day", "day_before")


def first_load_after(values: DataFrame, value_column: str, calendar: DataFrame) -> DataFrame:
    """For each distinct value ``e``: ``_after``, the sequence number of the first load later than ``e``.

    NULL when no load is later.  The values are processing times already written to a target,
    one per past load at most, so the global ordering covers a calendar-sized set of rows.
    """
    marks = values.select(F.col(value_column).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    both = marks.select("_t", F.lit(0).alias("_is_load")).unionByName(
        calendar.select(F.col(LOAD).alias("_t"), F.lit(1).alias("_is_load"))
    )
    ordered = Window.orderBy(F.col("_t"), F.col("_is_load").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = both.select(
        "_t",
        "_is_load",
        F.sum("_is_load").over(ordered).alias("_upto"),
        F.sum("_is_load").over(everything).alias("_total"),
    )
    return counted.where(F.col("_is_load") == 0).select(
        F.col("_t").alias(value_column),
        F.when(F.col("_upto") < F.col("_total"), F.col("_upto") + 1).alias("_after"),
    )


def scd2_soft_delete(
    target: DataFrame | None,
    bronze: DataFrame,
    keys: Sequence[str] | str,
    *,
    time_column: str,
    now=None,
    truncate: bool = False,
    handle_deletes: bool = True,
    delete_close: str = "same_day",
    reopen_deleted: bool = False,
    hash_column: str = ROW_HASH,
    surrogate_key: str | None = None,
    conflicts_count_as_present: bool = True,
    all_loads: DataFrame | None = None,
) -> DataFrame:
    """Fold every snapshot in ``bronze`` into the history ``target``, oldest first, in one pass.

    ``truncate`` starts versions at midnight and closes changes at the previous midnight, as
    the day-granular history does; deletes always follow ``delete_close``.  ``now`` is the
    processing time (None: each load's own time).  ``target=None`` is an empty target.
    ``conflicts_count_as_present=False`` treats a key whose rows conflict in a snapshot as
    missing from it, so it can be deleted there.  Where ``bronze`` holds the rows of some keys only,
    ``all_loads`` is the table that has every load, so that a load without any of these keys counts too.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if delete_close not in DELETE_CLOSES:
        raise ValueError(f"unknown delete close strategy {delete_close!r}; expected one of {DELETE_CLOSES}")
    loads = prepare_loads(bronze, keys, time_column, now=now)
    out_cols = history_columns(loads.columns, surrogate_key, True)
    if target is None:
        target = empty_target(bronze, out_cols)
    target = target.select(*out_cols)
    flag1 = (F.col(IS_CURRENT) == 1) & ~any_null(keys)
    seeds_src = target.where(flag1)
    passthrough = target.where(~flag1)

    # One row per load.  As a local table it is computed once, and Spark plans each look-up below with its
    # true size; joined as a query of its own, it would put a scan of the feed into every one of them.
    calendar = loads.calendar if all_loads is None else load_calendar(all_loads, time_column, now=now)
    calendar = bronze.sparkSession.createDataFrame(calendar.toArrow(), calendar.schema)
    # Where a delete falls due at load s lands: the first load at or after s later than the live
    # row's processing time.  With now = each load's time that is s itself.
    if now is None:
        cal = calendar.select(SEQ, LOAD, NOW, F.col(SEQ).alias("_del_seq"))
    else:
        later = F.when(F.col(LOAD) > ts_literal(now), F.col(SEQ))
        onward = Window.orderBy(SEQ).rowsBetween(Window.currentRow, Window.unboundedFollowing)
        cal = calendar.select(SEQ, LOAD, NOW, F.min(later).over(onward).alias("_del_seq"))

    after = first_load_after(seeds_src, EXEC_DATE, calendar)
    seeds = seeds_src.join(after, EXEC_DATE, "left").select(
        *keys,
        F.lit(0).alias("_ord"),
        F.lit(True).alias("_seed"),
        F.lit(False).alias("_clean"),
        (F.col(VALID_TO) == open_end()).alias("_seed_live"),
        F.col("_after").alias("_seed_after"),
        F.col(hash_column).cast("string").alias("_hash"),
        F.struct(*[F.col(c) for c in out_cols]).alias("_trow"),
    )
    # Every look-up below joins this same calendar, computed once as a small local table.
    events = loads.events.drop(NOW).join(cal, LOAD, "inner").select(
        *keys,
        F.col(SEQ).alias("_ord"),
        F.lit(False).alias("_seed"),
        (~F.col(CONFLICT)).alias("_clean"),
        F.col(f"{ROW}.{hash_column}").cast("string").alias("_hash"),
        F.col(LOAD).alias("_t"),
        F.col(NOW).alias("_tnow"),
        ROW,
    )
    if not conflicts_count_as_present:
        events = events.where(F.col("_clean"))
    elements = events.unionByName(seeds, allowMissingColumns=True).withColumn(
        "_seed_live", F.coalesce("_seed_live", F.lit(False))
    )

    w = Window.partitionBy(*keys).orderBy("_ord")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    # A version candidate: a live seed, or a load's usable row.
    candidate = (F.col("_seed") & F.col("_seed_live")) | F.col("_clean")
    first_hash = F.first(F.when(candidate, F.struct("_hash")), ignorenulls=True).over(upto)["_hash"]
    prev_hash = F.last(F.when(candidate, F.col("_hash")), ignorenulls=True).over(before)
    change0 = F.col("_clean") & first_hash.isNotNull() & F.col("_hash").isNotNull() & (F.col("_hash") != prev_hash)
    step = elements.select(
        "*",
        F.coalesce(F.max(F.col("_seed") & F.col("_seed_live")).over(whole), F.lit(False)).alias("_k_live"),
        F.coalesce(F.max(F.col("_seed") & ~F.col("_seed_live")).over(whole), F.lit(False)).alias("_k_dead"),
        F.max(F.when(F.col("_seed"), F.col("_seed_after"))).over(whole).alias("_k_after"),
        F.lead("_ord").over(w).alias("_next_ord"),
        candidate.alias("_cand"),
        change0.alias("_change0"),
    )
    if not reopen_deleted:
        # A key deleted before these loads is never loaded again.
        step = step.where(~F.col("_k_dead") | F.col("_seed"))
    step = step.select("*", F.sum(F.col("_change0").cast("int")).over(upto).alias("_changes0"))

    # The load right after each element, and where a delete due there would land.
    step = (
        step.join(cal, F.col("_ord") + 1 == F.col(SEQ), "left")
        .withColumnRenamed(SEQ, "_nseq")
        .withColumnRenamed("_del_seq", "_del_now")
        .drop(LOAD, NOW)
    )
    # While the target's own live row is still the key's version, its stored processing time
    # decides the guard: the delete lands at the first absent load later than that time.
    # Every other version was written by these loads, and lands where the calendar says.
    seed_still = F.col("_k_live") & (F.col("_changes0") == 0)
    k_seed = F.when(F.col("_nseq").isNotNull() & F.col("_k_after").isNotNull(), F.greatest(F.col("_nseq"), F.col("_k_after")))
    k_any = F.when(seed_still, k_seed).otherwise(F.col("_del_now"))

    def due(k: Column) -> Column:
        """A delete landing at load ``k`` happens before the key's next appearance."""
        return F.lit(handle_deletes) & k.isNotNull() & (F.col("_next_ord").isNull() | (k < F.col("_next_ord")))

    step = step.select("*", k_any.alias("_k_any"), due(k_any).alias("_due_any"), due(F.col("_del_now")).alias("_due_now"))
    # The first delete ends the first segment; after it the target's row is gone, so later
    # gaps use the calendar only.  A gap in a segment with no usable row deletes nothing, and
    # only splits segments, which is harmless.
    first_due = F.min(F.when(F.col("_due_any"), F.col("_ord"))).over(whole)
    boundary = (F.col("_ord") == first_due) | ((F.col("_ord") > first_due) & F.col("_due_now"))
    del_seq = F.when(F.col("_ord") == first_due, F.col("_k_any")).otherwise(F.col("_del_now"))
    step = step.select(
        "*",
        F.coalesce(boundary, F.lit(False)).alias("_boundary"),
        F.when(boundary, del_seq).alias("_del_at"),
    )
    step = step.select("*", F.coalesce(F.sum(F.col("_boundary").cast("int")).over(before), F.lit(0)).alias("_seg"))

    # Versions within each segment, exactly as in the history without deletes.
    ws = Window.partitionBy(*keys, "_seg").orderBy("_ord")
    s_upto = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    s_whole = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    s_first_hash = F.first(F.when(F.col("_cand"), F.struct("_hash")), ignorenulls=True).over(s_upto)["_hash"]
    s_prev_hash = F.last(F.when(F.col("_cand"), F.col("_hash")), ignorenulls=True).over(s_before)
    s_first = F.col("_cand") & (F.count(F.when(F.col("_cand"), True)).over(s_upto) == 1)
    accepted = s_first | (
        F.col("_cand") & s_first_hash.isNotNull() & F.col("_hash").isNotNull() & (F.col("_hash") != s_prev_hash)
    )
    step = step.select(
        "*",
        accepted.alias("_accepted"),
        F.max(F.col("_cand")).over(s_whole).alias("_seg_lives"),
        F.max(F.col("_del_at")).over(s_whole).alias("_seg_del"),
    )
    step = step.select(
        "*",
        F.min(F.when(F.col("_seg_lives"), F.col("_seg"))).over(whole).alias("_first_life"),
        F.max(F.when(F.col("_seg_lives"), F.col("_seg"))).over(whole).alias("_last_life"),
    )

    # One pass emits both the versions and the seeds that were already deleted.
    dead_seed = F.col("_seed") & ~F.col("_seed_live")
    kept_version = F.col("_accepted")
    if not reopen_deleted:
        kept_version = kept_version & (F.col("_seg") == F.col("_first_life"))
    versions = step.where(kept_version | dead_seed)
    versions = versions.select("*", F.lead(F.when(~dead_seed, F.col("_t"))).over(ws).alias("_next_t"))
    versions = (
        versions.join(cal, F.col("_seg_del") == F.col(SEQ), "left")
        .withColumnRenamed(LOAD, "_del_t")
        .withColumnRenamed(NOW, "_del_now_ts")
        .drop(SEQ, "_del_seq")
    )

    has_next = F.col("_next_t").isNotNull()
    deleted_here = ~has_next & F.col("_del_t").isNotNull()
    reopened_later = F.lit(reopen_deleted) & (F.col("_seg") < F.col("_last_life"))
    change_close = minus_days(midnight(F.col("_next_t")), 1) if truncate else minus_millis(F.col("_next_t"), 1)
    delete_end = (
        minus_days(F.col("_del_t"), 1) if delete_close == "day_before" else minus_millis(F.col("_del_t"), 1)
    )
    new_from = midnight(F.col("_t")) if truncate else F.col("_t")
    seed = F.col("_seed")

    def kept(c: str) -> Column:
        return F.col(f"_trow.{c}")

    reopened = F.lit(reopen_deleted) & F.col("_last_life").isNotNull()

    def value(c: str) -> Column:
        if c == IS_CURRENT:
            return F.when(dead_seed, F.when(reopened, F.lit(0)).otherwise(kept(c))).otherwise(live_value(c)).cast("int")
        return F.when(dead_seed, kept(c)).otherwise(live_value(c))

    def live_value(c: str) -> Column:
        if c == VALID_TO:
            return (
                F.when(has_next, change_close)
                .when(deleted_here, delete_end)
                .otherwise(F.when(seed, kept(c)).otherwise(open_end()))
            )
        if c == IS_CURRENT:
            return (
                F.when(has_next, F.lit(0))
                .when(deleted_here & reopened_later, F.lit(0))
                .otherwise(F.lit(1))
                .cast("int")
            )
        if c == EXEC_DATE:
            return F.when(deleted_here, F.col("_del_now_ts")).otherwise(F.when(seed, kept(c)).otherwise(F.col("_tnow")))
        if c == VALID_FROM:
            return F.when(seed, kept(c)).otherwise(new_from)
        if c == surrogate_key:
            return F.when(seed, kept(c)).otherwise(version_key(keys, new_from))
        return F.when(seed, kept(c)).otherwise(F.col(f"{ROW}.{c}"))

    merged = versions.select(*[value(c).alias(c) for c in out_cols])
    null_from = midnight(F.col(LOAD)) if truncate else F.col(LOAD)
    nulls = loads.null_rows.select(
        *[
            (
                F.lit(1).cast("int")
                if c == IS_CURRENT
                else open_end()
                if c == VALID_TO
                else null_from
                if c == VALID_FROM
                else F.col(NOW)
                if c == EXEC_DATE
                else version_key(keys, null_from)
                if c == surrogate_key
                else F.col(c)
            ).alias(c)
            for c in out_cols
        ]
    )
    return merged.unionByName(nulls).unionByName(passthrough)
