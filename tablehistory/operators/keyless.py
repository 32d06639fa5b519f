"""Loads for tables without a business key: snapshots, appends and content-keyed history.

* ``snapshot_replace`` keeps every snapshot: each load retires all current rows and adds the
  whole load as current.  Retiring is a projection of the target, with no join or shuffle.
* ``append_batch`` stamps the rows and appends them; nothing is compared.
* ``scd2_content_keyed`` keeps a version per sighting of the same content, by calendar day.
* ``scd2_load_keyed`` keys each row on its content and its load stamps, so it behaves as an
  append unless a load is replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehistory.functions.columns import (
    CREATED_AT,
    EXEC_DATE,
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    business_columns,
    midnight,
    minus_days,
    open_end,
)
from tablehistory.functions.keys import content_key, load_key, timestamp_text
from tablehistory.operators.history import empty_target
from tablehistory.operators.loads import LOAD, NOW, load_id, now_column

TS = "timestamp_ntz"


def _stamped(bronze: DataFrame, time_column: str, now, by_day: bool = False) -> DataFrame:
    return bronze.where(F.col(time_column).isNotNull()).select(
        "*", load_id(time_column, by_day).alias(LOAD)
    ).select("*", now_column(now).alias(NOW))


def snapshot_replace(
    target: DataFrame | None,
    bronze: DataFrame,
    *,
    time_column: str,
    now=None,
    key_column: str = "content_key",
    key_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the loads of ``bronze`` as whole snapshots, oldest first.

    All target rows end with flag 0, and only the rows of the newest load are current; an empty
    ``bronze`` therefore retires everything.  Each added row gets ``meta_exec_date`` and
    ``meta_created_at`` set to ``now`` (None: its load's time) and ``key_column``, the content key
    of its business columns.
    """
    cols = list(bronze.columns)
    out_cols = cols + [EXEC_DATE, IS_CURRENT, CREATED_AT, key_column]
    if target is None:
        target = empty_target(bronze, out_cols, {CREATED_AT: TS, key_column: "bigint"})
    target = target.select(*out_cols)
    rows = _stamped(bronze, time_column, now)
    # A global aggregate has exactly one row, so it is safe to broadcast.
    newest = rows.agg(F.max(LOAD).alias("_newest"))
    flagged = rows.join(F.broadcast(newest), F.col(LOAD) == F.col("_newest"), "left")
    added = flagged.select(
        *cols,
        F.col(NOW).alias(EXEC_DATE),
        F.when(F.col("_newest").isNotNull(), 1).otherwise(0).cast("int").alias(IS_CURRENT),
        F.col(NOW).alias(CREATED_AT),
        content_key(bronze, key_columns).alias(key_column),
    )
    retired = target.withColumn(IS_CURRENT, F.lit(0).cast("int"))
    return retired.unionByName(added)


def append_batch(
    target: DataFrame | None,
    bronze: DataFrame,
    *,
    time_column: str,
    now=None,
    key_column: str | None = None,
) -> DataFrame:
    """Append every row of ``bronze`` with ``meta_exec_date = now`` and ``meta_is_current = 1``.

    ``key_column`` optionally adds the append key of each stamped row.  Repeats, late and
    re-sent rows are all kept.
    """
    cols = list(bronze.columns)
    out_cols = cols + [EXEC_DATE, IS_CURRENT] + ([key_column] if key_column else [])
    rows = _stamped(bronze, time_column, now).select(
        *cols, F.col(NOW).alias(EXEC_DATE), F.lit(1).cast("int").alias(IS_CURRENT)
    )
    if key_column:
        rows = rows.withColumn(key_column, load_key(cols, [EXEC_DATE, IS_CURRENT]))
    if target is None:
        return rows.select(*out_cols)
    return target.select(*out_cols).unionByName(rows.select(*out_cols))


def scd2_content_keyed(
    target: DataFrame | None,
    bronze: DataFrame,
    *,
    time_column: str,
    now=None,
    key_column: str = "content_key",
    content: Sequence[str] | None = None,
) -> DataFrame:
    """History without a key, by calendar day ``d``: a version per sighting of the same content.

    Content is the business columns (or ``content``), NULLs being ordinary values.  Each
    current row whose content appears on ``d`` is closed once at ``d`` with flag 0, and every row
    of ``d``, repeats included, is inserted open from ``d`` with ``meta_exec_date = now`` (None:
    ``d``).  Content that changes or disappears stays current.

    Copies are counted before the shuffle, so each content's window holds one row per distinct
    row and day; the copies are restored afterwards.
    """
    cols = list(bronze.columns)
    content = list(content) if content is not None else business_columns(cols)
    out_cols = cols + [key_column, EXEC_DATE, VALID_FROM, VALID_TO, IS_CURRENT]
    if target is None:
        target = empty_target(bronze, out_cols, {key_column: "bigint"})
    target = target.select(*out_cols)
    current = target.where(F.col(IS_CURRENT) == 1)
    kept = target.where(F.col(IS_CURRENT) != 1)

    rows = _stamped(bronze, time_column, now, by_day=True)
    copies = rows.groupBy(*cols, LOAD, NOW).agg(F.count(F.lit(1)).alias("_copies"))
    day_no = F.unix_date(F.to_date(F.col(LOAD)))
    events = copies.select(*cols, LOAD, NOW, "_copies", day_no.alias("_day"), F.lit(False).alias("_seed"))
    seeds = current.select(
        *cols,
        F.lit(None).cast("int").alias("_day"),
        F.lit(True).alias("_seed"),
        F.struct(*[F.col(c) for c in out_cols]).alias("_trow"),
    )
    elements = events.unionByName(seeds, allowMissingColumns=True)
    # From the last day back, so that the frame only grows and its minimum is kept as it does.
    later = Window.partitionBy(*content).orderBy(F.desc("_day")).rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*content)
    first_seen = F.min(F.when(~F.col("_seed"), F.col("_day"))).over(whole)
    next_seen = F.min("_day").over(later)
    marked = elements.select(
        "*",
        F.when(F.col("_seed"), first_seen).otherwise(next_seen).alias("_closing_day"),
    )
    closing = F.date_from_unix_date(F.col("_closing_day")).cast(TS)
    new_rows = marked.where(~F.col("_seed")).select(
        *cols,
        content_key(bronze, content).alias(key_column),
        F.col(NOW).alias(EXEC_DATE),
        F.col(LOAD).alias(VALID_FROM),
        F.coalesce(closing, open_end()).alias(VALID_TO),
        F.when(F.col("_closing_day").isNotNull(), 0).otherwise(1).cast("int").alias(IS_CURRENT),
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")

    def seed_value(c: str) -> Column:
        if c == VALID_TO:
            return F.coalesce(closing, F.col(f"_trow.{c}"))
        if c == IS_CURRENT:
            return F.when(F.col("_closing_day").isNotNull(), 0).otherwise(F.col(f"_trow.{c}")).cast("int")
        return F.col(f"_trow.{c}")

    old_rows = marked.where(F.col("_seed")).select(*[seed_value(c).alias(c) for c in out_cols])
    return new_rows.unionByName(old_rows).unionByName(kept)


def scd2_load_keyed(
    target: DataFrame | None,
    bronze: DataFrame,
    *,
    time_column: str,
    now=None,
    truncate: bool = True,
    key_column: str = "load_key",
) -> DataFrame:
    """History keyed on each row's columns plus its load stamps.

    Every row of a load, repeats included, is inserted with ``meta_exec_date = now`` (None: the
    load time), ``meta_valid_from`` (midnight of the load when ``truncate``), an open end and
    flag 1; ``key_column`` hashes the row's columns with these stamps.  A current row closes at
    midnight minus one day of a later load holding an equal key, which takes a replay.

    When the time column is one of the hashed columns, rows of different loads can never share a
    key, so the loads in the batch need no comparison among themselves.
    """
    cols = list(bronze.columns)
    out_cols = cols + [key_column, EXEC_DATE, VALID_FROM, VALID_TO, IS_CURRENT]
    rows = _stamped(bronze, time_column, now)
    vf = midnight(F.col(LOAD)) if truncate else F.col(LOAD)
    stamped = rows.select(
        *cols,
        LOAD,
        F.col(NOW).alias(EXEC_DATE),
        vf.alias(VALID_FROM),
        open_end().alias(VALID_TO),
        F.lit(1).cast("int").alias(IS_CURRENT),
    )
    stamps = [
        F.col(EXEC_DATE),
        timestamp_text(F.col(VALID_FROM)),
        timestamp_text(F.col(VALID_TO)),
        F.col(IS_CURRENT),
    ]
    stamped = stamped.withColumn(key_column, load_key(cols, stamps))

    if time_column not in cols:
        w = Window.partitionBy(key_column).orderBy(F.desc(F.unix_micros(F.col(LOAD))))
        next_load = F.min(F.col(LOAD)).over(w.rangeBetween(Window.unboundedPreceding, -1))
    else:
        next_load = F.lit(None).cast(TS)
    stamped = stamped.withColumn("_next_load", next_load)
    added = stamped.select(
        *cols,
        key_column,
        EXEC_DATE,
        VALID_FROM,
        F.when(F.col("_next_load").isNotNull(), minus_days(midnight(F.col("_next_load")), 1))
        .otherwise(F.col(VALID_TO))
        .alias(VALID_TO),
        F.when(F.col("_next_load").isNotNull(), 0).otherwise(F.col(IS_CURRENT)).cast("int").alias(IS_CURRENT),
    )
    if target is None:
        return added
    target = target.select(*out_cols)
    # One row per key, so every row of the table stays exactly once, whatever earlier replays closed.
    first_match = stamped.groupBy(key_column).agg(F.min(LOAD).alias("_match_load"))
    closes = (F.col(IS_CURRENT) == 1) & F.col("_match_load").isNotNull()
    replaced = {
        VALID_TO: F.when(closes, minus_days(midnight(F.col("_match_load")), 1)).otherwise(F.col(VALID_TO)),
        IS_CURRENT: F.when(closes, 0).otherwise(F.col(IS_CURRENT)).cast("int"),
    }
    kept = target.join(first_match, key_column, "left").select(*[replaced.get(c, F.col(c)).alias(c) for c in out_cols])
    return kept.unionByName(added)
