"""Turning bronze rows into load events, the common first step of every keyed load.

A *load* is the set of bronze rows sharing one value of the time column (or, for calendar-day
loads, one day of it).  Within a load, exact repeated rows count once, and a key with two or more
different rows conflicts: the load must not apply it and leaves the key as it was.

``prepare_loads`` does this with a single aggregation keyed on ``(key, load)`` that keeps one row
and the smallest and largest digest of all rows; a key conflicts when two digests differ.  What comes
out has at most one row per key and load, which bounds the per-key windows the history loads run
afterwards by the number of loads.  The rows are distributed by key alone, once: both the aggregation
and these windows find them in place, so whole rows are shuffled a single time.  A key's rows meet in
one task, which sorts them and holds one at a time, however many there are.

Where most keys come once and never again, as trips do, ``repeated_keys`` finds the others from the keys
alone, and only rows of these are distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.functions.columns import any_null, midnight, ts_literal
from tablehistory.sources.tables import fresh_folder

LOAD = "_load"  # batch identity: the load time, or midnight of its day for calendar-day loads
NOW = "_now"  # processing time of the load
SEQ = "_seq"  # 1-based rank of the load among those being applied
ROW = "_row"  # the load's row for a key, as a struct of the bronze columns
CONFLICT = "_conflict"
DIGEST = ("_digest_a", "_digest_b")


@dataclass
class Loads:
    """Bronze rows prepared for loading.

    ``events``: one row per non-NULL key and load: the key columns, ``_load``, ``_now``,
    ``_conflict`` and ``_row`` (NULL when the key conflicts in that load).
    ``null_rows``: distinct rows with a NULL key part, with ``_load`` and ``_now``; they never
    match anything and are inserted by every load.
    ``calendar``: one row per load, ``_load``, ``_now`` and ``_seq``.
    ``repeated``: the load's keys that can meet another row, where these were looked up; ``events`` has no others.
    ``single_rows``: then the rows of all other keys, each new and alone, with ``_load`` and ``_now``.
    """

    events: DataFrame
    null_rows: DataFrame
    calendar: DataFrame
    columns: list[str]
    keys: list[str]
    repeated: DataFrame | None = None
    single_rows: DataFrame | None = None


def load_id(time_column: str, by_day: bool) -> Column:
    return midnight(time_column) if by_day else F.col(time_column)


def now_column(now) -> Column:
    """The processing time: a fixed timestamp, or the load's own time when ``now`` is None."""
    return F.col(LOAD) if now is None else ts_literal(now)


def load_calendar(bronze: DataFrame, time_column: str, *, by_day: bool = False, now=None) -> DataFrame:
    """One row per load, numbered in time order.

    The calendar has one row per load, so the global ordering below runs over a handful of rows
    whatever the size of the bronze table.
    """
    loads = bronze.select(load_id(time_column, by_day).alias(LOAD)).where(F.col(LOAD).isNotNull()).distinct()
    return loads.select(
        LOAD,
        now_column(now).alias(NOW),
        F.row_number().over(Window.orderBy(LOAD)).alias(SEQ),
    )


def told_apart(value: Column, kind: T.DataType) -> list[Column]:
    """What to hash so that different values differ: hash functions skip NULLs, so these are marked."""
    if isinstance(kind, T.StructType):
        return [value.isNull(), *[part for f in kind.fields for part in told_apart(value.getField(f.name), f.dataType)]]
    if isinstance(kind, T.ArrayType):
        return [value.isNull(), F.size(value), F.transform(value, lambda x: F.struct(*told_apart(x, kind.elementType)))]
    return [value.isNull(), value]


def with_row_digest(df: DataFrame) -> DataFrame:
    """Append a 128-bit digest of the whole row as two numbers, ``_digest_a`` and ``_digest_b``.

    Equal rows have equal digests, NULL being equal to NULL.
    """
    parts = [part for f in df.schema.fields for part in told_apart(df[f"`{f.name}`"], f.dataType)]
    return df.select("*", *[F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in enumerate(DIGEST)])


def digests_differ() -> Column:
    """Aggregate: whether the rows of a group are not all the same."""
    a, b = DIGEST
    return (F.min(a) != F.max(a)) | (F.min(b) != F.max(b))


def _keyed_rows(bronze: DataFrame, keys: Sequence[str], time_column: str, by_day: bool) -> DataFrame:
    """Rows with a whole key, their digest and their load."""
    rows = with_row_digest(bronze).withColumn(LOAD, load_id(time_column, by_day))
    return rows.where(F.col(LOAD).isNotNull() & ~any_null(keys))


def _written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written first, so that Spark knows how few they are when it plans joins with them."""
    path = f"{fresh_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_keys(target: DataFrame | None, bronze: DataFrame, keys: Sequence[str] | str, time_column: str) -> DataFrame:
    """The keys of ``bronze`` that have more than one row in it, or a row in ``target`` too.

    Only keys are shuffled.  When few are found, their rows are then picked out of both tables without shuffling these.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = bronze.where(F.col(time_column).isNotNull()).select(*keys, F.lit(True).alias("_loaded"))
    if target is not None:
        rows = rows.unionByName(target.select(*keys, F.lit(False).alias("_loaded")))
    counts = rows.where(~any_null(keys)).groupBy(*keys).agg(F.count("*").alias("_rows"), F.max("_loaded").alias("_loaded"))
    return _written(counts.where(F.col("_loaded") & (F.col("_rows") > 1)).select(*keys), "repeated_keys")


def prepare_loads(
    bronze: DataFrame,
    keys: Sequence[str],
    time_column: str,
    *,
    by_day: bool = False,
    now=None,
    repeated: DataFrame | None = None,
) -> Loads:
    keys = list(keys)
    columns = list(bronze.columns)
    missing = [k for k in keys + [time_column] if k not in columns]
    if missing:
        raise ValueError(f"columns not in the bronze table: {missing}")
    rows = bronze.withColumn(LOAD, load_id(time_column, by_day)).where(F.col(LOAD).isNotNull())
    row_struct = F.struct(*[F.col(c) for c in columns])
    keyed, single_rows = bronze.where(F.col(time_column).isNotNull() & ~any_null(keys)), None
    if repeated is None:
        keyed = keyed.repartition(*keys)
    else:
        single_rows = keyed.join(repeated, keys, "left_anti").withColumn(LOAD, load_id(time_column, by_day))
        single_rows = single_rows.withColumn(NOW, now_column(now))
        keyed = keyed.join(repeated, keys, "left_semi")
    events = (
        _keyed_rows(keyed, keys, time_column, by_day)
        .groupBy(*keys, LOAD)
        .agg(digests_differ().alias(CONFLICT), F.first(row_struct).alias(ROW))
        .select(*keys, LOAD, now_column(now).alias(NOW), CONFLICT, F.when(~F.col(CONFLICT), F.col(ROW)).alias(ROW))
    )
    null_rows = rows.where(any_null(keys)).distinct().withColumn(NOW, now_column(now))
    calendar = load_calendar(bronze, time_column, by_day=by_day, now=now)
    return Loads(events, null_rows, calendar, columns, keys, repeated, single_rows)


def key_conflicts(
    bronze: DataFrame,
    keys: Sequence[str],
    time_column: str,
    *,
    by_day: bool = False,
    count_column: str = "rows_in_load",
) -> DataFrame:
    """The distinct rows of every key that has several different rows in one load.

    Each output row carries ``count_column``, the number of distinct rows of its key in that
    load.  NULL keys never conflict.  Key text is compared exactly.

    The conflicting ``(key, load)`` pairs come from an aggregate of row digests alone, so the batch
    is shuffled once as a few numbers per pair.  These pairs are written first, so that Spark knows
    how few they are and fetches their rows without shuffling all others.
    """
    keys = list(keys)
    columns = list(bronze.columns)
    rows = _keyed_rows(bronze, keys, time_column, by_day)
    conflicting = rows.groupBy(*keys, LOAD).agg(digests_differ().alias(CONFLICT)).where(CONFLICT).select(*keys, LOAD)
    conflicting = _written(conflicting, "key_conflicts")
    distinct_rows = rows.drop(*DIGEST).join(conflicting, keys + [LOAD], "left_semi").distinct()
    counts = distinct_rows.groupBy(*keys, LOAD).agg(F.count(F.lit(1)).alias(count_column))
    return distinct_rows.join(counts, keys + [LOAD], "inner").select(*columns, count_column)
