"""Repair a soft-delete history after a snapshot arrived incomplete.

An incomplete snapshot deletes every key that it lacks, and a deleted key is never loaded again, so
sending the rest later does not help.  The repair takes the keys whose rows differ between the snapshot as it
arrived and the whole one, puts their history back to where it stood before that load, and applies the whole
snapshot and all later loads to them.  All other keys keep their rows.  The repaired history takes the place of the
table as a whole, and later loads go on from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.functions.columns import EXEC_DATE, IS_CURRENT, LOAD_TS, VALID_FROM, VALID_TO, minus_millis, open_end, ts_literal
from tablehistory.operators.loads import DIGEST, key_conflicts, with_row_digest
from tablehistory.operators.softdelete import scd2_soft_delete
from tablehistory.sources.tables import publish, published_mark, read_published, write_mark


def before_load(history: DataFrame, load_time) -> DataFrame:
    """The history as it was just before a load, for tables whose processing time is the load's own time."""
    ended_later = F.col(VALID_TO) >= minus_millis(ts_literal(load_time), 1)
    earlier = {VALID_TO: open_end(), IS_CURRENT: F.lit(1), EXEC_DATE: F.col(VALID_FROM)}
    rows = history.where(F.col(VALID_FROM) < ts_literal(load_time))
    return rows.select(*[F.when(ended_later, earlier[c]).otherwise(F.col(c)).alias(c) if c in earlier else c for c in history.columns])


def history_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two states of a history: rows and liveness before and after.

    Repeated rows count, and NULL equals NULL.  Both tables are reduced to counts of row digests first, so
    no key's rows are gathered in one place.
    """
    live = (F.col(IS_CURRENT) == 1) & (F.col(VALID_TO) == open_end())
    sides = {"before": before, "after": after}
    tagged = [
        with_row_digest(df.select(*before.columns)).where(F.col(key).isNotNull())
        .select(key, *DIGEST, live.alias("_live"), *[F.lit(int(side == s)).alias(f"_{s}") for s in sides])
        for side, df in sides.items()
    ]
    rows = tagged[0].unionAll(tagged[1]).groupBy(key, *DIGEST, "_live").agg(*[F.sum(f"_{s}").alias(f"_{s}") for s in sides])
    keys = rows.groupBy(key).agg(
        *[F.sum(f"_{s}").alias(f"rows_{s}") for s in sides],
        *[F.bool_or(F.col("_live") & (F.col(f"_{s}") > 0)).alias(f"live_{s}") for s in sides],
        F.bool_or(F.col("_before") != F.col("_after")).alias("_changed"),
    )
    return keys.where("_changed").drop("_changed")


def repair_snapshot(
    spark: SparkSession, root: str, name: str, feed: DataFrame, arrived: DataFrame, load_time, key: str, closed
) -> DataFrame:
    """Apply the whole snapshot of ``load_time`` to the table ``root/name`` in place of the one that ``arrived``.

    ``feed`` holds all loads from that snapshot on, now whole; loads that the table has not applied
    yet are left to the next catch-up.  Returns the keys whose history changed (see ``history_changes``).
    """
    history = read_published(spark, f"{root}/{name}")
    known, mark = published_mark(spark, f"{root}/{name}")
    if not known:
        mark = history.agg(F.max(LOAD_TS)).first()[0]
    whole = feed.where(F.col(LOAD_TS) == ts_literal(load_time))
    arrived = arrived.select(*whole.columns)
    affected = whole.subtract(arrived).unionAll(arrived.subtract(whole)).select(key).distinct().where(F.col(key).isNotNull())
    state = f"repaired-{uuid.uuid4().hex[:12]}"
    publish(spark, affected, f"{root}/_repairs/{name}", state)
    affected = read_published(spark, f"{root}/_repairs/{name}")

    # Rows without a key are inserted by their load and never change, so only those of this load are exchanged.
    is_load = F.col(LOAD_TS) == ts_literal(load_time)
    later = feed.where((F.col(LOAD_TS) >= ts_literal(load_time)) & (F.col(LOAD_TS) <= ts_literal(mark)))
    replayed = later.join(affected, key, "left_semi").unionByName(later.where(F.col(key).isNull() & is_load))
    redone = scd2_soft_delete(
        before_load(history.join(affected, key, "left_semi"), load_time), replayed.select(*feed.columns), key, time_column=LOAD_TS, all_loads=later
    )
    same = history.join(affected, key, "left_anti").where(F.col(key).isNotNull() | ~F.coalesce(is_load, F.lit(False)))
    publish(spark, key_conflicts(replayed.where(is_load), [key], LOAD_TS), f"{root}/quarantine_{name}", state, closed=F.lit(True))
    result = same.select(*history.columns).unionByName(redone.select(*history.columns))
    path = publish(spark, result, f"{root}/{name}", state, closed=closed, schema=history.schema, whole=True)
    write_mark(spark, path, mark)
    return history_changes(history, read_published(spark, f"{root}/{name}"), key)
