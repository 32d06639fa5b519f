"""Catch-up jobs: apply every pending bronze load to a target and publish the new state.

A run reads the target's newest complete state, works out the pending loads (those after the
newest load it has applied; all of them when the target is missing or empty), writes the rows of keys
that conflict within a load to a quarantine table, applies the pending loads with a load
function in one pass, and publishes the result as the target's next state.

``loads_per_commit`` bounds the work of one commit: pending loads are applied in chunks of that
many, each published before the next starts, and each chunk reads the state the previous one
wrote, which also cuts the lineage.  A run that stops part-way leaves the last complete state in
place; the next run resumes after its newest load, and the end result equals an uninterrupted
run because every chunk is a pure function of the previous state and its loads.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.functions.columns import midnight, ts_literal
from tablehistory.operators.catchup import high_water_mark
from tablehistory.operators.loads import key_conflicts
from tablehistory.sources.tables import (
    describe_table,
    publish,
    published_mark,
    read_published,
    read_state,
    states,
    with_descriptions,
    write_mark,
)

log = logging.getLogger(__name__)

Load = Callable[[DataFrame | None, DataFrame], DataFrame]


def _load_slot(time_column: str, by_day: bool):
    return midnight(time_column) if by_day else F.col(time_column)


EMPTY_MARK = "1900-01-01 00:00:00"


def pending_loads(
    bronze: DataFrame,
    target: DataFrame | None,
    time_column: str,
    *,
    by_day: bool = False,
    mark=None,
    mark_known: bool = False,
) -> list:
    """Pending load times (or days), oldest first, as Python values.

    The mark is the newest load the target has applied: ``mark`` when ``mark_known`` (None meaning an
    empty target), else the maximum over ``target``.  A day is pending while any of its loads is
    newer than the mark.  One value per load comes back, so the
    list is as long as the load calendar, not the data.
    """
    slot = _load_slot(time_column, by_day)
    rows = bronze.where(slot.isNotNull())
    if mark_known or target is not None:
        value = ts_literal(mark if mark is not None else EMPTY_MARK) if mark_known else high_water_mark(target, time_column)
        rows = rows.where(F.col(time_column) > value)
    return [r["_slot"] for r in rows.select(slot.alias("_slot")).distinct().orderBy("_slot").collect()]


def _state_id(value) -> str:
    return value.strftime("%Y%m%dT%H%M%S%f") if hasattr(value, "strftime") else str(value)


def _state_before_day(spark: SparkSession, root: str, mark) -> tuple[tuple[DataFrame | None], object]:
    """The whole table as it was before the day of ``mark``, and its own newest load."""
    for number, _, _ in reversed(states(spark, root)):
        known, earlier = published_mark(spark, root, number)
        if known and (earlier is None or earlier.date() < mark.date()):
            return (read_state(spark, root, number),), earlier
    return (None,), None


def catch_up(
    spark: SparkSession,
    bronze: DataFrame,
    target_root: str,
    load: Load,
    *,
    time_column: str,
    name: str,
    description: str,
    quarantine_root: str | None = None,
    conflict_keys: Sequence[str] | None = None,
    by_day: bool = False,
    loads_per_commit: int | None = None,
    closed: Column | None = None,
    take: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame | None:
    """Run one catch-up of ``target_root`` from ``bronze``; return the newest published state.

    ``closed`` marks rows that a load never changes again (for example superseded versions);
    the table is then kept as append-only closed parts plus a rewritten open part, and the load
    only reads the open part (see ``sources.tables``).  ``take`` picks and shapes the rows of a load that
    this table uses; a load without any still counts as applied.  With ``by_day`` the loads of a day are applied
    together: when more of them arrive later, the table goes back to its state before that day.
    """
    target = read_published(spark, target_root)
    known, mark = published_mark(spark, target_root)
    if not known and target is not None:
        # A state without a recorded mark (written by hand or initialised): scan once.
        mark = target.agg(F.max(time_column)).first()[0]
    earlier = None
    if by_day and mark is not None:
        same_day = (midnight(time_column) == midnight(ts_literal(mark))) & (F.col(time_column) > ts_literal(mark))
        if not bronze.where(same_day).isEmpty():
            earlier, mark = _state_before_day(spark, target_root, mark)
    if mark is not None:
        bronze = bronze.where(F.col(time_column) > ts_literal(mark))
    pending = pending_loads(bronze, None, time_column, by_day=by_day, mark=mark, mark_known=True)
    if not pending:
        log.info("%s: nothing pending", name)
        if target is None:
            publish(spark, load(None, take(bronze) if take else bronze), target_root, "empty", closed=closed)
            describe_table(spark, target_root, name, description, read_published(spark, target_root).schema)
        return read_published(spark, target_root)
    part = "open" if closed is not None else "all"
    target = read_published(spark, target_root, part=part) if earlier is None else earlier[0]
    size = loads_per_commit or len(pending)
    slot = _load_slot(time_column, by_day)
    for start in range(0, len(pending), size):
        chunk = pending[start : start + size]
        first, last = chunk[0], chunk[-1]
        batch = bronze.where((slot >= ts_literal(first)) & (slot <= ts_literal(last)))
        # A day may get more loads later, so its state is named by the newest load it holds.
        newest = batch.agg(F.max(time_column)).first()[0] if by_day else last
        batch = take(batch) if take else batch
        if quarantine_root and conflict_keys:
            conflicts = key_conflicts(batch, conflict_keys, time_column, by_day=by_day)
            publish(spark, conflicts, quarantine_root, _state_id(newest), closed=F.lit(True))
        result = load(target, batch)
        declared = target.schema if target is not None else None
        whole = earlier is not None and start == 0
        path = publish(spark, result, target_root, _state_id(newest), closed=closed, schema=declared, whole=whole)
        if path is None:
            log.info("%s: loads through %s already published", name, last)
        else:
            write_mark(spark, path, newest)
        target = read_published(spark, target_root, part=part)
        log.info("%s: applied %d load(s) through %s", name, len(chunk), last)
    whole = read_published(spark, target_root)
    describe_table(spark, target_root, name, description, with_descriptions(whole).schema)
    return whole


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame | None:
    """All rows quarantined so far; each commit appends its own."""
    return read_published(spark, quarantine_root)
