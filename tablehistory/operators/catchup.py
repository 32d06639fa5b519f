"""Incremental catch-up: which loads or dates are outstanding, and the bookkeeping around runs.

* ``pending_batches``: bronze loads after a silver table's high-water mark, oldest first.
* ``missing_dates``: per model, the dates a run must process after its progress mark.
* ``advance_progress``: move each mark forward over completed dates, stopping at a failure.
* ``run_summary``: per run and stage, what succeeded, what did not, and why.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehistory.functions.columns import date_literal, ts_literal
from tablehistory.functions.keys import timestamp_text

EMPTY_MARK = "1900-01-01 00:00:00"  # the mark of an empty silver table
SUCCESS = "success"
MESSAGE_CHARS = 200  # characters of an error message kept in a run summary


def high_water_mark(silver: DataFrame | None, time_column: str) -> Column | None:
    """The newest load time in ``silver`` as a scalar: 1900-01-01 when empty, None when missing."""
    if silver is None:
        return None
    return silver.select(F.coalesce(F.max(time_column), ts_literal(EMPTY_MARK)).alias("_mark")).scalar()


def pending_batches(
    bronze: DataFrame,
    time_column: str,
    *,
    silver: DataFrame | None = None,
    silver_max=None,
    silver_missing: bool = False,
) -> DataFrame:
    """Distinct load times strictly after the silver mark, with ``seq`` (1-based) and ``load_ts`` text.

    The mark is ``silver_max`` when given (None meaning an empty silver table), else the newest
    ``time_column`` of ``silver``.  With ``silver_missing`` every load is pending.  Loads at or
    before the mark never reappear, even if silver lacks some of their rows.
    """
    loads = bronze.select(F.col(time_column).alias("_t")).where(F.col("_t").isNotNull())
    if not silver_missing:
        if silver is not None:
            mark = high_water_mark(silver, time_column)
        else:
            mark = ts_literal(silver_max if silver_max is not None else EMPTY_MARK)
        loads = loads.where(F.col("_t") > mark)
    loads = loads.distinct()
    return loads.select(
        F.row_number().over(Window.orderBy("_t")).cast("int").alias("seq"),
        timestamp_text(F.col("_t")).alias("load_ts"),
    )


def catalogue_models(progress: DataFrame, run_log: DataFrame, stages: Iterable[str] = ("silver", "gold")) -> DataFrame:
    """Model names known to the progress table or to the run log of the given stages."""
    logged = run_log.where(F.col("stage").isin(list(stages))).select("model")
    return progress.select("model").unionByName(logged).where(F.col("model").isNotNull()).distinct()


def missing_dates(models: DataFrame, progress: DataFrame, exec_date: str | _dt.date) -> DataFrame:
    """Per model, each date after its mark through ``exec_date``.

    Only ``exec_date`` when the model has no mark (or an empty one); nothing when it is up to
    date.  ``sequence`` would count backwards past the end, so up-to-date models are guarded.
    """
    end = date_literal(exec_date)
    marks = models.join(progress.select("model", "last_date"), "model", "left")
    m = F.col("last_date")
    days = (
        F.when(m.isNull(), F.array(end))
        .when(m < end, F.sequence(F.date_add(m, 1), end))
        .otherwise(F.array().cast("array<date>"))
    )
    return marks.select("model", F.explode(days).alias("run_date"))


def advance_progress(models: DataFrame, progress: DataFrame, runs: DataFrame) -> DataFrame:
    """New marks: each model's mark moves forward over successful dates before its first failure.

    Only records dated after the old mark count.  ``f`` is the earliest of them whose status is
    not exactly ``'success'``; the new mark is the later of the old mark and the latest success
    before ``f`` (any success when there is no failure).  Marks never move back, and repeated
    records change nothing.  Records combine to one row per model and date before they are shuffled.
    """
    marks = models.join(progress.select("model", "last_date"), "model", "left")
    records = runs.select("model", "status", "run_date").join(marks, "model", "inner")
    records = records.where(F.col("last_date").isNull() | (F.col("run_date") > F.col("last_date")))
    ok = F.col("status") == F.lit(SUCCESS)
    dates = records.groupBy("model", "run_date").agg(F.bool_and(ok).alias("_whole"), F.bool_or(ok).alias("_any"))
    failures = dates.where(~F.col("_whole")).groupBy("model").agg(F.min("run_date").alias("_f"))
    before = F.col("_any") & (F.col("_f").isNull() | (F.col("run_date") < F.col("_f")))
    reached = dates.join(failures, "model", "left").where(before).groupBy("model").agg(F.max("run_date").alias("_s"))
    out = marks.join(reached, "model", "left")
    new_mark = F.when(F.col("last_date").isNull(), F.col("_s")).when(
        F.col("_s").isNull(), F.col("last_date")
    ).otherwise(F.greatest("last_date", "_s"))
    return out.select("model", new_mark.alias("last_date"))


def run_summary(run_log: DataFrame, message_chars: int = MESSAGE_CHARS) -> DataFrame:
    """One row per ``(run_id, stage)``: successful models with elapsed seconds, the others, errors.

    Exact repeated records count once.  When a model has two different records in a run, the
    later ``logged_at`` wins, ties broken by the larger elapsed time.  ``errors`` keeps the first
    ``message_chars`` characters of each non-empty message of a model that did not succeed.
    """
    latest = run_log.groupBy("run_id", "stage", "model").agg(
        F.max_by(
            F.struct("status", "message", "elapsed", "run_date"),
            F.struct("logged_at", "elapsed"),
        ).alias("_r")
    )
    rec = latest.select("run_id", "stage", "model", "_r.*")
    ok = F.col("status") == F.lit(SUCCESS)
    has_message = F.col("message").isNotNull() & (F.length("message") > 0)
    summary = rec.groupBy("run_id", "stage").agg(
        F.max("run_date").alias("run_date"),
        F.collect_list(F.when(ok, F.struct("model", "elapsed"))).alias("_ok"),
        F.array_sort(F.collect_set(F.when(~ok, F.col("model")))).alias("failed_models"),
        F.collect_list(
            F.when(~ok & has_message, F.struct("model", F.substring("message", 1, message_chars).alias("m")))
        ).alias("_err"),
    )
    return summary.select(
        "run_id",
        "stage",
        "run_date",
        F.map_from_entries("_ok").alias("successful"),
        "failed_models",
        F.map_from_entries("_err").alias("errors"),
    )
