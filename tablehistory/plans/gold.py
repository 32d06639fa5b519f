"""Date-driven gold catch-up: run a model for every date missing since its progress mark.

The dates come from the model's mark (see ``missing_dates``) and run oldest first, each as its own batch.
One pass of the upsert applies ``dates_per_commit`` of them, all by default; then the gold table's next
state is published, the mark moves forward, and a run-log record is appended for each date.  If a pass over
several dates fails, nothing of it is kept and its dates run one at a time, so everything before the first failing
date is applied.  That date is logged and its error raised, and a restart retries from there.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.functions.columns import date_literal
from tablehistory.operators.catchup import missing_dates
from tablehistory.operators.latest import gold_upsert
from tablehistory.sources import schemas
from tablehistory.sources.tables import publish, read_published

log = logging.getLogger(__name__)


def moved_mark(progress: DataFrame, model: str, day: _dt.date) -> DataFrame:
    """The progress table with ``model``'s mark moved forward to ``day``, never back."""
    others = progress.where(F.col("model") != F.lit(model))
    mine = progress.where(F.col("model") == F.lit(model)).select(
        "model", F.greatest(F.col("last_date"), date_literal(day)).alias("last_date")
    )
    added = progress.sparkSession.createDataFrame([(model, day)], schemas.PROGRESS)
    mine = mine.unionByName(added.join(mine.select("model"), "model", "left_anti"))
    return others.unionByName(mine)


def gold_catch_up(
    spark: SparkSession,
    source: DataFrame,
    gold_root: str,
    progress_root: str,
    run_log_root: str,
    *,
    model: str,
    exec_date: str | _dt.date,
    keys: Sequence[str] | str,
    time_column: str,
    run_id: str | None = None,
    dates_per_commit: int | None = None,
) -> DataFrame | None:
    """Run ``model``'s gold upsert for each missing date through ``exec_date``; return the gold table."""
    run_id = run_id or uuid.uuid4().hex[:18]
    progress = read_published(spark, progress_root)
    if progress is None:
        progress = spark.createDataFrame([], schemas.PROGRESS)
    models = spark.createDataFrame([(model,)], "model string")
    dates = [r["run_date"] for r in missing_dates(models, progress, exec_date).orderBy("run_date").collect()]
    size = dates_per_commit or max(len(dates), 1)
    chunks = [dates[i : i + size] for i in range(0, len(dates), size)]
    while chunks:
        chunk = chunks.pop(0)
        first, last = chunk[0], chunk[-1]
        started = time.time()
        status, message, failure = "success", None, None
        try:
            gold = read_published(spark, gold_root)
            day = F.to_date(F.col(time_column))
            rows = source.where((day >= date_literal(first)) & (day <= date_literal(last)))
            new = gold_upsert(gold, rows, keys, time_column=time_column, by_day=True)
            publish(spark, new, gold_root, last.strftime("%Y%m%d"))
        except Exception as err:
            if len(chunk) > 1:
                log.warning("%s: dates %s to %s failed together and run one at a time: %s", model, first, last, err)
                chunks = [[day] for day in chunk] + chunks
                continue
            status, message, failure = "error", f"{type(err).__name__}: {err}", err
            log.error("%s: dates %s to %s failed: %s", model, first, last, message)
        elapsed = round((time.time() - started) / len(chunk), 3)
        logged = _dt.datetime.now()
        records = [(run_id, "gold", model, status, message, d, float(elapsed), logged) for d in chunk]
        spark.createDataFrame(records, schemas.RUN_LOG).write.mode("append").parquet(run_log_root)
        if failure is not None:
            raise failure
        progress = moved_mark(progress, model, last)
        publish(spark, progress, progress_root, f"{model}-{last:%Y%m%d}")
        progress = read_published(spark, progress_root)
    return read_published(spark, gold_root)

