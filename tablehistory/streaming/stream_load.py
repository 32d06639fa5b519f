"""Loads driven by Structured Streaming.

``stream_append`` is a plain streaming query: bronze files are read as a stream, stamped, and
written by Spark's Parquet file sink.  The sink records every committed micro-batch in its
``_spark_metadata`` log and skips a micro-batch it has already committed, and the query keeps
its source progress in the checkpoint, so after a restart each row lands exactly once; readers of
the sink folder see committed files only.

``stream_catch_up`` keeps a keyed target (history, soft-delete history, gold upsert) up to date
from a stream.  A streaming query lands the new bronze rows exactly once in a landing table
under the checkpoint folder; then every *complete* landed load after the target's mark is
applied with the same one-pass load as the batch jobs, and the target's next state is published
(an already published state is skipped).  Loads arrive in time order, so a load is complete once
a later load has landed; the newest landed load waits unless the caller declares the source
drained (``final=True``) or that loads always land whole (a load written as one file, which a
file source never splits across micro-batches).  A snapshot split across micro-batches is thus
never applied in part.

Both run with ``trigger(availableNow=True)``: each call consumes what has arrived and stops,
which suits a job started by a scheduler when new bronze files appear.  Neither uses
``foreachBatch``, so no Python callback server is started.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.functions.columns import EXEC_DATE, IS_CURRENT, date_literal, ts_literal
from tablehistory.plans.jobs import catch_up
from tablehistory.sources.tables import published_mark

LANDED_DAY = "_landed_day"


def bronze_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bronze Parquet files under ``source`` as a stream, read with their declared schema.

    ``file_glob`` names one table in a folder of tables; it may be a file or a folder of part files.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if file_glob:
        # As a pattern, the path of a single file is accepted like that of a folder.
        source = f"{source}/{file_glob[:-1]}[{file_glob[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


def _run_available(stream: DataFrame, path: str, checkpoint: str, partitions: Sequence[str] = ()) -> None:
    query = (
        stream.writeStream.format("parquet")
        .partitionBy(*partitions)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def stream_append(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    *,
    time_column: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every bronze row once, with ``meta_exec_date`` = its load time and flag 1."""
    stream = bronze_stream(spark, source, schema, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger)
    stamped = stream.select("*", F.col(time_column).alias(EXEC_DATE), F.lit(1).cast("int").alias(IS_CURRENT))
    _run_available(stamped, target, checkpoint)
    return spark.read.parquet(target)


def land(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    landing: str,
    checkpoint: str,
    *,
    time_column: str,
    after=None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land newly arrived bronze rows exactly once; return the landed loads later than ``after``.

    The landing table is partitioned by the day of the load, so only the files of later loads are read.
    """
    stream = bronze_stream(spark, source, schema, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger)
    _run_available(stream.withColumn(LANDED_DAY, F.to_date(time_column)), landing, checkpoint, [LANDED_DAY])
    landed = spark.read.schema(T.StructType([*schema.fields, T.StructField(LANDED_DAY, T.DateType())])).parquet(landing)
    if after is not None:
        landed = landed.where((F.col(LANDED_DAY) >= date_literal(after.date())) & (F.col(time_column) > ts_literal(after)))
    return landed.drop(LANDED_DAY)


def stream_catch_up(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target_root: str,
    checkpoint_root: str,
    load: Callable[[DataFrame | None, DataFrame], DataFrame],
    *,
    time_column: str,
    name: str,
    description: str,
    final: bool = False,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    quarantine_root: str | None = None,
    conflict_keys: Sequence[str] | None = None,
    loads_per_commit: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    closed: Column | None = None,
) -> DataFrame | None:
    """Land what has arrived, then apply every complete load after the target's mark.

    ``prepare`` shapes the landed rows before loading (for example dropping a flag column).
    """
    _, mark = published_mark(spark, target_root)
    landed = land(
        spark,
        source,
        schema,
        f"{checkpoint_root}/landing",
        f"{checkpoint_root}/landing_checkpoint",
        time_column=time_column,
        after=mark,
        file_glob=file_glob,
        max_files_per_trigger=max_files_per_trigger,
    )
    if not final:
        newest = landed.select(F.max(time_column)).scalar()
        landed = landed.where(F.col(time_column) < newest)
    if prepare is not None:
        landed = prepare(landed)
    return catch_up(
        spark,
        landed,
        target_root,
        load,
        time_column=time_column,
        name=name,
        description=description,
        quarantine_root=quarantine_root,
        conflict_keys=conflict_keys,
        loads_per_commit=loads_per_commit,
        closed=closed,
    )
