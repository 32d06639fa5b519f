"""Helpers for running text functions over whole columns inside Spark tasks.

Operators read text in Arrow batches.  A batch is cut into slices of a bounded number of text
bytes, so a task's memory does not depend on how long the documents are or how many there are;
a slice always holds whole texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Numpy work arrays take up to forty times as much.
SLICE_BYTES = 2 << 20
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> str:
    """A column name quoted for Spark, so dots and blanks in it are plain characters."""
    return "`" + name.replace("`", "``") + "`"


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts in it; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], *text_columns: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that no slice has more than ``limit`` text bytes, unless one row alone has more."""
    for batch in batches:
        ends = np.zeros(batch.num_rows, np.int64)
        for name in text_columns:
            ends += pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(ends)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_text_columns(
    docs: DataFrame,
    text_columns: str | list[str],
    fields: list[T.StructField],
    make: Callable[[], Callable[..., list]],
    keep_text: bool = True,
    inputs: list[str] | None = None,
) -> DataFrame:
    """Append columns computed from text columns; every row stays, in place.

    ``make`` runs once per task and returns the function from arrays of texts to one array per
    field.  A new column replaces an existing one of the same name.  ``keep_text=False`` leaves
    the texts themselves out of the result, so they are not sent back from the Python worker.
    ``inputs`` names further columns that the function takes after the texts; they are left out too.
    """
    texts = [text_columns] if isinstance(text_columns, str) else list(text_columns)
    inputs = inputs or []
    gone = {f.name.lower() for f in fields} | {x.lower() for x in inputs} | (set() if keep_text else {x.lower() for x in texts})
    kept = [f for f in docs.schema.fields if f.name.lower() not in gone]
    schema = T.StructType([*kept, *fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in slices(batches, *texts):
            arrays = [batch.column(f.name) for f in kept] + [pa.array(x) for x in compute(*map(batch.column, [*texts, *inputs]))]
            yield pa.RecordBatch.from_arrays(arrays, names)

    needed = dict.fromkeys([*(f.name for f in kept), *texts, *inputs])
    return docs.select(*map(column, needed)).mapInArrow(run, schema)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it ends, as its result has been written out."""
    before = spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, path: str | None = None, by: str | None = None) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts its lineage.

    ``by`` names a column whose values get a folder each.
    """
    spark = df.sparkSession
    path = path or new_path(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


def written_in_parts(make: Callable[[int], DataFrame], count: int, name: str) -> DataFrame:
    """The rows of ``make(0)`` to ``make(count - 1)``, written one after the other; shuffle files of one part are gone before the next."""
    paths = []
    for part in range(count):
        df = make(part)
        paths.append(new_path(df.sparkSession, name))
        written(df, name, paths[-1])
    return df.sparkSession.read.schema(df.schema).parquet(*paths)


@contextmanager
def written_for_now(df: DataFrame, name: str, by: str | None = None) -> Iterator[DataFrame]:
    """Like ``written``, but the table is deleted at the end; what is made from it must be written by then."""
    spark = df.sparkSession
    path = new_path(spark, name)
    try:
        yield written(df, name, path, by)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
