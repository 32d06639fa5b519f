"""Reading and writing tables: declared schemas, seeds, descriptions and published states.

A load never overwrites the table it reads.  Each new state of a target is written to a fresh
folder ``state-<n>-<id>`` under the table's root; Spark's commit protocol writes ``_SUCCESS`` only
after every task has committed, and readers take the newest folder that has it.  A reader
therefore sees a whole state or the previous one, never a part.  ``id`` names what the state
contains (for example the last load applied); publishing an id that already has a complete state
is skipped, so replaying a load changes nothing.  Folders are listed through Hadoop's file
system API, so the same code works on local disks, HDFS and object stores.

History tables grow without bound while only their current rows can still change.  Published
with a ``closed`` predicate, a state is written partitioned by it in one job: ``_closed=true``
holds the rows that committed load closed for good (superseded versions, appended rows), and
``_closed=false`` the rows that may still change.  A table then reads as the closed parts of
every complete state up to the newest plus the newest state's open part, and the next load
only needs that open part.  So a commit writes its new closed rows and the open rows, never the
whole history again.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.sources.schemas import COLUMN_DESCRIPTIONS

STATE_PREFIX = "state-"
DESCRIPTOR = "_table.json"
_STATE = re.compile(r"^state-(\d{6})-(.+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a descriptor or a marker) in one call."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by ``write_text``; None when it does not exist."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


WORK_ROOT_KEY = "tablehistory.work_root"


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes.

    It is the session's ``spark.checkpoint.dir``, else the checkpoint folder set on the Spark
    context, else ``tablehistory.work_root``.  On a cluster one of them must name shared
    storage.  A local session with none of them gets a fresh temporary folder, since there
    every task runs on this machine; it also becomes the context's checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folder = folder or spark.conf.get(WORK_ROOT_KEY, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for the tables this job writes")
        import tempfile

        folder = tempfile.mkdtemp(prefix="tablehistory-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set(WORK_ROOT_KEY, folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root, for one run's tables."""
    return f"{work_root(spark)}/tablehistory/{name}-{uuid.uuid4().hex[:12]}"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema; a column of another type fails the scan."""
    return spark.read.schema(schema).parquet(path)


def with_descriptions(df: DataFrame, descriptions: Mapping[str, str] | None = None) -> DataFrame:
    """Attach column descriptions as field metadata, which Parquet keeps in the file footer."""
    notes = {**COLUMN_DESCRIPTIONS, **(descriptions or {})}
    cols = []
    for field in df.schema.fields:
        text = notes.get(field.name)
        if text:
            cols.append(F.col(field.name).alias(field.name, metadata={**field.metadata, "comment": text}))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def describe_table(
    spark: SparkSession, root: str, name: str, description: str, schema: T.StructType, descriptions: Mapping[str, str] | None = None
) -> None:
    """Write the table descriptor: its name, description, and each column's type and description."""
    notes = {**COLUMN_DESCRIPTIONS, **(descriptions or {})}
    columns = [
        {"name": f.name, "type": f.dataType.simpleString(), "description": f.metadata.get("comment", notes.get(f.name, ""))}
        for f in schema.fields
    ]
    write_text(spark, f"{root}/{DESCRIPTOR}", json.dumps({"name": name, "description": description, "columns": columns}))


def table_descriptor(spark: SparkSession, root: str) -> dict | None:
    text = read_text(spark, f"{root}/{DESCRIPTOR}")
    return json.loads(text) if text else None


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, p, _ = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def states(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """Complete states of a table as ``(number, id, path)``, oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _STATE.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m.group(1)), m.group(2), status.getPath().toString()))
    return sorted(found)


CLOSED_PART = "_closed"


def _schema_file(state_path: str) -> str:
    return f"{state_path}.schema.json"


def _is_split(spark: SparkSession, state_path: str) -> bool:
    return exists(spark, _schema_file(state_path))


def _base_file(state_path: str) -> str:
    return f"{state_path}.base"


def _is_base(spark: SparkSession, state_path: str) -> bool:
    """A state that holds the whole table by itself: unsplit, or published as ``whole``."""
    return not _is_split(spark, state_path) or exists(spark, _base_file(state_path))


def state_paths(spark: SparkSession, root: str, number: int | None = None, *, part: str = "all") -> list[str]:
    """The folders that hold a complete state of a table (the newest by default); see ``read_state``."""
    done = [s for s in states(spark, root) if number is None or s[0] <= number]
    if not done:
        return []
    newest = done[-1][2]
    if not _is_split(spark, newest):
        return [newest]
    paths = [f"{newest}/{CLOSED_PART}=false"]
    if part == "all":
        start = max((i for i, (_, _, path) in enumerate(done) if _is_base(spark, path)), default=0)
        paths += [f"{path}/{CLOSED_PART}=true" for _, _, path in done[start:] if _is_split(spark, path)]
    return [p for p in paths if exists(spark, p)]


def read_state(spark: SparkSession, root: str, number: int | None = None, *, part: str = "all") -> DataFrame | None:
    """A complete state of a table (the newest by default), or None when it has none.

    ``part="open"`` reads only the rows that may still change, which is all a load needs from
    a table published with a ``closed`` predicate; for other tables it is the whole state.
    """
    done = [s for s in states(spark, root) if number is None or s[0] <= number]
    if not done:
        return None
    newest = done[-1][2]
    if not _is_split(spark, newest):
        return spark.read.parquet(newest)
    schema = T.StructType.fromJson(json.loads(read_text(spark, _schema_file(newest))))
    paths = state_paths(spark, root, number, part=part)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _mark_file(state_path: str) -> str:
    return f"{state_path}.mark"


def write_mark(spark: SparkSession, state_path: str, value) -> None:
    """Record the newest load a state has applied (None for an empty table) beside its folder."""
    text = "" if value is None else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    write_text(spark, _mark_file(state_path), text)


def published_mark(spark: SparkSession, root: str, number: int | None = None):
    """``(found, value)``: the recorded load time of a complete state (the newest by default), if it has one."""
    done = [s for s in states(spark, root) if number is None or s[0] == number]
    if not done:
        return False, None
    text = read_text(spark, _mark_file(done[-1][2]))
    if text is None:
        return False, None
    return True, (_dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f") if text else None)


def read_published(spark: SparkSession, root: str, *, part: str = "all") -> DataFrame | None:
    """The newest complete state of a table, or None when it has none."""
    return read_state(spark, root, part=part)


def _token(state_id: str) -> str:
    return re.sub(r"[^0-9A-Za-z_.]+", "_", state_id)


def schema_mismatch(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences in column names, order or types (nullability and descriptions aside)."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got == want:
        return []
    problems = [f"missing {n} {t}" for n, t in want if (n, t) not in got]
    problems += [f"unexpected {n} {t}" for n, t in got if (n, t) not in want]
    return problems or ["columns in another order"]


def publish(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    state_id: str,
    *,
    descriptions: Mapping[str, str] | None = None,
    closed: Column | None = None,
    schema: T.StructType | None = None,
    whole: bool = False,
) -> str | None:
    """Write ``df`` as the table's next state; skip when ``state_id`` is already complete.

    Returns the new state's path, or None when skipped.  The write is one Spark job, so every
    row of the state commits together.  With ``closed``, ``df`` must be the previous state's
    open part after the load, and rows where ``closed`` holds go to the append-only part.  With
    ``whole``, ``df`` is the whole table instead and takes the place of all earlier states.
    ``schema`` is the table's declared schema; a result with other columns or types raises.
    """
    if schema is not None:
        problems = schema_mismatch(df.schema, schema)
        if problems:
            raise ValueError(f"result does not fit the table at {root}: {'; '.join(problems)}")
    token = _token(state_id)
    done = states(spark, root)
    if any(existing == token for _, existing, _ in done):
        return None
    number = (done[-1][0] + 1) if done else 1
    # A write that failed leaves its folder; the next try takes the next number and keeps the id.
    while exists(spark, path := f"{root}/{STATE_PREFIX}{number:06d}-{token}"):
        number += 1
    described = with_descriptions(df, descriptions)
    if closed is None:
        described.write.mode("errorifexists").parquet(path)
        return path
    write_text(spark, _schema_file(path), described.schema.json())
    if whole:
        write_text(spark, _base_file(path), "whole table")
    flagged = described.withColumn(CLOSED_PART, F.coalesce(closed.cast("boolean"), F.lit(False)))
    flagged.write.mode("errorifexists").partitionBy(CLOSED_PART).parquet(path)
    return path


def init_table(
    spark: SparkSession,
    root: str,
    name: str,
    description: str,
    schema: T.StructType,
    descriptions: Mapping[str, str] | None = None,
) -> bool:
    """Create a target once: an empty first state with the declared schema, and its descriptor.

    Returns False, changing nothing, when the table already has a state.
    """
    if states(spark, root):
        return False
    empty = spark.createDataFrame([], schema)
    described = with_descriptions(empty, descriptions)
    describe_table(spark, root, name, description, described.schema)
    publish(spark, empty, root, "init", descriptions=descriptions)
    return True


def load_seed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    fmt: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Read a lookup seed against its declared schema: ``(valid rows, rejected rows)``.

    Every column is read as text and converted with ``try_cast``; a row is rejected when a value
    does not convert or a required column is NULL.  Rejected rows keep their original text and a
    ``reason``.  Text values are kept as they are, outer spaces included.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            raise ValueError(f"seed lacks columns {missing}")
        raw = raw.select(*[F.col(f.name).cast("string").alias(f.name) for f in schema.fields])
    typed = raw.select(
        *[F.col(f.name) for f in schema.fields],
        *[F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f"_typed_{f.name}") for f in schema.fields],
    )
    problems = []
    for f in schema.fields:
        bad_cast = F.col(f.name).isNotNull() & F.col(f"_typed_{f.name}").isNull()
        problems.append(F.when(bad_cast, F.lit(f"{f.name}: not a {f.dataType.simpleString()}")))
        if not f.nullable:
            problems.append(F.when(F.col(f.name).isNull(), F.lit(f"{f.name}: missing")))
    reason = F.concat_ws("; ", *problems)
    checked = typed.select("*", reason.alias("reason"))
    valid = checked.where(F.col("reason") == "").select(*[F.col(f"_typed_{f.name}").alias(f.name) for f in schema.fields])
    rejected = checked.where(F.col("reason") != "").select(*[f.name for f in schema.fields], "reason")
    return valid, rejected
