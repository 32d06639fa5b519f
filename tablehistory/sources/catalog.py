"""Tables by name: a database in Spark's catalog over a folder that lasts.

Spark's own catalog forgets its tables when the application ends, unless a metastore keeps them.  Here the
folder of a database is enough: each table's folder has its description beside its data, and ``open_database``
gives all of them their names again.  A name stands for the table's newest complete state, so readers by name
see whole states only.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehistory.sources.tables import describe_table, folders, publish, state_paths, table_descriptor


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def open_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database over ``folder`` and name every table that earlier applications left there."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {text_literal(folder)}")
    folder = database_folder(spark, database)
    for name in folders(spark, folder):
        if table_descriptor(spark, f"{folder}/{name}"):
            name_table(spark, database, name)


def database_folder(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def name_table(spark: SparkSession, database: str, table: str, name: str | None = None) -> DataFrame:
    """Let ``database.table`` (or another ``name``) stand for the newest state in the table's folder, with its descriptions."""
    root = f"{database_folder(spark, database)}/{table}"
    about = table_descriptor(spark, root)
    columns = ", ".join(f"{quoted(c['name'])} COMMENT {text_literal(c['description'])}" for c in about["columns"])
    values = ", ".join(quoted(c["name"]) for c in about["columns"])
    parts = [f"SELECT {values} FROM parquet.{quoted(path)}" for path in state_paths(spark, root)]
    empty = ", ".join(f"CAST(NULL AS {c['type']}) AS {quoted(c['name'])}" for c in about["columns"])
    full_name = f"{quoted(database)}.{quoted(name or table)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {full_name} ({columns}) COMMENT {text_literal(about['description'])} AS "
        + (" UNION ALL ".join(parts) or f"SELECT {empty} WHERE false")
    )
    return spark.table(full_name)


def save_table(
    df: DataFrame, database: str, table: str, description: str, descriptions: Mapping[str, str] | None = None, append: bool = False
) -> DataFrame:
    """Write a table by name: ``df`` replaces its rows, or is added to them, in one step for readers."""
    spark = df.sparkSession
    root = f"{database_folder(spark, database)}/{table}"
    publish(spark, df, root, uuid.uuid4().hex[:12], descriptions=descriptions, closed=F.lit(True) if append else None)
    describe_table(spark, root, table, description, df.schema, descriptions)
    return name_table(spark, database, table)
