"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FLEET_TABLES = [
    "vehicle_feed", "contract_feed", "trip_feed", "segment_seed", "dim_vehicle", "dim_fleet_contract",
    "fact_vehicle_daily_snapshot", "run_log", "progress_marks",
]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def without_floats(v):
    if isinstance(v, tuple):
        return tuple(without_floats(x) for x in v)
    return None if isinstance(v, float) else v


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(rows, expected) -> bool:
    """Whether two bags of rows are equal but for the last digits of sums, which depend on the order of addition."""
    first, second = (sorted(bag(x), key=lambda r: (repr(without_floats(r)), repr(r))) for x in (rows, expected))
    return close(tuple(first), tuple(second))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in FLEET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
