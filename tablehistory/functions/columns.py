"""Column helpers shared by every load: reserved names, time slices, shaping and stamps.

All timestamps handled here are ``timestamp_ntz`` (wall-clock time without a zone), which is
how the bronze tables store their load times.  Functions return Spark ``Column`` expressions or
lazy DataFrames, so Catalyst can push filters and prune columns down to the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reserved column names written or read by the loads.
ROW_HASH = "meta_row_hash"
LAST_MOVE = "meta_is_last_move"
EXEC_DATE = "meta_exec_date"
VALID_FROM = "meta_valid_from"
VALID_TO = "meta_valid_to"
IS_CURRENT = "meta_is_current"
CREATED_AT = "meta_created_at"
UPDATED_AT = "meta_updated_at"
LOAD_TS = "meta_load_ts"

# Business columns are those whose names do not start with this prefix.
META_PREFIX = "meta"

# The end of an open validity interval.
OPEN_END_TEXT = "9999-12-31 00:00:00"


def open_end() -> Column:
    """The open-end sentinel ``9999-12-31 00:00:00`` as a ``timestamp_ntz`` literal."""
    return F.lit(OPEN_END_TEXT).cast("timestamp_ntz")


def ts_literal(value: str | _dt.datetime | _dt.date | None) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means its midnight; ``None`` is a typed NULL."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | _dt.date) -> Column:
    """A ``date`` literal."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def midnight(col: Column | str) -> Column:
    """Midnight of a timestamp's day, keeping the ``timestamp_ntz`` type."""
    return F.to_date(F.col(col) if isinstance(col, str) else col).cast("timestamp_ntz")


def minus_millis(col: Column, millis: int = 1) -> Column:
    return col - F.expr(f"INTERVAL {int(millis)} MILLISECOND")


def minus_days(col: Column, days: int = 1) -> Column:
    return col - F.expr(f"INTERVAL {int(days)} DAY")


def batch_at(df: DataFrame, time_column: str, exec_date) -> DataFrame:
    """Rows of one exact load: ``time_column`` equals ``exec_date`` (a bare date means midnight)."""
    return df.filter(F.col(time_column) == ts_literal(exec_date))


def batch_on(df: DataFrame, time_column: str, exec_date) -> DataFrame:
    """Rows loaded on one calendar day, midnight inclusive to the next midnight exclusive.

    Expressed as a half-open range on the raw column so that Parquet min/max statistics and
    partition pruning apply.
    """
    day = date_literal(exec_date)
    start = day.cast("timestamp_ntz")
    end = F.date_add(day, 1).cast("timestamp_ntz")
    return df.filter((F.col(time_column) >= start) & (F.col(time_column) < end))


def business_columns(columns: Iterable[str]) -> list[str]:
    """Columns whose names do not start with ``meta``, in their given order."""
    return [c for c in columns if not c.startswith(META_PREFIX)]


def _as_list(value) -> list[str]:
    if value is None:
        return []
    if isinstance(value, str):
        return [value]
    return list(value)


def shape_columns(
    df: DataFrame,
    exclude: str | Sequence[str] | None = None,
    aliases: Mapping[str, str] | None = None,
    expressions: Mapping[str, Column | str] | None = None,
    only: str | Sequence[str] | None = None,
) -> DataFrame:
    """Shape a batch before it is loaded.

    ``only`` keeps an explicit column list; ``exclude`` then drops columns by exact
    (case-sensitive) name.  ``expressions`` replaces a column by an expression (a ``Column`` or
    SQL text) and keeps its position; ``aliases`` renames columns.  When a column has both, the
    expression wins and the result keeps the original name.  Everything is one ``select``.
    """
    aliases = dict(aliases or {})
    expressions = dict(expressions or {})
    names = list(df.columns)
    keep = _as_list(only)
    if keep:
        missing = [c for c in keep if c not in names]
        if missing:
            raise ValueError(f"columns not in the batch: {missing}")
        names = keep
    dropped = set(_as_list(exclude))
    names = [c for c in names if c not in dropped]
    unknown = [c for c in list(aliases) + list(expressions) if c not in names]
    if unknown:
        raise ValueError(f"cannot shape columns that are not in the batch: {unknown}")
    out = []
    for name in names:
        if name in expressions:
            expr = expressions[name]
            expr = F.expr(expr) if isinstance(expr, str) else expr
            out.append(expr.alias(name))
        elif name in aliases:
            out.append(F.col(name).alias(aliases[name]))
        else:
            out.append(F.col(name))
    return df.select(*out)


def changed(old_hash: Column, new_hash: Column) -> Column:
    """The change test: both hashes present and different.  A NULL on either side is unchanged."""
    return old_hash.isNotNull() & new_hash.isNotNull() & (old_hash != new_hash)


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def schema_of(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name in names}
