"""Surrogate keys, all 64-bit ``xxhash64`` values (seed 42) computed JVM-side.

* ``business_key``: the key values as text joined by commas (a NULL part is skipped with its
  comma), trimmed and upper-cased as a whole.  Keys that differ only in case or outer spaces
  share a value, although matching during a load stays exact.
* ``version_key``: the business key text, a vertical bar and the validity start formatted as
  ``yyyy-MM-dd HH:mm:ss``.
* ``content_key``: the typed business columns, in their order; used by keyless loads.
* ``load_key``: every column of a stamped row, then its processing and validity stamps.

``xxhash64`` skips NULL inputs, so NULLs that shift between columns can collide; this is kept
for compatibility with keys already stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehistory.functions.columns import business_columns


def business_key_text(keys: Sequence[str]) -> Column:
    parts = [F.col(k).cast("string") for k in keys]
    return F.upper(F.trim(F.concat_ws(",", *parts)))


def business_key(keys: Sequence[str]) -> Column:
    """Business surrogate key over one or more key columns."""
    return F.xxhash64(business_key_text(keys))


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a ``timestamp_ntz``, without going through any time zone."""
    return F.substring(ts.cast("string"), 1, 19)


def version_key(keys: Sequence[str], valid_from: Column | str) -> Column:
    """Surrogate key of one version: the business key text, ``|`` and the validity start."""
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    text = F.concat(F.coalesce(business_key_text(keys), F.lit("")), F.lit("|"), timestamp_text(vf))
    return F.xxhash64(text)


def content_key(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Hash of the typed business columns (names not starting with ``meta``), in source order."""
    cols = list(columns) if columns is not None else business_columns(df.columns)
    if not cols:
        raise ValueError("no business columns to build a content key from")
    return F.xxhash64(*[F.col(c) for c in cols])


def load_key(columns: Sequence[str], stamps: Sequence[Column | str]) -> Column:
    """Hash of all shaped columns followed by the processing and validity stamps."""
    parts = [F.col(c) for c in columns]
    for s in stamps:
        parts.append(F.col(s) if isinstance(s, str) else s)
    return F.xxhash64(*parts)
