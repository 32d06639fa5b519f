"""The change-tracking core shared by the keyed loads without deletes.

For one key, loads are applied oldest first and each is compared only with the key's current
version: a load's row becomes a new version when both hashes are present and differ.  A NULL
hash on either side counts as unchanged, so a version stored with a NULL hash never changes
again, and a key's current hash is simply the last non-NULL hash it has seen.  That makes the
whole sequential fold expressible as one window pass per key, in load order:

* the first element (the target's current row, or the key's first load) is always a version;
* a later element is a version when the first element's hash is present, its own hash is
  present, and it differs from the last non-NULL hash before it.

``accepted_versions`` returns those versions with the time and processing time of the next
version, from which every load derives its validity intervals or its surviving row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehistory.operators.loads import CONFLICT, LOAD, NOW, ROW, Loads

ORD = "_ord"
SEED = "_seed"
TROW = "_trow"
HASH = "_hash"
NEXT_T = "_next_t"
NEXT_NOW = "_next_now"
FIRST = "_first"


def key_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(ORD).asc_nulls_first())


def seed_rows(target: DataFrame, keys: Sequence[str], hash_column: str) -> DataFrame:
    """Target rows as seeds of the per-key sequences: ordered before every load."""
    return target.select(
        *keys,
        F.lit(None).cast("timestamp_ntz").alias(ORD),
        F.lit(None).cast("timestamp_ntz").alias(NOW),
        F.lit(True).alias(SEED),
        F.col(hash_column).cast("string").alias(HASH),
        F.struct(*[F.col(c) for c in target.columns]).alias(TROW),
    )


def split_touched(candidates: DataFrame, loads: Loads) -> tuple[DataFrame, DataFrame]:
    """Split target rows into those whose key appears in the loads and those it does not.

    Only touched rows need to meet the loads; the others pass through unchanged.  Both parts look
    their keys up in the loads' distinct keys, which adaptive execution broadcasts when the
    batch is small next to the target (a change feed), so the target is not shuffled for it.  The target
    itself, whose rows are wide, is never broadcast.
    """
    keys = loads.keys
    batch_keys = loads.events.select(*keys).distinct() if loads.repeated is None else loads.repeated
    return candidates.join(batch_keys, keys, "left_semi"), candidates.join(batch_keys, keys, "left_anti")


def event_rows(loads: Loads, hash_column: str) -> DataFrame:
    return loads.events.where(~F.col(CONFLICT)).select(
        *loads.keys,
        F.col(LOAD).alias(ORD),
        NOW,
        F.lit(False).alias(SEED),
        F.col(f"{ROW}.{hash_column}").cast("string").alias(HASH),
        ROW,
    )


def accepted_versions(loads: Loads, seeds: DataFrame | None, hash_column: str) -> DataFrame:
    """Versions per key with ``_next_t`` / ``_next_now`` of the following version (NULL if last).

    Columns: keys, ``_ord`` (load id, NULL for a seed), ``_now``, ``_seed``, ``_hash``, ``_row``
    (the load's row), ``_trow`` (the seed's target row) and ``_first`` (whether it is the key's
    first version).
    """
    keys = loads.keys
    events = event_rows(loads, hash_column)
    elements = events if seeds is None else events.unionByName(seeds, allowMissingColumns=True)
    w = key_window(keys)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base_hash = F.first(HASH).over(upto)
    prev_hash = F.last(HASH, ignorenulls=True).over(before)
    position = F.row_number().over(w)
    marked = elements.select(
        "*",
        (position == 1).alias(FIRST),
        (
            (position == 1)
            | (base_hash.isNotNull() & F.col(HASH).isNotNull() & (F.col(HASH) != prev_hash))
        ).alias("_accepted"),
    )
    versions = marked.where("_accepted").drop("_accepted")
    return versions.select(
        "*",
        F.lead(ORD).over(w).alias(NEXT_T),
        F.lead(NOW).over(w).alias(NEXT_NOW),
    )
