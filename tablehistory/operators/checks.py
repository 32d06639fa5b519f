"""Data-quality checks.  Each returns its violating rows; no rows means the check passes.

The generic checks take their columns and predicates as arguments; the fleet presets at the end
fix them for the vehicle, contract and daily-fact tables.  Electric means the fuel type equals
``'Elétrico'`` exactly (composed Unicode); misspellings count as non-electric, and a NULL fuel
type is neither.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehistory.functions.columns import LAST_MOVE, date_literal

log = logging.getLogger(__name__)

# Category values the fleet checks compare with, exactly as stored.
ELECTRIC = "Elétrico"  # fuel type of electric vehicles
OPERATING_LEASE = "Alug. Operacional"  # contract type of operating leases
ACTIVE = "Activo"  # contract status of active contracts
LEASE_KM_LIMIT = 2_400_000  # km limit above which a non-electric lease is implausible
ELECTRIC_KM_LIMIT = 180_000  # km limit above which an electric lease is implausible


def _pred(p: Column | str | None) -> Column:
    if p is None:
        return F.lit(True)
    return F.expr(p) if isinstance(p, str) else p


def one_active_record(df: DataFrame, keys: Sequence[str] | str, active: Column | str | None = None) -> DataFrame:
    """Keys with more than one active row, and that count as ``dup``.

    ``active`` defaults to the last-move flag being exactly ``'Y'``.  Repeated rows count
    separately.  The count is a partial aggregate, so a hot key costs no more than any other.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    active = F.col(LAST_MOVE) == F.lit("Y") if active is None else _pred(active)
    return (
        df.where(active)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("dup"))
        .where(F.col("dup") > 1)
    )


def matching_rows(
    rows: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    row_filter: Column | str | None = None,
    dim_filter: Column | str | None = None,
    columns: Sequence[str],
) -> DataFrame:
    """Rows passing ``row_filter`` whose ``key`` matches a dimension row passing ``dim_filter``.

    One output row per qualifying input row, even when several dimension rows match: the
    dimension side is reduced to its distinct matching keys and joined as a semi join.
    """
    keys = dim.where(_pred(dim_filter)).select(key)
    return rows.where(_pred(row_filter)).join(keys, key, "left_semi").select(*columns)


def forbidden_measure(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    measure: str,
    *,
    dim_filter: Column | str,
) -> DataFrame:
    """Fact rows with ``measure`` above 0 whose key is a dimension row passing ``dim_filter``."""
    return matching_rows(
        fact,
        dim,
        key,
        row_filter=F.col(measure).isNotNull() & (F.col(measure) > 0),
        dim_filter=dim_filter,
        columns=[key, measure],
    )


def limit_by_class(
    rows: DataFrame,
    dim: DataFrame,
    key: str,
    measure: str,
    limit: int,
    *,
    row_filter: Column | str | None,
    dim_filter: Column | str,
) -> DataFrame:
    """Rows passing ``row_filter`` whose ``measure`` exceeds ``limit`` on a matching dimension row."""
    return matching_rows(
        rows,
        dim,
        key,
        row_filter=_pred(row_filter) & (F.col(measure) > F.lit(limit)),
        dim_filter=dim_filter,
        columns=[key, measure],
    )


def distinct_count_exceeds(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    *,
    left_filter: Column | str | None = None,
    right_filter: Column | str | None = None,
    left_name: str = "left_count",
    right_name: str = "right_count",
) -> DataFrame:
    """One row with both distinct counts when the left does not exceed the right (a tie fails).

    Both sides are tagged and unioned, so one aggregation yields both counts, with no join.
    """
    tagged = left.where(_pred(left_filter)).select(F.lit(0).alias("_side"), F.col(left_col).cast("string").alias("_v"))
    tagged = tagged.unionByName(
        right.where(_pred(right_filter)).select(F.lit(1).alias("_side"), F.col(right_col).cast("string").alias("_v"))
    )
    counts = tagged.where(F.col("_v").isNotNull()).distinct().agg(
        F.count_if(F.col("_side") == 0).alias(left_name),
        F.count_if(F.col("_side") == 1).alias(right_name),
    )
    return counts.where(F.col(left_name) <= F.col(right_name))


def subset_coverage(
    df: DataFrame,
    *,
    scope: Column | str,
    required: Column | str,
    scope_name: str = "in_scope",
    required_name: str = "required",
) -> DataFrame:
    """One row with both counts when rows in ``scope`` outnumber those also meeting ``required``."""
    counts = df.where(_pred(scope)).agg(
        F.count(F.lit(1)).alias(scope_name),
        F.count_if(_pred(required)).alias(required_name),
    )
    return counts.where(F.col(scope_name) > F.col(required_name))


def ratio_outliers(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    group: str,
    numerator: str,
    denominator: str,
    *,
    fact_filter: Column | str | None = None,
    dim_filter: Column | str | None = None,
    label_columns: Sequence[str] = (),
    k: float = 3.0,
    center: bool = False,
    mean_name: str = "mean_ratio",
    deviation_name: str = "group_stddev",
    threshold_name: str = "threshold",
    center_name: str = "group_mean",
) -> DataFrame:
    """Entities whose mean ratio exceeds ``k`` sample deviations of their group's means.

    Per entity (``key`` with ``label_columns`` and ``group``): the mean over its fact rows of
    ``numerator / denominator``, skipping rows with a zero or NULL operand.  Per non-NULL group,
    the sample standard deviation of those means; groups with fewer than two entities drop out.
    The threshold is ``k`` deviations, plus the group mean when ``center``.

    Facts are aggregated per key before they meet the dimension, so a key that is in no dimension row, or
    has very many facts, costs one row in the join.  The group statistics are a second aggregate over one
    row per entity, joined back on the group.
    """
    dims = dim.where(_pred(dim_filter)).select(key, *label_columns, group)
    ratio = F.when(F.col(denominator) != 0, F.col(numerator) / F.col(denominator))
    per_key = fact.where(_pred(fact_filter)).groupBy(key).agg(F.avg(ratio).alias(mean_name))
    means = per_key.join(dims.distinct(), key, "inner").select(key, *label_columns, group, mean_name)
    stats = (
        means.where(F.col(group).isNotNull() & F.col(mean_name).isNotNull())
        .groupBy(group)
        .agg(F.stddev_samp(mean_name).alias(deviation_name), F.avg(mean_name).alias(center_name))
        .where(F.col(deviation_name).isNotNull())
    )
    threshold = F.lit(k) * F.col(deviation_name)
    if center:
        threshold = F.col(center_name) + threshold
    out = means.join(stats, group, "inner").withColumn(threshold_name, threshold)
    out = out.where(F.col(mean_name) > F.col(threshold_name))
    cols = [key, *label_columns, group, mean_name, deviation_name, threshold_name] + ([center_name] if center else [])
    return out.select(*cols)


def repeated_rows(
    df: DataFrame,
    key: str,
    *,
    row_filter: Column | str | None = None,
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keys with more than one row passing ``row_filter``: ``dup`` and distinct counts of columns.

    A key's different values are kept as small sets, as several distinct counts would copy every row for each.
    """
    aggs = [F.count(F.lit(1)).alias("dup")]
    for name, col in (distinct_counts or {}).items():
        aggs.append(F.size(F.collect_set(F.col(col))).cast("bigint").alias(name))
    return df.where(_pred(row_filter)).groupBy(key).agg(*aggs).where(F.col("dup") > 1)


def interval_integrity(
    df: DataFrame,
    key: str,
    *,
    current: Column | str,
    valid_from: str,
    valid_to: str,
) -> DataFrame:
    """Keys without exactly one current row, or with overlapping closed validity intervals.

    ``overlaps`` counts unordered pairs of a key's rows whose ``[from, to]`` intersect, without
    building the pairs: sorted by start, a row overlaps each earlier row whose end is at or after
    its start.  For every start that is the number of earlier starts minus the number of earlier
    rows that ended before it, computed from a running count of starts and of ends over the key's
    interval end points.
    """
    rows = df.where(F.col(key).isNotNull())
    # An interval ending before it starts is empty and intersects nothing.
    spans = rows.where(F.col(valid_from) <= F.col(valid_to))
    current_rows = rows.groupBy(key).agg(F.count_if(_pred(current)).alias("current_rows"))
    # End points: a start (+1 open interval) and an end (-1).  At equal times a start comes
    # before an end, because closed intervals touching at one point overlap.
    points = spans.select(key, F.col(valid_from).alias("_p"), F.lit(0).alias("_kind")).unionByName(
        spans.select(key, F.col(valid_to).alias("_p"), F.lit(1).alias("_kind"))
    )
    w = Window.partitionBy(key).orderBy("_p", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum(F.when(F.col("_kind") == 0, 1).otherwise(-1)).over(w), F.lit(0))
    overlaps = (
        points.select(key, "_kind", open_before.alias("_open"))
        .where(F.col("_kind") == 0)
        .groupBy(key)
        .agg(F.sum("_open").cast("bigint").alias("overlaps"))
    )
    out = current_rows.join(overlaps, key, "full_outer").select(
        key,
        F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
        F.coalesce("overlaps", F.lit(0)).cast("bigint").alias("overlaps"),
    )
    return out.where((F.col("current_rows") != 1) | (F.col("overlaps") > 0))


# ---- the fleet presets ----------------------------------------------------------------------


def is_current() -> Column:
    return F.col("meta_is_current") == F.lit(True)


def is_electric() -> Column:
    return F.col("fuel_type") == F.lit(ELECTRIC)


def is_non_electric() -> Column:
    """A known fuel type other than electric; a NULL fuel type is neither."""
    return F.col("fuel_type").isNotNull() & (F.col("fuel_type") != F.lit(ELECTRIC))


def is_lease() -> Column:
    return F.col("contract_type") == F.lit(OPERATING_LEASE)


def contract_last_move_duplicates(contract_feed: DataFrame) -> DataFrame:
    return one_active_record(contract_feed, "contract_code")


def electric_fuel_violations(fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    return forbidden_measure(fact, dim_vehicle, "suk_vehicle_key", "nm_fuel_l", dim_filter=is_current() & is_electric())


def km_limit_non_electric(contracts: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    return limit_by_class(
        contracts,
        dim_vehicle,
        "suk_vehicle_key",
        "km_limit",
        LEASE_KM_LIMIT,
        row_filter=is_current() & is_lease(),
        dim_filter=is_current() & is_non_electric(),
    )


def km_limit_electric(contracts: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    return limit_by_class(
        contracts,
        dim_vehicle,
        "suk_vehicle_key",
        "km_limit",
        ELECTRIC_KM_LIMIT,
        row_filter=is_current() & is_lease(),
        dim_filter=is_current() & is_electric(),
    )


def vehicle_contract_count_check(dim_vehicle: DataFrame, contracts: DataFrame) -> DataFrame:
    return distinct_count_exceeds(
        dim_vehicle,
        "buk_vehicle_code",
        contracts,
        "buk_contract_code",
        left_filter=is_current(),
        right_filter=is_current(),
        left_name="vehicles",
        right_name="contracts",
    )


def lease_coverage_check(contracts: DataFrame, exec_date: str | _dt.date) -> DataFrame:
    year = F.year(date_literal(exec_date))
    scope = (
        is_current()
        & (F.col("contract_status") == F.lit(ACTIVE))
        & (F.col("contract_end_date").isNull() | (F.year("contract_end_date") == year))
    )
    return subset_coverage(
        contracts, scope=scope, required=is_lease(), scope_name="num_plates_sub", required_name="nm_contracts_aov"
    )


def consumption_outliers(fact: DataFrame, dim_vehicle: DataFrame, *, center: bool = False, k: float = 3.0) -> DataFrame:
    return ratio_outliers(
        fact,
        dim_vehicle,
        "suk_vehicle_key",
        "buk_segment_key",
        "nm_fuel_l",
        "nm_actual_km",
        fact_filter=F.col("flg_is_active_vehicle") == 1,
        dim_filter=is_current(),
        label_columns=["license_plate"],
        k=k,
        center=center,
        mean_name="av_consumption_lit_km",
        deviation_name="desvio_padrao_segment",
        threshold_name="limite_superior",
        center_name="media_segment",
    )


def trip_duplicates(trip_feed: DataFrame) -> DataFrame:
    return repeated_rows(
        trip_feed,
        "trip_id",
        row_filter=F.col("trip_status") == F.lit("completed"),
        distinct_counts={"loads": "meta_load_ts", "hashes": "meta_row_hash"},
    )


def dimension_integrity(dim_vehicle: DataFrame) -> DataFrame:
    return interval_integrity(
        dim_vehicle, "buk_vehicle_code", current=is_current(), valid_from="meta_valid_from", valid_to="meta_valid_to"
    )


# ---- the verdict ----------------------------------------------------------------------------


class BlockingCheckFailed(RuntimeError):
    """Raised when a check marked blocking returns violations."""


def check_report(results: Mapping[str, DataFrame], blocking: Iterable[str] = ()) -> DataFrame:
    """One row per check: violations, ``'pass'`` / ``'fail'``, whether it blocks and stops the job.

    Lazy: each check contributes a one-row count, and the counts are unioned, so evaluating
    the report runs every check once.  A check that errors makes the report raise instead of
    classifying it.
    """
    blocking = set(blocking)
    unknown = blocking - set(results)
    if unknown:
        raise ValueError(f"blocking names unknown checks: {sorted(unknown)}")
    parts = []
    for name, df in results.items():
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(name).alias("check_name"), "violations", F.lit(name in blocking).alias("blocking")
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    status = F.when(F.col("violations") == 0, "pass").otherwise("fail")
    return report.select(
        "check_name",
        "violations",
        status.alias("status"),
        "blocking",
        ((F.col("violations") > 0) & F.col("blocking")).alias("stops_job"),
    )


def enforce(report_rows: Sequence, warn: Callable[[str], None] = log.warning) -> None:
    """Log failed non-blocking checks as warnings; raise on a failed blocking check."""
    stopping = [r["check_name"] for r in report_rows if r["stops_job"]]
    for r in report_rows:
        if r["status"] == "fail" and not r["stops_job"]:
            warn(f"check {r['check_name']} failed with {r['violations']} violating rows (not blocking)")
    if stopping:
        raise BlockingCheckFailed(f"blocking checks failed: {', '.join(stopping)}")
