"""DuckDB statements of what the functions in ``fleet_reports`` return, used to test them."""

from tablehistory.plans.fleet_sql import (
    CONTRACT_HISTORY_SQL,
    TRIP_HISTORY_SQL,
    VEHICLE_HISTORY_SQL,
    VEHICLE_LATEST_SQL,
    VEHICLE_SOFT_DELETE_REOPEN_SQL,
    VEHICLE_SOFT_DELETE_SQL,
)

FLEET_USAGE_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_vehicle_daily_snapshot),
r AS (
  SELECT f.*, d.buk_vehicle_code AS code, coalesce(s.vehicle_class, 'unknown') AS class, coalesce(s.segment_code, 'unknown') AS segment
  FROM f LEFT JOIN dim_vehicle d ON d.suk_vehicle_key = f.suk_vehicle_key LEFT JOIN segment_seed s ON s.segment_code = d.buk_segment_key),
levels AS (
  SELECT *, class AS c, segment AS g FROM r
  UNION ALL SELECT *, class, 'all' FROM r
  UNION ALL SELECT *, 'all', 'all' FROM r)
SELECT c AS vehicle_class, g AS segment_code, count(DISTINCT code) AS vehicles,
  count(*) FILTER (WHERE flg_is_active_vehicle = 1) AS active_days, sum(nm_actual_km) AS km, sum(nm_fuel_l) AS fuel_l,
  sum(nm_energy_kwh) AS energy_kwh,
  100 * sum(nm_fuel_l) FILTER (WHERE nm_actual_km > 0) / sum(nm_actual_km) FILTER (WHERE nm_fuel_l IS NOT NULL AND nm_actual_km > 0)
    AS fuel_per_100km
FROM levels GROUP BY c, g
"""

_COMPARED = ("brand", "equipment", "fuel_type", "license_plate", "model_name", "notes", "registration_date", "segment_code")
_DIFFERING = ", ".join(f"CASE WHEN bool_or(s.{c} IS DISTINCT FROM k.{c}) THEN '{c}' END" for c in _COMPARED)


def _drift(model: str, history: str, current: str, deleted: str) -> str:
    return f"""
SELECT '{model}' AS model, * EXCLUDE (n, was_deleted, no_hash, same_hash, found), CASE
    WHEN drift = 'extra' THEN NULL WHEN drift = 'missing' AND was_deleted THEN 'deleted' WHEN n > 1 THEN 'refused'
    WHEN no_hash THEN 'no_hash' WHEN same_hash THEN 'same_hash' END AS reason,
  CASE WHEN drift = 'stale' THEN found ELSE [] END AS differing_columns
FROM (
  SELECT *, CASE WHEN n > 0 AND NOT kept THEN 'missing' WHEN n = 0 AND kept THEN 'extra' WHEN n > 0 AND len(found) > 0 THEN 'stale' END AS drift
  FROM (
    SELECT coalesce(s.vehicle_code, k.vehicle_code) AS vehicle_code, count(s.vehicle_code) AS n, count(k.vehicle_code) > 0 AS kept,
      bool_or(coalesce(s.vehicle_code, '') IN (SELECT vehicle_code FROM h WHERE {deleted} AND vehicle_code IS NOT NULL)) AS was_deleted,
      bool_or(s.meta_row_hash IS NULL OR k.meta_row_hash IS NULL) AS no_hash,
      bool_or(s.meta_row_hash = k.meta_row_hash) AS same_hash,
      list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS found
    FROM source s FULL JOIN (SELECT * FROM h WHERE {current} AND vehicle_code IS NOT NULL) k ON k.vehicle_code = s.vehicle_code
    GROUP BY 1))
WHERE drift IS NOT NULL""".replace("FROM h ", f"FROM ({history}) ").replace("EXCLUDE (n,", "EXCLUDE (n, kept,")


_OPEN = "meta_valid_to = TIMESTAMP '9999-12-31 00:00:00'"

SILVER_DRIFT_SQL = f"""
WITH source AS (
  SELECT DISTINCT * FROM vehicle_feed
  WHERE meta_load_ts = (SELECT max(meta_load_ts) FROM vehicle_feed) AND vehicle_code IS NOT NULL)
SELECT model, vehicle_code, drift, reason, differing_columns FROM (
{_drift("vehicle_history_job", VEHICLE_HISTORY_SQL, "meta_is_current = 1", "false")}
UNION ALL BY NAME
{_drift("vehicle_history_soft_delete_job", VEHICLE_SOFT_DELETE_SQL, f"meta_is_current = 1 AND {_OPEN}", f"meta_is_current = 1 AND NOT {_OPEN}")}
UNION ALL BY NAME
{_drift("vehicle_latest_job", VEHICLE_LATEST_SQL, "true", "false")})
"""

USAGE_RESTATEMENTS_SQL = f"""
WITH h AS MATERIALIZED (
  SELECT *, CAST(trip_start AS DATE) AS trip_day, greatest(distance_km, 0.0) AS km, meta_valid_to + INTERVAL 1 MILLISECOND AS replaced
  FROM ({TRIP_HISTORY_SQL}) WHERE trip_status IS DISTINCT FROM 'cancelled'),
loads AS (SELECT t, lag(t) OVER (ORDER BY t) AS previous FROM (SELECT DISTINCT meta_load_ts AS t FROM trip_feed)),
state AS MATERIALIZED (
  SELECT t, vehicle_code, trip_day, count(*) AS n, sum(km) AS km
  FROM loads JOIN h ON meta_valid_from <= t AND t < replaced GROUP BY ALL),
touched AS (
  SELECT meta_valid_from AS t, vehicle_code, trip_day FROM h
  UNION SELECT replaced, vehicle_code, trip_day FROM h WHERE meta_is_current = 0),
published AS (SELECT vehicle_code, trip_day, min(t) AS first_t FROM state GROUP BY ALL)
SELECT x.t AS load_ts, x.vehicle_code, x.trip_day, coalesce(b.n, 0) AS trips_before, coalesce(a.n, 0) AS trips_after,
  coalesce(b.km, 0.0) AS km_before, coalesce(a.km, 0.0) AS km_after
FROM touched x JOIN loads USING (t) JOIN published p ON p.vehicle_code = x.vehicle_code AND p.trip_day = x.trip_day AND p.first_t < x.t
LEFT JOIN state b ON b.t = loads.previous AND b.vehicle_code = x.vehicle_code AND b.trip_day = x.trip_day
LEFT JOIN state a ON a.t = x.t AND a.vehicle_code = x.vehicle_code AND a.trip_day = x.trip_day
"""

VEHICLE_TIMELINE_SQL = f"""
WITH v AS MATERIALIZED (
  SELECT *, meta_valid_from AS a, CASE WHEN {_OPEN} THEN meta_valid_to ELSE meta_valid_to + INTERVAL 1 MILLISECOND END AS z
  FROM ({VEHICLE_SOFT_DELETE_REOPEN_SQL}) WHERE vehicle_code IS NOT NULL),
c AS MATERIALIZED (
  SELECT *, meta_valid_from AS a, CASE WHEN {_OPEN} THEN meta_valid_to ELSE meta_valid_to + INTERVAL 1 MILLISECOND END AS z
  FROM ({CONTRACT_HISTORY_SQL}) WHERE contract_status = 'Activo'),
t AS (SELECT vehicle_code, a AS t FROM v UNION SELECT vehicle_code, z FROM v UNION SELECT vehicle_code, a FROM c UNION SELECT vehicle_code, z FROM c),
p AS (SELECT vehicle_code, t, lead(t) OVER (PARTITION BY vehicle_code ORDER BY t) AS next_t FROM t),
held AS (
  SELECT p.vehicle_code, p.t, p.next_t, any_value(v.license_plate) AS license_plate, any_value(v.segment_code) AS segment_code,
    any_value(v.fuel_type) AS fuel_type, coalesce(list(c.contract_code ORDER BY c.contract_code) FILTER (WHERE c.contract_code IS NOT NULL), []) AS contracts,
    CAST(coalesce(sum(c.monthly_fee), 0) AS DECIMAL(20, 2)) AS monthly_fee
  FROM p JOIN v ON v.vehicle_code = p.vehicle_code AND v.a <= p.t AND p.t < v.z
  LEFT JOIN c ON c.vehicle_code = p.vehicle_code AND c.a <= p.t AND p.t < c.z
  GROUP BY ALL),
marked AS (
  SELECT *, row(license_plate, segment_code, fuel_type, contracts, monthly_fee) AS shown,
    lag(shown) OVER w IS NOT DISTINCT FROM shown AND lag(next_t) OVER w IS NOT DISTINCT FROM t AS goes_on
  FROM held WINDOW w AS (PARTITION BY vehicle_code ORDER BY t)),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY vehicle_code ORDER BY t) AS period FROM marked)
SELECT vehicle_code, min(t) AS period_from, nullif(max(next_t), TIMESTAMP '9999-12-31 00:00:00') AS period_to,
  any_value(license_plate) AS license_plate, any_value(segment_code) AS segment_code, any_value(fuel_type) AS fuel_type,
  any_value(contracts) AS contracts, any_value(monthly_fee) AS monthly_fee
FROM numbered GROUP BY vehicle_code, period
"""
