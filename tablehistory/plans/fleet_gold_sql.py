"""DuckDB statements of what the functions in ``fleet_gold`` return, used to test them."""

from tablehistory.plans.fleet_sql import CONTRACT_GOLD_SQL, CONTRACT_HISTORY_SQL, TRIP_LATEST_SQL, VEHICLE_SOFT_DELETE_SQL

_TRIPS = f"""t AS (
  SELECT *, CAST(trip_start AS DATE) AS day, greatest(distance_km, 0.0) AS km
  FROM ({TRIP_LATEST_SQL}) WHERE trip_status IS DISTINCT FROM 'cancelled')"""

VEHICLE_DAY_SQL = f"""
WITH {_TRIPS},
seen AS (SELECT DISTINCT vehicle_code, CAST(meta_load_ts AS DATE) AS day FROM vehicle_feed),
days AS (SELECT day FROM t UNION SELECT day FROM seen),
valid AS (
  SELECT d.buk_vehicle_code AS code, days.day, d.suk_vehicle_key AS k
  FROM dim_vehicle d JOIN days ON days.day BETWEEN CAST(d.meta_valid_from AS DATE) AND CAST(d.meta_valid_to AS DATE)
  QUALIFY row_number() OVER (PARTITION BY code, days.day ORDER BY d.meta_valid_from DESC, k DESC) = 1),
u AS (SELECT vehicle_code, day, sum(fuel_l) AS fuel, sum(energy_kwh) AS energy, sum(km) AS km FROM t GROUP BY ALL)
SELECT v.k AS suk_vehicle_key, v.day AS snapshot_date, u.fuel AS nm_fuel_l, u.energy AS nm_energy_kwh,
  coalesce(u.km, 0.0) AS nm_actual_km,
  (SELECT max(odometer_end_km) FROM t WHERE t.vehicle_code = v.code AND t.day <= v.day) AS nm_odometer_km,
  CAST(u.day IS NOT NULL OR EXISTS (SELECT 1 FROM seen s WHERE s.vehicle_code = v.code AND s.day = v.day) AS INTEGER)
    AS flg_is_active_vehicle
FROM valid v LEFT JOIN u ON u.vehicle_code = v.code AND u.day = v.day
UNION ALL
SELECT -1, day, sum(fuel), sum(energy), sum(km), NULL, 1
FROM u WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.code = u.vehicle_code AND v.day = u.day) GROUP BY day
"""

FLEET_CONTRACT_SQL = f"""
SELECT h.contract_code AS buk_contract_code,
  coalesce((SELECT d.suk_vehicle_key FROM dim_vehicle d
    WHERE d.buk_vehicle_code = h.vehicle_code
      AND CAST(h.meta_valid_to AS DATE) BETWEEN CAST(d.meta_valid_from AS DATE) AND CAST(d.meta_valid_to AS DATE)
    ORDER BY d.meta_valid_from DESC, d.suk_vehicle_key DESC LIMIT 1), -1) AS suk_vehicle_key,
  contract_type, contract_status, contract_start_date, contract_end_date, km_limit, meta_valid_from, meta_valid_to,
  meta_is_current = 1 AS meta_is_current
FROM ({CONTRACT_HISTORY_SQL}) h
"""

CONTRACT_MILEAGE_SQL = f"""
WITH {_TRIPS},
m AS (
  SELECT c.contract_code, c.vehicle_code, c.km_limit, count(t.trip_id) AS trips, coalesce(sum(t.km), 0.0) AS driven_km
  FROM ({CONTRACT_GOLD_SQL}) c
  LEFT JOIN t ON t.vehicle_code = c.vehicle_code AND t.day >= c.contract_start_date
    AND (c.contract_end_date IS NULL OR t.day <= c.contract_end_date)
  GROUP BY ALL)
SELECT *, driven_km / nullif(km_limit, 0) AS limit_share, driven_km > km_limit AS over_limit FROM m
"""

_PAYLOAD = ("brand", "equipment", "fuel_type", "license_plate", "model_name", "notes", "registration_date", "segment_code")
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _PAYLOAD)

VEHICLE_CHANGE_LOG_SQL = f"""
WITH h AS (SELECT * FROM ({VEHICLE_SOFT_DELETE_SQL}) WHERE vehicle_code IS NOT NULL),
e AS (
  SELECT vehicle_code, meta_valid_from, row_number() OVER w AS n, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS names
  FROM h WINDOW w AS (PARTITION BY vehicle_code ORDER BY meta_valid_from))
SELECT vehicle_code, meta_valid_from AS event_ts, CASE WHEN n = 1 THEN 'created' ELSE 'changed' END AS event,
  CASE WHEN n = 1 THEN [] ELSE names END AS changed_columns
FROM e
UNION ALL
SELECT vehicle_code, meta_exec_date, 'deleted', [] FROM h
WHERE meta_is_current = 1 AND meta_valid_to < TIMESTAMP '9999-12-31 00:00:00'
"""


def _refused(job: str, feed: str, *keys: str) -> str:
    texts = ", ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    whole = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""SELECT '{job}' AS job, meta_load_ts AS load_ts, [{texts}] AS record_key, count(*) AS refused_rows
FROM (SELECT DISTINCT * FROM {feed}) WHERE {whole} GROUP BY meta_load_ts, {", ".join(keys)} HAVING count(*) > 1"""


_CONTRACTS = "(SELECT * EXCLUDE (meta_is_last_move) FROM contract_feed)"

QUARANTINE_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        *[_refused(f"vehicle_{x}_job", "vehicle_feed", "vehicle_code") for x in ("history", "history_soft_delete", "latest")],
        _refused("contract_history_job", _CONTRACTS, "contract_code"),
        _refused("contract_latest_job", _CONTRACTS, "contract_code", "vehicle_code"),
        _refused("trip_latest_job", "trip_feed", "trip_id"),
    ]
)


def _profile(feed: str, key: str) -> str:
    return f"""SELECT '{feed}' AS feed, r.*, d.n AS different FROM (
  SELECT meta_load_ts AS load_ts, count(*) AS row_count, count(DISTINCT {key}) AS key_count FROM {feed} GROUP BY 1) r
JOIN (SELECT meta_load_ts, count(*) AS n FROM (SELECT DISTINCT * FROM {feed}) GROUP BY 1) d ON d.meta_load_ts = r.load_ts"""


LOAD_PROFILE_SQL = f"""
WITH p AS ({_profile("vehicle_feed", "vehicle_code")} UNION ALL {_profile("contract_feed", "contract_code")}
  UNION ALL {_profile("trip_feed", "trip_id")}),
q AS (
  SELECT feed, load_ts, row_count, row_count - different AS repeated_rows, key_count,
    epoch(load_ts - lag(load_ts) OVER (PARTITION BY feed ORDER BY load_ts)) / 3600 AS hours_since_previous,
    CASE WHEN count(*) OVER w = 7 THEN avg(row_count) OVER w END AS usual_rows,
    CASE WHEN count(*) OVER w = 7 THEN stddev_samp(row_count) OVER w END AS usual_deviation
  FROM p WINDOW w AS (PARTITION BY feed ORDER BY load_ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, abs(row_count - usual_rows) > 3 * usual_deviation AS volume_alert FROM q
"""
