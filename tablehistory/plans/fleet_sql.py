"""DuckDB statements of what the fleet reports return, used to test the Spark queries.

Each runs over the fleet tables registered as views under their table names.  They are written
independently of the Spark code: correlated ``EXISTS`` where Spark uses semi joins, windows
where it joins group statistics back, a self-join of interval pairs where it sweeps end points,
correlated look-ups of each key's earlier rows where the history loads use windows, and a
recursive fold over the loads for the soft-delete history.  Parameters are those of ``fleet``.
"""

CONTRACT_LAST_MOVE_DUPLICATES_SQL = """
SELECT contract_code, count(*) AS dup
FROM contract_feed
WHERE meta_is_last_move = 'Y'
GROUP BY contract_code
HAVING count(*) > 1
"""

ELECTRIC_FUEL_VIOLATIONS_SQL = """
SELECT f.suk_vehicle_key, f.nm_fuel_l
FROM fact_vehicle_daily_snapshot f
WHERE f.nm_fuel_l > 0
  AND EXISTS (SELECT 1 FROM dim_vehicle d
              WHERE d.suk_vehicle_key = f.suk_vehicle_key AND d.meta_is_current AND d.fuel_type = 'Elétrico')
"""

KM_LIMIT_NON_ELECTRIC_SQL = """
SELECT c.suk_vehicle_key, c.km_limit
FROM dim_fleet_contract c
WHERE c.meta_is_current AND c.contract_type = 'Alug. Operacional' AND c.km_limit > 2400000
  AND EXISTS (SELECT 1 FROM dim_vehicle d
              WHERE d.suk_vehicle_key = c.suk_vehicle_key AND d.meta_is_current AND d.fuel_type <> 'Elétrico')
"""

KM_LIMIT_ELECTRIC_SQL = """
SELECT c.suk_vehicle_key, c.km_limit
FROM dim_fleet_contract c
WHERE c.meta_is_current AND c.contract_type = 'Alug. Operacional' AND c.km_limit > 180000
  AND EXISTS (SELECT 1 FROM dim_vehicle d
              WHERE d.suk_vehicle_key = c.suk_vehicle_key AND d.meta_is_current AND d.fuel_type = 'Elétrico')
"""

VEHICLE_CONTRACT_COUNT_SQL = """
SELECT v.n AS vehicles, c.n AS contracts
FROM (SELECT count(DISTINCT buk_vehicle_code) AS n FROM dim_vehicle WHERE meta_is_current) v,
     (SELECT count(DISTINCT buk_contract_code) AS n FROM dim_fleet_contract WHERE meta_is_current) c
WHERE v.n <= c.n
"""

LEASE_COVERAGE_SQL = """
WITH s AS (
  SELECT * FROM dim_fleet_contract
  WHERE meta_is_current AND contract_status = 'Activo'
    AND (contract_end_date IS NULL OR year(contract_end_date) = 2025))
SELECT count(*) AS num_plates_sub,
       count(*) FILTER (WHERE contract_type = 'Alug. Operacional') AS nm_contracts_aov
FROM s
HAVING count(*) > count(*) FILTER (WHERE contract_type = 'Alug. Operacional')
"""

_VEHICLE_MEANS = """
WITH m AS (
  SELECT f.suk_vehicle_key, d.license_plate, d.buk_segment_key,
         avg(CASE WHEN f.nm_actual_km <> 0 THEN f.nm_fuel_l / f.nm_actual_km END) AS av
  FROM fact_vehicle_daily_snapshot f
  JOIN dim_vehicle d ON d.suk_vehicle_key = f.suk_vehicle_key AND d.meta_is_current
  WHERE f.flg_is_active_vehicle = 1
  GROUP BY 1, 2, 3),
s AS (
  SELECT *, stddev_samp(av) OVER (PARTITION BY buk_segment_key) AS sd,
            avg(av) OVER (PARTITION BY buk_segment_key) AS mu
  FROM m WHERE buk_segment_key IS NOT NULL AND av IS NOT NULL)
"""

CONSUMPTION_OUTLIERS_SQL = (
    _VEHICLE_MEANS
    + """
SELECT suk_vehicle_key, license_plate, buk_segment_key, av AS av_consumption_lit_km,
       sd AS desvio_padrao_segment, 3 * sd AS limite_superior
FROM s WHERE sd IS NOT NULL AND av > 3 * sd
"""
)

CONSUMPTION_OUTLIERS_CENTERED_SQL = (
    _VEHICLE_MEANS
    + """
SELECT suk_vehicle_key, license_plate, buk_segment_key, av AS av_consumption_lit_km,
       sd AS desvio_padrao_segment, mu + 3 * sd AS limite_superior, mu AS media_segment
FROM s WHERE sd IS NOT NULL AND av > mu + 3 * sd
"""
)

TRIP_DUPLICATES_SQL = """
SELECT trip_id, count(*) AS dup, count(DISTINCT meta_load_ts) AS loads, count(DISTINCT meta_row_hash) AS hashes
FROM trip_feed
WHERE trip_status = 'completed'
GROUP BY trip_id
HAVING count(*) > 1
"""

PENDING_VEHICLE_LOADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t) AS INTEGER) AS seq, strftime(t, '%Y-%m-%d %H:%M:%S') AS load_ts
FROM (SELECT DISTINCT meta_load_ts AS t FROM vehicle_feed WHERE meta_load_ts > TIMESTAMP '2025-01-15 06:00:00')
"""

_MODELS = """
WITH models AS (
  SELECT model FROM progress_marks UNION SELECT model FROM run_log WHERE stage IN ('silver', 'gold')),
mk AS (SELECT m.model, p.last_date FROM models m LEFT JOIN progress_marks p ON p.model = m.model)
"""

MISSING_RUN_DATES_SQL = (
    _MODELS
    + """
, days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-01-30', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT mk.model, days.d AS run_date
FROM mk JOIN days
  ON (mk.last_date IS NULL AND days.d = DATE '2025-01-30')
  OR (days.d > mk.last_date AND days.d <= DATE '2025-01-30')
"""
)

ADVANCED_PROGRESS_SQL = (
    _MODELS
    + """
, r AS (
  SELECT l.model, l.status, l.run_date FROM run_log l JOIN mk ON mk.model = l.model
  WHERE mk.last_date IS NULL OR l.run_date > mk.last_date),
f AS (SELECT model, min(run_date) FILTER (WHERE status <> 'success') AS f FROM r GROUP BY model),
s AS (
  SELECT r.model, max(r.run_date) AS s FROM r LEFT JOIN f ON f.model = r.model
  WHERE r.status = 'success' AND (f.f IS NULL OR r.run_date < f.f) GROUP BY r.model)
SELECT mk.model,
       CASE WHEN mk.last_date IS NULL THEN s.s WHEN s.s IS NULL THEN mk.last_date
            ELSE greatest(mk.last_date, s.s) END AS last_date
FROM mk LEFT JOIN s ON s.model = mk.model
"""
)

BATCH_AT_LOAD_SQL = "SELECT * FROM vehicle_feed WHERE meta_load_ts = TIMESTAMP '2025-01-15 18:30:00'"

BATCH_ON_DAY_SQL = "SELECT * FROM vehicle_feed WHERE CAST(meta_load_ts AS DATE) = DATE '2025-01-15'"

SHAPED_VEHICLE_BATCH_SQL = """
SELECT vehicle_code AS vehicle_id, upper(trim(license_plate, ' ')) AS license_plate, segment_code, fuel_type,
       brand, model_name, registration_date, equipment, meta_load_ts, meta_row_hash
FROM vehicle_feed
"""

DIMENSION_INTEGRITY_SQL = """
WITH d AS (SELECT row_number() OVER () AS rid, * FROM dim_vehicle WHERE buk_vehicle_code IS NOT NULL),
c AS (SELECT buk_vehicle_code, count(*) FILTER (WHERE meta_is_current) AS current_rows FROM d GROUP BY 1),
o AS (
  SELECT a.buk_vehicle_code, count(*) AS overlaps
  FROM d a JOIN d b
    ON a.buk_vehicle_code = b.buk_vehicle_code AND a.rid < b.rid
   AND greatest(a.meta_valid_from, b.meta_valid_from) <= least(a.meta_valid_to, b.meta_valid_to)
  GROUP BY 1)
SELECT c.buk_vehicle_code, c.current_rows, coalesce(o.overlaps, 0) AS overlaps
FROM c LEFT JOIN o ON o.buk_vehicle_code = c.buk_vehicle_code
WHERE c.current_rows <> 1 OR coalesce(o.overlaps, 0) > 0
"""

VEHICLE_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_feed WHERE vehicle_code IS NOT NULL),
k AS (SELECT vehicle_code, meta_load_ts, count(*) AS n FROM d GROUP BY 1, 2 HAVING count(*) > 1)
SELECT d.*, k.n AS rows_in_load
FROM d JOIN k ON k.vehicle_code = d.vehicle_code AND k.meta_load_ts = d.meta_load_ts
"""

VEHICLE_BATCH_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_feed),
cal AS (SELECT t, row_number() OVER (ORDER BY t) AS seq FROM (SELECT DISTINCT meta_load_ts AS t FROM vehicle_feed)),
k AS (
  SELECT d.vehicle_code, cal.seq, count(*) AS n, min(d.meta_row_hash) AS h
  FROM d JOIN cal ON cal.t = d.meta_load_ts
  WHERE d.vehicle_code IS NOT NULL GROUP BY 1, 2),
l AS (
  SELECT cur.seq, cur.n, cur.h, prv.n AS pn, prv.h AS ph
  FROM k cur LEFT JOIN k prv ON prv.vehicle_code = cur.vehicle_code AND prv.seq = cur.seq - 1),
cls AS (
  SELECT seq, CASE WHEN n > 1 OR pn > 1 THEN 'conflicts' WHEN pn IS NULL THEN 'new'
                   WHEN h IS NOT NULL AND ph IS NOT NULL AND h <> ph THEN 'changed' ELSE 'unchanged' END AS kind
  FROM l),
a AS (
  SELECT seq, count(*) FILTER (WHERE kind = 'new') AS n_new, count(*) FILTER (WHERE kind = 'changed') AS n_changed,
         count(*) FILTER (WHERE kind = 'unchanged') AS n_unchanged, count(*) FILTER (WHERE kind = 'conflicts') AS n_conflicts
  FROM cls GROUP BY seq),
mis AS (
  SELECT prv.seq + 1 AS seq, count(*) AS n_missing
  FROM k prv LEFT JOIN k cur ON cur.vehicle_code = prv.vehicle_code AND cur.seq = prv.seq + 1
  WHERE cur.vehicle_code IS NULL GROUP BY 1),
nk AS (SELECT meta_load_ts AS t, count(*) AS n_null FROM d WHERE vehicle_code IS NULL GROUP BY 1)
SELECT cal.t AS load_ts, coalesce(a.n_new, 0) AS "new", coalesce(a.n_changed, 0) AS changed,
       coalesce(a.n_unchanged, 0) AS unchanged, coalesce(mis.n_missing, 0) AS missing,
       coalesce(a.n_conflicts, 0) AS conflicts, coalesce(nk.n_null, 0) AS null_keys
FROM cal LEFT JOIN a ON a.seq = cal.seq LEFT JOIN mis ON mis.seq = cal.seq LEFT JOIN nk ON nk.t = cal.t
"""


def _versions(source: str, key: str, load: str) -> str:
    """CTEs over ``source``: its distinct rows ``d`` with load id ``_t``, the NULL-key rows ``nk``,
    and ``vn``: the accepted versions of each key with the next version's load ``next_t`` and
    the key's first load ``first_t``.

    Stated row by row: a row is used when it is its key's only distinct row in the load; it is a
    new version when it is the key's first used row, or when the first used row's hash and its
    own are present and its hash differs from the latest present hash before it.
    """
    return f"""
WITH src AS (SELECT *, {load} AS _t FROM ({source})),
d AS (SELECT DISTINCT * FROM src),
nk AS (SELECT * FROM d WHERE {key} IS NULL),
g AS (SELECT {key}, _t, count(*) AS n FROM d WHERE {key} IS NOT NULL GROUP BY {key}, _t),
clean AS (SELECT d.* FROM d JOIN g ON g.{key} = d.{key} AND g._t = d._t WHERE g.n = 1),
acc AS (
  SELECT c.*,
    (SELECT c0.meta_row_hash FROM clean c0 WHERE c0.{key} = c.{key} ORDER BY c0._t LIMIT 1) AS base_h,
    (SELECT c2.meta_row_hash FROM clean c2
      WHERE c2.{key} = c.{key} AND c2._t < c._t AND c2.meta_row_hash IS NOT NULL
      ORDER BY c2._t DESC LIMIT 1) AS prev_h,
    NOT EXISTS (SELECT 1 FROM clean c3 WHERE c3.{key} = c.{key} AND c3._t < c._t) AS is_first
  FROM clean c),
v AS (SELECT * FROM acc WHERE is_first OR (base_h IS NOT NULL AND meta_row_hash IS NOT NULL AND meta_row_hash <> prev_h)),
vn AS (
  SELECT v.*,
    (SELECT min(v2._t) FROM v v2 WHERE v2.{key} = v.{key} AND v2._t > v._t) AS next_t,
    (SELECT min(v3._t) FROM v v3 WHERE v3.{key} = v.{key}) AS first_t
  FROM v)
"""


_VEHICLE_COLUMNS = (
    "vehicle_code, license_plate, segment_code, fuel_type, brand, model_name, registration_date, equipment, "
    "notes, meta_load_ts, meta_row_hash"
)
_CONTRACT_COLUMNS = (
    "contract_code, vehicle_code, contract_type, contract_status, contract_start_date, contract_end_date, "
    "km_limit, monthly_fee, services, lessor_name, meta_load_ts, meta_row_hash"
)
_TRIP_COLUMNS = (
    "trip_id, vehicle_code, driver_code, trip_start, trip_end, distance_km, fuel_l, energy_kwh, "
    "odometer_end_km, trip_status, meta_load_ts, meta_row_hash"
)
_OPEN = "TIMESTAMP '9999-12-31 00:00:00'"
_DAY = "CAST(CAST({} AS DATE) AS TIMESTAMP)"


def _history(columns: str, key: str, source: str, load: str, start: str, close: str) -> str:
    return (
        _versions(source, key, load)
        + f"""
SELECT {columns}, _t AS meta_exec_date, {start.format('_t')} AS meta_valid_from,
       CASE WHEN next_t IS NULL THEN {_OPEN} ELSE {close.format('next_t')} END AS meta_valid_to,
       CAST(CASE WHEN next_t IS NULL THEN 1 ELSE 0 END AS INTEGER) AS meta_is_current
FROM vn
UNION ALL
SELECT {columns}, _t, {start.format('_t')}, {_OPEN}, CAST(1 AS INTEGER) FROM nk
"""
    )


def _latest(columns: str, key: str, source: str) -> str:
    return (
        _versions(source, key, "meta_load_ts")
        + f"""
SELECT {columns}, _t AS meta_exec_date FROM vn WHERE next_t IS NULL
UNION ALL
SELECT {columns}, _t FROM nk
"""
    )


VEHICLE_HISTORY_SQL = _history(
    _VEHICLE_COLUMNS, "vehicle_code", f"SELECT {_VEHICLE_COLUMNS} FROM vehicle_feed", "meta_load_ts",
    _DAY, _DAY + " - INTERVAL 1 DAY",
)

VEHICLE_HALF_OPEN_HISTORY_SQL = _history(
    _VEHICLE_COLUMNS, "vehicle_code", f"SELECT {_VEHICLE_COLUMNS} FROM vehicle_feed", _DAY.format("meta_load_ts"),
    "{}", "{}",
)

CONTRACT_HISTORY_SQL = _history(
    _CONTRACT_COLUMNS, "contract_code", f"SELECT {_CONTRACT_COLUMNS} FROM contract_feed", "meta_load_ts",
    "{}", "{} - INTERVAL 1 MILLISECOND",
)

TRIP_HISTORY_SQL = _history(
    _TRIP_COLUMNS, "trip_id", f"SELECT {_TRIP_COLUMNS} FROM trip_feed", "meta_load_ts", "{}", "{} - INTERVAL 1 MILLISECOND"
)

VEHICLE_LATEST_SQL = _latest(_VEHICLE_COLUMNS, "vehicle_code", f"SELECT {_VEHICLE_COLUMNS} FROM vehicle_feed")

TRIP_LATEST_SQL = _latest(_TRIP_COLUMNS, "trip_id", f"SELECT {_TRIP_COLUMNS} FROM trip_feed")

CONTRACT_GOLD_SQL = (
    _versions(f"SELECT {_CONTRACT_COLUMNS} FROM contract_feed WHERE meta_is_last_move = 'Y'", "contract_code", "meta_load_ts")
    + f"""
SELECT {_CONTRACT_COLUMNS}, first_t AS meta_created_at,
       CASE WHEN _t = first_t THEN NULL ELSE _t END AS meta_updated_at
FROM vn WHERE next_t IS NULL
"""
)

TRIP_APPEND_SQL = f"""
SELECT {_TRIP_COLUMNS}, meta_load_ts AS meta_exec_date, CAST(1 AS INTEGER) AS meta_is_current FROM trip_feed
"""

VEHICLE_STATE_AS_OF_SQL = f"""
SELECT {_VEHICLE_COLUMNS}, meta_valid_from, meta_valid_to, meta_is_current
FROM ({VEHICLE_HISTORY_SQL})
WHERE vehicle_code IS NOT NULL
  AND CAST(meta_valid_from AS DATE) <= DATE '2025-01-20' AND DATE '2025-01-20' <= CAST(meta_valid_to AS DATE)
"""

SEGMENT_LOOKUP_SQL = """
SELECT segment_code, segment_name, vehicle_class, default_km_limit, electric_only FROM segment_seed
"""

GOLD_CONTRACT_BY_DAY_SQL = (
    _versions(
        f"SELECT {_CONTRACT_COLUMNS} FROM contract_feed WHERE meta_is_last_move = 'Y'",
        "contract_code",
        _DAY.format("meta_load_ts"),
    )
    + f"""
SELECT {_CONTRACT_COLUMNS}, first_t AS meta_created_at,
       CASE WHEN _t = first_t THEN NULL ELSE _t END AS meta_updated_at
FROM vn WHERE next_t IS NULL
"""
)

GOLD_CONTRACT_FROM_HISTORY_SQL = (
    _versions(f"SELECT {_CONTRACT_COLUMNS} FROM contract_feed", "contract_code", "meta_load_ts")
    + f"""
SELECT {_CONTRACT_COLUMNS}, TIMESTAMP '2025-01-31 00:00:00' AS meta_created_at,
       CAST(NULL AS TIMESTAMP) AS meta_updated_at
FROM vn WHERE next_t IS NULL
"""
)


def _soft_delete(now: str | None, delete_end: str, reopen: bool) -> str:
    """The soft-delete history as a fold over the loads: a recursive CTE carries each key's state.

    ``st`` holds, per key and load number, the key's status after that load (``none``, ``live``
    or ``deleted``), the hash and processing time of its newest version, and what the load did
    (``insert``, ``change``, ``reopen``, ``delete`` or nothing).  Versions start at the loads that
    inserted, changed or reopened the key, and end at the key's next such event or delete.
    """
    now_of = "cal._t" if now is None else f"TIMESTAMP '{now}'"
    reopened = "TRUE" if reopen else "FALSE"
    return f"""
WITH RECURSIVE d AS (SELECT DISTINCT {_VEHICLE_COLUMNS} FROM vehicle_feed),
cal AS (SELECT t AS _t, row_number() OVER (ORDER BY t) AS seq FROM (SELECT DISTINCT meta_load_ts AS t FROM d)),
g AS (
  SELECT vehicle_code, meta_load_ts, count(*) AS n, min(meta_row_hash) AS h
  FROM d WHERE vehicle_code IS NOT NULL GROUP BY 1, 2),
ev AS (
  SELECT g.vehicle_code, cal.seq, g.n > 1 AS conflict, CASE WHEN g.n = 1 THEN g.h END AS h
  FROM g JOIN cal ON cal._t = g.meta_load_ts),
st AS (
  SELECT vehicle_code, CAST(0 AS BIGINT) AS seq, 'none' AS status, CAST(NULL AS VARCHAR) AS h,
         CAST(NULL AS TIMESTAMP) AS ex, 'nothing' AS event
  FROM (SELECT DISTINCT vehicle_code FROM ev)
  UNION ALL
  SELECT s.vehicle_code, cal.seq,
    CASE
      WHEN s.status = 'none' AND e.seq IS NOT NULL AND NOT e.conflict THEN 'live'
      WHEN s.status = 'live' AND e.seq IS NULL AND s.ex < cal._t THEN 'deleted'
      WHEN s.status = 'deleted' AND {reopened} AND e.seq IS NOT NULL AND NOT e.conflict THEN 'live'
      ELSE s.status END,
    CASE
      WHEN s.status = 'none' AND e.seq IS NOT NULL AND NOT e.conflict THEN e.h
      WHEN s.status = 'live' AND e.seq IS NOT NULL AND NOT e.conflict
           AND s.h IS NOT NULL AND e.h IS NOT NULL AND s.h <> e.h THEN e.h
      WHEN s.status = 'deleted' AND {reopened} AND e.seq IS NOT NULL AND NOT e.conflict THEN e.h
      ELSE s.h END,
    CASE
      WHEN s.status = 'none' AND e.seq IS NOT NULL AND NOT e.conflict THEN {now_of}
      WHEN s.status = 'live' AND e.seq IS NOT NULL AND NOT e.conflict
           AND s.h IS NOT NULL AND e.h IS NOT NULL AND s.h <> e.h THEN {now_of}
      WHEN s.status = 'live' AND e.seq IS NULL AND s.ex < cal._t THEN {now_of}
      WHEN s.status = 'deleted' AND {reopened} AND e.seq IS NOT NULL AND NOT e.conflict THEN {now_of}
      ELSE s.ex END,
    CASE
      WHEN s.status = 'none' AND e.seq IS NOT NULL AND NOT e.conflict THEN 'insert'
      WHEN s.status = 'live' AND e.seq IS NOT NULL AND NOT e.conflict
           AND s.h IS NOT NULL AND e.h IS NOT NULL AND s.h <> e.h THEN 'change'
      WHEN s.status = 'live' AND e.seq IS NULL AND s.ex < cal._t THEN 'delete'
      WHEN s.status = 'deleted' AND {reopened} AND e.seq IS NOT NULL AND NOT e.conflict THEN 'reopen'
      ELSE 'nothing' END
  FROM st s
  JOIN cal ON cal.seq = s.seq + 1
  LEFT JOIN ev e ON e.vehicle_code = s.vehicle_code AND e.seq = cal.seq),
starts AS (SELECT s.vehicle_code, s.seq, s.ex FROM st s WHERE s.event IN ('insert', 'change', 'reopen')),
ends AS (
  SELECT v.vehicle_code, v.seq, v.ex,
    (SELECT min(s2.seq) FROM st s2 WHERE s2.vehicle_code = v.vehicle_code AND s2.seq > v.seq
       AND s2.event IN ('change', 'reopen', 'delete')) AS end_seq
  FROM starts v),
versions AS (
  SELECT e.vehicle_code, e.seq, e.ex, s2.event AS end_event, s2.ex AS end_ex, c2._t AS end_t,
    EXISTS (SELECT 1 FROM st s3 WHERE s3.vehicle_code = e.vehicle_code AND s3.seq > e.end_seq
              AND s3.event = 'reopen') AS reopened_later
  FROM ends e
  LEFT JOIN st s2 ON s2.vehicle_code = e.vehicle_code AND s2.seq = e.end_seq
  LEFT JOIN cal c2 ON c2.seq = e.end_seq)
SELECT {_VEHICLE_COLUMNS.replace('vehicle_code,', 'r.vehicle_code,', 1)},
  CASE WHEN v.end_event = 'delete' THEN v.end_ex ELSE v.ex END AS meta_exec_date,
  c._t AS meta_valid_from,
  CASE WHEN v.end_event IS NULL THEN {_OPEN}
       WHEN v.end_event = 'delete' THEN {delete_end.format('v.end_t')}
       ELSE v.end_t - INTERVAL 1 MILLISECOND END AS meta_valid_to,
  CAST(CASE WHEN v.end_event IN ('change', 'reopen') THEN 0
            WHEN v.end_event = 'delete' AND v.reopened_later THEN 0 ELSE 1 END AS INTEGER) AS meta_is_current
FROM versions v
JOIN cal c ON c.seq = v.seq
JOIN d r ON r.vehicle_code = v.vehicle_code AND r.meta_load_ts = c._t
UNION ALL
SELECT {_VEHICLE_COLUMNS}, {now_of.replace('cal._t', 'meta_load_ts')}, meta_load_ts, {_OPEN}, CAST(1 AS INTEGER)
FROM d WHERE vehicle_code IS NULL
"""


VEHICLE_SOFT_DELETE_SQL = _soft_delete(None, "{} - INTERVAL 1 MILLISECOND", reopen=False)
VEHICLE_SOFT_DELETE_DAY_BEFORE_SQL = _soft_delete(None, "{} - INTERVAL 1 DAY", reopen=False)
VEHICLE_SOFT_DELETE_REOPEN_SQL = _soft_delete(None, "{} - INTERVAL 1 MILLISECOND", reopen=True)
VEHICLE_SOFT_DELETE_BACKFILL_SQL = _soft_delete("2030-01-01 00:00:00", "{} - INTERVAL 1 MILLISECOND", reopen=False)

LIVE_VEHICLES_SQL = f"""
SELECT {_VEHICLE_COLUMNS}, meta_valid_from
FROM ({VEHICLE_SOFT_DELETE_SQL})
WHERE vehicle_code IS NOT NULL AND meta_is_current = 1 AND meta_valid_to = {_OPEN}
"""

RUN_SUMMARY_SQL = """
WITH r AS (
  SELECT * FROM (SELECT DISTINCT * FROM run_log)
  QUALIFY row_number() OVER (PARTITION BY run_id, stage, model ORDER BY logged_at DESC, elapsed DESC) = 1)
SELECT run_id, stage, max(run_date) AS run_date,
  map_from_entries(coalesce(list({'k': model, 'v': elapsed}) FILTER (WHERE status = 'success'), [])) AS successful,
  coalesce(list_sort(list(DISTINCT model) FILTER (WHERE status <> 'success')), []) AS failed_models,
  map_from_entries(coalesce(list({'k': model, 'v': substr(message, 1, 200)})
    FILTER (WHERE status <> 'success' AND message IS NOT NULL AND length(message) > 0), [])) AS errors
FROM r GROUP BY run_id, stage
"""

_GATE_CHECKS = {
    "one_active_record": CONTRACT_LAST_MOVE_DUPLICATES_SQL,
    "electric_fuel_violations": ELECTRIC_FUEL_VIOLATIONS_SQL,
    "km_limit_non_electric": KM_LIMIT_NON_ELECTRIC_SQL,
    "km_limit_electric": KM_LIMIT_ELECTRIC_SQL,
    "vehicle_contract_count_check": VEHICLE_CONTRACT_COUNT_SQL,
    "lease_coverage_check": LEASE_COVERAGE_SQL,
    "consumption_outliers": CONSUMPTION_OUTLIERS_SQL,
}

FLEET_QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS violations,
       CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status,
       FALSE AS blocking, FALSE AS stops_job
FROM ({sql})"""
    for name, sql in _GATE_CHECKS.items()
)

VEHICLE_SNAPSHOT_SQL = f"""
SELECT {_VEHICLE_COLUMNS}, meta_load_ts AS meta_exec_date,
       CAST(CASE WHEN meta_load_ts = (SELECT max(meta_load_ts) FROM vehicle_feed) THEN 1 ELSE 0 END AS INTEGER)
         AS meta_is_current,
       meta_load_ts AS meta_created_at
FROM vehicle_feed
"""

VEHICLE_DAILY_USAGE_SQL = f"""
SELECT vehicle_code, CAST(trip_start AS DATE) AS usage_date, count(*) AS trips,
       coalesce(sum(distance_km) FILTER (WHERE distance_km >= 0), 0.0) AS km,
       sum(fuel_l) AS fuel_l, sum(energy_kwh) AS energy_kwh,
       count(*) FILTER (WHERE trip_status = 'in_progress') AS in_progress_trips,
       count(*) FILTER (WHERE distance_km < 0) AS negative_distance_trips,
       max(odometer_end_km) AS max_odometer_km
FROM ({TRIP_LATEST_SQL})
WHERE trip_status <> 'cancelled' AND trip_start IS NOT NULL
GROUP BY 1, 2
"""
