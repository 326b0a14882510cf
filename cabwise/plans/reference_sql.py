"""Reference SQL (DuckDB dialect) stating what several jobs return.

Means of 3-decimal distances are taken over milli-km integers and rounded
directly, so a mean that falls exactly on a tie rounds half-even.

Each constant reads the raw input tables as views named after them
(staff, attendance, roster, hub_sites, vendor_contracts, fleet_units,
trip_sheets) and is compared with the Spark job in the tests.  Shared
definitions are common table expressions composed below.
"""

from __future__ import annotations


def _r(x: str, n: int) -> str:
    """Round half-even to n decimals of the scaled double."""
    s = f"{10 ** n}.0"
    return f"(round_even(({x}) * {s}, 0) / {s})"


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    # CASE rather than greatest/least, which skip NULLs: a NULL coordinate gives NULL
    return f"(2 * 6371.0088 * asin(sqrt(CASE WHEN ({a}) < 0 THEN 0.0 WHEN ({a}) > 1 THEN 1.0 ELSE ({a}) END)))"


def _mean_r(x: str, din: int, dout: int) -> str:
    """Mean of values with din decimals, summed as integers, rounded half-even to dout."""
    return f"(round_even(sum(round_even(({x}) * {10 ** din}.0, 0)::BIGINT) / (count({x}) * {10 ** (din - dout)}), 0) / {10 ** dout}.0)"


OFFICE_KM = _r(_hav("home_lat", "home_lon", "11.0168", "76.9558"), 3)
_SHIFT_PADDED = "(CASE WHEN regexp_full_match(trim(l.transport_shift), '[0-9]:[0-9]{2}') THEN '0' || trim(l.transport_shift) ELSE trim(l.transport_shift) END)"

# Current employee table: latest version per employee, normalised codes.
CURRENT_STAFF_CTE = f"""
cur AS (
  SELECT l.employee_id, l.updated_at,
    CASE WHEN lower(trim(l.gender)) IN ('female', 'f') THEN 'Female'
         WHEN lower(trim(l.gender)) IN ('male', 'm') THEN 'Male' END AS gender,
    h.hub_name AS hub,
    l.uses_company_transport,
    CASE WHEN {_SHIFT_PADDED} IN ('03:30', '04:30', 'NON_TRANSPORT') THEN {_SHIFT_PADDED} END AS transport_shift,
    upper(trim(l.extension_category)) AS extension_category,
    l.shift_logout, l.predicted_extension_minutes, l.home_lat, l.home_lon,
    trim(l.status) AS status, l.tenure_days
  FROM (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) = 1) l
  LEFT JOIN hub_sites h ON lower(trim(l.hub)) = lower(trim(h.hub_name))
),
users AS (
  SELECT * FROM cur WHERE uses_company_transport AND transport_shift IN ('03:30', '04:30')
),
scored AS (
  SELECT *, {OFFICE_KM} AS km,
    hour(shift_logout) AS logout_hour,
    coalesce(gender = 'Female' AND hour(shift_logout) IN (0, 3, 4), false) AS escort
  FROM cur
)"""

# Cleaned attendance: latest arrival per (date, employee_id) with the documented tie-breaks.
CLEAN_ATTENDANCE_CTE = """
ca AS (
  SELECT date, employee_id, upper(trim(attendance_status)) AS attendance_status, scheduled_logout, actual_logout,
    overtime_minutes, upper(trim(operational_event)) AS operational_event, transport_shift, extension_category,
    uses_company_transport, recorded_at
  FROM attendance
  QUALIFY row_number() OVER (
    PARTITION BY date, employee_id
    ORDER BY recorded_at DESC, actual_logout DESC NULLS LAST, overtime_minutes DESC NULLS LAST,
             attendance_status ASC NULLS LAST, operational_event ASC NULLS LAST) = 1
)"""

# Cleaned roster: one row per (date, employee_id), normalised ridden time and hub.
CLEAN_ROSTER_CTE = """
rr AS (
  SELECT date, employee_id, min(actual_logout) AS actual_logout, min(hub) AS hub, min(shift) AS shift
  FROM roster GROUP BY date, employee_id
),
cr AS (
  SELECT r.date, r.employee_id,
    CASE WHEN regexp_full_match(trim(r.actual_logout), '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN lpad(split_part(trim(r.actual_logout), ':', 1), 2, '0') || ':' || split_part(trim(r.actual_logout), ':', 2) || ':'
              || coalesce(nullif(split_part(trim(r.actual_logout), ':', 3), ''), '00')
         ELSE trim(r.actual_logout) END AS actual_logout,
    h.hub_name AS hub, r.shift
  FROM rr r LEFT JOIN hub_sites h ON lower(trim(r.hub)) = lower(trim(h.hub_name))
),
ros AS (SELECT *, CASE WHEN actual_logout = '04:30:00' THEN 1 ELSE 0 END AS extended FROM cr)"""

CURRENT_STAFF_SQL = f"WITH {CURRENT_STAFF_CTE} SELECT * FROM cur"

TRANSPORT_USERS_SQL = f"WITH {CURRENT_STAFF_CTE} SELECT employee_id, hub, transport_shift, home_lat, home_lon FROM users"

DROP_ELIGIBILITY_SQL = f"""WITH {CURRENT_STAFF_CTE}, d AS (SELECT employee_id, {OFFICE_KM} AS d FROM users)
SELECT employee_id, {_r('d', 2)} AS distance_from_office_km,
  CASE WHEN d <= 18 THEN 'FULL_HOME_DROP' WHEN d <= 25 THEN 'CONDITIONAL_APPROVAL' ELSE 'HUB_DROP_ONLY' END AS transport_eligibility,
  coalesce(d <= 18, false) AS within_safe_radius,
  coalesce(d <= 25, false) AS requires_home_drop
FROM d"""

OPERATIONAL_ZONES_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT employee_id, km AS distance_km,
  CASE WHEN km IS NULL THEN NULL WHEN km <= 8 THEN 'CORE_ZONE' WHEN km <= 18 THEN 'NORMAL_OPERATION_ZONE'
       WHEN km <= 25 THEN 'EXTENDED_OPERATION_ZONE' ELSE 'HIGH_COST_ZONE' END AS operational_zone
FROM scored"""

GEOFENCE_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT employee_id, km AS distance_km, coalesce(km <= 40, false) AS within_radius,
  coalesce(home_lat BETWEEN 10.5 AND 11.5 AND home_lon BETWEEN 76.5 AND 77.5, false) AS in_box
FROM scored"""

LOGIN_SHIFT_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT employee_id, transport_shift,
  CASE transport_shift WHEN '03:30' THEN '18:30' WHEN '04:30' THEN '19:30' WHEN 'NON_TRANSPORT' THEN 'NON_TRANSPORT' END AS login_shift
FROM cur"""

ESCORT_POLICY_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT employee_id, logout_hour, escort AS requires_security_escort FROM scored"""

SAFETY_PRIORITY_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT employee_id, least(1.0 + CASE WHEN gender = 'Female' THEN 3.0 ELSE 0.0 END
  + CASE WHEN coalesce(logout_hour IN (0, 3, 4), false) THEN 3.0 ELSE 0.0 END, 10.0) AS safety_priority_score
FROM scored"""

SPATIAL_RISK_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT employee_id, least(1.0 + CASE WHEN km > 18 THEN 2.0 ELSE 0.0 END + CASE WHEN km > 25 THEN 1.5 ELSE 0.0 END
  + CASE WHEN transport_shift IN ('03:30', '04:30') THEN 2.0 ELSE 0.0 END + CASE WHEN gender = 'Female' THEN 3.0 ELSE 0.0 END, 10.0)
  AS spatial_risk_score
FROM scored"""

_FATIGUE = """least(1.0 + CASE WHEN extension_category = 'EXTEND_TO_0430' THEN 2.0 WHEN extension_category = 'EXTEND_BEYOND_0630' THEN 4.0 ELSE 0.0 END
  + CASE WHEN km > 25 THEN 2.5 ELSE 0.0 END + CASE WHEN transport_shift = '03:30' THEN 1.5 ELSE 0.0 END, 10.0)"""

FATIGUE_RISK_SQL = f"WITH {CURRENT_STAFF_CTE} SELECT employee_id, {_FATIGUE} AS fatigue_risk_score FROM scored"

CHURN_RISK_SQL = f"""WITH {CURRENT_STAFF_CTE}, p AS (
  SELECT employee_id, least({_r('''0.08 + CASE WHEN km > 25 THEN 0.08 WHEN km > 18 THEN 0.04 ELSE 0.0 END
    + CASE WHEN extension_category = 'EXTEND_BEYOND_0630' THEN 0.10 WHEN extension_category = 'EXTEND_TO_0430' THEN 0.05 ELSE 0.0 END
    + CASE WHEN km <= 18 THEN 0.0 WHEN km <= 25 THEN 0.03 ELSE 0.07 END
    + CASE WHEN gender = 'Female' AND transport_shift IN ('03:30', '04:30') THEN 0.03 ELSE 0.0 END
    + CASE WHEN predicted_extension_minutes >= 90 THEN 0.05 ELSE 0.0 END''', 4)}, 0.45) AS churn_probability
  FROM scored)
SELECT employee_id, churn_probability, least(churn_probability * (0.08 / 0.08), 0.60) AS scaled_probability FROM p"""

EMPLOYEE_PROFILE_SQL = f"""WITH {CURRENT_STAFF_CTE}, p AS (SELECT *, {_r(_hav('home_lat', 'home_lon', '11.0168', '76.9558'), 2)} AS km2 FROM scored WHERE status = 'Active')
SELECT employee_id, hub, transport_shift, strftime(shift_logout, '%H:%M:%S') AS shift_logout_text, km2 AS distance_km,
  coalesce(uses_company_transport, false) AS is_transport_user,
  coalesce(transport_shift IN ('03:30', '04:30'), false) AS is_night_shift,
  coalesce(transport_shift IN ('03:30', '04:30'), false) AS is_transport_login_shift,
  coalesce(km2 > 25, false) AS is_long_distance_employee,
  coalesce(km > 18 AND km <= 25, false) AS requires_special_approval,
  escort OR coalesce(km2 > 25, false) AS is_high_risk_route,
  {_FATIGUE} AS fatigue_risk_score
FROM p"""

_PX = "(6371008.8 * cos(radians(11.045706877864594)) * radians({lon} - 77.01213631503671) + 500000.0)"
_PY = "(6371008.8 * radians({lat} - 11.045706877864594))"

NEAREST_HUB_SQL = f"""WITH {CURRENT_STAFF_CTE},
p AS (SELECT employee_id, hub, {_PX.format(lon='home_lon')} AS x, {_PY.format(lat='home_lat')} AS y FROM users WHERE home_lat IS NOT NULL AND home_lon IS NOT NULL),
hh AS (SELECT hub_name, hub_ord, {_PX.format(lon='longitude')} AS hx, {_PY.format(lat='latitude')} AS hy FROM hub_sites),
d AS (SELECT p.employee_id, p.hub, hh.hub_name, sqrt(pow(p.x - hh.hx, 2) + pow(p.y - hh.hy, 2)) AS dm,
        row_number() OVER (PARTITION BY p.employee_id ORDER BY sqrt(pow(p.x - hh.hx, 2) + pow(p.y - hh.hy, 2)), hh.hub_ord) AS rn
      FROM p, hh)
SELECT employee_id, hub AS assigned_hub, hub_name AS pickup_hub, {_r('dm / 1000.0', 2)} AS pickup_distance_km,
  NOT coalesce(hub_name = hub, false) AS changed
FROM d WHERE rn = 1"""

HUB_ALLOCATION_SQL = f"""WITH {CURRENT_STAFF_CTE},
p AS (SELECT employee_id, {_PX.format(lon='home_lon')} AS x, {_PY.format(lat='home_lat')} AS y,
        coalesce(gender = 'Female' AND hour(shift_logout) IN (0, 3, 4), false) AS escort
      FROM users WHERE home_lat IS NOT NULL AND home_lon IS NOT NULL),
hh AS (SELECT hub_name, hub_ord, {_PX.format(lon='longitude')} AS hx, {_PY.format(lat='latitude')} AS hy FROM hub_sites),
d AS (SELECT p.employee_id, p.escort, hh.hub_name,
        {_r('sqrt(pow(p.x - hh.hx, 2) + pow(p.y - hh.hy, 2)) / 1000.0', 2)} AS km,
        row_number() OVER (PARTITION BY p.employee_id ORDER BY sqrt(pow(p.x - hh.hx, 2) + pow(p.y - hh.hy, 2)), hh.hub_ord) AS rn
      FROM p, hh)
SELECT hub_name AS pickup_hub, count(*) AS employee_count, {_mean_r('km', 2, 2)} AS avg_pickup_distance_km,
  count(*) FILTER (WHERE escort) AS escort_required_count
FROM d WHERE rn = 1 GROUP BY hub_name"""

ASSIGNED_HUB_DISTANCE_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT c.employee_id, c.hub, {_r(_hav('c.home_lat', 'c.home_lon', 'h.latitude', 'h.longitude'), 3)} AS hub_distance_km
FROM cur c JOIN hub_sites h ON c.hub = h.hub_name"""

ESCORT_SEGMENTS_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT employee_id, hub, transport_shift, hour(shift_logout) AS logout_hour
FROM users WHERE gender = 'Female' AND hour(shift_logout) IN (0, 3, 4)"""

WORKFORCE_KPIS_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT count(*) AS employees, coalesce(avg(predicted_extension_minutes), 0.0) AS avg_extension_minutes,
  count(*) FILTER (WHERE least(1.0 + CASE WHEN gender = 'Female' THEN 3.0 ELSE 0.0 END
        + CASE WHEN coalesce(logout_hour IN (0, 3, 4), false) THEN 3.0 ELSE 0.0 END, 10.0) >= 7) AS high_priority_count,
  coalesce({_mean_r('km', 3, 2)}, 0.0) AS avg_distance_km
FROM scored"""

HUB_SHIFT_SUMMARY_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT hub, transport_shift, count(*) AS riders, {_mean_r('km', 3, 2)} AS avg_distance_km,
  count(*) FILTER (WHERE escort) AS escorts, count(*) FILTER (WHERE gender = 'Female') AS female_riders
FROM scored WHERE uses_company_transport AND transport_shift IN ('03:30', '04:30') AND hub IS NOT NULL
GROUP BY hub, transport_shift"""

DISTANCE_STATS_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT hub, count(*) AS riders, avg(km) AS mean_km, quantile_cont(km, 0.5) AS median_km, min(km) AS min_km, max(km) AS max_km,
  quantile_cont(km, 0.99) AS p99_km
FROM scored WHERE uses_company_transport AND transport_shift IN ('03:30', '04:30') AND hub IS NOT NULL
  AND home_lat IS NOT NULL AND home_lon IS NOT NULL
GROUP BY hub"""

HUB_SHIFT_CROSSTAB_SQL = f"""WITH {CURRENT_STAFF_CTE}
SELECT h.hub_name AS hub,
  count(c.employee_id) FILTER (WHERE c.transport_shift = '03:30') AS shift_0330,
  count(c.employee_id) FILTER (WHERE c.transport_shift = '04:30') AS shift_0430,
  count(c.employee_id) FILTER (WHERE c.transport_shift = 'NON_TRANSPORT') AS non_transport,
  count(c.employee_id) FILTER (WHERE c.employee_id IS NOT NULL AND c.transport_shift IS NULL) AS shift_unknown
FROM hub_sites h LEFT JOIN cur c ON c.hub = h.hub_name
GROUP BY h.hub_name"""

HUB_LOAD_SQL = f"""WITH {CURRENT_STAFF_CTE}, n AS (SELECT hub, count(*) AS riders FROM users WHERE hub IS NOT NULL GROUP BY hub)
SELECT h.hub_name, coalesce(n.riders, 0) AS riders,
  CASE WHEN h.max_capacity > 0 THEN {_r('coalesce(n.riders, 0) / h.max_capacity', 2)} ELSE 0.0 END AS load_ratio,
  CASE WHEN h.operational_radius_km > 0 THEN {_r('coalesce(n.riders, 0) / (pi() * h.operational_radius_km * h.operational_radius_km)', 2)} ELSE 0.0 END AS density_per_km2,
  coalesce(coalesce(n.riders, 0) > h.max_capacity, false) AS over_capacity
FROM hub_sites h LEFT JOIN n ON n.hub = h.hub_name"""

CATEGORY_DISTRIBUTION_SQL = f"""WITH {CURRENT_STAFF_CTE},
long AS (
  SELECT 'gender' AS column_name, gender AS value FROM cur UNION ALL
  SELECT 'hub', hub FROM cur UNION ALL
  SELECT 'transport_shift', transport_shift FROM cur UNION ALL
  SELECT 'extension_category', extension_category FROM cur UNION ALL
  SELECT 'status', status FROM cur),
c AS (SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share,
  row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS rank
FROM c"""

DISTANCE_OUTLIERS_SQL = f"""WITH {CURRENT_STAFF_CTE},
p AS (SELECT employee_id, hub, km FROM scored WHERE uses_company_transport AND transport_shift IN ('03:30', '04:30')
      AND home_lat IS NOT NULL AND home_lon IS NOT NULL),
t AS (SELECT quantile_cont(km, 0.99) AS threshold_km FROM p)
SELECT employee_id, hub, km, threshold_km FROM p, t WHERE km > threshold_km"""

CLEAN_ATTENDANCE_SQL = f"WITH {CLEAN_ATTENDANCE_CTE} SELECT * FROM ca"

EFFECTIVE_LOGOUT_SQL = f"""WITH {CLEAN_ATTENDANCE_CTE}
SELECT date, employee_id, CASE WHEN overtime_minutes IS NOT NULL THEN greatest(overtime_minutes, 0) END AS overtime_floored,
  scheduled_logout + to_minutes(CASE WHEN overtime_minutes IS NOT NULL THEN greatest(overtime_minutes, 0) END) AS effective_logout,
  strftime(scheduled_logout + to_minutes(CASE WHEN overtime_minutes IS NOT NULL THEN greatest(overtime_minutes, 0) END), '%H:%M:%S') AS effective_logout_time
FROM ca"""

RULE_DISPATCH_WAVE_SQL = f"""WITH {CLEAN_ATTENDANCE_CTE}
SELECT date, employee_id,
  CASE WHEN NOT coalesce(uses_company_transport, false) THEN 'NO_TRANSPORT'
       WHEN transport_shift = '03:30' THEN CASE WHEN extension_category = 'EXTEND_TO_0430' THEN '04:30' ELSE '03:30' END
       WHEN transport_shift = '04:30' THEN '04:30' ELSE 'NO_TRANSPORT' END AS dispatch_wave
FROM ca"""

DISPATCH_REQUIRED_SQL = f"""WITH {CLEAN_ATTENDANCE_CTE}
SELECT date, employee_id, coalesce(uses_company_transport, false)
  AND coalesce(hour(actual_logout) < 6 OR (hour(actual_logout) = 6 AND minute(actual_logout) <= 30), false) AS dispatch_required
FROM ca"""

ROUTE_RISK_SQL = f"""WITH {CURRENT_STAFF_CTE}, {CLEAN_ATTENDANCE_CTE},
s AS (SELECT ca.date, ca.employee_id,
  CASE WHEN sc.km > 25 THEN 2.0 WHEN sc.km > 18 THEN 1.0 ELSE 0.0 END
  + CASE WHEN coalesce(sc.escort, false) THEN 2.0 ELSE 0.0 END
  + CASE WHEN ca.operational_event = 'HEAVY_RAIN' THEN 2.0 WHEN ca.operational_event = 'SYSTEM_OUTAGE' THEN 1.0 ELSE 0.0 END AS score
  FROM ca LEFT JOIN scored sc USING (employee_id))
SELECT date, employee_id, score AS route_risk_score,
  CASE WHEN score >= 4 THEN 'HIGH' WHEN score >= 2 THEN 'MEDIUM' ELSE 'LOW' END AS route_risk_level
FROM s"""

CALENDAR_FEATURES_SQL = """WITH d AS (SELECT DISTINCT date FROM attendance)
SELECT date, isodow(date) - 1 AS day_of_week, day(date) AS day_of_month, month(date) AS month, weekofyear(date) AS week_of_year,
  (day(date) - 1) // 7 + 1 AS week_of_month, isodow(date) >= 6 AS is_weekend, date = last_day(date) AS is_month_end,
  CASE WHEN isodow(date) >= 6 THEN 0.25 ELSE 1.0 END AS expected_staffing_pressure,
  sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
  sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
FROM d"""

LATE_ARRIVAL_REPORT_SQL = """WITH per_key AS (
  SELECT date, employee_id, count(*) AS n, count(DISTINCT (attendance_status, scheduled_logout, actual_logout, overtime_minutes,
    operational_event, transport_shift, extension_category, uses_company_transport, recorded_at)) AS d,
    count(*) FILTER (WHERE recorded_at >= CAST(date AS TIMESTAMP) + INTERVAL 2 DAY) AS late
  FROM attendance GROUP BY date, employee_id)
SELECT date, sum(n)::BIGINT AS raw_rows, count(*) AS distinct_keys, (sum(n) - sum(d))::BIGINT AS exact_repeats,
  count(*) FILTER (WHERE d > 1) AS corrected_keys, sum(late)::BIGINT AS late_rows
FROM per_key GROUP BY date"""

CLEAN_ROSTER_SQL = f"WITH {CLEAN_ROSTER_CTE} SELECT date, employee_id, actual_logout, hub, shift, extended FROM ros"

DAILY_OVERTIME_SQL = f"WITH {CLEAN_ROSTER_CTE} SELECT date, count(*) AS Y FROM ros WHERE extended = 1 GROUP BY date"

PREVIOUS_DAY_LOAD_SQL = f"""WITH {CLEAN_ROSTER_CTE}, d AS (SELECT date, sum(extended)::BIGINT AS extension_load FROM ros GROUP BY date)
SELECT date, extension_load, coalesce(lag(extension_load) OVER (ORDER BY date), 0) AS previous_day_extension_load FROM d"""

EMPLOYEE_HISTORY_FEATURES_SQL = f"""WITH {CLEAN_ROSTER_CTE}
SELECT date, employee_id, extended,
  avg(extended) OVER (PARTITION BY employee_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS employee_last_3d_extension_rate,
  avg(extended) OVER (PARTITION BY employee_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS employee_last_7d_extension_rate,
  sum(extended) OVER (PARTITION BY employee_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::BIGINT AS employee_last_7d_extension_count
FROM ros"""

EXPANDING_FOLDS_SQL = f"""WITH {CLEAN_ROSTER_CTE},
d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM ros)),
f AS (SELECT range::INTEGER AS fold FROM range(5)),
x AS (SELECT fold, date, pos, n - (5 - fold) * (n // 6) AS s, n - (4 - fold) * (n // 6) AS e FROM d, f)
SELECT fold, date, CASE WHEN pos < s THEN 'train' ELSE 'test' END AS role FROM x WHERE pos < e"""

ROSTER_ATTENDANCE_GAPS_SQL = f"""WITH {CLEAN_ROSTER_CTE}, {CLEAN_ATTENDANCE_CTE},
a AS (SELECT DISTINCT date, employee_id FROM ca WHERE uses_company_transport AND transport_shift IN ('03:30', '04:30')),
r AS (SELECT DISTINCT date, employee_id FROM ros)
SELECT date, employee_id, 'NO_ATTENDANCE' AS gap FROM r WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.date = r.date AND a.employee_id = r.employee_id)
UNION ALL
SELECT date, employee_id, 'NO_ROSTER' FROM a WHERE NOT EXISTS (SELECT 1 FROM r WHERE a.date = r.date AND a.employee_id = r.employee_id)"""

# Trip sheets: one row per trip_id, normalised vendor and hub, ordered failed checks.
CLEAN_TRIPS_CTE = """
t0 AS (SELECT * FROM trip_sheets QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_date) = 1),
t1 AS (
  SELECT t0.trip_id, t0.trip_date, t0.vehicle_id, coalesce(v.vendor_name, t0.vendor_name) AS vendor_name,
    coalesce(h.hub_name, t0.hub_name) AS hub_name, t0.shift_wave, t0.route_distance_km, t0.dead_km, t0.employee_count,
    t0.vehicle_capacity, t0.escort_required, t0.weekend_trip, t0.fuel_price_index,
    list_filter([
      CASE WHEN v.vendor_name IS NULL THEN 'UNKNOWN_VENDOR' END,
      CASE WHEN h.hub_name IS NULL THEN 'UNKNOWN_HUB' END,
      CASE WHEN t0.route_distance_km IS NULL OR t0.route_distance_km < 0 THEN 'BAD_DISTANCE' END,
      CASE WHEN t0.dead_km < 0 THEN 'BAD_DEAD_KM' END,
      CASE WHEN t0.vehicle_capacity <= 0 THEN 'BAD_CAPACITY' END,
      CASE WHEN t0.vehicle_capacity > 0 AND t0.employee_count > t0.vehicle_capacity THEN 'OVER_CAPACITY' END,
      CASE WHEN t0.shift_wave IS NULL OR t0.shift_wave NOT IN ('03:30', '04:30') THEN 'BAD_WAVE' END], lambda x: x IS NOT NULL) AS reasons
  FROM t0
  LEFT JOIN vendor_contracts v ON lower(trim(t0.vendor_name)) = lower(trim(v.vendor_name))
  LEFT JOIN hub_sites h ON lower(trim(t0.hub_name)) = lower(trim(h.hub_name))
),
trips AS (SELECT *, len(reasons) = 0 AS valid FROM t1)"""

CLEAN_TRIP_SHEETS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT * FROM trips"

_BASE = """((t.route_distance_km + coalesce(t.dead_km, 0.0)) * v.base_km_rate
  * CASE t.shift_wave WHEN '03:30' THEN 1.20 WHEN '04:30' THEN 1.10 ELSE 1.0 END * coalesce(h.cost_factor, 1.0)
  * CASE WHEN coalesce(t.weekend_trip, false) THEN v.weekend_multiplier ELSE 1.0 END)"""
_FUEL = f"({_BASE} * (v.fuel_surge_multiplier - 1.0) * coalesce(t.fuel_price_index, 1.0))"
_UTIL = f"(CASE WHEN t.vehicle_capacity > 0 THEN {_r('t.employee_count / t.vehicle_capacity', 2)} ELSE 0.0 END)"
_TOTAL0 = f"({_BASE} + {_FUEL} + CASE WHEN coalesce(t.escort_required, false) THEN v.escort_charge ELSE 0.0 END + coalesce(t.dead_km, 0.0) * v.dead_km_rate)"
_TOTAL = f"(CASE WHEN {_UTIL} < 0.5 THEN {_TOTAL0} * 1.15 ELSE {_TOTAL0} END)"

TRIP_COST_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT t.trip_id, t.vendor_name, {_r(_BASE, 2)} AS base_cost, {_r(_FUEL, 2)} AS fuel_adjustment,
  CASE WHEN coalesce(t.escort_required, false) THEN {_r('v.escort_charge', 2)} ELSE 0.0 END AS safety_premium,
  {_UTIL} AS utilization_score, {_r(_TOTAL, 2)} AS total_cost, {_r(f'{_TOTAL} / greatest(t.employee_count, 1)', 2)} AS cost_per_employee
FROM trips t JOIN vendor_contracts v ON t.vendor_name = v.vendor_name LEFT JOIN hub_sites h ON t.hub_name = h.hub_name
WHERE t.valid"""

ROUTE_KPIS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT trip_id, {_r('route_distance_km / 24.0 * 60.0', 1)} AS travel_minutes,
  CASE WHEN employee_count > 0 THEN {_r('route_distance_km / employee_count', 2)} ELSE 0.0 END AS km_per_rider,
  CASE WHEN dead_km IS NULL OR route_distance_km + dead_km = 0 THEN 0.0 ELSE {_r('dead_km / (route_distance_km + dead_km)', 2)} END AS dead_share
FROM trips WHERE valid"""

FLEET_INVENTORY_SQL = """SELECT CASE WHEN grouping(vendor_name) = 0 AND grouping(vehicle_type) = 0 THEN 'vendor_type'
    WHEN grouping(vehicle_type) = 1 THEN 'vendor' ELSE 'type' END AS level,
  vendor_name, vehicle_type, count(*) AS vehicles, count(*) FILTER (WHERE active) AS active_vehicles,
  sum(seating_capacity)::BIGINT AS total_seats, avg(seating_capacity) AS mean_seats
FROM fleet_units GROUP BY GROUPING SETS ((vendor_name), (vehicle_type), (vendor_name, vehicle_type))"""

FLEET_SAFETY_COMPLIANCE_SQL = """SELECT vendor_name, count(*) AS vehicles, count(*) FILTER (WHERE NOT gps_enabled) AS without_gps,
  count(*) FILTER (WHERE NOT panic_button_enabled) AS without_panic, avg(safety_rating) AS mean_safety_rating,
  count(*) FILTER (WHERE NOT gps_enabled) = 0 AND count(*) FILTER (WHERE NOT panic_button_enabled) = 0 AS compliant
FROM fleet_units WHERE active GROUP BY vendor_name"""

_DEMAND = f"""WITH {CURRENT_STAFF_CTE}, dem AS (SELECT hub, transport_shift, count(*) AS riders FROM users WHERE hub IS NOT NULL GROUP BY ALL)"""

SINGLE_TYPE_ALLOCATION_SQL = f"""{_DEMAND}
SELECT hub, transport_shift, riders, ceil(riders / 20)::BIGINT AS vehicles, (ceil(riders / 20) * 20)::BIGINT AS available_seats,
  CASE WHEN ceil(riders / 20) > 0 THEN {_r('100.0 * riders / (ceil(riders / 20) * 20)', 2)} END AS utilization_pct
FROM dem"""

LARGEST_FIRST_ALLOCATION_SQL = f"""{_DEMAND},
a AS (SELECT *, riders // 20 AS n20, (riders % 20) // 14 AS n14, ceil(((riders % 20) - 14 * ((riders % 20) // 14)) / 6)::BIGINT AS n6 FROM dem)
SELECT hub, transport_shift, riders, n20, n14, n6, n20 + n14 + n6 AS vehicles, 20 * n20 + 14 * n14 + 6 * n6 AS seats,
  20 * n20 + 14 * n14 + 6 * n6 - riders AS unused_seats,
  CASE WHEN 20 * n20 + 14 * n14 + 6 * n6 > 0 THEN {_r('100.0 * riders / (20 * n20 + 14 * n14 + 6 * n6)', 2)} END AS utilization_pct
FROM a"""

BEST_VEHICLE_MIX_SQL = f"""{_DEMAND},
c AS (SELECT a.range AS n20, b.range AS n14, c.range AS n6, 20 * a.range + 14 * b.range + 6 * c.range AS seats
      FROM range(20) a, range(20) b, range(20) c),
m AS (SELECT d.hub, d.transport_shift, d.riders, c.n20, c.n14, c.n6, c.seats,
        row_number() OVER (PARTITION BY d.hub, d.transport_shift ORDER BY c.seats - d.riders, c.n20, c.n14, c.n6) AS rn
      FROM dem d JOIN c ON c.seats >= d.riders)
SELECT d.hub, d.transport_shift, d.riders, m.n20::INTEGER AS n20, m.n14::INTEGER AS n14, m.n6::INTEGER AS n6,
  m.seats::INTEGER AS seats, (m.seats - d.riders)::INTEGER AS unused_seats
FROM dem d LEFT JOIN m ON m.hub = d.hub AND m.transport_shift = d.transport_shift AND m.rn = 1"""

PAIRS_CTE = f"""{_DEMAND.replace('WITH ', 'WITH ', 1)},
pts AS (SELECT employee_id, hub, transport_shift, home_lat, home_lon FROM users
        WHERE hub IS NOT NULL AND home_lat IS NOT NULL AND home_lon IS NOT NULL)"""

DISTANCE_MATRIX_SQL = f"""{PAIRS_CTE}
SELECT a.hub, a.transport_shift, a.employee_id AS src, b.employee_id AS dst,
  {_r(_hav('a.home_lat', 'a.home_lon', 'b.home_lat', 'b.home_lon'), 3)} AS km
FROM pts a JOIN pts b ON a.hub = b.hub AND a.transport_shift = b.transport_shift"""

POOLING_PAIRS_SQL = f"""{PAIRS_CTE},
pr AS (SELECT a.hub, a.transport_shift, a.employee_id AS a, b.employee_id AS b,
         {_r(_hav('a.home_lat', 'a.home_lon', 'b.home_lat', 'b.home_lon'), 3)} AS km
       FROM pts a JOIN pts b ON a.hub = b.hub AND a.transport_shift = b.transport_shift AND a.employee_id < b.employee_id)
SELECT * FROM pr WHERE km <= 6"""

GROUP_COMPACTNESS_SQL = f"""{PAIRS_CTE},
sz AS (SELECT hub, transport_shift, count(*) AS riders FROM pts GROUP BY ALL),
pr AS (SELECT a.hub, a.transport_shift, avg(round_even({_hav('a.home_lat', 'a.home_lon', 'b.home_lat', 'b.home_lon')} * 1000.0, 0)) AS m
       FROM pts a JOIN pts b ON a.hub = b.hub AND a.transport_shift = b.transport_shift AND a.employee_id < b.employee_id GROUP BY ALL)
SELECT sz.hub, sz.transport_shift, sz.riders, coalesce(round_even(pr.m, 0) / 1000.0, 0.0) AS compactness_km
FROM sz LEFT JOIN pr USING (hub, transport_shift)"""

GROUP_SCATTER_SQL = f"""{PAIRS_CTE},
c AS (SELECT hub, transport_shift, count(*) AS riders, avg(home_lat) AS centre_lat, avg(home_lon) AS centre_lon FROM pts GROUP BY ALL)
SELECT c.hub, c.transport_shift, c.riders, c.centre_lat, c.centre_lon,
  CASE WHEN c.riders > 1 THEN round_even(avg(round_even({_hav('p.home_lat', 'p.home_lon', 'c.centre_lat', 'c.centre_lon')} * 1000.0, 0)), 0) / 1000.0
       ELSE 0.0 END AS scatter_km
FROM pts p JOIN c USING (hub, transport_shift) GROUP BY c.hub, c.transport_shift, c.riders, c.centre_lat, c.centre_lon"""

STANDARDIZE_BY_GROUP_SQL = f"""{PAIRS_CTE},
s AS (SELECT hub, transport_shift, avg(home_lat) AS ml, stddev_pop(home_lat) AS sl, avg(home_lon) AS mo, stddev_pop(home_lon) AS so FROM pts GROUP BY ALL)
SELECT p.employee_id, p.hub, p.transport_shift,
  CASE WHEN s.sl > 0 THEN (p.home_lat - s.ml) / s.sl ELSE 0.0 END AS z_lat,
  CASE WHEN s.so > 0 THEN (p.home_lon - s.mo) / s.so ELSE 0.0 END AS z_lon
FROM pts p JOIN s USING (hub, transport_shift)"""

CLUSTER_SEARCH_RANGE_SQL = f"""{PAIRS_CTE},
n AS (SELECT hub, transport_shift, count(*) AS riders, greatest(2, count(*) // 12) AS s FROM pts GROUP BY ALL)
SELECT hub, transport_shift, riders, greatest(2, s - 2)::INTEGER AS k_min, (s + 2)::INTEGER AS k_max,
  CASE WHEN riders > 2 THEN least(s + 2, riders - 1) END::INTEGER AS usable_k_max
FROM n"""

QUERIES = {
    "current_staff": CURRENT_STAFF_SQL,
    "transport_users": TRANSPORT_USERS_SQL,
    "drop_eligibility": DROP_ELIGIBILITY_SQL,
    "operational_zones": OPERATIONAL_ZONES_SQL,
    "geofence": GEOFENCE_SQL,
    "login_shift": LOGIN_SHIFT_SQL,
    "escort_policy": ESCORT_POLICY_SQL,
    "safety_priority": SAFETY_PRIORITY_SQL,
    "spatial_risk": SPATIAL_RISK_SQL,
    "fatigue_risk": FATIGUE_RISK_SQL,
    "churn_risk": CHURN_RISK_SQL,
    "employee_profile": EMPLOYEE_PROFILE_SQL,
    "nearest_hub": NEAREST_HUB_SQL,
    "hub_allocation_job": HUB_ALLOCATION_SQL,
    "assigned_hub_distance": ASSIGNED_HUB_DISTANCE_SQL,
    "escort_segments": ESCORT_SEGMENTS_SQL,
    "workforce_kpis": WORKFORCE_KPIS_SQL,
    "hub_shift_summary": HUB_SHIFT_SUMMARY_SQL,
    "distance_stats": DISTANCE_STATS_SQL,
    "hub_shift_crosstab": HUB_SHIFT_CROSSTAB_SQL,
    "hub_load": HUB_LOAD_SQL,
    "category_distribution": CATEGORY_DISTRIBUTION_SQL,
    "distance_outliers": DISTANCE_OUTLIERS_SQL,
    "clean_trip_sheets": CLEAN_TRIP_SHEETS_SQL,
    "trip_cost": TRIP_COST_SQL,
    "route_kpis": ROUTE_KPIS_SQL,
    "fleet_inventory": FLEET_INVENTORY_SQL,
    "fleet_safety_compliance": FLEET_SAFETY_COMPLIANCE_SQL,
    "single_type_allocation": SINGLE_TYPE_ALLOCATION_SQL,
    "largest_first_allocation": LARGEST_FIRST_ALLOCATION_SQL,
    "best_vehicle_mix": BEST_VEHICLE_MIX_SQL,
}
