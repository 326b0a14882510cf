"""One declared StructType per input table; raw extracts are never schema-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HUB_SITES = _schema(
    ("hub_name", S), ("hub_ord", I), ("latitude", D), ("longitude", D), ("max_capacity", I),
    ("operational_radius_km", D), ("vendor_priority", I), ("cost_factor", D), ("hub_weight", I),
    ("opened_on", DT),
)

VENDOR_CONTRACTS = _schema(
    ("vendor_name", S), ("vendor_ord", I), ("base_km_rate", D), ("night_shift_multiplier", D),
    ("escort_charge", D), ("weekend_multiplier", D), ("fuel_surge_multiplier", D), ("dead_km_rate", D),
    ("cancellation_penalty", D), ("safety_compliance_score", D), ("sla_score", D),
    ("fleet_availability_score", D),
)

STAFF = _schema(
    ("employee_id", L), ("updated_at", TS), ("gender", S), ("hub", S), ("uses_company_transport", B),
    ("transport_shift", S), ("extension_category", S), ("shift_logout", TS),
    ("predicted_extension_minutes", I), ("home_lat", D), ("home_lon", D), ("status", S),
    ("tenure_days", I), ("remarks", S),
)

ATTENDANCE = _schema(
    ("date", DT), ("employee_id", L), ("attendance_status", S), ("scheduled_logout", TS),
    ("actual_logout", TS), ("overtime_minutes", I), ("operational_event", S), ("transport_shift", S),
    ("extension_category", S), ("uses_company_transport", B), ("recorded_at", TS),
)

# The stored daily table also keeps two texts as they arrived, to settle ties with later rows.
DAILY_ATTENDANCE = _schema(*[(f.name, f.dataType) for f in ATTENDANCE.fields], ("raw_status", S), ("raw_event", S))

ROSTER = _schema(("date", DT), ("employee_id", L), ("actual_logout", S), ("hub", S), ("shift", S))

FLEET_UNITS = _schema(
    ("vehicle_id", S), ("vendor_name", S), ("vehicle_type", S), ("seating_capacity", I), ("fuel_type", S),
    ("gps_enabled", B), ("panic_button_enabled", B), ("safety_rating", D), ("active", B),
    ("registered_on", DT),
)

TRIP_SHEETS = _schema(
    ("trip_id", L), ("trip_date", DT), ("vehicle_id", S), ("vendor_name", S), ("hub_name", S),
    ("shift_wave", S), ("route_distance_km", D), ("dead_km", D), ("employee_count", I),
    ("vehicle_capacity", I), ("escort_required", B), ("weekend_trip", B), ("fuel_price_index", D),
)

TABLES: dict[str, T.StructType] = {
    "hub_sites": HUB_SITES,
    "vendor_contracts": VENDOR_CONTRACTS,
    "staff": STAFF,
    "attendance": ATTENDANCE,
    "roster": ROSTER,
    "fleet_units": FLEET_UNITS,
    "trip_sheets": TRIP_SHEETS,
}

# Columns of the current employee table (the staff change feed minus free text).
CURRENT_STAFF_COLUMNS = [f.name for f in STAFF.fields if f.name != "remarks"]
