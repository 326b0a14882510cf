"""Attendance log: de-duplication, dispatch rules and arrival reports.

The log is the largest table.  One badge can hold a tenth or more of all rows,
so every per-key reduction here is an aggregate that combines map-side
(never a window over the raw rows, which would put a hot key in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.functions.numeric import epoch_micros
from cabwise.functions.text import EXTEND_TO_0430, WAVE_0330, WAVE_0430
from cabwise.operators.employees import security_escort
from cabwise.policy import DEFAULT_POLICY, Policy
from cabwise.sources.schemas import ATTENDANCE

ATTENDANCE_COLUMNS = [f.name for f in ATTENDANCE.fields]
ATTENDANCE_KEY = ["date", "employee_id"]
_PAYLOAD = [c for c in ATTENDANCE_COLUMNS if c not in ATTENDANCE_KEY]
#: Columns that the order of arrivals already holds, by their place in it.
_ORDERED = {"attendance_status": "k6", "operational_event": "k8", "recorded_at": "k0", "actual_logout": "k2", "overtime_minutes": "k4"}


def resolve_attendance(rows: DataFrame) -> DataFrame:
    """One row per (date, employee_id): the latest arrival wins.

    Ties on recorded_at go to the later actual_logout, then the larger
    overtime_minutes, then the smaller attendance_status and operational_event
    text; NULL loses each comparison.  The remaining payload completes a total
    order, so exact repeats count once and row order never matters.
    """
    lo, ot = F.col("actual_logout"), F.col("overtime_minutes")
    st, ev = F.col("attendance_status"), F.col("operational_event")
    order = F.struct(
        (-epoch_micros("recorded_at")).alias("k0"),
        lo.isNull().alias("k1"),
        (-epoch_micros(lo)).alias("k2"),
        ot.isNull().alias("k3"),
        (-ot.cast("long")).alias("k4"),
        st.isNull().alias("k5"),
        st.alias("k6"),
        ev.isNull().alias("k7"),
        ev.alias("k8"),
        *[F.col(c) for c in _PAYLOAD if c not in _ORDERED],
    )
    best = rows.groupBy(*ATTENDANCE_KEY).agg(F.min(order).alias("_b"))

    def value(c: str):
        held = F.col(f"_b.{_ORDERED.get(c, c)}")
        if c in ("recorded_at", "actual_logout"):  # held as negative microseconds
            return F.timestamp_add("MICROSECOND", -held, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
        return (-held).cast("int") if c == "overtime_minutes" else held

    return best.select(*[F.col(c) if c in ATTENDANCE_KEY else value(c).alias(c) for c in ATTENDANCE_COLUMNS])


def normalize_attendance_codes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "attendance_status": F.upper(F.trim("attendance_status")),
            "operational_event": F.upper(F.trim("operational_event")),
        }
    )


def clean_attendance(raw: DataFrame) -> DataFrame:
    """Deduplicated daily attendance: one row per employee and work day."""
    return normalize_attendance_codes(resolve_attendance(raw.select(*ATTENDANCE_COLUMNS)))


def with_raw_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with their texts kept as they arrived, in the columns of the stored daily table."""
    return rows.withColumns({"raw_status": F.col("attendance_status"), "raw_event": F.col("operational_event")})


def merge_arrivals(rows: DataFrame) -> DataFrame:
    """Clean stored and newly arrived rows together.

    Ties go by the raw texts, which stored rows still carry, so the result is the same
    whatever batches the rows came in."""
    raw = rows.withColumns({"attendance_status": F.col("raw_status"), "operational_event": F.col("raw_event")})
    return normalize_attendance_codes(with_raw_texts(resolve_attendance(raw.select(*ATTENDANCE_COLUMNS))))


def effective_logout(att: DataFrame) -> DataFrame:
    floored = F.greatest(F.col("overtime_minutes"), F.lit(0))
    eff = F.col("scheduled_logout") + F.make_dt_interval(mins=floored)
    return att.select(
        "date",
        "employee_id",
        F.when(F.col("overtime_minutes").isNotNull(), floored).cast("int").alias("overtime_floored"),
        F.when(F.col("overtime_minutes").isNotNull(), eff).alias("effective_logout"),
    ).withColumn("effective_logout_time", F.date_format("effective_logout", "HH:mm:ss"))


def dispatch_wave_rule():
    user = F.coalesce(F.col("uses_company_transport") == F.lit(True), F.lit(False))
    shift = F.col("transport_shift")
    return (
        F.when(~user, F.lit("NO_TRANSPORT"))
        .when(shift == WAVE_0330, F.when(F.coalesce(F.col("extension_category") == EXTEND_TO_0430, F.lit(False)), F.lit(WAVE_0430)).otherwise(F.lit(WAVE_0330)))
        .when(shift == WAVE_0430, F.lit(WAVE_0430))
        .otherwise(F.lit("NO_TRANSPORT"))
    )


def rule_dispatch_wave(att: DataFrame) -> DataFrame:
    return att.select("date", "employee_id", dispatch_wave_rule().alias("dispatch_wave"))


def dispatch_required_rule(policy: Policy = DEFAULT_POLICY):
    user = F.coalesce(F.col("uses_company_transport") == F.lit(True), F.lit(False))
    h, m = F.hour("actual_logout"), F.minute("actual_logout")
    by_cutoff = (h < policy.dispatch_cutoff_hour) | ((h == policy.dispatch_cutoff_hour) & (m <= policy.dispatch_cutoff_minute))
    return user & F.coalesce(by_cutoff, F.lit(False))


def dispatch_required(att: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return att.select("date", "employee_id", dispatch_required_rule(policy).alias("dispatch_required"))


def route_risk(att: DataFrame, scored_staff: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ride-home risk per attendance day; ``scored_staff`` carries office_km and
    requires_security_escort per employee (left-joined, so unknown ids score 0)."""
    s = scored_staff.select("employee_id", "office_km", "requires_security_escort")
    j = att.select("date", "employee_id", "operational_event").join(s, "employee_id", "left")
    score = route_risk_score(policy)
    return j.select("date", "employee_id", score.alias("route_risk_score"), route_risk_level(score).alias("route_risk_level"))


def route_risk_score(policy: Policy = DEFAULT_POLICY, km="office_km", escort="requires_security_escort", event="operational_event"):
    """2 beyond the conditional radius (else 1 beyond the full-drop radius),
    +2 with an escort, +2 in heavy rain, +1 in a system outage."""
    k, ev = F.col(km), F.col(event)
    return (
        F.when(k > policy.conditional_km, 2.0).when(k > policy.full_home_drop_km, 1.0).otherwise(0.0)
        + F.when(F.coalesce(F.col(escort), F.lit(False)), 2.0).otherwise(0.0)
        + F.when(ev == "HEAVY_RAIN", 2.0).when(ev == "SYSTEM_OUTAGE", 1.0).otherwise(0.0)
    )


def route_risk_level(score):
    return F.when(score >= 4, "HIGH").when(score >= 2, "MEDIUM").otherwise("LOW")


def late_arrival_report(raw: DataFrame, late_days: int = 2) -> DataFrame:
    """Per work date: raw rows, distinct ids, exact repeats, corrected keys and
    rows recorded ``late_days`` or more after the start of the date.

    Two aggregation levels: per (date, employee_id) first (rows, distinct whole
    rows, late rows), then per date, so no key's rows are collected anywhere.
    """
    cols = ATTENDANCE_COLUMNS
    late = F.col("recorded_at") >= F.to_timestamp_ntz(F.date_add("date", late_days))
    # distinct whole rows per key: group by the full row first (exact repeats collapse map-side)
    per_row = raw.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"), F.count_if(late).alias("late"))
    per_key = per_row.groupBy("date", "employee_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("late").alias("late")
    )
    return per_key.groupBy("date").agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
        F.count_if(F.col("distinct_rows") > 1).alias("corrected_keys"),
        F.sum("late").cast("long").alias("late_rows"),
    )


def escort_for_rows(policy: Policy = DEFAULT_POLICY):
    return security_escort(policy)
