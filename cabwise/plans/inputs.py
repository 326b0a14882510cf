"""Cleaned inputs shared by the plans, built lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators import attendance as att_ops
from cabwise.operators import employees as emp
from cabwise.operators import roster as roster_ops
from cabwise.operators import trips as trip_ops
from cabwise.sources import tables


def hubs(spark: SparkSession, root: str) -> DataFrame:
    return tables.hub_sites(spark, root)


def vendors(spark: SparkSession, root: str) -> DataFrame:
    return tables.vendor_contracts(spark, root)


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current employee table (latest version per employee, normalised codes)."""
    return emp.current_staff(tables.staff(spark, root), hubs(spark, root))


def users(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    return emp.transport_users(current(spark, root), strict)


def attendance(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated daily attendance."""
    return att_ops.clean_attendance(tables.attendance(spark, root))


def roster(spark: SparkSession, root: str) -> DataFrame:
    return roster_ops.clean_roster(tables.roster(spark, root), hubs(spark, root))


def trips(spark: SparkSession, root: str) -> DataFrame:
    return trip_ops.clean_trip_sheets(tables.trip_sheets(spark, root), vendors(spark, root), hubs(spark, root))


def scored_current(spark: SparkSession, root: str) -> DataFrame:
    return emp.with_scores(current(spark, root))


def attendance_with_hub(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned attendance with the employee's current hub and escort need."""
    s = scored_current(spark, root).select("employee_id", "hub", "requires_security_escort")
    return attendance(spark, root).join(s, "employee_id", "left")


def dispatch_riders(spark: SparkSession, root: str) -> DataFrame:
    """Attendance days on which a rider needs a cab in a night wave, with hub."""
    a = attendance_with_hub(spark, root).withColumn("dispatch_wave", att_ops.dispatch_wave_rule())
    return a.filter(att_ops.dispatch_required_rule() & F.col("dispatch_wave").isin("03:30", "04:30") & F.col("hub").isNotNull())
