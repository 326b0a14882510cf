"""Employee-level jobs over the current employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators import employees as emp
from cabwise.operators import profiling as prof
from cabwise.operators import spatial
from cabwise.plans import inputs
from cabwise.sources import tables
from cabwise.sources.schemas import CURRENT_STAFF_COLUMNS, STAFF
from cabwise.sources.sinks import VersionedTable, output_dir, write_table

CURRENT_STAFF_SCHEMA = STAFF.__class__([f for f in STAFF.fields if f.name != "remarks"])


def current_staff(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the staff change feed into the stored current employee table.

    The stored table is versioned: the new version is the latest row per
    employee over (stored rows + incoming rows), so re-feeding rows or adding
    older versions changes nothing, and a stopped write is ignored on rerun.
    """
    path = out_dir or output_dir(spark, root, "current_staff")
    table = VersionedTable(spark, path)
    incoming = tables.staff(spark, root).select(*CURRENT_STAFF_COLUMNS)
    stored = table.read(CURRENT_STAFF_SCHEMA)
    rows = incoming if stored is None else stored.select(*CURRENT_STAFF_COLUMNS).unionByName(incoming)
    table.commit(emp.current_staff(rows, inputs.hubs(spark, root)))
    return table.read(CURRENT_STAFF_SCHEMA)


def staff_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every employee with the time it was valid, written as a table."""
    path = out_dir or output_dir(spark, root, "staff_history")
    write_table(emp.staff_history(tables.staff(spark, root), inputs.hubs(spark, root)), path)
    return spark.read.parquet(path)


def transport_users(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    return inputs.users(spark, root, strict).select("employee_id", "hub", "transport_shift", "home_lat", "home_lon")


def nearest_hub(spark: SparkSession, root: str) -> DataFrame:
    alloc = spatial.nearest_hub(inputs.users(spark, root), inputs.hubs(spark, root))
    return alloc.select("employee_id", "assigned_hub", "pickup_hub", "pickup_distance_km", "changed")


def hub_reassignment_impact(spark: SparkSession, root: str) -> DataFrame:
    return spatial.hub_reassignment_impact(spatial.nearest_hub(inputs.users(spark, root), inputs.hubs(spark, root)))


def allocations(spark: SparkSession, root: str) -> DataFrame:
    """Per-rider allocation: nearest hub, drop tier and escort need."""
    tier_cols = emp.drop_eligibility_columns()
    users = inputs.users(spark, root).withColumns({**tier_cols, "requires_security_escort": emp.security_escort()})
    keep = (*tier_cols, "requires_security_escort")
    near = spatial.nearest_hub(users, inputs.hubs(spark, root), keep=keep)
    return near.select("employee_id", "assigned_hub", "pickup_hub", "pickup_distance_km", "changed", *keep)


def hub_allocation_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Allocate riders to hubs, tier their drops; write allocation, hub summary
    and drop summary; return the hub summary."""
    from cabwise.functions.numeric import mean_round_even

    out = out_dir or output_dir(spark, root, "hub_allocation")
    write_table(allocations(spark, root), f"{out}/allocations")
    alloc = spark.read.parquet(f"{out}/allocations")
    hub_summary = alloc.groupBy("pickup_hub").agg(
        F.count(F.lit(1)).alias("employee_count"),
        mean_round_even("pickup_distance_km", 2, 2).alias("avg_pickup_distance_km"),
        F.count_if("requires_security_escort").alias("escort_required_count"),
    )
    drop_summary = alloc.groupBy("transport_eligibility").agg(
        F.count(F.lit(1)).alias("employee_count"), mean_round_even("distance_from_office_km", 2, 2).alias("avg_distance_from_office_km")
    )
    write_table(hub_summary, f"{out}/hub_summary")
    write_table(drop_summary, f"{out}/drop_summary")
    return spark.read.parquet(f"{out}/hub_summary")


def drop_eligibility(spark, root):
    return emp.drop_eligibility(inputs.users(spark, root))


def operational_zones(spark, root):
    return emp.operational_zones(inputs.current(spark, root))


def geofence(spark, root, centre=None, radius_km=None):
    return emp.geofence(inputs.current(spark, root), centre, radius_km)


def login_shift(spark, root):
    return emp.login_shifts(inputs.current(spark, root))


def escort_policy(spark, root, rule="default"):
    return emp.escort_policy(inputs.current(spark, root), rule)


def safety_priority(spark, root):
    return emp.safety_priorities(inputs.current(spark, root))


def spatial_risk(spark, root):
    return emp.spatial_risks(inputs.current(spark, root))


def fatigue_risk(spark, root):
    return emp.fatigue_risks(inputs.current(spark, root))


def churn_risk(spark, root, monthly_rate=0.08):
    return emp.churn_risk(inputs.current(spark, root), monthly_rate)


def employee_profile(spark, root, status="Active"):
    return emp.employee_profile(inputs.current(spark, root), status)


def escort_segments(spark, root):
    return emp.escort_segments(inputs.users(spark, root))


def assigned_hub_distance(spark, root):
    return emp.assigned_hub_distance(inputs.current(spark, root), inputs.hubs(spark, root))


def clustering_vectors(spark, root):
    return emp.clustering_vectors(inputs.current(spark, root))


def churn_watchlist(spark, root, k=10, monthly_rate=0.08):
    cur = inputs.current(spark, root)
    scored = cur.select("employee_id", "hub", "status").join(emp.churn_risk(cur, monthly_rate), "employee_id")
    return prof.churn_watchlist(scored, k)
