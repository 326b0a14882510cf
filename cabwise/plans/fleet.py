"""Trips, pricing, vendors and vehicle planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators import fleet as fl
from cabwise.operators import profiling as prof
from cabwise.operators import trips as trip_ops
from cabwise.plans import inputs
from cabwise.sources import tables
from cabwise.sources.sinks import output_dir, write_table


def clean_trip_sheets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split trip sheets into the trips table (valid) and a quarantine table
    (with reasons); return all trips with their reasons."""
    out = out_dir or output_dir(spark, root, "trip_sheets")
    write_table(inputs.trips(spark, root), f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_table(checked.filter("valid").drop("reasons", "valid"), f"{out}/trips")
    write_table(checked.filter(~F.col("valid")), f"{out}/quarantine")
    return checked


def trip_cost(spark, root):
    return trip_ops.trip_cost(inputs.trips(spark, root), inputs.vendors(spark, root), inputs.hubs(spark, root))


def best_vendor(spark, root, dead_km=5.0, capacity=20):
    return trip_ops.best_vendor(inputs.trips(spark, root), inputs.vendors(spark, root), inputs.hubs(spark, root), dead_km, capacity)


def monthly_vendor_spend(spark, root):
    t = inputs.trips(spark, root)
    return trip_ops.monthly_vendor_spend(trip_ops.trip_cost(t, inputs.vendors(spark, root), inputs.hubs(spark, root)), t)


def route_kpis(spark, root, speed_kmh=24.0):
    return trip_ops.route_kpis(inputs.trips(spark, root), speed_kmh)


def vendor_trip_audit(spark, root):
    return trip_ops.vendor_trip_audit(inputs.trips(spark, root), tables.fleet_units(spark, root))


def fleet_inventory(spark, root):
    return prof.fleet_inventory(tables.fleet_units(spark, root))


def fleet_safety_compliance(spark, root):
    return prof.fleet_safety_compliance(tables.fleet_units(spark, root))


def rider_demand(spark, root) -> DataFrame:
    """Riders per (hub, wave) of the strict transport users with a hub."""
    return inputs.users(spark, root).filter(F.col("hub").isNotNull()).groupBy("hub", "transport_shift").agg(F.count(F.lit(1)).alias("riders"))


def best_vehicle_mix(spark, root, max_each=19):
    return fl.best_vehicle_mix(rider_demand(spark, root), max_each).select("hub", "transport_shift", "riders", "n20", "n14", "n6", "seats", "unused_seats")


def single_type_allocation(spark, root, seats_per_vehicle=20):
    return fl.single_type_allocation(rider_demand(spark, root), seats_per_vehicle)


def largest_first_allocation(spark, root):
    return fl.largest_first_allocation(rider_demand(spark, root))


def allocation_scorecard(spark, root, max_each=19):
    return fl.allocation_scorecard(rider_demand(spark, root), ["hub", "transport_shift"], max_each)


def daily_fleet_plan_frame(spark: SparkSession, root: str, max_each: int = 19) -> DataFrame:
    riders = inputs.dispatch_riders(spark, root)
    per = riders.groupBy("date", "hub", "dispatch_wave").agg(
        F.count(F.lit(1)).alias("riders"), F.count_if(F.coalesce(F.col("requires_security_escort"), F.lit(False))).alias("escorts")
    )
    plan = fl.best_vehicle_mix(per, max_each).withColumn("vehicle_class", fl.vehicle_class("riders"))
    return plan.select("date", "hub", "dispatch_wave", "riders", "escorts", "vehicle_class", "n20", "n14", "n6", "unused_seats")


def daily_fleet_plan(spark, root, out_dir: str | None = None, max_each=19):
    """Vehicle plan per date, hub and wave, written partitioned by date."""
    path = out_dir or output_dir(spark, root, "daily_fleet_plan")
    write_table(daily_fleet_plan_frame(spark, root, max_each), path, partition_by=["date"])
    cols = ["date", "hub", "dispatch_wave", "riders", "escorts", "vehicle_class", "n20", "n14", "n6", "unused_seats"]
    return spark.read.parquet(path).select(*cols)


def rider_cost_allocation(spark, root):
    trips = inputs.trips(spark, root)
    return trip_ops.rider_cost_allocation(trips, trip_ops.trip_cost(trips, inputs.vendors(spark, root), inputs.hubs(spark, root)), inputs.roster(spark, root))


def hub_capacity_alert(spark, root):
    return prof.hub_capacity_alert(daily_fleet_plan_frame(spark, root), inputs.hubs(spark, root))



def hub_wave_seat_gap(spark, root):
    return fl.seat_gap(daily_fleet_plan_frame(spark, root), inputs.roster(spark, root))


def escort_roster_plan(spark, root):
    return fl.escort_roster(inputs.roster(spark, root), inputs.current(spark, root))


def vendor_sla_breaches(spark, root):
    return trip_ops.sla_breaches(inputs.trips(spark, root), inputs.vendors(spark, root))
