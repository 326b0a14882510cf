"""Workforce profiles and summaries: KPIs, distributions, cross tables, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.numeric import mean_round_even, round_even
from cabwise.functions.text import NON_TRANSPORT, WAVE_0330, WAVE_0430
from cabwise.operators.common import bounded_broadcast
from cabwise.operators.employees import office_km, safety_priority, security_escort
from cabwise.policy import DEFAULT_POLICY, Policy

CATEGORY_COLUMNS = ["gender", "hub", "transport_shift", "extension_category", "status"]


def workforce_kpis(cur: DataFrame, threshold: float = 7.0, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return cur.agg(
        F.count(F.lit(1)).alias("employees"),
        F.coalesce(F.avg("predicted_extension_minutes"), F.lit(0.0)).alias("avg_extension_minutes"),
        F.count_if(safety_priority(policy) >= threshold).alias("high_priority_count"),
        F.coalesce(mean_round_even(office_km(policy, 3), 3, 2), F.lit(0.0)).alias("avg_distance_km"),
    )


def category_distribution(cur: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Count, share and rank of each non-NULL value of each column (unpivot, then one aggregate)."""
    long = cur.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_p")
    ).select("_p.*")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name")
    return counts.withColumns(
        {
            "share": F.col("count") / F.sum("count").over(w),
            "rank": F.row_number().over(w.orderBy(F.col("count").desc(), F.col("value").asc())),
        }
    )


def hub_shift_summary(users: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return (
        users.filter(F.col("hub").isNotNull())
        .groupBy("hub", "transport_shift")
        .agg(
            F.count(F.lit(1)).alias("riders"),
            mean_round_even(office_km(policy, 3), 3, 2).alias("avg_distance_km"),
            F.count_if(security_escort(policy)).alias("escorts"),
            F.count_if(F.col("gender") == "Female").alias("female_riders"),
        )
    )


def distance_stats(users: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exact distribution of office distance per hub (``percentile`` is exact)."""
    pts = users.filter(F.col("hub").isNotNull() & F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull())
    km = office_km(policy, 3)
    return pts.withColumn("_km", km).groupBy("hub").agg(
        F.count(F.lit(1)).alias("riders"),
        F.avg("_km").alias("mean_km"),
        F.percentile("_km", 0.5).alias("median_km"),
        F.min("_km").alias("min_km"),
        F.max("_km").alias("max_km"),
        F.percentile("_km", 0.99).alias("p99_km"),
    )


def hub_shift_crosstab(cur: DataFrame, hubs: DataFrame) -> DataFrame:
    """Employees per hub and wave, zero-filled for every hub of the dimension."""
    s = F.col("transport_shift")
    counts = cur.filter(F.col("hub").isNotNull()).groupBy("hub").agg(
        F.count_if(s == WAVE_0330).alias("shift_0330"),
        F.count_if(s == WAVE_0430).alias("shift_0430"),
        F.count_if(s == NON_TRANSPORT).alias("non_transport"),
        F.count_if(s.isNull()).alias("shift_unknown"),
    )
    all_hubs = hubs.select(F.col("hub_name").alias("hub"))
    out = all_hubs.join(counts, "hub", "left")
    return out.na.fill(0, subset=["shift_0330", "shift_0430", "non_transport", "shift_unknown"])


def column_profile(frames: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max of numeric columns.

    ``frames`` lists (table_name, DataFrame, columns); each table is unpivoted
    into (column_name, value) and profiled with one grouped aggregate.
    """
    parts = []
    for table, df, cols in frames:
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_p")
        ).select(F.lit(table).alias("table_name"), "_p.*")
        parts.append(long)
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return allv.groupBy("table_name", "column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", 0.25).alias("q25"),
        F.percentile("v", 0.5).alias("q50"),
        F.percentile("v", 0.75).alias("q75"),
        F.max("v").alias("max"),
    )


def distance_outliers(users: DataFrame, q: float = 0.99, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Riders strictly beyond the exact q-quantile of office distance; the
    one-row threshold is broadcast to the riders (no shuffle of the riders)."""
    pts = users.filter(F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull()).select(
        "employee_id", "hub", office_km(policy, 3).alias("km")
    )
    thr = pts.agg(F.percentile("km", q).alias("threshold_km"))
    return pts.join(F.broadcast(thr), F.col("km") > F.col("threshold_km"), "inner").select("employee_id", "hub", "km", "threshold_km")


def approx_distance_quantiles(users: DataFrame, accuracy: int = 10000, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-hub p50/p90/p99 of office distance with ``percentile_approx``
    (a mergeable sketch: relative rank error about 1/accuracy, bounded memory)."""
    pts = users.filter(F.col("hub").isNotNull() & F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull())
    q = F.percentile_approx(office_km(policy, 3), [0.5, 0.9, 0.99], accuracy)
    return pts.groupBy("hub").agg(F.count(F.lit(1)).alias("riders"), q.alias("_q")).select(
        "hub", "riders", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"), F.col("_q")[2].alias("p99_km")
    )


def approx_distinct_riders(riders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct riders per (hub, month) and exact rider-days."""
    return riders.groupBy("hub", F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("employee_id", rsd).alias("distinct_riders"), F.count(F.lit(1)).alias("rider_days")
    )


def monthly_overtime_by_hub(att_with_hub: DataFrame) -> DataFrame:
    ot = F.col("overtime_minutes")
    secs = F.hour("actual_logout") * 3600 + F.minute("actual_logout") * 60 + F.second("actual_logout")
    late = (secs > 6 * 3600 + 30 * 60) & (secs < 12 * 3600)
    agg = att_with_hub.filter(F.col("hub").isNotNull()).groupBy("hub", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.greatest(ot, F.lit(0))).cast("long").alias("overtime_total"),
        F.count(ot).alias("_n"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_logouts"),
    )
    return agg.select(
        "hub", "month", "days", F.coalesce("overtime_total", F.lit(0).cast("long")).alias("overtime_total"),
        F.when(F.col("_n") > 0, F.col("overtime_total") / F.col("_n")).alias("overtime_avg"), "late_logouts",
    )


def hub_load(users: DataFrame, hubs: DataFrame) -> DataFrame:
    counts = users.filter(F.col("hub").isNotNull()).groupBy("hub").agg(F.count(F.lit(1)).alias("riders"))
    j = hubs.select("hub_name", "max_capacity", "operational_radius_km").join(counts, hubs["hub_name"] == counts["hub"], "left")
    n = F.coalesce(F.col("riders"), F.lit(0).cast("long"))
    cap, rad = F.col("max_capacity"), F.col("operational_radius_km")
    return j.select(
        "hub_name",
        n.alias("riders"),
        F.when(cap > 0, round_even(n / cap, 2)).otherwise(F.lit(0.0)).alias("load_ratio"),
        F.when(rad > 0, round_even(n / (F.lit(3.141592653589793) * rad * rad), 2)).otherwise(F.lit(0.0)).alias("density_per_km2"),
        F.coalesce(n > cap, F.lit(False)).alias("over_capacity"),
    )


def churn_watchlist(scored: DataFrame, k: int = 10) -> DataFrame:
    """Top k active employees per hub by scaled then raw churn probability.

    ``row_number() <= k`` over a hub window is planned as a per-partition
    group limit before the shuffle, so a large hub never travels whole.
    """
    w = Window.partitionBy("hub").orderBy(F.col("scaled_probability").desc(), F.col("churn_probability").desc(), F.col("employee_id").asc())
    top = scored.filter((F.col("status") == "Active") & F.col("hub").isNotNull()).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("hub", F.col("rank").cast("int"), "employee_id", "churn_probability", "scaled_probability")


def fleet_inventory(fleet: DataFrame) -> DataFrame:
    """Vehicles and seats per vendor, per type and per (vendor, type) in one grouping-sets aggregate."""
    agg = fleet.cube("vendor_name", "vehicle_type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("active") == F.lit(True)).alias("active_vehicles"),
        F.sum("seating_capacity").cast("long").alias("total_seats"),
        F.avg("seating_capacity").alias("mean_seats"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "vendor_type").when(F.col("_g") == 1, "vendor").when(F.col("_g") == 2, "type")
    return agg.filter(F.col("_g") < 3).select(level.alias("level"), "vendor_name", "vehicle_type", "vehicles", "active_vehicles", "total_seats", "mean_seats")


def fleet_safety_compliance(fleet: DataFrame) -> DataFrame:
    return (
        fleet.filter(F.col("active") == F.lit(True))
        .groupBy("vendor_name")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.count_if(F.col("gps_enabled") == F.lit(False)).alias("without_gps"),
            F.count_if(F.col("panic_button_enabled") == F.lit(False)).alias("without_panic"),
            F.avg("safety_rating").alias("mean_safety_rating"),
        )
        .withColumn("compliant", (F.col("without_gps") == 0) & (F.col("without_panic") == 0))
    )


def roster_attendance_gaps(roster: DataFrame, att: DataFrame) -> DataFrame:
    """Keys on one side only: a full outer join on (date, employee_id) of two
    de-duplicated key sets, co-partitioned by the key."""
    r = roster.select("date", "employee_id").distinct().withColumn("_r", F.lit(True))
    a = (
        att.filter((F.col("uses_company_transport") == F.lit(True)) & F.col("transport_shift").isin(WAVE_0330, WAVE_0430))
        .select("date", "employee_id")
        .distinct()
        .withColumn("_a", F.lit(True))
    )
    j = r.join(a, ["date", "employee_id"], "full")
    gap = F.when(F.col("_a").isNull(), "NO_ATTENDANCE").when(F.col("_r").isNull(), "NO_ROSTER")
    return j.select("date", "employee_id", gap.alias("gap")).filter(F.col("gap").isNotNull())


def hub_capacity_alert(plan: DataFrame, hubs: DataFrame) -> DataFrame:
    per = plan.groupBy("date", "hub").agg(F.sum("riders").cast("long").alias("riders"))
    h = bounded_broadcast(hubs.select(F.col("hub_name").alias("hub"), "max_capacity"))
    j = per.join(h, "hub", "inner").filter(F.col("riders") > F.col("max_capacity"))
    return j.select(
        "date", "hub", "riders", "max_capacity", (F.col("riders") - F.col("max_capacity")).alias("excess"),
        round_even(F.col("riders") / F.col("max_capacity"), 2).alias("load_ratio"),
    )
