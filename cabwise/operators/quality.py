"""Data-quality checks.  Every check returns rows; none stops the others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.geo import haversine_km
from cabwise.functions.text import EXTEND_BEYOND_0630, EXTEND_TO_0430, NO_EXTENSION, WAVE_0330, WAVE_0430
from cabwise.operators.attendance import dispatch_wave_rule
from cabwise.policy import DEFAULT_POLICY, Policy
from cabwise.sources.schemas import CURRENT_STAFF_COLUMNS

CHECK_SCHEMA = T.StructType([T.StructField("check", T.StringType()), T.StructField("observed", T.DoubleType()), T.StructField("passed", T.BooleanType())])


def _check(name, observed, passed):
    return F.struct(F.lit(name).alias("check"), observed.cast("double").alias("observed"), F.coalesce(passed, F.lit(False)).alias("passed"))


def _explode_checks(one_row: DataFrame, checks: list) -> DataFrame:
    return one_row.select(F.explode(F.array(*checks)).alias("_c")).select("_c.*")


def table_null_report(name: str, df: DataFrame, file_columns: list[str], required: list[str]) -> DataFrame:
    """NULL count per required column (as warnings); a missing column or an empty table fails."""
    present = [c for c in required if c in set(file_columns)]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in present]
    one = df.agg(*aggs)
    items = []
    for c in required:
        nc = F.col(c) if c in present else F.lit(None).cast("long")
        ok = (F.col("_rows") > 0) & F.lit(c in present)
        items.append(F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), nc.alias("null_count"), F.col("_rows").alias("row_count"), ok.alias("passed")))
    return one.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def employee_violations(cur: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    lat, lon = F.col("home_lat"), F.col("home_lon")
    lat_bad = lat.isNull() | ~lat.between(-90, 90)
    lon_bad = lon.isNull() | ~lon.between(-180, 180)
    km = haversine_km(lat, lon, policy.office_lat, policy.office_lon)
    ext = F.col("extension_category")
    mins = F.col("predicted_extension_minutes")
    rules = [
        (lat_bad, "LAT_RANGE"),
        (lon_bad, "LON_RANGE"),
        (F.col("gender").isNull(), "GENDER"),
        (F.col("hub").isNull(), "HUB"),
        (F.col("transport_shift").isNull(), "SHIFT"),
        (ext.isNull(), "EXTENSION_CATEGORY"),
        (mins.isNull() | ~mins.between(0, 240), "EXTENSION_MINUTES"),
        (~F.coalesce(F.col("status").isin("Active", "Inactive"), F.lit(False)), "STATUS"),
        (~lat_bad & ~lon_bad & (km > policy.operating_radius_km), "RADIUS"),
    ]
    v = F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in rules]))
    return cur.withColumn("violations", v).withColumn("valid", F.size("violations") == 0)


def policy_checks(cur: DataFrame, hubs: DataFrame, target: float | None = None, margin: float | None = None, radius_km: float | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    target = policy.female_target if target is None else target
    margin = policy.female_margin if margin is None else margin
    radius = policy.hub_radius_km if radius_km is None else radius_km
    share = cur.agg(F.try_divide(F.count_if(F.col("gender") == "Female"), F.count("gender")).alias("s")).select(
        _check("FEMALE_SHARE", F.col("s"), F.col("s").isNull() | (F.abs(F.col("s") - target) <= margin + 1e-12)).alias("_c")
    ).select("_c.*")
    km = haversine_km("latitude", "longitude", policy.office_lat, policy.office_lon)
    hub_rows = hubs.select(F.concat(F.lit("HUB_RADIUS:"), F.col("hub_name")).alias("check"), km.alias("observed"), F.coalesce(km <= radius, F.lit(False)).alias("passed"))
    return share.unionByName(hub_rows)


def verify_employees(cur: DataFrame, file_columns: list[str], bounds: dict | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Workforce bounds over current staff; ``file_columns`` are the columns that the delivered table has."""
    b = {"users": (0.475, 0.525), "share_0330": (0.35, 0.45), "share_0430": (0.55, 0.65), "max_home_km": 50.0}
    b.update(bounds or {})
    missing = float(len([c for c in CURRENT_STAFF_COLUMNS if c not in file_columns]))
    user = F.col("uses_company_transport") == F.lit(True)
    km = haversine_km("home_lat", "home_lon", policy.office_lat, policy.office_lon)
    one = cur.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("employee_id").alias("d"),
        F.count_if(user).alias("u"),
        F.count_if(user & (F.col("transport_shift") == WAVE_0330)).alias("u1"),
        F.count_if(user & (F.col("transport_shift") == WAVE_0430)).alias("u2"),
        F.max(km).alias("mx"),
    )
    n, u = F.col("n"), F.col("u")
    s1 = F.when(u > 0, F.col("u1") / u)
    s2 = F.when(u > 0, F.col("u2") / u)
    checks = [
        _check("REQUIRED_COLUMNS", F.lit(missing), F.lit(missing == 0.0)),
        _check("UNIQUE_IDS", n - F.col("d"), (n - F.col("d")) == 0),
        _check("TRANSPORT_USERS", u, (u >= n * b["users"][0]) & (u <= n * b["users"][1])),
        _check("SHARE_0330", s1, s1.between(*b["share_0330"])),
        _check("SHARE_0430", s2, s2.between(*b["share_0430"])),
        _check("MAX_HOME_KM", F.col("mx"), F.col("mx") <= b["max_home_km"]),
    ]
    return _explode_checks(one, checks)


def verify_activity(att: DataFrame, late_share: float = 0.08) -> DataFrame:
    user = F.col("uses_company_transport") == F.lit(True)
    ext_rows = user & (F.col("transport_shift") == WAVE_0330) & (F.col("extension_category") == EXTEND_TO_0430)
    wrong_wave = ext_rows & ~F.coalesce(dispatch_wave_rule() == WAVE_0430, F.lit(False))
    secs = F.hour("actual_logout") * 3600 + F.minute("actual_logout") * 60 + F.second("actual_logout")
    late = (secs > 6 * 3600 + 30 * 60) & (secs < 12 * 3600)
    night = user & F.col("transport_shift").isin(WAVE_0330, WAVE_0430)
    one = att.agg(F.count_if(F.coalesce(wrong_wave, F.lit(False))).alias("w"), F.count_if(night).alias("t"), F.count_if(night & F.coalesce(late, F.lit(False))).alias("l"))
    share = F.when(F.col("t") > 0, F.col("l") / F.col("t"))
    checks = [
        _check("EXTENSION_WAVE", F.col("w"), F.col("w") == 0),
        _check("LATE_TAIL", share, share.isNull() | (share <= late_share)),
    ]
    return _explode_checks(one, checks)


def verify_pricing(spark: SparkSession, vendors: DataFrame | None) -> DataFrame:
    if vendors is None:
        return spark.createDataFrame([("NON_NEGATIVE", 0.0, True)], CHECK_SCHEMA)
    num = [f.name for f in vendors.schema.fields if isinstance(f.dataType, (T.DoubleType, T.IntegerType, T.LongType, T.FloatType, T.DecimalType, T.ShortType))]
    one = vendors.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in num])
    return _explode_checks(one, [_check(f"NON_NEGATIVE:{c}", F.col(c), F.col(c) == 0) for c in num])


def verification_report(checks: list[DataFrame]) -> DataFrame:
    allc = reduce(lambda a, b: a.unionByName(b), checks)
    return allc.agg(
        F.when(F.bool_and("passed"), "PASSED").otherwise("FAILED").alias("status"),
        F.array_sort(F.collect_list(F.when(F.col("passed"), F.col("check")))).alias("passed_checks"),
        F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("check")))).alias("failed_checks"),
        F.count(F.lit(1)).cast("int").alias("total_checks"),
    )


def run_manifest(cur: DataFrame, att: DataFrame, fleet: DataFrame, vendors: DataFrame) -> DataFrame:
    staff_side = cur.agg(
        F.count(F.lit(1)).alias("employees_rows"),
        F.count_if(F.col("uses_company_transport") == F.lit(True)).alias("transport_users"),
    )
    waves = cur.filter(F.col("transport_shift").isNotNull()).groupBy("transport_shift").agg(F.count(F.lit(1)).alias("n"))
    wave_map = waves.agg(F.map_from_entries(F.collect_list(F.struct("transport_shift", "n"))).alias("wave_counts"))
    wave_map = wave_map.select(F.coalesce("wave_counts", F.create_map().cast("map<string,bigint>")).alias("wave_counts"))
    a = att.agg(F.count(F.lit(1)).alias("activity_rows"))
    f = fleet.agg(F.count(F.lit(1)).alias("fleet_rows"))
    v = vendors.agg(F.count(F.lit(1)).alias("vendor_rows"))
    one = staff_side.join(a, F.lit(True)).join(f, F.lit(True)).join(v, F.lit(True)).join(wave_map, F.lit(True))
    return one.select("employees_rows", "activity_rows", "fleet_rows", "vendor_rows", "transport_users", "wave_counts", F.current_timestamp().alias("created_at"))
