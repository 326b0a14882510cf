"""Current employee table and the per-employee policy rules.

The staff extract is a change feed: several versions per employee, repeats and
text-code variants.  ``current_staff`` keeps each employee's latest version and
normalises its codes; the scoring functions then add one column each, so a job
selects just what it needs and Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.geo import haversine_km, haversine_km_r3
from cabwise.functions.numeric import round_even
from cabwise.functions.text import (
    EXTEND_BEYOND_0630,
    EXTEND_TO_0430,
    NIGHT_WAVES,
    NO_EXTENSION,
    NON_TRANSPORT,
    WAVE_0330,
    WAVE_0430,
    name_key,
    normalize_gender,
    normalize_shift,
)
from cabwise.operators.common import bounded_broadcast
from cabwise.policy import DEFAULT_POLICY, Policy
from cabwise.sources.schemas import CURRENT_STAFF_COLUMNS

# Logout wave to login shift: the fixed one-to-one shift pairing.
LOGIN_FOR_LOGOUT = {"03:30": "18:30", "04:30": "19:30", "NON_TRANSPORT": "NON_TRANSPORT"}
LOGOUT_FOR_LOGIN = {v: k for k, v in LOGIN_FOR_LOGOUT.items()}

# Columns of a dated version after its validity.
HISTORY_ORDER = [
    "gender", "hub", "uses_company_transport", "transport_shift", "extension_category", "shift_logout",
    "predicted_extension_minutes", "home_lat", "home_lon", "status", "tenure_days",
]

FULL_HOME_DROP = "FULL_HOME_DROP"
CONDITIONAL_APPROVAL = "CONDITIONAL_APPROVAL"
HUB_DROP_ONLY = "HUB_DROP_ONLY"


def hub_lookup(hubs: DataFrame) -> DataFrame:
    """(name key, canonical hub name) of the hub dimension, broadcast when small."""
    return bounded_broadcast(hubs.select(name_key("hub_name").alias("_hub_key"), F.col("hub_name").alias("_hub_name")))


def match_hub(df: DataFrame, col: str, hubs: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Replace ``col`` by the hub name equal to it ignoring case and blanks (NULL if none)."""
    j = df.withColumn("_hub_key", name_key(col)).join(hub_lookup(hubs), "_hub_key", "left")
    fill = F.coalesce(F.col("_hub_name"), F.col(col)) if keep_raw else F.col("_hub_name")
    return j.withColumn(col, fill).drop("_hub_key", "_hub_name")


def normalize_staff_codes(staff: DataFrame, hubs: DataFrame) -> DataFrame:
    """Row-wise normalisation of staff text codes (idempotent)."""
    out = staff.select(*CURRENT_STAFF_COLUMNS).withColumns(
        {
            "gender": normalize_gender("gender"),
            "transport_shift": normalize_shift("transport_shift"),
            "extension_category": F.upper(F.trim("extension_category")),
            "status": F.trim("status"),
        }
    )
    return match_hub(out, "hub", hubs).select(*CURRENT_STAFF_COLUMNS)


def latest_staff_versions(staff: DataFrame) -> DataFrame:
    """One row per employee_id: the version with the latest updated_at.

    ``max(struct(updated_at, ...))`` totally orders versions (ties are exact
    copies) and aggregates map-side before the shuffle.
    """
    rest = [c for c in CURRENT_STAFF_COLUMNS if c != "employee_id"]
    agg = staff.groupBy("employee_id").agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_v"))
    return agg.select("employee_id", *[F.col(f"_v.{c}").alias(c) for c in rest])


def current_staff(staff: DataFrame, hubs: DataFrame) -> DataFrame:
    """Latest version of every employee with normalised gender, hub, shift,
    extension category and status; free-text remarks dropped."""
    return normalize_staff_codes(latest_staff_versions(staff.select(*CURRENT_STAFF_COLUMNS)), hubs)


def staff_history(staff: DataFrame, hubs: DataFrame) -> DataFrame:
    """Every version of every employee with the time it holds: from ``valid_from`` until before ``valid_to``.

    Copies of a version count once; the latest has no ``valid_to``.  Values are the version's
    own, normalised as in :func:`current_staff`.
    """
    rest = [c for c in CURRENT_STAFF_COLUMNS if c not in ("employee_id", "updated_at")]
    versions = staff.groupBy("employee_id", "updated_at").agg(F.max(F.struct(*rest)).alias("_v")).select("employee_id", "updated_at", "_v.*")
    following = F.lead("updated_at").over(Window.partitionBy("employee_id").orderBy("updated_at"))
    dated = normalize_staff_codes(versions, hubs).withColumn("valid_to", following)
    return dated.select("employee_id", F.col("updated_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *[c for c in HISTORY_ORDER if c in rest])


def as_of(rows: DataFrame, history: DataFrame, at: str, columns: list[str]) -> DataFrame:
    """``rows`` with the ``columns`` that each employee's version valid at the time ``at`` had.

    Rows from before the first version, or of unknown employees, get NULLs.
    """
    then = history.select(F.col("employee_id").alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), *columns)
    when = F.col(at).cast("timestamp_ntz")
    return rows.join(then, (F.col("employee_id") == F.col("_id")) & (F.col("_from") <= when) & (F.col("_to").isNull() | (when < F.col("_to"))), "left").drop("_id", "_from", "_to")


def transport_users(cur: DataFrame, strict: bool = True) -> DataFrame:
    """Employees riding company transport; ``strict`` also needs a night wave."""
    cond = F.col("uses_company_transport") == F.lit(True)
    if strict:
        cond = cond & F.col("transport_shift").isin(*NIGHT_WAVES)
    return cur.filter(F.coalesce(cond, F.lit(False)))


# --- column rules ---------------------------------------------------------------


def office_km(policy: Policy = DEFAULT_POLICY, digits: int | None = 3, lat="home_lat", lon="home_lon") -> Column:
    raw = haversine_km(lat, lon, policy.office_lat, policy.office_lon)
    return raw if digits is None else round_even(raw, digits)


def logout_hour(col="shift_logout") -> Column:
    return F.hour(F.col(col)).cast("int")


def is_female(col="gender") -> Column:
    return F.coalesce(F.col(col) == F.lit("Female"), F.lit(False))


def security_escort(policy: Policy = DEFAULT_POLICY, rule: str = "default", gender="gender", logout="shift_logout") -> Column:
    hours = policy.escort_hours(rule)
    return F.coalesce((F.col(gender) == F.lit("Female")) & F.hour(F.col(logout)).isin(*hours), F.lit(False))


def safety_priority(policy: Policy = DEFAULT_POLICY) -> Column:
    score = (
        F.lit(1.0)
        + F.when(is_female(), 3.0).otherwise(0.0)
        + F.when(F.coalesce(F.hour("shift_logout").isin(*policy.escort_hours_default), F.lit(False)), 3.0).otherwise(0.0)
    )
    return F.least(score, F.lit(10.0))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def spatial_risk(km: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    score = (
        F.lit(1.0)
        + F.when(_flag(km > policy.full_home_drop_km), 2.0).otherwise(0.0)
        + F.when(_flag(km > policy.conditional_km), 1.5).otherwise(0.0)
        + F.when(_flag(F.col("transport_shift").isin(*NIGHT_WAVES)), 2.0).otherwise(0.0)
        + F.when(is_female(), 3.0).otherwise(0.0)
    )
    return F.least(score, F.lit(10.0))


def fatigue_risk(km: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    ext = F.col("extension_category")
    score = (
        F.lit(1.0)
        + F.when(_flag(ext == EXTEND_TO_0430), 2.0).when(_flag(ext == EXTEND_BEYOND_0630), 4.0).otherwise(0.0)
        + F.when(_flag(km > policy.conditional_km), 2.5).otherwise(0.0)
        + F.when(_flag(F.col("transport_shift") == WAVE_0330), 1.5).otherwise(0.0)
    )
    return F.least(score, F.lit(10.0))


def drop_tier(km: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Drop tier from a (3-decimal) office distance; NULL distance is hub-only."""
    return (
        F.when(km <= policy.full_home_drop_km, F.lit(FULL_HOME_DROP))
        .when(km <= policy.conditional_km, F.lit(CONDITIONAL_APPROVAL))
        .otherwise(F.lit(HUB_DROP_ONLY))
    )


def operational_zone(km: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return (
        F.when(km.isNull(), F.lit(None).cast("string"))
        .when(km <= policy.core_zone_km, F.lit("CORE_ZONE"))
        .when(km <= policy.full_home_drop_km, F.lit("NORMAL_OPERATION_ZONE"))
        .when(km <= policy.conditional_km, F.lit("EXTENDED_OPERATION_ZONE"))
        .otherwise(F.lit("HIGH_COST_ZONE"))
    )


def login_shift(col="transport_shift") -> Column:
    m = F.create_map(*[F.lit(x) for kv in LOGIN_FOR_LOGOUT.items() for x in kv])
    return F.try_element_at(m, F.col(col))


def logout_for_login(col="login_shift") -> Column:
    m = F.create_map(*[F.lit(x) for kv in LOGOUT_FOR_LOGIN.items() for x in kv])
    return F.try_element_at(m, F.col(col))


def churn_probability(km: Column, tier: Column) -> Column:
    ext = F.col("extension_category")
    total = (
        F.lit(0.08)
        + F.when(_flag(km > 25), 0.08).when(_flag(km > 18), 0.04).otherwise(0.0)
        + F.when(_flag(ext == EXTEND_BEYOND_0630), 0.10).when(_flag(ext == EXTEND_TO_0430), 0.05).otherwise(0.0)
        + F.when(_flag(tier == HUB_DROP_ONLY), 0.07).when(_flag(tier == CONDITIONAL_APPROVAL), 0.03).otherwise(0.0)
        + F.when(is_female() & _flag(F.col("transport_shift").isin(*NIGHT_WAVES)), 0.03).otherwise(0.0)
        + F.when(_flag(F.col("predicted_extension_minutes") >= 90), 0.05).otherwise(0.0)
    )
    return F.least(round_even(total, 4), F.lit(0.45))


def with_scores(cur: DataFrame, policy: Policy = DEFAULT_POLICY, escort_rule: str = "default") -> DataFrame:
    """Add every per-employee rule as a column (unused ones are pruned by Catalyst)."""
    km = office_km(policy, 3)
    return cur.withColumn("office_km", km).withColumns(
        {
            "logout_hour": logout_hour(),
            "requires_security_escort": security_escort(policy, escort_rule),
            "safety_priority_score": safety_priority(policy),
            "spatial_risk_score": spatial_risk(F.col("office_km"), policy),
            "fatigue_risk_score": fatigue_risk(F.col("office_km"), policy),
            "transport_eligibility": drop_tier(F.col("office_km"), policy),
            "operational_zone": operational_zone(F.col("office_km"), policy),
            "login_shift": login_shift(),
        }
    )


# --- jobs --------------------------------------------------------------------------


def drop_eligibility_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Drop tier columns from the 3-decimal office distance."""
    d = office_km(policy, 3)
    tier = drop_tier(d, policy)
    return {
        "distance_from_office_km": round_even(d, 2),
        "transport_eligibility": tier,
        "within_safe_radius": _flag(d <= policy.full_home_drop_km),
        "requires_home_drop": tier.isin(FULL_HOME_DROP, CONDITIONAL_APPROVAL),
    }


def drop_eligibility(users: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return users.select("employee_id", *[c.alias(k) for k, c in drop_eligibility_columns(policy).items()])


def operational_zones(cur: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    d = office_km(policy, 3)
    return cur.select("employee_id", d.alias("distance_km"), operational_zone(d, policy).alias("operational_zone"))


def geofence(cur: DataFrame, centre=None, radius_km: float | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    lat0, lon0 = centre if centre is not None else (policy.office_lat, policy.office_lon)
    radius = policy.operating_radius_km if radius_km is None else radius_km
    d = haversine_km_r3("home_lat", "home_lon", lat0, lon0)
    la0, la1, lo0, lo1 = policy.service_box
    return cur.select(
        "employee_id",
        d.alias("distance_km"),
        _flag(d <= radius).alias("within_radius"),
        _flag(F.col("home_lat").between(la0, la1) & F.col("home_lon").between(lo0, lo1)).alias("in_box"),
    )


def login_shifts(cur: DataFrame) -> DataFrame:
    return cur.select("employee_id", "transport_shift", login_shift().alias("login_shift"))


def escort_policy(cur: DataFrame, rule: str = "default", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return cur.select("employee_id", logout_hour().alias("logout_hour"), security_escort(policy, rule).alias("requires_security_escort"))


def safety_priorities(cur: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return cur.select("employee_id", safety_priority(policy).alias("safety_priority_score"))


def spatial_risks(cur: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return cur.select("employee_id", spatial_risk(office_km(policy, 3), policy).alias("spatial_risk_score"))


def fatigue_risks(cur: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return cur.select("employee_id", fatigue_risk(office_km(policy, 3), policy).alias("fatigue_risk_score"))


def churn_risk(cur: DataFrame, monthly_rate: float = 0.08, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    km = office_km(policy, 3)
    p = churn_probability(km, drop_tier(km, policy))
    return cur.select(
        "employee_id",
        p.alias("churn_probability"),
        F.least(p * F.lit(monthly_rate / 0.08), F.lit(0.60)).alias("scaled_probability"),
    )


def employee_profile(cur: DataFrame, status: str = "Active", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    km2 = office_km(policy, 2)
    km3 = office_km(policy, 3)
    return cur.filter(F.col("status") == status).select(
        "employee_id",
        "hub",
        "transport_shift",
        F.date_format("shift_logout", "HH:mm:ss").alias("shift_logout_text"),
        km2.alias("distance_km"),
        _flag(F.col("uses_company_transport") == F.lit(True)).alias("is_transport_user"),
        _flag(F.col("transport_shift").isin(*NIGHT_WAVES)).alias("is_night_shift"),
        _flag(login_shift().isin("18:30", "19:30")).alias("is_transport_login_shift"),
        _flag(km2 > policy.conditional_km).alias("is_long_distance_employee"),
        _flag(drop_tier(km3, policy) == CONDITIONAL_APPROVAL).alias("requires_special_approval"),
        (security_escort(policy) | _flag(km2 > policy.conditional_km)).alias("is_high_risk_route"),
        fatigue_risk(km3, policy).alias("fatigue_risk_score"),
    )


def escort_segments(users: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return users.filter(is_female() & security_escort(policy)).select(
        "employee_id", "hub", "transport_shift", logout_hour().alias("logout_hour")
    )


def assigned_hub_distance(cur: DataFrame, hubs: DataFrame) -> DataFrame:
    h = bounded_broadcast(hubs.select(F.col("hub_name").alias("hub"), "latitude", "longitude"))
    return (
        cur.filter(F.col("hub").isNotNull())
        .join(h, "hub", "inner")
        .select("employee_id", "hub", haversine_km_r3("home_lat", "home_lon", "latitude", "longitude").alias("hub_distance_km"))
    )


def clustering_vectors(cur: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    from cabwise.functions.geo import project_x, project_y

    minute = (F.hour("shift_logout") * 60 + F.minute("shift_logout") + F.greatest(F.col("predicted_extension_minutes"), F.lit(0))) % 1440
    feats = F.array(
        project_x("home_lon"),
        project_y("home_lat"),
        minute.cast("double"),
        F.col("predicted_extension_minutes").cast("double"),
        safety_priority(policy),
        F.when(is_female(), 1.0).otherwise(0.0),
        F.when(_flag(F.col("uses_company_transport") == F.lit(True)), 1.0).otherwise(0.0),
    )
    return cur.filter(F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull()).select("employee_id", feats.alias("features"))
