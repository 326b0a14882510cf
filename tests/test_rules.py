"""Policy rules on small hand-built rows: thresholds, ties, NULLs, examples."""

from __future__ import annotations

import datetime as dt
import itertools
import math

from pyspark.sql import functions as F

from cabwise.functions.geo import haversine_km
from cabwise.operators import attendance as att
from cabwise.operators import employees as emp
from cabwise.operators import  series, spatial
from cabwise.sources.schemas import ATTENDANCE, CURRENT_STAFF_COLUMNS, STAFF
from tests.conftest import rows

T0 = dt.datetime(2025, 1, 1)


def hubs(spark):
    return spark.createDataFrame(
        [("North Gate", 0, 11.07, 76.95, 100, 10.0, 1, 1.05, 3, dt.date(2020, 1, 1)), ("South Gate", 1, 10.99, 77.02, 2, 12.0, 2, 1.0, 5, dt.date(2020, 1, 1))],
        "hub_name string, hub_ord int, latitude double, longitude double, max_capacity int, operational_radius_km double, vendor_priority int, cost_factor double, hub_weight int, opened_on date",
    )


def staff_row(eid, upd, gender="Female", hub="North Gate", user=True, shift="03:30", ext="NO_EXTENSION", hour=3, mins=0, lat=11.0, lon=76.95, status="Active"):
    return (eid, upd, gender, hub, user, shift, ext, T0.replace(hour=hour), mins, lat, lon, status, 100, None)


def test_current_staff_latest_version_and_normalisation(spark):
    raw = spark.createDataFrame(
        [
            staff_row(1, T0, gender="f", hub=" north gate ", shift="3:30"),
            staff_row(1, T0 + dt.timedelta(days=1), gender="MALE", hub="SOUTH GATE", shift="04:30 "),
            staff_row(1, T0 + dt.timedelta(days=1), gender="MALE", hub="SOUTH GATE", shift="04:30 "),  # exact repeat
            staff_row(2, T0, gender=None, hub="Nowhere", shift="NIGHT", ext=" extend_to_0430 ", status=" Inactive "),
        ],
        STAFF,
    )
    cur = emp.current_staff(raw, hubs(spark))
    got = {r["employee_id"]: r for r in cur.collect()}
    assert cur.columns == CURRENT_STAFF_COLUMNS
    assert (got[1]["gender"], got[1]["hub"], got[1]["transport_shift"]) == ("Male", "South Gate", "04:30")
    assert (got[2]["gender"], got[2]["hub"], got[2]["transport_shift"]) == (None, None, None)
    assert (got[2]["extension_category"], got[2]["status"]) == ("EXTEND_TO_0430", "Inactive")
    # laws: feeding rows twice or adding an older version changes nothing
    older = spark.createDataFrame([staff_row(1, T0 - dt.timedelta(days=9), gender="f")], STAFF)
    again = emp.current_staff(raw.unionByName(raw).unionByName(older), hubs(spark))
    assert rows(again) == rows(cur)


def test_drop_tier_boundaries(spark):
    df = spark.createDataFrame([(18.0,), (18.001,), (25.0,), (25.001,), (None,)], "km double")
    got = [r[0] for r in df.select(emp.drop_tier(F.col("km"))).collect()]
    assert got == ["FULL_HOME_DROP", "CONDITIONAL_APPROVAL", "CONDITIONAL_APPROVAL", "HUB_DROP_ONLY", "HUB_DROP_ONLY"]


def _at_km(km):
    """A home due north of the office at ``km`` kilometres."""
    return 11.0168 + math.degrees(km / 6371.0088), 76.9558


def test_scores_match_documented_examples(spark):
    lat, lon = _at_km(26.0)
    cur = spark.createDataFrame(
        [staff_row(1, T0, gender="Female", shift="03:30", ext="EXTEND_TO_0430", hour=3, lat=lat, lon=lon),
         staff_row(2, T0, gender="Female", shift="04:30", ext="EXTEND_BEYOND_0630", hour=4, mins=120, lat=lat, lon=lon),
         staff_row(3, T0, gender=None, shift=None, ext=None, hour=21, lat=None, lon=None)],
        STAFF,
    ).drop("remarks")
    fat = dict(emp.fatigue_risks(cur).collect())
    assert fat[1] == 7.0 and fat[3] == 1.0
    churn = {r[0]: (r[1], r[2]) for r in emp.churn_risk(cur, monthly_rate=0.16).collect()}
    assert churn[2] == (0.41, 0.60)
    pri = dict(emp.safety_priorities(cur).collect())
    assert (pri[1], pri[3]) == (7.0, 1.0)
    zones = {r[0]: r[2] for r in emp.operational_zones(cur).collect()}
    assert zones[1] == "HIGH_COST_ZONE" and zones[3] is None


def test_dispatch_required_cutoff(spark):
    rows_ = [(dt.date(2025, 1, 1), i, "PRESENT", T0, T0.replace(hour=h, minute=m, second=s), 0, "NORMAL_OPERATIONS", "03:30", "NO_EXTENSION", True, T0)
             for i, (h, m, s) in enumerate([(6, 30, 30), (6, 31, 0), (23, 0, 0)])]
    rows_.append((dt.date(2025, 1, 1), 9, "PRESENT", T0, None, 0, "NORMAL_OPERATIONS", "03:30", "NO_EXTENSION", True, T0))
    df = spark.createDataFrame(rows_, ATTENDANCE)
    got = dict((r[1], r[2]) for r in att.dispatch_required(df).collect())
    assert got == {0: True, 1: False, 2: False, 9: False}


def test_clean_attendance_latest_arrival_and_ties(spark):
    d = dt.date(2025, 1, 1)
    base = [d, 5, "PRESENT", T0, T0.replace(hour=3), 10, "normal_operations ", "03:30", "NO_EXTENSION", True, T0]
    late = list(base)
    late[4], late[10] = T0.replace(hour=4), T0 + dt.timedelta(days=3)  # corrected re-send arriving late
    tie_a, tie_b = list(base), list(base)
    tie_a[0] = tie_b[0] = dt.date(2025, 1, 2)
    tie_a[2], tie_b[2] = "Present", "PRESENT"  # same arrival: smaller raw status text wins
    tie_b[5] = None  # NULL overtime loses
    df = spark.createDataFrame([tuple(base), tuple(base), tuple(late), tuple(tie_a), tuple(tie_b)], ATTENDANCE)
    got = {r["date"]: r for r in att.clean_attendance(df).collect()}
    assert got[d]["actual_logout"] == T0.replace(hour=4)
    assert got[d]["operational_event"] == "NORMAL_OPERATIONS"
    assert got[dt.date(2025, 1, 2)]["overtime_minutes"] == 10


def test_overtime_window_example(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, i + 1), v) for i, v in enumerate([10, 20, 30])], "date date, Y long")
    got = [(r["Y_lag_1"], r["Y_3d_mean"], r["Y_lag_7"]) for r in series.overtime_window_features(df).orderBy("date").collect()]
    assert got == [(10.0, 10.0, 0.0), (10.0, 15.0, 0.0), (20.0, 20.0, 0.0)]


def test_expanding_folds_example(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, i + 1),) for i in range(20)], "date date")
    f = series.expanding_folds(df).groupBy("fold", "role").count().collect()
    counts = {(r["fold"], r["role"]): r["count"] for r in f}
    assert [counts[(i, "train")] for i in range(5)] == [5, 8, 11, 14, 17]
    assert all(counts[(i, "test")] == 3 for i in range(5))


def _points(spark, n=400, seed=3):
    import random

    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        hot = i < n // 3  # a third of the riders in one tight spot
        lat = 11.0 + (rnd.random() * 0.01 if hot else rnd.random() * 0.3)
        lon = 76.9 + (rnd.random() * 0.01 if hot else rnd.random() * 0.3)
        pts.append((i + 1, "H", "03:30", lat, lon))
    pts.append((10_000, "H", "04:30", 11.1, 77.0))  # a group of one
    return spark.createDataFrame(pts, "employee_id long, hub string, transport_shift string, home_lat double, home_lon double"), pts


def test_pooling_pairs_equals_brute_force(spark):
    df, pts = _points(spark)
    got = {(r["a"], r["b"]) for r in spatial.pooling_pairs(df, 6.0, block_rows=50).collect()}
    rows_ = spark.createDataFrame(
        [(a[0], b[0], a[3], a[4], b[3], b[4]) for a, b in itertools.combinations(pts, 2) if a[1:3] == b[1:3]],
        "a long, b long, la double, loa double, lb double, lob double",
    )
    d = F.rint(haversine_km("la", "loa", "lb", "lob") * 1000) / 1000
    brute = {(min(r[0], r[1]), max(r[0], r[1])) for r in rows_.filter(d <= 6.0).collect()}
    assert got == brute


def test_blocked_pairs_cover_every_pair_once(spark):
    df, pts = _points(spark, n=120)
    p = spatial.group_pairs(spatial.rider_points(df), spatial.GROUP, ordered=False, with_self=False, block_rows=7)
    got = [(r["employee_id_a"], r["employee_id_b"]) for r in p.collect()]
    expected = {(a[0], b[0]) for a, b in itertools.combinations(pts, 2) if a[1:3] == b[1:3]}
    assert len(got) == len(set(got)) and set(got) == expected
    m = spatial.distance_matrix(df, block_rows=7)
    assert m.count() == 120 * 120 + 1


def test_nearest_hub_ignores_capacity_and_breaks_ties(spark):
    h = hubs(spark)
    users = spark.createDataFrame([(1, "South Gate", "03:30", 10.99, 77.02), (2, None, "04:30", 11.07, 76.95)],
                                  "employee_id long, hub string, transport_shift string, home_lat double, home_lon double")
    got = {r["employee_id"]: (r["pickup_hub"], r["changed"]) for r in spatial.nearest_hub(users, h).collect()}
    assert got == {1: ("South Gate", False), 2: ("North Gate", True)}


def test_seat_gap_needs_no_join_of_the_plan_with_itself(spark, small, capsys):
    from cabwise.plans import fleet as plans
    from cabwise.plans import inputs

    scans = []
    for frame in (plans.daily_fleet_plan_frame(spark, small), inputs.roster(spark, small), plans.hub_wave_seat_gap(spark, small)):
        frame.explain()
        scans.append(capsys.readouterr().out.count("FileScan parquet"))
    assert scans[2] == scans[0] + scans[1]
