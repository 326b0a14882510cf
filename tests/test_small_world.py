"""Whole jobs over a made-up company of five employees, two hubs and three trips, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cabwise.operators import  quality
from cabwise.plans import employees, models
from cabwise.plans import fleet as fleet_plans
from cabwise.plans import quality as quality_plans
from cabwise.sources.schemas import TABLES
from tests.conftest import rows

MARCH = dt.date(2025, 3, 1)
NORTH, SOUTH = "North Gate", "South Gate"


def day(n: int) -> dt.date:
    return dt.date(2025, 3, n)


def at(n: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, n, hour, minute)


def employee(number, gender, hub, user, shift, extension, logout, minutes, lat=11.0168):
    return (number, at(1, 0), gender, hub, user, shift, extension, logout, minutes, lat, 76.9558, "Active", 100, None)


def attended(n, number, logout, overtime, event, shift, extension="NO_EXTENSION", user=True):
    return (day(n), number, "PRESENT", at(n, 18), logout, overtime, event, shift, extension, user, at(n + 1, 12))


ROWS = {
    "hub_sites": [(NORTH, 0, 11.07, 76.95, 1, 10.0, 1, 1.03, 3, MARCH), (SOUTH, 1, 10.99, 77.02, 100, 12.0, 2, 1.0, 5, MARCH)],
    "vendor_contracts": [("Ace", 0, 22.0, 1.2, 300.0, 1.2, 1.04, 9.0, 0.0, 90.0, 95.0, 80.0), ("Bolt", 1, 20.0, 1.2, 900.0, 1.2, 1.04, 9.0, 0.0, 90.0, 95.0, 80.0)],
    "staff": [
        employee(1, "Female", NORTH, True, "03:30", "EXTEND_TO_0430", at(1, 3, 30), 60),
        employee(2, "Male", NORTH, True, "03:30", "NO_EXTENSION", at(1, 3, 30), 0),
        employee(3, "Male", SOUTH, True, "04:30", "NO_EXTENSION", at(1, 4, 30), 0, lat=11.2168),
        employee(4, "Female", SOUTH, False, "NON_TRANSPORT", "NO_EXTENSION", at(1, 18), 420),
        employee(5, "Male", None, False, "NON_TRANSPORT", "NO_EXTENSION", at(1, 18), 0),
    ],
    "attendance": [
        attended(3, 1, at(4, 4, 30), 60, "HEAVY_RAIN", "03:30", "EXTEND_TO_0430"),
        attended(3, 2, at(4, 3, 30), -5, "NORMAL", "03:30"),
        attended(3, 3, at(4, 7), 150, "NORMAL", "04:30"),
        attended(3, 4, at(3, 18), None, None, "NON_TRANSPORT", user=False),
        attended(4, 1, at(5, 3, 30), 0, None, "03:30"),
        attended(4, 3, None, 0, "NORMAL", "04:30"),
    ],
    "roster": [(day(n), 1, wave, NORTH, "night shift") for n, wave in zip(range(3, 8), ("04:30:00", "03:30:00", "4:30:00", "04:30", "03:30:00"))]
    + [(day(7), 2, "04:30:00", "Nowhere", "night shift"), (day(3), 3, "03:30:00", SOUTH, None), (day(7), 3, "03:30:00", SOUTH, None)],
    "fleet_units": [("V1", "Ace", "BUS", 20, "DIESEL", True, True, 4.5, True, MARCH), ("V2", "Bolt", "VAN", 14, "DIESEL", True, True, 4.5, False, MARCH)],
    "trip_sheets": [
        (1, day(3), "V1", "Ace", NORTH, "03:30", 20.0, 5.0, 10, 20, False, False, 1.0),
        (2, day(4), "V2", "Ace", NORTH, "03:30", 20.0, 5.0, 10, 20, True, False, 1.0),
        (3, dt.date(2025, 4, 1), "V9", "Bolt", SOUTH, "04:30", 10.0, 0.0, 4, 20, False, False, 1.0),
    ],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("company"))
    for name, data in ROWS.items():
        spark.createDataFrame(data, TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def picked(frame, *columns) -> set:
    return set(rows(frame.select(*columns)))


def test_vocabulary_is_sorted_and_safe_as_names(spark, company):
    found = {(r["column_name"], r["position"]): (r["level"], r["indicator"], r["dropped"]) for r in models.encoding_vocabulary(spark, company).collect()}
    assert found == {
        ("gender", 0): ("Female", "gender_Female", True), ("gender", 1): ("Male", "gender_Male", False),
        ("hub", 0): (NORTH, "hub_North_Gate", True), ("hub", 1): (SOUTH, "hub_South_Gate", False), ("hub", 2): ("Unknown", "hub_Unknown", False),
        ("shift", 0): ("Unknown", "shift_Unknown", True), ("shift", 1): ("night shift", "shift_night_shift", False),
    }


def test_dispatch_waves_of_the_latest_day(spark, company):
    assert rows(models.dispatch_wave_job(spark, company)) == [("03:30", 2, 0.0, 0, 1, 1), ("04:30", 1, 1.0, 1, 0, 1)]


def test_cheapest_vendor_and_monthly_spend(spark, company):
    assert rows(fleet_plans.best_vendor(spark, company)) == [(1, "Bolt", 687.72, "Ace", False), (2, "Ace", 1051.99, "Ace", True), (3, "Bolt", 446.43, "Bolt", True)]
    assert rows(fleet_plans.monthly_vendor_spend(spark, company)) == [("Ace", MARCH, 2, 20, 1803.98, 90.2), ("Bolt", dt.date(2025, 4, 1), 1, 4, 263.12, 65.78)]


def test_trips_on_wrong_vehicles(spark, company):
    assert rows(fleet_plans.vendor_trip_audit(spark, company)) == [(2, "V2", ("VENDOR_MISMATCH", "CAPACITY_MISMATCH", "INACTIVE_VEHICLE")), (3, "V9", ("UNKNOWN_VEHICLE",))]


def test_fleet_plan_and_full_hubs(spark, company):
    plan = fleet_plans.daily_fleet_plan(spark, company)
    assert set(rows(plan)) == {(day(3), NORTH, "03:30", 1, 0, "SUV", 0, 0, 1, 5), (day(3), NORTH, "04:30", 1, 1, "SUV", 0, 0, 1, 5), (day(4), NORTH, "03:30", 1, 1, "SUV", 0, 0, 1, 5)}
    assert rows(fleet_plans.hub_capacity_alert(spark, company)) == [(day(3), NORTH, 2, 1, 1, 2.0)]


def test_moves_to_the_nearest_hub(spark, company):
    found = {r[:3]: r[3] for r in rows(employees.hub_reassignment_impact(spark, company))}
    assert set(found) == {(NORTH, NORTH, 2), (SOUTH, NORTH, 1)}
    # 26.2 km to the far hub and 16.3 km to the near one
    assert found[NORTH, NORTH, 2] == 0 and found[SOUTH, NORTH, 1] == pytest.approx(9.9, abs=0.1)


def test_clustering_vectors_wrap_at_midnight(spark, company):
    found = {r["employee_id"]: r["features"] for r in employees.clustering_vectors(spark, company).collect()}
    assert {k: (len(v), v[2], v[3], v[5], v[6]) for k, v in found.items()} == {1: (7, 270, 60, 1, 1), 2: (7, 210, 0, 0, 1), 3: (7, 270, 0, 0, 1), 4: (7, 60, 420, 1, 0), 5: (7, 1080, 0, 0, 0)}
    # a fifth of a degree of latitude
    assert found[3][1] - found[1][1] == pytest.approx(22_240, rel=0.01)


def test_watchlist_ranks_within_hubs(spark, company):
    assert rows(employees.churn_watchlist(spark, company)) == [(NORTH, 1, 1, 0.16, 0.16), (NORTH, 2, 2, 0.08, 0.08), (SOUTH, 1, 3, 0.15, 0.15), (SOUTH, 2, 4, 0.13, 0.13)]
    assert picked(employees.churn_watchlist(spark, company, k=1), "employee_id") == {(1,), (3,)}


def test_null_report_warns_and_fails_only_without_column_or_rows(spark, company):
    found = {r[:2]: r[2:] for r in rows(quality_plans.table_null_report(spark, company))}
    assert len(found) == sum(len(TABLES[name].fields) for name in quality_plans.NULL_REPORT_TABLES)
    assert found["staff", "hub"] == (1, 5, True) and found["attendance", "actual_logout"] == (1, 6, True) and found["roster", "shift"] == (2, 8, True)
    frame = spark.createDataFrame([(None,)], "a int")
    assert rows(quality.table_null_report("t", frame, ["a"], ["a", "b"])) == [("t", "a", 1, 1, True), ("t", "b", None, 1, False)]
    assert rows(quality.table_null_report("t", frame.limit(0), ["a"], ["a"])) == [("t", "a", 0, 0, False)]


def test_checks_and_their_verdict(spark, company):
    assert rows(quality_plans.verify_activity(spark, company)) == [("EXTENSION_WAVE", 0.0, True), ("LATE_TAIL", 0.2, False)]
    prices = quality_plans.verify_pricing(spark, company)
    assert prices.count() == prices.where("passed AND observed = 0").count() == 11
    bad = spark.createDataFrame([("Ace", -1.0), ("Bolt", 2.0)], "vendor_name string, base_km_rate double")
    assert rows(quality.verify_pricing(spark, bad)) == [("NON_NEGATIVE:base_km_rate", 1.0, False)]
    assert rows(quality.verify_pricing(spark, None)) == [("NON_NEGATIVE", 0.0, True)]
    report = quality_plans.verification_report(spark, company).first()
    assert report["status"] == "FAILED" and "LATE_TAIL" in report["failed_checks"] and "EXTENSION_WAVE" in report["passed_checks"]
    assert report["total_checks"] == 22 == len(report["failed_checks"]) + len(report["passed_checks"])
    with pytest.raises(RuntimeError):
        quality_plans.verification_report(spark, company, raise_on_failure=True)


def test_manifest_counts_all_tables(spark, company):
    found = quality_plans.run_manifest(spark, company).first()
    assert found[:5] == (5, 6, 2, 2, 3) and found["wave_counts"] == {"03:30": 2, "04:30": 1, "NON_TRANSPORT": 2}
