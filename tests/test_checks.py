"""Data checks, profiles and fleet reports on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from cabwise.operators import  profiling, quality, spatial
from cabwise.sources.schemas import CURRENT_STAFF_COLUMNS
from tests.conftest import rows

DAY = dt.date(2025, 3, 1)


def test_female_share_without_known_gender_is_null_and_passes(spark):
    staff = spark.createDataFrame([(1, None)], "employee_id long, gender string")
    hubs = spark.createDataFrame([("North Gate", 11.02, 76.96)], "hub_name string, latitude double, longitude double")
    found = {r["check"]: (r["observed"], r["passed"]) for r in quality.policy_checks(staff, hubs).collect()}
    assert found["FEMALE_SHARE"] == (None, True)
    assert found["HUB_RADIUS:North Gate"][1]


def test_only_a_missing_extension_category_is_a_violation(spark):
    columns = "employee_id long, home_lat double, home_lon double, gender string, hub string, transport_shift string, extension_category string, predicted_extension_minutes int, status string"
    staff = spark.createDataFrame([(1, 11.0, 76.9, "Male", "A", "03:30", "SOMETHING_NEW", 0, "Active"), (2, 11.0, 76.9, "Male", "A", "03:30", None, 0, "Active")], columns)
    found = quality.employee_violations(staff).select("employee_id", "violations").collect()
    assert {r[0]: r[1] for r in found} == {1: [], 2: ["EXTENSION_CATEGORY"]}


def test_profile_keeps_a_column_without_values(spark):
    frame = spark.createDataFrame([(None, 1), (None, 3)], "a int, b int")
    found = {r["column_name"]: (r["count"], r["mean"], r["q50"]) for r in profiling.column_profile([("t", frame, ["a", "b"])]).collect()}
    assert found == {"a": (0, None, None), "b": (2, 2.0, 2.0)}


def test_missing_file_columns_fail_the_staff_check(spark):
    columns = "employee_id long, uses_company_transport boolean, transport_shift string, home_lat double, home_lon double"
    staff = spark.createDataFrame([(1, True, "03:30", 11.0, 76.9)], columns)
    for names, missing in ((CURRENT_STAFF_COLUMNS, 0.0), (CURRENT_STAFF_COLUMNS[1:], 1.0)):
        found = {r["check"]: (r["observed"], r["passed"]) for r in quality.verify_employees(staff, list(names)).collect()}
        assert found["REQUIRED_COLUMNS"] == (missing, missing == 0)


def test_density_grid_keeps_its_cells_when_a_home_is_far_away(spark):
    homes = [(1, 11.0, 76.9), (2, 11.0, 76.9), (3, 11.3, 77.2), (4, 0.0, 0.0)]
    users = spark.createDataFrame(homes, "employee_id long, home_lat double, home_lon double")
    found = spatial.density_grid(users).collect()
    assert sorted((r["col"] is None, r["riders"]) for r in found) == [(False, 1), (False, 2), (True, 1)]
    assert spatial.density_grid(users.where("employee_id = 1")).count() == 1
