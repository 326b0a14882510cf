"""Dated staff versions and the cost shares of riders, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cabwise.operators.employees import as_of, current_staff, staff_history
from cabwise.sources.schemas import CURRENT_STAFF_COLUMNS, STAFF
from tests.conftest import rows


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, n, hour)


def version(employee: int, at: dt.datetime, hub: str | None, shift: str | None = "3:30") -> tuple:
    return (employee, at, "f", hub, True, shift, "NO_EXTENSION", day(1, 3), 0, 11.0, 77.0, " Active", 10, "free text")


@pytest.fixture(scope="module")
def hubs(spark):
    return spark.createDataFrame([("North",), ("South",)], "hub_name string")


def test_versions_follow_each_other_and_a_late_one_splits_its_predecessor(spark, hubs):
    early = [version(1, day(1), "north "), version(1, day(9), None), version(1, day(9), None), version(2, day(3), "South")]
    late = [version(1, day(5), "South", None)]
    pick = lambda df: rows(df.select("employee_id", "valid_from", "valid_to", "is_current", "hub", "transport_shift"))
    before = staff_history(spark.createDataFrame(early, STAFF), hubs)
    assert pick(before) == rows([
        (1, day(1), day(9), False, "North", "03:30"), (1, day(9), None, True, None, "03:30"), (2, day(3), None, True, "South", "03:30"),
    ])
    feed = spark.createDataFrame(late + early[::-1], STAFF)
    after = staff_history(feed, hubs)
    assert pick(after) == rows([
        (1, day(1), day(5), False, "North", "03:30"), (1, day(5), day(9), False, "South", None),
        (1, day(9), None, True, None, "03:30"), (2, day(3), None, True, "South", "03:30"),
    ])
    latest = after.where("is_current").withColumnRenamed("valid_from", "updated_at").select(*CURRENT_STAFF_COLUMNS)
    assert rows(latest) == rows(current_staff(feed, hubs))


def test_a_past_day_is_read_with_the_version_valid_then(spark, hubs):
    history = staff_history(spark.createDataFrame([version(1, day(5), "North"), version(1, day(9), "South")], STAFF), hubs)
    facts = spark.createDataFrame([(1, day(4)), (1, day(5)), (1, day(8, 23)), (1, day(9)), (7, day(9))], "employee_id long, at timestamp_ntz")
    assert rows(as_of(facts, history, "at", ["hub"])) == rows([
        (1, day(4), None), (1, day(5), "North"), (1, day(8, 23), "North"), (1, day(9), "South"), (7, day(9), None),
    ])
