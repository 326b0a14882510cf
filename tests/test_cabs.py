"""Shared cabs: every law of the seating, checked rider by rider."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from cabwise.operators import cabs
from cabwise.operators.cabs import share_cabs

SCHEMA = "employee_id long, hub string, transport_shift string, home_lat double, home_lon double, escort boolean"


def km(a, b) -> float:
    (la, lo), (lb, mo) = [[math.radians(x) for x in p[3:5]] for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return round(2 * 6371.0088 * math.asin(math.sqrt(min(h, 1.0))), 3)


def homes(n: int, spread: float, seed: int, lat: float = 11.0, hub: str = "North", first: int = 0) -> list[tuple]:
    pick = random.Random(seed)
    return [(first + i, hub, "03:30", lat + pick.uniform(-spread, spread), 77.0 + pick.uniform(-spread, spread), pick.random() < 0.2) for i in range(n)]


@pytest.mark.parametrize("line", [10_000, 7])
def test_cabs_keep_all_limits_and_none_could_merge(spark, monkeypatch, line):
    monkeypatch.setattr(cabs, "LINE", line)  # crowded cells are dealt to several tasks
    riders = homes(60, 0.3, 1) + homes(90, 0.01, 2, first=100) + homes(40, 0.2, 3, lat=76.0, hub="Far", first=200)
    riders += [(300 + i, "South", "03:30", 11.0, 77.0, False) for i in range(9)] + [(400, "South", "04:30", 11.0, 77.0, True)]
    found = share_cabs(spark.createDataFrame(riders, SCHEMA), seats=4, max_km=6.0).collect()
    of = {r[0]: r for r in riders}
    assert sorted(r["employee_id"] for r in found) == sorted(of)
    seated: dict[int, list[tuple]] = {}
    for r in found:
        assert (r["hub"], r["transport_shift"]) == of[r["employee_id"]][1:3]
        seated.setdefault(r["cab"], []).append(of[r["employee_id"]])
    for cab, members in seated.items():
        assert cab == min(m[0] for m in members) and len(members) <= 4 and len({m[1:3] for m in members}) == 1
        assert all(km(a, b) <= 6.0 for a, b in itertools.combinations(members, 2))
    for a, b in itertools.combinations(seated.values(), 2):
        fits = a[0][1:3] == b[0][1:3] and len(a) + len(b) <= 4 and all(km(x, y) <= 6.0 for x in a for y in b)
        assert not fits
    for r in found:
        assert r["cab_riders"] == len(seated[r["cab"]]) and r["needs_escort"] == any(m[5] for m in seated[r["cab"]])


def test_no_riders_need_no_cabs(spark):
    assert share_cabs(spark.createDataFrame([], SCHEMA)).count() == 0
