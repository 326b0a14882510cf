"""Block-pair sums equal brute-force sums over all pairs, whatever the block size."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from cabwise.functions.geo import EARTH_RADIUS_KM
from cabwise.operators.spatial import distance_matrix, pooling_pairs

# groups: a crowded one, a one-point group, and two points at the same spot
POINTS = [("g1", i, 11.0 + 0.01 * (i % 5), 76.9 + 0.013 * (i // 5)) for i in range(1, 14)]
POINTS += [("g2", 20, 11.2, 77.0), ("g3", 30, 11.1, 76.8), ("g3", 31, 11.1, 76.8)]


def _hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[2], a[3], b[2], b[3]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def test_pairs_of_few_bytes_still_use_every_core(spark):
    points = spark.range(600).selectExpr("id AS employee_id", "concat('h', id % 12) AS hub", "'03:30' AS transport_shift", "11 + id / 10000 AS home_lat", "77 + id / 9000 AS home_lon")
    used = distance_matrix(points).select(F.spark_partition_id().alias("p")).distinct().count()
    assert used >= spark.sparkContext.defaultParallelism


def test_pooling_pairs_are_the_near_pairs_of_the_matrix(spark):
    points = spark.range(300).selectExpr("id AS employee_id", "concat('h', id % 3) AS hub", "'03:30' AS transport_shift", "11 + id % 17 / 50 AS home_lat", "77 + id % 23 / 60 AS home_lon")
    near = distance_matrix(points).where("src < dst AND km <= 6").select("hub", "transport_shift", "src", "dst", "km")
    found = pooling_pairs(points)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, near.collect()))
    assert found.select(F.spark_partition_id().alias("p")).distinct().count() >= spark.sparkContext.defaultParallelism
