"""Hard negatives against a plain search with whole numbers of any size."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabwise.llm import hard_negatives
from cabwise.llm.hard_negatives import packed_products


def plain_search(rows: list[tuple], every: int, scale: float = 256) -> set[tuple]:
    rows = [(i, [math.floor(scale * x) for x in v], k) for i, v, k in rows if v is not None and k is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, v, k in rows:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in rows if j != i)
            for p, j, _ in [x for x in scores if x[2] == k][:5]:
                hard = [(-s, n) for s, n, m in scores if m != k and 80 * -p <= 100 * -s <= 100 * -p][:5]
                found |= {(i, j, rank, n, -p, s) for rank, (s, n) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("size", [1, 200, 2**20, 2**40])
def test_packed_products_are_exact(size):
    pick = np.random.default_rng(size)
    a, b = (pick.integers(-size, size + 1, (n, 9)).astype(float) for n in (4, 11))
    want = [[max(-(1 << 50), min(1 << 50, sum(int(x) * int(y) for x, y in zip(p, q)))) for q in b] for p in a]
    assert packed_products(a, b).tolist() == want


def test_search_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 16)  # more blocks than one
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    pick = random.Random(1)
    rows = [(i, [round(pick.gauss(0, 1), 1) for _ in range(4)], pick.randrange(3)) for i in range(90)]
    rows += [(90, None, 1), (91, [1.0, None, 1.0, 1.0], 1), (92, [math.nan] * 4, 1), (93, [math.inf] * 4, 1), (94, [1.0] * 4, None)]
    rows += [(95, [2.0, 1.0], 0), (96, [], 1), (100, [0.0] * 4, 2), (105, [1.0] * 4, 9)]  # short, empty, zero, alone in its label
    table = spark.createDataFrame([(*r, 1.5) for r in rows], "vec_id long, embedding array<double>, label int, score double")
    found = hard_negatives.mine(table, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == plain_search(rows, 5)
    assert found.count() == len(plain_search(rows, 5)) > 50
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
