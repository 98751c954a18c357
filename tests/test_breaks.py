"""Breaks in the fill of columns against every possible division, and on planted ones."""

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np

from fieldprofile.operators.breaks import best_cuts, table_fill_breaks


def cheapest(n, filled, cut_cost):
    def cost(a, b):
        cells, some = sum(n[a:b]), sum(filled[a:b])
        return -sum(x * math.log(x / cells) for x in (some, cells - some) if x)

    ways = []
    for size in range(len(n)):
        for cuts in combinations(range(1, len(n)), size):
            edges = [0, *cuts, len(n)]
            total = sum(cost(a, b) for a, b in zip(edges, edges[1:], strict=False)) + cut_cost * size
            ways.append((round(total, 9), size, cuts))
    return min(ways)[2]


def test_cuts_equal_all_divisions():
    rng = random.Random(2)
    for _ in range(60):
        n = [rng.choice([1, 5, 20]) for _ in range(9)]
        filled = [rng.choice([0, x, rng.randint(0, x)]) for x in n]
        for cut_cost in (1.0, 5.0, 20.0):
            assert best_cuts(np.array(n, float), np.array(filled, float), cut_cost) == cheapest(n, filled, cut_cost)


def test_planted_breaks_are_found_and_steady_columns_left_alone(spark):
    rng, start = random.Random(3), datetime(2024, 1, 1, 12)
    rows = []
    for day in range(90):
        for _ in range(20):
            gone = "" if 30 <= day < 50 else "x"
            rows.append((start + timedelta(days=day), gone, rng.choice([None, "a", "b"]), 1 if day < 70 else None, None))
    rows.append((None, None, None, None, None))
    frame = spark.createDataFrame(rows, "at timestamp_ntz, gone string, steady string, `a.b` int, never string")
    got = sorted((r.field, (r.break_day - start.date()).days, r.rate_before, r.rate_after)
                 for r in table_fill_breaks(frame, "at").collect())
    assert got == [("a.b", 70, 1.0, 0.0), ("gone", 30, 1.0, 0.0), ("gone", 50, 0.0, 1.0)]
    assert table_fill_breaks(frame.limit(0), "at").count() == 0
