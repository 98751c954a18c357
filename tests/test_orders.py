"""Order dependencies against a comparison of all pairs of rows."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fieldprofile.operators import orders
from fieldprofile.operators.orders import order_dependencies
from fieldprofile.sources.tables import ProfileSource

SCHEMA = "a int, b double, `c.d` date, e timestamp_ntz, f decimal(7,2), g decimal(30,2), text string"
NAMES = ["a", "b", "c.d", "e", "f", "g"]


def missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def brute_force(rows):
    found = []
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES):
            pairs = [(r[i], r[j]) for r in rows if not missing(r[i]) and not missing(r[j])]
            if i == j or len({x for x, _ in pairs}) < 2 or len({y for _, y in pairs}) < 2:
                continue
            breaking = sum(any(p < x and q > y for p, q in pairs) for x, y in pairs)
            if breaking * 20 <= len(pairs):
                found.append((a, b, len(pairs), breaking))
    return sorted(found)


def orders_of(spark, frame):
    source = ProfileSource.from_frames(spark, {("s", "t"): frame})
    return sorted(tuple(r)[2:] for r in order_dependencies(source).collect())


@pytest.fixture
def small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 7)
    yield
    spark.conf.set(name, before)


def test_small_tables_equal_all_pairs(spark, small_batches):
    for seed in (1, 2):
        rng, rows = random.Random(seed), []
        for _ in range(300):
            # A third of all rows share one value.
            a = 20 if rng.random() < 0.33 else rng.randint(0, 40)
            late = rng.random() < 0.03
            rows.append((
                rng.choice([a, a, a, None]),
                rng.choice([a / 4, float(a // 3), math.nan]),
                date(1960, 1, 1) + timedelta(days=a - 30 * late),
                datetime(2020, 1, 1) + timedelta(hours=a // 2),
                Decimal(a) / 4 if rng.random() < 0.9 else None,
                Decimal(10) ** 20 + a + late,
                "x",
            ))
        rows += rows[:50]
        expected = brute_force(rows)
        assert len(expected) > 8 and any(n for *_, n in expected)
        assert orders_of(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected


def test_tables_without_an_order(spark):
    assert orders_of(spark, spark.createDataFrame([], SCHEMA)) == []
    assert orders_of(spark, spark.createDataFrame([(1, 2)] * 5, "a int, b int")) == []
    assert orders_of(spark, spark.createDataFrame([("x",)], "text string")) == []


def test_only_pairs_that_some_rows_leave_open_need_all_rows_in_order(spark, monkeypatch):
    rows = spark.range(4000).selectExpr("id AS a", "id * 2 AS b", "hash(id) AS c")
    table = ProfileSource.from_frames(spark, {("s", "t"): rows}).tables[0]
    expected = orders.table_orders(table)
    search, searched = orders._breaking_rows, []

    def watched(rows, lead, others):
        searched.append((rows.count(), others))
        return search(rows, lead, others)

    monkeypatch.setattr(orders, "_breaking_rows", watched)
    monkeypatch.setattr(orders, "MANY_ROWS", 1000)
    assert orders.table_orders(table) == expected == [("a", "b", 4000, 0), ("b", "a", 4000, 0)]
    assert [others for n, others in searched if n == 4000] == [["c1"], ["c0"]]
