"""Profiles merged from daily summaries against full profiles of the same rows."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fieldprofile.operators.daily import daily_summaries, rolling_profile
from fieldprofile.plans.profile import Profiler
from fieldprofile.sources.tables import ProfileSource

ESTIMATED = {"numeric_lower_quartile": 1, "numeric_median": 2, "numeric_upper_quartile": 3}


def test_merged_profiles_equal_full_ones(spark):
    rng, rows = random.Random(5), []
    for _ in range(3000):
        at = datetime(2023, 1, 20) + timedelta(minutes=rng.randint(0, 200 * 1440))
        early = at < datetime(2023, 2, 10)
        amount = 1e6 + rng.randint(0, 500) / 4
        # The only NULL numbers and broken times are early ones, which later ranges do not see.
        rows.append((at, None if early else amount, rng.choice(["", "é", None, "12"]), "x" if early else str(at), None))
    rows += rows[:100] + [(None, 1.0, "gone", "", None)]
    frame = spark.createDataFrame(rows, "at timestamp, amount double, `a.b` string, text string, never string")
    summaries = daily_summaries(frame, "at")
    found = {(r.range_end, r.field): r.asDict() for r in rolling_profile(summaries).collect()}
    assert {end for end, _ in found} == {date(2023, m, d) for m, d in
                                         ((1, 31), (2, 28), (3, 31), (4, 30), (5, 31), (6, 30), (7, 31), (8, 31))}
    for end in (date(2023, 3, 31), date(2023, 6, 30)):
        day = F.to_date("at")
        part = frame.where((day <= F.lit(end)) & (day > F.lit(end - timedelta(days=90))))
        report = Profiler(ProfileSource.from_frames(spark, {("s", "t"): part})).report().collect()
        assert len(report) == 5
        numbers = sorted(r.amount for r in part.collect() if r.amount is not None)
        for full in report:
            got = found[end, full.field]
            for name in set(got) - {"range_end"} - set(ESTIMATED):
                if isinstance(got[name], float):
                    assert got[name] == pytest.approx(full[name], abs=2e-4), (end, full.field, name)
                else:
                    assert got[name] == full[name], (end, full.field, name)
            for name, j in ESTIMATED.items():
                if full.field == "amount" and full.is_numeric:
                    rank, slack = (j * len(numbers) + 2) // 4, len(numbers) // 100
                    assert numbers[rank - 1 - slack] <= got[name] <= numbers[rank - 1 + slack]
                else:
                    assert got[name] == full[name]
    assert found[date(2023, 6, 30), "amount"]["is_numeric"] == 1
    assert found[date(2023, 3, 31), "amount"]["is_numeric"] == 0


def test_no_rows_and_single_rows(spark):
    frame = spark.createDataFrame([(datetime(2024, 2, 29, 5), 7)], "at timestamp, n int")
    assert rolling_profile(daily_summaries(frame.limit(0), "at")).count() == 0
    row = rolling_profile(daily_summaries(frame, "at")).where("field = 'n'").first()
    assert (row.range_end, row.numeric_lower_quartile, row.numeric_median) == (date(2024, 2, 29), None, 7.0)
