"""Days of a stream are finished once, whatever the batches, and late rows are counted apart."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fieldprofile.session import work_dir
from fieldprofile.streaming.event_days import EventDays
from fieldprofile.streaming.profile_stream import stream_source, table_stream

SCHEMA = "code string, event timestamp_ntz, arrived timestamp_ntz"
FIELDS = ["code", "event", "arrived"]
GRACE = 3


def closing(day):
    return datetime.combine(day, datetime.min.time()) + timedelta(days=1 + GRACE)


def made_up_rows():
    # Made-up rows in order of arrival, some late, with NULLs, repeats, a long text and equal arrival times.
    rng = random.Random(5)
    start = datetime(2024, 3, 20)  # Clocks change in this period in many time zones.
    rows = []
    for _ in range(400):
        arrived = start + timedelta(hours=rng.randrange(24 * 20))
        event = arrived - timedelta(hours=rng.choice([0, 5, 30, 70, 120, 200]))
        rows.append((rng.choice([None, "", "7", "8.5", "x" * 150]), event, arrived))
    end = closing(date(2024, 3, 25))
    at_noon = datetime(2024, 3, 25, 12)
    rows += [("1", at_noon, end), ("2", at_noon, end), ("3", at_noon, end + timedelta(microseconds=1))]
    rows += [("4", datetime(2023, 1, 1), datetime(2024, 4, 1))] * 2  # a day with late rows only
    rows += [("5", datetime(2024, 4, 1), None), ("6", None, datetime(2024, 4, 1))]
    return sorted(rows, key=lambda r: r[2] or r[1])


def expected(rows):
    """(rec_count, fill_count, cardinality, late_rows) of column code for every closed day."""
    rows = [(c, e, a or e) for c, e, a in rows if e is not None]
    last = max(a for *_, a in rows)
    out = {}
    for day in {e.date() for _, e, _ in rows}:
        if last > closing(day):
            mine = [(c, a) for c, e, a in rows if e.date() == day]
            kept = [c for c, a in mine if a <= closing(day)]
            filled = sum(bool(c) for c in kept)
            out[day] = (len(kept), filled, len({c for c in kept if c is not None}), len(mine) - len(kept))
    return out


def days_of(spark, root):
    stream = table_stream(spark, f"{root}/input", "*.parquet", spark.createDataFrame([], SCHEMA).schema)
    return EventDays(stream_source(spark, stream, "s", "t", FIELDS), "event", "arrived", f"{root}/out", GRACE)


def found(days):
    rows = days.read().where("field = 'code'").collect()
    assert len({r.day for r in rows}) == len(rows)
    return {r.day: (r.rec_count, r.fill_count, r.cardinality, r.late_rows) for r in rows}


@pytest.mark.parametrize("cuts", [[407], [100, 101, 290, 407]])
def test_closed_days_do_not_depend_on_batches_and_stops(spark, cuts):
    rows, root, done = made_up_rows(), work_dir(spark, "event_days"), 0
    assert len(rows) == 407
    for stop in cuts:
        part = spark.createDataFrame(rows[done:stop], SCHEMA).coalesce(1)
        part.write.mode("append").parquet(f"{root}/input")
        done = stop
        if stop != 101:  # Two files wait for the third call.
            days = days_of(spark, root)
            days.advance()
            assert found(days) == expected(rows[:done])
    only_late = days.read().where(F.col("day") == date(2023, 1, 1)).collect()
    assert sorted(r.field for r in only_late) == sorted(FIELDS)
    assert {(r.rec_count, r.fill_rate, r.is_numeric, r.numeric_min, r.late_rows) for r in only_late} == {(0, None, 0, None, 2)}


def test_no_rows_close_no_days(spark):
    root = work_dir(spark, "event_days")
    spark.createDataFrame([], SCHEMA).coalesce(1).write.parquet(f"{root}/input")
    days = days_of(spark, root)
    days.advance()
    assert days.read().count() == 0


def test_open_days_are_kept_on_disk(spark):
    root = work_dir(spark, "open_days")
    spark.createDataFrame(made_up_rows(), SCHEMA).coalesce(1).write.parquet(f"{root}/input")
    days_of(spark, root).advance()
    offsets = spark.read.text(f"{root}/out/days-progress/offsets/*")
    assert offsets.where(F.col("value").contains("RocksDBStateStoreProvider")).count() > 0
