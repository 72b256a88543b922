"""File profiles and daily peaks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from ridelake.plans import profiling

JOBS = {"monthly_file_profile": profiling.monthly_file_profile, "peak_trips_under_way": profiling.peak_trips_under_way}


def test_profile_tells_values_apart_exactly(spark):
    nan = float("nan")
    rows = [("a", 2**53, 0.0, "x", "2020-01-01 00:00:00"), ("a", 2**53 + 1, -0.0, "X", "no time"),
            ("a", None, nan, "x ", None), ("a", 2**53, nan, "x", "2020-01-01 00:00:00"), ("b", None, None, None, None)]
    df = spark.createDataFrame(rows, "filename string, whole long, number double, text string, at string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profiling.profile_files(df, text_times=["at"]).collect()}
    assert got["a", "whole"] == (4, 1, 2, 2.0**53, 2.0**53, None, None)
    assert got["a", "number"][:4] == (4, 0, 2, 0.0) and got["a", "number"][4] != got["a", "number"][4]
    assert got["a", "text"] == (4, 0, 3, None, None, None, None)
    first = dt.datetime(2020, 1, 1)
    assert got["a", "at"] == (4, 1, 2, None, None, first, first)
    assert all(got["b", c] == (1, 1, 0, None, None, None, None) for c in ("whole", "number", "text", "at"))


@pytest.mark.parametrize("longest", [24, 60])
def test_peaks_equal_a_count_at_every_moment(spark, longest):
    rng = random.Random(longest)
    start = dt.datetime(2020, 2, 28, 20)
    trips = []
    for _ in range(400):
        a = start + dt.timedelta(seconds=rng.choice([0, 14_400, rng.randrange(400_000)]))
        trips.append((rng.choice(["Green", "Yellow"]), a, a + dt.timedelta(seconds=rng.choice([0, -5, 60, 600, 14_400, 86_400, 86_401, 200_000]))))
    trips += [("Green", start, None), ("Late", dt.datetime(2020, 3, 1, 23, 59, 59, 999_999), dt.datetime(2020, 3, 2))]
    df = spark.createDataFrame(trips, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    valid = [(s, a, b) for s, a, b in trips if b and a < b <= a + dt.timedelta(hours=longest)]
    want = {}
    for service, day in {(s, a.date()) for s, a, _ in valid}:
        moments = {a for s, a, _ in valid if s == service and a.date() == day} | {dt.datetime.combine(day, dt.time())}
        level = Counter({m: sum(s == service and a <= m < b for s, a, b in valid) for m in moments})
        top = max(level.values())
        want[service, day] = (top, min(m for m in moments if level[m] == top))
    got = {(r["service_type"], r["day"]): (r["peak_trips"], r["peak_at"]) for r in profiling.peak_trips(df, longest).collect()}
    assert got == want
