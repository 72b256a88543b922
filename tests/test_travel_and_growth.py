"""Exact percentiles, for-hire trips, growth over a year and time grains. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from ridelake.operators.percentiles import exact_percentiles
from ridelake.plans import fhv, layout, rides, warehouse
from ridelake.sinks import tables

JOBS = {
    "fhv_trips_staging": fhv.fhv_trips_staging,
    "fhv_borough_travel_times": fhv.fhv_borough_travel_times,
    "quarterly_revenue_growth": warehouse.quarterly_revenue_growth,
    "time_grain_partitioned_tables": layout.time_grain_partitioned_tables,
    "ride_status_periods": rides.ride_status_periods,
    "ride_pickup_hotspots": rides.ride_pickup_hotspots,
    "ride_merge_passengers": rides.ride_merge_passengers,
}


def test_percentiles_of_a_hot_group_equal_a_plain_sort(spark, tmp_path):
    rng = random.Random(8)
    groups = {"hot": [rng.randint(-10**9, 10**9) for _ in range(20_000)], "ties": [5] * 3000 + [7] * 3000,
              "one": [3], None: [1, 2, 2, 9]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("hot", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # else so few rows would lie in one part
    try:
        out = exact_percentiles(df, ["g"], "v", {"low": 0, "half": 50, "high": 90, "top": 100}, str(tmp_path / "counts"))
        got = {r["g"]: tuple(r)[1:] for r in out.collect()}
    finally:
        spark.conf.unset(merging)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g][0] == len(values)
        assert got[g][1:] == pytest.approx(np.percentile(values, [0, 50, 90, 100]))
    stored = spark.read.parquet(str(tmp_path / "counts"))
    assert stored.where("g = 'hot'").select("part").distinct().count() > 1


def test_growth_never_uses_an_older_quarter(spark):
    rows = [("Green", dt.datetime(2019, 2, 1), "100"), ("Green", dt.datetime(2019, 3, 31, 23), "20"),
            ("Green", dt.datetime(2020, 1, 1), "90"), ("Green", dt.datetime(2021, 5, 1), "7"), ("Green", dt.datetime(2022, 2, 1), "8"),
            ("Yellow", dt.datetime(2020, 2, 1), "0"), ("Yellow", dt.datetime(2021, 2, 1), None), ("Yellow", dt.datetime(2022, 2, 1), "1")]
    fact = spark.createDataFrame([(s, t, Decimal(v) if v else None) for s, t, v in rows],
                                 "service_type string, pickup_datetime timestamp_ntz, total_amount decimal(38,9)")
    got = {(r["service_type"], str(r["quarter"])): (r["revenue_year_before"], r["growth"])
           for r in warehouse.quarterly_growth(fact).collect()}
    assert got == {("Green", "2019-01-01"): (None, None), ("Green", "2020-01-01"): (120, -0.25), ("Green", "2021-04-01"): (None, None),
                   ("Green", "2022-01-01"): (None, None), ("Yellow", "2020-01-01"): (None, None), ("Yellow", "2021-01-01"): (0, None),
                   ("Yellow", "2022-01-01"): (None, None)}


def test_grains_of_too_many_partitions_are_not_written(spark, tmp_path):
    start = dt.datetime(2020, 12, 30)
    df = spark.createDataFrame([(i, start + dt.timedelta(hours=i)) for i in range(72)] + [(72, start)], "id int, at timestamp_ntz")
    report = {r["grain"]: tuple(r)[1:] for r in tables.write_time_grains(df, str(tmp_path), "at", limit=3).collect()}
    assert report == {"hour": (72, 2, "refused"), "day": (3, 25, "written"), "month": (2, 49, "written"), "year": (2, 49, "written")}
    assert not (tmp_path / "hour").exists()
    for grain in ("day", "month", "year"):
        written = spark.read.parquet(str(tmp_path / grain))
        assert sorted(r["id"] for r in written.collect()) == list(range(73))
    assert sorted(p.name for p in (tmp_path / "month").glob("at*")) == ["at_month=2020-12", "at_month=2021-01"]
