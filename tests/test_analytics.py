"""Analytical queries against their reference SQL, plus checks without SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.plans import analytics as an
from ridelake.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck_columns, duck_rows, spark_rows

QUERIES = {
    "dropoff_day_trip_counts": an.dropoff_day_trip_counts,
    "daily_trip_stats": an.daily_trip_stats,
    "daily_dropoff_zone_stats": an.daily_dropoff_zone_stats,
    "busiest_days": an.busiest_days,
    "longest_trip_day": an.longest_trip_day,
    "distance_band_counts": an.distance_band_counts,
    "zero_fare_count": an.zero_fare_count,
    "pickup_location_counts": an.pickup_location_counts,
    "distinct_pickup_locations": an.distinct_pickup_locations,
    "service_monthly_trip_counts": an.service_monthly_trip_counts,
    "service_year_row_counts": an.service_year_row_counts,
    "trips_with_zone_labels": an.trips_with_zone_labels,
    "trips_left_join_pickup_zone": an.trips_left_join_pickup_zone,
    "trips_right_join_pickup_zone": an.trips_right_join_pickup_zone,
    "trips_full_join_zones": an.trips_full_join_zones,
    "orphan_location_trips": an.orphan_location_trips,
    "trips_missing_location": an.trips_missing_location,
    "order_item_totals": an.order_item_totals,
    "top_pickup_zones_day": an.top_pickup_zones_day,
    "largest_tip_dropoff_zones": an.largest_tip_dropoff_zones,
    "column_scan_bytes": an.column_scan_bytes,
    "raw_trip_key_duplicates": an.raw_trip_key_duplicates,
    "trip_freshness_check": an.trip_freshness_check,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    df = QUERIES[name](spark, sf001)
    sql = reference_sql(name)
    assert df.columns == duck_columns(duck, sql)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql))


def test_ordered_outputs_keep_their_order(spark, sf001, duck):
    got = spark_rows(an.daily_dropoff_zone_stats(spark, sf001))
    want = duck_rows(duck, reference_sql("daily_dropoff_zone_stats"))
    assert [r[:2] for r in got] == [r[:2] for r in want]


def test_approx_distinct_within_five_percent(spark, sf001):
    est = an.approx_distinct_pickup_locations(spark, sf001).collect()[0][0]
    exact = an.distinct_pickup_locations(spark, sf001).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_preview_rows_come_from_the_table(spark, sf001):
    preview = an.trip_preview(spark, sf001, n=50)
    assert preview.count() == 50
    y = spark.read.parquet(f"{sf001}/yellow_trips_raw.parquet").select(*preview.columns)
    assert preview.exceptAll(y).count() == 0


def test_bands_put_edges_in_the_lower_band(spark):
    from ridelake.operators.relational import count_in_bands
    df = spark.createDataFrame([(1.0,), (3.0,), (7.0,), (10.0,), (10.01,), (None,), (0.0,)], "d double")
    out = dict(count_in_bands(df, F.col("d"), an.DISTANCE_EDGES, an.DISTANCE_LABELS).collect())
    assert out == {"up_to_1": 2, "1_to_3": 1, "3_to_7": 1, "7_to_10": 1, "over_10": 1}


def test_orphans_ignore_null_ids_and_null_dimension_keys(spark):
    from ridelake.operators.relational import find_orphans
    trips = spark.createDataFrame([(1, 2), (None, 2), (3, None), (9, 2)], "pu bigint, do bigint")
    zones = spark.createDataFrame([(1,), (2,), (3,), (None,)], "locationid bigint")
    out = sorted(tuple(r) for r in find_orphans(trips, zones, "locationid", ["pu", "do"]).collect())
    assert out == [(9, 2)]


def test_zone_joins_plan_without_shuffling_trips(spark, sf001):
    plan = an.trips_right_join_pickup_zone(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastNestedLoopJoin" not in an.orphan_location_trips(
        spark, sf001)._jdf.queryExecution().executedPlan().toString()
