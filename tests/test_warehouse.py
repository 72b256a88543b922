"""The warehouse models against their reference SQL, plus model rules on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.plans import warehouse as wh

MODELS = {
    "zone_seed_load": wh.zone_seed_load,
    "zone_dimension": wh.zone_dimension_table,
    "green_trips_staging": wh.green_trips_staging,
    "yellow_trips_staging": wh.yellow_trips_staging,
    "trip_fact_build": wh.trip_fact_build,
    "monthly_zone_revenue": wh.monthly_zone_revenue,
    "fact_tripid_collisions": wh.fact_tripid_collisions,
    "staged_location_orphans": wh.staged_location_orphans,
    "staged_payment_type_rejects": wh.staged_payment_type_rejects,
    "warehouse_test_run": wh.warehouse_test_run,
    "warehouse_data_tests": wh.warehouse_data_tests,
    "revenue_reconciliation": wh.revenue_reconciliation,
    "warehouse_build": wh.warehouse_build,
}


GREEN_SCHEMA = T.StructType([
    T.StructField("VendorID", T.DoubleType()),
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.DoubleType()),
    T.StructField("trip_type", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("filename", T.StringType()),
])


# Trip rows built by green_row are made up for the tests.
def green_row(vendor=2.0, pickup="2019-10-01 10:00:00", pu=74, do=75, fare=1.5, payment=1.0,
              distance=1.0, total=2.0, rate=1.0, passengers=1.0):
    return (vendor, pickup, "2019-10-01 10:20:00", "N", rate, pu, do, passengers, distance, fare,
            0.5, 0.5, 0.0, 0.0, None, 0.3, total, payment, 1.0, 0.0, "green_tripdata_2019-10.csv.gz")


def test_dedupe_survivor_ignores_input_order(spark):
    rows = [green_row(fare=9.0), green_row(fare=3.0), green_row(pu=10, fare=20.0), green_row(vendor=None)]
    outs = set()
    for perm in (rows, rows[::-1], rows[1:] + rows[:1]):
        df = spark.createDataFrame(perm, GREEN_SCHEMA).repartition(3)
        staged = wh.stage_trips(df, wh.GREEN).collect()
        assert len(staged) == 1
        outs.add((staged[0]["pickup_locationid"], staged[0]["fare_amount"]))
    assert outs == {(10, Decimal("20.000000000"))}


def test_payment_codes_keys_and_exact_money(spark):
    rows = [green_row(pickup="2019-10-01 10:00:00", payment=None, fare=1.5),
            green_row(pickup="2019-10-01 11:00:00", payment=0.0),
            green_row(pickup="2019-10-01 12:00:00", payment=7.0),
            green_row(pickup="2019-10-01 13:00:00", payment=2.0, rate=1.5)]
    staged = {r["pickup_datetime"].hour: r for r in
              wh.stage_trips(spark.createDataFrame(rows, GREEN_SCHEMA), wh.GREEN).collect()}
    assert [staged[h]["payment_type"] for h in (10, 11, 12, 13)] == [0, 0, 7, 2]
    assert [staged[h]["payment_type_description"] for h in (10, 11, 12, 13)] == \
        ["EMPTY", "EMPTY", "EMPTY", "Cash"]
    assert staged[10]["fare_amount"] == Decimal("1.5")
    assert staged[13]["ratecodeid"] is None
    import hashlib
    assert staged[10]["tripid"] == hashlib.md5(b"2-2019-10-01 10:00:00").hexdigest()


def test_same_key_in_both_services_gives_two_facts(spark):
    green = wh.stage_trips(spark.createDataFrame([green_row()], GREEN_SCHEMA), wh.GREEN)
    yellow = green.drop("trip_type", "ehail_fee").select(
        *[F.col(c) for c in green.columns if c not in ("trip_type", "ehail_fee")])
    yellow = green
    zones = spark.createDataFrame([(74, "Manhattan", "A", "Boro Zone"), (75, "Queens", "B", "Boro Zone")],
                                  "locationid bigint, borough string, zone string, service_zone string")
    fact = wh.fact_trips(green, yellow, zones).collect()
    assert len(fact) == 2
    assert {r["service_type"] for r in fact} == {"Green", "Yellow"}
    assert len({r["tripid"] for r in fact}) == 1


def test_zone_names_repeat_share_one_mart_row(spark):
    zones = spark.createDataFrame([(74, "Manhattan", "Same", "Boro Zone"),
                                   (75, "Manhattan", "Same", "Boro Zone")],
                                  "locationid bigint, borough string, zone string, service_zone string")
    rows = [green_row(pu=74, pickup="2019-10-01 10:00:00"), green_row(pu=75, pickup="2019-10-02 10:00:00")]
    green = wh.stage_trips(spark.createDataFrame(rows, GREEN_SCHEMA), wh.GREEN)
    empty = green.limit(0)
    mart = wh.revenue_mart(wh.fact_trips(green, empty, zones)).collect()
    assert len(mart) == 1
    assert mart[0]["total_monthly_trips"] == 2
    assert mart[0]["revenue_monthly_ehail_fee"] is None
    assert mart[0]["revenue_month"] == dt.date(2019, 10, 1)


def test_unknown_borough_zones_leave_the_fact(spark):
    zones = spark.createDataFrame([(74, "Unknown", "NA", "N/A"), (75, "Queens", "B", "Boro Zone")],
                                  "locationid bigint, borough string, zone string, service_zone string")
    green = wh.stage_trips(spark.createDataFrame([green_row(pu=74), green_row(pu=75, pickup="2019-10-01 11:00:00")],
                                                 GREEN_SCHEMA), wh.GREEN)
    fact = wh.fact_trips(green, green.limit(0), zones).collect()
    assert [r["pickup_locationid"] for r in fact] == [75]


def test_dimension_renames_boro_only(spark):
    seed = spark.createDataFrame([(1, "Bronx", "X", "Boro Zone"), (2, "Unknown", "NA", "N/A"),
                                  (3, "Queens", "Y", "boro zone")],
                                 "locationid bigint, borough string, zone string, service_zone string")
    out = {r["locationid"]: r["service_zone"] for r in wh.zone_dimension(wh.load_zone_seed(seed)).collect()}
    assert out == {1: "Green Zone", 2: "N/A", 3: "boro zone"}


def test_build_skips_downstream_of_error(spark, sf001):
    out = {r["name"]: r for r in wh.warehouse_build(spark, sf001).collect()}
    assert len(out) == 17
    tests = {r["name"]: r for r in wh.warehouse_data_tests(spark, sf001).withColumn(
        "name", F.concat_ws(".", "model", "column_name", "test")).collect()}
    if tests["green_trips_staging.dropoff_locationid.relationships"]["status"] == "error":
        assert out["trip_fact_build"]["status"] == "skipped"
        assert out["monthly_zone_revenue"]["status"] == "skipped"
        assert out["zone_dimension"]["status"] == "success"
