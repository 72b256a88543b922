"""Merges, histories and ordered tables over several loads. All rides are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ridelake.plans import analytics, rides
from ridelake.sinks.tables import write_clustered
from ridelake.streaming.upsert import upsert_stream

SCHEMA = ("batch_id bigint, record_hash string, vendor_name string, time struct<pickup:string,dropoff:string>, "
          "coordinates struct<start:struct<lon:double,lat:double>,end:struct<lon:double,lat:double>>, "
          "passengers array<struct<name:string,rating:double>>, payment_status string, updated_at timestamp_ntz")


def versions(spark, *rows):
    """Ride versions from (batch, ride, microseconds, passenger names)."""
    start = dt.datetime(2009, 6, 1)
    return spark.createDataFrame(
        [(batch, ride, None, ("2009-06-01 10:00:00", None), ((1.0, 2.0), None), [(n, None) for n in names], "paid",
          start + dt.timedelta(microseconds=micros)) for batch, ride, micros, names in rows], SCHEMA)


def passengers(spark, target):
    return sorted((r["_parent_id"], r["name"]) for r in rides.merged_passengers(spark, target).collect())


def test_merge_replaces_the_passengers_of_a_ride(spark, tmp_path):
    target = str(tmp_path)
    rides.merge_batch(spark, target, versions(spark, (1, "a", 0, ["Ann", "Bo"]), (1, "b", 0, ["Cy"])))
    assert passengers(spark, target) == [("a", "Ann"), ("a", "Bo"), ("b", "Cy")]
    rides.merge_batch(spark, target, versions(spark, (2, "a", 1, [])))
    assert passengers(spark, target) == [("b", "Cy")]
    rides.merge_batch(spark, target, versions(spark, (3, "b", 1, ["Di"])))
    assert passengers(spark, target) == [("b", "Di")]


def test_history_tells_versions_microseconds_apart_and_survives_a_rerun(spark, tmp_path):
    history = str(tmp_path / "history")
    first = versions(spark, (1, "a", 0, []), (1, "a", 100, []), (1, "b", 0, ["Ann"]), (1, "b", 0, ["Ann"]))
    for batch in (first, first, versions(spark, (2, "b", 0, ["Ann"]))):
        rides.append_history(spark, history, batch)
    found = rides.version_history(spark.read.parquet(history)).collect()
    assert sorted((r["record_hash"], r["updated_at"].microsecond, r["copies"], r["is_current"]) for r in found) == [
        ("a", 0, 1, False), ("a", 100, 1, True), ("b", 0, 3, True)]


def test_a_stream_goes_on_where_it_stopped(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / d) for d in ("landing", "target", "checkpoint"))
    loads = [versions(spark, (1, "a", 5, ["Ann"]), (1, "b", 0, [])), versions(spark, (2, "a", 1, []), (2, "b", 9, ["Bo"]))]
    for load in loads:
        load.coalesce(1).write.mode("append").parquet(landing)
        current = upsert_stream(spark, landing, load.schema, target, checkpoint)
    assert sorted((r["record_hash"], r["batch_id"]) for r in current.collect()) == [("a", 1), ("b", 2)]
    assert passengers(spark, target) == [("a", "Ann"), ("b", "Bo")]


def test_files_of_a_large_day_meet_only_at_their_borders(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        trips = spark.range(4000).select(F.lit(dt.datetime(2019, 6, 1)).cast("timestamp_ntz").alias("at"),
                                         (F.col("id") % 7).alias("vendor"), "id")
        write_clustered(trips, str(tmp_path / "t"), "at", "day", ["vendor"])
    finally:
        spark.conf.set(setting, before)
    files = [pq.ParquetFile(f).read(["vendor"])["vendor"].to_pylist() for f in glob.glob(f"{tmp_path}/t/*/*.parquet")]
    spans = sorted((min(v), max(v)) for v in files)
    assert len(spans) > 2 and sum(map(len, files)) == 4000
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_stored_counts_stay_until_refreshed(spark, tmp_path):
    dest = str(tmp_path / "counts")
    for folder, ids in (("one", [1]), ("two", [1, 1, 2])):
        spark.createDataFrame([(i,) for i in ids], "PULocationID bigint").write.parquet(
            f"{tmp_path}/{folder}/yellow_trips_raw.parquet")
    counts = lambda folder, refresh: sorted(map(tuple, analytics.pickup_location_counts(
        spark, f"{tmp_path}/{folder}", refresh, dest).collect()))
    assert counts("one", False) == [(1, 1)]
    assert counts("two", False) == [(1, 1)]
    assert counts("two", True) == [(1, 2), (2, 1)]


def test_merge_deals_a_grown_table_to_more_buckets(spark, tmp_path):
    target = str(tmp_path)
    current = rides.merge_batch(spark, target, versions(spark).limit(0))
    assert current.count() == 0 and passengers(spark, target) == []
    for micros in range(3):
        batch = versions(spark, *[(micros, f"r{i}", micros, [f"n{micros}"] * (i % 2)) for i in range(40)])
        current = rides.merge_batch(spark, target, batch, bucket_bytes=900)
        assert sorted((r["record_hash"], r["batch_id"]) for r in current.collect()) == sorted((f"r{i}", micros) for i in range(40))
        assert passengers(spark, target) == sorted((f"r{i}", f"n{micros}") for i in range(1, 40, 2))
    assert rides.bucket_count(spark, target) > rides.LEAST_BUCKETS


def test_equal_versions_are_told_apart_by_their_passengers(spark, tmp_path):
    lists = [["Bo", "Al"], ["Bo", None], ["Al", "Cy"], ["Al", "Bo"]]
    for n, order in enumerate((lists, lists[::-1])):
        target = f"{tmp_path}/{n}"
        for names in order:
            rides.merge_batch(spark, target, versions(spark, (1, "a", 0, names)))
        assert passengers(spark, target) == [("a", "Al"), ("a", "Bo")]


def test_status_periods_join_equal_neighbours(spark):
    at = lambda hour: dt.datetime(2009, 6, 1, hour)
    rows = [(1, "a", 1, "booked"), (1, "a", 2, "booked"), (1, "a", 2, "booked"), (4, "a", 3, "paid"), (3, "a", 3, "booked"),
            (2, "a", 4, None), (2, "a", 5, None), (9, "a", 6, "paid"), (1, "b", 9, None), (1, "b", 9, "paid"), (1, "c", 0, None)]
    updates = spark.createDataFrame([(b, r, at(h), s) for b, r, h, s in rows],
                                    "batch_id long, record_hash string, updated_at timestamp_ntz, payment_status string")
    found = [tuple(r) for r in rides.status_periods(updates.repartition(4)).orderBy("record_hash", "valid_from").collect()]
    assert found == [("a", at(1), at(3), "booked"), ("a", at(3), at(4), "paid"), ("a", at(4), at(6), None),
                     ("a", at(6), None, "paid"), ("b", at(9), None, "paid"), ("c", at(0), None, None)]
