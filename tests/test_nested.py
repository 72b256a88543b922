"""Nested records: flatten, unnest, names, JSON typing and ids, on small built rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ridelake.functions import snake_case
from ridelake.operators import nested
from ridelake.plans import rides

RIDE_SCHEMA = ("batch_id bigint, record_hash string, vendor_name string, "
               "time struct<pickup:string,dropoff:string>, "
               "coordinates struct<start:struct<lon:double,lat:double>,end:struct<lon:double,lat:double>>, "
               "passengers array<struct<name:string,rating:double>>, payment_status string, "
               "updated_at timestamp_ntz")


def ride(batch, h, status, updated, passengers=None, end=(1.0, 2.0)):
    import datetime as dt
    return (batch, h, "NSX", ("2009-06-01 10:00:00", None),
            ((-73.9, 40.7), end), passengers, status,
            dt.datetime.fromisoformat(updated))


def test_snake_case_names():
    assert snake_case("Trip_Dropoff_DateTime") == "trip_dropoff_date_time"
    assert snake_case("End_Lat") == "end_lat"
    assert snake_case("vendor_name") == "vendor_name"
    assert snake_case("PULocationID") == "pulocation_id"


def test_name_collisions_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`A_b` int, `a_b` int")
    with pytest.raises(ValueError):
        nested.normalize_names(df)


def test_flatten_and_unnest_one_ride_two_passengers(spark):
    # made-up ride for the test
    rows = [ride(1, "h1", "paid", "2009-06-01 10:30:00", [("Ann", 4.5), (" Bo ", None)], end=None),
            ride(1, "h2", "paid", "2009-06-01 10:30:00", []),
            ride(1, "h3", "paid", "2009-06-01 10:30:00", None)]
    df = spark.createDataFrame(rows, RIDE_SCHEMA).withColumns(
        {"_src_file": F.lit("f"), "_src_row": F.col("record_hash")})
    out = rides.normalize_rides(df, "load_1")
    root = {r["record_hash"]: r for r in out["rides"].collect()}
    assert root["h1"]["coordinates__end__lon"] is None
    assert root["h1"]["coordinates__start__lon"] == -73.9
    assert str(root["h1"]["time__pickup"]) == "2009-06-01 10:00:00"
    kids = out["rides__passengers"].collect()
    assert sorted((k["name"], k["_list_idx"]) for k in kids) == [(" Bo ", 1), ("Ann", 0)]
    assert {k["_parent_id"] for k in kids} == {root["h1"]["_id"]}
    assert len({k["_id"] for k in kids}) == 2


def test_identical_rows_get_distinct_stable_ids(spark, sf001):
    r = nested.with_source_position(spark.read.parquet(f"{sf001}/ride_updates.parquet"))
    a = rides.normalize_rides(r, "load_1")["rides"].select("_id")
    b = rides.normalize_rides(r, "load_1")["rides"].select("_id")
    assert a.distinct().count() == a.count() == r.count()
    assert a.exceptAll(b).count() == 0


def test_children_add_up_to_list_lengths(spark, sf001):
    r = nested.with_source_position(spark.read.parquet(f"{sf001}/ride_updates.parquet"))
    out = rides.normalize_rides(r, "load_1")
    total = r.select(F.sum(F.coalesce(F.size("passengers"), F.lit(0)))).collect()[0][0]
    assert out["rides__passengers"].count() == total


def test_json_typing_and_mixed_split(spark):
    # made-up API records for the test
    recs = [{"A_b": 1, "Tip": 2.5, "Mixed": 3, "When": "2009-06-01 10:00:00", "Nothing": None, "Name": "x"},
            {"A_b": 2, "Tip": " 1.25 ", "Mixed": "4", "When": None, "Nothing": None, "Name": "CASH"},
            {"A_b": 3, "Tip": "n/a", "Mixed": 5, "When": "2009-06-02 11:00:00", "Name": "y"}]
    pages = spark.createDataFrame([(1, json.dumps(recs))], "page bigint, body string")
    records = nested.json_array_records(pages, "body", keep=["page"])
    types = nested.infer_json_types(records)
    assert types == {"A_b": "bigint", "Mixed": "bigint", "Name": "string", "Nothing": None,
                     "Tip": "string", "When": "timestamp_ntz"}
    split = records.select("record_index", *nested.split_mixed_types("Tip")).orderBy("record_index").collect()
    assert [(r["tip"], r["tip_text"]) for r in split] == [(2.5, None), (1.25, " 1.25 "), (None, "n/a")]
    typed = records.select(*nested.typed_json_columns(types, hints={"tip": "double"})).orderBy("a_b").collect()
    assert [r["mixed"] for r in typed] == [3, 4, 5]
    assert "nothing" not in typed[0].asDict()


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    rows = [ride(1, "h", "booked", "2009-06-01 10:00:00", [("a", 1.0)]),
            ride(3, "h", "paid", "2009-06-03 10:00:00", [("a", 1.0), ("b", 2.0)]),
            ride(2, "h", "disputed", "2009-06-03 10:00:00", [("a", 1.0)]),
            ride(4, "h", "cancelled", "2009-06-02 09:00:00", None)]
    df = spark.createDataFrame(rows, RIDE_SCHEMA)
    outs = []
    for order in ([0, 1, 2, 3], [3, 2, 1, 0]):
        target = str(tmp_path / f"t{order[0]}")
        for i in order:
            rides.merge_batch(spark, target, df.where(F.col("batch_id") == rows[i][0]))
        again = rides.merge_batch(spark, target, df)
        outs.append([tuple(r) for r in rides.current_state_view(again).collect()])
    assert outs[0] == outs[1]
    assert outs[0][0][3] == "paid" and outs[0][0][5] == 3 and outs[0][0][6] == 2
