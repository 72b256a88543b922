"""Column functions, SQL registration and parameterized SQL."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from ridelake import functions as fx
from ridelake.plans.refresh import month_text


def test_whole_numbers_from_floats_and_text(spark):
    df = spark.createDataFrame([(2.0, "2"), (2.5, "2.5"), (float("nan"), "x"), (None, None), (-3.0, " 7 ")],
                               "d double, s string")
    out = df.select(fx.whole_number("d", df.schema["d"].dataType).alias("a"),
                    fx.whole_number("s", df.schema["s"].dataType).alias("b")).collect()
    assert [tuple(r) for r in out] == [(2, 2), (None, None), (None, None), (None, None), (-3, 7)]


def test_money_is_exact(spark):
    df = spark.createDataFrame([(1.5,), (0.1,), (12.34,)], "x double")
    assert [str(r[0]) for r in df.select(fx.to_money("x")).collect()] == \
        ["1.500000000", "0.100000000", "12.340000000"]


def test_labels_and_keys(spark):
    df = spark.createDataFrame([(1, "Queens", None), (7, None, "Z")], "code bigint, b string, z string")
    out = df.select(fx.payment_label("code"), fx.zone_label("b", "z", " | ", missing_as_empty=True),
                    fx.zone_label("b", "z", " | ")).collect()
    assert [tuple(r) for r in out] == [("Credit card", "Queens | ", None), ("EMPTY", " | Z", None)]
    key = spark.range(1).select(fx.surrogate_key(F.lit(2), F.lit("2019-01-01 00:00:00"))).collect()[0][0]
    assert key == hashlib.md5(b"2-2019-01-01 00:00:00").hexdigest()


def test_timestamp_assembly(spark):
    df = spark.createDataFrame([("2019-01-02", "03:04:05", 1546398245), (None, "03:04:05", None)],
                               "d string, t string, e bigint")
    out = df.select(fx.assemble_ts("d", "t"), fx.epoch_ts("e")).collect()
    assert out[0][0] == dt.datetime(2019, 1, 2, 3, 4, 5) == out[0][1]
    assert out[1][0] is None and out[1][1] is None


def test_sql_functions_and_parameters(spark):
    fx.register_sql_functions(spark)
    row = spark.sql("SELECT payment_type_description(2) AS a, payment_type_description(9) AS b, "
                    "whole_number(3.0) AS c, trip_key(2, TIMESTAMP_NTZ '2019-01-01 00:00:00') AS k").collect()[0]
    assert (row["a"], row["b"], row["c"]) == ("Cash", "EMPTY", 3)
    assert row["k"] == hashlib.md5(b"2-2019-01-01 00:00:00").hexdigest()
    assert fx.run_sql(spark, "SELECT :x + 1 AS y", x=41).collect()[0]["y"] == 42


def test_bucketed_merge_rewrites_only_touched_buckets(spark, sf001, tmp_path):
    import os

    from ridelake.plans import rides
    r = spark.read.parquet(f"{sf001}/ride_updates.parquet")
    target = str(tmp_path / "current")
    rides.merge_batch(spark, target, r)

    def files():
        out = {}
        for root, _, names in os.walk(f"{target}/rides-{rides.LEAST_BUCKETS}"):
            for n in names:
                if n.endswith(".parquet"):
                    out[os.path.basename(root)] = out.get(os.path.basename(root), set()) | {n}
        return out

    before = files()
    one = r.where(F.col("record_hash") == r.select(F.min("record_hash")).collect()[0][0])
    current = rides.merge_batch(spark, target, one)
    after = files()
    changed = [b for b in before if before[b] != after.get(b)]
    assert len(changed) == 1
    assert current.count() == r.select("record_hash").distinct().count()
    kids = rides.current_children(current)
    total = current.select(F.sum(F.coalesce(F.size("passengers"), F.lit(0)))).collect()[0][0]
    assert kids.count() == total


def test_parse_timestamps_only_present_columns(spark):
    df = spark.createDataFrame([("2019-01-01 00:00:01", "x")], "lpep_pickup_datetime string, other string")
    out = fx.parse_timestamps(df, ["tpep_pickup_datetime", "lpep_pickup_datetime"])
    assert dict(out.dtypes)["lpep_pickup_datetime"] == "timestamp_ntz"
    assert out.columns == ["lpep_pickup_datetime", "other"]


def test_extract_paths(spark, sf001):
    from ridelake.operators.nested import extract_paths
    r = spark.read.parquet(f"{sf001}/ride_updates.parquet")
    out = extract_paths(r, {"start_lon": "coordinates.start.lon", "pickup": "time.pickup"})
    assert out.columns == ["start_lon", "pickup"] and out.count() == r.count()


def test_comma_join_equals_explicit_join(spark, sf001):
    from ridelake.plans import analytics
    for name in ("yellow_trips_raw", "zone_lookup"):
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceTempView(name)
    comma = spark.sql(
        "SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount, "
        "concat(zpu.borough, ' / ', zpu.zone) AS pickup_location, "
        "concat(zdo.borough, ' / ', zdo.zone) AS dropoff_location "
        "FROM yellow_trips_raw t, zone_lookup zpu, zone_lookup zdo "
        "WHERE t.PULocationID = zpu.locationid AND t.DOLocationID = zdo.locationid")
    ours = analytics.trips_with_zone_labels(spark, sf001)
    assert comma.exceptAll(ours).count() == 0 and ours.exceptAll(comma).count() == 0
    assert "CartesianProduct" not in comma._jdf.queryExecution().executedPlan().toString()


def test_time_text_of_early_and_usual_years(spark):
    rows = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'0007-03-04 05:06:07'), (TIMESTAMP_NTZ'2021-03-14 02:30:00.25'), "
                     "(TIMESTAMP_NTZ'1000-01-01 00:00:00'), (NULL) AS v(t)")
    text = rows.select(fx.time_text("t").alias("text"), month_text("t").alias("month"))
    assert [tuple(r) for r in text.collect()] == [
        ("0007-03-04 05:06:07", "0007-03"), ("2021-03-14 02:30:00", "2021-03"), ("1000-01-01 00:00:00", "1000-01"),
        (None, "unknown")]
