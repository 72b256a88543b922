"""The tip model: held-out accuracy and a split that keeps copies together."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.plans import model


def test_model_beats_the_mean_on_held_out_trips(spark, sf001):
    preds = model.tip_amount_model(spark, sf001)
    assert preds.count() == spark.read.parquet(f"{sf001}/yellow_trips_raw.parquet").count()
    rmse, baseline = model.held_out_rmse(preds)
    assert rmse < 0.9 * baseline


def test_exact_copies_share_a_split(spark):
    rows = [(1.0, 10.0), (1.0, 10.0), (2.0, 3.0)]
    df = spark.createDataFrame(rows, "trip_distance double, fare_amount double").withColumns({
        "tpep_pickup_datetime": F.lit("2019-01-01 10:00:00").cast("timestamp_ntz"),
        "payment_type": F.lit(1).cast("bigint")})
    split = [r["split"] for r in model.tip_features(df).orderBy("trip_distance").collect()]
    assert split[0] == split[1]
