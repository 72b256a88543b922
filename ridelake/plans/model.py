"""Tip prediction model trained and applied inside Spark.

A linear regression of the tip amount on trip features (distance, fare,
extras, tolls, passengers, pickup hour and payment type), trained with
Spark MLlib on a deterministic share of the trips and applied to all of
them. The split hashes each row's content, so exact copies of a trip
always land on the same side and the held-out rows never leak into
training. Training is distributed (one aggregation pass per iteration);
nothing but the fitted coefficients reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import SourceTables

#: Numeric features, with NULL read as 0.
NUMERIC_FEATURES = ("trip_distance", "fare_amount", "extra", "tolls_amount", "passenger_count",
                    "pickup_hour")

#: Share of trips (in tenths) used for training.
TRAIN_TENTHS = 8


def tip_features(trips: DataFrame) -> DataFrame:
    """Trips with the model's feature columns and a train/test split label."""
    split = F.when(F.pmod(F.xxhash64(*[F.col(c) for c in trips.columns]), F.lit(10)) < TRAIN_TENTHS,
                   F.lit("train")).otherwise(F.lit("test"))
    return trips.select(
        "*",
        F.hour("tpep_pickup_datetime").cast("double").alias("pickup_hour"),
        F.coalesce(F.col("payment_type").cast("string"), F.lit("none")).alias("payment_code"),
        split.alias("split"))


def tip_pipeline() -> Pipeline:
    filled = [f"_{c}" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCol="payment_code", outputCol="_payment_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_payment_index"], outputCols=["_payment_onehot"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*filled, "_payment_onehot"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="tip_amount",
                         predictionCol="predicted_tip_amount", regParam=0.01, elasticNetParam=0.0,
                         solver="normal"),
    ])


def _fill(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                           for c in NUMERIC_FEATURES})


def train_tip_model(trips: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training share of trips with a known tip."""
    data = _fill(tip_features(trips))
    train = data.where((F.col("split") == "train") & F.col("tip_amount").isNotNull())
    return tip_pipeline().fit(train)


def apply_tip_model(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Predicted tip for every trip, with the split each trip belongs to."""
    scored = model.transform(_fill(tip_features(trips)))
    return scored.select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "fare_amount",
                         "tip_amount", "predicted_tip_amount", "split")


def tip_amount_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the tip model on yellow trips and return the predictions for all of them."""
    trips = SourceTables(spark, source_dir).yellow
    return apply_tip_model(train_tip_model(trips), trips)


def held_out_rmse(predictions: DataFrame) -> tuple[float, float]:
    """RMSE on held-out trips of the model and of always predicting the training mean."""
    mean = predictions.where((F.col("split") == "train") & F.col("tip_amount").isNotNull()) \
        .agg(F.avg("tip_amount")).collect()[0][0]
    test = predictions.where((F.col("split") == "test") & F.col("tip_amount").isNotNull())
    row = test.agg(F.sqrt(F.avg(F.pow(F.col("predicted_tip_amount") - F.col("tip_amount"), 2))),
                   F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("tip_amount"), 2)))).collect()[0]
    return float(row[0]), float(row[1])
