"""One key holding a third of all rows: results stay whole and plans combine before shuffling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.operators.relational import dedupe
from ridelake.plans import rides


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_with_a_hot_key(spark):
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 97).alias("v")).repartition(8)
    out = dedupe(df, ["k"], [F.col("v").asc(), F.col("k").asc()])
    rows = dict((r["k"], r["v"]) for r in out.collect())
    assert len(rows) == n - n // 3 + 1
    assert rows[0] == 0
    plan = _plan(out)
    assert "WindowGroupLimit" in plan


def test_latest_version_with_a_hot_ride(spark):
    # made-up change rows for the test: one ride with a third of all versions
    base = dt.datetime(2009, 6, 1)
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("record_hash"),
        (F.col("id") % 50 + 1).alias("batch_id"),
        F.lit("NSX").alias("vendor_name"),
        F.struct(F.lit("2009-06-01 10:00:00").alias("pickup"), F.lit(None).cast("string").alias("dropoff")).alias("time"),
        F.struct(F.struct(F.lit(1.0).alias("lon"), F.lit(2.0).alias("lat")).alias("start"),
                 F.struct(F.lit(1.0).alias("lon"), F.lit(2.0).alias("lat")).alias("end")).alias("coordinates"),
        F.array().cast("array<struct<name:string,rating:double>>").alias("passengers"),
        F.lit("paid").alias("payment_status"),
        (F.lit(base).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("updated_at"),
    ).repartition(8)
    out = rides.latest_versions(df)
    hot = out.where(F.col("record_hash") == "hot").collect()
    assert len(hot) == 1 and hot[0]["updated_at"] == base + dt.timedelta(seconds=2997)
    assert out.count() == 2001
    assert "partial_min" in _plan(out)
