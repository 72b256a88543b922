"""Profiles of delivered files and the load on the fleet over a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import to_ts
from ridelake.plans.warehouse import Warehouse
from ridelake.session import new_run_dir
from ridelake.sources.tables import SourceTables


def _value(name: str, dtype: T.DataType, is_time: bool) -> Column:
    """A column's value in the field for its kind, so that values of all columns fit one table."""
    column = F.col(f"`{name}`")
    kinds = {"whole": "bigint", "number": "double", "text": "string", "time": "timestamp_ntz"}
    if isinstance(dtype, T.IntegralType):
        held = {"whole": column}
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        held = {"number": column}
    elif isinstance(dtype, T.DecimalType):
        held = {"text": column, "number": column}
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        held = {"time": column}
    else:
        held = {"text": column, "time": to_ts(column, dtype)} if is_time else {"text": column}
    return F.struct(F.lit(name).alias("column_name"),
                    *[held.get(kind, F.lit(None)).cast(t).alias(kind) for kind, t in kinds.items()])


def profile_files(rows: DataFrame, file_column: str = "filename", text_times: Sequence[str] = ()) -> DataFrame:
    """Counts and bounds of every column in each file.

    ``text_times`` names text columns that hold times: they are told apart
    as text, and their bounds are times. Text that is no time has no part
    in the bounds.

    Equal values of a file's column are counted together before they are
    shuffled, and each distinct value is its own key, so neither a large
    file nor a frequent value makes a task large.

    Returns ``filename, column_name, row_count, null_count, distinct_count,
    min_number, max_number, min_time, max_time``. A column without values
    has its row too.
    """
    values = F.array(*[_value(f.name, f.dataType, f.name in text_times)
                       for f in rows.schema.fields if f.name != file_column])
    kinds = ["whole", "number", "text", "time"]
    counted = (rows.select(F.col(file_column).alias("filename"), F.explode(values).alias("value"))
               .select("filename", "value.*").groupBy("filename", "column_name", *kinds)
               .agg(F.count(F.lit(1)).alias("n")))
    missing = F.coalesce(*[F.col(k).cast("string") for k in kinds]).isNull()
    number = F.coalesce("number", F.col("whole").cast("double"))
    return counted.groupBy("filename", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("null_count"),
        F.count_if(~missing).alias("distinct_count"), F.min(number).alias("min_number"),
        F.max(number).alias("max_number"), F.min("time").alias("min_time"), F.max("time").alias("max_time"))


def monthly_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of each monthly file of the three services."""
    src = SourceTables(spark, source_dir)
    parts = [profile_files(rows, text_times=times).select(F.lit(service).alias("service"), "*")
             for service, rows, times in (("yellow", src.yellow, ()), ("fhv", src.fhv, ()),
                                          ("green", src.green, ("lpep_pickup_datetime", "lpep_dropoff_datetime")))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def peak_trips(trips: DataFrame, longest_hours: int = 24) -> DataFrame:
    """The most trips of a service under way at one moment of each day, and the first such moment.

    A trip is under way from its pickup until just before its dropoff.
    Trips that end before they begin or last more than ``longest_hours``
    are meter faults and don't count. Days without a pickup have no row.

    A trip that runs past midnight counts as one trip on each of its days,
    so days don't depend on each other. Changes at the same moment are summed
    first. Running sums are taken within each minute and then over a day's
    minutes, so no task orders the trips of a whole day.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    valid = trips.where((end > start) & (end <= start + F.make_dt_interval(hours=F.lit(longest_hours))))
    last_moment = end - F.expr("INTERVAL '0.000001' SECOND")
    daily = valid.select("service_type", start.alias("start"), end.alias("end"),
                         F.explode(F.sequence(F.to_date(start), F.to_date(last_moment))).alias("day"))
    begins = F.greatest("start", F.col("day").cast("timestamp_ntz"))
    picked = F.to_date("start") == F.col("day")
    changes = F.array(F.struct(begins.alias("at"), F.lit(1).alias("change"), picked.alias("picked")),
                      F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("picked")))
    moments = (daily.select("service_type", "day", F.explode(changes).alias("c")).select("service_type", "day", "c.*")
               .where(F.to_date("at") == F.col("day"))
               .groupBy("service_type", "day", (F.hour("at") * 60 + F.minute("at")).alias("minute"), "at")
               .agg(F.sum("change").alias("change"), F.max("picked").alias("picked")))
    in_minute = Window.partitionBy("service_type", "day", "minute").orderBy("at")
    # The least of these structs is the highest level at its first moment.
    minutes = (moments.withColumn("level", F.sum("change").over(in_minute))
               .groupBy("service_type", "day", "minute")
               .agg(F.sum("change").alias("change"), F.max("picked").alias("picked"),
                    F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("peak")))
    earlier = Window.partitionBy("service_type", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (minutes.withColumn("below", F.col("peak.below") - carried)
            .groupBy("service_type", "day")
            .agg(F.min(F.struct("below", "peak.at")).alias("peak"), F.max("picked").alias("picked"))
            .where("picked").select("service_type", "day", (-F.col("peak.below")).alias("peak_trips"),
                                    F.col("peak.at").alias("peak_at")))


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily peak of trips under way per service, over the trips of the fact."""
    run = new_run_dir(spark, "peak_trips_under_way")
    return peak_trips(Warehouse(spark, SourceTables(spark, source_dir), run).fact())
