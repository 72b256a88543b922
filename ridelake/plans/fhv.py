"""For-hire trips: staging under the standard names, and travel times between boroughs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import epoch_micros, month_of, to_ts, whole_number
from ridelake.operators.percentiles import exact_percentiles
from ridelake.operators.relational import join_dimension_roles
from ridelake.plans.warehouse import UNKNOWN_BOROUGH, load_zone_seed
from ridelake.session import new_run_dir
from ridelake.sinks.tables import create_table_as, create_view
from ridelake.sources.tables import SourceTables


def stage_fhv_trips(raw: DataFrame) -> DataFrame:
    """For-hire trips under the standard column names, zone ids as whole numbers.

    A for-hire record has neither vendor nor trip key, so every row stays,
    repeated ones too. Licence codes are copied as they are.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        "dispatching_base_num", F.col("Affiliated_base_number").alias("affiliated_base_number"),
        to_ts("pickup_datetime", types["pickup_datetime"]).alias("pickup_datetime"),
        to_ts("dropOff_datetime", types["dropOff_datetime"]).alias("dropoff_datetime"),
        *[whole_number(name, types[name]).alias(new) for name, new in (
            ("PUlocationID", "pickup_locationid"), ("DOlocationID", "dropoff_locationid"), ("SR_Flag", "sr_flag"))])


def fhv_trips_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw for-hire trips and publish them as a view."""
    staged = stage_fhv_trips(SourceTables(spark, source_dir).fhv)
    stored = create_table_as(staged, f"{new_run_dir(spark, 'fhv_trips_staging')}/fhv_trips_staging")
    return create_view(stored, "fhv_trips_staging")


def borough_travel_times(trips: DataFrame, zones: DataFrame, scratch: str) -> DataFrame:
    """Typical (median) and slow (90th percentile) travel seconds between boroughs, month by month.

    Trips count if both zones are known and the dropoff time is; negative
    and very long times count too. Both directions have rows of their own.
    """
    known = zones.where(~F.col("borough").eqNullSafe(UNKNOWN_BOROUGH))
    timed = join_dimension_roles(trips.where("dropoff_datetime IS NOT NULL"), known, "locationid",
                                 {"pickup_locationid": "pickup_", "dropoff_locationid": "dropoff_"}, ["borough"])
    keys = ["pickup_month", "pickup_borough", "dropoff_borough"]
    timed = timed.select(month_of("pickup_datetime").alias("pickup_month"), *keys[1:],
                         (epoch_micros("dropoff_datetime") - epoch_micros("pickup_datetime")).alias("micros"))
    found = exact_percentiles(timed, keys, "micros", {"median": 50, "p90": 90}, scratch)
    return found.select(*keys, F.col("n").alias("trips"), (F.col("median") / 1e6).alias("median_seconds"),
                        (F.col("p90") / 1e6).alias("p90_seconds"))


def fhv_borough_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel times of for-hire trips between boroughs by pickup month."""
    src = SourceTables(spark, source_dir)
    scratch = f"{new_run_dir(spark, 'fhv_borough_travel_times')}/ordered"
    return borough_travel_times(stage_fhv_trips(src.fhv), load_zone_seed(src.zones), scratch)
