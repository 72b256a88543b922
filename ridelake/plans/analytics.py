"""Analytical queries over the raw trip tables.

Daily and per-zone statistics, distance bands, distinct and approximate
counts, zone-labelled joins (inner, left, right and full), orphan and
missing-location checks, top-k reports, scan profiling and freshness.

Joins with the zone seed broadcast it after a size check. Outer joins
that must keep unmatched zones are split into a broadcast join of the
trips plus an anti join of the zones against the distinct zone ids the
trips use, so the trip table is never shuffled for a join with a
265-row dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import month_of, to_day, to_ts, whole_number, zone_label
from ridelake.operators.quality import freshness
from ridelake.operators.relational import (bounded_broadcast, count_in_bands, find_orphans,
                                           top_k, unmatched_dimension_rows)
from ridelake.session import new_run_dir
from ridelake.sinks.tables import column_bytes, materialize
from ridelake.sources.tables import SourceTables

#: Upper edges (miles) of the distance bands and their labels.
DISTANCE_EDGES = (1, 3, 7, 10)
DISTANCE_LABELS = ("up_to_1", "1_to_3", "3_to_7", "7_to_10", "over_10")

#: Zone id removed from the zones table in the outer-join examples.
DELETED_ZONE_ID = 142


def _green_pickup(green: DataFrame):
    return to_ts("lpep_pickup_datetime", green.schema["lpep_pickup_datetime"].dataType)


def _green_dropoff(green: DataFrame):
    return to_ts("lpep_dropoff_datetime", green.schema["lpep_dropoff_datetime"].dataType)


def _zones_without(zones: DataFrame, zone_id: int) -> DataFrame:
    return zones.where(~F.col("locationid").eqNullSafe(zone_id))


# ---------------------------------------------------------------------------
# Daily statistics and counts
# ---------------------------------------------------------------------------

def dropoff_day_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow trips per dropoff calendar day."""
    y = SourceTables(spark, source_dir).yellow
    return y.groupBy(to_day("tpep_dropoff_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"))


def daily_trip_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dropoff day: trips, largest total amount, largest passenger count."""
    y = SourceTables(spark, source_dir).yellow
    return y.groupBy(to_day("tpep_dropoff_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.max("total_amount").alias("max_total_amount"),
        F.max("passenger_count").alias("max_passenger_count"))


def daily_dropoff_zone_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dropoff day and dropoff zone id, ordered by day then zone id."""
    y = SourceTables(spark, source_dir).yellow
    return (y.groupBy(to_day("tpep_dropoff_datetime").alias("day"), F.col("DOLocationID"))
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.max("total_amount").alias("max_total_amount"),
                  F.max("passenger_count").alias("max_passenger_count"))
             .orderBy(F.col("day").asc_nulls_last(), F.col("DOLocationID").asc_nulls_last()))


def busiest_days(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` dropoff days with the most trips, ties to the earlier day."""
    counts = dropoff_day_trip_counts(spark, source_dir)
    return top_k(counts, [F.col("trips").desc(), F.col("day").asc()], k)


def longest_trip_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup day of the longest green trip (the earliest such day on ties)."""
    g = SourceTables(spark, source_dir).green
    trips = (g.where(F.col("trip_distance").isNotNull())
              .select(to_day(_green_pickup(g)).alias("pickup_day"),
                      F.col("trip_distance").alias("distance")))
    return top_k(trips, [F.col("distance").desc(), F.col("pickup_day").asc_nulls_last()], 1)


def distance_band_counts(spark: SparkSession, source_dir: str, lo: str = "2019-10-01",
                         hi_exclusive: str = "2019-11-01") -> DataFrame:
    """Green trips of a period in five distance bands (empty bands give 0)."""
    g = SourceTables(spark, source_dir).green
    in_period = g.where((to_day(_green_pickup(g)) >= F.lit(lo).cast("date"))
                        & (to_day(_green_dropoff(g)) < F.lit(hi_exclusive).cast("date")))
    return count_in_bands(in_period, F.col("trip_distance"), DISTANCE_EDGES, DISTANCE_LABELS)


def zero_fare_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow trips whose fare is exactly zero."""
    y = SourceTables(spark, source_dir).yellow
    return y.agg(F.count_if(F.col("fare_amount") == 0).alias("trips"))


def pickup_location_counts(spark: SparkSession, source_dir: str, refresh: bool = False,
                           dest: str | None = None) -> DataFrame:
    """Trips per pickup zone id, stored once as a table and replaced on refresh.

    ``dest`` names the table's lasting place; without it the table goes
    into this run's own folder.
    """
    y = SourceTables(spark, source_dir).yellow
    counts = y.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    dest = dest or f"{new_run_dir(spark, 'pickup_location_counts')}/pickup_location_counts"
    return materialize(counts, dest, refresh=refresh)


def distinct_pickup_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct non-null pickup zone ids."""
    y = SourceTables(spark, source_dir).yellow
    return y.agg(F.count_distinct("PULocationID").alias("locations"))


def approx_distinct_pickup_locations(spark: SparkSession, source_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct pickup zone ids (fixed memory per task)."""
    y = SourceTables(spark, source_dir).yellow
    return y.agg(F.approx_count_distinct("PULocationID", rsd).cast("double")
                 .alias("locations_estimate"))


def _service_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    g = src.green
    return (src.yellow.select(F.lit("yellow").alias("service"),
                              F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup"))
            .unionByName(g.select(F.lit("green").alias("service"), _green_pickup(g).alias("pickup")))
            .unionByName(src.fhv.select(F.lit("fhv").alias("service"),
                                        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup"))))


def service_monthly_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per service and pickup month over the three services stacked."""
    return (_service_pickups(spark, source_dir)
            .groupBy("service", month_of("pickup").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def service_year_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per service and source-file year, selected by file name prefix."""
    src = SourceTables(spark, source_dir)
    parts = []
    for service, table in (("yellow", src.yellow), ("green", src.green), ("fhv", src.fhv)):
        year = F.regexp_extract("filename", rf"^{service}_tripdata_(\d{{4}})", 1)
        parts.append(table.select(F.lit(service).alias("service"), year.alias("year"))
                     .where(F.col("year") != ""))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (stacked.groupBy("service", F.col("year").cast("int").alias("year"))
                   .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# Zone-labelled joins
# ---------------------------------------------------------------------------

def _zone_side(zones: DataFrame, alias: str, sep: str, missing_as_empty: bool = False) -> DataFrame:
    return bounded_broadcast(zones.select(
        F.col("locationid").alias(f"_{alias}_id"),
        zone_label("borough", "zone", sep, missing_as_empty).alias(alias)))


def trips_with_zone_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow trips with readable pickup and dropoff locations; both zones must exist."""
    src = SourceTables(spark, source_dir)
    pu = _zone_side(src.zones, "pickup_location", " / ")
    do = _zone_side(src.zones, "dropoff_location", " / ")
    y = src.yellow
    return (y.join(pu, y["PULocationID"] == pu["_pickup_location_id"])
             .join(do, y["DOLocationID"] == do["_dropoff_location_id"])
             .select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                     "pickup_location", "dropoff_location"))


def trips_left_join_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips kept even without a pickup zone; the dropoff zone must exist."""
    src = SourceTables(spark, source_dir)
    zones = _zones_without(src.zones, DELETED_ZONE_ID)
    pu = bounded_broadcast(zones.select(F.col("locationid").alias("_pu_id"),
                                        F.col("borough").alias("_pu_b"), F.col("zone").alias("_pu_z")))
    do = bounded_broadcast(zones.select(F.col("locationid").alias("_do_id"),
                                        F.col("borough").alias("_do_b"), F.col("zone").alias("_do_z")))
    y = src.yellow
    return (y.join(pu, y["PULocationID"] == pu["_pu_id"], "left")
             .join(do, y["DOLocationID"] == do["_do_id"], "inner")
             .select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                     zone_label("_pu_b", "_pu_z", " | ", missing_as_empty=True).alias("pickup_loc"),
                     zone_label("_do_b", "_do_z", " | ", missing_as_empty=True).alias("dropoff_loc")))


def trips_right_join_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every zone with the trips picked up in it, zones without pickups included."""
    src = SourceTables(spark, source_dir)
    zones = _zones_without(src.zones, DELETED_ZONE_ID).select(
        "locationid", zone_label("borough", "zone", " | ").alias("pickup_loc"))
    y = src.yellow
    matched = (y.join(bounded_broadcast(zones), y["PULocationID"] == zones["locationid"])
                .select("locationid", "pickup_loc", "tpep_pickup_datetime",
                        "tpep_dropoff_datetime", "total_amount"))
    unmatched = (unmatched_dimension_rows(zones, "locationid", y, "PULocationID")
                 .select("locationid", "pickup_loc",
                         F.lit(None).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
                         F.lit(None).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
                         F.lit(None).cast("double").alias("total_amount")))
    return matched.unionByName(unmatched)


def trips_full_join_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer match of trips and pickup zones."""
    src = SourceTables(spark, source_dir)
    zones = _zones_without(src.zones, DELETED_ZONE_ID).select(
        "locationid", zone_label("borough", "zone", " | ").alias("pickup_loc"))
    y = src.yellow
    trips_side = (y.join(bounded_broadcast(zones), y["PULocationID"] == zones["locationid"], "left")
                   .select("PULocationID", "tpep_pickup_datetime", "total_amount",
                           "locationid", "pickup_loc"))
    zones_only = (unmatched_dimension_rows(zones, "locationid", y, "PULocationID")
                  .select(F.lit(None).cast("bigint").alias("PULocationID"),
                          F.lit(None).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
                          F.lit(None).cast("double").alias("total_amount"),
                          "locationid", "pickup_loc"))
    return trips_side.unionByName(zones_only)


def orphan_location_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose non-null pickup or dropoff zone id is missing from the zones."""
    src = SourceTables(spark, source_dir)
    return (find_orphans(src.yellow, src.zones, "locationid", ["PULocationID", "DOLocationID"])
            .select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                    "PULocationID", "DOLocationID"))


def trips_missing_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with a missing pickup or dropoff zone id."""
    y = SourceTables(spark, source_dir).yellow
    return (y.where(F.col("PULocationID").isNull() | F.col("DOLocationID").isNull())
             .select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                     "PULocationID", "DOLocationID"))


def order_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total item amount per order, NULL for orders without items.

    Items are summed per order first (a partial aggregate before the
    shuffle), then joined to the orders, so the join sees one row per
    order on each side. Sums are exact decimals, rounded to double once.
    """
    src = SourceTables(spark, source_dir)
    items = (src.lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey"))
             .agg(F.sum(F.col("l_extendedprice").cast(T.DecimalType(38, 9))).alias("_amount")))
    return (src.orders.select("o_orderkey").join(items, "o_orderkey", "left")
            .select("o_orderkey", F.col("_amount").cast("double").alias("amount")))


# ---------------------------------------------------------------------------
# Top-k reports
# ---------------------------------------------------------------------------

def top_pickup_zones_day(spark: SparkSession, source_dir: str, day: str = "2019-10-18",
                         min_total: float = 13000, k: int = 10) -> DataFrame:
    """Pickup locations whose green total on ``day`` exceeds ``min_total``, largest first."""
    src = SourceTables(spark, source_dir)
    g = src.green
    zones = bounded_broadcast(src.zones.select(
        F.col("locationid"), zone_label("borough", "zone", " | ").alias("pickup_loc")))
    on_day = g.where(to_day(_green_pickup(g)) == F.lit(day).cast("date"))
    totals = (on_day.join(zones, on_day["PULocationID"] == zones["locationid"])
                    .groupBy("pickup_loc")
                    .agg(F.sum(F.col("total_amount").cast(T.DecimalType(38, 9))).alias("_sum"))
                    .where(F.col("_sum") > F.lit(min_total))
                    .select("pickup_loc", F.col("_sum").cast("double").alias("sum_total_amount")))
    return top_k(totals, [F.col("sum_total_amount").desc(), F.col("pickup_loc").asc()], k)


def largest_tip_dropoff_zones(spark: SparkSession, source_dir: str,
                              pickup_zone: str = "Kestrel Park North", month: str = "2019-10-01",
                              k: int = 10) -> DataFrame:
    """Largest distinct tips from one pickup zone in one month, with dropoff zone names."""
    src = SourceTables(spark, source_dir)
    g = src.green
    pu = bounded_broadcast(src.zones.where(F.col("zone") == pickup_zone)
                           .select(F.col("locationid").alias("_pu_id"), F.col("zone").alias("pickup_loc")))
    do = bounded_broadcast(src.zones.select(F.col("locationid").alias("_do_id"),
                                            F.col("zone").alias("dropoff_loc")))
    in_month = g.where(month_of(_green_pickup(g)) == F.lit(month).cast("date"))
    triples = (in_month.join(pu, in_month["PULocationID"] == pu["_pu_id"])
                       .join(do, in_month["DOLocationID"] == do["_do_id"])
                       .select("tip_amount", "pickup_loc", "dropoff_loc").distinct())
    return top_k(triples, [F.col("tip_amount").desc_nulls_last(), F.col("dropoff_loc").asc()], k)


def trip_preview(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """A few rows of the trip table, to look at its contents."""
    y = SourceTables(spark, source_dir).yellow
    return y.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    "PULocationID", "DOLocationID", "total_amount").limit(n)


# ---------------------------------------------------------------------------
# Profiling and checks on raw data
# ---------------------------------------------------------------------------

def column_scan_bytes(spark: SparkSession, source_dir: str,
                      columns: tuple[str, ...] = ("PULocationID", "DOLocationID"),
                      predicate=None) -> DataFrame:
    """Logical bytes a query reads for the chosen columns."""
    return column_bytes(SourceTables(spark, source_dir).yellow, list(columns), predicate)


def raw_trip_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw (service, vendor, pickup) keys held by several rows, and how many differ.

    Exact copies collapse in the first aggregate (partially, before the
    shuffle); the second counts rows and distinct rows per key.
    """
    src = SourceTables(spark, source_dir)
    parts = []
    for service, df, pickup in (("yellow", src.yellow, "tpep_pickup_datetime"),
                                ("green", src.green, "lpep_pickup_datetime")):
        types = {f.name: f.dataType for f in df.schema.fields}
        copies = (df.where(F.col("VendorID").isNotNull())
                    .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")))
        parts.append(copies.select(F.lit(service).alias("service"),
                                   whole_number("VendorID", types["VendorID"]).alias("vendorid"),
                                   to_ts(pickup, types[pickup]).alias("pickup_datetime"),
                                   "_copies"))
    stacked = parts[0].unionByName(parts[1])
    return (stacked.groupBy("service", "vendorid", "pickup_datetime")
                   .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                   .where(F.col("rows") > 1))


def trip_freshness_check(spark: SparkSession, source_dir: str, now: str = "2022-01-01 00:00:00",
                         max_age_seconds: int = 6 * 3600) -> DataFrame:
    """Newest pickup per raw source, its age at ``now`` and pass or error."""
    src = SourceTables(spark, source_dir)
    g = src.green
    stacked = (src.yellow.select(F.lit("yellow").alias("service"),
                                 F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup"))
               .unionByName(g.select(F.lit("green").alias("service"), _green_pickup(g).alias("pickup"))))
    return (freshness(stacked, "pickup", now, max_age_seconds, label=F.col("service"))
            .select("service", "newest", F.col("age_seconds").cast("bigint"), "status"))
