"""Access to the landed raw tables of a trip data set.

A data set is a folder holding one Parquet table per name
(``<folder>/<name>.parquet``): the zone seed, the raw yellow, green and
for-hire trips, the landed pages of the trip API, the ride change feed,
and the order tables used by the join examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONES = "zone_lookup"
YELLOW = "yellow_trips_raw"
GREEN = "green_trips_raw"
FHV = "fhv_trips_raw"
API_PAGES = "api_trip_pages"
RIDE_UPDATES = "ride_updates"
ORDERS = "orders"
LINEITEM = "lineitem"


class SourceTables:
    """Lazy readers for the raw tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def zones(self) -> DataFrame:
        return self.table(ZONES)

    @property
    def yellow(self) -> DataFrame:
        return self.table(YELLOW)

    @property
    def green(self) -> DataFrame:
        return self.table(GREEN)

    @property
    def fhv(self) -> DataFrame:
        return self.table(FHV)

    @property
    def api_pages(self) -> DataFrame:
        return self.table(API_PAGES)

    @property
    def ride_updates(self) -> DataFrame:
        return self.table(RIDE_UPDATES)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def lineitem(self) -> DataFrame:
        return self.table(LINEITEM)
