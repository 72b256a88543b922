"""A lasting trip warehouse, brought up to date whenever monthly files arrive.

The landed files of each service are source tables in the catalog. From
them a refresh keeps three kinds of named tables, all split by pickup
month:

- ``<service>_trips_kept``: the raw rows that survive staging's dedupe,
- ``fact_trips``: typed trips of both services in known zones,
- ``dm_monthly_zone_revenue``: the revenue mart.

A refresh only works on the months that a new, changed or removed file
touches. Late trips make that more months than the file's own. Survivors
and new rows together give the same survivors as all files would, so old
files are read again only for months in which a row of a changed or
removed file had survived. The tables therefore always equal a full build,
in whatever order and portions the files came.

The touched months are noted before any table changes, the files at the
end. A refresh that was cut short is thus finished by the next one, and
one that finds nothing new writes nothing. Run one refresh of a warehouse
at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import to_ts
from ridelake.plans.warehouse import (StagingSpec, fact_trips, load_zone_seed, revenue_mart, surviving_trips,
                                      typed_trips, zone_dimension)
from ridelake.sinks import fs
from ridelake.sinks.tables import MAX_RECORDS_PER_FILE, create_table_as, without_sorting
from ridelake.sources.catalog import declare_database, declare_table, landed_files, refreshed

MONTH = "pickup_month"
#: Month of trips whose pickup time can't be read.
NO_MONTH = "unknown"
FACT, MART = "fact_trips", "dm_monthly_zone_revenue"

_FILES = "refresh long, service string, filename string, size long, changed_at long"


@dataclass(frozen=True)
class TripFiles:
    """The landed files of one service: their folder, format and columns."""

    spec: StagingSpec
    folder: str
    schema: T.StructType
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @property
    def service(self) -> str:
        return self.spec.service_type.lower()


def month_text(ts: Column | str) -> Column:
    """Month of a timestamp as ``YYYY-MM``, or ``unknown``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    year, month = F.year(ts), F.month(ts)
    # Formatting is slow, so it is left to years that need it.
    return (F.when(ts.isNull(), F.lit(NO_MONTH))
            .when(year.between(1000, 9999), F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")))
            .otherwise(F.format_string("%04d-%02d", year, month)))


def _months(rows: DataFrame) -> set[str]:
    """The distinct months of ``rows``: a few hundred values at most."""
    return {r[0] for r in rows.select(MONTH).distinct().collect()}


class LastingWarehouse:
    """The named tables of one database, with their data under ``folder``, from green and yellow ``sources``."""

    def __init__(self, spark: SparkSession, database: str, folder: str, zone_seed: DataFrame,
                 sources: Sequence[TripFiles]):
        self.spark, self.database, self.folder = spark, database, folder.rstrip("/")
        self.sources = sources
        declare_database(spark, database)
        zones = create_table_as(zone_dimension(load_zone_seed(zone_seed)), f"{self.folder}/dim_zones")
        self.zones = declare_table(spark, self.name("dim_zones"), f"{self.folder}/dim_zones", zones.schema)
        for source in sources:
            declare_table(spark, self.name(f"{source.service}_trip_files"), source.folder, source.schema,
                          source.fmt, options=source.options)
            self._declare(f"{source.service}_trips_kept", T.StructType(
                [*source.schema.fields, T.StructField("filename", T.StringType())]))
        fact = self._fact(F.lit(False))
        self._declare(FACT, fact.schema)
        self._declare(MART, revenue_mart(fact).schema)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _declare(self, table: str, schema: T.StructType) -> None:
        columns = T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])
        declare_table(self.spark, self.name(table), f"{self.folder}/{table}", columns, partition_by=MONTH)

    # -- what has arrived -------------------------------------------------

    def _log(self, table: str, schema: str) -> DataFrame:
        path = f"{self.folder}/_{table}"
        if not fs.table_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def changed_files(self, source: TripFiles) -> DataFrame:
        """Files that are new, differ from when they were last loaded, or are gone (no ``size``)."""
        last = F.max_by(F.struct("size", "changed_at"), "refresh").alias("last")
        known = (self._log("files", _FILES).where(F.col("service") == source.service)
                 .groupBy("filename").agg(last).select("filename", "last.*").where("size IS NOT NULL"))
        if fs.path_exists(self.spark, source.folder):
            now = landed_files(self.spark, source.folder)
        else:
            now = known.limit(0)
        same = ["filename", "size", "changed_at"]
        arrived = now.join(known, same, "left_anti")
        gone = known.join(now, "filename", "left_anti").selectExpr("filename", "CAST(NULL AS BIGINT) AS size", "changed_at")
        return arrived.select(*same).unionByName(gone).withColumn("service", F.lit(source.service))

    # -- bringing tables up to date ---------------------------------------

    def _replace_months(self, table: str, rows: DataFrame, months: Iterable[str], any_row: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of ``months``.

        Rows are written where they are, so those of a month should lie in few tasks.

        Spark replaces the months that have rows. ``any_row`` is a cheaper
        table of the same months; one that it no longer has is emptied.
        """
        path, months = f"{self.folder}/{table}", sorted(months)
        stored = {name.removeprefix(f"{MONTH}=") for _, name in fs.list_dirs(self.spark, path)} \
            if fs.path_exists(self.spark, path) else set()
        again = stored & set(months)
        emptied = again - _months(any_row.where(F.col(MONTH).isin(sorted(again)))) if again else set()
        with without_sorting(self.spark):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(MONTH).parquet(path))
        for month in sorted(emptied):
            self.spark.createDataFrame([], rows.drop(MONTH).schema).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")
        refreshed(self.spark, self.name(table), partitioned=True)

    def _kept(self, source: TripFiles) -> DataFrame:
        return self.spark.table(self.name(f"{source.service}_trips_kept"))

    def _fact(self, chosen: Column) -> DataFrame:
        staged = {s.service: typed_trips(self._kept(s).where(chosen), s.spec) for s in self.sources}
        return fact_trips(staged["green"], staged["yellow"], self.zones)

    def _source_rows(self, source: TripFiles) -> DataFrame:
        files = refreshed(self.spark, self.name(f"{source.service}_trip_files"))
        pickup = to_ts(source.spec.pickup, source.schema[source.spec.pickup].dataType)
        return files.select("*", F.col("_metadata.file_name").alias("filename"), month_text(pickup).alias(MONTH))

    def _in_months(self, source: TripFiles, months: Iterable[str]) -> Column:
        """Rows of ``months``; timestamps are compared as such too, which lets Parquet skip row groups."""
        months = sorted(months)
        found = F.col(MONTH).isin(months)
        if isinstance(source.schema[source.spec.pickup].dataType, T.TimestampNTZType) and NO_MONTH not in months:
            pickup, ranges = F.col(source.spec.pickup), F.lit(False)
            for month in months:
                start = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
                ranges |= (pickup >= start) & (pickup < start + F.expr("INTERVAL 1 MONTH"))
            found &= ranges
        return found

    def refresh(self, rebuild: bool = False) -> DataFrame:
        """Bring fact and mart up to date with all landed files and return the mart.

        ``rebuild`` also works on all other months, as a changed zone seed needs.
        """
        number = self._log("files", _FILES).agg(F.coalesce(F.max("refresh"), F.lit(0)) + 1).collect()[0][0]
        months = {r["month"] for r in self._log("months", "refresh long, month string")
                  .where(F.col("refresh") == number).collect()}
        todo, loaded = [], []
        for source in self.sources:
            if rebuild:
                months |= _months(self._kept(source))
            changed = self.changed_files(source).collect()
            if not changed:
                continue
            kept = self._kept(source)
            rows = self._source_rows(source)
            fresh = rows.where(F.col("filename").isin([f["filename"] for f in changed if f["size"] is not None]))
            again = _months(kept.where(F.col("filename").isin([f["filename"] for f in changed])))
            new = _months(fresh) - again
            candidates = (rows.where(self._in_months(source, again))
                          .unionByName(fresh.where(F.col(MONTH).isin(sorted(new))))
                          .unionByName(kept.where(F.col(MONTH).isin(sorted(new)))))
            todo.append((source, candidates, again | new))
            loaded += [(number, f["service"], f["filename"], f["size"], f["changed_at"]) for f in changed]
            months |= again | new
        if not loaded and not months:
            return self.spark.table(self.name(MART))
        self.spark.createDataFrame([(number, m) for m in sorted(months)], "refresh long, month string") \
            .write.mode("append").parquet(f"{self.folder}/_months")

        for source, candidates, touched in todo:
            survivors = surviving_trips(candidates.drop(MONTH), source.spec)
            pickup = to_ts(source.spec.pickup, source.schema[source.spec.pickup].dataType)
            kept = survivors.withColumn(MONTH, month_text(pickup)).hint("rebalance", MONTH)
            self._replace_months(f"{source.service}_trips_kept", kept, touched, candidates)
        chosen = F.col(MONTH).isin(sorted(months))
        # The kept trips are stored by month, so the fact needs no shuffle.
        fact = self._fact(chosen).withColumn(MONTH, month_text("pickup_datetime"))
        self._replace_months(FACT, fact, months, fact)
        fact = self.spark.table(self.name(FACT)).where(chosen)
        mart = revenue_mart(fact).withColumn(MONTH, month_text("revenue_month")).hint("rebalance", MONTH)
        self._replace_months(MART, mart, months, fact)
        self.spark.createDataFrame(loaded, _FILES).write.mode("append").parquet(f"{self.folder}/_files")
        return self.spark.table(self.name(MART))
