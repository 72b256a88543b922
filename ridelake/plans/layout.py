"""Table layout jobs: partitioned and clustered copies, pruned reads, range
and ingestion-time partitions, table maintenance, exports and backfills.

The copies are written with the writers of :mod:`ridelake.sinks.tables`.
Jobs that only read a layout share one that is kept (:func:`kept_layout`).
Reads that name a date range
filter on the partition column, so Spark lists and opens only the
partition folders in range (``PartitionFilters`` in the plan), and on
the timestamp itself, which is pushed into the Parquet reader.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import to_ts, whole_number
from ridelake.session import new_run_dir, shared_dir
from ridelake.sinks import fs, tables
from ridelake.sources.catalog import landed_files
from ridelake.sources.files import month_manifest
from ridelake.sources.tables import YELLOW, SourceTables

#: Columns shown from the pickup-date partitioned copy.
DAY_PARTITIONED_COLUMNS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                           "PULocationID", "DOLocationID", "trip_distance", "total_amount",
                           "filename", "pickup_date")

#: Columns shown from the dropoff-date partitioned, vendor-clustered copy.
CLUSTERED_COLUMNS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     "PULocationID", "DOLocationID", "fare_amount", "total_amount",
                     "filename", "dropoff_date")


def _with_date(table: DataFrame, col: str) -> DataFrame:
    return table.withColumn(col, F.col(col).cast("date"))


def build_day_partitioned(spark: SparkSession, yellow: DataFrame, dest: str,
                          read_back: bool = True) -> DataFrame | None:
    """Yellow trips partitioned by the calendar date of pickup."""
    out = tables.write_day_partitioned(yellow, dest, "tpep_pickup_datetime", "pickup_date",
                                       read_back=read_back)
    return _with_date(out, "pickup_date") if read_back else None


def build_dropoff_clustered(spark: SparkSession, yellow: DataFrame, dest: str,
                            read_back: bool = True) -> DataFrame | None:
    """Yellow trips partitioned by dropoff date, each file sorted by vendor (NULL first)."""
    out = tables.write_clustered(yellow, dest, "tpep_dropoff_datetime", "dropoff_date", ["VendorID"],
                                 read_back=read_back)
    return _with_date(out, "dropoff_date") if read_back else None


def _by_pickup_date_and_vendor(spark: SparkSession, yellow: DataFrame, dest: str, read_back: bool = False) -> None:
    tables.write_clustered(yellow, dest, "tpep_pickup_datetime", "pickup_date", ["VendorID"], read_back=read_back)


#: How each kept layout of the yellow trips is built.
LAYOUTS = {"yellow_by_pickup_date": build_day_partitioned, "yellow_by_dropoff_date": build_dropoff_clustered,
           "yellow_by_pickup_date_vendor": _by_pickup_date_and_vendor}


def kept_layout(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of a layout of the yellow trips, built once and read by all later jobs.

    It is built anew when the source's files have changed. A layout counts
    once it is complete and noted, so a job that stops halfway or two that
    build at once do no harm.
    """
    source = SourceTables(spark, source_dir)
    files = landed_files(spark, source.path(YELLOW))
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("filename", "size", "changed_at"))).collect()[0]
    key = hashlib.md5(repr((source.folder, *state)).encode()).hexdigest()
    notes = f"{shared_dir(spark)}/ridelake/layouts/{name}-{key}"
    if not fs.table_exists(spark, notes):
        built = f"{new_run_dir(spark, name)}/{name}"
        LAYOUTS[name](spark, source.yellow, built, read_back=False)
        spark.createDataFrame([(built,)], "path string").write.mode("append").parquet(notes)
    return spark.read.schema("path string").parquet(notes).agg(F.min("path")).collect()[0][0]


def yellow_day_partitioned_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy yellow trips into a table partitioned by pickup date and read it back."""
    dest = f"{new_run_dir(spark, 'yellow_day_partitioned_table')}/yellow_by_pickup_date"
    table = build_day_partitioned(spark, SourceTables(spark, source_dir).yellow, dest)
    return table.select(*DAY_PARTITIONED_COLUMNS)


def time_grain_partitioned_tables(spark: SparkSession, source_dir: str, limit: int = 4000) -> DataFrame:
    """Partition yellow trips by pickup hour, day, month and year, refusing grains of too many partitions."""
    path = new_run_dir(spark, "time_grain_partitioned_tables")
    return tables.write_time_grains(SourceTables(spark, source_dir).yellow, path, "tpep_pickup_datetime", limit)


def yellow_partitioned_clustered_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy yellow trips partitioned by dropoff date and clustered by vendor."""
    dest = f"{new_run_dir(spark, 'yellow_partitioned_clustered_table')}/yellow_by_dropoff_date"
    table = build_dropoff_clustered(spark, SourceTables(spark, source_dir).yellow, dest)
    return table.select(*CLUSTERED_COLUMNS)


def partition_pruned_distinct_vendors(spark: SparkSession, source_dir: str,
                                      lo: str = "2019-06-01", hi: str = "2019-06-30") -> DataFrame:
    """Distinct vendors with pickups in ``[lo, hi]``, reading only partitions in range."""
    dest = kept_layout(spark, source_dir, "yellow_by_pickup_date")
    rows = tables.read_date_range(spark, dest, "pickup_date", "tpep_pickup_datetime", lo, hi)
    return rows.select("VendorID").distinct()


def partition_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per pickup-date partition, largest first."""
    table = _with_date(spark.read.parquet(kept_layout(spark, source_dir, "yellow_by_pickup_date")), "pickup_date")
    return tables.partition_stats(table, "pickup_date")


def clustered_vendor_count(spark: SparkSession, source_dir: str, vendor: int = 1,
                           lo: str = "2019-06-01", hi: str = "2020-12-31") -> DataFrame:
    """One vendor's trips over a pickup date range on a pickup-date partitioned,
    vendor-clustered copy: partitions out of range are never listed, and the
    vendor filter skips row groups whose vendor range excludes it."""
    dest = kept_layout(spark, source_dir, "yellow_by_pickup_date_vendor")
    rows = tables.read_date_range(spark, dest, "pickup_date", "tpep_pickup_datetime", lo, hi)
    return rows.where(F.col("VendorID") == vendor).agg(F.count(F.lit(1)).alias("trips"))


def dropoff_month_vendor_scan(spark: SparkSession, source_dir: str, lo: str = "2019-01-01",
                              hi: str = "2019-01-31") -> DataFrame:
    """Dropoff time and vendor of trips dropped off in ``[lo, hi]``: two columns, pruned partitions."""
    dest = kept_layout(spark, source_dir, "yellow_by_dropoff_date")
    rows = tables.read_date_range(spark, dest, "dropoff_date", "tpep_dropoff_datetime", lo, hi)
    return rows.select("tpep_dropoff_datetime", "VendorID")


def range_partitioned_table(spark: SparkSession, source_dir: str, start: int = 0, end: int = 280,
                            step: int = 20) -> DataFrame:
    """Yellow trips partitioned on pickup zone id ranges; rows per non-empty partition."""
    dest = f"{new_run_dir(spark, 'range_partitioned_table')}/yellow_by_zone_range"
    table = tables.write_range_partitioned(SourceTables(spark, source_dir).yellow, dest,
                                           "PULocationID", start, end, step)
    return (table.groupBy(F.col("bucket_start").cast("bigint").alias("bucket_start"))
                 .agg(F.count(F.lit(1)).alias("rows")))


def ingestion_time_partitioned_table(spark: SparkSession, source_dir: str,
                                     loads: Sequence[str] = ("2021-02-01 08:00:00",
                                                             "2021-02-02 08:00:00")) -> DataFrame:
    """Append each load under the day it ran; rows per load-day partition."""
    dest = f"{new_run_dir(spark, 'ingestion_time_partitioned_table')}/green_by_load_date"
    green = SourceTables(spark, source_dir).green
    for loaded_at in loads:
        tables.write_ingestion_partitioned(green, dest, loaded_at)
    table = spark.read.parquet(dest)
    return (table.groupBy(F.col("load_date").cast("date").alias("load_date"))
                 .agg(F.count(F.lit(1)).alias("rows")))


def _copy_zones(spark: SparkSession, source_dir: str, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    path = f"{run}/zones"
    zones = SourceTables(spark, source_dir).zones
    tables.create_table_as(zones.select(F.col("locationid").cast("bigint"), "borough", "zone",
                                        "service_zone"), path)
    return run, path


def zone_delete_where(spark: SparkSession, source_dir: str,
                      predicate: str | Column = "locationid = 142") -> DataFrame:
    """Delete zone rows where the predicate is true; unknown (NULL) rows stay."""
    run, path = _copy_zones(spark, source_dir, "zone_delete_where")
    return tables.delete_where(spark, path, predicate, staging=f"{run}/_staging_zones")


def table_truncate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty the zones table, keeping its columns and types."""
    _, path = _copy_zones(spark, source_dir, "table_truncate")
    return tables.truncate(spark, path)


# ---------------------------------------------------------------------------
# Exports and file statistics
# ---------------------------------------------------------------------------

#: Text layout of zone-less timestamps in CSV and JSON exports (microseconds kept).
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Keep outer spaces, line ends, quotes and backslashes in CSV exports. Null is nothing, empty text is "".
EXPORT_CSV = {"header": "true", "timestampNTZFormat": EXPORT_TIME_FORMAT, "nullValue": "", "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: The fastest level of gzip: trip rows shrink well at any level.
EXPORT_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
#: Rows per file of an export. Compressed text can't be split, so each file is read by one task.
EXPORT_FILE_ROWS = 1_000_000
#: A character without meaning that stands for "" while reading, which Spark would take for null.
_EMPTY = "\ue000"


def export_files(df: DataFrame, folder: str, fmt: str) -> str:
    """Write ``df`` as ``parquet``, ``csv`` (with header) or ``jsonl`` under ``folder``; text files are gzipped."""
    path = f"{folder}/{fmt}"
    writer = df.write.mode("overwrite")
    if fmt != "parquet":
        writer = writer.options(**EXPORT_GZIP).option("maxRecordsPerFile", EXPORT_FILE_ROWS)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**EXPORT_CSV).csv(path)
    elif fmt == "jsonl":
        writer.option("timestampNTZFormat", EXPORT_TIME_FORMAT).json(path)
    else:
        raise ValueError(f"unknown export format {fmt}")
    return path


def read_export(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        rows = reader.options(**EXPORT_CSV, emptyValue=_EMPTY, multiLine=True).option("mode", "FAILFAST").csv(path)
        texts = [f.name for f in schema.fields if f.dataType == T.StringType()]
        return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})
    return reader.option("timestampNTZFormat", EXPORT_TIME_FORMAT).option("mode", "FAILFAST").json(path)


def multiset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows in ``b`` and whether ``a`` and ``b`` hold the same multiset of rows."""
    return multiset_compare(a, {"b": b}).select("rows", "same")


def multiset_compare(reference: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Per named DataFrame: its row count and whether it equals ``reference`` as a multiset.

    Each DataFrame is read once and comes down to one row: its row count and
    the sums of two independent 64-bit hashes of its rows, which don't depend
    on the order and count repeated rows. So no rows are shuffled, and two
    different multisets agree by chance once in about 2^128 cases. Nulls are
    told apart by position. Returns ``(name, rows, same)``.
    """
    cols = [F.col(f"`{c.replace('`', '``')}`") for c in reference.columns]
    # Spark's hash passes over nulls, so where they stand is hashed as well.
    nulls = F.concat(F.lit(""), *[F.when(c.isNull(), "1").otherwise("0") for c in cols])

    def digest(df: DataFrame) -> DataFrame:
        sums = [F.sum(F.xxhash64(F.lit(salt), nulls, *cols).cast("decimal(20,0)")) for salt in (1, 2)]
        return df.agg(F.count(F.lit(1)).alias("rows"), F.struct(F.count(F.lit(1)), *sums).alias("digest"))

    found = None
    for name, df in others.items():
        one = digest(df).select(F.lit(name).alias("name"), "rows", "digest")
        found = one if found is None else found.unionByName(one)
    wanted = digest(reference).select(F.col("digest").alias("wanted"))
    return found.crossJoin(F.broadcast(wanted)).select("name", "rows", F.col("digest").eqNullSafe(F.col("wanted")).alias("same"))


def trip_export_files(spark: SparkSession, source_dir: str,
                      formats: Sequence[str] = ("parquet", "csv", "jsonl")) -> DataFrame:
    """Export yellow trips in three formats and check each reads back to the same rows."""
    yellow = SourceTables(spark, source_dir).yellow
    folder = new_run_dir(spark, "trip_export_files")
    back = {}
    for fmt in formats:
        path = export_files(yellow, folder, fmt)
        back[fmt] = read_export(spark, path, fmt, yellow.schema)
    return multiset_compare(yellow, back).select(F.col("name").alias("format"), "rows", "same")


def source_file_stats(files_by_service: dict[str, DataFrame]) -> DataFrame:
    """Rows and stored bytes per source file of file-backed raw trip tables.

    Each DataFrame must be a scan of the landed files that carries the
    ``filename`` of every row; the sizes are those the storage reports for
    the files behind each file name (the scan's ``_metadata``), so nothing
    is copied and only the file name column is read.
    """
    parts = [tables.file_stats(df.withColumn("filename", F.col("filename").cast("string")), "filename")
             for df in files_by_service.values()]
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    return stats.select("filename", F.substring_index("filename", "_tripdata_", 1).alias("service"),
                        F.col("rows").cast("bigint"), F.col("bytes").cast("bigint"))


# ---------------------------------------------------------------------------
# Backfill
# ---------------------------------------------------------------------------

#: Common trip columns of the backfill target, with their types.
BACKFILL_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("trip_type", T.DoubleType()),
    T.StructField("filename", T.StringType()),
])

#: Pickup and dropoff columns of each service's raw table.
SERVICE_TIMES = {"yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
                 "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime")}


def to_backfill_rows(raw: DataFrame, service: str) -> DataFrame:
    """Raw rows of one service in the common trip columns, tagged with service and file month.

    The month comes from the source file name, never from the pickup
    time, so a late or clock-fault trip stays with the file it came in.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    pickup, dropoff = SERVICE_TIMES[service]
    cols = []
    for f in BACKFILL_SCHEMA.fields:
        if f.name == "pickup_datetime":
            expr = to_ts(pickup, types[pickup])
        elif f.name == "dropoff_datetime":
            expr = to_ts(dropoff, types[dropoff])
        elif f.name not in types:
            expr = F.lit(None)
        elif isinstance(f.dataType, T.LongType):
            expr = whole_number(f.name, types[f.name])
        else:
            expr = F.col(f.name)
        cols.append(expr.cast(f.dataType).alias(f.name))
    file_month = F.regexp_extract("filename", rf"^{service}_tripdata_(\d{{4}}-\d{{2}})\.", 1)
    month = F.when(file_month != "", F.to_date(F.concat(file_month, F.lit("-01"))))
    return (raw.select(*cols, F.lit(service).alias("service"), month.alias("month"))
               .where(F.col("month").isNotNull()))


def backfill(spark: SparkSession, raw_by_service: dict[str, DataFrame], target: str,
             start: str, end: str) -> DataFrame:
    """Load every service and month of ``[start, end]`` into ``target``.

    Months with source rows replace exactly their ``(service, month)``
    partitions (dynamic partition overwrite), so a rerun leaves the
    target unchanged and other months are never touched. Months without
    rows are reported as missing and do not stop the others.
    """
    manifest = month_manifest(spark, list(raw_by_service), start, end)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = None
    for service, raw in raw_by_service.items():
        # File names sort by month: this range reaches the scan, which the month taken from the name does not.
        named = F.col("filename").between(f"{service}_tripdata_{start[:7]}", f"{service}_tripdata_{end[:7]}~")
        part = to_backfill_rows(raw.where(named), service).where(F.col("month").between(lo, hi))
        rows = part if rows is None else rows.unionByName(part)
    (rows.hint("rebalance", "service", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("service", "month").parquet(target))
    loaded = rows.groupBy("service", "month").agg(F.count(F.lit(1)).alias("_rows"))
    return (manifest.join(loaded, ["service", "month"], "left")
            .select("service", "month",
                    F.when(F.col("_rows").isNull(), "missing").otherwise("loaded").alias("status"),
                    F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows")))


def trip_month_backfill(spark: SparkSession, source_dir: str, start: str = "2021-01-01",
                        end: str = "2021-12-01") -> DataFrame:
    """Backfill yellow and green trips of 2021 into a month-partitioned table."""
    src = SourceTables(spark, source_dir)
    target = f"{new_run_dir(spark, 'trip_month_backfill')}/trips_by_file_month"
    return backfill(spark, {"yellow": src.yellow, "green": src.green}, target, start, end)
