"""Ride change feed: normalization into parent and child tables, merge into
a current-state table, version history, keyed inserts and schema evolution.

Each ride (``record_hash``) arrives as one or more versions. The winning
version has the greatest ``updated_at``; ties go to the greater
``batch_id``, then ``payment_status`` ascending with NULL last, then the
shorter passenger list, then the list that comes first entry by entry, then
the remaining fields. The rule is a total
order, so merging batches in any order, in any grouping, or twice gives
the same table: late versions never replace newer ones and reruns are
idempotent.

The winner per ride is an aggregate (``min`` of an ordering struct), not
a window: Spark combines it partially on every map task, so a ride with
a huge number of versions shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import epoch_micros, to_ts
from ridelake.operators.nested import add_load_ids, extract_paths, flatten, unnest, with_source_position
from ridelake.session import new_run_dir
from ridelake.sinks import fs, tables
from ridelake.sources.tables import SourceTables

KEY = "record_hash"
TIME_FIELDS = ("time__pickup", "time__dropoff")


# ---------------------------------------------------------------------------
# Parent and child tables
# ---------------------------------------------------------------------------

def normalize_rides(rides: DataFrame, load_id: str) -> dict[str, DataFrame]:
    """Root table ``rides`` and child table ``rides__passengers``.

    ``rides`` must carry ``_src_file`` and ``_src_row`` (see
    :func:`with_source_position`), which make the root ``_id`` unique per
    row and stable across reruns.
    """
    with_ids = add_load_ids(rides, load_id, ["_src_file", "_src_row"])
    root = flatten(with_ids.drop("_src_file", "_src_row"), drop=["passengers"],
                   keep=["_load_id", "_id"])
    root = root.withColumns({c: to_ts(c) for c in TIME_FIELDS if c in root.columns})
    children = unnest(with_ids, "passengers")
    return {"rides": root, "rides__passengers": children}


def write_normalized(spark: SparkSession, rides: DataFrame, dest: str, load_id: str) -> dict[str, DataFrame]:
    """Write the root and child tables under ``dest`` and read them back."""
    return {name: tables.create_table_as(df, f"{dest}/{name}")
            for name, df in normalize_rides(rides, load_id).items()}


def _positioned_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_source_position(SourceTables(spark, source_dir).ride_updates)


ROOT_COLUMNS = ("batch_id", "record_hash", "vendor_name", "time__pickup", "time__dropoff",
                "coordinates__start__lon", "coordinates__start__lat", "coordinates__end__lon",
                "coordinates__end__lat", "payment_status", "updated_at", "_load_id", "_id")


def ride_root_table(spark: SparkSession, source_dir: str, load_id: str = "load_1") -> DataFrame:
    """Flat root table of the ride records (the child table is written beside it)."""
    out = write_normalized(spark, _positioned_rides(spark, source_dir),
                           new_run_dir(spark, "ride_root_table"), load_id)
    return out["rides"].select(*ROOT_COLUMNS)


def ride_passengers_table(spark: SparkSession, source_dir: str, load_id: str = "load_1") -> DataFrame:
    """Passenger child table, one row per list element, linked to its root row."""
    out = write_normalized(spark, _positioned_rides(spark, source_dir),
                           new_run_dir(spark, "ride_passengers_table"), load_id)
    return out["rides__passengers"].select("name", "rating", "_parent_id", "_list_idx", "_id")


#: Paths of a ride record that tell where and when it started.
START_PATHS = {"record_hash": "record_hash", "lon": "coordinates.start.lon", "lat": "coordinates.start.lat"}


def ride_pickup_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides that start in each cell of a hundredth of a degree; a ride's versions count once."""
    starts = extract_paths(SourceTables(spark, source_dir).ride_updates, START_PATHS)
    cell = [F.floor(F.col(c) * 100).alias(f"{c}_cell") for c in ("lon", "lat")]
    return (starts.where("lon IS NOT NULL AND lat IS NOT NULL").select("record_hash", *cell).distinct()
            .groupBy("lon_cell", "lat_cell").agg(F.count(F.lit(1)).alias("rides")))


# ---------------------------------------------------------------------------
# Merge into the current state
# ---------------------------------------------------------------------------

def list_length(c: str) -> Column:
    """Number of elements of a list column, 0 when the list is NULL."""
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c))


def version_order(df: DataFrame) -> list[Column]:
    """Ordering fields of the winner rule; the smallest struct wins."""
    return [
        (-epoch_micros("updated_at")).alias("_o1"),
        (-F.col("batch_id")).alias("_o2"),
        F.col("payment_status").isNull().alias("_o3"),
        F.col("payment_status").alias("_o4"),
        list_length("passengers").alias("_o5"),
        passengers_order().alias("_o6"),
    ]


#: Columns of a ride version after the key, in the order ties are broken.
PAYLOAD_ORDER = ("batch_id", "vendor_name", "time", "coordinates", "passengers",
                 "payment_status", "updated_at")


def passengers_order() -> Column:
    """The passengers in a form that compares entry by entry on name, then rating, NULL last."""
    return F.transform(F.coalesce("passengers", F.array()), lambda p: F.struct(
        p["name"].isNull().alias("no_name"), p["name"].alias("name"),
        p["rating"].isNull().alias("no_rating"), p["rating"].alias("rating")))


def winner_key(df: DataFrame) -> Column:
    """Struct whose minimum per ride is the winning version.

    The rule's fields come first; the remaining version fields follow, so
    two different versions never compare equal.
    """
    payload = [c for c in PAYLOAD_ORDER if c in df.columns]
    payload += [c for c in df.columns if c not in payload and c != KEY]
    return F.struct(*version_order(df), *[F.col(c) for c in payload])


def latest_versions(df: DataFrame, key: str = KEY) -> DataFrame:
    """The winning version of each key (one row per key, all columns kept)."""
    payload = [c for c in df.columns if c != key]
    best = F.min(winner_key(df)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


#: Stored bytes that a bucket of the current-state table should hold, and the fewest buckets.
BUCKET_BYTES = 256 * 1024 * 1024
LEAST_BUCKETS = 16


def key_bucket(key: str = KEY, buckets: int = LEAST_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def bucket_count(spark: SparkSession, target: str) -> int:
    """Hash buckets of the current-state table, 0 without one; the number is part of its folders' names.

    The child table is written last, so its success mark stands for both.
    """
    name = "rides__passengers-"
    folders = fs.list_dirs(spark, target) if fs.path_exists(spark, target) else []
    return max((int(f.removeprefix(name)) for path, f in folders
                if f.startswith(name) and fs.path_exists(spark, f"{path}/_SUCCESS")), default=0)


def current_state(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every ride in the table at ``target``."""
    return spark.read.parquet(f"{target}/rides-{bucket_count(spark, target)}")


def merge_batch(spark: SparkSession, target: str, batch: DataFrame,
                key: str = KEY, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Merge a batch of versions into the current-state table at ``target``.

    The table is partitioned into hash buckets of the key. Only the
    buckets the batch touches are read (partition pruning), merged with
    the batch down to the winner per key, and swapped in with a dynamic
    partition overwrite: Spark writes the new buckets to its own staging
    folder and replaces them only when every task has finished, so a lost
    task re-reads the old files, which are still in place. A small batch
    against a large table costs the batch plus its buckets, not the whole
    table. The passengers of the winners replace those of the
    same buckets in a child table (:func:`merged_passengers`).

    When the buckets have outgrown ``bucket_bytes`` by four times, the merge
    deals the whole table to more buckets in a new folder. Buckets thus keep
    their size while the table grows, and the older folder stays until its
    owner removes it. A first batch without rows gives an empty table.
    """
    buckets = bucket_count(spark, target)
    current = current_state(spark, target) if buckets else None
    batch = batch.drop("_bucket")
    stored = fs.total_size(spark, f"{target}/rides-{buckets}") if buckets else 0
    new = stored >= 4 * buckets * bucket_bytes
    if new:
        if current is not None:
            batch = current.select(*batch.columns).unionByName(batch)
        buckets = max(LEAST_BUCKETS, 2 ** math.ceil(math.log2(max(1, stored / bucket_bytes))))
    batch = batch.withColumn("_bucket", key_bucket(key, buckets))
    touched = [r[0] for r in batch.select("_bucket").distinct().collect()]
    if not new:
        batch = current.where(F.col("_bucket").isin(touched)).select(*batch.columns).unionByName(batch)

    def write(rows: DataFrame, path: str) -> None:
        (rows.hint("rebalance", "_bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "static" if new else "dynamic").partitionBy("_bucket").parquet(path))

    rides_path = f"{target}/rides-{buckets}"
    winners = latest_versions(batch, key)
    write(winners, rides_path)
    if new and not touched:
        # A file without rows carries the columns, so that the table can be read.
        winners.drop("_bucket").limit(0).write.parquet(f"{rides_path}/_bucket=0")
    current = spark.read.parquet(rides_path)
    children = (current_children(current.where(F.col("_bucket").isin(touched)), key)
                .withColumn("_bucket", key_bucket("_parent_id", buckets)))
    # One empty row for each bucket, so that a bucket left without passengers is replaced too.
    marks = spark.createDataFrame([(b,) for b in touched or [0]], "_bucket int")
    write(children.unionByName(marks, allowMissingColumns=True), f"{target}/rides__passengers-{buckets}")
    return current


def merged_passengers(spark: SparkSession, target: str) -> DataFrame:
    """The stored passengers of all current versions in the table at ``target``."""
    children = f"{target}/rides__passengers-{bucket_count(spark, target)}"
    return spark.read.parquet(children).where("_list_idx IS NOT NULL").drop("_bucket")


def current_children(current: DataFrame, key: str = KEY) -> DataFrame:
    """Passenger child rows of the current versions, linked by the ride key."""
    return unnest(current.withColumn("_id", F.col(key)), "passengers")


def current_state_view(current: DataFrame) -> DataFrame:
    """The merged table as reported: key fields, parsed pickup and list length."""
    return current.select(KEY, "vendor_name", to_ts("time.pickup").alias("pickup"), "payment_status",
                          "updated_at", "batch_id",
                          list_length("passengers").cast("bigint").alias("n_passengers"))


def ride_merge_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the change feed into the current-state table keyed by ride."""
    rides = SourceTables(spark, source_dir).ride_updates
    run = new_run_dir(spark, "ride_merge_load")
    current = merge_batch(spark, f"{run}/current", rides)
    return current_state_view(current)


def ride_merge_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers of every ride's current version, as the merge keeps them in the child table."""
    target = f"{new_run_dir(spark, 'ride_merge_passengers')}/current"
    merge_batch(spark, target, SourceTables(spark, source_dir).ride_updates)
    return merged_passengers(spark, target).select(
        F.col("_parent_id").alias(KEY), "_list_idx", "name", "rating")


# ---------------------------------------------------------------------------
# Periods of a status
# ---------------------------------------------------------------------------

def status_periods(updates: DataFrame, key: str = KEY) -> DataFrame:
    """The periods in which a ride held a payment status, as a slowly changing dimension.

    Of versions made at the same time the one of the last batch counts,
    then the status that comes first, NULL last. Neighbours with the same
    status, NULL included, are one period. It lasts until the next one
    starts; the last one has no end. So periods leave no gaps and never
    overlap, and neither redeliveries nor late arrival change them.

    Versions are reduced to one for each time before the windows, in which
    Spark sorts a ride's times on disk if they don't fit in memory.
    """
    best = F.min(F.struct((-F.col("batch_id")).alias("late"), F.col("payment_status").isNull().alias("none"),
                          F.col("payment_status")))
    order = Window.partitionBy(key).orderBy("valid_from")
    moments = updates.groupBy(key, F.col("updated_at").alias("valid_from")).agg(best["payment_status"].alias("payment_status"))
    starts = moments.withColumn("first", F.lag(F.lit(False), 1, True).over(order)).withColumn(
        "same", F.col("payment_status").eqNullSafe(F.lag("payment_status").over(order)))
    return (starts.where("first OR NOT same")
            .select(key, "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "payment_status"))


def ride_status_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment status of each ride and the period it held."""
    return status_periods(SourceTables(spark, source_dir).ride_updates)


# ---------------------------------------------------------------------------
# History of versions
# ---------------------------------------------------------------------------

def append_history(spark: SparkSession, history: str, batches: DataFrame) -> None:
    """Add whole delivery batches to the history table, each row with its load time.

    A batch that is loaded again takes the place of its earlier rows, so
    a rerun doubles nothing and completes a load that was cut short.
    """
    (batches.withColumn("_loaded_at", F.localtimestamp()).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(history))


def version_history(history: DataFrame, key: str = KEY) -> DataFrame:
    """One row per distinct version with its first batch, copy count and current flag.

    The current version is found by a join on all version columns, which
    spreads the versions of one ride over the tasks.
    """
    history = history.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    version_cols = [c for c in history.columns if c not in ("batch_id", "_loaded_at")]
    versions = (history.groupBy(*version_cols)
                .agg(F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("copies"),
                     F.max("batch_id").alias("batch_id")))
    current = latest_versions(versions.select(*version_cols, "batch_id"), key).select(
        *[F.col(c).alias(f"_current_{c}") for c in version_cols], F.lit(True).alias("_is_current"))
    same = [F.col(c).eqNullSafe(F.col(f"_current_{c}")) for c in version_cols]
    return (versions.join(current, same, "left")
            .select(key, "updated_at", "payment_status", "first_batch_id", "copies",
                    F.coalesce("_is_current", F.lit(False)).alias("is_current")))


def ride_history_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each ride, with its first batch, copies and a current flag."""
    rides = SourceTables(spark, source_dir).ride_updates
    history = f"{new_run_dir(spark, 'ride_history_append')}/ride_history"
    append_history(spark, history, rides)
    return version_history(spark.read.parquet(history))


# ---------------------------------------------------------------------------
# Keyed insert and schema evolution
# ---------------------------------------------------------------------------

KEYED_COLUMNS = ("record_hash", "batch_id", "updated_at", "payment_status")


def keyed_ride_insert(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    """Insert one batch into a table keyed by ride; any key conflict refuses the whole batch."""
    rides = SourceTables(spark, source_dir).ride_updates
    batch = rides.where(F.col("batch_id") == batch_id).select(*KEYED_COLUMNS)
    path = f"{new_run_dir(spark, 'keyed_ride_insert')}/rides_keyed"
    try:
        return tables.insert_keyed(spark, batch, path, KEY)
    except tables.KeyConflict:
        return spark.read.schema(batch.schema).parquet(path)


def append_evolving(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Append a batch whose columns may be new to the table; older files stay as written."""
    batch.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose files carry different column sets; missing columns read NULL."""
    return spark.read.option("mergeSchema", "true").parquet(path)
