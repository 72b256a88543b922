"""Loads from a paginated trip API whose responses are landed as a page table.

``api_trip_pages`` holds one row per page fetched (``page``, ``body``),
the body being the JSON array the API returned. Reading follows the
API's rule: pages are requested from 1 upward and reading stops before
the first page that is missing or empty. Records are then normalized
(snake-case names, inferred types, load and row ids) and loaded by full
replacement, by append with a per-load guard, or incrementally behind a
cursor kept in a state table at the destination.

Every load writes its data first and its state row last; readers only
see loads that have a state row, so a load that stopped between the two
is invisible and a rerun replaces its partial data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import ntz_literal
from ridelake.operators.nested import (json_array_records, json_field, json_number,
                                       normalize_json_records, split_mixed_types)
from ridelake.operators.relational import dedupe
from ridelake.session import new_run_dir
from ridelake.sinks import fs
from ridelake.sinks.evolving import VERSION, fitted, merged_schema, read_loads, write_load
from ridelake.sources.tables import SourceTables

#: Types the normalized records must get whatever the inference sees.
RECORD_TYPE_HINTS = {"passenger_count": "bigint", "tip_amt": "double"}

#: Cursor of the incremental load and its first value.
CURSOR_COLUMN = "trip_dropoff_date_time"
INITIAL_CURSOR = "2009-06-15 00:00:00"


def pages_until_empty(pages: DataFrame) -> DataFrame:
    """The pages a client reads: 1, 2, ... up to before the first missing or empty page.

    Only the stop page number, a single value, comes back to the driver.
    """
    served = pages.where((F.col("page") >= 1) & (F.json_array_length("body") > 0))
    candidates = (served.select((F.col("page") + 1).alias("c"))
                  .unionByName(pages.sparkSession.range(1).select(F.lit(1).cast("bigint").alias("c"))))
    stop = (candidates.join(served, candidates["c"] == served["page"], "left_anti")
            .agg(F.min("c")).collect()[0][0])
    return served.where(F.col("page") < F.lit(stop))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record served: ``page``, ``record_index`` and the ``record`` variant."""
    return json_array_records(pages_until_empty(pages), "body", keep=["page"])


def api_pages_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records served by the paginated API, with a few fields as text and numbers."""
    return record_fields(page_records(SourceTables(spark, source_dir).api_pages))


def record_fields(recs: DataFrame) -> DataFrame:
    """``page``, ``record_index`` and a few fields of variant records as text and numbers."""
    return recs.select("page", "record_index",
                       json_field("record", "vendor_name", "string").alias("vendor_name"),
                       json_field("record", "Trip_Pickup_DateTime", "string").alias("Trip_Pickup_DateTime"),
                       json_field("record", "Trip_Dropoff_DateTime", "string").alias("Trip_Dropoff_DateTime"),
                       json_number("record", "Fare_Amt").alias("Fare_Amt"),
                       json_number("record", "Total_Amt").alias("Total_Amt"))


def api_mixed_type_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tip field, number or text depending on the record, as a number and a text column."""
    recs = page_records(SourceTables(spark, source_dir).api_pages)
    return recs.select("page", "record_index", *split_mixed_types("Tip_Amt"))


def append_deliveries(spark: SparkSession, deliveries: Sequence[tuple[str, DataFrame]], dest: str,
                      state: str) -> DataFrame:
    """Append deliveries of variant records, given with their load ids, and return the whole table.

    Each delivery's types come from its own records, so they may differ; a
    field with numbers and text is kept as two columns. ``record`` holds the
    record, ``page`` and ``record_index`` its place in the delivery.
    """
    for load_id, records in deliveries:
        if not is_loaded(spark, state, load_id):
            rows = normalize_json_records(records, load_id, ["page", "record_index"],
                                          hints=RECORD_TYPE_HINTS, split_mixed=True)
            load_append(rows, dest, state, load_id)
    return committed(spark, dest, state, "_load_id")


def normalized_records(spark: SparkSession, pages: DataFrame, load_id: str) -> DataFrame:
    """Normalized API records of one load (see :func:`normalize_json_records`)."""
    return normalize_json_records(page_records(pages), load_id, ["page", "record_index"],
                                  hints=RECORD_TYPE_HINTS)


def api_records_normalize(spark: SparkSession, source_dir: str, load_id: str = "load_1") -> DataFrame:
    """Normalized API records: snake-case names, inferred types, load and row ids."""
    return normalized_records(spark, SourceTables(spark, source_dir).api_pages, load_id)


# ---------------------------------------------------------------------------
# Replace and append loads
# ---------------------------------------------------------------------------

def load_replace(df: DataFrame, dest: str) -> DataFrame:
    """Replace the destination table with this load."""
    df.write.mode("overwrite").parquet(dest)
    return df.sparkSession.read.parquet(dest)


_LOADS = "_load_id string, rows bigint, _version int"


def is_loaded(spark: SparkSession, state: str, load_id: str) -> bool:
    """Whether a load id is recorded, which spares reading its source again."""
    return fs.table_exists(spark, state) and not (
        spark.read.schema(_LOADS).parquet(state).where(F.col("_load_id") == load_id).isEmpty())


def load_append(df: DataFrame, dest: str, state: str, load_id: str) -> bool:
    """Append one load unless its load id is already recorded; True when it loaded.

    The data goes to a partition of its own (a rerun after a stop replaces
    it), then the load id is recorded. The destination keeps one schema
    that widens when a load needs it (see :mod:`ridelake.sinks.evolving`).
    """
    spark = df.sparkSession
    if is_loaded(spark, state, load_id):
        return False
    version = write_load(df, dest, "_load_id", load_id)
    done = spark.createDataFrame([(load_id, version)], "_load_id string, _version int")
    rows = read_loads(spark, dest, done, "_load_id").count()
    spark.createDataFrame([(load_id, rows, version)], _LOADS).write.mode("append").parquet(state)
    return True


def committed(spark: SparkSession, dest: str, state: str, key: str,
              state_key: str | None = None) -> DataFrame:
    """Destination rows of loads that recorded their state row, in the destination's schema."""
    done = spark.read.parquet(state).select(F.col(state_key or key).alias(key), VERSION)
    return read_loads(spark, dest, done, key)


def api_replace_load(spark: SparkSession, source_dir: str,
                     load_ids: Sequence[str] = ("load_1", "load_2")) -> DataFrame:
    """Load the records twice by full replacement; only the last load remains."""
    pages = SourceTables(spark, source_dir).api_pages
    dest = f"{new_run_dir(spark, 'api_replace_load')}/trips"
    table = None
    for load_id in load_ids:
        table = load_replace(normalized_records(spark, pages, load_id), dest)
    return table.select("trip_pickup_date_time", "trip_dropoff_date_time", "vendor_name",
                        "fare_amt", "total_amt", "_load_id")


def api_append_load(spark: SparkSession, source_dir: str,
                    load_ids: Sequence[str] = ("load_1", "load_2", "load_1")) -> DataFrame:
    """Append each new load; a repeated load id adds nothing. Rows per load id."""
    pages = SourceTables(spark, source_dir).api_pages
    run = new_run_dir(spark, "api_append_load")
    dest, state = f"{run}/trips", f"{run}/_loads"
    for load_id in load_ids:
        if not is_loaded(spark, state, load_id):
            load_append(normalized_records(spark, pages, load_id), dest, state, load_id)
    return (committed(spark, dest, state, "_load_id")
            .groupBy(F.col("_load_id").cast("string").alias("_load_id"))
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# Incremental load behind a cursor
# ---------------------------------------------------------------------------

STATE_SCHEMA = T.StructType([T.StructField("run", T.IntegerType()),
                             T.StructField("cursor", T.TimestampNTZType()),
                             T.StructField("rows_loaded", T.LongType()),
                             T.StructField(VERSION, T.IntegerType())])


def stored_cursor(spark: SparkSession, state: str, initial: str):
    if fs.table_exists(spark, state):
        last = spark.read.schema(STATE_SCHEMA).parquet(state).agg(F.max("cursor")).collect()[0][0]
        if last is not None:
            return last
    return spark.range(1).select(F.lit(initial).cast("timestamp_ntz")).collect()[0][0]


def load_incremental(df: DataFrame, dest: str, state: str, cursor: str, initial: str,
                     run: int) -> int:
    """Load rows whose cursor is at or after the stored cursor; return rows loaded.

    Rows with a NULL cursor are skipped. Rows equal in every source field
    (all columns not starting with ``_``) to a row already loaded are
    skipped: such a row can only sit exactly at the stored cursor, so the
    anti join reads just that boundary slice of the destination. Repeats
    inside the batch keep one row. The data goes to the run's partition,
    then the state row records the new cursor and the count.
    """
    spark = df.sparkSession
    last = stored_cursor(spark, state, initial)
    source_cols = [c for c in df.columns if not c.startswith("_")]
    batch = df.where(F.col(cursor) >= ntz_literal(last))
    batch = dedupe(batch, source_cols, [F.col("_id").asc()])
    if fs.table_exists(spark, state):
        boundary = committed(spark, dest, state, "_run", "run").where(F.col(cursor) == ntz_literal(last))
        # Both sides in one schema, so that a value equals itself after its column was widened.
        both = merged_schema(boundary.drop("_run").schema, batch.schema)
        batch, boundary = fitted(batch, both), fitted(boundary, both)
        fields = [c for c in both.names if not c.startswith("_")]
        boundary = boundary.select(*[F.col(c).alias(f"_b_{c}") for c in fields])
        cond = reduce(lambda a, b: a & b, [batch[c].eqNullSafe(boundary[f"_b_{c}"]) for c in fields])
        batch = batch.join(boundary, cond, "left_anti")
    version = write_load(batch, dest, "_run", run)
    written = read_loads(spark, dest, spark.createDataFrame([(run, version)], "_run int, _version int"), "_run")
    rows, newest = written.agg(F.count(F.lit(1)), F.max(cursor)).collect()[0]
    new_cursor = max(last, newest) if newest is not None else last
    spark.createDataFrame([(run, new_cursor, int(rows), version)], STATE_SCHEMA).write.mode("append").parquet(state)
    return int(rows)


def run_incremental_api_load(spark: SparkSession, source_dir: str, runs: int = 2,
                             job: str = "api_incremental_load") -> tuple[str, str]:
    """Run the cursor load ``runs`` times on the same input; return (destination, state)."""
    pages = SourceTables(spark, source_dir).api_pages
    folder = new_run_dir(spark, job)
    dest, state = f"{folder}/trips", f"{folder}/_state"
    for run in range(1, runs + 1):
        load_incremental(normalized_records(spark, pages, f"load_{run}"), dest, state,
                         CURSOR_COLUMN, INITIAL_CURSOR, run)
    return dest, state


def api_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The destination after two cursor loads of the same records."""
    dest, state = run_incremental_api_load(spark, source_dir)
    return committed(spark, dest, state, "_run", "run").select(
        "trip_pickup_date_time", "trip_dropoff_date_time", "vendor_name", "fare_amt",
        "total_amt", "trip_distance")


def api_load_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state table of the cursor load: cursor and rows loaded per run."""
    _, state = run_incremental_api_load(spark, source_dir, job="api_load_state")
    return spark.read.schema(STATE_SCHEMA).parquet(state).drop(VERSION)


def earliest_loaded_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest dropoff time among the incrementally loaded records."""
    dest, state = run_incremental_api_load(spark, source_dir, job="earliest_loaded_dropoff")
    return committed(spark, dest, state, "_run", "run").agg(F.min(CURSOR_COLUMN).alias("earliest"))
