"""Folder tables: create, replace, append, lay out and maintain them.

A table is a folder of Parquet files, optionally split into Hive-style
partition folders. Changes that plain Parquet cannot make in place
(delete, rename, recluster) compute the new rows as a DataFrame, write
them to a staging folder the job owns, and then let Spark overwrite the
table (or only the affected partitions) from that staging copy. Spark's
commit protocol swaps each partition in only after all tasks finished.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import time_text, to_day
from ridelake.sinks import fs

#: Rows per output file; bounds file size when one partition is large.
MAX_RECORDS_PER_FILE = 5_000_000
#: Partitions for which a task may keep a file open at a time.
OPEN_FILES = 50


@contextmanager
def without_sorting(spark: SparkSession, open_files: int = OPEN_FILES) -> Iterator[None]:
    """Partitioned writes inside keep a file open per partition instead of sorting a task's rows first.

    A task then holds no more than the row groups being written, however
    large its partitions are. It sorts only the rows left when it meets more
    than ``open_files`` partitions.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, open_files)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               merge_schema: bool = False) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def create_table_as(df: DataFrame, path: str, replace: bool = True,
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """``CREATE [OR REPLACE] TABLE AS``: write ``df`` and return the table."""
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    writer = writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_then_append(df: DataFrame, path: str) -> DataFrame:
    """Replace the table with an empty one of ``df``'s schema, then append all rows."""
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
    df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """Store a query result once; ``refresh`` replaces it with the current result.

    Without ``refresh`` an existing table is left untouched (``mode
    ignore``), like ``CREATE MATERIALIZED VIEW IF NOT EXISTS``.
    """
    df.write.mode("overwrite" if refresh else "ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def insert_by_position(df: DataFrame, path: str) -> DataFrame:
    """Append rows matched to the table's columns by position, not by name."""
    spark = df.sparkSession
    target = spark.read.parquet(path).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"insert has {len(df.columns)} columns, table has {len(target.fields)}")
    aligned = df.select(*[F.col(src).cast(f.dataType).alias(f.name)
                          for src, f in zip(df.columns, target.fields)])
    aligned.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under a name without storing data."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _rewrite_from_staging(df: DataFrame, path: str, staging: str) -> DataFrame:
    """Write ``df`` to ``staging``, then replace the table at ``path`` with that copy.

    Needed when the new rows are computed from the table itself: Spark
    refuses to overwrite a whole table while reading it.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(staging)
    spark.read.schema(df.schema).parquet(staging).write.mode("overwrite").parquet(path)
    fs.remove_own(spark, staging)
    return spark.read.parquet(path)


def delete_where(spark: SparkSession, path: str, predicate: Column | str, staging: str) -> DataFrame:
    """Remove the rows where ``predicate`` is true; false or NULL rows stay."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    table = spark.read.parquet(path)
    keep = table.where(~F.coalesce(pred, F.lit(False)))
    return _rewrite_from_staging(keep, path, staging)


def truncate(spark: SparkSession, path: str) -> DataFrame:
    """Empty a table and keep its columns and types."""
    schema = spark.read.parquet(path).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def rename_columns(spark: SparkSession, path: str, mapping: dict[str, str], staging: str) -> DataFrame:
    """Give table columns new names, rewriting the table at the same place."""
    table = spark.read.parquet(path)
    return _rewrite_from_staging(table.withColumnsRenamed(mapping), path, staging)


def _in_order(df: DataFrame, partition_col: str, sort_by: Sequence[Column]) -> DataFrame:
    """Rows in ranges of the partition value and then ``sort_by``; a hash splits ranges of equal values."""
    order = [F.col(partition_col), *sort_by]
    return df.repartitionByRange(*order, F.xxhash64(*df.columns)).sortWithinPartitions(*order)


def write_partitioned(df: DataFrame, path: str, partition_col: str,
                      value: Column | None = None, sort_by: Sequence[Column] = (),
                      mode: str = "overwrite", read_back: bool = True) -> DataFrame | None:
    """Write ``df`` partitioned on ``partition_col`` (derived from ``value`` if given).

    The rows are rebalanced on the partition value first: adaptive
    execution then splits a hot partition value over several tasks and
    merges small ones, so no task writes a third of the table and no
    partition folder fills with tiny files. With ``sort_by`` the rows are
    put in order across files as well as inside them, which lets Parquet
    min/max statistics skip files and row groups for filters on those
    columns.
    """
    if value is not None:
        df = df.withColumn(partition_col, value)
    out = _in_order(df, partition_col, sort_by) if sort_by else df.hint("rebalance", partition_col)
    (out.write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition_col)
        .parquet(path))
    return df.sparkSession.read.parquet(path) if read_back else None


def write_day_partitioned(df: DataFrame, path: str, ts_col: str, partition_col: str,
                          read_back: bool = True) -> DataFrame | None:
    """Partition on the calendar date of a timestamp column."""
    return write_partitioned(df, path, partition_col, to_day(ts_col), read_back=read_back)


#: Characters of ``YYYY-MM-DD HH`` that name a time's partition, by grain.
TIME_GRAINS = {"hour": 13, "day": 10, "month": 7, "year": 4}


def write_time_grains(df: DataFrame, path: str, ts_col: str, limit: int = 4000,
                      grains: Sequence[str] = tuple(TIME_GRAINS)) -> DataFrame:
    """Write ``df`` once for each grain, partitioned by that part of ``ts_col``, under ``path/<grain>``.

    Partitions are counted first, in one pass for all grains. A grain with
    more than ``limit`` is refused and nothing is written for it: very many
    small partitions make a table slow to list and to read. Returns a row
    for each grain: ``partitions``, ``largest_partition_rows`` and the
    ``status`` ``written`` or ``refused``.
    """
    finest = max(TIME_GRAINS[g] for g in grains)
    counts = df.groupBy(F.substring(time_text(ts_col), 1, finest).alias("time")).agg(F.count(F.lit(1)).alias("rows"))
    by_grain = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.substring("time", 1, TIME_GRAINS[g]).alias("part"))
                                   for g in grains])).alias("x")
    status = F.when(F.col("partitions") > limit, "refused").otherwise("written")
    report = (counts.select(by_grain, "rows").groupBy("x.grain", "x.part").agg(F.sum("rows").alias("rows"))
              .groupBy("grain").agg(F.count(F.lit(1)).alias("partitions"), F.max("rows").alias("largest_partition_rows"))
              .withColumn("status", status)).collect()
    for row in report:
        if row["status"] == "written":
            part = F.substring(time_text(ts_col), 1, TIME_GRAINS[row["grain"]])
            write_partitioned(df, f"{path}/{row['grain']}", f"{ts_col}_{row['grain']}", part, read_back=False)
    return df.sparkSession.createDataFrame(
        report, "grain string, partitions bigint, largest_partition_rows bigint, status string")


def write_clustered(df: DataFrame, path: str, ts_col: str, partition_col: str,
                    cluster_by: Sequence[str], read_back: bool = True) -> DataFrame | None:
    """Partition on the date of ``ts_col`` and sort each file by ``cluster_by``, NULL first."""
    return write_partitioned(df, path, partition_col, to_day(ts_col),
                             sort_by=[F.col(c).asc_nulls_first() for c in cluster_by],
                             read_back=read_back)


def range_bucket(value: Column, start: int, end: int, step: int) -> Column:
    """Start of the integer range holding ``value``; NULL outside ``[start, end)``."""
    inside = (value >= start) & (value < end)
    return F.when(inside, F.lit(start) + F.lit(step) * F.floor((value - start) / step)).cast("bigint")


def write_range_partitioned(df: DataFrame, path: str, col: str, start: int, end: int,
                            step: int, partition_col: str = "bucket_start") -> DataFrame:
    """Partition on integer ranges of ``col``; values outside go to the NULL partition."""
    return write_partitioned(df, path, partition_col, range_bucket(F.col(col), start, end, step))


def write_ingestion_partitioned(df: DataFrame, path: str, loaded_at: str,
                                partition_col: str = "load_date") -> DataFrame:
    """Append a load under the partition of its load day, not of any data column."""
    day = F.to_date(F.lit(loaded_at).cast("timestamp_ntz"))
    return write_partitioned(df, path, partition_col, day, mode="append")


def recluster(spark: SparkSession, path: str, partition_col: str, cluster_by: Sequence[str],
              partitions: Sequence | None = None) -> DataFrame:
    """Restore sort order inside chosen partitions after unsorted appends.

    The chosen partitions are read, sorted and swapped in with a dynamic
    partition overwrite: Spark writes them to its own staging folder and
    replaces exactly those partitions once every task has finished, so
    the rows never change and every other partition stays untouched.
    """
    table = spark.read.parquet(path)
    chosen = table if partitions is None else table.where(F.col(partition_col).isin(list(partitions)))
    sort = [F.col(c).asc_nulls_first() for c in cluster_by]
    (_in_order(chosen, partition_col, sort)
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(partition_col).parquet(path))
    return spark.read.parquet(path)


def partition_folders(spark: SparkSession, path: str, partition_col: str,
                      keep=lambda value: True) -> list[str]:
    """Folders of the partitions of a table whose value (as text) passes ``keep``.

    One listing of the table folder; the NULL partition is never kept.
    """
    prefix = f"{partition_col}="
    out = []
    for folder, name in fs.list_dirs(spark, path):
        if name.startswith(prefix):
            value = name[len(prefix):]
            if value != "__HIVE_DEFAULT_PARTITION__" and keep(value):
                out.append(folder)
    return out


def read_date_range(spark: SparkSession, path: str, partition_col: str, ts_col: str,
                    lo: str, hi: str) -> DataFrame:
    """Rows whose date of ``ts_col`` lies in ``[lo, hi]``, reading only those partitions.

    Only the partition folders whose date lies in the range are listed and
    opened, so a short range over years of daily partitions touches a few
    folders. The filter on the partition column stays in the plan, and the
    same range on the timestamp is pushed into the Parquet reader.
    """
    lo_d, hi_d = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    folders = partition_folders(spark, path, partition_col, lambda v: lo <= v[:10] <= hi)
    reader = spark.read.option("basePath", path)
    table = reader.parquet(*folders) if folders else spark.read.parquet(path)
    return table.where(F.col(partition_col).cast("date").between(lo_d, hi_d)
                       & to_day(ts_col).between(lo_d, hi_d))


def insert_keyed(spark: SparkSession, batch: DataFrame, path: str, key: str) -> DataFrame:
    """Insert a batch under a primary key, refusing the whole batch on any conflict.

    The table is created empty when missing. A key that repeats inside the
    batch or already exists in the table raises :class:`KeyConflict` and
    nothing is written.
    """
    if not fs.table_exists(spark, path):
        spark.createDataFrame([], batch.schema).write.mode("overwrite").parquet(path)
    table = spark.read.schema(batch.schema).parquet(path)
    repeated = batch.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise KeyConflict(f"{key} repeats inside the batch")
    existing = batch.join(table.select(key), key, "left_semi").limit(1).count()
    if existing:
        raise KeyConflict(f"{key} already present in the table")
    batch.write.mode("append").parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


class KeyConflict(RuntimeError):
    """A keyed insert found a repeated or existing primary key."""


def partition_stats(table: DataFrame, partition_col: str) -> DataFrame:
    """Rows per partition, largest first, then by partition value."""
    return (table.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"))
                 .orderBy(F.col("rows").desc(), F.col(partition_col).asc()))


def _logical_width(dtype: T.DataType, c: Column) -> Column:
    """Logical bytes of one non-null value of a column."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.octet_length(c)
    widths = {T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
              T.IntegerType: 4, T.FloatType: 4, T.DateType: 4, T.ShortType: 2,
              T.ByteType: 1, T.BooleanType: 1}
    for cls, width in widths.items():
        if isinstance(dtype, cls):
            return F.when(c.isNotNull(), F.lit(width))
    if isinstance(dtype, T.DecimalType):
        return F.when(c.isNotNull(), F.lit(16))
    raise TypeError(f"no logical width for {dtype}")


def column_bytes(df: DataFrame, columns: Sequence[str], predicate: Column | None = None) -> DataFrame:
    """Logical bytes a query would read per column: one aggregate pass, then one row per column."""
    if predicate is not None:
        df = df.where(predicate)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(name)
        aggs.append(F.count(c).alias(f"_n{i}"))
        aggs.append(F.coalesce(F.sum(_logical_width(types[name], c).cast("bigint")), F.lit(0))
                     .cast("bigint").alias(f"_b{i}"))
    stack = ", ".join(f"'{name}', _n{i}, _b{i}" for i, name in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {stack}) AS (column_name, non_null, logical_bytes)")


def file_stats(df_with_files: DataFrame, group_col: str) -> DataFrame:
    """Rows and stored bytes per value of ``group_col`` of a file-backed table.

    Uses the scan's hidden ``_metadata`` column: each data file's size is
    counted once per group value it holds.
    """
    per_file = (df_with_files
                .select(F.col(group_col), F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_size").alias("_size"))
                .groupBy(group_col, "_file", "_size").agg(F.count(F.lit(1)).alias("_rows")))
    return per_file.groupBy(group_col).agg(F.sum("_rows").alias("rows"),
                                           F.sum("_size").alias("bytes"))
