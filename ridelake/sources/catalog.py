"""Landed files and folder tables under lasting names in Spark's catalog.

Later jobs read them by their qualified names, in SQL too, without knowing
where or in which format the data lie. Declaring a name again in a new
session is harmless, so jobs work with a catalog that lasts and with one
that doesn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.sinks import fs

#: How trip CSV files are written: a header, and quotes doubled inside quoted values.
CSV_FILES = {"header": "true", "escape": '"'}


def quoted(name: str) -> str:
    """A possibly qualified table name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}")


def declare_table(spark: SparkSession, name: str, location: str, schema: T.StructType, fmt: str = "parquet",
                  partition_by: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Name the data at ``location`` as an external table unless the name exists; dropping it keeps the data.

    ``location`` is a folder or a pattern; ``{a,b}`` in a pattern takes
    several patterns as one table. The folder may still be empty.
    """
    given = ", ".join(f"{_text(k)} {_text(v)}" for k, v in (options or {}).items())
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns}) USING {fmt} "
              + (f"OPTIONS ({given}) " if given else "")
              + (f"PARTITIONED BY ({quoted(partition_by)}) " if partition_by else "")
              + f"LOCATION {_text(location)}")
    return refreshed(spark, name, bool(partition_by) and fs.path_exists(spark, location))


def refreshed(spark: SparkSession, name: str, partitioned: bool = False) -> DataFrame:
    """The table as its files are now, with files and partitions that came since it was last read."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def landed_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``filename, size, changed_at`` of the files that a pattern matches, without reading them."""
    return (spark.read.format("binaryFile").load(pattern)
            .select(F.element_at(F.split("path", "/"), -1).alias("filename"), F.col("length").alias("size"),
                    F.unix_micros("modificationTime").alias("changed_at")))
