"""Tables whose column types may change from load to load.

A table keeps one schema that fits everything loaded so far. A load that
needs more (a new column, decimals where only whole numbers were, text
where only numbers were) widens it; the rows already there are neither
rewritten nor changed. Each version of the schema has its own folder of
Parquet files, and a read brings all of them to the newest version.

How two types of a column become one:

- whole numbers and decimal numbers: a decimal number,
- timestamps, booleans or anything else with text: text,
- numbers with text: the column stays a number and the text goes to a
  second column, ``<name>_text``, so that sums keep working and no value
  is lost. It doesn't matter which of the two came first.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import time_text
from ridelake.sinks import fs

VERSION = "_version"
_VERSIONS = "version int, schema string"


def text_column(name: str) -> str:
    """Where the text of a column goes that otherwise holds numbers."""
    return f"{name}_text"


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.IntegralType) and isinstance(b, T.IntegralType):
        return T.LongType()
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    return T.StringType()


def merged_schema(old: T.StructType, new: T.StructType) -> T.StructType:
    """The least schema that fits rows of both, columns of ``old`` first."""
    types = {f.name: f.dataType for f in old.fields}
    for f in new.fields:
        have = types.get(f.name, f.dataType)
        number = next((t for t in (have, f.dataType) if isinstance(t, T.NumericType)), None)
        if number is not None and T.StringType() in (have, f.dataType):
            types[f.name] = number
            types.setdefault(text_column(f.name), T.StringType())
        else:
            types[f.name] = _wider(have, f.dataType)
    return T.StructType([T.StructField(name, dtype) for name, dtype in types.items()])


def fitted(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of an older or narrower schema as rows of ``schema``, which has to fit them."""
    have = {f.name: f.dataType for f in df.schema.fields}

    def column(f: T.StructField) -> Column:
        found = F.col(f"`{f.name}`") if f.name in have else F.lit(None)
        if isinstance(f.dataType, T.NumericType) and have.get(f.name) == T.StringType():
            found = F.lit(None)
        elif f.dataType == T.StringType() and isinstance(have.get(f.name), (T.TimestampNTZType, T.TimestampType)):
            found = time_text(found)
        number = f.name.removesuffix(text_column(""))
        if number != f.name and number in schema.names and have.get(number) == T.StringType() \
                and isinstance(schema[number].dataType, T.NumericType):
            found = F.coalesce(found, F.col(f"`{number}`"))
        return found.cast(f.dataType).alias(f.name)
    return df.select(*map(column, schema.fields))


def _schemas(spark: SparkSession, path: str) -> dict[int, T.StructType]:
    folder = f"{path}/_schemas"
    if not fs.table_exists(spark, folder):
        return {}
    rows = spark.read.schema(_VERSIONS).parquet(folder).orderBy("version").collect()
    return {r["version"]: T.StructType.fromJson(json.loads(r["schema"])) for r in rows}


def write_load(df: DataFrame, path: str, partition: str, value: str | int) -> int:
    """Write a load to its own partition, widening the table if needed; return the version written.

    Loading the same partition again replaces it within a version. The
    caller records which version of a load counts (see :func:`read_loads`).
    """
    spark, known = df.sparkSession, _schemas(df.sparkSession, path)
    version, current = max(known.items(), default=(0, T.StructType()))
    df = df.drop(partition)
    schema = merged_schema(current, df.schema)
    if schema != current:
        version += 1
        spark.createDataFrame([(version, schema.json())], _VERSIONS).write.mode("append").parquet(f"{path}/_schemas")
    folder = f"{path}/{VERSION}={version}/{partition}={value}"
    fitted(df, schema).write.mode("overwrite").parquet(folder)
    return version


def read_loads(spark: SparkSession, path: str, loads: DataFrame, partition: str) -> DataFrame:
    """All rows of the loads listed in ``loads`` (columns ``partition`` and ``_version``) in the newest schema."""
    known = _schemas(spark, path)
    newest = known[max(known)]
    chosen = loads.select(partition, VERSION).distinct()
    dtype = chosen.schema[partition].dataType
    parts = []
    for version in sorted({r[0] for r in chosen.select(VERSION).distinct().collect()}):
        schema = T.StructType([*known[version].fields, T.StructField(partition, dtype)])
        rows = spark.read.schema(schema).parquet(f"{path}/{VERSION}={version}")
        wanted = F.broadcast(chosen.where(F.col(VERSION) == version).select(partition))
        parts.append(fitted(rows.join(wanted, partition, "left_semi"), T.StructType([*newest.fields, schema[partition]])))
    if not parts:
        return spark.createDataFrame([], T.StructType([*newest.fields, T.StructField(partition, dtype)]))
    return reduce(DataFrame.unionByName, parts)
