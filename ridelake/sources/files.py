"""File sources: CSV and Parquet reads, external tables, the zone seed,
source-file tagging and the monthly file manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text layout of zone-less times inside trip CSV files.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None,
             header: bool = True, null_values: str = "") -> DataFrame:
    """Read plain or gzip CSV files (the extension picks the codec).

    With a declared ``schema`` the values are parsed to its types;
    zone-less timestamps use ``YYYY-MM-DD HH:MM:SS``. A gzip file cannot
    be split, so each file is read by one task: land many monthly files
    rather than one large one.
    """
    reader = (spark.read.option("header", header).option("nullValue", null_values)
              .option("timestampNTZFormat", CSV_TIME_FORMAT).option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def external_table(spark: SparkSession, name: str, globs: Sequence[str], fmt: str = "parquet",
                   schema: T.StructType | None = None, **options) -> DataFrame:
    """Name files matched by ``globs`` as a table without copying them (a temp view)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(list(globs))
    df.createOrReplaceTempView(name)
    return spark.table(name)


def read_source(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Scan a catalog table, qualified by ``database`` when given."""
    return spark.table(f"{database}.{table}" if database else table)


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """Read a small lookup CSV as text, then cast the named columns.

    Values such as ``NA`` and ``N/A`` stay text; only empty fields are NULL.
    """
    seed = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return seed.withColumns({c: F.col(c).cast(t) for c, t in (column_types or {}).items()})


def with_source_file(df: DataFrame, column: str = "filename") -> DataFrame:
    """Tag each row of a file-backed DataFrame with the name of its file."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def month_manifest(spark: SparkSession, services: Sequence[str], start: str, end: str) -> DataFrame:
    """Every service and month of ``[start, end]`` with its file stem.

    ``service, month (first day), file_stem`` where the stem is
    ``{service}_tripdata_{yyyy}-{MM}``.
    """
    svc = F.array(*[F.lit(s) for s in services])
    months = F.sequence(F.lit(start).cast("date"), F.trunc(F.lit(end).cast("date"), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    return (spark.range(1)
            .select(F.explode(svc).alias("service"))
            .select("service", F.explode(months).alias("month"))
            .withColumn("file_stem", F.format_string("%s_tripdata_%04d-%02d", F.col("service"),
                                                     F.year("month"), F.month("month"))))
