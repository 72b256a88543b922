"""Bounded file-stream ingestion into a table.

Files landing in a folder are read as a file stream, a bounded number
per micro-batch, and appended to a Parquet table by the file sink. The
checkpoint records which files were read and the sink's log records
which micro-batches committed, so stopping and restarting, or running
again with no new files, never loads a file twice. ``availableNow``
processes everything that has landed and then stops, which makes the
stream a resumable batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ingest_files(spark: SparkSession, landing: str, schema: T.StructType, target: str,
                 checkpoint: str, max_files_per_trigger: int = 1, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Append every file landed so far to ``target`` exactly once; return the table."""
    stream = (spark.readStream.format(fmt).schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .options(**(options or {})).load(landing))
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(target))
    query.awaitTermination()
    return spark.read.schema(schema).parquet(target)
