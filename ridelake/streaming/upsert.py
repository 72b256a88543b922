"""Streaming upsert of ride changes into the current-state table.

Each micro-batch of change rows is merged into the table with the
latest-version rule of :mod:`ridelake.plans.rides`. The rule is order
independent and idempotent, so a micro-batch that is replayed after a
failure (the at-least-once case of ``foreachBatch``) changes nothing,
and a restart from the checkpoint converges to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelake.plans.rides import current_state, merge_batch


def upsert_stream(spark: SparkSession, landing: str, schema: T.StructType, target: str,
                  checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Merge every change file landed so far into ``target``; return the current rows."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, target, batch)

    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_state(spark, target)
