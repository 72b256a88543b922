"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import new_run_dir

#: White space that separates words: the space and the characters from tab to carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"

#: Rows up to which a table with a few numbers a row may be broadcast.
BROADCAST_ROWS = 1_000_000


#: Parquet settings for rows of about a megabyte: sizes are checked at every row instead of every
#: hundredth, so that neither writing nor reading holds a hundred such rows at a time.
LARGE_ROWS = {"parquet.block.size": "16000000", "parquet.block.size.row.check.min": "1",
              "parquet.page.size.row.check.min": "1"}


def saved(df: DataFrame, job: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` written to a fresh folder of the shared storage and read back.

    Later steps then read files that survive the loss of any executor,
    instead of computing their inputs again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand Python tasks at most ``rows`` rows at a time, for tables of large rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def small_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if its counted rows are few, else as it is.

    Give it only saved tables of a few numbers a row: the count then reads
    file footers, and the bound on rows is a bound on bytes. Above the
    bound Spark shuffles the join.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called so in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of the id written as text; a null id counts as empty text."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % divisor


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_dir() -> str:
    """Folder of the public tokenizer files, from the environment of this process."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("TOKENIZER_DIR must name the folder of the tokenizer files")
    return folder
