"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before kept, and the folder of the data set, and returns
documents with the same columns; the last one returns the pieces of packed
sequences. Every step's result is written as Parquet and read again, so a
lost executor costs at most the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import WHITE_SPACE, saved, small_side, tokenizer_dir, unused
from ridelake.llm.language import UNKNOWN, identify_language, language_prototypes
from ridelake.llm.lines import remove_repeated_lines
from ridelake.llm.minhash import near_duplicates
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import pack_documents


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its number of characters."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))


def _decided(docs: DataFrame, decisions: DataFrame, number: str) -> tuple[DataFrame, str]:
    """``docs`` with the ``number`` that ``decisions`` has for their ``doc_id`` and ``text_hash``, and its column's name."""
    own_id, own_hash, name = (unused(docs, c) for c in ("own_id", "own_hash", number))
    table = small_side(decisions.select(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash), F.col(number).alias(name)))
    return docs.join(table, docs["doc_id"].eqNullSafe(table[own_id])
                     & (F.xxhash64(docs["text"]) == table[own_hash])).drop(own_id, own_hash), name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those without letters or without likeness to any language.

    A missing language label is filled with the one found. If no document
    has a label there is nothing to compare with, and only those without
    letters go.
    """
    prototypes = language_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = unused(docs, "found")
    return (docs.withColumn(found, identify_language(F.col("text"), prototypes))
            .where((F.col(f"{found}.lang_pred") != UNKNOWN) & (F.col(f"{found}.score") > 0))
            .withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).select(docs.columns))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of lines that an earlier document holds, and documents that have nothing else."""
    left = remove_repeated_lines(docs).where(
        (F.col("n_removed") == 0) | F.col("text").rlike(f"[^{WHITE_SPACE}]"))
    return _with_text(left, F.col("text")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat it."""
    kept = saved(near_duplicates(docs).where("kept").groupBy("doc_id", "text_hash")
                 .agg(F.count(F.lit(1)).alias("rows")), "pipeline-kept")
    rows, copies = _decided(docs, kept, "rows")
    return (rows.where(F.col(copies) == 1).drop(copies)
            .union(rows.where(F.col(copies) > 1).drop(copies).dropDuplicates(["doc_id", "text"])))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights in the mix.

    Documents stay whole: one of which the mix takes a part counts once
    more if that is half of it or more, and not at all otherwise.
    """
    taken = mix_sources(docs).select("doc_id", "text_hash", F.expr("CAST(coalesce(try_divide(taken, size), 0) + 0.5 AS INT)").alias("copies"))
    rows, copies = _decided(docs, saved(taken.where("copies > 0"), "pipeline-mix"), "copies")
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in token sequences, neighbours by content together."""
    return pack_documents(docs, tokenizer_dir())


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each_group),
    ("mix", weighted_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
