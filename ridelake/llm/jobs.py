"""The training-data operators applied to the tables of a data set.

Every job takes a session and the folder of a data set, works on the whole
table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.clustering import cluster_embeddings
from ridelake.llm.common import id_remainder, tokenizer_dir
from ridelake.llm.embeddings import embedding_duplicates
from ridelake.llm.exact import exact_duplicates
from ridelake.llm.extraction import extract_main_text
from ridelake.llm.filteraudit import audit_document_filters
from ridelake.llm.language import identify_language, language_prototypes
from ridelake.llm.lines import remove_repeated_lines
from ridelake.llm.minhash import near_duplicates
from ridelake.llm.packing import pack_documents
from ridelake.llm.passages import repeated_passages
from ridelake.llm.scoring import score_documents
from ridelake.llm.mixing import mix_sources
from ridelake.llm.tokencounts import token_counts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside, and the one that stays of each."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three or more lines that an earlier document holds."""
    return remove_repeated_lines(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    prototypes = language_prototypes(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        identify_language(F.col("text"), prototypes).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mix_sources(_table(spark, folder, "documents")).drop("text_hash")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 percent alike."""
    return near_duplicates(_table(spark, folder, "documents"), words=4).drop("text_hash")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of the same label with a cosine of at least 0.98."""
    return embedding_duplicates(_table(spark, folder, "embeddings"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    return score_documents(docs.withColumn("held_out", id_remainder(F.col("doc_id"), 5) == 1))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of token sequences, neighbours by content together."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_dir())


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur again anywhere."""
    return repeated_passages(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a window of 1024."""
    return token_counts(_table(spark, folder, "documents"), f"{tokenizer_dir()}/byte_bpe_50k.json")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among eight, with distances and inertia."""
    return cluster_embeddings(_table(spark, folder, "embeddings"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove by language in every order of them."""
    return audit_document_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
