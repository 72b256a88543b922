"""How document filters interact: what each removes in every order of them.

Spark reduces the documents to counts by part and failure mask, at most one
row for each set of failed filters. A decision diagram of these counts then
gives the steps of every order, part by part (see :mod:`diagrams`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import WHITE_SPACE, saved, small_side
from ridelake.llm.diagrams import Diagram, adjacent_swaps

#: The filters of :func:`document_failures` by letter: too few words, too many repeated words,
#: too many capitals, symbols of markup or code, a copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, text_hash, mask`` of every document for the filters that a text alone decides."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "").alias("words"))
    capitals = F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))
    fails = (F.size("words") < 100,
             100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
             100 * capitals.cast("long") > 10 * F.char_length("text").cast("long"),
             F.col("text").rlike("[#$%&*|]"))
    return words.select("doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_hash"),
                        sum(F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)).alias("mask"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents by part and set of failed filters.

    All documents first count as copies. The one of smallest id of each
    text is then moved to the others, which needs one row a text and task
    however often a text occurs.
    """
    marks = (labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)").groupBy("doc_id")
             .agg(F.max(F.expr("IF(quality = 1, 1, 0)")).alias("good"), F.max(F.expr("IF(toxic = 1, 1, 0)")).alias("toxic")))
    marks = small_side(saved(marks, "filter-labels"))
    rows = saved(document_failures(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    same = ["part", "mask", "good", "toxic"]
    first = (rows.groupBy("text_hash").agg(F.min(F.struct("doc_id", *same)).alias("first"))
             .groupBy(*[F.col(f"first.{c}").alias(c) for c in same]).agg(F.count(F.lit(1)).alias("n")))
    moved = first.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", "n"), F.struct((F.col("mask") + COPY).alias("mask"), (-F.col("n")).alias("n")))).alias("x"))
    return (rows.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).withColumn("mask", F.col("mask") + COPY)
            .unionByName(moved.select("part", "x.mask", "good", "toxic", "x.n"))
            .groupBy("part", "mask").agg(F.sum("n").alias("documents"), F.sum(F.expr("n * good")).alias("good"),
                                         F.sum(F.expr("n * toxic")).alias("toxic")))


def _every_order(filters: str):
    def run(counts: pd.DataFrame) -> pd.DataFrame:
        rows = counts[["mask", "documents", "good", "toxic"]].astype(int).itertuples(index=False)
        weights = {mask: tuple(weight) for mask, *weight in rows}
        fails = [sum(w[0] for mask, w in weights.items() if mask >> i & 1) for i in range(len(filters))]
        alone = [weights.get(1 << i, (0,))[0] for i in range(len(filters))]
        diagram, out, in_all = Diagram(weights, len(filters)), [], [0] * len(filters)
        for place in [None, *adjacent_swaps(len(filters))]:
            if place is not None:
                diagram.swap(place)
            order = "".join(filters[i] for i in diagram.order)
            for step, (i, kept, removed) in enumerate(diagram.steps(), 1):
                in_all[i] += removed[0]
                out.append((counts["part"].iloc[0], order, step, kept[0], removed[0], fails[i] - removed[0],
                            alone[i], removed[1], removed[2], i))
        return pd.DataFrame([(*row, in_all[i]) for *row, i in out], columns=[c.split()[0] for c in _STEPS.split(", ")])
    return run


def filter_orders(counts: DataFrame, filters: str) -> DataFrame:
    """The steps of every order of ``filters`` for each part of ``counts`` (see :func:`failure_counts`).

    The number of orders grows with the factorial of the number of
    filters: give it seven at most.
    """
    return counts.groupBy("part").applyInPandas(_every_order(filters), _STEPS)


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five document filters remove in each of their 120 orders, by language.

    A document fails A with fewer than 100 words, B if fewer than 80% of
    its words differ, C if more than 10% of its characters are ``A`` to
    ``Z``, D if it holds one of ``#$%&*|``, and E if a document of smaller
    id has the same text. ``labels`` tells which documents are good or
    toxic; of a document's repeated labels any counts.

    A null text counts as empty and a null language as the part ``''``. Of
    rows that repeat id and text one counts as the first. A null id is the
    smallest. An empty table has no parts and gives an empty result. Long
    texts are read as a whole. Other columns are ignored.

    One row for each part, order and step: documents ``kept`` after the
    step and ``removed`` by it; ``redundant`` ones that fail its filter but
    went earlier; ``unique_fails`` that fail no other; removed ones labelled
    good or toxic; and ``shapley``, what the filter removes in all orders.
    """
    return filter_orders(failure_counts(docs, labels), FILTERS)
