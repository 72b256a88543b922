"""Repeated passages of lines, found by hashes of overlapping three-line windows.

Only hashes are exploded and shuffled, never lines. Windows are counted
with partial aggregation, so a passage of very many documents costs one
row a task; the join that finds its later occurrences has one row for each
window hash on one side, which lets Spark split a hot hash on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import saved, unused

WINDOW = 3


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the passages of three or more lines that came up earlier.

    A window is three consecutive lines. Of all windows with the same
    lines the first one stays, by ``doc_id`` and then position; the lines
    that later ones cover are removed. Overlapping windows cover longer
    passages as a whole. Windows of blank lines are ignored, and texts of
    fewer than three lines never change. A null text stays null. Rows that
    repeat both id and text count as one document and are treated alike.

    Returns the columns of ``docs`` with the new ``text``, and
    ``n_lines`` and ``n_removed`` (long), which replace columns of the
    same names.
    """
    docs = docs.drop("n_lines", "n_removed")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    own = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    hashed = docs.select(own.alias("doc"), F.transform(
        lines, lambda x: F.struct(F.xxhash64(x).alias("a"), F.hash(x).alias("b"),
                                  (F.trim(x) == "").alias("blank"))).alias("lines"))
    windows = saved(
        hashed.select("doc", F.posexplode(F.expr(
            f"CASE WHEN size(lines) >= {WINDOW} THEN transform(sequence(0, size(lines) - {WINDOW}), "
            "i -> named_struct("
            "'a', xxhash64(lines[i].a, lines[i + 1].a, lines[i + 2].a), "
            "'b', hash(lines[i].b, lines[i + 1].b, lines[i + 2].b), "
            "'blank', lines[i].blank AND lines[i + 1].blank AND lines[i + 2].blank)) END")).alias("at", "w"))
        .where("NOT w.blank")
        .select("doc", "at", "w.a", "w.b"), "line-windows")
    first = (windows.groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "at")).alias("first"))
             .where("n > 1").select("a", "b", "first"))
    covered = (windows.join(first, ["a", "b"])
               .where(~F.struct("doc", "at").eqNullSafe(F.col("first")))
               .groupBy("doc").agg(F.collect_set("at").alias("starts")))
    gone, found_id, found_hash = (unused(docs, name) for name in ("gone", "found_id", "found_hash"))
    covered_lines = F.expr(f"array_distinct(flatten(transform(starts, s -> sequence(s, s + {WINDOW - 1}))))")
    found = covered.select(F.col("doc.doc_id").alias(found_id), F.col("doc.text_hash").alias(found_hash),
                           covered_lines.alias(gone))
    rows = docs.join(found, docs["doc_id"].eqNullSafe(found[found_id])
                     & (F.xxhash64(docs["text"]) == found[found_hash]), "left")
    # One element holds all lines, so that the text is split once and not for every line.
    kept = F.transform(F.array(lines), lambda every: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(every) - 1), gone), lambda i: every[i]), "\n"))[0]
    return rows.select(
        *[F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text"
          else docs[c] for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_removed"))
