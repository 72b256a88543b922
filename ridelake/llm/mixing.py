"""Mixing sources to target weights by Pareto order sampling.

Sources share the mix by weight. A source that is asked for more than it
holds gives every document some whole copies; the rest of its target is
drawn by Pareto order sampling: documents are ranked by random odds
divided by the odds of their inclusion, and taken in that order until the
target is met, the last one in part.

The order of a source is never sorted as a whole. Documents fall into
buckets of the rank, sums of the buckets show in which one the target is
met, and only that bucket's documents are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import WHITE_SPACE, saved, small_side

BUCKETS = 4096
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row of ``source, source_size`` for each source.

    In code point order, null last, sources take the weights in turn and
    share the total of all sizes. No target exceeds ``most_copies`` times
    the source's size; what is left over goes to the others by weight. The
    sources that reach their limit are those with the least limit for
    their weight, so one ordered pass over the sources finds them.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    everything = Window.partitionBy()
    filling = Window.orderBy("fill", "place").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filling), F.lit(0.0))
    rate = (F.sum("source_size").over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight"))
    return (sizes.withColumn("place", F.row_number().over(order))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("most", F.col("source_size") * float(most_copies))
            .withColumn("fill", F.col("most") / F.col("weight"))
            .withColumn("rate", rate)
            .withColumn("level", F.min(F.when(F.col("rate") <= F.col("fill"), F.struct("fill", "place", "rate")))
                        .over(everything)["rate"])
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def mix_sources(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """How many words the mix takes of every document.

    The random number of a document depends only on ``seed``, its id and
    its text, so reruns agree. A null source is a source of its own. Texts
    that are null or without words have size 0, and nothing is taken of
    them. Rows that repeat a document are ranked one after the other.

    Returns ``doc_id, source, text_hash, size, source_size, target, taken``
    with one row for each row of ``docs``; ``taken`` counts repeats.
    """
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / F.lit(2.0**53)
    rows = saved(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                             word_count(F.col("text")).alias("size"), random.alias("random")), "mix-sizes")
    bucket = F.floor(F.col("random") * BUCKETS).cast("int")
    sums = saved(rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")), "mix-buckets")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    targets = (targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("drawn", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long"))
               .withColumnRenamed("source", "of"))

    # Within a source all documents have the same odds of inclusion, so the rank follows the random
    # odds, and these the random number: its buckets are buckets of the rank.
    running = Window.partitionBy("source").orderBy("bucket")
    cut = (sums.withColumn("upto", F.sum("words").over(running))
           .join(F.broadcast(targets.select("of", "drawn")), F.col("source").eqNullSafe(F.col("of")))
           .where("upto > drawn").groupBy("of")
           .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"))).alias("cut")))
    plan = saved(targets.alias("t").join(cut.alias("c"), F.col("t.of").eqNullSafe(F.col("c.of")), "left")
                 .select("t.*", F.col("cut.bucket").alias("cut"), "cut.before"), "mix-plan")
    ranked = rows.join(small_side(plan), rows["source"].eqNullSafe(plan["of"]))
    share = F.col("target") / F.greatest("source_size", F.lit(1)) - F.col("copies")
    # Where whole copies meet the target, nothing is drawn and the odds of inclusion are 0.
    odds = F.try_divide(F.col("random") / (1 - F.col("random")), F.try_divide(share, 1 - share))
    order = (Window.partitionBy("source").orderBy(odds, "doc_id", "text_hash")
             .rowsBetween(Window.unboundedPreceding, -1))
    at_cut = (ranked.where(bucket == F.col("cut"))
              .withColumn("left", F.col("drawn") - F.col("before") - F.coalesce(F.sum("size").over(order), F.lit(0)))
              .withColumn("part", F.greatest(F.lit(0), F.least("size", "left"))).drop("left"))
    others = (ranked.where(F.col("cut").isNull() | (bucket != F.col("cut")))
              .withColumn("part", F.when(F.col("cut").isNull() | (bucket < F.col("cut")), F.col("size")).otherwise(0)))
    return others.unionByName(at_cut).select(
        "doc_id", "source", "text_hash", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.col("part")).cast("long").alias("taken"))
