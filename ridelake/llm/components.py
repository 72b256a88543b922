"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``, long).

    Nodes of one component share a root, which is one of them. Each round
    merges every node into the neighbour of least random rank, so that a
    chain of any length shrinks by a fixed share a round. Nodes of very
    many links only meet minima that Spark forms within each task first,
    and joins whose other side has one row for each node.
    """
    def ordered(a, b):
        return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")

    edges = saved(links.where("a <> b").select(*ordered(F.col("a"), F.col("b"))).distinct(), "component-links")
    roots = None
    turn = 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        to = saved(ends.groupBy("a").agg(F.min(rank("b")).alias("best"))
                   .select(F.col("a").alias("node"), F.least(rank("a"), F.col("best"))["node"].alias("root")),
                   "component-steps")
        one, other = (to.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        edges = saved(edges.join(one, "a").join(other, "b").where("a_root <> b_root")
                      .select(*ordered(F.col("a_root"), F.col("b_root"))).distinct(), "component-links")
        if roots is None:
            roots = to
        else:
            step = to.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = saved(roots.join(step, "root", "left")
                          .select("node", F.coalesce("next", "root").alias("root")), "component-roots")
        turn += 1
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
