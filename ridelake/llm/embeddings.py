"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors are compared only within a label. The two leading components lay
each label out as a grid whose cells are as wide as two linked vectors can
be apart, so a cell meets only itself and its neighbours. Cells are cut
into tiles of bounded size; a task compares two tiles. It adds up the
products over the leading components first, bounds what the others can
still add by the norms of the vectors' remaining parts, and goes on only
with the pairs that can still reach the threshold.

Equal vectors stand as one entry with their number, and a task returns one
row for each vector that has links, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import saved
from ridelake.llm.components import connected_components

TILE = 1024
SAMPLE = 20_000
#: Components after which a pair may be given up.
_STEPS = (8, 16, 32)
#: Cosines this close to the threshold are computed again from the vectors as given.
_CLOSE = 1e-9


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes of unit vectors, one a column, those with the most of their length first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the rows of ``a`` and ``b``, both of unit length, whose cosine reaches ``threshold``."""
    x, y = a @ axes, b @ axes
    rest = lambda v, k: np.sqrt(np.maximum(0, 1 - np.square(v[:, :k]).sum(axis=1)))
    done = min(_STEPS[0], x.shape[1])
    product = x[:, :done] @ y[:, :done].T
    i, j = np.nonzero(product + np.outer(rest(x, done), rest(y, done)) >= threshold - _CLOSE)
    product = product[i, j]
    for step in (*(s for s in _STEPS[1:] if s < x.shape[1]), x.shape[1]):
        product = product + np.einsum("ij,ij->i", x[i, done:step], y[j, done:step])
        done = step
        open_ = product + rest(x, done)[i] * rest(y, done)[j] >= threshold - _CLOSE
        i, j, product = i[open_], j[open_], product[open_]
    close = np.abs(product - threshold) <= _CLOSE * 2
    product[close] = np.einsum("ij,ij->i", a[i[close]], b[j[close]])
    reached = product >= threshold
    return i[reached], j[reached]


def _compare_tiles(axes: dict[int, np.ndarray], threshold: float):
    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        vectors = _unit(_matrix(table["embedding"]))
        first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        alone = len(second) == 0 and not table["two"][0].as_py()
        other = first if alone else second
        turned = axes.get(vectors.shape[1], np.eye(vectors.shape[1]))
        # Slices bound the memory that a group of very similar vectors takes.
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for at in range(0, len(first), 256):
            part = first[at:at + 256]
            i, j = linked(vectors[part], vectors[other], turned, threshold)
            i, j = part[i], other[j]
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if not alone:
                np.add.at(links, j, copies[i])
            while len(i):
                least = np.minimum(root[i], root[j])
                before = root.copy()
                np.minimum.at(root, root[i], least)
                np.minimum.at(root, root[j], least)
                np.minimum.at(root, i, least)
                np.minimum.at(root, j, least)
                root = root[root]
                if (root == before).all():
                    break
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "peer": node[root[found]]})
    return run


def _tile_groups(vectors: DataFrame) -> DataFrame:
    """``tile, group, side, two``: the groups of one or two tiles that each tile takes part in."""
    cell = ["label", "dims", "x", "y"]
    tiles = (vectors.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("k", F.explode(F.expr(f"sequence(0, CAST(ceil(n / {TILE}) AS INT) - 1)")))
             .select(*cell, "k", F.xxhash64(*cell, "k").alias("tile")))
    near = F.explode(F.expr("array(struct(0 AS dx, 0 AS dy), struct(0 AS dx, 1 AS dy), struct(1 AS dx, -1 AS dy), "
                            "struct(1 AS dx, 0 AS dy), struct(1 AS dx, 1 AS dy))"))
    one = tiles.select("*", near.alias("d")).select(
        "label", "dims", (F.col("x") + F.col("d.dx")).alias("x"), (F.col("y") + F.col("d.dy")).alias("y"),
        (F.struct("d.dx", "d.dy") == F.expr("struct(0, 0)")).alias("same"), F.col("k").alias("own_k"),
        F.col("tile").alias("own"))
    pairs = (one.join(tiles, cell).where("NOT same OR own_k <= k")
             .select("own", "tile", F.xxhash64("own", "tile").alias("group"), (F.col("own") != F.col("tile")).alias("two")))
    return (pairs.select(F.col("own").alias("tile"), "group", F.lit(0).alias("side"), "two")
            .union(pairs.where("two").select("tile", "group", F.lit(1), "two")))


def embedding_duplicates(rows: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``threshold``.

    Vectors that are null, empty, zero, or hold null or non-finite numbers,
    and those without a label, are linked with nothing; so are vectors of
    different lengths. ``n_links`` counts the other rows linked directly,
    equal ones included. ``component_id`` is the smallest id reachable by
    links, ``kept`` marks the rows with that id. Repeated rows are linked
    with each other. The axes are fitted to at most ``SAMPLE`` vectors;
    they steer only the speed.

    Returns ``vec_id, n_links, component_id, kept`` for each row.
    """
    usable = F.expr("coalesce(label IS NOT NULL AND forall(embedding, v -> v IS NOT NULL AND NOT isnan(v) "
                    "AND abs(v) < double('Infinity')) AND exists(embedding, v -> v <> 0), false)")
    rows = saved(rows.select("vec_id", "label", "embedding",
                             F.when(usable, F.xxhash64("label", "embedding")).alias("node")), "embedding-rows")
    nodes = saved(rows.where("node IS NOT NULL").groupBy("node", "label", "embedding")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")), "embedding-nodes")

    sample = nodes.select("embedding").orderBy(F.xxhash64("node")).limit(SAMPLE).toPandas()["embedding"]
    axes = {n: principal_axes(_unit(np.stack(list(part)).astype(np.float64)))
            for n, part in sample.groupby(sample.map(len))}
    width = np.sqrt(2 - 2 * threshold) + 1e-6

    @F.pandas_udf("x int, y int")
    def cell(vectors: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(vectors), 2), np.int32)
        sizes = vectors.map(len)
        for n in sizes.unique():
            own = (sizes == n).to_numpy()
            unit = _unit(np.stack(list(vectors[own])).astype(np.float64))
            places = np.floor(unit @ axes.get(n, np.eye(n))[:, :2] / width)
            out[own, :places.shape[1]] = places
        return pd.DataFrame(out, columns=["x", "y"])

    placed = saved(nodes.select("node", "label", F.size("embedding").alias("dims"), "copies", "embedding",
                                cell("embedding").alias("cell"))
                   .select("*", "cell.x", "cell.y").drop("cell"), "embedding-cells")
    counted = placed.groupBy("label", "dims", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    tiled = placed.join(counted, ["label", "dims", "x", "y"]).select(
        "node", "copies", "embedding",
        F.xxhash64("label", "dims", "x", "y", F.pmod(F.hash("node"), F.ceil(F.col("n") / TILE).cast("int"))).alias("tile"))
    found = saved(tiled.join(_tile_groups(placed), "tile")
                  .groupBy("group").applyInArrow(_compare_tiles(axes, threshold), "node long, links long, peer long"),
                  "embedding-links")

    parts = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    ids = nodes.select("node", "least_id", "copies").join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = ids.groupBy("root").agg(F.min("least_id").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    by_node = (ids.join(least, "root").join(links, "node", "left")
               .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("vec_id", "node").join(by_node, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
