"""Exact integer k-means with centroids filtered by rotated coordinates.

Vectors are rotated onto the principal axes of the whole table, once.
Beside its whole-number components each one stores its leading rotated
coordinates and the length of the rest. The squared distance of the
leading parts, plus the squared difference of the two lengths, can't
exceed the real squared distance to a centroid. A centroid whose bound is
above the best distance found so far is left out; the others are compared
in whole numbers, which alone decide. Rotation and bounds save work and
never change a result.

Each round is one pass over the stored table. Tasks send one sum for each
centroid and component, so the driver only sees the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import saved

#: Rotated coordinates stored for each vector.
LEADING = 16
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Components from this size on would let squared distances outgrow 64 bits.
LARGEST = 2.0**17


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moments(width: int):
    """Count, sums and products of the components of a task's vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = _matrix(batch["whole"], width).astype(np.float64)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            total += rows.T @ rows
        yield pa.record_batch([np.arange(total.size, dtype=np.int32), total.ravel()], names=["at", "value"])
    return run


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes of the vectors' spread over the whole table, the widest first, as columns."""
    sums = (vectors.select("whole").mapInArrow(_moments(width), "at int, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()["value"].to_numpy())
    sums = sums.reshape(width + 1, width + 1)
    mean = sums[0] / max(sums[0, 0], 1)
    spread = sums[1:, 1:] / max(sums[0, 0], 1) - np.outer(mean[1:], mean[1:])
    return np.linalg.eigh(spread)[1][:, ::-1]


def _split(rows: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading rotated coordinates of vectors and the length of the rest."""
    turned = rows.astype(np.float64) @ axes
    return turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)


def _rotate(axes: np.ndarray, leading: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = _split(_matrix(batch["whole"], len(axes)), axes, leading)
            lead = pa.ListArray.from_arrays(np.arange(len(lead) + 1, dtype=np.int32) * lead.shape[1], lead.ravel())
            yield pa.record_batch([batch["vec_id"], batch["whole"], lead, rest],
                                  names=["vec_id", "whole", "lead", "rest"])
    return run


def nearest(whole: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector, the squared distance, and how many distances were computed.

    Of equally near centroids the smaller number wins.
    """
    c_lead, c_rest = _split(centroids, axes, lead.shape[1])
    bound = ((lead ** 2).sum(1)[:, None] - 2 * lead @ c_lead.T + (c_lead ** 2).sum(1)
             + (rest[:, None] - c_rest) ** 2)
    # What rounding can add to a bound grows with the lengths of both vectors.
    bound -= 1e-9 * ((lead ** 2).sum(1) + rest ** 2)[:, None] + 1e-9 * (centroids.astype(float) ** 2).sum(1) + 1e-3
    best = bound.argmin(1).astype(np.int32)
    distance = ((whole - centroids[best]) ** 2).sum(1)
    first, compared = best.copy(), len(whole)
    for c in range(len(centroids)):
        near = np.flatnonzero((bound[:, c] <= distance) & (first != c))
        compared += len(near)
        other = ((whole[near] - centroids[c]) ** 2).sum(1)
        closer = (other < distance[near]) | ((other == distance[near]) & (c < best[near]))
        best[near[closer]], distance[near[closer]] = c, other[closer]
    return best, distance, compared


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, ...]:
    whole = _matrix(batch["whole"], len(axes))
    lead = _matrix(batch["lead"], len(batch["lead"].flatten()) // len(batch))
    return whole, *nearest(whole, lead, batch["rest"].to_numpy(), centroids, axes)[:2]


def _sums(centroids: np.ndarray, axes: np.ndarray):
    """Number of vectors (component -1) and sum of each component for each centroid of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), len(axes) + 1), np.int64)
        for batch in filter(len, batches):
            whole, best, _ = _assigned(batch, centroids, axes)
            for c in np.unique(best):
                total[c, 0] += (best == c).sum()
                total[c, 1:] += whole[best == c].sum(0)
        cluster, at = np.indices(total.shape, np.int32)
        yield pa.record_batch([cluster.ravel(), at.ravel() - 1, total.ravel()], names=["cluster", "at", "value"])
    return run


def _clusters(centroids: np.ndarray, axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, best, distance = _assigned(batch, centroids, axes)
            yield pa.record_batch([batch["vec_id"], best, distance], names=["vec_id", "cluster", "distance"])
    return run


def moved(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    rows = (vectors.select("whole", "lead", "rest").mapInArrow(_sums(centroids, axes), "cluster int, at int, value long")
            .groupBy("cluster", "at").agg(F.sum("value").alias("value")).collect())
    total = {(r["cluster"], r["at"]): r["value"] for r in rows}
    return np.array([[total[c, i] // total[c, -1] if total.get((c, -1)) else old
                      for i, old in enumerate(centroid)] for c, centroid in enumerate(centroids.tolist())], np.int64)


def cluster_embeddings(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
                       width: int = 64, leading: int = LEADING) -> DataFrame:
    """k-means clusters of vectors in whole numbers, the same on every run and cluster.

    Component x becomes ``floor(1024 * x)``. The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. In each round
    every vector joins its nearest centroid (the smaller number on ties),
    then every centroid with vectors moves to their mean, rounded down.

    Left out are vectors that are null, don't have ``width`` components or
    hold a null or non-finite one, and those with a component of 131072 or
    more in size, whose squared distances don't fit a long. Repeated rows
    count each time; rows without an id hash like an empty one. With fewer
    vectors than ``clusters`` each is a centroid. An empty table gives an
    empty result. Other columns are ignored.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and all), and
    ``centroid_sha256``.
    """
    usable = F.coalesce((F.size("embedding") == width)
                        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST)), F.lit(False))
    whole = embeddings.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("whole"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["whole"] for r in whole.orderBy(order, "whole").limit(clusters).collect()],
                         np.int64).reshape(-1, width)
    if not len(centroids):
        return whole.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia",
                                "0L AS inertia", "'' AS centroid_sha256")
    axes = principal_axes(whole, width)
    types = {f.name: f.dataType.simpleString() for f in whole.schema.fields}
    vectors = saved(whole.mapInArrow(_rotate(axes, leading), f"vec_id {types['vec_id']}, whole array<int>, "
                                     "lead array<double>, rest double"), "rotated-vectors")
    for _ in range(rounds):
        before, centroids = centroids, moved(vectors, centroids, axes)
        if (before == centroids).all():
            break
    found = saved(vectors.select("vec_id", "whole", "lead", "rest")
                  .mapInArrow(_clusters(centroids, axes), f"vec_id {types['vec_id']}, cluster int, distance long"), "clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("distance")).toPandas()
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = pd.DataFrame({"cluster": inertia["cluster"], "cluster_inertia": inertia["distance"],
                                "inertia": sum(map(int, inertia["distance"])),
                                "centroid_sha256": [digests[c] for c in inertia["cluster"]]})
    known = found.sparkSession.createDataFrame(
        per_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most one row for each centroid, so the broadcast is small at every size.
    return (found.join(F.broadcast(known), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
