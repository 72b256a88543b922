"""Near-duplicate documents by circulant MinHash.

1. Two fixed permutations give every coordinate of a signature: the first
   spreads the shingles over a ring of 2**32 places, the second ranks the
   places, shifted along the ring by one more for each coordinate.
2. Bands of three coordinates name buckets. Documents with the same set of
   shingles stand as one entry, so that copies never fill a bucket.
3. Full sets decide. Large buckets are cut into blocks that share one
   member, which links most of a group at a cost in proportion to its
   size. Then only members that are not yet connected meet the rest of
   their bucket, block by block.

At a similarity of 0.8 the 24 bands miss a pair once in 30 million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import saved, shuffle_partitions, small_side
from ridelake.llm.components import connected_components
from ridelake.llm.shingles import mix64, shingle_set

BANDS = 24
ROWS = 3
FIRST_BANDS = 6
BLOCK = 256
#: Shingles a task ranks at a time; they fit a processor's cache.
_SLICE = 1 << 15

_SIGNED = "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"


def _place(x: np.ndarray) -> np.ndarray:
    """The first permutation: a shingle's place on the ring."""
    return (mix64(x) >> np.uint64(32)).astype(np.uint32)


def _rank(place: np.ndarray) -> np.ndarray:
    """The second permutation: the rank of a place."""
    place = (place ^ (place >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    place = (place ^ (place >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return place ^ (place >> np.uint32(16))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash coordinates of sets that are not empty, one row for each."""
    sizes = np.array([len(s) for s in sets])
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    begin = 0
    while begin < len(sets):
        end = max(begin + 1, int(np.searchsorted(np.cumsum(sizes[begin:]), _SLICE)) + begin)
        places = _place(np.concatenate(sets[begin:end]))
        starts = np.cumsum(sizes[begin:end]) - sizes[begin:end]
        for k in range(BANDS * ROWS):
            out[begin:end, k] = np.minimum.reduceat(_rank(places + np.uint32(k)), starts)
        begin = end
    return out


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sets = [shingle_set(t.as_py() or b"", words) for t in rows["body"]]
                full = [i for i, s in enumerate(sets) if len(s)]
                node = np.zeros(len(sets), np.uint64)
                bands: list = [None] * len(sets)
                if full:
                    keys = np.zeros((len(full), BANDS), np.uint64)
                    signed = signatures([sets[i] for i in full]).astype(np.uint64)
                    for k in range(ROWS):
                        keys = mix64(keys + signed[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
                    for i, key in zip(full, keys.view(np.int64)):
                        node[i] = mix64(sets[i] + np.uint64(1)).sum()
                        bands[i] = key
                yield pa.record_batch([
                    rows["doc_id"], rows["text_hash"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(node.view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
                    names=[c.split()[0] for c in _SIGNED.split(", ")])
    return run


def similar_links(sets: list[np.ndarray], part: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all parts of ``sets`` connected by similar pairs.

    ``part`` numbers the parts that are known to be connected. Every pair
    of different parts is compared unless they became one before.
    """
    sizes = np.array([len(s) for s in sets])
    part = part.copy()
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_value = owner[np.argsort(ids, kind="stable")]
    ends = np.cumsum(np.bincount(ids, minlength=len(values)))
    links, firsts = [], np.cumsum(sizes) - sizes
    for i in range(len(sets)):
        others = part != part[i]
        if not others.any():
            break
        own = ids[firsts[i]:firsts[i] + sizes[i]]
        begin = np.where(own > 0, ends[own - 1], 0)
        length = ends[own] - begin
        at = np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())
        both = np.bincount(by_value[at], minlength=len(sets))
        for j in np.flatnonzero(others & (100 * both >= percent * (sizes + sizes[i] - both))):
            if part[j] != part[i]:
                links.append((i, int(j)))
                part[part == part[j]] = part[i]
    return links


def _compare(words: int, percent: int):
    """Links of groups that arrive as consecutive rows of ``group, node, part, body``."""
    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        part = np.unique(np.array([r[1] for r in rows]), return_inverse=True)[1]
        sets = [shingle_set(r[2], words) for r in rows]
        return [(rows[i][0], rows[j][0]) for i, j in similar_links(sets, part, percent)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            found = []
            for key, node, part, body in zip(*(batch[c].to_pylist() for c in ("group", "node", "part", "body"))):
                if key != group:
                    found += links(rows)
                    group, rows = key, []
                rows.append((node, part, body))
            yield _pairs(found)
        yield _pairs(links(rows))
    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _blocks(count: Column) -> Column:
    return F.ceil(count / BLOCK).cast("int")


def _block(count: Column) -> Column:
    return F.pmod(F.hash("node", F.lit(1)), _blocks(count))


def _upto(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _first_groups(buckets: DataFrame) -> DataFrame:
    """Blocks of each bucket, every one with the bucket's first member as well."""
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("lead"))
    members = (buckets.join(sizes, "bucket").where("node <> lead")
               .select("bucket", _block(F.col("n")).alias("i"), "node"))
    leads = sizes.select("bucket", _upto(_blocks(F.col("n"))).alias("i"), F.col("lead").alias("node"))
    return (members.union(leads)
            .select(F.xxhash64("bucket", "i").alias("group"), "node", F.col("node").alias("part")))


def _rest_groups(buckets: DataFrame, parts: DataFrame) -> DataFrame:
    """For buckets of more than one part: each block outside the largest part with all other blocks."""
    members = buckets.join(parts, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("part"))
    counts = members.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    mixed = (counts.groupBy("bucket").agg(F.sum("n").alias("all"), F.max(F.struct("n", "part")).alias("top"))
             .where("all > top.n")
             .select("bucket", F.col("top.part").alias("main"), F.col("top.n").alias("n_main"),
                     (F.col("all") - F.col("top.n")).alias("n_rest")))
    rows = members.join(mixed, "bucket")
    main, rest = _blocks(F.col("n_main")), _blocks(F.col("n_rest"))
    inside = rows.where("part = main").select(
        "bucket", "node", "part", _upto(rest).alias("i"), _block(F.col("n_main")).alias("j"))
    outside = rows.where("part <> main").withColumn("i", _block(F.col("n_rest")))
    against = outside.select("bucket", "node", "part", "i", _upto(main).alias("j"))
    among = (outside.where(rest > 1).select("bucket", "node", "part", "i", _upto(rest).alias("k")).where("i <> k")
             .select("bucket", "node", "part", F.least("i", "k").alias("i"), (-1 - F.greatest("i", "k")).alias("j")))
    return (inside.union(against).union(among)
            .select(F.xxhash64("bucket", "i", "j").alias("group"), "node", "part"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are connected by similar word shingles.

    Two documents are linked when their sets of ``words``-word shingles
    share at least ``percent`` percent of their union. A text that is null
    or without words is linked with nothing. ``component_id`` is the
    smallest id among all documents connected with a row, its own
    included; null ids come last. ``kept`` marks the rows of that id, so
    rows that repeat a kept id are all kept.

    Returns ``doc_id, text_hash, n_shingles, component_id, kept`` with one
    row for each row of ``docs``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("body"))
    signed = saved(docs.mapInArrow(_sign(words), _SIGNED), "minhash-signatures")
    nodes = saved(signed.where("n_shingles > 0").groupBy("node", "bands")
                  .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_hash")).alias("sample")),
                  "minhash-nodes")

    every = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = (every.groupBy("bucket", "band")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash("node").cast("long")).alias("a"),
                   F.sum(F.hash("node", F.lit(1)).cast("long")).alias("b"))
              .where("n > 1")
              # Buckets with the same members count once.
              .groupBy("n", "a", "b").agg(F.min(F.struct("band", "bucket")).alias("first"))
              .select("first.band", "first.bucket"))
    buckets = saved(every.join(shared, ["bucket", "band"]), "minhash-buckets")

    samples = (nodes.join(buckets.select("node").distinct(), "node")
               .select("node", F.col("sample.doc_id").alias("sample_id"), F.col("sample.text_hash").alias("sample_hash")))
    samples = small_side(saved(samples, "minhash-samples"))
    texts = saved(docs.join(samples, docs["doc_id"].eqNullSafe(samples["sample_id"])
                            & (docs["text_hash"] == samples["sample_hash"]))
                  .select("node", "body").dropDuplicates(["node"]), "minhash-texts")

    def links(groups: DataFrame) -> DataFrame:
        rows = groups.join(texts, "node").select("group", "node", "part", "body")
        return saved(rows.repartition(shuffle_partitions(spark), "group").sortWithinPartitions("group")
                     .mapInArrow(_compare(words, percent), "a long, b long"), "minhash-links")

    first = links(_first_groups(buckets.where(F.col("band") < FIRST_BANDS)))
    rest = links(_rest_groups(buckets, connected_components(first)))
    parts = connected_components(first.union(rest))
    ids = nodes.select("node", "least_id").join(parts, "node")
    found = ids.join(ids.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    copies = nodes.select("node", "least_id").join(found.select("node", "component_id"), "node", "left").select(
        "node", F.coalesce("component_id", "least_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "text_hash", "n_shingles", "node").join(copies, "node", "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
