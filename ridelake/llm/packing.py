"""Packing documents into token windows with their nearest neighbours by BM25.

Full windows of a long document stand alone. What is left of each document
is dealt to shards of bounded size by content, so that neighbours meet in
a corpus of any size. A shard builds an inverted index of its documents,
weighted by the document frequencies of the whole corpus; each unused
document, the longest first, seeds a window and asks the index for unused
neighbours, which fill the window from the best on. Documents are cut at
blocks: a neighbour that doesn't fit gives its first blocks, and the last
gap gets the end of a document that fits it best. Only a shard's last
window keeps a gap of any size.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import saved
from ridelake.llm.neighbourhoods import DIMENSIONS, SAMPLED, ShardTree, TermWeights
from ridelake.llm.tokens import text_tokens

WINDOW = 2048
BLOCK = 256
END_ID = 1
SHARD_DOCUMENTS = 2000
#: Terms that a seed searches with: those that weigh most.
QUERY_TERMS = 32

_TOKENIZED = "row long, doc_id long, tokens long, sums array<long>, terms array<int>, counts array<int>"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _tokenize(folder: str):
    """Each document's number of tokens, checksums of its pieces, and the terms of what no full window takes."""
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_tokens(folder)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                data = tokens.encode(text.as_py() or "") + end
                n = len(data) // 4
                cuts = [start for start, _ in pieces(n)] + [n]
                terms, counts = np.unique(np.frombuffer(data, "<i4", offset=n // WINDOW * WINDOW * 4), return_counts=True)
                rows.append((n, [crc32(data[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])], terms, counts))
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.record_batch([batch["row"], batch["doc_id"], *(pa.array(list(c), t) for c, t in zip(columns, types))],
                                  names=[c.split()[0] for c in _TOKENIZED.split(", ")])
    return run


def pieces(n: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document of ``n`` tokens: full windows, then blocks."""
    whole = n // WINDOW * WINDOW
    return ([(a, WINDOW) for a in range(0, whole, WINDOW)]
            + [(a, min(BLOCK, n - a)) for a in range(whole, n, BLOCK)])


class InvertedIndex:
    """BM25 weights of a shard's documents by term."""

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], weights: TermWeights):
        owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        values, places = np.unique(np.concatenate(terms), return_inverse=True)
        found = np.bincount(places, minlength=len(values))
        weight = np.concatenate([weights(t, c) for t, c in zip(terms, counts)])
        order = np.argsort(places, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.ends = np.cumsum(found)
        self.starts = self.ends - found
        firsts = np.cumsum([0, *map(len, terms)])
        self.queries = []
        for a, z in zip(firsts, firsts[1:]):
            top = np.argsort(-weight[a:z], kind="stable")[:QUERY_TERMS]
            self.queries.append(places[a:z][top])

    def neighbours(self, document: int) -> np.ndarray:
        """Documents that share a searched term with ``document``, the best first."""
        spans = [slice(self.starts[t], self.ends[t]) for t in self.queries[document]]
        owners = np.concatenate([self.owner[s] for s in spans])
        score = np.bincount(owners, np.concatenate([self.weight[s] for s in spans]))
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(sizes: list[list[int]], index: InvertedIndex) -> Iterator[list[tuple[int, int]]]:
    """Windows as lists of (document, block), given the lengths of each document's blocks."""
    begin, end = [0] * len(sizes), [len(s) for s in sizes]
    #: Open documents by the length of their last block, to find the best fit for a gap.
    last = sorted((s[-1], i) for i, s in enumerate(sizes) if s)

    def forget(i: int) -> None:
        del last[bisect_right(last, (sizes[i][end[i] - 1], i)) - 1]

    for seed in sorted(range(len(sizes)), key=lambda i: (-sum(sizes[i]), i)):
        while begin[seed] < end[seed]:
            window, space = [], WINDOW

            def take(i: int) -> None:
                nonlocal space
                if begin[i] < end[i] and sizes[i][begin[i]] <= space:
                    length = sizes[i][end[i] - 1]
                    while begin[i] < end[i] and sizes[i][begin[i]] <= space:
                        window.append((i, begin[i]))
                        space -= sizes[i][begin[i]]
                        begin[i] += 1
                    if begin[i] == end[i]:
                        del last[bisect_right(last, (length, i)) - 1]

            take(seed)
            for i in index.neighbours(seed).tolist():
                if space < BLOCK:
                    break
                take(i)
            while space and last:
                at = bisect_right(last, (space, len(sizes))) - 1
                if at < 0:
                    break
                i = last[at][1]
                forget(i)
                end[i] -= 1
                window.append((i, end[i]))
                space -= sizes[i][end[i]]
                if begin[i] < end[i]:
                    insort(last, (sizes[i][end[i] - 1], i))
            yield window


def _arrays(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [x.values.to_numpy() for x in column]


def _vectors(weights):
    """The documents' vectors as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = weights.value.directions()
        for batch in batches:
            found = weights.value.vectors(_arrays(batch["terms"]), _arrays(batch["counts"]), directions)
            yield pa.record_batch([pa.array([v.tobytes() for v in found], pa.binary())], names=["vector"])
    return run


def _deal(weights, tree):
    """Add each document's shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = weights.value.directions()
        for batch in batches:
            found = weights.value.vectors(_arrays(batch["terms"]), _arrays(batch["counts"]), directions)
            shard = tree.value.deal(found, batch["row"].to_numpy())
            yield pa.record_batch([*batch.columns, pa.array(shard, pa.int64())], names=[*batch.schema.names, "shard"])
    return run


def _pack(weights):
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        table = table.sort_by("row")
        ids, tokens, sums = (table[c].to_pylist() for c in ("doc_id", "tokens", "sums"))
        cuts = [pieces(n) for n in tokens]
        whole = [n // WINDOW for n in tokens]
        out, sequence = [], shard << 32
        for i, n in enumerate(whole):
            for k in range(n):
                out.append((ids[i], cuts[i][k][0], WINDOW, sums[i][k], tokens[i], sequence, 0))
                sequence += 1
        lists = [_arrays(table[c]) for c in ("terms", "counts")]
        for window in fill_windows([[size for _, size in c[n:]] for c, n in zip(cuts, whole)], InvertedIndex(*lists, weights.value)):
            offset = 0
            for i, block in window:
                start, size = cuts[i][whole[i] + block]
                out.append((ids[i], start, size, sums[i][whole[i] + block], tokens[i], sequence, offset))
                offset += size
            sequence += 1
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)], names=[c.split()[0] for c in _PIECES.split(", ")])
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``WINDOW`` tokens.

    A document's tokens are the ids of its text and one end id; a null or
    empty text has only the end. Each id lies in exactly one piece.
    ``start`` counts the document's ids before a piece, ``doc_tokens`` all
    of its ids, ``offset`` the ids before it in its sequence, and
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit
    numbers. Rows that repeat a document are packed each time.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    tokenized = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(_tokenize(tokenizer_dir), _TOKENIZED),
                      "packing-tokens")
    documents, mean_size = tokenized.agg(F.count(F.lit(1)), F.coalesce(F.avg(F.col("tokens") % WINDOW), F.lit(0.0))).first()
    # No more rows than the vocabulary has ids.
    found = tokenized.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    context = docs.sparkSession.sparkContext
    weights = context.broadcast(TermWeights({r["term"]: r["count"] for r in found}, documents, mean_size))
    shards = max(1, math.ceil(documents / SHARD_DOCUMENTS))
    sample = []
    if shards > 1:
        chosen = F.pmod(F.xxhash64("row"), F.lit(documents)) < shards * SAMPLED
        sample = [r["vector"] for r in tokenized.where(chosen).select("terms", "counts")
                  .mapInArrow(_vectors(weights), "vector binary").collect()]
    vectors = np.frombuffer(b"".join(sample), np.float32).reshape(-1, DIMENSIONS)
    tree = context.broadcast(ShardTree(vectors, shards))
    return (tokenized.mapInArrow(_deal(weights, tree), f"{_TOKENIZED}, shard long")
            .groupBy("shard").applyInArrow(_pack(weights), _PIECES))
