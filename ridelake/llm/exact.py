"""Exact duplicates by an exchange of Golomb-coded fingerprints.

1. Tasks hash their documents. A chunk of rows sends each owner of a
   fingerprint range the sorted distinct fingerprints in Golomb code, at
   about 30 bits each instead of whole texts.
2. Owners find the fingerprints that occur more than once and answer with
   bitmaps over the positions in the messages.
3. Only the suspects' texts are shuffled. Grouping by the text itself
   compares the bytes, so a shared fingerprint alone never joins documents.

A text with very many copies costs one fingerprint a chunk and, because
Spark groups within each task first, one text a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from hashlib import sha256
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import golomb
from ridelake.llm.common import WHITE_SPACE, saved, shuffle_partitions, small_side

FINGERPRINT_BITS = 48
CHUNK_ROWS = 1_000_000
_DELETED = b" \t\n\v\f\r"

_KEYS = ("doc_id long, n_chars long, text_sha256 string, chunk long, position long, "
         "owner int, first long, message binary, repeated binary")


def _messages(owners: int):
    """Rows of ``_KEYS``: a chunk's documents, its messages lying on the first row of each owner."""
    def flush(chunk: int, ids: list, sizes: list, digests: list) -> pa.RecordBatch:
        heads = np.frombuffer(b"".join(d[:8] for d in digests), ">u8")
        prints = (heads >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)
        values, first_row, position, counts = np.unique(
            prints, return_index=True, return_inverse=True, return_counts=True)
        owner = values * owners >> FINGERPRINT_BITS
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        ends = np.append(starts[1:], len(values))
        owner_at, first_at, message_at, repeated_at = ([None] * len(ids) for _ in range(4))
        for start, end in zip(starts.tolist(), ends.tolist()):
            row = int(first_row[start])
            owner_at[row], first_at[row] = int(owner[start]), start
            message_at[row] = golomb.encode(values[start:end])
            repeated_at[row] = np.packbits(counts[start:end] > 1).tobytes()
        return pa.record_batch([
            pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
            pa.array([d.hex() for d in digests]), pa.array([chunk] * len(ids), pa.int64()),
            pa.array(position.astype(np.int64)), pa.array(owner_at, pa.int32()),
            pa.array(first_at, pa.int64()), pa.array(message_at, pa.binary()),
            pa.array(repeated_at, pa.binary())],
            names=[c.split()[0] for c in _KEYS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        ids, sizes, digests = [], [], []
        for batch in batches:
            ids += batch["doc_id"].to_pylist()
            sizes += batch["n_chars"].to_pylist()
            digests += [sha256(body.as_py().translate(None, _DELETED)).digest()
                        for body in batch["body"]]
            if len(ids) >= CHUNK_ROWS:
                yield flush(chunk, ids, sizes, digests)
                chunk, ids, sizes, digests = chunk + 1, [], [], []
        if ids:
            yield flush(chunk, ids, sizes, digests)
    return run


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """Bitmaps of the repeated fingerprints of one owner, as their non-zero 64-bit words."""
    prints = [golomb.decode(m) for m in messages["message"]]
    here = [np.unpackbits(np.frombuffer(r, np.uint8), count=len(p)).astype(bool)
            for r, p in zip(messages["repeated"], prints)]
    everything = np.sort(np.concatenate(prints + [p[r] for p, r in zip(prints, here)]))
    repeated = np.unique(everything[1:][everything[1:] == everything[:-1]])
    out = []
    for chunk, first, values in zip(messages["chunk"], messages["first"], prints):
        at = first + np.flatnonzero(np.isin(values, repeated, assume_unique=True))
        if len(at):
            word, starts = np.unique(at >> 6, return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), starts)
            out.append(pd.DataFrame({"chunk": chunk, "word": word, "bits": bits.view(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"chunk": [], "word": [], "bits": []}, dtype="int64")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every document and the row that stays of it.

    Texts are equal when they are the same bytes after deleting white
    space. The longest original text stays, then the smallest ``doc_id``
    (null last). A null text counts as empty, and empty texts are equal to
    each other. Rows that repeat the id and length of the row that stays
    are kept like it. Other columns of ``docs`` are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row
    for each row of ``docs``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    keys = saved(docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                             F.col("text").cast("binary").alias("body"))
                 .mapInArrow(_messages(shuffle_partitions(spark)), _KEYS), "exact-keys")
    words = (keys.where("message IS NOT NULL").select("owner", "chunk", "first", "message", "repeated")
             .groupBy("owner").applyInPandas(_answer, "chunk long, word long, bits long"))
    suspects = saved(
        keys.select("doc_id", "chunk", "position", F.shiftright("position", 6).alias("word"))
        .join(words, ["chunk", "word"])
        .where("bit_get(bits, CAST(position & 63 AS INT)) = 1")
        .select(F.col("doc_id").alias("suspect")), "exact-suspects")

    best = F.min(F.struct((-F.char_length("text")).alias("less"), F.col("doc_id").isNull().alias("no_id"),
                          F.col("doc_id").alias("keep_id")))
    groups = (docs.join(small_side(suspects), docs["doc_id"].eqNullSafe(suspects["suspect"]), "left_semi")
              .select("doc_id", "text", F.regexp_replace("text", f"[{WHITE_SPACE}]+", "").alias("body"))
              .groupBy("body").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
              .where("group_size > 1")
              .select(F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "group_size", "best"))
    alone = F.col("group_size").isNull()
    return (keys.select("doc_id", "n_chars", "text_sha256").join(groups, "text_sha256", "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("doc_id").eqNullSafe(F.col("best.keep_id"))
                              & (F.col("n_chars") == -F.col("best.less")))).alias("kept"),
                    "text_sha256"))
