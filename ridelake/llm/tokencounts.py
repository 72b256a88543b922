"""Token counts of whole texts, huge ones included.

A text up to ``CHUNK`` characters is encoded at once. A longer one is cut
into overlapping chunks that Spark deals to all tasks, so that no task
encodes a huge text alone. Neighbouring chunks are then joined at a place
in their overlap where both start a word.

Such a place is proven stable: a tokenizer splits a text into words from
left to right by looking at what follows, and never merges across words.
From a common word start on, both chunks therefore give the same tokens.
The first chunk starts where its text does, which settles the next chunk
from its first common place on, and so on. Places so close to a chunk's
end that the missing text could change them don't count. If an overlap has
no common place, as inside a very long word, the text is cut again with
longer chunks and overlaps, at last into a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm.common import saved

#: Characters of a chunk without its overlap, and of the first overlap tried.
CHUNK, OVERLAP = 50_000, 1000
#: How much longer overlaps get after chunks didn't align.
WIDER = 8
#: Characters that a task encodes at a time.
_SLICE_CHARS = 1_000_000

_CHUNKS = "row long, part int, last boolean, start long, chunk string"
_CUTS = "row long, seam int, at long, tokens long"


@lru_cache(2)
def _tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once in each process, without the file's truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _whole(path: str):
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tokenizer, out = _tokenizer(path), []
        groups = texts.str.len().cumsum() // _SLICE_CHARS
        for _, some in texts.groupby(groups):
            out += map(len, tokenizer.encode_batch_fast(some.tolist(), add_special_tokens=False))
        return pd.Series(out, dtype="int64")
    return count


def chunk_starts(n_chars: int, chunk: int, overlap: int) -> list[int]:
    """Where the chunks of a text start; the last one is longer than the overlap before it."""
    return list(range(0, max(1, (n_chars - overlap) // chunk) * chunk, chunk))


def _cut(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                text = text.as_py()
                starts = chunk_starts(len(text), chunk, overlap)
                for part, start in enumerate(starts):
                    last = part == len(starts) - 1
                    piece = text[start:] if last else text[start:start + chunk + overlap]
                    yield pa.record_batch([[row], pa.array([part], pa.int32()), [last], [start], [piece]],
                                          names=[c.split()[0] for c in _CHUNKS.split(", ")])
    return run


def word_starts(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Characters and tokens at which the words of a text start, and its number of tokens."""
    found = tokenizer.encode(text, add_special_tokens=False)
    words = np.array(found.word_ids, np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-1))
    return np.array([start for start, _ in found.offsets], np.int64)[first], first, len(words)


def _places(path: str, chunk: int, overlap: int):
    """Each chunk's tokens, and for each word start in an overlap the tokens that a cut there drops."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        unsure = 1 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
        for batch in batches:
            for row, part, last, start, text in zip(*(batch[i].to_pylist() for i in range(5))):
                at, before, n = word_starts(tokenizer, text)
                seams, places, dropped = [None], [None], [n]
                for seam, zone, cost in [(part, 0, before)] * (part > 0) + [(part + 1, chunk, n - before)] * (not last):
                    inside = (at >= zone) & (at < zone + overlap - unsure)
                    places += (start + at[inside]).tolist()
                    dropped += cost[inside].tolist()
                    seams += [seam] * int(inside.sum())
                yield pa.record_batch([pa.array([row] * len(seams), pa.int64()), pa.array(seams, pa.int32()),
                                       pa.array(places, pa.int64()), pa.array(dropped, pa.int64())],
                                      names=[c.split()[0] for c in _CUTS.split(", ")])
    return run


def _joined(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """``row, n_tokens, seams``: tokens of each text after joining its chunks, and how many seams were found."""
    cuts = (texts.select("row", "text").mapInArrow(_cut(chunk, overlap), _CHUNKS)
            .repartition("row", "part").mapInArrow(_places(path, chunk, overlap), _CUTS))
    both = (cuts.groupBy("row", "seam", "at").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("sides"))
            .where("seam IS NULL OR sides = 2"))
    return (both.groupBy("row", "seam").agg(F.sum("tokens").alias("all"), F.min_by("tokens", "at").alias("dropped"))
            .groupBy("row").agg(F.sum(F.expr("IF(seam IS NULL, all, -dropped)")).alias("n_tokens"),
                                F.count("seam").alias("seams")))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """Number of tokens of every text.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor
    can read, whose splitting of a text into words looks at most one
    character ahead, as byte-level ones do. The counts are those of the
    library for the whole text, without begin, end or padding; a special
    string inside a text counts as its special token.

    A null text counts as empty and has no tokens. Rows may repeat and ids
    may be null: each row gives one row. An empty table gives an empty
    result. A text of any length works as long as a task can hold it.
    Other columns of ``docs`` are ignored.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit``
    tokens).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    huge = F.char_length("text") > chunk
    counted = docs.where(~huge).select("doc_id", "n_bytes", _whole(tokenizer)("text").alias("n_tokens"))
    texts = saved(docs.where(huge).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    done, left = None, texts
    while not left.isEmpty():
        found = saved(_joined(left, tokenizer, chunk, overlap), "long-text-tokens")
        parts = F.greatest(F.lit(1), F.floor((F.char_length("text") - overlap) / chunk))
        tried = left.join(found, "row")
        whole = tried.where(F.col("seams") == parts - 1).select("doc_id", "n_bytes", "n_tokens")
        done = whole if done is None else done.unionByName(whole)
        left = tried.where(F.col("seams") < parts - 1).select(*left.columns)
        chunk, overlap = max(chunk, WIDER * WIDER * overlap), WIDER * overlap
    if done is not None:
        counted = counted.unionByName(done)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
