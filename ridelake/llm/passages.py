"""Removal of byte passages that occur more than once in a corpus.

Prefix polynomial hashes give the hash of any substring in constant time.
Each window of ``LENGTH`` bytes is anchored at its least hashed gram, so
equal windows have equal anchors; neighbouring windows with one anchor form
a run of about fifty.

1. Every run sends the hash of its anchor gram and of the whole string that
   it spans. A unique gram clears the run, a repeated string condemns it.
2. Only runs at the edges of repeated passages are left. Their windows are
   put in suffix order by hash comparisons, which finds those that are equal
   within a task and checks their bytes; one of each kind is then looked up
   among those of the other tasks.

Hashes travel to the owners of hash ranges in Golomb code, at most once a
chunk of text, so a passage of very many documents makes no task larger.
The text itself is written once in chunks and never shuffled while the
answers are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import golomb
from ridelake.llm.common import LARGE_ROWS, rows_at_once, saved, shuffle_partitions
from ridelake.llm.shingles import mix64
from ridelake.llm.suffixes import PrefixHashes, equal_suffixes

LENGTH = 200
GRAM = 60
#: Text that exchanges messages as a whole, and text that is hashed at a time.
CHUNK_BYTES = 1_000_000
SLICE_BYTES = 250_000
HASH_BITS = 61
#: Chunks that a task takes from Spark at a time.
CHUNKS_AT_ONCE = 8
#: Text whose hashes one owner may hold, on average.
OWNER_BYTES = 50_000_000
#: Counts are sent in one byte; this one stands for itself and all above.
MANY = 255
#: Bytes of answers up to which they are broadcast instead of shuffling the text.
BROADCAST_BYTES = 100_000_000

_CHUNKS = "chunk long, doc_ids array<long>, sizes array<long>, body binary"
_MAIL = "owner int, chunk long, first long, hashes binary, counts binary"
_ANSWERS = "chunk long, first long, places binary, counts binary"
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([number]), pa.array([ids], pa.list_(pa.int64())),
                                pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                                pa.array([b"".join(texts)], pa.binary())], names=_names(_CHUNKS))

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["body"]):
            text = text.as_py() or b""
            if texts and size + len(text) > CHUNK_BYTES:
                yield row()
                number, ids, texts, size = number + 1, [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
    if texts:
        yield row()


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


class Runs:
    """The runs of windows with one anchor in a chunk: first and last start, gram hash and string hash."""

    def __init__(self, body: bytes, sizes: np.ndarray):
        self.hashes = PrefixHashes(body)
        ends = np.cumsum(sizes)
        fits = np.zeros(len(body) + 1, np.int32)
        long = sizes >= LENGTH
        np.add.at(fits, (ends - sizes)[long], 1)
        np.add.at(fits, (ends - LENGTH + 1)[long], -1)
        self.first = self.last = self.grams = self.strings = np.zeros(0, np.int64)
        if not long.any():
            return
        starts = np.flatnonzero(np.cumsum(fits[:len(body) - LENGTH + 1]))
        bits = np.uint64(len(body).bit_length())
        grams = mix64(self.hashes.every(GRAM))
        # The place in the low bits settles ties in the same way in every copy.
        keyed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_least_in_windows(keyed, LENGTH - GRAM + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[starts]
        new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        self.first, self.last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        spans = self.last - self.first + LENGTH
        self.grams = _shorten(grams[anchor[new]])
        self.strings = _shorten(mix64(self.hashes.of(self.first, spans) + spans.astype(np.uint64)))


def _shorten(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _mail(chunk: int, values: np.ndarray, counts: np.ndarray, owners: int) -> Iterator[tuple]:
    """Messages with a chunk's distinct sorted hashes and their counts, one for each owner."""
    owner = (values >> (HASH_BITS - 31)) * owners >> 31
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(values))):
        part = np.minimum(counts[a:b], MANY).astype(np.uint8)
        yield int(owner[a]), chunk, int(a), golomb.encode(values[a:b]), part.tobytes() if (part > 1).any() else b""


def _mail_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=_names(_MAIL))


def _answer(mail: pd.DataFrame) -> pd.DataFrame:
    """Where each chunk's hashes are repeated in the whole corpus, and how often they occur."""
    values = [golomb.decode(m) for m in mail["hashes"]]
    counts = [np.frombuffer(c, np.uint8).astype(np.int64) if c else np.ones(len(v), np.int64)
              for c, v in zip(mail["counts"], values)]
    every, place = np.unique(np.concatenate(values), return_inverse=True)
    total = np.minimum(np.bincount(place, np.concatenate(counts)), MANY).astype(np.uint8)[place]
    rows, at = [], 0
    for chunk, first, v in zip(mail["chunk"], mail["first"], values):
        own = total[at:at + len(v)]
        at += len(v)
        repeated = np.flatnonzero(own > 1)
        if len(repeated):
            rows.append((chunk, first, golomb.encode(repeated), own[repeated].tobytes()))
    return pd.DataFrame(rows, columns=_names(_ANSWERS))


def _totals(answers: list[dict] | None, n: int) -> np.ndarray:
    """Occurrences in the corpus of each of a chunk's ``n`` distinct hashes."""
    total = np.ones(n, np.int64)
    for a in answers or []:
        total[a["first"] + golomb.decode(a["places"])] = np.frombuffer(a["counts"], np.uint8)
    return total


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Where parts of a chunk that are hashed at a time start and end, and the sizes of their whole texts."""
    ends = np.cumsum(sizes)
    cuts = np.append(np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0)), len(sizes))
    begin = 0
    for end in np.unique(cuts):
        if end > begin:
            yield int(ends[begin] - sizes[begin]), int(ends[end - 1]), sizes[begin:end]
            begin = end


def _sliced_runs(body: bytes, sizes: np.ndarray) -> tuple[list[tuple[int, Runs]], np.ndarray, np.ndarray]:
    """The runs of a chunk's slices with the slices' starts, and the chunk's distinct hashes and their counts."""
    slices = [(start, Runs(body[start:end], own)) for start, end, own in _slices(sizes)]
    every = [x for _, r in slices for x in (r.grams, r.strings)]
    return slices, *np.unique(np.concatenate(every), return_counts=True)


def _send_runs(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, values, counts = _sliced_runs(batch["body"][i].as_py(), batch["sizes"][i].values.to_numpy())
                yield _mail_batch(list(_mail(batch["chunk"][i].as_py(), values, counts, owners)))
    return run


def _intervals(first: np.ndarray, last: np.ndarray, start: int) -> bytes:
    """Ranges of starts, counted from ``start``, as pairs of numbers; ranges that touch are one."""
    if not len(first):
        return b""
    new = np.append(True, first[1:] > last[:-1] + 1)
    ends = last[np.append(np.flatnonzero(new)[1:] - 1, len(last) - 1)]
    return (np.stack([first[new], ends], axis=1) + start).astype("<i8").tobytes()


def _starts(intervals: bytes) -> np.ndarray:
    """All starts in ``intervals``."""
    first, last = np.frombuffer(intervals, "<i8").reshape(-1, 2).T
    length = last - first + 1
    return np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())


def _send_windows(owners: int):
    """Messages about the windows at edges and those that they may equal, and on a row of its own each chunk's intervals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                slices, values, _ = _sliced_runs(batch["body"][i].as_py(), batch["sizes"][i].values.to_numpy())
                total = _totals(batch["runs"][i].as_py(), len(values))
                whole, edges, hashes, counts = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for start, runs in slices:
                    gram, string = (total[np.searchsorted(values, x)] for x in (runs.grams, runs.strings))
                    repeated = string > 1
                    # A gram that occurs more often than the string around it has an edge somewhere.
                    open_ = (gram > 1) & (~repeated | (gram > string) | (gram == MANY))
                    whole.append(_intervals(runs.first[repeated], runs.last[repeated], start))
                    edges.append(_intervals(runs.first[open_], runs.last[open_], start))
                    starts = _starts(edges[-1]) - start
                    kinds, sample = equal_suffixes(runs.hashes, starts, LENGTH)
                    hashes.append(_window_hashes(runs.hashes, starts[sample]))
                    counts.append(np.bincount(kinds, minlength=len(sample)))
                hashes, place = np.unique(np.concatenate(hashes), return_inverse=True)
                counts = np.bincount(place, np.concatenate(counts), len(hashes)).astype(np.int64)
                chunk = batch["chunk"][i].as_py()
                mail = _mail_batch([*_mail(chunk, hashes, counts, owners), (None, chunk, None, None, None)])
                none = [None] * (mail.num_rows - 1)
                yield (mail.append_column("whole", pa.array([*none, b"".join(whole)], pa.binary()))
                       .append_column("edges", pa.array([*none, b"".join(edges)], pa.binary())))
    return run


def _window_hashes(hashes: PrefixHashes, starts: np.ndarray) -> np.ndarray:
    return _shorten(mix64(hashes.of(starts, LENGTH)))


def _sliced_hashes(body: bytes, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the windows at ascending ``starts`` of a chunk."""
    parts = [np.zeros(0, np.int64)]
    for start, end, _ in _slices(sizes):
        own = starts[slice(*np.searchsorted(starts, (start, end)))]
        if len(own):
            parts.append(_window_hashes(PrefixHashes(body[start:end]), own - start))
    return np.concatenate(parts)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            body, edges = batch["body"][i].as_py(), _starts(batch["edges"][i].as_py())
            change = np.zeros(len(body) + 1, np.int32)
            first, last = np.frombuffer(batch["whole"][i].as_py(), "<i8").reshape(-1, 2).T
            np.add.at(change, first, 1)
            np.add.at(change, last + LENGTH, -1)
            if len(edges):
                sizes = batch["sizes"][i].values.to_numpy()
                hashes, place = np.unique(_sliced_hashes(body, sizes, edges), return_inverse=True)
                again = edges[_totals(batch["windows"][i].as_py(), len(hashes))[place] > 1]
                change[again] += 1
                change[again + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            letters, rows, at = np.frombuffer(body, np.uint8), [], 0
            for doc_id, size in zip(batch["doc_ids"][i].as_py(), batch["sizes"][i].as_py()):
                own = gone[at:at + size]
                spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(size > 0 and own[0])
                text = letters[at:at + size][~own] if spans else letters[at:at + size]
                rows.append((doc_id, size, int(np.count_nonzero(own)), spans, sha256(text).hexdigest()))
                at += size
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()])],
                                  names=_names(_RESULT))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each text without the passages of ``LENGTH`` bytes that occur again anywhere.

    A byte goes if any string of ``LENGTH`` bytes that covers it starts at
    another place too, in the same text or another; no string crosses two
    texts. All occurrences go, the first included. Texts are their UTF-8
    bytes, null counts as empty. Repeated rows count as repeated texts.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each
    row of ``docs``; ``n_spans`` counts the removed stretches.
    """
    spark = docs.sparkSession
    chunks = saved(docs.select("doc_id", F.col("text").cast("binary").alias("body"))
                   .mapInArrow(_chunk_texts, _CHUNKS), "passage-chunks", LARGE_ROWS)
    size = chunks.agg(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)"))).first()[0] or 0
    owners = max(shuffle_partitions(spark), size // OWNER_BYTES)
    # A chunk is a large row. The result is written here, as batches have this size only until it is.
    with rows_at_once(spark, CHUNKS_AT_ONCE):
        return saved(_without_repeats(chunks, owners), "passage-result")


def _without_repeats(chunks: DataFrame, owners: int) -> DataFrame:
    """The result for all texts in ``chunks``, with the hashes dealt to ``owners``."""
    def answers(mail: DataFrame, name: str) -> DataFrame:
        """What the owners answer each chunk, as one row with a list ``name``."""
        found = saved(mail.groupBy("owner").applyInPandas(_answer, _ANSWERS), f"passage-{name}")
        size = found.agg(F.sum(F.length("places") + F.length("counts"))).first()[0] or 0
        lists = found.groupBy("chunk").agg(F.collect_list(F.struct("first", "places", "counts")).alias(name))
        return F.broadcast(lists) if size <= BROADCAST_BYTES else lists

    runs = answers(chunks.mapInArrow(_send_runs(owners), _MAIL), "runs")
    sent = saved(chunks.join(runs, "chunk", "left")
                 .mapInArrow(_send_windows(owners), f"{_MAIL}, whole binary, edges binary"), "passage-windows")
    windows = answers(sent.where("owner IS NOT NULL").drop("whole", "edges"), "windows")
    intervals = sent.where("owner IS NULL").select("chunk", "whole", "edges")
    size = intervals.agg(F.sum(F.length("whole") + F.length("edges"))).first()[0] or 0
    intervals = F.broadcast(intervals) if size <= BROADCAST_BYTES else intervals
    return chunks.join(intervals, "chunk").join(windows, "chunk", "left").mapInArrow(_remove, _RESULT)
