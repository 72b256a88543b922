"""Log-probabilities of documents under a recurrent language model of the corpus.

A token's probability is that of its class, which a gated recurrent
network predicts from all tokens before it, times its share of the class
in the corpus. The most frequent words are classes of their own; all
others are grouped by their last two bytes, which places unknown words as
well.

Counts cover every training document. They are kept as a table: tasks get
only the most frequent words, and the others are joined. The network
learns from every training document too. The documents are dealt out over
a few rounds, each document to one of them, whatever the size of the corpus.
In each round tasks fit copies of the network to their documents, and the
copies' mean is the network of the next round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import saved
from ridelake.llm.recurrent import Training, log_likelihood, new_network

SINGLE_WORDS = 40
ENDINGS = 54
COMMON_WORDS = 200_000
ROUNDS = 4
RATE = 6e-3
#: Tokens that a task holds at a time while it learns, long documents aside.
_HELD_TOKENS = 500_000
_COUNTED_WORDS = 1_000_000
_LANES = 2048
#: The end of a document as a token; no word is empty.
END = b""


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                               names=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["body"]:
            counts.update((text.as_py() or b"").lower().split())
            if len(counts) > _COUNTED_WORDS:
                yield rows()
                counts.clear()
        counts[END] += batch.num_rows
    yield rows()


class Vocabulary:
    """The classes of all words and the counts of the most frequent ones."""

    def __init__(self, common: list[tuple[bytes, int]], endings: list[tuple[bytes, int, int]]):
        """``common`` has words and counts, the most frequent first; ``endings`` each ending's tokens and words."""
        self.index = {word: i for i, (word, _) in enumerate(common)}
        self.log_count = np.log10(np.array([n for _, n in common], np.float64) + 0.5)
        single = [x for x in common if x[0] != END][:SINGLE_WORDS]
        self.singles = {END: 0} | {word: i + 1 for i, (word, _) in enumerate(single)}
        by_size = sorted(endings, key=lambda x: (-x[1], x[0]))[:ENDINGS]
        self.rest = len(self.singles)
        self.endings = {e: self.rest + 1 + i for i, (e, _, _) in enumerate(by_size)}
        self.classes = self.rest + 1 + len(self.endings)
        tokens, words = np.zeros(self.classes), np.zeros(self.classes)
        for ending, n, distinct in endings:
            at = self.endings.get(ending, self.rest)
            tokens[at] += n
            words[at] += distinct
        for word, n in [x for x in common if x[0] in self.singles]:
            for at, sign in ((self.singles[word], 1), (self.endings.get(word[-2:], self.rest), -1)):
                tokens[at] += sign * n
                words[at] += sign
        #: The class's share of an unknown word is that of half an occurrence.
        self.log_size = np.log10(tokens + 0.5 * (words + 1))
        self.common_class = np.array([self.word_class(w) for w, _ in common], np.int16)

    def word_class(self, word: bytes) -> int:
        return self.singles[word] if word in self.singles else self.endings.get(word[-2:], self.rest)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Each token's class, the places of common words in the table, and the other words."""
        words = text.lower().split()
        words.append(END)
        index = self.index
        at = np.array([index.get(w, -1) for w in words])
        other = np.flatnonzero(at < 0)
        classes = self.common_class[at] if len(self.common_class) else np.zeros(len(at), np.int16)
        others = [words[i] for i in other]
        classes[other] = [self.word_class(w) for w in others]
        return classes, at[at >= 0], others


_READ = ("row long, doc_id long, held_out boolean, n_tokens long, n_common long, log_counts double, "
         "classes binary, others array<binary>")
_SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, log_counts double, log_classes double"


def _read(words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = words.value
        for batch in batches:
            for start in range(0, batch.num_rows, _LANES):
                rows = batch.slice(start, _LANES)
                read = [vocabulary.read(t.as_py() or b"") for t in rows["body"]]
                yield pa.record_batch([
                    rows["row"], rows["doc_id"], rows["held_out"],
                    pa.array([len(c) for c, _, _ in read], pa.int64()), pa.array([len(a) for _, a, _ in read], pa.int64()),
                    pa.array([vocabulary.log_count[a].sum() for _, a, _ in read]),
                    pa.array([c.astype("<i2").tobytes() for c, _, _ in read], pa.binary()),
                    pa.array([o for _, _, o in read], pa.list_(pa.binary()))],
                    names=[c.split()[0] for c in _READ.split(", ")])
    return run


def _classes(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(c.as_py(), "<i2") for c in column]


def _learn(net: dict, rate: float):
    """Each weight of the task's network times the tokens it has read, and these tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training, held, waiting, tokens = Training(net, rate), [], 0, 0
        for batch in batches:
            for document in _classes(batch["classes"]):
                held.append(document)
                waiting += len(document)
                if waiting >= _HELD_TOKENS:
                    training.learn(held, 0)
                    tokens += waiting
                    held, waiting = [], 0
        if held:
            training.learn(held, 0)
            tokens += waiting
        if tokens:
            weights = np.concatenate([w.ravel() for w in training.net.values()]).astype(np.float64)
            yield pa.record_batch([pa.array(np.arange(len(weights))), pa.array(weights * tokens),
                                   pa.array(np.full(len(weights), tokens))], names=["place", "weight", "tokens"])
    return run


def train_network(documents: DataFrame, classes: int) -> dict[str, np.ndarray]:
    """A network that has learned from all ``documents``, given by ``row`` and ``classes``."""
    net = new_network(classes)
    for i in range(ROUNDS):
        part = documents.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == i).select("classes")
        mean = (part.mapInArrow(_learn(net, RATE * (1 - 0.8 * i / ROUNDS)), "place long, weight double, tokens long")
                .groupBy("place").agg((F.sum("weight") / F.sum("tokens")).alias("weight")).collect())
        if mean:
            flat = np.array([w for _, w in sorted(mean)], np.float32)
            ends = np.cumsum([w.size for w in net.values()])
            net = {k: part.reshape(net[k].shape) for k, part in zip(net, np.split(flat, ends[:-1]))}
    return net


def _score(net: dict, log_size: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _LANES):
                rows = batch.slice(start, _LANES)
                read = _classes(rows["classes"])
                classes = log_likelihood(net, read, 0) / np.log(10) - [log_size[c].sum() for c in read]
                names = [c.split()[0] for c in _SCORED.split(", ")]
                yield pa.record_batch([*(rows[c] for c in names[:-1]), pa.array(classes)], names=names)
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """The log10 probability of each text, learned from the rows where ``held_out`` is false.

    Tokens are the words of the text, letters A to Z in lower case, and one
    end. A null text has only the end. ``base_score`` gives every token its
    share of the training tokens, with half an occurrence added; ``score``
    is the recurrent model's. ``n_known`` counts the tokens that occur in
    the training texts. Repeated rows count each time.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score`` for each row of ``docs``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("body"))
    training = docs.where("NOT held_out")
    counts = saved(training.select("body").mapInArrow(_count_words, "word binary, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "lm-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    common = [(bytes(r["word"]), r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()]
    # Two bytes make at most 65,793 endings.
    endings = [(bytes(r["ending"]), r["n"], r["words"]) for r in
               counts.groupBy(F.expr("substring(word, -2, 2)").alias("ending"))
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()]
    vocabulary = Vocabulary(common, endings)
    read = saved(docs.select(F.monotonically_increasing_id().alias("row"), "*")
                 .mapInArrow(_read(spark.sparkContext.broadcast(vocabulary)), _READ), "lm-classes")
    net = train_network(read.where("NOT held_out").select("row", "classes"), vocabulary.classes)
    scored = read.drop("others").mapInArrow(_score(net, vocabulary.log_size), _SCORED)
    # Words outside the common ones are each a small part of the corpus, so no key is hot.
    others = (read.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
              .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_others"),
                                  F.count("n").alias("n_others")))
    log_counts = F.col("log_counts") + F.coalesce("log_others", F.lit(0.0))
    size = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (log_counts - F.col("n_tokens") * size).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"))
