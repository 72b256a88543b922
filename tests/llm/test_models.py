"""Learned operators on held-out data, and mixing and packing by their promises."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm import packing, scoring
from ridelake.llm.common import id_remainder, tokenizer_dir
from ridelake.llm.dom import read_page
from ridelake.llm.extraction import choose, describe, extract_main_text, train_extraction
from ridelake.llm.language import identify_language, language_prototypes
from ridelake.llm.layouts import MARK, invented_page
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import pack_documents
from ridelake.llm.scoring import score_documents
from ridelake.llm.tokens import text_tokens


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_languages_of_unseen_documents(corpus, documents):
    unseen = id_remainder(F.col("doc_id"), 3) == 1
    prototypes = language_prototypes(corpus.where(~unseen))
    found = corpus.where(unseen).select("lang", identify_language(F.col("text"), prototypes)["lang_pred"].alias("found"))
    assert found.agg(F.avg((F.col("lang") == F.col("found")).cast("int"))).first()[0] > 0.97
    odd = documents([None, "", "12 ...", "x"]).select(identify_language(F.col("text"), prototypes).alias("f")).collect()
    assert [r["f"]["lang_pred"] for r in odd[:3]] == ["und"] * 3


def test_model_beats_word_frequencies_on_unseen_documents(corpus):
    rows = score_documents(corpus.withColumn("held_out", id_remainder(F.col("doc_id"), 5) == 1)).where("held_out")
    base, score = rows.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base * 0.95


def test_model_learns_from_long_documents(documents):
    rng = np.random.default_rng(4)
    words = ["ab", "cd", "ef", "gh", "ij", "kl", "mn", "op"]
    texts = [" ".join(rng.choice(words, 50)) for _ in range(200)] + [" ".join(words * 1000)] * 40
    rows = score_documents(documents(texts).withColumn("held_out", F.col("doc_id") % 5 == 1)).where("held_out AND n_tokens > 1000")
    base, score = rows.agg(F.sum("base_score"), F.sum("score")).first()
    # In long texts the order of the words is fixed, in short ones it is random.
    assert score > base * 0.5


def test_network_reads_each_document_once(spark, tmp_path, monkeypatch):
    folder, learn = str(tmp_path), scoring._learn

    def noted(net, rate):
        def run(batches):
            for n, batch in enumerate(batches):
                with open(os.path.join(folder, f"{rate}-{os.getpid()}-{n}"), "ab") as file:
                    file.write(b"".join(c.as_py()[:2] for c in batch["classes"]))
                yield from learn(net, rate)(iter([batch]))
        return run

    monkeypatch.setattr(scoring, "_learn", noted)
    rows = [(i, np.array([i, 0], "<i2").tobytes()) for i in range(1, 90)]
    scoring.train_network(spark.createDataFrame(rows, "row long, classes binary"), 90)
    read = np.concatenate([np.fromfile(f, "<i2") for f in tmp_path.iterdir()])
    assert sorted(read) == list(range(1, 90))


def test_extraction_of_unseen_layouts(spark):
    model, right, total = train_extraction(200), 0, 0
    for seed in range(5000, 5100):
        nodes, blocks = read_page(invented_page(seed))
        kept = {id(n) for n, k in zip(nodes, choose(nodes, model.score(describe(nodes)))) if k}
        right += sum((id(n) in kept) == (MARK in n.attributes) for n, _ in blocks)
        total += len(blocks)
    assert right / total > 0.98
    page = ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First  one.<p>Second <b>one</b>.</article>"
            "<footer>&copy; us</footer>")
    rows = extract_main_text(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")).collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [("A & B\nFirst one.\nSecond one.", 28), ("", 0), ("", 0)]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 30), source) for source, n in (("a", 40), ("b", 400), ("c", 400), (None, 100))
            for i in range(n)] + [(1, None, "a"), (2, "", "d")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in mixed)
    taken, target, size = defaultdict(int), {}, {}
    for r in mixed:
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["a"] == pytest.approx(3 * size["a"])


def test_packing_places_each_id_once(documents):
    texts = [None, "", "a  b\n\n c ", " lead", "it's <|endoftext|> x", "a\nb\n\nc\n\n\nd \ne\n"] + [f"word{i} other text, " * (3 * i) for i in range(60)]
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    assert [text_tokens(tokenizer_dir()).encode(t or "") for t in texts] == [x[:-1].tobytes() for x in ids]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(texts), tokenizer_dir()).collect():
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert crc32(part.tobytes()) == r["ids_crc32"] and len(part) == r["length"]
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for groups, sizes in ((pieces, {i: len(x) for i, x in enumerate(ids)}), (sequences, None)):
        for key, parts in groups.items():
            end = 0
            for start, length in sorted(parts):
                assert start == end
                end += length
            assert end == sizes[key] if sizes else end <= 2048
    assert sum(map(len, ids)) / 2048 / len(sequences) > 0.9


def test_ids_around_white_space():
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    parts = [" ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "ab", "7", "!", "'s", "<|endoftext|>"]
    rng = np.random.default_rng(6)
    for text in ("".join(rng.choice(parts, 9)) for _ in range(2000)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert text_tokens(tokenizer_dir()).encode(text) == np.array(ids, "<u4").tobytes(), text


def test_tokenizer_keeps_no_texts_in_memory():
    tokens = text_tokens(tokenizer_dir())
    tracemalloc.start()
    try:
        for i in range(50):
            tokens.encode(" ".join(f"word{i}x{k}" for k in range(1000)))
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_packing_finds_neighbours_in_a_corpus_of_many_shards(documents, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 100)
    rng, topics = np.random.default_rng(3), 40
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "metal", "paper", "green", "light", "sound") for b in range(100, 200)]
    texts = [" ".join(rng.choice(words[i % topics * 20:i % topics * 20 + 20], 100)) for i in range(600)]
    # A large group of equal texts is more than one shard holds.
    texts += ["the same few words again and again"] * 300
    windows = defaultdict(list)
    for r in pack_documents(documents(texts), tokenizer_dir()).collect():
        windows[r["sequence_id"]].append(r["doc_id"] % topics if r["doc_id"] < 600 else -1)
    alike = sum(Counter(w).most_common(1)[0][1] for w in windows.values())
    assert alike / sum(map(len, windows.values())) > 0.7
    assert len({s >> 32 for s, w in windows.items() if -1 in w}) > 1
