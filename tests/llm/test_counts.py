"""Token counts, integer clusters and filter audits against plain versions on small, odd tables."""

from __future__ import annotations

import math
import os
import random
import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm.clustering import cluster_embeddings, nearest, principal_axes
from ridelake.llm.common import tokenizer_dir
from ridelake.llm.diagrams import Diagram, adjacent_swaps
from ridelake.llm.filteraudit import audit_document_filters
from ridelake.llm.tokencounts import token_counts


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(tokenizer_dir(), "byte_bpe_50k.json")


def test_token_counts_equal_the_library(documents, vocabulary):
    rng = random.Random(3)
    parts = ["don't", " we'll", "<|endoftext|>", "<|endof", "text|>", "  ", "\n\n", "\t", " ", "日本語", "é", "😀😀", "x" * 40,
             "12345", "!!!", "<|", "|>", "word", " other"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 600))) for _ in range(60)]
    texts += [None, "", " ", "a" * 3000, " " * 3000, "<|endoftext|>" * 200, "́" * 900, "short", "short"]
    library = Tokenizer.from_file(vocabulary)
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    docs = documents(texts)
    for chunk, overlap in ((200, 40), (50_000, 1000)):
        rows = sorted(token_counts(docs, vocabulary, 300, chunk, overlap).collect())
        assert [r["n_tokens"] for r in rows] == want
        assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]
        assert [r["over_limit"] for r in rows] == [n > 300 for n in want]


def test_token_counts_of_odd_tables(spark, documents, vocabulary):
    assert token_counts(documents([]), vocabulary).count() == 0
    long = "one two " * 100
    twice = spark.createDataFrame([(None, long, 1), (7, long, 2), (7, long, 3)], "doc_id long, text string, n_tokens long")
    assert [r["n_tokens"] for r in token_counts(twice, vocabulary, chunk=100, overlap=30).collect()] == [201] * 3


def plain_clusters(rows: dict[int, list[float]], k: int = 8, rounds: int = 10):
    """k-means as stated, vector by vector in Python's own whole numbers."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
                for i, v in whole.items()}
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [whole[i] for i, (_, c) in found.items() if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    return found, [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]


@pytest.mark.parametrize("n", [3, 8, 300])
def test_clusters_equal_plain_version(spark, n):
    rng = np.random.default_rng(n)
    middles = rng.normal(size=(12, 64))
    vectors = (middles[rng.integers(0, 12, n)] + rng.normal(scale=0.4, size=(n, 64))).astype(np.float32)
    vectors[n // 2] = vectors[0]
    rows = {i: [float(x) for x in v] for i, v in enumerate(vectors)}
    odd = [None, [], [1.0] * 63, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [3e38] * 64]
    table = spark.createDataFrame([*rows.items(), *((n + i, v) for i, v in enumerate(odd))],
                                  "vec_id long, embedding array<float>").selectExpr("*", "'x' AS cluster", "1 AS whole")
    found, digests = plain_clusters(rows)
    got = {r["vec_id"]: r for r in cluster_embeddings(table).collect()}
    assert {i: (r["distance"], r["cluster"]) for i, r in got.items()} == found
    for r in got.values():
        assert r["centroid_sha256"] == digests[r["cluster"]]
        assert r["inertia"] == sum(d for d, _ in found.values())
        assert r["cluster_inertia"] == sum(d for d, c in found.values() if c == r["cluster"])
    assert cluster_embeddings(table.where("vec_id < 0")).count() == 0


def test_bounds_leave_most_centroids_out(spark):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    whole = np.floor(rng.normal(size=(2000, 64)) * np.geomspace(900, 5, 64) @ turn).astype(np.int64)
    table = spark.createDataFrame([(row.tolist(),) for row in whole], "whole array<int>")
    axes = principal_axes(table, 64)
    turned = whole @ axes
    best, distance, compared = nearest(whole, turned[:, :16], np.linalg.norm(turned[:, 16:], axis=1), whole[:40], axes)
    every = ((whole[:, None] - whole[None, :40]) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < every.size / 5


def test_swaps_reach_every_order():
    for n in range(7):
        order = list(range(n))
        seen = {tuple(order)}
        for at in adjacent_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == 1 + len(list(adjacent_swaps(n)))


def test_equal_branches_of_a_diagram_are_one_node():
    diagram = Diagram({mask: (1,) for mask in range(32)}, 5)
    diagram.swap(2)
    assert [len(level) for level in diagram.levels] == [1] * 5


def plain_audit(docs, labels):
    """Every order applied to every document in turn."""
    seen, fails = set(), {}
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "".join(letter for letter, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search("[#$%&*|]", text), text in seen)) if bad)
        seen.add(text)
        fails.setdefault(lang or "", []).append((failed, *labels.get(i, (None, None))))
    out, in_all = {}, {}
    for part, rows in fails.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone, stay = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                out[part, order, step] = [len(stay), len(gone), sum(f in r[0] for r in rows) - len(gone),
                                          sum(r[0] == f for r in rows), sum(r[1] == 1 for r in gone),
                                          sum(r[2] == 1 for r in gone)]
                in_all[part, f] = in_all.get((part, f), 0) + len(gone)
                left = stay
    return {key: (*value, in_all[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_filter_audit_equals_plain_version(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "ABC", "#", "a " * 100, " ".join(map(str, range(100))), "\x0b".join(map(str, range(99))),
             " ".join(map(str, range(120))) + " $", "É " * 100]
    texts += [" ".join(rng.choices([*map(str, range(400)), "UPPER", "50%"], k=rng.choice([90, 100, 130]))) for _ in range(40)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(300)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in rng.sample(range(330), 200)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS mask", "2 AS good")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    result = audit_document_filters(table.repartition(7), marks)
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in result.collect()}
    assert got == plain_audit(docs, labels)
    assert audit_document_filters(table.limit(0), marks).count() == 0
