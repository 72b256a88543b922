"""Exact, near and passage duplicates against brute force on small, odd tables."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np

from ridelake.llm import golomb
from ridelake.llm.components import connected_components
from ridelake.llm.embeddings import embedding_duplicates
from ridelake.llm.exact import exact_duplicates
from ridelake.llm.lines import remove_repeated_lines
from ridelake.llm.minhash import near_duplicates
from ridelake.llm.passages import repeated_passages
from ridelake.llm.suffixes import PrefixHashes, suffix_order


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for n, top in ((0, 10), (1, 2**61), (5, 6), (1000, 2**48), (5000, 5000), (300, 2**61)):
        values = np.sort(rng.integers(0, top, n))
        assert (golomb.decode(golomb.encode(values)) == values).all()


def test_exact_duplicates_ignore_white_space(documents):
    texts = ["a b", "ab", None, "", " \n", "a  b", "b a", "é x", "éx", "long " * 20000, "long" * 20000]
    rows = {r["doc_id"]: r for r in exact_duplicates(documents(texts)).collect()}
    assert [rows[i]["keep_id"] for i in range(len(texts))] == [5, 5, 4, 4, 4, 5, 6, 7, 8, 9, 9]
    assert [rows[i]["group_size"] for i in (0, 2, 6, 9)] == [3, 3, 1, 2]
    assert {i for i, r in rows.items() if r["kept"]} == {4, 5, 6, 7, 8, 9}
    assert rows[1]["text_sha256"] == sha256(b"ab").hexdigest()
    assert exact_duplicates(documents(texts).limit(0)).count() == 0


def test_repeated_lines_go_but_the_first(documents):
    passage = "one\ntwo\nthree\nfour"
    texts = [f"start\n{passage}\nend", f"{passage}\nown", None, "", "one\ntwo", "\n\n\n\n", "\n\n\n", passage]
    rows = {r["doc_id"]: r for r in remove_repeated_lines(documents(texts)).collect()}
    assert [rows[i]["text"] for i in range(8)] == [texts[0], "own", None, "", "one\ntwo", texts[5], texts[6], ""]
    assert [rows[i]["n_removed"] for i in (0, 1, 7)] == [0, 4, 4]
    assert rows[0]["kept"] == "x"
    clashing = documents(texts).selectExpr("*", "1 AS gone", "2 AS found_id", "3 AS found_HASH", "4 AS n_lines")
    again = {r["doc_id"]: r for r in remove_repeated_lines(clashing).collect()}
    assert {i: (r["text"], r["gone"], r["found_id"]) for i, r in again.items()} == {i: (r["text"], 1, 2) for i, r in rows.items()}


def test_near_duplicates_match_brute_force(documents):
    base = words(1, 120)
    texts = [" ".join(base)] * 3
    for k in range(40):
        edited = list(base)
        for at in random.Random(k).sample(range(120), 1 + k % 4):
            edited[at] = f"new{k}"
        texts.append(" ".join(edited))
    texts += [" ".join(words(s, 50)) for s in range(10, 20)] + [None, "", " ", "two words", "TWO words", "one"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = expected[i], expected[j]
                expected = [min(a, b) if x in (a, b) else x for x in expected]
    rows = {r["doc_id"]: r for r in near_duplicates(documents(texts), words=4).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == expected
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r["root"] for r in rows if r["node"] < 100}) == 1
    assert len({r["root"] for r in rows}) == 2 and len(rows) == 101


def test_suffix_order_is_the_order_of_bytes():
    data = (b"abracadabra" * 30 + b"abracadabrb" * 20) * 2
    starts = np.arange(len(data) - 200)
    hashes = PrefixHashes(data)
    order = suffix_order(hashes, starts, 200, hashes.of(starts, 200))
    found = [data[i:i + 200] for i in starts[order]]
    assert found == sorted(found)


def test_repeated_passages_match_brute_force(documents):
    shared, other = " ".join(words(3, 90)), " ".join(words(4, 45))
    texts = [shared, f"x{shared[50:]}y", shared[:230] + other, other + "é" * 150, "é" * 150, "ab" * 150,
             shared[20:219], None, "", "short"] + [f"{k} {shared[100:330]} {k}" for k in range(12)]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for r in repeated_passages(documents(texts)).collect():
        d = data[r["doc_id"]]
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if count[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (r["n_bytes"], r["n_removed"], r["kept_sha256"]) == (len(d), gone.sum(), sha256(kept).hexdigest())


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((12, 16)).repeat(12, axis=0) + 0.16 * rng.standard_normal((144, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0].tolist(), 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0),
             (204, vectors[0].tolist(), None), (205, [1.0, None], 1), (206, [], 1), (207, (3 * vectors[0]).tolist(), 0)]
    found = {r["vec_id"]: r for r in embedding_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), lab) for i, v, lab in rows if i < 201 or i == 207]
    for i, v, label in good:
        assert found[i]["n_links"] == sum(1 for j, w, other in good if j != i and other == label and v @ w >= 0.98)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(201, 207))
