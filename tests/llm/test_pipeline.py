"""Stages of the corpus pipeline, each on its own input, and pages with tags left open. All texts are made up."""

from __future__ import annotations

import corpus_pipeline as pipeline
from ridelake.llm.dom import read_page

ENGLISH = "the cat and the dog went to the house with the old man"
GERMAN = "der Hund und die Katze gingen mit dem alten Mann in das Haus"


def clashing(docs):
    return docs.selectExpr("*", "1 AS found", "2 AS copies", "3 AS rows", "4 AS own_id")


def texts(df):
    return sorted(r["text"] for r in df.collect())


def test_language_stage_keeps_documents_with_letters(documents):
    labelled = clashing(documents([ENGLISH] * 3 + ["12 34", None, ""]))
    assert texts(pipeline.known_language(None, labelled, "")) == [ENGLISH] * 3
    unlabelled = clashing(documents([ENGLISH, GERMAN, "12", None], lang=None))
    kept = pipeline.known_language(None, unlabelled, "")
    assert texts(kept) == sorted([ENGLISH, GERMAN]) and kept.columns == unlabelled.columns


def test_near_duplicate_stage_keeps_one_of_each_group(documents):
    docs = clashing(documents([ENGLISH, ENGLISH, GERMAN]))
    kept = pipeline.one_of_each_group(docs.sparkSession, docs.union(docs), "")
    assert texts(kept) == sorted([ENGLISH, GERMAN]) and kept.columns == docs.columns


def test_mix_stage_keeps_texts_whole(documents):
    bodies = {source: [f"{source}{i} " * (5 + i) for i in range(30)] for source in "ab"}
    docs = clashing(documents(bodies["a"], source="a").union(documents(bodies["b"], source="b").selectExpr("doc_id + 100", "* EXCEPT (doc_id)")
                                                             .union(documents(["", None]))))
    mixed = pipeline.weighted_mix(docs.sparkSession, docs, "")
    found = texts(mixed)
    assert set(found) <= {t for group in bodies.values() for t in group} and mixed.columns == docs.columns
    words = {s: sum(len(t.split()) for t in found if t[0] == s) for s in "ab"}
    assert 5 / 2 * 0.85 < words["a"] / words["b"] < 5 / 2 * 1.15


def test_tags_left_open_lose_no_article():
    for before in ("<svg/>", '<svg width="5"/>', "<svg><path>", "<button>", "<button>Menu<button>Search</button>", "<video src=x>",
                   "<select><option>", "<canvas>", "<math/>"):
        _, blocks = read_page(f"<body>{before}<article><p>The whole article.</p></article>")
        assert "The whole article." in [text for _, text in blocks], before
    for hidden in ("<svg><text>x</text></svg>", "<button>x</button>", "<script>x</script>", "<select><option>x</select>"):
        assert [text for _, text in read_page(f"<body>{hidden}<p>y</p>")[1]] == ["y"]
