"""Small tables for the training-data operators; all texts and vectors in these tests are made up."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, with ids from 0 and an extra column that clashes with results."""
    def build(texts, lang="en", source="web"):
        rows = [(i, t, lang, source, len(t) if t is not None else None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' AS kept")
    return build
