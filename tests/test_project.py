"""Projects of SQL models. Small models are made up for the tests."""

from __future__ import annotations

import uuid

import pytest

from ridelake.plans import project
from ridelake.plans.project import SqlModel


@pytest.mark.parametrize("models, message", [
    ({"a": "SELECT * FROM {t}", "b": "SELECT * FROM {gone}"}, "b reads 'gone'"),
    ({"a": "SELECT * FROM {b}", "b": "SELECT * FROM {a}", "c": "SELECT * FROM {t}"}, "circle"),
    ({"a": "SELECT * FROM {a}"}, "circle"),
    ({"t": "SELECT 1 AS x"}, "both a model and a table"),
])
def test_bad_references_are_refused_before_anything_is_built(spark, tmp_path, models, message):
    with pytest.raises(ValueError, match=message):
        project.build_project(spark, {k: SqlModel(v) for k, v in models.items()}, {"t": spark.range(3)},
                              str(tmp_path / "out"), f"models_{uuid.uuid4().hex}")
    assert not (tmp_path / "out").exists()
