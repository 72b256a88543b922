"""The paged API data source stops where a client reading page by page would."""

from __future__ import annotations

import json

import pytest

from ridelake.sources.api import read_paginated


def _serve(folder, pages: dict[int, list | None]):
    # made-up API pages for the test
    folder.mkdir()
    for n, records in pages.items():
        if records is not None:
            (folder / f"page_{n}.json").write_text(json.dumps(records))
    return f"file://{folder}/page_{{page}}.json"


@pytest.mark.parametrize("pages, expected", [
    ({1: [{"a": 1}, {"a": 2}], 2: [{"a": 3}], 3: [], 4: [{"a": 4}]}, [(1, 0), (1, 1), (2, 0)]),
    ({1: [{"a": 1}], 2: None, 3: [{"a": 3}]}, [(1, 0)]),
    ({1: [{"a": 1}], 2: [{"a": 2}], 3: [{"a": 3}], 4: [{"a": 4}], 5: [{"a": 5}]},
     [(1, 0), (2, 0), (3, 0), (4, 0), (5, 0)]),
    ({1: []}, []),
])
def test_stops_before_first_missing_or_empty_page(spark, tmp_path, pages, expected):
    url = _serve(tmp_path / "server", pages)
    rows = read_paginated(spark, url, str(tmp_path / "fetched"), pages_per_partition=2, retries=1,
                          retry_delay=0.0)
    got = sorted((r["page"], r["record_index"]) for r in rows.collect())
    assert got == expected
    if expected:
        assert json.loads(rows.where("page = 1 AND record_index = 0").collect()[0]["record"]) == pages[1][0]
