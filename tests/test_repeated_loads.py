"""Loads that find nothing, sources that misbehave, and exports that keep every value. All inputs are made up."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest

from ridelake.plans.api import load_incremental
from ridelake.plans.layout import export_files, read_export
from ridelake.sources.api import read_paginated
from ridelake.sources.landing import CHUNK_BYTES, land_files


def test_first_load_below_the_cursor_leaves_the_initial_value(spark, tmp_path):
    dest, state = f"{tmp_path}/trips", f"{tmp_path}/_state"
    rows = lambda day: spark.createDataFrame(
        [("r1", dt.datetime(2009, 6, day))], "_id string, at timestamp_ntz")
    initial = "2009-06-15 00:00:00"
    assert load_incremental(rows(1), dest, state, "at", initial, 1) == 0
    assert spark.read.parquet(dest).count() == 0
    assert spark.read.parquet(state).collect()[0]["cursor"] == dt.datetime(2009, 6, 15)
    assert load_incremental(rows(20), dest, state, "at", initial, 2) == 1
    assert load_incremental(rows(20), dest, state, "at", initial, 3) == 0


def test_page_limit_and_answers_that_are_no_arrays(spark, tmp_path):
    for page in range(1, 7):
        (tmp_path / f"{page}.json").write_text(json.dumps([{"page": page}]))
    url = f"file://{tmp_path}/{{page}}.json"
    rows = read_paginated(spark, url, f"{tmp_path}/three", max_pages=3, pages_per_partition=1, retries=1)
    assert sorted(r["page"] for r in rows.collect()) == [1, 2, 3]
    (tmp_path / "2.json").write_text(json.dumps({"error": "busy"}))
    with pytest.raises(Exception, match="instead of an array"):
        read_paginated(spark, url, f"{tmp_path}/error", retries=1).count()


def test_csv_export_keeps_every_text(spark, tmp_path):
    values = [" N ", "", None, "a,b", 'say "x"', "plain", "\\N", "two\nlines", "cr\rlf\r\nend", '\\"', 'a\\', '"', '""', "\n", "#"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    path = export_files(df, str(tmp_path), "csv")
    assert [r["v"] for r in read_export(spark, path, "csv", df.schema).orderBy("id").collect()] == values


def test_landing_keeps_only_verified_copies(spark, tmp_path):
    server, store = tmp_path / "server", tmp_path / "store"
    server.mkdir()
    (server / "large.csv").write_bytes(b"x" * (CHUNK_BYTES + 5))
    (server / "cut.parquet").write_bytes(b"PAR1 cut short")
    (server / "plain.csv.gz").write_bytes(b"not packed")
    (server / "good.csv.gz").write_bytes(gzip.compress(b"a,b"))
    names = [*os.listdir(server), "missing.csv"]
    manifest = spark.createDataFrame([(n, f"file://{server}/{n}") for n in names] + [("odd", "nowhere://x/odd")],
                                     "file_name string, url string")
    for _ in range(2):
        found = {r["file_name"]: r for r in land_files(manifest, f"file://{store}", 2, 0.0).collect()}
        assert {n: (r["status"], r["attempts"], r["bytes"]) for n, r in found.items()} == {
            "large.csv": ("stored", 1, CHUNK_BYTES + 5), "good.csv.gz": ("stored", 1, (server / "good.csv.gz").stat().st_size),
            "cut.parquet": ("failed", 2, None), "plain.csv.gz": ("failed", 2, None), "missing.csv": ("failed", 2, None),
            "odd": ("failed", 2, None)}
        assert sorted(os.listdir(store)) == ["good.csv.gz", "large.csv"]
        assert (store / "large.csv").read_bytes() == (server / "large.csv").read_bytes()
