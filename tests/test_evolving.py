"""Destinations whose column types change between loads. All rows are made up."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ridelake.plans import api


def records(spark, *bodies):
    """Records of a delivery from their JSON texts."""
    rows = spark.createDataFrame([(1, i, b) for i, b in enumerate(bodies)], "page long, record_index int, body string")
    return rows.select("page", "record_index", F.parse_json("body").alias("record"))


def test_appended_loads_keep_numbers_and_text(spark, tmp_path):
    loads = {"whole": ['{"Fare": 1, "Paid": true}', '{"Fare": 20}'], "cents": ['{"Fare": 1.5}'],
             "text": ['{"Fare": "n/a", "Note": "x"}'], "both": ['{"Fare": 7}', '{"Fare": "free"}']}
    want = {("whole", 1.0, None), ("whole", 20.0, None), ("cents", 1.5, None), ("text", None, "n/a"),
            ("both", 7.0, None), ("both", None, "free")}
    for n, order in enumerate([("whole", "cents", "text", "both"), ("text", "whole", "both", "cents")]):
        dest, state = f"{tmp_path}/{n}/trips", f"{tmp_path}/{n}/_loads"
        for k in range(1, 5):
            table = api.append_deliveries(spark, [(i, records(spark, *loads[i])) for i in order[:k]], dest, state)
            rows = table.collect()
            assert len(rows) == sum(len(loads[i]) for i in order[:k])
        assert {(r["_load_id"], r["fare"], r["fare_text"]) for r in rows} == want
        assert [r["note"] for r in rows if r["_load_id"] == "text"] == ["x"]


@pytest.mark.parametrize("order", list(permutations(["1", "1.5", '"n/a"']))[:4])
def test_cursor_loads_know_rows_after_a_type_change(spark, tmp_path, order):
    dest, state = f"{tmp_path}/trips", f"{tmp_path}/_state"
    for run, fare in enumerate(order):
        body = f'{{"At": "2009-06-20 00:00:00", "Fare": {fare}}}'
        for again in range(2):
            rows = api.normalize_json_records(records(spark, body), f"load_{run}", ["page", "record_index"])
            loaded = api.load_incremental(rows, dest, state, "at", "2009-06-15 00:00:00", 2 * run + again)
            assert loaded == 1 - again
    rows = api.committed(spark, dest, state, "_run", "run").collect()
    assert {(r["fare"], r["fare_text"]) for r in rows} == {(1.0, None), (1.5, None), (None, "n/a")}
    assert {r["at"] for r in rows} == {dt.datetime(2009, 6, 20)}
