"""Records nested to any depth against a plain walk over the same JSON. All records are made up."""

from __future__ import annotations

import json
import random

import pytest

from ridelake.operators.record_tree import record_tables, with_ancestors


def plain_walk(record, name, tables, parents=()):
    """Rows of every table of one record, each with its positions from the root down."""
    row = {}

    def open_object(value, path):
        for key, v in value.items():
            if isinstance(v, dict):
                open_object(v, (*path, key))
            elif isinstance(v, list):
                child = "__".join((name, *path, key))
                for i, element in enumerate(v):
                    plain_walk(element if isinstance(element, dict) else {"value": element}, child, tables, (*parents, i))
            else:
                row["__".join((*path, key))] = v
    open_object(record, ())
    tables.setdefault(name, []).append((parents, row))


def test_tables_equal_a_plain_walk(spark, tmp_path):
    rng = random.Random(6)

    def stop():
        return {"zone": rng.choice(["5", "Astoria", None]), "at": rng.choice(["2020-01-02 03:04:05", None]), "fees": rng.choice([None, [], [1, 2.5]]),
                "place": rng.choice([None, {"lon": rng.random(), "tags": [{"t": "a"}, {"t": None}]}])}
    records = [{"id": i, "never": None, "trip": {"stops": [stop() for _ in range(rng.randint(0, 3))]}} for i in range(60)]
    df = spark.createDataFrame([(json.dumps(r),) for r in records] + [(None,)], "body string").repartition(5)
    tables = record_tables(df, "body", "trips", str(tmp_path))
    want = {}
    for r in records:
        plain_walk(r, "trips", want, ())
    assert set(tables) == {"trips", "trips__trip__stops", "trips__trip__stops__fees", "trips__trip__stops__place__tags"}
    assert "never" not in tables["trips"].columns
    assert dict(tables["trips__trip__stops"].dtypes)["at"] == "timestamp_ntz"
    assert dict(tables["trips__trip__stops"].dtypes)["zone"] == "string"

    for name, columns in (("trips__trip__stops__fees", ["value"]), ("trips__trip__stops__place__tags", ["t"])):
        rows = with_ancestors(tables, {"trips": ["id"], "trips__trip__stops": ["zone"], name: ["_list_idx", *columns]})
        expected = []
        for r in records:
            own = {}
            plain_walk(r, "trips", own, ())
            stops = own.get("trips__trip__stops", [])
            expected += [(r["id"], stops[where[0]][1]["zone"], where[1], row[columns[0]]) for where, row in own.get(name, [])]
        assert sorted(map(tuple, rows.collect()), key=str) == sorted(expected, key=str) and expected
    for table in tables.values():
        assert table.select("_id").distinct().count() == table.count()


def test_odd_records(spark, tmp_path):
    def tables(name, *bodies):
        return record_tables(spark.createDataFrame([(b,) for b in bodies], "body string"), "body", "r", str(tmp_path / name))
    nested = tables("lists", '{"a": [[1, 2], [], null, [3]]}', '{"a": null}', "{}")
    assert nested["r"].count() == 3 and nested["r__a"].count() == 4
    assert sorted(r["value"] for r in nested["r__a__value"].collect()) == [1, 2, 3]
    mixed = tables("mixed", '{"x": 1, "OBJECT<": {"`": "s"}}', '{"x": {"y": 2}}', '{"x": "t"}')["r"]
    assert {r["x"] for r in mixed.collect()} == {"1", '{"y":2}', "t"} and "OBJECT<__`" in mixed.columns
    with pytest.raises(ValueError, match="share a column name"):
        tables("clash", '{"a": {"b": 1}, "a__b": 2}')
    with pytest.raises(ValueError, match="JSON objects"):
        tables("list", "[1]")
    assert tables("bare", "{}", '{"a": {}}', '{"a": null}')["r"].count() == 3
    assert tables("none", None)["r"].count() == 0
