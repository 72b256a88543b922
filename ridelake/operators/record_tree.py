"""JSON records nested to any depth as a root table and linked child tables.

The schema comes from the records alone, merged by Spark over all of them.
Fields of objects become columns named by their path; each list becomes a
child table of its own, however deep it lies. A child row carries its
parent's id and its position in the list.

The records are parsed once and stored. Each table then reads only its own
columns of that copy, and no list is ever collected anew.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import to_ts
from ridelake.operators.nested import SEP, TIMESTAMP_TEXT, child_id, with_source_position
from ridelake.sinks.tables import create_table_as

#: Columns that link the tables; records can't have fields of these names at the top of a table.
LINKS = ("_id", "_parent_id", "_list_idx")


def _readable(dtype: T.DataType) -> T.DataType | None:
    """The type to read a field with; None for one that is null or an object without fields in all records."""
    if isinstance(dtype, T.StructType):
        fields = [(f.name, _readable(f.dataType)) for f in dtype.fields]
        return T.StructType([T.StructField(name, t) for name, t in fields if t is not None]) \
            if any(t is not None for _, t in fields) else None
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_readable(dtype.elementType) or T.StringType())
    if isinstance(dtype, T.NullType):
        return None
    if isinstance(dtype, T.DecimalType):
        return T.DoubleType() if dtype.scale else T.DecimalType(38, 0)
    # Values of more than one kind are kept as they are written.
    return T.StringType() if isinstance(dtype, T.VariantType) else dtype


def inferred_schema(records: DataFrame, column: str) -> T.StructType:
    """The merged schema of JSON objects held as text; fields that are always null are left out.

    Records without any field get one called ``value``, as a table needs a column.
    """
    found = records.agg(F.schema_of_variant_agg(F.parse_json(column))).collect()[0][0]
    # The name of a field may hold anything and stands in back quotes then.
    ddl = re.sub(r"`(?:[^`]|``)*`|\bOBJECT<", lambda m: m[0] if m[0][0] == "`" else "STRUCT<", found)
    dtype = T.StructType() if ddl == "VOID" else T.DataType.fromDDL(ddl)
    if not isinstance(dtype, T.StructType):
        raise ValueError(f"records have to be JSON objects, not {found}")
    return _readable(dtype) or T.StructType([T.StructField("value", T.StringType())])


def _walk(value: Column, dtype: T.DataType, path: tuple[str, ...] = ()) -> list[tuple[str, Column, T.DataType]]:
    """Name, expression and type of every value and list below ``value``, objects opened."""
    if isinstance(dtype, T.StructType):
        return [x for f in dtype.fields for x in _walk(value.getField(f.name), f.dataType, (*path, f.name))]
    return [(SEP.join(path) or "value", value, dtype)]


def _with_times(rows: DataFrame) -> DataFrame:
    """Text columns whose every value is a time become timestamps; one pass finds them all."""
    texts = [f.name for f in rows.schema.fields if f.dataType == T.StringType() and f.name not in LINKS]
    if not texts:
        return rows
    quoted = {name: F.col("`" + name.replace("`", "``") + "`") for name in texts}
    counts = rows.agg(*[F.struct(F.count(c), F.count_if(c.isNotNull() & (~c.rlike(TIMESTAMP_TEXT) | to_ts(c).isNull())))
                        for c in quoted.values()]).collect()[0]
    return rows.withColumns({name: to_ts(c) for (name, c), (n, other) in zip(quoted.items(), counts) if n and not other})


def record_tables(records: DataFrame, column: str, root: str, dest: str) -> dict[str, DataFrame]:
    """Write the tables of JSON records under ``dest`` and return them by name.

    ``column`` holds one JSON object a row, as text. The root table is
    called ``root``; the list at ``a.b`` of a record gives ``<root>__a__b``,
    lists inside it append to that name. ``_id`` is unique in each table,
    ``_parent_id`` names the row a list belongs to and ``_list_idx`` the
    0-based position. Lists of plain values have one column ``value``.

    Null or empty lists give no rows, a null object nulls, and a null
    element a row of nulls. Rows that are null are left out. Text stays
    text, also where it looks like a number, unless every value of a column
    reads as ``YYYY-MM-DD HH:MM:SS``. Two fields whose paths give the same
    column name raise an error.
    """
    schema = inferred_schema(records, column)
    parsed = create_table_as(records.where(F.col(column).isNotNull())
                             .select(F.from_json(column, schema).alias("record")), f"{dest}/_records")
    top = with_source_position(parsed).select(
        F.md5(F.concat_ws("/", "_src_file", F.col("_src_row").cast("string"))).alias("_id"), "record")
    tables: dict[str, DataFrame] = {}

    def write(rows: DataFrame, name: str, links: list[str]) -> None:
        found = _walk(F.col("record"), rows.schema["record"].dataType)
        lists = [x for x in found if isinstance(x[2], T.ArrayType)]
        values = [x for x in found if not isinstance(x[2], T.ArrayType)]
        names = [n.lower() for n, *_ in values] + list(LINKS)
        if len(set(names)) < len(names):
            raise ValueError(f"fields of {name} share a column name: {sorted(n for n in names if names.count(n) > 1)}")
        flat = rows.select(*[value.alias(n) for n, value, _ in values], *links)
        tables[name] = create_table_as(_with_times(flat), f"{dest}/{name}")
        for path, value, _ in lists:
            inside = rows.select(F.col("_id").alias("_parent_id"), F.posexplode(value).alias("_list_idx", "record"))
            inside = inside.withColumn("_list_idx", F.col("_list_idx").cast("bigint"))
            write(inside.withColumn("_id", child_id(F.col("_parent_id"), path, F.col("_list_idx"))),
                  name + SEP + path, list(LINKS))
    write(top, root, ["_id"])
    return tables


def with_ancestors(tables: dict[str, DataFrame], wanted: dict[str, list[str]]) -> DataFrame:
    """Rows of the last table of ``wanted`` with columns of its ancestors, found through the parent ids.

    ``wanted`` maps table names, from the root down without gaps, to the
    columns to take; the result has them in that order.
    """
    def side(name: str, depth: int) -> DataFrame:
        links = [F.col(c).alias(f"{c}_{depth}") for c in LINKS[:2] if c in tables[name].columns]
        return tables[name].select(*wanted[name], *links)
    sides = [side(name, depth) for depth, name in enumerate(wanted)]
    joined = reduce(lambda a, b: a.join(b[1], F.col(f"_id_{b[0]}") == F.col(f"_parent_id_{b[0] + 1}")),
                    enumerate(sides[1:]), sides[0])
    return joined.select(*[c for columns in wanted.values() for c in columns])
