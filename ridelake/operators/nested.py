"""Nested and semi-structured records: flatten, unnest, names, types and ids.

The operators generate column expressions from the schema, so the work
stays inside Spark's JVM code instead of a per-record Python library.
JSON text is parsed into Spark's ``VARIANT`` type; the JSON kind of each
value (integer, decimal, text, null) is read from the variant, so type
inference is one distributed aggregate over (key, kind) pairs whose
small result decides the column types.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import snake_case

#: Separator between the parts of a flattened column name.
SEP = "__"

#: Text that counts as a timestamp when inferring types.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
#: Text that counts as a decimal number (white space around it allowed).
DECIMAL_TEXT = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*$"
#: Text that counts as a whole number (white space around it allowed).
WHOLE_TEXT = r"^\s*[-+]?\d+\s*$"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten(df: DataFrame, sep: str = SEP, keep: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """Nested struct fields become top-level columns named by their path.

    ``coordinates.start.lon`` becomes ``coordinates__start__lon``; a NULL
    struct gives NULL in all of its columns. Arrays are left as they are
    (see :func:`unnest`); ``drop`` removes top-level columns first.
    """
    cols: list[Column] = []

    def walk(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, [*path, f.name])
        else:
            cols.append(F.col(".".join(_quote(p) for p in path)).alias(sep.join(path)))

    for f in df.schema.fields:
        if f.name in drop:
            continue
        if f.name in keep:
            cols.append(F.col(_quote(f.name)))
        else:
            walk(f.dataType, [f.name])
    return df.select(*cols)


def extract_paths(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick nested paths into flat columns: ``{"start_lon": "coordinates.start.lon"}``."""
    return df.select(*[F.col(".".join(_quote(p) for p in path.split("."))).alias(name)
                       for name, path in mapping.items()])


def child_id(parent_id: Column, path: str, index: Column) -> Column:
    """Stable id of a list element: hash of its parent id, list path and position."""
    return F.md5(F.concat_ws("/", parent_id, F.lit(path), index.cast("string")))


def unnest(df: DataFrame, list_col: str, parent_id_col: str = "_id", sep: str = SEP) -> DataFrame:
    """One row per element of ``list_col``, linked to its parent row.

    Element struct fields are flattened; the row carries ``_parent_id``,
    ``_list_idx`` (0-based) and its own ``_id``. A NULL or empty list
    gives no rows.
    """
    exploded = df.select(F.col(parent_id_col).alias("_parent_id"),
                         F.posexplode(list_col).alias("_list_idx", "_element"))
    elem_type = df.schema[list_col].dataType.elementType
    if isinstance(elem_type, T.StructType):
        fields = flatten(exploded.select("_element", "_parent_id", "_list_idx"), sep=sep,
                         keep=["_parent_id", "_list_idx"])
        renamed = fields.toDF(*[c[len("_element" + sep):] if c.startswith("_element" + sep) else c
                                for c in fields.columns])
    else:
        renamed = exploded.withColumnRenamed("_element", "value")
    value_cols = [c for c in renamed.columns if c not in ("_parent_id", "_list_idx")]
    return renamed.select(*value_cols, "_parent_id", F.col("_list_idx").cast("bigint"),
                          child_id(F.col("_parent_id"), list_col, F.col("_list_idx")).alias("_id"))


def normalize_names(df: DataFrame) -> DataFrame:
    """Snake-case every column name; raise when two names collide."""
    names = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def add_load_ids(df: DataFrame, load_id: str, id_parts: Sequence[Column | str]) -> DataFrame:
    """Add ``_load_id`` and a stable text ``_id`` hashed from ``id_parts``."""
    parts = [F.col(p) if isinstance(p, str) else p for p in id_parts]
    return df.withColumns({
        "_load_id": F.lit(load_id),
        "_id": F.md5(F.concat_ws("/", F.lit(load_id), *[p.cast("string") for p in parts])),
    })


def with_source_position(df: DataFrame) -> DataFrame:
    """Add the file and row position of each row of a Parquet scan.

    The pair is unique per row, identical copies included, and stays the
    same when the same files are read again: a basis for stable row ids.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_src_file"),
                     F.col("_metadata.row_index").alias("_src_row"))


# ---------------------------------------------------------------------------
# JSON records
# ---------------------------------------------------------------------------

def json_array_records(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of a JSON array held as text: ``record_index`` and ``record``.

    ``record`` is a ``VARIANT``; a NULL or empty array gives no rows.
    """
    return df.select(*keep, F.posexplode(F.from_json(text_col, "array<variant>"))
                     .alias("record_index", "record"))


def json_field(record: Column | str, key: str, dtype: str) -> Column:
    """Field ``key`` of a variant record as ``dtype`` (NULL if missing, null or not castable)."""
    rec = F.col(record) if isinstance(record, str) else record
    path = "$['" + key.replace("'", "\\'") + "']"
    return F.try_variant_get(rec, path, dtype)


def json_kind(value: Column) -> Column:
    """JSON kind of a variant value: null, int, decimal, string, boolean or other."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull() | (schema == "VOID"), F.lit("null"))
             .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
             .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
             .when(schema == "STRING", F.lit("string"))
             .when(schema == "BOOLEAN", F.lit("boolean"))
             .otherwise(F.lit("other")))


#: Type name of a key that holds numbers in some records and other text in others.
MIXED = "mixed"


def infer_json_types(records: DataFrame, record_col: str = "record", split_mixed: bool = False) -> dict[str, str]:
    """Spark type name of every key of the variant records (``None`` for null-only keys).

    One aggregate over (key, kind) pairs: numbers stay numbers (``bigint``
    when every value is a JSON integer, else ``double``); a key mixing
    numbers with numeric text becomes a number; text that always reads as
    ``YYYY-MM-DD HH:MM:SS`` becomes a timestamp; other text stays text. A
    key with numbers and text that is none becomes text, or ``MIXED`` with
    ``split_mixed``. Only the per-key counts reach the driver.
    """
    spark = records.sparkSession
    pairs = spark.sql(
        f"SELECT e.key AS key, e.value AS value FROM {{df}}, LATERAL variant_explode({_quote(record_col)}) e",
        df=records)
    kind = json_kind(F.col("value"))
    text = F.try_variant_get("value", "$", "string")
    stats = (pairs.select("key", kind.alias("kind"), text.alias("text"))
             .groupBy("key")
             .agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}")
                    for k in ("int", "decimal", "string", "boolean", "other")],
                  F.count_if((F.col("kind") == "string") & ~F.col("text").rlike(TIMESTAMP_TEXT)).alias("n_not_ts"),
                  F.count_if((F.col("kind") == "string") & ~F.col("text").rlike(DECIMAL_TEXT)).alias("n_not_num"),
                  F.count_if((F.col("kind") == "string") & ~F.col("text").rlike(WHOLE_TEXT)).alias("n_not_whole"))
             .collect())
    out: dict[str, str] = {}
    for r in sorted(stats, key=lambda r: r["key"]):
        n_num = r["n_int"] + r["n_decimal"]
        if r["n_other"]:
            out[r["key"]] = "string"
        elif n_num + r["n_string"] + r["n_boolean"] == 0:
            out[r["key"]] = None
        elif r["n_boolean"] and not (n_num or r["n_string"]):
            out[r["key"]] = "boolean"
        elif r["n_string"] and not n_num:
            out[r["key"]] = "timestamp_ntz" if r["n_not_ts"] == 0 else "string"
        elif r["n_string"] and r["n_not_num"]:
            out[r["key"]] = MIXED if split_mixed else "string"
        elif r["n_decimal"] == 0 and r["n_not_whole"] == 0:
            out[r["key"]] = "bigint"
        else:
            out[r["key"]] = "double"
    return out


def json_number(record: Column | str, key: str) -> Column:
    """Field ``key`` as a double: a JSON number, or a decimal number written as text."""
    value = json_field(record, key, "variant")
    kind = json_kind(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(kind.isin("int", "decimal"), F.try_variant_get(value, "$", "double"))
             .when((kind == "string") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double")))


def typed_json_columns(types: dict[str, str | None], record_col: str = "record",
                       hints: dict[str, str] | None = None) -> list[Column]:
    """Columns for the inferred (or hinted) types, snake-cased, null-only keys left out.

    ``hints`` maps a normalized column name to the Spark type it must get.
    """
    hints = hints or {}
    cols = []
    for key, dtype in types.items():
        name = snake_case(key)
        dtype = hints.get(name, dtype)
        if dtype is None:
            continue
        if dtype == MIXED:
            cols += split_mixed_types(key, record_col, name)
            continue
        if dtype == "timestamp_ntz":
            expr = json_field(record_col, key, "string").try_cast("timestamp_ntz")
        elif dtype == "bigint":
            number = json_number(record_col, key)
            expr = F.when(number % 1 == 0, number.try_cast("bigint"))
        elif dtype == "double":
            expr = json_number(record_col, key)
        else:
            expr = json_field(record_col, key, dtype)
        cols.append(expr.alias(name))
    return cols


def split_mixed_types(key: str, record_col: str = "record", name: str | None = None) -> list[Column]:
    """A field that is sometimes a number and sometimes text, as two columns.

    ``<name>`` holds the number: the JSON number, or the decimal number
    written in a JSON string (white space ignored), else NULL.
    ``<name>_text`` holds the original string when the JSON value is one.
    """
    name = name or snake_case(key)
    value = json_field(record_col, key, "variant")
    text = F.when(json_kind(value) == "string", F.try_variant_get(value, "$", "string"))
    return [json_number(record_col, key).alias(name), text.alias(f"{name}_text")]


def normalize_json_records(records: DataFrame, load_id: str, id_parts: Sequence[str],
                           record_col: str = "record", hints: dict[str, str] | None = None,
                           keep: Iterable[str] = (), split_mixed: bool = False) -> DataFrame:
    """Flat, typed, snake-cased table of variant records with load and row ids.

    ``id_parts`` name the columns that locate a record in its source (for
    a paged API: page and position), so ids differ between identical
    records and repeat on a rerun. With ``split_mixed`` a key that holds
    numbers and text gives two columns (see :func:`split_mixed_types`).
    """
    types = infer_json_types(records, record_col, split_mixed)
    cols = typed_json_columns(types, record_col, hints)
    pos = [f"_pos_{i}" for i in range(len(id_parts))]
    typed = records.select(*keep, *cols, *[F.col(p).alias(a) for p, a in zip(id_parts, pos)])
    return add_load_ids(typed, load_id, pos).drop(*pos)
