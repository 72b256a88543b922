"""Relational building blocks: dedupe, bounded broadcast, dimension joins,
orphan detection, banding and top-k.

They are plain functions from DataFrames to DataFrames. Joins against a
dimension broadcast it only after checking its row count, and fall back
to Spark's own join choice beyond that bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest dimension (in rows) that the joins broadcast.
BROADCAST_MAX_ROWS = 200_000

#: Plan size estimates (bytes, from stored file sizes) below this are small
#: enough to broadcast without counting: even at twenty times the stored
#: size the table stays far under a broadcast's memory budget.
BROADCAST_ESTIMATE_BYTES = 2 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (file sizes for scans), if it has one."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small.

    A plan whose estimate (from the stored file sizes) is tiny is
    broadcast directly; otherwise the rows are counted, up to
    ``max_rows + 1``. A dimension that grows past the bound is joined by
    Spark's shuffle strategies instead of being shipped to every executor.
    """
    est = estimated_bytes(df)
    if est is not None and est <= BROADCAST_ESTIMATE_BYTES:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def sort_keys(df: DataFrame, first: Sequence[str]) -> list[Column]:
    """``first`` columns, then every other column in table order, ascending, NULL last."""
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).asc_nulls_last() for c in [*first, *rest]]


def dedupe(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under a total order.

    Planned as a window with ``row_number() = 1``; Spark applies a group
    limit on both sides of the shuffle, so a hot key shrinks to one row
    per map task before it is shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_row_number", F.row_number().over(w))
              .where(F.col("_row_number") == 1)
              .drop("_row_number"))


def join_dimension_roles(fact: DataFrame, dim: DataFrame, key: str,
                         roles: dict[str, str], columns: Sequence[str],
                         how: str = "inner") -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps the fact's foreign-key column to the prefix of that
    role, e.g. ``{"pickup_locationid": "pickup_", "dropoff_locationid":
    "dropoff_"}``; the dimension's ``columns`` arrive as ``<prefix><col>``.
    """
    out = fact
    for fk, prefix in roles.items():
        side = dim.select(F.col(key).alias(f"_{prefix}key"),
                          *[F.col(c).alias(f"{prefix}{c}") for c in columns])
        side = bounded_broadcast(side)
        out = out.join(side, out[fk] == side[f"_{prefix}key"], how).drop(f"_{prefix}key")
    return out


def flag_matches(fact: DataFrame, dim_keys: DataFrame, key: str,
                 fks: Sequence[str]) -> DataFrame:
    """Add ``_has_<fk>`` booleans: whether each non-null key exists in the dimension.

    Uses one broadcast left join per key instead of ``NOT IN``, which
    would plan as a nested loop and find nothing once the dimension held
    a NULL.
    """
    keys = bounded_broadcast(dim_keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct())
    out = fact
    for fk in fks:
        side = keys.select(F.col(key).alias(f"_k_{fk}"), F.lit(True).alias(f"_has_{fk}"))
        out = (out.join(side, out[fk] == side[f"_k_{fk}"], "left")
                  .drop(f"_k_{fk}")
                  .withColumn(f"_has_{fk}", F.coalesce(F.col(f"_has_{fk}"), F.lit(False))))
    return out


def find_orphans(fact: DataFrame, dim: DataFrame, key: str, fks: Sequence[str]) -> DataFrame:
    """Fact rows where any non-null foreign key is missing from the dimension."""
    flagged = flag_matches(fact, dim, key, fks)
    cond = None
    for fk in fks:
        c = F.col(fk).isNotNull() & ~F.col(f"_has_{fk}")
        cond = c if cond is None else cond | c
    return flagged.where(cond).drop(*[f"_has_{fk}" for fk in fks])


def unmatched_dimension_rows(dim: DataFrame, key: str, fact: DataFrame, fk: str) -> DataFrame:
    """Dimension rows that no fact row references.

    The fact side is reduced to the distinct keys that exist in the
    dimension (so at most one row per dimension key) before the anti
    join, which keeps the big table out of any shuffle join.
    """
    dim_keys = bounded_broadcast(dim.select(F.col(key).alias("_dim_key")))
    used = (fact.select(F.col(fk).alias("_dim_key"))
                .join(dim_keys, "_dim_key", "left_semi")
                .distinct())
    return dim.join(bounded_broadcast(used), dim[key] == used["_dim_key"], "left_anti")


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band ``(edges[i-1], edges[i]]`` holding ``value``.

    ``labels`` has one more entry than ``edges``; the last label takes
    values above the last edge. NULL values get no band.
    """
    expr = F.when(value <= edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(value <= edge, F.lit(label))
    return expr.when(value > edges[-1], F.lit(labels[-1]))


def count_in_bands(df: DataFrame, value: Column, edges: Sequence[float],
                   labels: Sequence[str], label_col: str = "band",
                   count_col: str = "trips") -> DataFrame:
    """One row per band with its row count, zero for empty bands.

    A single global aggregate of one conditional count per band, then a
    ``stack`` into rows: one pass over the data and no join.
    """
    b = band(value, edges, labels)
    counts = df.agg(*[F.count_if(b == F.lit(lbl)).alias(f"_n{i}") for i, lbl in enumerate(labels)])
    stack_args = ", ".join(f"'{lbl}', _n{i}" for i, lbl in enumerate(labels))
    return counts.selectExpr(f"stack({len(labels)}, {stack_args}) AS ({label_col}, {count_col})")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order_by`` (planned as a take-ordered)."""
    return df.orderBy(*order_by).limit(k)
