"""Data-quality checks: unique, not null, relationships, accepted values, freshness.

Each ``*_failures`` function returns the failing rows, so a failure can
be inspected. :func:`check_counts` computes the failure counts of many
checks on one table with a single aggregate pass (plus one grouped pass
per uniqueness check) and returns one row per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import seconds_between
from ridelake.operators.relational import flag_matches


@dataclass(frozen=True)
class NotNull:
    column: str
    test = "not_null"


@dataclass(frozen=True)
class Unique:
    column: str
    test = "unique"


@dataclass(frozen=True)
class Relationship:
    column: str
    parent: DataFrame
    parent_key: str
    test = "relationships"


@dataclass(frozen=True)
class AcceptedValues:
    column: str
    values: tuple
    test = "accepted_values"


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key is missing from the parent."""
    flagged = flag_matches(child, parent, field, [column])
    return (flagged.where(F.col(column).isNotNull() & ~F.col(f"_has_{column}"))
                   .drop(f"_has_{column}"))


def accepted_values_failures(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose non-null value is outside ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def freshness(df: DataFrame, ts_col: str, now: str, max_age_seconds: int,
              label: Column | None = None) -> DataFrame:
    """Newest value of ``ts_col``, its age at ``now`` and a pass / error status."""
    now_ts = F.lit(now).cast("timestamp_ntz")
    aggs = [F.max(ts_col).alias("newest")]
    out = df.agg(*aggs) if label is None else df.groupBy(label).agg(*aggs)
    age = seconds_between(F.col("newest"), now_ts)
    return (out.withColumn("age_seconds", age)
               .withColumn("status", F.when(F.col("age_seconds") > max_age_seconds, "error")
                                      .otherwise("pass")))


def check_counts(df: DataFrame, checks: Sequence) -> DataFrame:
    """Failure counts ``(column_name, test, failures)`` of ``checks`` on ``df``.

    Not-null, relationship and accepted-value checks share one aggregate
    pass over ``df`` joined with broadcast match flags. A uniqueness
    check needs a grouped pass on its column. Relationship and accepted
    value failures count rows and distinct values respectively.
    """
    flagged = df
    for chk in checks:
        if isinstance(chk, Relationship):
            flagged = flag_matches(flagged, chk.parent, chk.parent_key, [chk.column])
    aggs = []
    simple = []
    for i, chk in enumerate(checks):
        c = F.col(chk.column)
        if isinstance(chk, NotNull):
            aggs.append(F.count_if(c.isNull()).alias(f"_f{i}"))
        elif isinstance(chk, Relationship):
            aggs.append(F.count_if(c.isNotNull() & ~F.col(f"_has_{chk.column}")).alias(f"_f{i}"))
        elif isinstance(chk, AcceptedValues):
            bad = F.when(c.isNotNull() & ~c.isin(list(chk.values)), c)
            aggs.append(F.count_distinct(bad).alias(f"_f{i}"))
        else:
            continue
        simple.append((i, chk))
    parts = []
    if simple:
        stack = ", ".join(f"'{chk.column}', '{chk.test}', CAST(_f{i} AS BIGINT)" for i, chk in simple)
        parts.append(flagged.agg(*aggs).selectExpr(
            f"stack({len(simple)}, {stack}) AS (column_name, test, failures)"))
    for chk in checks:
        if isinstance(chk, Unique):
            parts.append(unique_failures(df, chk.column).agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(chk.column).alias("column_name"),
                                 F.lit(chk.test).alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["NotNull", "Unique", "Relationship", "AcceptedValues", "check_counts",
           "not_null_failures", "unique_failures", "relationship_failures",
           "accepted_values_failures", "freshness"]
