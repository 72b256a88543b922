"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.sinks.tables import create_table_as


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int], scratch: str) -> DataFrame:
    """``keys``, ``n`` and one column for each of ``percents``: exact percentiles of each group.

    With n values in order, numbered from 0, percentile p is the value at
    ``p / 100 * (n - 1)``, interpolated between its neighbours. NULL values
    don't count.

    Equal values are counted first, then all are put in one global order,
    cut into parts of even size. A value's rank is the size of its group's
    earlier parts plus its place in its own part. A group of any size is so
    spread over tasks, which a plain percentile would hold in one. The
    ordered counts go to the folder ``scratch``.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("times"))
    ordered = create_table_as(counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()), scratch)
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(*keys, "part").agg(F.sum("times").alias("times"))
             .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("part").alias("_part"),
                     F.coalesce(F.sum("times").over(earlier), F.lit(0)).alias("before"),
                     F.sum("times").over(Window.partitionBy(*keys)).alias("n")))
    same = [ordered[k].eqNullSafe(parts[f"_{k}"]) for k in keys]
    inside = Window.partitionBy(*keys, "part").orderBy("value")
    ranked = (ordered.join(parts, [*same, ordered["part"] == parts["_part"]])
              .withColumn("end", F.col("before") + F.sum("times").over(inside)))

    def at(place: Column) -> Column:
        return F.max(F.when((place < F.col("end")) & (place >= F.col("end") - F.col("times")), F.col("value").cast("double")))

    columns = []
    for name, percent in percents.items():
        hundredths = (F.col("n") - 1) * percent
        low, high = F.floor(hundredths / 100), F.ceil(hundredths / 100)
        share = F.max(hundredths % 100) / 100.0
        columns.append((at(low) + (at(high) - at(low)) * share).alias(name))
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *columns)
