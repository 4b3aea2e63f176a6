"""Exact medians and ranks that never gather a column or a group in one task.

Spark's exact ``median`` aggregate keeps every distinct value of a group in one task. Here the
distinct values are counted, sorted over the cluster by range, and only the ranges that hold a
wanted rank are looked into, so that each task sees one range whatever the size of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.session import materialize


def counted_values(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """How often (``_n``) each non-null ``_value`` occurs in each ``column`` and group of equal ``keys``.

    The table is written once, sorted by range over the cluster. Rows with a null key are left out.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("_value"))
                                for c in cols]))
    by = [*keys, "column"]
    counts = (df.dropna(subset=keys) if keys else df).select(*keys, cells.alias("_cell")).select(
        *keys, "_cell.*").where("_value IS NOT NULL").groupBy(*by, "_value").agg(F.count("*").alias("_n"))
    return materialize(counts.repartitionByRange(*by, "_value").withColumn("_range", F.spark_partition_id()))


def group_ranks(df: DataFrame, keys: list[str], cols: list[str], ranks: dict[str, str]) -> DataFrame:
    """The values at given ranks, counted from 1, among the non-null values of ``cols``.

    ``ranks`` names each rank with an SQL expression over ``total``, the number of values. Returns
    ``keys``, ``column`` and the values as doubles, for each group of equal ``keys`` and column
    that has any. Rows with a null key count for nothing.
    """
    return ranks_of(counted_values(df, keys, cols), keys, ranks)


def ranks_of(counts: DataFrame, keys: list[str], ranks: dict[str, str]) -> DataFrame:
    """``group_ranks`` of values that ``counted_values`` has counted."""
    by = [*keys, "column"]
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*by, "_range").agg(F.sum("_n").alias("_inside")).select(
        *by, "_range", "_inside", F.coalesce(F.sum("_inside").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_inside").over(group).alias("total"))
    wanted = ranges.where(" OR ".join(f"(_before < {r} AND _before + _inside >= {r})"
                                      for r in (f"({rank})" for rank in ranks.values())))

    up_to = Window.partitionBy(*by, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(wanted, [*by, "_range"]).withColumn("_last", F.col("_before") + F.sum("_n").over(up_to))
    return ranked.groupBy(*by).agg(*[
        F.max(F.when((F.col("_last") >= F.expr(rank)) & (F.col("_last") - F.col("_n") < F.expr(rank)),
                     F.col("_value"))).alias(name) for name, rank in ranks.items()])


def group_medians(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The median of the non-null values of each of ``cols`` per group of equal ``keys``.

    Returns ``keys`` and the medians under the columns' names, as doubles; the mean of the two
    middle values where their number is even. Rows with a null key count for nothing, and a group
    without any value has no row. Without ``keys`` there is always one row.
    """
    return medians_of(counted_values(df, keys, cols), keys, cols)


def medians_of(counts: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """``group_medians`` of values that ``counted_values`` has counted."""
    middle = ranks_of(counts, keys, {"_low": "(total + 1) div 2", "_high": "total div 2 + 1"})
    return middle.groupBy(*keys).agg(*[
        F.max(F.when(F.col("column") == c, F.col("_low") / 2 + F.col("_high") / 2)).alias(c) for c in cols])


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """The median of each column; None for one without values."""
    return group_medians(df, [], cols).first().asDict() if cols else {}
