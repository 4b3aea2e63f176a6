"""How far two tables differ in the distribution of their columns, from 0 (not at all) to 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.session import materialize


def _tagged(one: DataFrame, other: DataFrame, cells: Column) -> DataFrame:
    """The cells of both tables, counted per column and value as ``n_one`` and ``n_other``."""
    sides = [side.select(cells.alias("_cell"), F.lit(is_one).alias("_one"))
             for side, is_one in ((one, True), (other, False))]
    return (sides[0].unionByName(sides[1]).select("_cell.*", "_one").where("value IS NOT NULL")
            .groupBy("column", "value").agg(F.count_if("_one").alias("n_one"),
                                            F.count_if(~F.col("_one")).alias("n_other")))


def _cells(cols: list[str], kind: str) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("value"))
                               for c in cols]))


def _with_all(cols: list[str], gaps: DataFrame) -> DataFrame:
    """A row for every column, also one without any value; no gap if either side has none."""
    every = gaps.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    n_one, n_other = F.coalesce("n_one", F.lit(0)), F.coalesce("n_other", F.lit(0))
    return every.join(gaps, "column", "left").select(
        "column", n_one.alias("n_one"), n_other.alias("n_other"),
        F.when((n_one > 0) & (n_other > 0), F.col("gap")).alias("gap"))


def number_gaps(one: DataFrame, other: DataFrame, cols: list[str]) -> DataFrame:
    """The largest difference, over all values v, between the shares of rows with a value up to v.

    Returns ``column``, the non-null values ``n_one`` and ``n_other``, and ``gap``, null if either is 0.
    The distinct values are sorted over the cluster by range. Each range is summed up alone and starts
    from the totals of the ranges before it, so that no task sees a whole column.
    """
    counts = materialize(_tagged(one, other, _cells(cols, "double")).repartitionByRange("column", "value")
                         .withColumn("_range", F.spark_partition_id()))
    sides = ("one", "other")
    column = Window.partitionBy("column")
    earlier = column.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.groupBy("column", "_range").agg(*[F.sum(f"n_{s}").alias(f"in_{s}") for s in sides])
    starts = inside.select(
        "column", "_range", *[F.coalesce(F.sum(f"in_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in sides],
        *[F.sum(f"in_{s}").over(column).alias(f"all_{s}") for s in sides])
    up_to = Window.partitionBy("column", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.col(f"before_{s}") + F.sum(f"n_{s}").over(up_to), F.col(f"all_{s}")) for s in sides]
    gaps = counts.join(starts, ["column", "_range"]).withColumn("gap", F.abs(shares[0] - shares[1]))
    return _with_all(cols, gaps.groupBy("column").agg(
        F.max("all_one").alias("n_one"), F.max("all_other").alias("n_other"), F.max("gap").alias("gap")))


def category_gaps(one: DataFrame, other: DataFrame, cols: list[str]) -> DataFrame:
    """Half the sum, over all values, of the differences between their shares; as ``number_gaps``."""
    counts = materialize(_tagged(one, other, _cells(cols, "string")))
    totals = counts.groupBy("column").agg(F.sum("n_one").alias("all_one"), F.sum("n_other").alias("all_other"))
    apart = F.abs(F.try_divide("n_one", "all_one") - F.try_divide("n_other", "all_other"))
    return _with_all(cols, counts.join(totals, "column").groupBy("column").agg(
        F.max("all_one").alias("n_one"), F.max("all_other").alias("n_other"), (F.sum(apart) / 2).alias("gap")))
