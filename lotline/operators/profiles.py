"""Segment and category aggregates: lookups, market tables, category profiles, form options."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions import formatting
from lotline.operators import quantiles

SEGMENT = "Neighborhood_and_Category"


def segment_mean_lot(banded: DataFrame) -> DataFrame:
    """Mean lot area per segment key; a segment with no lot area takes the mean of all rows.

    The overall mean is a scalar subquery, evaluated once and inlined, rather than a join.
    """
    overall = banded.agg(F.avg("LotArea")).scalar()
    return (banded.where(F.col(SEGMENT).isNotNull())
            .groupBy(SEGMENT)
            .agg(F.avg("LotArea").alias("mean_lot_area"))
            .select(SEGMENT, F.coalesce(F.col("mean_lot_area"), overall).alias("mean_lot_area")))


def segment_price_table(serving: DataFrame) -> DataFrame:
    """Per populated segment: sales count, mean, lowest and highest price, mean lot area."""
    return (serving.groupBy(SEGMENT, "Neighborhood", "Cluster")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.avg("SalePrice").alias("mean_price"),
                 F.min("SalePrice").alias("min_price"),
                 F.max("SalePrice").alias("max_price"),
                 F.avg("LotArea").alias("mean_lot_area")))


PROFILE_COLUMNS = {"OverallQual": "mean_quality", "GrLivArea": "mean_liv_area",
                   "TotalBsmtSF": "mean_bsmt_area", "SalePrice": "mean_price"}


def cluster_profiles(banded: DataFrame, approximate: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Per category: means of grade, living area, basement area and price, gaps filled first.

    A gap is filled with the median of the same column within the same category, so the mean
    over all rows equals ``(sum of values + gaps * median) / rows``. With ``approximate`` the
    medians come from ``percentile_approx``, in the same pass as sums and counts.
    """
    rows = banded.where(F.col("Cluster").isNotNull())
    cols = list(PROFILE_COLUMNS)
    if approximate:
        aggs = [F.count(F.lit(1)).alias("sales")]
        for col in cols:
            c = F.col(col).cast("double")
            aggs += [F.sum(c).alias(f"_s_{col}"), F.count(c).alias(f"_n_{col}"),
                     F.percentile_approx(c, 0.5, accuracy).alias(f"_m_{col}")]
        stats = rows.groupBy("Cluster").agg(*aggs)
    else:  # the counted values behind the medians also give the sums
        counts = quantiles.counted_values(rows.withColumn("_row", F.lit(1)), ["Cluster"], [*cols, "_row"])
        n = {c: F.when(F.col("column") == c, F.col("_n")) for c in [*cols, "_row"]}
        stats = counts.groupBy("Cluster").agg(
            F.sum(n["_row"]).alias("sales"), *[F.sum(n[c] * F.col("_value")).alias(f"_s_{c}") for c in cols],
            *[F.coalesce(F.sum(n[c]), F.lit(0)).alias(f"_n_{c}") for c in cols])
        medians = quantiles.medians_of(counts, ["Cluster"], cols)
        stats = stats.join(medians.withColumnsRenamed({c: f"_m_{c}" for c in cols}), "Cluster", "left")
    out = [F.col("Cluster"), F.col("sales")]
    for col, name in PROFILE_COLUMNS.items():
        gaps = F.col("sales") - F.col(f"_n_{col}")
        filled = F.col(f"_s_{col}") + gaps * F.col(f"_m_{col}")
        out.append(F.when(F.col(f"_n_{col}") > 0, filled / F.col("sales")).alias(name))
    return stats.select(*out)


def describe_clusters(profiles: DataFrame) -> DataFrame:
    """One descriptive sentence per category from its profile."""
    return profiles.select(
        "Cluster",
        formatting.category_sentence(F.col("mean_quality"), F.col("mean_liv_area"),
                                     F.col("mean_price")).alias("description"))


def option_domains(serving: DataFrame) -> DataFrame:
    """Sorted distinct neighborhoods, categories and grades, numbered from 1 per domain."""
    def choice(domain: str, column: str, number: str):
        return F.struct(F.lit(domain).alias("domain"), F.col(column).cast("string").alias("value"),
                        F.expr(number).cast("bigint").alias("num"))

    values = serving.select(F.explode(F.array(
        choice("neighborhood", "Neighborhood", "NULL"), choice("cluster", "Cluster", "Cluster"),
        choice("quality", "OverallQual", "OverallQual"))).alias("_choice")).select("_choice.*").distinct()
    order = Window.partitionBy("domain").orderBy(F.col("num").asc_nulls_first(), "value")
    return values.select("domain", "value", F.row_number().over(order).cast("int")
                         .alias("position"))
