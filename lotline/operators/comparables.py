"""Per-request lookups against the sales table, written as joins over whole request tables.

Each valuation request asks the same questions of the sales: which lot size to value it at,
the segment's mean price, the nearest comparable sale, and how other neighborhoods compare at
this lot size or price. Equality lookups are equi-joins; band and nearest-value questions use
the sort-and-carry plans of :mod:`lotline.operators.bands` instead of nested-loop joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions import features, parsing
from lotline.operators import bands
from lotline.session import materialize

LOT_TOLERANCE = 0.20
PRICE_TOLERANCE = 0.10
MIN_PRICE_BAND_SALES = 3
TOP_NEIGHBORHOODS = 5


def resolve_lot_area(valid: DataFrame, segment_lots: DataFrame, serving: DataFrame) -> DataFrame:
    """The lot area each valid request is valued at: given, else segment mean, else global mean.

    ``valid`` has request_id, Neighborhood, cluster and the raw LotArea text. The global mean
    is a scalar subquery over the serving rows, evaluated once.
    """
    overall = serving.agg(F.avg("LotArea")).scalar()
    keyed = valid.select("request_id", "LotArea",
                         features.segment_key(F.col("Neighborhood"), F.col("cluster"))
                         .alias("segment_key"))
    lots = segment_lots.select(F.col("Neighborhood_and_Category").alias("segment_key"),
                               "mean_lot_area")
    given = parsing.parse_lot_text(F.col("LotArea"))
    joined = keyed.join(lots, "segment_key", "left")
    return joined.select(
        "request_id", "segment_key",
        F.coalesce(given, F.col("mean_lot_area"), overall).alias("lot_area_used"),
        F.when(given.isNotNull(), F.lit("given"))
        .when(F.col("mean_lot_area").isNotNull(), F.lit("segment"))
        .otherwise(F.lit("global")).alias("lot_source"))


def segment_mean_price(valid: DataFrame, serving: DataFrame) -> DataFrame:
    """Mean sale price of each request's segment, and that mean rounded to a whole dollar."""
    means = (serving.groupBy("Neighborhood", "Cluster")
             .agg(F.avg("SalePrice").alias("avg_price"))
             .withColumnRenamed("Cluster", "cluster"))
    return (valid.select("request_id", "Neighborhood", "cluster")
            .join(means, ["Neighborhood", "cluster"], "left")
            .select("request_id", "avg_price",
                    F.round(F.col("avg_price"), 0).alias("stand_in_price")))


@dataclass
class SalesIndex:
    """Serving rows reduced for the band and nearest-value lookups, prepared once and reused
    by every batch of requests answered against the same sales."""

    nearest: DataFrame
    lot_band: DataFrame
    price_band: DataFrame


NEAREST_KEYS = ["Neighborhood", "Cluster"]
NEAREST_PAYLOAD = ["SalePrice", "OverallQual"]


def _lot_measures() -> dict:
    return {"price": F.col("SalePrice")}


def _price_measures() -> dict:
    return {"q": F.col("OverallQual"), "liv": F.col("GrLivArea"), "lot": F.col("LotArea")}


def _price_points(serving: DataFrame) -> DataFrame:
    return serving.where(F.col("GrLivArea").isNotNull())


def index_sales(serving: DataFrame) -> SalesIndex:
    """Reduce the serving rows once for :func:`nearest_comparable`, :func:`lot_band_prices` and
    :func:`price_band_profiles`."""
    return SalesIndex(
        bands.reduce_nearest_points(serving, NEAREST_KEYS, "LotArea", "Id", NEAREST_PAYLOAD),
        bands.reduce_band_points(serving, "Neighborhood", "LotArea", _lot_measures()),
        bands.reduce_band_points(_price_points(serving), "Neighborhood", "SalePrice",
                                 _price_measures()))


def nearest_comparable(requests: DataFrame, serving: DataFrame,
                       index: SalesIndex | None = None) -> DataFrame:
    """The sale of the request's segment with the closest lot area; lowest Id on a tie.

    ``requests`` has request_id, Neighborhood, cluster and lot_area_used.
    """
    probes = requests.select("Neighborhood", F.col("cluster").alias("Cluster"),
                             F.col("lot_area_used").alias("LotArea"))
    nearest = bands.nearest_points(serving, probes, NEAREST_KEYS, "LotArea", "Id",
                                   NEAREST_PAYLOAD, index.nearest if index else None)
    nearest = nearest.select(F.col("Neighborhood").alias("_n"), F.col("Cluster").alias("_k"),
                             F.col("LotArea").alias("_l"), "best")
    joined = requests.join(
        nearest,
        (F.col("Neighborhood") == F.col("_n")) & (F.col("cluster") == F.col("_k"))
        & (F.col("lot_area_used") == F.col("_l")), "left")
    best = F.col("best")
    found = best.isNotNull()
    return joined.select(
        "request_id", found.alias("found"),
        best["id"].alias("comp_id"), best["SalePrice"].alias("price"),
        best["v"].alias("lot_area"), best["OverallQual"].alias("quality"),
        F.when(found, F.col("Neighborhood")).alias("neighborhood"),
        F.when(found, F.col("cluster")).alias("cluster"))


def lot_band_prices(requests: DataFrame, serving: DataFrame,
                    tolerance: float = LOT_TOLERANCE, index: SalesIndex | None = None,
                    ends_only: bool = False) -> DataFrame:
    """Mean price and count per other neighborhood over sales with a lot within the band.

    The band is ``[L * (1 - tolerance), L * (1 + tolerance)]``, inclusive, in any category. With
    ``ends_only`` a request gets only the few neighborhoods that :func:`size_comparison` can name.
    """
    req = requests.select(
        "request_id", F.col("Neighborhood").alias("own"),
        (F.col("lot_area_used") * F.lit(1 - tolerance)).alias("lo"),
        (F.col("lot_area_used") * F.lit(1 + tolerance)).alias("hi"))
    reduced = index.lot_band if index else bands.reduce_band_points(serving, "Neighborhood", "LotArea", _lot_measures())
    wanted = req.select("lo", "hi")
    if ends_only:  # two at each end, of which one may be the request's own
        wanted = materialize(bands.promising_groups(wanted, serving, "Neighborhood", "LotArea", _lot_measures(), "price",
                                                    k=2, lowest=True, reduced=reduced))
    agg = bands.band_aggregates(wanted, serving, "Neighborhood", "LotArea", _lot_measures(), reduced)
    agg = agg.select("lo", "hi", F.col("Neighborhood").alias("neighborhood"),
                     (F.col("price") / F.col("n")).alias("mean_price"), F.col("n").alias("sales"))
    if ends_only:
        band = Window.partitionBy("lo", "hi")
        agg = (agg.withColumn("_dear", F.row_number().over(band.orderBy(F.desc("mean_price"), "neighborhood")))
               .withColumn("_cheap", F.row_number().over(band.orderBy("mean_price", "neighborhood")))
               .where("_dear <= 2 OR _cheap <= 2"))
    return (req.join(agg, ["lo", "hi"]).where("neighborhood != own")
            .select("request_id", "neighborhood", "mean_price", "sales"))


def size_comparison(requests: DataFrame, lot_bands: DataFrame) -> DataFrame:
    """Dearest and cheapest other neighborhood per request; a tie goes to the first name."""
    ends = (lot_bands.groupBy("request_id")
            .agg(F.min(F.struct((-F.col("mean_price")).alias("k"),
                                F.col("neighborhood").alias("n"))).alias("hi"),
                 F.min(F.struct(F.col("mean_price").alias("k"),
                                F.col("neighborhood").alias("n"))).alias("lo")))
    joined = requests.select("request_id", "lot_area_used").join(ends, "request_id", "left")
    return joined.select(
        "request_id", F.col("hi").isNotNull().alias("found"),
        F.col("lot_area_used").alias("target_lot_area"),
        F.col("hi.n").alias("highest_neighborhood"), (-F.col("hi.k")).alias("highest_price"),
        F.col("lo.n").alias("lowest_neighborhood"), F.col("lo.k").alias("lowest_price"))


def price_band_profiles(requests: DataFrame, serving: DataFrame,
                        tolerance: float = PRICE_TOLERANCE,
                        min_sales: int = MIN_PRICE_BAND_SALES, index: SalesIndex | None = None,
                        best: int | None = None) -> DataFrame:
    """Per other neighborhood: mean grade, living and lot area of sales near the price.

    ``requests`` has request_id, Neighborhood, run_price_comparison and ``price`` (the
    prediction). Only requests asking for the comparison with a price above 0 take part; sales
    missing a living area are left out before the count of at least ``min_sales``. With ``best``
    a request gets only the neighborhoods that can be among its first ``best`` by mean grade.
    """
    req = (requests.where(F.col("run_price_comparison") & (F.col("price") > 0))
           .select("request_id", F.col("Neighborhood").alias("own"),
                   (F.col("price") * F.lit(1 - tolerance)).alias("lo"),
                   (F.col("price") * F.lit(1 + tolerance)).alias("hi")))
    points = _price_points(serving)
    reduced = index.price_band if index else bands.reduce_band_points(points, "Neighborhood", "SalePrice", _price_measures())
    wanted = req.select("lo", "hi")
    if best is not None:  # one more, because the request's own may be among them
        wanted = materialize(bands.promising_groups(wanted, points, "Neighborhood", "SalePrice", _price_measures(), "q",
                                                    k=best + 1, least=min_sales, reduced=reduced))
    agg = bands.band_aggregates(wanted, points, "Neighborhood", "SalePrice", _price_measures(), reduced)
    agg = agg.where(F.col("n") >= min_sales).select(
        "lo", "hi", F.col("Neighborhood").alias("neighborhood"),
        (F.col("q") / F.col("n")).alias("quality"), (F.col("liv") / F.col("n")).alias("liv_area"),
        (F.col("lot") / F.col("n")).alias("lot_area"), F.col("n").alias("sales"))
    if best is not None:
        order = Window.partitionBy("lo", "hi").orderBy(F.desc("quality"), "neighborhood")
        agg = agg.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= best + 1)
    return (req.join(agg, ["lo", "hi"]).where("neighborhood != own")
            .select("request_id", "neighborhood", "quality", "liv_area", "lot_area", "sales"))


def price_comparison(profiles: DataFrame, k: int = TOP_NEIGHBORHOODS) -> DataFrame:
    """The ``k`` neighborhoods with the highest mean grade per request, name breaking ties."""
    order = Window.partitionBy("request_id").orderBy(F.col("quality").desc(), "neighborhood")
    return (profiles.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("request_id", "rank", "neighborhood", "quality", "liv_area", "lot_area"))


def attach_descriptions(valid: DataFrame, cluster_descriptions: DataFrame,
                        grade_labels: DataFrame) -> DataFrame:
    """The category sentence and grade label shown beside each request; '' when unknown.

    The category sentences are bounded (one row per category) and are broadcast.
    """
    desc = cluster_descriptions.select(F.col("Cluster").alias("cluster"), "description")
    labels = grade_labels.select(F.col("grade").alias("quality"), "label")
    return (valid.select("request_id", "cluster", "quality")
            .join(F.broadcast(desc), "cluster", "left")
            .join(labels, "quality", "left")
            .select("request_id",
                    F.coalesce(F.col("description"), F.lit("")).alias("cluster_description"),
                    F.coalesce(F.col("label"), F.lit("")).alias("quality_label")))
