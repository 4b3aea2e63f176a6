"""Valuation of simple (quote) requests against the serving sales, with stand-in prices.

These jobs answer a whole table of requests at once. The price a request is valued at is the
segment's mean sale price rounded to a dollar (``stand_in_price``); the model-priced version of
the same answer is :func:`lotline.plans.training.value_quote_requests`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import cleaning, comparables, profiles, report
from lotline.plans import common
from lotline.plans import sales as _sales
from lotline.session import at_once, materialize, run_path
from lotline.sources import schemas, storage, tables


def resolved_requests(valid: DataFrame, banded: DataFrame, serving: DataFrame) -> DataFrame:
    """Valid requests with the lot area they are valued at (written once, read by each use)."""
    lots = comparables.resolve_lot_area(valid, profiles.segment_mean_lot(banded), serving)
    return materialize(valid.join(lots.select("request_id", "lot_area_used"), "request_id"))


def _inputs(spark: SparkSession, tables_dir: str):
    """Banded sales, written once for all their uses, serving rows and valid requests."""
    banded = materialize(common.serving_banded(spark, tables_dir))
    return banded, cleaning.serving_rows(banded), common.valid_quotes(spark, tables_dir)


def resolve_lot_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lot area each valid quote request is valued at, and where it came from."""
    banded, serving, valid = _inputs(spark, tables_dir)
    return comparables.resolve_lot_area(valid, profiles.segment_mean_lot(banded), serving)


def segment_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid quote request's segment mean price and its whole-dollar stand-in price."""
    return comparables.segment_mean_price(common.valid_quotes(spark, tables_dir),
                                          common.serving_rows(spark, tables_dir))


def nearest_comparable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving sale of each request's segment with the closest lot area."""
    banded, serving, valid = _inputs(spark, tables_dir)
    return comparables.nearest_comparable(resolved_requests(valid, banded, serving), serving)


def lot_band_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per other neighborhood over sales with a lot within 20% of the request's."""
    banded, serving, valid = _inputs(spark, tables_dir)
    return comparables.lot_band_prices(resolved_requests(valid, banded, serving), serving)


def size_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dearest and the cheapest other neighborhood for a lot of each request's size."""
    banded, serving, valid = _inputs(spark, tables_dir)
    resolved = resolved_requests(valid, banded, serving)
    return comparables.size_comparison(
        resolved, comparables.lot_band_prices(resolved, serving, ends_only=True))


def _priced(valid: DataFrame, serving: DataFrame) -> DataFrame:
    prices = comparables.segment_mean_price(valid, serving)
    return valid.join(prices.select("request_id", F.col("stand_in_price").alias("price")),
                      "request_id")


def price_band_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per other neighborhood, profile of sales within 10% of each request's price."""
    _, serving, valid = _inputs(spark, tables_dir)
    return comparables.price_band_profiles(_priced(valid, serving), serving)


def price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five neighborhoods of each request's price band with the highest mean grade."""
    _, serving, valid = _inputs(spark, tables_dir)
    return comparables.price_comparison(comparables.price_band_profiles(
        _priced(valid, serving), serving, best=comparables.TOP_NEIGHBORHOODS))


def attach_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category sentence and grade label for each valid quote request."""
    described = profiles.describe_clusters(
        profiles.cluster_profiles(common.serving_banded(spark, tables_dir)))
    return comparables.attach_descriptions(common.valid_quotes(spark, tables_dir), described,
                                           tables.read_grade_labels(spark, tables_dir))


def build_report(validated: DataFrame, banded: DataFrame, serving: DataFrame,
                 segment_lots: DataFrame, predict=None,
                 index: comparables.SalesIndex | None = None) -> DataFrame:
    """The nested valuation answer of every request.

    ``predict(requests)`` maps requests (with segment key and lot_area_used) to
    ``request_id, predicted_price``; without it the stand-in price is used. ``serving`` feeds
    several branches, so callers pass it materialized (written once per run, not per call).
    """
    valid = validated.where(F.col("error").isNull())
    lots = materialize(comparables.resolve_lot_area(valid, segment_lots, serving))
    resolved = materialize(valid.join(lots.select("request_id", "segment_key", "lot_area_used"),
                                      "request_id"))
    means = comparables.segment_mean_price(valid, serving)
    if predict is None:
        predicted = means.select("request_id", F.col("stand_in_price").alias("predicted_price"))
    else:
        predicted = predict(resolved)
    prices = predicted.join(means.select("request_id", "avg_price"), "request_id", "left")
    priced = resolved.join(predicted.select("request_id", F.col("predicted_price")
                                            .alias("price")), "request_id", "left")
    nearest, sizes, top = at_once(
        serving.sparkSession,
        lambda: comparables.nearest_comparable(resolved, serving, index),
        lambda: comparables.size_comparison(
            resolved, comparables.lot_band_prices(resolved, serving, index=index, ends_only=True)),
        lambda: comparables.price_comparison(comparables.price_band_profiles(
            priced, serving, index=index, best=comparables.TOP_NEIGHBORHOODS)))
    return report.assemble_report(validated, lots, prices, nearest, sizes, top)


def valuation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested valuation answer per quote request, valid or not, at stand-in prices."""
    banded = materialize(common.serving_banded(spark, tables_dir))
    return build_report(common.validated_quotes(spark, tables_dir), banded,
                        cleaning.serving_rows(banded),
                        profiles.segment_mean_lot(banded))


def format_quote_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of the answered quote requests."""
    return report.format_report(valuation_report(spark, tables_dir))


def format_neighborhood_comparisons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of the neighborhood comparisons of the answered quote requests."""
    return report.format_comparisons(valuation_report(spark, tables_dir))


def write_valuation_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON response per quote request and read the published folder back."""
    root = run_path(spark, "responses", "quote")
    storage.write_json_documents(valuation_report(spark, tables_dir), root)
    return storage.read_json_documents(spark, root, schemas.VALUATION_REPORT)


# DuckDB statements of the same answers, written as direct range joins so that they check the
# sort-and-carry plans independently.
_LOTS_SQL = common.SERVING_ROWS_SQL + ",\n" + common.VALIDATED_QUOTES_SQL + """,
seg_lots AS (
  SELECT Neighborhood_and_Category AS k,
         coalesce(avg(LotArea), (SELECT avg(LotArea) FROM banded_sales)) AS m
  FROM banded_sales WHERE Neighborhood_and_Category IS NOT NULL GROUP BY 1
),
resolved AS (
  SELECT v.*, v.Neighborhood || '_' || CAST(v.cluster AS VARCHAR) AS segment_key,
    CASE WHEN regexp_full_match(v.LotArea, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
              AND TRY_CAST(v.LotArea AS DOUBLE) > 0 THEN TRY_CAST(v.LotArea AS DOUBLE) END AS given,
    s.m AS seg_mean
  FROM valid_quotes v
  LEFT JOIN seg_lots s ON s.k = v.Neighborhood || '_' || CAST(v.cluster AS VARCHAR)
),
lots AS (
  SELECT *, coalesce(given, seg_mean, (SELECT avg(LotArea) FROM serving)) AS lot_area_used,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN seg_mean IS NOT NULL THEN 'segment'
         ELSE 'global' END AS lot_source
  FROM resolved
),
seg_prices AS (
  SELECT Neighborhood, Cluster, avg(SalePrice) AS avg_price FROM serving GROUP BY 1, 2
),
means AS (
  SELECT v.request_id, m.avg_price, round(m.avg_price) AS stand_in_price
  FROM valid_quotes v
  LEFT JOIN seg_prices m ON m.Neighborhood = v.Neighborhood AND m.Cluster = v.cluster
),
near_cand AS (
  SELECT l.request_id, s.Id, s.SalePrice, s.LotArea, s.OverallQual, s.Neighborhood, s.Cluster,
         row_number() OVER (PARTITION BY l.request_id
                            ORDER BY abs(s.LotArea - l.lot_area_used), s.Id) AS rk
  FROM lots l JOIN serving s ON s.Neighborhood = l.Neighborhood AND s.Cluster = l.cluster
),
nearest AS (
  SELECT l.request_id, c.Id IS NOT NULL AS found, c.Id AS comp_id, c.SalePrice AS price,
         c.LotArea AS lot_area, c.OverallQual AS quality, c.Neighborhood AS neighborhood,
         c.Cluster AS cluster
  FROM lots l LEFT JOIN near_cand c ON c.request_id = l.request_id AND c.rk = 1
),
lot_bands AS (
  SELECT l.request_id, s.Neighborhood AS neighborhood, avg(s.SalePrice) AS mean_price,
         count(*) AS sales
  FROM lots l JOIN serving s
    ON s.LotArea >= l.lot_area_used * (1 - 0.2) AND s.LotArea <= l.lot_area_used * (1 + 0.2)
   AND s.Neighborhood <> l.Neighborhood
  GROUP BY 1, 2
),
band_hi AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY mean_price DESC, neighborhood) AS rk
  FROM lot_bands
),
band_lo AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY mean_price, neighborhood) AS rk
  FROM lot_bands
),
sizes AS (
  SELECT l.request_id, h.request_id IS NOT NULL AS found, l.lot_area_used AS target_lot_area,
         h.neighborhood AS highest_neighborhood, h.mean_price AS highest_price,
         o.neighborhood AS lowest_neighborhood, o.mean_price AS lowest_price
  FROM lots l
  LEFT JOIN band_hi h ON h.request_id = l.request_id AND h.rk = 1
  LEFT JOIN band_lo o ON o.request_id = l.request_id AND o.rk = 1
),
priced AS (
  SELECT v.request_id, v.Neighborhood, v.run_price_comparison, m.stand_in_price AS price
  FROM valid_quotes v JOIN means m USING (request_id)
),
price_bands AS (
  SELECT p.request_id, s.Neighborhood AS neighborhood, avg(s.OverallQual) AS quality,
         avg(s.GrLivArea) AS liv_area, avg(s.LotArea) AS lot_area, count(*) AS sales
  FROM priced p JOIN serving s
    ON p.run_price_comparison AND p.price > 0 AND s.GrLivArea IS NOT NULL
   AND s.SalePrice >= p.price * (1 - 0.1) AND s.SalePrice <= p.price * (1 + 0.1)
   AND s.Neighborhood <> p.Neighborhood
  GROUP BY 1, 2
  HAVING count(*) >= 3
),
top_prices AS (
  SELECT * FROM (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id
                                              ORDER BY quality DESC, neighborhood) AS INTEGER) AS rank,
           neighborhood, quality, liv_area, lot_area
    FROM price_bands) WHERE rank <= 5
)"""

RESOLVE_LOT_AREA_SQL = ("WITH " + _LOTS_SQL +
                        "\nSELECT request_id, segment_key, lot_area_used, lot_source FROM lots")
SEGMENT_MEAN_PRICE_SQL = "WITH " + _LOTS_SQL + "\nSELECT * FROM means"
NEAREST_COMPARABLE_SQL = "WITH " + _LOTS_SQL + "\nSELECT * FROM nearest"
LOT_BAND_PRICES_SQL = "WITH " + _LOTS_SQL + "\nSELECT * FROM lot_bands"
SIZE_COMPARISON_SQL = "WITH " + _LOTS_SQL + "\nSELECT * FROM sizes"
PRICE_BAND_PROFILES_SQL = "WITH " + _LOTS_SQL + "\nSELECT * FROM price_bands"
PRICE_COMPARISON_SQL = "WITH " + _LOTS_SQL + "\nSELECT * FROM top_prices"

_REPORT_SQL = _LOTS_SQL + """,
top_lists AS (
  SELECT request_id,
         list({'neighborhood': neighborhood, 'quality': quality, 'liv_area': liv_area,
               'lot_area': lot_area} ORDER BY rank) AS neighborhoods
  FROM top_prices GROUP BY 1
),
report AS (
  SELECT q.request_id, q.error,
    CASE WHEN q.error IS NULL THEN m.stand_in_price END AS predicted_price,
    CASE WHEN q.error IS NULL THEN l.lot_area_used END AS lot_area_used,
    CASE WHEN q.error IS NULL THEN m.avg_price END AS avg_price,
    CASE WHEN q.error IS NULL THEN {'found': n.found, 'price': n.price, 'lot_area': n.lot_area,
      'quality': n.quality, 'neighborhood': n.neighborhood, 'cluster': n.cluster} END AS actual_house,
    CASE WHEN q.error IS NULL THEN {'found': z.found, 'target_lot_area': z.target_lot_area,
      'highest_neighborhood': z.highest_neighborhood, 'highest_price': z.highest_price,
      'lowest_neighborhood': z.lowest_neighborhood, 'lowest_price': z.lowest_price} END
      AS size_comparison,
    CASE WHEN q.error IS NULL THEN {'run': q.run_price_comparison,
      'found': q.run_price_comparison AND coalesce(m.stand_in_price, 0) > 0
               AND t.request_id IS NOT NULL,
      'target_price': m.stand_in_price,
      'neighborhoods': CASE WHEN q.run_price_comparison AND coalesce(m.stand_in_price, 0) > 0
                             AND t.request_id IS NOT NULL THEN t.neighborhoods
                        ELSE []::STRUCT(neighborhood VARCHAR, quality DOUBLE, liv_area DOUBLE,
                                        lot_area DOUBLE)[] END} END AS price_comparison
  FROM validated_q q
  LEFT JOIN lots l USING (request_id)
  LEFT JOIN means m USING (request_id)
  LEFT JOIN nearest n USING (request_id)
  LEFT JOIN sizes z USING (request_id)
  LEFT JOIN top_lists t USING (request_id)
)"""

VALUATION_REPORT_SQL = "WITH " + _REPORT_SQL + "\nSELECT * FROM report"

# Display text as DuckDB's format() renders it ({:,.0f} rounds half to even, as Spark does).
FORMAT_QUOTE_REPORT_SQL = "WITH " + _REPORT_SQL + """
SELECT request_id,
  CASE WHEN predicted_price IS NULL THEN 'N/A' ELSE '$' || format('{:,.0f}', predicted_price) END
    AS price_text,
  CASE WHEN avg_price IS NULL THEN 'N/A' ELSE '$' || format('{:,.0f}', avg_price) END
    AS avg_price_text,
  CASE WHEN lot_area_used IS NULL THEN 'N/A'
       ELSE format('{:,.0f}', trunc(lot_area_used)) || ' sq. ft.' END AS lot_used_text,
  CASE WHEN actual_house.price IS NULL THEN 'N/A'
       ELSE '$' || format('{:,.0f}', actual_house.price) END AS comp_price_text,
  CASE WHEN actual_house.lot_area IS NULL THEN 'N/A'
       ELSE format('{:,.0f}', actual_house.lot_area) || ' sqft' END AS comp_lot_text,
  CASE WHEN actual_house.quality IS NULL THEN 'N/A'
       ELSE CAST(actual_house.quality AS VARCHAR) || '/10' END AS comp_quality_text,
  CASE WHEN actual_house.cluster IS NULL THEN 'N/A'
       ELSE 'Category ' || CAST(actual_house.cluster AS VARCHAR) END AS comp_cluster_text
FROM report WHERE error IS NULL"""

WRITE_VALUATION_RESPONSES_SQL = VALUATION_REPORT_SQL

ATTACH_DESCRIPTIONS_SQL = ("WITH " + _sales.PROFILE_SQL + ",\ndescribed AS (" +
                           _sales.DESCRIBED_SELECT + "),\n" + common.VALIDATED_QUOTES_SQL + """
SELECT v.request_id, coalesce(d.description, '') AS cluster_description,
       coalesce(g.label, '') AS quality_label
FROM valid_quotes v
LEFT JOIN described d ON d.Cluster = v.cluster
LEFT JOIN grade_labels g ON g.grade = v.quality""")
