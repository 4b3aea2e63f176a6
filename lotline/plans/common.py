"""Shared steps of the jobs: the cleaned, banded and serving views of a folder of tables.

Every job reads the raw tables from ``tables_dir`` and derives what it needs with Spark, so its
work grows with the tables. The SQL constants state the same derivations for DuckDB, over views
named like the tables; tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.operators import cleaning, validation
from lotline.sources import tables


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_sales(tables.read_home_sales(spark, tables_dir))


def banded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.band_sales(clean_sales(spark, tables_dir))


def serving_banded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banded sales with only the columns serving rows and segment lookups use."""
    raw = tables.read_home_sales(spark, tables_dir)
    return cleaning.band_sales(cleaning.clean_sales(raw, cleaning.SERVING_SOURCE))


def serving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.serving_rows(serving_banded(spark, tables_dir))


def validated_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_quote_requests(tables.read_quote_requests(spark, tables_dir))


def valid_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_quotes(spark, tables_dir).where("error IS NULL")


def validated_appraisals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_appraisal_requests(
        tables.read_appraisal_requests(spark, tables_dir))


# DuckDB statements of the shared derivations, as CTE bodies.
CLEAN_SALES_SQL = """clean_sales AS (
  SELECT Id, Neighborhood, BldgType, KitchenQual, Street, OverallQual,
    CASE WHEN isfinite(LotArea) THEN LotArea END AS LotArea,
    CASE WHEN isfinite(GrLivArea) THEN GrLivArea END AS GrLivArea,
    CASE WHEN isfinite(TotalBsmtSF) THEN TotalBsmtSF END AS TotalBsmtSF,
    YearBuilt, YrSold, MoSold, BsmtFullBath, BsmtHalfBath, FullBath, HalfBath,
    CASE WHEN isfinite(SalePrice) THEN SalePrice END AS SalePrice
  FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY recorded_at) AS rn
        FROM home_sales)
  WHERE rn = 1
)"""

BANDED_SALES_SQL = CLEAN_SALES_SQL + """,
banded_sales AS (
  SELECT *, Neighborhood || '_' || CAST(Cluster AS VARCHAR) AS Neighborhood_and_Category
  FROM (SELECT *, CASE WHEN SalePrice IS NULL THEN NULL WHEN SalePrice < 145000 THEN 0
                       WHEN SalePrice < 195000 THEN 1 WHEN SalePrice < 245000 THEN 2
                       WHEN SalePrice < 305000 THEN 3 ELSE 4 END AS Cluster
        FROM clean_sales)
)"""

SERVING_ROWS_SQL = BANDED_SALES_SQL + """,
serving AS (
  SELECT Id, Neighborhood, Cluster, Neighborhood_and_Category, OverallQual, LotArea,
         GrLivArea, TotalBsmtSF, SalePrice
  FROM banded_sales
  WHERE Neighborhood IS NOT NULL AND LotArea IS NOT NULL AND SalePrice IS NOT NULL
    AND OverallQual IS NOT NULL AND Cluster IS NOT NULL
)"""

# Integer text: trimmed, optional sign, ASCII digits, 32-bit range.
_INT_SQL = ("CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
            "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END")

VALIDATED_QUOTES_SQL = """quotes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                 FROM quote_requests) WHERE rn = 1
),
quote_parsed AS (
  SELECT *, """ + _INT_SQL.format(c="Cluster") + """ AS c_int,
         """ + _INT_SQL.format(c="OverallQual") + """ AS q_int
  FROM quotes
),
validated_quotes AS (
  SELECT request_id, Neighborhood, LotArea, received_at,
    coalesce(run_price_comparison, false) AS run_price_comparison,
    CASE WHEN Neighborhood IS NULL OR Cluster IS NULL OR OverallQual IS NULL
           THEN 'missing_field'
         WHEN c_int IS NULL OR q_int IS NULL THEN 'invalid_integer' END AS error,
    c_int, q_int
  FROM quote_parsed
),
validated_q AS (
  SELECT request_id, Neighborhood, LotArea, received_at, run_price_comparison, error,
         CASE WHEN error IS NULL THEN c_int END AS cluster,
         CASE WHEN error IS NULL THEN q_int END AS quality
  FROM validated_quotes
),
valid_quotes AS (SELECT * FROM validated_q WHERE error IS NULL)"""
