"""Sales-side jobs: clean and band the sales, build the serving rows and the lookups.

Each function reads the raw tables from ``tables_dir`` and returns a DataFrame; jobs that
publish a table (clean sales, snapshot, lookups) write a new version under the shared folder and
return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators import cleaning, profiles
from lotline.plans import common
from lotline.sources.datasets import dataset_path
from lotline.sources import batched, schemas, storage, tables


def load_home_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read raw sales with the declared schema, clean them and publish the clean sales table."""
    clean = common.clean_sales(spark, tables_dir)
    root = dataset_path(spark, tables_dir, "tables", "clean_sales")
    storage.write_parquet_table(clean, root)
    return storage.read_parquet_table(spark, root, schemas.CLEAN_SALES)


def import_sales_csv(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load sales from comma-separated files under ``path`` into the clean sales table at ``root``."""
    storage.write_parquet_table(cleaning.clean_sales(tables.read_sales_csv(spark, path)), root)
    return storage.read_parquet_table(spark, root, schemas.CLEAN_SALES)


def compact_sales(spark: SparkSession, target: str) -> DataFrame:
    """Merge the batches of sales at ``target`` into few files by Id, while others go on reading.

    Returns the clean sales, one row per Id, with ``file``, the number of the file that holds each.
    """
    batched.merge_batches(spark, target, schemas.CLEAN_SALES, ["Id"])
    return batched.with_file_number(batched.read_batches(spark, target, schemas.CLEAN_SALES), "Id")


def band_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales with the fixed-band market category and the segment key."""
    return common.banded_sales(spark, tables_dir)


def write_sales_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the banded sales as the processed snapshot and read it back."""
    root = dataset_path(spark, tables_dir, "tables", "banded_snapshot")
    storage.write_snapshot(common.banded_sales(spark, tables_dir), root)
    return storage.read_snapshot(spark, root)


def build_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The banded sales that valuation lookups may use."""
    return common.serving_rows(spark, tables_dir)


def simple_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the simple price model: segment key, lot area, grade and price all present."""
    return cleaning.simple_training_rows(common.banded_sales(spark, tables_dir))


def age_and_bath_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's age at sale and weighted bathroom count."""
    return cleaning.age_and_bath(common.clean_sales(spark, tables_dir))


def advanced_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The advanced model's raw rows: seven features and a finite price."""
    return cleaning.advanced_training_rows(common.clean_sales(spark, tables_dir))


def segment_mean_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lot area per segment key, the default for requests without a usable lot size."""
    return profiles.segment_mean_lot(common.serving_banded(spark, tables_dir))


def segment_price_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market summary of each populated segment of the serving rows."""
    return profiles.segment_price_table(common.serving_rows(spark, tables_dir))


def option_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted choices a request form offers."""
    return profiles.option_domains(common.serving_rows(spark, tables_dir))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market category: means after filling gaps with the category's own medians."""
    return profiles.cluster_profiles(common.banded_sales(spark, tables_dir))


def approx_cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category profiles with approximate fill medians, for very large sale tables."""
    return profiles.cluster_profiles(common.banded_sales(spark, tables_dir), approximate=True)


def describe_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One descriptive sentence per market category."""
    return profiles.describe_clusters(
        profiles.cluster_profiles(common.banded_sales(spark, tables_dir)))


def export_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the segment lot lookup and category sentences as JSON objects and read both back."""
    banded = common.banded_sales(spark, tables_dir)
    lots_root = dataset_path(spark, tables_dir, "lookups", "banded_segment_lot")
    desc_root = dataset_path(spark, tables_dir, "lookups", "banded_cluster_description")
    storage.write_lookup(profiles.segment_mean_lot(banded), lots_root,
                         "Neighborhood_and_Category", "mean_lot_area")
    storage.write_lookup(profiles.describe_clusters(profiles.cluster_profiles(banded)),
                         desc_root, "Cluster", "description")
    lots = storage.read_lookup(spark, lots_root, T.DoubleType())
    desc = storage.read_lookup(spark, desc_root, T.StringType())
    return (lots.select(F.lit("segment_lot").alias("lookup"), "key",
                        F.col("value").alias("number"), F.lit(None).cast("string").alias("text"))
            .unionByName(desc.select(F.lit("cluster_description").alias("lookup"), "key",
                                     F.lit(None).cast("double").alias("number"),
                                     F.col("value").alias("text"))))


# DuckDB statements of the same results.
LOAD_HOME_SALES_SQL = "WITH " + common.CLEAN_SALES_SQL + "\nSELECT * FROM clean_sales"
BAND_SALES_SQL = "WITH " + common.BANDED_SALES_SQL + "\nSELECT * FROM banded_sales"
WRITE_SALES_SNAPSHOT_SQL = BAND_SALES_SQL
BUILD_SERVING_TABLE_SQL = "WITH " + common.SERVING_ROWS_SQL + "\nSELECT * FROM serving"
SIMPLE_TRAINING_ROWS_SQL = "WITH " + common.BANDED_SALES_SQL + """
SELECT Id, Neighborhood_and_Category, LotArea, OverallQual, SalePrice FROM banded_sales
WHERE Neighborhood_and_Category IS NOT NULL AND LotArea IS NOT NULL AND OverallQual IS NOT NULL
  AND SalePrice IS NOT NULL"""

_AGE_BATH = """CAST(CASE WHEN YrSold - YearBuilt < 0 THEN 0 ELSE YrSold - YearBuilt END AS INTEGER)
    AS AgeSold,
  CAST(coalesce(BsmtFullBath, 0) + 0.5 * coalesce(BsmtHalfBath, 0) + coalesce(FullBath, 0)
       + 0.5 * coalesce(HalfBath, 0) AS DOUBLE) AS TotalBath"""

AGE_AND_BATH_FEATURES_SQL = ("WITH " + common.CLEAN_SALES_SQL + "\nSELECT Id, " + _AGE_BATH +
                             "\nFROM clean_sales")

ADVANCED_ROWS_SQL = common.CLEAN_SALES_SQL + """,
advanced_rows AS (
  SELECT Id, Neighborhood, LotArea, OverallQual, GrLivArea, TotalBsmtSF,
    CAST(coalesce(BsmtFullBath, 0) + 0.5 * coalesce(BsmtHalfBath, 0) + coalesce(FullBath, 0)
         + 0.5 * coalesce(HalfBath, 0) AS DOUBLE) AS TotalBath,
    CAST(CASE WHEN YrSold - YearBuilt < 0 THEN 0 ELSE YrSold - YearBuilt END AS INTEGER)
      AS AgeSold,
    SalePrice
  FROM clean_sales WHERE SalePrice IS NOT NULL
)"""
ADVANCED_TRAINING_ROWS_SQL = "WITH " + ADVANCED_ROWS_SQL + "\nSELECT * FROM advanced_rows"

SEGMENT_MEAN_LOT_SQL = "WITH " + common.BANDED_SALES_SQL + """
SELECT Neighborhood_and_Category,
       coalesce(avg(LotArea), (SELECT avg(LotArea) FROM banded_sales)) AS mean_lot_area
FROM banded_sales WHERE Neighborhood_and_Category IS NOT NULL GROUP BY 1"""

SEGMENT_PRICE_TABLE_SQL = "WITH " + common.SERVING_ROWS_SQL + """
SELECT Neighborhood_and_Category, Neighborhood, Cluster, count(*) AS sales,
       avg(SalePrice) AS mean_price, min(SalePrice) AS min_price, max(SalePrice) AS max_price,
       avg(LotArea) AS mean_lot_area
FROM serving GROUP BY 1, 2, 3"""

OPTION_DOMAINS_SQL = "WITH " + common.SERVING_ROWS_SQL + """,
vals AS (
  SELECT DISTINCT 'neighborhood' AS domain, Neighborhood AS value, NULL::BIGINT AS num FROM serving
  UNION SELECT DISTINCT 'cluster', CAST(Cluster AS VARCHAR), Cluster FROM serving
  UNION SELECT DISTINCT 'quality', CAST(OverallQual AS VARCHAR), OverallQual FROM serving
)
SELECT domain, value,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY num NULLS FIRST, value) AS INTEGER)
         AS position
FROM vals"""

PROFILE_SQL = common.BANDED_SALES_SQL + """,
med AS (
  SELECT Cluster, median(OverallQual) AS mq, median(GrLivArea) AS ml, median(TotalBsmtSF) AS mb,
         median(SalePrice) AS mp
  FROM banded_sales WHERE Cluster IS NOT NULL GROUP BY 1
),
profiles AS (
  SELECT b.Cluster, count(*) AS sales,
    avg(coalesce(CAST(b.OverallQual AS DOUBLE), m.mq)) AS mean_quality,
    avg(coalesce(b.GrLivArea, m.ml)) AS mean_liv_area,
    avg(coalesce(b.TotalBsmtSF, m.mb)) AS mean_bsmt_area,
    avg(coalesce(b.SalePrice, m.mp)) AS mean_price
  FROM banded_sales b JOIN med m USING (Cluster)
  GROUP BY 1
)"""
CLUSTER_PROFILES_SQL = "WITH " + PROFILE_SQL + "\nSELECT * FROM profiles"

DESCRIBED_SELECT = """SELECT Cluster, 'Avg. Quality ' || CASE WHEN mean_quality IS NULL THEN 'N/A'
                                        ELSE format('{:.1f}', mean_quality) END
  || ', Avg. Living Area ' || CASE WHEN mean_liv_area IS NULL THEN 'N/A'
                                   ELSE CAST(CAST(round(mean_liv_area) AS BIGINT) AS VARCHAR) END
  || ' sqft, Avg. Price ' || CASE WHEN mean_price IS NULL THEN 'N/A'
                                  ELSE '$' || format('{:,.0f}', mean_price) END
  || '.' AS description
FROM profiles"""

DESCRIBE_CLUSTERS_SQL = "WITH " + PROFILE_SQL + "\n" + DESCRIBED_SELECT

EXPORT_LOOKUPS_SQL = "WITH " + PROFILE_SQL + ",\ndescribed AS (" + DESCRIBED_SELECT + """)
SELECT 'segment_lot' AS lookup, Neighborhood_and_Category AS key,
       coalesce(avg(LotArea), (SELECT avg(LotArea) FROM banded_sales)) AS number,
       NULL::VARCHAR AS text
FROM banded_sales WHERE Neighborhood_and_Category IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'cluster_description', CAST(Cluster AS VARCHAR), NULL::DOUBLE, description
FROM described"""
