"""Market trend and feed-quality reports over the sales table."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators import cleaning, quantiles, validation
from lotline.plans import common, requests
from lotline.session import materialize
from lotline.sources import tables

LATE_MONTHS = 4


def segment_price_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and sale year: sales count, mean and median price of the serving rows.

    Shows how each segment's market moved from year to year. The median is exact and never
    gathers a large segment-year in one task.
    """
    serving = common.serving_banded(spark, tables_dir)
    raw = tables.read_home_sales(spark, tables_dir)
    years = cleaning.clean_sales(raw, ["Id", "YrSold"])
    rows = materialize(cleaning.serving_rows(serving).join(years, "Id").where("YrSold IS NOT NULL")
                       .select("Neighborhood_and_Category", "YrSold", "SalePrice"))
    keys = ["Neighborhood_and_Category", "YrSold"]
    medians = quantiles.group_medians(rows, keys, ["SalePrice"])
    return (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("sales"), F.avg("SalePrice").alias("mean_price"))
            .join(medians.withColumnRenamed("SalePrice", "median_price"), keys))


def late_record_report(spark: SparkSession, tables_dir: str,
                       late_months: int = LATE_MONTHS) -> DataFrame:
    """Per neighborhood: how many sales reached the table ``late_months`` or more months after
    their sale month, and how late they were (arrival month minus sale month, in UTC).

    Watches the delay of the sales feed; each sale counts once however often it was recorded.
    """
    raw = tables.read_home_sales(spark, tables_dir)
    sales = (raw.select("Id", "Neighborhood", "YrSold", "MoSold", "recorded_at").distinct()
             .where(F.col("Neighborhood").isNotNull()))
    # Wall-clock time in UTC whatever the session time zone: local wall time, then converted.
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    utc = F.convert_timezone(F.lit(session_zone), F.lit("UTC"),
                             F.col("recorded_at").cast("timestamp_ntz"))
    arrived = F.year(utc) * 12 + F.month(utc)
    delay = arrived - (F.col("YrSold") * 12 + F.col("MoSold"))
    late = F.when(delay >= late_months, delay)
    return (sales.withColumn("_late", late)
            .groupBy("Neighborhood")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count("_late").alias("late_sales"),
                 (F.count("_late") / F.count(F.lit(1))).alias("late_share"),
                 F.avg("_late").alias("mean_months_late"),
                 F.max("_late").cast("int").alias("max_months_late")))


def request_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote and appraisal requests per hour of arrival (UTC) and validation outcome.

    Sizes the valuation service. ``share`` is the outcome's part of the hour's requests of a kind.
    """
    kinds = {"quote": common.validated_quotes, "appraisal": common.validated_appraisals}
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    parts = [read(spark, tables_dir).select(F.lit(kind).alias("kind"), hour.alias("hour"),
                                            F.coalesce("error", F.lit("ok")).alias("outcome"))
             for kind, read in kinds.items()]
    counts = parts[0].unionByName(parts[1]).groupBy("kind", "hour", "outcome").agg(
        F.count("*").alias("requests"))
    return (counts.withColumn("hour_requests", F.sum("requests").over(Window.partitionBy("kind", "hour")))
            .withColumn("share", F.col("requests") / F.col("hour_requests")))


def standard_neighborhood_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard name of every spelling of a neighborhood in sales and requests.

    Spellings that differ only in outer white space and the case of A-Z are one neighborhood; the
    one with the most sales is the standard (null if none has a sale).
    """
    sales = cleaning.clean_sales(tables.read_home_sales(spark, tables_dir), ["Neighborhood"])
    asked = [validation.first_copy(read(spark, tables_dir), ["Neighborhood"])
             for read in (tables.read_quote_requests, tables.read_appraisal_requests)]
    uses = [rows.select(F.col("Neighborhood").alias("spelling"), F.lit(sale).alias("sale"))
            for rows, sale in ((sales, 1), (asked[0], 0), (asked[1], 0))]
    bare = F.translate(F.btrim("spelling", F.lit(" \t\n\v\f\r")), string.ascii_uppercase, string.ascii_lowercase)
    counts = (uses[0].unionByName(uses[1]).unionByName(uses[2]).where("spelling IS NOT NULL")
              .groupBy("spelling").agg(F.sum("sale").alias("sales"),
                                       F.sum(1 - F.col("sale")).alias("requests"))
              .withColumn("bare", bare))
    best = counts.where("sales > 0").groupBy("bare").agg(
        F.min(F.struct(-F.col("sales"), "spelling"))["spelling"].alias("standard_name"))
    return counts.join(best, "bare", "left").select("spelling", "standard_name", "sales", "requests")


REQUEST_VOLUME_BY_HOUR_SQL = "WITH " + common.VALIDATED_QUOTES_SQL + ",\n" + requests.VALIDATED_APPRAISALS_SQL + """,
outcomes AS (
  SELECT 'quote' AS kind, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, coalesce(error, 'ok') AS outcome FROM validated_q
  UNION ALL
  SELECT 'appraisal', date_trunc('hour', received_at AT TIME ZONE 'UTC'), coalesce(error, 'ok') FROM validated_a
)
SELECT kind, hour, outcome, count(*) AS requests,
       CAST(sum(count(*)) OVER (PARTITION BY kind, hour) AS BIGINT) AS hour_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY kind, hour) AS share
FROM outcomes GROUP BY 1, 2, 3"""

STANDARD_NEIGHBORHOOD_NAMES_SQL = """WITH uses AS (
  SELECT DISTINCT 'sale' AS kind, Id AS id, Neighborhood AS spelling FROM home_sales
  UNION ALL
  SELECT DISTINCT 'quote', request_id, Neighborhood FROM quote_requests
  UNION ALL
  SELECT DISTINCT 'appraisal', request_id, Neighborhood FROM appraisal_requests
),
counts AS (
  SELECT spelling, lower(trim(spelling, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS bare,
         count(*) FILTER (WHERE kind = 'sale') AS sales, count(*) FILTER (WHERE kind <> 'sale') AS requests
  FROM uses WHERE spelling IS NOT NULL GROUP BY 1
)
SELECT spelling, CASE WHEN max(sales) OVER same > 0 THEN first_value(spelling) OVER same END AS standard_name,
       sales, requests
FROM counts
WINDOW same AS (PARTITION BY bare ORDER BY sales DESC, spelling
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

SEGMENT_PRICE_BY_YEAR_SQL = "WITH " + common.SERVING_ROWS_SQL + """
SELECT s.Neighborhood_and_Category, c.YrSold, count(*) AS sales, avg(s.SalePrice) AS mean_price,
       median(s.SalePrice) AS median_price
FROM serving s JOIN clean_sales c USING (Id)
WHERE c.YrSold IS NOT NULL
GROUP BY 1, 2"""

LATE_RECORD_REPORT_SQL = """WITH sales AS (
  SELECT DISTINCT Id, Neighborhood, YrSold, MoSold, recorded_at FROM home_sales
  WHERE Neighborhood IS NOT NULL
),
delays AS (
  SELECT *, year(recorded_at AT TIME ZONE 'UTC') * 12 + month(recorded_at AT TIME ZONE 'UTC')
            - (YrSold * 12 + MoSold) AS d
  FROM sales
)
SELECT Neighborhood, count(*) AS sales, count(CASE WHEN d >= 4 THEN d END) AS late_sales,
       count(CASE WHEN d >= 4 THEN d END) / count(*) AS late_share,
       avg(CASE WHEN d >= 4 THEN d END) AS mean_months_late,
       CAST(max(CASE WHEN d >= 4 THEN d END) AS INTEGER) AS max_months_late
FROM delays GROUP BY 1"""
