"""Hold-out split and evaluation jobs, on stand-in predictions of the simple model's rows.

The stand-in prediction of a held-out sale is the mean price of the training-side sales of its
segment, rounded to a whole dollar. It exercises every metric and diagnostic exactly; the same
operators measure the fitted models in :mod:`lotline.plans.training`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import cleaning, evaluation
from lotline.plans import common

SEGMENT = "Neighborhood_and_Category"


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or held-out side of every sale Id, from a repeatable hash of the Id."""
    ids = common.clean_sales(spark, tables_dir).select("Id")
    return evaluation.with_split(ids).select("Id", "held_out")


def exact_size_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly the ceiling of one fifth of the simple model's rows held out, by the Id hash."""
    rows = cleaning.simple_training_rows(common.banded_sales(spark, tables_dir))
    return evaluation.exact_size_holdout(rows)


def stand_in_scores(rows: DataFrame) -> DataFrame:
    """Held-out rows scored with their segment's training-side mean price."""
    split = evaluation.with_split(rows)
    means = (split.where(~F.col("held_out")).groupBy(SEGMENT)
             .agg(F.avg("SalePrice").alias("_m")))
    pred = F.round(F.col("_m"), 0)
    pred = F.when(pred < 0, F.lit(0.0)).otherwise(pred)
    return (split.where(F.col("held_out")).join(means, SEGMENT)
            .select("Id", F.col("SalePrice").alias("actual"), pred.alias("predicted"))
            .withColumn("difference", F.col("predicted") - F.col("actual"))
            .withColumn("residual", F.col("actual") - F.col("predicted")))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in_scores(cleaning.simple_training_rows(common.banded_sales(spark, tables_dir)))


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual, predicted, difference and residual of each scored held-out sale."""
    return _scored(spark, tables_dir)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error metrics of the scored rows."""
    return evaluation.regression_metrics(_scored(spark, tables_dir))


def approx_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error metrics with an approximate median absolute error."""
    return evaluation.regression_metrics(_scored(spark, tables_dir), approximate=True)


def log_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the scored rows read as a log-price model's output."""
    scored = _scored(spark, tables_dir).select(F.log1p("actual").alias("log_label"),
                                               F.log1p("predicted").alias("log_pred"))
    return evaluation.log_model_metrics(scored)


def prediction_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common range of actual and predicted prices, and that range widened by 10%."""
    return evaluation.prediction_extent(_scored(spark, tables_dir))


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual counts in thirty equal-width bins."""
    return evaluation.residual_histogram(_scored(spark, tables_dir))


def residual_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of the residuals on two hundred points."""
    return evaluation.residual_density(_scored(spark, tables_dir))


def sample_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten scored sales in the split's fixed order."""
    return evaluation.sample_predictions(_scored(spark, tables_dir))


# DuckDB statements of the same results.
_HASH = "('0x' || substr(md5('42:' || CAST(Id AS VARCHAR)), 1, 8))::BIGINT"

HOLDOUT_SPLIT_SQL = ("WITH " + common.CLEAN_SALES_SQL +
                     f"\nSELECT Id, {_HASH} < 858993459.2 AS held_out FROM clean_sales")

_SIMPLE_ROWS_SQL = common.BANDED_SALES_SQL + f""",
simple_rows AS (
  SELECT Id, Neighborhood_and_Category, LotArea, OverallQual, SalePrice, {_HASH} AS h,
         {_HASH} < 858993459.2 AS held_out
  FROM banded_sales
  WHERE Neighborhood_and_Category IS NOT NULL AND LotArea IS NOT NULL
    AND OverallQual IS NOT NULL AND SalePrice IS NOT NULL
)"""

EXACT_SIZE_HOLDOUT_SQL = "WITH " + _SIMPLE_ROWS_SQL + """
SELECT Id, row_number() OVER (ORDER BY h, Id) <= ceil(0.2 * count(*) OVER ()) AS held_out
FROM simple_rows"""

_SCORED_SQL = _SIMPLE_ROWS_SQL + """,
seg_means AS (
  SELECT Neighborhood_and_Category, avg(SalePrice) AS m FROM simple_rows WHERE NOT held_out
  GROUP BY 1
),
scored AS (
  SELECT s.Id, s.h, s.SalePrice AS actual, greatest(round(m.m), 0) AS predicted,
         greatest(round(m.m), 0) - s.SalePrice AS difference,
         s.SalePrice - greatest(round(m.m), 0) AS residual
  FROM simple_rows s JOIN seg_means m USING (Neighborhood_and_Category)
  WHERE s.held_out
)"""

PREDICTION_ERRORS_SQL = ("WITH " + _SCORED_SQL +
                         "\nSELECT Id, actual, predicted, difference, residual FROM scored")

REGRESSION_METRICS_SQL = "WITH " + _SCORED_SQL + """,
m AS (
  SELECT count(*) AS rows, avg((actual - predicted) ^ 2) AS mse, avg(abs(actual - predicted)) AS mae,
         avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
         median(abs(actual - predicted)) AS median_abs_error, var_pop(actual) AS v
  FROM scored
)
SELECT rows, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN v = 0 THEN CASE WHEN mse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - mse / v END AS r2,
       mape, median_abs_error
FROM m"""

LOG_MODEL_METRICS_SQL = "WITH " + _SCORED_SQL + """,
d AS (
  SELECT exp(ln(1 + actual)) - 1 AS a, greatest(exp(ln(1 + predicted)) - 1, 0) AS p FROM scored
),
m AS (
  SELECT count(*) AS rows, avg((a - p) ^ 2) AS mse, avg(abs(a - p)) AS mae,
         avg(CASE WHEN a > 1 THEN abs(a - p) / abs(a) END) AS mape, var_pop(a) AS v
  FROM d
)
SELECT rows, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN v = 0 THEN CASE WHEN mse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - mse / v END AS r2,
       mape
FROM m"""

PREDICTION_EXTENT_SQL = "WITH " + _SCORED_SQL + """,
e AS (SELECT least(min(actual), min(predicted)) AS low,
             greatest(max(actual), max(predicted)) AS high FROM scored)
SELECT low, high, low * 0.9 AS low_padded, high * 1.1 AS high_padded FROM e"""

RESIDUAL_HISTOGRAM_SQL = "WITH " + _SCORED_SQL + """,
s AS (SELECT min(residual) AS m, max(residual) AS mx FROM scored),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM s, range(1, CASE WHEN m = mx THEN 2 ELSE 31 END) t(b)),
counted AS (
  SELECT CAST(CASE WHEN s.m = s.mx THEN 1
              ELSE least(floor((residual - s.m) / ((s.mx - s.m) / 30)) + 1, 30) END AS INTEGER) AS bin,
         count(*) AS count
  FROM scored, s GROUP BY 1
)
SELECT b.bin,
       CASE WHEN s.m = s.mx THEN s.m ELSE s.m + (b.bin - 1) * ((s.mx - s.m) / 30) END AS lower,
       CASE WHEN s.m = s.mx THEN s.m WHEN b.bin = 30 THEN s.mx
            ELSE s.m + b.bin * ((s.mx - s.m) / 30) END AS upper,
       coalesce(c.count, 0) AS count
FROM bins b CROSS JOIN s LEFT JOIN counted c USING (bin)"""

RESIDUAL_DENSITY_SQL = "WITH " + _SCORED_SQL + """,
s AS (SELECT min(residual) AS m, max(residual) AS mx, stddev_samp(residual) AS sd,
             count(*) AS n FROM scored),
p AS (SELECT CAST(i AS INTEGER) AS point, s.m + i * (s.mx - s.m) / 199 AS x,
             s.sd * pow(s.n, -0.2) AS h, s.n, s.m, s.mx
      FROM s, range(0, 200) t(i)),
k AS (
  SELECT p.point, sum(exp(-(((p.x - r.residual) / p.h) ^ 2) / 2) / sqrt(2 * pi())) AS ks
  FROM p, scored r WHERE p.h > 0 GROUP BY 1
)
SELECT p.point, p.x,
       CASE WHEN p.h > 0 THEN k.ks / (p.n * p.h) END AS density,
       CASE WHEN p.h > 0 THEN k.ks / (p.n * p.h) * p.n * (p.mx - p.m) / 30 END AS scaled
FROM p LEFT JOIN k USING (point)"""

SAMPLE_PREDICTIONS_SQL = "WITH " + _SCORED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY h, Id) AS INTEGER) AS position, Id, actual, predicted,
       difference
FROM scored ORDER BY h, Id LIMIT 10"""
