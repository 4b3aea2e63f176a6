"""Hold-out assignment, error metrics and residual diagnostics of price models.

Every metric is one aggregate pass over the scored rows. Statistics that other expressions
need (minimum, maximum, deviation, count) come from a single scalar subquery returning a
struct, evaluated once and inlined, rather than from a join with a one-row table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions import split
from lotline.operators import quantiles

MACHINE_EPSILON = 2.220446049250313e-16
HIST_BINS = 30
DENSITY_POINTS = 200
# exp(-z * z / 2) is exactly 0.0 in double precision beyond this many bandwidths.
KERNEL_REACH = 38.6


def with_split(df: DataFrame, fraction: float = split.DEFAULT_FRACTION,
               seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Add the split hash ``h`` and ``held_out`` from the row's ``Id``."""
    return (df.withColumn("h", split.split_hash(F.col("Id"), seed))
            .withColumn("held_out", F.col("h") < F.lit(fraction * 2 ** 32)))


def exact_size_holdout(df: DataFrame, fraction: float = split.DEFAULT_FRACTION,
                       seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Hold out exactly ``ceil(fraction * n)`` rows: those with the smallest hash, then Id.

    The cut-off is found by a two-level radix selection on the 32-bit hash: counts per high
    16 bits, then per full hash inside the one bucket that holds the cut. Each level is a
    bounded table of at most 65,536 rows, so no global sort or single-task ranking of the data
    is needed. Only rows sharing the cut-off hash value are ranked by Id.
    """
    hashed = df.select("Id", split.split_hash(F.col("Id"), seed).alias("h"))
    k = hashed.agg(F.ceil(F.count(F.lit(1)) * F.lit(fraction)).cast("bigint")).first()[0]
    if k == 0:
        return hashed.select("Id", F.lit(False).alias("held_out"))

    def cut(counts: DataFrame, key: str, need: int) -> tuple[int, int]:
        order = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
        running = counts.withColumn("cum", F.sum("n").over(order))
        row = (running.where(F.col("cum") >= need).orderBy(key)
               .select(key, (F.col("cum") - F.col("n")).alias("before")).first())
        return row[0], need - row[1]

    high = (hashed.groupBy(F.shiftright(F.col("h"), 16).alias("b"))
            .agg(F.count(F.lit(1)).alias("n")))
    bucket, need = cut(high, "b", k)
    low = (hashed.where(F.shiftright(F.col("h"), 16) == bucket)
           .groupBy("h").agg(F.count(F.lit(1)).alias("n")))
    value, need = cut(low, "h", need)
    tied = (hashed.where(F.col("h") == value).orderBy("Id").limit(need)
            .select("Id", F.lit(True).alias("_tie")))
    return (hashed.join(tied, "Id", "left")
            .select("Id", ((F.col("h") < value) | F.col("_tie").isNotNull()).alias("held_out")))


def regression_metrics(scored: DataFrame, approximate: bool = False,
                       accuracy: int = 10000) -> DataFrame:
    """Rows, MSE, RMSE, MAE, R squared, MAPE and median absolute error of ``actual`` vs
    ``predicted``. With ``approximate`` the median comes from ``percentile_approx``."""
    a, p = F.col("actual"), F.col("predicted")
    e = F.abs(a - p)
    if approximate:
        median = F.percentile_approx(e, 0.5, accuracy)
    else:
        median = F.lit(quantiles.exact_medians(scored.select(e.alias("e")), ["e"])["e"])
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((a - p) * (a - p)).alias("mse"),
        F.avg(e).alias("mae"),
        F.avg(e / F.greatest(F.abs(a), F.lit(MACHINE_EPSILON))).alias("mape"),
        median.cast("double").alias("median_abs_error"),
        F.var_pop(a).alias("_var"))
    return stats.select("rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                        _r2(F.col("mse"), F.col("_var")).alias("r2"), "mape",
                        "median_abs_error")


def _r2(mse: Column, var: Column) -> Column:
    return (F.when(var.isNull(), F.lit(None).cast("double"))
            .when(var == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - mse / var))


def log_model_metrics(scored: DataFrame) -> DataFrame:
    """Metrics of a model that predicts log price: both sides back in dollars first.

    ``scored`` has ``log_label`` and ``log_pred``; the percentage error uses only actual prices
    above 1 and is null when there are none.
    """
    a = F.expm1(F.col("log_label"))
    p0 = F.expm1(F.col("log_pred"))
    dollars = scored.select(a.alias("a"), F.when(p0 < 0, F.lit(0.0)).otherwise(p0).alias("p"))
    a, p = F.col("a"), F.col("p")
    stats = dollars.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((a - p) * (a - p)).alias("mse"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.avg(F.when(a > 1, F.abs(a - p) / F.abs(a))).alias("mape"),
        F.var_pop(a).alias("_var"))
    return stats.select("rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                        _r2(F.col("mse"), F.col("_var")).alias("r2"), "mape")


def prediction_extent(scored: DataFrame, pad: float = 0.1) -> DataFrame:
    """Common range of actual and predicted values, and that range widened by ``pad``."""
    stats = scored.agg(F.least(F.min("actual"), F.min("predicted")).alias("low"),
                       F.greatest(F.max("actual"), F.max("predicted")).alias("high"))
    return stats.select("low", "high", (F.col("low") * F.lit(1 - pad)).alias("low_padded"),
                        (F.col("high") * F.lit(1 + pad)).alias("high_padded"))


def residual_histogram(scored: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Counts of ``residual`` in equal-width bins from its minimum to its maximum.

    The last bin is closed; every bin is returned, empty ones with count 0. When all residuals
    are equal there is a single bin.
    """
    s = scored.agg(F.struct(F.min("residual").alias("lo"), F.max("residual").alias("hi"))).scalar()
    m, big_m = s["lo"], s["hi"]
    single = m == big_m
    width = (big_m - m) / F.lit(bins)
    index = F.when(single, F.lit(1)).otherwise(
        F.least(F.floor((F.col("residual") - m) / width) + 1, F.lit(bins))).cast("int")
    counts = (scored.where(F.col("residual").isNotNull())
              .groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    edges = (scored.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
             .select(F.explode(F.sequence(F.lit(1), F.when(single, F.lit(1))
                                          .otherwise(F.lit(bins)))).alias("bin")))
    lower = F.when(single, m).otherwise(m + (F.col("bin") - 1) * width)
    upper = F.when(single, m).otherwise(
        F.when(F.col("bin") == bins, big_m).otherwise(m + F.col("bin") * width))
    return (edges.join(counts, "bin", "left")
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).alias("count")))


def residual_density(scored: DataFrame, points: int = DENSITY_POINTS,
                     bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density of ``residual`` on ``points`` grid points, Scott's bandwidth.

    Each residual contributes only to the grid points within ``KERNEL_REACH`` bandwidths of it
    (farther contributions are exactly 0.0 in double precision), so the work is one short
    explode per row and a map-side combined sum per grid point; the result is exact.
    ``scaled`` puts the density on the scale of :func:`residual_histogram`'s counts.
    """
    r = F.col("residual")
    s = scored.where(r.isNotNull()).agg(F.struct(
        F.min(r).alias("lo"), F.max(r).alias("hi"), F.stddev_samp(r).alias("sd"),
        F.count(F.lit(1)).alias("n"))).scalar()
    m, big_m, n = s["lo"], s["hi"], s["n"]
    h = s["sd"] * F.pow(n.cast("double"), F.lit(-0.2))
    step = (big_m - m) / F.lit(points - 1)
    valid_h = h.isNotNull() & (h > 0)
    reach = F.lit(KERNEL_REACH) * h
    first = F.when(step > 0, F.ceil((r - reach - m) / step)).otherwise(F.lit(0))
    last = F.when(step > 0, F.floor((r + reach - m) / step)).otherwise(F.lit(points - 1))
    first = F.greatest(first, F.lit(0)).cast("int")
    last = F.least(last, F.lit(points - 1)).cast("int")
    x = m + F.col("point") * step
    z = (x - r) / h
    kernel = F.exp(-(z * z) / 2) / F.lit(math.sqrt(2 * math.pi))
    sums = (scored.where(r.isNotNull() & valid_h & (first <= last))
            .select(r, F.explode(F.sequence(first, last)).alias("point"))
            .groupBy("point").agg(F.sum(kernel).alias("_k")))
    grid = (scored.where(r.isNotNull()).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > 0)
            .select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    density = F.when(valid_h, F.coalesce(F.col("_k"), F.lit(0.0)) / (n * h))
    return (grid.join(sums, "point", "left")
            .select(F.col("point").cast("int").alias("point"), x.alias("x"),
                    density.alias("density"),
                    (density * n * (big_m - m) / F.lit(bins)).alias("scaled")))


def sample_predictions(scored: DataFrame, n: int = 10, seed: int = split.DEFAULT_SEED
                       ) -> DataFrame:
    """The first ``n`` scored rows in the split's fixed order (hash, then Id)."""
    top = (scored.withColumn("_h", split.split_hash(F.col("Id"), seed))
           .orderBy("_h", "Id").limit(n))
    order = Window.orderBy("_h", "Id")
    return top.select(F.row_number().over(order).cast("int").alias("position"), "Id", "actual",
                      "predicted", "difference")
