"""Validation of raw valuation requests.

A bad request keeps its row with ``error`` set; it never fails the batch. Re-sent copies share a
request id and are collapsed by an aggregate on the id, which combines copies map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import parsing
from lotline.sources import schemas

MISSING = "missing_field"
INVALID_INTEGER = "invalid_integer"


def first_copy(requests: DataFrame, fields: list[str]) -> DataFrame:
    """One row per request id with the earliest arrival time among its copies.

    Rows sharing a request id are copies with equal fields, so grouping on the id and the
    fields gives one row per id. The grouping is a hash aggregate that combines copies
    map-side before the shuffle.
    """
    return (requests.groupBy("request_id", *fields)
            .agg(F.min("received_at").alias("received_at")))


QUOTE_FIELDS = ["Neighborhood", "Cluster", "OverallQual", "LotArea", "run_price_comparison"]


def quote_checks(requests: DataFrame) -> DataFrame:
    """Row-level checks of simple requests (no de-duplication): typed fields and ``error``."""
    cluster = parsing.parse_integer_text(F.col("Cluster"))
    quality = parsing.parse_integer_text(F.col("OverallQual"))
    missing = (F.col("Neighborhood").isNull() | F.col("Cluster").isNull()
               | F.col("OverallQual").isNull())
    error = (F.when(missing, F.lit(MISSING))
             .when(cluster.isNull() | quality.isNull(), F.lit(INVALID_INTEGER)))
    return (requests
            .withColumn("error", error)
            .select("request_id", "Neighborhood",
                    F.when(F.col("error").isNull(), cluster).alias("cluster"),
                    F.when(F.col("error").isNull(), quality).alias("quality"),
                    "LotArea",
                    F.coalesce(F.col("run_price_comparison"), F.lit(False))
                    .alias("run_price_comparison"),
                    "error", "received_at"))


def validate_quote_requests(requests: DataFrame) -> DataFrame:
    """One row per simple request id, with parsed category and grade and its first error."""
    return quote_checks(first_copy(requests, QUOTE_FIELDS))


APPRAISAL_FIELDS = list(schemas.APPRAISAL_FIELDS)


MAX_DOUBLE = 1.7976931348623157e308


def appraisal_checks(requests: DataFrame) -> DataFrame:
    """Row-level checks of detailed requests: seven typed fields and the first failing field.

    Each field's check is one compact expression that reads its parsed number at most twice,
    so the optimizer can inline the stages without the generated code growing out of bounds.
    Truncated integers are checked before truncation: ``x > -1`` accepts ``-0.5`` as 0.
    """
    numeric = ["LotArea", "OverallQual", "GrLivArea", "TotalBsmtSF", "TotalBath", "AgeSold"]
    parsed = requests.withColumns(
        {f"_x_{c}": F.when(F.col(c).rlike(parsing.NUMBER_TEXT),
                           F.regexp_replace(F.col(c), r"^\s+|\s+$", "").try_cast("double"))
         for c in numeric})
    checks = {}
    for c in numeric:
        x = F.col(f"_x_{c}")
        if c in ("LotArea", "GrLivArea"):
            checks[c] = F.when((x > 0) & (x <= MAX_DOUBLE), x)
        elif c in ("OverallQual", "AgeSold"):
            checks[c] = F.when((x > -1) & (x < parsing.INT32_MAX + 1), x.cast("int"))
        else:
            checks[c] = F.when((x >= 0) & (x <= MAX_DOUBLE), x)
    typed = parsed.withColumns({f"_t_{c}": e for c, e in checks.items()})
    typed = typed.withColumn("_t_Neighborhood", F.col("Neighborhood"))
    missing = F.lit(False)
    for c in APPRAISAL_FIELDS:
        missing = missing | F.col(c).isNull()
    error = F.when(missing, F.lit(MISSING))
    for c in APPRAISAL_FIELDS:
        error = error.when(F.col(f"_t_{c}").isNull(), F.lit(f"invalid_{c}"))
    checked = typed.withColumn("error", error.otherwise(F.lit(None).cast("string")))
    ok = F.col("error").isNull()
    return checked.select(
        "request_id",
        *[F.when(ok, F.col(f"_t_{c}")).alias(c) for c in APPRAISAL_FIELDS],
        "error", "received_at")


def validate_appraisal_requests(requests: DataFrame) -> DataFrame:
    """One row per detailed request id, typed and range-checked, with its first failing field."""
    return appraisal_checks(first_copy(requests, APPRAISAL_FIELDS))


def quarantine(requests: DataFrame, kind: str) -> DataFrame:
    """Invalid requests with their raw fields and reason, earliest arrival of their copies.

    The raw fields travel through validation as one JSON text, so each request is validated
    once and no join back to the raw rows is needed.
    """
    raw_fields = [c for c in requests.columns if c not in ("request_id", "received_at")]
    checks = quote_checks if kind == "quote" else appraisal_checks
    firsts = first_copy(requests, raw_fields).withColumn(
        "_raw", F.to_json(F.struct(*[F.col(c) for c in raw_fields])))
    validated = checks(firsts.withColumn("received_at", F.struct("received_at", "_raw")))
    return (validated.where(F.col("error").isNotNull())
            .select(F.lit(kind).alias("kind"), "request_id", "error",
                    F.col("received_at.received_at").alias("received_at"),
                    F.col("received_at._raw").alias("raw_fields")))


def outcome_counts(validated: DataFrame, kind: str) -> DataFrame:
    """Distinct requests per validation outcome (``ok`` or the error code)."""
    return (validated
            .groupBy(F.coalesce(F.col("error"), F.lit("ok")).alias("outcome"))
            .agg(F.count("request_id").alias("requests"))
            .select(F.lit(kind).alias("kind"), "outcome", "requests"))
