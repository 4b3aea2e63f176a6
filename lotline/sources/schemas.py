"""Declared schemas of the raw tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

SALE_COLUMNS = [
    ("Id", T.LongType()),
    ("Neighborhood", T.StringType()),
    ("BldgType", T.StringType()),
    ("KitchenQual", T.StringType()),
    ("Street", T.StringType()),
    ("OverallQual", T.IntegerType()),
    ("LotArea", T.DoubleType()),
    ("GrLivArea", T.DoubleType()),
    ("TotalBsmtSF", T.DoubleType()),
    ("YearBuilt", T.IntegerType()),
    ("YrSold", T.IntegerType()),
    ("MoSold", T.IntegerType()),
    ("BsmtFullBath", T.IntegerType()),
    ("BsmtHalfBath", T.IntegerType()),
    ("FullBath", T.IntegerType()),
    ("HalfBath", T.IntegerType()),
    ("SalePrice", T.DoubleType()),
]

# Raw sale records as they land: the sale columns plus the time the record arrived.
HOME_SALES = T.StructType(
    [T.StructField(n, t, True) for n, t in SALE_COLUMNS]
    + [T.StructField("recorded_at", T.TimestampType(), True)]
)

# Clean sales: one row per sale, no arrival time.
CLEAN_SALES = T.StructType([T.StructField(n, t, True) for n, t in SALE_COLUMNS])

# Banded sales / snapshot: clean sales plus the market category and the segment key.
SNAPSHOT = T.StructType(
    CLEAN_SALES.fields
    + [T.StructField("Cluster", T.IntegerType(), True),
       T.StructField("Neighborhood_and_Category", T.StringType(), True)]
)

# Simple valuation requests as posted by a form: every value field is raw text.
QUOTE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("Neighborhood", T.StringType(), True),
    T.StructField("Cluster", T.StringType(), True),
    T.StructField("OverallQual", T.StringType(), True),
    T.StructField("LotArea", T.StringType(), True),
    T.StructField("run_price_comparison", T.BooleanType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

APPRAISAL_FIELDS = ["Neighborhood", "LotArea", "OverallQual", "GrLivArea", "TotalBsmtSF",
                    "TotalBath", "AgeSold"]

# Detailed valuation requests: seven value fields, all raw text.
APPRAISAL_REQUESTS = T.StructType(
    [T.StructField("request_id", T.LongType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in APPRAISAL_FIELDS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

GRADE_LABELS = T.StructType([
    T.StructField("grade", T.IntegerType(), True),
    T.StructField("label", T.StringType(), True),
])

COMPARABLE = T.StructType([
    T.StructField("found", T.BooleanType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("lot_area", T.DoubleType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

SIZE_COMPARISON = T.StructType([
    T.StructField("found", T.BooleanType()),
    T.StructField("target_lot_area", T.DoubleType()),
    T.StructField("highest_neighborhood", T.StringType()),
    T.StructField("highest_price", T.DoubleType()),
    T.StructField("lowest_neighborhood", T.StringType()),
    T.StructField("lowest_price", T.DoubleType()),
])

PRICE_NEIGHBORHOOD = T.StructType([
    T.StructField("neighborhood", T.StringType()),
    T.StructField("quality", T.DoubleType()),
    T.StructField("liv_area", T.DoubleType()),
    T.StructField("lot_area", T.DoubleType()),
])

PRICE_COMPARISON = T.StructType([
    T.StructField("run", T.BooleanType()),
    T.StructField("found", T.BooleanType()),
    T.StructField("target_price", T.DoubleType()),
    T.StructField("neighborhoods", T.ArrayType(PRICE_NEIGHBORHOOD)),
])

# One nested valuation answer per simple request.
VALUATION_REPORT = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("predicted_price", T.DoubleType()),
    T.StructField("lot_area_used", T.DoubleType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("actual_house", COMPARABLE),
    T.StructField("size_comparison", SIZE_COMPARISON),
    T.StructField("price_comparison", PRICE_COMPARISON),
])

APPRAISAL_RESPONSE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("predicted_price", T.DoubleType()),
])
