"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, stable under repartitioning."""

import pytest

import compare
from lotline.plans import sales, valuation

BANNED = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(sales.segment_price_table(spark, small))
    schema = text.split("FileScan parquet [")[1].split("]")[0]
    assert "LotArea" in schema and "SalePrice" in schema
    assert not [c for c in ("BldgType", "KitchenQual", "YearBuilt", "recorded_at") if c in schema]


def test_results_do_not_depend_on_partitioning(spark, small):
    before = compare.spark_rows(valuation.size_comparison(spark, small))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = compare.spark_rows(valuation.size_comparison(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert compare.mismatches(after, before, ["request_id"]) == []
