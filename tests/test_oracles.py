"""Each job with an exact DuckDB statement returns the same rows as that statement."""

import pytest

import compare
from lotline.plans import monitoring, sales


def test_late_records_do_not_depend_on_session_time_zone(spark, small):
    want = compare.duck_rows(compare.duck(small), monitoring.LATE_RECORD_REPORT_SQL)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        got = compare.spark_rows(monitoring.late_record_report(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert compare.mismatches(got, want, ["Neighborhood"]) == []
