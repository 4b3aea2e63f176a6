"""Outputs follow their input tables: new files are seen, and streams resume where they stopped."""

import os
import shutil

from pyspark.sql import functions as F

from lotline.plans import valuation
from lotline.sources.datasets import dataset_path


def copy_tables(small, folder):
    """The small tables, with the sales in a folder of partitions instead of one file."""
    for name in ("quote_requests", "appraisal_requests", "grade_labels"):
        shutil.copyfile(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    os.makedirs(f"{folder}/home_sales.parquet/part=1")
    shutil.copyfile(f"{small}/home_sales.parquet", f"{folder}/home_sales.parquet/part=1/a.parquet")
    return str(folder)


def test_outputs_get_a_new_place_when_a_file_is_added_inside_a_partition(spark, small, tmp_path):
    tables = copy_tables(small, tmp_path)
    before = dataset_path(spark, tables, "models")
    assert dataset_path(spark, tables, "models") == before
    shutil.copyfile(f"{small}/quote_requests.parquet", f"{tables}/appraisal_requests.parquet")
    assert dataset_path(spark, tables, "models") == before
    shutil.copyfile(f"{small}/home_sales.parquet", f"{tables}/home_sales.parquet/part=1/b.parquet")
    assert dataset_path(spark, tables, "models") != before


def test_a_very_long_lot_number_does_not_stop_the_batch(spark, small, tmp_path):
    tables = str(tmp_path)
    for name in ("home_sales", "grade_labels"):
        shutil.copyfile(f"{small}/{name}.parquet", f"{tables}/{name}.parquet")
    requests = spark.read.parquet(f"{small}/quote_requests.parquet")
    answers = valuation.size_comparison(spark, small)
    answered, ids = answers.count(), answers.orderBy("request_id").limit(1)
    one = requests.join(ids.select("request_id"), "request_id").limit(1).select(*requests.columns)
    long = one.withColumn("request_id", F.lit(-1).cast("long")).withColumn("LotArea", F.repeat(F.lit("9"), 400))
    requests.unionByName(long).write.parquet(f"{tables}/quote_requests.parquet")
    assert valuation.size_comparison(spark, tables).count() == answered + 1
    assert valuation.nearest_comparable(spark, tables).where("request_id = -1").count() == 1
