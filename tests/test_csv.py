"""Records of comma-separated files do not depend on how files are cut into pieces."""

import csv
import io
import random

import pytest
from pyspark.sql import types as T

from lotline.sources import tables

KIND = T.StructType([T.StructField("Id", T.LongType()), T.StructField("Neighborhood", T.StringType())])


@pytest.mark.parametrize("piece, end", [("40b", "\n"), ("333b", "\r\n"), ("128m", "\n")])
def test_quoted_line_breaks_at_any_place(spark, tmp_path, piece, end):
    # Made-up names, some of them with line breaks, quotes and commas.
    rng, rows = random.Random(1), []
    for name in ("a", "b", "c"):
        part = [(len(rows) + i, "".join(rng.choices(["x", "y\n", "\n\n", '"', ",", " z", "a long word "],
                                                    [9, 1, 1, 1, 1, 3, 3], k=rng.randint(1, 12))))
                for i in range(150)]
        rows += part
        text = io.StringIO()
        writer = csv.writer(text, lineterminator=end)
        writer.writerows([("Neighborhood", "Id"), *[(n, i) for i, n in part]])
        (tmp_path / f"{name}.csv").write_bytes((text.getvalue().rstrip(end) if name == "c" else text.getvalue()).encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        records = tables.read_csv_records(spark, str(tmp_path))
        assert records.where("is_first").count() == 3 and records.count() >= len(rows) + 3
        got = {r.Id: r.Neighborhood for r in tables.read_sales_csv(spark, str(tmp_path), KIND).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == dict(rows)


def test_lines_without_quoted_breaks_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text('Id,Neighborhood\n1,"x, y"\n2,z\n')
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = tables.read_csv_records(spark, str(tmp_path))
        records.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {(r.record, r.is_first) for r in records.collect()} == {
            ("Id,Neighborhood", True), ('1,"x, y"', False), ("2,z", False)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
