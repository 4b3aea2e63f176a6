"""Readers for the raw tables, each checked against its declared schema."""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.functions import parsing
from lotline.session import materialize
from lotline.sources import schemas


class SchemaMismatch(ValueError):
    """A source file whose columns or types differ from the declared schema."""


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``, rejecting a file whose own schema differs.

    Only the file footers are consulted for the check; the scan itself runs with the declared
    schema, so column pruning and filter pushdown still reach the reader.
    """
    found = spark.read.format(fmt).load(path).schema
    if _describe(found) != _describe(schema):
        raise SchemaMismatch(
            f"{path}: expected columns {_describe(schema)}, found {_describe(found)}")
    return spark.read.format(fmt).schema(schema).load(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_home_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "home_sales"), schemas.HOME_SALES)


def read_quote_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "quote_requests"),
                         schemas.QUOTE_REQUESTS)


def read_appraisal_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "appraisal_requests"),
                         schemas.APPRAISAL_REQUESTS)


def read_grade_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "grade_labels"), schemas.GRADE_LABELS)


#: Texts that spreadsheets and data tools write for a missing value.
MISSING_TEXTS = ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN",
                 "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of comma-separated files, each as one text; large files are read by many tasks.

    Returns ``file``, ``record`` and ``is_first``, which marks the first record of a file. Quotes inside a
    quoted text are doubled, and it may contain line breaks. So a line ends a record if the quotes up to
    there are even in number. They are counted per piece of a file first, which tells whether the next
    piece begins inside a quoted text. Only pieces with such texts are sorted and put together; all others
    are never shuffled, since there are few enough pieces to tell every task about all of them.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("n"), F.col("value").alias("line"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2 == 1).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file", "piece").agg(F.count_if("odd").alias("odds"), F.min("n").alias("first")).select(
        "file", "piece", "odds", "first", (F.coalesce(F.sum("odds").over(earlier), F.lit(0)) % 2 == 1).alias("open"))
    # A piece without quoted line breaks has a record on each line.
    lines = lines.join(F.broadcast(pieces), ["file", "piece"]).withColumn("is_first", F.expr("piece = 0 AND n = first"))
    simple = lines.where("odds = 0 AND NOT open").select("file", F.col("line").alias("record"), "is_first")

    in_order = Window.partitionBy("file", "piece").orderBy("n")
    before = F.coalesce(F.count_if("odd").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = F.when((before % 2 == 1) == F.col("open"), F.col("n"))
    other = lines.where("odds > 0 OR open").withColumn("start", start)
    other = materialize(other.withColumn(
        "own", F.last("start", True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    # Lines before the first start of a piece go on with the last record of an earlier one.
    last = other.groupBy("file", "piece").agg(F.max("start").alias("last")).select(
        "file", "piece", F.last("last", True).over(earlier).alias("carried"))
    parts = other.join(F.broadcast(last), ["file", "piece"]).select(
        "file", "n", "line", "odd", F.coalesce("own", "carried").alias("record_n"), "is_first")
    alone = parts.where("n = record_n AND NOT odd").select("file", F.col("line").alias("record"), "is_first")
    text = F.transform(F.array_sort(F.collect_list(F.struct("n", "line"))), lambda part: part["line"])
    joined = parts.where("n != record_n OR odd").groupBy("file", "record_n").agg(
        F.array_join(text, "\n").alias("record"), F.bool_or("is_first").alias("is_first")).drop("record_n")
    return simple.unionByName(alone).unionByName(joined).withColumn("record", F.regexp_replace("record", "\r$", ""))


def read_sales_csv(spark: SparkSession, path: str, schema: T.StructType = schemas.CLEAN_SALES) -> DataFrame:
    """Read the columns of ``schema`` from comma-separated files with a header line.

    Columns are found by name, in any order; others are ignored. All files under ``path`` must have
    the same header, else the read fails. Texts are kept as they are, except ``MISSING_TEXTS``,
    which are null; a number field without a finite number is null too. See ``read_csv_records`` for
    quoted texts.
    """
    records = read_csv_records(spark, path)
    headers = records.where("is_first").select("record").distinct().limit(2).collect()
    if len(headers) != 1:
        raise SchemaMismatch(f"{path}: expected one header in all files, found {[h.record for h in headers]}")
    columns = ", ".join(f"`{name}` string" for name in next(csv.reader([headers[0].record])))
    row = F.from_csv("record", columns, {"escape": '"'})
    raw = records.where("NOT is_first AND record != ''").select(row.alias("_r")).select("_r.*")

    def typed(field: T.StructField):
        text, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, T.StringType):
            return F.when(~text.isin(*MISSING_TEXTS), text)
        number = parsing.parse_number_text(text)
        return number if isinstance(kind, T.DoubleType) else F.coalesce(text.try_cast(kind), number.try_cast(kind))

    return raw.select(*[typed(f).alias(f.name) for f in schema.fields])


REQUEST_SCHEMAS = {"quote": schemas.QUOTE_REQUESTS, "appraisal": schemas.APPRAISAL_REQUESTS}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Posted documents, one per line, with what makes one unreadable.

    Returns ``document``, the text exactly as posted, and ``reason``: ``not_json`` if it is not one
    complete JSON value, ``not_object`` if it is another value than an object, ``no_request_id`` if the
    object has no integer of that name, and null for readable documents.
    """
    text = F.col("document")
    # Only one complete value can stand alone both in a list and in an object.
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1))
    reason = (F.when(~F.coalesce(alone, F.lit(False)), "not_json")
              .when(F.json_object_keys(text).isNull(), "not_object")
              .when(F.from_json(text, "request_id long")["request_id"].isNull(), "no_request_id"))
    return spark.read.text(path).select(F.col("value").alias("document")).withColumn("reason", reason)


def read_requests_json(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read valuation requests posted as JSON objects, one per line; unreadable documents are left out.

    ``kind`` is ``"quote"`` or ``"appraisal"``. Value fields are declared as text, so one sent as a
    JSON number arrives as its text and goes through the same validation as form input. Only the
    grade of a quote differs: sent as a number it is truncated (7.9 counts as 7), while the text
    "7.9" is no valid grade. A missing field is null.
    """
    declared = REQUEST_SCHEMAS[kind]
    readable = read_documents(spark, path).where("reason IS NULL")
    if kind != "quote":
        return readable.select(F.from_json("document", declared).alias("_r")).select("_r.*")
    fields = [T.StructField(f.name, T.VariantType() if f.name == "OverallQual" else f.dataType)
              for f in declared.fields]
    grade = F.col("OverallQual")
    text = F.try_variant_get(grade, "$", "string")
    is_number = F.schema_of_variant(grade).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    whole = F.coalesce(F.try_variant_get(grade, "$", "double").try_cast("int").cast("string"), F.lit("out of range"))
    return readable.select(F.from_json("document", T.StructType(fields)).alias("_r")).select("_r.*").withColumn(
        "OverallQual", F.when(is_number, whole).otherwise(text))
