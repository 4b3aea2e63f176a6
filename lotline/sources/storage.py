"""Snapshots, JSON lookups and JSON response documents, all published as versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.sources import schemas, versioned


def write_parquet_table(df: DataFrame, root: str) -> str:
    """Publish ``df`` as a new Parquet version of the table at ``root``."""
    return versioned.publish(df.sparkSession, root,
                             lambda folder: df.write.mode("errorifexists").parquet(folder))


def read_parquet_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read the newest published version of a Parquet table with its declared schema."""
    return spark.read.schema(schema).parquet(versioned.require_latest(spark, root))


def write_snapshot(df: DataFrame, root: str) -> str:
    """Save the processed sales (clean columns, category, segment key) as a snapshot."""
    return write_parquet_table(df.select(*schemas.SNAPSHOT.fieldNames()), root)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, schemas.SNAPSHOT)


def write_lookup(pairs: DataFrame, root: str, key: str, value: str) -> str:
    """Write key/value rows as one JSON object ``{key: value, ...}`` in a single document.

    A lookup has one entry per segment or category, so it is small by construction; it is
    gathered into one row only to form the single document.
    """
    doc = pairs.agg(F.to_json(F.map_from_entries(F.collect_list(
        F.struct(F.col(key).cast("string"), F.col(value))))).alias("value"))
    return versioned.publish(pairs.sparkSession, root,
                             lambda folder: doc.coalesce(1).write.text(folder))


def read_lookup(spark: SparkSession, root: str, value_type: T.DataType) -> DataFrame:
    """Read a JSON-object lookup back as ``key, value`` rows."""
    text = spark.read.text(versioned.require_latest(spark, root), wholetext=True)
    parsed = text.select(F.from_json("value", T.MapType(T.StringType(), value_type)).alias("m"))
    return parsed.select(F.explode("m").alias("key", "value"))


def write_json_documents(df: DataFrame, root: str) -> str:
    """Write one JSON object per row (nested sections kept) as a new version of ``root``."""
    return versioned.publish(df.sparkSession, root,
                             lambda folder: df.write.mode("errorifexists").json(folder))


def read_json_documents(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(versioned.require_latest(spark, root))
