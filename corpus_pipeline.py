"""The corpus pipeline: from raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table; every one but the last returns
the columns of ``documents``. Between stages the table is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import jobs
from lotline.llm.decontamination import decontaminate
from lotline.llm.packing import pack_documents
from lotline.llm.personal_data import mask_personal_data
from lotline.llm.simhash import drop_near_duplicates
from lotline.llm.tokens import tokenizer_json
from lotline.llm.toxicity import toxicity
from lotline.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the bar."""
    lexicon = jobs.toxicity_lexicon(spark, docs, tables_dir)
    return docs.where(toxicity("text", lexicon) < jobs.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind in brackets in place of personal data."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the ids of all texts into sequences of 1024."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
