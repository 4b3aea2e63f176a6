"""The corpus pipeline over small tables, ordinary and odd ones."""

import random

import corpus_pipeline
from pyspark.sql import functions as F
from rows import documents, odd_texts, words

from lotline.llm.simhash import drop_near_duplicates


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    base = [" ".join(words(rng, 60)) for _ in range(5)]
    docs = documents(spark, [*base, *base[:3] * 40, "", None]).repartition(4)
    nameless = spark.createDataFrame([(None, base[4], "x", 1), (None, "only here", "x", 1)], docs.schema)
    kept = drop_near_duplicates(docs.union(nameless))
    assert kept.columns == docs.columns
    got = {(r.doc_id, r.text) for r in kept.collect()}
    assert got == {*enumerate(base), (125, ""), (None, "only here")} and kept.count() == 7


def test_stages_keep_columns_and_the_last_packs_all(spark, small, odd):
    for tables in (small, odd):
        pieces = corpus_pipeline.run(spark, tables).cache()
        tokens = pieces.groupBy("doc_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"),
                                              F.max("doc_tokens").alias("all"))
        assert 0 < tokens.count() < spark.read.parquet(f"{tables}/documents.parquet").count()
        assert tokens.where("n < all").count() == 0
        pieces.unpersist()


def test_stages_survive_an_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.columns == docs.columns and out.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small).count() == 0
