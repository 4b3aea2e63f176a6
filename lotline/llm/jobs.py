"""Runnable jobs over a folder of tables; each is a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import (decontamination, divergence, licenses, mixing, nearest, packing, personal_data,
                         resampling, simhash, token_files, toxicity, url_rules)
from lotline.llm.tokens import tokenizer_json
from lotline.session import fresh_path

TOXIC_FROM = 0.3


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _crc32(ids: str) -> Column:
    return F.crc32(F.col(ids))


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each record.

    Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` with the
    closing id, and ``ids_crc32`` of the ids as little-endian 32-bit integers.
    """
    folder = fresh_path(spark, "token-files")
    index = token_files.write_token_files(
        _read(spark, tables_dir, "documents"), folder, tokenizer_json())
    records = token_files.read_token_files(folder, token_files.with_starts(index))
    return records.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          _crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids and describe each placed piece."""
    pieces = packing.pack_documents(_read(spark, tables_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         _crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and group of each document; groups hang together by fingerprints
    that differ in at most two bits, and are named by their smallest ``doc_id``."""
    groups = simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and whether it is contaminated."""
    matched = decontamination.match_benchmark(_read(spark, tables_dir, "documents"),
                                              _read(spark, tables_dir, "benchmark"))
    found = F.col("benchmark_match.items")
    return matched.select(
        "doc_id", "benchmark_match.n_words", decontamination.hit_words().alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document has personal data: counts and a digest of the spans in a fixed format,
    and all spans, with those that learned patterns add, as ``kind:first:end``."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_patterns(docs), "found")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found.seeds", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(listed("found.seeds"), 256).alias("base_sha256"),
                        listed("found.spans").alias("spans"))


def _is_held_out(doc_id: str) -> Column:
    """Every fourth document by a hash of its id; the lexicon never learns from these."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, tables_dir: str) -> dict[str, float]:
    """The lexicon learned from the labels of documents that are not held out."""
    labels = _read(spark, tables_dir, "labels").where(~_is_held_out("doc_id"))
    return toxicity.learn_lexicon(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, from 0 to 1, and whether it reaches the bar of 0.3."""
    docs = _read(spark, tables_dir, "documents")
    scored = docs.select("doc_id", F.coalesce(_is_held_out("doc_id"), F.lit(False)).alias("held_out"),
                         toxicity.toxicity("text", toxicity_lexicon(spark, docs, tables_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by cosine."""
    return nearest.nearest_neighbors(_read(spark, tables_dir, "embeddings"), every=50, k=5)


#: Parts of the web that are admitted or refused whatever the mined rules say.
URL_RULES = [
    url_rules.Rule("org", "/", "allow"),
    url_rules.Rule("example.org", "/es/", "block"),
    url_rules.Rule("example.org", "/en/1", "block"),
    url_rules.Rule("com", "/fr/", "allow"),
    url_rules.Rule("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address admits it to the corpus, and the fixed rule that says so."""
    return url_rules.judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of each document, with place, compression saving, absent and added words."""
    return licenses.license_notices(_read(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source of a language, how much every other source differs from it in its words, and
    the ten words that set it apart from the language as a whole."""
    return divergence.source_divergence(_read(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus, in which
    sources weigh 3, 1 and 2 in turn and none is used more than twice."""
    return mixing.mix_sources(_read(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5,
                              max_epochs=2)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents of 20 words or more that is drawn for its likeness to the benchmark."""
    return resampling.resample(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"),
                               percent=10, max_words=1, min_words=20, seed=2024)
