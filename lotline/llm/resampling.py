"""Drawing documents that resemble a target collection, by importance weights of hashed features.

Features are counted in buckets chosen by their CRC-32. The checksum is linear: each byte adds a
value that depends only on the byte and on how many bytes follow, and the length adds a constant.
The checksums of all features of many texts are therefore one table lookup for each byte, and one
exclusive-or over the bytes of each feature.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.session import materialize

#: Words are runs of 0-9, a-z and all characters beyond ASCII, after lower-casing A-Z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_DEPTH = 64  # distances from the end that the table covers; longer features are folded in blocks
_POLYNOMIAL = 0xEDB88320
_CHUNK_BYTES = 4 << 20  # of features hashed at once


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds at each distance from the end, and what each length adds."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, first >> 1 ^ np.uint32(_POLYNOMIAL), first >> 1)
    table = np.empty((_DEPTH, 256), dtype=np.uint32)
    table[0] = first
    for distance in range(1, _DEPTH):
        table[distance] = table[distance - 1] >> 8 ^ first[table[distance - 1] & 255]
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(_DEPTH + 1)], dtype=np.uint32)
    return table, lengths


def _long_crc(data: np.ndarray) -> int:
    """Checksum of more than ``_DEPTH`` bytes: that of each block takes in the ones before it."""
    table, _ = _tables()
    falling = np.arange(_DEPTH - 1, -1, -1)
    head = len(data) % _DEPTH
    parts = [int(np.bitwise_xor.reduce(table[falling[_DEPTH - head:], data[:head]]))]
    blocks = data[head:].reshape(-1, _DEPTH)
    step = _CHUNK_BYTES // _DEPTH
    for at in range(0, len(blocks), step):
        parts += np.bitwise_xor.reduce(table[falling, blocks[at:at + step]], axis=1).tolist()
    # A checksum carried over a whole block acts like the first four bytes of that block.
    carry = [table[_DEPTH - 1 - i].tolist() for i in range(4)]
    crc = 0
    for part in parts:
        crc = (part ^ carry[0][crc & 255] ^ carry[1][crc >> 8 & 255] ^ carry[2][crc >> 16 & 255]
               ^ carry[3][crc >> 24])
    return crc ^ zlib.crc32(bytes(len(data)))


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data`` (bytes); spans may overlap, and none is empty."""
    table, lengths = _tables()
    sizes = ends - starts
    short = np.flatnonzero(sizes <= _DEPTH)
    crcs = np.empty(len(starts), dtype=np.uint32)
    for i in np.flatnonzero(sizes > _DEPTH).tolist():
        crcs[i] = _long_crc(data[starts[i]:ends[i]])
    step = _CHUNK_BYTES // _DEPTH
    for at in range(0, len(short), step):
        part = short[at:at + step]
        n = sizes[part]
        first = np.cumsum(n) - n  # where each span begins once they are laid end to end
        bytes_at = np.arange(n.sum()) + np.repeat(starts[part] - first, n)
        distances = np.repeat(ends[part], n) - 1 - bytes_at
        crcs[part] = np.bitwise_xor.reduceat(table[distances, data[bytes_at]], first) ^ lengths[n]
    return crcs


def feature_buckets(text: bytes, max_words: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``max_words`` words, repeats included, and the number of words."""
    joined = b" ".join(text.translate(_FOLD).split())
    if not joined:
        return np.empty(0, dtype=np.int64), 0
    data = np.frombuffer(joined, dtype=np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    found = [span_crcs(data, starts[:len(starts) - n], ends[n:]) for n in range(min(max_words, len(starts)))]
    return np.concatenate(found).astype(np.int64) % buckets, len(starts)


def _texts(table: DataFrame, *others: Column) -> DataFrame:
    return table.select(*others, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def bucket_counts(table: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts += np.bincount(feature_buckets(text, max_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    summed = np.zeros(buckets, dtype=np.int64)  # the driver gets one row per bucket
    for row in _texts(table).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        summed[row.bucket] = row.n
    return summed


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier a feature of each bucket is in the target: log ratio in thousandths, rounded down."""
    more, all_source, all_target = float(len(source)), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + more) / ((s + 1) * (all_target + more))))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], dtype=np.int64)


def _weights(docs: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found, words = feature_buckets(text, max_words, len(gains))
                rows.append((words, len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in zip(*rows)]] if rows
                else [batch.column("doc_id"), *[pa.array([], pa.int64())] * 3],
                ["doc_id", "n_words", "n_features", "weight"])

    return _texts(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 2, buckets: int = 10_000,
             min_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents, those that resemble ``target`` with higher probability.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``target`` has ``text``; other columns are
    ignored. A document's ``weight`` is the mean gain of its features, rounded down, and 0 without any.
    Random noise of the Gumbel distribution, derived from the seed and the id, makes the highest scores
    a draw without replacement in proportion to the weights. Only documents of ``min_words`` are drawn.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``. The
    rank counts from the highest score, ties by smaller id, and is null for those not drawn. Null texts
    have no words; a null id gets the noise of an empty one and comes last among ties. An empty target
    gives all features nearly the same gain.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = materialize(_weights(docs, gains, max_words).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))

    # Scores are whole numbers: count the rows above each, then rank rows of equal score. The noise
    # spreads even equal weights over thousands of scores, so that none holds more than 0.04% of them.
    eligible = scored.where(F.col("n_words") >= min_words)
    above = Window.orderBy(F.desc("of_score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = eligible.groupBy(F.col("score").alias("of_score")).agg(F.count("*").alias("n")).select(
        "of_score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("higher"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    fits = F.col("n_words") >= min_words
    ties = Window.partitionBy("score", fits).orderBy(F.col("doc_id").asc_nulls_last())
    place = F.col("higher") + F.row_number().over(ties)
    return scored.join(counts, F.col("score") == F.col("of_score"), "left").withColumn("place", place).select(
        "doc_id", "n_features", "weight", "score",
        F.when(fits & (F.col("place") <= F.col("drawn")), F.col("place")).cast("long").alias("rank"))
