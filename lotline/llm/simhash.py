"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.components import connected_components
from lotline.session import fresh_path, materialize

_SEED = 42
_BLOCK = 1 << 17  # hashes whose bits are counted at once


def fingerprint_of(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are what white space (ASCII) separates, with A-Z lower-cased. A text of fewer words than
    a shingle is one shingle; a text without words, or null, has fingerprint 0. A bit is 1 if it is
    set in more than half of the shingles' XXH64 hashes, repeats included.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), dtype="<u8",
                         count=max(1, len(words) - shingle + 1))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Column of SimHash fingerprints (``fingerprint_of``) of a text column."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(x, shingle) for x in texts.to_pylist()], pa.int64())

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(fingerprints, "long")(column.cast("binary"))


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at ``max_bits`` or fewer differing bits.

    ``fingerprints`` has distinct values in ``fingerprint``. Each emits all values within half the
    distance of itself; two fingerprints within the full distance meet at one of these, and any two
    that meet are within it. Linking those that meet to the smallest of them therefore joins the
    same components as all pairs would. ``max_bits`` must be even for that.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1)
             for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    ball = F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in signed]))
    met = fingerprints.select("fingerprint", ball.alias("variant")).select(
        F.col("fingerprint").alias("a"),
        F.min("fingerprint").over(Window.partitionBy("variant")).alias("b"))
    return met.where("a != b").where(F.bit_count(F.expr("a ^ b")) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns for each row
    ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of its group (null
    only if the group has no other id). Texts without words, null ones included, share
    fingerprint 0 and are linked like any other. An empty table gives an empty result.
    """
    marked = materialize(docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")))
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    return marked.join(_with_roots(groups, max_bits), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def _with_roots(groups: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint`` and ``component_id`` for distinct fingerprints with their ``first_id``."""
    rooted = _rooted(materialize(groups), max_bits)
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(first, "root").select("fingerprint", "component_id")


def _rooted(groups: DataFrame, max_bits: int) -> DataFrame:
    """Add ``root``, a fingerprint that stands for the whole component."""
    roots = connected_components(near_links(groups, max_bits))
    return groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest ``doc_id``.

    Groups are those of ``near_duplicates``; rows with a null id are kept only
    if their group has no other. All columns of ``docs`` stay as they are. Of each fingerprint only the first row of each
    partition is shuffled, so that no task gathers a large group of copies.
    """
    first = Window.partitionBy("fingerprint").orderBy(F.col("row.doc_id").asc_nulls_last())
    unique = (docs.select(F.struct("*").alias("row"), fingerprint("text", shingle).alias("fingerprint"))
              .withColumn("place", F.row_number().over(first)).where("place = 1").drop("place"))
    path = fresh_path(docs.sparkSession, "unique-texts")
    unique.write.parquet(path)
    unique = docs.sparkSession.read.schema(unique.schema).parquet(path)
    groups = unique.select("fingerprint", F.col("row.doc_id").alias("first_id"))
    order = F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")
    kept = _rooted(groups, max_bits).groupBy("root").agg(F.min(order).alias("least"))
    return (unique.join(kept.select("least.fingerprint"), "fingerprint", "left_semi")
            .select("row.*"))
