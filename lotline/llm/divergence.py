"""How far the sources of a language differ in their words, and which words set each one apart.

Each pair of sources is compared over every common word of the language. The comparison works like
a product of sparse matrices row by row: a source walks through its own words, looks up which other
sources have each of them, and adds to one running total for each of these. Words that only one of
two sources has, or neither, are settled in bulk, so no list of pairs per word is ever written.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.session import materialize

#: Terms are runs of letters a-z and all characters beyond ASCII, after lower-casing A-Z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_TEXT_BYTES = 16 << 20  # of text whose terms a task counts before it passes the counts on
_POSTINGS = 100_000  # about so many pairs of a term and a source are compared in one task

_SCALE = 1_000_000_000


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term by language and source, and the documents that have it.

    Each source also gets a row for the empty term, so that one without terms is not lost.
    """
    seen: dict[tuple, tuple[Counter, Counter]] = {}
    size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in seen.items():
            terms = [b"", *uses]
            for at in range(0, len(terms), 50_000):
                part = terms[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(part)), pa.repeat(source, len(part)),
                     pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array([uses[t] for t in part], pa.int64()),
                     pa.array([docs[t] for t in part], pa.int64())],
                    ["lang", "source", "term", "uses", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            uses, docs = seen.setdefault((lang, source), (Counter(), Counter()))
            terms = terms_of(text)
            uses.update(terms)
            docs.update(set(terms))
            size += len(text)
            if size > _TEXT_BYTES:
                yield from rows()
                seen.clear()
                size = 0
    yield from rows()


def _share(uses: Column | str, total: str, n_terms: str) -> Column:
    """Smoothed share of a term in billionths, exact at any size; null if there are no terms."""
    scaled = (F.col(uses) if isinstance(uses, str) else uses).cast("decimal(20,0)") + 2
    return 1 + F.call_function("div", scaled * _SCALE, F.nullif(F.col(total) + 2 * F.col(n_terms), F.lit(0)))


def distance(p, q):
    """Squared difference of two shares over their sum, rounded down; for numbers and arrays."""
    return (p - q) ** 2 // (p + q)


def compare_sources(term: np.ndarray, source: np.ndarray, share: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Sum of the distances of all pairs of sources over the given terms, as a square matrix.

    ``term``, ``source`` and ``share`` have one entry for each term that a source has; terms and
    sources are numbered from 0. ``absent`` is each source's share of a term that it does not have.
    """
    order = np.lexsort((source, term))
    term, source, share = term[order], source[order], share[order]
    ends = np.searchsorted(term, term, side="right")
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(len(absent) + 1))
    n_terms = len(np.unique(term))
    totals = np.zeros((len(absent), len(absent)), dtype=np.int64)
    for i, (row, zero) in enumerate(zip(totals, absent)):
        mine = by_source[bounds[i]:bounds[i + 1]]
        # As if no other source had any of these terms, above what neither source having them gives.
        for value, times in zip(*np.unique(share[mine], return_counts=True)):
            row += times * (distance(value, absent) - distance(zero, absent))
        row[i + 1:] += n_terms * distance(zero, absent[i + 1:])
        # Correct that for the later sources that do have them.
        others = ends[mine] - mine - 1
        at = np.arange(others.sum()) + np.repeat(mine + 1 - np.cumsum(others) + others, others)
        own, peer, theirs = np.repeat(share[mine], others), source[at], share[at]
        np.add.at(row, peer, distance(own, theirs) - distance(own, absent[peer])
                  - distance(zero, theirs) + distance(zero, absent[peer]))
    return totals + totals.T


def _compare_block(terms: pa.Table, sources: pa.Table) -> pa.Table:
    sources = sources.sort_by("name")
    names = sources.column("name").combine_chunks()
    numbers = {name: i for i, name in enumerate(names.to_pylist())}
    totals = compare_sources(
        terms.column("term").combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False),
        np.array([numbers[s] for s in terms.column("source").to_pylist()], dtype=np.int64),
        terms.column("share").to_numpy(),
        # Without any terms there are no shares, and nothing to add.
        sources.column("absent").fill_null(1).to_numpy())
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = sources.column("of_lang")[0] if len(names) else None
    return pa.table({"lang": pa.repeat(lang, len(one)) if len(one) else pa.array([], pa.string()),
                     "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                     "value": totals[one, other]})


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by how often they use its terms.

    ``docs`` has ``text``, ``lang`` and ``source``; a null in any of them counts as an empty string,
    other columns are ignored, and repeated rows count each time. A language keeps the terms in at
    least ``min_docs`` of its documents. Shares are in billionths and smoothed by two uses; all
    arithmetic is on integers.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by falling value, ties
    by ``item``). Part ``pair`` has every other source of the language with the sum of the distances
    over all kept terms, 0 if there are none. Part ``term`` has the ``top_terms`` terms that the
    source uses more than the whole language does. An empty table gives an empty result.

    The result has a row for each pair of sources, and so does the memory of a task: 50 MB for a
    language of 1000 sources.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    of_term = Window.partitionBy("lang", "term")
    # Dealt by term, so that the sums per source and those per language need no further shuffle.
    counted = materialize(
        texts.mapInArrow(_count_terms, "lang string, source string, term string, uses long, docs long")
        .repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
        .select("lang", "term", "source", "uses", F.sum("uses").over(of_term).alias("lang_uses"),
                F.sum("docs").over(of_term).alias("lang_docs"))
        .where((F.col("lang_docs") >= min_docs) | (F.col("term") == "")))

    langs = counted.groupBy("lang").agg(
        F.sum("uses").alias("lang_total"), F.count_distinct(F.nullif("term", F.lit(""))).alias("n_terms"),
        (1 + F.floor(F.count("*") / _POSTINGS)).cast("int").alias("blocks"))
    sources = materialize(counted.groupBy("lang", "source").agg(F.sum("uses").alias("total")).join(langs, "lang"))
    shares = counted.where("term != ''").join(sources, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"),
        _share("uses", "total", "n_terms").alias("share"),
        _share("lang_uses", "lang_total", "n_terms").alias("lang_share"))

    everywhere = sources.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("name"),
        _share(F.lit(0), "total", "n_terms").alias("absent"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("of_block"))
    pairs = (shares.select("lang", "block", "source", "term", "share").groupBy("lang", "block")
             .cogroup(everywhere.groupBy("of_lang", "of_block"))
             .applyInArrow(_compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    apart = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    terms = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"),
                                                      apart.alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = [found.withColumn("rank", F.row_number().over(best)).withColumn("part", F.lit(part)).select(columns)
              for part, found in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
