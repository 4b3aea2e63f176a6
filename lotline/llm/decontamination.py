"""Finding benchmark texts inside training documents by runs of equal words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.columns import unused
from lotline.session import materialize

#: Words are runs of 0-9, a-z and all characters beyond ASCII, after lower-casing A-Z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
              for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

MATCH_TYPE = "struct<n_words: long, items: array<string>, hits: array<struct<first: int, last: int>>>"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class Windows:
    """All windows of ``length`` consecutive words of a set of benchmark items.

    An item of fewer words, but not none, is one window of its own length.
    """

    def __init__(self, items: list[tuple[str, bytes | None]], length: int):
        self.numbers: dict[bytes, int] = {}
        self.found: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = words_of(text)
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words],
                           dtype=np.int32)
            size = min(length, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                owners = self.found[size][ids[at:at + size].tobytes()]
                if item not in owners:
                    owners.append(item)
        self.found = {size: dict(keys) for size, keys in self.found.items()}

    def match(self, text: bytes | None) -> tuple[int, set[str], list[tuple[int, int]]]:
        """Number of words, items that occur, and the merged runs of hit words (last inclusive)."""
        words = words_of(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int32, count=len(words))
        foreign = np.concatenate(([0], np.cumsum(ids == 0)))
        items: set[str] = set()
        hit = None
        for size, windows in self.found.items():
            if size > len(ids):
                continue
            for at in np.flatnonzero(foreign[size:] == foreign[:-size]).tolist():
                owners = windows.get(ids[at:at + size].tobytes())
                if owners:
                    items.update(owners)
                    hit = np.zeros(len(ids) + 2, dtype=np.int8) if hit is None else hit
                    hit[at + 1:at + size + 1] = 1
        if hit is None:
            return len(words), items, []
        edges = np.diff(hit)
        return len(words), items, list(zip(np.flatnonzero(edges == 1).tolist(),
                                           (np.flatnonzero(edges == -1) - 1).tolist()))


def _merged(old: dict | None, n_words: int, items: set[str], runs: list) -> dict:
    """Join a document's matches with one part of the benchmark to those with earlier parts."""
    if old:
        items = items | set(old["items"])
        joined: list[list[int]] = []
        for first, last in sorted([*runs, *((h["first"], h["last"]) for h in old["hits"])]):
            if joined and first <= joined[-1][1] + 1:
                joined[-1][1] = max(joined[-1][1], last)
            else:
                joined.append([first, last])
        runs = joined
    return {"n_words": n_words, "items": sorted(items),
            "hits": [{"first": a, "last": b} for a, b in runs]}


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, part_mb: float = 8,
                    column: str = "benchmark_match") -> DataFrame:
    """Add a ``column`` to ``docs``: what each ``text`` shares with the benchmark.

    It holds ``n_words``, the ``items`` with a window in the text, sorted, and ``hits``, runs of
    words inside such windows (numbers of the first and last word). ``benchmark`` has ``item_id``
    and ``text``; a null id is named "null", and repeated ids are one item. A null text on either
    side has no words. A column of ``docs`` with the new one's name is replaced; all others stay.

    Every Python worker holds the windows as a hash set, which takes about 40 times the memory of their
    text. The benchmark is therefore cut into parts of about ``part_mb`` MB of text by a hash of the
    item, normally one, and the documents are scanned once for each part.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
                             F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size / (part_mb * 2**20))
    matched = docs.withColumn(column, F.lit(None).cast(MATCH_TYPE))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        if part:
            matched = materialize(matched)
        matched = matched.withColumn(column, _matcher(
            docs.sparkSession.sparkContext.broadcast([(r["item"], r["text"]) for r in rows]), window)(
                F.col("text").cast("binary"), F.col(column)))
    return matched


_BUILT: dict[str, Windows] = {}


def _windows_once(key: str, items, window: int) -> Windows:
    """The windows of a part, built by the first task of a worker process and kept for its next ones."""
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = Windows(items.value, window)
    return _BUILT[key]


def _matcher(items, window: int):
    key = uuid4().hex
    arrow_type = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                            ("hits", pa.list_(pa.struct([("first", pa.int32()),
                                                         ("last", pa.int32())])))])

    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = _windows_once(key, items, window)
        for texts, earlier in batches:
            yield pa.array([_merged(old, *windows.match(text))
                            for text, old in zip(texts.to_pylist(), earlier.to_pylist())], arrow_type)

    # Not to be run again for each later use of its result.
    return F.arrow_udf(match, MATCH_TYPE).asNondeterministic()


def hit_words(column: str = "benchmark_match") -> Column:
    """Number of words inside benchmark windows, from the column that ``match_benchmark`` adds."""
    runs = F.transform(f"{column}.hits", lambda run: (run["last"] - run["first"] + 1).cast("long"))
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, n: total + n)


def contaminated(one_in: int = 20, column: str = "benchmark_match") -> Column:
    """Whether at least one word in ``one_in``, and at least one at all, lies in such windows."""
    return (hit_words(column) > 0) & (hit_words(column) * one_in >= F.col(f"{column}.n_words"))


def remove_hits(text: str | None, hits: list[tuple[int, int]]) -> str | None:
    """The text without the given runs of words; what stood between runs stays as it was."""
    if not text or not hits:
        return text
    spans = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, last in hits:
        kept.append(text[at:spans[first][0]])
        at = spans[last][1]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                  spans: bool = False) -> DataFrame:
    """Drop contaminated documents; with ``spans``, cut the benchmark's words out of all instead.

    Returns the columns of ``docs``. Documents with a smaller share of hit words stay unchanged,
    as do those without text. See ``match_benchmark`` for the matching.
    """
    column = unused(docs, "benchmark_match")
    matched = match_benchmark(docs, benchmark, window, column=column)
    if not spans:
        return matched.where(~contaminated(one_in, column)).select(*docs.columns)

    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([remove_hits(text, [(h["first"], h["last"]) for h in runs])
                         for text, runs in zip(texts.to_pylist(), hits.to_pylist())], pa.string())

    return matched.withColumn("text", F.arrow_udf(cut, "string")(
        "text", f"{column}.hits")).select(*docs.columns)
