"""Personal data in texts: fixed formats first, then identifiers found by the words before them.

Addresses, numbers and such that match a fixed format are the seeds. The words in front of seeds
make patterns ("card number :"); patterns whose instances are nearly all of one kind then mark
further identifiers that the fixed formats miss, such as a mistyped card number.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.columns import unused
from lotline.session import materialize

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: What a pattern may mark, by kind: looser forms than the seeds'. Addresses are found from their sign.
_LOOSE_LOCAL = re.compile(r"[\w.%+-]*")
_LOOSE_DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)*")
_LOOSE = (
    ("ip", re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])")),
    ("number", re.compile(r"(?<![\w.])[0-9(][0-9() ./-]{5,30}[0-9](?!\w)")),
)
_CUE = re.compile(r"[^\W\d_]+|[:=#]")

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def seeds_of(text: str) -> list[Span]:
    """All spans in a fixed format: kind, first character, end; by place, then in KINDS' order."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:  # the local part is the longest run before the sign
        start = done + len(text[done:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _loose_addresses(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        match = _LOOSE_DOMAIN.match(text, at)
        if match:
            yield at - _LOOSE_LOCAL.match(text[done:at][::-1]).end(), match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _loose_of(text: str, seeds: list[Span]) -> list[tuple[tuple[str, ...], int, int]]:
    """Spans apart from the seeds that could be identifiers, each with the kinds it may have."""
    found: list[tuple[tuple[str, ...], int, int]] = []

    def free(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
        """Those that overlap nothing found before; spans of one form never overlap each other."""
        taken = sorted([s[1:] for s in seeds] + [f[1:] for f in found])
        starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
        return [(a, b) for a, b in spans if reach[bisect_left(starts, b)] <= a]

    found += [(("email",), a, b) for a, b in free(_loose_addresses(text))]
    for kind, form in _LOOSE:
        for a, b in free(m.span() for m in form.finditer(text)) if kind == "number" or ":" in text else ():
            digits = sum(map(str.isdigit, text[a:b]))
            kinds = (kind,) if kind != "number" else tuple(
                k for k, least, most in (("card", 12, 19), ("phone", 7, 15)) if least <= digits <= most)
            if kinds:
                found.append((kinds, a, b))
    return found


def _patterns(text: str, starts: list[int]) -> dict[int, str | None]:
    """The two words or signs in front of each place; None where there are not two.

    Each search goes back until it has two whole words, but no farther than the place before, whose own
    words then count. So the whole text is read once at most, however long its words are.
    """
    found, words, done = {}, [], 0
    for start in sorted(set(starts)):
        size, first = 48, -1
        while first != done:
            first = max(done, start - size)
            cues = list(_CUE.finditer(text, first, start))[-2:]
            if len(cues) == 2 and cues[0].start() > first:
                break
            size *= 4
        words = ([] if len(cues) == 2 else words) + [m[0].lower() for m in cues]
        words, done = words[-2:], start
        found[start] = " ".join(words) if len(words) == 2 else None
    return found


def learn_patterns(docs: DataFrame, rounds: int = 3, min_score: float = 0.8) -> DataFrame:
    """Patterns that reliably stand before one kind of personal data: ``pattern`` and ``kind``.

    ``docs`` has a column ``text``; nulls count as empty. All distinct pairs of a pattern and an
    instance form a graph. In each round a pattern's score for a kind is the sum of its instances'
    scores over their number plus one, and an instance that is no seed gets the chance that at
    least one of its patterns is right. A pattern needs ``min_score``, hence several different
    instances.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch.column("text").to_pylist():
                seeds = seeds_of(text or "")
                spans = [*seeds, *((None, a, b) for _, a, b in _loose_of(text or "", seeds))]
                before = _patterns(text, [a for _, a, _ in spans]) if spans else {}
                rows.update((before[a], text[a:b].lower(), kind) for kind, a, b in spans if before[a])
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns],
                                             ["pattern", "instance", "seed"])

    edges = materialize(docs.select("text").mapInArrow(
        pairs, "pattern string, instance string, seed string").groupBy("pattern", "instance").agg(
            *[F.max((F.col("seed") == k).cast("double")).alias(k) for k in KINDS],
            F.max("seed").isNotNull().alias("is_seed")).na.fill(0.0))
    for _ in range(rounds):
        scores = edges.groupBy("pattern").agg(
            F.count("*").alias("n"),
            *[(F.sum(k) / (F.count("*") + 1)).alias(f"{k}_score") for k in KINDS])
        doubt = [F.exp(F.sum(F.log(1 - F.least(F.col(f"{k}_score"), F.lit(0.95))))) for k in KINDS]
        guessed = edges.where("NOT is_seed").join(scores, "pattern").groupBy("instance").agg(
            *[(1 - d).alias(f"{k}_guess") for k, d in zip(KINDS, doubt)])
        edges = materialize(edges.join(guessed, "instance", "left").select(
            "pattern", "instance", "is_seed",
            *[F.when(F.col("is_seed"), F.col(k)).otherwise(F.coalesce(f"{k}_guess", F.lit(0.0)))
              .alias(k) for k in KINDS]))
    # Only seeds vouch for a pattern in the end: guesses helped to rank it, not to prove it.
    proven = edges.groupBy("pattern").agg(
        F.sum(F.col("is_seed").cast("int")).alias("n_seeds"),
        *[(F.sum(k) / (F.count("*") + 1)).alias(k) for k in KINDS])
    best = F.greatest(*KINDS)
    kind = F.coalesce(*[F.when(F.col(k) == best, F.lit(k)) for k in KINDS])
    return materialize(proven.where((best >= min_score) & (F.col("n_seeds") >= 3)).select("pattern", kind.alias("kind")))


def marked_spans(text: str | None, patterns: dict[str, str]) -> list[Span]:
    """Spans that patterns mark, apart from the seeds."""
    loose = _loose_of(text, seeds_of(text)) if patterns and text else []
    before = _patterns(text, [a for _, a, _ in loose]) if loose else {}
    return [(kind, a, b) for kinds, a, b in loose if (kind := patterns.get(before[a])) in kinds]


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


_SPAN = pa.struct([("kind", pa.string()), ("first", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("seeds", pa.list_(_SPAN)), ("spans", pa.list_(_SPAN))])
_FOUND_TYPE = "struct<{0}>".format(", ".join(
    f"{name}: array<struct<kind: string, first: int, end: int>>" for name in ("seeds", "spans")))


def _spans(texts: pa.Array, earlier: pa.Array, patterns: dict[str, str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Seeds and all spans of each text: those found with earlier patterns and those of these."""
    for text, old in zip(texts.to_pylist(), earlier.to_pylist()):
        seeds = seeds_of(text) if text else []
        known = [tuple(s.values()) for s in old["spans"]] if old else seeds
        yield seeds, _in_order([*known, *marked_spans(text, patterns)])


def _describe(texts: pa.Array, earlier: pa.Array, patterns: dict[str, str]) -> pa.Array:
    keys = ("kind", "first", "end")
    return pa.array([{name: [dict(zip(keys, s)) for s in spans] for name, spans in zip(("seeds", "spans"), both)}
                     for both in _spans(texts, earlier, patterns)], _FOUND)


def _mask(texts: pa.Array, earlier: pa.Array, patterns: dict[str, str]) -> pa.Array:
    return pa.array([masked(text, spans) for text, (_, spans) in
                     zip(texts.to_pylist(), _spans(texts, earlier, patterns))], pa.string())


def _search(docs: DataFrame, patterns: DataFrame, column: str, finish, kind: str, part_patterns: int) -> DataFrame:
    """Add a column that ``finish`` makes of each ``text`` and its personal data.

    The patterns travel to every task. They are therefore cut into parts of about ``part_patterns`` by a
    hash, normally one, and the documents are scanned once for each part.
    """
    def run(function, part: dict[str, str], kind: str):
        def call(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            return function(texts, earlier, part)
        # Not to be run again for each later use of its result.
        return F.arrow_udf(call, kind).asNondeterministic()("text", F.col(column))

    parts = 1 + patterns.count() // part_patterns
    found = docs.withColumn(column, F.lit(None).cast(_FOUND_TYPE))
    for number in range(parts):
        rows = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == number).collect()
        part = {r.pattern: r.kind for r in rows}
        if number < parts - 1:
            found = materialize(found.withColumn(column, run(_describe, part, _FOUND_TYPE)))
        else:
            found = found.withColumn(column, run(finish, part, kind))
    return found


def find_personal_data(docs: DataFrame, patterns: DataFrame, column: str,
                       part_patterns: int = 100_000) -> DataFrame:
    """Add a ``column`` with the ``seeds`` and all ``spans`` of the column ``text``.

    Both are arrays of ``kind``, ``first`` and ``end`` (in characters, the end exclusive); null and empty
    texts have none.
    """
    return _search(docs, patterns, column, _describe, _FOUND_TYPE, part_patterns)


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in brackets; of spans that overlap, the first
    names the kind of the whole."""
    parts, at = [], 0
    for kind, first, end in spans:
        if first >= at:
            parts += [text[at:first], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_personal_data(docs: DataFrame, part_patterns: int = 100_000) -> DataFrame:
    """Replace all personal data in the column ``text``; patterns are learned from the same rows.

    All other columns stay as they are; null and empty texts do too.
    """
    column = unused(docs, "masked_text")
    found = _search(docs, learn_patterns(docs), column, _mask, "string", part_patterns)
    return found.withColumn("text", F.col(column)).select(*docs.columns)
