"""Toxic texts by a weighted lexicon, matched after undoing common disguises of letters."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log1p

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.simhash import fingerprint

#: Digits and signs that stand in for letters, and Cyrillic and Greek letters that look Latin.
DISGUISES = str.maketrans("01345$7@" "асекорхуіѕԁԛԝ" "αενορτυχικ",
                          "oieassta" "acekopxyisdqw" "aevoptuxik")

#: Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "scum line", "pond scum")

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = range(4, 9)


def fold(text: str) -> str:
    """Lower case, with disguised letters as the plain ones; the length may change."""
    return text.lower().translate(DISGUISES)


def entries_of(text: str | None) -> set[str]:
    """What of a text may become a lexicon entry: its words, closed by a space, and their stems."""
    words = set(_WORD.findall(fold(text or "")))
    return {w + " " for w in words if len(w) > 2} | {w[:n] for w in words for n in _STEMS
                                                     if len(w) > n}


def _batches(**counts: Counter) -> Iterator[pa.RecordBatch]:
    """All entries that any of the counters has, with the count of each."""
    entries = list(set().union(*counts.values()))
    for at in range(0, len(entries), 50_000):
        part = entries[at:at + 50_000]
        yield pa.RecordBatch.from_pydict(
            {"entry": part, **{name: [seen[e] for e in part] for name, seen in counts.items()}})


def _without_needless(found: dict[str, float]) -> list[str]:
    """The entries without those of which a stem does as well."""
    kept: dict[str, float] = {}
    for entry in sorted(found, key=lambda e: (len(e), e)):
        if not any(kept.get(entry[:n], -1.0) >= found[entry] - 1.5 for n in _STEMS if n < len(entry)):
            kept[entry] = found[entry]
    return list(kept)


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                  min_share: float = 0.02, min_weight: float = 4.5, bar: float = 0.3) -> dict[str, float]:
    """Learn words and stems that mark toxic texts, with their log-odds as weights.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows
    with a null are ignored). If there are more than about ``max_rows`` labels, a repeatable
    random sample of that size is used. Texts with equal fingerprints count once, so that many
    copies of one text teach nothing about its words. An entry needs ``min_share`` of the toxic
    texts (three at least) and ``min_weight``; a longer one is left out where a stem of it does as
    well. Without toxic labels the lexicon is empty.

    Words of less common languages are rare among all toxic texts, but not among those that score
    below ``bar`` with the entries so far. Weaker entries are therefore learned from these, again and
    again while that finds more texts; a fifth of these must have them. They get half their
    log-odds, and never so much that a single hit reaches the bar.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").alias("labeled_id"), F.col("toxic").cast("int").alias("is_toxic"))
    keep = min(1.0, max_rows / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("labeled_id"), F.lit(1_000_000)) < int(keep * 1_000_000))
    texts = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labeled_id"))  # max_rows bounds it
             .select("text", "is_toxic", fingerprint("text").alias("mark"))
             .dropDuplicates(["mark", "is_toxic"]).select("text", "is_toxic")).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(),
                                   batch.column("is_toxic").to_pylist()):
                seen[toxic == 1].update(entries_of(text) | {""})  # "" counts the texts
        yield from _batches(clean=seen[0], toxic=seen[1])

    def count_missed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, seen = Matcher(lexicon), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if matcher.score(text) < bar:
                    seen.update(entries_of(text) | {""})
        yield from _batches(missed=seen)

    def log_odds(marked: str, n_marked: int) -> Column:
        return (F.log((F.col(marked) + 0.5) / (n_marked + 1))
                - F.log((F.col("clean") + 0.5) / (total.clean + 1)))

    counts = texts.mapInArrow(count, "entry string, clean long, toxic long").groupBy("entry").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 2").persist()
    try:
        total = counts.where("entry = ''").first()
        if not total:
            return {}
        # At most 1 / min_share times the entries of one text remain.
        found = {r.entry: r.weight for r in counts.where(F.col("toxic") >= min_share * total.toxic).select(
            "entry", log_odds("toxic", total.toxic).alias("weight")).where(
                f"entry != '' AND weight >= {min_weight}").collect()}
        lexicon = {entry: found[entry] for entry in _without_needless(found)}
        before = total.toxic + 1
        while True:
            missed = texts.where("is_toxic = 1").mapInArrow(count_missed, "entry string, missed long").groupBy(
                "entry").agg(F.sum("missed").alias("missed")).where("missed > 2").persist()
            try:
                rest = missed.where("entry = ''").first()
                if not rest or rest.missed >= before:
                    return lexicon
                before = rest.missed
                rows = missed.where(F.col("missed") >= 0.2 * rest.missed).join(counts, "entry").select(
                    "entry", log_odds("missed", rest.missed).alias("among_missed"),
                    log_odds("toxic", total.toxic).alias("weight")).where(
                        "entry != '' AND among_missed >= 3 AND weight > 0").collect()
            finally:
                missed.unpersist()
            alone = 4 * bar / (1 - bar)  # the weight at which one hit in a short text reaches the bar
            weights = {r.entry: min(r.weight / 2, 0.9 * alone) for r in rows if r.entry not in lexicon}
            lexicon |= {entry: weights[entry] for entry in _without_needless(
                {r.entry: r.among_missed for r in rows if r.entry in weights})}
    finally:
        counts.unpersist()
        texts.unpersist()


class Matcher:
    """Finds lexicon entries in texts, by one automaton for all entries and exceptions."""

    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.weights = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry in lexicon:
            self.automaton.add_word(entry.rstrip(), (entry, len(entry.rstrip())))
        for phrase in exceptions if lexicon else ():
            if fold(phrase) not in self.automaton:
                self.automaton.add_word(fold(phrase), (None, len(fold(phrase))))
        if lexicon:
            self.automaton.make_automaton()

    def score(self, text: str | None) -> float:
        """From 0 to 1: the weights of all words hit, against a bar that rises slowly with the length.

        Of several entries that hit one word, the heaviest counts.
        """
        if not text or not self.weights:
            return 0.0
        text, hits, harmless = fold(text), [], []
        for last, (entry, size) in self.automaton.iter(text):
            first, end = last - size + 1, last + 1
            if first and text[first - 1].isalpha():
                continue  # entries begin where a word does
            if entry is None:
                harmless.append((first, end))
            elif not entry.endswith(" ") or end == len(text) or not text[end].isalpha():
                hits.append((first, end, self.weights[entry]))
        heaviest: dict[int, float] = {}
        for a, b, w in hits:
            if not any(x <= a and b <= y for x, y in harmless):
                heaviest[a] = max(w, heaviest.get(a, 0.0))
        total = sum(heaviest.values())
        total /= 1 + log1p(len(text) / 6000)
        return total / (total + 4)


def toxicity(text: Column | str, lexicon: dict[str, float],
             exceptions: tuple[str, ...] = EXCEPTIONS) -> Column:
    """Column of toxicity scores (``Matcher.score``) of a text column; 0 for null or empty texts."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon, exceptions)
        for texts in batches:
            yield pa.array([matcher.score(t) for t in texts.to_pylist()], pa.float64())

    # Not to be run again for each later use of its result.
    return F.arrow_udf(scores, "double").asNondeterministic()(text)
