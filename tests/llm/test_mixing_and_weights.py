"""Texts and sources here are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import odd_texts, words

from lotline.llm import divergence, mixing, resampling

SCHEMA = "doc_id long, text string, lang string, source string, rank string, value int, key int"


def rows(n=400, seed=3, sources=("a", "b", "ü", "Z", None), langs=("x", "x", "x", "y", None)):
    """Documents of which a third come from one source; extra columns clash with names of results."""
    rng = random.Random(seed)
    texts = odd_texts() + [" ".join(w.title() if rng.random() < .2 else w for w in words(rng, rng.randint(0, 60)))
                           for _ in range(n)]
    return [(i, t, rng.choice(langs), "a" if i % 3 == 0 else rng.choice(sources), "r", 1, 2)
            for i, t in enumerate(texts)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# -- divergence of sources ----------------------------------------------------------------------

def divergence_by_hand(data, min_docs, top):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in data:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses[lang, source].update(terms)
        uses[lang].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def share(of, term):
            total = sum(uses[of][t] for t in kept)
            return 1 + 10**9 * (uses[of][term] + 2) // (total + 2 * len(kept))

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        shares = {of: {t: share(of, t) for t in kept} for of in [lang, *[(lang, s) for s in sources]]}
        for s in sources:
            mine = shares[lang, s]
            pairs = [(-sum(f(mine[t], shares[lang, o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-f(mine[t], shares[lang][t]), t.encode()) for t in kept
                     if uses[lang, s][t] and mine[t] > shares[lang][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("min_docs, postings", [(3, 500_000), (3, 40), (10, 500_000), (10**6, 500_000)])
def test_divergence_equals_the_sums_over_all_terms(spark, monkeypatch, min_docs, postings):
    monkeypatch.setattr(divergence, "_POSTINGS", postings)
    data = rows() + rows()[:30]
    table = spark.createDataFrame(data, SCHEMA).repartition(5)
    got = divergence.source_divergence(table, min_docs, top_terms=4).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == divergence_by_hand(data, min_docs, 4)


def test_shares_stay_exact_for_counts_beyond_64_bits_when_scaled(spark):
    table = spark.createDataFrame([(10**13, 3 * 10**13, 5)], "uses long, total long, n_terms long")
    assert table.select(divergence._share("uses", "total", "n_terms")).first()[0] == (
        1 + 10**9 * (10**13 + 2) // (3 * 10**13 + 10))


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


# -- mixing sources -------------------------------------------------------------------------------

def targets_by_hand(sizes, weights, share, limit):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - limit * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= limit * sizes[s]}
        target |= {s: float(limit * sizes[s]) for s in full}
        open_ -= full
    return target


@pytest.mark.parametrize("weights, share, limit, range_rows", [
    ((3, 1, 2), 1.5, 2, 5_000), ((3, 1, 2), 1.5, 2, 7), ((1,), 0.3, 1, 20), ((1, 50), 2.9, 3, 20)])
def test_each_source_gives_exactly_its_target(spark, monkeypatch, weights, share, limit, range_rows):
    monkeypatch.setattr(mixing, "_RANGE_ROWS", range_rows)
    data = rows() + rows()[:30]
    table = spark.createDataFrame(data, SCHEMA)
    got = mixing.mix_sources(table.repartition(4), weights, share, limit).collect()
    sizes, source = Counter(), {i: s for i, _, _, s, *_ in data}
    for _, text, _, s, *_ in data:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, taken = targets_by_hand(sizes, weights, share, limit), Counter()
    assert len(got) == len(data)
    for r in got:
        s = source[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", data[r.doc_id][1] or ""))
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert int(r.target // max(1, sizes[s])) * r.size <= r.taken <= limit * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(table.repartition(9), weights, share, limit).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    cut = [r for r in got if r.taken % max(1, r.size)]
    assert len(cut) <= len(sizes)


def test_mixing_without_words_ids_or_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), (1,)).count() == 0
    blank = [(None, None, None, None, None, None, None), (1, " ", None, "a", None, None, None)] * 2
    got = mixing.mix_sources(spark.createDataFrame(blank, SCHEMA), (3, 1), 1.5, 2).collect()
    assert [(r.size, r.target, r.taken) for r in got] == [(0, 0.0, 0)] * 4


# -- resampling toward a target ----------------------------------------------------------------------

@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=300), min_size=1, max_size=20))
def test_checksums_of_spans_equal_zlib(parts):
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    assert resampling.span_crcs(data, starts, ends).tolist() == [zlib.crc32(p) for p in parts]
    assert resampling.span_crcs(data, starts[:1], ends[-1:]).tolist() == [zlib.crc32(b"".join(parts))]


def resample_by_hand(data, target, percent, max_words, buckets, min_words, seed):
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(found[i:i + n]) for n in range(1, max_words + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1])
            for texts in ([r[1] for r in data], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    scored, fit = [], []
    for i, text, *_ in data:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((i, len(found), weight, score))
        fit += [(-score, i is None, i or 0)] * (n >= min_words)
    drawn = Counter((i if not none else None, rank) for rank, (_, none, i) in
                    enumerate(sorted(fit)[:percent * len(fit) // 100], 1))
    return Counter(scored), drawn


@pytest.mark.parametrize("percent, max_words, buckets", [(10, 1, 10_000), (50, 3, 50), (100, 2, 1)])
def test_resampling_equals_a_plain_ranking(spark, percent, max_words, buckets):
    data = rows() + [(None, "ba ke " * 15, "x", "a", "r", 1, 2)] * 3 + rows()[40:60]
    target = [None, "", "Ba ke li", "mo " * 40, "x" * 100]
    got = resampling.resample(
        spark.createDataFrame(data, SCHEMA).repartition(4),
        spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"),
        percent, max_words, buckets, min_words=20, seed=7).collect()
    scored, drawn = resample_by_hand(data, target, percent, max_words, buckets, 20, 7)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == scored
    assert Counter((r.doc_id, r["rank"]) for r in got if r["rank"]) == drawn


def test_resampling_of_and_toward_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows(50), SCHEMA)
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none, percent=100, min_words=0).where("rank IS NOT NULL").count() == some.count()
