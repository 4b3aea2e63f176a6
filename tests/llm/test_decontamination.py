import random
import re

import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts, words

from lotline.llm import decontamination as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_match(text, items, length):
    own, hit, found = WORD.findall(lowered(text)), set(), set()
    for item, passage in items:
        theirs = WORD.findall(lowered(passage))
        size = min(length, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1 if size else 0):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.fixture
def made():
    rng = random.Random(3)
    items = [(f"i{n}", " ".join(words(rng, rng.choice([3, 12, 13, 14, 40])))) for n in range(12)]
    items += [("i3", "One more text, of the same item"), ("blank", " .. "), ("none", None)]
    texts = odd_texts()
    for n in range(60):
        own, passage = words(rng, rng.randint(0, 400)), (items[n % 12][1]).split()
        cut = passage[rng.randint(0, 2):len(passage) - rng.randint(0, 2)]
        at = rng.randint(0, len(own))
        texts.append(", ".join([*own[:at], *cut, *own[at:]]).upper())
    return items, texts


@pytest.mark.parametrize("part_mb", [64, 0.0005])
def test_matches_equal_brute_force(spark, made, part_mb):
    items, texts = made
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    matched = dec.match_benchmark(documents(spark, texts), benchmark, 13, part_mb)
    got = matched.select("doc_id", "benchmark_match.n_words", dec.hit_words().alias("n_hit"),
                         "benchmark_match.items", dec.contaminated().alias("bad")).collect()
    assert len(got) == len(texts)
    for r in got:
        n_words, n_hit, found = plain_match(texts[r.doc_id], items, 13)
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, found)
        assert r.bad == (n_hit > 0 and 20 * n_hit >= n_words)


def test_documents_are_dropped_or_cut(spark, made):
    items, texts = made
    docs = documents(spark, texts).withColumn("benchmark_match", F.lit("mine"))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    matches = {i: plain_match(t, items, 13) for i, t in enumerate(texts)}
    kept = dec.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and kept.where("benchmark_match != 'mine'").count() == 0
    assert {r.doc_id: r.text for r in kept.collect()} == {
        i: texts[i] for i, (n, hit, _) in matches.items() if not (hit and 20 * hit >= n)}
    for r in dec.decontaminate(docs, benchmark, spans=True).collect():
        n_words, n_hit, _ = matches[r.doc_id]
        assert len(WORD.findall(lowered(r.text))) == n_words - n_hit
        assert n_hit or r.text == texts[r.doc_id]


def test_empty_tables(spark, made):
    items, texts = made
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(spark, texts)
    assert dec.match_benchmark(docs.where("false"), benchmark).count() == 0
    free = dec.match_benchmark(docs, benchmark.where("false"))
    assert free.where(F.size("benchmark_match.items") > 0).count() == 0
