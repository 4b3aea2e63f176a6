"""Texts and labels here are made up for the tests; the rude words are mild."""

import random

from rows import documents, odd_texts, words

from lotline.llm.toxicity import Matcher, fold, learn_lexicon, toxicity

RUDE = ["moron", "stupid", "scumbag"]


def labeled(spark, n=600, seed=4):
    rng = random.Random(seed)
    texts, labels = odd_texts(), []
    for i in range(n):
        text = words(rng, rng.randint(20, 200))
        toxic = i % 5 == 0
        if toxic:
            text.insert(rng.randrange(20), rng.choice(RUDE))
        labels.append((len(texts), int(toxic)))
        texts.append(" ".join(text))
    copies = [(len(texts) + i, 1) for i in range(80)]
    texts += [" ".join(words(rng, 50)) + " moron"] * 80  # copies teach nothing about their words
    rows = [*labels, *copies, (None, 1), (3, None), (10**9, 1)]
    return documents(spark, texts), spark.createDataFrame(rows, "doc_id long, toxic int"), texts


def test_learned_entries_find_unseen_toxic_texts(spark):
    docs, labels, _ = labeled(spark)
    lexicon = learn_lexicon(docs, labels)
    assert {fold(w)[:4] for w in RUDE} == {e[:4] for e in lexicon}
    other, truth, _ = labeled(spark, seed=8)
    scores = {r.doc_id: r.score for r in other.select("doc_id", toxicity("text", lexicon).alias("score"))
              .collect()}
    assert len(scores) == other.count() and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[r.doc_id] >= 0.3) == (r.toxic == 1)
               for r in truth.where("doc_id < 10000 AND toxic IS NOT NULL").collect())


def with_rare_language(spark, seed):
    """Few toxic texts of a second language, whose rude words are inflected and at times harmless."""
    docs, labels, _ = labeled(spark, n=1500, seed=seed)
    rng = random.Random(seed)
    texts, toxic = [], []
    for i in range(160):
        text = ["und" + w for w in words(rng, 80)]
        for _ in range(4 if i % 10 == 0 else i % 10 == 1):
            text.insert(rng.randrange(80), "schlingel" + "".join(words(rng, 1)))
        texts.append(" ".join(text))
        toxic.append((5000 + i, int(i % 10 == 0)))
    more = spark.createDataFrame(toxic, labels.schema)
    return docs.union(documents(spark, texts, first_id=5000)), labels.union(more), dict(toxic)


def test_rude_words_of_a_rare_language_are_learned(spark):
    docs, labels, _ = with_rare_language(spark, 4)
    lexicon = learn_lexicon(docs, labels)
    other, _, truth = with_rare_language(spark, 8)
    scores = other.where("doc_id >= 5000").select("doc_id", toxicity("text", lexicon).alias("score")).collect()
    assert {r.doc_id: int(r.score >= 0.3) for r in scores} == truth


def test_disguises_exceptions_and_length():
    match = Matcher({"moro": 8.0, "trash ": 8.0}, ("trash can",))
    assert match.score("You MORONS") == match.score("you m0r0ns") == match.score("you mоrоns") > 0.5
    assert match.score("a trash can") == match.score("oxymoron") == match.score("trashy") == 0
    assert match.score("trash can, trash") > 0.3
    assert match.score("moron " + "fine word " * 5000) < match.score("moron")
    assert match.score(None) == match.score("") == Matcher({}).score("moron") == 0


def test_no_labels(spark):
    docs, labels, _ = labeled(spark, 5)
    assert learn_lexicon(docs, labels.where("false")) == {}
    assert learn_lexicon(docs.where("false"), labels) == {}
    assert learn_lexicon(docs, labels.where("toxic = 0")) == {}
