"""Vectors, addresses, notices and conversations here are made up for the tests."""

import random
import textwrap

import numpy as np
import pytest
from rows import documents, odd_texts, words

from lotline.llm import licenses, nearest, url_rules
from lotline.llm.preferences import common_turns, format_preferences
from lotline.llm.tokens import Encoder, tokenizer_json

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, every, k):
    sound = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v, _ in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 24]
    ids = np.array([i for i, _ in sound])
    units = np.array([v / np.linalg.norm(v) for _, v in sound])
    out = {}
    for at in np.flatnonzero(ids % every == 0):
        scores = units @ units[at]
        scores[at] = -9
        best = np.lexsort((ids, -scores.round(12)))[:min(k, len(ids) - 1)]
        out[int(ids[at])] = [(int(ids[b]), float(scores[b])) for b in best]
    return out


def search(spark, rows, **options):
    got = {}
    for r in nearest.nearest_neighbors(spark.createDataFrame(rows, SCHEMA), **options).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_neighbors_reach_the_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(24).tolist(), "x") for i in range(3000)]
    want, got = exact(rows, 10, 5), search(spark, rows, every=10, k=5, block_rows=400)
    assert got.keys() == want.keys() and all(len(g) == 5 for g in got.values())
    hits = sum(len(dict(got[q]).keys() & dict(want[q]).keys()) for q in want)
    assert hits >= 0.9 * 5 * len(want)
    for q, found in got.items():
        assert all(abs(s - dict(want[q]).get(i, s)) < 1e-12 for i, s in found)


def test_copies_odd_vectors_and_few_rows(spark):
    rng = np.random.default_rng(2)
    hot = rng.standard_normal(24).tolist()
    rows = [(i, hot if i % 3 == 0 else rng.standard_normal(24).tolist(), "x") for i in range(120)]
    rows += [(1000, None, "x"), (1010, [0.0] * 24, "x"), (1020, [float("nan")] * 24, "x"),
             (1030, [None, *hot[1:]], "x"), (1040, hot[:3], "x"), (None, hot, "x"), (1050, [], "x"),
             (1060, [1e-30 * x for x in hot], "x")]
    got = search(spark, rows, every=10, k=5, probe_share=1.0)
    assert got.keys() == {*range(0, 120, 10), 1060}
    assert [i for i, _ in got[0]] == [3, 6, 9, 12, 15] and [i for i, _ in got[30]] == [0, 3, 6, 9, 12]
    assert len(search(spark, rows[:3], every=10, k=5)[0]) == 2
    assert search(spark, rows[:1]) == search(spark, []) == {}


def test_abandoned_rows_are_rarely_near():
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((4000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    kept = [set(nearest.scan_list(q, rows, 5)) & set(np.argsort(((rows - q) ** 2).sum(1))[:5]) for q in rows[:50]]
    assert sum(map(len, kept)) >= 0.97 * 5 * 50


def test_fixed_and_mined_url_rules(spark):
    rules = [url_rules.Rule("org", "/", "allow"), url_rules.Rule("bad.org", "/x", "block")]
    urls = ["http://A.Org/x?q", "https://bad.ORG/x/1", "http://sub.bad.org/y#z", "http://notorg/x", "http://org",
            None, "no scheme", "", "http://", "http://other.net/x/7", "http://other.net/y", "a://b://c/d?e"]
    urls += [f"http://s{i}.bad.org/x/{i}" for i in range(30)] + [f"http://s{i}.org/y/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.org", "/x", "org/", "allow") and got[1] == ("bad.org", "/x/1", "bad.org/x", "block")
    assert got[2] == ("sub.bad.org", "/y", "org/", "allow") and got[4] == ("org", "", None, "allow")
    assert got[5] == got[6] == got[7] == got[8] == ("", "", None, "allow")
    assert got[9] == ("other.net", "/x/7", None, "block") and got[10][3] == "allow"
    assert got[11][:2] == ("b:", "//c/d")
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0


def test_long_common_paths_are_mined_like_one_word(spark):
    path = "/".join(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    urls = [f"http://s{i % 7}.org/{path}/{i}" for i in range(50)] + [f"http://s{i % 7}.net/{i}" for i in range(950)]
    urls += ["http://new.info/partaa", "http://new.info/other"]
    rules = [url_rules.Rule("org", "/", "block"), url_rules.Rule("net", "/", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules).collect()}
    assert got[1000] == "block" and got[1001] == "allow"


WORDINGS = [(name, text) for name, texts in licenses.known_wordings().items() for text in texts]


def test_license_notices(spark):
    texts = [f"Some words here.\n{notice}\nMore words." for _, notice in WORDINGS]
    texts += ["A driving license is required, of course.", "MIT students need a license.", *odd_texts()]
    got = {r.doc_id: r.licenses for r in licenses.license_notices(documents(spark, texts)).collect()}
    for i, (name, notice) in enumerate(WORDINGS):
        if not notice.startswith(("CC ", "under ")):  # too short to stand alone
            assert [n.name for n in got[i]] == [name], notice
            assert texts[i][got[i][0].first:got[i][0].end].split()[-1].strip(".,") in notice
    assert not any(got[i] for i in range(len(WORDINGS), len(texts)))


@pytest.mark.parametrize("text, names", [
    ("SPDX-License-Identifier: Apache-2.0", ["Apache"]), ("The MIT License (MIT)", ["MIT"]),
    ("Apache License 2.0", ["Apache"]), ("released under  the mit LICENSE!", ["MIT"]),
    ("Licensed under CC BY 4.0.", ["CC-BY"]), ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"]),
    ("This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA"]),
    ("Licensed under the GNU Lesser General Public License v2.1", ["LGPL"]), ("All of this is under the GPL.", ["GPL"]),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3", ["AGPL"]), ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL"]),
    ("Made available under the Eclipse Public License 2.0", ["EPL"]), ("See creativecommons.org/licenses/by-sa/4.0/", ["CC-BY-SA"]),
    ("Released under the MIT License.\nLicensed under the Apache License, Version 2.0.", ["MIT", "Apache"]),
    ("The MIT License or, at your option, the Apache License", ["MIT", "Apache"])])
def test_usual_notices(text, names):
    scanner = licenses.Scanner(licenses.known_wordings())
    assert [f[0] for a, b in scanner.blocks(text) for f in scanner.identify(text[a:b])] == names


def test_texts_broken_into_lines_and_long_texts():
    scanner = licenses.Scanner(licenses.known_wordings())
    text = "Copyright (c) A. Author\n\n" + "\n".join(textwrap.wrap(licenses.TEXTS["MIT"], 60)) + "\n\nEnd."
    [(name, notice)] = [(name, text[a:b][first:end]) for a, b in scanner.blocks(text)
                        for name, first, end, *_ in scanner.identify(text[a:b])]
    assert name == "MIT" and notice.endswith("portions of the Software")
    for long in ("license " * 10**5, "x" * 10**6 + " license " + "y" * 10**6, "permission " * 10**5):
        assert not any(scanner.identify(long[a:b]) for a, b in scanner.blocks(long))
    many = "Under the MIT License " * 2000
    assert sum(len(scanner.identify(many[a:b])) for a, b in scanner.blocks(many)) >= 1990


def test_added_words_that_make_another_license():
    scanner = licenses.Scanner({"CC-BY": ["This work is licensed under a Creative Commons Attribution International License"],
                                "GPL": ["This work is licensed under the GNU General Public License"],
                                "Apache": ["Licensed under the Apache License, Version"]})
    for text in ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "This work is licensed under the GNU Lesser General Public License, version 3."):
        assert scanner.identify(text) == []
    [(name, *_, added)] = scanner.identify("Licensed under the terms of the Apache License, Version 2.0.")
    assert name == "Apache" and sorted(added) == ["of", "terms", "the"]


def test_preference_pairs(spark):
    rng = random.Random(6)
    start = [("user", "Hi there"), ("assistant", " ".join(words(rng, 5))), ("user", "And?")]
    pairs = [(0, [*start, ("assistant", "yes")], [*start, ("assistant", "no"), ("user", "why")]),
             (1, start, start), (2, start, None), (3, [], []), (4, [None, (None, None)], start[:1])]
    turns = "array<struct<role: string, text: string>>"
    table = spark.createDataFrame([(*p, 1) for p in pairs],
                                  f"pair_id long, chosen {turns}, rejected {turns}, prompt_ids int")
    got = {r.pair_id: r for r in format_preferences(table, tokenizer_json()).collect()}
    encode = Encoder(tokenizer_json())

    def ids(text):
        return np.frombuffer(encode(text), "<u4").tolist()

    assert got[0].prompt_turns == common_turns(pairs[0][1], pairs[0][2]) == 3
    assert got[0].prompt_ids == [i for r, t in start for i in [*ids(r + ":\n"), *ids(t), 0]]
    header = ids("assistant:\n")
    assert got[0].chosen_ids == [*header, *ids("yes"), 0]
    assert got[0].chosen_mask == [0] * len(header) + [1] * (len(ids("yes")) + 1)
    assert sum(got[0].rejected_mask) == len(ids("no")) + 1
    assert got[1].chosen_ids == got[1].rejected_ids == [] and got[2].prompt_ids == got[3].chosen_ids == []
    assert got[4].prompt_turns == 0 and len(got[4].chosen_ids) == len(ids(":\n")) + 1
