"""All names, addresses and numbers here are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from rows import documents, odd_texts

from lotline.llm import personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, form in PLAIN.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "B.c", "@", "@@", ".", "-", " ", "+", "+1", "(", ")", "7", "25", "300",
                                 "10.0.0.1", "4111 1111 1111 1111", "4111111111111111", "55", "é",
                                 "x@y.org", "_", "\n"]), max_size=14))
def test_seeds_equal_the_plain_patterns(parts):
    text = "".join(parts)
    assert pd.seeds_of(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "@" * 300_000,
                "x@" + "a" * 10**6, "ab " * 10**5 + "@b", "a@b " * 10**5, "1234567 " * 10**5, "0" * 10**6 + ".1.2.3",
                "number is " + "12:34:56:78 " * 10**5):
        assert isinstance(pd.seeds_of(run), list)
        assert isinstance(pd.marked_spans(run, {"number is": "phone"}), list)
    zeros = "0" * 10**6 + ".1.2.3"
    assert pd.seeds_of(zeros) == [("ip", 0, len(zeros))]


def test_patterns_are_the_two_whole_words_before():
    long = "w" * 500
    text = f"A {long} is 1234567, 2345678 and {long.upper()} 3456789"
    starts = [text.index(n) for n in ("1234567", "2345678", "3456789")]
    assert list(pd._patterns(text, starts).values()) == [f"{long} is", f"{long} is", f"and {long}"]
    assert pd._patterns("one 5", [4, 0]) == {0: None, 4: None}


def plain_loose(text, seeds):
    """Looser forms, each checked against everything found before it."""
    found, taken = [], [s[1:] for s in seeds]
    for kind, form in [("email", re.compile(r"[\w.%+-]*+@[\w-]+(?:\.[\w-]+)*")), *pd._LOOSE]:
        for m in form.finditer(text):
            digits = sum(map(str.isdigit, m[0]))
            kinds = (kind,) if kind != "number" else tuple(
                k for k, least, most in (("card", 12, 19), ("phone", 7, 15)) if least <= digits <= most)
            if kinds and not any(a < m.end() and m.start() < b for a, b in taken):
                found.append((kinds, *m.span()))
                taken.append(m.span())
    return found


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "-", " ", "12345", "(030) ", "10.0.0.1", "ab:cd:12:ef", ":",
                                 "4111111111111111", "x@y.org", "_", "\n", "555 "]), max_size=14))
def test_looser_forms_equal_a_plain_search(parts):
    text = "".join(parts)
    seeds = pd.seeds_of(text)
    assert pd._loose_of(text, seeds) == plain_loose(text, seeds)


def test_patterns_find_identifiers_without_a_fixed_format(spark):
    texts = [f"Note {'x' * n}. Our phone number is +49 30 5550{n:03d} today" for n in range(12)]
    texts += [f"Lot {n} is of 12{n:02d}345 feet, order is 998{n}776" for n in range(12)]
    texts += ["Whose phone number is (030) 555-9876 then", "Some size of 1234567 feet", *odd_texts()]
    texts += [f"Reach the desk: help{n}@desk.example.org" for n in range(12)] + ["Ask the desk: Zoé@localhost"]
    docs = documents(spark, texts)
    patterns = pd.learn_patterns(docs)
    assert {tuple(r) for r in patterns.collect()} == {("number is", "phone"), ("desk :", "email")}
    got = {r.doc_id: r.found for r in pd.find_personal_data(docs, patterns, "found").collect()}
    split = {r.doc_id: r.found for r in pd.find_personal_data(docs, patterns, "found", part_patterns=1).collect()}
    assert split == got and texts[-1][got[len(texts) - 1].spans[0].first:] == "Zoé@localhost"
    assert [(s.kind, texts[24][s.first:s.end]) for s in got[24].spans] == [("phone", "(030) 555-9876")]
    assert got[24].seeds == [] and got[25].spans == []
    assert all([tuple(s) for s in got[i].seeds] == plain_spans(t or "") for i, t in enumerate(texts))


def test_masking(spark):
    texts = ["Ask ann@mail.example.org or +1 (201) 555-0123.", "7 10.0.0.1 8", "clean", *odd_texts()]
    docs = documents(spark, texts)
    out = pd.mask_personal_data(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[0] == "Ask [email] or [phone]." and got[1] == "7 [ip] 8"
    assert [got[i] for i in range(2, len(texts))] == texts[2:]
    assert pd.mask_personal_data(docs.where("false")).count() == 0
