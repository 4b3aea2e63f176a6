"""Small made-up documents shared by the tests of this folder."""

import random

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zé"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def odd_texts() -> list:
    """Texts that jobs must survive: null, empty, blank, repeated, one very long, odd characters."""
    rng = random.Random(5)
    return [None, "", " ", "\n\n", "a", "a", "  two  spaces ", "line\n\nbreak. \n Next",
            "tab\tand hard space", "\0nul \x1c!\x1d unit", "<|endoftext|> inside",
            "it's 12,5 % of 'this'...!!", "漢字かな 混じり文 ですが", "🙂🙂 ok", "x" * 3000,
            " ".join(words(rng, 5000))]


def documents(spark, texts, first_id=0):
    """A table of documents; its extra columns clash with names that jobs use for results."""
    rows = [(first_id + i, t, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int")
