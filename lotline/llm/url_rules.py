"""Admission of web pages by their address: fixed rules, and rules mined from what those decided."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.session import materialize


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


class Mined(NamedTuple):
    """All ``tokens`` in an address speak for ``verdict``; each may stand for several equal ones."""
    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


_WORDS = re.compile(r"[^\W\d_]+|\d+")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules: list[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct; else null."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                   & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def tokens_of(host: str, path: str) -> list[str]:
    """Parts of an address that a mined rule may name: the host's names and the path's words;
    numbers count as one."""
    names = {f"host:{name}" for name in host.split(".") if name}
    words = {f"path:{'0' if w[0].isdigit() else w.lower()}" for w in _WORDS.findall(path)}
    return sorted(names | words)


def _tokens() -> Column:
    def split(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([tokens_of(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())],
                        pa.list_(pa.string()))
    return F.arrow_udf(split, "array<string>")("host", "path")


def equal_tokens(baskets: DataFrame, least: float) -> dict[str, str]:
    """For each token of at least ``least`` rows, the first of those that occur in exactly the same rows.

    ``baskets`` has ``tokens`` and a hash of each ``row``. Rows are compared by their number and two sums
    of their hashes.
    """
    rows = baskets.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor("row").alias("x"), F.sum(F.pmod("row", F.lit(2**31 - 1))).alias("s"))
    alike = rows.where(F.col("n") >= least).groupBy("n", "x", "s").agg(F.collect_list("token").alias("tokens"))
    return {token: min(r.tokens) for r in alike.collect() for token in r.tokens}


def mine_rules(labeled: DataFrame, min_support: float = 0.01,
               min_confidence: float = 0.8) -> tuple[list[Mined], dict[str, str]]:
    """Mine which combinations of tokens go with a verdict (frequent item sets by FP-growth).

    ``labeled`` has ``host``, ``path`` and ``verdict``. A rule needs a ``min_support`` share of the
    addresses and ``min_confidence``, and to be surer than every rule with a part of its tokens.
    Tokens that always occur together, such as the words of one long path, count as one, since their
    combinations would double with each word. Returns the rules, and for each frequent token the one that
    stands for it. No addresses, no rules.
    """
    split = materialize(labeled.select("verdict", _tokens().alias("tokens"), F.xxhash64("host", "path").alias("row")))
    total = split.count()
    if not total:
        return [], {}
    same = equal_tokens(split, min_support * total)

    def merge(tokens: pa.Array, verdicts: pa.Array) -> pa.Array:
        return pa.array([[*{same[t] for t in found if t in same}, f"verdict:{verdict}"]
                         for found, verdict in zip(tokens.to_pylist(), verdicts.to_pylist())], pa.list_(pa.string()))

    baskets = split.select(F.arrow_udf(merge, "array<string>")("tokens", "verdict").alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rows = model.associationRules.where("consequent[0] LIKE 'verdict:%' AND lift > 1").collect()
    kept: list[Mined] = []
    for row in sorted(rows, key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        rule = Mined(frozenset(row.antecedent), row.consequent[0].removeprefix("verdict:"),
                     row.confidence, row.support)
        if not any(k.tokens < rule.tokens and k.confidence >= rule.confidence for k in kept):
            kept.append(rule)
    return kept, same


class RuleIndex:
    """Finds the surest mined rule whose tokens all occur, from lists of rules by token."""

    def __init__(self, rules: list[Mined], same: dict[str, str]):
        self.same = same
        self.rules = sorted(rules, key=lambda r: (-r.confidence, -r.support, sorted(r.tokens)))
        self.by_token = defaultdict(list)
        for number, rule in enumerate(self.rules):
            for token in rule.tokens:
                self.by_token[token].append(number)

    def verdict(self, tokens: list[str]) -> str | None:
        met: dict[int, int] = defaultdict(int)
        for token in {self.same.get(t, t) for t in tokens}:
            for number in self.by_token.get(token, ()):
                met[number] += 1
        full = [n for n, count in met.items() if count == len(self.rules[n].tokens)]
        return self.rules[min(full)].verdict if full else None


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", min_support: float = 0.01,
               min_confidence: float = 0.8) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. The longest fixed rule that
    fits decides. The addresses so decided are the labels from which further rules are mined; these
    judge all others, and ``default`` holds where none applies. A null url, or one without ``://``,
    has an empty host and path.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         ).withColumn("fixed", rule_for(rules))
    mined, same = mine_rules(split.where("fixed IS NOT NULL").select("host", "path", "fixed.verdict"),
                             min_support, min_confidence)

    def guess(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        index = RuleIndex(mined, same)
        return pa.array([index.verdict(tokens_of(h, p))
                         for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.string())

    return split.select("page_id", "host", "path", F.col("fixed.rule").alias("rule"), F.coalesce(
        "fixed.verdict", F.arrow_udf(guess, "string")("host", "path"), F.lit(default)).alias("verdict"))
