"""Similar sales and drift on small made-up rows, against direct calculations."""

import random

import pytest

from lotline.operators import drift

POINTS = "id long, key string, x double, y double, z double"


def direct(probes, points, k):
    out = set()
    for pid, key, *at in probes:
        found = sorted((sum(abs(a - b) for a, b in zip(at, to)), i) for i, other, *to in points
                       if key is not None and key == other and None not in at and None not in to)
        out |= {(pid, i, rank) for rank, (_, i) in enumerate(found[:k], 1)}
    return out


def test_gaps_between_distributions(spark):
    kind = "x double, y double, z string"
    one = spark.createDataFrame([(1.0, None, "a"), (2.0, None, "a"), (None, None, None)], kind)
    other = spark.createDataFrame([(2.0, 5.0, "a"), (3.0, 5.0, "b")], kind)
    got = {r.column: tuple(r)[1:] for r in drift.number_gaps(one, other, ["x", "y"]).collect()}
    assert got == {"x": (2, 2, 0.5), "y": (0, 2, None)}
    assert tuple(drift.category_gaps(one, other, ["z"]).first()) == ("z", 2, 2, 0.5)
    same = drift.number_gaps(other, other.unionByName(other), ["x", "y"]).collect()
    assert [r.gap for r in same] == [0.0, 0.0]
    far = drift.number_gaps(one.select("x"), other.selectExpr("x + 5 AS x"), ["x"]).first()
    assert far.gap == 1.0
