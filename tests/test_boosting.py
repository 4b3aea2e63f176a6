"""Boosted trees against plain calculations."""

import numpy as np
import pytest
from pyspark.ml import Pipeline

from lotline.operators import boosting, models


def fit(rows, trees, depth):
    stages = [models.category_index(["c"], ["i"]), models.boosted_trees("y", ["x"], "i", trees=trees, depth=depth)]
    return Pipeline(stages=stages).fit(rows)


def best_split(x, c, y):
    """The lowest squared error that any single split reaches, by trying all."""
    sides = [x > v for v in np.unique(x)[:-1]] + [c == v for v in np.unique(c)]
    return min(sum(((y[s] - y[s].mean()) ** 2).sum() for s in (side, ~side) if s.any()) for side in sides)


def test_the_first_split_is_the_best_one(spark):
    draw = np.random.default_rng(1)
    for strong in ("x", "c"):
        x, c, noise = draw.integers(0, 20, 300), draw.integers(0, 9, 300), draw.normal(0, 1, 300)
        y = noise + 5 * (x > 12 if strong == "x" else c == 4)
        rows = spark.createDataFrame([(float(a), f"k{b}", float(z)) for a, b, z in zip(x, c, y)], "x double, c string, y double")
        got = fit(rows, 1, 1).transform(rows).select("y", "prediction").collect()
        assert sum((r.y - r.prediction) ** 2 for r in got) == pytest.approx(best_split(x, c, y))


def test_later_trees_take_off_a_tenth_of_the_error(spark):
    rows = spark.createDataFrame([(float(i), "k", float(i % 2 * 8 + i // 2 * 2)) for i in range(4)], "x double, c string, y double")
    stump, more = (fit(rows, n, 1).stages[-1] for n in (1, 2))
    assert more.treeWeights == [1.0, 0.05] and more.trees[0] == stump.trees[0]
    codes = [np.arange(4, dtype=np.uint8), np.zeros(4, np.int32)]
    left = np.array([0.0, 8, 2, 10]) - boosting.tree_values(codes, more.trees[0])
    step = 0.05 * boosting.tree_values(codes, more.trees[1])
    side = boosting.nodes_of(codes, more.trees[1].splits)
    assert step == pytest.approx([0.1 * left[side == s].mean() for s in side])


def test_rows_stay_small_with_thousands_of_categories(spark):
    rows = spark.range(9000).selectExpr("double(id % 7) x", "'k' || id % 3000 c", "double(if(id % 3000 = 5, 900, 1)) y")
    model = fit(rows, 2, 2)
    unseen = spark.createDataFrame([(1.0, "k5"), (1.0, "new"), (1.0, None)], "x double, c string")
    assert [r.prediction for r in model.transform(unseen).collect()] == pytest.approx([900, 1, 1])
    assert sum(c.itemsize for c in boosting.encoded([np.zeros(1)], np.array([2999]), [[0.5]])) == 5


def test_refits_are_equal(spark):
    rows = spark.range(5000).selectExpr("double(hash(id) % 1000) x", "'k' || id % 11 c", "double(hash(id, 1) % 100) y")
    one, other = (fit(rows, 22, 3).stages[-1] for _ in range(2))
    assert one.trees == other.trees and len(one.trees) == 22


def test_each_leaf_holds_the_mean_of_its_rows(spark):
    rows = spark.range(3000).selectExpr("double(hash(id) % 50) x", "'k' || id % 11 c", "double(hash(id, 1) % 100) y")
    got = {}
    for r in fit(rows, 1, 5).transform(rows).select("y", "prediction").collect():
        got.setdefault(r.prediction, []).append(r.y)
    assert len(got) > 16 and all(p == pytest.approx(np.mean(ys), abs=1e-9) for p, ys in got.items())


def test_few_rows_leave_cores_to_other_fits():
    assert [boosting.task_count(n, 12) for n in (0, 2_400_000, 24_000_000, 180_000_000)] == [1, 5, 12, 24]


def test_siblings_without_rows_have_no_error():
    second, parent = np.array([[[2.0, 1]], [[0.1 + 0.2, 5]]]), np.array([[[2.0, 4]], [[0.3, 9]]])
    assert boosting._with_siblings(second, parent).tolist() == [[[0, 3], [2, 1]], [[0, 4], [0.1 + 0.2, 5]]]


def predictions(model, rows):
    return [r.prediction for r in model.transform(rows).orderBy("id").select("prediction").collect()]


def test_small_tables_are_fitted_in_one_job(spark):
    rows = spark.range(4000).selectExpr("double(hash(id) % 900) x", "'k' || id % 300 c", "double(hash(id, 1) % 100) y")
    context = spark.sparkContext
    context.setJobGroup("small", "fit")
    try:
        fit(rows, 12, 4)
        assert len(context.statusTracker().getJobIdsForGroup("small")) < 12
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("categories", [3, 400])  # fewer and more combinations of codes than rows
def test_many_tasks_grow_the_same_trees_as_one(spark, monkeypatch, categories):
    rows = spark.range(6000).selectExpr("id", "double(hash(id) % 900) x", f"'k' || hash(id, 2) % {categories} c",
                                        "double(hash(id, 1) % 1000 + hash(id) % 900) y").cache()
    alone = predictions(fit(rows, 3, 3), rows)
    monkeypatch.setattr(boosting, "TASK_ROWS", 50)
    assert predictions(fit(rows, 3, 3), rows) == pytest.approx(alone)


def test_combinations_count_as_often_as_they_occur():
    draw = np.random.default_rng(2)
    codes = [draw.integers(0, 6, 3000).astype(np.uint8), draw.integers(0, 5, 3000).astype(np.int32)]
    y = draw.integers(0, 50, 3000) + 9.0 * codes[0] * codes[1]
    cells, at = np.unique(np.ravel_multi_index(codes, [6, 5]), return_inverse=True)
    summed = ([c.astype(k.dtype) for c, k in zip(np.unravel_index(cells, [6, 5]), codes)],
              np.bincount(at).astype(float), np.bincount(at, y))
    each, together = (list(boosting._boost_in_task([block], [6, 5], 4, 3, 0.1)) for block in ((codes, None, y), summed))
    for (weight, tree), (other_weight, other) in zip(each, together, strict=True):
        assert weight == other_weight and tree.splits == other.splits and tree.leaves == pytest.approx(other.leaves)
