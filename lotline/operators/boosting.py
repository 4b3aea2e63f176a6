"""Gradient-boosted regression trees over a few numbers and one category with many values.

A split asks whether a number is above a bound, or whether the category is one given value: the same
splits as with one indicator per category, but a row stays as small with a thousand categories as with
ten. Rows are kept as blocks of small codes spread over the cluster. For each level of a tree every
task sums its rows' errors by node, column and code; only these sums reach the driver, which picks the
splits. Of two nodes with the same parent one is summed, and the other is what the parent has besides.
All rows and columns count for every tree, so nothing is random.

Rows with the same codes go the same way in every tree. If there are fewer possible combinations of codes
than rows, the rows are first summed up by combination. What is few enough for a single task, rows or
combinations, is fitted in one job instead of one per level.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000
#: Blocks of codes are smaller, so that they can be dealt out evenly.
CODE_ROWS = 25_000
#: A task costs about as much time by itself as by counting so many rows. Fewer and fuller tasks leave
#: cores to other fits that run at the same time.
TASK_ROWS = 500_000
#: With more rows there are several tasks for each core.
MOST_TASK_ROWS = 10_000_000
#: Values that describe one number's distribution within a block.
BLOCK_QUANTILES = 256
#: After so many trees the errors are worked out anew from the labels, so that no long chain of steps
#: would have to be repeated for a lost part.
TREES_PER_CHAIN = 20


@dataclass
class Tree:
    """``splits`` has (node, column, code) per level, ``leaves`` the values of the last level's nodes.

    Node ``k`` has the children ``2k`` and ``2k + 1`` in the next level; rows of a node without a split
    go on to ``2k``. A row goes to ``2k + 1`` if its number's code is above ``code``, or if its category is.
    """

    splits: list[list[tuple[int, int, int]]]
    leaves: list[float]

    @property
    def numNodes(self) -> int:
        return 1 + 2 * sum(map(len, self.splits))

    @property
    def depth(self) -> int:
        return sum(1 for level in self.splits if level)


def nodes_of(codes: list[np.ndarray], splits: list) -> np.ndarray:
    """The node that each row reaches. The last of ``codes`` is the category."""
    node = np.zeros(len(codes[0]), np.uint16)
    for level in splits:
        second = np.zeros(len(node), bool)
        for k, column, code in level:
            above = codes[column] == code if column == len(codes) - 1 else codes[column] > code
            second |= above & (node == k)
        node = node * np.uint16(2) + second
    return node


def tree_values(codes: list[np.ndarray], tree: Tree) -> np.ndarray:
    return np.array(tree.leaves)[nodes_of(codes, tree.splits)]


def encoded(numbers: list[np.ndarray], category: np.ndarray, bounds: list[list[float]]) -> list[np.ndarray]:
    """Each number as the count of bounds below it, and the category. Missing numbers count as lowest."""
    return [*(np.searchsorted(b, np.where(np.isnan(x), -np.inf, x)).astype(np.uint8 if len(b) < 256 else np.uint16)
              for b, x in zip(bounds, numbers)), category.astype(np.int32)]


def task_count(rows: int, cores: int) -> int:
    """How many tasks share the rows: a multiple of the cores, unless fewer tasks suffice."""
    return min(1 + rows // TASK_ROWS, cores * (1 + rows // (cores * MOST_TASK_ROWS)))


def _blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_ROWS) -> Iterator[list[np.ndarray]]:
    """The columns of about ``size`` rows at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= size:
            yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]
            held, rows = [], 0
    if rows:
        yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values and weights that stand for each number's distribution in a block: all distinct values, if few."""
    for columns in _blocks(batches):
        for i, x in enumerate(columns):
            values, counts = np.unique(x[~np.isnan(x)], return_counts=True)
            if len(values) > BLOCK_QUANTILES:
                ranks = (np.arange(BLOCK_QUANTILES) + 0.5) * counts.sum() / BLOCK_QUANTILES
                values = values[np.searchsorted(np.cumsum(counts), ranks)]
                counts = np.full(BLOCK_QUANTILES, counts.sum() / BLOCK_QUANTILES)
            yield pa.record_batch({"i": pa.array(np.full(len(values), i, np.int32)), "value": pa.array(values),
                                   "weight": pa.array(counts.astype(float))})


def learn_bounds(numbers: DataFrame, bins: int) -> list[list[float]]:
    """Up to ``bins - 1`` bounds per column that part its rows evenly, or all its values if these are few."""
    found = numbers.mapInArrow(_describe, "i int, value double, weight double").toArrow().to_pandas()
    bounds = []
    for i in range(len(numbers.columns)):
        weight = found[found["i"] == i].groupby("value")["weight"].sum()
        values, weights = weight.index.to_numpy(), weight.to_numpy()
        last = np.arange(len(values) - 1)
        if len(values) > bins:
            upto = np.cumsum(weights)
            last = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, bins) / bins))
            last = last[last < len(values) - 1]
        bounds.append((values[last] / 2 + values[last + 1] / 2).tolist())
    return bounds


def _block(codes: list[np.ndarray], rows: np.ndarray, error: np.ndarray) -> pa.RecordBatch:
    """``rows`` is how many rows each entry stands for; it is empty if each is a single one."""
    return pa.record_batch({"block": pa.array([[c.tobytes() for c in (*codes, rows, error)]], pa.list_(pa.binary()))})


def _encode(batches: Iterator[pa.RecordBatch], bounds: list[list[float]]) -> Iterator[pa.RecordBatch]:
    for *numbers, category, label in _blocks(batches, CODE_ROWS):
        yield _block(encoded(numbers, category, bounds), np.empty(0), label.astype(float))


def _encode_cells(batches: Iterator[pa.RecordBatch], bounds: list[list[float]],
                  sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Count and sum of the labels for each combination of codes in a block, numbered as one ``cell``."""
    for *numbers, category, label in _blocks(batches):
        cells, at = np.unique(np.ravel_multi_index(encoded(numbers, category, bounds), sizes), return_inverse=True)
        yield pa.record_batch({"cell": pa.array(cells), "n": pa.array(np.bincount(at).astype(float)),
                               "s": pa.array(np.bincount(at, label.astype(float)))})


def _cell_blocks(batches: Iterator[pa.RecordBatch], kinds: list[type], sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for cells, n, s in _blocks(batches, CODE_ROWS):
        yield _block([c.astype(kind) for c, kind in zip(np.unravel_index(cells, sizes), kinds)], n, s)


def _kinds(bounds: list[list[float]]) -> list[type]:
    return [*(np.uint8 if len(b) < 256 else np.uint16 for b in bounds), np.int32]


def _decode(row, bounds: list[list[float]]) -> tuple[list[np.ndarray], np.ndarray | None, np.ndarray]:
    *codes, rows, error = (np.frombuffer(c, kind) for c, kind in zip(row[0], [*_kinds(bounds), float, float]))
    return codes, rows if len(rows) else None, error


def _less(block, trees: list[tuple[float, Tree]]):
    """The block with what the trees explain taken off its errors."""
    codes, rows, error = block
    for weight, tree in trees:
        explained = weight * tree_values(codes, tree)
        error = error - (explained if rows is None else rows * explained)
    return codes, rows, error


def _sums(blocks, splits: list, sizes: list[int]) -> Iterator[np.ndarray]:
    """Counts and summed errors of a task's rows by column, node and code, one after another.

    Below the first level these are the sums of every second node: 1, 3, 5 and so on.
    """
    nodes = 2 ** max(len(splits) - 1, 0)
    total = np.zeros((2, nodes * sum(sizes)))
    for codes, rows, error in blocks:
        node, at = nodes_of(codes, splits), 0
        if splits:
            second = np.flatnonzero(node & 1)
            codes, error, node = [c[second] for c in codes], error[second], node[second] >> 1
            rows = None if rows is None else rows[second]
        node = node.astype(np.int64)
        for code, size in zip(codes, sizes):
            key = node * size
            key += code
            part = total[:, at:at + nodes * size]
            part[0] += np.bincount(key, rows, nodes * size)
            part[1] += np.bincount(key, error, nodes * size)
            at += nodes * size
    yield total


def _by_node(total: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """The sums of each column with the axes: count or error, node, code."""
    nodes = total.shape[1] // sum(sizes)
    ends = np.cumsum([nodes * size for size in sizes])[:-1]
    return [part.reshape(2, nodes, size) for part, size in zip(np.split(total, ends, axis=1), sizes)]


def _with_siblings(second: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """All nodes of a level, from every second one and the level above."""
    first = parent - second
    first[1][first[0] == 0] = 0  # else rounding would choose among bounds that part the rows alike
    return np.stack([first, second], axis=2).reshape(2, -1, second.shape[2])


def _best_splits(sums: list[np.ndarray], values: np.ndarray) -> tuple[list, np.ndarray]:
    """The split of each node that lowers the squared error most, if any does; and its children's means."""
    best, splits, children = np.zeros(len(values)), {}, np.repeat(values, 2)
    for column, (n, s) in enumerate(sums):
        all_n, all_s = n.sum(1, keepdims=True), s.sum(1, keepdims=True)
        if column == len(sums) - 1:  # one category against the others; the last code is for unknown ones
            n2, s2 = n[:, :-1], s[:, :-1]
            n1, s1 = all_n - n2, all_s - s2
        else:
            n1, s1 = np.cumsum(n, 1)[:, :-1], np.cumsum(s, 1)[:, :-1]
            n2, s2 = all_n - n1, all_s - s1
        if not n1.shape[1]:
            continue
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((n1 > 0) & (n2 > 0), s1 * s1 / n1 + s2 * s2 / n2 - all_s * all_s / all_n, 0)
        for k, code in enumerate(gain.argmax(1)):
            if gain[k, code] > best[k]:
                best[k], splits[k] = gain[k, code], (k, column, int(code))
                children[2 * k:2 * k + 2] = s1[k, code] / n1[k, code], s2[k, code] / n2[k, code]
    return [splits[k] for k in sorted(splits)], children


def _grow(sums_below: Callable[[list], np.ndarray], sizes: list[int], depth: int) -> Tree:
    """The next tree. ``sums_below`` gives the sums of all rows (see ``_sums``) below the splits so far."""
    splits, values, sums = [], np.zeros(1), []
    for level in range(depth):
        total = sums_below(splits)
        found = _by_node(total, sizes)
        sums = [_with_siblings(*both) for both in zip(found, sums)] if level else found
        if not level:
            n, s = total[:, :sizes[0]].sum(1)
            values = np.array([s / n if n else 0.0])
        found, values = _best_splits(sums, values)
        splits = [*splits, found]
        if not found:
            values = np.repeat(values, 2 ** (depth - level - 1))
            splits += [[]] * (depth - level - 1)
            break
    return Tree(splits, values.tolist())


def _add(trees: list[tuple[float, Tree]], tree: Tree, rate: float) -> None:
    """The first tree counts in full; later ones fit twice the error that is left."""
    if trees:
        tree.leaves = [2 * v for v in tree.leaves]
    trees.append((rate / 2 if trees else 1.0, tree))


def _boost_in_task(blocks: Iterator, sizes: list[int], count: int, depth: int,
                   rate: float) -> Iterator[tuple[float, Tree]]:
    """All trees, from the rows of one task."""
    left, trees = list(blocks), []
    for _ in range(count):
        _add(trees, _grow(lambda splits: next(_sums(left, splits, sizes)), sizes, depth), rate)
        left = [_less(block, trees[-1:]) for block in left]
    yield from trees


def _boost(first, sizes: list[int], count: int, depth: int, rate: float) -> list[tuple[float, Tree]]:
    """All trees, from blocks that many tasks share: a job for each level."""
    first.persist(StorageLevel.MEMORY_AND_DISK)
    trees, left, done = [], first, first
    try:
        for _ in range(count):
            tree = _grow(lambda splits: sum(left.mapPartitions(partial(_sums, splits=splits, sizes=sizes)).collect()),
                         sizes, depth)
            if done is not first:
                done.unpersist()
            _add(trees, tree, rate)
            anew, done = len(trees) % TREES_PER_CHAIN == 0, left
            left = (first if anew else done).map(partial(_less, trees=list(trees) if anew else trees[-1:]))
            left.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for blocks in (first, done, left):
            blocks.unpersist()
    return trees


class _Columns(Params):
    numberCols = Param(Params._dummy(), "numberCols", "numeric inputs", typeConverter=TypeConverters.toListString)
    categoryCol = Param(Params._dummy(), "categoryCol", "category, indexed by a StringIndexer that keeps invalid ones",
                        typeConverter=TypeConverters.toString)


class BoostedTreesModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``, the weighted sum of the trees' values."""

    fitted = Param(Params._dummy(), "fitted", "bounds, weights and trees as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, numberCols=None, categoryCol=None, fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def treeWeights(self) -> list[float]:
        return json.loads(self.getOrDefault(self.fitted))["weights"]

    @property
    def trees(self) -> list[Tree]:
        return [Tree(*t) for t in json.loads(self.getOrDefault(self.fitted))["trees"]]

    def _transform(self, df: DataFrame) -> DataFrame:
        bounds = json.loads(self.getOrDefault(self.fitted))["bounds"]
        weighted = list(zip(self.treeWeights, self.trees))

        @F.pandas_udf("double")
        def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for *numbers, category in batches:
                codes = encoded([x.to_numpy(float) for x in numbers], category.to_numpy(), bounds)
                yield pd.Series(-_less((codes, None, np.zeros(len(category))), weighted)[2])

        return df.withColumn("prediction", predict(
            *[F.col(c).cast("double") for c in self.getOrDefault(self.numberCols)],
            F.col(self.getOrDefault(self.categoryCol)).cast("int")))


class BoostedTrees(Estimator, _Columns):
    """Fits ``maxTrees`` trees to the squared error of ``labelCol``, each after the first weighted by ``rate / 2``.

    The first tree counts in full; the later ones fit twice the error that is left, its gradient.
    """

    labelCol = Param(Params._dummy(), "labelCol", "what to predict", typeConverter=TypeConverters.toString)
    maxTrees = Param(Params._dummy(), "maxTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits, 16 at most", typeConverter=TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "share of the error that a tree takes off", typeConverter=TypeConverters.toFloat)
    maxBins = Param(Params._dummy(), "maxBins", "ranges per number", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, numberCols=None, categoryCol=None, labelCol=None, maxTrees=None, maxDepth=None, rate=None,
                 maxBins=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> BoostedTreesModel:
        numbers, category, label, count, depth, rate, bins = map(self.getOrDefault, (
            "numberCols", "categoryCol", "labelCol", "maxTrees", "maxDepth", "rate", "maxBins"))
        rows = df.select(*[F.col(c).cast("double").alias(f"n{i}") for i, c in enumerate(numbers)],
                         F.col(category).cast("int").alias("category"), F.col(label).cast("double").alias("label"))
        bounds = learn_bounds(rows.drop("category", "label"), bins)
        sizes = [*(len(b) + 1 for b in bounds), len(df.schema[category].metadata["ml_attr"]["vals"])]
        found, cells = rows.count(), None
        if math.prod(sizes) < found:
            cells = rows.mapInArrow(partial(_encode_cells, bounds=bounds, sizes=sizes), "cell long, n double, s double")
            cells = cells.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).persist()
            found = cells.count()
        # A job lasts as long as its fullest task.
        tasks = task_count(found, df.sparkSession.sparkContext.defaultParallelism)
        if cells is not None:
            blocks = cells.repartition(tasks, "cell").sortWithinPartitions("cell").mapInArrow(
                partial(_cell_blocks, kinds=_kinds(bounds), sizes=sizes), "block array<binary>")
        else:
            blocks = rows.mapInArrow(partial(_encode, bounds=bounds), "block array<binary>").repartition(tasks)
        blocks = blocks.rdd.map(partial(_decode, bounds=bounds))
        fit = dict(sizes=sizes, count=count, depth=depth, rate=rate)
        try:
            trees = blocks.mapPartitions(partial(_boost_in_task, **fit)).collect() if tasks == 1 else _boost(blocks, **fit)
        finally:
            if cells is not None:
                cells.unpersist()
        return BoostedTreesModel(numberCols=numbers, categoryCol=category, fitted=json.dumps(
            {"bounds": bounds, "weights": [w for w, _ in trees], "trees": [(t.splits, t.leaves) for _, t in trees]}))
