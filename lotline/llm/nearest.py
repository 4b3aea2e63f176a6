"""Approximate nearest neighbors by cosine, with an index of lists and early abandoned distances."""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.session import materialize

_STEP = 16  # columns of a block
_DOUBT = 2.1  # how sure a test must be that a candidate is too far, as in a normal deviate


def _units(vectors) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of tiny or huge values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fit(units: np.ndarray, lists: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation, and the centers of a few rounds of k-means over rotated rows."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((units.shape[1],) * 2))[0]
    rows = units @ rotation
    centers = rows[rng.choice(len(rows), lists, replace=False)]
    for _ in range(10):
        nearest = np.argmax(rows @ centers.T - (centers ** 2).sum(1) / 2, axis=1)
        for i in range(lists):
            if (mine := nearest == i).any():
                centers[i] = rows[mine].mean(axis=0)
    return rotation, centers


def scan_list(query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the rows that may be among the ``k`` nearest to ``query``.

    Squared distances grow block by block of rotated columns. After each block a row is abandoned
    if its distance so far, scaled up to all columns, is surely above the k-th smallest of some
    rows measured in full.
    """
    size = rows.shape[1]
    full = ((rows[:16 * k] - query) ** 2).sum(axis=1)
    bar = np.partition(full, k - 1)[k - 1] if len(full) > k else np.inf
    alive, so_far = np.arange(len(rows)), np.zeros(len(rows))
    for at in range(0, size, _STEP):
        so_far += ((rows[alive, at:at + _STEP] - query[at:at + _STEP]) ** 2).sum(axis=1)
        seen = min(size, at + _STEP)
        slack = (1 + _DOUBT / sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
        near = so_far <= bar * slack * seen / size + 1e-12
        alive, so_far = alive[near], so_far[near]
    if len(alive) <= k:
        return alive
    return alive[so_far <= np.partition(so_far, k - 1)[k - 1] * (1 + 1e-9) + 1e-12]


def nearest_neighbors(vectors: DataFrame, every: int = 50, k: int = 5, probe_share: float = 0.75,
                      sample_rows: int = 20_000, block_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other rows of each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the smaller ``vec_id``.
    Rows take no part if the id is null, or the vector is null, zero, holds a null or non-finite
    number, or has another length than most. All others are indexed.

    Rotation and list centers are fitted on about ``sample_rows`` vectors. Each query probes
    ``probe_share`` of the lists. The default suits vectors without clusters, of which the nearest
    lie in many lists; clustered ones need far less. Equal vectors are indexed and searched once,
    with their ``k + 1`` smallest ids, which are all that any result can hold. Lists and queries
    are cut into blocks of about ``block_rows``, so that a list with many rows is no single task.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = vectors.where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall("
                          "embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
                          ).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    length = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not length:
        return empty
    sound = sound.where(F.size("embedding") == length["n"])
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = materialize(sound.withColumn("place", F.row_number().over(by_vector))
                           .where(F.col("place") <= k + 1)
                           .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = sound.where(F.col("vec_id") % every == 0)
    searched = materialize(asked.groupBy("embedding").agg(F.min("vec_id").alias("search_id")))
    n_rows, n_queries = distinct.count(), searched.count()
    sample = distinct.where(F.rand(5) < sample_rows / n_rows).select("embedding") \
        if n_rows > sample_rows else distinct.select("embedding")
    sample = sample.toArrow()["embedding"]
    lists = max(1, min(256, int(sqrt(len(sample)) / 4)))
    rotation, centers = _fit(_units(sample), lists)
    probes = ceil(probe_share * lists)

    def lists_of(count: int, sizes: np.ndarray | None = None):
        """The nearest lists of each vector; with ``sizes``, as many more as it takes to hold ``k + 1`` rows."""
        def assign(embeddings: pa.Array) -> pa.Array:
            if not len(embeddings):
                return pa.array([], pa.list_(pa.int32()))
            rows = _units(embeddings) @ rotation
            far = (centers ** 2).sum(axis=1) - 2 * rows @ centers.T
            order = np.argsort(far, axis=1).astype(np.int32)
            counts = np.full(len(order), count)
            if sizes is not None:
                counts = np.maximum(count, 1 + (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1))
            return pa.array([near[:n] for near, n in zip(order.tolist(), counts.tolist())], pa.list_(pa.int32()))
        return F.arrow_udf(assign, "array<int>").asNondeterministic()("embedding")

    query_parts = 1 + n_queries // block_rows
    indexed = materialize(distinct.withColumn("list", lists_of(1)[0]))
    sizes = {r["list"]: r["count"] for r in indexed.groupBy("list").count().collect()}
    parts = F.element_at(F.array(*[F.lit(1 + sizes.get(i, 0) // block_rows) for i in range(lists)]),
                         F.col("list") + 1)
    blocks = (indexed.withColumn("part", F.pmod(F.xxhash64("ids"), parts).cast("int"))
              .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))))
    held = np.array([sizes.get(i, 0) for i in range(lists)])
    queries = (searched.withColumn("list", F.explode(lists_of(probes, held)))
               .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
               .withColumn("query_part", F.pmod(F.xxhash64("search_id"), F.lit(query_parts)).cast("int")))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = ([], [], [])
        if len(rows) and len(asked):
            units, wanted = _units(rows["embedding"]), _units(asked["embedding"])
            turned, ids = units @ rotation, rows["ids"].to_pylist()
            for search_id, query, spun in zip(asked["search_id"].to_pylist(), wanted, wanted @ rotation):
                found = scan_list(spun, turned, k + 1)
                scores = (units[found] * query).sum(axis=1)
                best = sorted((-s, i) for s, at in zip(scores.tolist(), found.tolist()) for i in ids[at])
                for score, vec_id in best[:k + 1]:
                    for column, value in zip(out, (search_id, vec_id, -score)):
                        column.append(value)
        return pa.table([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()))],
                        ["search_id", "vec_id", "score"])

    keys = ["list", "part", "query_part"]
    found = blocks.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        search, "search_id long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("search_id").orderBy(*order))
                            ).where(F.col("place") <= k + 1).drop("place")
    named = asked.join(searched, "embedding").select(F.col("vec_id").alias("query_id"), "search_id")
    ranked = named.join(best, "search_id").where("vec_id != query_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
