"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node that can reach a smaller one to the smallest that it can reach.

    ``links`` has the columns ``a`` and ``b`` (any order, repeats allowed) of one orderable type.
    Returns ``node`` and ``root``, one row per such node; a node without a row is the root of its
    own component. A null end or a link of a node to itself counts for nothing. Each round hangs the neighbors of a node on its
    smallest neighbor, first upwards and then downwards, until every tree is a star; the number
    of rounds grows with the logarithm of the largest component. Neighborhoods are reduced by
    aggregates, so no task gathers the links of a hub, and each round is written to the shared
    checkpoint folder.
    """
    edges = materialize(_ordered(links.select("a", "b")))
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = materialize(_hang(_hang(edges, both=True), both=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())


def _hang(edges: DataFrame, both: bool) -> DataFrame:
    """Link the neighbors of each node to the smallest of them (and the node itself).

    With ``both``, the larger neighbors of every node move; without, the node and its smaller
    neighbors do.
    """
    down = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both:
        around = down.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        smallest = around.groupBy("node").agg(F.min("other").alias("low"))
        smallest = smallest.select("node", F.least("node", "low").alias("low"))
        moved = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        links = moved.join(smallest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        smallest = down.groupBy("node").agg(F.min("other").alias("low"))
        links = (down.join(smallest, "node")
                 .select(F.col("other").alias("a"), F.col("low").alias("b"))
                 .unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))))
    return _ordered(links)
