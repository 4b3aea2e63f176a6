"""Mixing the sources of a corpus in given proportions, by cutting each at an exact word budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.session import materialize

_RANGE_ROWS = 5_000  # documents of a source whose sizes are summed up in one task, about


def n_words(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in order of their names, null last, take the weights in turn. They divide ``share`` times
    the sum of all sizes by weight, but none takes more than ``max_epochs`` times its own size; the
    others divide what is left over, again by weight.

    All sources below their limit end at one level, the same number of words for each unit of weight.
    Sorted by the level at which they reach their limit, it is the highest of the levels that result
    if the first source, the first two and so on are at their limits.
    """
    # One row per source: few enough to be sorted in one task.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), 1 + place % len(weights))
    limited = (sizes.withColumn("weight", weight).withColumn("limit", max_epochs * F.col("source_size"))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    # Those from here on, summed directly: no difference of sums could come out as zero.
    sharing = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    return (limited.withColumn("level", left / sharing).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("limit", F.col("weight") * F.col("level")))
            .drop("weight", "limit", "full_at", "level"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Decide how many words of each document a mix of sources takes, repeats counted.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. ``source_targets``
    says how many words each source gives. A source is taken whole as often as its target allows.
    Its documents then follow in random order until the target is reached, and the last one is cut
    there. The order comes from a hash of id and text, so that reruns agree; equal rows share a
    place, where it does not matter which comes first.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``taken``, one row for each
    row of ``docs``. A null text has no words, and documents without a source are a source of their own.

    The hashes are spread evenly, so equal ranges of them hold about equally many documents: each
    range is sorted and summed alone, and starts where the sums of those before it end. A large source
    has more ranges, not larger ones.
    """
    sized = materialize(docs.select(
        "doc_id", "source", n_words("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")))
    sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), (1 + F.floor(F.count("*") / _RANGE_ROWS)).alias("ranges"))
    targets = source_targets(sizes, weights, share, max_epochs).withColumnRenamed("source", "of_source")
    share_of_keys = F.col("key") / F.lit(2.0**64) + 0.5
    dealt = (sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
             .withColumn("range", F.least(F.floor(share_of_keys * F.col("ranges")), F.col("ranges") - 1)))

    sums = dealt.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of_source"), F.col("range").alias("of_range"),
                         F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (dealt.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range"))))

    words = F.floor("target")
    epochs = F.coalesce(F.floor(words / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = words - epochs * F.col("source_size") - F.col("start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
