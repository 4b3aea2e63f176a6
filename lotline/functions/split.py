"""Repeatable train / held-out assignment from a hash of the row id.

``randomSplit`` depends on partitioning; a hash of the id does not, so every model, rerun and
cluster size sees the same sides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_FRACTION = 0.2


def split_hash(id_col: Column, seed: int = DEFAULT_SEED) -> Column:
    """Unsigned value of the first 8 hex digits of md5('<seed>:<id>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def held_out(id_col: Column, fraction: float = DEFAULT_FRACTION,
             seed: int = DEFAULT_SEED) -> Column:
    """True for the ids whose hash falls in the lowest ``fraction`` of the 32-bit range."""
    return split_hash(id_col, seed) < F.lit(fraction * 2 ** 32)
