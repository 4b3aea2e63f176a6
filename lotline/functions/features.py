"""Derived sale features as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper price bounds (exclusive) of the fixed bands that stand in for learned market
# categories: band 0 is below the first bound, band 4 at or above the last.
PRICE_BAND_BOUNDS = (145000.0, 195000.0, 245000.0, 305000.0)


def segment_key(neighborhood: Column, cluster: Column) -> Column:
    """``<Neighborhood>_<Cluster>``; null when either part is null (``concat`` keeps nulls)."""
    return F.concat(neighborhood, F.lit("_"), cluster.cast("string"))


def age_sold(yr_sold: Column, year_built: Column) -> Column:
    """Age in years at sale, floored at 0; null when a year is missing."""
    age = yr_sold - year_built
    return F.when(age < 0, F.lit(0)).otherwise(age).cast("int")


def total_bath(full_bsmt: Column, half_bsmt: Column, full: Column, half: Column) -> Column:
    """Full baths plus half of the half baths, basement included; a missing count counts as 0."""
    z = F.lit(0)
    return (F.coalesce(full_bsmt, z) + F.lit(0.5) * F.coalesce(half_bsmt, z)
            + F.coalesce(full, z) + F.lit(0.5) * F.coalesce(half, z)).cast("double")


def price_band(price: Column, bounds: tuple[float, ...] = PRICE_BAND_BOUNDS) -> Column:
    """Fixed price band 0..len(bounds) of a sale price; null for a null price."""
    expr = F.when(price.isNull(), F.lit(None).cast("int"))
    for i, bound in enumerate(bounds):
        expr = expr.when(price < F.lit(bound), F.lit(i))
    return expr.otherwise(F.lit(len(bounds))).cast("int")


def log1p_if(c: Column, flag: Column | bool) -> Column:
    """``ln(1 + c)`` when ``flag`` holds, else ``c`` unchanged; nulls stay null."""
    flag = flag if isinstance(flag, Column) else F.lit(bool(flag))
    return F.when(flag, F.log1p(c)).otherwise(c)


def dollars_from_output(c: Column, target_logged: Column | bool) -> Column:
    """A model output back in dollars (``exp(x) - 1`` for a logged target), floored at 0."""
    flag = target_logged if isinstance(target_logged, Column) else F.lit(bool(target_logged))
    dollars = F.when(flag, F.expm1(c)).otherwise(c)
    return F.when(dollars < 0, F.lit(0.0)).otherwise(dollars)
