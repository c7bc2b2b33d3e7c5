"""Exact totals and means of measurements.

Summing measurements as binary doubles makes totals depend on summation order, which differs between runs and
partitionings, and a total that should be exactly 100.0 can land on either side of a band edge. So they are summed as
decimals with twelve places, which neither rounds a measurement nor depends on order. Values too large for that, such
as the fill values of some archives, are summed as doubles beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

#: Smaller values are summed exactly; a decimal has room for the sum of 10 to the 11th of them.
EXACT_BELOW = 1e15


def exact_sum(c: Column, over: WindowSpec | None = None) -> Column:
    """Aggregate, or window function if ``over`` is given: the sum of a measurement as a double, null without values."""
    ordinary = F.abs(c) < EXACT_BELOW
    exact = F.sum(F.when(ordinary, c).cast("decimal(28,12)"))
    others = F.sum(F.when(~ordinary, c))
    if over is not None:
        exact, others = exact.over(over), others.over(over)
    exact = exact.cast("double")
    return F.when(others.isNull(), exact).otherwise(others + F.coalesce(exact, F.lit(0.0)))


def exact_mean(c: Column) -> Column:
    """Aggregate: the sum over the count of non-null values."""
    return exact_sum(c) / F.count(c)
