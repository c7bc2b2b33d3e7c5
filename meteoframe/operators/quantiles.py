"""Exact percentiles per group from value histograms.

An exact percentile needs the sorted values of a group; collecting them (``percentile``) would put
a whole group, possibly a third of all readings, into one task's memory. Measurements have a fixed
resolution, so the number of *distinct* values per group is small: the readings are reduced to
``(group, value, count)`` with a partial aggregate, a running count over that histogram locates
the 1-based positions, and the value at position ``j`` is the smallest value whose running count
reaches ``j``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation percentiles (``r = 1 + p (n - 1)``) per group, plus ``n_readings``.

    ``probs`` maps output column names to probabilities in [0, 1].
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    hist = hist.withColumns({"cum": F.sum("cnt").over(running), "n": F.sum("cnt").over(whole)})
    aggs = [F.first("n").alias("n_readings")]
    for name, p in probs.items():
        r = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(r), F.ceil(r)
        aggs += [
            F.min(F.when(F.col("cum") >= lo, F.col(value))).alias(f"{name}__lo"),
            F.min(F.when(F.col("cum") >= hi, F.col(value))).alias(f"{name}__hi"),
            F.first(r - lo).alias(f"{name}__frac"),
        ]
    out = hist.groupBy(*keys).agg(*aggs)
    cols = [*keys]
    for name in probs:
        lo, hi, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__frac")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return out.select(*cols, F.col("n_readings").cast("long").alias("n_readings"))


def approx_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float], rank_error: float = 0.01) -> DataFrame:
    """Approximate percentiles with bounded memory per group (Greenwald-Khanna sketches)."""
    accuracy = int(math.ceil(2.0 / rank_error))
    names = list(probs)
    pct = F.percentile_approx(value, [float(probs[n]) for n in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(pct.alias("q"), F.count(F.lit(1)).alias("n_readings"))
    return out.select(*keys, *[F.col("q")[i].alias(n) for i, n in enumerate(names)], "n_readings")
