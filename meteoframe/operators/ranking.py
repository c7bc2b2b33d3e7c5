"""Exact top-k with ties per group without sorting whole groups.

Ranking all readings of a year with a window would move every reading of that year into one task.
Instead the distinct values per group are reduced first (a partial aggregate, bounded by the
measurement resolution), the ``k`` highest distinct values per group are picked on that small
table, and only rows carrying one of those values are fetched back with a broadcast semi join.
A row's rank counts only strictly higher values, and all of those are among the candidates, so it follows from the
number of rows with each candidate value. However many rows share a value, none of them are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: Column, group_name: str, value: str, k: int, distinct_cols: list[str]) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly higher value) is at most ``k``.

    ``df`` rows are first made distinct over ``distinct_cols``; the result has ``group_name``,
    ``rank`` and ``distinct_cols``.
    """
    keyed = df.where(F.col(value).isNotNull()).withColumn(group_name, group)
    values = keyed.select(group_name, value).distinct()
    by_value = Window.partitionBy(group_name).orderBy(F.desc(value))
    candidates = values.withColumn("dr", F.dense_rank().over(by_value)).where(F.col("dr") <= k).drop("dr")
    rows = keyed.join(F.broadcast(candidates), [group_name, value], "left_semi").select(group_name, *distinct_cols).distinct()
    higher = F.coalesce(F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = rows.groupBy(group_name, value).agg(F.count(F.lit(1)).alias("n")).withColumn("rank", (higher + 1).cast("int"))
    top = ranks.where(F.col("rank") <= k).select(group_name, value, "rank")
    return rows.join(F.broadcast(top), [group_name, value]).select(group_name, "rank", *distinct_cols)
