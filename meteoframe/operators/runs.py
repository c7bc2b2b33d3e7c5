"""Runs of consecutive calendar days (gaps and islands) per station.

Input is a per-station daily table, whose size per station is bounded by the calendar (about
28,000 days for 77 years) rather than by the number of readings, so partitioning a window by
station is safe even when one station delivers a third of all rows. Within the window a run is
identified by ``day - row_number``: consecutive dates share that anchor, and any missing date
changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(days: DataFrame, key: str = "station", date_col: str = "obs_date", value_col: str | None = None) -> DataFrame:
    """Maximal runs of consecutive dates per key.

    ``days`` holds one row per key and qualifying date. Returns ``key, start_date, end_date,
    n_days`` and, when ``value_col`` is given, ``peak_value`` (its maximum over the run).
    """
    order = Window.partitionBy(key).orderBy(date_col)
    anchored = days.withColumn("anchor", F.date_sub(F.col(date_col), F.row_number().over(order).cast("int")))
    aggs = [
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    ]
    if value_col is not None:
        aggs.append(F.max(value_col).alias("peak_value"))
    return anchored.groupBy(key, "anchor").agg(*aggs).drop("anchor")


def date_gaps(days: DataFrame, key: str = "station", date_col: str = "obs_date", min_days: int = 30) -> DataFrame:
    """Stretches of at least ``min_days`` dates missing between two consecutive present dates."""
    order = Window.partitionBy(key).orderBy(date_col)
    with_next = days.select(key, date_col).withColumn("next_date", F.lead(date_col).over(order))
    gap = F.datediff("next_date", date_col) - 1
    return with_next.where(gap >= min_days).select(
        key,
        F.date_add(date_col, 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        gap.cast("int").alias("gap_days"),
    )
