"""Two-level aggregates over readings: per-period totals and statistics built on them.

Totals are exact (see ``functions.numeric``), so second-level
aggregates (the largest daily total, the mean of monthly totals) and band or threshold tests on
them do not depend on summation order. A daily or monthly table per station is bounded by the
calendar, not by the number of readings, which is what makes station-wide windows over it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.calendar import month_of, year_of
from meteoframe.functions.numeric import exact_sum


def daily_totals(readings: DataFrame, value_col: str) -> DataFrame:
    """``station, obs_date, total, n_readings`` over non-null values (repeats add again)."""
    return (
        readings.where(F.col(value_col).isNotNull())
        .groupBy("station", "obs_date")
        .agg(exact_sum(F.col(value_col)).alias("total"), F.count(F.lit(1)).alias("n_readings"))
    )


def monthly_totals(readings: DataFrame, value_col: str) -> DataFrame:
    """``station, year, month, total, n_readings`` over non-null values."""
    return (
        readings.where(F.col(value_col).isNotNull())
        .groupBy("station", year_of("obs_date").alias("year"), month_of("obs_date").alias("month"))
        .agg(exact_sum(F.col(value_col)).alias("total"), F.count(F.lit(1)).alias("n_readings"))
    )


def daily_stats(readings: DataFrame, value_col: str = "air_temp") -> DataFrame:
    """Per station and day: ``min_value, max_value, total, n_readings`` of non-null values."""
    return (
        readings.where(F.col(value_col).isNotNull())
        .groupBy("station", "obs_date")
        .agg(
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            exact_sum(F.col(value_col)).alias("total"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


def max_daily_total(readings: DataFrame, value_col: str = "precip_mm") -> DataFrame:
    """The largest daily total per station and the earliest day it fell on.

    One ``max`` over a (total, negated day) struct picks both in a single partial aggregate.
    """
    daily = daily_totals(readings, value_col)
    best = F.max(F.struct(F.col("total"), (-F.unix_date("obs_date")).alias("neg_day"))).alias("best")
    return daily.groupBy("station").agg(best).select(
        "station",
        F.col("best.total").alias("max_daily_mm"),
        F.date_from_unix_date(-F.col("best.neg_day")).alias("max_day"),
    )
