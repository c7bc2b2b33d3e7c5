"""Row filters shared by the climate jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.calendar import in_year_range


def in_years(df: DataFrame, first_year: int, last_year: int, date_col: str = "obs_date") -> DataFrame:
    """Keep rows whose date falls in ``first_year..last_year`` (both included); pushed to the scan."""
    return df.where(in_year_range(date_col, first_year, last_year))


def at_least(df: DataFrame, threshold: float, value_col: str) -> DataFrame:
    """Keep rows with ``value >= threshold``; null values never qualify."""
    return df.where(F.col(value_col) >= F.lit(float(threshold)))


def within_bands(df: DataFrame, **bands: tuple[float, float]) -> DataFrame:
    """Keep rows whose every named column lies inside its closed ``(low, high)`` band."""
    cond: Column = F.lit(True)
    for name, (low, high) in bands.items():
        cond = cond & F.col(name).between(F.lit(float(low)), F.lit(float(high)))
    return df.where(cond)


def before(df: DataFrame, cutoff, date_col: str = "obs_date") -> DataFrame:
    """Keep rows dated strictly before ``cutoff`` (a date, or a column in a join condition)."""
    cutoff_col = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return df.where(F.col(date_col) < cutoff_col)
