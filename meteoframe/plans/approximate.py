"""Approximate analytics that stay cheap on the full record.

* distinct stations per month with HyperLogLog++ sketches (``approx_count_distinct``)
* percentiles with Greenwald-Khanna sketches (``percentile_approx``)
* the heaviest reporting stations from per-station counts (a partial aggregate whose state is one
  counter per station) followed by a top-k
* a Bernoulli sample, drawn independently per row with a fixed seed
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.calendar import month_of, year_of
from meteoframe.operators.quantiles import approx_percentiles
from meteoframe.sources import tables

DISTINCT_RSD = 0.01
SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 20240521


def approx_station_counts(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct stations per year and month among rows with a value."""
    return (
        readings.where(F.col("air_temp").isNotNull())
        .groupBy(year_of("obs_date").alias("year"), month_of("obs_date").alias("month"))
        .agg(F.approx_count_distinct("station", rsd).alias("n_stations_approx"))
    )


def approx_monthly_percentiles(readings: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate median and 90th percentile per station and calendar month."""
    keyed = readings.select("station", month_of("obs_date").alias("month"), "air_temp")
    return approx_percentiles(keyed, ["station", "month"], "air_temp", {"p50_approx": 0.5, "p90_approx": 0.9}, rank_error)


def top_reporting_stations(temperature: DataFrame, precipitation: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """Up to ``k`` stations with the most rows in both tables, each holding at least ``min_share``.

    Rows are counted per station with a map-side partial aggregate (one counter per station in
    memory); the share divides by the overall total, a single broadcast row.
    """
    both = temperature.select("station").unionByName(precipitation.select("station"))
    counts = both.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows_approx"))
    total = counts.agg(F.sum("n_rows_approx").alias("_total"))
    return (
        counts.join(F.broadcast(total), how="inner")
        .withColumn("_share", F.col("n_rows_approx") / F.col("_total"))
        .where(F.col("_share") >= min_share)
        .orderBy(F.desc("n_rows_approx"), "station")
        .limit(k)
        .select("station", "n_rows_approx")
    )


def sample_readings(readings: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each stored row drawn independently with probability ``fraction`` (so within every station)."""
    return readings.sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_monthly_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per month."""
    return approx_station_counts(tables.temperature(spark, data_dir))


def approx_station_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per station and calendar month."""
    return approx_monthly_percentiles(tables.temperature(spark, data_dir))


def approx_top_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest reporting stations over both reading tables."""
    return top_reporting_stations(tables.temperature(spark, data_dir), tables.precipitation(spark, data_dir))


def approx_temperature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-per-mille Bernoulli sample of temperature readings."""
    return sample_readings(tables.temperature(spark, data_dir))
