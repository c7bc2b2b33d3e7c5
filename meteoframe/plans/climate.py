"""Descriptive temperature statistics over all stations: yearly extremes, warm-month counts and
station monthly means.

Every aggregate here is a hash aggregate with a map-side partial step, so only one small partial
row per key and input partition crosses the shuffle, however skewed the stations are. Year ranges
are date-literal comparisons that reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.calendar import month_of, year_month_text, year_of
from meteoframe.functions.numeric import exact_mean
from meteoframe.operators.filters import at_least, in_years
from meteoframe.sources import storage, tables
from meteoframe.sources.text import save_and_reload

DEFAULT_YEARS = (1950, 2014)
MEAN_YEARS = (1960, 2014)
WARM_THRESHOLD = 10.0


def yearly_extreme(readings: DataFrame, how: str = "max", years=DEFAULT_YEARS, value_col: str = "air_temp") -> DataFrame:
    """Highest (``how="max"``) or lowest (``"min"``) value per year over all stations.

    Result columns ``year`` and ``max_value`` / ``min_value``; rows ordered by the value descending,
    ties by year ascending. Null values are ignored and years without values are absent.
    """
    agg = F.max if how == "max" else F.min
    name = f"{how}_value"
    return (
        in_years(readings, *years)
        .where(F.col(value_col).isNotNull())
        .groupBy(year_of("obs_date").alias("year"))
        .agg(agg(value_col).alias(name))
        .orderBy(F.desc(name), F.asc("year"))
    )


def warm_reading_counts(readings: DataFrame, threshold: float = WARM_THRESHOLD, years=DEFAULT_YEARS) -> DataFrame:
    """Readings at or above ``threshold`` per year and month, busiest month first."""
    return (
        at_least(in_years(readings, *years), threshold, "air_temp")
        .groupBy(year_of("obs_date").alias("year"), month_of("obs_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .orderBy(F.desc("n_readings"), "year", "month")
    )


def warm_station_counts(readings: DataFrame, threshold: float = WARM_THRESHOLD, years=DEFAULT_YEARS) -> DataFrame:
    """Distinct stations with at least one reading at or above ``threshold`` per year and month.

    ``count_distinct`` is planned as two aggregation levels (first by month and station), so a
    station holding a large share of the rows never gathers in one task.
    """
    return (
        at_least(in_years(readings, *years), threshold, "air_temp")
        .groupBy(year_of("obs_date").alias("year"), month_of("obs_date").alias("month"))
        .agg(F.count_distinct("station").alias("n_stations"))
        .orderBy(F.desc("n_stations"), "year", "month")
    )


def station_months(readings: DataFrame, threshold: float = WARM_THRESHOLD, years=DEFAULT_YEARS) -> DataFrame:
    """Distinct (year, month, station) keys with a reading at or above ``threshold``."""
    return (
        at_least(in_years(readings, *years), threshold, "air_temp")
        .select(year_of("obs_date").alias("year"), month_of("obs_date").alias("month"), "station")
        .distinct()
    )


def station_monthly_mean(readings: DataFrame, years=MEAN_YEARS, value_col: str = "air_temp") -> DataFrame:
    """Mean of every reading per station and month (each reading weighs the same), warmest first."""
    return (
        in_years(readings, *years)
        .where(F.col(value_col).isNotNull())
        .groupBy(year_of("obs_date").alias("year"), month_of("obs_date").alias("month"), "station")
        .agg(exact_mean(F.col(value_col)).alias("mean_value"))
        .orderBy(F.desc("mean_value"), "year", "month", "station")
    )


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``year_month`` ('yyyy-MM') taken from ``obs_date``."""
    return readings.withColumns(
        {
            "year": year_of("obs_date"),
            "month": month_of("obs_date"),
            "year_month": year_month_text("obs_date"),
        }
    )


# SQL for the yearly maximum over a registered readings view.
YEARLY_MAX_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, max(air_temp) AS max_value
FROM {view}
WHERE obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01' AND air_temp IS NOT NULL
GROUP BY year(obs_date)
ORDER BY max_value DESC, year
"""

# Reference results as SQL over the raw tables (valid in DuckDB and Spark).
YEARLY_MAX_TEMPERATURE_SQL = YEARLY_MAX_SQL.format(view="temperature_readings")

YEARLY_MIN_TEMPERATURE_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, min(air_temp) AS min_value
FROM temperature_readings
WHERE obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01' AND air_temp IS NOT NULL
GROUP BY year(obs_date)
"""

MONTHLY_WARM_READING_COUNTS_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, count(*) AS n_readings
FROM temperature_readings
WHERE obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01' AND air_temp >= 10.0
GROUP BY 1, 2
"""

MONTHLY_WARM_STATION_COUNTS_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       count(DISTINCT station) AS n_stations
FROM temperature_readings
WHERE obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01' AND air_temp >= 10.0
GROUP BY 1, 2
"""

STATION_MONTHS_SQL = """
SELECT DISTINCT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station
FROM temperature_readings
WHERE obs_date >= DATE '1950-01-01' AND obs_date < DATE '2015-01-01' AND air_temp >= 10.0
"""

STATION_MONTHLY_MEAN_TEMPERATURE_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, station,
       CAST(sum(CAST(air_temp AS DECIMAL(28,12))) AS DOUBLE) / count(air_temp) AS mean_value
FROM temperature_readings
WHERE obs_date >= DATE '1960-01-01' AND obs_date < DATE '2015-01-01' AND air_temp IS NOT NULL
GROUP BY 1, 2, 3
"""

READINGS_WITH_CALENDAR_SQL = """
SELECT station, obs_date, obs_time, air_temp,
       CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       strftime(obs_date, '%Y-%m') AS year_month
FROM temperature_readings
"""


def yearly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly maximum 1950-2014, written as a ``;`` text folder and returned as read back."""
    result = yearly_extreme(tables.temperature(spark, data_dir), "max")
    return save_and_reload(result, storage.run_folder(spark, "yearly_max_temperature"), [F.desc("max_value"), "year"])


def yearly_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly minimum 1950-2014, mildest year first, written as a ``;`` text folder."""
    result = yearly_extreme(tables.temperature(spark, data_dir), "min")
    return save_and_reload(result, storage.run_folder(spark, "yearly_min_temperature"), [F.desc("min_value"), "year"])


def monthly_warm_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings >= 10 degrees per month 1950-2014, written with zero-padded months."""
    result = warm_reading_counts(tables.temperature(spark, data_dir))
    return save_and_reload(
        result,
        storage.run_folder(spark, "monthly_warm_reading_counts"),
        [F.desc("n_readings"), "year", "month"],
        padded={"month": 2},
    )


def monthly_warm_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations with a reading >= 10 degrees per month 1950-2014, written as text."""
    result = warm_station_counts(tables.temperature(spark, data_dir))
    return save_and_reload(
        result,
        storage.run_folder(spark, "monthly_warm_station_counts"),
        [F.desc("n_stations"), "year", "month"],
        padded={"month": 2},
    )


def station_monthly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month mean 1960-2014, written as text."""
    result = station_monthly_mean(tables.temperature(spark, data_dir))
    return save_and_reload(
        result,
        storage.run_folder(spark, "station_monthly_mean_temperature"),
        [F.desc("mean_value"), "year", "month", "station"],
        padded={"month": 2},
    )


def station_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct warm station-months 1950-2014."""
    return station_months(tables.temperature(spark, data_dir))


def readings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature reading with its calendar keys."""
    readings = tables.temperature(spark, data_dir).select("station", "obs_date", "obs_time", "air_temp")
    return with_calendar(readings)


def sql_yearly_max(spark: SparkSession, data_dir: str, view: str = "temperature_readings") -> DataFrame:
    """The yearly maximum answered by Spark SQL over a registered view of the readings."""
    tables.temperature(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(YEARLY_MAX_SQL.format(view=view))


def yearly_max_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly maximum as ``year;max_value`` text and read it back with a declared schema."""
    result = yearly_extreme(tables.temperature(spark, data_dir), "max")
    return save_and_reload(result, storage.run_folder(spark, "yearly_max_text_roundtrip"), ["year"])
