"""Precipitation jobs: daily and monthly totals, regional means, wet and dry extremes.

Region membership is a dimension: the planner broadcasts it by its (file-size based) estimate and
falls back to a shuffle join when the list is large. Totals are computed per station first and
only then joined to regions, so raw readings are never multiplied by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.numeric import exact_mean, exact_sum
from meteoframe.functions.text import region_key, trimmed
from meteoframe.operators import aggregates
from meteoframe.operators.filters import in_years, within_bands
from meteoframe.operators.runs import day_runs
from meteoframe.sources import storage, tables
from meteoframe.sources.text import save_and_reload

DEFAULT_REGION = "Östra Dalbygden"
REGION_YEARS = (1993, 2016)


def region_stations(members: DataFrame, region: str) -> DataFrame:
    """Distinct station ids listed for ``region`` (matched trimmed and case-insensitively)."""
    wanted = region.strip().lower()
    return members.where(region_key("region") == F.lit(wanted)).select("station").distinct()


def in_region(readings: DataFrame, members: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Readings of the region's stations, each kept once however often the station is listed."""
    return readings.join(region_stations(members, region), "station", "left_semi")


def with_station_names(readings: DataFrame, members: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Inner join to the region's listings: one output row per reading and matching listing."""
    listings = members.where(region_key("region") == F.lit(region.strip().lower())).select("station", "station_name")
    return readings.join(listings, "station", "inner")


def daily_totals(readings: DataFrame) -> DataFrame:
    return aggregates.daily_totals(readings, "precip_mm").select(
        "station", "obs_date", F.col("total").alias("total_mm"), "n_readings"
    )


def monthly_totals(readings: DataFrame) -> DataFrame:
    return aggregates.monthly_totals(readings, "precip_mm").select(
        "station", "year", "month", F.col("total").alias("total_mm"), "n_readings"
    )


def regional_monthly_mean(
    readings: DataFrame, members: DataFrame, region: str = DEFAULT_REGION, years=REGION_YEARS
) -> DataFrame:
    """Mean over the region's reporting stations of their monthly totals, newest month first."""
    monthly = aggregates.monthly_totals(in_region(in_years(readings, *years), members, region), "precip_mm")
    return (
        monthly.groupBy("year", "month")
        .agg(exact_mean(F.col("total")).alias("mean_total"))
        .orderBy(F.desc("year"), F.desc("month"))
    )


def all_regions_monthly_mean(
    readings: DataFrame, members: DataFrame, years=REGION_YEARS
) -> DataFrame:
    """The regional monthly mean for every region at once, with the number of reporting stations."""
    membership = members.select(region_key("region").alias("region_key"), "station").distinct()
    monthly = aggregates.monthly_totals(in_years(readings, *years), "precip_mm")
    return (
        monthly.join(membership, "station", "inner")
        .groupBy("region_key", "year", "month")
        .agg(
            exact_mean(F.col("total")).alias("mean_total"),
            F.count(F.lit(1)).alias("n_stations"),
        )
    )


def heat_rain_screen(
    temperature: DataFrame,
    precipitation: DataFrame,
    temp_band=(25.0, 30.0),
    precip_band=(100.0, 200.0),
) -> DataFrame:
    """Stations whose all-time maximum temperature and largest daily precipitation lie in the bands.

    Both sides are aggregated to one row per station before the join, and the band test runs on
    the maxima (a HAVING), never on single readings.
    """
    max_temp = temperature.where(F.col("air_temp").isNotNull()).groupBy("station").agg(F.max("air_temp").alias("max_temp"))
    max_precip = aggregates.max_daily_total(precipitation, "precip_mm").select(
        "station", F.col("max_daily_mm").alias("max_daily_precip")
    )
    return within_bands(max_temp.join(max_precip, "station", "inner"), max_temp=temp_band, max_daily_precip=precip_band)


def longest_dry_spells(readings: DataFrame) -> DataFrame:
    """Per station and year (of the run's first day) the longest run of dry reported days."""
    dry_days = aggregates.daily_totals(readings, "precip_mm").where(F.col("total") <= 0).select("station", "obs_date")
    runs = day_runs(dry_days)
    best = F.max(F.struct(F.col("n_days"), (-F.unix_date("start_date")).alias("neg_start"))).alias("best")
    return (
        runs.groupBy("station", F.year("start_date").cast("int").alias("year"))
        .agg(best)
        .select("station", "year", F.col("best.n_days").alias("max_dry_days"), F.date_from_unix_date(-F.col("best.neg_start")).alias("spell_start"))
    )


def running_monthly_totals(readings: DataFrame) -> DataFrame:
    """Month total and year-to-date total per station and month (window per station and year)."""
    monthly = aggregates.monthly_totals(readings, "precip_mm")
    ytd = Window.partitionBy("station", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "station",
        "year",
        "month",
        F.col("total").alias("month_total"),
        exact_sum(F.col("total"), over=ytd).alias("ytd_total"),
    )


def extreme_days(readings: DataFrame, stations: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Station days with a total of at least ``threshold`` and their rank among the station's days.

    A day's rank counts only days with a strictly larger total, and those also pass the
    threshold, so ranking the filtered days alone is exact and keeps the window small.
    """
    wet = aggregates.daily_totals(readings, "precip_mm").where(F.col("total") >= threshold)
    order = Window.partitionBy("station").orderBy(F.desc("total"))
    names = stations.select("station", trimmed("station_name").alias("station_name")).distinct()
    return (
        wet.withColumn("station_rank", F.rank().over(order).cast("int"))
        .join(names, "station", "left")
        .select("station", "obs_date", F.col("total").alias("total_mm"), "station_rank", "station_name")
    )


DAILY_PRECIPITATION_TOTALS_SQL = """
SELECT station, obs_date, CAST(sum(CAST(precip_mm AS DECIMAL(28,12))) AS DOUBLE) AS total_mm, count(precip_mm) AS n_readings
FROM precipitation_readings WHERE precip_mm IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_PRECIPITATION_TOTALS_SQL = """
SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       CAST(sum(CAST(precip_mm AS DECIMAL(28,12))) AS DOUBLE) AS total_mm, count(precip_mm) AS n_readings
FROM precipitation_readings WHERE precip_mm IS NOT NULL GROUP BY 1, 2, 3
"""

MAX_DAILY_PRECIPITATION_SQL = """
WITH d AS (
  SELECT station, obs_date, sum(CAST(precip_mm AS DECIMAL(28,12))) AS t
  FROM precipitation_readings WHERE precip_mm IS NOT NULL GROUP BY 1, 2)
SELECT station, CAST(max(t) AS DOUBLE) AS max_daily_mm, min(obs_date) FILTER (WHERE t = mx) AS max_day
FROM (SELECT *, max(t) OVER (PARTITION BY station) AS mx FROM d) GROUP BY station
"""

READINGS_IN_REGION_SQL = """
SELECT p.* FROM precipitation_readings p
WHERE p.station IN (SELECT station FROM region_members WHERE lower(trim(region)) = 'östra dalbygden')
"""

REGION_READINGS_WITH_NAMES_SQL = """
SELECT p.station, p.obs_date, p.obs_time, p.precip_mm, m.station_name
FROM precipitation_readings p JOIN region_members m
  ON p.station = m.station AND lower(trim(m.region)) = 'östra dalbygden'
"""

REGIONAL_MONTHLY_PRECIPITATION_SQL = """
WITH m AS (
  SELECT station, year(obs_date) AS y, month(obs_date) AS mo, sum(CAST(precip_mm AS DECIMAL(28,12))) AS t
  FROM precipitation_readings
  WHERE precip_mm IS NOT NULL AND obs_date >= DATE '1993-01-01' AND obs_date < DATE '2017-01-01'
    AND station IN (SELECT station FROM region_members WHERE lower(trim(region)) = 'östra dalbygden')
  GROUP BY 1, 2, 3)
SELECT CAST(y AS INT) AS year, CAST(mo AS INT) AS month, CAST(sum(t) AS DOUBLE) / count(*) AS mean_total
FROM m GROUP BY 1, 2
"""

ALL_REGIONS_MONTHLY_PRECIPITATION_SQL = """
WITH r AS (SELECT DISTINCT lower(trim(region)) AS region_key, station FROM region_members),
m AS (
  SELECT station, year(obs_date) AS y, month(obs_date) AS mo, sum(CAST(precip_mm AS DECIMAL(28,12))) AS t
  FROM precipitation_readings
  WHERE precip_mm IS NOT NULL AND obs_date >= DATE '1993-01-01' AND obs_date < DATE '2017-01-01'
  GROUP BY 1, 2, 3)
SELECT region_key, CAST(y AS INT) AS year, CAST(mo AS INT) AS month,
       CAST(sum(t) AS DOUBLE) / count(*) AS mean_total, count(*) AS n_stations
FROM m JOIN r USING (station) GROUP BY 1, 2, 3
"""

STATION_HEAT_RAIN_SCREEN_SQL = """
WITH t AS (SELECT station, max(air_temp) AS max_temp FROM temperature_readings GROUP BY 1),
d AS (SELECT station, obs_date, sum(CAST(precip_mm AS DECIMAL(28,12))) AS s
      FROM precipitation_readings WHERE precip_mm IS NOT NULL GROUP BY 1, 2),
p AS (SELECT station, max(s) AS mp FROM d GROUP BY 1)
SELECT t.station, t.max_temp, CAST(p.mp AS DOUBLE) AS max_daily_precip
FROM t JOIN p USING (station)
WHERE t.max_temp BETWEEN 25.0 AND 30.0 AND p.mp BETWEEN 100.0 AND 200.0
"""

LONGEST_DRY_SPELL_SQL = """
WITH d AS (SELECT station, obs_date FROM precipitation_readings WHERE precip_mm IS NOT NULL
           GROUP BY 1, 2 HAVING sum(CAST(precip_mm AS DECIMAL(28,12))) <= 0),
g AS (SELECT station, obs_date,
             obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INT) AS anchor FROM d),
r AS (SELECT station, min(obs_date) AS s, count(*) AS n FROM g GROUP BY station, anchor),
k AS (SELECT *, row_number() OVER (PARTITION BY station, year(s) ORDER BY n DESC, s) AS rn FROM r)
SELECT station, CAST(year(s) AS INT) AS year, CAST(n AS INT) AS max_dry_days, s AS spell_start FROM k WHERE rn = 1
"""

MONTHLY_PRECIPITATION_RUNNING_TOTAL_SQL = """
WITH m AS (
  SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
         sum(CAST(precip_mm AS DECIMAL(28,12))) AS t
  FROM precipitation_readings WHERE precip_mm IS NOT NULL GROUP BY 1, 2, 3)
SELECT station, year, month, CAST(t AS DOUBLE) AS month_total,
       CAST(sum(t) OVER (PARTITION BY station, year ORDER BY month) AS DOUBLE) AS ytd_total
FROM m
"""

EXTREME_PRECIPITATION_DAYS_SQL = """
WITH d AS (SELECT station, obs_date, sum(CAST(precip_mm AS DECIMAL(28,12))) AS t
           FROM precipitation_readings WHERE precip_mm IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY station ORDER BY t DESC) AS INT) AS station_rank FROM d),
s AS (SELECT DISTINCT station, trim(station_name) AS station_name FROM weather_stations)
SELECT r.station, r.obs_date, CAST(r.t AS DOUBLE) AS total_mm, r.station_rank, s.station_name
FROM r LEFT JOIN s USING (station) WHERE r.t >= 50
"""


def daily_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation per station and day."""
    return daily_totals(tables.precipitation(spark, data_dir))


def monthly_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation per station and month."""
    return monthly_totals(tables.precipitation(spark, data_dir))


def max_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's wettest day over its whole record."""
    return aggregates.max_daily_total(tables.precipitation(spark, data_dir))


def readings_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation readings of the default region's stations (semi join)."""
    return in_region(tables.precipitation(spark, data_dir), tables.region_members(spark, data_dir))


def region_readings_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation readings joined to the default region's listings (inner join)."""
    readings = tables.precipitation(spark, data_dir).select("station", "obs_date", "obs_time", "precip_mm")
    return with_station_names(readings, tables.region_members(spark, data_dir))


def regional_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional mean of monthly station totals 1993-2016, written as text, newest first."""
    result = regional_monthly_mean(tables.precipitation(spark, data_dir), tables.region_members(spark, data_dir))
    return save_and_reload(
        result,
        storage.run_folder(spark, "regional_monthly_precipitation"),
        [F.desc("year"), F.desc("month")],
        padded={"month": 2},
    )


def all_regions_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional monthly means for every listed region."""
    return all_regions_monthly_mean(tables.precipitation(spark, data_dir), tables.region_members(spark, data_dir))


def station_heat_rain_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations inside both the heat and the rain band, written as text in any order."""
    result = heat_rain_screen(tables.temperature(spark, data_dir), tables.precipitation(spark, data_dir))
    return save_and_reload(result, storage.run_folder(spark, "station_heat_rain_screen"))


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest dry run per station and year."""
    return longest_dry_spells(tables.precipitation(spark, data_dir))


def monthly_precipitation_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and year-to-date precipitation per station."""
    return running_monthly_totals(tables.precipitation(spark, data_dir))


def extreme_precipitation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station days with at least 50 mm and their rank among the station's wettest days."""
    return extreme_days(tables.precipitation(spark, data_dir), tables.stations(spark, data_dir))
