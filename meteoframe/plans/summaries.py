"""Per-station temperature summaries: daily statistics, normals and anomalies, extremes, spells,
coverage, rolling means, percentiles, histograms, trends and regional roll-ups.

Raw readings are always reduced by a partial aggregate to a daily, monthly or yearly table first.
Those tables are bounded per station by the calendar, so windows partitioned by station (runs,
moving averages, gaps) never gather more than a few tens of thousands of rows in one task, even
for a station that delivers a third of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import clock_seconds, days_in_year, month_of, year_of
from meteoframe.functions.numeric import exact_mean, exact_sum
from meteoframe.functions.text import region_key
from meteoframe.operators.aggregates import daily_stats
from meteoframe.operators.filters import in_years
from meteoframe.operators.quantiles import exact_percentiles
from meteoframe.operators.ranking import top_k_with_ties
from meteoframe.operators.runs import date_gaps, day_runs
from meteoframe.sources import tables

NORMAL_YEARS = (1961, 1990)


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per station and day: min, max, mean, range and count of non-null temperatures."""
    return daily_stats(readings, "air_temp").select(
        "station",
        "obs_date",
        "min_value",
        "max_value",
        (F.col("total") / F.col("n_readings")).alias("mean_value"),
        (F.col("max_value") - F.col("min_value")).alias("daily_range"),
        "n_readings",
    )


def daily_means(readings: DataFrame) -> DataFrame:
    return daily_stats(readings, "air_temp").select(
        "station", "obs_date", (F.col("total") / F.col("n_readings")).alias("mean_value")
    )


def monthly_means(readings: DataFrame) -> DataFrame:
    """Mean of non-null temperatures per station, year and month."""
    return (
        readings.where(F.col("air_temp").isNotNull())
        .groupBy("station", year_of("obs_date").alias("year"), month_of("obs_date").alias("month"))
        .agg(exact_mean(F.col("air_temp")).alias("mean_value"))
    )


def climate_normals(readings: DataFrame, years=NORMAL_YEARS) -> DataFrame:
    """Mean of monthly means per station and calendar month over ``years`` (each year weighs one)."""
    return (
        monthly_means(in_years(readings, *years))
        .groupBy("station", "month")
        .agg(F.avg("mean_value").alias("normal_value"), F.count(F.lit(1)).alias("n_years"))
    )


def temperature_anomalies(readings: DataFrame, years=NORMAL_YEARS) -> DataFrame:
    """Every station month's mean minus the station's normal for that calendar month."""
    # The monthly table is bounded by the calendar, so a window over it gives the normals without a second scan.
    in_reference = F.when(F.col("year").between(*years), F.col("mean_value"))
    normal = F.avg(in_reference).over(Window.partitionBy("station", "month"))
    return (
        monthly_means(readings)
        .withColumn("normal_value", normal)
        .where(F.col("normal_value").isNotNull())
        .select("station", "year", "month", "mean_value", (F.col("mean_value") - F.col("normal_value")).alias("anomaly"))
    )


def yearly_extremes(readings: DataFrame) -> DataFrame:
    """Per station and year the highest and lowest value and the first day each occurred."""
    day = F.unix_date("obs_date")
    hi = F.max(F.struct(F.col("highest").alias("v"), (-day).alias("neg_day"))).alias("hi")
    lo = F.min(F.struct(F.col("lowest").alias("v"), day.alias("day"))).alias("lo")
    # A maximum over structs sorts its input, so only daily values reach it.
    return (
        readings.where(F.col("air_temp").isNotNull())
        .groupBy("station", "obs_date")
        .agg(F.max("air_temp").alias("highest"), F.min("air_temp").alias("lowest"))
        .groupBy("station", year_of("obs_date").alias("year"))
        .agg(hi, lo)
        .select(
            "station",
            "year",
            F.col("hi.v").alias("max_value"),
            F.date_from_unix_date(-F.col("hi.neg_day")).alias("max_date"),
            F.col("lo.v").alias("min_value"),
            F.date_from_unix_date(F.col("lo.day")).alias("min_date"),
        )
    )


def hottest_readings(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest distinct readings of every year over all stations, ties kept."""
    ranked = top_k_with_ties(
        readings, year_of("obs_date"), "year", "air_temp", k, ["station", "obs_date", "obs_time", "air_temp"]
    )
    return ranked.select("year", "rank", "station", "obs_date", "obs_time", "air_temp")


def warmest_stations(readings: DataFrame, k: int = 3, min_readings: int = 100) -> DataFrame:
    """Stations with the ``k`` highest annual means per year (dense ranks), among busy station-years."""
    annual = (
        readings.where(F.col("air_temp").isNotNull())
        .groupBy(year_of("obs_date").alias("year"), "station")
        .agg(exact_mean(F.col("air_temp")).alias("mean_value"), F.count(F.lit(1)).alias("n_readings"))
        .where(F.col("n_readings") >= min_readings)
    )
    order = Window.partitionBy("year").orderBy(F.desc("mean_value"))
    return (
        annual.withColumn("rank", F.dense_rank().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("year", "rank", "station", "mean_value", "n_readings")
    )


def heat_waves(readings: DataFrame, threshold: float = 25.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose daily maximum reached ``threshold``."""
    hot = (
        readings.where(F.col("air_temp").isNotNull())
        .groupBy("station", "obs_date")
        .agg(F.max("air_temp").alias("daily_max"))
        .where(F.col("daily_max") >= F.lit(float(threshold)))
    )
    return (
        day_runs(hot, value_col="daily_max")
        .where(F.col("n_days") >= min_days)
        .select("station", "start_date", "end_date", "n_days", "peak_value")
    )


def frost_days(readings: DataFrame) -> DataFrame:
    """Per station and year: frost days (daily minimum below zero), first and last, and days reported."""
    daily = readings.where(F.col("air_temp").isNotNull()).groupBy("station", "obs_date").agg(F.min("air_temp").alias("dmin"))
    frost = F.col("dmin") < 0.0
    return daily.groupBy("station", year_of("obs_date").alias("year")).agg(
        F.count(F.when(frost, 1)).alias("n_frost_days"),
        F.min(F.when(frost, F.col("obs_date"))).alias("first_frost"),
        F.max(F.when(frost, F.col("obs_date"))).alias("last_frost"),
        F.count(F.lit(1)).alias("n_days"),
    )


def degree_days(readings: DataFrame, base: float = 5.0) -> DataFrame:
    """Per station and year the sum of daily means above ``base``, and the days with a mean."""
    daily = daily_means(readings)
    excess = F.greatest(F.col("mean_value") - F.lit(float(base)), F.lit(0.0))
    return daily.groupBy("station", year_of("obs_date").alias("year")).agg(
        F.sum(excess).alias("gdd"), F.count(F.lit(1)).alias("n_days")
    )


def data_coverage(readings: DataFrame) -> DataFrame:
    """Per station and year: reporting days, their share of the year and the readings behind them."""
    daily = readings.where(F.col("air_temp").isNotNull()).groupBy("station", "obs_date").agg(F.count(F.lit(1)).alias("n"))
    return (
        daily.groupBy("station", year_of("obs_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n").alias("n_readings"))
        .select("station", "year", "n_days", (F.col("n_days") / days_in_year("year")).alias("share"), "n_readings")
    )


def reporting_gaps(readings: DataFrame, min_days: int = 30) -> DataFrame:
    """Silent stretches of at least ``min_days`` between two reporting days of a station."""
    days = readings.where(F.col("air_temp").isNotNull()).select("station", "obs_date").distinct()
    return date_gaps(days, min_days=min_days)


def moving_average(readings: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the daily means over the ``days`` calendar days ending on each reported day."""
    daily = daily_means(readings).withColumn("day_no", F.unix_date("obs_date"))
    frame = Window.partitionBy("station").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select(
        "station",
        "obs_date",
        F.avg("mean_value").over(frame).alias("avg_7d"),
        F.count(F.lit(1)).over(frame).cast("int").alias("n_days"),
    )


def regional_rollup(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Mean temperature per region, year and month with roll-up subtotals and a grand total.

    Readings are reduced to station-month sums before the join to the region lists, so a station
    listed in several regions multiplies only its monthly partials, never its raw rows.
    """
    membership = members.select(region_key("region").alias("region_key"), "station").distinct()
    partial = (
        readings.where(F.col("air_temp").isNotNull())
        .groupBy("station", year_of("obs_date").alias("year"), month_of("obs_date").alias("month"))
        .agg(exact_sum(F.col("air_temp")).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    joined = partial.join(membership, "station", "inner")
    return (
        joined.rollup("region_key", "year", "month")
        .agg(exact_sum(F.col("total")).alias("total"), F.sum("n").alias("n_readings"))
        .select("region_key", "year", "month", (F.col("total") / F.col("n_readings")).alias("mean_value"), "n_readings")
    )


def monthly_mean_pivot(readings: DataFrame) -> DataFrame:
    """One row per station and year with the twelve monthly means as columns ``m01..m12``."""
    wide = monthly_means(readings).groupBy("station", "year").pivot("month", list(range(1, 13))).agg(F.first("mean_value"))
    months = [F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)]
    filled = sum(F.when(F.col(str(m)).isNotNull(), 1).otherwise(0) for m in range(1, 13))
    return wide.select("station", "year", *months, filled.cast("int").alias("n_months"))


def monthly_quantiles(readings: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles per station and calendar month over all years."""
    keyed = readings.select("station", month_of("obs_date").alias("month"), "air_temp")
    return exact_percentiles(keyed, ["station", "month"], "air_temp", {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def temperature_bins(readings: DataFrame) -> DataFrame:
    """Readings per decade and one-degree bin, and each bin's share of its decade."""
    binned = (
        readings.where(F.col("air_temp").isNotNull())
        .groupBy(
            (F.floor(F.year("obs_date") / 10) * 10).cast("int").alias("decade"),
            F.floor("air_temp").cast("int").alias("bin_low"),
        )
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    decade = Window.partitionBy("decade")
    return binned.withColumn("share", F.col("n_readings") / F.sum("n_readings").over(decade))


def warming_trend(readings: DataFrame, min_years: int = 10) -> DataFrame:
    """Least-squares slope (per decade) of annual means on year, and the fit at year 2000."""
    annual = (
        readings.where(F.col("air_temp").isNotNull())
        .groupBy("station", year_of("obs_date").alias("year"))
        .agg(exact_mean(F.col("air_temp")).alias("y"))
        .withColumn("x", (F.col("year") - 2000).cast("double"))
    )
    fit = annual.groupBy("station").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return fit.where(F.col("n_years") >= min_years).select(
        "station",
        (F.col("slope") * 10).alias("slope_per_decade"),
        F.col("intercept").alias("intercept_2000"),
        "n_years",
        "first_year",
        "last_year",
    )


def quality_flags(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Counts by quality flag and of null measurements per kind, station and year."""
    both = temperature.select(
        F.lit("temperature").alias("kind"), "station", "obs_date", "quality", F.col("air_temp").alias("value")
    ).unionByName(
        precipitation.select(F.lit("precipitation").alias("kind"), "station", "obs_date", "quality", F.col("precip_mm").alias("value"))
    )
    return both.groupBy("kind", "station", year_of("obs_date").alias("year")).agg(
        F.count(F.when(F.col("quality") == "G", 1)).alias("n_good"),
        F.count(F.when(F.col("quality") == "Y", 1)).alias("n_suspect"),
        F.count(F.when(F.col("quality").isNull(), 1)).alias("n_unflagged"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_value"),
    )


def temperature_with_precipitation(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Daily mean temperature beside daily total precipitation; days with only one side kept."""
    t = daily_means(temperature).withColumnRenamed("mean_value", "mean_temp")
    p = (
        precipitation.where(F.col("precip_mm").isNotNull())
        .groupBy("station", "obs_date")
        .agg(exact_sum(F.col("precip_mm")).alias("total_precip"))
    )
    return t.join(p, ["station", "obs_date"], "full_outer").select("station", "obs_date", "mean_temp", "total_precip")


def record_highs(readings: DataFrame) -> DataFrame:
    """Days on which a station's daily maximum beat every earlier day of that station.

    The running maximum runs over the station's daily table (bounded by the calendar), excluding
    the current day; a station's first reported day sets the first record.
    """
    daily = readings.where(F.col("air_temp").isNotNull()).groupBy("station", "obs_date").agg(F.max("air_temp").alias("daily_max"))
    earlier = Window.partitionBy("station").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = daily.withColumn("previous_record", F.max("daily_max").over(earlier))
    return with_prev.where(F.col("previous_record").isNull() | (F.col("daily_max") > F.col("previous_record"))).select(
        "station", "obs_date", "daily_max", "previous_record"
    )


def diurnal_cycle(readings: DataFrame) -> DataFrame:
    """Mean temperature per station and hour of day (0-23) over the whole record."""
    hour = (clock_seconds("obs_time") / 3600).cast("int")
    return (
        readings.where(F.col("air_temp").isNotNull())
        .withColumn("hour", hour)
        .where(F.col("hour").isNotNull())
        .groupBy("station", "hour")
        .agg(exact_mean(F.col("air_temp")).alias("mean_value"), F.count(F.lit(1)).alias("n_readings"))
    )


def record_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that set a new all-time daily maximum for their station."""
    return record_highs(tables.temperature(spark, data_dir))


def diurnal_temperature_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature by station and hour of day."""
    return diurnal_cycle(tables.temperature(spark, data_dir))


def station_daily_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature statistics per station."""
    return daily_summary(tables.temperature(spark, data_dir))


def station_climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """1961-1990 monthly normals per station."""
    return climate_normals(tables.temperature(spark, data_dir))


def monthly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means against the station's 1961-1990 normals."""
    return temperature_anomalies(tables.temperature(spark, data_dir))


def station_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature per station and year with their first days."""
    return yearly_extremes(tables.temperature(spark, data_dir))


def hottest_readings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest readings of each year, ties kept."""
    return hottest_readings(tables.temperature(spark, data_dir))


def warmest_stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three warmest stations per year among those with 100 readings or more."""
    return warmest_stations(tables.temperature(spark, data_dir))


def heat_wave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more days with a daily maximum of 25 degrees or more."""
    return heat_waves(tables.temperature(spark, data_dir))


def frost_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost days per station and year."""
    return frost_days(tables.temperature(spark, data_dir))


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growing degree days above 5 degrees per station and year."""
    return degree_days(tables.temperature(spark, data_dir))


def station_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting days and their share of each year per station."""
    return data_coverage(tables.temperature(spark, data_dir))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent periods of 30 days or more between reports."""
    return reporting_gaps(tables.temperature(spark, data_dir))


def seven_day_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day mean of daily means per station."""
    return moving_average(tables.temperature(spark, data_dir))


def regional_temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional temperature means with yearly, regional and overall subtotals."""
    return regional_rollup(tables.temperature(spark, data_dir), tables.region_members(spark, data_dir))


def station_monthly_mean_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means as twelve columns per station and year."""
    return monthly_mean_pivot(tables.temperature(spark, data_dir))


def station_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles per station and calendar month."""
    return monthly_quantiles(tables.temperature(spark, data_dir))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-degree temperature histogram per decade."""
    return temperature_bins(tables.temperature(spark, data_dir))


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear warming trend per station with ten or more years."""
    return warming_trend(tables.temperature(spark, data_dir))


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-flag counts per kind, station and year."""
    return quality_flags(tables.temperature(spark, data_dir), tables.precipitation(spark, data_dir))


def temperature_precipitation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature next to daily precipitation per station."""
    return temperature_with_precipitation(tables.temperature(spark, data_dir), tables.precipitation(spark, data_dir))


# Reference SQL over the raw tables, one statement per job (DuckDB dialect).
_TEMP_MEAN = "CAST(sum(CAST(air_temp AS DECIMAL(28,12))) AS DOUBLE) / count(air_temp)"

STATION_DAILY_TEMPERATURE_SUMMARY_SQL = f"""
SELECT station, obs_date, min(air_temp) AS min_value, max(air_temp) AS max_value, {_TEMP_MEAN} AS mean_value,
       max(air_temp) - min(air_temp) AS daily_range, count(air_temp) AS n_readings
FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2
"""

_MONTHLY_MEANS = f"""
SELECT station, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, {_TEMP_MEAN} AS mean_value
FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2, 3
"""

STATION_CLIMATE_NORMALS_SQL = f"""
SELECT station, month, avg(mean_value) AS normal_value, count(*) AS n_years
FROM ({_MONTHLY_MEANS}) WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2
"""

MONTHLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH m AS ({_MONTHLY_MEANS}),
n AS (SELECT station, month, avg(mean_value) AS normal_value FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2)
SELECT m.station, m.year, m.month, m.mean_value, m.mean_value - n.normal_value AS anomaly
FROM m JOIN n USING (station, month)
"""

STATION_YEARLY_EXTREMES_SQL = """
WITH r AS (SELECT station, CAST(year(obs_date) AS INT) AS year, obs_date, air_temp FROM temperature_readings
           WHERE air_temp IS NOT NULL),
e AS (SELECT station, year, max(air_temp) AS mx, min(air_temp) AS mn FROM r GROUP BY 1, 2)
SELECT e.station, e.year, e.mx AS max_value, min(r.obs_date) FILTER (WHERE r.air_temp = e.mx) AS max_date,
       e.mn AS min_value, min(r.obs_date) FILTER (WHERE r.air_temp = e.mn) AS min_date
FROM e JOIN r USING (station, year) GROUP BY e.station, e.year, e.mx, e.mn
"""

HOTTEST_READINGS_PER_YEAR_SQL = """
WITH d AS (SELECT DISTINCT CAST(year(obs_date) AS INT) AS year, station, obs_date, obs_time, air_temp
           FROM temperature_readings WHERE air_temp IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY air_temp DESC) AS INT) AS rank FROM d)
SELECT year, rank, station, obs_date, obs_time, air_temp FROM r WHERE rank <= 10
"""

WARMEST_STATIONS_PER_YEAR_SQL = f"""
WITH a AS (SELECT CAST(year(obs_date) AS INT) AS year, station, {_TEMP_MEAN} AS mean_value, count(*) AS n_readings
           FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 100),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY mean_value DESC) AS INT) AS rank FROM a)
SELECT year, rank, station, mean_value, n_readings FROM r WHERE rank <= 3
"""

HEAT_WAVE_SPELLS_SQL = """
WITH h AS (SELECT station, obs_date, max(air_temp) AS m FROM temperature_readings WHERE air_temp IS NOT NULL
           GROUP BY 1, 2 HAVING max(air_temp) >= 25.0),
g AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INT) AS anchor FROM h)
SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INT) AS n_days, max(m) AS peak_value
FROM g GROUP BY station, anchor HAVING count(*) >= 3
"""

FROST_DAY_COUNTS_SQL = """
WITH d AS (SELECT station, obs_date, min(air_temp) AS m FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2)
SELECT station, CAST(year(obs_date) AS INT) AS year, count(*) FILTER (WHERE m < 0) AS n_frost_days,
       min(obs_date) FILTER (WHERE m < 0) AS first_frost, max(obs_date) FILTER (WHERE m < 0) AS last_frost,
       count(*) AS n_days
FROM d GROUP BY 1, 2
"""

GROWING_DEGREE_DAYS_SQL = f"""
WITH d AS (SELECT station, obs_date, {_TEMP_MEAN} AS m FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2)
SELECT station, CAST(year(obs_date) AS INT) AS year, sum(greatest(m - 5.0, 0.0)) AS gdd, count(*) AS n_days
FROM d GROUP BY 1, 2
"""

STATION_DATA_COVERAGE_SQL = """
WITH d AS (SELECT station, obs_date, count(*) AS n FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2)
SELECT station, CAST(year(obs_date) AS INT) AS year, count(*) AS n_days,
       count(*) / CAST(make_date(CAST(year(obs_date) AS INT) + 1, 1, 1) - make_date(CAST(year(obs_date) AS INT), 1, 1) AS DOUBLE) AS share,
       sum(n) AS n_readings
FROM d GROUP BY 1, 2
"""

STATION_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station, obs_date FROM temperature_readings WHERE air_temp IS NOT NULL),
n AS (SELECT station, obs_date, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS nxt FROM d)
SELECT station, obs_date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - obs_date - 1 AS INT) AS gap_days
FROM n WHERE nxt - obs_date - 1 >= 30
"""

SEVEN_DAY_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT station, obs_date, {_TEMP_MEAN} AS m FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2)
SELECT a.station, a.obs_date, avg(b.m) AS avg_7d, CAST(count(*) AS INT) AS n_days
FROM d a JOIN d b ON a.station = b.station AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
GROUP BY a.station, a.obs_date
"""

REGIONAL_TEMPERATURE_ROLLUP_SQL = """
WITH r AS (SELECT DISTINCT lower(trim(region)) AS region_key, station FROM region_members),
j AS (SELECT r.region_key, CAST(year(t.obs_date) AS INT) AS year, CAST(month(t.obs_date) AS INT) AS month, t.air_temp
      FROM temperature_readings t JOIN r USING (station) WHERE t.air_temp IS NOT NULL)
SELECT region_key, year, month, CAST(sum(CAST(air_temp AS DECIMAL(28,12))) AS DOUBLE) / count(*) AS mean_value,
       count(*) AS n_readings
FROM j GROUP BY ROLLUP (region_key, year, month)
"""

STATION_MONTHLY_MEAN_PIVOT_SQL = f"""
WITH m AS ({_MONTHLY_MEANS})
SELECT station, year,
  {", ".join(f"max(mean_value) FILTER (WHERE month = {i}) AS m{i:02d}" for i in range(1, 13))},
  CAST(count(*) AS INT) AS n_months
FROM m GROUP BY 1, 2
"""

STATION_MONTHLY_QUANTILES_SQL = """
SELECT station, CAST(month(obs_date) AS INT) AS month,
       quantile_cont(air_temp, 0.1) AS p10, quantile_cont(air_temp, 0.5) AS p50, quantile_cont(air_temp, 0.9) AS p90,
       count(air_temp) AS n_readings
FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2
"""

TEMPERATURE_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(floor(year(obs_date) / 10) * 10 AS INT) AS decade, CAST(floor(air_temp) AS INT) AS bin_low, count(*) AS n_readings
           FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2)
SELECT decade, bin_low, n_readings, n_readings / CAST(sum(n_readings) OVER (PARTITION BY decade) AS DOUBLE) AS share FROM b
"""

STATION_WARMING_TREND_SQL = f"""
WITH a AS (SELECT station, CAST(year(obs_date) AS INT) AS year, {_TEMP_MEAN} AS y
           FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2)
SELECT station, 10 * regr_slope(y, year - 2000) AS slope_per_decade, regr_intercept(y, year - 2000) AS intercept_2000,
       count(*) AS n_years, min(year) AS first_year, max(year) AS last_year
FROM a GROUP BY station HAVING count(*) >= 10
"""

QUALITY_FLAG_SUMMARY_SQL = """
WITH u AS (SELECT 'temperature' AS kind, station, obs_date, quality, air_temp AS v FROM temperature_readings
           UNION ALL SELECT 'precipitation', station, obs_date, quality, precip_mm FROM precipitation_readings)
SELECT kind, station, CAST(year(obs_date) AS INT) AS year,
       count(*) FILTER (WHERE quality = 'G') AS n_good, count(*) FILTER (WHERE quality = 'Y') AS n_suspect,
       count(*) FILTER (WHERE quality IS NULL) AS n_unflagged, count(*) FILTER (WHERE v IS NULL) AS n_null_value
FROM u GROUP BY 1, 2, 3
"""

TEMPERATURE_PRECIPITATION_DAILY_SQL = f"""
WITH t AS (SELECT station, obs_date, {_TEMP_MEAN} AS mean_temp FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2),
p AS (SELECT station, obs_date, CAST(sum(CAST(precip_mm AS DECIMAL(28,12))) AS DOUBLE) AS total_precip
      FROM precipitation_readings WHERE precip_mm IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(t.station, p.station) AS station, coalesce(t.obs_date, p.obs_date) AS obs_date, t.mean_temp, p.total_precip
FROM t FULL OUTER JOIN p ON t.station = p.station AND t.obs_date = p.obs_date
"""

RECORD_HIGH_DAYS_SQL = """
WITH d AS (SELECT station, obs_date, max(air_temp) AS daily_max FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, max(daily_max) OVER (PARTITION BY station ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record FROM d)
SELECT station, obs_date, daily_max, previous_record FROM p WHERE previous_record IS NULL OR daily_max > previous_record
"""

DIURNAL_TEMPERATURE_CYCLE_SQL = f"""
SELECT station, CAST(substr(obs_time, 1, 2) AS INT) AS hour, {_TEMP_MEAN} AS mean_value, count(*) AS n_readings
FROM temperature_readings
WHERE air_temp IS NOT NULL AND regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY 1, 2
"""
