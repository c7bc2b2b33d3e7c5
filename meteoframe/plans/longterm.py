"""What decades of readings say about a station: breaks in its record, the course of its year, normals and rare extremes.

Readings are first reduced to daily, monthly or yearly values, which the calendar bounds for each station.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import month_of, year_of
from meteoframe.functions.numeric import exact_sum
from meteoframe.operators.aggregates import daily_totals
from meteoframe.plans.summaries import NORMAL_YEARS, daily_means, monthly_means, temperature_anomalies
from meteoframe.sources import tables

#: Differences below this come from rounding.
TINY = 1e-9
RETURN_YEARS = (10, 50, 100)
EULER_GAMMA = 0.5772156649
#: First day for which precipitation comes from the hourly readings instead of the paper journals.
READINGS_FROM = "1990-01-01"
CELL_DEGREES = 5


def homogeneity_breaks(readings: DataFrame, min_years: int = 10) -> DataFrame:
    """The most likely break in each station's temperature record by the standard normal homogeneity test.

    A station's yearly value is the mean of its monthly anomalies from its own mean for the calendar month. For every split
    of the years, ``t`` weighs how far the two sides lie from the common mean in standard deviations. Returns ``station``,
    ``n_years``, ``break_year`` (the first year after the split with the largest ``t``, the earliest if several tie),
    ``t_max`` and ``shift`` (mean after the split minus mean before). The last three are null if all years are equal.
    Stations with fewer than ``min_years`` yearly values are left out.
    """
    anomaly = F.col("mean_value") - F.avg("mean_value").over(Window.partitionBy("station", "month"))
    yearly = monthly_means(readings).withColumn("anomaly", anomaly).groupBy("station", "year").agg(F.avg("anomaly").alias("y"))
    station, in_order = Window.partitionBy("station"), Window.partitionBy("station").orderBy("year")
    stats = {
        "n": F.count("y").over(station), "k": F.row_number().over(in_order), "next_year": F.lead("year").over(in_order),
        "mean": F.avg("y").over(station), "sd": F.stddev_samp("y").over(station),
        "spread": F.max("y").over(station) - F.min("y").over(station),
    }
    # The deviations of all years add up to zero, so those after a split follow from those before it.
    deviation = F.sum(F.col("y") - F.col("mean")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    splits = yearly.withColumns(stats).where(F.col("n") >= min_years).withColumn("deviation", deviation)
    weight = 1 / F.col("k") + 1 / (F.col("n") - F.col("k"))
    t = F.pow(F.col("deviation") / F.col("sd"), 2) * weight
    usable = F.col("next_year").isNotNull() & (F.col("spread") > TINY)
    split = F.when(usable, F.struct(F.round(t, 9).alias("rounded"), (-F.col("next_year")).alias("earliest"), t.alias("t"), (-F.col("deviation") * weight).alias("shift")))
    best = splits.groupBy("station").agg(F.count("*").alias("n_years"), F.max(split).alias("best"))
    return best.select("station", "n_years", (-F.col("best.earliest")).alias("break_year"), F.col("best.t").alias("t_max"), "best.shift")


def journal_days(journal: DataFrame) -> DataFrame:
    """``station``, ``obs_date``, ``precip_mm``: each day's entry that was keyed in last, also if it has no amount."""
    last = F.max(F.struct("keyed_at", "precip_mm")).alias("last")
    return journal.groupBy("station", "obs_date").agg(last).select("station", "obs_date", "last.precip_mm")


def return_levels(journal: DataFrame, readings: DataFrame, return_years: tuple[int, ...] = RETURN_YEARS, min_years: int = 10) -> DataFrame:
    """Daily precipitation that a station exceeds on average once in so many years.

    A Gumbel distribution is fitted by moments to the largest daily total of each year. Days before 1990 come from the
    journals, later ones from the readings. Stations with fewer than ``min_years`` years are left out.
    """
    early = journal_days(journal.where(F.col("obs_date") < READINGS_FROM)).where("precip_mm is not null")
    late = daily_totals(readings.where(F.col("obs_date") >= READINGS_FROM), "precip_mm").select("station", "obs_date", F.col("total").alias("precip_mm"))
    maxima = early.union(late).groupBy("station", year_of("obs_date").alias("year")).agg(F.max("precip_mm").alias("most"))
    fit = maxima.groupBy("station").agg(F.count("*").alias("n_years"), F.avg("most").alias("mean"), F.stddev_samp("most").alias("sd"))
    scale = F.col("sd") * (math.sqrt(6) / math.pi)
    variates = F.explode(F.array(*[F.struct(F.lit(y).alias("return_years"), F.lit(-math.log(-math.log(1 - 1 / y))).alias("variate")) for y in return_years]))
    levels = fit.where(F.col("n_years") >= min_years).select("*", variates.alias("r"))
    return levels.select("station", "r.return_years", (F.col("mean") + scale * (F.col("r.variate") - EULER_GAMMA)).alias("level_mm"), "n_years")


def monthly_precipitation_normals(journal: DataFrame, years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Mean monthly precipitation per station and calendar month over ``years``, from months without a missing day."""
    days = journal_days(journal.where(year_of("obs_date").between(*years)))
    complete = F.count("precip_mm") == F.max(F.day(F.last_day("obs_date")))
    months = days.groupBy("station", year_of("obs_date").alias("year"), month_of("obs_date").alias("month")).agg(
        exact_sum(F.col("precip_mm")).alias("total"), complete.alias("complete")
    )
    return months.where("complete").groupBy("station", "month").agg(F.avg("total").alias("normal_mm"), F.count("*").alias("n_years"))


def _waves(day):
    """The terms of the seasonal curve for days of the year."""
    x = 2 * np.pi * np.asarray(day) / 365.25
    return np.stack([np.ones_like(x), np.cos(x), np.sin(x), np.cos(2 * x), np.sin(2 * x)], axis=-1)


def solve_curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least-squares curves from each station's sums of products."""
    year = _waves(np.arange(1, 366))
    for rows in batches:
        found = []
        for row in rows.itertuples(index=False):
            products = np.array(row.products).reshape(6, 6)
            among, with_value = products[:5, :5], products[:5, 5]
            c = np.linalg.solve(among, with_value)
            squares = products[5, 5] - 2 * c @ with_value + c @ among @ c
            curve = np.round(year @ c, 9)
            found.append((row.station, *c, math.sqrt(max(squares, 0) / row.n_days), row.n_days, int(curve.argmax()) + 1, int(curve.argmin()) + 1))
        yield pd.DataFrame(found, columns=["station", "c0", "c1", "s1", "c2", "s2", "rmse", "n_days", "warmest_day", "coldest_day"])


def seasonal_curves(readings: DataFrame) -> DataFrame:
    """Each station's typical course of temperature: c0 + c1 cos x + s1 sin x + c2 cos 2x + s2 sin 2x, x being the season.

    The curve has the least squared difference from all daily means. Spark sums the products of its terms, so one small row
    for each station is left to solve. Stations that lack a calendar month are left out. ``rmse`` is the root of the mean
    squared difference, ``warmest_day`` and ``coldest_day`` are days of the year from 1 to 365.
    """
    x = F.dayofyear("obs_date") * (2 * math.pi / 365.25)
    terms = [F.lit(1.0), F.cos(x), F.sin(x), F.cos(2 * x), F.sin(2 * x), F.col("mean_value")]
    days = daily_means(readings).select("station", month_of("obs_date").alias("month"), *[term.alias(f"t{i}") for i, term in enumerate(terms)])
    products = [F.sum(F.col(f"t{min(i, j)}") * F.col(f"t{max(i, j)}")) for i in range(6) for j in range(6)]
    sums = days.groupBy("station").agg(F.array(*products).alias("products"), F.count("*").alias("n_days"), F.count_distinct("month").alias("months"))
    return sums.where("months = 12").select("station", "products", "n_days").mapInPandas(
        solve_curves,
        "station string, c0 double, c1 double, s1 double, c2 double, s2 double, rmse double, n_days long, warmest_day int, coldest_day int",
    )


def national_anomalies(readings: DataFrame, stations: DataFrame, years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Temperature anomaly of the whole country per month, in which every area counts by its size.

    Station anomalies from the normals of ``years`` are averaged in cells of five by five degrees first. The cells are
    averaged by the cosine of their latitude, to which their area is proportional.
    """
    cell = [(F.floor(F.col(name) / CELL_DEGREES) * CELL_DEGREES).alias(f"cell_{name}") for name in ("latitude", "longitude")]
    places = stations.where("latitude is not null and longitude is not null").select("station", *cell).distinct()
    cells = temperature_anomalies(readings, years).join(places, "station").groupBy("year", "month", "cell_latitude", "cell_longitude").agg(
        F.avg("anomaly").alias("anomaly"), F.count("*").alias("n_stations")
    )
    weight = F.cos(F.radians(F.col("cell_latitude") + CELL_DEGREES / 2))
    return cells.groupBy("year", "month").agg(
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"), F.count("*").alias("n_cells"), F.sum("n_stations").alias("n_stations")
    )


def station_homogeneity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely break in each station's temperature record."""
    found = homogeneity_breaks(tables.temperature(spark, data_dir))
    return found.select("station", "n_years", "break_year", "t_max", "shift")


def precipitation_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation exceeded once in 10, 50 and 100 years."""
    return return_levels(tables.precipitation_journal(spark, data_dir), tables.precipitation(spark, data_dir))


def precipitation_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly precipitation normals for 1961 to 1990."""
    return monthly_precipitation_normals(tables.precipitation_journal(spark, data_dir))


def station_seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's typical course of temperature over the year."""
    return seasonal_curves(tables.temperature(spark, data_dir))


def national_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature anomaly of the whole country."""
    return national_anomalies(tables.temperature(spark, data_dir), tables.stations(spark, data_dir))


STATION_HOMOGENEITY_BREAKS_SQL = """
WITH m AS (SELECT station, year(obs_date) AS year, month(obs_date) AS month, avg(CAST(air_temp AS DECIMAL(28,12))) AS v
           FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2, 3),
a AS (SELECT station, year, v - avg(v) OVER (PARTITION BY station, month) AS anomaly FROM m),
y AS (SELECT station, year, avg(anomaly) AS y FROM a GROUP BY 1, 2),
z AS (SELECT *, (y - avg(y) OVER s) / nullif(stddev_samp(y) OVER s, 0) AS z, count(*) OVER s AS n FROM y WINDOW s AS (PARTITION BY station)),
t AS (SELECT b.station, b.year, b.n, count(*) FILTER (WHERE o.year < b.year) AS k,
             avg(o.z) FILTER (WHERE o.year < b.year) AS before, avg(o.z) FILTER (WHERE o.year >= b.year) AS after,
             avg(o.y) FILTER (WHERE o.year >= b.year) - avg(o.y) FILTER (WHERE o.year < b.year) AS shift
      FROM z b JOIN z o USING (station) WHERE b.n >= 10 GROUP BY 1, 2, 3),
r AS (SELECT *, k * before * before + (n - k) * after * after AS t_max FROM t WHERE k > 0)
SELECT station, n AS n_years, CAST(year AS INT) AS break_year, t_max, shift
FROM r QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(t_max, 9) DESC, year) = 1
"""

PRECIPITATION_RETURN_LEVELS_SQL = """
WITH j AS (SELECT DISTINCT * FROM precipitation_journal WHERE obs_date < DATE '1990-01-01'
           QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY keyed_at DESC) = 1),
d AS (SELECT station, obs_date, precip_mm AS mm FROM j
      UNION ALL SELECT station, obs_date, CAST(sum(CAST(precip_mm AS DECIMAL(28,12))) AS DOUBLE)
      FROM precipitation_readings WHERE obs_date >= DATE '1990-01-01' GROUP BY 1, 2),
y AS (SELECT station, max(mm) AS most FROM d WHERE mm IS NOT NULL GROUP BY station, year(obs_date)),
f AS (SELECT station, count(*) AS n_years, avg(most) AS m, stddev_samp(most) * sqrt(6) / pi() AS b FROM y GROUP BY 1 HAVING count(*) >= 10)
SELECT station, CAST(years AS INT) AS return_years, m - 0.5772156649 * b - b * ln(-ln(1 - 1.0 / years)) AS level_mm, n_years
FROM f, (VALUES (10), (50), (100)) AS r(years)
"""

PRECIPITATION_NORMALS_SQL = """
WITH j AS (SELECT DISTINCT * FROM precipitation_journal WHERE year(obs_date) BETWEEN 1961 AND 1990
           QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY keyed_at DESC) = 1),
m AS (SELECT station, month(obs_date) AS month, CAST(sum(CAST(precip_mm AS DECIMAL(28,12))) AS DOUBLE) AS total
      FROM j GROUP BY station, year(obs_date), month(obs_date) HAVING count(precip_mm) = max(day(last_day(obs_date))))
SELECT station, CAST(month AS INT) AS month, avg(total) AS normal_mm, count(*) AS n_years FROM m GROUP BY 1, 2
"""

NATIONAL_TEMPERATURE_ANOMALY_SQL = """
WITH m AS (SELECT station, year(obs_date) AS year, month(obs_date) AS month, avg(CAST(air_temp AS DECIMAL(28,12))) AS v
           FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2, 3),
a AS (SELECT *, v - avg(v) FILTER (WHERE year BETWEEN 1961 AND 1990) OVER (PARTITION BY station, month) AS anomaly FROM m),
s AS (SELECT DISTINCT station, 5 * floor(latitude / 5) AS south, 5 * floor(longitude / 5) AS west FROM weather_stations
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT year, month, south, west, avg(anomaly) AS anomaly, count(*) AS n FROM a JOIN s USING (station) WHERE anomaly IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, sum(anomaly * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly,
       count(*) AS n_cells, CAST(sum(n) AS BIGINT) AS n_stations
FROM c GROUP BY 1, 2
"""
