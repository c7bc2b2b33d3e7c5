"""Monthly mean temperatures as they were published, and how late and corrected readings changed them.

On the first day of each month a bulletin states the means of all station months that got readings since the bulletin
before. Bulletins stay as they were published: what arrives later shows in later ones only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import month_of, year_of
from meteoframe.functions.numeric import EXACT_BELOW
from meteoframe.sources import lasting, storage, tables

STATION_MONTH = ["station", "year", "month"]
BULLETINS = "station string, year int, month int, issued_on date, n_readings long, mean_temp double"


def _change(amount: Column) -> Column:
    """Aggregate: by how much the sum over values in use grows as new ones replace old ones; ``amount`` picks a part of each."""
    part = lambda name: F.coalesce(F.sum(F.when(amount(F.col(name)).isNotNull(), amount(F.col(name)))), F.lit(0))
    return part("new") - part("old")


def bulletin_means(readings: DataFrame) -> DataFrame:
    """``station``, ``year``, ``month``, ``issued_on``, ``n_readings`` and ``mean_temp`` of all bulletins up to today.

    Of each observation time a bulletin uses the reading received last, and of several received at once the largest. Each
    reading is looked at once, however many bulletins follow: a bulletin adds what changed since the one before.
    """
    issued = F.add_months(F.trunc("received_at", "month"), 1).alias("issued_on")
    last = F.max(F.struct("received_at", "air_temp")).alias("last")
    observation = ["station", "obs_date", "obs_time"]
    versions = readings.where("obs_time is not null").groupBy(*observation, issued).agg(last).where(F.col("issued_on") <= F.current_date())
    before = Window.partitionBy(*observation).orderBy("issued_on")
    replaced = versions.withColumns({"new": F.col("last.air_temp"), "old": F.lag("last.air_temp").over(before)})
    changes = replaced.groupBy("station", year_of("obs_date").alias("year"), month_of("obs_date").alias("month"), "issued_on").agg(
        _change(lambda v: F.when(v.isNotNull(), 1)).alias("n"),
        # Fill values are too large for exact sums and are kept apart, so that they leave no trace once they are corrected.
        _change(lambda v: F.when(F.abs(v) < EXACT_BELOW, v).cast("decimal(28,12)")).cast("decimal(38,12)").alias("exact"),
        _change(lambda v: F.when(F.abs(v) >= EXACT_BELOW, v)).cast("double").alias("others"),
    )
    so_far = Window.partitionBy(*STATION_MONTH).orderBy("issued_on").rowsBetween(Window.unboundedPreceding, 0)
    n, exact, others = (F.sum(name).over(so_far) for name in ("n", "exact", "others"))
    sums = changes.select(*STATION_MONTH, "issued_on", n.alias("n_readings"), (exact.cast("double") + others).alias("total"))
    return sums.select(*STATION_MONTH, "issued_on", "n_readings", F.when(F.col("n_readings") > 0, F.col("total") / F.col("n_readings")).alias("mean_temp"))


def publish_bulletins(readings: DataFrame, folder: str) -> None:
    """Adds the bulletins after the last published one to the table at ``folder``.

    Only station months with readings received since then are computed.
    """
    published = lasting.rows_so_far(readings.sparkSession, folder, BULLETINS)
    last = published.agg(F.max("issued_on")).first()[0]
    if last is not None:
        month = [F.col("station"), year_of("obs_date").alias("year"), month_of("obs_date").alias("month")]
        touched = readings.where(F.col("received_at") >= F.lit(last).cast("timestamp")).select(*month).distinct()
        keyed = readings.withColumns({"year": year_of("obs_date"), "month": month_of("obs_date")})
        readings = keyed.join(touched, STATION_MONTH, "left_semi")
    due = bulletin_means(readings)
    (due if last is None else due.where(F.col("issued_on") > F.lit(last))).write.mode("append").parquet(folder)


def bulletin_revisions(published: DataFrame) -> DataFrame:
    """The bulletins with ``previous_mean``, what the one before said about the same station month."""
    before = Window.partitionBy(*STATION_MONTH).orderBy("issued_on")
    return published.withColumn("previous_mean", F.lag("mean_temp").over(before))


def monthly_bulletin_revisions(spark: SparkSession, data_dir: str, bulletin_dir: str | None = None) -> DataFrame:
    """Publishes the bulletins now due in the table at ``bulletin_dir`` and returns all with their revisions.

    Without ``bulletin_dir`` a new table is started.
    """
    folder = bulletin_dir or storage.run_folder(spark, "bulletins")
    publish_bulletins(tables.temperature(spark, data_dir), folder)
    return bulletin_revisions(lasting.rows_so_far(spark, folder, BULLETINS))


MONTHLY_BULLETIN_REVISIONS_SQL = """
WITH r AS (SELECT *, year(obs_date) AS year, month(obs_date) AS month,
                  CAST(date_trunc('month', received_at) + INTERVAL 1 MONTH AS DATE) AS issued_on
           FROM temperature_readings WHERE obs_time IS NOT NULL),
b AS (SELECT DISTINCT station, year, month, issued_on FROM r),
u AS (SELECT b.*, r.air_temp FROM b JOIN r ON r.station = b.station AND r.year = b.year AND r.month = b.month AND r.received_at < b.issued_on
      QUALIFY row_number() OVER (PARTITION BY b.station, b.issued_on, r.obs_date, r.obs_time
                                 ORDER BY r.received_at DESC, r.air_temp DESC NULLS LAST) = 1),
m AS (SELECT station, year, month, issued_on, count(air_temp) AS n_readings, avg(air_temp) AS mean_temp FROM u GROUP BY 1, 2, 3, 4)
SELECT station, CAST(year AS INT) AS year, CAST(month AS INT) AS month, issued_on, n_readings, mean_temp,
       lag(mean_temp) OVER (PARTITION BY station, year, month ORDER BY issued_on) AS previous_mean FROM m
"""
