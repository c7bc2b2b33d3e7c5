"""Data-quality jobs: raw-line ingestion and quarantine, reading validation, curation of
corrections, de-duplication, conflict and late-arrival reports, and the partitioned archive.

Curation keeps one row per (station, obs_date, obs_time) by taking the maximum of an ordering
struct (received_at, air_temp, quality rank). As that maximum is associative and commutative, merging arrival
batches one by one gives the same table as a single merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.calendar import clock_seconds, date_seconds_micros, month_of, ntz_epoch_micros, year_of
from meteoframe.sources import lines as raw_lines
from meteoframe.sources import storage, tables

VALID_RANGE = (-60.0, 45.0)
LATE_AFTER_HOURS = 48.0
QUARANTINE_ISSUES = ("null_value", "out_of_range", "null_time", "unknown_station")


def quality_rank(c: Column) -> Column:
    """'G' before 'Y' before an unflagged reading."""
    return F.when(c == "G", 2).when(c == "Y", 1).otherwise(0)


OBSERVATION = ["station", "obs_date", "obs_time"]


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per station and observation time of rows with ``n_versions``: the latest received version wins.

    At equal ``received_at`` the larger ``air_temp`` wins (null loses), then quality G, Y, null.
    """
    best = F.max(F.struct("received_at", "air_temp", quality_rank(F.col("quality")).alias("q_rank"), "quality")).alias("best")
    return versions.groupBy(*OBSERVATION).agg(best, F.sum("n_versions").alias("n_versions")).select(
        *OBSERVATION, "best.air_temp", "best.quality", "best.received_at", "n_versions"
    )


def curate(readings: DataFrame) -> DataFrame:
    """The readings merged by ``merge_versions``; those without a time are left out."""
    timed = readings.where(F.col("obs_time").isNotNull())
    return merge_versions(timed.select(*OBSERVATION, "air_temp", "quality", "received_at", F.lit(1).cast("long").alias("n_versions")))


def conflicts(readings: DataFrame) -> DataFrame:
    """Observation times carrying two or more distinct temperatures."""
    return (
        readings.where(F.col("obs_time").isNotNull() & F.col("air_temp").isNotNull())
        .groupBy("station", "obs_date", "obs_time")
        .agg(
            F.count_distinct("air_temp").alias("n_values"),
            F.min("air_temp").alias("min_value"),
            F.max("air_temp").alias("max_value"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_values") >= 2)
    )


def late_arrivals(readings: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per station and year: rows, rows received more than ``late_after_hours`` after observation,
    and the largest delay in hours (observation and receipt read on the same zone-free clock)."""
    delay_us = ntz_epoch_micros("received_at") - date_seconds_micros("obs_date", clock_seconds("obs_time"))
    hours = delay_us / F.lit(3.6e9)
    return (
        readings.where(F.col("obs_time").isNotNull())
        .withColumn("delay_h", hours)
        .groupBy("station", year_of("obs_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay_h") > F.lit(late_after_hours), 1)).alias("n_late"),
            F.max("delay_h").alias("max_delay_hours"),
        )
    )


def issue_flags(readings: DataFrame, stations: DataFrame, valid_range=VALID_RANGE) -> DataFrame:
    """Readings with one boolean column per data-quality issue."""
    known = stations.select("station", "active_from", "active_to", F.lit(True).alias("_known")).dropDuplicates(["station"])
    joined = readings.join(known, "station", "left")
    is_known = F.col("_known").isNotNull()
    low, high = valid_range
    flags = {
        "null_value": F.col("air_temp").isNull(),
        "out_of_range": (F.col("air_temp") < low) | (F.col("air_temp") > high),
        "null_time": F.col("obs_time").isNull(),
        "unknown_station": ~is_known,
        "outside_active": is_known
        & ((F.col("obs_date") < F.col("active_from")) | (F.col("active_to").isNotNull() & (F.col("obs_date") > F.col("active_to")))),
        "suspect_quality": F.col("quality") == "Y",
        "null_quality": F.col("quality").isNull(),
    }
    return joined.withColumns({f"is_{k}": F.coalesce(v, F.lit(False)) for k, v in flags.items()}).drop("_known", "active_from", "active_to")


ISSUES = ["null_value", "out_of_range", "null_time", "unknown_station", "outside_active", "suspect_quality", "null_quality"]


def issue_counts(flagged: DataFrame) -> DataFrame:
    """Rows per station and issue; counted per station first, then unpivoted (no per-row explode)."""
    per_station = flagged.groupBy("station").agg(*[F.count(F.when(F.col(f"is_{i}"), 1)).alias(i) for i in ISSUES])
    stacked = per_station.unpivot("station", ISSUES, "issue", "n_rows")
    return stacked.where(F.col("n_rows") > 0)


def quarantine_condition() -> Column:
    cond = F.lit(False)
    for issue in QUARANTINE_ISSUES:
        cond = cond | F.col(f"is_{issue}")
    return cond


def write_clean_and_quarantine(flagged: DataFrame, folder: str) -> None:
    """One pass writes both tables: ``folder/split=clean`` and ``folder/split=quarantine``."""
    columns = [c for c in flagged.columns if not c.startswith("is_")]
    split = F.when(quarantine_condition(), "quarantine").otherwise("clean")
    flagged.select(*columns, split.alias("split")).write.mode("errorifexists").partitionBy("split").parquet(folder)


def archive_by_month(readings: DataFrame, folder: str) -> None:
    """Write readings partitioned by year and month, replacing only the partitions present.

    A range repartition on (year, month, obs_date) gives each task a contiguous slice of the
    calendar, so every partition folder gets few files, and a busy month is split over several
    tasks by its sampled bounds instead of landing in one.
    """
    keyed = readings.withColumns({"year": year_of("obs_date"), "month": month_of("obs_date")})
    (
        keyed.repartitionByRange("year", "month", "obs_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(folder)
    )


def archive_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and date range of every partition in an archive folder."""
    return (
        spark.read.parquet(folder)
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("obs_date").alias("min_date"), F.max("obs_date").alias("max_date"))
    )


def _ingest_job(spark: SparkSession, data_dir: str, prefix: str, value_name: str, name: str, strict: bool) -> DataFrame:
    """Parses the lines once and writes them as ``split=good`` and ``split=rejected`` of one folder."""
    parsed = raw_lines.parsed_files(tables.reading_lines(spark, data_dir), prefix, strict)
    columns = raw_lines.typed_columns(value_name)
    split = F.when(F.col("reason").isNull(), "good").otherwise("rejected").alias("split")
    rejected = F.col("reason").isNotNull()
    folder = storage.run_folder(spark, name)
    typed = [column if key in ("file_name", "line_no") else F.when(~rejected, column).alias(key) for key, column in columns.items()]
    out = parsed.select(*typed, "reason", F.when(rejected, F.col("line")).alias("line"), split)
    out.write.mode("errorifexists").partitionBy("split").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder).where("split = 'good'").select(*columns)


def ingest_temperature_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed temperature readings from raw lines; rejects go to a quarantine table."""
    return _ingest_job(spark, data_dir, raw_lines.TEMPERATURE_PREFIX, "air_temp", "ingest_temperature_lines", strict)


def ingest_precipitation_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed precipitation readings from raw lines; rejects go to a quarantine table."""
    return _ingest_job(spark, data_dir, raw_lines.PRECIPITATION_PREFIX, "precip_mm", "ingest_precipitation_lines", strict)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line of either kind that cannot be loaded, with its first failing reason."""
    parsed = raw_lines.parse_lines(raw_lines.distinct_lines(tables.reading_lines(spark, data_dir)))
    folder = storage.run_folder(spark, "malformed_line_quarantine")
    raw_lines.rejected_lines(parsed).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def temperature_reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue counts per station, after writing clean and quarantined rows as two tables."""
    flagged = issue_flags(tables.temperature(spark, data_dir), tables.stations(spark, data_dir))
    write_clean_and_quarantine(flagged, storage.run_folder(spark, "temperature_reading_validation"))
    return issue_counts(flagged)


def dedupe_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct temperature rows over all six columns."""
    return tables.temperature(spark, data_dir).distinct()


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation times with more than one distinct temperature."""
    return conflicts(tables.temperature(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late receipts per station and year."""
    return late_arrivals(tables.temperature(spark, data_dir))


def partitioned_reading_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings by year and month, then list the partitions read back from the folder."""
    folder = storage.run_folder(spark, "partitioned_reading_archive")
    archive_by_month(tables.temperature(spark, data_dir), folder)
    return archive_partitions(spark, folder)


_LINE_PARTS = """
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM reading_lines {where}),
c AS (SELECT *, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS cl FROM d),
s AS (SELECT *, list_transform(string_split(cl, ';'), lambda x: trim(x)) AS f FROM c),
p AS (SELECT *, len(f) AS n, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5,
        CASE WHEN trim(cl) = '' THEN 'blank'
             WHEN lower(f[1]) = 'station' THEN 'header'
             WHEN len(f) < 4 THEN 'short'
             WHEN f[1] = '' THEN 'no_station'
             WHEN NOT regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR try_strptime(f[2], '%Y-%m-%d') IS NULL
                  OR strftime(try_strptime(f[2], '%Y-%m-%d'), '%Y-%m-%d') <> f[2] THEN 'bad_date'
             WHEN NOT regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
             WHEN NOT regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'bad_number'
        END AS reason
      FROM s)
"""

INGEST_TEMPERATURE_LINES_SQL = _LINE_PARTS.format(where="WHERE starts_with(file_name, 'incoming/temperature/')") + """
SELECT file_name, line_no, f1 AS station, CAST(f2 AS DATE) AS obs_date, f3 AS obs_time,
       CAST(substr(f3, 1, 2) AS INT) * 3600 + CAST(substr(f3, 4, 2) AS INT) * 60 + CAST(substr(f3, 7, 2) AS INT) AS obs_sec,
       CAST(f4 AS DOUBLE) AS air_temp, nullif(f5, '') AS quality
FROM p WHERE reason IS NULL
"""

INGEST_PRECIPITATION_LINES_SQL = _LINE_PARTS.format(where="WHERE starts_with(file_name, 'incoming/precipitation/')") + """
SELECT file_name, line_no, f1 AS station, CAST(f2 AS DATE) AS obs_date, f3 AS obs_time,
       CAST(substr(f3, 1, 2) AS INT) * 3600 + CAST(substr(f3, 4, 2) AS INT) * 60 + CAST(substr(f3, 7, 2) AS INT) AS obs_sec,
       CAST(f4 AS DOUBLE) AS precip_mm, nullif(f5, '') AS quality
FROM p WHERE reason IS NULL
"""

MALFORMED_LINE_QUARANTINE_SQL = _LINE_PARTS.format(where="") + """
SELECT file_name, line_no, reason, line FROM p WHERE reason IS NOT NULL
"""

TEMPERATURE_READING_VALIDATION_SQL = """
WITH s AS (SELECT DISTINCT station, active_from, active_to FROM weather_stations),
j AS (SELECT r.*, s.station AS known, s.active_from, s.active_to FROM temperature_readings r LEFT JOIN s USING (station)),
i AS (
  SELECT station, 'null_value' AS issue FROM j WHERE air_temp IS NULL
  UNION ALL SELECT station, 'out_of_range' FROM j WHERE air_temp < -60 OR air_temp > 45
  UNION ALL SELECT station, 'null_time' FROM j WHERE obs_time IS NULL
  UNION ALL SELECT station, 'unknown_station' FROM j WHERE known IS NULL
  UNION ALL SELECT station, 'outside_active' FROM j WHERE known IS NOT NULL
      AND (obs_date < active_from OR (active_to IS NOT NULL AND obs_date > active_to))
  UNION ALL SELECT station, 'suspect_quality' FROM j WHERE quality = 'Y'
  UNION ALL SELECT station, 'null_quality' FROM j WHERE quality IS NULL)
SELECT station, issue, count(*) AS n_rows FROM i GROUP BY 1, 2
"""

DEDUPE_TEMPERATURE_READINGS_SQL = "SELECT DISTINCT * FROM temperature_readings"

CONFLICTING_READINGS_SQL = """
SELECT station, obs_date, obs_time, count(DISTINCT air_temp) AS n_values, min(air_temp) AS min_value, max(air_temp) AS max_value,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM temperature_readings WHERE obs_time IS NOT NULL AND air_temp IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT air_temp) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT station, obs_date,
             epoch_us(received_at) - epoch_us(CAST(obs_date AS TIMESTAMP) + CAST(obs_time AS INTERVAL)) AS us
           FROM temperature_readings WHERE obs_time IS NOT NULL)
SELECT station, CAST(year(obs_date) AS INT) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE us > CAST(2 AS BIGINT) * 86400 * 1000000) AS n_late, max(us) / 3.6e9 AS max_delay_hours
FROM d GROUP BY 1, 2
"""

PARTITIONED_READING_ARCHIVE_SQL = """
SELECT CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month, count(*) AS n_rows,
       min(obs_date) AS min_date, max(obs_date) AS max_date
FROM temperature_readings GROUP BY 1, 2
"""
