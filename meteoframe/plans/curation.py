"""Tables that last between runs and hold one row per observation: curated temperature readings, and the store of all
observations delivered as raw files. Later rows correct earlier ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.plans.quality import curate
from meteoframe.sources import lasting, lines, storage, tables

CURATED = (
    "station string, obs_date date, obs_time string, air_temp double, quality string, received_at timestamp_ntz, n_versions bigint"
)

#: Observations of such a period share a partition, which a merge rewrites as a whole. For tables of many terabytes that
#: take in small batches, "month" is better; it has to be the same for all batches of a table.
PERIOD = "year"
#: Merges deal observations to tasks in this order, so that each task writes to few partitions.
BY_TIME = ["obs_date", "station", "obs_time"]


def merge_readings(readings: DataFrame, folder: str, batch: str, period: str = PERIOD) -> None:
    """Merges a batch of temperature readings into the curated table at ``folder``.

    A batch that comes again under its name replaces its earlier rows, so nothing is counted twice.
    """
    timed = readings.where("obs_time is not null").withColumn(lasting.BATCH, F.lit(batch))
    lasting.merge_batches(timed, [batch], folder, F.trunc("obs_date", period), curate, BY_TIME)


def curated_table(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table: one row per station and observation time."""
    return lasting.current_rows(spark, folder, CURATED)


def curate_temperature_readings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merges the readings of ``data_dir`` into the curated table at ``table_dir`` and returns the table.

    Each ``data_dir`` is one batch. Running again changes nothing, unless readings were added there; these are merged
    then. Without ``table_dir`` a new table is started.
    """
    folder = table_dir or storage.run_folder(spark, "curated-temperature")
    merge_readings(tables.temperature(spark, data_dir), folder, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])
    return curated_table(spark, folder)


OBSERVATION = ["kind", "station", "obs_date", "obs_time"]
OBSERVATIONS = (
    "kind string, station string, obs_date date, obs_time string, value double, quality string, file_name string, line_no bigint"
)
LOADED = "file_name string"


def last_delivered(observations: DataFrame) -> DataFrame:
    """One row per observation: that of the last file, and within a file that of the last line."""
    last = F.max(F.struct("file_name", "line_no", "value", "quality")).alias("last")
    return observations.groupBy(*OBSERVATION).agg(last).select(*OBSERVATION, "last.value", "last.quality", "last.file_name", "last.line_no")


def load_deliveries(delivered: DataFrame, folder: str, period: str = PERIOD) -> None:
    """Loads the files of ``delivered`` (``file_name``, ``line_no``, ``line``) that the store at ``folder`` doesn't have yet.

    Lines that aren't readings go to ``folder/quarantine``, and the names of files loaded to ``folder/loaded``. A file is
    named there once all its lines are stored, so a stopped run leaves out or doubles nothing when it is run again.
    Deliveries may come in any order; what counts is the order of their names.
    """
    spark = delivered.sparkSession
    loaded = lasting.rows_so_far(spark, f"{folder}/loaded", LOADED)
    kind = F.regexp_extract("file_name", "^incoming/(temperature|precipitation)/", 1)
    new = delivered.where(kind != "").select("file_name").distinct().join(loaded, "file_name", "left_anti").checkpoint()
    names = [row.file_name for row in new.collect()]
    parsed = lines.parse_lines(lines.distinct_lines(delivered.where(F.col("file_name").isin(names))), lines.STRICT_NUMBER_PATTERN)
    lasting.replace_partitions(lines.rejected_lines(parsed).withColumn(lasting.BATCH, F.col("file_name")), f"{folder}/quarantine", lasting.BATCH)
    readings = lines.typed_readings(parsed, "value").drop("obs_sec").withColumns({"kind": kind, lasting.BATCH: F.col("file_name")})
    lasting.merge_batches(readings, names, folder, F.trunc("obs_date", period), last_delivered, BY_TIME)
    new.write.mode("append").parquet(f"{folder}/loaded")


def update_observation_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Loads new raw files into the store at ``store_dir`` and returns all its observations.

    Without ``store_dir`` a new store is started.
    """
    folder = store_dir or storage.run_folder(spark, "observation-store")
    load_deliveries(tables.reading_lines(spark, data_dir), folder)
    return lasting.current_rows(spark, folder, OBSERVATIONS)


UPDATE_OBSERVATION_STORE_SQL = """
WITH c AS (SELECT DISTINCT file_name, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS line
           FROM reading_lines),
f AS (SELECT file_name, line_no, split_part(file_name, '/', 2) AS kind, list_transform(string_split(line, ';'), lambda x: trim(x)) AS f FROM c),
g AS (SELECT *, row_number() OVER (PARTITION BY kind, f[1], f[2], f[3] ORDER BY file_name DESC, line_no DESC) AS rn FROM f
      WHERE f[1] <> '' AND strftime(try_strptime(f[2], '%Y-%m-%d'), '%Y-%m-%d') = f[2]
        AND regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND regexp_full_match(f[4], '[+-]?[0-9]+(\\.[0-9]+)?'))
SELECT kind, f[1] AS station, CAST(f[2] AS DATE) AS obs_date, f[3] AS obs_time, CAST(f[4] AS DOUBLE) AS value,
       nullif(f[5], '') AS quality, file_name, line_no
FROM g WHERE rn = 1
"""

CURATE_TEMPERATURE_READINGS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time
             ORDER BY received_at DESC, air_temp DESC NULLS LAST,
                      CASE quality WHEN 'G' THEN 2 WHEN 'Y' THEN 1 ELSE 0 END DESC) AS rn,
             count(*) OVER (PARTITION BY station, obs_date, obs_time) AS n_versions
           FROM temperature_readings WHERE obs_time IS NOT NULL)
SELECT station, obs_date, obs_time, air_temp, quality, received_at, n_versions FROM r WHERE rn = 1
"""
