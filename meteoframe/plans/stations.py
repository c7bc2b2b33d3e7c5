"""Station dimension jobs: cleaned station list, region lists, the catalog table, the change log merged into lasting tables
of current stations and of their history, station attributes as of each reading day, and nearest neighbours.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.text import region_key, trimmed
from meteoframe.operators.asof import latest_before
from meteoframe.operators.joins import with_coordinates
from meteoframe.operators.neighbours import nearest_neighbours
from meteoframe.sources import lasting, storage, tables

STATION_COLUMNS = ["station", "station_name", "latitude", "longitude", "elevation_m", "active_from", "active_to"]


def fail_on_conflicting_copies(stations: DataFrame) -> DataFrame:
    """Distinct station rows; the job raises if two rows share a station but differ."""
    distinct = stations.select(*STATION_COLUMNS).distinct()
    copies = F.count(F.lit(1)).over(Window.partitionBy("station"))
    message = F.concat(F.lit("conflicting rows for station "), F.col("station"))
    checked = distinct.withColumn("_copies", copies)
    return checked.where(F.when(F.col("_copies") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))).drop("_copies")


def clean_stations(stations: DataFrame) -> DataFrame:
    """One row per station, name trimmed, with a coordinate validity flag."""
    checked = fail_on_conflicting_copies(stations)
    valid = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
    )
    return checked.select(
        "station",
        trimmed("station_name").alias("station_name"),
        "latitude",
        "longitude",
        "elevation_m",
        "active_from",
        "active_to",
        valid.alias("has_coordinates"),
    )


def normalized_regions(members: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per normalized region and station, with a listed name and whether the station is known."""
    known = stations.select("station").distinct().withColumn("_known", F.lit(True))
    return (
        members.groupBy(region_key("region").alias("region_key"), "station")
        .agg(F.max("station_name").alias("station_name"))
        .join(known, "station", "left")
        .select("region_key", "station", "station_name", F.col("_known").isNotNull().alias("known_station"))
    )


def rebuild_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Drop the catalog table ``name`` if it exists, write ``df`` as it, and return its contents.

    The table is external, stored in a new folder of this run under the shared root, so dropping
    an earlier version removes only its catalog entry and never deletes files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    folder = storage.run_folder(spark, f"table-{name}")
    df.write.mode("errorifexists").format("parquet").option("path", folder).saveAsTable(name)
    return spark.table(name)


ATTRIBUTES = ["station_name", "latitude", "longitude", "elevation_m"]
CHANGE = ["station", "changed_at", "change_kind", *ATTRIBUTES]
CHANGES = (
    "station string, changed_at timestamp_ntz, change_kind string, "
    "station_name string, latitude double, longitude double, elevation_m double"
)
CURRENT = "station string, station_name string, latitude double, longitude double, elevation_m double, last_changed_at timestamp_ntz"
HISTORY = (
    "station string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "station_name string, latitude double, longitude double, elevation_m double"
)
#: Stations are dealt into so many partitions of their lasting tables.
STATION_PARTS = 8


def current_stations(changes: DataFrame) -> DataFrame:
    """The state of every station after its latest change; a change without a time comes before all others."""
    latest = F.max(F.struct("changed_at", "change_kind", *ATTRIBUTES)).alias("c")
    last = changes.groupBy("station").agg(latest).where("c.change_kind <> 'delete'")
    return last.select("station", *[f"c.{name}" for name in ATTRIBUTES], F.col("c.changed_at").alias("last_changed_at"))


def station_versions(changes: DataFrame) -> DataFrame:
    """One row per version of a station, valid from its change until before the station's next one."""
    following = F.lead("changed_at").over(Window.partitionBy("station").orderBy("changed_at"))
    timed = changes.dropDuplicates(["station", "changed_at"]).withColumn("valid_to", following)
    return timed.where("change_kind <> 'delete'").select("station", F.col("changed_at").alias("valid_from"), "valid_to", *ATTRIBUTES)


def merge_changes(changes: DataFrame, folder: str, resolve: Callable[[DataFrame], DataFrame], listed: DataFrame | None = None) -> None:
    """Adds the changes that the lasting table at ``folder`` doesn't know yet, and rebuilds it from all changes by ``resolve``.

    Changes may come in any order and repeat. ``listed`` are stations as they were before any change; they count for
    stations that the table hasn't seen before.
    """
    known = lasting.rows_so_far(changes.sparkSession, f"{folder}/received", CHANGES).select(*CHANGE)
    new = changes.select(*CHANGE).subtract(known)
    if listed is not None:
        before = listed.select("station", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit("listed").alias("change_kind"), *ATTRIBUTES)
        new = new.union(before.distinct().join(known.where("changed_at is null"), "station", "left_anti"))
    batch = new.withColumn(lasting.BATCH, F.lit(uuid.uuid4().hex))
    lasting.merge_batches(batch, None, folder, F.expr(f"pmod(xxhash64(station), {STATION_PARTS})"), resolve)


def attributes_as_of(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per distinct (station, obs_date): status and attributes of the latest change before the
    midnight after that day."""
    probes = readings.select("station", "obs_date").distinct().withColumn(
        "as_of", F.to_timestamp_ntz(F.date_format(F.date_add("obs_date", 1), "yyyy-MM-dd"))
    )
    events = changes.select(
        "station",
        F.col("changed_at").alias("as_of"),
        F.struct("change_kind", "station_name", "latitude", "longitude").alias("state"),
    )
    found = latest_before(probes, events, key="station", time_col="as_of", value_col="state")
    status = F.when(F.col("state").isNull(), "no_record").when(F.col("state.change_kind") == "delete", "deleted").otherwise("ok")
    ok = status == "ok"
    return found.select(
        "station",
        "obs_date",
        status.alias("status"),
        F.when(ok, F.col("state.station_name")).alias("station_name"),
        F.when(ok, F.col("state.latitude")).alias("latitude"),
        F.when(ok, F.col("state.longitude")).alias("longitude"),
    )


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean station list written as a table and read back."""
    cleaned = clean_stations(tables.stations(spark, data_dir))
    folder = storage.run_folder(spark, "ingest_stations")
    cleaned.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def ingest_region_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized region station lists."""
    return normalized_regions(tables.region_members(spark, data_dir), tables.stations(spark, data_dir))


def rebuild_station_table(spark: SparkSession, data_dir: str, name: str = "weather_stations_clean") -> DataFrame:
    """Drop and recreate the catalog table of cleaned stations; rerunning gives the same rows."""
    cleaned = clean_stations(tables.stations(spark, data_dir)).drop("has_coordinates")
    return rebuild_table(spark, cleaned, name)


def apply_station_changes(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merges the station list and the change log into the table of current stations at ``table_dir``.

    Changes of earlier runs stay in force; deleted stations leave the table. Without ``table_dir`` a new table is started.
    """
    folder = table_dir or storage.run_folder(spark, "current-stations")
    merge_changes(tables.station_changes(spark, data_dir), folder, current_stations, tables.stations(spark, data_dir))
    return lasting.current_rows(spark, folder, CURRENT)


def station_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merges the change log into the history of stations at ``table_dir``: every version with its period of validity.

    A change that arrives late splits the version it falls into. Without ``table_dir`` a new history is started.
    """
    folder = table_dir or storage.run_folder(spark, "station-history")
    merge_changes(tables.station_changes(spark, data_dir), folder, station_versions)
    return lasting.current_rows(spark, folder, HISTORY)


def station_attributes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station attributes valid at the end of every reading day."""
    return attributes_as_of(tables.temperature(spark, data_dir), tables.station_changes(spark, data_dir))


def readings_with_coordinates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Temperature readings with their station's coordinates (lenient: unlisted stations dropped)."""
    readings = tables.temperature(spark, data_dir).select("station", "obs_date", "obs_time", "air_temp")
    return with_coordinates(readings, tables.stations(spark, data_dir), strict=strict)


def nearest_station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest other stations of every station with coordinates."""
    return nearest_neighbours(tables.stations(spark, data_dir), k=3)


INGEST_STATIONS_SQL = """
SELECT DISTINCT station, trim(station_name) AS station_name, latitude, longitude, elevation_m, active_from, active_to,
       coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS has_coordinates
FROM weather_stations
"""

REBUILD_STATION_TABLE_SQL = """
SELECT DISTINCT station, trim(station_name) AS station_name, latitude, longitude, elevation_m, active_from, active_to
FROM weather_stations
"""

INGEST_REGION_MEMBERS_SQL = """
SELECT lower(trim(region)) AS region_key, station, max(station_name) AS station_name,
       station IN (SELECT station FROM weather_stations) AS known_station
FROM region_members GROUP BY 1, 2
"""

APPLY_STATION_CHANGES_SQL = """
WITH b AS (SELECT DISTINCT station, station_name, latitude, longitude, elevation_m FROM weather_stations),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY changed_at DESC) AS rn FROM station_changes) WHERE rn = 1)
SELECT coalesce(c.station, b.station) AS station,
       CASE WHEN c.station IS NULL THEN b.station_name ELSE c.station_name END AS station_name,
       CASE WHEN c.station IS NULL THEN b.latitude ELSE c.latitude END AS latitude,
       CASE WHEN c.station IS NULL THEN b.longitude ELSE c.longitude END AS longitude,
       CASE WHEN c.station IS NULL THEN b.elevation_m ELSE c.elevation_m END AS elevation_m,
       c.changed_at AS last_changed_at
FROM b FULL OUTER JOIN c ON b.station = c.station
WHERE c.station IS NULL OR c.change_kind <> 'delete'
"""

STATION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM station_changes),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY station ORDER BY changed_at) AS valid_to FROM c)
SELECT station, changed_at AS valid_from, valid_to, station_name, latitude, longitude, elevation_m FROM v WHERE change_kind <> 'delete'
"""

STATION_ATTRIBUTES_AS_OF_SQL = """
WITH p AS (SELECT DISTINCT station, obs_date FROM temperature_readings),
m AS (SELECT p.station, p.obs_date, c.change_kind, c.station_name, c.latitude, c.longitude,
             row_number() OVER (PARTITION BY p.station, p.obs_date ORDER BY c.changed_at DESC) AS rn
      FROM p LEFT JOIN station_changes c ON c.station = p.station AND c.changed_at < CAST(p.obs_date + 1 AS TIMESTAMP))
SELECT station, obs_date,
       CASE WHEN change_kind IS NULL THEN 'no_record' WHEN change_kind = 'delete' THEN 'deleted' ELSE 'ok' END AS status,
       CASE WHEN change_kind IN ('insert', 'update') THEN station_name END AS station_name,
       CASE WHEN change_kind IN ('insert', 'update') THEN latitude END AS latitude,
       CASE WHEN change_kind IN ('insert', 'update') THEN longitude END AS longitude
FROM m WHERE rn = 1
"""

READINGS_WITH_COORDINATES_SQL = """
SELECT r.station, r.obs_date, r.obs_time, r.air_temp, s.latitude, s.longitude
FROM temperature_readings r JOIN (SELECT DISTINCT station, latitude, longitude FROM weather_stations) s USING (station)
"""

NEAREST_STATION_NEIGHBOURS_SQL = """
WITH s AS (SELECT DISTINCT station, latitude AS la, longitude AS lo FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.station, b.station AS neighbour,
        2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(b.la - a.la) / 2), 2)
          + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))) AS km
      FROM s a JOIN s b ON a.station <> b.station),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY station ORDER BY km, neighbour) AS INT) AS rank FROM d)
SELECT station, rank, neighbour, km FROM r WHERE rank <= 3
"""
