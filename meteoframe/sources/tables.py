"""Declared schemas of the station tables and a loader that never infers types.

Readings are the fact tables (they grow with the data volume); stations, region lists, the station
change log and forecast targets are dimensions. Reading with a declared schema keeps types stable
across files and lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEMPERATURE_READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("air_temp", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PRECIPITATION_READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PRECIPITATION_JOURNAL = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("keyed_at", T.TimestampNTZType()),
    ]
)

WEATHER_STATIONS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("active_from", T.DateType()),
        T.StructField("active_to", T.DateType()),
    ]
)

REGION_MEMBERS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("station_name", T.StringType()),
    ]
)

STATION_CHANGES = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
    ]
)

READING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FORECAST_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("target_time", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "temperature_readings": TEMPERATURE_READINGS,
    "precipitation_readings": PRECIPITATION_READINGS,
    "precipitation_journal": PRECIPITATION_JOURNAL,
    "weather_stations": WEATHER_STATIONS,
    "region_members": REGION_MEMBERS,
    "station_changes": STATION_CHANGES,
    "reading_lines": READING_LINES,
    "forecast_targets": FORECAST_TARGETS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "temperature_readings")


def precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "precipitation_readings")


def precipitation_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "precipitation_journal")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "weather_stations")


def region_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "region_members")


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "station_changes")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "reading_lines")


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "forecast_targets")
