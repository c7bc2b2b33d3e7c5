"""Readers for headerless ``;``-separated files, view registration and opt-in caching.

Reading files: ``station;yyyy-MM-dd;HH:mm:ss;value[;quality]`` for readings,
``station;name;...;latitude;longitude`` for station lists and ``station;name`` for region lists.
Fields are read as text with a declared all-string schema (no inference), trimmed and validated
by the same rules as the raw-line ingestion; ``strict=True`` fails the job on the first bad line,
otherwise bad lines are dropped. Extra trailing fields are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.calendar import clock_seconds, parse_iso_date
from meteoframe.sources import lines

DECIMAL_PATTERN = lines.NUMBER_PATTERN


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )


def _fields(df: DataFrame) -> DataFrame:
    return df.withColumn("_f", lines.trimmed_fields(F.col("line")))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _checked(df: DataFrame, bad: Column, strict: bool, what: str) -> DataFrame:
    if strict:
        message = F.concat(F.lit(f"malformed {what} line: "), F.col("line"))
        return df.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return df.where(~bad)


def read_readings(spark: SparkSession, path: str, value_name: str = "air_temp", strict: bool = True) -> DataFrame:
    """Typed readings ``station, obs_date, obs_time, obs_sec, <value_name>, quality`` from text files."""
    parsed = lines.parse_lines(_text_lines(spark, path))
    checked = _checked(parsed, F.col("reason").isNotNull(), strict, "reading")
    return lines.typed_readings(checked.withColumn("reason", F.lit(None).cast("string")), value_name).drop("file_name", "line_no")


def read_stations(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """``station, name, latitude, longitude`` from fields 1, 2, 4 and 5 of each line."""
    f = _fields(_text_lines(spark, path))
    bad = (F.size("_f") < 5) | (_field(0) == "") | ~_field(3).rlike(DECIMAL_PATTERN) | ~_field(4).rlike(DECIMAL_PATTERN)
    return _checked(f, bad, strict, "station").select(
        _field(0).alias("station"), _field(1).alias("name"), _field(3).cast("double").alias("latitude"), _field(4).cast("double").alias("longitude")
    )


def read_region_stations(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """``station, name`` from the first two fields of each line."""
    f = _fields(_text_lines(spark, path))
    bad = (F.size("_f") < 2) | (_field(0) == "")
    return _checked(f, bad, strict, "region").select(_field(0).alias("station"), _field(1).alias("name"))


def as_readings(df: DataFrame, station: str, date: str, time: str, value: str, value_name: str = "air_temp") -> DataFrame:
    """Name and type raw string columns as readings (invalid dates, times or numbers become null)."""
    return df.select(
        F.col(station).cast("string").alias("station"),
        parse_iso_date(F.col(date).cast("string")).alias("obs_date"),
        F.col(time).cast("string").alias("obs_time"),
        clock_seconds(F.col(time).cast("string")).alias("obs_sec"),
        F.col(value).cast("string").try_cast("double").alias(value_name),
    )


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Make each frame available to ``spark.sql`` under its keyword name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Share one computed input among several actions; released when the block ends."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
