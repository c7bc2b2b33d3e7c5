"""Parsing raw ``station;yyyy-MM-dd;HH:mm:ss;value[;quality]`` lines into typed readings.

Every step is a built-in column expression: the byte-order mark and a trailing carriage return
are stripped, the line is split on ``;`` and each field trimmed, and each line gets the first
reason it cannot be loaded (or none). Good and rejected lines come from the same parsed frame, so
``good + rejected`` always equals the distinct delivered lines. A file delivered twice repeats its
``(file_name, line_no)`` keys; those collapse with a partial aggregate before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.calendar import CLOCK_PATTERN, clock_seconds, parse_iso_date

# A decimal with an optional sign and '.' as the separator.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same, with digits on both sides of the separator.
STRICT_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Rejection reasons, in the order they are tested.
REASONS = ["blank", "header", "short", "no_station", "bad_date", "bad_time", "bad_number"]

TEMPERATURE_PREFIX = "incoming/temperature/"
PRECIPITATION_PREFIX = "incoming/precipitation/"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; redelivered copies are identical and collapse."""
    return lines.select("file_name", "line_no", "line").distinct()


def cleaned_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def trimmed_fields(line: Column) -> Column:
    """The cleaned line split on ``;`` with each field trimmed of spaces."""
    return F.transform(F.split(cleaned_line(line), ";", -1), lambda x: F.trim(x))


def parse_lines(lines: DataFrame, number_pattern: str = NUMBER_PATTERN) -> DataFrame:
    """Add ``f1..f5`` (trimmed fields), ``n_fields`` and ``reason`` (null for a good line)."""
    cleaned = cleaned_line(F.col("line"))
    fields = trimmed_fields(F.col("line"))
    parsed = lines.withColumns({"_clean": cleaned, "_fields": fields}).withColumns(
        {f"f{i}": F.get(F.col("_fields"), i - 1) for i in range(1, 6)} | {"n_fields": F.size("_fields")}
    )
    reason = (
        F.when(F.trim(F.col("_clean")) == "", "blank")
        .when(F.lower(F.col("f1")) == "station", "header")
        .when(F.col("n_fields") < 4, "short")
        .when(F.col("f1") == "", "no_station")
        .when(parse_iso_date(F.col("f2")).isNull(), "bad_date")
        .when(~F.col("f3").rlike(CLOCK_PATTERN), "bad_time")
        .when(~F.col("f4").rlike(number_pattern), "bad_number")
    )
    return parsed.withColumn("reason", reason).drop("_clean", "_fields")


def typed_columns(value_name: str) -> dict[str, Column]:
    """The columns of a reading, from the fields of a good line."""
    return {
        "file_name": F.col("file_name"),
        "line_no": F.col("line_no"),
        "station": F.col("f1").alias("station"),
        "obs_date": parse_iso_date(F.col("f2")).alias("obs_date"),
        "obs_time": F.col("f3").alias("obs_time"),
        "obs_sec": clock_seconds(F.col("f3")).alias("obs_sec"),
        value_name: F.expr("try_cast(f4 as double)").alias(value_name),
        "quality": F.when(F.col("f5") != "", F.col("f5")).alias("quality"),
    }


def typed_readings(parsed: DataFrame, value_name: str) -> DataFrame:
    """Good lines as ``file_name, line_no, station, obs_date, obs_time, obs_sec, <value>, quality``."""
    return parsed.where(F.col("reason").isNull()).select(*typed_columns(value_name).values())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason and the line as stored."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def fail_on_rejects(parsed: DataFrame) -> DataFrame:
    """Raise inside the job on the first rejected line (strict mode)."""
    message = F.concat(F.lit("rejected line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    return parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def parsed_files(lines: DataFrame, prefix: str, strict: bool = False) -> DataFrame:
    """Parsed lines of the files under ``prefix``; in strict mode the first bad one ends the job."""
    parsed = parse_lines(distinct_lines(lines.where(F.col("file_name").startswith(prefix))))
    return fail_on_rejects(parsed) if strict else parsed


def ingest(lines: DataFrame, prefix: str, value_name: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed readings and rejected lines of the files under ``prefix``."""
    parsed = parsed_files(lines, prefix, strict)
    return typed_readings(parsed, value_name), rejected_lines(parsed)
