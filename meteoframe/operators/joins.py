"""Dimension lookups on station id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_coordinates(readings: DataFrame, stations: DataFrame, strict: bool = False) -> DataFrame:
    """Readings with their station's latitude and longitude (either may be null).

    Listed copies of a station are identical and collapse before the join, so every reading is
    kept once. Lenient mode drops readings of unlisted stations; strict mode fails the job on the
    first such reading. The station list is a dimension: the planner broadcasts it when its size
    estimate is small and shuffles otherwise.
    """
    coords = stations.select("station", "latitude", "longitude").distinct().withColumn("_listed", F.lit(True))
    joined = readings.join(coords, "station", "left")
    if strict:
        message = F.concat(F.lit("reading names an unlisted station: "), F.col("station"))
        kept = joined.where(F.when(F.col("_listed").isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    else:
        kept = joined.where(F.col("_listed").isNotNull())
    return kept.drop("_listed")
