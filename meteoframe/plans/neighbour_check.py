"""Readings that contradict simultaneous readings at nearby stations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.calendar import clock_seconds, date_seconds_micros
from meteoframe.functions.geo import EARTH_RADIUS_KM, chord_for_km, squared_chords, unit_vectors
from meteoframe.sources import tables

READING = ["station", "obs_date", "obs_time", "air_temp"]
HOUR = 3600
#: Readings of so many seconds are compared in one task, with those of an hour before and after.
PERIOD = 30 * 86400
#: Readings, following one another in time, whose neighbours are looked up at once.
READINGS_AT_ONCE = 128
STATIONS_AT_ONCE = 256


def near_each_other(latitude: np.ndarray, longitude: np.ndarray, radius_km: float) -> np.ndarray:
    """For all pairs of different stations whether they are within ``radius_km``."""
    places, reach = unit_vectors(latitude, longitude), chord_for_km(radius_km) ** 2
    near = np.zeros((len(places), len(places)), dtype=bool)
    for at in range(0, len(places), STATIONS_AT_ONCE):
        near[at : at + STATIONS_AT_ONCE] = squared_chords(places[at : at + STATIONS_AT_ONCE], places) <= reach
    np.fill_diagonal(near, False)
    return near


def closest_neighbours(radius_km: float, period: int, readings: pa.Table) -> pa.Table:
    """For each reading of one period the number of stations with a neighbour, and the smallest difference from one."""
    names = readings["station"].combine_chunks().dictionary_encode().indices.to_numpy()
    times = readings["obs_time"].combine_chunks().dictionary_encode().indices.to_numpy()
    seconds, values = readings["second"].to_numpy(), readings["air_temp"].to_numpy()
    order = np.lexsort((values, times, names, seconds))
    names, times, seconds, values = names[order], times[order], seconds[order], values[order]
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (names[1:] == names[:-1]) & (times[1:] == times[:-1]) & (seconds[1:] == seconds[:-1]) & (values[1:] == values[:-1])
    wanted = ~again & (seconds // PERIOD == period)

    _, first = np.unique(names, return_index=True)
    latitude, longitude = (readings[name].to_numpy()[order][first] for name in ("latitude", "longitude"))
    near = near_each_other(latitude, longitude, radius_km)
    band_height = np.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9)
    bands = np.floor(latitude / band_height)[names]
    found = np.zeros(len(order), dtype=np.int64), np.full(len(order), np.inf)
    for band in np.unique(bands):
        # Stations beyond the next band are too far north or south.
        others = np.flatnonzero((np.abs(bands - band) <= 1) & ~again)
        here = np.flatnonzero((bands == band) & wanted)
        starts = np.searchsorted(seconds[others], seconds[here] - HOUR)
        ends = np.searchsorted(seconds[others], seconds[here] + HOUR, side="right")
        for at in range(0, len(here), READINGS_AT_ONCE):
            rows = here[at : at + READINGS_AT_ONCE]
            columns = others[starts[at] : ends[at + len(rows) - 1]]
            columns = columns[np.argsort(names[columns], kind="stable")]
            stations, blocks = np.unique(names[columns], return_index=True)
            apart = np.abs(values[rows, None] - values[columns])
            apart[np.abs(seconds[rows, None] - seconds[columns]) > HOUR] = np.inf
            closest = np.minimum.reduceat(apart, blocks, axis=1)
            closest[~near[names[rows, None], stations]] = np.inf
            found[0][rows] = (closest != np.inf).sum(axis=1)
            found[1][rows] = closest.min(axis=1)
    kept = np.flatnonzero(found[0])
    result = readings.select(READING).take(pa.array(order[kept]))
    return result.append_column("n_stations", pa.array(found[0][kept])).append_column("closest", pa.array(found[1][kept]))


def compared_with_neighbours(readings: DataFrame, stations: DataFrame, radius_km: float = 200.0, tolerance: float = 10.0) -> DataFrame:
    """Every reading that has neighbours, with how many stations they are from and how close the closest one comes.

    Neighbours are readings of other stations within ``radius_km`` and one hour. A reading is ``suspect`` if at least two
    stations have one and all differ by more than ``tolerance`` degrees, so one faulty station condemns no other.

    Readings are dealt out by period, each with the readings of an hour around it. So they are moved once, however many
    stations are near each other, and the pairs exist only inside a task, a few at a time.
    """
    places = stations.where("latitude is not null and longitude is not null").select("station", "latitude", "longitude").distinct()
    timed = readings.where("air_temp is not null and obs_time is not null").select(*READING).join(places, "station")
    timed = timed.withColumn("air_temp", F.col("air_temp") + 0.0)  # one zero only, not also a negative one
    timed = timed.withColumn("second", (date_seconds_micros("obs_date", clock_seconds("obs_time")) / 1_000_000).cast("long"))
    periods = F.sequence(F.floor((F.col("second") - HOUR) / PERIOD), F.floor((F.col("second") + HOUR) / PERIOD))
    around = timed.where("second is not null").withColumn("period", F.explode(periods))
    found = around.groupBy("period").applyInArrow(
        lambda key, rows: closest_neighbours(radius_km, key[0].as_py(), rows),
        "station string, obs_date date, obs_time string, air_temp double, n_stations long, closest double",
    )
    found = found.select(*READING, "n_stations", F.round("closest", 2).alias("closest_diff"))
    return found.withColumn("suspect", (F.col("n_stations") >= 2) & (F.col("closest_diff") > tolerance))


def neighbour_reading_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings compared with simultaneous ones at stations within 200 km."""
    return compared_with_neighbours(tables.temperature(spark, data_dir), tables.stations(spark, data_dir))


NEIGHBOUR_READING_CHECK_SQL = """
WITH s AS (SELECT DISTINCT station, radians(latitude) AS la, radians(longitude) AS lo FROM weather_stations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT a.station, b.station AS neighbour FROM s a JOIN s b ON a.station <> b.station
      WHERE 2 * 6367 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) <= 200),
r AS (SELECT DISTINCT station, obs_date, obs_time, air_temp, CAST(obs_date AS TIMESTAMP) + CAST(obs_time AS INTERVAL) AS instant
      FROM temperature_readings WHERE air_temp IS NOT NULL AND obs_time IS NOT NULL),
m AS (SELECT r.station, r.obs_date, r.obs_time, r.air_temp, o.station AS other, abs(r.air_temp - o.air_temp) AS diff
      FROM r JOIN p USING (station) JOIN r o
        ON o.station = p.neighbour AND o.instant BETWEEN r.instant - INTERVAL 1 HOUR AND r.instant + INTERVAL 1 HOUR)
SELECT station, obs_date, obs_time, air_temp, count(DISTINCT other) AS n_stations, round(min(diff), 2) AS closest_diff,
       count(DISTINCT other) >= 2 AND round(min(diff), 2) > 10.0 AS suspect
FROM m GROUP BY 1, 2, 3, 4
"""
