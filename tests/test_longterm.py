"""Long-term statistics, the learned forecast and the neighbour check against plain versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, data_dir, duck

from meteoframe.plans import learned, longterm, neighbour_check
from meteoframe.sources import tables

READINGS = "station string, obs_date date, obs_time string, air_temp double"
JOBS = [
    (longterm, "station_homogeneity_breaks"), (longterm, "precipitation_return_levels"), (longterm, "precipitation_normals"),
    (longterm, "national_temperature_anomaly"), (neighbour_check, "neighbour_reading_check"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", JOBS)
def test_matches_duckdb(spark, scale, module, name):
    want = duck(data_dir(scale)).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert_same_rows(getattr(module, name)(spark, data_dir(scale)).collect(), want, rel=1e-7)


def yearly_readings(spark, stations: dict[str, list[float]]):
    """Made-up records with one reading a year from 1980 on."""
    rows = [(name, dt.date(1980 + i, 5, 1), "06:00:00", v) for name, values in stations.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, READINGS)


def test_breaks_of_planted_records(spark):
    records = {"jump": [1.0] * 7 + [3.0] * 5, "flat": [0.1] * 12, "tie": [0.0] * 3 + [1.0] * 4 + [0.0] * 3, "short": [1.0, 5.0] * 4}
    found = {r.station: r for r in longterm.homogeneity_breaks(yearly_readings(spark, records)).collect()}
    assert found.keys() == {"jump", "flat", "tie"}
    assert (found["jump"].break_year, found["jump"].n_years) == (1987, 12) and found["jump"]["shift"] == pytest.approx(2.0)
    assert found["jump"].t_max == pytest.approx(11.0)
    assert found["flat"][2:] == (None, None, None)
    assert found["tie"].break_year == 1983


def test_levels_never_fall(spark):
    by_years = longterm.precipitation_return_levels(spark, data_dir("sf0.01")).groupBy("station").agg(F.array_sort(F.collect_list(F.struct("return_years", "level_mm"))).alias("l"))
    levels = [[x.level_mm for x in row.l] for row in by_years.collect()]
    assert levels and all(len(x) == 3 and x == sorted(x) for x in levels)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seasonal_curves_match_a_plain_solver(spark, scale):
    days = duck(data_dir(scale)).execute(
        "SELECT station, obs_date, avg(air_temp) AS t FROM temperature_readings WHERE air_temp IS NOT NULL GROUP BY 1, 2"
    ).df()
    want = []
    for station, own in days.groupby("station"):
        if own.obs_date.dt.month.nunique() == 12:
            terms, year = (longterm._waves(d) for d in (own.obs_date.dt.dayofyear, np.arange(1, 366)))
            c = np.linalg.lstsq(terms, own.t, rcond=None)[0]
            want.append((station, *c.tolist(), math.sqrt(((own.t - terms @ c) ** 2).mean()), len(own), int((year @ c).argmax()) + 1, int((year @ c).argmin()) + 1))
    assert_same_rows(longterm.station_seasonal_curve(spark, data_dir(scale)).collect(), want, rel=1e-6)


def test_learned_forecast_beats_monthly_means_and_is_kept(spark, tmp_path):
    folder = data_dir("sf0.01")
    rows = learned.learned_temperature_forecast(spark, folder, str(tmp_path)).collect()
    usable = """FROM temperature_readings r WHERE air_temp IS NOT NULL AND obs_time IS NOT NULL
                AND station IN (SELECT station FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""
    want = duck(folder).execute(f"""
        WITH b AS (SELECT month(obs_date) AS month, avg(air_temp) AS mean {usable} AND obs_date < DATE '1998-09-21' GROUP BY 1)
        SELECT month, count(*), sqrt(avg(pow(air_temp - mean, 2))) FROM
          (SELECT month(obs_date) AS month, air_temp {usable} AND obs_date >= DATE '1998-09-21') LEFT JOIN b USING (month) GROUP BY 1""").fetchall()
    assert_same_rows([r[:3] for r in rows], want)
    squares = lambda name: sum(r.n_readings * r[name] ** 2 for r in rows)
    assert squares("rmse_model") <= 0.9**2 * squares("rmse_baseline")

    # The second run uses the saved model, even if the readings before the forecast day are others by now.
    readings, stations = tables.temperature(spark, folder), tables.stations(spark, folder)
    changed = readings.withColumn("air_temp", F.when(F.col("obs_date") < "1998-09-21", -F.col("air_temp")).otherwise(F.col("air_temp")))
    again = learned.forecast_errors(changed, stations, str(tmp_path)).collect()
    assert {(r.month, round(r.rmse_model, 9)) for r in again} == {(r.month, round(r.rmse_model, 9)) for r in rows}


def test_faulty_reading_is_suspect_and_its_neighbours_are_not(spark):
    # Made-up stations about 55 km apart and one far away; the fault lies just after midnight.
    stations = spark.createDataFrame([(s, 60.0 + i / 2, 15.0) for i, s in enumerate("abc")] + [("far", 70.0, 15.0), ("nowhere", None, None)], "station string, latitude double, longitude double")
    at = {"a": (2, "00:10:00", 30.0), "b": (1, "23:20:00", 5.0), "c": (2, "01:10:00", 6.0), "far": (2, "00:10:00", 30.0), "nowhere": (2, "00:10:00", 30.0)}
    rows = [(s, dt.date(2001, 5, day), time, v) for s, (day, time, v) in at.items()]
    found = neighbour_check.compared_with_neighbours(spark.createDataFrame(rows * 2, READINGS), stations).collect()
    assert {(r.station, r.n_stations, r.closest_diff, r.suspect) for r in found} == {("a", 2, 24.0, True), ("b", 1, 25.0, False), ("c", 1, 24.0, False)}


def test_neighbour_check_moves_each_reading_once(spark):
    # Pairs of readings grow with the square of a network's density, so only the station list is joined.
    # Made-up readings on both sides of the border between two periods, and one given twice.
    border = dt.date(1970, 1, 1) + dt.timedelta(seconds=400 * neighbour_check.PERIOD)
    stations = spark.createDataFrame([("a", 60.0, 15.0), ("b", 60.5, 15.0)], "station string, latitude double, longitude double")
    rows = [("a", border - dt.timedelta(days=1), "23:30:00", 1.0), ("b", border, "00:30:00", 3.0), ("b", border, "00:30:00", 3.0)]
    found = neighbour_check.compared_with_neighbours(spark.createDataFrame(rows, READINGS), stations)
    assert {(r.station, r.n_stations, r.closest_diff) for r in found.collect()} == {("a", 1, 2.0), ("b", 1, 2.0)} and found.count() == 2
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join " in line for line in plan.splitlines()) == 1
