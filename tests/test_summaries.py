"""Temperature summaries against DuckDB over the same tables."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, data_dir, duck

from meteoframe.plans import summaries as s

NAMES = [
    "station_daily_temperature_summary",
    "station_climate_normals",
    "monthly_temperature_anomaly",
    "station_yearly_extremes",
    "hottest_readings_per_year",
    "warmest_stations_per_year",
    "heat_wave_spells",
    "frost_day_counts",
    "growing_degree_days",
    "station_data_coverage",
    "station_reporting_gaps",
    "seven_day_moving_average",
    "regional_temperature_rollup",
    "station_monthly_mean_pivot",
    "station_monthly_quantiles",
    "temperature_histogram",
    "station_warming_trend",
    "quality_flag_summary",
    "temperature_precipitation_daily",
    "record_high_days",
    "diurnal_temperature_cycle",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, scale, name):
    folder = data_dir(scale)
    job = getattr(s, name)
    sql = getattr(s, name.upper() + "_SQL")
    assert_same_rows(job(spark, folder).collect(), duck(folder).execute(sql).fetchall(), rel=1e-9)


@pytest.mark.parametrize("job", [s.station_yearly_extremes, s.monthly_temperature_anomaly])
def test_readings_are_scanned_once(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
