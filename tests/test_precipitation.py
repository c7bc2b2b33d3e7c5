"""Precipitation and region jobs against DuckDB over the same tables."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, data_dir, duck

from meteoframe.plans import precipitation as p

CASES = [
    (p.daily_precipitation_totals, p.DAILY_PRECIPITATION_TOTALS_SQL),
    (p.monthly_precipitation_totals, p.MONTHLY_PRECIPITATION_TOTALS_SQL),
    (p.max_daily_precipitation, p.MAX_DAILY_PRECIPITATION_SQL),
    (p.readings_in_region, p.READINGS_IN_REGION_SQL),
    (p.region_readings_with_names, p.REGION_READINGS_WITH_NAMES_SQL),
    (p.regional_monthly_precipitation, p.REGIONAL_MONTHLY_PRECIPITATION_SQL),
    (p.all_regions_monthly_precipitation, p.ALL_REGIONS_MONTHLY_PRECIPITATION_SQL),
    (p.station_heat_rain_screen, p.STATION_HEAT_RAIN_SCREEN_SQL),
    (p.longest_dry_spell, p.LONGEST_DRY_SPELL_SQL),
    (p.monthly_precipitation_running_total, p.MONTHLY_PRECIPITATION_RUNNING_TOTAL_SQL),
    (p.extreme_precipitation_days, p.EXTREME_PRECIPITATION_DAYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder).collect(), duck(folder).execute(sql).fetchall())


def test_region_semantics_on_small_rows(spark):
    from pyspark.sql import functions as F

    # Small hand-made rows: station 2 is listed twice, station 4 never reports.
    readings = spark.createDataFrame(
        [
            ("1", "1992-12-31", 150.0),
            ("1", "1993-01-01", 10.0),
            ("2", "1993-01-01", 60.0),
            ("2", "1993-01-01", 40.0),
            ("2", "1993-01-02", 20.0),
            ("3", "1993-01-01", 200.0),
            ("1", "2016-12-31", 0.0),
            ("2", "2017-01-01", 5.0),
        ],
        "station string, obs_date string, precip_mm double",
    ).withColumn("obs_date", F.to_date("obs_date"))
    members = spark.createDataFrame(
        [("R ", "1", "a"), ("r", "2", "b"), ("R", "2", "b"), ("R", "4", None)], "region string, station string, station_name string"
    )
    rows = [tuple(r) for r in p.regional_monthly_mean(readings, members, region="R").collect()]
    assert rows == [(2016, 12, 0.0), (1993, 1, 65.0)]
    assert p.with_station_names(readings, members, region="R").count() == 3 + 2 * 4


def test_dry_spell_crosses_year_end(spark):
    from pyspark.sql import functions as F

    readings = spark.createDataFrame(
        [("1", d, v) for d, v in [("2000-12-30", 0.0), ("2000-12-31", -0.1), ("2001-01-01", 0.0), ("2001-01-03", 0.0), ("2001-01-04", 0.2)]],
        "station string, obs_date string, precip_mm double",
    ).withColumn("obs_date", F.to_date("obs_date"))
    rows = sorted(tuple(r) for r in p.longest_dry_spells(readings).collect())
    assert [(r[1], r[2], str(r[3])) for r in rows] == [(2000, 3, "2000-12-30"), (2001, 1, "2001-01-03")]
