"""Climate jobs against DuckDB over the same tables, plus ordering and law checks."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, data_dir, duck

from meteoframe.plans import climate

CASES = [
    (climate.yearly_max_temperature, climate.YEARLY_MAX_TEMPERATURE_SQL),
    (climate.yearly_min_temperature, climate.YEARLY_MIN_TEMPERATURE_SQL),
    (climate.monthly_warm_reading_counts, climate.MONTHLY_WARM_READING_COUNTS_SQL),
    (climate.monthly_warm_station_counts, climate.MONTHLY_WARM_STATION_COUNTS_SQL),
    (climate.station_monthly_mean_temperature, climate.STATION_MONTHLY_MEAN_TEMPERATURE_SQL),
    (climate.station_months_job, climate.STATION_MONTHS_SQL),
    (climate.readings_with_calendar, climate.READINGS_WITH_CALENDAR_SQL),
    (climate.sql_yearly_max, climate.YEARLY_MAX_TEMPERATURE_SQL),
    (climate.yearly_max_text_roundtrip, climate.YEARLY_MAX_TEMPERATURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = data_dir(scale)
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want)


def test_yearly_orders(spark):
    rows = climate.yearly_min_temperature(spark, data_dir("sf0.01")).collect()
    values = [(r.min_value, r.year) for r in rows]
    assert values == sorted(values, key=lambda v: (-v[0], v[1]))
    assert all(1950 <= r.year <= 2014 for r in rows)


@pytest.mark.parametrize(
    "job,measure,ties",
    [
        (climate.yearly_max_temperature, "max_value", ["year"]),
        (climate.monthly_warm_reading_counts, "n_readings", ["year", "month"]),
        (climate.monthly_warm_station_counts, "n_stations", ["year", "month"]),
        (climate.station_monthly_mean_temperature, "mean_value", ["year", "month", "station"]),
    ],
)
def test_highest_first(spark, job, measure, ties):
    keys = [(-r[measure], *[r[name] for name in ties]) for r in job(spark, data_dir("sf0.001")).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_max_at_least_min(spark):
    folder = data_dir("sf0.01")
    hi = {r.year: r.max_value for r in climate.yearly_max_temperature(spark, folder).collect()}
    lo = {r.year: r.min_value for r in climate.yearly_min_temperature(spark, folder).collect()}
    assert hi.keys() == lo.keys()
    assert all(hi[y] >= lo[y] for y in hi)


def test_text_folder_refuses_overwrite(spark, tmp_path):
    from meteoframe.sources.text import write_text_result

    df = spark.createDataFrame([(1950, 1.5)], "year int, max_value double")
    target = str(tmp_path / "out")
    write_text_result(df, target)
    with pytest.raises(Exception):
        write_text_result(df, target)
    write_text_result(df, target, overwrite=True)
