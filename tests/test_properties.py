"""Laws that hold for any input: monotone counts, cut-off days, partition independence, gap rules."""

from __future__ import annotations

import datetime as dt

import pytest
from table_checks import data_dir
from meteoframe.plans import climate, precipitation, summaries
from meteoframe.sources import tables


def test_station_counts_never_exceed_reading_counts(spark):
    readings = tables.temperature(spark, data_dir("odd"))
    n_read = {(r.year, r.month): r.n_readings for r in climate.warm_reading_counts(readings).collect()}
    n_sta = {(r.year, r.month): r.n_stations for r in climate.warm_station_counts(readings).collect()}
    assert n_read.keys() == n_sta.keys()
    assert all(n_sta[k] <= n_read[k] for k in n_read)


@pytest.mark.parametrize("job", [precipitation.regional_monthly_mean, summaries.monthly_quantiles, summaries.hottest_readings])
def test_repartitioning_changes_nothing(spark, job):
    folder = data_dir("odd")
    if job is precipitation.regional_monthly_mean:
        run = lambda r: job(r, tables.region_members(spark, folder))
        readings = tables.precipitation(spark, folder)
    else:
        run = job
        readings = tables.temperature(spark, folder)
    one = sorted(map(tuple, run(readings.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, run(readings.repartition(13, "obs_time")).collect()), key=str)
    assert one == many


@pytest.mark.parametrize(
    "job",
    ["late_arrival_report", "station_attributes_as_of", "ingest_temperature_lines", "yearly_max_text_roundtrip", "station_data_coverage"],
)
def test_session_time_zone_changes_nothing(spark, job):
    from meteoframe.plans import quality, stations

    fn = {
        "late_arrival_report": quality.late_arrival_report,
        "station_attributes_as_of": stations.station_attributes_as_of,
        "ingest_temperature_lines": quality.ingest_temperature_lines,
        "yearly_max_text_roundtrip": climate.yearly_max_text_roundtrip,
        "station_data_coverage": summaries.station_data_coverage,
    }[job]
    folder = data_dir("odd")
    utc = sorted(map(tuple, fn(spark, folder).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        local = sorted(map(tuple, fn(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local
