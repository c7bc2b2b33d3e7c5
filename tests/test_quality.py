"""Ingestion, validation and curation jobs against DuckDB, plus strict-mode and law checks."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, data_dir, duck

from meteoframe.plans import quality as q
from meteoframe.sources import lines

NAMES = [
    "ingest_temperature_lines",
    "ingest_precipitation_lines",
    "malformed_line_quarantine",
    "temperature_reading_validation",
    "dedupe_temperature_readings",
    "conflicting_readings",
    "late_arrival_report",
    "partitioned_reading_archive",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, scale, name):
    folder = data_dir(scale)
    got = getattr(q, name)(spark, folder).collect()
    want = duck(folder).execute(getattr(q, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, want)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_reasons_on_small_lines(spark):
    # Made-up raw lines covering each rejection reason.
    rows = [
        ("incoming/temperature/a.csv", 1, "﻿station;date;time;value"),
        ("incoming/temperature/a.csv", 2, " 1 ; 1998-01-01 ; 06:00:00 ; -1.5 ; G \r"),
        ("incoming/temperature/a.csv", 3, ""),
        ("incoming/temperature/a.csv", 4, "1;1998-01-01"),
        ("incoming/temperature/a.csv", 5, ";1998-01-01;06:00:00;1.0"),
        ("incoming/temperature/a.csv", 6, "1;1998-02-30;06:00:00;1.0"),
        ("incoming/temperature/a.csv", 7, "1;1998-01-01;24:00:00;1.0"),
        ("incoming/temperature/a.csv", 8, "1;1998-01-01;06:00:00;12,5"),
        ("incoming/temperature/a.csv", 8, "1;1998-01-01;06:00:00;12,5"),
        ("incoming/temperature/a.csv", 9, "1;1998-01-01;06:00:00;abc;;extra"),
        ("incoming/temperature/a.csv", 10, "2;1998-01-02;23:59:59;+3;"),
    ]
    good, bad = lines.ingest(_lines(spark, rows), lines.TEMPERATURE_PREFIX, "air_temp")
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {1: "header", 3: "blank", 4: "short", 5: "no_station", 6: "bad_date", 7: "bad_time", 8: "bad_number", 9: "bad_number"}
    typed = sorted(tuple(r) for r in good.select("line_no", "station", "obs_sec", "air_temp", "quality").collect())
    assert typed == [(2, "1", 21600, -1.5, "G"), (10, "2", 86399, 3.0, None)]


def test_strict_mode_fails(spark):
    rows = [("incoming/temperature/a.csv", 1, "1;1998-01-01;06:00:00;abc")]
    good, _ = lines.ingest(_lines(spark, rows), lines.TEMPERATURE_PREFIX, "air_temp", strict=True)
    with pytest.raises(Exception):
        good.collect()


def test_dedupe_is_idempotent(spark):
    out = q.dedupe_temperature_readings(spark, data_dir("odd"))
    assert out.count() == out.distinct().count()
