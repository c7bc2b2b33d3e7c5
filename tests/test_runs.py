"""Runs of consecutive days and reporting gaps on small hand-made day lists."""

from __future__ import annotations

import datetime as dt

from meteoframe.operators.runs import date_gaps, day_runs


def _days(spark, rows):
    return spark.createDataFrame([(s, dt.date.fromisoformat(d), v) for s, d, v in rows], "station string, obs_date date, v double")


def test_runs_split_on_missing_days_and_stations(spark):
    rows = [
        ("a", "2000-02-27", 1.0), ("a", "2000-02-28", 5.0), ("a", "2000-02-29", 2.0), ("a", "2000-03-01", 3.0),
        ("a", "2000-03-03", 9.0),
        ("b", "2000-02-28", 4.0),
    ]
    got = sorted((r.station, str(r.start_date), str(r.end_date), r.n_days, r.peak_value) for r in day_runs(_days(spark, rows), value_col="v").collect())
    assert got == [
        ("a", "2000-02-27", "2000-03-01", 4, 5.0),
        ("a", "2000-03-03", "2000-03-03", 1, 9.0),
        ("b", "2000-02-28", "2000-02-28", 1, 4.0),
    ]


def test_gaps_of_exactly_the_minimum_count(spark):
    rows = [("a", "2000-01-01", 0.0), ("a", "2000-02-01", 0.0), ("a", "2000-03-02", 0.0), ("b", "2000-01-01", 0.0)]
    got = sorted((r.station, str(r.gap_start), str(r.gap_end), r.gap_days) for r in date_gaps(_days(spark, rows), min_days=30).collect())
    # 2000-01-01 -> 2000-02-01 leaves 30 silent days; 2000-02-01 -> 2000-03-02 leaves 29.
    assert got == [("a", "2000-01-02", "2000-01-31", 30)]
