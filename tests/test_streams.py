"""Streams of made-up readings: the result doesn't depend on how they are cut, also with readings dated in the future."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from meteoframe.sources import tables
from meteoframe.streaming import pipelines


def batches(rows: list, size: int) -> list[list]:
    return [rows[at : at + size] for at in range(0, len(rows), size)]


@pytest.mark.parametrize("size", [3, 20])
def test_future_dated_reading_drops_no_other_day(spark, tmp_path, size):
    rows = [("a", date(2001, 5, day), "06:00:00", float(day), None, datetime(2001, 5, day, 7)) for day in range(1, 9)]
    rows.insert(2, ("a", date(2050, 1, 1), "06:00:00", 9.0, None, datetime(2001, 5, 2, 8)))
    rows.insert(3, ("a", date(2001, 5, 4), "06:00:00", 99.0, None, datetime(2001, 5, 2, 9)))
    rows.append(("a", date(2001, 5, 2), "09:00:00", -50.0, None, datetime(2001, 5, 9)))
    for part in batches(rows, size):
        spark.createDataFrame(part, tables.TEMPERATURE_READINGS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = pipelines.reading_stream(spark, f"{tmp_path}/in", tables.TEMPERATURE_READINGS)
        queries = pipelines.start_daily_extremes(stream, f"{tmp_path}/out")
        for query in queries:
            query.awaitTermination()
    landed = spark.read.schema(tables.TEMPERATURE_READINGS).parquet(f"{tmp_path}/in")
    found = pipelines.final_daily_extremes(spark, landed, f"{tmp_path}/out", pipelines.last_watermark_date(queries[0])).collect()
    want = {(date(2001, 5, day), float(day), 99.0 if day == 4 else float(day), 2 if day == 4 else 1) for day in range(1, 9)}
    assert {tuple(row)[1:] for row in found} == want | {(date(2050, 1, 1), 9.0, 9.0, 1)} and len(found) == 9


@pytest.mark.parametrize("size", [4, 40])
def test_rain_events_of_a_cut_stream(spark, tmp_path, size):
    """Readings exactly six hours apart share an event; one dated ahead joins two others; late ones count nowhere."""
    start = datetime(2001, 5, 1)
    hours = [0, 6, 12.5, 100, 112, 200, 206, 212, 400]
    rows = [(start + timedelta(hours=h), 0.1, start + timedelta(hours=h + 1)) for h in hours]
    rows += [(start + timedelta(hours=106), 0.5, start + timedelta(hours=101)), (start + timedelta(days=9000), 1.0, start + timedelta(hours=20)),
             (start + timedelta(hours=50), 7.0, start + timedelta(hours=99)), (start + timedelta(hours=60), 0.0, start + timedelta(hours=61))]
    rows = [("a", at.date(), f"{at:%H:%M:%S}", mm, None, received) for at, mm, received in sorted(rows, key=lambda r: r[2])]
    for part in batches(rows, size):
        spark.createDataFrame(part, tables.PRECIPITATION_READINGS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        pipelines.start_rain_events(pipelines.reading_stream(spark, f"{tmp_path}/in", tables.PRECIPITATION_READINGS), f"{tmp_path}/out").awaitTermination()
    landed = spark.read.schema(tables.PRECIPITATION_READINGS).parquet(f"{tmp_path}/in")
    found = pipelines.current_rain_events(spark, landed, f"{tmp_path}/out").collect()
    want = [(0, 6, 2, 0.2), (12.5, 12.5, 1, 0.1), (100, 112, 3, 0.7), (200, 212, 3, 0.3), (400, 400, 1, 0.1), (216000, 216000, 1, 1.0)]
    assert sorted(((r.event_start - start) / timedelta(hours=1), (r.event_end - start) / timedelta(hours=1), r.n_readings, r.total_mm) for r in found) == want
