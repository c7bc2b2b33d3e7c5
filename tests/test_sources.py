"""Delimited-file readers, view registration and caching on small files written by the test."""

from __future__ import annotations

import pytest

from meteoframe.sources import delimited

# Made-up reading lines: a header, an extra field, and three malformed lines.
GOOD = ["1;1950-07-01;06:00:00;10.0", "1;1950-07-01;18:00:00;20.0;X", "2;1950-07-02;12:00:00;-9.9;G;extra"]
BAD = ["station;date;time;value", "1;1998-01-01;06:00:00;abc", "1;1998-01-01"]


def _write(tmp_path, name, rows):
    path = tmp_path / name
    path.write_text("\n".join(rows) + "\n", encoding="utf-8")
    return str(path)


def test_lenient_reader_drops_bad_lines(spark, tmp_path):
    path = _write(tmp_path, "t.csv", GOOD + BAD)
    rows = sorted(tuple(r) for r in delimited.read_readings(spark, path, strict=False).select("station", "obs_sec", "air_temp", "quality").collect())
    assert rows == [("1", 21600, 10.0, None), ("1", 64800, 20.0, "X"), ("2", 43200, -9.9, "G")]


@pytest.mark.parametrize("bad", BAD)
def test_strict_reader_raises(spark, tmp_path, bad):
    path = _write(tmp_path, "t.csv", GOOD + [bad])
    with pytest.raises(Exception):
        delimited.read_readings(spark, path, strict=True).collect()


def test_station_and_region_readers(spark, tmp_path):
    stations = _write(tmp_path, "s.csv", ["1;Alpha;x;58.4;14.8", "2;Beta;y;59.0;15.5;extra"])
    regions = _write(tmp_path, "r.csv", ["1;Alpha", "2;Beta"])
    assert sorted(map(tuple, delimited.read_stations(spark, stations).collect())) == [("1", "Alpha", 58.4, 14.8), ("2", "Beta", 59.0, 15.5)]
    assert sorted(map(tuple, delimited.read_region_stations(spark, regions).collect())) == [("1", "Alpha"), ("2", "Beta")]
    with pytest.raises(Exception):
        delimited.read_stations(spark, _write(tmp_path, "bad.csv", ["1;Alpha;x;n/a;14.8"])).collect()


def test_views_and_cache(spark):
    df = spark.createDataFrame([("1", "1998-09-21", "12:00:00", "4.5")], "a string, b string, c string, d string")
    typed = delimited.as_readings(df, "a", "b", "c", "d")
    delimited.register_views(spark, typed_readings=typed)
    with delimited.cached(spark.sql("SELECT obs_sec, air_temp FROM typed_readings")) as shared:
        assert shared.count() == 1
        assert tuple(shared.first()) == (43200, 4.5)
