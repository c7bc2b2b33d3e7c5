"""Station dimension jobs against DuckDB, plus rerun and failure checks."""

from __future__ import annotations

from datetime import datetime

import pytest
from table_checks import assert_same_rows, data_dir, duck
from meteoframe.plans import stations as st

NAMES = [
    "ingest_stations",
    "ingest_region_members",
    "rebuild_station_table",
    "apply_station_changes",
    "station_history",
    "station_attributes_as_of",
    "nearest_station_neighbours",
    "readings_with_coordinates",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, scale, name):
    folder = data_dir(scale)
    got = getattr(st, name)(spark, folder).collect()
    want = duck(folder).execute(getattr(st, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, want)


def test_rebuild_twice_same_rows(spark):
    folder = data_dir("sf0.001")
    first = sorted(map(tuple, st.rebuild_station_table(spark, folder, name="stations_rerun").collect()))
    second = sorted(map(tuple, st.rebuild_station_table(spark, folder, name="stations_rerun").collect()))
    assert first == second and len(first) == len({r[0] for r in first})


def test_conflicting_station_copies_fail(spark):
    rows = [("1", "A", 1.0, 2.0, None, None, None), ("1", "B", 1.0, 2.0, None, None, None)]
    df = spark.createDataFrame(rows, "station string, station_name string, latitude double, longitude double, elevation_m double, active_from date, active_to date")
    with pytest.raises(Exception):
        st.clean_stations(df).collect()


def test_neighbours_match_brute_force_on_a_wide_spread(spark):
    # Made-up coordinates spread over the globe, including both sides of the antimeridian.
    import random

    rnd = random.Random(7)
    rows = [(str(i), float(rnd.uniform(-80, 80)), float(rnd.uniform(-180, 180))) for i in range(150)]
    rows += [("a", 10.0, 179.95), ("b", 10.0, -179.95), ("c", 10.0, 179.9)]
    df = spark.createDataFrame(rows, "station string, latitude double, longitude double")
    got = sorted(tuple(r) for r in st.nearest_neighbours(df, k=3).collect())
    import duckdb

    con = duckdb.connect()
    con.register("weather_stations", df.toPandas())
    want = sorted(tuple(r) for r in con.execute(st.NEAREST_STATION_NEIGHBOURS_SQL).fetchall())
    assert [r[:3] for r in got] == [r[:3] for r in want]


def test_strict_coordinates_fail_on_unlisted_station(spark):
    folder = data_dir("sf0.01")
    with pytest.raises(Exception):
        st.readings_with_coordinates(spark, folder, strict=True).collect()


def test_changes_in_any_order_give_one_history(spark, tmp_path):
    # Made-up changes: a late one falls into a version, another station is deleted and comes back.
    def change(station, day, kind, name):
        return (station, datetime(2001, 5, day), kind, name, None, 2.0, None)

    first = [change("a", 1, "insert", "A1"), change("a", 9, "update", "A9"), change("b", 2, "insert", "B2"), change("b", 4, "delete", None)]
    second = [change("a", 5, "update", "A5"), change("b", 6, "insert", "B6"), change("a", 9, "update", "A9")]
    want = [("a", 1, 5, "A1"), ("a", 5, 9, "A5"), ("a", 9, None, "A9"), ("b", 2, 4, "B2"), ("b", 6, None, "B6")]
    listed = spark.createDataFrame([("a", "A0", 1.0, 2.0, None), ("c", "C0", 1.0, 2.0, None)], "station string, station_name string, latitude double, longitude double, elevation_m double")
    for number, logs in enumerate([(first, second), (second, first, second)]):
        for log in logs:
            changes = spark.createDataFrame(log, st.CHANGES)
            st.merge_changes(changes, f"{tmp_path}/history{number}", st.station_versions)
            st.merge_changes(changes, f"{tmp_path}/current{number}", st.current_stations, listed)
        history = spark.read.parquet(f"{tmp_path}/history{number}/current").collect()
        assert sorted((r.station, r.valid_from.day, r.valid_to and r.valid_to.day, r.station_name) for r in history) == want
        current = spark.read.parquet(f"{tmp_path}/current{number}/current").collect()
        assert {(r.station, r.station_name, r.last_changed_at and r.last_changed_at.day) for r in current} == {("a", "A9", 9), ("b", "B6", 6), ("c", "C0", None)}


def test_deleted_stations_leave_the_table(spark, tmp_path):
    gone = [("a", datetime(2001, 5, 2), "delete", None, None, None, None)]
    listed = spark.createDataFrame([("a", "A0", 1.0, 2.0, None)], "station string, station_name string, latitude double, longitude double, elevation_m double")
    counts = []
    for log in ([], gone, []):
        st.merge_changes(spark.createDataFrame(log, st.CHANGES), str(tmp_path), st.current_stations, listed)
        counts.append(spark.read.schema(st.CURRENT).parquet(f"{tmp_path}/current").count())
    assert counts == [1, 0, 0]
