"""Approximate jobs checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math

from table_checks import data_dir, duck

from meteoframe.plans import approximate as ap


def test_station_counts_within_bound(spark):
    folder = data_dir("sf0.01")
    got = {(r.year, r.month): r.n_stations_approx for r in ap.approx_monthly_station_counts(spark, folder).collect()}
    exact = dict(
        ((y, m), n)
        for y, m, n in duck(folder).execute(
            "select year(obs_date), month(obs_date), count(distinct station) from temperature_readings where air_temp is not null group by 1, 2"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    values = {}
    for s, m, v in con.execute("select station, month(obs_date), air_temp from temperature_readings where air_temp is not null").fetchall():
        values.setdefault((s, m), []).append(v)
    rows = ap.approx_station_monthly_quantiles(spark, folder).collect()
    assert len(rows) == len(values)
    for r in rows:
        xs = sorted(values[(r.station, r.month)])
        n = len(xs)
        assert r.n_readings == n
        slack = math.ceil(0.01 * n)
        for p, got in ((0.5, r.p50_approx), (0.9, r.p90_approx)):
            exact_rank = 1 + p * (n - 1)
            lo = sum(1 for x in xs if x < got) + 1
            hi = sum(1 for x in xs if x <= got)
            assert got in xs
            assert lo - slack - 1 <= exact_rank <= hi + slack + 1


def test_top_stations_bounds(spark):
    folder = data_dir("sf0.01")
    rows = ap.approx_top_reporting_stations(spark, folder).collect()
    exact = dict(
        duck(folder).execute(
            "select station, count(*) from (select station from temperature_readings union all select station from precipitation_readings) group by 1"
        ).fetchall()
    )
    total = sum(exact.values())
    got = {r.station: r.n_rows_approx for r in rows}
    assert len(got) <= 20
    assert all(s in got for s, n in exact.items() if n / total > 0.05)
    assert all(exact[s] / total >= 0.01 and abs(got[s] - exact[s]) <= 0.01 * total for s in got)


def test_sample_is_repeatable_and_sized(spark):
    folder = data_dir("sf0.1")
    a = ap.approx_temperature_sample(spark, folder)
    b = ap.approx_temperature_sample(spark, folder)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    per_station = {}
    for r in rows_a:
        per_station[r[0]] = per_station.get(r[0], 0) + 1
    counts = dict(duck(folder).execute("select station, count(*) from temperature_readings group by 1").fetchall())
    for s, n in counts.items():
        assert abs(per_station.get(s, 0) - n * 0.001) <= 4 * math.sqrt(n * 0.001) + 1
