"""Published bulletins and the drought index against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import NormalDist, fmean

import numpy as np
import pytest
from table_checks import assert_same_rows, data_dir, duck

from meteoframe.plans import bulletins, drought

READINGS = "station string, obs_date date, obs_time string, air_temp double, received_at timestamp"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bulletins_match_duckdb(spark, scale):
    want = duck(data_dir(scale)).execute(bulletins.MONTHLY_BULLETIN_REVISIONS_SQL).fetchall()
    assert_same_rows(bulletins.monthly_bulletin_revisions(spark, data_dir(scale)).collect(), want, rel=1e-7)


def test_later_runs_add_bulletins_and_change_none(spark, tmp_path):
    # Made-up readings: a fill value that is corrected, one received just as a bulletin is issued, and a late one.
    day, at = dt.date(2001, 1, 5), lambda month, day=3: dt.datetime(2001, month, day)
    first = [("a", day, "06:00:00", 9.96921e36, at(1, 6)), ("a", day, "12:00:00", 2.0, at(2, 1)), ("b", day, "06:00:00", None, at(1, 6))]
    later = [("a", day, "06:00:00", 1.0, at(4)), ("a", day, "18:00:00", 6.0, at(4)), ("a", day, "12:00:00", 50.0, at(1, 7))]
    folder = str(tmp_path / "bulletins")
    run = lambda rows: bulletins.publish_bulletins(spark.createDataFrame(rows, READINGS), folder)
    found = lambda: {(r.station, r.issued_on.month): r[4:] for r in bulletins.bulletin_revisions(spark.read.parquet(folder)).collect()}
    run(first)
    published = found()
    assert published == {("a", 2): (1, 9.96921e36, None), ("a", 3): (2, 9.96921e36 / 2, 9.96921e36), ("b", 2): (0, None, None)}
    run(first * 2)
    assert found() == published
    run(later + first)
    assert found() == published | {("a", 5): (3, 3.0, 9.96921e36 / 2)}


def plain_probability(shape: float, x: float) -> float:
    """Share of a gamma distribution below ``x``, by adding up its density over the logarithm."""
    logs = np.linspace(math.log(x) - 60 / min(shape, 60), math.log(x), 40001)
    density = np.exp(shape * logs - np.exp(logs) - math.lgamma(shape))
    return float(np.trapezoid(density, logs))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drought_index_matches_a_plain_fit(spark, scale):
    months = {(s, y * 12 + m - 1): float(v) for s, y, m, v in duck(data_dir(scale)).execute(
        """SELECT station, year(obs_date), month(obs_date), sum(CAST(precip_mm AS DECIMAL(28,12))) FROM precipitation_readings
           WHERE precip_mm IS NOT NULL GROUP BY 1, 2, 3""").fetchall()}
    seasons = defaultdict(dict)
    for station, k in months:
        if (station, k - 1) in months and (station, k - 2) in months:
            seasons[station, k % 12][k // 12] = max(0.0, round(sum(months[station, k - i] for i in range(3)), 1))
    want = []
    for (station, month), by_year in seasons.items():
        rain = [v for v in by_year.values() if v > 0]
        if len(rain) >= 10:
            spread, dry = math.log(fmean(rain)) - fmean(map(math.log, rain)), 1 - len(rain) / len(by_year)
            shape = (1 + math.sqrt(1 + 4 * spread / 3)) / (4 * spread) if min(rain) < max(rain) else None
            for year, v in by_year.items():
                share = shape and dry + (1 - dry) * (plain_probability(shape, v * shape / fmean(rain)) if v else 0)
                spi = shape and max(-3.0, min(3.0, NormalDist().inv_cdf(min(max(share, 1e-9), 1 - 1e-9))))
                want.append((station, year, month + 1, v, spi))
    found = {tuple(r[:3]): r[3:] for r in drought.station_drought_index(spark, data_dir(scale)).collect()}
    assert found.keys() == {row[:3] for row in want} and (want or scale == "odd")
    for *key, v, spi in want:
        assert found[tuple(key)] == (pytest.approx(v), spi if spi is None else pytest.approx(spi, abs=1e-5)), key


def test_equal_and_extreme_seasons(spark):
    # Made-up months of one station each: always the same amount, and one season far above all others.
    rows = [(s, dt.date(1980 + k // 12, k % 12 + 1, 1), 1e6 if s == "flood" and k == 100 else 10.0 + (s == "flood") * (k % 7)) for s in ("same", "flood") for k in range(200)]
    found = drought.drought_index(spark.createDataFrame(rows, "station string, obs_date date, precip_mm double")).collect()
    assert {r.spi for r in found if r.station == "same"} == {None}
    index = [(r.month, r.precip_3m, r.spi) for r in found if r.station == "flood"]
    assert all(-3 <= spi <= 3 for _, _, spi in index)
    by_month = sorted(index)
    assert all(a[0] != b[0] or a[2] <= b[2] for a, b in zip(by_month, by_month[1:]))
