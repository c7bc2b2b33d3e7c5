"""Exact fixed-point sums: order independent and exact at band edges."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meteoframe.functions.numeric import exact_mean, exact_sum
from meteoframe.operators.aggregates import daily_totals
from meteoframe.plans.precipitation import extreme_days
from meteoframe.plans.summaries import daily_summary


def test_sum_is_exact_and_order_independent(spark):
    values = [0.1, 0.2, -0.3, 99.9, 0.1] * 200
    df = spark.createDataFrame([(v,) for v in values], "v double")
    want = float(sum(Decimal(str(v)) for v in values))
    forward = df.coalesce(1).agg(exact_sum(F.col("v")).alias("s")).first().s
    shuffled = df.repartition(7).agg(exact_sum(F.col("v")).alias("s")).first().s
    assert forward == shuffled == want


def test_band_edge_total_is_exact(spark):
    # 1000 readings of 0.1 mm total exactly 100.0, which a double sum misses.
    df = spark.createDataFrame([(0.1,)] * 1000, "v double")
    running = 0.0
    for _ in range(1000):
        running += 0.1
    assert running != 100.0
    assert df.agg(exact_sum(F.col("v")).alias("s")).first().s == 100.0


def test_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(1.5,), (None,), (2.5,)], "v double")
    assert df.agg(exact_mean(F.col("v")).alias("m")).first().m == 2.0


def test_measurements_are_not_rounded(spark):
    # A day just below 50 mm, a trace of rain, and a total just above 200 mm.
    for values in ([49.9996], [0.0004], [200.0, 0.0004]):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        assert df.agg(exact_sum(F.col("v")).alias("s")).first().s == float(sum(Decimal(str(v)) for v in values))


def test_days_near_a_threshold(spark):
    days = [("a", 49.9996), ("b", 50.0), ("c", 0.0004)]
    rows = spark.createDataFrame(days, "station string, precip_mm double").withColumn("obs_date", F.lit("2001-05-01").cast("date"))
    stations = spark.createDataFrame([(s, s) for s, _ in days], "station string, station_name string")
    assert [row.station for row in extreme_days(rows, stations).collect()] == ["b"]
    assert daily_totals(rows, "precip_mm").where("total <= 0").count() == 0


def test_fill_values_give_a_result(spark):
    """Values far beyond any measurement, as archives use for gaps, neither end the job nor touch other days."""
    fill = 9.96921e36
    days = [("2001-05-01", v) for v in (0.1, 0.2, fill)] + [("2001-05-02", v) for v in (0.1, 0.2, None)]
    rows = spark.createDataFrame(days, "day string, air_temp double").selectExpr("'a' AS station", "cast(day AS date) AS obs_date", "air_temp")
    found = [(r.mean_value, r.max_value) for r in daily_summary(rows).orderBy("obs_date").collect()]
    assert found == [(pytest.approx(fill / 3), fill), (0.15, 0.2)]
    totals = daily_totals(rows, "air_temp").orderBy("obs_date").collect()
    assert [r.total for r in totals] == [pytest.approx(fill), 0.3]


def test_threshold_may_have_a_fraction(spark):
    rows = spark.createDataFrame([("a", 50.4), ("b", 50.5)], "station string, precip_mm double").withColumn("obs_date", F.lit("2001-05-01").cast("date"))
    stations = spark.createDataFrame([("a", "a"), ("b", "b")], "station string, station_name string")
    assert [row.station for row in extreme_days(rows, stations, 50.5).collect()] == ["b"]
