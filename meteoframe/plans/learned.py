"""A temperature model learned from the record, saved for later runs, and measured against plain monthly means."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.calendar import clock_seconds, month_of
from meteoframe.operators.joins import with_coordinates
from meteoframe.sources import storage, tables
from meteoframe.sources.lasting import rows_so_far

FORECAST_DAY = dt.date(1998, 9, 21)
TRAINED = "until date, model string"


def features() -> dict[str, Column]:
    """What the model knows of a reading: season, time of day and place, how they interact, and the year."""
    season = F.dayofyear("obs_date") * (2 * math.pi / 365.25)
    clock = F.coalesce(clock_seconds("obs_time"), F.lit(43200)) * (2 * math.pi / 86400)
    waves = {"season_cos": F.cos(season), "season_sin": F.sin(season)}
    daily = {"clock_cos": F.cos(clock), "clock_sin": F.sin(clock)}
    north, east = (F.col("latitude") - 60) / 10, (F.col("longitude") - 15) / 10
    place = {"north": north, "east": east}
    mixed = {f"{a}_{b}": x * y for a, x in waves.items() for b, y in {**daily, **place}.items()}
    curved = {"north2": north * north, "north_east": north * east, "east2": east * east}
    half_year = {"half_year_cos": F.cos(2 * season), "half_year_sin": F.sin(2 * season)}
    return {**waves, **half_year, **daily, **place, **curved, **mixed, "years": F.datediff("obs_date", F.lit(dt.date(1980, 1, 1))) / 10_000}


def with_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``month``, ``air_temp`` and the ``features`` of readings that have a temperature, a time and a place."""
    placed = with_coordinates(readings.where("air_temp is not null and obs_time is not null"), stations)
    named = placed.where("latitude is not null and longitude is not null").select("air_temp", month_of("obs_date").alias("month"), *[c.alias(n) for n, c in features().items()])
    return VectorAssembler(inputCols=list(features()), outputCol="features").transform(named).select("month", "air_temp", "features")


def trained_model(readings: DataFrame, stations: DataFrame, folder: str, until: dt.date = FORECAST_DAY) -> LinearRegressionModel:
    """The model at ``folder`` learned from the readings before ``until``; it is trained and saved if it isn't there yet.

    One pass over the readings sums the products of the features, so training keeps nothing in memory.
    """
    spark = readings.sparkSession
    saved = rows_so_far(spark, f"{folder}/trained", TRAINED).where(F.col("until") == F.lit(until)).agg(F.min("model")).first()[0]
    if saved:
        return LinearRegressionModel.load(saved)
    # A trace of regularisation gives features that a small station network can't tell apart equal shares.
    learner = LinearRegression(featuresCol="features", labelCol="air_temp", regParam=1e-4, solver="normal")
    model = learner.fit(with_features(readings.where(F.col("obs_date") < F.lit(until)), stations))
    path = storage.unique_folder(folder, "model")
    model.save(path)
    spark.createDataFrame([(until, path)], TRAINED).coalesce(1).write.mode("append").parquet(f"{folder}/trained")
    return model


def forecast_errors(readings: DataFrame, stations: DataFrame, folder: str, until: dt.date = FORECAST_DAY) -> DataFrame:
    """Errors on the readings from ``until`` on, per calendar month: of the model, and of the mean over all earlier readings.

    Returns ``month``, ``n_readings``, ``rmse_baseline`` (null for a month without earlier readings) and ``rmse_model``.
    """
    model = trained_model(readings, stations, folder, until)
    earlier = with_features(readings.where(F.col("obs_date") < F.lit(until)), stations)
    means = earlier.groupBy("month").agg(F.avg("air_temp").alias("baseline"))
    later = model.transform(with_features(readings.where(F.col("obs_date") >= F.lit(until)), stations))
    # Squares of differences from a mean follow from sums, so the means join twelve rows instead of all readings.
    sums = later.groupBy("month").agg(
        F.count("*").alias("n_readings"), F.avg("air_temp").alias("mean"), F.var_pop("air_temp").alias("variance"),
        F.sqrt(F.avg(F.pow(F.col("air_temp") - F.col("prediction"), 2))).alias("rmse_model"),
    )
    baseline = F.sqrt(F.col("variance") + F.pow(F.col("mean") - F.col("baseline"), 2))
    return sums.join(means, "month", "left").select("month", "n_readings", baseline.alias("rmse_baseline"), "rmse_model")


def learned_temperature_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Trains a temperature model on the record before the forecast day and measures it on all later readings.

    A model that an earlier run saved at ``model_dir`` is used as it is. Without ``model_dir`` a new one is trained.
    """
    folder = model_dir or storage.run_folder(spark, "temperature-model")
    return forecast_errors(tables.temperature(spark, data_dir), tables.stations(spark, data_dir), folder)
