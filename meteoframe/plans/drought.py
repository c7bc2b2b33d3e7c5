"""How unusually dry or wet each season was at a station, by the standardized precipitation index."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from meteoframe.operators.aggregates import monthly_totals
from meteoframe.sources import tables

#: The index says nothing reliable beyond this.
LIMIT = 3.0


def gamma_probability(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution of scale 1 that lies below ``x``: the lower incomplete gamma function by its series."""
    x = np.maximum(x, 0.0)
    term, total, k = np.ones_like(x), np.ones_like(x), 0
    while (term > 1e-17 * total).any():
        k += 1
        term = term * (x / (shape + k))
        total += term
        large = total > 1e280  # only far above the bulk of the distribution
        if large.any():
            term[large], total[large] = 0.0, np.inf
    with np.errstate(divide="ignore"):
        log = shape * np.log(x) - x - np.array([math.lgamma(s + 1) for s in shape]) + np.log(total)
    return np.exp(np.minimum(log, 0.0))


@F.pandas_udf(DoubleType())
def standardized(x: pd.Series, shape: pd.Series, scale: pd.Series, dry_share: pd.Series) -> pd.Series:
    """Standard normal quantile of a season's place among all: ``dry_share`` of them have no rain, the others a gamma distribution."""
    share = dry_share + (1 - dry_share) * gamma_probability(shape.to_numpy(), (x / scale).to_numpy())
    normal = NormalDist()
    inside = share.clip(normal.cdf(-LIMIT), normal.cdf(LIMIT))
    return inside.map(normal.inv_cdf).clip(-LIMIT, LIMIT)


def drought_index(readings: DataFrame, min_seasons: int = 10) -> DataFrame:
    """``station``, ``year``, ``month``, ``precip_3m`` (total of this month and the two before) and its index ``spi``.

    Seasons are compared with those of the same station that end in the same calendar month. Of these, ``min_seasons`` need
    rain, or they are left out, as are seasons with a month that has no readings. The index is null where all seasons with
    rain had the same amount.
    """
    months = monthly_totals(readings, "precip_mm").withColumn("number", F.col("year") * 12 + F.col("month"))
    in_order = Window.partitionBy("station").orderBy("number")
    total = F.round(F.sum("total").over(in_order.rowsBetween(-2, 0)), 1)
    seasons = months.withColumns({"precip_3m": F.when(total > 0, total).otherwise(0.0), "first": F.lag("number", 2).over(in_order)})
    alike = Window.partitionBy("station", "month")
    rain = F.when(F.col("precip_3m") > 0, F.col("precip_3m"))
    fitted = seasons.where(F.col("first") == F.col("number") - 2).withColumns({
        "n": F.count(rain).over(alike), "dry_share": 1 - F.count(rain).over(alike) / F.count("*").over(alike),
        "mean": F.avg(rain).over(alike), "log_mean": F.avg(F.log(rain)).over(alike), "equal": F.min(rain).over(alike) == F.max(rain).over(alike),
    }).where(F.col("n") >= min_seasons)
    # Thom's estimate of the shape, which needs the two means only.
    spread = F.log("mean") - F.col("log_mean")
    shape = (1 + F.sqrt(1 + 4 * spread / 3)) / (4 * spread)
    usable = fitted.withColumn("shape", F.when(~F.col("equal") & (spread > 0), shape))
    # The function gets harmless values where there is no shape, as it sees all rows.
    known = F.coalesce("shape", F.lit(1.0))
    spi = F.when(F.col("shape").isNotNull(), standardized("precip_3m", known, F.col("mean") / known, "dry_share"))
    return usable.select("station", "year", "month", "precip_3m", spi.alias("spi"))


def station_drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized precipitation index over three months for every station."""
    return drought_index(tables.precipitation(spark, data_dir))
