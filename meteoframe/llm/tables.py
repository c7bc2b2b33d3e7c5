"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.sources.storage import run_folder


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete a query's shuffle files as soon as it ends, not when its garbage is collected."""
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)


def stored(table: DataFrame, job_name: str) -> DataFrame:
    """``table``, written once to a new shared folder and read from there.

    Cuts the lineage, so that a lost executor costs a read and no recomputation, and frees the disk that its
    shuffles took.
    """
    folder = run_folder(table.sparkSession, job_name)
    with _shuffles_released(table.sparkSession):
        table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def where_computed(table: DataFrame, condition: Column) -> DataFrame:
    """The rows for which a condition on computed array columns holds.

    A plain filter would be moved below the steps that compute the columns, and repeat them for each element where a
    later step looks into an array. Spark doesn't move it below an explode.
    """
    return table.select("*", F.explode(F.array(condition)).alias("_stays")).where("_stays").drop("_stays")
