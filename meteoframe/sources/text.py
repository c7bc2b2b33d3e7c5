"""Semicolon-separated text results: write a folder of part files and read it back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_text_result(df: DataFrame, path: str, overwrite: bool = False, padded: dict[str, int] | None = None) -> None:
    """Write ``df`` as headerless ``;``-separated text part files under ``path``.

    Fails when ``path`` exists unless ``overwrite`` is requested. ``padded`` maps integer columns to
    a zero-padded width (for example months as ``07``). Doubles are printed in their shortest
    round-trip form, so reading them back gives the same values.
    """
    out = df
    for name, width in (padded or {}).items():
        out = out.withColumn(name, F.lpad(F.col(name).cast("string"), width, "0"))
    (
        out.write.mode("overwrite" if overwrite else "errorifexists")
        .option("sep", ";")
        .option("header", "false")
        .option("quote", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_text_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_text_result` with a declared schema; bad lines fail."""
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", "false")
        .option("quote", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def save_and_reload(
    df: DataFrame,
    path: str,
    order_by: list | None = None,
    overwrite: bool = False,
    padded: dict[str, int] | None = None,
) -> DataFrame:
    """Write a result folder, then return the rows read back from it in ``order_by`` order.

    Part files carry the global sort of ``df``, but readers schedule files by size, so the order is
    applied again to the rows read back.
    """
    write_text_result(df, path, overwrite=overwrite, padded=padded)
    back = read_text_result(df.sparkSession, path, df.schema)
    return back.orderBy(*order_by) if order_by else back
