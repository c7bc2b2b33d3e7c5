"""Tables that last between runs and take in one batch of rows after another.

A table's folder holds two ordinary Parquet tables. ``received`` has every row as it came, ``current`` has what follows
from these rows. The first has a partition for each batch; the second is partitioned so that a batch touches little of it,
such as by year. Merging a batch stores its rows and rebuilds the partitions that it touches from all rows received for
them.

Both steps replace whole partitions. So a batch that comes again, or whose merge was stopped half-way and is run again,
leaves the table as if it had come once, and the order of batches doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART, BATCH = "part", "batch"
#: A merge deals about so many received rows to each task, so a task's memory doesn't grow with the table.
ROWS_PER_TASK = 1_000_000


def replace_partitions(rows: DataFrame, folder: str, column: str, others: str = "stay") -> None:
    """Writes ``rows`` partitioned by ``column``, in place of the partitions of the same values; the others stay or ``go``."""
    mode = "static" if others == "go" else "dynamic"
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(column).parquet(folder)


def merge_batches(
    rows: DataFrame,
    batches: list[str] | None,
    folder: str,
    part: Column,
    resolve: Callable[[DataFrame], DataFrame],
    ranges: Sequence[str] = ("station",),
) -> None:
    """Merges ``rows``, whose column ``batch`` has one of the names ``batches``, into the table at ``folder``.

    ``part`` computes a row's partition, and ``resolve`` the table's rows from all rows received for a partition. A batch
    that comes again replaces the rows that it had; it needs at least one row in each partition where it had some, and
    ``resolve`` has to leave a row in each partition. Without ``batches``, the whole table is rebuilt and neither is
    needed.

    Each task resolves and writes the rows of one range of the columns ``ranges``. Rows equal in these stay together, so
    ``resolve`` needs no other shuffle if all of them are among the columns that it groups by.
    """
    received = f"{folder}/received"
    keyed = rows.withColumn(PART, part)
    replace_partitions(keyed, received, BATCH)
    came = rows.sparkSession.read.schema(keyed.schema).parquet(received)
    if batches is not None:
        # Files hold the rows in order of arrival, so a merge of new rows skips most old files by their statistics.
        touched = [row[PART] for row in came.where(F.col(BATCH).isin(batches)).select(PART).distinct().collect()]
        came = came.where(F.col(PART).isin(touched))
    # Dealt out before they are sorted for grouping: files may hold far more rows than a task can sort in memory.
    dealt = came.drop(PART, BATCH).repartitionByRange(came.count() // ROWS_PER_TASK + 1, *ranges)
    replace_partitions(resolve(dealt).withColumn(PART, part), f"{folder}/current", PART, others="go" if batches is None else "stay")


def current_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of the table at ``folder``, which has had at least one batch."""
    return spark.read.schema(schema).parquet(f"{folder}/current").drop(PART)


def rows_so_far(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
