"""Broadcasting a side whose size has been checked.

Joins against dimension tables are left to the planner, which goes by its size estimate. A table that comes out of
several joins is estimated far too large, so it is computed first and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df``, computed once, with a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables are joined by a shuffle, in which adaptive execution splits skewed keys.
    """
    computed = df.checkpoint(eager=True)
    return F.broadcast(computed) if computed.count() <= max_rows else computed
