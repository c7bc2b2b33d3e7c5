"""As-of lookup: for each probe time, the latest event strictly before it, per key.

Probes and events are unioned into one timeline per key and ``last(..., ignorenulls)`` over a
running window carries the latest event forward. At equal times probes sort first, which makes
the comparison strict. Partitions hold one key's probes and events; for stations that is bounded
by the calendar (distinct reading days) plus the station's change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(probes: DataFrame, events: DataFrame, key: str, time_col: str, value_col: str) -> DataFrame:
    """``probes`` with ``value_col`` taken from the latest event of the same key with an earlier time."""
    value_type = events.schema[value_col].dataType
    probe_cols = [c for c in probes.columns]
    p = probes.withColumns({"_is_event": F.lit(0), value_col: F.lit(None).cast(value_type)})
    e = events.select(key, time_col, value_col).withColumn("_is_event", F.lit(1))
    for c in probe_cols:
        if c not in (key, time_col):
            e = e.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    timeline = p.unionByName(e)
    running = Window.partitionBy(key).orderBy(time_col, "_is_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.withColumn(value_col, F.last(value_col, ignorenulls=True).over(running))
    return carried.where(F.col("_is_event") == 0).select(*probe_cols, value_col)
