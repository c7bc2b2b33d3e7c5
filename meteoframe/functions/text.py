"""Text normalisation for keys typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def region_key(c: str | Column) -> Column:
    """A region name with surrounding white space removed and lower-cased (Unicode aware)."""
    return F.lower(trimmed(c))


def trimmed(c: str | Column) -> Column:
    """Surrounding white space removed, including tabs and line breaks."""
    column = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(column, r"^\s+|\s+$", "")
