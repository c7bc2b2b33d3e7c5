"""Embedding columns: which vectors can be compared, and their values as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: str) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & number


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long, non-null lists of numbers as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def by_length(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[pa.RecordBatch]:
    """The rows of each batch, parted so that the vectors of a part are equally long."""
    for batch in batches:
        lengths = batch.column(vector).value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            yield batch.filter(pa.array(lengths == length))
