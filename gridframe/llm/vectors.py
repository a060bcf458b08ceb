"""Helpers for embedding columns: which vectors count, and their numbers as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column, size: int) -> Column:
    """True for vectors of ``size`` finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_size(rows: DataFrame, column: str) -> int:
    """The length of most vectors; those of another length can't be compared."""
    sizes = rows.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 1


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """The unit vectors of an Arrow list column, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True, initial=0)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
