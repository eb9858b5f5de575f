"""Embedding vectors in tasks: which ones take part, and how they travel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """`id, vector` with vectors in double precision. Those that are null,
    empty or zero, or hold null, NaN or infinite components, are left out, as
    are rows with a null key."""
    value = F.col(vector).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(key).cast("long").alias("id"), value.alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull()) \
        .where(~F.coalesce(bad, F.lit(True)) & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = np.asarray(column.flatten(), float)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def lists(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] if rows.ndim == 2 else 0
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(rows.ravel()))
