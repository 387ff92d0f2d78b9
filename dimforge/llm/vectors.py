"""Embedding vectors as whole numbers, so that products and distances are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components lie below this; sums of over a thousand of their products fit a 64-bit integer.
LARGEST = 1 << 26


def integer_vectors(rows: DataFrame, vector: str | Column, scale: int) -> DataFrame:
    """``rows`` with the column ``whole``: each component ``x`` of a vector as ``floor(scale * x)``.

    Rows whose vector is NULL or holds a NULL, not finite or enormous component are left out.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return rows.where(F.coalesce(usable, F.lit(False))).withColumn("whole", F.transform(scaled, lambda x: F.floor(x).try_cast("int")))


def matrix(column: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row per list, at least ``width`` wide; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(width, sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
