"""Choice of labelled rows to learn from, and measures of a scored table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for documents whose labels are kept for evaluation: crc32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % F.lit(folds) == F.lit(fold), F.lit(False))


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones on every run whatever the order of the input."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def auc(score: np.ndarray, label: np.ndarray) -> float:
    """Chance that a row of label 1 scores above one of label 0; ties count half."""
    values, place, n = np.unique(score, return_inverse=True, return_counts=True)
    rank = np.cumsum(n) - (n - 1) / 2
    positive = label == 1
    p, q = positive.sum(), (~positive).sum()
    return float((rank[place][positive].sum() - p * (p + 1) / 2) / max(p * q, 1))
