"""Joins that avoid moving texts while the other side is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each: some tens of megabytes on every executor.
MOST_BROADCAST = 1_000_000


def small_side(df: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """``df``, to be sent to all executors if it has at most ``most`` rows, else joined by a shuffle.

    ``df`` must be stored or cheap, for its rows are counted here.
    """
    return F.broadcast(df) if df.count() <= most else df
