"""Dense numbering and running sums in a global order, without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead the rows are split into fixed-width ranges of the leading order column
(an integer), numbered inside each range with a window partitioned by the
range, and shifted by the total of all earlier ranges. Because the leading
column is an integer key, a range of width ``W`` holds at most ``W`` distinct
values, which bounds every window. The range totals are one row per non-empty
range, joined back to the rows. Everything stays lazy: no job runs until the
caller acts, and the numbering does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "__range"

# Width of one numbering range: at most this many distinct leading values share a window, and so a task.
DEFAULT_RANGE_WIDTH = 1 << 17

# Rows whose leading value is NULL sort first, in a range of their own.
_NULL_RANGE = -(1 << 62)


def _range_of(lead: Column, width: int) -> Column:
    return F.coalesce(F.floor(lead / F.lit(width)), F.lit(_NULL_RANGE)).cast("bigint")


def ordered_running_sum(
    df: DataFrame,
    order_by: list[str],
    weight: str | None,
    out: str,
    *,
    range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add ``out`` = running total of ``weight`` (1 per row if None) in the order ``order_by``.

    ``order_by[0]`` must be an integer column; ``order_by`` must be a total
    order for the result to be deterministic.
    """
    ranged = df.withColumn(_RANGE, _range_of(F.col(order_by[0]), range_width))
    w_col = F.lit(1).cast("bigint") if weight is None else F.col(weight)
    running = Window.partitionBy(_RANGE).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A running frame passes the rows of a range through; a frame over the whole range would hold them all in memory.
    numbered = ranged.withColumn("__inner", F.sum(w_col).over(running))
    totals = ranged.groupBy(_RANGE).agg(F.sum(w_col).alias("__total"))
    # One row per non-empty range, numbered in range order. It is small for ordinary
    # ids, but its size depends on how sparse the keys are, so it is not hinted:
    # the windowed rows are already partitioned by range and are not shuffled again,
    # and adaptive execution broadcasts the offsets when their measured size allows.
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_RANGE, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    return (
        numbered.join(offsets, _RANGE)
        .withColumn(out, F.col("__offset") + F.col("__inner"))
        .drop(_RANGE, "__inner", "__offset")
    )


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str],
    name: str,
    start: int = 0,
    *,
    range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Number the rows ``start + 1 .. start + n`` in the order of ``order_by`` (a unique integer key).

    Used for every surrogate key: a first load numbers from 1, and an upsert
    numbers its new members after the largest stored key.
    """
    keyed = ordered_running_sum(df, order_by, None, "__rank", range_width=range_width)
    rest = [c for c in df.columns if c != name]
    return keyed.select((F.col("__rank") + F.lit(start)).cast("bigint").alias(name), *rest)


def max_key(df: DataFrame | None, name: str) -> int:
    """Largest stored surrogate key, 0 for an empty or missing table (one scalar to the Spark driver)."""
    if df is None:
        return 0
    value = df.agg(F.max(name)).first()[0]
    return int(value) if value is not None else 0
