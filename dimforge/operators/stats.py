"""Exact order statistics and ranks that scale with distinct values, not rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.ordering import ordered_running_sum


def value_counts_cumulative(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group and distinct value: its count ``c``, the running count ``cum`` and the group size ``n``.

    Rows are first reduced to distinct values (partially aggregated before the
    shuffle), so a window partition holds one group's distinct values only.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("c"))
    w_run = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*group)
    return counts.withColumn("cum", F.sum("c").over(w_run)).withColumn("n", F.sum("c").over(w_all))


def _covers(position):
    """True on the distinct value whose run of equal values holds the 1-based ``position``."""
    return (F.col("cum") - F.col("c") < position) & (F.col("cum") >= position)


def exact_median(df: DataFrame, group: list[str], value: str, out: str = "median") -> DataFrame:
    """Middle value per group, or the mean of the two middle values for an even count."""
    vc = value_counts_cumulative(df, group, value)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    picked = vc.select(
        *group,
        F.when(_covers(lo), F.col(value)).alias("__lo"),
        F.when(_covers(hi), F.col(value)).alias("__hi"),
    )
    return picked.groupBy(*group).agg(((F.max("__lo") + F.max("__hi")) / 2).cast("double").alias(out))


def exact_quantile(df: DataFrame, group: list[str], value: str, q: float, out: str) -> DataFrame:
    """Smallest value ``d`` per group with at least ``q * n`` values ``<= d``."""
    vc = value_counts_cumulative(df, group, value)
    return vc.where(F.col("cum") >= F.lit(q) * F.col("n")).groupBy(*group).agg(F.min(value).cast("double").alias(out))


def min_rank(df: DataFrame, value: str, out: str, descending: bool = False, scale: int = 0) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a strictly smaller (or larger) ``value``; ties share it.

    Computed on distinct values with a range-partitioned running sum, so no
    window ever spans the whole table. ``scale`` is the number of decimals of
    ``value``; it is shifted to an exact integer for the ranges.
    """
    key = (F.col(value) * F.lit(10**scale)).cast("bigint")
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__c"))
    counts = counts.withColumn("__order", -key if descending else key)
    ranked = ordered_running_sum(counts, ["__order"], "__c", "__cum")
    ranks = ranked.select(value, (F.col("__cum") - F.col("__c") + 1).alias(out))
    return df.join(ranks, value)
