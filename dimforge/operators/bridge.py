"""Weighted bridge tables for many-to-many attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weight_for_count(n: Column) -> Column:
    """Equal share 1/n, rounded half up to 4 decimals and then to 2, stored as decimal(3,2).

    Rounding twice is the stored convention: 3 members give 0.33, 6 give 0.17 and
    203 or more give 0.00.
    """
    share = F.lit(1).cast("decimal(20,0)") / n.cast("decimal(20,0)")
    return F.round(F.round(share, 4), 2).cast("decimal(3,2)")


def bridge_weights(pairs: DataFrame, group: str, out: str = "weighting_factor") -> DataFrame:
    """Give each member of a group the weight 1/n, n the number of its rows.

    The group sizes come from an aggregate joined back (partial aggregation
    before the shuffle), not from a window, so one huge group is never gathered
    into a single task.
    """
    sizes = pairs.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    return pairs.join(sizes, group).withColumn(out, weight_for_count(F.col("__n"))).drop("__n")
