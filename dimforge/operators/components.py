"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.plans.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Every round gives each node the smallest label among itself and its
    neighbours and then follows labels to the labels of the nodes they name, so
    long chains shrink by doubling. Rounds go on until no label changes; each
    ends with a checkpoint. NULL ends are ignored.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    both = materialize(edges.union(edges.select("b", "a")).where("a <> b").union(edges.select("a", "a")).union(edges.select("b", "b")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        # A label is the id of a node of the same component, so its own label is one too.
        new = materialize(
            seen.join(jump, "near")
            .join(labels, "node")
            .select("node", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("changed"))
        )
        labels = new.select("node", "component")
        if new.where("changed").isEmpty():
            return labels
