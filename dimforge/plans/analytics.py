"""Graph and sketch analytics: co-author groups, co-purchase PageRank, heavy hitters, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.components import connected_components
from dimforge.plans.runtime import materialize


def coauthor_components(bridge: DataFrame) -> DataFrame:
    """Connected groups of authors who share a book; the id of a group is its smallest author id.

    Every author of a book is linked to the book's first author only, so no author pairs
    are listed, however many authors a book has.
    """
    links = bridge.select(F.col("book_bk").alias("book"), F.col("author_bk").alias("b")).distinct()
    first = links.groupBy("book").agg(F.min("b").alias("a"))
    labels = connected_components(links.join(first, "book").select("a", "b"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("author_id"), F.col("component").alias("component_id"), "component_size"
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 500) -> DataFrame:
    """PageRank of an undirected weighted graph given as ``(a, b, w)`` rows, one per edge.

    Solves ``r(i) = (1 - d) / N + d * sum_j r(j) * w(i, j) / W(j)`` by power
    iteration; each round is one join and one aggregation, with lineage cut by
    a checkpoint. Stops when no rank changes by more than ``tol`` of itself, and
    fails if that takes more than ``max_rounds``. Without edges there are no ranks.
    """
    directed = (
        edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("w").cast("double").alias("w"))
        .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), F.col("w").cast("double").alias("w")))
    )
    out_weight = directed.groupBy("src").agg(F.sum("w").alias("total_w"))
    transitions = materialize(directed.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")))
    nodes = transitions.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if not n:
        return nodes.withColumn("rank", F.lit(0.0))
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(max_rounds):
        contrib = (
            transitions.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("s"))
        )
        new = materialize(
            nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank")
            )
        )
        delta = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(F.max(F.abs(F.col("rank") / F.col("old") - 1))).first()[0]
        ranks = new
        if delta < tol:
            return ranks
    raise RuntimeError(f"PageRank has not converged after {max_rounds} rounds")


def copurchase_pagerank(pairs: DataFrame) -> DataFrame:
    """Books ranked by PageRank in the co-purchase graph (edges weighted by shared orders)."""
    edges = pairs.select(F.col("book_a").alias("a"), F.col("book_b").alias("b"), F.col("orders").alias("w"))
    return pagerank(edges).select(F.col("node").alias("book_id"), "rank")


# --- heavy hitters ------------------------------------------------------------------------


def heavy_hitter_books(order_line: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Books on at least ``share`` of all lines, from one pass that keeps at most ``counters`` counts."""
    lines = order_line.where(F.col("book_id").isNotNull())
    most = int(1 / share) + 20  # no more books than 1 / share can reach it
    found = lines.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(book_id, {most}, {counters})").alias("top"))
    rows = found.select("n", F.explode("top").alias("t")).select("n", F.col("t.item").alias("book_id"), F.col("t.count").cast("double").alias("est_lines"))
    return rows.where(F.col("est_lines") >= share * F.col("n")).select("book_id", "est_lines", (F.col("est_lines") / F.col("n")).alias("share"))


# --- segments ------------------------------------------------------------------------------


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of customers on log-scaled, standardised recency, frequency and value."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("r"),
        F.log1p(F.col("frequency")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )
