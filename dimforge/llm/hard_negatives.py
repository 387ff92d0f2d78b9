"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact inner products of whole-number vectors. Several candidates travel in one wide
integer: their components, made non-negative by a bias, fill separate bit fields, so one
multiplication for each anchor component serves all of them, and the fields of the sum are
their scores.

Anchors and candidates are dealt into blocks, and every pair of blocks is one group of bounded
size, whatever the labels are. Each group returns only its best few rows for every anchor. A first
pass finds the positives, a second the negatives below them.

Defined cases: rows without a label or with an unusable vector take no part; ties go to the
smaller id; rows with the same id count once (the first by label and components); shorter vectors
count as ending in zeros; anchors without positives or negatives return nothing; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.vectors import integer_vectors, matrix

# Largest blocks, in rows: some tens of megabytes each.
ANCHORS_A_BLOCK = 1 << 15
ROWS_A_BLOCK = 1 << 17
# Scores computed at once.
SCORES = 1 << 21
# Whole numbers up to 2 to this power are exact in a double, which the fast matrix product needs.
EXACT_BITS = 53


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of every anchor with every row, as 64-bit integers."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    width = max(int(a.shape[1] * int(a.max()) * int(r.max())).bit_length(), 1)
    fields = max(EXACT_BITS // width, 1)
    kind = np.float64 if width <= EXACT_BITS else np.uint64
    short = -len(r) % fields
    parts = np.pad(r, ((0, short), (0, 0))).reshape(-1, fields, r.shape[1])
    packed = sum(parts[:, k] << (k * width) for k in range(fields))
    sums = (a.astype(kind) @ packed.T.astype(kind)).astype(np.uint64)
    mask = np.uint64((1 << min(width, 64)) - 1)
    scores = np.stack([(sums >> np.uint64(k * width)) & mask for k in range(fields)], axis=2)
    scores = scores.reshape(len(a), -1)[:, : len(r)].astype(np.int64)
    return scores + low_r * anchors.sum(axis=1)[:, None] + low_a * r.sum(axis=1)


def _unpack(table: pa.Table, width: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors in the order of ids, each id once, and the places they had in ``table``."""
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    vectors = matrix(table["whole"], width)
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
    return ids[order], labels[order], vectors[order], order


def _both(anchors: pa.Table, rows: pa.Table):
    a, r = _unpack(anchors), _unpack(rows)
    width = max(a[2].shape[1], r[2].shape[1])
    return (a, r) if a[2].shape[1] == r[2].shape[1] else (_unpack(anchors, width), _unpack(rows, width))


def _slices(n: int, width: int):
    step = max(SCORES // max(width, 1), 1)
    return [slice(k, min(k + step, n)) for k in range(0, n, step)]


def _nearest(most: int):
    """The ``most`` best rows of the same label for each anchor of a group."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        (a_ids, a_labels, a_vec, _), (ids, labels, vec, _) = _both(anchors, rows)
        found = [(np.zeros(0, np.int64),) * 3]
        for label in np.intersect1d(a_labels, labels):
            own, same = np.nonzero(a_labels == label)[0], np.nonzero(labels == label)[0]
            for part in _slices(len(own), len(same)):
                score = packed_products(a_vec[own[part]], vec[same])
                left = a_ids[own[part], None] != ids[same]
                lowest = np.iinfo(np.int64).min
                score[~left] = lowest
                line = np.arange(len(score))
                for _ in range(min(most, len(same))):
                    best = score.argmax(axis=1)  # the first of equal ones has the smallest id
                    ok = left[line, best]
                    found.append((a_ids[own[part]][ok], ids[same[best[ok]]], score[line, best][ok]))
                    score[line, best], left[line, best] = lowest, False
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["anchor_id", "positive_id", "positive_score"])

    return run


def _below(most: int, least: int):
    """For each anchor and positive of a group, the ``most`` best rows of other labels within the window of scores."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        (a_ids, a_labels, a_vec, places), (ids, labels, vec, _) = _both(anchors, rows)
        positives = anchors["positives"].to_pylist()
        out: list[tuple[int, int, int, int, int]] = []
        for part in _slices(len(a_ids), len(ids)):
            tops = [[(p["positive_score"], -(-p["positive_score"] * least // 100), p["positive_id"]) for p in positives[k]] for k in places[part]]
            score = packed_products(a_vec[part], vec)
            high = np.array([max(t[0] for t in top) for top in tops])
            low = np.array([min(t[1] for t in top) for top in tops])
            line, at = np.nonzero((score <= high[:, None]) & (score >= low[:, None]) & (a_labels[part, None] != labels))
            value = score[line, at]
            order = np.lexsort((-value, line))  # stable, so equal scores stay in the order of ids
            at, value = at[order], value[order]
            ends = np.searchsorted(line[order], np.arange(len(tops) + 1))
            for k, top in enumerate(tops):
                near, falling = at[ends[k] : ends[k + 1]], -value[ends[k] : ends[k + 1]]
                for best, floor, positive in top:
                    first = np.searchsorted(falling, -best)
                    last = min(np.searchsorted(falling, -floor, side="right"), first + most)
                    out += [(a_ids[part][k], positive, best, ids[near[i]], -falling[i]) for i in range(first, last)]
        columns = np.array(out, np.int64).reshape(-1, 5).T
        return pa.table(list(columns), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def hard_negatives(
    rows: DataFrame, anchor: Column, vector: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 5, least: int = 80
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` is true.

    ``rows`` has ``vec_id``, ``label`` and a vector. An anchor's positives are its ``positives``
    best rows of the same label. The negatives of a positive are the ``negatives`` best rows of
    other labels that score at most as high as it and at least ``least`` percent of that.
    Returns one row per anchor, positive and rank.
    """
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col(vector).alias("_v"), anchor.alias("_a"))
    rows = integer_vectors(rows.where("vec_id is not null and label is not null"), "_v", scale).drop("_v")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("_a")).first()
    # Twice as many blocks as tasks, so that hashing deals them out evenly; more where blocks would get too large.
    blocks = max(-(-n // ROWS_A_BLOCK), 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    anchor_blocks = max(-(-n_anchors // ANCHORS_A_BLOCK), 1)
    all_anchors = rows.where("_a").drop("_a")
    cell = F.col("_i") * blocks + F.col("_j")
    dealt = (
        rows.drop("_a")
        .withColumn("_j", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
        .select(cell.alias("cell"), "vec_id", "label", "whole")
    )

    def met(anchors: DataFrame, run, schema: str) -> DataFrame:
        spread = anchors.withColumn("_i", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks))).withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        # Renamed, so that Spark tells the columns of the two sides apart.
        spread = spread.select(cell.alias("cell"), *(F.col(c).alias(c) for c in anchors.columns))
        return spread.groupBy("cell").cogroup(dealt.groupBy("cell")).applyInArrow(run, schema)

    def ranked(df: DataFrame, by: list[str], score: str, other: str, most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = met(all_anchors, _nearest(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    tops = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    below = met(all_anchors.join(tops, "vec_id"), _below(negatives, least), schema)
    return ranked(below, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
