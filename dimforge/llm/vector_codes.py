"""Compresses vectors to a few bytes by product codebooks, learned with exact integer k-means.

A vector is cut into equal parts, and every part is replaced by the index of the nearest entry of
its position's codebook. Learning alternates between assigning all parts and moving each entry to
the mean of its parts. As entries soon move little, most distances need no second look: every part
keeps its closest entries in order, each with a lower bound on its distance, and one outer bound
for all entries beyond them (adaptive bounds after Drake and Hamerly). A round first widens these
bounds by how far the entries have moved. Only where the assigned entry may no longer be the
nearest are exact integer distances computed, to the kept entries or, past the outer bound, to all.
How many entries are kept shrinks with what the last round needed.

The bounds stay with their rows in Spark's cache. Lost ones are computed again from the rows and the
codebooks of earlier rounds.

Defined cases: rows with an unusable vector, or one as long as none of the first, are left out; ties go
to the lower index; repeated rows count as often as they occur, but start only one entry; fewer ids than entries give smaller codebooks; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.vectors import integer_vectors, matrix
from dimforge.plans.runtime import materialize

# Bounds are rounded outwards by this share, which covers all errors of 32-bit floats.
SLACK = 1e-5
# The share of parts that must find their entry among the kept ones.
SERVED = 0.95
STATE = "vec_id bigint, label bigint, whole array<int>, near array<smallint>, bound array<float>, looked array<smallint>"


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to each of its entries, exactly; entries are ``(k, width)`` or one such table per part."""
    gap = parts[:, None, :] - entries
    return np.einsum("nkw,nkw->nk", gap, gap)


class Bounds:
    """The kept entries and bounds of one part position, for a batch of rows.

    ``near`` holds the assigned entry and the next closest ones. ``bound`` holds an upper bound for the
    assigned entry, lower bounds for the others, and last the outer bound. Bounds rise from the second on.
    """

    def __init__(self, near: np.ndarray, bound: np.ndarray):
        self.near, self.bound = near, bound

    @classmethod
    def fresh(cls, parts: np.ndarray, entries: np.ndarray, keep: int) -> Bounds:
        """From exact distances to all entries."""
        far = distances(parts, entries)
        order = np.argsort(far, axis=1, kind="stable")  # ties to the lower index
        bound = np.sqrt(np.take_along_axis(far, order, axis=1)) * (1 - SLACK)
        bound[:, 0] *= (1 + SLACK) / (1 - SLACK)
        outer = bound[:, keep : keep + 1] if keep < len(entries) else np.full((len(parts), 1), np.inf)
        return cls(order[:, :keep], np.concatenate([bound[:, :keep], outer], axis=1))

    def follow(self, parts: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Assign again after the entries moved by at most ``moved``; returns how many kept entries each part needed."""
        near, bound = self.near, self.bound
        bound[:, 0] = (bound[:, 0] + moved[near[:, 0]]) * (1 + SLACK)
        bound[:, 1:-1] -= moved[near[:, 1:]]
        bound[:, -1] -= moved.max()
        bound[:, 1:] = np.minimum.accumulate(bound[:, :0:-1], axis=1)[:, ::-1] * (1 - SLACK)
        looked = 1 + (bound[:, 1:] <= bound[:, :1]).sum(axis=1)  # entries that may be as near as the assigned one
        keep = near.shape[1]
        close = np.nonzero((looked > 1) & (looked <= keep))[0]
        if len(close):
            far = distances(parts[close], entries[near[close]])
            order = np.lexsort((near[close], far), axis=1)
            near[close] = np.take_along_axis(near[close], order, axis=1)
            exact = np.sqrt(np.take_along_axis(far, order, axis=1))
            outer = bound[close, -1:]
            bound[close] = np.concatenate([exact[:, :1] * (1 + SLACK), np.minimum(exact[:, 1:] * (1 - SLACK), outer), outer], axis=1)
        open_ = np.nonzero(looked > keep)[0]
        if len(open_):
            new = Bounds.fresh(parts[open_], entries, keep)
            near[open_], bound[open_] = new.near, new.bound
        return looked

    def narrow(self, keep: int) -> None:
        """Keep fewer entries; the bound of the first one left out covers all beyond it."""
        if keep < self.near.shape[1]:
            self.near, self.bound = self.near[:, :keep], self.bound[:, : keep + 1]


def _assign(books: np.ndarray, moved: np.ndarray | None, keep: int):
    """One round over batches of rows; without ``moved`` all distances are computed."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = matrix(batch.column(2)).reshape(n, parts, -1)
            if moved is not None:
                near = matrix(batch.column(3)).reshape(n, parts, -1)
                bound = batch.column(4).flatten().to_numpy().astype(np.float64).reshape(n, parts, -1)
            state, looked = [], np.full((n, parts), books.shape[1])
            for p in range(parts):
                if moved is None:
                    state.append(Bounds.fresh(vectors[:, p], books[p], keep))
                else:
                    state.append(Bounds(near[:, p], bound[:, p]))
                    looked[:, p] = state[p].follow(vectors[:, p], books[p], moved[p])
                    state[p].narrow(keep)
            columns = [np.stack([s.near for s in state], axis=1).astype(np.int16), np.stack([s.bound for s in state], axis=1).astype(np.float32), looked.astype(np.int16)]
            lists = [pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (c.size // n), c.ravel()) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], names=["vec_id", "label", "whole", "near", "bound", "looked"])

    return run


def _part_sums(parts: int, entries: int):
    """Sum and number of the parts at each entry, and how many parts looked at how many entries (at place -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, depth = None, np.zeros(entries + 2, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column(0)).reshape(batch.num_rows, parts, -1)
            if sums is None:
                sums = np.zeros((parts, entries, vectors.shape[2] + 1), np.int64)
            assigned = matrix(batch.column(1)).reshape(batch.num_rows, parts, -1)[:, :, 0]
            for p in range(parts):
                # Sums of a batch stay below 2^53, so products of doubles are exact.
                chosen = (assigned[:, p] == np.arange(entries)[:, None]).astype(np.float64)
                sums[p, :, 1:] += (chosen @ vectors[:, p]).astype(np.int64)
                sums[p, :, 0] += chosen.sum(axis=1).astype(np.int64)
            depth += np.bincount(matrix(batch.column(2)).ravel(), minlength=entries + 2)
        if sums is not None:
            rows = [(p, e, i, int(sums[p, e, i])) for p, e, i in zip(*np.nonzero(sums))]
            rows += [(-1, d, 0, int(depth[d])) for d in np.nonzero(depth)[0]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] * 3 + [pa.int64()])], names=["part", "entry", "place", "total"])

    return run


def first_vectors(vectors: DataFrame, most: int) -> list[list[int]]:
    """The vectors of the ``most`` smallest ids, each id once."""
    found: dict[int, list[int]] = {}
    while len(found) < most:
        rest = vectors.where(F.col("vec_id") > max(found)) if found else vectors
        rows = rest.select("vec_id", "whole").orderBy("vec_id", "whole").limit(most).collect()
        if not rows:
            break
        for r in rows:
            found.setdefault(r.vec_id, r.whole)
    return [found[i] for i in sorted(found)[:most]]


def compress_vectors(
    rows: DataFrame, vector: str = "embedding", scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6, keep: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks over all rows and encode them.

    Returns ``(vec_id, label, codes, error)`` with one code per part and the squared error of
    each vector, and the codebooks as ``(part, entry, component)``. Codebooks start with the
    vectors of the smallest ids. ``keep`` is how many close entries each part remembers at first.
    """
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col(vector).alias("_v"))
    vectors = integer_vectors(rows.where("vec_id is not null"), "_v", scale).drop("_v")
    vectors = vectors.where((F.size("whole") > 0) & (F.size("whole") % parts == 0))
    first = first_vectors(vectors, 1)
    if not first:
        return vectors.select("vec_id", "label", F.lit(None).cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    vectors = vectors.where(F.size("whole") == len(first[0]))
    books = np.array(first_vectors(vectors, entries), np.int64)
    books = books.reshape(len(books), parts, -1).transpose(1, 0, 2)
    entries = books.shape[1]
    keep, moved, state = min(keep, entries), None, vectors
    for _ in range(rounds):
        before, state = state, state.mapInArrow(_assign(books, moved, keep), STATE).persist()
        totals = state.select("whole", "near", "looked").mapInArrow(_part_sums(parts, entries), "part int, entry int, place int, total bigint")
        sums, depth = np.zeros((parts, entries, books.shape[2] + 1), np.int64), np.zeros(entries + 2)
        for r in totals.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
            if r.part < 0:
                depth[r.entry] = r.total
            else:
                sums[r.part, r.entry, r.place] = r.total
        if before is not vectors:
            before.unpersist()
            served = int(np.searchsorted(np.cumsum(depth), SERVED * depth.sum()))
            keep = min(keep, max(served, 2))
        n = sums[:, :, :1]
        new = np.where(n > 0, sums[:, :, 1:] // np.maximum(n, 1), books)
        moved = np.sqrt(((new - books) ** 2).sum(axis=2)) * (1 + SLACK)
        books = new

    final = state.mapInArrow(_assign(books, moved, keep), STATE).mapInArrow(_codes(books), "vec_id bigint, label bigint, codes array<int>, error bigint")
    final = materialize(final)
    state.unpersist()
    return final, books


def _codes(books: np.ndarray):
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            codes = matrix(batch.column(3)).reshape(n, parts, -1)[:, :, 0]
            gap = matrix(batch.column(2)).reshape(n, parts, -1) - books[np.arange(parts), codes]
            lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * parts, codes.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists, pa.array((gap**2).sum(axis=(1, 2)))], names=["vec_id", "label", "codes", "error"])

    return run


def decompress(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors, in whole numbers, that rows of codes stand for."""
    return books[np.arange(len(books)), codes].reshape(len(codes), -1)
