"""Hard negatives and vector codes against plain versions, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm.hard_negatives import hard_negatives, packed_products
from dimforge.llm.vector_codes import compress_vectors, decompress

SCHEMA = "vec_id bigint, label int, embedding array<float>, cell int, score double"


def made_up(n, width=16, seed=1):
    """Vectors around a few centres, with odd rows: no label, no vector, holes, ties and repeats."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, width))
    rows = [(int(k), int(rng.integers(4)), (centres[k % 5] + rng.normal(0, 0.05, width)).tolist()) for k in rng.permutation(n)]
    rows += [(n, None, rows[0][2]), (n + 1, 1, None), (n + 2, 1, [float("nan")] * width), (n + 3, 2, [None] * width), (n + 4, 2, [float("inf")] * width)]
    rows += [(n + 5, rows[0][1], rows[0][2]), (n + 6, (rows[0][1] + 1) % 4, rows[0][2])]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, 7, 0.5) for r in rows], SCHEMA)


def usable(rows, scale):
    rows = sorted(r for r in rows if r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2]))
    whole = np.floor(scale * np.array([r[2] for r in rows], np.float32).astype(float)).astype(np.int64)
    return np.array([r[0] for r in rows]), [r[1] for r in rows], whole


@pytest.mark.parametrize("largest", [1, 130, 50_000, 1 << 26])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-largest, largest, (7, 24)), rng.integers(-largest, largest, (23, 24))
    assert (packed_products(a, b) == a @ b.T).all()


def test_hard_negatives_equal_a_full_search(spark):
    rows = made_up(300)
    ids, labels, whole = usable([r for r in rows if r[1] is not None], 256)
    expected = set()
    for i in np.nonzero(ids % 10 == 0)[0]:
        score = whole @ whole[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            below = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            expected |= {(ids[i], ids[p], r + 1, ids[j], score[p], score[j]) for r, j in enumerate(below[:5])}
    got = hard_negatives(frame(spark, rows + rows[:40]), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(expected) > 100
    assert {tuple(r) for r in got} == expected


def test_hard_negatives_without_rows_or_anchors(spark):
    assert hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert hard_negatives(frame(spark, made_up(20)), F.lit(False)).count() == 0


def plain_codebooks(whole, parts, entries, rounds):
    cut = whole.reshape(len(whole), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        far = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for p in range(parts if k < rounds else 0):
            for e in range(books.shape[1]):
                if (own := cut[codes[:, p] == e, p]).size:
                    books[p, e] = own.sum(axis=0) // len(own)
    return codes, far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("n, entries, rounds", [(400, 16, 6), (9, 16, 3), (200, 5, 12)])
def test_codes_equal_plain_k_means(spark, n, entries, rounds):
    rows = made_up(n, seed=n)
    ids, _, whole = usable(rows, 4096)
    codes, error, books = plain_codebooks(whole, 4, entries, rounds)
    got, learned = compress_vectors(frame(spark, rows), parts=4, entries=entries, rounds=rounds)
    got = sorted(got.collect())
    assert (learned == books).all()
    assert [r.vec_id for r in got] == ids.tolist()
    assert (np.array([r.codes for r in got]) == codes).all()
    assert [r.error for r in got] == error.tolist()
    assert (((decompress(codes, learned) - whole) ** 2).sum(axis=1) == error).all()


def test_codes_of_an_empty_table_and_of_repeated_rows(spark):
    assert compress_vectors(frame(spark, []))[0].count() == 0
    rows = [(k // 2, 0, [float(k // 2)] * 8) for k in range(12)]
    got, books = compress_vectors(frame(spark, rows), parts=2, entries=4)
    assert books.shape == (2, 4, 4) and got.count() == 12
