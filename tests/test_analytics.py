"""Graph and sketch analytics against brute-force answers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.plans import queries as Q
from dimforge.plans import reports as R
from dimforge.plans.analytics import coauthor_components, heavy_hitter_books, pagerank
from dimforge.plans.build import report_dimensions
from dimforge.plans.facts import report_lines
from dimforge.sources import Sources


def test_components_match_union_find(spark):
    pairs = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 13), (4, 14), (4, 15), (5, 15), (6, 16)]
    bridge = spark.createDataFrame(pairs, "book_bk bigint, author_bk bigint")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_book = {}
    for b, a in pairs:
        find(a)
        if b in by_book:
            ra, rb = find(a), find(by_book[b])
            parent[max(ra, rb)] = min(ra, rb)
        by_book[b] = a
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.author_id: (r.component_id, r.component_size) for r in coauthor_components(bridge).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark):
    edges = [(1, 2, 3), (2, 3, 1), (1, 3, 2), (3, 4, 5), (4, 5, 1)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "a bigint, b bigint, w bigint")).collect()}
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in edges:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    m = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    r = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    for node, i in idx.items():
        assert abs(got[node] - r[i]) <= 1e-9 * max(1.0, r[i])
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_heavy_hitters_bounds(spark, data_root):
    # Made-up skew: book 1 on a third of the rows, a few mid-size books, a long tail.
    rows = [(i, 1) for i in range(3000)] + [(3000 + i, 2 + i % 5) for i in range(700)]
    rows += [(4000 + i, 100 + i) for i in range(5300)]
    lines = spark.createDataFrame(rows, "line_id bigint, book_id bigint").repartition(7)
    n = len(rows)
    counts = {}
    for _, b in rows:
        counts[b] = counts.get(b, 0) + 1
    got = {r.book_id: r.est_lines for r in heavy_hitter_books(lines).collect()}
    for b, c in counts.items():
        if c >= 0.01 * n:
            assert b in got
        if c < 0.009 * n:
            assert b not in got
    for b, est in got.items():
        assert abs(est - counts[b]) <= 0.001 * n


def test_top_books_on_real_lines(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    got = {r.book_id: r.est_lines for r in Q.approx_top_books(spark, src).collect()}
    lines = spark.read.parquet(os.path.join(src, "order_line.parquet"))
    n = lines.count()
    exact = {r.book_id: r.c for r in lines.groupBy("book_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[b] >= 0.009 * n and abs(got[b] - exact[b]) <= 0.001 * n for b in got)


def test_long_chain_of_authors_is_one_group(spark):
    chain = [(k, a) for k in range(150) for a in (k, k + 1)]
    got = coauthor_components(spark.createDataFrame(chain, "book_bk bigint, author_bk bigint")).collect()
    assert {(r.component_id, r.component_size) for r in got} == {(0, 151)}


def test_pagerank_fails_if_it_has_not_converged(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 4, 5)], "a bigint, b bigint, w bigint")
    with pytest.raises(RuntimeError, match="converged"):
        pagerank(edges, max_rounds=2)



def test_heavy_books_of_each_month(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    dims = report_dimensions(Sources(spark, source_dir))
    line = report_lines(Sources(spark, source_dir), dims)
    exact, total = {}, {}
    for year_month, book, n in line.groupBy(F.floor(F.col("fk_date") / 100), "fk_book").count().collect():
        exact[year_month, book] = n
        total[year_month] = total.get(year_month, 0) + n
    found = {(r.year * 100 + r.month, r.book_id): r for r in R.approx_top_books_by_month(line, dims).collect()}
    assert all(key in found for key, n in exact.items() if n >= 0.01 * total[key[0]])
    for key, r in found.items():
        assert exact[key] >= 0.009 * total[key[0]] and r.month_lines == total[key[0]]
        assert abs(r.est_lines - exact[key]) <= 0.001 * r.month_lines


def test_no_ranks_and_no_shares_without_rows(spark):
    from dimforge.plans.analytics import copurchase_pagerank
    from dimforge.plans.model import WAREHOUSE_SCHEMAS
    from dimforge.plans.reports import order_funnel

    assert copurchase_pagerank(spark.createDataFrame([], "book_a bigint, book_b bigint, orders bigint")).count() == 0
    funnel = order_funnel(spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_order_life_cycle"])).collect()
    assert [(r.step, r.orders, r.share) for r in funnel] == [(k, 0, None) for k in range(1, 7)]
