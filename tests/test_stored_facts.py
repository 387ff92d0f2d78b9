"""Stored facts that are corrected, extended and compacted in part: nothing else is written or changes."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from dimforge.operators.scd1 import diff_by_key
from dimforge.plans import dimensions as D
from dimforge.plans import facts as FCT
from dimforge.plans import mart
from dimforge.plans import warehouse as W
from dimforge.plans.build import DEFAULT_LOAD_TS
from dimforge.plans.model import BUSINESS_KEYS, LOAD_ORDER
from dimforge.sources.reader import Sources

LINE_COLUMNS = ["order_line_bk", "order_id_bk", "fk_date", "fk_time", "price", "total_price"]


@pytest.fixture(scope="module")
def src(spark, data_root):
    return Sources(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def dimensions(spark, src):
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    W.WarehouseLoader(spark, root, DEFAULT_LOAD_TS, quarantine=False).load_dimensions(src)
    return root


@pytest.fixture
def loader(spark, dimensions):
    """A warehouse of its own for each test, with loaded dimensions and empty facts."""
    root = shutil.copytree(dimensions, f"{tempfile.mkdtemp(prefix='/tmp/run-')}/warehouse")
    return W.WarehouseLoader(spark, root, DEFAULT_LOAD_TS, quarantine=False)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def files_by_month(df):
    out = {}
    for f in df.inputFiles():
        out.setdefault(f.split("month=")[1].split("/")[0], set()).add(f)
    return out


def test_reload_of_a_month_leaves_the_others_alone(loader, src):
    loader.load_lines(src)
    good = loader.current("fact_order_line")
    expected, files = rows(good), files_by_month(good)
    month = "202411"
    # A made-up price feed that went wrong: prices of one month are doubled, and every fifth is missing.
    wrong = F.when(F.col("line_id") % 5 > 0, F.col("price") * 2).cast("decimal(10,2)")
    loader.reload_line_month(src.replace(order_line=src["order_line"].withColumn("price", wrong)), 2024, 11)
    now = loader.current("fact_order_line")
    assert len(rows(now)) < len(expected) and loader.store.read(W.LINE_REJECTS).where("reason = 'null_price'").count() > 0
    after = files_by_month(now)
    assert {m: f for m, f in after.items() if m != month} == {m: f for m, f in files.items() if m != month}
    assert not after[month] & files[month]
    kept = {r.order_line_bk: r.sales_order_pk for r in good.collect()}
    assert all(kept[r.order_line_bk] == r.sales_order_pk for r in now.collect())

    for _ in range(2):
        loader.reload_line_month(src, 2024, 11)
        assert rows(loader.current("fact_order_line"), *LINE_COLUMNS) == rows(good, *LINE_COLUMNS)
    plan = loader.lines_of_months(202411, 202411)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_reload_refuses_lines_stored_in_another_month(loader, src):
    loader.load_lines(src)
    moved = src["cust_order"].withColumn("order_date", F.expr("order_date - interval 1 month"))
    with pytest.raises(W.IntegrityError):
        loader.reload_line_month(src.replace(cust_order=moved), 2024, 10)


def test_rejected_lines_are_loaded_once_their_books_arrive(loader, src, spark):
    late = F.coalesce(F.col("book_id") % 10 == 0, F.lit(False))
    early = W.WarehouseLoader(spark, tempfile.mkdtemp(prefix="/tmp/run-"), DEFAULT_LOAD_TS, quarantine=False)
    early.load_dimensions(src.replace(book=src["book"].where(~late)))
    early.load_lines(src)
    stored, rejected = set(early.current("fact_order_line").collect()), early.store.read(W.LINE_REJECTS).count()
    early.upsert_dimension("dim_book", D.book_rows(src.replace(book=src["book"].where(late))))
    result = early.replay_rejects(src).collect()
    assert len(result) == rejected
    assert {r.reason_before for r in result if r.loaded} == {"no_book"} and all(r.loaded == (r.reason_after is None) for r in result)

    loader.load_lines(src)
    for _ in range(2):
        now = early.current("fact_order_line").collect()
        assert stored < set(now) and len({r.sales_order_pk for r in now}) == len(now)
        assert rows(early.current("fact_order_line"), *LINE_COLUMNS) == rows(loader.current("fact_order_line"), *LINE_COLUMNS)
        assert rows(early.store.read(W.LINE_REJECTS)) == rows(loader.store.read(W.LINE_REJECTS))
        assert not any(r.loaded for r in early.replay_rejects(src).collect())


def test_lifecycle_refresh_writes_only_changed_orders(loader, src):
    table = "fact_order_life_cycle"
    history = src["order_history"]
    first = loader.refresh_lifecycle(src.replace(order_history=history.where("recorded_at < timestamp_ntz'2024-07-01'")))
    before, files = {r.order_bk: r for r in first.collect()}, set(first.inputFiles())
    after = {r.order_bk: r for r in loader.refresh_lifecycle(src).collect()}
    whole = FCT.fact_order_life_cycle(src, loader.published_dimensions(), first)
    assert {r.order_bk: r[1:] for r in whole.collect()}.keys() == after.keys()

    version = loader.store.current_version(table)
    written = {r.order_bk for r in loader.store.read_staged(table, version, W.WAREHOUSE_SCHEMAS[table]).collect()}
    assert written == {k for k in after if before.get(k) != after[k]} and len(written) < len(after) / 2
    assert files < set(loader.current(table).inputFiles())

    filled = lambda r: {c.removeprefix("fk_date_").removeprefix("ordered_") for c, v in (r.asDict() if r else {}).items() if c.startswith("fk_date_") and v}
    feed = loader.store.read(W.LIFECYCLE_CHANGES).collect()
    assert {(r.order_id, r.milestone) for r in feed} == {(k, m) for k in after for m in filled(after[k]) - filled(before.get(k))}
    assert all((r.change == "opened") == (r.order_id not in before) for r in feed)
    again = {r.order_bk: r for r in loader.refresh_lifecycle(src).collect()}
    assert again == after and loader.store.read(W.LIFECYCLE_CHANGES).count() == 0


def test_mart_counts_only_changed_months_again(loader, src):
    loader.load_lines(src.replace(order_line=src["order_line"].where("line_id % 4 > 0")))
    assert len(mart.refresh_sales(loader)) > 60 and mart.refresh_sales(loader) == []
    loader.reload_line_month(src, 2024, 6)
    assert mart.refresh_sales(loader) == ["month=202406"]
    loader.load_lines(src)
    mart.refresh_sales(loader)
    fresh = mart.daily_sales(loader.current("fact_order_line"), loader.published_dimensions())
    columns = ["dimension", "member_id", "city", "day", "units", "orders", "revenue", "weighted_revenue"]
    assert rows(loader.store.read(mart.DAILY), *columns) == rows(fresh, *columns)

    lines = loader.current("fact_order_line")
    years = {(r.y, r.o, r.n, r.s) for r in lines.groupBy(F.expr("fk_date div 10000").alias("y")).agg(F.count_distinct("order_id_bk").alias("o"), F.sum("qty").alias("n"), F.sum("total_price").alias("s")).collect()}
    total = mart.sales_mart(loader).where("period = 'year' and dimension = 'country'").groupBy(F.year("period_start")).agg(F.sum("orders"), F.sum("units"), F.sum("revenue"))
    assert {tuple(r) for r in total.collect()} == years


def test_sales_travel_before_they_are_repeated_for_members_and_periods(loader, src):
    loader.load_lines(src)
    mart.refresh_sales(loader)
    for totals in (mart.daily_sales(loader.current("fact_order_line"), loader.published_dimensions()), mart.sales_mart(loader)):
        after, before = totals._jdf.queryExecution().executedPlan().toString().split("Generate", 1)
        assert "Exchange" not in after and "Exchange" in before


def test_compaction_keeps_rows_and_readers(loader, src):
    for k in range(3):
        loader.load_lines(src.replace(order_line=src["order_line"].where(F.col("order_id") % 3 == k)))
    before = loader.current("fact_order_line")
    expected, folders = rows(before), len(before.inputFiles())
    assert loader.compact_lines() > 60
    after = loader.current("fact_order_line")
    assert rows(after) == expected and len(after.inputFiles()) < folders / 2
    assert rows(before) == expected  # a reader of the version before finishes
    assert loader.compact_lines() == 0


def test_a_later_load_looks_up_only_the_orders_of_new_lines(spark, src, loader, monkeypatch):
    dims, looked_up = loader.published_dimensions(), []
    classify = FCT.classified_lines
    monkeypatch.setattr(FCT, "classified_lines", lambda s, d: looked_up.append(s["cust_order"]) or classify(s, d))
    stored = FCT.fact_order_line_build(src.replace(order_line=src["order_line"].where("order_id % 10 > 0")), dims)[0]
    new, rejects = FCT.fact_order_line_build(src, dims, stored)
    late = src["order_line"].join(stored, F.col("line_id") == F.col("order_line_bk"), "left_anti")
    orders = src["cust_order"].join(late, "order_id", "left_semi").select("order_id")
    assert rows(looked_up[1], "order_id") == rows(orders)
    assert new.count() + rejects.count() == late.count() > 0


def test_foreign_keys_are_checked_without_collecting_a_growing_dimension(spark):
    lines = spark.createDataFrame([(1, 1, 5), (2, 2, 6), (3, 3, 6), (4, 4, None)], "sales_order_pk bigint, order_line_bk bigint, fk_book bigint")
    every = lines.select("*", *[F.lit(1).alias(c) for c in W.required_columns("fact_order_line") if c not in lines.columns])
    found = W.table_violations("fact_order_line", every, {"dim_book": spark.createDataFrame([(5,)], "book_key_pk bigint")})
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.check_name: r.violations for r in found.collect()} == {"unique": 0, "foreign_key": 2, "not_null": 1, "domain": 0}


def test_versions_are_compared_without_the_files_they_share(spark, src, loader):
    loader.load_lines(src.replace(order_line=src["order_line"].where("line_id % 3 > 0")))
    loader.refresh_lifecycle(src.replace(order_history=src["order_history"].where("history_id % 3 > 0")))
    before = {t: loader.store.current_version(t) for t in LOAD_ORDER}
    assert W.compare_versions(spark, loader.store.root, before).inputFiles() == []
    loader.load_lines(src)
    loader.refresh_lifecycle(src)
    found = {r.table_name: tuple(r)[1:] for r in W.compare_versions(spark, loader.store.root, before).collect()}
    for table in LOAD_ORDER:
        whole = diff_by_key(W.read_published(loader.store, table, before[table]), loader.current(table), BUSINESS_KEYS[table])
        assert found[table] == tuple(whole.first())
    assert found["fact_order_line"][0] > 0 and found["fact_order_life_cycle"][1] > 0


def test_foreign_keys_are_grouped_before_they_are_looked_up(spark):
    lines = spark.range(6).select(*[(F.col("id") % 3).alias(c) for c in W.required_columns("fact_order_line")])
    found = W.table_violations("fact_order_line", lines, {"dim_book": spark.range(2).withColumnRenamed("id", "book_key_pk")})
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [__k" in plan[plan.rindex("Join") :]
    assert {r.check_name: r.violations for r in found.collect()}["foreign_key"] == 2
