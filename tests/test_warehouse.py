"""Stored tables: atomic publish, typed staging of dirty sources, and a load that is its own rerun."""

import os
import tempfile

from pyspark.sql import functions as F

from dimforge.plans import queries as Q
from dimforge.plans import warehouse as W
from dimforge.plans.build import DEFAULT_LOAD_TS
from dimforge.sources.reader import Sources
from dimforge.sources.store import TableStore


def test_a_staged_version_is_invisible_until_committed(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="/tmp/run-"))
    store.publish("t", spark.createDataFrame([(1,), (2,)], "k bigint"))
    staged = store.stage("t", spark.createDataFrame([(3,)], "k bigint"))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]
    store.commit("t", staged)
    assert [r.k for r in store.read("t").collect()] == [3]
    assert store.versions("t") == [(1, True), (2, True)]


def test_an_append_adds_rows_and_leaves_stored_files_alone(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="/tmp/run-"))
    for k in (1, 2, 3):
        before = store.read("t").inputFiles() if k > 1 else []
        store.commit("t", store.stage("t", spark.createDataFrame([(k,)], "k bigint")), append=True)
        assert set(before) < set(store.read("t").inputFiles())
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    assert sorted(r.k for r in store.read("t", version=2).collect()) == [1, 2]
    store.publish("t", spark.createDataFrame([(9,)], "k bigint"))
    assert [r.k for r in store.read("t").collect()] == [9]


def test_a_second_load_appends_lines_and_rejects_no_stored_one(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    lines = src["order_line"]
    first = src.replace(order_line=lines.where("line_id % 3 > 0"))
    loader = W.WarehouseLoader(spark, root, DEFAULT_LOAD_TS)
    summary = {r.table_name: r for r in loader.run(first).collect()}
    kept_out = W.quarantine_report(spark, root).collect()
    for table, row in summary.items():
        assert sum(r.row_count for r in kept_out if r.table_name == table) == row.rows_quarantined
    stored = loader.current("fact_order_line")
    files, rows = set(stored.inputFiles()), set(stored.collect())

    # Prices of stored lines go missing, which would reject them if they were looked at again.
    changed = lines.withColumn("price", F.when(F.col("line_id") % 3 == 0, F.col("price")))
    loader.load_facts(src.replace(order_line=changed))
    now = loader.current("fact_order_line")
    assert files < set(now.inputFiles())
    after = now.collect()
    assert rows < set(after) and len({r.sales_order_pk for r in after}) == len(after)
    rejected = {r.line_id for r in loader.store.read("rejects_fact_order_line").collect()}
    assert not rejected & {r.order_line_bk for r in after}


def test_ingest_accounts_for_every_dirty_row(spark, data_root):
    summary = Q.source_ingest(spark, os.path.join(data_root, "odd")).collect()
    assert len(summary) == 12
    for r in summary:
        assert r.rows_read == r.rows_kept + r.rows_repeated + r.rows_quarantined
    by_table = {r.table_name: r for r in summary}
    assert by_table["order_history"].rows_repeated > 0


def test_dimension_load_stores_what_the_builders_build(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    counts = {r.table_name: r.row_count for r in Q.dimension_load(spark, source_dir).collect()}
    assert counts["dim_date"] == 2557 and counts["dim_time"] == 86400
    assert counts["dim_customer"] == Q.dim_customer(spark, source_dir).count()
    assert counts["dim_book_author"] == Q.dim_book_author(spark, source_dir).count()
