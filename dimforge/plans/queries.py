"""Named jobs over a source extract: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one Parquet file per source table (``<table>.parquet``).
These are the entry points a scheduler or notebook calls; the work itself
lives in the dimension, fact, report and quality modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.keys import date_key, in_calendar, time_key
from dimforge.plans import analytics as A
from dimforge.plans import customers as C
from dimforge.plans import dimensions as D
from dimforge.plans import facts as FCT
from dimforge.plans import quality as Q
from dimforge.plans import mart as MT
from dimforge.plans import reports as R
from dimforge.plans import warehouse as W
from dimforge.plans.build import DEFAULT_LOAD_TS, build_dimensions, order_dimensions, report_dimensions
from dimforge.plans.calendar import dim_date as _dim_date
from dimforge.plans.calendar import dim_time as _dim_time
from dimforge.plans.model import Dimensions
from dimforge.plans.runtime import materialize, scratch_root
from dimforge.sources.reader import Sources
from dimforge.sources.store import TableStore


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _line(src: Sources, dims: Dimensions) -> DataFrame:
    return FCT.report_lines(src, dims)


def _life(src: Sources, dims: Dimensions) -> DataFrame:
    return FCT.report_lifecycle(src, dims)


# --- dimensions --------------------------------------------------------------------


def dim_ship_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_ship_method(_src(spark, source_dir))


def dim_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_address(_src(spark, source_dir))


def dim_cust_add(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return D.dim_cust_add(src, D.dim_address(src))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return D.dim_customer(src, D.dim_address(src))


def dim_author(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_author(_src(spark, source_dir))


def dim_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_book(_src(spark, source_dir))


def dim_book_author(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return D.dim_book_author(src, D.dim_book(src), D.dim_author(src), DEFAULT_LOAD_TS)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dim_date(spark)


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dim_time(spark)


# --- facts ----------------------------------------------------------------------------


def fact_order_line(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return FCT.fact_order_line(src, order_dimensions(src))


def fact_order_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return FCT.fact_order_line_rejects(src, order_dimensions(src))


def lifecycle_open(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return FCT.lifecycle_open(src, order_dimensions(src))


def fact_order_life_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return FCT.fact_order_life_cycle(src, order_dimensions(src))


def order_date_time_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date and time keys of every order timestamp and whether the date is in the calendar."""
    orders = _src(spark, source_dir)["cust_order"]
    return orders.select(
        "order_id",
        date_key("order_date").alias("date_sk"),
        time_key("order_date").alias("time_sk"),
        F.coalesce(in_calendar("order_date"), F.lit(False)).alias("in_calendar"),
    )


# --- sales reports ----------------------------------------------------------------------


def _line_report(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        src = _src(spark, source_dir)
        dims = report_dimensions(src)
        return fn(_line(src, dims), dims)

    run.__doc__ = fn.__doc__
    run.__name__ = fn.__name__
    return run


sales_by_book = _line_report(R.sales_by_book)
sales_by_language = _line_report(R.sales_by_language)
sales_by_publisher = _line_report(R.sales_by_publisher)
geo_sales = _line_report(R.geo_sales)
shipping_cost_analysis = _line_report(R.shipping_cost_analysis)
top_books_by_month = _line_report(R.top_books_by_month)
book_sales_running_total = _line_report(R.book_sales_running_total)
publisher_language_cube = _line_report(R.publisher_language_cube)
customer_rfm = _line_report(R.customer_rfm)
first_purchase_books = _line_report(R.first_purchase_books)
co_purchased_books = _line_report(R.co_purchased_books)
customer_lifetime_value = _line_report(R.customer_lifetime_value)
order_charge_split = _line_report(R.order_charge_split)
approx_top_books_by_month = _line_report(R.approx_top_books_by_month)
approx_distinct_customers_by_book_month = _line_report(R.approx_distinct_customers_by_book_month)


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return R.monthly_revenue_growth(_line(src, report_dimensions(src)))


def order_value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return R.order_value_histogram(_line(src, report_dimensions(src)))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return R.customer_cohort_retention(_line(src, report_dimensions(src)))


def sales_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return R.sales_by_weekday_hour(_line(src, report_dimensions(src)), _dim_date(spark), _dim_time(spark))


sales_by_author = _line_report(R.sales_by_author)
author_revenue_weighted = _line_report(R.author_revenue_weighted)
author_rank_by_year = _line_report(R.author_rank_by_year)


# --- lifecycle reports ------------------------------------------------------------------


def _life_report(fn, with_dims: bool = True):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        src = _src(spark, source_dir)
        dims = report_dimensions(src)
        life = _life(src, dims)
        return fn(life, dims) if with_dims else fn(life)

    run.__doc__ = fn.__doc__
    run.__name__ = fn.__name__
    return run


order_funnel = _life_report(R.order_funnel, with_dims=False)
stalled_orders = _life_report(R.stalled_orders, with_dims=False)
order_status_as_of = _life_report(R.order_status_as_of, with_dims=False)
daily_order_backlog = _life_report(R.daily_order_backlog, with_dims=False)
delivery_time_patterns = _life_report(R.delivery_time_patterns)
approx_delivery_time_quantiles = _life_report(R.approx_delivery_time_quantiles)
milestone_durations = _life_report(R.milestone_durations)
delivery_sla_by_method = _life_report(R.delivery_sla_by_method)


def _both_facts(fn, with_dims: bool = True):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        src = _src(spark, source_dir)
        dims = report_dimensions(src)
        line, life = _line(src, dims), _life(src, dims)
        return fn(line, life, dims) if with_dims else fn(line, life)

    run.__doc__ = fn.__doc__
    run.__name__ = fn.__name__
    return run


drill_across = _both_facts(R.drill_across)
customer_order_history = _both_facts(R.customer_order_history)
buyer_features_at_order = _both_facts(R.buyer_features_at_order)
revenue_by_outcome = _both_facts(R.revenue_by_outcome, with_dims=False)
orders_without_lines = _both_facts(R.orders_without_lines, with_dims=False)


def customer_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_addresses(report_dimensions(_src(spark, source_dir)))


def multi_address_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.multi_address_customers(report_dimensions(_src(spark, source_dir)))


def customer_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with the accounts, orders and revenue of everyone who shares their email."""
    src = _src(spark, source_dir)
    dims = report_dimensions(src)
    return C.merge_customers(TableStore(spark, scratch_root(spark, "accounts")), src["store_customer"], _line(src, dims), dims)


# --- quality --------------------------------------------------------------------------------


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.source_duplicate_keys(_src(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.source_orphans(_src(spark, source_dir))


def _dimension_tables(src: Sources) -> dict[str, DataFrame]:
    dims = build_dimensions(src)
    return {
        "dim_ship_method": dims.ship_method,
        "dim_address": dims.address,
        "dim_cust_add": dims.cust_add,
        "dim_customer": dims.customer,
        "dim_author": dims.author,
        "dim_book": dims.book,
        "dim_book_author": dims.book_author,
    }


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dimension_null_counts(_dimension_tables(_src(spark, source_dir)))


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dimension_overlong_text(_dimension_tables(_src(spark, source_dir)))


def isbn_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.isbn_validation(_src(spark, source_dir))


def late_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.late_event_audit(_src(spark, source_dir))


def duplicate_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_event_report(_src(spark, source_dir))


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_customer_emails(_src(spark, source_dir))


def duplicate_author_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_author_names(_src(spark, source_dir))


def status_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.status_transition_matrix(_src(spark, source_dir))


# --- stored warehouse ---------------------------------------------------------------------


def source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging of the twelve sources with repeats collapsed and conflicts quarantined."""
    from dimforge.sources.ingest import ingest_sources

    return ingest_sources(spark, source_dir, scratch_root(spark, "staging"))


def dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.dimension_load(spark, _src(spark, source_dir), scratch_root(spark, "dimensions"), DEFAULT_LOAD_TS)


def fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.fact_load(spark, _src(spark, source_dir), scratch_root(spark, "facts"), DEFAULT_LOAD_TS)


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored sales totals by day, month, quarter and year, which reports read without the order lines."""
    src, loader = _src(spark, source_dir), W.WarehouseLoader(spark, scratch_root(spark, "mart"), DEFAULT_LOAD_TS, quarantine=False)
    loader.load_lines(src, loader.load_dimensions(src))
    MT.refresh_sales(loader)
    return MT.sales_mart(loader)


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.warehouse_load(spark, _src(spark, source_dir), scratch_root(spark, "warehouse"), DEFAULT_LOAD_TS)


def warehouse_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_root(spark, "rerun")
    later = DEFAULT_LOAD_TS.replace(day=2)
    return W.warehouse_rerun(spark, _src(spark, source_dir), root, DEFAULT_LOAD_TS, later)


def warehouse_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_root(spark, "integrity")
    W.warehouse_load(spark, _src(spark, source_dir), root, DEFAULT_LOAD_TS)
    return W.integrity_report(spark, root)


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that a whole warehouse load keeps out, counted per table and reason."""
    root = scratch_root(spark, "quarantine")
    W.warehouse_load(spark, _src(spark, source_dir), root, DEFAULT_LOAD_TS)
    return W.quarantine_report(spark, root)


# --- analytics ---------------------------------------------------------------------------------


def coauthor_components(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return A.coauthor_components(D.dim_book_author(src, D.dim_book(src), D.dim_author(src), DEFAULT_LOAD_TS))


def copurchase_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    dims = report_dimensions(src)
    return A.copurchase_pagerank(materialize(R.co_purchased_books(_line(src, dims), dims)))


def approx_top_books(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.heavy_hitter_books(_src(spark, source_dir)["order_line"])


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    dims = report_dimensions(src)
    return A.customer_segments(R.customer_rfm(_line(src, dims), dims))


# --- models ------------------------------------------------------------------------------------


def _model_inputs(src: Sources):
    dims = report_dimensions(src)
    return _line(src, dims), _life(src, dims), src["cust_order"], dims
