"""Reports over the warehouse: sales, attribution, geography, shipping, customers and lifecycle.

Every report aggregates the fact on its narrow surrogate keys first and joins
descriptive dimension columns afterwards, so joins see aggregated rows rather
than every line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.keys import fixed_time
from dimforge.functions.keys import keys_to_timestamp, seconds_between
from dimforge.operators.lookup import pick_one_per_group
from dimforge.operators.stats import exact_median, min_rank
from dimforge.plans.model import Dimensions
from dimforge.plans.runtime import materialize
from dimforge.sources.schemas import MILESTONE_NAMES, MILESTONE_STATUS

REVENUE = "decimal(20,2)"

# Snapshot column stem of each reported milestone name.
_STEM = dict(zip(MILESTONE_NAMES, MILESTONE_STATUS))


def _year(date_sk: str = "fk_date") -> Column:
    return F.floor(F.col(date_sk) / 10000).cast("int")


def _month(date_sk: str = "fk_date") -> Column:
    return (F.floor(F.col(date_sk) / 100) % 100).cast("int")


def _sales_measures() -> list[Column]:
    return [
        F.sum("qty").cast("bigint").alias("units"),
        F.count_distinct("order_id_bk").alias("orders"),
        F.sum("total_price").cast(REVENUE).alias("revenue"),
    ]


def _per_order(line: DataFrame) -> DataFrame:
    """One row per order with its order-level keys and revenue.

    Method, date, time, address and buyer are the order's, so a report that
    groups by them counts orders with a plain count instead of a distinct count.
    """
    return line.groupBy("order_id_bk", "fk_ship_method", "fk_date", "fk_time", "fk_address", "fk_customer").agg(
        F.sum("total_price").alias("total_price")
    )


def _with_period(line: DataFrame) -> DataFrame:
    return line.withColumn("year", _year()).withColumn("month", _month())


# --- sales -----------------------------------------------------------------------


# Calendar columns each reporting period groups by.
PERIODS = {
    "day": ["year", "month", "day"],
    "month": ["year", "month"],
    "quarter": ["year", "quarter"],
    "year": ["year"],
}


def _period_columns(line: DataFrame, period: str) -> DataFrame:
    out = line.withColumn("year", _year())
    if period in ("month", "day"):
        out = out.withColumn("month", _month())
    if period == "day":
        out = out.withColumn("day", (F.col("fk_date") % 100).cast("int"))
    if period == "quarter":
        out = out.withColumn("quarter", (F.floor((_month() - 1) / 3) + 1).cast("int"))
    return out


def _in_range(line: DataFrame, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    """Lines whose date key lies in ``[start, end]`` (either bound optional); keys compare as integers."""
    if start is not None:
        line = line.where(F.col("fk_date") >= start.year * 10000 + start.month * 100 + start.day)
    if end is not None:
        line = line.where(F.col("fk_date") <= end.year * 10000 + end.month * 100 + end.day)
    return line


def sales_by(
    line: DataFrame,
    dims: Dimensions,
    by: str,
    period: str = "month",
    start: _dt.date | None = None,
    end: _dt.date | None = None,
) -> DataFrame:
    """Units, distinct orders and revenue per ``by`` (book, author, language or publisher) and period.

    ``period`` is day, month, quarter or year; ``start`` and ``end`` limit the
    order dates. Authors get full credit for every co-written line, so author
    totals exceed the line fact. Lines are aggregated on surrogate keys first
    and descriptive columns are joined to the aggregate.
    """
    cols = PERIODS[period]
    lines = _period_columns(_in_range(line, start, end), period)
    if by == "book":
        agg = lines.groupBy("fk_book", *cols).agg(*_sales_measures())
        books = dims.book.select(F.col("book_key_pk").alias("fk_book"), F.col("book_id_bk").alias("book_id"), "title")
        return agg.join(books, "fk_book").select("book_id", "title", *cols, "units", "orders", "revenue")
    if by == "author":
        bridge = dims.book_author.select(F.col("book_key_fk").alias("fk_book"), "author_key_fk")
        agg = (
            lines.join(bridge, "fk_book")
            .groupBy("author_key_fk", *cols)
            .agg(*_sales_measures())
        )
        authors = dims.author.select(
            F.col("author_pk").alias("author_key_fk"), F.col("author_bk").alias("author_id"), "author_name"
        )
        return agg.join(authors, "author_key_fk").select("author_id", "author_name", *cols, "units", "orders", "revenue")
    if by == "language":
        agg = _book_attribute(lines, dims, ["language_id"]).groupBy("language_id", *cols).agg(*_sales_measures())
        langs = dims.book.select("language_id", "language_code", "language_name").dropDuplicates(["language_id"])
        return agg.join(langs, "language_id").select(
            "language_id", "language_code", "language_name", *cols, "units", "orders", "revenue"
        )
    if by == "publisher":
        agg = _book_attribute(lines, dims, ["publisher_id"]).groupBy("publisher_id", *cols).agg(*_sales_measures())
        pubs = dims.book.select("publisher_id", "publisher_name").dropDuplicates(["publisher_id"])
        return agg.join(pubs, "publisher_id").select("publisher_id", "publisher_name", *cols, "units", "orders", "revenue")
    raise ValueError(f"unknown grouping {by!r}")


def sales_by_book(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Units, distinct orders and revenue per book and calendar month."""
    return sales_by(line, dims, "book", "month")


def sales_by_author(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Units, orders and revenue per author and month; every co-author gets full credit."""
    return sales_by(line, dims, "author", "month")


def _book_attribute(line: DataFrame, dims: Dimensions, attrs: list[str]) -> DataFrame:
    books = dims.book.select(F.col("book_key_pk").alias("fk_book"), *attrs)
    return line.join(books, "fk_book")


def sales_by_language(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Units, orders and revenue per book language (by id) and month."""
    return sales_by(line, dims, "language", "month")


def sales_by_publisher(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Units, orders and revenue per publisher and year."""
    return sales_by(line, dims, "publisher", "year")


def sales_by_weekday_hour(line: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Distinct orders and revenue by ISO weekday and hour, via the date and time dimensions.

    Both dimensions have a fixed size (one row per calendar day and per second)
    and are broadcast.
    """
    d = F.broadcast(dim_date.select(F.col("date_sk").alias("fk_date"), "iso_weekday"))
    t = F.broadcast(dim_time.select(F.col("time_sk").alias("fk_time"), "hour"))
    return (
        _per_order(line)
        .join(d, "fk_date")
        .join(t, "fk_time")
        .groupBy("iso_weekday", "hour")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(REVENUE).alias("revenue"))
    )


def geo_sales(
    line: DataFrame, dims: Dimensions, start: _dt.date | None = None, end: _dt.date | None = None
) -> DataFrame:
    """Revenue, orders and customers per destination city, country subtotals and a grand total.

    Lines are first reduced to one row per order (an order has one destination
    and one buyer), so the rollup expands orders rather than lines and only the
    customer count needs a distinct aggregate. ``start`` and ``end`` limit the order dates.
    """
    addr = dims.address.select(F.col("address_pk").alias("fk_address"), "country_name", "city")
    per_order = (
        _in_range(line, start, end)
        .groupBy("order_id_bk", "fk_address", "fk_customer")
        .agg(F.sum("total_price").alias("__rev"))
        .join(addr, "fk_address")
    )
    rolled = per_order.rollup("country_name", "city").agg(
        F.grouping_id().alias("gid"),
        F.sum("__rev").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("fk_customer").alias("customers"),
    )
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country_name", "city", "revenue", "orders", "customers")


def top_books_by_month(line: DataFrame, dims: Dimensions, k: int = 10) -> DataFrame:
    """The ``k`` books with the highest revenue in each month (ties by book id).

    The filter on ``row_number`` lets Spark limit each month's candidates
    before the shuffle, so a month never gathers every book in one task.
    """
    rev = _with_period(line).groupBy("fk_book", "year", "month").agg(F.sum("total_price").cast(REVENUE).alias("revenue"))
    books = dims.book.select(F.col("book_key_pk").alias("fk_book"), F.col("book_id_bk").alias("book_id"))
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc(), F.col("book_id").asc())
    ranked = rev.join(books, "fk_book").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", "month", "rank", "book_id", "revenue")


def book_sales_running_total(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Monthly revenue per book with its running total; a window spans one book's months."""
    rev = _with_period(line).groupBy("fk_book", "year", "month").agg(F.sum("total_price").cast(REVENUE).alias("revenue"))
    books = dims.book.select(F.col("book_key_pk").alias("fk_book"), F.col("book_id_bk").alias("book_id"))
    w = Window.partitionBy("book_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rev.join(books, "fk_book")
        .withColumn("cumulative_revenue", F.sum("revenue").over(w).cast(REVENUE))
        .select("book_id", "year", "month", "revenue", "cumulative_revenue")
    )


def monthly_revenue_growth(line: DataFrame) -> DataFrame:
    """Revenue and orders per month with the change against the calendar month before."""
    monthly = _with_period(_per_order(line)).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(REVENUE).alias("revenue")
    )
    monthly = materialize(monthly.withColumn("__m", F.col("year") * 12 + F.col("month") - 1))  # read twice below
    prev = monthly.select((F.col("__m") + 1).alias("__m"), F.col("revenue").alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)).otherwise(
        ((F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).cast("double")
    )
    return monthly.join(prev, "__m", "left").select(
        "year", "month", "orders", "revenue", "prev_revenue", growth.alias("growth")
    )


def order_value_histogram(line: DataFrame, width: int = 10) -> DataFrame:
    """Orders and their value sum per bucket of ``width`` currency units of order value."""
    values = line.groupBy("order_id_bk").agg(F.sum("total_price").alias("value"))
    low = (F.floor(F.col("value") / width) * width).cast(REVENUE)
    return (
        values.withColumn("bucket_low", low)
        .groupBy("bucket_low")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").cast(REVENUE).alias("value_sum"))
        .select("bucket_low", (F.col("bucket_low") + width).cast(REVENUE).alias("bucket_high"), "orders", "value_sum")
    )


def publisher_language_cube(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Revenue and units over the full cube of publisher, language and year, from yearly totals per book."""
    totals = line.groupBy("fk_book", _year().alias("year")).agg(F.sum("qty").alias("qty"), F.sum("total_price").alias("total_price"))
    cubed = (
        _book_attribute(totals, dims, ["publisher_id", "language_id"])
        .cube("publisher_id", "language_id", "year")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("qty").cast("bigint").alias("units"),
            F.sum("total_price").cast(REVENUE).alias("revenue"),
        )
    )
    return cubed.select("grouping_level", "publisher_id", "language_id", "year", "units", "revenue")


# --- attribution ----------------------------------------------------------------------


def _book_revenue(line: DataFrame, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    src = line.withColumn("year", _year()) if "year" in extra else line
    return src.groupBy("fk_book", *extra).agg(F.sum("total_price").alias("book_revenue"))


def author_revenue_weighted(
    line: DataFrame, dims: Dimensions, start: _dt.date | None = None, end: _dt.date | None = None
) -> DataFrame:
    """Revenue times the stored bridge weight, beside an exact cent split that preserves the total.

    The exact split divides each book's revenue in cents equally among its
    bridge authors; leftover cents go one each to the lowest author ids.
    ``start`` and ``end`` limit the order dates.
    """
    rev = _book_revenue(_in_range(line, start, end))
    bridge = dims.book_author.select(F.col("book_key_fk").alias("fk_book"), "author_key_fk", "author_bk", "weighting_factor")
    joined = rev.join(bridge, "fk_book")
    cents = (F.col("book_revenue") * 100).cast("decimal(38,0)")
    w_book = Window.partitionBy("fk_book")
    w_rank = Window.partitionBy("fk_book").orderBy("author_bk")
    split = (
        joined.withColumn("__k", F.count(F.lit(1)).over(w_book))
        .withColumn("__base", F.floor(cents / F.col("__k")))
        .withColumn("__rem", cents - F.col("__base") * F.col("__k"))
        .withColumn("__rank", F.row_number().over(w_rank))
        .withColumn("__cents", F.col("__base") + F.when(F.col("__rank") <= F.col("__rem"), 1).otherwise(0))
    )
    agg = split.groupBy("author_key_fk").agg(
        F.sum(F.col("book_revenue") * F.col("weighting_factor")).cast("decimal(24,4)").alias("weighted_revenue"),
        (F.sum("__cents") / 100).cast(REVENUE).alias("exact_split"),
    )
    authors = dims.author.select(F.col("author_pk").alias("author_key_fk"), F.col("author_bk").alias("author_id"), "author_name")
    return agg.join(authors, "author_key_fk").select("author_id", "author_name", "weighted_revenue", "exact_split")


def author_rank_by_year(line: DataFrame, dims: Dimensions, k: int = 20) -> DataFrame:
    """The ``k`` authors with the highest weighted revenue per year (ties by author id)."""
    rev = _book_revenue(line, ["year"])
    bridge = dims.book_author.select(F.col("book_key_fk").alias("fk_book"), "author_bk", "weighting_factor")
    per_author = (
        rev.join(bridge, "fk_book")
        .groupBy("author_bk", "year")
        .agg(F.sum(F.col("book_revenue") * F.col("weighting_factor")).cast("decimal(24,4)").alias("weighted_revenue"))
        .where(F.col("weighted_revenue") > 0)
    )
    w = Window.partitionBy("year").orderBy(F.col("weighted_revenue").desc(), F.col("author_bk").asc())
    ranked = per_author.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "rank", F.col("author_bk").alias("author_id"), "weighted_revenue")


# --- shipping and customers ---------------------------------------------------------------


def shipping_cost_analysis(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Orders, lines and shipping cost per method, once per order and as stored on every line."""
    per_order = line.groupBy("fk_ship_method", "order_id_bk").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.max("ship_method_cost").alias("__once"),
        F.sum("ship_method_cost").alias("__stored"),
    )
    agg = per_order.groupBy("fk_ship_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("__lines").cast("bigint").alias("lines"),
        F.sum("__once").cast(REVENUE).alias("cost_per_order_total"),
        F.sum("__stored").cast(REVENUE).alias("cost_as_stored"),
    )
    meth = dims.ship_method.select(F.col("method_key_pk").alias("fk_ship_method"), F.col("method_id_bk").alias("method_id"), "method_name")
    return agg.join(F.broadcast(meth), "fk_ship_method").select(
        "method_id", "method_name", "orders", "lines", "cost_per_order_total", "cost_as_stored"
    )


def customer_addresses(dims: Dimensions, status: str | None = None) -> DataFrame:
    """Each customer's linked addresses with the link status, joined on business keys."""
    link = dims.cust_add if status is None else dims.cust_add.where(F.col("address_status") == status)
    cust = dims.customer.select(F.col("customer_bk").alias("customer_id"), "first_name", "last_name")
    addr = dims.address.select(
        F.col("address_bk").alias("address_id"), "street_number", "street_name", "city", "country_name"
    )
    return link.join(cust, "customer_id").join(addr, "address_id").select(
        "customer_id",
        "first_name",
        "last_name",
        "address_id",
        "street_number",
        "street_name",
        "city",
        "country_name",
        "address_status",
    )


def multi_address_customers(dims: Dimensions, min_active: int = 2) -> DataFrame:
    """Customers with at least ``min_active`` active addresses, listing them ascending."""
    active = dims.cust_add.where(F.col("address_status") == "Active")
    return (
        active.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("active_addresses"), F.array_sort(F.collect_list("address_id")).alias("address_ids"))
        .where(F.col("active_addresses") >= min_active)
    )


def customer_rfm(line: DataFrame, dims: Dimensions, as_of: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores 1-5 (5 is best).

    A score is ``1 + floor(5 * (r - 1) / n)`` with ``r`` the tie-sharing rank;
    ranks come from counts of distinct values, never from a window over all customers.
    """
    per = line.groupBy("fk_customer").agg(
        F.max("fk_date").alias("__last"),
        F.count_distinct("order_id_bk").alias("frequency"),
        F.sum("total_price").cast(REVENUE).alias("monetary"),
    )
    d = F.make_date(_year("__last"), _month("__last"), (F.col("__last") % 100).cast("int"))
    # Materialised once: the three rankings below each read it twice.
    per = materialize(per.withColumn("recency_days", F.datediff(F.lit(as_of), d).cast("int")))
    n = per.count()
    scored = min_rank(min_rank(min_rank(per, "recency_days", "__r", descending=True), "frequency", "__f"), "monetary", "__m", scale=2)

    def score(rank: str) -> Column:
        return (F.floor(F.lit(5) * (F.col(rank) - 1) / F.lit(n)) + 1).cast("int")

    cust = dims.customer.select(F.col("customer_pk").alias("fk_customer"), F.col("customer_bk").alias("customer_id"))
    return scored.join(cust, "fk_customer").select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("__r").alias("r_score"),
        score("__f").alias("f_score"),
        score("__m").alias("m_score"),
    )


def customer_cohort_retention(line: DataFrame) -> DataFrame:
    """Share of each first-order monthly cohort with a line in each later month."""
    months = line.select("fk_customer", (_year() * 12 + _month() - 1).alias("m")).distinct()
    # A customer has at most one row per month, which bounds the window.
    active = materialize(
        months.withColumn("cohort", F.min("m").over(Window.partitionBy("fk_customer")))
        .withColumn("months_since", (F.col("m") - F.col("cohort")).cast("int"))
        .groupBy("cohort", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer is active in the first month.
    sizes = active.where("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def customer_lifetime_value(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Orders and revenue per customer and month since the first order, with the running total.

    The windows run over monthly totals, so a customer with very many orders has few rows in them.
    """
    monthly = line.groupBy("fk_customer", (_year() * 12 + _month() - 1).alias("m")).agg(
        F.count_distinct("order_id_bk").alias("orders"), F.sum("total_price").cast(REVENUE).alias("revenue")
    )
    customer = Window.partitionBy("fk_customer")
    so_far = customer.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cust = dims.customer.select(F.col("customer_pk").alias("fk_customer"), F.col("customer_bk").alias("customer_id"))
    rows = monthly.select("*", F.min("m").over(customer).alias("cohort"), F.sum("revenue").over(so_far).cast(REVENUE).alias("cumulative_revenue"))
    return rows.join(cust, "fk_customer").select(
        "customer_id",
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("m") - F.col("cohort")).cast("int").alias("months_since"),
        "orders",
        "revenue",
        "cumulative_revenue",
    )


def first_purchase_books(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Per book, the number of customers whose first order holds it."""
    line = materialize(line.select("fk_customer", "order_id_bk", "fk_date", "fk_time", "fk_book"))  # read twice below
    orders = line.drop("fk_book").distinct()
    first = pick_one_per_group(
        orders, ["fk_customer"], [F.col("fk_date"), F.col("fk_time"), F.col("order_id_bk")], ["order_id_bk"]
    )
    lines = line.join(first, ["fk_customer", "order_id_bk"], "left_semi").select("fk_customer", "fk_book").distinct()
    counts = lines.groupBy("fk_book").agg(F.count(F.lit(1)).alias("first_buyers"))
    books = dims.book.select(F.col("book_key_pk").alias("fk_book"), F.col("book_id_bk").alias("book_id"))
    return counts.join(books, "fk_book").select("book_id", "first_buyers")


def co_purchased_books(line: DataFrame, dims: Dimensions, min_orders: int = 3) -> DataFrame:
    """Pairs of books bought together in at least ``min_orders`` orders, with confidences.

    Only books in at least ``min_orders`` orders can form such a pair, and only
    orders holding two of them can contribute, so both are pruned before the
    pairing self-join on the order.
    """
    books = dims.book.select(F.col("book_key_pk").alias("fk_book"), F.col("book_id_bk").alias("book_id"))
    basket = materialize(line.select("order_id_bk", "fk_book").distinct().join(books, "fk_book").select("order_id_bk", "book_id"))
    support = basket.groupBy("book_id").agg(F.count(F.lit(1)).alias("book_orders"))
    frequent = basket.join(support.where(F.col("book_orders") >= min_orders).select("book_id"), "book_id", "left_semi")
    multi = frequent.groupBy("order_id_bk").agg(F.count(F.lit(1)).alias("__k")).where(F.col("__k") >= 2)
    frequent = frequent.join(multi.select("order_id_bk"), "order_id_bk", "left_semi")
    a = frequent.select("order_id_bk", F.col("book_id").alias("book_a"))
    b = frequent.select("order_id_bk", F.col("book_id").alias("book_b"))
    pairs = (
        a.join(b, "order_id_bk")
        .where(F.col("book_a") < F.col("book_b"))
        .groupBy("book_a", "book_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    sa = support.select(F.col("book_id").alias("book_a"), F.col("book_orders").alias("__na"))
    sb = support.select(F.col("book_id").alias("book_b"), F.col("book_orders").alias("__nb"))
    return pairs.join(sa, "book_a").join(sb, "book_b").select(
        "book_a",
        "book_b",
        "orders",
        (F.col("orders") / F.col("__na")).cast("double").alias("confidence_ab"),
        (F.col("orders") / F.col("__nb")).cast("double").alias("confidence_ba"),
    )


# --- lifecycle ----------------------------------------------------------------------------


def milestone_timestamps(life: DataFrame) -> DataFrame:
    """Add ``<name>_at`` timestamps rebuilt from each milestone's date and time keys."""
    out = life
    for name, stem in _STEM.items():
        out = out.withColumn(f"{name}_at", keys_to_timestamp(f"fk_date_{stem}", f"fk_time_{stem}"))
    return out


def _latest_milestone(names: list[str], cutoff: Column | None = None) -> Column:
    """Struct (at, step) of the latest reached milestone; equal times go to the later step."""
    candidates = []
    for step, name in enumerate(MILESTONE_NAMES, start=1):
        if name not in names:
            continue
        at = F.col(f"{name}_at")
        cond = at.isNotNull() if cutoff is None else at.isNotNull() & (at <= cutoff)
        candidates.append(F.when(cond, F.struct(at.alias("at"), F.lit(step).alias("step"))))
    return F.greatest(*candidates)


def _step_name(step: Column) -> Column:
    expr = None
    for i, name in enumerate(MILESTONE_NAMES, start=1):
        expr = F.when(step == i, F.lit(name)) if expr is None else expr.when(step == i, F.lit(name))
    return expr


def order_funnel(life: DataFrame) -> DataFrame:
    """Orders reaching each milestone and their share of received orders (one aggregate; NULL if none was received)."""
    counts = life.agg(*[F.count(f"fk_date_{stem}").alias(name) for name, stem in _STEM.items()])
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("milestone"),
                F.lit(step).alias("step"),
                F.col(name).cast("bigint").alias("orders"),
                F.try_divide(name, "received").cast("double").alias("share"),
            )
            for step, name in enumerate(MILESTONE_NAMES, start=1)
        ]
    )
    return counts.select(F.inline(rows))


def _method_ids(dims: Dimensions) -> DataFrame:
    return F.broadcast(
        dims.ship_method.select(F.col("method_key_pk").alias("fk_shipping_method"), F.col("method_id_bk").alias("method_id"))
    )


def _delivery_seconds(life: DataFrame) -> DataFrame:
    done = life.where(F.col("fk_date_ordered_received").isNotNull() & F.col("fk_date_delivered").isNotNull())
    return done.withColumn(
        "duration",
        seconds_between("fk_date_ordered_received", "fk_time_ordered_received", "fk_date_delivered", "fk_time_delivered"),
    )


def delivery_time_patterns(life: DataFrame, dims: Dimensions) -> DataFrame:
    """Minimum, mean, exact median and maximum seconds from received to delivered, per method."""
    dur = materialize(_delivery_seconds(life).join(_method_ids(dims), "fk_shipping_method").select("method_id", "duration"))
    stats = dur.groupBy("method_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("duration").cast("bigint").alias("min_seconds"),
        F.avg("duration").cast("double").alias("mean_seconds"),
        F.max("duration").cast("bigint").alias("max_seconds"),
    )
    med = exact_median(dur, ["method_id"], "duration", "median_seconds")
    return stats.join(med, "method_id").select(
        "method_id", "orders", "min_seconds", "mean_seconds", "median_seconds", "max_seconds"
    )


def approx_delivery_time_quantiles(life: DataFrame, dims: Dimensions, accuracy: int = 100_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delivery seconds per method, in bounded memory."""
    dur = _delivery_seconds(life).join(_method_ids(dims), "fk_shipping_method")
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = dur.groupBy("method_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return agg.select(
        "method_id",
        "orders",
        F.col("__q")[0].cast("double").alias("p50_seconds"),
        F.col("__q")[1].cast("double").alias("p90_seconds"),
        F.col("__q")[2].cast("double").alias("p99_seconds"),
    )


_TRANSITIONS = [
    ("received_to_pending", "ordered_received", "pending"),
    ("pending_to_in_progress", "pending", "delivery_in_progress"),
    ("in_progress_to_delivered", "delivery_in_progress", "delivered"),
    ("delivered_to_returned", "delivered", "returned"),
    ("received_to_cancelled", "ordered_received", "cancelled"),
]


def milestone_durations(life: DataFrame, dims: Dimensions) -> DataFrame:
    """Counts, mean and exact median seconds between successive milestones, per method."""
    steps = []
    for name, a, b in _TRANSITIONS:
        both = F.col(f"fk_date_{a}").isNotNull() & F.col(f"fk_date_{b}").isNotNull()
        seconds = F.when(both, seconds_between(f"fk_date_{a}", f"fk_time_{a}", f"fk_date_{b}", f"fk_time_{b}"))
        steps.append(F.struct(F.lit(name).alias("transition"), seconds.alias("duration")))
    dur = life.select("fk_shipping_method", F.inline(F.array(*steps))).where("duration IS NOT NULL")
    dur = materialize(dur.join(_method_ids(dims), "fk_shipping_method").drop("fk_shipping_method"))
    stats = dur.groupBy("method_id", "transition").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("duration").cast("double").alias("mean_seconds")
    )
    med = exact_median(dur, ["method_id", "transition"], "duration", "median_seconds")
    return stats.join(med, ["method_id", "transition"]).select(
        "method_id", "transition", "orders", "mean_seconds", "median_seconds"
    )


def delivery_sla_by_method(life: DataFrame, dims: Dimensions, sla_seconds: int = 259_200) -> DataFrame:
    """Share of delivered orders delivered within ``sla_seconds`` of receipt, per method and year."""
    dur = _delivery_seconds(life).join(_method_ids(dims), "fk_shipping_method")
    return (
        dur.withColumn("year", _year("fk_date_ordered_received"))
        .groupBy("method_id", "year")
        .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("duration") <= sla_seconds).alias("within_sla"))
        .withColumn("share", (F.col("within_sla") / F.col("delivered")).cast("double"))
    )


def stalled_orders(life: DataFrame, as_of: _dt.datetime = _dt.datetime(2025, 1, 1), days: int = 14) -> DataFrame:
    """Open orders (not delivered, cancelled or returned) whose last milestone is older than ``days``."""
    ts = milestone_timestamps(life).where(
        F.col("fk_date_delivered").isNull() & F.col("fk_date_cancelled").isNull() & F.col("fk_date_returned").isNull()
    )
    last = ts.withColumn("__last", _latest_milestone(MILESTONE_NAMES))
    cutoff = fixed_time(as_of)
    stale = last.where(F.col("__last.at") < cutoff - F.expr(f"INTERVAL {days} DAYS"))
    secs = F.expr(f"timestampdiff(SECOND, __last.at, TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}')")
    return stale.select(
        F.col("order_bk").alias("order_id"),
        _step_name(F.col("__last.step")).alias("last_status"),
        F.col("__last.at").alias("last_status_at"),
        F.floor(secs / 86400).cast("int").alias("days_stalled"),
    )


def order_status_as_of(life: DataFrame, as_of: _dt.datetime = _dt.datetime(2024, 6, 30, 23, 59, 59)) -> DataFrame:
    """Each order's latest milestone at ``as_of`` (orders received by then)."""
    cutoff = fixed_time(as_of)
    ts = milestone_timestamps(life).where(F.col("received_at") <= cutoff)
    last = ts.withColumn("__last", _latest_milestone(MILESTONE_NAMES, cutoff))
    return last.select(
        F.col("order_bk").alias("order_id"),
        _step_name(F.col("__last.step")).alias("status"),
        F.col("__last.at").alias("status_at"),
    )


def daily_order_backlog(
    life: DataFrame, start: _dt.date = _dt.date(2024, 1, 1), end: _dt.date = _dt.date(2024, 12, 31)
) -> DataFrame:
    """Open orders at the end of each day from ``start`` to ``end``.

    An order is open on the days from its received date up to the day before
    its first closing milestone. Each order contributes +1 and -1 on two dates;
    the per-date deltas (one row per date) are summed in date order.
    """
    ts = milestone_timestamps(life)
    closed = F.least(F.col("delivered_at"), F.col("cancelled_at"), F.col("returned_at"))
    spans = ts.select(F.to_date("received_at").alias("opened"), F.to_date(closed).alias("closed"))
    # An order closed on or before the day it was received is never open at a day's end.
    spans = spans.where(F.col("closed").isNull() | (F.col("closed") > F.col("opened")))
    changes = F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("delta")), F.struct(F.col("closed").alias("day"), F.lit(-1).alias("delta"))
    )
    # Changes before the first reported day all count on that day.
    shifted = spans.select(F.inline(changes)).where("day IS NOT NULL").withColumn("day", F.greatest(F.col("day"), F.lit(start)))
    deltas = shifted.where(F.col("day") <= F.lit(end)).groupBy("day").agg(F.sum("delta").alias("delta"))
    days = life.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    inside = days.join(deltas, "day", "left").withColumn("delta", F.coalesce("delta", F.lit(0)))
    # One row per reported day: a small, bounded window.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return inside.select("day", F.sum("delta").over(w).cast("bigint").alias("open_orders"))


def customer_order_history(line: DataFrame, life: DataFrame, dims: Dimensions) -> DataFrame:
    """Each order of either fact with its value, line count, received time and current status."""
    per_order = line.groupBy("order_id_bk").agg(
        F.first("fk_customer").alias("__cust_line"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_price").cast(REVENUE).alias("order_value"),
    )
    ts = milestone_timestamps(life).withColumn("__last", _latest_milestone(MILESTONE_NAMES))
    lc = ts.select(
        F.col("order_bk").alias("order_id_bk"),
        F.col("fk_customer").alias("__cust_life"),
        "received_at",
        _step_name(F.col("__last.step")).alias("current_status"),
        F.col("__last.at").alias("status_at"),
    )
    both = per_order.join(lc, "order_id_bk", "full_outer")
    cust = dims.customer.select(F.col("customer_pk").alias("__ck"), F.col("customer_bk").alias("customer_id"))
    both = both.withColumn("__ck", F.coalesce("__cust_line", "__cust_life")).join(cust, "__ck", "left")
    return both.select(
        "customer_id",
        F.col("order_id_bk").alias("order_id"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "order_value",
        "received_at",
        "current_status",
        "status_at",
    )


def revenue_by_outcome(line: DataFrame, life: DataFrame) -> DataFrame:
    """Goods and shipping charged per month, by the latest status of the orders; shipping counts once per order."""
    orders = line.groupBy("order_id_bk", "fk_date").agg(
        F.sum(F.col("price") * F.col("qty")).alias("goods"), F.max("ship_method_cost").alias("shipping")
    )
    status = milestone_timestamps(life).select(
        F.col("order_bk").alias("order_id_bk"), _step_name(_latest_milestone(MILESTONE_NAMES)["step"]).alias("status")
    )
    return (
        _with_period(orders.join(status, "order_id_bk", "left"))
        .groupBy("year", "month", F.coalesce("status", F.lit("unknown")).alias("outcome"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("goods").cast(REVENUE).alias("goods"),
            F.sum("shipping").cast(REVENUE).alias("shipping"),
        )
        .withColumn("charged", (F.col("goods") + F.col("shipping")).cast(REVENUE))
    )


def order_charge_split(line: DataFrame, dims: Dimensions) -> DataFrame:
    """What each line was charged, with the order's shipping cost split over its lines instead of repeated on each.

    The cost is divided in whole cents; cents left over go one each to the lowest line ids, so the
    shares of an order always sum to its cost. A negative cost is split like a positive one.
    """
    order = Window.partitionBy("order_id_bk")
    cents = (F.col("ship_method_cost") * 100).cast("bigint")
    place = F.row_number().over(order.orderBy("order_line_bk"))
    rows = line.select("order_line_bk", "order_id_bk", "fk_book", "price", "qty", cents.alias("cents"), F.count(F.lit(1)).over(order).alias("n"), place.alias("place"))
    share = F.expr("abs(cents) div n") + (F.col("place") <= F.abs("cents") % F.col("n")).cast("bigint")
    rows = rows.withColumn("goods", F.col("price") * F.col("qty"))
    rows = rows.withColumn("shipping_share", (F.signum("cents").cast("int") * share).cast("decimal(20,0)") / 100)
    book = dims.book.select(F.col("book_key_pk").alias("fk_book"), F.col("book_id_bk").alias("book_id"))
    return rows.join(book, "fk_book").select(
        F.col("order_line_bk").alias("line_id"),
        F.col("order_id_bk").alias("order_id"),
        "book_id",
        F.col("goods").cast("decimal(10,2)").alias("goods"),
        F.col("shipping_share").cast("decimal(10,2)").alias("shipping_share"),
        (F.col("goods") + F.col("shipping_share")).cast("decimal(10,2)").alias("charged"),
    )


def buyer_features_at_order(line: DataFrame, life: DataFrame, dims: Dimensions) -> DataFrame:
    """What was known about the buyer of each order just before it was placed: earlier orders, returns and cancellations.

    Orders, returns and cancellations form one sequence per buyer. Each order sees only what lies at least a second
    before it, so rows never change when later orders or returns arrive.
    """
    orders = _per_order(line).select(
        "fk_customer", "order_id_bk", keys_to_timestamp("fk_date", "fk_time").alias("at"), F.col("total_price").cast(REVENUE).alias("value"), F.lit("order").alias("kind")
    )
    ended = [("return", "returned"), ("cancellation", "cancelled")]
    steps = F.array(*[F.struct(F.lit(kind).alias("kind"), keys_to_timestamp(f"fk_date_{m}", f"fk_time_{m}").alias("at")) for kind, m in ended])
    events = life.select("fk_customer", F.inline(steps)).where("at IS NOT NULL")
    every = orders.unionByName(events, allowMissingColumns=True)
    every = every.withColumn("second", F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at")))
    earlier = Window.partitionBy("fk_customer").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)

    def count(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).over(earlier)

    seen = every.select(
        "*",
        count("order").alias("earlier_orders"),
        F.coalesce(F.sum("value").over(earlier), F.lit(0)).cast(REVENUE).alias("earlier_value"),
        (F.col("second") - F.max(F.when(F.col("kind") == "order", F.col("second"))).over(earlier)).alias("seconds_since_previous"),
        count("return").alias("earlier_returns"),
        count("cancellation").alias("earlier_cancellations"),
    )
    buyer = dims.customer.select(F.col("customer_pk").alias("fk_customer"), F.col("customer_bk").alias("customer_id"))
    return seen.where(F.col("kind") == "order").join(buyer, "fk_customer").select(
        F.col("order_id_bk").alias("order_id"), "customer_id", F.col("at").alias("ordered_at"), F.col("value").alias("order_value"),
        "earlier_orders", "earlier_value", "seconds_since_previous", "earlier_returns", "earlier_cancellations",
    )


def orders_without_lines(line: DataFrame, life: DataFrame) -> DataFrame:
    """Orders in only one of the two facts, with the side they are on."""
    a = line.select(F.col("order_id_bk").alias("order_id")).distinct().withColumn("__l", F.lit(True))
    b = life.select(F.col("order_bk").alias("order_id")).withColumn("__c", F.lit(True))
    j = a.join(b, "order_id", "full_outer").where(F.col("__l").isNull() | F.col("__c").isNull())
    return j.select("order_id", F.when(F.col("__l").isNull(), "lifecycle_only").otherwise("lines_only").alias("side"))


def drill_across(line: DataFrame, life: DataFrame, dims: Dimensions) -> DataFrame:
    """Both facts side by side per ship method and month; each side is aggregated alone first."""
    meth = dims.ship_method.select(F.col("method_key_pk").alias("__mk"), F.col("method_id_bk").alias("method_id"))
    ls = (
        _with_period(_per_order(line))
        .groupBy(F.col("fk_ship_method").alias("__mk"), "year", "month")
        .agg(F.count(F.lit(1)).alias("line_orders"), F.sum("total_price").cast(REVENUE).alias("revenue"))
        .join(F.broadcast(meth), "__mk")
        .drop("__mk")
    )
    cs = (
        life.groupBy(
            F.col("fk_shipping_method").alias("__mk"),
            _year("fk_date_ordered_received").alias("year"),
            _month("fk_date_ordered_received").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("received_orders"), F.count("fk_date_delivered").alias("delivered_orders"))
        .join(F.broadcast(meth), "__mk")
        .drop("__mk")
    )
    j = ls.join(cs, ["method_id", "year", "month"], "full_outer")
    return j.select(
        "method_id",
        "year",
        "month",
        F.coalesce("line_orders", F.lit(0)).cast("bigint").alias("line_orders"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE)).cast(REVENUE).alias("revenue"),
        F.coalesce("received_orders", F.lit(0)).cast("bigint").alias("received_orders"),
        F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
    )


def approx_distinct_customers_by_book_month(line: DataFrame, dims: Dimensions, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per book and month (relative error about 1 % with 2^14 registers)."""
    agg = _with_period(line).groupBy("fk_book", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fk_customer", F.lit(log2_registers))).cast("double").alias("approx_customers")
    )
    books = dims.book.select(F.col("book_key_pk").alias("fk_book"), F.col("book_id_bk").alias("book_id"))
    return agg.join(books, "fk_book").select("book_id", "year", "month", "approx_customers")


def approx_top_books_by_month(line: DataFrame, dims: Dimensions) -> DataFrame:
    """Books on about one percent or more of a month's lines, from a sketch of fixed size per month.

    The sketch errs by less than 0.05 % of the month's lines, so a cut at 0.95 %
    keeps every book above 1 % and none below 0.9 %.
    """
    months = _with_period(line).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("month_lines"), F.expr("approx_top_k(fk_book, 120, 10000)").alias("top")
    )
    rows = months.select("year", "month", "month_lines", F.inline("top").alias("fk_book", "est_lines"))
    books = dims.book.select(F.col("book_key_pk").alias("fk_book"), F.col("book_id_bk").alias("book_id"))
    return rows.where(F.col("est_lines") >= 0.0095 * F.col("month_lines")).join(books, "fk_book").select(
        "year",
        "month",
        "book_id",
        "month_lines",
        F.col("est_lines").cast("double").alias("est_lines"),
        (F.col("est_lines") / F.col("month_lines")).cast("double").alias("share"),
    )
