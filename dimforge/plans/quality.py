"""Data-quality reports on the sources and the built dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.keys import in_calendar, line_total
from dimforge.functions.text import collapse_spaces_lower, isbn13_status, trim_lower
from dimforge.operators.checks import check_domain as _domain
from dimforge.operators.checks import check_foreign_key as _fk
from dimforge.operators.checks import check_not_null as _not_null
from dimforge.operators.checks import check_unique as _unique
from dimforge.operators.checks import rule_violations
from dimforge.plans import dimensions as D
from dimforge.plans.facts import classified_lines
from dimforge.plans.model import BUSINESS_KEYS, SIZED_NUMBERS, SURROGATE_KEYS, TEXT_LIMITS, Dimensions, required_columns
from dimforge.sources.reader import Sources
from dimforge.sources.schemas import MILESTONE_STATUS, SOURCE_KEYS

# Source references checked for orphans: (child table, column, parent table, parent column).
SOURCE_REFERENCES = [
    ("book", "publisher_id", "publisher", "publisher_id"),
    ("book", "language_id", "book_language", "language_id"),
    ("book_author", "book_id", "book", "book_id"),
    ("book_author", "author_id", "author", "author_id"),
    ("customer_address", "customer_id", "store_customer", "customer_id"),
    ("customer_address", "address_id", "address", "address_id"),
    ("address", "country_id", "nation", "n_nationkey"),
    ("cust_order", "customer_id", "store_customer", "customer_id"),
    ("cust_order", "shipping_method_id", "shipping_method", "method_id"),
    ("cust_order", "dest_address_id", "address", "address_id"),
    ("order_line", "order_id", "cust_order", "order_id"),
    ("order_line", "book_id", "book", "book_id"),
    ("order_history", "order_id", "cust_order", "order_id"),
]


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_duplicate_keys(src: Sources) -> DataFrame:
    """Source key values held by two or more rows, exact copies included."""
    parts = []
    for table, keys in SOURCE_KEYS.items():
        dup = _unique(src[table], keys)
        text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        parts.append(dup.select(F.lit(table).alias("table_name"), text.alias("key_value"), "occurrences"))
    return _union_all(parts)


def source_orphans(src: Sources) -> DataFrame:
    """Non-NULL source references with no parent row, with the number of child rows holding each."""
    parts = []
    for child, col, parent, pcol in SOURCE_REFERENCES:
        missing = _fk(src[child], col, src[parent], pcol)
        parts.append(
            missing.select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col("missing_value").cast("bigint").alias("missing_value"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return _union_all(parts)


def dimension_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column of each dimension, zeros included."""
    parts = []
    for name, df in tables.items():
        counts = _not_null(df, required_columns(name))
        parts.append(
            counts.select(F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))
        )
    return _union_all(parts)


def dimension_overlong_text(tables: dict[str, DataFrame]) -> DataFrame:
    """Dimension text values longer than their declared size, per table, column and row."""
    parts = []
    for name, df in tables.items():
        limits = TEXT_LIMITS.get(name)
        if not limits:
            continue
        bk = BUSINESS_KEYS[name][0]
        parts.append(_domain(df, limits, bk).select(F.lit(name).alias("table_name"), "column_name", "business_key", "length"))
    return _union_all(parts)


def _unconverted_rows(src: Sources) -> dict[str, DataFrame]:
    """Rows of the dimensions and the line fact with the values of the sources; the business key serves as surrogate key."""
    def keyed(table: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn(SURROGATE_KEYS[table], F.col(BUSINESS_KEYS[table][0]))

    ship, addr = keyed("dim_ship_method", D.ship_method_rows(src["shipping_method"])), keyed("dim_address", D.address_rows(src))
    links = D.cust_add_rows(src, addr)
    customer, author, book = keyed("dim_customer", D.customer_rows(src, links)), keyed("dim_author", D.author_rows(src)), keyed("dim_book", D.book_rows(src))
    bridge = keyed("dim_book_author", D.book_author_rows(src, book, author)).withColumn("dwh_insert_date", F.localtimestamp())
    # Lines that only fail for a missing or too large amount are tested here too.
    lines = classified_lines(src, Dimensions(ship, addr, customer, book=book))
    lines = lines.where(F.col("reason").isNull() | F.col("reason").isin("null_price", "overflow"))
    return {
        "dim_ship_method": ship,
        "dim_address": addr,
        "dim_cust_add": keyed("dim_cust_add", links),
        "dim_customer": customer,
        "dim_author": author,
        "dim_book": book,
        "dim_book_author": bridge,
        "fact_order_line": lines.withColumn("total_price", line_total("price", "qty", "ship_method_cost")),
    }


def load_rule_report(src: Sources) -> DataFrame:
    """Violations of every rule of the warehouse tables, tested before values are converted, one pass per table.

    ``(table_name, column_name, rule, rows_checked, violations)``, rules without violations included. The sources may
    have wider types than the warehouse: a value that doesn't fit is counted, and neither fails the job nor becomes NULL.
    """
    parts = []
    for table, rows in _unconverted_rows(src).items():
        required = ["price"] if table == "fact_order_line" else required_columns(table)
        found = rule_violations(rows, required, TEXT_LIMITS.get(table, {}), SIZED_NUMBERS.get(table, {}))
        parts.append(found.select(F.lit(table).alias("table_name"), "*"))
    return _union_all(parts)


def isbn_validation(src: Sources) -> DataFrame:
    """Each book's ISBN-13 classified as valid, missing, malformed or failing its check digit."""
    book = src["book"]
    status, norm = isbn13_status(F.col("isbn13"))
    return book.select("book_id", norm.alias("isbn_normalized"), status.alias("status"))


def distinct_history(src: Sources) -> DataFrame:
    """Status events with exact copies collapsed (one row per ``history_id``)."""
    return src["order_history"].dropDuplicates(["history_id"])


def late_event_audit(src: Sources, late_hours: int = 24) -> DataFrame:
    """Status events that are late, misdated, unknown or outside the calendar, one row per reason."""
    events = distinct_history(src)
    orders = src["cust_order"].select("order_id", "order_date", F.lit(True).alias("__known"))
    j = events.join(orders, "order_id", "left")
    sd, ra = F.col("status_date"), F.col("recorded_at")
    lag = F.expr("timestampdiff(MICROSECOND, status_date, recorded_at)")
    lag_seconds = F.when(sd.isNotNull(), (lag / 1_000_000).cast("bigint"))
    reasons = F.array(
        F.when(sd.isNull(), F.lit("null_date")),
        F.when(F.col("__known").isNull(), F.lit("unknown_order")),
        F.when(~F.col("status_id").isin(*MILESTONE_STATUS.values()), F.lit("unknown_status")),
        F.when(sd < F.col("order_date"), F.lit("before_order")),
        F.when(sd.isNotNull() & ~in_calendar(sd), F.lit("outside_calendar")),
        F.when(ra > sd + F.expr(f"INTERVAL {late_hours} HOURS"), F.lit("recorded_late")),
    )
    return (
        j.select("history_id", "order_id", "status_id", lag_seconds.alias("lag_seconds"), F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("history_id", "reason", "order_id", "status_id", "lag_seconds")
    )


def duplicate_event_report(src: Sources) -> DataFrame:
    """Orders with one status logged more than once: copies, distinct events and the time spread."""
    h = src["order_history"]
    return (
        h.groupBy("order_id", "status_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("history_id").alias("distinct_events"),
            F.min("status_date").alias("first_status_date"),
            F.max("status_date").alias("last_status_date"),
        )
        .where(F.col("row_count") >= 2)
    )


def _duplicate_groups(df: DataFrame, norm_col: str, id_col: str, out_ids: str, out_count: str) -> DataFrame:
    """Normalised values held by two or more distinct ids, with the sorted id list."""
    pairs = df.select(norm_col, id_col).distinct()
    return (
        pairs.groupBy(norm_col)
        .agg(F.count(F.lit(1)).alias(out_count), F.array_sort(F.collect_list(id_col)).alias(out_ids))
        .where(F.col(out_count) >= 2)
    )


def duplicate_customer_emails(src: Sources) -> DataFrame:
    """Accounts sharing an email once case and surrounding white space are ignored."""
    df = src["store_customer"].select("customer_id", trim_lower("email").alias("email_norm")).where(
        F.col("email_norm").isNotNull() & (F.col("email_norm") != "")
    )
    out = _duplicate_groups(df, "email_norm", "customer_id", "customer_ids", "customer_count")
    return out.select("email_norm", "customer_count", "customer_ids")


def duplicate_author_names(src: Sources) -> DataFrame:
    """Author ids whose names are equal once case and white space are ignored (accents kept)."""
    df = src["author"].select("author_id", collapse_spaces_lower("author_name").alias("name_norm")).where(
        F.col("name_norm").isNotNull() & (F.col("name_norm") != "")
    )
    out = _duplicate_groups(df, "name_norm", "author_id", "author_ids", "author_count")
    return out.select("name_norm", "author_count", "author_ids")


def status_transition_matrix(src: Sources) -> DataFrame:
    """How often each status follows another within an order's ordered event sequence.

    The window spans one order's events, which stay few per order.
    """
    events = distinct_history(src).where(F.col("status_date").isNotNull())
    w = Window.partitionBy("order_id").orderBy("status_date", "status_id", "history_id")
    pairs = events.select(
        "order_id", F.col("status_id").alias("from_status"), F.lead("status_id").over(w).alias("to_status")
    ).where(F.col("to_status").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )
