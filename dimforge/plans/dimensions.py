"""Dimension, link and bridge tables of the bookstore warehouse.

Each ``*_rows`` function returns the dimension's rows without the surrogate key;
the public builders number them (a first load) and the warehouse load upserts
them into the stored table (a Type 1 refresh that keeps every stored key).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.keys import fixed_time
from dimforge.operators.bridge import bridge_weights
from dimforge.operators.checks import check_unique
from dimforge.operators.lookup import denormalize, pick_one_per_group
from dimforge.operators.ordering import assign_surrogate_keys, max_key
from dimforge.operators.scd1 import scd1_upsert
from dimforge.plans.model import BUSINESS_KEYS, SURROGATE_KEYS, conform
from dimforge.sources.reader import Sources
from dimforge.sources.schemas import ADDRESS_STATUS


def ensure_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail the job when a key repeats (the check of a declared unique constraint)."""
    if check_unique(df, keys).limit(1).count() > 0:
        raise ValueError(f"{what}: key {keys} is not unique")


def keyed(table: str, rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Number a dimension's rows by business key, or upsert them into ``current``."""
    bk, sk = BUSINESS_KEYS[table], SURROGATE_KEYS[table]
    return conform(scd1_upsert(current, rows, bk, sk), table)


# --- ship method -------------------------------------------------------------


def ship_method_rows(shipping_method: DataFrame) -> DataFrame:
    """Id, name and flat cost per delivery option, copied unchanged."""
    return shipping_method.select(F.col("method_id").alias("method_id_bk"), "method_name", "cost")


def dim_ship_method(src: Sources, current: DataFrame | None = None) -> DataFrame:
    """Ship-method dimension; fails if a method id repeats in the source."""
    rows = ship_method_rows(src["shipping_method"])
    ensure_unique(rows, ["method_id_bk"], "shipping_method")
    return keyed("dim_ship_method", rows, current)


# --- address ----------------------------------------------------------------


def address_rows(src: Sources) -> DataFrame:
    """Addresses with their country name; an unknown or NULL country drops the address.

    The country table is a fixed-size lookup and is broadcast.
    """
    addr = src["address"].select(
        F.col("address_id").alias("address_bk"), "street_number", "street_name", "city", "country_id"
    )
    return denormalize(addr, src.country(), "country_id", small=True)


def dim_address(src: Sources, current: DataFrame | None = None) -> DataFrame:
    return keyed("dim_address", address_rows(src), current)


# --- customer-address link ----------------------------------------------------


def cust_add_rows(src: Sources, address_bks: DataFrame, customer_bks: DataFrame | None = None) -> DataFrame:
    """Valid customer-address pairs with their status text.

    Kept: status 1 or 2, a known customer and an address of the address
    dimension. A pair repeated with both statuses keeps the lower one.
    """
    links = src["customer_address"].where(F.col("status_id").isin(*ADDRESS_STATUS.keys()))
    customers = (
        customer_bks
        if customer_bks is not None
        else src["store_customer"].select(F.col("customer_id").alias("customer_bk"))
    )
    links = links.join(customers.select(F.col("customer_bk").alias("customer_id")), "customer_id", "left_semi")
    links = links.join(address_bks.select(F.col("address_bk").alias("address_id")), "address_id", "left_semi")
    pairs = links.groupBy("customer_id", "address_id").agg(F.min("status_id").alias("status_id_bk"))
    status_text = F.when(F.col("status_id_bk") == 1, F.lit(ADDRESS_STATUS[1])).when(
        F.col("status_id_bk") == 2, F.lit(ADDRESS_STATUS[2])
    )
    return pairs.withColumn("address_status", status_text)


def dim_cust_add(src: Sources, dim_addr: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return keyed("dim_cust_add", cust_add_rows(src, dim_addr), current)


# --- customer -----------------------------------------------------------------


def customer_rows(src: Sources, links: DataFrame) -> DataFrame:
    """Customers with the address and status of their current link.

    The current link has the lowest status id, then the highest address id.
    It is picked with a ``min`` over a struct, so a customer with very many
    links is partially aggregated rather than gathered into one task.
    """
    current_link = pick_one_per_group(
        links,
        ["customer_id"],
        [F.col("status_id_bk"), -F.col("address_id")],
        ["address_id", "status_id_bk"],
    )
    cust = src["store_customer"].select(F.col("customer_id").alias("customer_bk"), "first_name", "last_name", "email")
    cur = current_link.select(
        F.col("customer_id").alias("customer_bk"), "address_id", F.col("status_id_bk").alias("status_id")
    )
    return cust.join(cur, "customer_bk", "left").withColumn("ssc", F.lit(None).cast("int"))


def dim_customer(src: Sources, dim_addr: DataFrame, current: DataFrame | None = None) -> DataFrame:
    links = cust_add_rows(src, dim_addr)
    return keyed("dim_customer", customer_rows(src, links), current)


# --- author and book ------------------------------------------------------------


def author_rows(src: Sources) -> DataFrame:
    return src["author"].select(F.col("author_id").alias("author_bk"), "author_name")


def dim_author(src: Sources, current: DataFrame | None = None) -> DataFrame:
    return keyed("dim_author", author_rows(src), current)


def book_rows(src: Sources) -> DataFrame:
    """Books with publisher and language; a book missing either is dropped.

    Languages are a fixed-size lookup (broadcast); publishers grow with the
    catalogue, so Spark picks the join by their measured size.
    """
    book = src["book"].select(
        F.col("book_id").alias("book_id_bk"),
        "title",
        "isbn13",
        "language_id",
        "num_pages",
        "publication_date",
        "publisher_id",
    )
    with_lang = denormalize(book, src["book_language"], "language_id", small=True)
    return denormalize(with_lang, src["publisher"], "publisher_id")


def dim_book(src: Sources, current: DataFrame | None = None) -> DataFrame:
    return keyed("dim_book", book_rows(src), current)


# --- weighted bridge ------------------------------------------------------------------


def book_author_rows(src: Sources, dim_bk: DataFrame, dim_au: DataFrame) -> DataFrame:
    """Distinct valid (book, author) pairs with both surrogate keys and the weight 1/n per book."""
    pairs = src["book_author"].select(F.col("book_id").alias("book_bk"), F.col("author_id").alias("author_bk")).distinct()
    books = dim_bk.select(F.col("book_id_bk").alias("book_bk"), F.col("book_key_pk").alias("book_key_fk"))
    authors = dim_au.select("author_bk", F.col("author_pk").alias("author_key_fk"))
    resolved = pairs.join(books, "book_bk").join(authors, "author_bk")
    return bridge_weights(resolved, "book_bk")


def refresh_bridge(current: DataFrame | None, rows: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Bring the stored bridge to the current pairs.

    Whole books are recomputed (``rows`` carries the new weights). Surviving
    pairs keep their key and insert time; new pairs get keys after the largest
    stored one and this run's time; pairs that are gone are removed.
    """
    bk = BUSINESS_KEYS["dim_book_author"]
    ts = fixed_time(load_ts)
    if current is None:
        out = assign_surrogate_keys(rows.withColumn("dwh_insert_date", ts), bk, "book_author_pk", 0)
        return conform(out, "dim_book_author")
    start = max_key(current, "book_author_pk")
    surviving = rows.join(current.select(*bk, "book_author_pk", "dwh_insert_date"), bk, "inner")
    added = assign_surrogate_keys(
        rows.join(current.select(*bk), bk, "left_anti").withColumn("dwh_insert_date", ts), bk, "book_author_pk", start
    )
    return conform(surviving, "dim_book_author").unionByName(conform(added, "dim_book_author"))


def dim_book_author(
    src: Sources, dim_bk: DataFrame, dim_au: DataFrame, load_ts: _dt.datetime, current: DataFrame | None = None
) -> DataFrame:
    return refresh_bridge(current, book_author_rows(src, dim_bk, dim_au), load_ts)
