"""Building the whole model in memory from one source extract (a first load, nothing stored)."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.plans import dimensions as D
from dimforge.plans import facts as FCT
from dimforge.plans.model import BUSINESS_KEYS, SURROGATE_KEYS, Dimensions, conform
from dimforge.sources.reader import Sources

# Load time used when a caller does not give one, so results are repeatable.
DEFAULT_LOAD_TS = _dt.datetime(2025, 1, 1, 0, 0, 0)


def build_dimensions(src: Sources, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> Dimensions:
    """All dimension, link and bridge tables, customers before the link, books and authors before the bridge."""
    ship = D.dim_ship_method(src)
    addr = D.dim_address(src)
    customer = D.dim_customer(src, addr)
    cust_add = D.dim_cust_add(src, addr)
    author = D.dim_author(src)
    book = D.dim_book(src)
    bridge = D.dim_book_author(src, book, author, load_ts)
    return Dimensions(ship, addr, customer, cust_add, author, book, bridge)


def order_dimensions(src: Sources) -> Dimensions:
    """Only the dimensions the facts look keys up in."""
    addr = D.dim_address(src)
    return Dimensions(D.dim_ship_method(src), addr, D.dim_customer(src, addr), book=D.dim_book(src))


def _by_business_key(table: str, rows: DataFrame) -> DataFrame:
    return conform(rows.withColumn(SURROGATE_KEYS[table], F.col(BUSINESS_KEYS[table][0])), table)


def report_dimensions(src: Sources) -> Dimensions:
    """Dimensions for reports built from the sources: the business key also serves as the surrogate key.

    Reports join on surrogate keys but return business keys, so nothing has to be
    numbered. Customers come without their current address, which no report shows.
    """
    addr = _by_business_key("dim_address", D.address_rows(src))
    people = src["store_customer"].select(F.col("customer_id").alias("customer_bk"), "first_name", "last_name", "email")
    book = _by_business_key("dim_book", D.book_rows(src))
    author = _by_business_key("dim_author", D.author_rows(src))
    return Dimensions(
        _by_business_key("dim_ship_method", D.ship_method_rows(src["shipping_method"])),
        addr,
        _by_business_key("dim_customer", people),
        D.cust_add_rows(src, addr),
        author,
        book,
        D.book_author_rows(src, book, author),
    )


@dataclass
class Model:
    """A built warehouse: dimensions and both facts."""

    dims: Dimensions
    line: DataFrame
    lifecycle: DataFrame


def build_model(src: Sources, load_ts: _dt.datetime = DEFAULT_LOAD_TS, with_bridge: bool = True) -> Model:
    dims = build_dimensions(src, load_ts) if with_bridge else order_dimensions(src)
    return Model(dims, FCT.fact_order_line(src, dims), FCT.fact_order_life_cycle(src, dims))
