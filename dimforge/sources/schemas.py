"""Declared schemas and keys of the bookstore source tables.

Sources are read with these schemas, never inferred. Every column is nullable:
the checks decide what is allowed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_L, _S, _D = LongType(), StringType(), DecimalType(10, 2)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "shipping_method": _schema(("method_id", _L), ("method_name", _S), ("cost", _D)),
    "book_language": _schema(("language_id", _L), ("language_code", _S), ("language_name", _S)),
    "publisher": _schema(("publisher_id", _L), ("publisher_name", _S)),
    "author": _schema(("author_id", _L), ("author_name", _S)),
    "book": _schema(
        ("book_id", _L),
        ("title", _S),
        ("isbn13", _S),
        ("language_id", _L),
        ("num_pages", ShortType()),
        ("publication_date", DateType()),
        ("publisher_id", _L),
    ),
    "book_author": _schema(("book_id", _L), ("author_id", _L)),
    "store_customer": _schema(("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S)),
    "address": _schema(
        ("address_id", _L), ("street_number", _S), ("street_name", _S), ("city", _S), ("country_id", _L)
    ),
    "customer_address": _schema(("customer_id", _L), ("address_id", _L), ("status_id", _L)),
    "cust_order": _schema(
        ("order_id", _L),
        ("order_date", TimestampNTZType()),
        ("customer_id", _L),
        ("shipping_method_id", _L),
        ("dest_address_id", _L),
    ),
    "order_line": _schema(("line_id", _L), ("order_id", _L), ("book_id", _L), ("price", _D)),
    "order_history": _schema(
        ("history_id", _L),
        ("order_id", _L),
        ("status_id", _L),
        ("status_date", TimestampNTZType()),
        ("recorded_at", TimestampNTZType()),
    ),
    # What was known about an order's dispatch when it came in; written once, never updated.
    "dispatch_plan": _schema(("order_id", _L), ("depot_queue", _L), ("route_km", _L)),
    # Countries: the shared nation table stands in for the country lookup.
    "nation": _schema(("n_nationkey", IntegerType()), ("n_name", _S), ("n_regionkey", IntegerType())),
}

# Key of each source table, as validated on ingest.
SOURCE_KEYS: dict[str, list[str]] = {
    "shipping_method": ["method_id"],
    "book_language": ["language_id"],
    "publisher": ["publisher_id"],
    "author": ["author_id"],
    "book": ["book_id"],
    "book_author": ["book_id", "author_id"],
    "store_customer": ["customer_id"],
    "address": ["address_id"],
    "customer_address": ["customer_id", "address_id"],
    "cust_order": ["order_id"],
    "order_line": ["line_id"],
    "order_history": ["history_id"],
}

# Address link statuses have no table of their own.
ADDRESS_STATUS = {1: "Active", 2: "Inactive"}

# Order status ids and the lifecycle milestone each one fills.
MILESTONE_STATUS: dict[str, int] = {
    "ordered_received": 1,
    "pending": 2,
    "delivery_in_progress": 3,
    "delivered": 4,
    "cancelled": 5,
    "returned": 6,
}

# Names of the milestones in reporting order (the index is the step number - 1).
MILESTONE_NAMES = ["received", "pending", "delivery_in_progress", "delivered", "cancelled", "returned"]
