"""Warehouse tables of the bookstore model: declared types, keys and text limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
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

from dimforge.sources.schemas import MILESTONE_STATUS

# Column type names used in the table declarations below.
_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(10,2)": DecimalType(10, 2),
    "decimal(3,2)": DecimalType(3, 2),
}


def _ddl(spec: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` with the type names above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


_MILESTONE_COLS = ", ".join(f"fk_date_{m} int, fk_time_{m} int" for m in MILESTONE_STATUS)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": _ddl("date_sk int, full_date date, year int, quarter int, month int, day int, iso_weekday int"),
    "dim_time": _ddl("time_sk int, time_text string, hour int, minute int, second int"),
    "dim_ship_method": _ddl("method_key_pk bigint, method_id_bk bigint, method_name string, cost decimal(10,2)"),
    "dim_address": _ddl(
        "address_pk bigint, address_bk bigint, street_number string, street_name string, city string, "
        "country_id bigint, country_name string"
    ),
    "dim_customer": _ddl(
        "customer_pk bigint, customer_bk bigint, first_name string, last_name string, email string, "
        "address_id bigint, status_id bigint, ssc int"
    ),
    "dim_cust_add": _ddl(
        "cust_add_pk bigint, customer_id bigint, address_id bigint, status_id_bk bigint, address_status string"
    ),
    "dim_author": _ddl("author_pk bigint, author_bk bigint, author_name string"),
    "dim_book": _ddl(
        "book_key_pk bigint, book_id_bk bigint, title string, isbn13 string, language_id bigint, "
        "language_code string, language_name string, num_pages smallint, publication_date date, "
        "publisher_id bigint, publisher_name string"
    ),
    "dim_book_author": _ddl(
        "book_author_pk bigint, book_key_fk bigint, author_key_fk bigint, book_bk bigint, author_bk bigint, "
        "weighting_factor decimal(3,2), dwh_insert_date timestamp_ntz"
    ),
    "fact_order_line": _ddl(
        "sales_order_pk bigint, order_line_bk bigint, order_id_bk bigint, fk_book bigint, fk_customer bigint, "
        "fk_address bigint, fk_ship_method bigint, fk_date int, fk_time int, ship_method_cost decimal(10,2), "
        "price decimal(10,2), qty smallint, total_price decimal(10,2)"
    ),
    "fact_order_life_cycle": _ddl(
        f"order_pk bigint, order_bk bigint, fk_customer bigint, fk_shipping_method bigint, {_MILESTONE_COLS}"
    ),
}

# Surrogate key, business key (or grain) of each warehouse table.
SURROGATE_KEYS = {
    "dim_ship_method": "method_key_pk",
    "dim_address": "address_pk",
    "dim_customer": "customer_pk",
    "dim_cust_add": "cust_add_pk",
    "dim_author": "author_pk",
    "dim_book": "book_key_pk",
    "dim_book_author": "book_author_pk",
    "fact_order_line": "sales_order_pk",
    "fact_order_life_cycle": "order_pk",
}
BUSINESS_KEYS = {
    "dim_date": ["date_sk"],
    "dim_time": ["time_sk"],
    "dim_ship_method": ["method_id_bk"],
    "dim_address": ["address_bk"],
    "dim_customer": ["customer_bk"],
    "dim_cust_add": ["customer_id", "address_id"],
    "dim_author": ["author_bk"],
    "dim_book": ["book_id_bk"],
    "dim_book_author": ["book_bk", "author_bk"],
    "fact_order_line": ["order_line_bk", "order_id_bk"],
    "fact_order_life_cycle": ["order_bk"],
}

# Declared maximum text length, in characters, of each dimension string column.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "dim_ship_method": {"method_name": 100},
    "dim_address": {"street_number": 20, "street_name": 150, "city": 100, "country_name": 100},
    "dim_cust_add": {"address_status": 50},
    "dim_customer": {"first_name": 100, "last_name": 100, "email": 200},
    "dim_author": {"author_name": 200},
    "dim_book": {
        "title": 500,
        "isbn13": 20,
        "language_code": 8,
        "language_name": 100,
        "publisher_name": 200,
    },
}

# Numbers whose declared type is narrower than what a source may deliver.
SIZED_NUMBERS: dict[str, dict[str, str]] = {
    "dim_ship_method": {"cost": "decimal(10,2)"},
    "dim_book": {"num_pages": "smallint"},
    "fact_order_line": {"ship_method_cost": "decimal(10,2)", "price": "decimal(10,2)", "total_price": "decimal(10,2)"},
}

# Columns that may hold NULL; every other dimension column is required.
NULLABLE = {
    "dim_customer": {"address_id", "status_id", "ssc"},
    "dim_book": {"isbn13", "num_pages", "publication_date"},
    "fact_order_life_cycle": {
        f"fk_{kind}_{m}" for m in list(MILESTONE_STATUS)[1:] for kind in ("date", "time")
    },
}

DIMENSION_TABLES = [
    "dim_ship_method",
    "dim_address",
    "dim_cust_add",
    "dim_customer",
    "dim_author",
    "dim_book",
    "dim_book_author",
]

# Publishing order of a whole load: each table after the ones it refers to.
LOAD_ORDER = [
    "dim_date",
    "dim_time",
    "dim_ship_method",
    "dim_address",
    "dim_customer",
    "dim_cust_add",
    "dim_author",
    "dim_book",
    "dim_book_author",
    "fact_order_line",
    "fact_order_life_cycle",
]


def required_columns(table: str) -> list[str]:
    nullable = NULLABLE.get(table, set())
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if f.name not in nullable]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns in declared order, cast to the declared types.

    A nullable column the frame does not have is filled with NULL, as an
    ``INSERT`` naming only some columns would; a missing required column fails.
    """
    present = set(df.columns)
    cols = []
    for f in WAREHOUSE_SCHEMAS[table].fields:
        if f.name in present:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
        elif f.name in NULLABLE.get(table, set()):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"{table}: required column {f.name} is missing")
    return df.select(*cols)


@dataclass
class Dimensions:
    """The dimension tables a fact load looks keys up in."""

    ship_method: DataFrame
    address: DataFrame
    customer: DataFrame
    cust_add: DataFrame | None = None
    author: DataFrame | None = None
    book: DataFrame | None = None
    book_author: DataFrame | None = None
