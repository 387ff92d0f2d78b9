"""Erasing the personal data of customers from the stored warehouse, for good.

Who was erased is stored, and every later load hides the same data again before it writes anything.
Sales stay as they are: customers and addresses keep their rows and keys, and only lose what names
a person.

Defined cases: asking again for the same customer changes nothing; ids that the warehouse doesn't
hold are remembered, so their data never enters it; NULL ids are ignored.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.plans.model import LOAD_ORDER, WAREHOUSE_SCHEMAS
from dimforge.plans.runtime import materialize
from dimforge.sources.reader import Sources

if TYPE_CHECKING:
    from dimforge.plans.warehouse import WarehouseLoader

ERASED = "erased"
# Stored lists of the customers and addresses whose data was erased.
CUSTOMERS, ADDRESSES = "erased_customers", "erased_addresses"
# Per table: the list that applies, the column it names, and what takes the place of personal data.
HIDDEN = {
    "dim_customer": (CUSTOMERS, "customer_bk", {"first_name": ERASED, "last_name": ERASED, "email": ERASED, "address_id": None, "status_id": None}),
    "dim_address": (ADDRESSES, "address_bk", {"street_number": ERASED, "street_name": ERASED}),
}


def _listed(loader: WarehouseLoader, name: str) -> DataFrame:
    stored = loader.store.read(name)
    return loader.spark.createDataFrame([], "id bigint") if stored is None else stored


def _replacements(df: DataFrame, values: dict[str, str | None]) -> dict[str, Column]:
    return {c: F.lit(v).cast(df.schema[c].dataType) for c, v in values.items()}


def hide_erased(loader: WarehouseLoader, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` of a table without the data of erased customers; unchanged if nobody was erased.

    An erased address shows its street again once another customer's link to it is stored.
    """
    if not loader.store.exists(CUSTOMERS):
        return rows
    if table == "dim_cust_add":
        return rows.join(_listed(loader, CUSTOMERS).withColumnRenamed("id", "customer_id"), "customer_id", "left_anti").select(*rows.columns)
    if table not in HIDDEN:
        return rows
    name, key, values = HIDDEN[table]
    listed = _listed(loader, name)
    links = loader.current("dim_cust_add")
    if table == "dim_address" and links is not None:
        listed = listed.join(links.select(F.col("address_id").alias("id")), "id", "left_anti")
    return _hide(rows, key, listed, values)


def _hide(rows: DataFrame, key: str, listed: DataFrame, values: dict[str, str | None]) -> DataFrame:
    marked = rows.join(listed.select(F.col("id").alias(key), F.lit(True).alias("__hide")), key, "left")
    new = _replacements(rows, values)
    return marked.select(*[F.when(F.col("__hide"), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in rows.columns])


def _changes(rows: DataFrame, key: str, listed: DataFrame, values: dict[str, str | None]) -> int:
    """How many rows hiding would change."""
    same = F.lit(True)
    for c, v in _replacements(rows, values).items():
        same = same & F.col(c).eqNullSafe(v)
    return rows.where(~same).join(listed.withColumnRenamed("id", key), key, "left_semi").count()


def _hide_quarantined(loader: WarehouseLoader, table: str) -> None:
    """The same for rows that a load kept out, which are stored as JSON with their business key."""
    name = f"quarantine_{table}"
    held = loader.store.read(name)
    if held is None or held.isEmpty():
        return
    if table == "dim_cust_add":
        who = F.split_part("business_key", F.lit("|"), F.lit(1)).try_cast("bigint")
        left = held.withColumn("id", who).join(_listed(loader, CUSTOMERS), "id", "left_anti").select(*held.columns)
    else:
        listed, _, values = HIDDEN[table]
        gone = _listed(loader, listed).withColumn("__hide", F.lit(True))
        row = F.from_json("row_json", WAREHOUSE_SCHEMAS[table])
        for c, v in values.items():
            row = row.withField(c, F.lit(v).cast(WAREHOUSE_SCHEMAS[table][c].dataType))
        marked = held.withColumn("id", F.col("business_key").try_cast("bigint")).join(gone, "id", "left")
        left = marked.withColumn("row_json", F.when(F.col("__hide"), F.to_json(row)).otherwise(F.col("row_json"))).select(*held.columns)
    loader.store.publish(name, left)


def _deserted(links: DataFrame, customers: DataFrame) -> DataFrame:
    """Addresses all of whose links belong to ``customers``."""
    erased = links.join(customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("__erased")), "customer_id", "left")
    return erased.groupBy(F.col("address_id").alias("id")).agg(F.every(F.col("__erased").isNotNull()).alias("all")).where("all").select("id")


def erase_customers(loader: WarehouseLoader, requests: DataFrame, src: Sources) -> tuple[DataFrame, list[str]]:
    """Erase the customers of ``requests (customer_id)``; returns a report and the folders left to delete.

    The report has one row for each warehouse table: ``(table_name, rows_before, rows_removed,
    rows_erased)``. Names and email are replaced, links to addresses removed, and streets replaced
    where nobody else is linked to the address. Rows in quarantine lose the same data; ``src`` tells whose
    the quarantined addresses are. Older versions of the tables are deleted if this loader wrote them;
    the paths of all others are returned, for the owner of the storage to delete.

    The lists are stored first, so after a stop part-way the same call, or the next load, completes the work.
    """
    store = loader.store
    before = {t: loader.current(t).count() for t in LOAD_ORDER}
    asked = requests.select(F.col("customer_id").cast("bigint").alias("id")).where("id is not null")
    customers = materialize(_listed(loader, CUSTOMERS).unionByName(asked).distinct())
    links = loader.current("dim_cust_add").select("customer_id", "address_id")
    owned = links
    kept_out = store.read("quarantine_dim_address")
    if kept_out is not None:
        ids = kept_out.select(F.col("business_key").try_cast("bigint").alias("address_id"))
        owned = links.unionByName(src["customer_address"].select("customer_id", "address_id").join(ids, "address_id", "left_semi"))
    store.publish(ADDRESSES, _listed(loader, ADDRESSES).unionByName(_deserted(owned, customers)).distinct())
    store.publish(CUSTOMERS, customers)

    removed, erased = dict.fromkeys(LOAD_ORDER, 0), dict.fromkeys(LOAD_ORDER, 0)
    live = links.join(customers.withColumnRenamed("id", "customer_id"), "customer_id", "left_anti")
    for table, (name, key, values) in HIDDEN.items():
        listed, rows = _listed(loader, name), loader.current(table)
        if table == "dim_address":
            listed = listed.join(live.select(F.col("address_id").alias("id")), "id", "left_anti")
        erased[table] = _changes(rows, key, listed, values)
        if erased[table]:
            loader.publish(table, _hide(rows, key, listed, values))
    removed["dim_cust_add"] = before["dim_cust_add"] - live.count()
    if removed["dim_cust_add"]:
        loader.publish("dim_cust_add", hide_erased(loader, "dim_cust_add", loader.current("dim_cust_add")))
    left = []
    for table in [*HIDDEN, "dim_cust_add"]:
        _hide_quarantined(loader, table)
        for name in (table, f"quarantine_{table}"):
            store.remove_unused(name, keep=1)
            left += store.older_folders(name)
    rows = [(t, before[t], removed[t], erased[t]) for t in LOAD_ORDER]
    return loader.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_erased bigint"), left
