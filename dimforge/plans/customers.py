"""Customers behind the accounts: accounts of one person are merged, and their orders brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import trim_lower
from dimforge.plans.model import Dimensions
from dimforge.plans.reports import REVENUE
from dimforge.sources.store import TableStore

# The stored map from every account to its customer.
ACCOUNT_MAP = "customer_accounts"


def account_map(accounts: DataFrame) -> DataFrame:
    """``(account_id, customer_id)``: accounts whose emails differ only in case and outer white space share a customer.

    The customer has the lowest id among its accounts. An account with a missing or blank email stands alone.
    """
    email = trim_lower("email")
    emails = accounts.select(F.col("customer_id").alias("account_id"), F.when(email != "", email).alias("email"))
    lowest = emails.where("email IS NOT NULL").groupBy("email").agg(F.min("account_id").alias("customer_id"))
    return emails.join(lowest, "email", "left").select("account_id", F.coalesce("customer_id", "account_id").alias("customer_id"))


def _first_known(column: str):
    """The value of the lowest account that has one."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct("account_id", column)))[column].alias(column)


def merge_customers(store: TableStore, accounts: DataFrame, line: DataFrame, dims: Dimensions) -> DataFrame:
    """Store the map of accounts and return one row per customer with its accounts, orders and revenue.

    Each name comes from the lowest account where it isn't NULL; the email is that of the lowest account. Customers
    without orders have 0 and 0.00.
    """
    store.publish(ACCOUNT_MAP, account_map(accounts))
    stored = store.read(ACCOUNT_MAP)
    people = accounts.withColumnRenamed("customer_id", "account_id").join(stored, "account_id").groupBy("customer_id").agg(
        _first_known("first_name"),
        _first_known("last_name"),
        F.min(F.struct("account_id", "email"))["email"].alias("email"),
        F.count(F.lit(1)).alias("accounts"),
    )
    # An order belongs to one account, so orders are counted per account before the accounts are joined.
    orders = line.groupBy("fk_customer", "order_id_bk").agg(F.sum("total_price").alias("value"))
    per_account = orders.groupBy("fk_customer").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue"))
    ids = dims.customer.select(F.col("customer_pk").alias("fk_customer"), F.col("customer_bk").alias("account_id"))
    sales = per_account.join(ids, "fk_customer").join(stored, "account_id").groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return people.join(sales, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "email", "accounts",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    )
