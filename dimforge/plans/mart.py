"""Stored sales totals by book, author, language, publisher, country and city, which reports read without the fact.

Totals are stored per day. As an order has one date, those of months, quarters and years are sums of
days, made when they are read. The totals remember which folders of the line fact they were
made from, so a refresh counts only the months whose lines have changed since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.functions.keys import key_to_date
from dimforge.plans.model import Dimensions
from dimforge.plans.warehouse import WarehouseLoader

DAILY = "sales_daily"
SCHEMA = (
    "dimension string, member_id bigint, city string, day date, units bigint, orders bigint, revenue decimal(20,2), weighted_revenue decimal(24,4)"
)
PERIODS = ["day", "month", "quarter", "year"]


def daily_sales(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Totals of every member of the six dimensions and day.

    Lines are dealt out by date once, before they are repeated for each member. As an order has one date, both what
    it bought from each member and the totals of the day are added up there, and bestsellers don't gather in one task.
    """
    money = "decimal(20,2)"
    lines = lines.select("order_id_bk", "fk_date", "fk_book", "fk_address", "qty", F.col("total_price").cast(money).alias("revenue"))
    authors = dims.book_author.groupBy(F.col("book_key_fk").alias("fk_book")).agg(F.collect_list(F.struct("author_bk", "weighting_factor")).alias("authors"))
    books = dims.book.select(F.col("book_key_pk").alias("fk_book"), "book_id_bk", "language_id", "publisher_id").join(authors, "fk_book", "left")
    places = dims.address.select(F.col("address_pk").alias("fk_address"), "country_id", "city")
    rows = lines.join(books, "fk_book").join(places, "fk_address").repartition("fk_date")

    def member(name: str, key: Column, city: Column | None = None, weight: Column | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("dimension"),
            key.cast("bigint").alias("member_id"),
            (F.lit(None) if city is None else city).cast("string").alias("city"),
            (F.lit(None) if weight is None else weight).cast("decimal(10,4)").alias("weight"),
        )

    members = F.array(
        member("book", F.col("book_id_bk")),
        member("language", F.col("language_id")),
        member("publisher", F.col("publisher_id")),
        member("country", F.col("country_id")),
        member("city", F.col("country_id"), F.col("city")),
    )
    wrote = F.transform("authors", lambda a: member("author", a["author_bk"], weight=a["weighting_factor"]))
    each = rows.select("order_id_bk", "fk_date", "qty", "revenue", F.explode(F.concat(members, F.coalesce(wrote, F.array()))).alias("m")).select("*", "m.*")
    by_order = each.groupBy("order_id_bk", "fk_date", "dimension", "member_id", "city").agg(
        F.sum("qty").alias("units"), F.sum("revenue").alias("revenue"), F.sum(F.col("revenue") * F.col("weight")).alias("weighted")
    )
    totals = by_order.groupBy("dimension", "member_id", "city", "fk_date").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(money).alias("revenue"),
        F.sum("weighted").cast("decimal(24,4)").alias("weighted_revenue"),
    )
    return totals.select("dimension", "member_id", "city", key_to_date("fk_date").alias("day"), "units", "orders", "revenue", "weighted_revenue")


def refresh_sales(loader: WarehouseLoader) -> list[str]:
    """Bring the stored totals up to the stored line fact; returns the months that were counted again."""
    store, fact = loader.store, "fact_order_line"
    now = set(store.parts(fact, store.current_version(fact)))
    changed = sorted({f.rsplit("/", 1)[-1] for f in now ^ set(store.note(DAILY).split())})
    if changed or not store.exists(DAILY):
        numbers = [int(m.split("=")[1]) for m in changed]
        lines = loader.lines_of_months(min(numbers, default=0), max(numbers, default=0)).where(F.expr("fk_date div 100").isin(numbers))
        rows = daily_sales(lines, loader.published_dimensions()).withColumn("month", F.year("day") * 100 + F.month("day"))
        version = store.stage(DAILY, rows, partition_by=["month"], sort_within=["dimension", "member_id"])
        store.commit(DAILY, version, replace=changed, note="\n".join(sorted(now)))
    return changed


def sales_mart(loader: WarehouseLoader) -> DataFrame:
    """The stored totals by day, month, quarter and year.

    The days of a member are brought together before they are repeated for each period, so they travel once.
    """
    days = loader.store.read(DAILY, StructType.fromDDL(SCHEMA)).repartition("dimension", "member_id", "city")
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start") if p != "day" else F.col("day").alias("start")) for p in PERIODS])
    return (
        days.withColumn("p", F.explode(starts))
        .groupBy("dimension", "member_id", "city", F.col("p.period").alias("period"), F.col("p.start").alias("period_start"))
        .agg(
            F.sum("units").alias("units"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("weighted_revenue").cast("decimal(24,4)").alias("weighted_revenue"),
        )
    )
