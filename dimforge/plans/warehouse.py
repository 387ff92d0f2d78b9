"""Loading the warehouse into versioned tables: dependency order, checks, quarantine and reruns.

Every table is rebuilt from the published tables it depends on plus the
sources: dimensions are upserted (Type 1, stored keys never change), the bridge
is refreshed whole books at a time, the line fact only appends lines it has
not stored, and the lifecycle snapshot only fills milestones that are still
NULL.

The line fact is stored by month, so a range of dates is read, and one month corrected, without
touching the others. The lifecycle snapshot stores only the rows that a refresh changed, beside
the older ones; reading takes the newest row of each order. A rerun with unchanged input therefore publishes the same rows, and a
run that stops part-way can simply be started again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.keys import fixed_time
from dimforge.operators.checks import domain_violation, null_violation, size_violation
from dimforge.operators.scd1 import diff_by_key, scd1_upsert
from dimforge.plans import dimensions as D
from dimforge.plans import facts as FCT
from dimforge.plans.calendar import dim_date, dim_time
from dimforge.plans.erasure import hide_erased
from dimforge.plans.model import (
    BUSINESS_KEYS,
    LOAD_ORDER,
    SIZED_NUMBERS,
    SURROGATE_KEYS,
    TEXT_LIMITS,
    WAREHOUSE_SCHEMAS,
    Dimensions,
    conform,
    required_columns,
)
from dimforge.plans.runtime import materialize, store_columns
from dimforge.sources.reader import Sources
from dimforge.sources.store import TableStore


class IntegrityError(RuntimeError):
    """A staged table broke a rule; it was not published."""


# Foreign keys of the published tables: (table, column, parent table, parent column).
WAREHOUSE_REFERENCES = [
    ("dim_customer", "address_id", "dim_address", "address_bk"),
    ("dim_cust_add", "customer_id", "dim_customer", "customer_bk"),
    ("dim_cust_add", "address_id", "dim_address", "address_bk"),
    ("dim_book_author", "book_key_fk", "dim_book", "book_key_pk"),
    ("dim_book_author", "author_key_fk", "dim_author", "author_pk"),
    ("fact_order_line", "fk_book", "dim_book", "book_key_pk"),
    ("fact_order_line", "fk_customer", "dim_customer", "customer_pk"),
    ("fact_order_line", "fk_address", "dim_address", "address_pk"),
    ("fact_order_line", "fk_ship_method", "dim_ship_method", "method_key_pk"),
    ("fact_order_line", "fk_date", "dim_date", "date_sk"),
    ("fact_order_line", "fk_time", "dim_time", "time_sk"),
    ("fact_order_life_cycle", "fk_customer", "dim_customer", "customer_pk"),
    ("fact_order_life_cycle", "fk_shipping_method", "dim_ship_method", "method_key_pk"),
]
_ROLE_KEYS = {
    "fact_order_life_cycle": [
        (f"fk_date_{m}", f"fk_time_{m}")
        for m in ["ordered_received", "pending", "delivery_in_progress", "delivered", "cancelled", "returned"]
    ]
}

# Parents of the same size however large the warehouse is.
FIXED_SIZE = {"dim_date", "dim_time", "dim_ship_method"}

# Tables stored in slices, and the column made for it.
SLICES = {"fact_order_line": "month"}
# Tables whose appended rows replace earlier ones, by key. After so many appends they are stored whole again.
REPLACED_BY_KEY = {"fact_order_life_cycle": ["order_bk"]}
MOST_CHANGES = 16
LIFECYCLE_CHANGES = "changes_fact_order_life_cycle"
LINE_REJECTS = "rejects_fact_order_line"


def table_violations(table: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of one table: rows ``(table_name, check_name, violations)`` for the four checks.

    Rules on single rows, and keys of parents that stay small, are tested in one pass over the table.
    """
    req, limits = required_columns(table), TEXT_LIMITS.get(table, {})
    references = [(col, parent, pcol) for child, col, parent, pcol in WAREHOUSE_REFERENCES if child == table and parent in parents]
    rows, unknown = df, F.lit(0).cast("bigint")
    for k, (col, parent, pcol) in enumerate(r for r in references if r[1] in FIXED_SIZE):
        known = parents[parent].select(F.col(pcol).alias(f"__k{k}")).distinct()
        rows = rows.join(F.broadcast(known), F.col(col) == F.col(f"__k{k}"), "left")
        unknown = unknown + F.count_if(F.col(col).isNotNull() & F.col(f"__k{k}").isNull())
    by_row = rows.agg(
        F.count_if(null_violation(req).isNotNull()).alias("not_null"),
        (F.count_if(domain_violation(limits).isNotNull()) if limits else F.lit(0).cast("bigint")).alias("domain"),
        unknown.alias("foreign_key"),
        F.lit(0).cast("bigint").alias("unique"),
    )
    names = ["unique", "foreign_key", "not_null", "domain"]
    found = by_row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations")) for c in names])))

    def add(check: str, counted: DataFrame) -> None:
        nonlocal found
        found = found.unionByName(counted.agg(F.sum("__n").alias("violations")).select(F.lit(check).alias("check_name"), "violations"))

    for k in [[SURROGATE_KEYS[table]] if table in SURROGATE_KEYS else [], BUSINESS_KEYS[table]]:
        if k:
            add("unique", df.groupBy(*k).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1"))
    # Each key is looked up once: unlike an anti join, a left join is not moved before the grouping.
    values = [(df.select(F.col(col).alias("__k")), parent, pcol) for col, parent, pcol in references if parent not in FIXED_SIZE]
    if table in _ROLE_KEYS and "dim_date" in parents and "dim_time" in parents:
        for columns, parent, pcol in zip(zip(*_ROLE_KEYS[table]), ("dim_date", "dim_time"), ("date_sk", "time_sk")):
            values.append((df.select(F.explode(F.array(*columns)).alias("__k")), parent, pcol))
    for keys, parent, pcol in values:
        known = parents[parent].select(F.col(pcol).alias("__k"), F.lit(True).alias("__known"))
        # A join by sorting sends no growing dimension through the Spark driver.
        known = F.broadcast(known) if parent in FIXED_SIZE else known.hint("merge")
        add("foreign_key", keys.where("__k IS NOT NULL").groupBy("__k").agg(F.count(F.lit(1)).alias("__n")).join(known, "__k", "left").where("__known IS NULL"))
    totals = found.groupBy("check_name").agg(F.coalesce(F.sum("violations"), F.lit(0)).alias("violations"))
    return totals.select(F.lit(table).alias("table_name"), "check_name", "violations")


def split_quarantine(table: str, rows: DataFrame, hide: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """Rows that break a required-column or length rule, or don't fit a declared number type, go to quarantine with a reason.

    ``hide`` takes the rows with their reasons and leaves out data that must not be stored.
    """
    sk = SURROGATE_KEYS.get(table)
    req = [c for c in required_columns(table) if c != sk]
    limits, sized = TEXT_LIMITS.get(table, {}), SIZED_NUMBERS.get(table, {})
    reasons = [null_violation(req), *([domain_violation(limits)] if limits else []), *([size_violation(sized)] if sized else [])]
    tagged = hide(rows.withColumn("__reason", F.coalesce(*reasons)))
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bk = BUSINESS_KEYS[table]
    bad = tagged.where(F.col("__reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col("__reason").alias("reason"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in bk]).alias("business_key"),
        F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("row_json"),
    )
    return good, bad


def read_published(store: TableStore, table: str, version: int | None = None) -> DataFrame | None:
    """The rows of a warehouse table in a version (the current one by default), or None before its first."""
    if table in REPLACED_BY_KEY:
        return store.read_latest(table, REPLACED_BY_KEY[table], WAREHOUSE_SCHEMAS[table], version)
    return store.read(table, WAREHOUSE_SCHEMAS[table], version)


class WarehouseLoader:
    """Loads the eleven warehouse tables into a ``TableStore`` in dependency order.

    ``quarantine=True`` (a whole warehouse load) keeps dimension rows that break
    a required-column or length rule out of the published table and stores
    them with the reason; ``quarantine=False`` publishes each table exactly as
    its definition builds it. ``on_published(table)`` is called after each
    table is published, e.g. to report progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_ts: _dt.datetime,
        *,
        quarantine: bool = True,
        on_published: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.load_ts = load_ts
        self.quarantine = quarantine
        self.on_published = on_published
        self.counts: dict[str, tuple[int, int]] = {}
        # Without quarantine, rows are published as built, so only key rules are enforced.
        self.enforced = {"unique", "foreign_key"} | ({"not_null", "domain"} if quarantine else set())

    # -- storage helpers --------------------------------------------------------------

    def current(self, table: str) -> DataFrame | None:
        """The published table, or None before its first version."""
        return read_published(self.store, table)

    def lines_of_months(self, first: int, last: int) -> DataFrame:
        """The stored order lines of the months ``first`` to ``last`` (``yyyyMM``); no other month is read."""
        return self.store.read("fact_order_line", WAREHOUSE_SCHEMAS["fact_order_line"], where=F.col("month").between(first, last))

    def create_missing(self, *tables: str) -> None:
        for table in tables or LOAD_ORDER:
            self.store.create_if_missing(table, WAREHOUSE_SCHEMAS[table], SLICES.get(table))

    def _parents(self) -> dict[str, DataFrame]:
        return {t: df for t in LOAD_ORDER if (df := self.current(t)) is not None}

    def publish(self, table: str, df: DataFrame, quarantined: int = 0, *, append: bool = False, replace: Iterable[str] = ()) -> DataFrame:
        """Stage the new version, check it, then make it current.

        With ``append``, ``df`` holds only new or changed rows: just these are written and checked. With
        ``replace``, it holds all rows of the slices named there.
        """
        bk, rows = BUSINESS_KEYS[table], conform(df, table)
        if table in SLICES:
            rows = rows.withColumn(SLICES[table], F.expr("fk_date div 100").cast("int"))
        version = self.store.stage(table, rows, sort_within=bk, bloom_filter=bk[:1], partition_by=[SLICES[table]] if table in SLICES else None)
        staged = self.store.read_staged(table, version, WAREHOUSE_SCHEMAS[table])
        checks = table_violations(table, staged, self._parents())
        bad = checks.where(F.col("check_name").isin(*self.enforced) & (F.col("violations") > 0)).collect()
        if bad:
            raise IntegrityError(f"{table}: " + ", ".join(f"{r.check_name}={r.violations}" for r in bad))
        self.store.commit(table, version, append=append, replace=replace)
        if append or replace:
            staged = self.current(table)
        self.counts[table] = (staged.count(), quarantined)
        if self.on_published is not None:
            self.on_published(table)
        return staged

    def _stored_or_none(self, table: str) -> DataFrame | None:
        df = self.current(table)
        return None if df is None or df.isEmpty() else df

    def upsert_dimension(self, table: str, rows: DataFrame) -> DataFrame:
        """Type 1 upsert of one dimension's rows into its stored table, then publish."""
        self.create_missing(table)
        return self._dimension(table, rows)

    def refresh_bridge(self, rows: DataFrame) -> DataFrame:
        """Bring the stored bridge to ``rows`` (whole books), keeping keys and insert times of surviving pairs."""
        self.create_missing("dim_book_author")
        current = self._stored_or_none("dim_book_author")
        return self.publish("dim_book_author", D.refresh_bridge(current, rows, self.load_ts))

    def refresh_lifecycle(self, src: Sources, dims: Dimensions | None = None) -> DataFrame:
        """Open new orders and fill NULL milestones of the stored snapshot from the whole history.

        Only rows that change are written. What changed is stored too, as one row per order and milestone.
        """
        table = "fact_order_life_cycle"
        self.create_missing(table)
        stored = self._stored_or_none(table)
        changed = store_columns(FCT.lifecycle_changes(src, dims or self.published_dimensions(), stored))
        self.store.publish(LIFECYCLE_CHANGES, FCT.filled_milestones(changed))
        if len(self.store.parts(table, self.store.current_version(table))) > MOST_CHANGES:
            kept = stored.join(changed.select("order_bk"), "order_bk", "left_anti")
            return self.publish(table, conform(kept, table).unionByName(conform(changed, table)))
        return self.publish(table, changed, append=stored is not None)

    def reload_line_month(self, src: Sources, year: int, month: int) -> DataFrame:
        """Build the order lines of one month again and put them in the place of the stored ones.

        Lines that stay keep their key; lines no longer accepted leave the fact and are stored as
        rejected. All files of other months stay as they are.
        """
        table, name = "fact_order_line", year * 100 + month
        self.create_missing(table)
        start = _dt.datetime(year, month, 1)
        end = _dt.datetime(year + month // 12, month % 12 + 1, 1)
        orders = src["cust_order"].where((F.col("order_date") >= fixed_time(start)) & (F.col("order_date") < fixed_time(end)))
        lines = src["order_line"].join(orders.select("order_id").distinct(), "order_id", "left_semi")
        stored = self.current(table)
        rows, rejects = FCT.reload_lines(src.replace(cust_order=orders, order_line=lines), self.published_dimensions(), stored, self.lines_of_months(name, name))
        rows = materialize(rows)
        elsewhere = stored.where(F.expr("fk_date div 100") != name).join(rows.select("order_line_bk"), "order_line_bk", "left_semi")
        if not elsewhere.isEmpty():
            raise IntegrityError(f"{table}: lines of {name} are also stored in other months")
        out = self.publish(table, rows, replace=[f"{SLICES[table]}={name}"])
        before = self.store.read(LINE_REJECTS)
        if before is not None:
            rejects = before.join(lines.select("line_id"), "line_id", "left_anti").unionByName(rejects)
        self.store.publish(LINE_REJECTS, rejects)
        return out

    def replay_rejects(self, src: Sources) -> DataFrame:
        """Try the rejected order lines again; returns ``(line_id, order_id, reason_before, loaded, reason_after)``.

        Lines that are accepted now are appended with new keys and leave the stored rejects. The fact is
        published first: after a stop in between, a repeated replay finds the recovered lines stored and drops them.
        """
        held = self.store.read(LINE_REJECTS)
        retried = src.replace(order_line=src["order_line"].join(held.select("line_id"), "line_id", "left_semi"))
        new, rejects = FCT.fact_order_line_build(retried, self.published_dimensions(), self._stored_or_none("fact_order_line"))
        self.publish("fact_order_line", new, append=True)
        self.store.publish(LINE_REJECTS, rejects)
        after = self.store.read(LINE_REJECTS).select("line_id", F.col("reason").alias("reason_after"))
        return held.withColumnRenamed("reason", "reason_before").join(after, "line_id", "left").select(
            "line_id", "order_id", "reason_before", F.col("reason_after").isNull().alias("loaded"), "reason_after"
        )

    def compact_lines(self) -> int:
        """Store every month of order lines in one folder again and drop files that no reader needs; returns how many months changed."""
        table = "fact_order_line"
        bk = BUSINESS_KEYS[table]
        months = self.store.compact(table, WAREHOUSE_SCHEMAS[table], SLICES[table], sort_within=bk, bloom_filter=bk[:1])
        self.store.remove_unused(table)
        return months

    def _dimension(self, table: str, rows: DataFrame) -> DataFrame:
        quarantined = 0
        hide = lambda df: hide_erased(self, table, df)
        if not self.quarantine:
            rows = hide(rows)
        else:
            rows, bad = split_quarantine(table, rows, hide)
            self.store.publish(f"quarantine_{table}", bad)
            quarantined = self.store.read(f"quarantine_{table}").count()
        merged = scd1_upsert(self._stored_or_none(table), rows, BUSINESS_KEYS[table], SURROGATE_KEYS[table])
        return self.publish(table, merged, quarantined)

    # -- the load -------------------------------------------------------------------------

    def load_dimensions(self, src: Sources) -> Dimensions:
        self.create_missing()
        self.publish("dim_date", dim_date(self.spark))
        self.publish("dim_time", dim_time(self.spark))
        ship = self._dimension("dim_ship_method", D.ship_method_rows(src["shipping_method"]))
        addr = self._dimension("dim_address", D.address_rows(src))
        links = D.cust_add_rows(src, addr)
        customer = self._dimension("dim_customer", D.customer_rows(src, links))
        cust_add = self._dimension("dim_cust_add", D.cust_add_rows(src, addr, customer.select("customer_bk")))
        author = self._dimension("dim_author", D.author_rows(src))
        book = self._dimension("dim_book", D.book_rows(src))
        bridge_rows, kept_out = D.book_author_rows(src, book, author), 0
        if self.quarantine:
            bridge_rows, bad = split_quarantine("dim_book_author", bridge_rows.withColumn("dwh_insert_date", F.lit(self.load_ts)))
            bridge_rows = bridge_rows.drop("dwh_insert_date")
            self.store.publish("quarantine_dim_book_author", bad)
            kept_out = self.store.read("quarantine_dim_book_author").count()
        bridge = self.publish(
            "dim_book_author", D.refresh_bridge(self._stored_or_none("dim_book_author"), bridge_rows, self.load_ts), kept_out
        )
        return Dimensions(ship, addr, customer, cust_add, author, book, bridge)

    def published_dimensions(self) -> Dimensions:
        c = self.current
        return Dimensions(
            c("dim_ship_method"),
            c("dim_address"),
            c("dim_customer"),
            c("dim_cust_add"),
            c("dim_author"),
            c("dim_book"),
            c("dim_book_author"),
        )

    def load_lines(self, src: Sources, dims: Dimensions | None = None) -> int:
        """Append the order lines that are not stored yet; returns how many of the others were rejected."""
        self.create_missing("fact_order_line")
        dims = dims or self.published_dimensions()
        new_lines, rejects = FCT.fact_order_line_build(src, dims, self._stored_or_none("fact_order_line"))
        self.store.publish(LINE_REJECTS, rejects)
        n_rejected = self.store.read(LINE_REJECTS).count()
        self.publish("fact_order_line", new_lines, n_rejected, append=True)
        return n_rejected

    def load_facts(self, src: Sources, dims: Dimensions | None = None) -> dict[str, int]:
        """Publish both facts; returns rejected source rows per fact."""
        self.create_missing()
        dims = dims or self.published_dimensions()
        n_rejected = self.load_lines(src, dims)
        stored_life = self.refresh_lifecycle(src, dims)
        orders = src["cust_order"].select("order_id").distinct()
        missing = orders.join(stored_life.select(F.col("order_bk").alias("order_id")), "order_id", "left_anti").count()
        return {"fact_order_line": n_rejected, "fact_order_life_cycle": missing}

    def run(self, src: Sources) -> DataFrame:
        """The whole load; one row per table with rows published and rows quarantined."""
        dims = self.load_dimensions(src)
        self.load_lines(src, dims)
        self.refresh_lifecycle(src, dims)
        return self.summary()

    def summary(self) -> DataFrame:
        rows = [(t, *self.counts[t]) for t in LOAD_ORDER if t in self.counts]
        return self.spark.createDataFrame(rows, "table_name string, rows_published bigint, rows_quarantined bigint")


def warehouse_load(
    spark: SparkSession,
    src: Sources,
    root: str,
    load_ts: _dt.datetime,
    on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load the whole warehouse under ``root`` with checks and quarantine; returns the per-table summary."""
    return WarehouseLoader(spark, root, load_ts, on_published=on_published).run(src)


def dimension_load(spark: SparkSession, src: Sources, root: str, load_ts: _dt.datetime) -> DataFrame:
    """Store the nine dimension, link and bridge tables as defined and report their row counts."""
    loader = WarehouseLoader(spark, root, load_ts, quarantine=False)
    loader.load_dimensions(src)
    rows = [(t, loader.counts[t][0]) for t in LOAD_ORDER if t in loader.counts and not t.startswith("fact_")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def fact_load(spark: SparkSession, src: Sources, root: str, load_ts: _dt.datetime) -> DataFrame:
    """Store both facts from the stored dimensions; report rows stored and rejected per fact."""
    loader = WarehouseLoader(spark, root, load_ts, quarantine=False)
    if loader.current("dim_book_author") is None:
        loader.load_dimensions(src)
    rejected = loader.load_facts(src)
    rows = [(t, loader.counts[t][0], rejected[t]) for t in ("fact_order_line", "fact_order_life_cycle")]
    return spark.createDataFrame(rows, "table_name string, rows_stored bigint, rows_rejected bigint")


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    store = TableStore(spark, root)
    return {t: df for t in LOAD_ORDER if (df := read_published(store, t)) is not None}


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """All four checks on every published table: ``(table_name, check_name, violations)``."""
    tables = published_tables(spark, root)
    parts = [table_violations(t, df, tables) for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the last load kept out of the published tables: ``(table_name, reason, row_count)``.

    A row counts once, under the first rule it breaks.
    """
    store = TableStore(spark, root)
    kept_out = store.read(LINE_REJECTS).select(F.lit("fact_order_line").alias("table_name"), "reason")
    for t in LOAD_ORDER:
        if store.exists(f"quarantine_{t}"):
            kept_out = kept_out.unionByName(store.read(f"quarantine_{t}").select("table_name", "reason"))
    return kept_out.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def compare_versions(spark: SparkSession, root: str, before: dict[str, int]) -> DataFrame:
    """Rows added, changed and removed per table between ``before`` versions and the current ones.

    Where the two versions share files, only keys found in the other files can differ, and only these are compared.
    """
    store = TableStore(spark, root)
    parts = []
    for t in LOAD_ORDER:
        old, new = read_published(store, t, before[t]), read_published(store, t)
        apart = store.read_apart(t, WAREHOUSE_SCHEMAS[t], before[t], store.current_version(t))
        if apart is not None:
            keys = apart.select(*BUSINESS_KEYS[t])
            old, new = (rows.join(keys, BUSINESS_KEYS[t], "left_semi") for rows in (old, new))
        parts.append(diff_by_key(old, new, BUSINESS_KEYS[t]).select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_rerun(spark: SparkSession, src: Sources, root: str, first_ts: _dt.datetime, second_ts: _dt.datetime) -> DataFrame:
    """Load twice with unchanged input (different load times) and report what the second run changed."""
    warehouse_load(spark, src, root, first_ts)
    store = TableStore(spark, root)
    before = {t: store.current_version(t) for t in LOAD_ORDER}
    warehouse_load(spark, src, root, second_ts)
    return compare_versions(spark, root, before)
