"""The two facts: order lines (transactions) and the order lifecycle (accumulating snapshot)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.keys import date_key, fits_decimal, in_calendar, keys_to_timestamp, line_total, time_key
from dimforge.operators.lookup import anti_join_new_rows, first_failure, lookup_columns
from dimforge.operators.ordering import assign_surrogate_keys, max_key
from dimforge.operators.snapshot import fill_open_milestones, milestone_keys, milestone_times
from dimforge.plans.dimensions import ensure_unique
from dimforge.plans.model import BUSINESS_KEYS, Dimensions, conform
from dimforge.plans.runtime import materialize, store_columns
from dimforge.sources.reader import Sources
from dimforge.sources.schemas import MILESTONE_STATUS

def _missing(flag: str) -> Column:
    return ~F.coalesce(F.col(flag), F.lit(False))


def resolved_orders(src: Sources, dims: Dimensions) -> DataFrame:
    """Orders with their customer, ship method and address keys and the date and time keys.

    Order-level lookups run on the orders, before the join to the (larger) lines,
    so each order is probed once rather than once per line. Failed lookups stay
    as flags so lines can be rejected with a reason.
    """
    orders = src["cust_order"].select("order_id", "order_date", "customer_id", "shipping_method_id", "dest_address_id")
    orders = lookup_columns(
        orders, dims.customer, "customer_id", "customer_bk", {"customer_pk": "fk_customer"}, found="_has_customer"
    )
    orders = lookup_columns(
        orders,
        dims.ship_method,
        "shipping_method_id",
        "method_id_bk",
        {"method_key_pk": "fk_ship_method", "cost": "ship_method_cost"},
        found="_has_method",
        small=True,
    )
    orders = lookup_columns(
        orders, dims.address, "dest_address_id", "address_bk", {"address_pk": "fk_address"}, found="_has_address"
    )
    return orders.select(
        "order_id",
        "order_date",
        "fk_customer",
        "fk_ship_method",
        "ship_method_cost",
        "fk_address",
        "_has_customer",
        "_has_method",
        "_has_address",
        date_key("order_date").alias("fk_date"),
        time_key("order_date").alias("fk_time"),
        F.coalesce(in_calendar("order_date"), F.lit(False)).alias("_in_calendar"),
        F.lit(True).alias("_has_order"),
    )


def classified_lines(src: Sources, dims: Dimensions) -> DataFrame:
    """Every order line with its fact columns and ``reason`` (NULL when the line is accepted).

    This is the one large join (lines to orders, both keyed by order id); the
    book lookup follows. Adaptive execution splits a skewed join partition, as
    one bestselling book sits on a large share of all lines.
    """
    lines = src["order_line"].select("line_id", "order_id", "book_id", "price")
    joined = lines.join(resolved_orders(src, dims), "order_id", "left")
    joined = lookup_columns(
        joined, dims.book, "book_id", "book_id_bk", {"book_key_pk": "fk_book"}, found="_has_book"
    )
    qty = F.lit(1).cast("smallint")
    total = line_total(F.col("price"), qty, F.col("ship_method_cost"))
    reason = first_failure(
        [
            ("no_order", _missing("_has_order")),
            ("no_book", _missing("_has_book")),
            ("no_customer", _missing("_has_customer")),
            ("no_ship_method", _missing("_has_method") | F.col("ship_method_cost").isNull()),
            ("no_address", _missing("_has_address")),
            ("no_date", _missing("_in_calendar")),
            ("null_price", F.col("price").isNull()),
            ("overflow", ~fits_decimal(total, 10, 2)),
        ]
    )
    return joined.select(
        F.col("line_id").alias("order_line_bk"),
        F.col("order_id").alias("order_id_bk"),
        "fk_book",
        "fk_customer",
        "fk_address",
        "fk_ship_method",
        "fk_date",
        "fk_time",
        "ship_method_cost",
        "price",
        qty.alias("qty"),
        F.when(reason.isNull(), total).cast("decimal(10,2)").alias("total_price"),
        reason.alias("reason"),
    )


def fact_order_line_build(
    src: Sources, dims: Dimensions, current: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return ``(new, rejects)``: accepted and rejected lines among those that ``current`` does not hold yet.

    Stored lines are left out before anything is looked up, so their values (the
    frozen shipping cost included) never change and none can be rejected later.
    New lines are keyed after the largest stored key. A repeated ``line_id`` among
    them fails the job.
    """
    if current is not None:
        stored = current.select(F.col("order_line_bk").alias("line_id"))
        new_lines = store_columns(anti_join_new_rows(src["order_line"], stored, ["line_id"]))
        # Only the orders of new lines are looked up. Many small loads would otherwise send the dimensions through the Spark driver each time.
        orders = src["cust_order"].join(new_lines.select("order_id").hint("merge"), "order_id", "left_semi")
        src = src.replace(order_line=new_lines, cust_order=orders)
        dims = replace(dims, customer=dims.customer.hint("merge"), address=dims.address.hint("merge"), book=dims.book.hint("merge"))
    ensure_unique(src["order_line"], ["line_id"], "order_line")
    # Computed once and stored: accepted lines, rejects and key numbering all read it.
    lines = store_columns(classified_lines(src, dims))
    grain = BUSINESS_KEYS["fact_order_line"]
    accepted = lines.where(F.col("reason").isNull())
    rejects = lines.where(F.col("reason").isNotNull()).select(
        F.col("order_line_bk").alias("line_id"), F.col("order_id_bk").alias("order_id"), "reason"
    )
    new = assign_surrogate_keys(accepted.drop("reason"), grain, "sales_order_pk", max_key(current, "sales_order_pk"))
    return conform(new, "fact_order_line"), rejects


def reload_lines(src: Sources, dims: Dimensions, current: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(rows, rejects)`` for all lines of ``src``, built as if none was stored.

    ``stored`` are those of ``current`` that they will replace: accepted lines among them keep their
    surrogate key, and others get keys after the largest of ``current``.
    """
    ensure_unique(src["order_line"], ["line_id"], "order_line")
    lines = materialize(classified_lines(src, dims))
    rejects = lines.where(F.col("reason").isNotNull()).select(
        F.col("order_line_bk").alias("line_id"), F.col("order_id_bk").alias("order_id"), "reason"
    )
    accepted = lines.where(F.col("reason").isNull()).drop("reason")
    keys = stored.select("order_line_bk", "sales_order_pk")
    known = accepted.join(keys, "order_line_bk")
    new = accepted.join(keys, "order_line_bk", "left_anti")
    new = assign_surrogate_keys(new, BUSINESS_KEYS["fact_order_line"], "sales_order_pk", max_key(current, "sales_order_pk"))
    return conform(known, "fact_order_line").unionByName(conform(new, "fact_order_line")), rejects


def report_lines(src: Sources, dims: Dimensions) -> DataFrame:
    """Accepted lines for reports, with the line id as key; nothing is numbered or stored.

    That line ids are unique is checked when the fact is loaded, not by every report.
    """
    accepted = classified_lines(src, dims).where(F.col("reason").isNull())
    return conform(accepted.withColumn("sales_order_pk", F.col("order_line_bk")), "fact_order_line")


def fact_order_line(src: Sources, dims: Dimensions, current: DataFrame | None = None) -> DataFrame:
    """The whole fact: stored lines as they are, and the new ones."""
    new = fact_order_line_build(src, dims, current)[0]
    return new if current is None else conform(current, "fact_order_line").unionByName(new)


def fact_order_line_rejects(src: Sources, dims: Dimensions) -> DataFrame:
    return fact_order_line_build(src, dims)[1]


# --- lifecycle ------------------------------------------------------------------------


def qualifying_events(src: Sources) -> DataFrame:
    """Status events that can fill a milestone: a known status, a date, inside the calendar."""
    h = src["order_history"].select("order_id", "status_id", "status_date")
    return h.where(
        F.col("status_id").isin(*MILESTONE_STATUS.values())
        & F.col("status_date").isNotNull()
        & in_calendar("status_date")
    )


def eligible_orders(src: Sources, dims: Dimensions) -> DataFrame:
    """Orders whose customer and ship method (any cost) are in their dimensions, with both keys."""
    orders = src["cust_order"].select("order_id", "customer_id", "shipping_method_id")
    cust = dims.customer.select(F.col("customer_bk").alias("customer_id"), F.col("customer_pk").alias("fk_customer"))
    meth = dims.ship_method.select(
        F.col("method_id_bk").alias("shipping_method_id"), F.col("method_key_pk").alias("fk_shipping_method")
    )
    return orders.join(cust, "customer_id").join(F.broadcast(meth), "shipping_method_id")


def lifecycle_rows(src: Sources, dims: Dimensions, milestones: dict[str, int] | None = None) -> DataFrame:
    """Snapshot rows without the surrogate key: orders with a received event and their milestones.

    The history is read once and reduced to one row per order by a conditional
    aggregate; only then is it joined to the (equally sized) eligible orders.
    ``milestones`` limits which milestones are filled (all by default).
    """
    wanted = MILESTONE_STATUS if milestones is None else milestones
    times = milestone_times(qualifying_events(src), "order_id", "status_id", "status_date", wanted)
    rows = eligible_orders(src, dims).join(times.where(F.col("ordered_received_ts").isNotNull()), "order_id")
    rows = milestone_keys(rows, list(wanted)).withColumnRenamed("order_id", "order_bk")
    for m in MILESTONE_STATUS:
        if m not in wanted:
            rows = rows.withColumn(f"fk_date_{m}", F.lit(None).cast("int")).withColumn(
                f"fk_time_{m}", F.lit(None).cast("int")
            )
    return rows


def _keyed_snapshot(rows: DataFrame, start: int) -> DataFrame:
    keyed = assign_surrogate_keys(rows, ["order_bk"], "order_pk", start)
    return conform(keyed, "fact_order_life_cycle")


def lifecycle_open(src: Sources, dims: Dimensions) -> DataFrame:
    """Open snapshot rows: buyer, method and received time; all later milestones NULL."""
    rows = materialize(lifecycle_rows(src, dims, {"ordered_received": MILESTONE_STATUS["ordered_received"]}))
    return _keyed_snapshot(rows, 0)


def fact_order_life_cycle(src: Sources, dims: Dimensions, current: DataFrame | None = None) -> DataFrame:
    """The accumulating snapshot in one pass over the history, as a first load or a refresh.

    On refresh, stored orders keep every non-NULL milestone and fill their NULL
    ones from the whole history; orders not yet stored are opened with their
    whole history and keyed after the largest stored key.
    """
    # One pass over the history, stored once; numbering and merging read the stored rows.
    fresh = materialize(lifecycle_rows(src, dims))
    if current is None:
        snap = _keyed_snapshot(fresh, 0)
    else:
        stored = fill_open_milestones(conform(current, "fact_order_life_cycle"), fresh, "order_bk", list(MILESTONE_STATUS))
        new = _keyed_snapshot(anti_join_new_rows(fresh, current, ["order_bk"]), max_key(current, "order_pk"))
        snap = stored.unionByName(new)
    return snap


def lifecycle_changes(src: Sources, dims: Dimensions, current: DataFrame | None = None) -> DataFrame:
    """The rows that a refresh opens or changes, with ``open_before``: the milestones that were NULL (NULL for a new order)."""
    fresh = store_columns(lifecycle_rows(src, dims))
    if current is None:
        return _keyed_snapshot(fresh, 0).withColumn("open_before", F.lit(None).cast("array<string>"))
    missing = F.array_compact(F.array(*[F.when(F.col(f"fk_date_{m}").isNull(), F.lit(m)) for m in MILESTONE_STATUS]))
    stored = conform(current, "fact_order_life_cycle").withColumn("open_before", missing)
    filled = fill_open_milestones(stored, fresh, "order_bk", list(MILESTONE_STATUS)).where(F.size(missing) < F.size("open_before"))
    new = _keyed_snapshot(anti_join_new_rows(fresh, current, ["order_bk"]), max_key(current, "order_pk"))
    return filled.unionByName(new.withColumn("open_before", F.lit(None).cast("array<string>")))


def filled_milestones(changes: DataFrame) -> DataFrame:
    """``(order_id, milestone, change, reached_at)``: every milestone that changed rows have now and had not before."""
    times = [F.struct(F.lit(m).alias("milestone"), F.lit(m.removeprefix("ordered_")).alias("name"), keys_to_timestamp(f"fk_date_{m}", f"fk_time_{m}").alias("reached_at")) for m in MILESTONE_STATUS]
    rows = changes.select(F.col("order_bk").alias("order_id"), "open_before", F.explode(F.array(*times)).alias("m"))
    new = F.col("open_before").isNull()
    return rows.where(F.col("m.reached_at").isNotNull() & (new | F.array_contains("open_before", F.col("m.milestone")))).select(
        "order_id", F.col("m.name").alias("milestone"), F.when(new, "opened").otherwise("filled").alias("change"), "m.reached_at"
    )


def report_lifecycle(src: Sources, dims: Dimensions) -> DataFrame:
    """The snapshot for reports, with the order id as key."""
    return conform(lifecycle_rows(src, dims).withColumn("order_pk", F.col("order_bk")), "fact_order_life_cycle")


def milestone_update(snapshot: DataFrame, src: Sources, dims: Dimensions) -> DataFrame:
    """Fill the NULL milestones of an existing snapshot from the history; never adds rows."""
    fresh = lifecycle_rows(src, dims)
    return fill_open_milestones(snapshot, fresh, "order_bk", list(MILESTONE_STATUS))
