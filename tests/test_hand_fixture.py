"""Known answers on a hand-built bookstore: rejects, keys, rounding, repeats and late events."""

from decimal import Decimal

from pyspark.sql import functions as F

import fixture
from dimforge.plans import facts as FCT
from dimforge.plans import reports as R
from dimforge.plans.build import build_dimensions


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_line_fact_keys_totals_and_rejects(spark):
    src = fixture.sources(spark)
    dims = build_dimensions(src)
    fact, rejects = FCT.fact_order_line_build(src, dims)
    rows = _by(fact, "order_line_bk")
    assert sorted(rows) == [1, 2, 3, 6]
    expected = {
        1: (1, 1, 1, 1, 20240229, 36000, "24.50"),
        2: (2, 1, 1, 1, 20240229, 36000, "34.50"),
        3: (2, 2, 2, 2, 20240229, 86399, "20.00"),
        6: (1, 1, 1, 2, 20240302, 43200, "18.00"),
    }
    for line, (book, cust, addr, meth, d, t, total) in expected.items():
        r = rows[line]
        assert (r.fk_book, r.fk_customer, r.fk_address, r.fk_ship_method, r.fk_date, r.fk_time) == (
            book, cust, addr, meth, d, t,
        )
        assert r.total_price == Decimal(total)
    assert {r.line_id: r.reason for r in rejects.collect()} == {4: "no_address", 5: "no_book"}
    assert sorted(r.sales_order_pk for r in rows.values()) == [1, 2, 3, 4]


def test_dimensions_drop_orphans_and_pick_current_address(spark):
    dims = build_dimensions(fixture.sources(spark))
    assert sorted(r.address_bk for r in dims.address.collect()) == [101, 102]
    assert sorted(r.book_id_bk for r in dims.book.collect()) == [50, 60]
    current = {r.customer_bk: r.address_id for r in dims.customer.collect()}
    assert current == {7: 101, 8: 102, 9: None}
    weights = {(r.book_bk, r.author_bk): r.weighting_factor for r in dims.book_author.collect()}
    assert weights == {(50, 1): Decimal("1.00"), (60, 1): Decimal("0.33"), (60, 2): Decimal("0.33"), (60, 3): Decimal("0.33")}


def test_attribution_and_shipping(spark):
    src = fixture.sources(spark)
    dims = build_dimensions(src)
    line = FCT.fact_order_line(src, dims)
    attr = {r.author_id: r for r in R.author_revenue_weighted(line, dims).collect()}
    assert attr[1].weighted_revenue == Decimal("60.4850")
    assert attr[2].weighted_revenue == Decimal("17.9850")
    assert [attr[a].exact_split for a in (1, 2, 3)] == [Decimal("60.67"), Decimal("18.17"), Decimal("18.16")]
    ship = R.shipping_cost_analysis(line, dims).agg(F.sum("cost_as_stored"), F.sum("cost_per_order_total")).first()
    assert (ship[0], ship[1]) == (Decimal("29.00"), Decimal("24.50"))


def _cells(df):
    out = {}
    for r in df.collect():
        out[r.order_bk] = {
            m: (r[f"fk_date_{m}"], r[f"fk_time_{m}"])
            for m in ["ordered_received", "pending", "delivery_in_progress", "delivered", "cancelled", "returned"]
        }
    return out


def test_lifecycle_first_load_and_refresh(spark):
    src1 = fixture.sources(spark)
    dims = build_dimensions(src1)
    run1 = FCT.fact_order_life_cycle(src1, dims)
    c1 = _cells(run1)
    assert sorted(c1) == [1, 2, 3]
    assert c1[1]["ordered_received"] == (20240229, 36000)
    assert c1[1]["pending"] == (20240229, 82800)
    assert c1[2]["ordered_received"] == (20240301, 5)
    assert c1[2]["cancelled"] == (20240301, 32400)
    assert c1[3]["ordered_received"] == (20240301, 28801)

    stored = spark.createDataFrame(run1.collect(), run1.schema)
    src2 = fixture.sources(spark, history=fixture.HISTORY_RUN1 + fixture.HISTORY_ADDED)
    c2 = _cells(FCT.fact_order_life_cycle(src2, dims, stored))
    assert c2[1]["pending"] == (20240229, 82800)
    assert c2[1]["delivery_in_progress"] == (20240302, 21600)
    assert c2[1]["delivered"] == (20240303, 36000)
    assert c2[1]["returned"] == (20240305, 36000)
    assert c2[3]["delivered"] == (None, None)
    assert c2[4]["ordered_received"] == (20240302, 43200)
    assert c2[4]["pending"] == (20240302, 46800)
    # A rebuild from the whole history takes the earlier pending event instead.
    rebuilt = _cells(FCT.fact_order_life_cycle(src2, dims))
    assert rebuilt[1]["pending"] == (20240229, 39600)


def test_lifecycle_equals_open_then_update(spark):
    src = fixture.sources(spark, history=fixture.HISTORY_RUN1 + fixture.HISTORY_ADDED)
    dims = build_dimensions(src)
    one_pass = _cells(FCT.fact_order_life_cycle(src, dims))
    two_step = _cells(FCT.milestone_update(FCT.lifecycle_open(src, dims), src, dims))
    assert one_pass == two_step


def test_fourth_author_gives_quarter_weights(spark):
    rows = fixture.ROWS["author"] + [(4, "D")]
    dims = build_dimensions(fixture.sources(spark, author=rows))
    weights = {r.author_bk: r.weighting_factor for r in dims.book_author.where("book_bk = 60").collect()}
    assert weights == {1: Decimal("0.25"), 2: Decimal("0.25"), 3: Decimal("0.25"), 4: Decimal("0.25")}


def test_repeated_line_fails_the_load(spark):
    from decimal import Decimal as Dec

    import pytest

    lines = fixture.ROWS["order_line"] + [(1, 1, 50, Dec("20.00"))]
    src = fixture.sources(spark, order_line=lines)
    with pytest.raises(ValueError):
        FCT.fact_order_line_build(src, build_dimensions(src))


def test_seeded_violations_are_found(spark):
    from dimforge.plans import quality as Q

    links = fixture.ROWS["customer_address"] + [(99, 101, 1)]
    customers = [(7, "Sam", "Lee", None)] + fixture.ROWS["store_customer"][1:]
    addresses = [(101, "1" * 21, "Oak", "Alpha", 1)] + fixture.ROWS["address"][1:]
    src = fixture.sources(spark, customer_address=links, store_customer=customers, address=addresses)
    orphans = {(r.table_name, r.column_name, r.missing_value) for r in Q.source_orphans(src).collect()}
    assert ("customer_address", "customer_id", 99) in orphans
    dims = build_dimensions(src)
    tables = {"dim_customer": dims.customer, "dim_address": dims.address}
    nulls = {(r.table_name, r.column_name): r.null_count for r in Q.dimension_null_counts(tables).collect()}
    assert nulls[("dim_customer", "email")] == 1
    long = {(r.table_name, r.column_name, r.business_key, r.length) for r in Q.dimension_overlong_text(tables).collect()}
    assert long == {("dim_address", "street_number", 101, 21)}


def test_keying_error_price_is_rejected_as_overflow(spark):
    from decimal import Decimal as Dec

    lines = [(1, 1, 50, Dec("99999999.99"))] + fixture.ROWS["order_line"][1:]
    src = fixture.sources(spark, order_line=lines)
    _, rejects = FCT.fact_order_line_build(src, build_dimensions(src))
    assert {r.line_id: r.reason for r in rejects.collect()}[1] == "overflow"


def test_ship_method_upsert_keeps_keys_and_frozen_costs(spark):
    from decimal import Decimal as Dec

    from dimforge.plans import dimensions as Dm

    src = fixture.sources(spark)
    dims = build_dimensions(src)
    stored_ship = spark.createDataFrame(dims.ship_method.collect(), dims.ship_method.schema)
    fact1 = FCT.fact_order_line(src, dims)
    stored_fact = spark.createDataFrame(fact1.collect(), fact1.schema)
    methods = [(10, "Standard", Dec("6.00")), (20, "Express", Dec("10.00")), (5, "Pickup", Dec("0.00"))]
    src2 = fixture.sources(spark, shipping_method=methods)
    ship2 = {r.method_id_bk: (r.method_key_pk, r.cost) for r in Dm.dim_ship_method(src2, stored_ship).collect()}
    assert ship2 == {10: (1, Dec("6.00")), 20: (2, Dec("10.00")), 5: (3, Dec("0.00"))}
    dims2 = build_dimensions(src2)
    dims2.ship_method = Dm.dim_ship_method(src2, stored_ship)
    fact2 = {r.order_line_bk: r.ship_method_cost for r in FCT.fact_order_line(src2, dims2, stored_fact).collect()}
    assert fact2[1] == Dec("4.50")


def test_geo_and_attribution_date_range(spark):
    import datetime as dt

    src = fixture.sources(spark)
    dims = build_dimensions(src)
    line = FCT.fact_order_line(src, dims)
    feb = R.geo_sales(line, dims, dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    total = [r for r in feb.collect() if r.level == "total"][0]
    assert (total.revenue, total.orders) == (Decimal("79.00"), 2)
    march = {r.author_id: r.exact_split for r in R.author_revenue_weighted(line, dims, dt.date(2024, 3, 1)).collect()}
    assert march == {1: Decimal("18.00")}
