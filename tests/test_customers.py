"""Customers erased on request stay erased, and accounts of one person become one customer."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

import fixture
from dimforge.plans import dimensions as D
from dimforge.plans import warehouse as W
from dimforge.plans.build import DEFAULT_LOAD_TS
from dimforge.plans.customers import account_map
from dimforge.plans.erasure import ERASED, erase_customers

# Made-up people: customer 10 has no email and 11's address no street number, so a load keeps these rows out.
PEOPLE = [*fixture.ROWS["store_customer"], (10, "Max", "Fay", None), (11, "Eve", "Ray", "eve@example.com")]
PLACES = [*fixture.ROWS["address"][:2], (104, None, "Ash Lane", "Delta", 1)]
LINKS = [*fixture.ROWS["customer_address"], (10, 102, 1), (11, 104, 1)]


def loaded(spark, root, **changed):
    src = fixture.sources(spark, **{"store_customer": PEOPLE, "address": PLACES, "customer_address": LINKS, **changed})
    loader = W.WarehouseLoader(spark, root, DEFAULT_LOAD_TS)
    loader.create_missing()
    address = loader.upsert_dimension("dim_address", D.address_rows(src))
    customer = loader.upsert_dimension("dim_customer", D.customer_rows(src, D.cust_add_rows(src, address)))
    loader.upsert_dimension("dim_cust_add", D.cust_add_rows(src, address, customer))
    return loader, src


def contents(loader):
    tables = ["dim_customer", "dim_address", "dim_cust_add", *[f"quarantine_{t}" for t in ("dim_customer", "dim_address", "dim_cust_add")]]
    row = lambda r: str([sorted(json.loads(v).items()) if c == "row_json" else v for c, v in r.asDict().items()])
    return {t: sorted(map(row, (loader.store.read(t) if t.startswith("q") else loader.current(t)).collect())) for t in tables}


@pytest.fixture(scope="module")
def erased(spark):
    """A warehouse from which customers 7, 10 and 11 were erased, and what the first call returned."""
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    loader, src = loaded(spark, root)
    before = contents(loader)
    asked = spark.createDataFrame([(7,), (7,), (10,), (11,), (999,), (None,)], "customer_id bigint")
    report, left = erase_customers(loader, asked, src)
    return root, loader, src, asked, before, {r.table_name: tuple(r)[1:] for r in report.collect()}, left


def test_erased_data_is_gone_everywhere(erased):
    _, loader, _, _, before, report, left = erased
    assert report["dim_customer"] == (4, 0, 2) and report["dim_address"] == (2, 0, 1) and report["dim_cust_add"] == (3, 2, 0)
    assert all(r[1:] == (0, 0) for t, r in report.items() if t not in ("dim_customer", "dim_address", "dim_cust_add"))
    now = contents(loader)
    for text in ["Sam", "sam@", "Oak", "Max", "Fay", "Eve", "Ash Lane"]:
        assert text in str(before) and text not in str(now), text
    assert "Kim" in str(now) and "Elm" in str(now) and "Alpha" in str(now)  # others, a shared address and the city stay
    assert len(now["quarantine_dim_customer"]) == len(before["quarantine_dim_customer"]) == 1
    assert left == [] and all(not loader.store.older_folders(t) for t in now)


def test_erasure_lasts_through_later_loads(spark, erased):
    root, loader, src, asked, _, _, _ = erased
    now = contents(loader)
    again, _ = erase_customers(loader, asked, src)
    assert all(r.rows_removed == r.rows_erased == 0 for r in again.collect())
    later, _ = loaded(spark, root)
    assert contents(later) == now
    # Versions that another loader wrote are named, not deleted.
    _, left = erase_customers(later, spark.createDataFrame([(8,)], "customer_id bigint"), src)
    assert left and all(f.startswith(root) for f in left)


def test_street_returns_with_a_new_resident(spark):
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    loader, src = loaded(spark, root)
    erase_customers(loader, spark.createDataFrame([(7,)], "customer_id bigint"), src)
    streets = lambda l: {r.address_bk: r.street_name for r in l.current("dim_address").collect()}
    assert streets(loader)[101] == ERASED
    loaded(spark, root, customer_address=[*LINKS, (9, 101, 1)])
    loader.upsert_dimension("dim_address", D.address_rows(src))
    assert streets(loader)[101] == "Oak"


def test_accounts_share_a_customer_by_email(spark):
    # Made-up addresses; the third differs in case and by a no-break space.
    rows = [(5, "a@example.com"), (3, "b@example.com"), (4, " A@Example.com "), (8, None), (9, None), (6, " "), (7, "")]
    found = account_map(spark.createDataFrame(rows, "customer_id bigint, email string"))
    assert dict(map(tuple, found.collect())) == {5: 4, 4: 4, 3: 3, 8: 8, 9: 9, 6: 6, 7: 7}
    assert account_map(found.select(F.col("account_id").alias("customer_id"), F.lit("x").alias("email")).limit(0)).count() == 0
