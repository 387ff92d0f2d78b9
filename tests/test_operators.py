"""Generic operators against brute-force answers on small made-up frames."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from dimforge.functions.keys import date_key, fixed_time, keys_to_timestamp, seconds_between, time_key
from dimforge.functions.text import isbn13_status
from dimforge.operators.bridge import weight_for_count
from dimforge.operators.checks import rule_violations
from dimforge.operators.ordering import assign_surrogate_keys, ordered_running_sum
from dimforge.operators.scd1 import diff_by_key, scd1_upsert
from dimforge.operators.stats import exact_median, exact_quantile, min_rank
from dimforge.plans.warehouse import split_quarantine


def test_surrogate_keys_equal_global_rank_across_ranges(spark):
    ids = random.Random(7).sample(range(1, 10**9), 2000) + [10**12, 10**12 + 1]
    df = spark.createDataFrame([(i, f"x{i}") for i in ids], "bk bigint, v string").repartition(5)
    keyed = assign_surrogate_keys(df, ["bk"], "sk", 100, range_width=1 << 24).collect()
    got = {r.bk: r.sk for r in keyed}
    want = {bk: 100 + i + 1 for i, bk in enumerate(sorted(ids))}
    assert got == want


def test_running_sum_with_weights(spark):
    rows = [(i, i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "k bigint, w bigint")
    out = {r.k: r.cum for r in ordered_running_sum(df, ["k"], "w", "cum", range_width=4).collect()}
    running = 0
    for k, w in rows:
        running += w
        assert out[k] == running


def test_numbering_holds_no_whole_range_in_memory(spark):
    df = spark.range(10).selectExpr("id AS bk", "id % 3 AS v")
    plan = assign_surrogate_keys(df, ["bk"], "sk")._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "unboundedfollowing" not in plan


def test_time_key_rounding_and_cap(spark):
    cases = [
        ("2024-02-29 10:00:00.499", 20240229, 36000),
        ("2024-02-29 23:59:59.600", 20240229, 86399),
        ("2024-03-01 08:00:00.500", 20240301, 28801),
        ("2024-03-01 00:00:00", 20240301, 0),
    ]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(t),) for t, _, _ in cases], "ts timestamp_ntz")
    got = [(r.d, r.t) for r in df.select(date_key("ts").alias("d"), time_key("ts").alias("t")).collect()]
    assert got == [(d, t) for _, d, t in cases]
    none = spark.createDataFrame([(None,)], "ts timestamp_ntz").select(time_key("ts").alias("t")).first().t
    assert none is None


def test_keys_round_trip_and_seconds(spark):
    df = spark.createDataFrame([(20240228, 86000, 20240301, 100)], "d1 int, t1 int, d2 int, t2 int")
    r = df.select(keys_to_timestamp("d1", "t1").alias("a"), seconds_between("d1", "t1", "d2", "t2").alias("s")).first()
    assert r.a == dt.datetime(2024, 2, 28, 23, 53, 20)
    assert r.s == 2 * 86400 + 100 - 86000


def test_twice_rounded_weights(spark):
    df = spark.createDataFrame([(n,) for n in (1, 3, 6, 8, 201, 202, 203)], "n bigint")
    got = [r.w for r in df.select(weight_for_count(F.col("n")).alias("w")).collect()]
    want = ["1.00", "0.33", "0.17", "0.13", "0.01", "0.01", "0.00"]
    assert got == [Decimal(x) for x in want]


def test_scd1_upsert_keeps_keys_and_absent_members(spark):
    current = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, 30, "c")], "sk bigint, bk bigint, name string")
    incoming = spark.createDataFrame([(20, None), (40, "d"), (10, "A")], "bk bigint, name string")
    out = {r.bk: (r.sk, r.name) for r in scd1_upsert(current, incoming, ["bk"], "sk").collect()}
    assert out == {10: (1, "A"), 20: (2, None), 30: (3, "c"), 40: (4, "d")}
    again = scd1_upsert(scd1_upsert(current, incoming, ["bk"], "sk"), incoming, ["bk"], "sk")
    diff = diff_by_key(scd1_upsert(current, incoming, ["bk"], "sk"), again, ["bk"]).first()
    assert tuple(diff) == (0, 0, 0)


def test_exact_median_quantile_and_min_rank(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(-50, 50)) for g in range(3) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "g int, v bigint")
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    med = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    for g, s in pdf.groupby("g")["v"]:
        assert med[g] == float(s.median())
        vals = sorted(s)
        n = len(vals)
        want = next(d for d in vals if sum(x <= d for x in vals) >= 0.9 * n)
        got = exact_quantile(df.where(F.col("g") == g), ["g"], "v", 0.9, "q").first().q
        assert got == want
    ranked = min_rank(df, "v", "r", descending=True).select("v", "r").distinct().collect()
    pranks = pdf["v"].rank(method="min", ascending=False)
    want_rank = dict(zip(pdf["v"], pranks))
    for r in ranked:
        assert r.r == int(want_rank[r.v])


def test_isbn_classification(spark):
    # Made-up ISBN strings, some deliberately malformed.
    cases = [
        ("978-0-306-40615-7", "valid", "9780306406157"),
        ("9780306406158", "bad_check_digit", "9780306406158"),
        ("ISBN 9780306406157", "malformed", None),
        ("  ", "missing", None),
        (None, "missing", None),
        ("978030640615", "malformed", None),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "isbn13 string")
    status, norm = isbn13_status(F.col("isbn13"))
    got = [(r.s, r.n) for r in df.select(status.alias("s"), norm.alias("n")).collect()]
    assert got == [(s, n) for _, s, n in cases]


def test_sales_by_period_and_range_add_up(spark, data_root):
    import os

    from dimforge.plans import facts as FCT
    from dimforge.plans import reports as R
    from dimforge.plans.build import build_dimensions
    from dimforge.sources import Sources

    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    dims = build_dimensions(src)
    line = FCT.fact_order_line(src, dims)
    total = line.agg(F.sum("total_price")).first()[0]
    for period in ("day", "month", "quarter", "year"):
        by_pub = R.sales_by(line, dims, "publisher", period)
        assert by_pub.agg(F.sum("revenue")).first()[0] == total
    y2023 = R.sales_by(line, dims, "book", "year", dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    assert {r.year for r in y2023.collect()} <= {2023}
    want = line.where("fk_date BETWEEN 20230101 AND 20231231").agg(F.sum("total_price")).first()[0]
    assert y2023.agg(F.sum("revenue")).first()[0] == want


def test_fixed_time_is_the_same_in_every_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.range(1).select(fixed_time(dt.datetime(2024, 6, 30, 23, 59, 59)).cast("string")).first()[0]
            assert got == "2024-06-30 23:59:59"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_thirteen_digits_and_a_line_break_are_no_isbn(spark):
    rows = spark.createDataFrame([("9780306406157",), ("9780306406157\n",)], "isbn string")
    assert [r[0] for r in rows.select(isbn13_status(F.col("isbn"))[0]).collect()] == ["valid", "malformed"]


def test_rules_are_counted_before_conversion(spark):
    rows = [(1, "abc", 40_000), (2, None, 5), (3, "abcdef", None), (None, "abcdef", -40_000)]
    df = spark.createDataFrame(rows, "id bigint, name string, pages bigint")
    count = lambda df: {(r.column_name, r.rule): (r.rows_checked, r.violations) for r in rule_violations(df, ["id", "name"], {"name": 5}, {"pages": "smallint"}).collect()}
    assert count(df) == {("id", "not_null"): (4, 1), ("name", "not_null"): (4, 1), ("name", "length"): (4, 2), ("pages", "size"): (4, 2)}
    assert set(count(df.limit(0)).values()) == {(0, 0)}


def test_values_too_large_for_their_column_are_quarantined(spark):
    rows = spark.createDataFrame([(1, "Post", Decimal("4.50")), (2, "Ship", Decimal("123456789.00")), (3, None, None)], "method_id_bk bigint, method_name string, cost decimal(20,2)")
    good, bad = split_quarantine("dim_ship_method", rows)
    assert [r.method_id_bk for r in good.collect()] == [1]
    assert {r.business_key: r.reason for r in bad.collect()} == {"2": "too_large cost", "3": "null method_name"}
