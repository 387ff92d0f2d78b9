"""Helpers that compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb

SOURCE_TABLES = [
    "shipping_method",
    "book_language",
    "publisher",
    "author",
    "book",
    "book_author",
    "store_customer",
    "address",
    "customer_address",
    "cust_order",
    "order_line",
    "order_history",
    "nation",
]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel_tol: float = 1e-9) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when they agree)."""
    problems = []
    rel = con.sql(sql)
    if [c.lower() for c in rel.columns] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={rel.columns}")
        return problems
    got = normalised_rows([tuple(r) for r in spark_df.collect()])
    want = normalised_rows(rel.fetchall())
    if len(got) != len(want):
        problems.append(f"row count spark={len(got)} sql={len(want)}")
    mismatches = 0
    for a, b in zip(got, want):
        if a != b:
            same = len(a) == len(b) and all(
                (x == y)
                or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6))
                for x, y in zip(a, b)
            )
            if not same:
                mismatches += 1
                if mismatches <= 3:
                    problems.append(f"row differs: spark={a} sql={b}")
    if mismatches:
        problems.append(f"{mismatches} rows differ")
    return problems
