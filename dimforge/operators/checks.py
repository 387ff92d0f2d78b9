"""Integrity checks that stand in for declared constraints.

Parquet tables accept duplicates, orphans, NULLs in required columns and
over-long text, so each rule is a query that returns its violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows (keys containing NULL are skipped), with their counts."""
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    return df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL values of ``child.column`` with no parent row, with the number of child rows holding each.

    The child is aggregated per value first, so the anti join only sees distinct values.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parents = parent.select(F.col(parent_column).alias("missing_value")).distinct()
    return values.join(parents, "missing_value", "left_anti")


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per required column with its NULL count, 0 included (one aggregate, then unpivot)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def check_domain(df: DataFrame, limits: dict[str, int], business_key: str) -> DataFrame:
    """Rows whose text is longer than its declared size (in characters).

    Returns ``column_name``, ``business_key`` and ``length`` per offending value.
    """
    parts = [
        df.where(F.char_length(F.col(c)) > F.lit(n)).select(
            F.lit(c).alias("column_name"),
            F.col(business_key).cast("bigint").alias("business_key"),
            F.char_length(F.col(c)).cast("int").alias("length"),
        )
        for c, n in limits.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_violation(limits: dict[str, int]):
    """Column expression: the first column over its limit for a row, else NULL."""
    expr = None
    for c, n in limits.items():
        cond = F.char_length(F.col(c)) > F.lit(n)
        reason = F.lit(f"too_long {c}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr.otherwise(F.lit(None).cast("string"))


def null_violation(columns: list[str]):
    """Column expression: the first required column that is NULL for a row, else NULL."""
    expr = None
    for c in columns:
        cond = F.col(c).isNull()
        reason = F.lit(f"null {c}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr.otherwise(F.lit(None).cast("string"))


def does_not_fit(column: str, type_name: str):
    """True when a value is lost by a cast to ``type_name``; a NULL always fits."""
    return F.col(column).isNotNull() & F.col(column).try_cast(type_name).isNull()


def size_violation(types: dict[str, str]):
    """Column expression: the first column whose value does not fit its declared type, else NULL."""
    return F.coalesce(*[F.when(does_not_fit(c, t), F.lit(f"too_large {c}")) for c, t in types.items()])


def rule_violations(df: DataFrame, required: list[str], limits: dict[str, int], types: dict[str, str]) -> DataFrame:
    """``(column_name, rule, rows_checked, violations)`` for all rules of a table, counted in one pass.

    Rules are ``not_null`` for the ``required`` columns, ``length`` for texts and ``size`` for numbers that must fit a
    type. Values are tested as they are, before any cast. A row counts under every rule that it breaks; an empty table has
    no violations.
    """
    broken = {(c, "not_null"): F.col(c).isNull() for c in required}
    broken |= {(c, "length"): F.char_length(F.col(c)) > F.lit(n) for c, n in limits.items()}
    broken |= {(c, "size"): does_not_fit(c, t) for c, t in types.items()}
    totals = df.agg(F.count(F.lit(1)).alias("rows_checked"), *[F.count_if(test).alias(f"n{k}") for k, test in enumerate(broken.values())])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"n{k}").alias("violations")) for k, (c, rule) in enumerate(broken)]
    return totals.select("rows_checked", F.inline(F.array(*rows))).select("column_name", "rule", "rows_checked", "violations")
