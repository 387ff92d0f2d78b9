"""Joins of the dimensional model: lookups, rejects, anti joins and guarded updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def denormalize(df: DataFrame, lookup: DataFrame, on: str | list[str], *, small: bool = False) -> DataFrame:
    """Fold a many-to-one lookup into its parent with an inner join.

    ``small=True`` broadcasts the lookup; pass it only for tables of fixed size.
    Larger lookups are left to Spark, which broadcasts by measured size or
    uses a sort-merge join with adaptive skew handling.
    """
    right = F.broadcast(lookup) if small else lookup
    return df.join(right, on, "inner")


def lookup_columns(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    right_key: str,
    take: dict[str, str],
    *,
    found: str,
    small: bool = False,
) -> DataFrame:
    """Left-join a narrow projection of ``dim`` and carry ``take`` (dim column → new name).

    ``found`` names a boolean column that is true when the lookup matched, so a
    failed lookup is kept and can be rejected with a reason instead of vanishing.
    """
    proj = dim.select(
        F.col(right_key).alias("__lk"),
        F.lit(True).alias(found),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    right = F.broadcast(proj) if small else proj
    joined = df.join(right, df[left_key] == right["__lk"], "left").drop("__lk")
    return joined.withColumn(found, F.coalesce(F.col(found), F.lit(False)))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first check whose condition holds, else NULL."""
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def anti_join_new_rows(incoming: DataFrame, target: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target`` (a ``NOT EXISTS``)."""
    if target is None:
        return incoming
    return incoming.join(target.select(*keys), keys, "left_anti")


def update_from_join(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    set_cols: dict[str, str],
    guard: Column | None = None,
) -> DataFrame:
    """Set ``target`` columns from matching ``changes`` rows where ``guard`` holds.

    ``set_cols`` maps a target column to the change column that replaces it.
    Rows are never added or removed; the result is the new version of the table.
    """
    renamed = changes.select(*keys, *[F.col(src).alias(f"__new_{dst}") for dst, src in set_cols.items()])
    joined = target.join(renamed.withColumn("__matched", F.lit(True)), keys, "left")
    cond = F.col("__matched").isNotNull()
    if guard is not None:
        cond = cond & guard
    out = joined
    for dst in set_cols:
        out = out.withColumn(dst, F.when(cond, F.col(f"__new_{dst}")).otherwise(F.col(dst)))
    return out.select(*target.columns)


def pick_one_per_group(df: DataFrame, keys: list[str], order: list[Column], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the one whose ``order`` values are smallest.

    Written as ``min`` over a struct, so the work is partially aggregated before
    the shuffle and a very large group never has to sit in one task.
    """
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in carry])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in carry])
