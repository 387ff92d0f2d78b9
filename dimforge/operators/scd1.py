"""Type 1 slowly changing dimension upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.ordering import assign_surrogate_keys, max_key


def scd1_upsert(
    current: DataFrame | None,
    incoming: DataFrame,
    business_keys: list[str],
    surrogate_key: str,
    *,
    range_width: int | None = None,
) -> DataFrame:
    """Overwrite changed attributes, add new members, keep absent ones and every stored key.

    ``incoming`` has every dimension column except the surrogate key. Members
    present in ``incoming`` take its values (NULL included); members only in
    ``current`` keep theirs; new members are numbered after the largest stored key.
    The result has the columns of ``current`` (or the surrogate key followed by
    ``incoming``'s columns for a first load).
    """
    columns = [surrogate_key, *[c for c in incoming.columns if c != surrogate_key]]
    kwargs = {} if range_width is None else {"range_width": range_width}
    if current is None:
        return assign_surrogate_keys(incoming, business_keys, surrogate_key, 0, **kwargs).select(*columns)
    start = max_key(current, surrogate_key)
    keys_of_current = current.select(*business_keys, surrogate_key)
    kept = current.join(incoming.select(*business_keys), business_keys, "left_anti").select(*columns)
    updated = incoming.join(keys_of_current, business_keys, "inner").select(*columns)
    new = incoming.join(current.select(*business_keys), business_keys, "left_anti")
    added = assign_surrogate_keys(new, business_keys, surrogate_key, start, **kwargs).select(*columns)
    return kept.unionByName(updated).unionByName(added)


def diff_by_key(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of rows added, changed (any column differs, NULL-safe) and removed between two versions."""
    value_cols = [c for c in after.columns if c not in keys]
    b = before.select(*keys, F.struct(*[F.col(c) for c in value_cols]).alias("__b"))
    a = after.select(*keys, F.struct(*[F.col(c) for c in value_cols]).alias("__a"))
    j = b.withColumn("__in_b", F.lit(True)).join(a.withColumn("__in_a", F.lit(True)), keys, "full_outer")
    return j.agg(
        F.count_if(F.col("__in_b").isNull()).alias("rows_added"),
        F.count_if(F.col("__in_b").isNotNull() & F.col("__in_a").isNotNull() & ~F.col("__a").eqNullSafe(F.col("__b"))).alias(
            "rows_changed"
        ),
        F.count_if(F.col("__in_a").isNull()).alias("rows_removed"),
    )
