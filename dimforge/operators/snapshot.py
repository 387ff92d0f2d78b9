"""Accumulating snapshots: one row per entity with the first time of each milestone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.keys import date_key, time_key


def milestone_times(
    events: DataFrame,
    entity: str,
    status: str,
    ts: str,
    milestones: dict[str, int],
) -> DataFrame:
    """Earliest ``ts`` of each milestone per entity, in one pass over the events.

    ``milestones`` maps a milestone name to its status id. The result has the
    entity and one ``<name>_ts`` column per milestone (NULL when never reached).
    A single conditional aggregate replaces one scan of the history per milestone.
    """
    aggs = [F.min(F.when(F.col(status) == F.lit(k), F.col(ts))).alias(f"{name}_ts") for name, k in milestones.items()]
    return events.groupBy(entity).agg(*aggs)


def milestone_keys(df: DataFrame, milestones: list[str], date_prefix: str = "fk_date_", time_prefix: str = "fk_time_") -> DataFrame:
    """Replace each ``<name>_ts`` column by its date key and time key, both from that one timestamp."""
    out = df
    for name in milestones:
        out = out.withColumn(f"{date_prefix}{name}", date_key(F.col(f"{name}_ts"))).withColumn(
            f"{time_prefix}{name}", time_key(F.col(f"{name}_ts"))
        )
    return out.drop(*[f"{name}_ts" for name in milestones])


def fill_open_milestones(
    stored: DataFrame,
    fresh: DataFrame,
    key: str,
    milestones: list[str],
    date_prefix: str = "fk_date_",
    time_prefix: str = "fk_time_",
) -> DataFrame:
    """Fill each NULL milestone pair of ``stored`` from ``fresh``; a stored milestone never changes.

    The date and time of a milestone are set together, so the guard tests the date.
    """
    cols = [c for m in milestones for c in (f"{date_prefix}{m}", f"{time_prefix}{m}")]
    renamed = fresh.select(key, *[F.col(c).alias(f"__new_{c}") for c in cols])
    joined = stored.join(renamed, key, "left")
    out = joined
    for m in milestones:
        d, t = f"{date_prefix}{m}", f"{time_prefix}{m}"
        open_ = F.col(d).isNull()
        out = out.withColumn(t, F.when(open_, F.col(f"__new_{t}")).otherwise(F.col(t))).withColumn(
            d, F.when(open_, F.col(f"__new_{d}")).otherwise(F.col(d))
        )
    return out.select(*stored.columns)
