"""Date and time dimensions, generated rather than loaded."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.keys import CALENDAR_END, CALENDAR_START, SECONDS_PER_DAY, date_key
from dimforge.plans.model import conform


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: key ``yyyyMMdd`` and calendar attributes.

    ``iso_weekday`` runs from 1 (Monday) to 7 (Sunday).
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    df = days.select(
        date_key(F.col("full_date")).alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        (F.weekday("full_date") + 1).alias("iso_weekday"),
    )
    return conform(df, "dim_date")


def dim_time(spark: SparkSession) -> DataFrame:
    """86,400 rows, one per second of the day; the key is the second of the day (0 = midnight)."""
    s = F.col("id")
    df = spark.range(SECONDS_PER_DAY).select(
        s.cast("int").alias("time_sk"),
        F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60).alias("time_text"),
        F.floor(s / 3600).cast("int").alias("hour"),
        (F.floor(s / 60) % 60).cast("int").alias("minute"),
        (s % 60).cast("int").alias("second"),
    )
    return conform(df, "dim_time")
