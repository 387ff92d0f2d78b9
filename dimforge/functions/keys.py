"""Column expressions for the date and time keys of the warehouse.

Every function here returns a plain Spark ``Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar the date dimension covers; events outside it do not match a date key.
CALENDAR_START = _dt.date(2019, 1, 1)
CALENDAR_END = _dt.date(2025, 12, 31)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` integer of the timestamp's own date (NULL stays NULL)."""
    d = F.to_date(_col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(ts: Column | str) -> Column:
    """Second of the day, rounded half up and capped at 86399 so the date never moves.

    ``least`` ignores NULLs, so a NULL timestamp is guarded explicitly.
    """
    t = _col(ts)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)
    rounded = F.floor(seconds + F.lit(0.5))
    return F.when(t.isNull(), F.lit(None)).otherwise(F.least(rounded, F.lit(SECONDS_PER_DAY - 1))).cast("int")


def in_calendar(ts: Column | str, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> Column:
    """True when the timestamp's date lies in the calendar; NULL for a NULL timestamp."""
    d = F.to_date(_col(ts))
    return d.between(F.lit(start), F.lit(end))


def key_to_date(date_sk: Column | str) -> Column:
    """The ``DATE`` a ``yyyyMMdd`` key stands for."""
    k = _col(date_sk)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def keys_to_timestamp(date_sk: Column | str, time_sk: Column | str) -> Column:
    """Rebuild a ``timestamp_ntz`` from a date key and a time key."""
    d, t = _col(date_sk), _col(time_sk)
    return F.make_timestamp_ntz(
        F.floor(d / 10000).cast("int"),
        (F.floor(d / 100) % 100).cast("int"),
        (d % 100).cast("int"),
        F.floor(t / 3600).cast("int"),
        (F.floor(t / 60) % 60).cast("int"),
        (t % 60).cast("decimal(8,6)"),
    )


def seconds_between(date_a: Column | str, time_a: Column | str, date_b: Column | str, time_b: Column | str) -> Column:
    """Whole seconds from (date_a, time_a) to (date_b, time_b), computed on the keys alone."""
    days = F.datediff(key_to_date(date_b), key_to_date(date_a)).cast("bigint")
    return days * SECONDS_PER_DAY + (_col(time_b) - _col(time_a)).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """The whole clock hour a ``timestamp_ntz`` falls in, as ``timestamp_ntz`` (no time-zone shift)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def line_total(price: Column | str, qty: Column | str, cost: Column | str) -> Column:
    """Price times quantity plus the shipping cost, as an unrounded exact decimal."""
    return _col(price) * _col(qty) + _col(cost)


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when ``value`` fits ``decimal(precision, scale)`` without overflow."""
    limit = 10 ** (precision - scale)
    return F.abs(value) < F.lit(limit)


def fixed_time(moment: _dt.datetime) -> Column:
    """A timestamp without zone that reads the same in every session time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
