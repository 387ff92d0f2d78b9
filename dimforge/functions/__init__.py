"""Column-level functions: date and time keys, measures and text rules."""

from dimforge.functions.keys import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    fits_decimal,
    in_calendar,
    key_to_date,
    keys_to_timestamp,
    line_total,
    seconds_between,
    time_key,
)
from dimforge.functions.text import collapse_spaces_lower, isbn13_status, trim_lower

__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "collapse_spaces_lower",
    "date_key",
    "fits_decimal",
    "in_calendar",
    "isbn13_status",
    "key_to_date",
    "keys_to_timestamp",
    "line_total",
    "seconds_between",
    "time_key",
    "trim_lower",
]
