"""A tiny bookstore with known answers, covering orphans, repeated events, rounding and late data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dimforge.sources.reader import Sources
from dimforge.sources.schemas import SOURCE_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Made-up rows for the tests: names, emails and ISBNs are invented.
ROWS = {
    "shipping_method": [(10, "Standard", Decimal("4.50")), (20, "Express", Decimal("10.00"))],
    "nation": [(1, "North", 0), (2, "South", 0)],
    "address": [(101, "1", "Oak", "Alpha", 1), (102, "2", "Elm", "Beta", 2), (103, "3", "Fir", "Gamma", 9)],
    "store_customer": [
        (7, "Sam", "Lee", "sam@example.com"),
        (8, "Kim", "Roe", "kim@example.com"),
        (9, "Ash", "Poe", "ash@example.com"),
    ],
    "customer_address": [(7, 101, 1), (7, 102, 2), (8, 102, 1)],
    "author": [(1, "A"), (2, "B"), (3, "C")],
    "publisher": [(5, "Press")],
    "book_language": [(1, "eng", "English")],
    "book": [
        (50, "Solo", None, 1, 100, dt.date(2020, 1, 1), 5),
        (60, "Trio", "9780000000060", 1, None, None, 5),
        (70, "Orphan", None, 1, 90, None, 99),
    ],
    "book_author": [(50, 1), (60, 1), (60, 2), (60, 3), (60, 4)],
    "cust_order": [
        (1, ts("2024-02-29 10:00:00.499"), 7, 10, 101),
        (2, ts("2024-02-29 23:59:59.600"), 8, 20, 102),
        (3, ts("2024-03-01 08:00:00.500"), 9, 10, 103),
        (4, ts("2024-03-02 12:00:00"), 7, 20, 101),
    ],
    "order_line": [
        (1, 1, 50, Decimal("20.00")),
        (2, 1, 60, Decimal("30.00")),
        (3, 2, 60, Decimal("10.00")),
        (4, 3, 50, Decimal("20.00")),
        (5, 4, 70, Decimal("5.00")),
        (6, 4, 50, Decimal("8.00")),
    ],
}

# Status events (history_id, order_id, status_id, status_date, recorded_at) of the first run.
HISTORY_RUN1 = [
    (1, 1, 1, ts("2024-02-29 10:00:00"), ts("2024-02-29 10:00:01")),
    (2, 1, 2, ts("2024-02-29 23:00:00"), ts("2024-02-29 23:00:01")),
    (3, 1, 2, ts("2024-03-01 01:00:00"), ts("2024-03-01 01:00:01")),
    (4, 1, 7, ts("2024-03-01 02:00:00"), ts("2024-03-01 02:00:01")),
    (5, 2, 1, ts("2024-03-01 00:00:05"), ts("2024-03-01 00:00:06")),
    (6, 2, 1, ts("2024-03-01 00:00:09"), ts("2024-03-01 00:00:10")),
    (7, 2, 5, ts("2024-03-01 09:00:00"), ts("2024-03-01 09:00:01")),
    (8, 3, 1, ts("2024-03-01 08:00:00.500"), ts("2024-03-01 08:00:01")),
    (9, 4, 2, ts("2024-03-02 13:00:00"), ts("2024-03-02 13:00:01")),
]
# Events recorded later; the first one is earlier than a stored milestone.
HISTORY_ADDED = [
    (10, 1, 2, ts("2024-02-29 11:00:00"), ts("2024-03-06 00:00:00")),
    (11, 1, 3, ts("2024-03-02 06:00:00"), ts("2024-03-06 00:00:00")),
    (12, 1, 4, ts("2024-03-03 10:00:00"), ts("2024-03-06 00:00:00")),
    (13, 1, 6, ts("2024-03-05 10:00:00"), ts("2024-03-06 00:00:00")),
    (14, 3, 4, ts("2030-01-01 00:00:00"), ts("2024-03-06 00:00:00")),
    (15, 4, 1, ts("2024-03-02 12:00:00"), ts("2024-03-06 00:00:00")),
]


def sources(spark, history=HISTORY_RUN1, **overrides) -> Sources:
    frames = {}
    for name, rows in {**ROWS, **overrides}.items():
        frames[name] = spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
    frames["order_history"] = spark.createDataFrame(history, SOURCE_SCHEMAS["order_history"])
    return Sources.from_frames(spark, frames)
