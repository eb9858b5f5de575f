"""A small booking database of eight bookings, all made up for the tests.

Guest n (1..8) has reservation n, one payment request and review n; guests
9..29 have none. Every reservation has its own room, service and add-on, so
the facts below fix each charge. Names, emails and phone numbers are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from staybook.sources.catalog import RAW_SCHEMAS, TABLES
from staybook.sources.tables import Database

# n: (origin, hotel, booked, nights, room price, item price, service price, rating)
FACTS = {
    1: ("Norway", "Lake", "2023-03-04 09:20:00", 2, 60, 4, 12, 5),
    2: ("Kenya", "Harbour", "2023-08-19 18:05:00", 3, 90, 6, 24, 4),
    3: ("Norway", "Hill", "2024-01-30 07:55:00", 1, 120, 5, 25, 3),
    4: ("Chile", "Lake", "2024-05-11 21:40:00", 4, 60, 8, 22, 2),
    5: ("Japan", "Harbour", "2024-11-02 13:15:00", 6, 90, 2, 8, 5),
    6: ("Kenya", "Hill", "2025-02-14 11:11:00", 2, 120, 10, 20, 4),
    7: ("Chile", "Lake", "2025-06-21 08:30:00", 5, 60, 6, 34, 4),
    8: ("Peru", "Harbour", "2025-09-09 16:45:00", 1, 90, 9, 31, 1),
}
AMOUNTS = {1: 152, 2: 360, 3: 150, 4: 360, 5: 600, 6: 300, 7: 500, 8: 130}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def seed_database(spark: SparkSession) -> tuple[Database, object]:
    """(stored tables without payments, payment requests with no date or amount)."""
    customers, rooms, services, items, reservations, reviews = [], [], [], [], [], []
    for n in range(1, 30):
        origin = FACTS[n][0] if n in FACTS else "Portugal"
        customers.append((n, f"Guest{n}", f"Family{n}", f"guest{n}@example.com",
                          dt.date(1980, 1, 1) + dt.timedelta(days=n), origin, f"+1 555 {n:04d}"))
    for n, (origin, hotel, booked, nights, room, item, service, rating) in FACTS.items():
        rooms.append((n, 100 + n, "Single" if room == 60 else "Double" if room == 90 else "Suite",
                      Decimal(room)))
        services.append((n, f"Service {n}", Decimal(service)))
        items.append((n, f"Item {n}", Decimal(item)))
        checkin = ts(booked) + dt.timedelta(days=10)
        reservations.append((n, n, n, n, n, ts(booked), f"Hotel {hotel}", nights, checkin,
                             checkin + dt.timedelta(days=nights)))
        reviews.append((n, n, n, rating, "Made-up comment for the tests"))
    for n in range(21, 31):
        rooms.append((n, 100 + n, "Single", Decimal(80)))
    types = [(1, "Card"), (2, "Cash"), (3, "Transfer"), (4, "Voucher")]
    tables = {
        "customers": customers, "rooms": rooms, "services": services,
        "reservation_items": items, "reservations": reservations, "reviews": reviews,
        "payment_types": types, "payments": [], "audit_log": [],
    }
    db = Database(spark, None, {name: spark.createDataFrame(rows, TABLES[name].schema)
                                for name, rows in tables.items()})
    requests = spark.createDataFrame(
        [(n, None, n, n, None, 1 + n % 4, None) for n in FACTS], RAW_SCHEMAS["payment_requests"])
    return db, requests
