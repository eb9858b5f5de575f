"""Reports over the worked example give the results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from seed import AMOUNTS, seed_database
from staybook.plans import ingest, reports


@pytest.fixture(scope="module")
def seeded(spark):
    db, requests = seed_database(spark)
    result = ingest.ingest_payments(requests, db)
    return db.with_tables(payments=result.rows), result


def test_payments_are_priced_and_dated(seeded):
    db, result = seeded
    rows = {r["seq"]: r for r in result.decisions.collect()}
    assert all(r["accepted"] for r in rows.values())
    assert {s: int(r["amount"]) for s, r in rows.items()} == AMOUNTS
    assert sum(AMOUNTS.values()) == 2552
    booked = {r["reservation_id"]: r["reservation_date"] for r in db["reservations"].collect()}
    paid = {r["reservation_id"]: r["payment_date"] for r in db["payments"].collect()}
    assert paid == booked


def test_customers_with_reservations(seeded):
    db, _ = seeded
    names = sorted(r["first_name"] for r in reports.customers_with_reservations(db).collect())
    assert names == sorted(f"Guest{n}" for n in range(1, 6))


def test_top_customers_by_spend_breaks_ties_by_id(seeded):
    db, _ = seeded
    rows = reports.top_customers_by_spend(db).collect()
    assert [(r["first_name"], r["total_payment_amount"]) for r in rows] == [
        ("Guest5", Decimal("600.00")), ("Guest7", Decimal("500.00")),
        ("Guest2", Decimal("360.00"))]


def test_sales_period_summary(seeded):
    db, _ = seeded
    (row,) = reports.sales_period_summary(db).collect()
    assert row["PeriodOfSales"] == "01/2023 - 10/2025"
    assert row["TotalSales"] == 8
    assert row["Years"] == 3
    assert row["YearlyAverage"] == Decimal("850.67")
    assert row["MonthlyAverage"] == Decimal("85.07")


def test_revenue_by_origin(seeded):
    db, _ = seeded
    rows = [(r["origin"], r["TotalTransactions"], int(r["TotalAmount"]))
            for r in reports.revenue_by_origin(db).collect()]
    assert rows == [("Chile", 2, 860), ("Kenya", 2, 660), ("Japan", 1, 600), ("Norway", 2, 302), ("Peru", 1, 130)]


def test_rating_by_location(seeded):
    db, _ = seeded
    rows = [(r["Location"], r["Average_point"]) for r in reports.rating_by_location(db).collect()]
    assert rows == [("Hotel Lake", Decimal("3.6667")), ("Hotel Hill", Decimal("3.5000")),
                    ("Hotel Harbour", Decimal("3.3333"))]


def test_customer_invoice(seeded):
    db, _ = seeded
    (row,) = reports.customer_invoice(db).collect()
    assert (row["RoomPrice"], row["NumberOfStay"], row["ServicesPrices"], row["AddititionsPrice"],
            row["TotalAmount"]) == (Decimal("60.00"), 2, Decimal("12.00"), Decimal("4.00"),
                                   Decimal("152.00"))


def test_empty_period_gives_zero_and_nulls(seeded):
    db, _ = seeded
    (row,) = reports.sales_period_summary(db, "2030-01-01", "2030-12-31").collect()
    assert row["TotalSales"] == 0
    assert row["Years"] is None and row["YearlyAverage"] is None and row["MonthlyAverage"] is None
