"""Physical plans: filters and columns reach the scans, no join degrades to a
cartesian product, and the bounded catalogs are broadcast."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from staybook import jobs
from staybook.operators.conform import conform_reservation_requests


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_period_filter_and_columns_reach_the_scan(spark, small):
    text = plan_text(jobs.customers_with_reservations(spark, small))
    assert "PushedFilters: [IsNotNull(reservation_date), GreaterThanOrEqual(reservation_date" in text
    assert "ReadSchema: struct<customer_id:bigint,reservation_date:timestamp_ntz>" in text


def test_invoice_guest_filter_reaches_the_payments_scan(spark, small):
    text = plan_text(jobs.customer_invoice(spark, small))
    assert "EqualTo(customer_id,1)" in text


REPORTS = ["top_customers_by_spend", "revenue_by_origin", "rating_by_location", "customer_invoice",
           "invoice_lines_by_reservation", "monthly_revenue_by_location", "revenue_by_service",
           "guest_stay_history", "top_guests_per_origin", "consecutive_stays",
           "daily_occupancy_by_location", "stored_double_bookings", "stored_amount_drift",
           "unpaid_reservations", "price_payments", "orphan_check_reservation_requests"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_products(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_catalog_prices_are_broadcast(spark, small):
    text = plan_text(jobs.price_payments(spark, small))
    assert text.count("BroadcastExchange") >= 2


def test_trip_windows_are_keyed_by_guest_and_month(spark, small):
    text = plan_text(jobs.consecutive_stays(spark, small))
    windows = [line for line in text.splitlines() if line.strip().startswith("Arguments:")
               and "windowspecdefinition" in line]
    assert windows
    assert all("_bucket" in line for line in windows if "customer_id" in line
               and "reservation_id" in line)


def test_parent_keys_are_cut_to_the_batch(spark, small):
    text = plan_text(jobs.orphan_check_payment_requests(spark, small))
    assert "CartesianProduct" not in text
    assert text.count("Join Inner") >= 2
