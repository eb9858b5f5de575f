"""Runnable jobs: each takes a session and a database folder and returns a
DataFrame.

A database folder holds one Parquet table per name: the stored tables
(customers, reservations, payments, ...) and the raw incoming batches
(reservation_requests, payment_requests, guest_signups). Jobs that write
(ingest, delete, renumber, streams) put their outputs in a new folder under
the session's `spark.checkpoint.dir` and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staybook.operators import availability, ids
from staybook.operators.audit import audit_log_gaps as _audit_log_gaps
from staybook.operators.audit import reservation_audit_log as _reservation_audit_log
from staybook.operators.conform import (
    conform_payment_requests as _conform_payment_requests,
)
from staybook.operators.conform import (
    conform_reservation_requests as _conform_reservation_requests,
)
from staybook.operators.conform import distinct_requests
from staybook.operators.integrity import referential_audit as _referential_audit
from staybook.operators.pricing import price_payments as _price_payments
from staybook.operators.pricing import reconcile_payment_dates as _reconcile_payment_dates
from staybook.plans import (
    approx,
    changes,
    checks,
    deposits,
    guests,
    hotels,
    ingest,
    loads,
    models,
    offers,
    privacy,
    quality,
    reports,
    rooms,
    views,
)
from staybook.plans.typed import typed_payment_requests
from staybook.sources.tables import append_rows, load_db, materialise, new_run_dir, write_table
from staybook.streaming import admission, streams


def conform_reservation_requests(spark: SparkSession, root: str) -> DataFrame:
    return _conform_reservation_requests(load_db(spark, root)["reservation_requests"])


def conform_payment_requests(spark: SparkSession, root: str) -> DataFrame:
    return _conform_payment_requests(load_db(spark, root)["payment_requests"])


def null_check_guest_signups(spark: SparkSession, root: str) -> DataFrame:
    return checks.null_check_guest_signups(load_db(spark, root)["guest_signups"])


def domain_check_guest_signups(spark: SparkSession, root: str) -> DataFrame:
    return checks.domain_check_guest_signups(load_db(spark, root)["guest_signups"])


def domain_check_reservation_requests(spark: SparkSession, root: str) -> DataFrame:
    return checks.domain_check_reservation_requests(load_db(spark, root)["reservation_requests"])


def duplicate_key_check_reservation_requests(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return checks.duplicate_key_check_reservation_requests(db["reservation_requests"], db)


def duplicate_key_check_payment_requests(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return checks.duplicate_key_check_payment_requests(db["payment_requests"], db)


def orphan_check_reservation_requests(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return checks.orphan_check_reservation_requests(distinct_requests(db["reservation_requests"]), db)


def orphan_check_payment_requests(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return checks.orphan_check_payment_requests(distinct_requests(db["payment_requests"]), db)


def referential_audit(spark: SparkSession, root: str) -> DataFrame:
    return _referential_audit(load_db(spark, root))


def validate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return checks.validate_reviews(load_db(spark, root))


def delete_guests(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Deletes the listed guests unless referenced; writes the remaining
    customers to a new folder and returns the verdicts."""
    db = load_db(spark, root)
    verdicts, remaining = checks.delete_guests(db, keys)
    out = new_run_dir(spark, "delete-guests")
    verdicts_path = write_table(verdicts, out, "verdicts")
    write_table(remaining, out, "customers")
    return spark.read.parquet(verdicts_path)


def renumber_customers(spark: SparkSession, root: str, mapping: DataFrame) -> DataFrame:
    """Renumbers guests through `mapping` (`old_key, new_key`); fails before
    writing on a collision; writes the four rewritten tables to a new folder
    and returns the change counts."""
    db = load_db(spark, root)
    tables, report = checks.renumber_customers(db, mapping)
    out = new_run_dir(spark, "renumber-customers")
    for name, df in tables.items():
        write_table(df, out, name)
    return spark.read.parquet(write_table(report, out, "changes"))


def dedupe_reservation_requests(spark: SparkSession, root: str) -> DataFrame:
    return checks.dedupe_reservation_requests(load_db(spark, root)["reservation_requests"])


def signup_known_emails(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return checks.signup_known_emails(db["guest_signups"], db)


# --- booking rules -----------------------------------------------------------

def _staged_requests(db) -> DataFrame:
    """The conformed booking batch, staged once as a table: the interval
    operators read it several times."""
    return materialise(_conform_reservation_requests(db["reservation_requests"]), "requests")


def room_conflicts(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return availability.room_conflicts(_staged_requests(db), db["reservations"])


def admit_reservations(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return availability.admit_reservations(_staged_requests(db), db["reservations"])


def assign_reservation_ids(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    typed = _conform_reservation_requests(db["reservation_requests"]).select("seq", "reservation_id")
    floor = ids.largest_id((db["reservations"], "reservation_id"), (typed, "reservation_id"))
    return ids.assign_ids(typed, "reservation_id", floor).select("seq", "reservation_id")


def reservation_audit_log(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return _reservation_audit_log(db["reservations"], db["audit_log"])


def audit_log_gaps(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return _audit_log_gaps(db["audit_log"], db["reservations"])


def price_payments(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return _price_payments(_conform_payment_requests(db["payment_requests"]), db)


def reconcile_payment_dates(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return _reconcile_payment_dates(typed_payment_requests(db["payment_requests"]), db)


# --- reports -------------------------------------------------------------------

def customers_with_reservations(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_with_reservations(load_db(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_by_spend(load_db(spark, root))


def sales_period_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_period_summary(load_db(spark, root))


def revenue_by_origin(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_origin(load_db(spark, root))


def rating_by_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_by_location(load_db(spark, root))


def rating_distribution_by_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_distribution_by_location(load_db(spark, root))


def monthly_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_rating_trend(load_db(spark, root))


def low_rating_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_rating_reviews(load_db(spark, root))


def customer_invoice(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_invoice(load_db(spark, root))


def invoice_lines_by_reservation(spark: SparkSession, root: str) -> DataFrame:
    """Also publishes the lines as the SQL view `invoice_lines`."""
    lines = reports.invoice_lines_by_reservation(load_db(spark, root))
    lines.createOrReplaceTempView("invoice_lines")
    return spark.table("invoice_lines")


def monthly_revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue_by_location(load_db(spark, root))


def revenue_by_service(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_service(load_db(spark, root))


def revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_payment_type(load_db(spark, root))


def revenue_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_room_type(load_db(spark, root))


# --- ingest ------------------------------------------------------------------------

def _ingest_job(spark: SparkSession, root: str, batch: str, run, on_error: str) -> DataFrame:
    """Writes what `run` decides on the incoming table `batch` to a new folder."""
    db = load_db(spark, root)
    target = new_run_dir(spark, f"ingest-{loads.LOAD[batch]}")
    ingest.write_ingest(run(db[batch], db, on_error), target, loads.LOAD[batch], batch)
    return spark.read.parquet(os.path.join(target, "decisions", batch))


def ingest_reservations(spark: SparkSession, root: str, on_error: str = "reject") -> DataFrame:
    """Appends accepted reservations and their log rows to a new target folder."""
    return _ingest_job(spark, root, "reservation_requests", ingest.ingest_reservations, on_error)


def ingest_payments(spark: SparkSession, root: str, on_error: str = "reject") -> DataFrame:
    return _ingest_job(spark, root, "payment_requests", ingest.ingest_payments, on_error)


def ingest_guests(spark: SparkSession, root: str, on_error: str = "reject") -> DataFrame:
    return _ingest_job(spark, root, "guest_signups", ingest.ingest_guests, on_error)


def nightly_load(spark: SparkSession, root: str, on_error: str = "reject") -> DataFrame:
    """Loads sign-ups, bookings and payments together. Once all three are decided,
    appends the accepted rows, log rows and quarantine to a new target folder."""
    results = loads.nightly_load(load_db(spark, root), on_error)
    target = new_run_dir(spark, "nightly-load")
    for batch, result in results.items():
        ingest.write_ingest(result, target, loads.LOAD[batch], batch)
    return loads.load_decisions(results)


def fill_cancelled_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the booking requests, then books refused ones into rooms that
    cancellations left free. Appends both kinds of bookings and their log rows to
    a new target folder."""
    db = load_db(spark, root)
    target = new_run_dir(spark, "fill-cancelled-rooms")
    result = ingest.ingest_reservations(db["reservation_requests"], db)
    filled = loads.fill_cancelled_rooms(db["reservation_requests"], result, db)
    for rows, log in ((result.rows, result.log), (filled.rows, filled.log)):
        append_rows(rows, target, "reservations")
        append_rows(log, target, "audit_log")
    return filled.decisions


# --- guests, rooms and quality -------------------------------------------------------

def guest_stay_history(spark: SparkSession, root: str) -> DataFrame:
    return guests.guest_stay_history(load_db(spark, root))


def repeat_guest_rate_by_origin(spark: SparkSession, root: str) -> DataFrame:
    return guests.repeat_guest_rate_by_origin(load_db(spark, root))


def booking_lead_time_by_location(spark: SparkSession, root: str) -> DataFrame:
    return guests.booking_lead_time_by_location(load_db(spark, root))


def guest_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return guests.guest_cohort_retention(load_db(spark, root))


def top_guests_per_origin(spark: SparkSession, root: str) -> DataFrame:
    return guests.top_guests_per_origin(load_db(spark, root))


def spend_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return guests.spend_by_age_band(load_db(spark, root))


def consecutive_stays(spark: SparkSession, root: str) -> DataFrame:
    return guests.consecutive_stays(load_db(spark, root))


def guest_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return guests.guest_identity_clusters(load_db(spark, root))


def travel_party_groups(spark: SparkSession, root: str) -> DataFrame:
    return guests.travel_party_groups(load_db(spark, root))


def room_occupancy_by_month(spark: SparkSession, root: str) -> DataFrame:
    return rooms.room_occupancy_by_month(load_db(spark, root))


def daily_occupancy_by_location(spark: SparkSession, root: str) -> DataFrame:
    return rooms.daily_occupancy_by_location(load_db(spark, root))


def room_availability_gaps(spark: SparkSession, root: str) -> DataFrame:
    return rooms.room_availability_gaps(load_db(spark, root))


def stored_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return rooms.stored_double_bookings(load_db(spark, root))


def stay_length_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return rooms.stay_length_mismatches(load_db(spark, root))


def stored_amount_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.stored_amount_drift(load_db(spark, root))


def payment_date_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_date_mismatches(load_db(spark, root))


def unpaid_reservations(spark: SparkSession, root: str) -> DataFrame:
    return quality.unpaid_reservations(load_db(spark, root))


# --- hotels, changes and published names -----------------------------------------------

def cancellation_report(spark: SparkSession, root: str) -> DataFrame:
    return hotels.cancellation_report(load_db(spark, root))


def occupancy_rate_by_location(spark: SparkSession, root: str) -> DataFrame:
    return hotels.occupancy_rate_by_location(load_db(spark, root))


def revenue_per_available_room(spark: SparkSession, root: str) -> DataFrame:
    return hotels.revenue_per_available_room(load_db(spark, root))


def booking_pace_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    return hotels.booking_pace_by_hotel(load_db(spark, root))


def earned_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return deposits.earned_revenue_by_month(load_db(spark, root))


def erase_inactive_guests(spark: SparkSession, root: str) -> DataFrame:
    """Writes the customers and the reviews without the personal data of inactive
    guests to a new folder and returns the customers."""
    result = privacy.erase_inactive_guests(load_db(spark, root))
    target = new_run_dir(spark, "erased-guests")
    write_table(result.customers.drop("erased"), target, "customers")
    write_table(result.reviews, target, "reviews")
    return result.customers


def refunds_due(spark: SparkSession, root: str) -> DataFrame:
    return hotels.refunds_due(load_db(spark, root))


def offer_alternative_rooms(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return offers.offer_alternative_rooms(db["reservation_requests"], db)


def apply_reservation_changes(spark: SparkSession, root: str) -> DataFrame:
    """Writes the changed reservations and the log of changed values to a new
    folder and returns the log."""
    db = load_db(spark, root)
    result = changes.apply_reservation_changes(db["reservation_requests"], db)
    target = new_run_dir(spark, "reservation-changes")
    write_table(result.reservations, target, "reservations")
    return spark.read.parquet(write_table(result.log, target, "reservation_changes"))


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the stored tables and the invoice view for SQL reads in this
    session, and counts the rows under each name."""
    return views.published_rows(spark, views.publish(load_db(spark, root)))


# --- approximate, sampling and models ------------------------------------------------

def approx_distinct_guests_by_location(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_guests_by_location(load_db(spark, root))


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_lead_time_quantiles(load_db(spark, root))


def approx_top_rooms_by_bookings(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_rooms_by_bookings(load_db(spark, root))


def sample_reservations_by_location(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_reservations_by_location(load_db(spark, root))


def review_rating_model(spark: SparkSession, root: str) -> DataFrame:
    return models.review_rating_model(load_db(spark, root))


def guest_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.guest_segments(load_db(spark, root))


def booking_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.booking_demand_forecast(load_db(spark, root))


def payment_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return models.payment_anomaly_scores(load_db(spark, root))


def cancellation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.cancellation_risk_model(load_db(spark, root))


def guest_return_model(spark: SparkSession, root: str) -> DataFrame:
    return models.guest_return_model(load_db(spark, root))


# --- streams, run until the input is used up -------------------------------------------

def _run_stream(spark: SparkSession, root: str, label: str, start) -> str:
    run = new_run_dir(spark, label)
    out = os.path.join(run, "out")
    start(spark, root, out, os.path.join(run, "checkpoint")).awaitTermination()
    return out


def stream_bookings_per_day(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "bookings-per-day", streams.stream_bookings_per_day)
    return streams.latest_snapshot(spark, out, "bookings_per_day", streams.BOOKINGS_PER_DAY)


def stream_revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "revenue-by-location", streams.stream_revenue_by_location)
    return streams.latest_snapshot(spark, out, "revenue_by_location", streams.REVENUE_BY_LOCATION)


def stream_conflict_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "conflict-alerts", streams.stream_conflict_alerts)
    return streams.committed_rows(spark, out, "conflict_alerts", streams.CONFLICT_ALERTS)


def stream_dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "dedupe-requests", streams.stream_dedupe_requests)
    return spark.read.parquet(os.path.join(out, "reservation_requests"))


def stream_admit_reservations(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "admit-reservations", admission.stream_admit_reservations)
    return streams.committed_rows(spark, out, "decisions", streams.DECISION_SCHEMAS["reservations"])


def stream_price_payments(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "price-payments", streams.stream_price_payments)
    return streams.committed_rows(spark, out, "decisions", streams.DECISION_SCHEMAS["payments"])


def stream_ingest_guests(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "ingest-guests", streams.stream_ingest_guests)
    return streams.committed_rows(spark, out, "decisions", streams.DECISION_SCHEMAS["customers"])


def stream_audit_log(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "audit-log", streams.stream_audit_log)
    return streams.committed_rows(spark, out, "audit_log", streams.TABLES["audit_log"].schema)
