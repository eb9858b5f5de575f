"""Integrity rules, pricing, date reconciliation and the ingest jobs on small
rows built here, including the odd cases the stored data does not show."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seed import seed_database
from staybook.operators import integrity
from staybook.operators.pricing import price_payments, reconcile_payment_dates
from staybook.plans import checks, ingest
from staybook.plans.typed import typed_payment_requests
from staybook.sources.catalog import RAW_SCHEMAS


@pytest.fixture(scope="module")
def db(spark):
    return seed_database(spark)[0]


def signups(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["guest_signups"])


def test_null_and_domain_checks_name_columns(spark):
    # Made-up sign-ups for the tests.
    rows = [
        (1, None, "Ana", "Silva", None, "1990-01-05", "Portugal", "912345678"),
        (2, None, "A" * 51, "Silva", "a@example.com", "2026-02-30", "Portugal", "912"),
        (3, None, "Ana", "", "a@example.com", "1990-01-05", "Portugal", "1" * 21),
        (3, None, "Ana", "", "a@example.com", "1990-01-05", "Portugal", "1" * 21),
    ]
    raw = signups(spark, rows)
    nulls = {r["seq"]: (r["accepted"], r["null_columns"])
             for r in checks.null_check_guest_signups(raw).collect()}
    assert nulls == {1: (False, "email"), 2: (True, None), 3: (True, None)}
    dom = {r["seq"]: (r["accepted"], r["failed_columns"])
           for r in checks.domain_check_guest_signups(raw).collect()}
    assert dom == {1: (True, None), 2: (False, "first_name,date_of_birth"),
                   3: (False, "phone_number")}


def test_primary_key_first_arrival_wins(spark, db):
    raw = spark.createDataFrame([(5, 100), (3, 100), (4, 1), (6, None)], "seq long, customer_id long")
    got = {r["seq"]: r["accepted"] for r in
           integrity.check_primary_key(raw, "customer_id", db["customers"]).collect()}
    assert got == {3: True, 5: False, 4: False}


def test_foreign_keys_name_the_broken_reference(spark, db):
    raw = spark.createDataFrame([(1, 1, 1, 1, 1), (2, 999, 1, 200, 1), (3, None, 1, 1, 1)],
                                "seq long, customer_id long, room_id long, service_id int, "
                                "reservation_item_id int")
    got = sorted((r["seq"], r["broken_key"]) for r in
                 checks.orphan_check_reservation_requests(raw, db).collect())
    assert got == [(2, "customer_id"), (2, "service_id")]


def test_delete_restricted_blocks_referenced_guests(spark, db):
    keys = spark.createDataFrame([(1,), (25,)], "customer_id long")
    verdicts, remaining = integrity.delete_restrict(db, "customers", keys)
    assert {r["customer_id"]: r["deleted"] for r in verdicts.collect()} == {1: False, 25: True}
    assert remaining.where("customer_id = 25").count() == 0
    assert remaining.count() == db["customers"].count() - 1


def test_cascade_rewrites_children_and_refuses_collisions(spark, db):
    mapping = spark.createDataFrame([(1, 1001)], "old_key long, new_key long")
    tables, report = integrity.update_cascade(db, "customers", mapping)
    changed = {(r["table_name"], r["column_name"]): r["rows_changed"] for r in report.collect()}
    assert changed == {("customers", "customer_id"): 1, ("reservations", "customer_id"): 1,
                       ("reviews", "customer_id"): 1, ("payments", "customer_id"): 0}
    assert tables["reservations"].where("customer_id = 1001").count() == 1
    assert tables["customers"].count() == db["customers"].count()
    clash = spark.createDataFrame([(1, 2)], "old_key long, new_key long")
    with pytest.raises(integrity.KeyCollision):
        integrity.update_cascade(db, "customers", clash)


def payment_requests(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["payment_requests"])


def test_amount_is_replaced_and_charged_per_payment(spark, db):
    raw = payment_requests(spark, [(1, None, 1, 1, None, 1, Decimal("5.00")),
                                   (2, None, 1, 1, None, 1, None),
                                   (3, None, 1, 777, None, 1, None)])
    typed = typed_payment_requests(raw)
    got = {r["seq"]: r["amount"] for r in price_payments(typed, db).collect()}
    assert got == {1: Decimal("152.00"), 2: Decimal("152.00"), 3: None}


def test_payment_dates_are_filled_kept_or_refused(spark, db):
    raw = payment_requests(spark, [
        (1, None, 1, 1, None, 1, None),
        (2, None, 1, 1, "2023-03-04 09:20:00", 1, None),
        (3, None, 1, 1, "2023-03-04 09:20:01", 1, None),
        (4, None, 1, 1, "2023-02-30 09:20:00", 1, None),
        (5, None, 1, 777, "2020-01-01 00:00:00", 1, None),
    ])
    got = {r["seq"]: (r["payment_date"], r["accepted"], r["reason"])
           for r in reconcile_payment_dates(typed_payment_requests(raw), db).collect()}
    booked = dt.datetime(2023, 3, 4, 9, 20)
    assert got[1] == (booked, True, None)
    assert got[2] == (booked, True, None)
    assert got[3][1:] == (False, "Reservation date must match payment date")
    assert got[4][0] is None and got[4][1] is False
    assert got[5] == (dt.datetime(2020, 1, 1), True, None)


def reservation_requests(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["reservation_requests"])


def test_refused_request_does_not_block_a_later_one(spark, db):
    raw = reservation_requests(spark, [
        (1, None, 999, 1, 1, 25, "2025-11-01 10:00:00", "Hotel A", 2,
         "2026-01-10 14:00:00", "2026-01-12 10:00:00"),
        (2, None, 1, 1, 1, 25, "2025-11-01 11:00:00", "Hotel A", 2,
         "2026-01-10 14:00:00", "2026-01-12 10:00:00"),
    ])
    result = ingest.ingest_reservations(raw, db)
    got = {r["seq"]: (r["accepted"], r["reservation_id"]) for r in result.decisions.collect()}
    assert got[1][0] is False and got[2] == (True, 9)
    (log,) = result.log.collect()
    assert log["log_details"] == "Room Reserved - Reservation ID: 9, Room ID: 25"
    assert log["msg"] == "Room Reserved"


def test_strict_mode_fails_before_writing(spark, db, scratch):
    raw = reservation_requests(spark, [
        (1, None, 999, 1, 1, 25, "2025-11-01 10:00:00", "Hotel A", 2,
         "2026-01-10 14:00:00", "2026-01-12 10:00:00")])
    with pytest.raises(ingest.BatchRejected):
        result = ingest.ingest_reservations(raw, db, on_error="raise")
        ingest.write_ingest(result, scratch, "reservations", "reservation_requests")
    assert not os.path.exists(os.path.join(scratch, "reservations"))


def test_guest_ingest_assigns_ids_above_stored_and_supplied(spark, db):
    # Made-up sign-ups for the tests.
    raw = signups(spark, [
        (1, None, "Ana", "Silva", "ana@example.com", "1990-01-05", "Portugal", "912345678"),
        (2, 500, "Rui", "Costa", "rui@example.com", "1985-03-01", "Portugal", "913"),
        (3, 1, "Eva", "Lopes", "eva@example.com", "1985-03-01", "Spain", "914"),
        (4, None, None, "Lopes", "x@example.com", "1985-03-01", "Spain", "915"),
    ])
    got = {r["seq"]: (r["customer_id"], r["accepted"]) for r in
           ingest.ingest_guests(raw, db).decisions.collect()}
    assert got == {1: (501, True), 2: (500, True), 3: (1, False), 4: (None, False)}


def test_ingest_writes_rows_log_and_quarantine(spark, small, scratch):
    from staybook.sources.tables import load_db

    stored = load_db(spark, small)
    result = ingest.ingest_reservations(stored["reservation_requests"], stored)
    ingest.write_ingest(result, scratch, "reservations", "reservation_requests")
    decisions = result.decisions
    accepted = decisions.where("accepted").count()
    assert spark.read.parquet(os.path.join(scratch, "reservations")).count() == accepted
    assert spark.read.parquet(os.path.join(scratch, "audit_log")).count() == accepted
    assert spark.read.parquet(os.path.join(scratch, "quarantine", "reservation_requests")) \
        .select("seq").distinct().count() == decisions.where(~F.col("accepted")).count()
    ids = decisions.where("accepted").select("reservation_id")
    assert ids.distinct().count() == accepted


def test_conform_rows_types_a_partial_column_list(spark):
    from staybook.sources.tables import conform_rows

    # Made-up guest rows for the tests.
    raw = spark.createDataFrame([("Ana", "Silva", "1990-01-05", "extra"),
                                 ("Rui", "Costa", "1990-02-30", "extra")],
                                "first_name string, last_name string, date_of_birth string, x string")
    out = conform_rows(raw, "customers")
    assert out.columns == ["customer_id", "first_name", "last_name", "email", "date_of_birth",
                           "origin", "phone_number"]
    rows = out.orderBy("first_name").collect()
    assert rows[0]["date_of_birth"] == dt.date(1990, 1, 5)
    assert rows[1]["date_of_birth"] is None
    assert rows[0]["customer_id"] is None and rows[0]["email"] is None


def test_invoice_pairs_every_payment_with_every_reservation(spark, db):
    from staybook.plans import reports

    pays = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2023, 3, 4, 9, 20), 1, Decimal("152.00")),
         (2, 1, 2, dt.datetime(2023, 3, 4, 9, 20), 1, Decimal("10.00"))],
        "payment_id long, customer_id long, reservation_id long, payment_date timestamp_ntz, "
        "paymenttype_id tinyint, amount decimal(18,2)")
    res = db["reservations"].union(db["reservations"].where("reservation_id = 2")
                                   .withColumn("customer_id", F.lit(1).cast("long"))
                                   .withColumn("reservation_id", F.lit(99).cast("long")))
    two = db.with_tables(payments=pays, reservations=res)
    assert reports.customer_invoice(two).count() == 4
    assert reports.invoice_lines_by_reservation(two).count() == 2
    assert reports.customer_invoice(two, customer_id=None).count() == 4
