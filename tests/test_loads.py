"""Loads of several incoming tables, rooms filled after cancellations, erased
guests and the two chance models."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from helpers import canonical, spark_rows
from seed import seed_database, ts
from staybook import jobs
from staybook.functions.columns import ROOM_TAKEN
from staybook.operators.conform import conform_reservation_requests
from staybook.plans import ingest, loads, models, privacy
from staybook.sources.catalog import RAW_SCHEMAS, TABLES
from staybook.sources.tables import load_db


def rows_of(spark, name, *rows):
    columns = RAW_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], RAW_SCHEMAS[name])


@pytest.fixture(scope="module")
def day(spark):
    """A day's requests, made up for this test: guest 30 signs up without an id and
    guest 500 with one; both book, and both pay."""
    guest = {"first_name": "A", "last_name": "B", "email": "c@example.com", "date_of_birth": "1990-01-01",
             "origin": "Peru", "phone_number": "1"}
    stay = {"service_id": 1, "reservation_item_id": 1, "reservation_date": "2026-01-01 10:00:00", "number_of_stay": 2,
            "reservation_location": "Hotel Lake", "checkin_date": "2026-02-01 12:00:00",
            "checkout_date": "2026-02-03 10:00:00"}
    db, _ = seed_database(spark)
    return db.with_tables(
        guest_signups=rows_of(spark, "guest_signups", {"seq": 1, "customer_id": 500, **guest}, {"seq": 2, **guest}),
        reservation_requests=rows_of(
            spark, "reservation_requests", {"seq": 1, "reservation_id": 90, "customer_id": 500, "room_id": 21, **stay},
            {"seq": 2, "customer_id": 501, "room_id": 22, **stay}, {"seq": 3, "customer_id": 999, "room_id": 23, **stay}),
        payment_requests=rows_of(
            spark, "payment_requests", {"seq": 1, "customer_id": 500, "reservation_id": 90, "paymenttype_id": 1},
            {"seq": 2, "customer_id": 501, "reservation_id": 91, "paymenttype_id": 1},
            {"seq": 3, "customer_id": 501, "reservation_id": 92, "paymenttype_id": 1}))


def test_a_load_may_refer_to_its_own_rows(day):
    got = {(r["batch"], r["seq"]): (r["id"], r["accepted"]) for r in loads.load_decisions(loads.nightly_load(day)).collect()}
    assert {k: v for k, v in got.items() if v[1]} == {
        ("guest_signups", 1): (500, True), ("guest_signups", 2): (501, True), ("reservation_requests", 1): (90, True),
        ("reservation_requests", 2): (91, True), ("payment_requests", 1): (1, True), ("payment_requests", 2): (2, True)}
    assert len(got) == 8


def test_one_bad_request_fails_a_strict_load(day):
    with pytest.raises(ingest.BatchRejected):
        loads.nightly_load(day, on_error="raise")


def collide(a, b, c, d):
    return c <= a < d or c < b <= d or (a <= c and b >= d)


def test_cancelled_rooms_are_filled_in_order(spark, odd):
    db = load_db(spark, odd)
    raw = db["reservation_requests"]
    result = ingest.ingest_reservations(raw, db)
    filled = loads.fill_cancelled_rooms(raw, result, db)
    cancelled = {r[0] for r in db["cancellations"].select("reservation_id").collect()}
    held: dict[int, list] = {}
    for r in [*db["reservations"].collect(), *result.rows.collect()]:
        if r["reservation_id"] not in cancelled:
            held.setdefault(r["room_id"], []).append((r["checkin_date"], r["checkout_date"]))
    refused = {r["seq"] for r in result.decisions.where(f"reason = '{ROOM_TAKEN}'").collect()}
    want = {}
    for r in conform_reservation_requests(raw).orderBy("seq").collect():
        if r["seq"] in refused:
            a, b, stays = r["checkin_date"], r["checkout_date"], held.setdefault(r["room_id"], [])
            want[r["seq"]] = not any(collide(a, b, c, d) for c, d in stays)
            if want[r["seq"]]:
                stays.append((a, b))
    assert {r["seq"]: r["booked"] for r in filled.decisions.collect()} == want and True in want.values()
    ids = [r[0] for t in (db["reservations"], result.rows, filled.rows) for r in t.select("reservation_id").collect()]
    assert len(ids) == len(set(ids)) and filled.log.count() == filled.rows.count() == sum(want.values())
    kept = db.with_tables(cancellations=db["cancellations"].limit(0))
    assert loads.fill_cancelled_rooms(raw, result, kept).rows.count() == 0


def test_refused_rows_are_shuffled_once(spark, day):
    """A payment for an unknown booking, made up for this test and sent twice, is kept once."""
    raw = day["payment_requests"].where("seq = 3")
    raw = raw.unionByName(raw)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        refused = ingest.ingest_payments(raw, day).quarantine
        plan = refused._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the requests and the reasons
        assert [r["seq"] for r in refused.collect()] == [3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_erasing_twice_changes_nothing(spark, small):
    db = load_db(spark, small)
    once = privacy.erase_inactive_guests(db)
    after = db.with_tables(customers=once.customers.drop("erased"), reviews=once.reviews)
    twice = privacy.erase_inactive_guests(after)
    assert canonical(spark_rows(once.customers)) == canonical(spark_rows(twice.customers))
    assert canonical(spark_rows(once.reviews)) == canonical(spark_rows(twice.reviews))
    gone = {r["customer_id"] for r in once.customers.where("erased").collect()}
    assert gone and all((r["comments"] == "") == (r["customer_id"] in gone) for r in once.reviews.collect() if r["comments"])
    assert once.reviews.count() == db["reviews"].count()


@pytest.fixture(scope="module")
def large(data_dir):
    return f"{data_dir}/sf0.01"


def test_withdrawn_bookings_have_a_higher_risk(spark, large):
    db = load_db(spark, large)
    risk = {r["reservation_id"]: r["risk"] for r in jobs.cancellation_risk_model(spark, large).collect()}
    stays = {r["reservation_id"]: r["checkin_date"] for r in db["reservations"].where("reservation_id % 5 = 0").collect()}
    assert risk.keys() == stays.keys() and all(0 <= x <= 1 for x in risk.values())
    lost = {r["reservation_id"] for r in db["cancellations"].collect()
            if r["reservation_id"] in stays and r["cancelled_at"] < stays[r["reservation_id"]]}
    half = sorted(risk, key=lambda i: (-risk[i], i))[:len(risk) // 2]
    assert len(lost & set(half)) >= 0.65 * len(lost)


def test_returning_guests_are_foreseen(spark, large):
    db = load_db(spark, large)
    chance = {r["customer_id"]: r["return_chance"] for r in jobs.guest_return_model(spark, large).collect()}
    year = (ts("2024-11-01 00:00:00"), ts("2025-11-01 00:00:00"))
    back = {r["customer_id"] for r in db["reservations"].collect() if year[0] <= r["reservation_date"] < year[1]} & chance.keys()
    assert abs(sum(chance.values()) - len(back)) <= 0.25 * len(back)
    best = sorted(chance, key=lambda i: (-chance[i], i))[:math.ceil(len(chance) / 100)]
    assert len(back & set(best)) >= 0.9 * len(best)
    earlier = db["reservations"].where(f"reservation_date < timestamp_ntz'{year[0]}'")
    again = models.guest_return_model({"reservations": earlier}, dt.datetime(2024, 11, 1))
    assert {r["customer_id"]: round(r["return_chance"], 9) for r in again.collect()} == {i: round(c, 9) for i, c in chance.items()}
