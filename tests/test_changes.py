"""Changes of stored reservations are replayed in order, column by column."""

from __future__ import annotations

import pytest

from seed import seed_database
from staybook.plans.changes import apply_reservation_changes
from staybook.sources.catalog import RAW_SCHEMAS

COLUMNS = RAW_SCHEMAS["reservation_requests"].fieldNames()


def change(seq, reservation_id, **values):
    return tuple({"seq": seq, "reservation_id": reservation_id, **values}.get(c) for c in COLUMNS)


@pytest.fixture(scope="module")
def result(spark):
    """The changes are made up for this test."""
    rows = [
        change(4, 1, number_of_stay=5),
        change(1, 1, number_of_stay=3, room_id=25),
        change(1, 1, number_of_stay=3, room_id=25),  # delivered twice
        change(2, 1, room_id=999, number_of_stay=9),  # no such room, so refused whole
        change(3, 1, reservation_location="Hotel Lake ", checkin_date="2023-03-13 09:20:00"),
        change(5, 2, checkin_date="2023-02-30 10:00:00"),  # no such day
        change(6, 2),
        change(7, 777, number_of_stay=1),  # not stored
    ]
    db = seed_database(spark)[0]
    return apply_reservation_changes(spark.createDataFrame(rows, RAW_SCHEMAS["reservation_requests"]), db), db


def test_each_change_logs_the_value_before_it(result):
    log = sorted(tuple(r) for r in result[0].log.collect())
    assert log == [(1, 1, "number_of_stay", "2", "3"), (1, 1, "room_id", "1", "25"),
                   (3, 1, "checkin_date", "2023-03-14 09:20:00", "2023-03-13 09:20:00"),
                   (3, 1, "reservation_location", "Hotel Lake", "Hotel Lake "),
                   (4, 1, "number_of_stay", "3", "5")]


def test_rows_hold_the_last_value_given(result):
    after, db = result[0].reservations, result[1]
    assert after.count() == db["reservations"].count() and after.schema == db["reservations"].schema
    row = after.where("reservation_id = 1").first()
    assert (row["number_of_stay"], row["room_id"], row["reservation_location"], row["customer_id"]) == (
        5, 25, "Hotel Lake ", 1)
    untouched = after.where("reservation_id != 1")
    assert untouched.exceptAll(db["reservations"]).count() == 0
