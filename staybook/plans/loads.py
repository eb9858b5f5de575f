"""Jobs over several incoming tables: a whole day's load, and a second chance for
requests whose room has become free."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import ROOM_TAKEN
from staybook.operators import availability
from staybook.operators.audit import log_rows, run_time
from staybook.operators.ids import assign_ids, largest_id
from staybook.plans import ingest
from staybook.sources.catalog import TABLES
from staybook.sources.tables import Database, materialise

LOAD = {"guest_signups": "customers", "reservation_requests": "reservations", "payment_requests": "payments"}


def nightly_load(db: Database, on_error: str = "reject", now: datetime | None = None) -> dict[str, ingest.IngestResult]:
    """Decides sign-ups, then bookings, then payments, each against the stored
    tables and what the load has accepted before it. So a booking may name a guest
    who signs up in the same load, and a payment a booking of the same load.

    Nothing is written here; with `on_error="raise"` one bad request in any of the
    tables fails the load. The results are keyed by incoming table."""
    guests = ingest.ingest_guests(db["guest_signups"], db, on_error)
    db = db.with_tables(customers=db["customers"].unionByName(guests.rows))
    bookings = ingest.ingest_reservations(db["reservation_requests"], db, on_error, now)
    db = db.with_tables(reservations=db["reservations"].unionByName(bookings.rows))
    payments = ingest.ingest_payments(db["payment_requests"], db, on_error)
    return dict(zip(LOAD, (guests, bookings, payments)))


def load_decisions(results: Mapping[str, ingest.IngestResult]) -> DataFrame:
    """`batch, seq, id, accepted, reason` for every request of a load."""
    out = None
    for batch, result in results.items():
        part = result.decisions.select(F.lit(batch).alias("batch"), "seq", F.col(TABLES[LOAD[batch]].key).alias("id"),
                                       "accepted", "reason")
        out = part if out is None else out.unionByName(part)
    return out


@dataclass
class FilledRooms:
    """What became of the requests that were refused for want of their room."""

    decisions: DataFrame  # seq, room_id, booked
    rows: DataFrame  # booked requests, as reservations
    log: DataFrame


def fill_cancelled_rooms(raw: DataFrame, refused: ingest.IngestResult, db: Mapping[str, DataFrame],
                         now: datetime | None = None) -> FilledRooms:
    """Books requests that `refused`, the ingest of `raw`, turned away because their
    room was taken, where cancelled bookings have left it free. They are taken in
    order of `seq`; bookings that were not cancelled, those that the ingest
    accepted and those booked here before keep their rooms."""
    waiting = refused.requests.where(F.col("reason") == ROOM_TAKEN).select("seq", *TABLES["reservations"].columns)
    # the ingest has found the stored stays in the way of each request, so they are not searched again
    blocked = refused.clashes.join(db["cancellations"], "reservation_id", "left_anti")
    free = waiting.join(blocked.select("seq"), "seq", "left_anti")
    booked = materialise(availability.admit(free, refused.rows).where("accepted").select("seq", "accepted"), "filled-rooms")
    top = largest_id((db["reservations"], "reservation_id"), (refused.rows, "reservation_id"), (raw, "reservation_id"))
    rows = materialise(assign_ids(waiting.join(booked, "seq", "left_semi"), "reservation_id", top)
                       .select(TABLES["reservations"].columns), "filled-rows")
    decisions = waiting.select("seq", "room_id").join(booked, "seq", "left") \
        .select("seq", "room_id", F.coalesce("accepted", F.lit(False)).alias("booked"))
    first_log = largest_id((db["audit_log"], "log_id"), (refused.log, "log_id")) + 1
    return FilledRooms(decisions, rows, log_rows(rows, first_log, run_time(now)))
