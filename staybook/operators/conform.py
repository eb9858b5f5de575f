"""Typing raw incoming batches.

Clients send ids as wide integers and dates as text. Conforming keeps every
row and column name, turns text into dates and ids into their stored types,
and leaves NULL wherever a value cannot be used, so that the later rules can
name the problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import parse_date, parse_datetime, tinyint_or_null


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per delivered request: rows identical in every column count once.

    Rows of a batch that share `seq` are exact copies, so the result has one
    row per `seq`. A plain distinct is a hash aggregate with a map-side
    combine, cheaper than keeping the first row per `seq`.
    """
    return raw.distinct()


def conform_reservation_requests(raw: DataFrame) -> DataFrame:
    return distinct_requests(raw).select(
        "seq", "reservation_id", "customer_id",
        tinyint_or_null("service_id").alias("service_id"),
        tinyint_or_null("reservation_item_id").alias("reservation_item_id"),
        "room_id",
        parse_datetime("reservation_date").alias("reservation_date"),
        "reservation_location", "number_of_stay",
        parse_datetime("checkin_date").alias("checkin_date"),
        parse_datetime("checkout_date").alias("checkout_date"),
    )


def conform_payment_requests(raw: DataFrame) -> DataFrame:
    return distinct_requests(raw).select(
        "seq", "payment_id", "customer_id", "reservation_id",
        parse_datetime("payment_date").alias("payment_date"),
        tinyint_or_null("paymenttype_id").alias("paymenttype_id"),
        "amount",
    )


def conform_guest_signups(raw: DataFrame) -> DataFrame:
    return distinct_requests(raw).select(
        "seq", "customer_id", "first_name", "last_name", "email",
        parse_date("date_of_birth").alias("date_of_birth"),
        "origin", "phone_number",
    )


def column_list(flags: list[tuple[str, F.Column]]) -> F.Column:
    """Names whose flag is true, in the given order, joined by ','; NULL when none."""
    joined = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.when(joined != "", joined)


def _sql():
    from staybook.functions.columns import duckdb_datetime as dt
    from staybook.functions.columns import duckdb_tinyint as tiny

    reservations = f"""
SELECT seq, reservation_id, customer_id, {tiny('service_id')} AS service_id,
  {tiny('reservation_item_id')} AS reservation_item_id, room_id,
  {dt('reservation_date')} AS reservation_date, reservation_location, number_of_stay,
  {dt('checkin_date')} AS checkin_date, {dt('checkout_date')} AS checkout_date
FROM (SELECT DISTINCT * FROM reservation_requests)
"""
    payments = f"""
SELECT seq, payment_id, customer_id, reservation_id, {dt('payment_date')} AS payment_date,
  {tiny('paymenttype_id')} AS paymenttype_id, amount
FROM (SELECT DISTINCT * FROM payment_requests)
"""
    return reservations, payments


CONFORM_RESERVATION_REQUESTS_SQL, CONFORM_PAYMENT_REQUESTS_SQL = _sql()
