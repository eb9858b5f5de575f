"""Pricing payments and reconciling their dates with the booking.

A payment is charged number_of_stay x (room + add-on item + service price)
of the reservation it names, at current catalog prices; a supplied amount is
always replaced. A payment without a date takes the booking time of its
reservation; a payment dated differently is refused.

Both rules read the same reservation, so they share one lookup join. The
reservations table is first cut down to the reservations the batch names
(an inner join that can broadcast the batch's keys), so a small batch never
shuffles the whole table; the TINYINT-keyed catalogs (at most 256 rows) are
always broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import DATE_MISMATCH, charge, epoch_seconds


def catalog_prices(db: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rooms, items, services) price lookups with distinct column names."""
    rooms = db["rooms"].select(F.col("room_id").alias("_room_id"),
                               F.col("price_per_night").alias("_room_price"))
    items = F.broadcast(db["reservation_items"].select(
        F.col("reservation_item_id").alias("_item_id"), F.col("price").alias("_item_price")))
    services = F.broadcast(db["services"].select(
        F.col("service_id").alias("_service_id"), F.col("price").alias("_service_price")))
    return rooms, items, services


def with_current_charge(res: DataFrame, db: Mapping[str, DataFrame],
                        out: str = "current_amount") -> DataFrame:
    """Adds `out`, today's charge of each reservation row (NULL when its room,
    item or service is missing)."""
    rooms, items, services = catalog_prices(db)
    priced = res.join(rooms, res["room_id"] == rooms["_room_id"], "left") \
        .join(items, F.col("reservation_item_id") == items["_item_id"], "left") \
        .join(services, F.col("service_id") == services["_service_id"], "left")
    return priced.withColumn(
        out, charge(F.col("number_of_stay"), F.col("_room_price"), F.col("_item_price"),
                    F.col("_service_price"))
    ).drop("_room_id", "_room_price", "_item_id", "_item_price", "_service_id", "_service_price")


def with_reservation(payments: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    """Adds the named reservation's charge and booking time to each payment:
    `_found` (the reservation exists), `_charge`, `_reservation_date`."""
    wanted = payments.select(F.col("reservation_id").alias("_rid")) \
        .where(F.col("_rid").isNotNull()).distinct()
    res = db["reservations"].select(
        F.col("reservation_id").alias("_rid"), "room_id", "reservation_item_id", "service_id",
        "number_of_stay", F.col("reservation_date").alias("_reservation_date")) \
        .join(wanted, "_rid")
    priced = with_current_charge(res, db, "_charge").drop(
        "room_id", "reservation_item_id", "service_id", "number_of_stay")
    joined = payments.join(priced, payments["reservation_id"] == priced["_rid"], "left")
    return joined.withColumn("_found", F.col("_rid").isNotNull()).drop("_rid")


def price_payments(payments: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    """`seq, reservation_id, amount` for conformed payment requests."""
    return with_reservation(payments.select("seq", "reservation_id"), db) \
        .select("seq", "reservation_id", F.col("_charge").alias("amount"))


def reconcile_columns(given: F.Column, bad_text: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(payment_date, accepted, reason) over a frame produced by `with_reservation`.

    `given` is the parsed payment date and `bad_text` flags a date text that is
    present but does not parse.
    """
    known = F.col("_found")
    differs = known & given.isNotNull() & \
        (epoch_seconds(given) != epoch_seconds("_reservation_date"))
    date = F.when(bad_text, F.lit(None)).when(known & given.isNull(), F.col("_reservation_date")) \
        .otherwise(given)
    reason = F.when(bad_text, F.lit("Invalid payment date")) \
        .when(differs, F.lit(DATE_MISMATCH))
    return date.cast("timestamp_ntz"), reason.isNull(), reason


def reconcile_payment_dates(typed: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    """`seq, payment_date, accepted, reason` for typed payment requests, which
    carry the parsed `payment_date` and the flag `_bad_payment_date`."""
    joined = with_reservation(typed.select("seq", "reservation_id", "payment_date",
                                           "_bad_payment_date"), db)
    date, ok, reason = reconcile_columns(F.col("payment_date"), F.col("_bad_payment_date"))
    return joined.select("seq", date.alias("payment_date"), ok.alias("accepted"),
                         reason.alias("reason"))


def _sql():
    from staybook.functions.columns import duckdb_datetime as dt

    lookup = """
WITH q AS (SELECT DISTINCT * FROM payment_requests),
c AS (
  SELECT r.reservation_id, r.reservation_date,
    CAST(r.number_of_stay * (ro.price_per_night + ri.price + s.price) AS DECIMAL(18,2)) AS charge
  FROM reservations r
  LEFT JOIN rooms ro ON ro.room_id = r.room_id
  LEFT JOIN reservation_items ri ON ri.reservation_item_id = r.reservation_item_id
  LEFT JOIN services s ON s.service_id = r.service_id)
"""
    price = lookup + """
SELECT q.seq, q.reservation_id, c.charge AS amount
FROM q LEFT JOIN c ON c.reservation_id = q.reservation_id
"""
    reconcile = lookup + f"""
SELECT seq, payment_date, reason IS NULL AS accepted, reason FROM (
  SELECT q.seq,
    CASE WHEN q.payment_date IS NOT NULL AND {dt('q.payment_date')} IS NULL THEN NULL
         WHEN c.reservation_id IS NOT NULL AND q.payment_date IS NULL THEN c.reservation_date
         ELSE {dt('q.payment_date')} END AS payment_date,
    CASE WHEN q.payment_date IS NOT NULL AND {dt('q.payment_date')} IS NULL THEN 'Invalid payment date'
         WHEN c.reservation_id IS NOT NULL AND q.payment_date IS NOT NULL
              AND {dt('q.payment_date')} <> c.reservation_date THEN '{DATE_MISMATCH}' END AS reason
  FROM q LEFT JOIN c ON c.reservation_id = q.reservation_id)
"""
    return price, reconcile


PRICE_PAYMENTS_SQL, RECONCILE_PAYMENT_DATES_SQL = _sql()
