"""Quality checks of stored payments and reservations against today's
catalog and each other."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import epoch_seconds
from staybook.operators.pricing import with_current_charge


def _reservation_charges(db: Mapping[str, DataFrame], out: str) -> DataFrame:
    res = db["reservations"].select("reservation_id", "customer_id", "reservation_date",
                                    "room_id", "reservation_item_id", "service_id",
                                    "number_of_stay")
    return with_current_charge(res, db, out)


def stored_amount_drift(db: Mapping[str, DataFrame]) -> DataFrame:
    """Stored payments whose amount differs from today's price of their reservation."""
    charges = _reservation_charges(db, "current_amount").select("reservation_id", "current_amount")
    return db["payments"].select("payment_id", "reservation_id", F.col("amount").alias("stored_amount")) \
        .join(charges, "reservation_id") \
        .where(F.col("current_amount") != F.col("stored_amount")) \
        .select("payment_id", "stored_amount", "current_amount",
                (F.col("current_amount") - F.col("stored_amount")).cast("decimal(19,2)")
                .alias("difference"))


STORED_AMOUNT_DRIFT_SQL = """
WITH c AS (
  SELECT r.reservation_id, CAST(r.number_of_stay * (ro.price_per_night + ri.price + s.price) AS DECIMAL(18,2)) AS current_amount
  FROM reservations r
  LEFT JOIN rooms ro ON ro.room_id = r.room_id
  LEFT JOIN reservation_items ri ON ri.reservation_item_id = r.reservation_item_id
  LEFT JOIN services s ON s.service_id = r.service_id)
SELECT p.payment_id, p.amount AS stored_amount, c.current_amount,
  CAST(c.current_amount - p.amount AS DECIMAL(19,2)) AS difference
FROM payments p JOIN c ON c.reservation_id = p.reservation_id
WHERE c.current_amount <> p.amount
"""


def payment_date_mismatches(db: Mapping[str, DataFrame]) -> DataFrame:
    res = db["reservations"].select("reservation_id", "reservation_date")
    return db["payments"].select("payment_id", "reservation_id", "payment_date") \
        .join(res, "reservation_id") \
        .where(epoch_seconds("payment_date") != epoch_seconds("reservation_date")) \
        .select("payment_id", "payment_date", "reservation_date")


PAYMENT_DATE_MISMATCHES_SQL = """
SELECT p.payment_id, p.payment_date, r.reservation_date
FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
WHERE date_trunc('second', p.payment_date) <> date_trunc('second', r.reservation_date)
"""


def unpaid_reservations(db: Mapping[str, DataFrame]) -> DataFrame:
    unpaid = db["reservations"].join(db["payments"].select("reservation_id"), "reservation_id",
                                     "left_anti")
    res = unpaid.select("reservation_id", "customer_id", "reservation_date", "room_id",
                        "reservation_item_id", "service_id", "number_of_stay")
    return with_current_charge(res, db, "due_amount").select(
        "reservation_id", "customer_id", "reservation_date", "due_amount")


UNPAID_RESERVATIONS_SQL = """
SELECT r.reservation_id, r.customer_id, r.reservation_date,
  CAST(r.number_of_stay * (ro.price_per_night + ri.price + s.price) AS DECIMAL(18,2)) AS due_amount
FROM reservations r
LEFT JOIN rooms ro ON ro.room_id = r.room_id
LEFT JOIN reservation_items ri ON ri.reservation_item_id = r.reservation_item_id
LEFT JOIN services s ON s.service_id = r.service_id
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.reservation_id = r.reservation_id)
"""
