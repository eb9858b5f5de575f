"""Erasing the personal data of guests who no longer stay."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import ntz_literal
from staybook.sources.tables import materialise


@dataclass
class ErasedGuests:
    """The two tables that hold personal data, as they are afterwards."""

    customers: DataFrame  # with `erased`
    reviews: DataFrame


def inactive_guests(db: Mapping[str, DataFrame], since: datetime) -> DataFrame:
    """`customer_id` of guests all of whose stays ended before `since`. A guest has
    the stays that they booked, paid for or reviewed, and at least one."""
    stays = db["reservations"].select("reservation_id", "checkout_date")
    named = db["payments"].select("customer_id", "reservation_id") \
        .unionByName(db["reviews"].select("customer_id", "reservation_id")).join(stays, "reservation_id")
    ended = db["reservations"].select("customer_id", "checkout_date").unionByName(named.drop("reservation_id"))
    over = F.coalesce(F.col("checkout_date") < ntz_literal(since), F.lit(False))
    return ended.groupBy("customer_id").agg(F.bool_and(over).alias("_over")).where("_over").select("customer_id")


def erase_inactive_guests(db: Mapping[str, DataFrame], since: datetime = datetime(2022, 11, 1)) -> ErasedGuests:
    """Names, phone numbers and review comments of inactive guests become empty,
    the email a text made of the id, and the date of birth 1 January of its year.
    All rows and keys stay, so reports and references hold, and a second run
    changes nothing."""
    gone = materialise(inactive_guests(db, since), "inactive-guests").withColumn("erased", F.lit(True))
    erased = F.coalesce("erased", F.lit(False))
    blank = {
        "first_name": F.lit(""), "last_name": F.lit(""), "phone_number": F.lit(""),
        "email": F.concat(F.lit("erased-"), F.col("customer_id").cast("string")),
        "date_of_birth": F.trunc("date_of_birth", "year"),
    }
    customers = db["customers"].join(gone, "customer_id", "left").select(
        *[F.when(erased, blank[c]).otherwise(F.col(c)).alias(c) if c in blank else c for c in db["customers"].columns],
        erased.alias("erased"))
    reviews = db["reviews"].join(gone, "customer_id", "left") \
        .withColumn("comments", F.when(erased, "").otherwise(F.col("comments"))).select(db["reviews"].columns)
    return ErasedGuests(customers, reviews)


ERASE_INACTIVE_GUESTS_SQL = """
WITH t AS (
  SELECT customer_id, reservation_id FROM reservations
  UNION SELECT customer_id, reservation_id FROM payments
  UNION SELECT customer_id, reservation_id FROM reviews),
g AS (SELECT t.customer_id FROM t JOIN reservations r USING (reservation_id)
      GROUP BY 1 HAVING MAX(r.checkout_date) < TIMESTAMP '2022-11-01')
SELECT c.customer_id, CASE WHEN e THEN '' ELSE first_name END AS first_name,
  CASE WHEN e THEN '' ELSE last_name END AS last_name,
  CASE WHEN e THEN 'erased-' || c.customer_id ELSE email END AS email,
  CAST(CASE WHEN e THEN date_trunc('year', date_of_birth) ELSE date_of_birth END AS DATE) AS date_of_birth,
  origin, CASE WHEN e THEN '' ELSE phone_number END AS phone_number, e AS erased
FROM (SELECT *, customer_id IN (FROM g) AS e FROM customers) c
"""
