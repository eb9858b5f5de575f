"""Reports for each hotel: cancellations, occupancy and room revenue.

The hotel of a booking is the one its room belongs to; the location written on
it plays no part. Cancelled bookings occupy and earn nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staybook.functions.columns import epoch_seconds
from staybook.operators.intervals import occupied_dates

WEEK = 7 * 86400


def withdrawn(db: Mapping[str, DataFrame]) -> DataFrame:
    """`reservation_id, withdrawn` for every stored booking that was not taken
    up: true when cancelled before the check-in, false for a no-show."""
    stays = db["reservations"].select("reservation_id", "checkin_date")
    return db["cancellations"].join(stays, "reservation_id") \
        .select("reservation_id", (F.col("cancelled_at") < F.col("checkin_date")).alias("withdrawn"))


def cancellation_report(db: Mapping[str, DataFrame]) -> DataFrame:
    """Bookings, withdrawals and no-shows by hotel and whole weeks of lead time."""
    lead = F.floor((epoch_seconds("checkin_date") - epoch_seconds("reservation_date")) / WEEK).cast("int")
    booked = db["reservations"].select("reservation_id", "room_id", "checkin_date", lead.alias("lead_weeks")) \
        .join(db["hotel_rooms"], "room_id").join(db["cancellations"], "reservation_id", "left")
    counts = booked.groupBy("hotel_id", "lead_weeks").agg(
        F.count("*").alias("bookings"),
        F.count_if(F.col("cancelled_at") < F.col("checkin_date")).alias("withdrawn"),
        F.count_if(F.col("cancelled_at") >= F.col("checkin_date")).alias("no_shows"))
    return counts.join(db["hotels"], "hotel_id").select(
        "hotel_id", "hotel_name", "lead_weeks", "bookings", "withdrawn", "no_shows",
        (F.col("withdrawn") / F.col("bookings")).alias("withdrawn_rate"))


CANCELLATION_REPORT_SQL = """
SELECT h.hotel_id, h.hotel_name,
  CAST(floor(date_diff('second', r.reservation_date, r.checkin_date) / 604800) AS INTEGER) AS lead_weeks,
  COUNT(*) AS bookings, COUNT(*) FILTER (c.cancelled_at < r.checkin_date) AS withdrawn,
  COUNT(*) FILTER (c.cancelled_at >= r.checkin_date) AS no_shows,
  COUNT(*) FILTER (c.cancelled_at < r.checkin_date) / COUNT(*) AS withdrawn_rate
FROM reservations r JOIN hotel_rooms USING (room_id) JOIN hotels h USING (hotel_id)
LEFT JOIN cancellations c ON c.reservation_id = r.reservation_id
GROUP BY ALL
"""


def _hotels_with_rooms(db: Mapping[str, DataFrame]) -> DataFrame:
    """`hotel_id, hotel_name, rooms` for hotels that have any room."""
    sizes = db["hotel_rooms"].groupBy("hotel_id").agg(F.count("*").alias("rooms"))
    return db["hotels"].join(sizes, "hotel_id")


def _every(df: DataFrame, column: str, seen: DataFrame, step: Column) -> DataFrame:
    """Each row of `df` once for every date from the first to the last in `seen`."""
    first, last = seen.agg(F.min(column)).scalar(), seen.agg(F.max(column)).scalar()
    return df.withColumn(column, F.explode(F.sequence(first, last, step)))


def taken_up(db: Mapping[str, DataFrame]) -> DataFrame:
    """Stored bookings without those that were cancelled, and their hotel."""
    return db["reservations"].join(db["cancellations"].select("reservation_id"), "reservation_id", "left_anti") \
        .join(db["hotel_rooms"], "room_id")


def occupancy_rate_by_location(db: Mapping[str, DataFrame]) -> DataFrame:
    """Share of each hotel's rooms that are occupied, for every night between the
    first and the last on which any room is. A room counts once a night."""
    nights = occupied_dates(taken_up(db).select("hotel_id", "room_id", "checkin_date", "checkout_date")) \
        .select("hotel_id", "room_id", "stay_date").distinct() \
        .groupBy("hotel_id", "stay_date").agg(F.count("*").alias("rooms_occupied"))
    calendar = _every(_hotels_with_rooms(db), "stay_date", nights, F.expr("interval 1 day"))
    occupied = F.coalesce("rooms_occupied", F.lit(0)).cast("bigint")
    return calendar.join(nights, ["hotel_id", "stay_date"], "left").select(
        "hotel_id", "hotel_name", "stay_date", "rooms", occupied.alias("rooms_occupied"),
        (occupied / F.col("rooms")).alias("occupancy_rate"))


OCCUPANCY_RATE_BY_LOCATION_SQL = """
WITH n AS (
  SELECT hotel_id, stay_date, COUNT(DISTINCT room_id) AS occupied
  FROM (SELECT hotel_id, room_id, CAST(unnest(generate_series(CAST(checkin_date AS DATE),
          CAST(checkout_date AS DATE) - 1, INTERVAL 1 DAY)) AS DATE) AS stay_date
        FROM reservations JOIN hotel_rooms USING (room_id)
        WHERE reservation_id NOT IN (SELECT reservation_id FROM cancellations WHERE reservation_id IS NOT NULL)
          AND CAST(checkout_date AS DATE) > CAST(checkin_date AS DATE))
  GROUP BY 1, 2),
h AS (SELECT hotel_id, hotel_name, COUNT(*) AS rooms FROM hotels JOIN hotel_rooms USING (hotel_id) GROUP BY 1, 2),
d AS (SELECT CAST(unnest(generate_series(MIN(stay_date), MAX(stay_date), INTERVAL 1 DAY)) AS DATE) AS stay_date FROM n)
SELECT hotel_id, hotel_name, stay_date, rooms, COALESCE(occupied, 0) AS rooms_occupied,
  COALESCE(occupied, 0) / rooms AS occupancy_rate
FROM h CROSS JOIN d LEFT JOIN n USING (hotel_id, stay_date)
"""


def revenue_per_available_room(db: Mapping[str, DataFrame]) -> DataFrame:
    """Room revenue by hotel and month, and for each room-night the hotel had to
    offer. A booking earns the room's price on each night it is charged for."""
    first = F.to_date("checkin_date")
    end = F.date_add(first, F.col("number_of_stay"))  # the day after the last night
    stays = taken_up(db).where("number_of_stay > 0 and checkin_date is not null") \
        .join(db["rooms"].select("room_id", "price_per_night"), "room_id") \
        .select("hotel_id", "price_per_night", first.alias("_first"), end.alias("_end"))
    months = F.sequence(F.trunc("_first", "month"), F.trunc(F.date_sub("_end", 1), "month"), F.expr("interval 1 month"))
    nights = F.datediff(F.least("_end", F.add_months("month", 1)), F.greatest("_first", "month"))
    earned = stays.withColumn("month", F.explode(months)).groupBy("hotel_id", "month").agg(
        F.sum(F.col("price_per_night") * nights.cast("decimal(10,0)")).alias("_sum"))
    calendar = _every(_hotels_with_rooms(db), "month", earned, F.expr("interval 1 month"))
    revenue = F.coalesce("_sum", F.lit(0)).cast("decimal(28,2)")
    offered = F.col("rooms") * F.dayofmonth(F.last_day("month"))
    return calendar.join(earned, ["hotel_id", "month"], "left").select(
        "hotel_id", "hotel_name", "month", revenue.alias("room_revenue"), offered.alias("available_room_nights"),
        (revenue.cast("double") / offered).alias("revenue_per_available_room"))


REVENUE_PER_AVAILABLE_ROOM_SQL = """
WITH n AS (
  SELECT hotel_id, date_trunc('month', night) AS month, SUM(price_per_night) AS earned
  FROM (SELECT hotel_id, price_per_night, unnest(generate_series(CAST(checkin_date AS DATE),
          CAST(checkin_date AS DATE) + number_of_stay - 1, INTERVAL 1 DAY)) AS night
        FROM reservations JOIN hotel_rooms USING (room_id) JOIN rooms USING (room_id)
        WHERE reservation_id NOT IN (SELECT reservation_id FROM cancellations WHERE reservation_id IS NOT NULL)
          AND number_of_stay > 0)
  GROUP BY 1, 2),
h AS (SELECT hotel_id, hotel_name, COUNT(*) AS rooms FROM hotels JOIN hotel_rooms USING (hotel_id) GROUP BY 1, 2),
m AS (SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month FROM n)
SELECT hotel_id, hotel_name, CAST(month AS DATE) AS month, CAST(COALESCE(earned, 0) AS DECIMAL(28,2)) AS room_revenue,
  rooms * day(last_day(month)) AS available_room_nights,
  COALESCE(earned, 0)::DOUBLE / (rooms * day(last_day(month))) AS revenue_per_available_room
FROM h CROSS JOIN m LEFT JOIN n USING (hotel_id, month)
"""


def refunds_due(db: Mapping[str, DataFrame]) -> DataFrame:
    """Payments to pay back: all of a withdrawn booking, and of any other all but
    the first, as each payment carries the full price."""
    first = db["payments"].groupBy("reservation_id").agg(F.min("payment_id").alias("_first"))
    paid = db["payments"].join(db["reservations"].select("reservation_id"), "reservation_id", "left_semi") \
        .join(withdrawn(db), "reservation_id", "left").join(first, "reservation_id")
    reason = F.when(F.col("withdrawn"), "cancelled").when(F.col("payment_id") > F.col("_first"), "repeated")
    return paid.select("payment_id", "customer_id", "reservation_id", "amount", reason.alias("reason")) \
        .where("reason is not null")


REFUNDS_DUE_SQL = """
SELECT payment_id, customer_id, reservation_id, amount,
  CASE WHEN withdrawn THEN 'cancelled' ELSE 'repeated' END AS reason
FROM (
  SELECT p.*, COALESCE(c.cancelled_at < r.checkin_date, FALSE) AS withdrawn,
    MIN(payment_id) OVER (PARTITION BY p.reservation_id) AS first
  FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
  LEFT JOIN cancellations c ON c.reservation_id = p.reservation_id)
WHERE withdrawn OR payment_id > first
"""


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def booking_pace_by_hotel(db: Mapping[str, DataFrame], records_end: date = date(2025, 11, 1),
                          ahead: int = 12) -> DataFrame:
    """Room-nights on the books for each hotel and month, as seen at the start of
    that month and of each of the `ahead` months before, beside those of the year
    before. A booking counts from when it was made until it is cancelled. Views
    from after `records_end` are left out.

    A stay gives one row for each month it touches, not for each night. The views
    that count it are a stretch of months, added up before anything is shuffled."""
    first, end = F.to_date("checkin_date"), F.to_date("checkout_date")
    months = F.sequence(F.trunc("_first", "month"), F.trunc(F.date_sub("_end", 1), "month"), F.expr("interval 1 month"))
    stays = db["reservations"].select("reservation_id", "room_id", "reservation_date", first.alias("_first"), end.alias("_end")) \
        .where("_end > _first").withColumn("stay_month", F.explode(months)) \
        .withColumn("_nights", F.datediff(F.least("_end", F.add_months("stay_month", 1)), F.greatest("_first", "stay_month")))
    # months ahead at which the booking was already made, and those at which it was already cancelled
    made, gone = (_month_number("stay_month") - _month_number(c) - 1 for c in ("reservation_date", "cancelled_at"))
    seen = stays.join(db["cancellations"], "reservation_id", "left").join(db["hotel_rooms"], "room_id") \
        .withColumn("_from", F.greatest(F.coalesce(gone, F.lit(-1)) + 1, F.lit(0))) \
        .withColumn("_to", F.least(made, F.lit(ahead))).where("_from <= _to") \
        .withColumn("months_ahead", F.explode(F.sequence("_from", "_to"))) \
        .groupBy("hotel_id", "stay_month", "months_ahead").agg(F.sum("_nights").alias("_sum"))
    views = _every(_hotels_with_rooms(db), "stay_month", stays, F.expr("interval 1 month")) \
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(0), F.lit(ahead)))) \
        .where(F.add_months("stay_month", -F.col("months_ahead")) <= F.lit(records_end))
    nights = F.coalesce("_sum", F.lit(0)).cast("bigint")
    year_before = F.lag(nights, 12).over(Window.partitionBy("hotel_id", "months_ahead").orderBy("stay_month"))
    return views.join(seen, ["hotel_id", "stay_month", "months_ahead"], "left").select(
        "hotel_id", "hotel_name", "stay_month", "months_ahead", nights.alias("room_nights"),
        year_before.alias("room_nights_last_year"))


BOOKING_PACE_BY_HOTEL_SQL = """
WITH n AS (
  SELECT room_id, reservation_id, reservation_date, date_trunc('month', night) AS month, COUNT(*) AS nights
  FROM (SELECT *, unnest(generate_series(CAST(checkin_date AS DATE), CAST(checkout_date AS DATE) - 1, INTERVAL 1 DAY)) AS night
        FROM reservations WHERE CAST(checkout_date AS DATE) > CAST(checkin_date AS DATE))
  GROUP BY ALL),
m AS (SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month FROM n),
v AS (
  SELECT hotel_id, hotel_name, month, CAST(k AS INTEGER) AS ahead, month - to_months(CAST(k AS INTEGER)) AS seen
  FROM (SELECT DISTINCT hotel_id, hotel_name FROM hotels JOIN hotel_rooms USING (hotel_id)) CROSS JOIN m CROSS JOIN range(13) r(k)),
b AS (SELECT hotel_id, month, nights, reservation_date, cancelled_at
      FROM n JOIN hotel_rooms USING (room_id) LEFT JOIN cancellations USING (reservation_id)),
p AS (
  SELECT v.hotel_id, v.hotel_name, v.month, v.ahead, CAST(COALESCE(SUM(nights), 0) AS BIGINT) AS nights
  FROM v LEFT JOIN b ON b.hotel_id = v.hotel_id AND b.month = v.month AND b.reservation_date < v.seen
    AND NOT COALESCE(b.cancelled_at < v.seen, FALSE)
  WHERE v.seen <= DATE '2025-11-01' GROUP BY ALL)
SELECT p.hotel_id, p.hotel_name, CAST(p.month AS DATE) AS stay_month, p.ahead AS months_ahead, p.nights AS room_nights,
  y.nights AS room_nights_last_year
FROM p LEFT JOIN p y ON y.hotel_id = p.hotel_id AND y.ahead = p.ahead AND y.month = p.month - INTERVAL 1 YEAR
"""
