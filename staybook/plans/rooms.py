"""Room analytics: occupancy, free periods, double bookings and stay lengths.

Occupancy turns each stay into the months it occupies, with a bit for each
night, so a room's month is one row however many stays and nights it has. Free
periods merge each room's busy time with `islands`; double bookings pair
stays through the week-bucket interval join, so a busy room is never
paired with itself as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybook.functions.columns import duckdb_folded, ntz_literal, stays_conflict
from staybook.operators.intervals import islands, occupied_months, overlapping_pairs
from staybook.plans.guests import fold_labels


def room_occupancy_by_month(db: Mapping[str, DataFrame]) -> DataFrame:
    return occupied_months(db["reservations"].select("room_id", "checkin_date", "checkout_date")) \
        .groupBy("room_id", "month").agg(F.bit_count(F.bit_or("nights")).alias("occupied_nights")) \
        .withColumn("occupancy", (F.col("occupied_nights") / F.dayofmonth(F.last_day("month")))
                    .cast("double"))


ROOM_OCCUPANCY_BY_MONTH_SQL = """
WITH d AS (
  SELECT DISTINCT room_id, CAST(g.d AS DATE) AS stay_date
  FROM reservations,
       LATERAL (SELECT unnest(generate_series(CAST(checkin_date AS DATE), CAST(checkout_date AS DATE) - 1, INTERVAL 1 DAY)) AS d) g
  WHERE CAST(checkout_date AS DATE) > CAST(checkin_date AS DATE))
SELECT room_id, CAST(date_trunc('month', stay_date) AS DATE) AS month, CAST(COUNT(*) AS INTEGER) AS occupied_nights,
  COUNT(*) / day(last_day(CAST(date_trunc('month', stay_date) AS DATE))) AS occupancy
FROM d GROUP BY 1, 2
"""


def daily_occupancy_by_location(db: Mapping[str, DataFrame]) -> DataFrame:
    busy = occupied_months(db["reservations"].select(
        "room_id", "reservation_location", "checkin_date", "checkout_date")) \
        .groupBy("reservation_location", "room_id", "month").agg(F.bit_or("nights").alias("nights"))
    rooms = fold_labels(busy, "reservation_location", "location") \
        .groupBy("location", "room_id", "month").agg(F.bit_or("nights").alias("nights"))
    days = F.filter(F.sequence(F.lit(0), F.lit(30)), lambda day: F.getbit("nights", day) == 1)
    return rooms.select("location", "month", F.explode(days).alias("_day")) \
        .groupBy(F.date_add("month", F.col("_day")).alias("stay_date"), "location") \
        .agg(F.count("*").cast("bigint").alias("rooms_occupied"))


DAILY_OCCUPANCY_BY_LOCATION_SQL = f"""
WITH d AS (
  SELECT room_id, reservation_location, CAST(g.d AS DATE) AS stay_date
  FROM reservations,
       LATERAL (SELECT unnest(generate_series(CAST(checkin_date AS DATE), CAST(checkout_date AS DATE) - 1, INTERVAL 1 DAY)) AS d) g
  WHERE CAST(checkout_date AS DATE) > CAST(checkin_date AS DATE)),
l AS (SELECT {duckdb_folded('reservation_location')} AS f, MIN(reservation_location) AS location FROM reservations GROUP BY 1)
SELECT d.stay_date, l.location, CAST(COUNT(DISTINCT d.room_id) AS BIGINT) AS rooms_occupied
FROM d JOIN l ON l.f = {duckdb_folded('d.reservation_location')}
GROUP BY 1, 2
"""


def room_availability_gaps(db: Mapping[str, DataFrame], start: str = "2025-11-01 00:00:00",
                           end: str = "2026-04-01 00:00:00") -> DataFrame:
    """Maximal free intervals of every room within [start, end)."""
    w0, w1 = ntz_literal(start), ntz_literal(end)
    rooms = db["rooms"].select("room_id").distinct()
    busy = db["reservations"].select(
        "room_id", "reservation_id",
        F.greatest("checkin_date", w0).alias("_lo"), F.least("checkout_date", w1).alias("_hi")) \
        .where(F.col("_hi") > F.col("_lo")).join(rooms, "room_id", "left_semi")
    merged = islands(busy, ["room_id"], "_lo", "_hi", ["reservation_id"],
                     touching_splits=False, out="_run") \
        .groupBy("room_id", "_run").agg(F.min("_lo").alias("_start"), F.max("_hi").alias("_end"))
    w = Window.partitionBy("room_id").orderBy("_start")
    ordered = merged.withColumn("_prev_end", F.lag("_end").over(w)) \
        .withColumn("_last", F.lead("_start").over(w).isNull())
    before = ordered.select("room_id", F.coalesce("_prev_end", w0).alias("free_from"),
                            F.col("_start").alias("free_until"))
    after = ordered.where("_last").select("room_id", F.col("_end").alias("free_from"),
                                          w1.alias("free_until"))
    idle = rooms.join(merged, "room_id", "left_anti").select(
        "room_id", w0.alias("free_from"), w1.alias("free_until"))
    return before.unionByName(after).unionByName(idle) \
        .where(F.col("free_until") > F.col("free_from"))


def stored_double_bookings(db: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of stored stays of one room that collide, the later one (larger
    id) taken as the new stay."""
    res = db["reservations"].select("reservation_id", "room_id", "checkin_date", "checkout_date")
    later = res.select("room_id", F.col("reservation_id").alias("_id2"),
                       F.col("checkin_date").alias("_a"), F.col("checkout_date").alias("_b"))
    earlier = res.select("room_id", F.col("reservation_id").alias("_id1"),
                         F.col("checkin_date").alias("_c"), F.col("checkout_date").alias("_d"))
    cond = (F.col("_id2") > F.col("_id1")) & stays_conflict(F.col("_a"), F.col("_b"),
                                                            F.col("_c"), F.col("_d"))
    pairs = overlapping_pairs(later, earlier, "room_id", ("_a", "_b"), ("_c", "_d"), cond)
    return pairs.select("room_id", F.col("_id1").alias("first_reservation_id"),
                        F.col("_id2").alias("second_reservation_id"))


STORED_DOUBLE_BOOKINGS_SQL = """
SELECT e.room_id, e.reservation_id AS first_reservation_id, l.reservation_id AS second_reservation_id
FROM reservations l JOIN reservations e ON l.room_id = e.room_id AND l.reservation_id > e.reservation_id
WHERE (e.checkin_date <= l.checkin_date AND l.checkin_date < e.checkout_date)
   OR (e.checkin_date < l.checkout_date AND l.checkout_date <= e.checkout_date)
   OR (l.checkin_date <= e.checkin_date AND l.checkout_date >= e.checkout_date)
"""


def stay_length_mismatches(db: Mapping[str, DataFrame]) -> DataFrame:
    nights = F.datediff(F.to_date("checkout_date"), F.to_date("checkin_date"))
    return db["reservations"].select("reservation_id", "number_of_stay",
                                     nights.cast("int").alias("nights_by_dates")) \
        .where(F.col("number_of_stay") != F.col("nights_by_dates"))


STAY_LENGTH_MISMATCHES_SQL = """
SELECT reservation_id, number_of_stay,
  CAST(CAST(checkout_date AS DATE) - CAST(checkin_date AS DATE) AS INTEGER) AS nights_by_dates
FROM reservations
WHERE number_of_stay <> CAST(checkout_date AS DATE) - CAST(checkin_date AS DATE)
"""


ROOM_AVAILABILITY_GAPS_SQL = """
WITH b AS (
  SELECT r.room_id, r.reservation_id,
    GREATEST(r.checkin_date, TIMESTAMP '2025-11-01 00:00:00') AS lo,
    LEAST(r.checkout_date, TIMESTAMP '2026-04-01 00:00:00') AS hi
  FROM reservations r
  WHERE r.room_id IN (SELECT room_id FROM rooms)
    AND LEAST(r.checkout_date, TIMESTAMP '2026-04-01 00:00:00')
        > GREATEST(r.checkin_date, TIMESTAMP '2025-11-01 00:00:00')),
s AS (
  SELECT *, MAX(hi) OVER (PARTITION BY room_id ORDER BY lo, reservation_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM b),
t AS (
  SELECT *, SUM(CASE WHEN prior IS NULL OR lo > prior THEN 1 ELSE 0 END)
    OVER (PARTITION BY room_id ORDER BY lo, reservation_id ROWS UNBOUNDED PRECEDING) AS run FROM s),
i AS (SELECT room_id, run, MIN(lo) AS st, MAX(hi) AS en FROM t GROUP BY room_id, run),
o AS (SELECT *, LAG(en) OVER (PARTITION BY room_id ORDER BY st) AS prev_end,
             LEAD(st) OVER (PARTITION BY room_id ORDER BY st) AS next_start FROM i),
g AS (
  SELECT room_id, COALESCE(prev_end, TIMESTAMP '2025-11-01 00:00:00') AS free_from, st AS free_until FROM o
  UNION ALL SELECT room_id, en, TIMESTAMP '2026-04-01 00:00:00' FROM o WHERE next_start IS NULL
  UNION ALL SELECT DISTINCT room_id, TIMESTAMP '2025-11-01 00:00:00', TIMESTAMP '2026-04-01 00:00:00'
    FROM rooms WHERE room_id NOT IN (SELECT room_id FROM b))
SELECT room_id, free_from, free_until FROM g WHERE free_until > free_from
"""
