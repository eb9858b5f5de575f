"""Free rooms for requests whose own room is taken.

Rooms of one hotel and type are interchangeable and form a class, kept in order
of price. Only requests whose own room is taken, which the stays of that room
tell, meet the stays of their class that their dates collide with; the rooms left
over in the class are free. So no request is paired with the rooms it could have,
nor with other requests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import duckdb_datetime, stays_conflict
from staybook.operators.availability import stay_columns_valid
from staybook.operators.conform import conform_reservation_requests
from staybook.operators.intervals import overlapping_pairs


def offer_alternative_rooms(requests: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    """`seq, room_id, free_rooms, offered_room_id` for requests whose own room is
    taken: how many rooms of the same hotel and type are free for the dates, and
    the cheapest of them."""
    by_price = F.array_sort(F.collect_list(F.struct("price_per_night", "room_id")))
    classes = db["rooms"].join(db["hotel_rooms"], "room_id").groupBy("hotel_id", "room_type") \
        .agg(F.min("room_id").alias("class"), by_price.alias("by_price"))  # at most the rooms of one hotel
    rooms = classes.select("class", F.posexplode("by_price").alias("place", "room")) \
        .select("class", "place", F.col("room.room_id").alias("room_id"))
    requests = conform_reservation_requests(requests).where(stay_columns_valid()).select(
        "seq", "room_id", F.col("checkin_date").alias("_a"), F.col("checkout_date").alias("_b"))
    stored = db["reservations"].select("room_id", F.col("checkin_date").alias("_c"), F.col("checkout_date").alias("_d"))
    spans = ("_a", "_b"), ("_c", "_d")
    collide = stays_conflict(F.col("_a"), F.col("_b"), F.col("_c"), F.col("_d"))
    refused = overlapping_pairs(requests, stored, "room_id", *spans, collide) \
        .select(F.col("seq").alias("_seq"), F.col("room_id").alias("_own")).distinct()
    wanted = requests.join(refused, F.col("seq").eqNullSafe(F.col("_seq")) & (F.col("room_id") == F.col("_own")), "left_semi") \
        .join(rooms, "room_id").drop("place")
    stays = stored.join(rooms, "room_id").withColumnRenamed("room_id", "_room")
    clashes = overlapping_pairs(wanted, stays, "class", *spans, collide)
    taken = clashes.groupBy("class", "seq", "room_id").agg(
        F.collect_set("place").alias("taken"), F.bool_or(F.col("_room") == F.col("room_id")).alias("own")).where("own")
    free = F.array_except(F.sequence(F.lit(0), F.size("by_price") - 1), F.col("taken"))
    return taken.join(classes.select("class", "by_price"), "class").select(
        "seq", "room_id", F.size(free).cast("bigint").alias("free_rooms"),
        F.get("by_price", F.array_min(free))["room_id"].alias("offered_room_id"))


_CLASH = ("((r.checkin_date <= q.a AND q.a < r.checkout_date) OR (r.checkin_date < q.b AND q.b <= r.checkout_date) "
          "OR (q.a <= r.checkin_date AND q.b >= r.checkout_date))")
OFFER_ALTERNATIVE_ROOMS_SQL = f"""
WITH q AS (
  SELECT seq, room_id, {duckdb_datetime('checkin_date')} AS a, {duckdb_datetime('checkout_date')} AS b
  FROM (SELECT DISTINCT * FROM reservation_requests)),
m AS (SELECT * FROM rooms JOIN hotel_rooms USING (room_id)),
t AS (SELECT DISTINCT q.seq, r.room_id FROM q JOIN reservations r ON {_CLASH}
      WHERE q.a IS NOT NULL AND q.b IS NOT NULL),
o AS (SELECT q.seq, q.room_id, m.hotel_id, m.room_type FROM q JOIN m USING (room_id) JOIN t USING (seq, room_id)),
f AS (SELECT o.seq, m.room_id, m.price_per_night FROM o JOIN m USING (hotel_id, room_type)
      ANTI JOIN t ON t.seq = o.seq AND t.room_id = m.room_id)
SELECT o.seq, o.room_id, COUNT(f.room_id) AS free_rooms,
  first(f.room_id ORDER BY f.price_per_night, f.room_id) AS offered_room_id
FROM o LEFT JOIN f ON f.seq = o.seq GROUP BY 1, 2
"""
