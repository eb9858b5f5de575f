"""Guest analytics: profiles, loyalty, cohorts, top payers, trips and
identity groups.

Bookings and payments are aggregated per guest before they meet the guest
table, so the travel-agency account that books a large share of all stays is
one row per task. Rankings inside large groups are taken in two steps over
hashed sub-groups, so a country with many guests is never ranked by one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staybook.functions.columns import duckdb_folded, epoch_seconds, folded
from staybook.operators.graph import connected_components, star_edges, with_sizes
from staybook.operators.intervals import islands
from staybook.plans.reports import paid_per_reservation
from staybook.sources.catalog import TOTAL

SALT_BUCKETS = 64


def fold_labels(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds `out`: the smallest spelling (in code-point order) among the
    values of `col` equal to this one ignoring case, accents and trailing
    spaces. Works on the distinct spellings, then joins them back."""
    spellings = df.select(col).where(F.col(col).isNotNull()).distinct() \
        .withColumn("_fold", folded(col))
    labels = spellings.groupBy("_fold").agg(F.min(col).alias(out))
    mapping = spellings.join(labels, "_fold").select(col, out)
    return df.join(mapping, col, "left")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread: str, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by `order`.

    Each group is first cut into sub-groups by a hash of the column `spread`
    and only their top k rows go on to the final ranking, so a group holding
    a large share of the rows is ranked by many tasks.
    """
    salt = F.pmod(F.xxhash64(F.col(spread)), F.lit(SALT_BUCKETS))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)) \
        .where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def stays_per_booker(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["reservations"].groupBy("customer_id").agg(F.count("*").alias("stays"))


def guest_stay_history(db: Mapping[str, DataFrame]) -> DataFrame:
    paid = paid_per_reservation(db).select("reservation_id", "paid_amount")
    res = db["reservations"].select("reservation_id", "customer_id", "checkin_date",
                                    "checkout_date", "number_of_stay")
    return res.join(paid, "reservation_id", "left").groupBy("customer_id").agg(
        F.min("checkin_date").alias("first_checkin"), F.max("checkout_date").alias("last_checkout"),
        F.count("*").cast("bigint").alias("stays"),
        F.sum("number_of_stay").cast("bigint").alias("nights"),
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(TOTAL).alias("paid_amount"))


GUEST_STAY_HISTORY_SQL = """
WITH paid AS (SELECT reservation_id, SUM(amount) AS amt FROM payments GROUP BY reservation_id)
SELECT r.customer_id, MIN(r.checkin_date) AS first_checkin, MAX(r.checkout_date) AS last_checkout,
  CAST(COUNT(*) AS BIGINT) AS stays, CAST(SUM(r.number_of_stay) AS BIGINT) AS nights,
  CAST(COALESCE(SUM(paid.amt), 0) AS DECIMAL(28,2)) AS paid_amount
FROM reservations r LEFT JOIN paid ON paid.reservation_id = r.reservation_id
GROUP BY r.customer_id
"""


def repeat_guest_rate_by_origin(db: Mapping[str, DataFrame]) -> DataFrame:
    guests = stays_per_booker(db).join(db["customers"].select("customer_id", "origin"),
                                       "customer_id")
    partial = guests.groupBy("origin").agg(
        F.count("*").alias("guests"),
        F.sum(F.when(F.col("stays") >= 2, 1).otherwise(0)).alias("repeat_guests"))
    return partial.groupBy(folded("origin").alias("_f")).agg(
        F.min("origin").alias("origin"), F.sum("guests").alias("guests"),
        F.sum("repeat_guests").alias("repeat_guests")).select(
        "origin", F.col("guests").cast("bigint"), F.col("repeat_guests").cast("bigint"),
        (F.col("repeat_guests") / F.col("guests")).cast("double").alias("repeat_rate"))


REPEAT_GUEST_RATE_BY_ORIGIN_SQL = f"""
WITH g AS (SELECT customer_id, COUNT(*) AS n FROM reservations GROUP BY customer_id)
SELECT MIN(c.origin) AS origin, CAST(COUNT(*) AS BIGINT) AS guests,
  CAST(SUM(CASE WHEN g.n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_guests,
  SUM(CASE WHEN g.n >= 2 THEN 1 ELSE 0 END) / COUNT(*) AS repeat_rate
FROM g JOIN customers c ON c.customer_id = g.customer_id
GROUP BY {duckdb_folded('c.origin')}
"""


def booking_lead_time_by_location(db: Mapping[str, DataFrame]) -> DataFrame:
    lead = (epoch_seconds("checkin_date") - epoch_seconds("reservation_date"))
    partial = db["reservations"].select("reservation_location", lead.alias("_s")) \
        .groupBy("reservation_location").agg(
            F.count("*").alias("_n"), F.sum("_s").alias("_sum"), F.max("_s").alias("_max"))
    return partial.groupBy(folded("reservation_location").alias("_f")).agg(
        F.min("reservation_location").alias("location"), F.sum("_n").alias("_n"),
        F.sum("_sum").alias("_sum"), F.max("_max").alias("_max")).select(
        "location", F.col("_n").cast("bigint").alias("reservations"),
        (F.col("_sum") / F.col("_n") / 86400).cast("double").alias("avg_lead_days"),
        (F.col("_max") / 86400).cast("double").alias("max_lead_days"))


BOOKING_LEAD_TIME_BY_LOCATION_SQL = f"""
SELECT MIN(reservation_location) AS location, CAST(COUNT(*) AS BIGINT) AS reservations,
  CAST(SUM(epoch(checkin_date) - epoch(reservation_date)) AS DOUBLE) / COUNT(*) / 86400 AS avg_lead_days,
  CAST(MAX(epoch(checkin_date) - epoch(reservation_date)) AS DOUBLE) / 86400 AS max_lead_days
FROM reservations
GROUP BY {duckdb_folded('reservation_location')}
"""


def guest_cohort_retention(db: Mapping[str, DataFrame]) -> DataFrame:
    active = db["reservations"].select(
        "customer_id", F.to_date(F.date_trunc("month", "reservation_date")).alias("month")) \
        .distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    months = (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort"))
    return active.join(cohorts, "customer_id") \
        .groupBy("cohort", months.cast("int").alias("months_since")) \
        .agg(F.count("*").cast("bigint").alias("active_guests"))


GUEST_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', reservation_date) AS DATE) AS month FROM reservations),
c AS (SELECT customer_id, MIN(month) AS cohort FROM a GROUP BY customer_id)
SELECT c.cohort, CAST(12 * (year(a.month) - year(c.cohort)) + month(a.month) - month(c.cohort) AS INTEGER) AS months_since,
  CAST(COUNT(*) AS BIGINT) AS active_guests
FROM a JOIN c ON a.customer_id = c.customer_id
GROUP BY 1, 2
"""


def top_guests_per_origin(db: Mapping[str, DataFrame], k: int = 3) -> DataFrame:
    spend = db["payments"].groupBy("customer_id").agg(F.sum("amount").alias("total_paid"))
    payers = spend.join(db["customers"].select("customer_id", "origin"), "customer_id")
    labelled = fold_labels(payers, "origin", "_origin")
    ranked = top_k_per_group(labelled, ["_origin"],
                             [F.desc("total_paid"), F.asc("customer_id")], k, "customer_id")
    return ranked.select(F.col("_origin").alias("origin"), F.col("rank").cast("int"),
                         "customer_id", F.col("total_paid").cast(TOTAL))


TOP_GUESTS_PER_ORIGIN_SQL = f"""
WITH s AS (SELECT customer_id, SUM(amount) AS total FROM payments GROUP BY customer_id),
p AS (SELECT s.customer_id, s.total, c.origin, {duckdb_folded('c.origin')} AS f FROM s JOIN customers c ON c.customer_id = s.customer_id),
l AS (SELECT f, MIN(origin) AS label FROM p GROUP BY f),
r AS (SELECT l.label AS origin, p.customer_id, p.total,
        row_number() OVER (PARTITION BY p.f ORDER BY p.total DESC, p.customer_id) AS rk
      FROM p JOIN l ON l.f = p.f)
SELECT origin, CAST(rk AS INTEGER) AS rank, customer_id, CAST(total AS DECIMAL(28,2)) AS total_paid
FROM r WHERE rk <= 3
"""


def spend_by_age_band(db: Mapping[str, DataFrame]) -> DataFrame:
    res = db["reservations"].select("reservation_id", "customer_id",
                                    F.to_date("reservation_date").alias("_d"))
    paid = paid_per_reservation(db).select("reservation_id", "paid_amount")
    guests = db["customers"].select("customer_id", "date_of_birth")
    rows = res.join(guests, "customer_id").join(paid, "reservation_id", "left")
    not_yet = (F.month("_d") < F.month("date_of_birth")) | (
        (F.month("_d") == F.month("date_of_birth"))
        & (F.dayofmonth("_d") < F.dayofmonth("date_of_birth")))
    age = F.year("_d") - F.year("date_of_birth") - F.when(not_yet, 1).otherwise(0)
    band = (F.expr("_age div 10") * 10).cast("int")
    return rows.withColumn("_age", age).groupBy(band.alias("age_band")).agg(
        F.count("*").cast("bigint").alias("reservations"),
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(TOTAL).alias("paid_amount"))


SPEND_BY_AGE_BAND_SQL = """
WITH paid AS (SELECT reservation_id, SUM(amount) AS amt FROM payments GROUP BY reservation_id),
x AS (
  SELECT r.reservation_id, paid.amt,
    year(CAST(r.reservation_date AS DATE)) - year(c.date_of_birth)
      - CASE WHEN month(CAST(r.reservation_date AS DATE)) < month(c.date_of_birth)
               OR (month(CAST(r.reservation_date AS DATE)) = month(c.date_of_birth)
                   AND day(CAST(r.reservation_date AS DATE)) < day(c.date_of_birth)) THEN 1 ELSE 0 END AS age
  FROM reservations r JOIN customers c ON c.customer_id = r.customer_id
  LEFT JOIN paid ON paid.reservation_id = r.reservation_id)
SELECT CAST(10 * trunc(age / 10) AS INTEGER) AS age_band, CAST(COUNT(*) AS BIGINT) AS reservations,
  CAST(COALESCE(SUM(amt), 0) AS DECIMAL(28,2)) AS paid_amount
FROM x GROUP BY 1
"""


def consecutive_stays(db: Mapping[str, DataFrame], gap_hours: int = 24) -> DataFrame:
    """Trips: a guest's stays joined while each check-in is at most
    `gap_hours` after the latest check-out so far."""
    stays = db["reservations"].select(
        "customer_id", "reservation_id", "checkin_date", "checkout_date",
        (F.col("checkout_date") + F.expr(f"INTERVAL {gap_hours} HOURS")).alias("_reach"))
    trips = islands(stays, ["customer_id"], "checkin_date", "_reach", ["reservation_id"],
                    touching_splits=False, out="_trip")
    return trips.groupBy("customer_id", "_trip").agg(
        F.min("checkin_date").alias("trip_start"), F.max("checkout_date").alias("trip_end"),
        F.count("*").cast("bigint").alias("stays")).drop("_trip")


CONSECUTIVE_STAYS_SQL = """
WITH s AS (
  SELECT customer_id, reservation_id, checkin_date, checkout_date,
    MAX(checkout_date) OVER (PARTITION BY customer_id ORDER BY checkin_date, reservation_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM reservations),
t AS (
  SELECT *, SUM(CASE WHEN prior IS NULL OR checkin_date > prior + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY customer_id ORDER BY checkin_date, reservation_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM s)
SELECT customer_id, MIN(checkin_date) AS trip_start, MAX(checkout_date) AS trip_end, CAST(COUNT(*) AS BIGINT) AS stays
FROM t GROUP BY customer_id, trip
"""


def guest_identity_clusters(db: Mapping[str, DataFrame], min_digits: int = 7) -> DataFrame:
    """Guests linked by a shared email (trimmed, case-folded) or a shared
    phone number (digits only, at least `min_digits`), followed transitively."""
    guests = db["customers"].select(
        "customer_id",
        F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("_email"),
        F.regexp_replace("phone_number", r"[^0-9]", "").alias("_phone"))
    by_email = star_edges(guests.where(F.col("_email").isNotNull()), "customer_id", "_email")
    by_phone = star_edges(guests.where(F.length("_phone") >= min_digits), "customer_id", "_phone")
    comps = with_sizes(connected_components(by_email.unionByName(by_phone)))
    return comps.select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
                        F.col("size").cast("bigint").alias("cluster_size"))


def travel_party_groups(db: Mapping[str, DataFrame]) -> DataFrame:
    """Guests tied by paying or reviewing a reservation booked by another guest."""
    booker = db["reservations"].select("reservation_id", F.col("customer_id").alias("dst"))
    payer = db["payments"].select("reservation_id", F.col("customer_id").alias("src"))
    reviewer = db["reviews"].select("reservation_id", F.col("customer_id").alias("src"))
    links = payer.unionByName(reviewer).distinct().join(booker, "reservation_id") \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))) \
        .select("src", "dst").distinct()
    comps = with_sizes(connected_components(links))
    return comps.select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"),
                        F.col("size").cast("bigint").alias("group_size"))


def _components_sql(edges: str, node: str, comp: str, size: str) -> str:
    return f"""
WITH RECURSIVE
e AS ({edges}),
u AS (SELECT src, dst FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
reach(n, m) AS (SELECT src, dst FROM u UNION SELECT r.n, u.dst FROM reach r JOIN u ON u.src = r.m),
c AS (SELECT n, LEAST(n, MIN(m)) AS comp FROM reach GROUP BY n)
SELECT n AS {node}, comp AS {comp}, CAST(COUNT(*) OVER (PARTITION BY comp) AS BIGINT) AS {size} FROM c
"""


GUEST_IDENTITY_CLUSTERS_SQL = _components_sql("""
  SELECT a.customer_id AS src, b.customer_id AS dst FROM customers a JOIN customers b
    ON lower(regexp_replace(a.email, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(b.email, '^\\s+|\\s+$', '', 'g'))
  UNION
  SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b
    ON regexp_replace(a.phone_number, '[^0-9]', '', 'g') = regexp_replace(b.phone_number, '[^0-9]', '', 'g')
   AND length(regexp_replace(a.phone_number, '[^0-9]', '', 'g')) >= 7""",
    "customer_id", "cluster_id", "cluster_size")

TRAVEL_PARTY_GROUPS_SQL = _components_sql("""
  SELECT x.customer_id AS src, r.customer_id AS dst
  FROM (SELECT reservation_id, customer_id FROM payments
        UNION SELECT reservation_id, customer_id FROM reviews) x
  JOIN reservations r ON r.reservation_id = x.reservation_id
  WHERE x.customer_id IS NOT NULL AND r.customer_id IS NOT NULL AND x.customer_id <> r.customer_id""",
    "customer_id", "group_id", "group_size")
