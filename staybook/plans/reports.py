"""The booking reports: guests, spend, sales, revenue and ratings.

Every report aggregates before it joins names: payments are summed per
reservation or per guest first (a partial aggregate, so a guest who owns a
large share of the rows is one row per task), and only then joined to
guests or grouped by location. Location and country names are grouped
ignoring case, accents and trailing spaces in two steps: first by the exact
spelling (a cheap binary hash), then the few spellings by their folded form,
each group showing its smallest spelling.

Each report has a DuckDB statement beside it that states the same result
over the same tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybook.functions.columns import duckdb_folded, folded, mean_half_up, ntz_literal
from staybook.sources.catalog import TOTAL


def refold(partial: DataFrame, name: str, keys: list[str], sums: list[str],
           out: str | None = None) -> DataFrame:
    """Second step of a folded-name aggregation: groups rows already
    aggregated per exact spelling of `name` (and `keys`) by the folded name,
    summing `sums`. A name is labelled by its smallest spelling, the same one in
    all of its groups."""
    out = out or name
    groups = partial.groupBy(folded(name).alias("_fold"), *keys).agg(
        F.min(F.col(name)).alias(out), *[F.sum(c).alias(c) for c in sums])
    if keys:
        groups = groups.withColumn(out, F.min(out).over(Window.partitionBy("_fold")))
    return groups.drop("_fold")


def paid_per_reservation(db: Mapping[str, DataFrame]) -> DataFrame:
    """`reservation_id, payments, paid_amount` over stored payments."""
    return db["payments"].groupBy("reservation_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid_amount"))


# --- guests behind reservations of a period -------------------------------

def customers_with_reservations(db: Mapping[str, DataFrame],
                                start: str = "2023-01-01 00:00:00",
                                end: str = "2025-01-01 00:00:00") -> DataFrame:
    """One row per reservation booked in [start, end] whose booker exists."""
    lo, hi = ntz_literal(start), ntz_literal(end)
    res = db["reservations"].where(F.col("reservation_date").between(lo, hi)).select("customer_id")
    return res.join(db["customers"].select("customer_id", "first_name", "last_name"),
                    "customer_id").select("first_name", "last_name")


CUSTOMERS_WITH_RESERVATIONS_SQL = """
SELECT c.first_name, c.last_name
FROM customers c JOIN reservations r ON c.customer_id = r.customer_id
WHERE r.reservation_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
"""


# --- top payers -------------------------------------------------------------

def spend_per_payer(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["payments"].groupBy("customer_id").agg(F.sum("amount").alias("total"))


def top_customers_by_spend(db: Mapping[str, DataFrame], k: int = 3) -> DataFrame:
    """The k payers with the largest total, ties by smaller customer_id."""
    spend = spend_per_payer(db).join(
        db["customers"].select("customer_id", "first_name", "last_name"), "customer_id")
    return spend.orderBy(F.desc("total"), "customer_id").limit(k).select(
        "first_name", "last_name", F.col("total").cast(TOTAL).alias("total_payment_amount"))


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT c.first_name, c.last_name, CAST(SUM(p.amount) AS DECIMAL(28,2)) AS total_payment_amount
FROM customers c JOIN payments p ON c.customer_id = p.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_payment_amount DESC, c.customer_id
LIMIT 3
"""


# --- one-row sales summary --------------------------------------------------

def sales_period_summary(db: Mapping[str, DataFrame], start: str = "2023-01-01",
                         end: str = "2025-10-31") -> DataFrame:
    """Count, span in years and yearly and monthly averages of the payments
    dated from `start` to midnight at the start of `end`, both included."""
    lo_d, hi_d = datetime.fromisoformat(start), datetime.fromisoformat(end)
    label = f"{lo_d:%m/%Y} - {hi_d:%m/%Y}"
    lo, hi = ntz_literal(lo_d), ntz_literal(hi_d)
    s = db["payments"].where(F.col("payment_date").between(lo, hi)).agg(
        F.count("amount").alias("TotalSales"), F.sum("amount").alias("_sum"),
        F.min("payment_date").alias("_first"), F.max("payment_date").alias("_last"))
    first, last = F.col("_first"), F.col("_last")
    later_in_month = (F.dayofmonth(last) * 86400 + F.hour(last) * 3600 + F.minute(last) * 60
                      + F.second(last)) < (F.dayofmonth(first) * 86400 + F.hour(first) * 3600
                                           + F.minute(first) * 60 + F.second(first))
    months = (12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)
              - F.when(later_in_month, 1).otherwise(0)).cast("bigint")
    years = (F.floor(months / 12) + 1).cast("bigint")
    return s.select(
        F.lit(label).alias("PeriodOfSales"),
        F.col("TotalSales").cast("bigint"),
        years.alias("Years"),
        F.round(F.try_divide(F.col("_sum"), years), 2).cast("decimal(38,2)").alias("YearlyAverage"),
        F.round(F.try_divide(F.col("_sum"), F.when(months != 0, months)), 2)
        .cast("decimal(38,2)").alias("MonthlyAverage"),
    )


SALES_PERIOD_SUMMARY_SQL = """
WITH p AS (
  SELECT * FROM payments
  WHERE payment_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2025-10-31 00:00:00'
), s AS (
  SELECT COUNT(amount) AS n, SUM(amount) AS total, MIN(payment_date) AS f, MAX(payment_date) AS l FROM p
), m AS (
  SELECT n, total,
    12 * (year(l) - year(f)) + month(l) - month(f)
      - CASE WHEN (day(l) * 86400 + hour(l) * 3600 + minute(l) * 60 + second(l))
                < (day(f) * 86400 + hour(f) * 3600 + minute(f) * 60 + second(f)) THEN 1 ELSE 0 END AS months,
    CAST(total * 100 AS HUGEINT) AS cents
  FROM s
)
SELECT '01/2023 - 10/2025' AS PeriodOfSales,
  CAST(n AS BIGINT) AS TotalSales,
  CAST(months // 12 + 1 AS BIGINT) AS Years,
  CAST(((2 * cents + (months // 12 + 1)) // (2 * (months // 12 + 1))) / 100 AS DECIMAL(38,2)) AS YearlyAverage,
  CAST(CASE WHEN months <> 0 THEN ((2 * cents + months) // (2 * months)) / 100 END AS DECIMAL(38,2)) AS MonthlyAverage
FROM m
"""


# --- revenue by the booker's country ---------------------------------------

def revenue_by_origin(db: Mapping[str, DataFrame]) -> DataFrame:
    """Payments and their sum by the booking guest's folded country."""
    per_res = paid_per_reservation(db)
    per_booker = per_res.join(db["reservations"].select("reservation_id", "customer_id"),
                              "reservation_id") \
        .groupBy("customer_id").agg(F.sum("payments").alias("TotalTransactions"),
                                    F.sum("paid_amount").alias("TotalAmount"))
    per_spelling = per_booker.join(db["customers"].select("customer_id", "origin"), "customer_id") \
        .groupBy("origin").agg(F.sum("TotalTransactions").alias("TotalTransactions"),
                               F.sum("TotalAmount").alias("TotalAmount"))
    return refold(per_spelling, "origin", [], ["TotalTransactions", "TotalAmount"]).select(
        "origin", F.col("TotalTransactions").cast("bigint"),
        F.col("TotalAmount").cast(TOTAL)).orderBy(F.desc("TotalAmount"), "origin")


REVENUE_BY_ORIGIN_SQL = f"""
SELECT MIN(c.origin) AS origin, CAST(COUNT(*) AS BIGINT) AS TotalTransactions,
       CAST(SUM(p.amount) AS DECIMAL(28,2)) AS TotalAmount
FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
JOIN customers c ON c.customer_id = r.customer_id
GROUP BY {duckdb_folded('c.origin')}
ORDER BY TotalAmount DESC, origin
"""


# --- ratings ------------------------------------------------------------------

def reviews_with_location(db: Mapping[str, DataFrame], *cols: str) -> DataFrame:
    res = db["reservations"].select("reservation_id", "reservation_location", *cols)
    return db["reviews"].select("reservation_id", "rating").join(res, "reservation_id")


def rating_by_location(db: Mapping[str, DataFrame]) -> DataFrame:
    """Mean rating per folded location, four decimals, best first."""
    partial = reviews_with_location(db).groupBy("reservation_location").agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    return refold(partial, "reservation_location", [], ["_sum", "_n"], "Location").select(
        "Location",
        mean_half_up("_sum", "_n").cast("decimal(14,4)")
        .alias("Average_point"),
    ).orderBy(F.desc("Average_point"), "Location")


RATING_BY_LOCATION_SQL = f"""
SELECT MIN(r.reservation_location) AS Location,
  CAST(round(CAST(SUM(v.rating) AS DECIMAL(38,10)) / COUNT(v.rating), 4) AS DECIMAL(14,4)) AS Average_point
FROM reviews v JOIN reservations r ON r.reservation_id = v.reservation_id
GROUP BY {duckdb_folded('r.reservation_location')}
ORDER BY Average_point DESC, Location
"""


def rating_distribution_by_location(db: Mapping[str, DataFrame]) -> DataFrame:
    partial = reviews_with_location(db).groupBy("reservation_location", "rating") \
        .agg(F.count("*").alias("reviews"))
    return refold(partial, "reservation_location", ["rating"], ["reviews"], "location") \
        .select("location", "rating", F.col("reviews").cast("bigint"))


RATING_DISTRIBUTION_BY_LOCATION_SQL = f"""
SELECT MIN(MIN(r.reservation_location)) OVER (PARTITION BY {duckdb_folded('r.reservation_location')}) AS location, v.rating, CAST(COUNT(*) AS BIGINT) AS reviews
FROM reviews v JOIN reservations r ON r.reservation_id = v.reservation_id
GROUP BY {duckdb_folded('r.reservation_location')}, v.rating
"""


def monthly_rating_trend(db: Mapping[str, DataFrame]) -> DataFrame:
    rated = reviews_with_location(db, "checkout_date").where(F.col("rating").between(1, 5)) \
        .withColumn("month", F.to_date(F.date_trunc("month", "checkout_date")))
    partial = rated.groupBy("reservation_location", "month").agg(
        F.count("*").alias("reviews"), F.sum("rating").alias("_sum"))
    return refold(partial, "reservation_location", ["month"], ["reviews", "_sum"], "location") \
        .select("location", "month", F.col("reviews").cast("bigint"),
                (F.col("_sum") / F.col("reviews")).cast("double").alias("avg_rating"))


MONTHLY_RATING_TREND_SQL = f"""
SELECT MIN(MIN(r.reservation_location)) OVER (PARTITION BY {duckdb_folded('r.reservation_location')}) AS location, CAST(date_trunc('month', r.checkout_date) AS DATE) AS month,
  CAST(COUNT(*) AS BIGINT) AS reviews, CAST(AVG(v.rating) AS DOUBLE) AS avg_rating
FROM reviews v JOIN reservations r ON r.reservation_id = v.reservation_id
WHERE v.rating BETWEEN 1 AND 5
GROUP BY {duckdb_folded('r.reservation_location')}, CAST(date_trunc('month', r.checkout_date) AS DATE)
"""


def low_rating_reviews(db: Mapping[str, DataFrame], worst: int = 2) -> DataFrame:
    res = db["reservations"].select("reservation_id", "room_id", "reservation_location",
                                    "checkin_date", "checkout_date")
    return db["reviews"].where(F.col("rating") <= worst) \
        .select("review_id", "rating", "comments", "reservation_id") \
        .join(res, "reservation_id") \
        .select("review_id", "rating", "comments", "reservation_id", "room_id",
                "reservation_location", "checkin_date", "checkout_date")


LOW_RATING_REVIEWS_SQL = """
SELECT v.review_id, v.rating, v.comments, v.reservation_id, r.room_id, r.reservation_location,
       r.checkin_date, r.checkout_date
FROM reviews v JOIN reservations r ON r.reservation_id = v.reservation_id
WHERE v.rating <= 2
"""


# --- invoices -----------------------------------------------------------------

def _invoice_parts(db: Mapping[str, DataFrame]) -> DataFrame:
    """Each reservation with its room, service and add-on (all must exist)."""
    rooms = db["rooms"].select("room_id", F.col("room_type").alias("RoomType"),
                               F.col("price_per_night").alias("RoomPrice"))
    services = F.broadcast(db["services"].select(
        "service_id", F.col("service_name").alias("Services"),
        F.col("price").alias("ServicesPrices")))
    items = F.broadcast(db["reservation_items"].select(
        "reservation_item_id", F.col("reservation_item_name").alias("AddititionsNames"),
        F.col("price").alias("AddititionsPrice")))
    return db["reservations"].select(
        "reservation_id", "customer_id", "room_id", "service_id", "reservation_item_id",
        F.col("number_of_stay").alias("NumberOfStay")) \
        .join(services, "service_id").join(items, "reservation_item_id").join(rooms, "room_id")


INVOICE_COLUMNS = ["FirstName", "LastName", "email", "PhoneNumber", "RoomType", "RoomPrice",
                   "NumberOfStay", "Services", "ServicesPrices", "AddititionsNames",
                   "AddititionsPrice", "TotalAmount"]


def _guest_columns(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["customers"].select(
        "customer_id", F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"), "email",
        F.col("phone_number").alias("PhoneNumber"))


def customer_invoice(db: Mapping[str, DataFrame], customer_id: int | None = 1) -> DataFrame:
    """Every payment of one guest paired with every reservation of that guest
    (`customer_id=None`: of every guest).

    The guest filter reaches the payments, reservations and customers scans.
    """
    def only(df: DataFrame) -> DataFrame:
        return df if customer_id is None else df.where(F.col("customer_id") == customer_id)

    pays = only(db["payments"]).select("customer_id", F.col("amount").alias("TotalAmount"))
    guest = only(_guest_columns(db))
    parts = only(_invoice_parts(db)).drop("reservation_id")
    return pays.join(guest, "customer_id").join(parts, "customer_id").select(*INVOICE_COLUMNS)


CUSTOMER_INVOICE_SQL = """
SELECT c.first_name AS FirstName, c.last_name AS LastName, c.email, c.phone_number AS PhoneNumber,
  ro.room_type AS RoomType, ro.price_per_night AS RoomPrice, r.number_of_stay AS NumberOfStay,
  s.service_name AS Services, s.price AS ServicesPrices, ri.reservation_item_name AS AddititionsNames,
  ri.price AS AddititionsPrice, p.amount AS TotalAmount
FROM payments p
JOIN customers c ON c.customer_id = p.customer_id
JOIN reservations r ON r.customer_id = c.customer_id
JOIN services s ON s.service_id = r.service_id
JOIN reservation_items ri ON ri.reservation_item_id = r.reservation_item_id
JOIN rooms ro ON ro.room_id = r.room_id
WHERE c.customer_id = 1
"""


def invoice_lines_by_reservation(db: Mapping[str, DataFrame]) -> DataFrame:
    """One invoice line per payment, matched with its own reservation."""
    pays = db["payments"].select("payment_id", "customer_id", "reservation_id",
                                 F.col("amount").alias("TotalAmount"))
    parts = _invoice_parts(db).drop("customer_id")
    return pays.join(parts, "reservation_id").join(_guest_columns(db), "customer_id") \
        .select("payment_id", *INVOICE_COLUMNS)


INVOICE_LINES_BY_RESERVATION_SQL = """
SELECT p.payment_id, c.first_name AS FirstName, c.last_name AS LastName, c.email, c.phone_number AS PhoneNumber,
  ro.room_type AS RoomType, ro.price_per_night AS RoomPrice, r.number_of_stay AS NumberOfStay,
  s.service_name AS Services, s.price AS ServicesPrices, ri.reservation_item_name AS AddititionsNames,
  ri.price AS AddititionsPrice, p.amount AS TotalAmount
FROM payments p
JOIN customers c ON c.customer_id = p.customer_id
JOIN reservations r ON r.reservation_id = p.reservation_id
JOIN services s ON s.service_id = r.service_id
JOIN reservation_items ri ON ri.reservation_item_id = r.reservation_item_id
JOIN rooms ro ON ro.room_id = r.room_id
"""


# --- revenue breakdowns ---------------------------------------------------------

def monthly_revenue_by_location(db: Mapping[str, DataFrame]) -> DataFrame:
    pays = db["payments"].select("reservation_id", "amount",
                                 F.to_date(F.date_trunc("month", "payment_date")).alias("month"))
    per_res = pays.groupBy("reservation_id", "month").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid_amount"))
    partial = per_res.join(db["reservations"].select("reservation_id", "reservation_location"),
                           "reservation_id") \
        .groupBy("reservation_location", "month").agg(F.sum("payments").alias("payments"),
                                                       F.sum("paid_amount").alias("paid_amount"))
    return refold(partial, "reservation_location", ["month"], ["payments", "paid_amount"],
                  "location").select("month", "location", F.col("payments").cast("bigint"),
                                     F.col("paid_amount").cast(TOTAL))


MONTHLY_REVENUE_BY_LOCATION_SQL = f"""
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, MIN(MIN(r.reservation_location)) OVER (PARTITION BY {duckdb_folded('r.reservation_location')}) AS location,
  CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(p.amount) AS DECIMAL(28,2)) AS paid_amount
FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
GROUP BY CAST(date_trunc('month', p.payment_date) AS DATE), {duckdb_folded('r.reservation_location')}
"""


def revenue_by_service(db: Mapping[str, DataFrame]) -> DataFrame:
    res = db["reservations"].select("reservation_id", "service_id")
    booked = res.groupBy("service_id").agg(F.count("*").alias("reservations"))
    paid = paid_per_reservation(db).join(res, "reservation_id") \
        .groupBy("service_id").agg(F.sum("paid_amount").alias("paid_amount"))
    return db["services"].select("service_id", "service_name") \
        .join(booked, "service_id", "left").join(paid, "service_id", "left").select(
            "service_id", "service_name",
            F.coalesce("reservations", F.lit(0)).cast("bigint").alias("reservations"),
            F.coalesce("paid_amount", F.lit(0)).cast(TOTAL).alias("paid_amount"))


REVENUE_BY_SERVICE_SQL = """
SELECT s.service_id, s.service_name,
  CAST((SELECT COUNT(*) FROM reservations r WHERE r.service_id = s.service_id) AS BIGINT) AS reservations,
  CAST(COALESCE((SELECT SUM(p.amount) FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
                 WHERE r.service_id = s.service_id), 0) AS DECIMAL(28,2)) AS paid_amount
FROM services s
"""


def revenue_by_payment_type(db: Mapping[str, DataFrame]) -> DataFrame:
    per_type = db["payments"].groupBy("paymenttype_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid_amount"))
    return db["payment_types"].join(per_type, "paymenttype_id", "left").select(
        "paymenttype_id", "paymenttype_name",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid_amount", F.lit(0)).cast(TOTAL).alias("paid_amount"))


REVENUE_BY_PAYMENT_TYPE_SQL = """
SELECT t.paymenttype_id, t.paymenttype_name, CAST(COUNT(p.payment_id) AS BIGINT) AS payments,
  CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(28,2)) AS paid_amount
FROM payment_types t LEFT JOIN payments p ON p.paymenttype_id = t.paymenttype_id
GROUP BY t.paymenttype_id, t.paymenttype_name
"""


def revenue_by_room_type(db: Mapping[str, DataFrame]) -> DataFrame:
    res = db["reservations"].select("reservation_id", "room_id", "number_of_stay")
    paid = paid_per_reservation(db).select("reservation_id", "paid_amount")
    per_room = res.join(paid, "reservation_id", "left").groupBy("room_id").agg(
        F.count("*").alias("reservations"), F.sum("number_of_stay").alias("nights"),
        F.sum("paid_amount").alias("paid_amount"))
    return db["rooms"].select("room_id", "room_type").join(per_room, "room_id", "left") \
        .groupBy("room_type").agg(
            F.coalesce(F.sum("reservations"), F.lit(0)).cast("bigint").alias("reservations"),
            F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("nights"),
            F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(TOTAL).alias("paid_amount"))


REVENUE_BY_ROOM_TYPE_SQL = """
WITH paid AS (SELECT reservation_id, SUM(amount) AS amt FROM payments GROUP BY reservation_id),
per_room AS (
  SELECT r.room_id, COUNT(*) AS n, SUM(r.number_of_stay) AS nights, SUM(paid.amt) AS amt
  FROM reservations r LEFT JOIN paid ON paid.reservation_id = r.reservation_id GROUP BY r.room_id)
SELECT ro.room_type, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS reservations,
  CAST(COALESCE(SUM(nights), 0) AS BIGINT) AS nights,
  CAST(COALESCE(SUM(amt), 0) AS DECIMAL(28,2)) AS paid_amount
FROM rooms ro LEFT JOIN per_room ON per_room.room_id = ro.room_id
GROUP BY ro.room_type
"""
