"""Revenue earned night by night from payments taken at booking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earned_revenue_by_month(db: Mapping[str, DataFrame]) -> DataFrame:
    """`month, received, earned, deferred` for every month from the first to the
    last in which money comes in or is earned.

    The first payment of each stored booking counts, except where the booking was
    withdrawn before its check-in. It is earned in equal parts over the nights of
    the stay; after each night the total earned is cut to whole cents, so the
    parts add up to the payment. `deferred` is what was received but not yet
    earned at the end of the month."""
    first = db["payments"].groupBy("reservation_id").agg(
        F.min(F.struct("payment_id", "amount", "payment_date")).alias("paid"))
    stays = db["reservations"].select(
        "reservation_id", "checkin_date", F.to_date("checkin_date").alias("_first"),
        F.greatest("number_of_stay", F.lit(1)).alias("_nights"))
    kept = first.join(stays, "reservation_id").join(db["cancellations"], "reservation_id", "left") \
        .where("cancelled_at is null or cancelled_at >= checkin_date") \
        .select("paid.*", "_first", "_nights", (F.col("paid.amount") * 100).cast("decimal(20,0)").alias("_cents"))

    def cents_before(day):
        """Whole cents earned in the nights before `day`."""
        nights = F.least(F.greatest(F.datediff(day, "_first"), F.lit(0)), "_nights")
        return F.call_function("div", F.col("_cents") * nights.cast("decimal(10,0)"), F.col("_nights").cast("decimal(10,0)"))

    last = F.date_add("_first", F.col("_nights") - 1)
    months = F.sequence(F.trunc("_first", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    none = F.lit(0).cast("decimal(20,2)")
    entries = F.concat(
        F.array(F.struct(F.trunc("payment_date", "month").alias("month"),
                         F.col("amount").cast("decimal(20,2)").alias("received"), none.alias("earned"))),
        F.transform(months, lambda m: F.struct(
            m.alias("month"), none.alias("received"),
            ((cents_before(F.add_months(m, 1)) - cents_before(m)) / 100).cast("decimal(20,2)").alias("earned"))))
    sums = kept.select(F.inline(entries)).groupBy("month").agg(
        F.sum("received").alias("received"), F.sum("earned").alias("earned"))
    calendar = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")) \
        .select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    received, earned = (F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("received", "earned"))
    # one row for each month, so the running sum is over a few hundred rows
    upto = Window.orderBy("month")
    return calendar.join(sums, "month", "left").select(
        "month", received.alias("received"), earned.alias("earned"),
        F.sum(received - earned).over(upto).cast("decimal(28,2)").alias("deferred"))


EARNED_REVENUE_BY_MONTH_SQL = """
WITH p AS (
  SELECT amount, payment_date, CAST(checkin_date AS DATE) AS first, greatest(number_of_stay, 1) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY payment_id) AS place FROM payments)
  JOIN reservations r USING (reservation_id) LEFT JOIN cancellations c USING (reservation_id)
  WHERE place = 1 AND NOT COALESCE(c.cancelled_at < r.checkin_date, FALSE)),
k AS (SELECT *, CAST(amount * 100 AS HUGEINT) AS cents, unnest(range(1, n + 1)) AS k FROM p),
e AS (
  SELECT date_trunc('month', payment_date) AS month, amount AS received, 0 AS earned FROM p
  UNION ALL
  SELECT date_trunc('month', first + CAST(k - 1 AS INTEGER)), 0, CAST(cents * k // n - cents * (k - 1) // n AS DECIMAL(28,2)) / 100
  FROM k),
s AS (SELECT month, SUM(received) AS received, SUM(earned) AS earned FROM e GROUP BY 1),
m AS (SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month FROM s)
SELECT CAST(month AS DATE) AS month, CAST(COALESCE(received, 0) AS DECIMAL(28,2)) AS received,
  CAST(COALESCE(earned, 0) AS DECIMAL(28,2)) AS earned,
  CAST(round(SUM(COALESCE(received, 0) - COALESCE(earned, 0)) OVER (ORDER BY month), 2) AS DECIMAL(28,2)) AS deferred
FROM m LEFT JOIN s USING (month)
"""
