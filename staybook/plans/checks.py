"""Checks of incoming batches and stored tables.

Each check returns a verdict per row (or per broken reference) and never
drops input rows; the ingest jobs compose them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import (
    bad_date,
    bad_datetime,
    duckdb_date,
    duckdb_datetime,
    out_of_tinyint,
    too_long,
)
from staybook.operators import integrity
from staybook.operators.conform import distinct_requests
from staybook.sources.catalog import TABLES

GUEST_TEXT = ["first_name", "last_name", "email", "date_of_birth", "origin", "phone_number"]
RESERVATION_REFS = [("customer_id", "customers"), ("room_id", "rooms"),
                    ("service_id", "services"), ("reservation_item_id", "reservation_items")]
PAYMENT_REFS = [("customer_id", "customers"), ("reservation_id", "reservations"),
                ("paymenttype_id", "payment_types")]


def guest_domain_failures() -> list[tuple[str, F.Column]]:
    limits = TABLES["customers"].max_chars
    out = []
    for col in ["first_name", "last_name", "email", "date_of_birth", "origin", "phone_number"]:
        if col == "date_of_birth":
            out.append((col, bad_date(col)))
        else:
            out.append((col, too_long(col, limits[col])))
    return out


def reservation_domain_failures() -> list[tuple[str, F.Column]]:
    limit = TABLES["reservations"].max_chars["reservation_location"]
    return [
        ("service_id", out_of_tinyint("service_id")),
        ("reservation_item_id", out_of_tinyint("reservation_item_id")),
        ("reservation_date", bad_datetime("reservation_date")),
        ("reservation_location", too_long("reservation_location", limit)),
        ("checkin_date", bad_datetime("checkin_date")),
        ("checkout_date", bad_datetime("checkout_date")),
    ]


def payment_domain_failures() -> list[tuple[str, F.Column]]:
    return [("payment_date", bad_datetime("payment_date")),
            ("paymenttype_id", out_of_tinyint("paymenttype_id"))]


def null_check_guest_signups(raw: DataFrame) -> DataFrame:
    return integrity.check_not_null(distinct_requests(raw), GUEST_TEXT)


def domain_check_guest_signups(raw: DataFrame) -> DataFrame:
    return integrity.check_domains(distinct_requests(raw), guest_domain_failures())


def domain_check_reservation_requests(raw: DataFrame) -> DataFrame:
    return integrity.check_domains(distinct_requests(raw), reservation_domain_failures())


def duplicate_key_check_reservation_requests(raw: DataFrame,
                                             db: Mapping[str, DataFrame]) -> DataFrame:
    return integrity.check_primary_key(distinct_requests(raw), "reservation_id",
                                       db["reservations"])


def duplicate_key_check_payment_requests(raw: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    return integrity.check_primary_key(distinct_requests(raw), "payment_id", db["payments"])


def orphan_check_reservation_requests(requests: DataFrame,
                                      db: Mapping[str, DataFrame]) -> DataFrame:
    """Broken references of booking requests, on the ids as sent: an id
    outside its stored type names no row and so is broken."""
    return integrity.check_foreign_keys(requests, RESERVATION_REFS, db)


def orphan_check_payment_requests(requests: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    return integrity.check_foreign_keys(requests, PAYMENT_REFS, db)


def validate_reviews(db: Mapping[str, DataFrame]) -> DataFrame:
    """`review_id, accepted, reason` for every stored review."""
    reviews = db["reviews"]
    cols = TABLES["reviews"].columns
    flagged = integrity.flag_missing_parents(
        reviews, [("customer_id", "customers"), ("reservation_id", "reservations")], db)
    nulls = integrity.null_columns(flagged, cols)
    reason = F.when(nulls.isNotNull(), F.concat(F.lit("missing value: "), nulls)) \
        .when(F.col("_missing_customer_id"), F.lit("unknown customer_id")) \
        .when(F.col("_missing_reservation_id"), F.lit("unknown reservation_id"))
    return flagged.select("review_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def delete_guests(db: Mapping[str, DataFrame], keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete the listed guests (`customer_id`), unless a reservation, payment
    or review still refers to them.

    Returns (`customer_id, deleted`, remaining customers).
    """
    return integrity.delete_restrict(db, "customers", keys.select("customer_id"))


def renumber_customers(db: Mapping[str, DataFrame], mapping: DataFrame):
    """Change guest ids through `mapping` (`old_key, new_key`) and carry the
    change into reservations, payments and reviews. Raises KeyCollision when a
    new id is taken."""
    return integrity.update_cascade(db, "customers", mapping)


def dedupe_reservation_requests(raw: DataFrame) -> DataFrame:
    """Groups of requests equal in every column but `seq` (NULL equals NULL)
    with more than one row: `first_seq, submissions, deliveries`."""
    content = [c for c in raw.columns if c != "seq"]
    return raw.groupBy(*content).agg(
        F.min("seq").alias("first_seq"), F.countDistinct("seq").alias("submissions"),
        F.count("*").alias("deliveries")) \
        .where("deliveries > 1") \
        .select("first_seq", F.col("submissions").cast("bigint"),
                F.col("deliveries").cast("bigint"))


def signup_known_emails(raw: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    """Sign-ups whose trimmed, case-folded email belongs to a stored guest."""
    def key(c):
        return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    signups = distinct_requests(raw).where(F.col("email").isNotNull()) \
        .select("seq", key("email").alias("_email"))
    known = db["customers"].where(F.col("email").isNotNull()) \
        .select("customer_id", key("email").alias("_email"))
    return signups.join(known, "_email").select("seq", "customer_id").distinct()


# --- DuckDB statements of the same results ---------------------------------------------

def _flags_sql(flags: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in flags)
    return f"NULLIF(concat_ws(',', {parts}), '')"


NULL_CHECK_GUEST_SIGNUPS_SQL = f"""
SELECT seq, l IS NULL AS accepted, l AS null_columns FROM (
  SELECT seq, {_flags_sql([(c, f"{c} IS NULL") for c in GUEST_TEXT])} AS l
  FROM (SELECT DISTINCT * FROM guest_signups))
"""

DOMAIN_CHECK_GUEST_SIGNUPS_SQL = f"""
SELECT seq, l IS NULL AS accepted, l AS failed_columns FROM (
  SELECT seq, {_flags_sql([
      ("first_name", "length(first_name) > 50"), ("last_name", "length(last_name) > 50"),
      ("email", "length(email) > 100"),
      ("date_of_birth", "date_of_birth IS NOT NULL AND " + duckdb_date("date_of_birth") + " IS NULL"),
      ("origin", "length(origin) > 50"), ("phone_number", "length(phone_number) > 20")])} AS l
  FROM (SELECT DISTINCT * FROM guest_signups))
"""

DOMAIN_CHECK_RESERVATION_REQUESTS_SQL = f"""
SELECT seq, l IS NULL AS accepted, l AS failed_columns FROM (
  SELECT seq, {_flags_sql([
      ("service_id", "service_id NOT BETWEEN -128 AND 127"),
      ("reservation_item_id", "reservation_item_id NOT BETWEEN -128 AND 127"),
      ("reservation_date", "reservation_date IS NOT NULL AND " + duckdb_datetime("reservation_date") + " IS NULL"),
      ("reservation_location", "length(reservation_location) > 50"),
      ("checkin_date", "checkin_date IS NOT NULL AND " + duckdb_datetime("checkin_date") + " IS NULL"),
      ("checkout_date", "checkout_date IS NOT NULL AND " + duckdb_datetime("checkout_date") + " IS NULL")])} AS l
  FROM (SELECT DISTINCT * FROM reservation_requests))
"""


def _duplicate_key_sql(batch: str, key: str, stored: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM {batch} WHERE {key} IS NOT NULL),
f AS (SELECT {key}, MIN(seq) AS s FROM d GROUP BY {key})
SELECT d.seq, d.{key},
  (d.seq = f.s AND NOT EXISTS (SELECT 1 FROM {stored} t WHERE t.{key} = d.{key})) AS accepted
FROM d JOIN f ON f.{key} = d.{key}
"""


DUPLICATE_KEY_CHECK_RESERVATION_REQUESTS_SQL = _duplicate_key_sql(
    "reservation_requests", "reservation_id", "reservations")
DUPLICATE_KEY_CHECK_PAYMENT_REQUESTS_SQL = _duplicate_key_sql(
    "payment_requests", "payment_id", "payments")


def _orphan_sql(batch: str, refs: list[tuple[str, str]]) -> str:
    parts = [f"""SELECT DISTINCT seq, '{col}' AS broken_key FROM {batch} b
WHERE b.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{TABLES[parent].key} = b.{col})"""
             for col, parent in refs]
    return "\nUNION ALL\n".join(parts)


ORPHAN_CHECK_RESERVATION_REQUESTS_SQL = _orphan_sql("reservation_requests", RESERVATION_REFS)
ORPHAN_CHECK_PAYMENT_REQUESTS_SQL = _orphan_sql("payment_requests", PAYMENT_REFS)

VALIDATE_REVIEWS_SQL = f"""
SELECT review_id, reason IS NULL AS accepted, reason FROM (
  SELECT review_id, CASE
    WHEN {_flags_sql([(c, f"{c} IS NULL") for c in TABLES["reviews"].columns])} IS NOT NULL
      THEN 'missing value: ' || {_flags_sql([(c, f"{c} IS NULL") for c in TABLES["reviews"].columns])}
    WHEN customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = v.customer_id)
      THEN 'unknown customer_id'
    WHEN reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.reservation_id = v.reservation_id)
      THEN 'unknown reservation_id'
  END AS reason
  FROM reviews v)
"""

DEDUPE_RESERVATION_REQUESTS_SQL = """
SELECT MIN(seq) AS first_seq, CAST(COUNT(DISTINCT seq) AS BIGINT) AS submissions,
  CAST(COUNT(*) AS BIGINT) AS deliveries
FROM reservation_requests
GROUP BY reservation_id, customer_id, service_id, reservation_item_id, room_id, reservation_date,
  reservation_location, number_of_stay, checkin_date, checkout_date
HAVING COUNT(*) > 1
"""

SIGNUP_KNOWN_EMAILS_SQL = """
SELECT DISTINCT s.seq, c.customer_id
FROM guest_signups s JOIN customers c
  ON lower(regexp_replace(s.email, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(c.email, '^\\s+|\\s+$', '', 'g'))
WHERE s.email IS NOT NULL
"""
