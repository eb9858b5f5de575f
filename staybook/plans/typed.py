"""Conformed batches that keep track of why a value is NULL.

Conforming turns unusable values into NULL. The ingest jobs need to tell a
value that was missing from one that was present but unusable, so these
variants add `_bad_<column>` flags next to the conformed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import (
    bad_date,
    bad_datetime,
    out_of_tinyint,
    parse_date,
    parse_datetime,
    tinyint_or_null,
    too_long,
)
from staybook.operators.conform import distinct_requests
from staybook.sources.catalog import TABLES


def typed_reservation_requests(raw: DataFrame) -> DataFrame:
    limit = TABLES["reservations"].max_chars["reservation_location"]
    return distinct_requests(raw).select(
        "seq", "reservation_id", "customer_id",
        tinyint_or_null("service_id").alias("service_id"),
        tinyint_or_null("reservation_item_id").alias("reservation_item_id"),
        "room_id",
        parse_datetime("reservation_date").alias("reservation_date"),
        "reservation_location", "number_of_stay",
        parse_datetime("checkin_date").alias("checkin_date"),
        parse_datetime("checkout_date").alias("checkout_date"),
        out_of_tinyint("service_id").alias("_bad_service_id"),
        out_of_tinyint("reservation_item_id").alias("_bad_reservation_item_id"),
        bad_datetime("reservation_date").alias("_bad_reservation_date"),
        too_long("reservation_location", limit).alias("_bad_reservation_location"),
        bad_datetime("checkin_date").alias("_bad_checkin_date"),
        bad_datetime("checkout_date").alias("_bad_checkout_date"),
    )


def typed_payment_requests(raw: DataFrame) -> DataFrame:
    return distinct_requests(raw).select(
        "seq", "payment_id", "customer_id", "reservation_id",
        parse_datetime("payment_date").alias("payment_date"),
        tinyint_or_null("paymenttype_id").alias("paymenttype_id"),
        "amount",
        bad_datetime("payment_date").alias("_bad_payment_date"),
        out_of_tinyint("paymenttype_id").alias("_bad_paymenttype_id"),
    )


def typed_guest_signups(raw: DataFrame) -> DataFrame:
    limits = TABLES["customers"].max_chars
    text = ["first_name", "last_name", "email", "origin", "phone_number"]
    return distinct_requests(raw).select(
        "seq", "customer_id", "first_name", "last_name", "email",
        parse_date("date_of_birth").alias("date_of_birth"),
        "origin", "phone_number",
        bad_date("date_of_birth").alias("_bad_date_of_birth"),
        *[too_long(c, limits[c]).alias(f"_bad_{c}") for c in text],
    )


def bad_columns(df: DataFrame) -> list[str]:
    return [c[len("_bad_"):] for c in df.columns if c.startswith("_bad_")]


def drop_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_bad_")])


def problems(df: DataFrame, required: list[str]) -> F.Column:
    """A reason text naming unusable values first, then missing ones; NULL
    when the row has neither."""
    from staybook.operators.conform import column_list

    bad = column_list([(c, F.col(f"_bad_{c}")) for c in bad_columns(df)])
    missing = column_list([(c, F.col(c).isNull() & ~F.coalesce(F.col(f"_bad_{c}"), F.lit(False))
                            if f"_bad_{c}" in df.columns else F.col(c).isNull())
                           for c in required])
    return F.when(bad.isNotNull(), F.concat(F.lit("invalid value: "), bad)) \
        .when(missing.isNotNull(), F.concat(F.lit("missing value: "), missing))
