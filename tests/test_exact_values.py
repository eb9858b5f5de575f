"""Values that are easily off by a digit, a newline or an hour."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staybook.functions.columns import epoch_seconds, mean_half_up, ntz_literal, parse_date, parse_datetime
from staybook.operators.audit import parsed_log
from staybook.sources.tables import load_db, register_views


@pytest.mark.parametrize("total, count, mean", [
    (353, 101, "3.4950"), (11, 3, "3.6667"), (1, 20000, "0.0001"), (-1, 20000, "-0.0001"), (0, 5, "0.0000")])
def test_means_are_rounded_once(spark, total, count, mean):
    row = spark.range(1).select(mean_half_up(F.lit(total), F.lit(count)).cast("decimal(14,4)").alias("m")).first()
    assert row["m"] == Decimal(mean)


def test_a_line_end_after_a_date_is_refused(spark):
    row = spark.range(1).select(parse_datetime(F.lit("2024-01-01 00:00:00\n")), parse_date(F.lit("2024-01-01\n")),
                                parse_datetime(F.lit("2024-01-01 00:00:00"))).first()
    assert row[0] is None and row[1] is None and row[2] is not None


def test_hours_skipped_by_a_clock_change_differ(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        a, b = (epoch_seconds(ntz_literal(f"2024-03-10 0{h}:30:00")) for h in (2, 3))
        assert spark.range(1).select(b - a).first()[0] == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_log_text_must_match_whole(spark):
    text = "Room Reserved - Reservation ID: 5, Room ID: "
    rows = spark.createDataFrame([(1, text + "7\n"), (2, text + "9" * 30)], "log_id long, log_details string")
    assert [(r["_parsed"], r["_room"]) for r in parsed_log(rows).orderBy("log_id").collect()] == [(False, None), (True, None)]


def test_tables_under_a_uri_are_read_and_published(spark, scratch):
    spark.createDataFrame([(1, "Card")], "paymenttype_id byte, paymenttype_name string") \
        .write.parquet(f"{scratch}/payment_types")
    register_views(load_db(spark, f"file://{scratch}"))
    assert spark.sql("select paymenttype_name from payment_types").first()[0] == "Card"
