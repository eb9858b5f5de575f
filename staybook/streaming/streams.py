"""Streaming versions of the booking jobs.

Every stream reads a table folder with `readStream` under its declared
schema and keeps its progress in a checkpoint folder, so a restarted query
resumes where it stopped. Two shapes are used:

* Running aggregates (bookings per day, revenue per location) keep their
  state in Spark's state store, grouped by the exact location spelling;
  each micro-batch folds spellings into groups ignoring case, accents and
  trailing spaces and commits a snapshot of the folded totals.
* Ingest-like streams (pricing, sign-ups, audit log, conflict alerts) run the
  batch operator on each micro-batch inside `foreachBatch`. Outputs go through
  `BatchLog`, so a retried batch writes nothing twice; replayed requests are
  dropped by the state store. Admission has its own module.

Nothing is ever expired: bookings are accepted for any date, so no
watermark or state timeout is set.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staybook.functions.columns import folded, parse_datetime
from staybook.operators.audit import log_rows, run_time
from staybook.operators.availability import conflicts_with_stored
from staybook.operators.conform import conform_reservation_requests
from staybook.operators.ids import largest_id
from staybook.plans import ingest
from staybook.sources.catalog import TABLES, schema_of
from staybook.sources.tables import load_db, materialise, table_path
from staybook.streaming.commits import BatchLog

DECISION_SCHEMAS = {
    "reservations": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("reservation_id", T.LongType()),
        T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType())]),
    "payments": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("payment_id", T.LongType()),
        T.StructField("payment_date", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType())]),
    "customers": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("customer_id", T.LongType()),
        T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType())]),
}


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder (or single-file table) as a stream, under its schema."""
    path = table_path(root, name)
    if path.endswith(".parquet") and "://" not in path and os.path.isfile(path):
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start(df: DataFrame, checkpoint: str, sink: Callable | None = None,
           output_mode: str = "append", available_now: bool = True,
           fmt_path: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format("parquet").start(fmt_path)


# --- running aggregates ------------------------------------------------------------------

BOOKINGS_PER_DAY = T.StructType([T.StructField("booking_day", T.DateType()),
                                 T.StructField("location", T.StringType()),
                                 T.StructField("requests", T.LongType())])
REVENUE_BY_LOCATION = T.StructType([T.StructField("location", T.StringType()),
                                    T.StructField("payments", T.LongType()),
                                    T.StructField("paid_amount", T.DecimalType(28, 2))])


def stream_bookings_per_day(spark: SparkSession, root: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Running count of requests per booking day and location; replays
    (same `seq`) count once, late requests are always counted."""
    raw = read_stream(spark, root, "reservation_requests", max_files_per_trigger)
    day = F.to_date(parse_datetime("reservation_date"))
    counts = raw.dropDuplicates(["seq"]).where(day.isNotNull()) \
        .groupBy(day.alias("booking_day"), "reservation_location").agg(F.count("*").alias("n"))
    log = BatchLog(spark, out)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        folded_rows = batch.groupBy("booking_day", folded("reservation_location").alias("_f")) \
            .agg(F.min("reservation_location").alias("location"), F.sum("n").alias("requests")) \
            .select("booking_day", "location", F.col("requests").cast("bigint"))
        log.write({"bookings_per_day": folded_rows}, batch_id)

    return start(counts, checkpoint, snapshot, "complete", available_now)


def stream_revenue_by_location(spark: SparkSession, root: str, out: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Live payment count and paid amount per folded location, from payments
    appended to the payments table joined to the stored reservations."""
    pays = read_stream(spark, root, "payments", max_files_per_trigger)
    res = load_db(spark, root)["reservations"].select("reservation_id", "reservation_location")
    sums = pays.select("reservation_id", "amount").join(res, "reservation_id") \
        .groupBy("reservation_location").agg(F.count("*").alias("n"), F.sum("amount").alias("s"))
    log = BatchLog(spark, out)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(folded("reservation_location").alias("_f")).agg(
            F.min("reservation_location").alias("location"), F.sum("n").alias("payments"),
            F.sum("s").alias("paid_amount")).select(
            "location", F.col("payments").cast("bigint"),
            F.col("paid_amount").cast("decimal(28,2)"))
        log.write({"revenue_by_location": rows}, batch_id)

    return start(sums, checkpoint, snapshot, "complete", available_now)


# --- per-batch operators ----------------------------------------------------------------

def stream_dedupe_requests(spark: SparkSession, root: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Each booking request once, in a clean table: replays are rows equal in
    every column, which for this batch means equal `seq`. The file sink and
    its checkpoint make the append exactly once across restarts."""
    raw = read_stream(spark, root, "reservation_requests", max_files_per_trigger)
    return start(raw.dropDuplicates(["seq"]), checkpoint, None, "append", available_now,
                  os.path.join(out, "reservation_requests"))


CONFLICT_ALERTS = T.StructType([T.StructField("seq", T.LongType()),
                                T.StructField("room_id", T.LongType()),
                                T.StructField("conflicts", T.LongType())])


def stream_conflict_alerts(spark: SparkSession, root: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """An alert per arriving request that collides with stored stays."""
    raw = read_stream(spark, root, "reservation_requests", max_files_per_trigger)
    stored = load_db(spark, root)["reservations"].select("room_id", "checkin_date", "checkout_date")
    log = BatchLog(spark, out)

    def alert(batch: DataFrame, batch_id: int) -> None:
        typed = conform_reservation_requests(batch).persist()
        hits = conflicts_with_stored(typed, stored).where("conflicts > 0")
        rows = hits.join(typed.select("seq", "room_id"), "seq").select("seq", "room_id",
                                                                        "conflicts")
        log.write({"conflict_alerts": rows}, batch_id)
        typed.unpersist()

    return start(raw.dropDuplicates(["seq"]), checkpoint, alert, "append", available_now)


def _incremental(spark: SparkSession, root: str, out: str, table: str, batch_name: str,
                 key: str, run: Callable) -> Callable[[DataFrame, int], None]:
    """A foreachBatch body that ingests each micro-batch against the stored
    tables, opened anew, plus the rows earlier micro-batches accepted.

    New ids must stay clear of ids that requests supply later, which a
    stream cannot know. Each run therefore starts its numbering above every
    id supplied in the input present when the run starts; a run over the
    whole input numbers exactly like the batch ingest."""
    floor = largest_id((load_db(spark, root)[batch_name], key))
    log = BatchLog(spark, out)

    def body(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        stored = load_db(spark, root)
        db = stored.with_tables(**{table: stored[table].unionByName(log.read(table, TABLES[table].schema))})
        last = max(floor, log.notes(batch_id).get("last_id", 0))
        result = run(batch, db, last)
        decisions = materialise(result.decisions, "decisions")
        log.write({table: result.rows, "quarantine": result.quarantine, "decisions": decisions}, batch_id,
                  {"last_id": max(last, largest_id((decisions.where("accepted"), key)))})

    return body


def stream_price_payments(spark: SparkSession, root: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    raw = read_stream(spark, root, "payment_requests", max_files_per_trigger).dropDuplicates(["seq"])
    body = _incremental(spark, root, out, "payments", "payment_requests", "payment_id",
                        lambda b, db, floor: ingest.ingest_payments(b, db, id_floor=floor))
    return start(raw, checkpoint, body, "append", available_now)


def stream_ingest_guests(spark: SparkSession, root: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    raw = read_stream(spark, root, "guest_signups", max_files_per_trigger).dropDuplicates(["seq"])
    body = _incremental(spark, root, out, "customers", "guest_signups", "customer_id",
                        lambda b, db, floor: ingest.ingest_guests(b, db, id_floor=floor))
    return start(raw, checkpoint, body, "append", available_now)


def stream_audit_log(spark: SparkSession, root: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """One audit-log row per reservation appended to the reservations table,
    numbered above the stored log and every earlier micro-batch."""
    added = read_stream(spark, root, "reservations", max_files_per_trigger) \
        .select("reservation_id", "room_id").dropDuplicates(["reservation_id"])
    last_stored = largest_id((load_db(spark, root)["audit_log"], "log_id"))
    log = BatchLog(spark, out)

    def body(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        rows = materialise(batch, "logged-reservations")
        last = log.notes(batch_id).get("last_log_id", last_stored)
        log.write({"audit_log": log_rows(rows, last + 1, run_time())}, batch_id, {"last_log_id": last + rows.count()})

    return start(added, checkpoint, body, "append", available_now)


# --- results ----------------------------------------------------------------------------

def committed_rows(spark: SparkSession, out: str, table: str, schema: T.StructType) -> DataFrame:
    return BatchLog(spark, out).read(table, schema)


def latest_snapshot(spark: SparkSession, out: str, table: str, schema: T.StructType) -> DataFrame:
    return BatchLog(spark, out).latest(table, schema)


# --- DuckDB statements of the final results ------------------------------------------------

def _sql():
    from staybook.functions.columns import duckdb_datetime as dt
    from staybook.operators.availability import ROOM_CONFLICTS_SQL

    fold = "lower(strip_accents(rtrim({0}, ' ')))"
    bookings = f"""
SELECT CAST({dt('reservation_date')} AS DATE) AS booking_day, MIN(reservation_location) AS location,
  CAST(COUNT(*) AS BIGINT) AS requests
FROM (SELECT DISTINCT * FROM reservation_requests)
WHERE {dt('reservation_date')} IS NOT NULL
GROUP BY 1, {fold.format('reservation_location')}
"""
    revenue = f"""
SELECT MIN(r.reservation_location) AS location, CAST(COUNT(*) AS BIGINT) AS payments,
  CAST(SUM(p.amount) AS DECIMAL(28,2)) AS paid_amount
FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
GROUP BY {fold.format('r.reservation_location')}
"""
    alerts = f"""
WITH c AS ({ROOM_CONFLICTS_SQL})
SELECT c.seq, q.room_id, c.conflicts FROM c
JOIN (SELECT DISTINCT seq, room_id FROM reservation_requests) q ON q.seq = c.seq
WHERE c.conflicts > 0
"""
    dedupe = "SELECT DISTINCT * FROM reservation_requests"
    return bookings, revenue, alerts, dedupe


(STREAM_BOOKINGS_PER_DAY_SQL, STREAM_REVENUE_BY_LOCATION_SQL, STREAM_CONFLICT_ALERTS_SQL,
 STREAM_DEDUPE_REQUESTS_SQL) = _sql()
