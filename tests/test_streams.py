"""Streams give the batch results over several micro-batches, replays in
later files and a restart on the same checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import canonical, duckdb_rows, spark_rows
from seed import seed_database
from staybook.functions.columns import ROOM_TAKEN, log_details
from staybook.plans import ingest
from staybook.sources.catalog import RAW_SCHEMAS, TABLES
from staybook.sources.tables import load_db
from staybook.streaming import admission, streams
from staybook.streaming.commits import BatchLog

STORED = list(TABLES)


@pytest.fixture(scope="module")
def split_db(spark, small, tmp_path_factory):
    """A copy of the small table set whose incoming batches and stored
    payments and reservations are split into several files by `seq` (or id),
    with a few replayed rows repeated in the last file."""
    root = str(tmp_path_factory.mktemp("split"))
    src = load_db(spark, small)
    for name in STORED:
        src[name].write.parquet(os.path.join(root, name))
    parts = {}
    for name, key in [("reservation_requests", "seq"), ("payment_requests", "seq"),
                      ("guest_signups", "seq")]:
        df = src[name]
        lo, hi = df.agg(F.min(key), F.max(key)).first()
        edges = [lo + (hi - lo + 1) * i // 4 for i in range(5)]
        folder = os.path.join(root, f"{name}_parts")
        for i in range(4):
            part = df.where((F.col(key) >= edges[i]) & (F.col(key) < edges[i + 1]))
            part.coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
        df.where(F.col(key) < edges[1]).limit(5).coalesce(1) \
            .write.parquet(os.path.join(folder, "p9-replays"))
        parts[name] = folder
    return root, parts


def run_in_two_steps(spark, root, parts, name, start, out, ckpt, all_first=False):
    """Runs a stream over the first two files, then again after the rest
    arrive; with `all_first`, over all files, then again after a restart."""
    folder = parts[name]
    live = os.path.join(root, name)
    os.makedirs(live, exist_ok=True)
    files = sorted(os.listdir(folder))
    for step in ((files, []) if all_first else (files[:2], files[2:])):
        for f in step:
            (data,) = [x for x in os.listdir(os.path.join(folder, f)) if x.endswith(".parquet")]
            os.symlink(os.path.join(folder, f, data), os.path.join(live, f"{f}.parquet"))
        start(spark, root, out, ckpt, max_files_per_trigger=1).awaitTermination()


def batch_root_view(spark, root, parts, name):
    """The whole incoming batch as one table."""
    return spark.read.parquet(*[os.path.join(parts[name], f) for f in os.listdir(parts[name])])


def test_stream_admission_equals_batch(spark, split_db, scratch):
    root, parts = split_db
    live_root = os.path.join(scratch, "live")
    os.makedirs(live_root)
    for name in STORED:
        os.symlink(os.path.join(root, name), os.path.join(live_root, name))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, live_root, parts, "reservation_requests",
                     admission.stream_admit_reservations, out, ckpt)
    got = streams.committed_rows(spark, out, "decisions", streams.DECISION_SCHEMAS["reservations"])
    raw = batch_root_view(spark, root, parts, "reservation_requests")
    want = ingest.ingest_reservations(raw, load_db(spark, root)).decisions
    assert got.count() == want.count() == raw.select("seq").distinct().count()
    a = canonical(spark_rows(got.select("seq", "accepted", "reason")))
    b = canonical(spark_rows(want.select("seq", "accepted", "reason")))
    assert a == b
    supplied = raw.where("reservation_id is not null").select("seq")
    assert canonical(spark_rows(got.join(supplied, "seq", "left_semi"))) == canonical(
        spark_rows(want.join(supplied, "seq", "left_semi")))
    new = [r["reservation_id"] for r in got.where("accepted").join(supplied, "seq", "left_anti").orderBy("seq").collect()]
    stored = load_db(spark, root)
    assert new == sorted(set(new)) and new[0] > stored["reservations"].agg(F.max("reservation_id")).first()[0]
    rows = streams.committed_rows(spark, out, "reservations", TABLES["reservations"].schema)
    ids = [r[0] for r in rows.select("reservation_id").collect()]
    assert len(ids) == len(set(ids)) == got.where("accepted").count()
    logged = streams.committed_rows(spark, out, "audit_log", TABLES["audit_log"].schema)
    expected = rows.select(log_details(F.col("reservation_id"), F.col("room_id")))
    assert canonical(spark_rows(logged.select("log_details"))) == canonical(spark_rows(expected))
    assert logged.select("log_id").distinct().count() == len(ids)


def test_refused_request_keeps_its_id_across_micro_batches(spark, scratch):
    """A supplied id stays taken although its first request was refused for its
    room. The requests are made up for this test."""
    db, _ = seed_database(spark)
    root = os.path.join(scratch, "db")
    for name, table in db.items():
        table.write.parquet(os.path.join(root, name))

    def request(seq, reservation_id, room, day):
        return (seq, reservation_id, 1, 1, 1, room, "2025-11-01 10:00:00", "Hotel A", 2,
                f"2026-01-{day:02d} 14:00:00", f"2026-01-{day + 2:02d} 10:00:00")

    files = [[request(1, None, 21, 10), request(2, 500, 21, 11)],
             [request(3, 500, 22, 10), request(4, 3, 23, 10), request(5, None, 21, 12)],
             [request(5, None, 21, 12), request(6, None, 21, 13), request(7, 600, 22, 10)]]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for rows in files:
        spark.createDataFrame(rows, RAW_SCHEMAS["reservation_requests"]).coalesce(1) \
            .write.mode("append").parquet(os.path.join(root, "reservation_requests"))
        admission.stream_admit_reservations(spark, root, out, ckpt).awaitTermination()
    got = streams.committed_rows(spark, out, "decisions", streams.DECISION_SCHEMAS["reservations"])
    reasons = {r["seq"]: r["reason"] for r in got.collect()}
    assert reasons == {1: None, 2: ROOM_TAKEN, 3: "duplicate reservation_id", 4: "duplicate reservation_id", 5: None,
                       6: ROOM_TAKEN, 7: None}
    ids = {r["seq"]: r["reservation_id"] for r in got.where("accepted").collect()}
    assert ids[7] == 600 and ids[1] < ids[5] and ids[5] > 500


def test_commit_shows_all_tables_or_none(spark, scratch):
    """A batch that stopped between two tables shows nothing, and its repetition
    shows everything once."""
    log = BatchLog(spark, scratch)
    rows = spark.range(3)
    broken = rows.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        log.write({"first": rows, "second": broken}, 0, {"last": 3})
    assert log.read("first", rows.schema).count() == 0 and log.notes(1) == {}
    for _ in range(2):
        log.write({"first": rows, "second": rows}, 0, {"last": 3})
    assert log.read("first", rows.schema).count() == log.read("second", rows.schema).count() == 3
    assert log.notes(1) == {"last": 3}


def test_stream_counts_equal_batch(spark, split_db, scratch):
    root, parts = split_db
    live_root = os.path.join(scratch, "live")
    os.makedirs(live_root)
    for name in STORED:
        os.symlink(os.path.join(root, name), os.path.join(live_root, name))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, live_root, parts, "reservation_requests",
                     streams.stream_bookings_per_day, out, ckpt)
    got = streams.latest_snapshot(spark, out, "bookings_per_day", streams.BOOKINGS_PER_DAY)
    folder = os.path.join(scratch, "whole")
    batch_root_view(spark, root, parts, "reservation_requests").write.parquet(
        os.path.join(folder, "reservation_requests.parquet"))
    want = duckdb_rows(folder, streams.STREAM_BOOKINGS_PER_DAY_SQL.replace(
        "FROM (SELECT DISTINCT * FROM reservation_requests)",
        f"FROM (SELECT DISTINCT * FROM read_parquet('{folder}/reservation_requests.parquet/*.parquet'))"))
    assert canonical(spark_rows(got)) == canonical(want)


def test_stream_dedupe_writes_each_request_once(spark, split_db, scratch):
    root, parts = split_db
    live_root = os.path.join(scratch, "live")
    os.makedirs(live_root)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, live_root, parts, "reservation_requests",
                     streams.stream_dedupe_requests, out, ckpt)
    got = spark.read.parquet(os.path.join(out, "reservation_requests"))
    want = batch_root_view(spark, root, parts, "reservation_requests").distinct()
    assert canonical(spark_rows(got)) == canonical(spark_rows(want.select(*got.columns)))


def test_stream_guest_ingest_equals_batch(spark, split_db, scratch):
    root, parts = split_db
    live_root = os.path.join(scratch, "live")
    os.makedirs(live_root)
    for name in STORED:
        os.symlink(os.path.join(root, name), os.path.join(live_root, name))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, live_root, parts, "guest_signups", streams.stream_ingest_guests,
                     out, ckpt, all_first=True)
    got = streams.committed_rows(spark, out, "decisions", streams.DECISION_SCHEMAS["customers"])
    raw = batch_root_view(spark, root, parts, "guest_signups")
    want = ingest.ingest_guests(raw, load_db(spark, root)).decisions
    assert canonical(spark_rows(got)) == canonical(spark_rows(want))


def test_audit_log_stream_logs_every_reservation_once(spark, small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        streams.stream_audit_log(spark, small, out, ckpt).awaitTermination()
    rows = streams.committed_rows(spark, out, "audit_log", TABLES["audit_log"].schema)
    stored = load_db(spark, small)
    assert rows.count() == stored["reservations"].count()
    assert rows.select("log_details").distinct().count() == rows.count()
    assert rows.agg(F.min("log_id")).first()[0] > stored["audit_log"].agg(F.max("log_id")).first()[0]
