"""Admitting booking requests as they arrive.

Two streams work hand in hand. The first types and checks each micro-batch
against the stored tables, which it opens anew and reads only for the batch's
keys, and sets an id aside for every request that has none. The second decides,
with two kinds of state:

* for each block of reservation ids, which ones are taken;
* for each room, the stays it holds.

Both begin with the stored reservations and are kept by Spark's state store, so
a decision needs no table that was written before. Neither ever expires, as
bookings are accepted for any date.

Within a micro-batch, requests are taken in `seq` order. The first request that
passes the value checks keeps a supplied id, whether it gets its room or not. An
id that was set aside stays so when its request is refused; such ids lie far above
the others, where a client is unlikely to supply one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from staybook.functions.columns import ROOM_TAKEN, epoch_seconds
from staybook.operators.audit import log_rows, run_time
from staybook.operators.availability import AcceptedStays
from staybook.operators.ids import largest_id, rank_by
from staybook.operators.integrity import flag_missing_parents
from staybook.plans.checks import RESERVATION_REFS
from staybook.plans.typed import problems, typed_reservation_requests
from staybook.sources.catalog import TABLES
from staybook.sources.tables import load_db, materialise
from staybook.streaming.commits import BatchLog
from staybook.streaming.streams import read_stream, start

COLUMNS = TABLES["reservations"].columns
CHECKED = T.StructType([
    T.StructField("seq", T.LongType()), *TABLES["reservations"].schema.fields,
    T.StructField("new_id", T.LongType()),  # set aside for a request without an id
    T.StructField("unusable", T.StringType()), T.StructField("unknown", T.StringType())])
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BLOCK_BITS = 12  # 4096 reservation ids share a state entry
HEADROOM = 1_000_000_000  # new ids start this far above known ones, as clients supply ids just above those
SPREAD = 64  # groups for rows that need no state


def check_requests(batch: DataFrame, batch_id: int, root: str, log: BatchLog) -> None:
    """Type and check one micro-batch and set ids aside above every id that is
    stored or was supplied so far."""
    if log.committed(batch_id):
        return
    db = load_db(batch.sparkSession, root)
    typed = typed_reservation_requests(batch)
    required = [c for c in COLUMNS if c != "reservation_id"]
    flagged = flag_missing_parents(typed.withColumn("unusable", problems(typed, required)), RESERVATION_REFS, db)
    unknown = F.coalesce(*[F.when(F.col(f"_missing_{c}"), F.lit(f"unknown {c}")) for c, _ in RESERVATION_REFS])
    checked = materialise(flagged.withColumn("unknown", unknown).select("seq", *COLUMNS, "unusable", "unknown"), "checked")
    last, supplied = log.notes(batch_id).get("last_id", 0), largest_id((checked, "reservation_id"))
    if not last or supplied > last:
        last = max(last, supplied, largest_id((db["reservations"], "reservation_id"))) + HEADROOM
    fresh = checked.where("reservation_id is null and unusable is null and unknown is null").select("seq")
    ranked = materialise(rank_by(fresh, "seq", "rank"), "new-ids")
    rows = checked.join(ranked, "seq", "left").withColumn("new_id", F.col("rank") + last)
    log.write({"checked": rows.select(*CHECKED.fieldNames())}, batch_id, {"last_id": last + ranked.count()})


class TakenIds(StatefulProcessor):
    """Marks requests whose supplied id is stored or was supplied before."""

    def init(self, handle) -> None:
        self.taken = handle.getValueState("taken", "ids array<int>")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.taken.update((initialState["ids"],))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if not key[0]:
            for r in rows:
                yield Row(**{c: r[c] for c in CHECKED.fieldNames()}, duplicate=False)
            return
        taken = set(self.taken.get()[0]) if self.taken.exists() else set()
        for r in sorted(rows, key=lambda r: r["seq"]):
            place = (r["reservation_id"] if r["new_id"] is None else r["new_id"]) % (1 << BLOCK_BITS)
            yield Row(**{c: r[c] for c in CHECKED.fieldNames()}, duplicate=place in taken)
            taken.add(place)
        self.taken.update((sorted(taken),))


class RoomStays(StatefulProcessor):
    """Accepts requests that keep their room free of collisions."""

    def init(self, handle) -> None:
        self.held = handle.getValueState("stays", "starts binary, ends binary, odd binary")

    def _load(self) -> AcceptedStays:
        if not self.held.exists():
            return AcceptedStays()
        starts, ends, odd = (np.frombuffer(part, np.int64) for part in self.held.get())
        return AcceptedStays(starts.tolist(), ends.tolist(), map(tuple, odd.reshape(-1, 2).tolist()))

    def _save(self, stays: AcceptedStays) -> None:
        self.held.update(tuple(bytearray(np.array(part, np.int64).tobytes()) for part in (stays.starts, stays.ends, stays.odd)))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        stays = AcceptedStays()
        for stay in initialState["stays"]:
            stays.hold(stay["c"], stay["d"])
        self._save(stays)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        columns = DECIDED.fieldNames()[:-1]
        if not key[0]:
            for r in rows:
                yield Row(**{c: r[c] for c in columns}, taken=False)
            return
        stays = self._load()
        for r in sorted(rows, key=lambda r: r["seq"]):
            yield Row(**{c: r[c] for c in columns}, taken=not stays.take(r["start"], r["end"]))
        self._save(stays)


DECIDED = T.StructType([
    *[f for f in CHECKED.fields if f.name not in ("unusable", "unknown")], T.StructField("reason", T.StringType()),
    T.StructField("taken", T.BooleanType())])


def _grouped(rows: DataFrame, stateful: Column, key: Column) -> DataFrame:
    """Rows with the state entry they belong to; the others are spread evenly."""
    return rows.withColumn("stateful", stateful) \
        .withColumn("entry", F.when(stateful, key).otherwise(F.pmod("seq", F.lit(SPREAD))))


def decide_requests(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """The stream of checked requests with `reason` and `taken`."""
    always = F.lit(True).alias("stateful")
    block = F.shiftright("reservation_id", BLOCK_BITS)
    place = F.pmod("reservation_id", F.lit(1 << BLOCK_BITS)).cast("int")
    stored_ids = stored.where("reservation_id is not null").groupBy(always, block.alias("entry")) \
        .agg(F.collect_set(place).alias("ids"))
    span = F.struct(epoch_seconds("checkin_date").alias("c"), epoch_seconds("checkout_date").alias("d"))
    stored_stays = stored.where("room_id is not null and checkin_date is not null and checkout_date is not null") \
        .groupBy(always, F.col("room_id").alias("entry")).agg(F.collect_list(span).alias("stays"))

    any_id = F.coalesce("new_id", "reservation_id")
    claims = F.col("unusable").isNull() & any_id.isNotNull()
    first = _grouped(checked.dropDuplicates(["seq"]), claims, F.shiftright(any_id, BLOCK_BITS)) \
        .groupBy("stateful", "entry").transformWithState(
            TakenIds(), T.StructType([*CHECKED.fields, T.StructField("duplicate", T.BooleanType())]),
            "Append", "None", initialState=stored_ids.groupBy("stateful", "entry"))
    reason = F.coalesce("unusable", F.when(F.col("duplicate"), "duplicate reservation_id"), "unknown")
    judged = first.withColumn("reason", reason).withColumn("start", epoch_seconds("checkin_date")) \
        .withColumn("end", epoch_seconds("checkout_date"))
    return _grouped(judged, F.col("reason").isNull(), F.col("room_id")).groupBy("stateful", "entry").transformWithState(
        RoomStays(), DECIDED, "Append", "None", initialState=stored_stays.groupBy("stateful", "entry"))


def write_decisions(batch: DataFrame, batch_id: int, last_log_id: int, log: BatchLog) -> None:
    """Commit the decisions of one micro-batch with its reservations and their
    audit-log rows."""
    if log.committed(batch_id):
        return
    decided = materialise(batch, "decided").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("taken"), ROOM_TAKEN))).withColumn("accepted", F.col("reason").isNull()) \
        .withColumn("reservation_id", F.coalesce("reservation_id", F.when(F.col("accepted"), F.col("new_id"))))
    rows = decided.where("accepted").select(*COLUMNS)
    last = log.notes(batch_id).get("last_log_id", last_log_id)
    log.write({"decisions": decided.select("seq", "reservation_id", "accepted", "reason"), "reservations": rows,
               "audit_log": log_rows(rows, last + 1, run_time())}, batch_id, {"last_log_id": last + rows.count()})


def stream_admit_reservations(spark: SparkSession, root: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Admit booking requests as they arrive, by the rules of the batch ingest.
    `decisions`, `reservations` and `audit_log` go to `out`.

    Returns the deciding stream. With `available_now` the checking stream has
    ended by then; otherwise both run on. The session keeps streaming state in
    RocksDB from then on, which this kind of state needs."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    intake = BatchLog(spark, f"{out}/intake")
    raw = read_stream(spark, root, "reservation_requests", max_files_per_trigger)
    checking = start(raw, f"{checkpoint}/checking", lambda batch, n: check_requests(batch, n, root, intake),
                     available_now=available_now)
    if available_now:
        checking.awaitTermination()
    stored = load_db(spark, root)
    checked = spark.readStream.schema(CHECKED).parquet(f"{out}/intake/checked/batch=*").select(*CHECKED.fieldNames())
    log, last_log_id = BatchLog(spark, out), largest_id((stored["audit_log"], "log_id"))
    return start(decide_requests(checked, stored["reservations"]), f"{checkpoint}/deciding",
                 lambda batch, n: write_decisions(batch, n, last_log_id, log), available_now=available_now)
