"""The reservation audit log: producing its rows and reconciling it.

Every stored reservation has one log row reading
`Room Reserved - Reservation ID: <id>, Room ID: <room>` with message
`Room Reserved` and the time it was written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import LOG_MSG, log_details, ntz_literal
from staybook.operators.ids import largest_id, rank_by

LOG_PATTERN = r"^Room Reserved - Reservation ID: ([0-9]+), Room ID: ([0-9]+)\z"
IDS_PER_TASK = 250_000  # hardly any two rows share an id, so a task holds about as many as it gets


def run_time(now: datetime | None = None) -> datetime:
    """The time stamped on log rows of one run, in whole seconds."""
    return (now or datetime.now()).replace(microsecond=0)


def log_rows(reservations: DataFrame, first_id: int, now: datetime) -> DataFrame:
    """Log rows for reservations, numbered from `first_id` in ascending
    reservation_id."""
    ranked = rank_by(reservations.select("reservation_id", "room_id"), "reservation_id")
    return ranked.select(
        (F.lit(first_id - 1) + F.col("_rank")).cast("bigint").alias("log_id"),
        log_details(F.col("reservation_id"), F.col("room_id")).alias("log_details"),
        F.lit(LOG_MSG).alias("msg"),
        ntz_literal(now).alias("log_timestamp"),
    )


def reservation_audit_log(reservations: DataFrame, audit_log: DataFrame,
                          now: datetime | None = None) -> DataFrame:
    """The log rows a set of reservations should have, numbered after the
    stored log."""
    first = largest_id((audit_log, "log_id")) + 1
    return log_rows(reservations, first, run_time(now))


def parsed_log(audit_log: DataFrame) -> DataFrame:
    """`log_id, _rid, _room, _parsed` for every log row; ids are NULL when the
    text does not match the log layout exactly."""
    text = F.col("log_details")
    ok = text.rlike(LOG_PATTERN)
    rid = F.when(ok, F.regexp_extract(text, LOG_PATTERN, 1)).try_cast("bigint")
    room = F.when(ok, F.regexp_extract(text, LOG_PATTERN, 2)).try_cast("bigint")
    parsed = ok & rid.isNotNull()  # a room number beyond bigint is a room that no reservation has
    return audit_log.select("log_id", F.when(parsed, rid).alias("_rid"),
                            F.when(parsed, room).alias("_room"), parsed.alias("_parsed"))


def audit_log_gaps(audit_log: DataFrame, reservations: DataFrame) -> DataFrame:
    """`reservation_id, problem`: missing, repeated, unknown, room mismatch and
    unparsed log entries."""
    logs = parsed_log(audit_log)
    stored, named = F.col("_stored"), F.col("_named")
    tasks = (audit_log.count() + reservations.count()) // IDS_PER_TASK + 1
    # entries and reservations of one id meet in one row; with both, more than one room is a mismatch
    ids = logs.where("_parsed").select("_rid", "_room", F.lit(0).alias("_stored")).unionByName(
        reservations.select(F.col("reservation_id").alias("_rid"), F.col("room_id").alias("_room"), F.lit(1).alias("_stored"))) \
        .repartition(tasks, "_rid").groupBy(F.col("_rid").alias("reservation_id")).agg(
            F.sum("_stored").alias("_stored"), (F.count("*") - F.sum("_stored")).alias("_named"),
            F.min("_room").alias("_low"), F.max("_room").alias("_high"), F.count("_room").alias("_rooms"))
    rooms_differ = (F.col("_low") != F.col("_high")) | F.col("_rooms").between(1, stored + named - 1)

    def problem(name: str, found: Column) -> Column:
        return F.when(found, F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))

    problems = F.concat(
        F.when(named == 0, F.array_repeat(F.lit("missing"), stored.cast("int"))).otherwise(F.array().cast("array<string>")),
        problem("repeated", named >= 2), problem("unknown", stored == 0),
        problem("room mismatch", (stored > 0) & (named > 0) & rooms_differ))
    unparsed = logs.where(~F.col("_parsed")).select(
        F.lit(None).cast("bigint").alias("reservation_id"), F.lit("unparsed").alias("problem"))
    return ids.select("reservation_id", F.explode(problems).alias("problem")).unionByName(unparsed)


AUDIT_LOG_GAPS_SQL = """
WITH l AS (
  SELECT log_id,
    CASE WHEN regexp_full_match(log_details, 'Room Reserved - Reservation ID: [0-9]+, Room ID: [0-9]+')
      THEN TRY_CAST(regexp_extract(log_details, 'Reservation ID: ([0-9]+)', 1) AS BIGINT) END AS rid,
    CASE WHEN regexp_full_match(log_details, 'Room Reserved - Reservation ID: [0-9]+, Room ID: [0-9]+')
      THEN TRY_CAST(regexp_extract(log_details, 'Room ID: ([0-9]+)', 1) AS BIGINT) END AS room
  FROM audit_log),
p AS (SELECT * FROM l WHERE rid IS NOT NULL AND room IS NOT NULL),
n AS (SELECT rid, COUNT(*) AS k FROM p GROUP BY rid)
SELECT reservation_id, 'missing' AS problem FROM reservations r
  WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.rid = r.reservation_id)
UNION ALL SELECT rid, 'repeated' FROM n WHERE k >= 2
UNION ALL SELECT rid, 'unknown' FROM n WHERE NOT EXISTS (SELECT 1 FROM reservations r WHERE r.reservation_id = n.rid)
UNION ALL SELECT DISTINCT p.rid, 'room mismatch' FROM p JOIN reservations r ON r.reservation_id = p.rid
  WHERE p.room <> r.room_id
UNION ALL SELECT CAST(NULL AS BIGINT), 'unparsed' FROM l WHERE rid IS NULL OR room IS NULL
"""
