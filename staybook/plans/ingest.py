"""Ingesting raw batches: reservations, payments and guest sign-ups.

Each ingest validates a batch, decides every distinct request once, assigns
ids to the accepted ones and produces the rows to append. Decisions are
materialised as tables in the shared checkpoint folder before anything is
written, so the appended rows, the audit-log rows and the quarantine all
come from the same decisions even when a task is retried.

Whole rows are shuffled as rarely as possible. What only a few requests have,
an unknown parent or a repeated key, is staged as a small table first, which
Spark can broadcast; rooms are given out over keys and dates alone.

`on_error="reject"` treats each request as its own insert: bad ones go to
the quarantine with a reason. `on_error="raise"` refuses the whole batch if
any request is bad, before anything is written.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.functions.columns import ROOM_TAKEN
from staybook.operators import availability
from staybook.operators.audit import log_rows, run_time
from staybook.operators.ids import assign_ids, largest_id
from staybook.operators.integrity import check_primary_key, flag_missing_parents
from staybook.operators.pricing import reconcile_columns, with_reservation
from staybook.plans.checks import PAYMENT_REFS, RESERVATION_REFS
from staybook.plans.typed import (
    problems,
    typed_guest_signups,
    typed_payment_requests,
    typed_reservation_requests,
)
from staybook.sources.catalog import TABLES
from staybook.sources.tables import append_rows, materialise


class BatchRejected(ValueError):
    """Raised in strict mode when a batch holds at least one bad request."""


@dataclass
class IngestResult:
    """What one ingest decided and what it appends."""

    decisions: DataFrame  # one row per distinct request
    rows: DataFrame  # accepted rows, in the target table's schema
    quarantine: DataFrame  # rejected requests as sent, with `reason`
    log: DataFrame | None = None  # audit-log rows (reservations only)
    requests: DataFrame | None = None  # every request in the target table's schema, with `seq, reason` (reservations only)
    clashes: DataFrame | None = None  # `seq, reservation_id` of stored stays that requests collide with (reservations only)


def _materialise(df: DataFrame) -> DataFrame:
    return materialise(df, "ingest-stage")


def _first_reason(*reasons: F.Column) -> F.Column:
    return F.coalesce(*reasons)


def _missing_reasons(refs: list[tuple[str, str]]) -> F.Column:
    return F.coalesce(*[F.when(F.col(f"_missing_{c}"), F.lit(f"unknown {c}")) for c, _ in refs])


def _with_missing(batch: DataFrame, refs: list[tuple[str, str]], db: Mapping[str, DataFrame]) -> DataFrame:
    """`flag_missing_parents` for a staged batch, looked up once for each value."""
    unknown = None
    for column, parent in refs:
        values = batch.select(column).where(F.col(column).isNotNull()).distinct()
        part = flag_missing_parents(values, [(column, parent)], db).where(F.col(f"_missing_{column}")) \
            .select(F.lit(column).alias("_column"), F.col(column).cast("bigint").alias("_value"))
        unknown = part if unknown is None else unknown.unionByName(part)
    unknown = _materialise(unknown)
    for column, _ in refs:
        gone = unknown.where(F.col("_column") == column).select(F.col("_value").alias(f"_gone_{column}"))
        batch = batch.join(gone, F.col(column) == F.col(f"_gone_{column}"), "left") \
            .withColumn(f"_missing_{column}", F.col(f"_gone_{column}").isNotNull()).drop(f"_gone_{column}")
    return batch


def _repeated_keys(batch: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """`seq, _dup` for requests whose supplied key is taken."""
    return _materialise(check_primary_key(batch, key, stored).where(~F.col("accepted"))
                        .select("seq", F.lit(f"duplicate {key}").alias("_dup")))


def _quarantine(raw: DataFrame, decisions: DataFrame) -> DataFrame:
    """Refused requests as sent, once each. Copies share their `seq`, so they meet
    in the join already."""
    return raw.join(decisions.where(F.col("reason").isNotNull()).select("seq", "reason"), "seq").distinct()


def _strict(decisions: DataFrame, on_error: str) -> None:
    if on_error not in ("reject", "raise"):
        raise ValueError("on_error must be 'reject' or 'raise'")
    if on_error == "raise":
        bad = decisions.where(~F.col("accepted")).select("seq", "reason").limit(1).collect()
        if bad:
            raise BatchRejected(f"request {bad[0]['seq']} refused: {bad[0]['reason']}")


def ingest_reservations(raw: DataFrame, db: Mapping[str, DataFrame], on_error: str = "reject",
                        now: datetime | None = None, id_floor: int = 0) -> IngestResult:
    """Validate booking requests, admit those that keep rooms free, assign ids
    and build the reservations and audit-log rows to append.

    New ids start above every stored and supplied id and above `id_floor`
    (ids already handed out by earlier batches)."""
    typed = typed_reservation_requests(raw)
    required = [c for c in TABLES["reservations"].columns if c != "reservation_id"]
    checked = _materialise(typed.withColumn("_reason", problems(typed, required)))
    pk = _repeated_keys(checked.where(F.col("_reason").isNull()), "reservation_id", db["reservations"])
    flagged = _with_missing(checked, RESERVATION_REFS, db).join(pk, "seq", "left")
    reason = _first_reason(F.col("_reason"), F.col("_dup"), _missing_reasons(RESERVATION_REFS))
    verdict = flagged.select("seq", *TABLES["reservations"].columns, reason.alias("_reason"))

    survivors = verdict.where(F.col("_reason").isNull())
    clashes = _materialise(availability.stored_clashes(
        survivors, db["reservations"].select("reservation_id", *availability.STAY)))
    supplied = checked.where(F.col("reservation_id").isNotNull()).select("seq", "reservation_id")
    admitted = _materialise(availability.admitted(survivors, clashes).join(supplied, "seq", "left"))
    floor = max(id_floor, largest_id((db["reservations"], "reservation_id"),
                                     (checked, "reservation_id")))
    accepted_ids = assign_ids(admitted, "reservation_id", floor).withColumnRenamed("reservation_id", "_new_id")
    taken = F.when(F.col("_new_id").isNull(), F.lit(ROOM_TAKEN))
    decided = _materialise(verdict.join(accepted_ids, "seq", "left")
                           .withColumn("reason", F.coalesce(F.col("_reason"), taken))
                           .withColumn("reservation_id", F.coalesce(F.col("_new_id"), F.col("reservation_id")))
                           .drop("_new_id", "_reason"))

    decisions = decided.select("seq", "reservation_id", F.col("reason").isNull().alias("accepted"), "reason")
    _strict(decisions, on_error)
    rows = decided.where(F.col("reason").isNull()).select(*TABLES["reservations"].columns)
    first_log = largest_id((db["audit_log"], "log_id")) + 1
    log = log_rows(rows, first_log, run_time(now))
    return IngestResult(decisions, rows, _quarantine(raw, decisions), log, decided, clashes)


def ingest_payments(raw: DataFrame, db: Mapping[str, DataFrame],
                    on_error: str = "reject", id_floor: int = 0) -> IngestResult:
    """Validate payment requests, price and date them from their reservation,
    assign ids and build the payment rows to append."""
    typed = _materialise(typed_payment_requests(raw))
    joined = with_reservation(typed, db)
    date, _, date_reason = reconcile_columns(F.col("payment_date"), F.col("_bad_payment_date"))
    filled = joined.withColumn("payment_date", date).withColumn("amount", F.col("_charge")) \
        .withColumn("_date_reason", date_reason)
    bad_type = F.when(F.col("_bad_paymenttype_id"), F.lit("invalid value: paymenttype_id"))
    required = [c for c in TABLES["payments"].columns if c != "payment_id"]
    nulls = problems(filled.drop("_bad_payment_date", "_bad_paymenttype_id"), required)
    filled = _materialise(filled.select("seq", *TABLES["payments"].columns, "_date_reason", bad_type.alias("_bad_type"),
                                        nulls.alias("_nulls")))
    flagged = _with_missing(filled, PAYMENT_REFS, db)
    reason = _first_reason(F.col("_date_reason"), F.col("_bad_type"), _missing_reasons(PAYMENT_REFS), F.col("_nulls"))
    verdict = flagged.select("seq", *TABLES["payments"].columns, reason.alias("_reason"))

    survivors = verdict.where(F.col("_reason").isNull())
    pk = _repeated_keys(survivors, "payment_id", db["payments"])
    decided = verdict.join(pk, "seq", "left") \
        .withColumn("_reason", F.coalesce(F.col("_reason"), F.col("_dup"))).drop("_dup")
    floor = max(id_floor, largest_id((db["payments"], "payment_id"), (typed, "payment_id")))
    new_ids = assign_ids(decided.where(F.col("_reason").isNull()).select("seq", "payment_id"),
                         "payment_id", floor).withColumnRenamed("payment_id", "_new_id")
    decided = decided.join(new_ids, "seq", "left").withColumn(
        "payment_id", F.coalesce(F.col("_new_id"), F.col("payment_id"))).drop("_new_id")
    decided = _materialise(decided)

    ok = F.col("_reason").isNull()
    decisions = decided.select(
        "seq", "payment_id",
        F.when(ok, F.col("payment_date")).alias("payment_date"),
        F.when(ok, F.col("amount")).alias("amount"),
        ok.alias("accepted"), F.col("_reason").alias("reason"))
    _strict(decisions, on_error)
    rows = decided.where(ok).select(*TABLES["payments"].columns)
    return IngestResult(decisions, rows, _quarantine(raw, decisions))


def ingest_guests(raw: DataFrame, db: Mapping[str, DataFrame],
                  on_error: str = "reject", id_floor: int = 0) -> IngestResult:
    """Validate guest sign-ups, assign customer ids and build the rows to append."""
    typed = typed_guest_signups(raw)
    required = [c for c in TABLES["customers"].columns if c != "customer_id"]
    checked = _materialise(typed.withColumn("_reason", problems(typed, required)))
    pk = _repeated_keys(checked.where(F.col("_reason").isNull()), "customer_id", db["customers"])
    decided = checked.join(pk, "seq", "left") \
        .withColumn("_reason", F.coalesce(F.col("_reason"), F.col("_dup"))).drop("_dup")
    floor = max(id_floor, largest_id((db["customers"], "customer_id"), (checked, "customer_id")))
    new_ids = assign_ids(decided.where(F.col("_reason").isNull()).select("seq", "customer_id"),
                         "customer_id", floor).withColumnRenamed("customer_id", "_new_id")
    decided = decided.join(new_ids, "seq", "left").withColumn(
        "customer_id", F.coalesce(F.col("_new_id"), F.col("customer_id"))).drop("_new_id")
    decided = _materialise(decided.select("seq", *TABLES["customers"].columns, "_reason"))

    ok = F.col("_reason").isNull()
    decisions = decided.select("seq", "customer_id", ok.alias("accepted"),
                               F.col("_reason").alias("reason"))
    _strict(decisions, on_error)
    rows = decided.where(ok).select(*TABLES["customers"].columns)
    return IngestResult(decisions, rows, _quarantine(raw, decisions))


def write_ingest(result: IngestResult, target: str, table: str, batch: str) -> None:
    """Append the accepted rows (and log rows) to the target database folder
    and the rejected requests to `quarantine/<batch>`."""
    append_rows(result.rows, target, table)
    if result.log is not None:
        append_rows(result.log, target, "audit_log")
    result.quarantine.write.mode("append").parquet(os.path.join(target, "quarantine", batch))
    result.decisions.write.mode("append").parquet(os.path.join(target, "decisions", batch))
