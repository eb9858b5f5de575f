"""Changes to stored reservations: partial updates replayed in order.

A change names a stored reservation and the new values of some of its columns; a
null leaves the value as it is. Each column of a reservation thus has a history:
its stored value and then every value given for it, in `seq` order. A running
window over the changes of a reservation yields the value just before each of
them, so no change is applied one by one, and the last value of each history
makes the updated row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybook.functions.columns import duckdb_datetime
from staybook.operators.integrity import flag_missing_parents
from staybook.plans.checks import RESERVATION_REFS
from staybook.plans.typed import typed_reservation_requests
from staybook.sources.catalog import TABLES
from staybook.sources.tables import materialise

COLUMNS = [c for c in TABLES["reservations"].columns if c != "reservation_id"]


@dataclass
class ChangeResult:
    """What a batch of changes does."""

    reservations: DataFrame  # the whole table after the changes
    log: DataFrame  # `seq, reservation_id, column_name, old_value, new_value`


def acceptable_changes(raw: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    """Typed changes of stored reservations, without those that hold an unusable
    value or name an unknown guest, service, add-on or room."""
    typed = typed_reservation_requests(raw).where(F.col("reservation_id").isNotNull())
    ids = typed.select("reservation_id").distinct()
    stored = db["reservations"].select("reservation_id").join(ids, "reservation_id").distinct()
    flagged = flag_missing_parents(typed.join(stored, "reservation_id", "left_semi"), RESERVATION_REFS, db)
    refused = [F.coalesce(F.col(c), F.lit(False)) for c in flagged.columns if c.startswith(("_bad_", "_missing_"))]
    return flagged.where(~F.greatest(*refused)).select("seq", "reservation_id", *COLUMNS)


def apply_reservation_changes(raw: DataFrame, db: Mapping[str, DataFrame]) -> ChangeResult:
    """Apply changes in `seq` order. Free rooms are not checked, as that rule is
    for new bookings."""
    changes = materialise(acceptable_changes(raw, db), "reservation-changes")
    touched = changes.select("reservation_id").distinct()
    before = db["reservations"].join(touched, "reservation_id", "left_semi").withColumn("seq", F.lit(None).cast("long"))
    history = before.unionByName(changes)

    in_order = Window.partitionBy("reservation_id").orderBy(F.asc_nulls_first("seq"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    steps = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.last(F.col(c), ignorenulls=True).over(earlier).cast("string").alias("old_value"),
        F.col(c).cast("string").alias("new_value")) for c in COLUMNS])
    log = history.select("seq", "reservation_id", steps.alias("steps")) \
        .select("seq", "reservation_id", F.explode("steps").alias("step")) \
        .select("seq", "reservation_id", "step.*").where(
            F.col("seq").isNotNull() & F.col("new_value").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))

    place = F.coalesce("seq", F.lit(-(2 ** 63)))
    last = history.groupBy("reservation_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in COLUMNS])
    rest = db["reservations"].join(touched, "reservation_id", "left_anti")
    return ChangeResult(rest.unionByName(last), log)


def _sql() -> str:
    dates = ("reservation_date", "checkin_date", "checkout_date")
    typed = ", ".join(f"{duckdb_datetime(c)} AS {c}" if c in dates else c for c in COLUMNS)
    good = " AND ".join(f"({c} IS NULL OR {duckdb_datetime(c)} IS NOT NULL)" for c in dates)
    known = " AND ".join(f"({c} IS NULL OR {c} IN (SELECT {TABLES[t].key} FROM {t}))" for c, t in RESERVATION_REFS)
    steps = " UNION ALL ".join(
        f"SELECT seq, reservation_id, '{c}' AS column_name, CAST(last_value({c} IGNORE NULLS) OVER w AS VARCHAR) AS "
        f"old_value, CAST({c} AS VARCHAR) AS new_value FROM h WINDOW w AS (PARTITION BY reservation_id ORDER BY seq "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)" for c in COLUMNS)
    return f"""
WITH q AS (
  SELECT seq, reservation_id, {typed} FROM (SELECT DISTINCT * FROM reservation_requests)
  WHERE reservation_id IN (SELECT reservation_id FROM reservations) AND {good} AND {known}
    AND (reservation_location IS NULL OR length(reservation_location) <= 50)),
h AS (
  SELECT * FROM q
  UNION ALL SELECT -1, reservation_id, {', '.join(COLUMNS)} FROM reservations
  WHERE reservation_id IN (SELECT reservation_id FROM q))
SELECT * FROM ({steps})
WHERE seq >= 0 AND new_value IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


APPLY_RESERVATION_CHANGES_SQL = _sql()
