"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staybook.sources.catalog import AMOUNT

# Text layouts accepted for incoming dates.
DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"

# Collation for names compared ignoring case, accents and trailing spaces.
FOLDED = "UNICODE_CI_AI_RTRIM"

# Reason texts of the two business rules.
ROOM_TAKEN = "Room not available for the specified date range"
DATE_MISMATCH = "Reservation date must match payment date"

# Audit-log wording for a stored reservation.
LOG_MSG = "Room Reserved"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_datetime(text: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text to a timestamp without zone; NULL when the
    text is not exactly that layout or not a real calendar time.

    One pattern test fixes the layout, so the fields are read by position."""
    t = _c(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    return F.when(
        t.rlike(DATETIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                 part(18, 2)),
    ).cast(T.TimestampNTZType())


def ntz_literal(value) -> Column:
    """A no-zone timestamp literal from a `datetime` or ISO text, built from
    its text so neither the Python nor the session time zone shifts it."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text).cast(T.TimestampNTZType())


def parse_date(text: Column | str) -> Column:
    """`yyyy-MM-dd` text to a date; NULL unless exactly that layout and a real
    calendar date."""
    t = _c(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def bad_datetime(text: Column | str) -> Column:
    """True when a present date text does not parse."""
    return _c(text).isNotNull() & parse_datetime(text).isNull()


def bad_date(text: Column | str) -> Column:
    return _c(text).isNotNull() & parse_date(text).isNull()


def tinyint_or_null(value: Column | str) -> Column:
    """An integer as TINYINT when it lies in -128..127, else NULL."""
    v = _c(value)
    return F.when(v.between(-128, 127), v.cast(T.ByteType()))


def out_of_tinyint(value: Column | str) -> Column:
    v = _c(value)
    return v.isNotNull() & ~v.between(-128, 127)


def too_long(text: Column | str, limit: int) -> Column:
    """True when a present text has more than `limit` code points."""
    t = _c(text)
    return t.isNotNull() & (F.char_length(t) > limit)


def stays_conflict(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Whether a new stay [a, b) collides with an earlier stay [c, d).

    The three clauses are kept as stated because zero-length and inverted
    stays answer differently from the shorter `a < d and b > c`.
    Back-to-back stays do not collide.
    """
    return ((c <= a) & (a < d)) | ((c < b) & (b <= d)) | ((a <= c) & (b >= d))


def charge(nights: Column, room_price: Column, item_price: Column,
           service_price: Column) -> Column:
    """Nights times the sum of the nightly room, add-on and service prices,
    exact to the cent."""
    return (nights.cast("decimal(10,0)") * (room_price + item_price + service_price)).cast(AMOUNT)


def log_details(reservation_id: Column, room_id: Column) -> Column:
    """Audit-log text of a reservation; NULL if either id is NULL."""
    return F.concat(
        F.lit("Room Reserved - Reservation ID: "), reservation_id.cast("string"),
        F.lit(", Room ID: "), room_id.cast("string"),
    )


def folded(text: Column | str) -> Column:
    """A name as a group key that ignores case, accents and trailing spaces."""
    return F.collate(_c(text), FOLDED)


def mean_half_up(total: Column | str, count: Column | str, places: int = 4) -> Column:
    """`total / count` rounded half up once, from whole numbers, so no digit of
    an earlier division decides. NULL without a count."""
    t, n, unit = _c(total).cast("bigint"), _c(count).cast("bigint"), 10 ** places
    steps = F.call_function("div", F.abs(t) * (2 * unit) + n, F.nullif(n * 2, F.lit(0).cast("bigint")))
    return (F.signum(t).cast("int") * steps).cast("decimal(18,0)") * F.lit(1).cast("decimal(1,0)") / F.lit(unit)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a no-zone timestamp.

    Built from the calendar fields, so it does not depend on the session
    time zone; fractions of a second are dropped.
    """
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def duckdb_datetime(col: str) -> str:
    """DuckDB text of `parse_datetime`, for statements that state results."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def duckdb_date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


def duckdb_tinyint(col: str) -> str:
    return f"CASE WHEN {col} BETWEEN -128 AND 127 THEN CAST({col} AS TINYINT) END"


def duckdb_folded(col: str) -> str:
    """DuckDB text of `folded`: case, accents and trailing spaces removed."""
    return f"lower(strip_accents(rtrim({col}, ' ')))"
