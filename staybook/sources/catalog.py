"""The booking database's tables, declared as data.

Every stored table has a fixed schema, a one-column primary key, optional
length limits on its text columns and references to parent tables. The
integrity operators, the readers and the writers all take their rules from
here, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)


@dataclass(frozen=True)
class Table:
    """One stored table: its schema, key, generated key and text limits."""

    name: str
    schema: T.StructType
    key: str
    generated_key: bool = False
    max_chars: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


@dataclass(frozen=True)
class Reference:
    """A many-to-one reference from a child column to a parent's key."""

    child: str
    column: str
    parent: str

    @property
    def parent_key(self) -> str:
        return TABLES[self.parent].key


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            "customers",
            _schema(
                ("customer_id", T.LongType()),
                ("first_name", T.StringType()),
                ("last_name", T.StringType()),
                ("email", T.StringType()),
                ("date_of_birth", T.DateType()),
                ("origin", T.StringType()),
                ("phone_number", T.StringType()),
            ),
            key="customer_id",
            generated_key=True,
            # Declared text widths of the guest columns.
            max_chars={"first_name": 50, "last_name": 50, "email": 100,
                       "origin": 50, "phone_number": 20},
        ),
        Table(
            "services",
            _schema(("service_id", T.ByteType()), ("service_name", T.StringType()),
                    ("price", MONEY)),
            key="service_id",
            max_chars={"service_name": 255},
        ),
        Table(
            "reservations",
            _schema(
                ("reservation_id", T.LongType()),
                ("customer_id", T.LongType()),
                ("service_id", T.ByteType()),
                ("reservation_item_id", T.ByteType()),
                ("room_id", T.LongType()),
                ("reservation_date", T.TimestampNTZType()),
                ("reservation_location", T.StringType()),
                ("number_of_stay", T.IntegerType()),
                ("checkin_date", T.TimestampNTZType()),
                ("checkout_date", T.TimestampNTZType()),
            ),
            key="reservation_id",
            generated_key=True,
            max_chars={"reservation_location": 50},
        ),
        Table(
            "reservation_items",
            _schema(("reservation_item_id", T.ByteType()),
                    ("reservation_item_name", T.StringType()), ("price", MONEY)),
            key="reservation_item_id",
            max_chars={"reservation_item_name": 50},
        ),
        Table(
            "payments",
            _schema(
                ("payment_id", T.LongType()),
                ("customer_id", T.LongType()),
                ("reservation_id", T.LongType()),
                ("payment_date", T.TimestampNTZType()),
                ("paymenttype_id", T.ByteType()),
                ("amount", AMOUNT),
            ),
            key="payment_id",
            generated_key=True,
        ),
        Table(
            "payment_types",
            _schema(("paymenttype_id", T.ByteType()), ("paymenttype_name", T.StringType())),
            key="paymenttype_id",
            max_chars={"paymenttype_name": 20},
        ),
        Table(
            "rooms",
            _schema(("room_id", T.LongType()), ("room_number", T.IntegerType()),
                    ("room_type", T.StringType()), ("price_per_night", MONEY)),
            key="room_id",
            max_chars={"room_type": 50},
        ),
        Table(
            "reviews",
            _schema(("review_id", T.LongType()), ("customer_id", T.LongType()),
                    ("reservation_id", T.LongType()), ("rating", T.IntegerType()),
                    ("comments", T.StringType())),
            key="review_id",
            generated_key=True,
        ),
        Table(
            "audit_log",
            _schema(("log_id", T.LongType()), ("log_details", T.StringType()),
                    ("msg", T.StringType()), ("log_timestamp", T.TimestampNTZType())),
            key="log_id",
            generated_key=True,
            max_chars={"msg": 255},
        ),
        Table("hotels", _schema(("hotel_id", T.LongType()), ("hotel_name", T.StringType())), key="hotel_id"),
        # The hotel that each room belongs to.
        Table("hotel_rooms", _schema(("room_id", T.LongType()), ("hotel_id", T.LongType())), key="room_id"),
        # Bookings that were not taken up: before the check-in withdrawn, else no-shows.
        Table("cancellations", _schema(("reservation_id", T.LongType()), ("cancelled_at", T.TimestampNTZType())),
              key="reservation_id"),
    ]
}

# Tables that analysts read by name.
PUBLISHED = ["services", "reservation_items", "payment_types", "customers", "rooms", "reservations", "payments",
             "reviews", "audit_log"]

# The nine references between stored tables. Each one restricts deletes of
# the parent and carries key changes of the parent into the child.
REFERENCES: list[Reference] = [
    Reference("reservations", "customer_id", "customers"),
    Reference("reservations", "service_id", "services"),
    Reference("reservations", "reservation_item_id", "reservation_items"),
    Reference("reservations", "room_id", "rooms"),
    Reference("payments", "customer_id", "customers"),
    Reference("payments", "paymenttype_id", "payment_types"),
    Reference("payments", "reservation_id", "reservations"),
    Reference("reviews", "customer_id", "customers"),
    Reference("reviews", "reservation_id", "reservations"),
]

# Raw incoming batches, as clients send them: ids as wide integers, dates as
# text. `seq` is the arrival order; rows equal in `seq` are copies.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "reservation_requests": _schema(
        ("seq", T.LongType()),
        ("reservation_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("service_id", T.IntegerType()),
        ("reservation_item_id", T.IntegerType()),
        ("room_id", T.LongType()),
        ("reservation_date", T.StringType()),
        ("reservation_location", T.StringType()),
        ("number_of_stay", T.IntegerType()),
        ("checkin_date", T.StringType()),
        ("checkout_date", T.StringType()),
    ),
    "payment_requests": _schema(
        ("seq", T.LongType()),
        ("payment_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("reservation_id", T.LongType()),
        ("payment_date", T.StringType()),
        ("paymenttype_id", T.IntegerType()),
        ("amount", AMOUNT),
    ),
    "guest_signups": _schema(
        ("seq", T.LongType()),
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("date_of_birth", T.StringType()),
        ("origin", T.StringType()),
        ("phone_number", T.StringType()),
    ),
}

# Which stored table each raw batch feeds.
BATCH_TARGET = {
    "reservation_requests": "reservations",
    "payment_requests": "payments",
    "guest_signups": "customers",
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a stored table or a raw batch."""
    if name in TABLES:
        return TABLES[name].schema
    return RAW_SCHEMAS[name]


def references_to(parent: str) -> list[Reference]:
    return [r for r in REFERENCES if r.parent == parent]


def references_from(child: str) -> list[Reference]:
    return [r for r in REFERENCES if r.child == child]
