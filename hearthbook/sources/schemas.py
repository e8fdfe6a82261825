"""Declared schemas of both models' tables and request feeds.

Column rules (NOT NULL, lengths, allowed values, ranges) live next to the types so
that loading, conforming and checking all read one definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns and the rules its rows must satisfy."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # column -> (low, high, low_inclusive, high_inclusive); None means unbounded
    ranges: dict[str, tuple] = field(default_factory=dict)
    # (earlier, later, rule name): rows where earlier >= later break the rule
    ordered: tuple[tuple[str, str, str], ...] = ()
    unique: tuple[str, ...] = ()
    # (column, parent table, parent column, relation name)
    references: tuple[tuple[str, str, str, str], ...] = ()
    # columns also compared trimmed and lower-cased; reported as ``<column>_normalized``
    normalized_unique: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


# Allowed values, as declared by the operational schemas.
SVC_MEMBER_STATUSES = ("ACTIVE", "INACTIVE", "SUSPENDED")
SVC_BOOKING_STATUSES = ("PENDING", "CONFIRMED", "CANCELLED", "COMPLETED")
HTL_LEVELS = ("STANDARD", "SILVER", "GOLD", "PLATINUM")
HTL_MEMBER_STATUSES = ("ACTIVE", "INACTIVE")
HTL_ROOM_TYPES = ("STANDARD", "DELUXE", "SUITE")
HTL_ROOM_STATUSES = ("AVAILABLE", "MAINTENANCE", "UNAVAILABLE")
HTL_BOOKING_STATUSES = ("CONFIRMED", "CHECKED_IN", "CHECKED_OUT", "CANCELLED")
HTL_PAYMENT_METHODS = ("CARD", "CASH", "TRANSFER", "VOUCHER")

SVC_MEMBERS = TableSpec(
    name="svc_members",
    columns=(("member_id", LONG), ("email", STR), ("full_name", STR), ("phone", STR), ("status", STR),
             ("created_at", TS), ("updated_at", TS)),
    key="member_id",
    not_null=("email", "full_name", "status", "created_at"),
    lengths={"email": 255, "full_name": 200, "phone": 50, "status": 20},
    allowed={"status": SVC_MEMBER_STATUSES},
    unique=("member_id", "email"),
    normalized_unique=("email",),
)

SVC_BOOKINGS = TableSpec(
    name="svc_bookings",
    columns=(("booking_id", LONG), ("member_id", LONG), ("start_time", TS), ("end_time", TS), ("status", STR),
             ("cancellation_reason", STR), ("created_at", TS), ("updated_at", TS)),
    key="booking_id",
    not_null=("member_id", "start_time", "end_time", "status", "created_at"),
    lengths={"status": 20, "cancellation_reason": 4000},
    allowed={"status": SVC_BOOKING_STATUSES},
    ordered=(("start_time", "end_time", "start_before_end"),),
    unique=("booking_id",),
    references=(("member_id", "svc_members", "member_id", "bookings_member_fk"),),
)

SVC_BOOKING_ITEMS = TableSpec(
    name="svc_booking_items",
    columns=(("booking_item_id", LONG), ("booking_id", LONG), ("service_name", STR), ("quantity", dec(10, 2)),
             ("unit_price", dec(12, 2)), ("discount_pct", dec(5, 2))),
    key="booking_item_id",
    not_null=("booking_item_id", "booking_id", "service_name", "quantity", "unit_price", "discount_pct"),
    lengths={"service_name": 200},
    ranges={"quantity": (0, None, False, True), "unit_price": (0, None, True, True),
            "discount_pct": (0, 100, True, True)},
    unique=("booking_item_id",),
    references=(("booking_id", "svc_bookings", "booking_id", "booking_items_booking_fk"),),
)

HTL_MEMBERS = TableSpec(
    name="htl_members",
    columns=(("member_id", LONG), ("full_name", STR), ("email", STR), ("membership_level", STR), ("status", STR),
             ("created_at", TS)),
    key="member_id",
    not_null=("full_name", "email"),
    lengths={"full_name": 100, "email": 255, "membership_level": 20, "status": 20},
    allowed={"membership_level": HTL_LEVELS, "status": HTL_MEMBER_STATUSES},
    unique=("member_id", "email"),
)

HTL_ROOMS = TableSpec(
    name="htl_rooms",
    columns=(("room_id", LONG), ("room_number", STR), ("room_type", STR), ("capacity", INT), ("base_rate", dec(10, 2)),
             ("status", STR)),
    key="room_id",
    not_null=("room_number", "room_type", "capacity", "base_rate"),
    lengths={"room_number": 10, "room_type": 20, "status": 20},
    allowed={"room_type": HTL_ROOM_TYPES, "status": HTL_ROOM_STATUSES},
    ranges={"capacity": (1, 10, True, True)},
    unique=("room_id", "room_number"),
)

HTL_BOOKINGS = TableSpec(
    name="htl_bookings",
    columns=(("booking_id", LONG), ("member_id", LONG), ("room_id", LONG), ("start_date", TS), ("end_date", TS),
             ("num_guests", INT), ("status", STR), ("cancel_reason", STR), ("created_at", TS)),
    key="booking_id",
    not_null=("member_id", "room_id", "start_date", "end_date", "num_guests"),
    lengths={"status": 20, "cancel_reason": 200},
    allowed={"status": HTL_BOOKING_STATUSES},
    ranges={"num_guests": (1, 10, True, True)},
    unique=("booking_id",),
    references=(("member_id", "htl_members", "member_id", "bookings_member_fk"),
                ("room_id", "htl_rooms", "room_id", "bookings_room_fk")),
)

HTL_PAYMENTS = TableSpec(
    name="htl_payments",
    columns=(("payment_id", LONG), ("booking_id", LONG), ("amount", dec(10, 2)), ("paid_date", TS), ("method", STR),
             ("note", STR)),
    key="payment_id",
    not_null=("booking_id", "amount"),
    lengths={"method": 20, "note": 200},
    allowed={"method": HTL_PAYMENT_METHODS},
    ranges={"amount": (0, None, True, True)},
    unique=("payment_id",),
    references=(("booking_id", "htl_bookings", "booking_id", "payments_booking_fk"),),
)

HTL_BOOKINGS_AUDIT = TableSpec(
    name="bookings_audit",
    columns=(("audit_id", LONG), ("booking_id", LONG), ("action", STR), ("action_ts", TS), ("action_user", STR),
             ("old_status", STR), ("new_status", STR), ("old_start_date", TS), ("old_end_date", TS),
             ("new_start_date", TS), ("new_end_date", TS)),
    key="audit_id",
    not_null=("booking_id", "action"),
    lengths={"action": 10, "action_user": 128, "old_status": 20, "new_status": 20},
    unique=("audit_id",),
)

SVC_MEMBER_REQUESTS = TableSpec(
    name="svc_member_requests",
    columns=(("request_seq", LONG), ("member_id", LONG), ("email", STR), ("full_name", STR), ("phone", STR),
             ("status", STR), ("received_at", TS)),
    key="request_seq",
)

SVC_BOOKING_REQUESTS = TableSpec(
    name="svc_booking_requests",
    columns=(("request_seq", LONG), ("booking_id", LONG), ("member_id", LONG), ("start_time", TS), ("end_time", TS),
             ("status", STR), ("received_at", TS)),
    key="request_seq",
)

SVC_CANCEL_REQUESTS = TableSpec(
    name="svc_cancel_requests",
    columns=(("request_seq", LONG), ("booking_id", LONG), ("reason", STR), ("received_at", TS)),
    key="request_seq",
)

HTL_BOOKING_REQUESTS = TableSpec(
    name="htl_booking_requests",
    columns=(("request_seq", LONG), ("action", STR), ("booking_id", LONG), ("member_id", LONG), ("room_id", LONG),
             ("start_date", TS), ("end_date", TS), ("num_guests", INT), ("status", STR), ("cancel_reason", STR),
             ("received_at", TS)),
    key="request_seq",
)

HTL_PAYMENT_REQUESTS = TableSpec(
    name="htl_payment_requests",
    columns=(("request_seq", LONG), ("booking_id", LONG), ("amount", dec(10, 2)), ("method", STR),
             ("received_at", TS)),
    key="request_seq",
)

SERVICE_TABLES = (SVC_MEMBERS, SVC_BOOKINGS, SVC_BOOKING_ITEMS)
HOTEL_TABLES = (HTL_MEMBERS, HTL_ROOMS, HTL_BOOKINGS, HTL_PAYMENTS)
SERVICE_REQUESTS = (SVC_MEMBER_REQUESTS, SVC_BOOKING_REQUESTS, SVC_CANCEL_REQUESTS)
HOTEL_REQUESTS = (HTL_BOOKING_REQUESTS, HTL_PAYMENT_REQUESTS)

SPECS = {spec.name: spec for spec in
         SERVICE_TABLES + HOTEL_TABLES + SERVICE_REQUESTS + HOTEL_REQUESTS + (HTL_BOOKINGS_AUDIT,)}
MODELS = {"svc": SERVICE_TABLES, "htl": HOTEL_TABLES}
