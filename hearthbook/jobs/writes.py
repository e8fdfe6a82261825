"""Write jobs of both models: each applies a request feed to the stored tables,
publishes the new tables, the outcomes and the rejected requests as one snapshot
(see :mod:`hearthbook.sources.snapshot`), and returns the outcomes as read back
from the snapshot, so the result is computed once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.jobs.quality import id_counters
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.operators.integrity import union_all
from hearthbook.operators.touched import split_touched
from hearthbook.plans import hotel_writes as hw
from hearthbook.plans import service_writes as sw
from hearthbook.plans.merging import merge_duplicate_members
from hearthbook.plans.rehousing import rehouse_double_bookings
from hearthbook.session import ensure_checkpoint_dir, output_root
from hearthbook.sources.schemas import HOTEL_REQUESTS, SERVICE_REQUESTS
from hearthbook.sources.snapshot import MANIFEST, MANIFEST_SCHEMA, committed, manifest, publish
from hearthbook.sources.tables import read_table

AS_OF = "2025-09-01 12:00:00"


def _publish(spark: SparkSession, out: str | None, name: str, tables: dict[str, DataFrame],
             next_id: int | dict[str, int] | None = None) -> str:
    return publish(spark, tables, out or output_root(spark), name, next_id)


def _rejects(outcomes: DataFrame, flag: str = "accepted") -> DataFrame:
    return outcomes.filter(~F.col(flag))


def _quarantine(requests: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split request rows into usable ones and rows missing a required field."""
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    return requests.filter(~bad), requests.filter(bad)


# ---------------------------------------------------------------- service model

def svc_validate_booking_requests(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    v = sw.validate_booking_requests(read_table(spark, path, "svc_booking_requests"),
                                     read_table(spark, path, "svc_members"), as_of)
    return v.select("request_seq", "accepted", "error_code", "error_message", "updated_at")


def svc_admit_booking_requests(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    outcomes, bookings = sw.admit_booking_requests(read_table(spark, path, "svc_booking_requests"),
                                                   read_table(spark, path, "svc_members"),
                                                   read_table(spark, path, "svc_bookings"), as_of)
    snap = _publish(spark, out, "svc_admit", {"svc_bookings": bookings, "outcomes": outcomes,
                                              "rejects": _rejects(outcomes)})
    return spark.read.parquet(f"{snap}/outcomes")


def svc_upsert_members(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    outcomes, members = sw.upsert_members(read_table(spark, path, "svc_members"),
                                          read_table(spark, path, "svc_member_requests"), as_of)
    outcomes = outcomes.select("request_seq", "member_id", "action", "accepted", "error_code", "error_message",
                               "old_status", "new_status")
    changes = outcomes.filter(F.col("accepted") & ~F.col("old_status").eqNullSafe(F.col("new_status")))
    snap = _publish(spark, out, "svc_upsert", {"svc_members": members, "outcomes": outcomes,
                                               "rejects": _rejects(outcomes), "status_changes": changes})
    return spark.read.parquet(f"{snap}/outcomes")


def svc_deactivation_cancellations(spark: SparkSession, path: str, as_of: str = AS_OF,
                                   out: str | None = None) -> DataFrame:
    outcomes, members = sw.upsert_members(read_table(spark, path, "svc_members"),
                                          read_table(spark, path, "svc_member_requests"), as_of)
    cancellations, bookings = sw.deactivation_cancellations(outcomes, read_table(spark, path, "svc_bookings"), as_of)
    snap = _publish(spark, out, "svc_deactivation", {"svc_members": members, "svc_bookings": bookings,
                                                     "cancellations": cancellations})
    return spark.read.parquet(f"{snap}/cancellations")


def svc_cancel_bookings(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    outcomes, bookings = sw.cancel_bookings(read_table(spark, path, "svc_bookings"),
                                            read_table(spark, path, "svc_cancel_requests"), as_of)
    snap = _publish(spark, out, "svc_cancel", {"svc_bookings": bookings, "outcomes": outcomes,
                                               "rejects": _rejects(outcomes)})
    return spark.read.parquet(f"{snap}/outcomes")


def svc_member_history(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    members = read_table(spark, path, "svc_members")
    outcomes, _ = sw.upsert_members(members, read_table(spark, path, "svc_member_requests"), as_of)
    return sw.member_history(members, outcomes)


def svc_member_overlap_pairs(spark: SparkSession, path: str) -> DataFrame:
    return sw.overlap_pairs(read_table(spark, path, "svc_bookings"))


def _service_cycle(spark: SparkSession, state: str, feeds: dict[str, DataFrame], as_of: str, out: str | None,
                   start_ids: dict[str, int] | None = None, repeated: bool = True) -> tuple[str, dict[str, DataFrame]]:
    """One write cycle on the tables under ``state``. Returns the published snapshot and the
    outcomes of each feed. New ids are not below ``start_ids`` (by table). ``repeated`` is false
    if no stored booking comes twice, as in the snapshots that cycles publish.

    Members and bookings that no request can touch go from the old snapshot to the new one
    without a shuffle; the three steps work on the others."""
    ensure_checkpoint_dir(spark)
    members, bookings, items = (read_table(spark, state, f"svc_{t}") for t in ("members", "bookings", "booking_items"))
    if repeated:
        bookings = distinct_by_key(bookings, "booking_id").checkpoint()
    member_reqs, member_bad = _quarantine(feeds["svc_member_requests"], ["request_seq", "email", "full_name"])
    booking_reqs, booking_bad = _quarantine(feeds["svc_booking_requests"],
                                            ["request_seq", "member_id", "start_time", "end_time", "status"])
    cancel_reqs, cancel_bad = _quarantine(feeds["svc_cancel_requests"], ["request_seq", "booking_id"])
    stored = {"svc_members": members, "svc_bookings": bookings, "svc_booking_items": items}
    free = {name: max(n, (start_ids or {}).get(name, 1)) for name, n in id_counters(stored, "svc").items()}
    asked, other_members = split_touched(members, {c: member_reqs.select(c) for c in ("member_id", "email")})
    upserts, asked = sw.upsert_members(asked.checkpoint(), member_reqs, as_of, free["svc_members"])
    upserts, asked = upserts.checkpoint(), asked.checkpoint()
    named = booking_reqs.select("booking_id").unionByName(cancel_reqs.select("booking_id"))
    touched, other_bookings = split_touched(bookings, {"booking_id": named, "member_id": sw.deactivations(upserts).select("member_id")})
    cascade, touched = sw.deactivation_cancellations(upserts, touched.checkpoint(), as_of)
    members = other_members.unionByName(asked)
    admitted, touched = sw.admit_booking_requests(booking_reqs, members, touched.checkpoint(), as_of, start_id=free["svc_bookings"],
                                                  unnamed=other_bookings)
    admitted = admitted.checkpoint()
    cancels, touched = sw.cancel_bookings(touched.checkpoint(), cancel_reqs, as_of)
    touched = touched.checkpoint()
    counters = free | {"svc_members": max(free["svc_members"], hw.id_floor((asked, "member_id"))),
                       "svc_bookings": max(free["svc_bookings"], hw.id_floor((touched, "booking_id")))}
    snap = _publish(spark, out, "svc", {
        "svc_members": members, "svc_bookings": other_bookings.unionByName(touched), "svc_booking_items": items,
        "rejects_member_requests": _rejects(upserts), "rejects_booking_requests": _rejects(admitted),
        "rejects_cancel_requests": _rejects(cancels), "deactivation_cancellations": cascade,
        "quarantine_member_requests": member_bad, "quarantine_booking_requests": booking_bad,
        "quarantine_cancel_requests": cancel_bad}, next_id=counters)
    return snap, {"members": upserts, "bookings": admitted, "cancels": cancels}


def svc_daily_write_cycle(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None,
                          state: str | None = None) -> DataFrame:
    """Member upserts and their deactivation cascade, then booking requests against
    the updated members and bookings, then cancellations; one snapshot at the end.
    ``state`` names the snapshot to start from, by default the tables under ``path``."""
    snap, _ = _service_cycle(spark, state or path, {f.name: read_table(spark, path, f.name) for f in SERVICE_REQUESTS}, as_of, out)
    counts = [(name, spark.read.parquet(f"{snap}/{name}").count()) for name in ("svc_members", "svc_bookings", "svc_booking_items")]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def _week_start() -> Column:
    """The Monday of the week in which a request was received."""
    return F.date_trunc("week", "received_at").cast("date")


def _weeks(feeds: dict[str, DataFrame]) -> list[tuple[dt.date, dict[str, DataFrame], str]]:
    """For each calendar week with requests, oldest first: its Monday, its part of each feed
    and the midnight that ends it."""
    found = union_all([f.select(_week_start().alias("week")) for f in feeds.values()]).distinct().filter("week is not null").orderBy("week").collect()
    return [(r.week, {name: f.filter(_week_start() == F.lit(r.week)) for name, f in feeds.items()}, f"{r.week + dt.timedelta(days=7)} 00:00:00")
            for r in found]


def _decided(outcomes: DataFrame, flag: str = "accepted") -> tuple[int, int]:
    """How many requests were accepted and how many rejected."""
    r = outcomes.agg(F.count_if(flag), F.count_if(~F.col(flag))).first()
    return r[0], r[1]


def svc_successive_cycles(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """One write cycle for each week of the feeds, each on the snapshot that the one before
    published, and what it did. New ids stay clear of every id that any feed names, in any week,
    so a later request that names an id never meets a row created under it by chance."""
    feeds = {f.name: read_table(spark, path, f.name) for f in SERVICE_REQUESTS}
    named = {"svc_members": [(read_table(spark, path, "svc_members"), "member_id"), *((feeds[f], "member_id") for f in ("svc_member_requests", "svc_booking_requests"))],
             "svc_bookings": [(read_table(spark, path, "svc_bookings"), "booking_id"), *((feeds[f], "booking_id") for f in ("svc_booking_requests", "svc_cancel_requests"))]}
    start_ids = {table: hw.id_floor(*columns) for table, columns in named.items()}
    state, rows = path, []
    for week, requests, as_of in _weeks(feeds):
        state, outcomes = _service_cycle(spark, state, requests, as_of, out, start_ids, repeated=state == path)
        sizes = {r.table_name: r for r in manifest(spark, state).collect()}
        rows.append((week, *_decided(outcomes["members"]), spark.read.parquet(f"{state}/deactivation_cancellations").count(),
                     *_decided(outcomes["bookings"]), *_decided(outcomes["cancels"]), sizes["svc_members"].row_count, sizes["svc_bookings"].row_count))
    return spark.createDataFrame(rows, """week_start date, members_accepted long, members_rejected long, auto_cancelled long, bookings_accepted long,
        bookings_rejected long, cancels_accepted long, cancels_rejected long, members_rows long, bookings_rows long""")


def svc_merge_duplicate_members(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Members whose emails differ only in case and outer blanks become one; both tables are
    published together."""
    outcomes, members, bookings = merge_duplicate_members(read_table(spark, path, "svc_members"), read_table(spark, path, "svc_bookings"), as_of)
    snap = _publish(spark, out, "svc_merge", {"svc_members": members, "svc_bookings": bookings, "outcomes": outcomes})
    return spark.read.parquet(f"{snap}/outcomes")


# ---------------------------------------------------------------- hotel model

def _htl(spark: SparkSession, path: str, *names: str):
    return tuple(read_table(spark, path, f"htl_{n}") for n in names)


def htl_validate_booking_changes(spark: SparkSession, path: str) -> DataFrame:
    reqs, rooms = _htl(spark, path, "booking_requests", "rooms")
    return hw.validate_booking_changes(reqs, rooms)


def htl_add_payments(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    bookings, payments, reqs = _htl(spark, path, "bookings", "payments", "payment_requests")
    outcomes, new_payments = hw.add_payments(bookings, payments, reqs, as_of)
    snap = _publish(spark, out, "htl_payments", {"htl_payments": new_payments, "outcomes": outcomes,
                                                 "rejects": _rejects(outcomes)})
    return spark.read.parquet(f"{snap}/outcomes")


def htl_apply_booking_changes(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    reqs, rooms, bookings, payments = _htl(spark, path, "booking_requests", "rooms", "bookings", "payments")
    changes, new_bookings = hw.apply_booking_changes(reqs, rooms, bookings, payments, as_of)
    snap = _publish(spark, out, "htl_changes", {"htl_bookings": new_bookings, "changes": changes,
                                                "rejects": _rejects(changes, "applied")})
    return spark.read.parquet(f"{snap}/changes")


def _trail(spark: SparkSession, state: str) -> tuple[DataFrame | None, int]:
    """The audit table of a published snapshot and its next free id; raw tables have neither."""
    marks = committed(spark, f"{state.rstrip('/')}/{MANIFEST}", MANIFEST_SCHEMA)
    if marks is None:
        return None, 1
    rows = {r.table_name: r.next_id for r in marks.collect()}
    audit = spark.read.parquet(f"{state.rstrip('/')}/bookings_audit") if "bookings_audit" in rows else None
    return audit, max([1, *(n for n in rows.values() if n)])


def htl_audit_bookings(spark: SparkSession, path: str, as_of: str = AS_OF, actor: str = "BATCH",
                       out: str | None = None, state: str | None = None) -> DataFrame:
    """The audit rows of the feed's changes. With ``state``, an earlier snapshot, they are
    appended to its audit table and their ids go on from its counter."""
    reqs, = _htl(spark, path, "booking_requests")
    rooms, bookings, payments = _htl(spark, state or path, "rooms", "bookings", "payments")
    earlier, free = _trail(spark, state or path)
    changes, new_bookings = hw.apply_booking_changes(reqs, rooms, bookings, payments, as_of)
    changes = changes.checkpoint()
    start = max(free, hw.id_floor((bookings, "booking_id"), (changes.filter("applied"), "booking_id"), (payments, "payment_id")))
    audit = hw.audit_rows(changes, start, as_of, actor).checkpoint()
    whole = audit if earlier is None else earlier.unionByName(audit)
    _publish(spark, out, "htl_audit", {"htl_bookings": new_bookings, "htl_rooms": rooms, "htl_payments": payments, "bookings_audit": whole},
             next_id=max(start, hw.id_floor((audit, "audit_id"))))
    return audit


def htl_create_bookings(spark: SparkSession, path: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    reqs, members, rooms, bookings, payments = _htl(spark, path, "booking_requests", "members", "rooms", "bookings",
                                                    "payments")
    outcomes, created = hw.create_bookings(reqs, members, rooms, bookings, payments, as_of)
    outcomes, created = outcomes.checkpoint(), created.checkpoint()
    state = bookings.dropDuplicates(["booking_id"])
    new_bookings = hw.apply_changes(state, created)
    start = hw.id_floor((bookings, "booking_id"), (created, "booking_id"), (payments, "payment_id"))
    audit = hw.audit_rows(created, start, as_of)
    snap = _publish(spark, out, "htl_create", {"htl_bookings": new_bookings, "outcomes": outcomes,
                                               "rejects": _rejects(outcomes), "bookings_audit": audit})
    return spark.read.parquet(f"{snap}/outcomes")


def _hotel_cycle(spark: SparkSession, state: str, feeds: dict[str, DataFrame], as_of: str, actor: str, out: str | None,
                 start_id: int = 1) -> tuple[str, dict[str, DataFrame]]:
    """One write cycle on the tables under ``state``, whose audit table is continued and whose
    id counter is respected. Returns the published snapshot and the outcomes of each feed. New
    ids are not below ``start_id``."""
    members, rooms, bookings, payments = _htl(spark, state, "members", "rooms", "bookings", "payments")
    earlier, free = _trail(spark, state)
    free = max(free, start_id)
    reqs, reqs_bad = _quarantine(feeds["htl_booking_requests"],
                                 ["request_seq", "action", "member_id", "room_id", "start_date", "end_date"])
    pay_reqs, pay_bad = _quarantine(feeds["htl_payment_requests"], ["request_seq", "booking_id"])
    stored = bookings.dropDuplicates(["booking_id"])
    changes = hw.updates_and_deletes(hw.distinct_requests(reqs), rooms, stored).checkpoint()
    outcomes, created = hw.create_bookings(reqs, members, rooms, bookings, payments, as_of, changes=changes, start_id=free)
    created = created.checkpoint()
    outcomes = outcomes.checkpoint()
    all_changes = changes.unionByName(created)
    new_bookings = hw.apply_changes(stored, all_changes).checkpoint()
    audit_start = max(free, hw.id_floor((bookings, "booking_id"), (created, "booking_id"), (payments, "payment_id")))
    audit = hw.audit_rows(all_changes, audit_start, as_of, actor).checkpoint()
    pay_start = max(audit_start, hw.id_floor((audit, "audit_id")))
    pay_outcomes, new_payments = hw.add_payments(new_bookings, payments, pay_reqs, as_of, start_id=pay_start)
    new_payments = new_payments.checkpoint()
    whole_audit = audit if earlier is None else earlier.unionByName(audit)
    tables = {"htl_bookings": new_bookings, "htl_payments": new_payments, "bookings_audit": whole_audit}
    shared = max(pay_start, hw.id_floor((new_payments, "payment_id")))
    decided = (outcomes.select("request_seq", "accepted", "error_code", "error_message")
               .unionByName(changes.select("request_seq", F.col("applied").alias("accepted"), "error_code", "error_message")))
    snap = _publish(spark, out, "htl", {
        **tables, "htl_members": members, "htl_rooms": rooms,
        "rejects_booking_requests": _rejects(decided).drop("accepted"), "rejects_payment_requests": _rejects(pay_outcomes),
        "quarantine_booking_requests": reqs_bad, "quarantine_payment_requests": pay_bad},
        next_id={name: shared for name in tables})
    return snap, {"changes": decided, "payments": pay_outcomes}


def htl_daily_write_cycle(spark: SparkSession, path: str, as_of: str = AS_OF, actor: str = "BATCH",
                          out: str | None = None, state: str | None = None) -> DataFrame:
    """Booking requests in order on one state (creates with availability, updates
    and deletes with their rules), their audit, then payments against the result;
    one snapshot with bookings, payments and the audit.

    ``state`` names the snapshot to start from, by default the tables under ``path``, where
    the feeds lie."""
    snap, _ = _hotel_cycle(spark, state or path, {f.name: read_table(spark, path, f.name) for f in HOTEL_REQUESTS}, as_of, actor, out)
    counts = [(name, spark.read.parquet(f"{snap}/{name}").count()) for name in ("htl_bookings", "htl_payments", "bookings_audit")]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def htl_successive_cycles(spark: SparkSession, path: str, actor: str = "BATCH", out: str | None = None) -> DataFrame:
    """One write cycle for each week of the feeds, each on the snapshot that the one before
    published, with one audit table that only grows, and what each week did. New ids stay clear
    of every stay that any feed names, in any week."""
    feeds = {f.name: read_table(spark, path, f.name) for f in HOTEL_REQUESTS}
    bookings, payments = _htl(spark, path, "bookings", "payments")
    start_id = hw.id_floor((bookings, "booking_id"), (payments, "payment_id"), *((f, "booking_id") for f in feeds.values()))
    state, rows = path, []
    for week, requests, as_of in _weeks(feeds):
        state, outcomes = _hotel_cycle(spark, state, requests, as_of, actor, out, start_id)
        sizes = {r.table_name: r.row_count for r in manifest(spark, state).collect()}
        rows.append((week, *_decided(outcomes["changes"]), *_decided(outcomes["payments"]), *(sizes[t] for t in ("htl_bookings", "htl_payments", "bookings_audit"))))
    return spark.createDataFrame(rows, """week_start date, changes_applied long, changes_rejected long, payments_accepted long, payments_rejected long,
        bookings_rows long, payments_rows long, audit_rows long""")


def htl_rehouse_double_bookings(spark: SparkSession, path: str, as_of: str = AS_OF, actor: str = "BATCH", out: str | None = None) -> DataFrame:
    """Displaced guests move to free rooms of the same hotel and type; every move is audited."""
    rooms, bookings, payments = _htl(spark, path, "rooms", "bookings", "payments")
    displaced, changes, new_bookings = rehouse_double_bookings(bookings, rooms, as_of)
    audit = hw.audit_rows(changes, hw.id_floor((bookings, "booking_id"), (payments, "payment_id")), as_of, actor).drop("request_seq")
    snap = _publish(spark, out, "htl_rehouse", {"htl_bookings": new_bookings, "bookings_audit": audit, "outcomes": displaced})
    return spark.read.parquet(f"{snap}/outcomes")
