"""Hotel-model writes: change validation, stay creation with availability,
creates/updates/deletes with before and after images, the audit trail and
payments.

Requests are handled *as if one at a time in request_seq order*. Updates and
deletes only depend on earlier requests for the same stay, so windows over the
stay's own requests decide them. Creates also depend on which stays occupy the
room; creates that overlap untouched occupying stays are rejected by a
time-bucketed join, and the rest are replayed per island of requests and stays
that overlap in one room.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hearthbook.functions.statuses import HTL_OCCUPYING
from hearthbook.functions.timecols import ts_lit
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.operators.integrity import union_all
from hearthbook.operators.intervals import near_rows, overlap_join, self_overlap_pairs
from hearthbook.operators.islands import fold_islands, islands, node
from hearthbook.operators.ranking import global_rank
from hearthbook.session import ensure_checkpoint_dir
from hearthbook.sources.schemas import HTL_PAYMENT_METHODS

DEFAULT_AS_OF = "2025-09-01 12:00:00"

MSG_DATES = "End date must be after start date."
MSG_CAPACITY = "Guest count exceeds room capacity."
MSG_NOT_FOUND = "Member or Room not found."
MSG_NOT_ACTIVE = "Member is not ACTIVE."
MSG_UNAVAILABLE = "Room is not available for the requested period."
MSG_NEGATIVE = "Amount cannot be negative."
MSG_NO_BOOKING = "Booking does not exist."
MSG_CANCELLED = "Cannot add payment to a CANCELLED booking."

BOOKING_COLUMNS = ["booking_id", "member_id", "room_id", "start_date", "end_date", "num_guests", "status",
                   "cancel_reason", "created_at"]
ROW_TYPE = ("struct<booking_id:bigint,member_id:bigint,room_id:bigint,start_date:timestamp_ntz,"
            "end_date:timestamp_ntz,num_guests:int,status:string,cancel_reason:string,created_at:timestamp_ntz>")


def _first_failure(rules: list[tuple[Column, int | None, str]]) -> tuple[Column, Column]:
    code = F.lit(None).cast("int")
    msg = F.lit(None).cast("string")
    for test, c, m in reversed(rules):
        failed = F.coalesce(test, F.lit(False))
        code = F.when(failed, F.lit(c).cast("int")).otherwise(code)
        msg = F.when(failed, F.lit(m)).otherwise(msg)
    return code, msg


def _guests() -> Column:
    return F.coalesce(F.col("num_guests"), F.lit(1))


def distinct_requests(requests: DataFrame) -> DataFrame:
    return distinct_by_key(requests, "request_seq")


def id_floor(*frames_and_columns: tuple[DataFrame, str]) -> int:
    """One above the largest id in use across the given id columns."""
    parts = [df.select(F.max(c).alias("m")) for df, c in frames_and_columns]
    top = union_all(parts).agg(F.max("m")).first()[0]
    return int(top or 0) + 1


# ---------------------------------------------------------------- validation

def _change_rules(rooms: DataFrame, reqs: DataFrame) -> DataFrame:
    """Requests with ``_code``/``_msg`` of the insert-and-update rules: dates, then
    room existence, then capacity."""
    known = rooms.select("room_id", "capacity", F.lit(True).alias("_room"))
    code, msg = _first_failure([
        (F.col("end_date") <= F.col("start_date"), -20010, MSG_DATES),
        (F.col("_room").isNull(), None, "room_not_found"),
        (_guests() > F.col("capacity"), -20011, MSG_CAPACITY),
    ])
    return reqs.join(known, "room_id", "left").withColumn("_code", code).withColumn("_msg", msg)


def validate_booking_changes(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Date and capacity rules of each distinct CREATE or UPDATE request."""
    reqs = distinct_requests(requests).filter(F.col("action").isin("CREATE", "UPDATE"))
    checked = _change_rules(rooms, reqs)
    return checked.select("request_seq", "action", F.col("_msg").isNull().alias("accepted"),
                          F.col("_code").alias("error_code"), F.col("_msg").alias("error_message"))


# ---------------------------------------------------------------- updates and deletes

def updates_and_deletes(reqs: DataFrame, rooms: DataFrame, state: DataFrame) -> DataFrame:
    """Outcome, before and after image of every UPDATE and DELETE request.

    A stored stay exists until its first DELETE; an UPDATE applies when the stay
    exists and the rules pass. The before image is the after image of the latest
    applied UPDATE of the stay, else the stored row.
    """
    ud = _change_rules(rooms, reqs.filter(F.col("action").isin("UPDATE", "DELETE")))
    stored = state.select("booking_id", F.struct(*BOOKING_COLUMNS).cast(ROW_TYPE).alias("_stored"))
    first_delete = (ud.filter(F.col("action") == "DELETE").groupBy("booking_id")
                    .agg(F.min("request_seq").alias("_first_delete")))
    ud = ud.join(stored, "booking_id", "left").join(first_delete, "booking_id", "left")
    exists = F.col("_stored").isNotNull() & (F.col("_first_delete").isNull()
                                             | (F.col("request_seq") <= F.col("_first_delete")))
    is_update = F.col("action") == "UPDATE"
    applied = F.when(is_update, exists & F.col("_msg").isNull()).otherwise(exists)
    ud = ud.withColumn("applied", applied)
    after = F.struct(F.col("booking_id"), F.col("member_id"), F.col("room_id"), F.col("start_date"),
                     F.col("end_date"), _guests().cast("int").alias("num_guests"), F.col("status"),
                     F.col("cancel_reason"), F.col("_stored.created_at").alias("created_at")).cast(ROW_TYPE)
    ud = ud.withColumn("after", F.when(F.col("applied") & is_update, after))
    w = Window.partitionBy("booking_id").orderBy("request_seq").rowsBetween(Window.unboundedPreceding, -1)
    ud = ud.withColumn("before", F.when(F.col("applied"), F.coalesce(F.last("after", True).over(w), F.col("_stored"))))
    not_found = ~exists
    unchecked = not_found | ~is_update
    return ud.select(
        "request_seq", "booking_id", "action", "applied",
        F.when(unchecked, F.lit(None)).otherwise(F.col("_code")).cast("int").alias("error_code"),
        F.when(not_found, F.lit("not_found")).when(~is_update, F.lit(None))
        .otherwise(F.col("_msg")).alias("error_message"),
        "before", "after")


def _created_rows(creates: DataFrame, as_of) -> Column:
    return F.struct(F.col("booking_id"), F.col("member_id"), F.col("room_id"), F.col("start_date"),
                    F.col("end_date"), _guests().cast("int").alias("num_guests"),
                    F.coalesce(F.col("status"), F.lit("CONFIRMED")).alias("status"), F.col("cancel_reason"),
                    ts_lit(as_of).alias("created_at")).cast(ROW_TYPE)


def apply_booking_changes(requests: DataFrame, rooms: DataFrame, bookings: DataFrame, payments: DataFrame,
                          as_of: str | dt.datetime = DEFAULT_AS_OF,
                          start_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply creates, updates and deletes in order with the insert-and-update rules
    (no availability or member checks). Returns ``(changes, new_bookings)``; each
    change has its before and after image. New stays get ids from ``start_id``
    (default: above every stay and payment id in use)."""
    ensure_checkpoint_dir(requests.sparkSession)
    reqs = distinct_requests(requests)
    state = distinct_by_key(bookings, "booking_id")
    ud = updates_and_deletes(reqs, rooms, state)
    creates = _change_rules(rooms, reqs.filter(F.col("action") == "CREATE"))
    ok = creates.filter(F.col("_msg").isNull()).select("request_seq")
    start = start_id if start_id is not None else id_floor((bookings, "booking_id"), (payments, "payment_id"))
    new_ids = global_rank(ok, [F.col("request_seq").asc()], "_new_id", start=start)
    creates = (creates.join(new_ids, "request_seq", "left")
               .withColumn("booking_id", F.col("_new_id")))
    created = creates.select(
        "request_seq", "booking_id", "action", F.col("_msg").isNull().alias("applied"),
        F.col("_code").alias("error_code"), F.col("_msg").alias("error_message"),
        F.lit(None).cast(ROW_TYPE).alias("before"),
        F.when(F.col("_msg").isNull(), _created_rows(creates, as_of)).alias("after"))
    changes = ud.unionByName(created).checkpoint()
    return changes, apply_changes(state, changes)


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The stays after applying a change set: per stay, the last applied change's
    after image (a delete removes it); untouched stays are kept. One join decides all
    stays, so the table is read once and every task gets a like share of it."""
    last = (changes.filter("applied").select("request_seq", F.coalesce("after.booking_id", "before.booking_id")
                                            .alias("booking_id"), "after")
            .groupBy("booking_id").agg(F.max_by(F.struct(F.col("after").alias("row")), "request_seq").alias("_last")))
    touched = F.col("_last").isNotNull()
    merged = state.join(last, "booking_id", "full_outer").filter(~touched | F.col("_last.row").isNotNull())
    return merged.select("booking_id", *[F.when(touched, F.col(f"_last.row.{c}")).otherwise(F.col(c)).alias(c)
                                         for c in BOOKING_COLUMNS[1:]])


def audit_rows(changes: DataFrame, start_id: int, as_of: str | dt.datetime = DEFAULT_AS_OF,
               actor: str = "BATCH") -> DataFrame:
    """One audit row per applied change, ids from ``start_id`` in request order."""
    applied = changes.filter("applied")
    kind = F.when(F.col("action") == "CREATE", "INSERT").otherwise(F.col("action"))
    rows = applied.select(
        "request_seq",
        F.when(F.col("action") == "CREATE", F.col("after.booking_id")).otherwise(F.col("before.booking_id"))
        .alias("booking_id"),
        kind.alias("action"), ts_lit(as_of).alias("action_ts"), F.lit(actor).alias("action_user"),
        F.col("before.status").alias("old_status"), F.col("after.status").alias("new_status"),
        F.col("before.start_date").alias("old_start_date"), F.col("before.end_date").alias("old_end_date"),
        F.col("after.start_date").alias("new_start_date"), F.col("after.end_date").alias("new_end_date"))
    ranked = global_rank(rows, [F.col("request_seq").asc()], "audit_id", start=start_id)
    return ranked.select("request_seq", "audit_id", "booking_id", "action", "action_ts", "action_user", "old_status",
                         "new_status", "old_start_date", "old_end_date", "new_start_date", "new_end_date")


# ---------------------------------------------------------------- creates with availability

CREATE_FOLD_SCHEMA = T.StructType([T.StructField("request_seq", T.LongType()),
                                   T.StructField("accepted", T.BooleanType())])


def _fold_creates(rows: list[dict]) -> list[tuple]:
    """Replay one island of room creates in order. Stays changed by updates or
    deletes arrive as versions valid from a request seq on."""
    versions: dict = {}
    for v in sorted((r for r in rows if r["_kind"] == "version"), key=lambda r: r["request_seq"]):
        versions.setdefault(int(v["_bid"]), []).append(
            (v["request_seq"], v["room_id"], v["start_date"], v["end_date"], v["_occupying"]))
    accepted = []
    out = []
    for r in sorted((r for r in rows if r["_kind"] == "request"), key=lambda r: r["request_seq"]):
        seq, room, start, end = r["request_seq"], r["room_id"], r["start_date"], r["end_date"]
        clash = any(rm == room and s < end and e > start for rm, s, e in accepted)
        if not clash:
            for history in versions.values():
                current = None
                for v in history:
                    if v[0] < seq:
                        current = v
                if current and current[4] and current[1] == room and current[2] < end and current[3] > start:
                    clash = True
                    break
        if not clash:
            accepted.append((room, start, end))
        out.append((seq, not clash))
    return out


def _create_rules(reqs: DataFrame, members: DataFrame, rooms: DataFrame) -> DataFrame:
    people = members.select("member_id", F.col("status").alias("_mstatus"), F.lit(True).alias("_member"))
    known = rooms.select("room_id", "capacity", F.lit(True).alias("_room"))
    code, msg = _first_failure([
        (F.col("_member").isNull(), -20005, MSG_NOT_FOUND),
        (F.col("_mstatus").isNotNull() & (F.col("_mstatus") != "ACTIVE"), -20001, MSG_NOT_ACTIVE),
        (F.col("_room").isNull(), -20005, MSG_NOT_FOUND),
        (_guests() > F.col("capacity"), -20002, MSG_CAPACITY),
        (F.col("end_date") <= F.col("start_date"), -20003, MSG_DATES),
    ])
    return (reqs.join(people, "member_id", "left").join(known, "room_id", "left")
            .withColumn("_code", code).withColumn("_msg", msg))


def create_bookings(requests: DataFrame, members: DataFrame, rooms: DataFrame, bookings: DataFrame,
                    payments: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF,
                    changes: DataFrame | None = None,
                    bucket_seconds: int = 7 * 86400, start_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Create stays from CREATE requests in order: member, member status, room,
    capacity and date rules, then no overlap with occupying stays of the room,
    including stays accepted earlier in the batch. Returns ``(outcomes, created)``
    where ``created`` holds the change rows (after images) of accepted creates.

    ``changes`` (applied updates and deletes of the same batch, with before and
    after images) makes the stays they touch change over request order. New ids are
    above every id in use and not below ``start_id``.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    reqs = distinct_requests(requests).filter(F.col("action") == "CREATE")
    checked = _create_rules(reqs, members, rooms).checkpoint()
    cands = checked.filter(F.col("_msg").isNull()).select("request_seq", "room_id", "start_date", "end_date")
    occupying = F.col("status").isin(*HTL_OCCUPYING)
    if changes is not None:
        applied = changes.filter("applied").filter(F.col("action") != "CREATE")
        touched = applied.select(F.col("before.booking_id").alias("booking_id")).distinct()
        stored_v = (distinct_by_key(bookings.join(touched, "booking_id", "left_semi"), "booking_id")
                    .select(F.col("booking_id").alias("_bid"), F.lit(0).cast("long").alias("request_seq"),
                            "room_id", "start_date", "end_date", occupying.alias("_occupying")))
        change_v = applied.select(
            F.col("before.booking_id").alias("_bid"), "request_seq",
            F.coalesce("after.room_id", "before.room_id").alias("room_id"),
            F.coalesce("after.start_date", "before.start_date").alias("start_date"),
            F.coalesce("after.end_date", "before.end_date").alias("end_date"),
            F.coalesce(F.col("after.status").isin(*HTL_OCCUPYING), F.lit(False)).alias("_occupying"))
        versions = stored_v.unionByName(change_v).checkpoint()
    else:
        touched = bookings.limit(0).select("booking_id")
        versions = None
    near = near_rows(bookings.filter(occupying), "room_id", "start_date", "end_date", cands, "start_date", "end_date", bucket_seconds)
    static = (distinct_by_key(near, "booking_id", ["room_id", "start_date", "end_date"])
              .join(touched, "booking_id", "left_anti")
              .select("room_id", F.col("start_date").alias("_s"), F.col("end_date").alias("_e")).checkpoint())
    blocked = (overlap_join(cands, static, "room_id", "start_date", "end_date", "_s", "_e", bucket_seconds)
               .select("request_seq").distinct())
    live = cands.join(blocked, "request_seq", "left_anti").checkpoint()
    r_node = node("request", F.col("request_seq"))
    pairs = self_overlap_pairs(live, "room_id", "request_seq", "start_date", "end_date", bucket_seconds)
    edge_parts = [pairs.select(node("request", F.col("request_seq_a")).alias("a"),
                               node("request", F.col("request_seq_b")).alias("b"))]
    node_parts = [live.select(r_node.alias("node"))]
    fold_parts = [live.select(F.lit("request").alias("_kind"), F.lit(0).cast("long").alias("_bid"), "request_seq",
                              "room_id", "start_date", "end_date", F.lit(False).alias("_occupying"),
                              r_node.alias("node"))]
    if versions is not None:
        v_node = node("entity", F.col("_bid"))
        hits = overlap_join(live, versions.select("room_id", "_bid", F.col("start_date").alias("_s"),
                                                  F.col("end_date").alias("_e")),
                            "room_id", "start_date", "end_date", "_s", "_e", bucket_seconds)
        edge_parts.append(hits.select(r_node.alias("a"), v_node.alias("b")))
        node_parts.append(versions.select(v_node.alias("node")))
        fold_parts.append(versions.select(F.lit("version").alias("_kind"), "_bid", "request_seq", "room_id",
                                          "start_date", "end_date", "_occupying", v_node.alias("node")))
    isl = islands(union_all(node_parts), union_all(edge_parts))
    folded = fold_islands(union_all(fold_parts).join(isl, "node"), _fold_creates, CREATE_FOLD_SCHEMA)
    decided = (checked.join(folded.withColumnRenamed("accepted", "_ok"), "request_seq", "left")
               .withColumn("accepted", F.col("_msg").isNull() & F.coalesce("_ok", F.lit(False))))
    unavailable = F.col("_msg").isNull() & ~F.col("accepted")
    decided = (decided
               .withColumn("error_code", F.when(unavailable, F.lit(-20004)).otherwise(F.col("_code")).cast("int"))
               .withColumn("error_message", F.when(unavailable, F.lit(MSG_UNAVAILABLE)).otherwise(F.col("_msg")))
               ).checkpoint()
    start = max(start_id, id_floor((bookings, "booking_id"), (payments, "payment_id")))
    new_ids = global_rank(decided.filter("accepted").select("request_seq"), [F.col("request_seq").asc()],
                          "booking_id", start=start)
    decided = decided.drop("booking_id").join(new_ids, "request_seq", "left").checkpoint()
    outcomes = decided.select("request_seq", "booking_id", "accepted", "error_code", "error_message")
    created = decided.filter("accepted").select(
        "request_seq", "booking_id", F.lit("CREATE").alias("action"), F.lit(True).alias("applied"),
        F.lit(None).cast("int").alias("error_code"), F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast(ROW_TYPE).alias("before"),
        _created_rows(decided.filter("accepted").withColumn("status", F.lit("CONFIRMED")), as_of).alias("after"))
    return outcomes, created


# ---------------------------------------------------------------- payments

def add_payments(bookings: DataFrame, payments: DataFrame, requests: DataFrame,
                 as_of: str | dt.datetime = DEFAULT_AS_OF, start_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Record payment requests: amount not negative, stay exists and is not
    cancelled, amount present, method in the allowed set. Returns ``(outcomes,
    new_payments)``; accepted payments get ids above every id in use in request
    order, CARD when no method is given and ``paid_date = as_of``. Copies of a stored payment
    are kept once."""
    ensure_checkpoint_dir(requests.sparkSession)
    reqs = distinct_requests(requests)
    stays = distinct_by_key(bookings, "booking_id", ["status"]).select(
        "booking_id", F.col("status").alias("_status"), F.lit(True).alias("_found"))
    checked = reqs.join(stays, "booking_id", "left")
    code, msg = _first_failure([
        (F.col("amount") < 0, -20006, MSG_NEGATIVE),
        (F.col("_found").isNull(), -20008, MSG_NO_BOOKING),
        (F.col("_status") == "CANCELLED", -20007, MSG_CANCELLED),
        (F.col("amount").isNull(), None, "amount_not_null"),
        (F.col("method").isNotNull() & ~F.col("method").isin(*HTL_PAYMENT_METHODS), None, "payments_method_ck"),
    ])
    checked = checked.withColumn("error_code", code).withColumn("error_message", msg) \
        .withColumn("accepted", F.col("error_message").isNull())
    if start_id is None:
        start_id = id_floor((bookings, "booking_id"), (payments, "payment_id"))
    ids = global_rank(checked.filter("accepted").select("request_seq"), [F.col("request_seq").asc()],
                      "payment_id", start=start_id)
    decided = checked.join(ids, "request_seq", "left").withColumn(
        "method", F.when(F.col("accepted"), F.coalesce("method", F.lit("CARD")))).checkpoint()
    outcomes = decided.select("request_seq", "payment_id", "accepted", "error_code", "error_message", "method")
    new_rows = decided.filter("accepted").select("payment_id", "booking_id", "amount", ts_lit(as_of).alias("paid_date"),
                                                 "method", F.lit(None).cast("string").alias("note"))
    return outcomes, payments.select(*new_rows.columns).dropDuplicates(["payment_id"]).unionByName(new_rows)
