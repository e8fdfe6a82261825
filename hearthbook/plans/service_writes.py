"""Service-model writes: booking validation and admission, cancellations, member
upserts with their deactivation cascade, and member history.

Requests are handled *as if one at a time in request_seq order*. Rules that read
only stored data are plain joins. Where an earlier acceptance changes a later
outcome (a freed email, an occupied slot), requests are split into independent
islands and each island is replayed in order inside one ``applyInPandas`` task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.functions.statuses import SVC_ACTIVE
from hearthbook.functions.timecols import seconds_between, to_datetime, ts_lit
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.operators.integrity import union_all
from hearthbook.operators.intervals import near_rows, overlap_join, self_overlap_pairs
from hearthbook.operators.islands import fold_islands, islands, node
from hearthbook.operators.ranking import global_rank
from hearthbook.plans.settling import BUSY_REQUESTS, is_busy, settle_requests, with_old_status
from hearthbook.session import ensure_checkpoint_dir
from hearthbook.sources.schemas import SVC_BOOKING_STATUSES, SVC_MEMBER_STATUSES

DEFAULT_AS_OF = "2025-09-01 12:00:00"
DEFAULT_CANCEL_REASON = "Cancelled by user"
DEACTIVATION_REASON = "Auto-cancel due to member deactivation on "

MSG_TIMES = "Booking start_time must be before end_time."
MSG_NO_MEMBER = "Member does not exist for the booking."
MSG_INACTIVE = "Inactive/Suspended member cannot hold active bookings."
MSG_OVERLAP = "Overlapping booking for the same member is not allowed."
MSG_EMAIL = "A member with the same email already exists."
MSG_NOT_FOUND = "Booking not found."
MSG_ALREADY = "Booking is already cancelled."
MSG_COMPLETED = "Completed bookings cannot be cancelled."
MSG_PAST = "Past/ongoing bookings cannot be cancelled."

BOOKING_COLUMNS = ["booking_id", "member_id", "start_time", "end_time", "status", "cancellation_reason",
                   "created_at", "updated_at"]
MEMBER_COLUMNS = ["member_id", "email", "full_name", "phone", "status", "created_at", "updated_at"]


def _first_failure(rules: list[tuple[F.Column, int | None, str]]):
    """``(error_code, error_message)`` columns of the first failing rule (NULL when
    every rule passes). A rule whose test is NULL passes."""
    code = F.lit(None).cast("int")
    msg = F.lit(None).cast("string")
    for test, c, m in reversed(rules):
        failed = F.coalesce(test, F.lit(False))
        code = F.when(failed, F.lit(c).cast("int")).otherwise(code)
        msg = F.when(failed, F.lit(m)).otherwise(msg)
    return code, msg


# ---------------------------------------------------------------- validation

def validate_booking_requests(requests: DataFrame, members: DataFrame,
                              as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Time, member-existence, member-status and status-domain rules of each
    distinct booking request, first failure wins; passing rows are stamped."""
    reqs = distinct_by_key(requests, "request_seq")
    people = members.select("member_id", F.col("status").alias("_member_status"), F.lit(True).alias("_known"))
    joined = reqs.join(people, "member_id", "left")
    code, msg = _first_failure([
        (F.col("start_time") >= F.col("end_time"), -20001, MSG_TIMES),
        (F.col("_known").isNull(), -20006, MSG_NO_MEMBER),
        (F.col("status").isin(*SVC_ACTIVE) & ~F.coalesce(F.col("_member_status") == "ACTIVE", F.lit(False)),
         -20001, MSG_INACTIVE),
        (~F.col("status").isin(*SVC_BOOKING_STATUSES) | F.col("status").isNull(), None, "bookings_status_ck"),
    ])
    return (joined.withColumn("error_code", code).withColumn("error_message", msg)
            .withColumn("accepted", F.col("error_message").isNull())
            .withColumn("updated_at", F.when(F.col("accepted"), ts_lit(as_of))))


# ---------------------------------------------------------------- cancellations

def cancel_bookings(bookings: DataFrame, requests: DataFrame,
                    as_of: str | dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Apply cancellation requests in order. Returns ``(outcomes, new_bookings)``.

    The stored booking decides every rule; the only thing one request changes for
    another is the status, so the earliest passing request of a booking wins and
    later ones see it already cancelled. The earliest request per booking is a
    grouped minimum, not a window, so a booking asked for many times stays cheap.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    state = distinct_by_key(bookings, "booking_id")
    reqs = distinct_by_key(requests, "request_seq", ["booking_id", "reason"])
    stored = state.select("booking_id", F.col("status").alias("_status"), F.col("start_time").alias("_start"),
                          F.lit(True).alias("_found"))
    checked = reqs.join(stored, "booking_id", "left")
    code, msg = _first_failure([
        (F.col("_found").isNull(), -20004, MSG_NOT_FOUND),
        (F.col("_status") == "CANCELLED", -20003, MSG_ALREADY),
        (F.col("_status") == "COMPLETED", -20003, MSG_COMPLETED),
        (F.col("_start") <= ts_lit(as_of), -20003, MSG_PAST),
    ])
    checked = checked.withColumn("_code", code).withColumn("_msg", msg)
    first_ok = (checked.filter(F.col("_msg").isNull()).groupBy("booking_id")
                .agg(F.min("request_seq").alias("_first")))
    decided = checked.join(first_ok, "booking_id", "left")
    later = F.col("_msg").isNull() & (F.col("request_seq") != F.col("_first"))
    outcomes = decided.select(
        "request_seq", "booking_id",
        (F.col("_msg").isNull() & ~later).alias("accepted"),
        F.when(later, F.lit(-20003)).otherwise(F.col("_code")).cast("int").alias("error_code"),
        F.when(later, F.lit(MSG_ALREADY)).otherwise(F.col("_msg")).alias("error_message"),
        F.when(F.col("_msg").isNull() & ~later, F.coalesce("reason", F.lit(DEFAULT_CANCEL_REASON)))
        .alias("cancellation_reason")).checkpoint()
    applied = outcomes.filter("accepted").select("booking_id", F.col("cancellation_reason").alias("_reason"))
    new_bookings = (state.join(applied, "booking_id", "left")
                    .withColumn("status", F.when(F.col("_reason").isNotNull(), F.lit("CANCELLED"))
                                .otherwise(F.col("status")))
                    .withColumn("cancellation_reason", F.coalesce("_reason", "cancellation_reason"))
                    .withColumn("updated_at", F.when(F.col("_reason").isNotNull(), ts_lit(as_of))
                                .otherwise(F.col("updated_at")))
                    .select(*BOOKING_COLUMNS))
    return outcomes, new_bookings


# ---------------------------------------------------------------- member upserts

UPSERT_FOLD_SCHEMA = T.StructType([
    T.StructField("request_seq", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("error_code", T.IntegerType()),
    T.StructField("error_message", T.StringType()), T.StructField("old_status", T.StringType()),
])


def _fold_upserts(rows: list[dict]) -> list[tuple]:
    """Replay one island of member upserts in request order."""
    members: dict = {}
    holders: dict = {}
    for r in rows:
        if r["_kind"] == "member":
            members[int(r["_id"])] = [r["email"], r["status"]]
            holders.setdefault(r["email"], set()).add(int(r["_id"]))
    out = []
    for r in sorted((r for r in rows if r["_kind"] == "request"), key=lambda r: r["request_seq"]):
        seq, email, status = r["request_seq"], r["email"], r["status"]
        key = int(r["_id"]) if r["_has_id"] else None
        exists = key is not None and key in members
        action = "UPDATE" if exists else "INSERT"
        others = holders.get(email, set()) - ({key} if exists else set())
        old_status = members[key][1] if exists else None
        if others:
            out.append((seq, action, False, -20002, MSG_EMAIL, old_status))
            continue
        if status not in SVC_MEMBER_STATUSES:
            out.append((seq, action, False, None, "members_status_ck", old_status))
            continue
        if exists:
            holders.get(members[key][0], set()).discard(key)
        if key is None:
            key = ("new", int(seq))
        members[key] = [email, status]
        holders.setdefault(email, set()).add(key)
        out.append((seq, action, True, None, None, old_status))
    return out


def conformed_member_requests(requests: DataFrame) -> DataFrame:
    """Distinct member requests with a missing status read as ACTIVE."""
    return distinct_by_key(requests, "request_seq").fillna("ACTIVE", ["status"])


def upsert_members(members: DataFrame, requests: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF,
                   start_id: int = 1, busy_requests: int = BUSY_REQUESTS) -> tuple[DataFrame, DataFrame]:
    """Apply create-or-update requests in order with unique emails. Returns
    ``(outcomes, new_members)``; outcomes carry old and new status for the cascade.
    New ids are above every id in use and not below ``start_id``.

    Islands link a request to its member id and to the email it asks for, and a
    stored member to its email, so a request that frees an email and one that
    takes it are replayed together. Where more than ``busy_requests`` share an email or
    a member, joins first settle those that cannot change who holds an email.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    reqs = conformed_member_requests(requests).checkpoint()
    asked_ids = reqs.select("member_id").filter(F.col("member_id").isNotNull()).distinct()
    asked_emails = reqs.select("email").distinct()
    relevant = (members.join(asked_ids, "member_id", "left_semi")
                .unionByName(members.join(asked_emails, "email", "left_semi")).distinct()
                .select("member_id", "email", "status")).checkpoint()
    settled = settle_requests(reqs, relevant, busy_requests).checkpoint() if is_busy(reqs, busy_requests) else None
    replayed = reqs if settled is None else reqs.join(settled, "request_seq", "left_anti").checkpoint()
    r_node = node("request", F.col("request_seq"))
    edges = union_all([
        replayed.filter(F.col("member_id").isNotNull()).select(r_node.alias("a"), node("entity", F.col("member_id")).alias("b")),
        replayed.select(r_node.alias("a"), node("value", F.col("email")).alias("b")),
        relevant.select(node("entity", F.col("member_id")).alias("a"), node("value", F.col("email")).alias("b")),
    ])
    nodes = union_all([
        replayed.select(r_node.alias("node")),
        relevant.select(node("entity", F.col("member_id")).alias("node")),
    ])
    isl = islands(nodes, edges)
    fold_rows = union_all([
        replayed.select(F.lit("request").alias("_kind"), "request_seq", F.col("member_id").isNotNull().alias("_has_id"),
                    F.coalesce("member_id", F.lit(0)).alias("_id"), "email", "status", r_node.alias("node")),
        relevant.select(F.lit("member").alias("_kind"), F.lit(0).cast("long").alias("request_seq"),
                        F.lit(True).alias("_has_id"), F.col("member_id").alias("_id"), "email", "status",
                        node("entity", F.col("member_id")).alias("node")),
    ]).join(isl, "node")
    folded = fold_islands(fold_rows, _fold_upserts, UPSERT_FOLD_SCHEMA)
    if settled is not None:
        code, msg = _first_failure([(F.col("held_by_other"), -20002, MSG_EMAIL), (~F.col("valid"), None, "members_status_ck")])
        known = settled.select("request_seq", msg.isNull().alias("accepted"), code.alias("error_code"), msg.alias("error_message"))
        folded = with_old_status(folded.select(*known.columns).unionByName(known), reqs, relevant)
    outcomes = (reqs.join(folded, "request_seq")
                .select("request_seq", "member_id", "email", "full_name", "phone", "action", "accepted",
                        "error_code", "error_message", "old_status", F.col("status").alias("new_status"))).checkpoint()
    new_ids = _assign_member_ids(members, outcomes, start_id)
    outcomes = (outcomes.join(new_ids, "request_seq", "left")
                .withColumn("member_id", F.coalesce("member_id", "_new_id")).drop("_new_id")).checkpoint()
    return outcomes, _apply_upserts(members, outcomes, as_of)


def _assign_member_ids(members: DataFrame, outcomes: DataFrame, start_id: int) -> DataFrame:
    """New ids for accepted creates without an id: above every id in use and not
    below ``start_id``, in request order."""
    created = outcomes.filter(F.col("accepted") & F.col("member_id").isNull()).select("request_seq")
    top = (members.select("member_id").unionByName(outcomes.select("member_id"))
           .agg(F.max("member_id")).first()[0]) or 0
    return global_rank(created, [F.col("request_seq").asc()], "_new_id", start=max(int(top) + 1, start_id))


def _apply_upserts(members: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    """The member table after all accepted requests: the last accepted request of a
    member decides its fields; ``created_at`` is kept for existing members."""
    accepted = outcomes.filter("accepted")
    last = (accepted.groupBy("member_id")
            .agg(F.max_by(F.struct("email", "full_name", "phone", "new_status"), "request_seq").alias("_r")))
    stamp = ts_lit(as_of)
    merged = members.join(last, "member_id", "full_outer")
    return merged.select(
        "member_id",
        F.coalesce("_r.email", "email").alias("email"),
        F.when(F.col("_r").isNotNull(), F.col("_r.full_name")).otherwise(F.col("full_name")).alias("full_name"),
        F.when(F.col("_r").isNotNull(), F.col("_r.phone")).otherwise(F.col("phone")).alias("phone"),
        F.coalesce("_r.new_status", "status").alias("status"),
        F.coalesce("created_at", stamp).alias("created_at"),
        F.when(F.col("_r").isNotNull(), stamp).otherwise(F.col("updated_at")).alias("updated_at"))


def deactivations(outcomes: DataFrame) -> DataFrame:
    """Accepted requests that turn a member INACTIVE from any other status (a new
    member counts as ACTIVE): ``member_id, request_seq`` of the first one."""
    return (outcomes.filter(F.col("accepted") & (F.col("new_status") == "INACTIVE")
                            & (F.coalesce("old_status", F.lit("ACTIVE")) != "INACTIVE"))
            .groupBy("member_id").agg(F.min("request_seq").alias("request_seq")))


def deactivation_cancellations(outcomes: DataFrame, bookings: DataFrame,
                               as_of: str | dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Cancel active bookings starting after ``as_of`` of deactivated members.
    Returns ``(cancellations, new_bookings)``."""
    reason = DEACTIVATION_REASON + to_datetime(as_of).strftime("%Y-%m-%d")
    state = distinct_by_key(bookings, "booking_id")
    hit = (state.filter(F.col("status").isin(*SVC_ACTIVE) & (F.col("start_time") > ts_lit(as_of)))
           .select("booking_id", "member_id")
           .join(deactivations(outcomes), "member_id"))
    cancellations = hit.select("booking_id", "member_id", "request_seq", F.lit(reason).alias("cancellation_reason"),
                               ts_lit(as_of).alias("updated_at"))
    marks = hit.select("booking_id", F.lit(True).alias("_hit"))
    new_bookings = (state.join(marks, "booking_id", "left")
                    .withColumn("status", F.when(F.col("_hit"), F.lit("CANCELLED")).otherwise(F.col("status")))
                    .withColumn("cancellation_reason",
                                F.when(F.col("_hit"), F.lit(reason)).otherwise(F.col("cancellation_reason")))
                    .withColumn("updated_at", F.when(F.col("_hit"), ts_lit(as_of)).otherwise(F.col("updated_at")))
                    .select(*BOOKING_COLUMNS))
    return cancellations, new_bookings


def member_history(members: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per member version: the stored row is version 1, each accepted
    upsert adds the next version in request order; the highest is current."""
    stored = distinct_by_key(members, "member_id").select(
        "member_id", F.lit(0).cast("long").alias("_seq"), "email", "full_name", "phone", "status")
    changes = outcomes.filter("accepted").select(
        "member_id", "request_seq", "email", "full_name", "phone", F.col("new_status").alias("status"))
    versions = stored.unionByName(changes.withColumnRenamed("request_seq", "_seq"))
    ranked = global_rank(versions, [F.col("member_id").asc(), F.col("_seq").asc()], "_pos")
    firsts = ranked.groupBy("member_id").agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    return (ranked.join(firsts, "member_id")
            .select("member_id", (F.col("_pos") - F.col("_first") + 1).cast("int").alias("version"), "email",
                    "full_name", "phone", "status", (F.col("_pos") == F.col("_last")).alias("is_current")))


# ---------------------------------------------------------------- booking admission

ADMIT_FOLD_SCHEMA = T.StructType([
    T.StructField("request_seq", T.LongType()), T.StructField("accepted", T.BooleanType()),
])


def _fold_admissions(rows: list[dict]) -> list[tuple]:
    """Replay one island of booking requests in order against its stored bookings."""
    state: dict = {}
    for r in rows:
        if r["_kind"] == "booking":
            state[int(r["_id"])] = (r["member_id"], r["start_time"], r["end_time"], r["status"])
    out = []
    for r in sorted((r for r in rows if r["_kind"] == "request"), key=lambda r: r["request_seq"]):
        seq, mid, start, end, status = r["request_seq"], r["member_id"], r["start_time"], r["end_time"], r["status"]
        key = int(r["_id"]) if r["_has_id"] else ("new", int(seq))
        if status in SVC_ACTIVE:
            clash = any(other != key and m == mid and st in SVC_ACTIVE and s < end and e > start
                        for other, (m, s, e, st) in state.items())
            if clash:
                out.append((seq, False))
                continue
        state[key] = (mid, start, end, status)
        out.append((seq, True))
    return out


def admit_booking_requests(requests: DataFrame, members: DataFrame, bookings: DataFrame,
                           as_of: str | dt.datetime = DEFAULT_AS_OF,
                           bucket_seconds: int = 86400, start_id: int = 1,
                           unnamed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply booking inserts and updates in request order: validation rules first,
    then no overlap with the member's other active bookings. Returns
    ``(outcomes, new_bookings)``; new ids are not below ``start_id``.

    ``unnamed`` holds further stored bookings, with ids below ``start_id``, that no request
    names. They block requests like all others but are not part of ``new_bookings``.

    Stored bookings that no request touches never change, so a request that
    overlaps one of them is rejected by a time-bucketed join. The remaining
    requests, with the stored bookings they update, form islands of requests that
    share a booking id or overlap in time for one member; each island is replayed
    in order. Only an accepted request blocks later ones.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    validated = validate_booking_requests(requests, members, as_of).checkpoint()
    state = distinct_by_key(bookings, "booking_id")
    cands = (validated.filter("accepted")
             .select("request_seq", "booking_id", "member_id", "start_time", "end_time", "status"))
    touched = cands.select("booking_id").filter(F.col("booking_id").isNotNull()).distinct()
    dynamic = distinct_by_key(bookings.join(touched, "booking_id", "left_semi"), "booking_id",
                              ["member_id", "start_time", "end_time", "status"])
    active = F.col("status").isin(*SVC_ACTIVE)
    stored = bookings if unnamed is None else bookings.unionByName(unnamed)
    near = near_rows(stored.filter(active), "member_id", "start_time", "end_time", cands.filter(active), "start_time", "end_time", bucket_seconds)
    static = (distinct_by_key(near, "booking_id", ["member_id", "start_time", "end_time"])
              .join(touched, "booking_id", "left_anti")
              .select("member_id", F.col("start_time").alias("_s"), F.col("end_time").alias("_e")).checkpoint())
    blocked = (overlap_join(cands.filter(active).select("request_seq", "member_id", "start_time", "end_time"),
                            static, "member_id", "start_time", "end_time", "_s", "_e", bucket_seconds)
               .select("request_seq").distinct())
    live = cands.join(blocked, "request_seq", "left_anti").checkpoint()
    dynamic = dynamic.checkpoint()

    r_node = node("request", F.col("request_seq"))
    live_active = live.filter(active).select("member_id", "request_seq", "start_time", "end_time")
    pairs = self_overlap_pairs(live_active, "member_id", "request_seq", "start_time", "end_time", bucket_seconds)
    dyn_active = dynamic.filter(active).select("member_id", F.col("booking_id").alias("_bid"),
                                               F.col("start_time").alias("_s"), F.col("end_time").alias("_e"))
    hits = overlap_join(live_active, dyn_active, "member_id", "start_time", "end_time", "_s", "_e", bucket_seconds)
    edges = union_all([
        live.filter(F.col("booking_id").isNotNull()).select(r_node.alias("a"),
                                                            node("entity", F.col("booking_id")).alias("b")),
        pairs.select(node("request", F.col("request_seq_a")).alias("a"),
                     node("request", F.col("request_seq_b")).alias("b")),
        hits.select(r_node.alias("a"), node("entity", F.col("_bid")).alias("b")),
    ])
    nodes = union_all([live.select(r_node.alias("node")),
                       dynamic.select(node("entity", F.col("booking_id")).alias("node"))])
    isl = islands(nodes, edges)
    fold_rows = union_all([
        live.select(F.lit("request").alias("_kind"), "request_seq", F.col("booking_id").isNotNull().alias("_has_id"),
                    F.coalesce("booking_id", F.lit(0)).alias("_id"), "member_id", "start_time", "end_time", "status",
                    r_node.alias("node")),
        dynamic.select(F.lit("booking").alias("_kind"), F.lit(0).cast("long").alias("request_seq"),
                       F.lit(True).alias("_has_id"), F.col("booking_id").alias("_id"), "member_id", "start_time",
                       "end_time", "status", node("entity", F.col("booking_id")).alias("node")),
    ]).join(isl, "node")
    folded = fold_islands(fold_rows, _fold_admissions, ADMIT_FOLD_SCHEMA)

    decided = (validated.select("request_seq", "booking_id", "member_id", "start_time", "end_time", "status",
                                F.col("accepted").alias("_valid"), "error_code", "error_message")
               .join(folded.withColumnRenamed("accepted", "_folded"), "request_seq", "left"))
    ok = F.col("_valid") & F.coalesce("_folded", F.lit(False))
    overlap = F.col("_valid") & ~ok
    decided = decided.select(
        "request_seq", "booking_id", "member_id", "start_time", "end_time", "status", ok.alias("accepted"),
        F.when(overlap, F.lit(-20001)).otherwise(F.col("error_code")).cast("int").alias("error_code"),
        F.when(overlap, F.lit(MSG_OVERLAP)).otherwise(F.col("error_message")).alias("error_message"))
    # An id is in the state if it is stored or an earlier accepted request inserted it.
    first_accept = (decided.filter(F.col("accepted") & F.col("booking_id").isNotNull())
                    .groupBy("booking_id").agg(F.min("request_seq").alias("_first")))
    stored_ids = (bookings.select("booking_id").join(validated.select("booking_id"), "booking_id", "left_semi").distinct()
                  .withColumn("_stored", F.lit(True)))
    decided = (decided.join(stored_ids, "booking_id", "left").join(first_accept, "booking_id", "left")
               .withColumn("action", F.when(F.coalesce("_stored", F.lit(False))
                                            | F.coalesce(F.col("_first") < F.col("request_seq"), F.lit(False)),
                                            F.lit("UPDATE")).otherwise(F.lit("INSERT")))
               .drop("_stored", "_first")).checkpoint()
    created = decided.filter(F.col("accepted") & F.col("booking_id").isNull()).select("request_seq")
    top = (state.select("booking_id").unionByName(decided.select("booking_id"))
           .agg(F.max("booking_id")).first()[0]) or 0
    new_ids = global_rank(created, [F.col("request_seq").asc()], "_new_id", start=max(int(top) + 1, start_id))
    decided = (decided.join(new_ids, "request_seq", "left")
               .withColumn("booking_id", F.coalesce("booking_id", "_new_id")).drop("_new_id")).checkpoint()
    outcomes = decided.select("request_seq", "booking_id", "action", "accepted", "error_code", "error_message")
    return outcomes, _apply_admissions(state, decided, as_of)


def _apply_admissions(state: DataFrame, decided: DataFrame, as_of) -> DataFrame:
    """Stored bookings with each booking's last accepted request applied; new ids
    are inserted with ``created_at = updated_at = as_of``."""
    last = (decided.filter("accepted").groupBy("booking_id")
            .agg(F.max_by(F.struct("member_id", "start_time", "end_time", "status"), "request_seq").alias("_r")))
    stamp = ts_lit(as_of)
    merged = state.join(last, "booking_id", "full_outer")
    changed = F.col("_r").isNotNull()
    return merged.select(
        "booking_id",
        F.when(changed, F.col("_r.member_id")).otherwise(F.col("member_id")).alias("member_id"),
        F.when(changed, F.col("_r.start_time")).otherwise(F.col("start_time")).alias("start_time"),
        F.when(changed, F.col("_r.end_time")).otherwise(F.col("end_time")).alias("end_time"),
        F.when(changed, F.col("_r.status")).otherwise(F.col("status")).alias("status"),
        "cancellation_reason",
        F.coalesce("created_at", stamp).alias("created_at"),
        F.when(changed, stamp).otherwise(F.col("updated_at")).alias("updated_at"))


def overlap_pairs(bookings: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Pairs of active bookings of one member with overlapping times, once each,
    with the shared length in seconds. Hot members are paired in full; buckets about
    as wide as a typical booking keep each task's work close to the real overlaps."""
    active = (distinct_by_key(bookings, "booking_id").filter(F.col("status").isin(*SVC_ACTIVE)
                                                             & (F.col("start_time") < F.col("end_time")))
              .select("member_id", "booking_id", "start_time", "end_time"))
    pairs = self_overlap_pairs(active, "member_id", "booking_id", "start_time", "end_time", bucket_seconds)
    shared = seconds_between(F.greatest("start_time_a", "start_time_b"), F.least("end_time_a", "end_time_b"))
    return pairs.select("member_id", F.col("booking_id_a").alias("booking_a"),
                        F.col("booking_id_b").alias("booking_b"), shared.alias("overlap_seconds"))
