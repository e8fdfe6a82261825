"""Service writes against one-at-a-time replays, hand-computed cases and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import sequential
from hearthbook.plans import service_writes as sw
from hearthbook.sources.tables import read_table

D = dt.datetime


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_admission_matches_sequential_replay(spark, sf001, odd, folder):
    path = sf001 if folder == "sf0.01" else odd
    reqs, members, bookings = (read_table(spark, path, t) for t in
                               ("svc_booking_requests", "svc_members", "svc_bookings"))
    outcomes, new_bookings = sw.admit_booking_requests(reqs, members, bookings)
    got = {r.request_seq: (r.action, r.accepted, r.error_code) for r in outcomes.collect()}
    assert got == sequential.admit(_rows(reqs), _rows(members), _rows(bookings))
    # Ids stay unique; accepted plus rejected equals distinct requests.
    assert new_bookings.count() == new_bookings.select("booking_id").distinct().count()
    assert outcomes.count() == reqs.select("request_seq").distinct().count()
    created = outcomes.filter(F.col("accepted") & (F.col("action") == "INSERT"))
    top = bookings.agg(F.max("booking_id")).first()[0]
    assert created.filter(F.col("booking_id") <= top).join(
        reqs.select("request_seq", F.col("booking_id").alias("asked")).filter(F.col("asked").isNull()),
        "request_seq").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_sequential_replay(spark, sf001, odd, folder):
    path = sf001 if folder == "sf0.01" else odd
    reqs, members = read_table(spark, path, "svc_member_requests"), read_table(spark, path, "svc_members")
    outcomes, new_members = sw.upsert_members(members, reqs)
    got = {r.request_seq: (r.action, r.accepted, r.error_code, r.old_status) for r in outcomes.collect()}
    assert got == sequential.upsert(_rows(reqs), _rows(members))
    assert new_members.count() == new_members.select("member_id").distinct().count()


def _bookings(spark, rows):
    return spark.createDataFrame(
        [(b, m, s, e, st, None, D(2025, 1, 1), None) for b, m, s, e, st in rows],
        "booking_id long, member_id long, start_time timestamp_ntz, end_time timestamp_ntz, status string, "
        "cancellation_reason string, created_at timestamp_ntz, updated_at timestamp_ntz")


def _members(spark, rows):
    return spark.createDataFrame([(m, e, f"N{m}", None, st, D(2024, 1, 1), None) for m, e, st in rows],
                                 "member_id long, email string, full_name string, phone string, status string, "
                                 "created_at timestamp_ntz, updated_at timestamp_ntz")


def _booking_requests(spark, rows):
    return spark.createDataFrame([(q, b, m, s, e, st, D(2025, 9, 1)) for q, b, m, s, e, st in rows],
                                 "request_seq long, booking_id long, member_id long, start_time timestamp_ntz, "
                                 "end_time timestamp_ntz, status string, received_at timestamp_ntz")


def test_touching_intervals_and_chain(spark):
    members = _members(spark, [(1, "a@x", "ACTIVE")])
    bookings = _bookings(spark, [(10, 1, D(2025, 9, 2, 10), D(2025, 9, 2, 11), "CONFIRMED")])
    reqs = _booking_requests(spark, [
        (1, None, 1, D(2025, 9, 2, 11), D(2025, 9, 2, 12), "CONFIRMED"),   # touches: accepted
        (2, None, 1, D(2025, 9, 3, 10), D(2025, 9, 3, 13), "CONFIRMED"),   # A
        (3, None, 1, D(2025, 9, 3, 12), D(2025, 9, 3, 15), "PENDING"),     # B overlaps A: rejected
        (4, None, 1, D(2025, 9, 3, 14), D(2025, 9, 3, 16), "CONFIRMED"),   # C overlaps only B: accepted
        (5, 10, 1, D(2025, 9, 2, 10), D(2025, 9, 2, 11, 30), "CONFIRMED"),  # own id never conflicts... but 1 does
    ])
    got = {r.request_seq: (r.accepted, r.error_code) for r in sw.admit_booking_requests(reqs, members, bookings)[0].collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, -20001), 4: (True, None), 5: (False, -20001)}


def test_update_frees_slot(spark):
    members = _members(spark, [(1, "a@x", "ACTIVE")])
    bookings = _bookings(spark, [(10, 1, D(2025, 9, 2, 10), D(2025, 9, 2, 11), "CONFIRMED")])
    reqs = _booking_requests(spark, [
        (1, None, 1, D(2025, 9, 2, 10), D(2025, 9, 2, 11), "CONFIRMED"),   # blocked by 10
        (2, 10, 1, D(2025, 9, 5, 10), D(2025, 9, 5, 11), "CONFIRMED"),     # moves 10 away
        (3, None, 1, D(2025, 9, 2, 10), D(2025, 9, 2, 11), "CONFIRMED"),   # now free
    ])
    outcomes, new = sw.admit_booking_requests(reqs, members, bookings, "2025-09-01 12:00:00")
    got = {r.request_seq: (r.action, r.accepted) for r in outcomes.collect()}
    assert got == {1: ("INSERT", False), 2: ("UPDATE", True), 3: ("INSERT", True)}
    moved = new.filter("booking_id = 10").first()
    assert moved.start_time == D(2025, 9, 5, 10) and moved.updated_at == D(2025, 9, 1, 12)


def test_email_handover_order(spark):
    members = _members(spark, [(1, "a", "ACTIVE"), (2, "c", "ACTIVE")])

    def run(rows):
        reqs = spark.createDataFrame([(q, m, e, "N", None, None, D(2025, 9, 1)) for q, m, e in rows],
                                     "request_seq long, member_id long, email string, full_name string, "
                                     "phone string, status string, received_at timestamp_ntz")
        return {r.request_seq: (r.accepted, r.error_code) for r in sw.upsert_members(members, reqs)[0].collect()}

    assert run([(1, 1, "b"), (2, 2, "a")]) == {1: (True, None), 2: (True, None)}
    assert run([(1, 2, "a"), (2, 1, "b")]) == {1: (False, -20002), 2: (True, None)}


def test_cancel_rules(spark):
    bookings = _bookings(spark, [
        (1, 1, D(2025, 9, 5), D(2025, 9, 5, 1), "CONFIRMED"),
        (2, 1, D(2025, 9, 5), D(2025, 9, 5, 1), "COMPLETED"),
        (3, 1, D(2025, 9, 1, 12), D(2025, 9, 5, 1), "PENDING"),
        (4, 1, D(2025, 9, 5), D(2025, 9, 5, 1), "CANCELLED")])
    reqs = spark.createDataFrame([(1, 1, None, D(2025, 9, 1)), (2, 1, "again", D(2025, 9, 1)),
                                  (3, 2, None, D(2025, 9, 1)), (4, 3, None, D(2025, 9, 1)),
                                  (5, 4, None, D(2025, 9, 1)), (6, 9, None, D(2025, 9, 1))],
                                 "request_seq long, booking_id long, reason string, received_at timestamp_ntz")
    outcomes, new = sw.cancel_bookings(bookings, reqs)
    got = {r.request_seq: (r.accepted, r.error_message, r.cancellation_reason) for r in outcomes.collect()}
    assert got == {1: (True, None, "Cancelled by user"), 2: (False, sw.MSG_ALREADY, None),
                   3: (False, sw.MSG_COMPLETED, None), 4: (False, sw.MSG_PAST, None),
                   5: (False, sw.MSG_ALREADY, None), 6: (False, sw.MSG_NOT_FOUND, None)}
    assert new.filter("booking_id = 1").first().status == "CANCELLED"


def test_deactivation_cascade(spark):
    members = _members(spark, [(1, "a", "ACTIVE"), (2, "b", "SUSPENDED"), (3, "c", "INACTIVE")])
    bookings = _bookings(spark, [(10, 1, D(2025, 9, 5), D(2025, 9, 5, 1), "CONFIRMED"),
                                 (11, 1, D(2025, 9, 1, 12), D(2025, 9, 5, 1), "PENDING"),
                                 (12, 2, D(2025, 9, 5), D(2025, 9, 5, 1), "PENDING"),
                                 (13, 3, D(2025, 9, 5), D(2025, 9, 5, 1), "PENDING")])
    reqs = spark.createDataFrame([(1, 1, "a", "N", None, "INACTIVE", D(2025, 9, 1)),
                                  (2, 2, "b", "N", None, "INACTIVE", D(2025, 9, 1)),
                                  (3, 3, "c", "N", None, "INACTIVE", D(2025, 9, 1))],
                                 "request_seq long, member_id long, email string, full_name string, phone string, "
                                 "status string, received_at timestamp_ntz")
    outcomes, _ = sw.upsert_members(members, reqs)
    cancelled, _ = sw.deactivation_cancellations(outcomes, bookings)
    got = {r.booking_id: (r.request_seq, r.cancellation_reason) for r in cancelled.collect()}
    assert got == {10: (1, "Auto-cancel due to member deactivation on 2025-09-01"),
                   12: (2, "Auto-cancel due to member deactivation on 2025-09-01")}


def test_member_overlap_pairs_brute_force(spark, odd):
    bookings = read_table(spark, odd, "svc_bookings")
    got = {(r.booking_a, r.booking_b): r.overlap_seconds for r in sw.overlap_pairs(bookings).collect()}
    rows = list({r["booking_id"]: r for r in _rows(bookings)}.values())
    act = [r for r in rows if r["status"] in ("PENDING", "CONFIRMED") and r["start_time"] < r["end_time"]]
    brute = {}
    for a in act:
        for b in act:
            if a["member_id"] == b["member_id"] and a["booking_id"] < b["booking_id"] \
                    and a["start_time"] < b["end_time"] and b["start_time"] < a["end_time"]:
                brute[(a["booking_id"], b["booking_id"])] = int(
                    (min(a["end_time"], b["end_time"]) - max(a["start_time"], b["start_time"])).total_seconds())
    assert got == brute
