"""Hotel writes against one-at-a-time replays, hand-computed cases and laws."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import sequential
from hearthbook.plans import hotel_writes as hw
from hearthbook.sources.tables import read_table

D = dt.datetime
TABLES = ("htl_booking_requests", "htl_members", "htl_rooms", "htl_bookings", "htl_payments")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _load(spark, path):
    return {t: read_table(spark, path, t) for t in TABLES}


def _code(row):
    return row.error_code if row.error_code is not None or row.error_message is None else row.error_message


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_changes_matches_replay(spark, sf001, odd, folder):
    t = _load(spark, sf001 if folder == "sf0.01" else odd)
    changes, new = hw.apply_booking_changes(t["htl_booking_requests"], t["htl_rooms"], t["htl_bookings"],
                                            t["htl_payments"])
    got = {r.request_seq: (r.applied, _code(r)) for r in changes.collect()}
    exp = sequential.hotel_cycle(_rows(t["htl_booking_requests"]), [], _rows(t["htl_rooms"]),
                                 _rows(t["htl_bookings"]), creates_check_availability=False)
    assert got == exp
    audit = hw.audit_rows(changes, 10 ** 9)
    assert audit.count() == changes.filter("applied").count()
    assert audit.select("audit_id").distinct().count() == audit.count()
    assert new.count() == new.select("booking_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_create_bookings_matches_replay(spark, sf001, odd, folder):
    t = _load(spark, sf001 if folder == "sf0.01" else odd)
    outcomes, created = hw.create_bookings(t["htl_booking_requests"], t["htl_members"], t["htl_rooms"],
                                           t["htl_bookings"], t["htl_payments"])
    got = {r.request_seq: (r.accepted, r.error_code) for r in outcomes.collect()}
    exp = sequential.hotel_cycle(_rows(t["htl_booking_requests"]), _rows(t["htl_members"]), _rows(t["htl_rooms"]),
                                 _rows(t["htl_bookings"]), only_creates=True)
    assert got == exp
    top = max(t["htl_bookings"].agg(F.max("booking_id")).first()[0], t["htl_payments"].agg(F.max("payment_id")).first()[0])
    ids = [r.booking_id for r in outcomes.filter("accepted").orderBy("request_seq").collect()]
    assert ids == sorted(ids) and all(i > top for i in ids) and len(set(ids)) == len(ids)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_cycle_matches_replay(spark, sf001, odd, folder):
    t = _load(spark, sf001 if folder == "sf0.01" else odd)
    changes, _ = hw.apply_booking_changes(t["htl_booking_requests"], t["htl_rooms"], t["htl_bookings"],
                                          t["htl_payments"])
    updates = changes.filter(F.col("action") != "CREATE")
    outcomes, _ = hw.create_bookings(t["htl_booking_requests"], t["htl_members"], t["htl_rooms"],
                                     t["htl_bookings"], t["htl_payments"], changes=updates)
    got = {r.request_seq: (r.accepted, r.error_code) for r in outcomes.collect()}
    got.update({r.request_seq: (r.applied, _code(r)) for r in updates.collect()})
    exp = sequential.hotel_cycle(_rows(t["htl_booking_requests"]), _rows(t["htl_members"]), _rows(t["htl_rooms"]),
                                 _rows(t["htl_bookings"]))
    assert got == exp


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_overlap_chain_and_rule_order(spark):
    members = _frame(spark, [(1, "A", "a", None, "ACTIVE", None), (2, "B", "b", None, "INACTIVE", None)],
                     "member_id long, full_name string, email string, membership_level string, status string, "
                     "created_at timestamp_ntz")
    rooms = _frame(spark, [(5, "R5", "SUITE", 2, Decimal("1.00"), "MAINTENANCE")],
                   "room_id long, room_number string, room_type string, capacity int, base_rate decimal(10,2), "
                   "status string")
    bookings = _frame(spark, [(100, 1, 5, D(2025, 1, 1), D(2025, 1, 2), 1, "CHECKED_OUT", None, None)],
                      "booking_id long, member_id long, room_id long, start_date timestamp_ntz, "
                      "end_date timestamp_ntz, num_guests int, status string, cancel_reason string, "
                      "created_at timestamp_ntz")
    payments = _frame(spark, [(300, 100, Decimal("1.00"), None, None, None)],
                      "payment_id long, booking_id long, amount decimal(10,2), paid_date timestamp_ntz, "
                      "method string, note string")
    reqs = _frame(spark, [
        (1, "CREATE", None, 1, 5, D(2025, 9, 2), D(2025, 9, 5), None, None, None, D(2025, 9, 1)),
        (2, "CREATE", None, 1, 5, D(2025, 9, 4), D(2025, 9, 7), 2, None, None, D(2025, 9, 1)),
        (3, "CREATE", None, 1, 5, D(2025, 9, 6), D(2025, 9, 9), 1, None, None, D(2025, 9, 1)),
        (4, "CREATE", None, 2, 9, D(2025, 9, 6), D(2025, 9, 9), 1, None, None, D(2025, 9, 1)),
    ], "request_seq long, action string, booking_id long, member_id long, room_id long, start_date timestamp_ntz, "
       "end_date timestamp_ntz, num_guests int, status string, cancel_reason string, received_at timestamp_ntz")
    outcomes, _ = hw.create_bookings(reqs, members, rooms, bookings, payments)
    got = {r.request_seq: (r.accepted, r.error_code, r.booking_id) for r in outcomes.collect()}
    assert got == {1: (True, None, 301), 2: (False, -20004, None), 3: (True, None, 302), 4: (False, -20001, None)}


def test_payments_rules(spark):
    bookings = _frame(spark, [(1, 1, 1, D(2025, 1, 1), D(2025, 1, 2), 1, "CANCELLED", None, None),
                              (2, 1, 1, D(2025, 1, 1), D(2025, 1, 2), 1, None, None, None)],
                      "booking_id long, member_id long, room_id long, start_date timestamp_ntz, "
                      "end_date timestamp_ntz, num_guests int, status string, cancel_reason string, "
                      "created_at timestamp_ntz")
    payments = _frame(spark, [(7, 2, Decimal("5.00"), None, None, None)],
                      "payment_id long, booking_id long, amount decimal(10,2), paid_date timestamp_ntz, "
                      "method string, note string")
    reqs = _frame(spark, [(1, 2, Decimal("-1.00"), None, D(2025, 9, 1)), (2, 2, Decimal("0.00"), None, D(2025, 9, 1)),
                          (3, 1, Decimal("5.00"), "CASH", D(2025, 9, 1)), (4, 9, Decimal("5.00"), None, D(2025, 9, 1)),
                          (5, 2, None, None, D(2025, 9, 1)), (6, 2, Decimal("5.00"), "card", D(2025, 9, 1)),
                          (7, 2, Decimal("9.00"), "CASH", D(2025, 9, 1))],
                 "request_seq long, booking_id long, amount decimal(10,2), method string, received_at timestamp_ntz")
    outcomes, new = hw.add_payments(bookings, payments, reqs)
    got = {r.request_seq: (r.accepted, r.error_code, r.error_message, r.method, r.payment_id) for r in outcomes.collect()}
    assert got == {1: (False, -20006, hw.MSG_NEGATIVE, None, None), 2: (True, None, None, "CARD", 8),
                   3: (False, -20007, hw.MSG_CANCELLED, None, None), 4: (False, -20008, hw.MSG_NO_BOOKING, None, None),
                   5: (False, None, "amount_not_null", None, None), 6: (False, None, "payments_method_ck", None, None),
                   7: (True, None, None, "CASH", 9)}
    assert new.count() == 3


def test_audit_insert_noop_update_delete(spark):
    rooms = _frame(spark, [(5, "R5", "SUITE", 2, Decimal("1.00"), None)],
                   "room_id long, room_number string, room_type string, capacity int, base_rate decimal(10,2), "
                   "status string")
    bookings = _frame(spark, [(100, 1, 5, D(2025, 9, 1), D(2025, 9, 2), 1, "CONFIRMED", None, D(2025, 1, 1))],
                      "booking_id long, member_id long, room_id long, start_date timestamp_ntz, "
                      "end_date timestamp_ntz, num_guests int, status string, cancel_reason string, "
                      "created_at timestamp_ntz")
    payments = bookings.limit(0).select(F.col("booking_id").alias("payment_id"))
    reqs = _frame(spark, [
        (1, "CREATE", None, 1, 5, D(2025, 9, 4), D(2025, 9, 7), None, None, None, D(2025, 9, 1)),
        (2, "UPDATE", 100, 1, 5, D(2025, 9, 1), D(2025, 9, 2), 1, "CONFIRMED", None, D(2025, 9, 1)),
        (3, "DELETE", 100, 1, 5, D(2025, 9, 1), D(2025, 9, 2), None, None, None, D(2025, 9, 1)),
        (4, "UPDATE", 100, 1, 5, D(2025, 9, 1), D(2025, 9, 3), 1, "CONFIRMED", None, D(2025, 9, 1)),
    ], "request_seq long, action string, booking_id long, member_id long, room_id long, start_date timestamp_ntz, "
       "end_date timestamp_ntz, num_guests int, status string, cancel_reason string, received_at timestamp_ntz")
    changes, new = hw.apply_booking_changes(reqs, rooms, bookings, payments)
    audit = {r.request_seq: r for r in hw.audit_rows(changes, 500).collect()}
    assert sorted(audit) == [1, 2, 3]
    assert audit[1].action == "INSERT" and audit[1].old_status is None and audit[1].booking_id == 101
    assert audit[2].action == "UPDATE" and audit[2].old_status == audit[2].new_status == "CONFIRMED"
    assert audit[3].action == "DELETE" and audit[3].new_status is None and audit[3].booking_id == 100
    assert [audit[s].audit_id for s in (1, 2, 3)] == [500, 501, 502]
    assert {r.booking_id for r in new.collect()} == {101}
    assert {r.request_seq: r.error_message for r in changes.collect()}[4] == "not_found"
