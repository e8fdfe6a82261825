"""Hotel analytics against independent SQL at sf0.01, plus hand-computed cases."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same_rows
from hearthbook.jobs import hotel as jobs
from hearthbook.plans import hotel_analytics as ha
from hearthbook.plans import hotel_analytics_sql as q

CASES = [
    (jobs.htl_member_ltv, q.MEMBER_LTV_SQL, ["member_id"]),
    (jobs.htl_top_members, q.TOP_MEMBERS_SQL, ["rank"]),
    (jobs.htl_room_type_outlook, q.ROOM_TYPE_OUTLOOK_SQL, ["room_type"]),
    (jobs.htl_room_type_outlook_once, q.ROOM_TYPE_OUTLOOK_ONCE_SQL, ["room_type"]),
    (jobs.htl_occupancy_outlook, q.OCCUPANCY_OUTLOOK_SQL, ["room_type"]),
    (jobs.htl_member_statement_totals, q.MEMBER_STATEMENT_TOTALS_SQL, ["member_id"]),
    (jobs.htl_room_nights, q.ROOM_NIGHTS_SQL, ["room_id"]),
    (jobs.htl_type_occupancy, q.TYPE_OCCUPANCY_SQL, ["room_type"]),
    (jobs.htl_daily_occupancy, q.DAILY_OCCUPANCY_SQL, ["day", "room_type"]),
    (jobs.htl_booking_paid_totals, q.BOOKING_PAID_TOTALS_SQL, ["booking_id"]),
    (jobs.htl_payments_by_method_month, q.PAYMENTS_BY_METHOD_MONTH_SQL, ["month", "method", "on_cancelled"]),
    (jobs.htl_stay_length_histogram, q.STAY_LENGTH_HISTOGRAM_SQL, ["room_type", "year", "nights"]),
    (jobs.htl_capacity_violations, q.CAPACITY_VIOLATIONS_SQL, ["booking_id", "rule"]),
    (jobs.htl_room_availability, q.ROOM_AVAILABILITY_SQL, ["request_seq"]),
    (jobs.htl_room_overlap_pairs, q.ROOM_OVERLAP_PAIRS_SQL, ["booking_a", "booking_b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert assert_same_rows(job(spark, sf001), sf001, sql, key) > 0


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd), odd, sql, key)


def _rooms(spark, n=1):
    return spark.createDataFrame([(i, f"R{i}", "STANDARD", 2, Decimal("100.00"), "AVAILABLE") for i in range(1, n + 1)],
                                 "room_id long, room_number string, room_type string, capacity int, "
                                 "base_rate decimal(10,2), status string")


def _bookings(spark, rows):
    return spark.createDataFrame(
        [(b, 1, r, s, e, 1, st, None, dt.datetime(2025, 1, 1)) for b, r, s, e, st in rows],
        "booking_id long, member_id long, room_id long, start_date timestamp_ntz, end_date timestamp_ntz, "
        "num_guests int, status string, cancel_reason string, created_at timestamp_ntz")


def _payments(spark, rows):
    return spark.createDataFrame([(p, b, Decimal(a), dt.datetime(2025, 8, 1), "CARD", None) for p, b, a in rows],
                                 "payment_id long, booking_id long, amount decimal(10,2), paid_date timestamp_ntz, "
                                 "method string, note string")


def test_payment_fan_out_and_correction(spark):
    d = dt.datetime
    rooms = _rooms(spark)
    bookings = _bookings(spark, [(1, 1, d(2025, 9, 10), d(2025, 9, 12), "CONFIRMED")])
    payments = _payments(spark, [(10, 1, "100.00"), (11, 1, "100.00")])
    fan = ha.occupancy_outlook(rooms, bookings, payments).collect()[0]
    assert fan.booked_room_nights == 4.0 and fan.occupancy_pct == 13.33 and fan.booked_revenue == Decimal("200.00")
    once = ha.occupancy_outlook(rooms, bookings, payments, count_stays_once=True).collect()[0]
    assert once.booked_room_nights == 2.0 and once.occupancy_pct == 6.67


def test_clipping_idle_and_fractional(spark):
    d = dt.datetime
    rooms = _rooms(spark, 3)
    bookings = _bookings(spark, [(1, 1, d(2025, 8, 30), d(2025, 9, 3), "CONFIRMED"),
                                 (2, 2, d(2025, 9, 10, 12), d(2025, 9, 12), "CHECKED_IN")])
    payments = _payments(spark, [])
    rows = {r.room_id: r for r in ha.room_nights(rooms, bookings, "2025-09-01", "2025-09-30").collect()}
    assert rows[1].booked_nights == 2.0 and rows[2].booked_nights == 1.5 and rows[3].booked_nights == 0.0
    out = ha.room_type_outlook(rooms, bookings, payments).collect()[0]
    assert out.booked_room_nights == 3.5 and out.booked_revenue == 0


def test_cancelled_stay_rules(spark):
    d = dt.datetime
    rooms = _rooms(spark)
    bookings = _bookings(spark, [(1, 1, d(2025, 9, 10), d(2025, 9, 12), "CANCELLED")])
    payments = _payments(spark, [(10, 1, "100.00")])
    members = spark.createDataFrame([(1, "Ann", "a@x", "GOLD", "ACTIVE", None)],
                                    "member_id long, full_name string, email string, membership_level string, "
                                    "status string, created_at timestamp_ntz")
    out = ha.room_type_outlook(rooms, bookings, payments).collect()[0]
    assert out.booked_room_nights == 0 and out.booked_revenue == Decimal("100.00")
    assert ha.room_nights(rooms, bookings).collect()[0].booked_nights == 2.0
    assert ha.member_ltv(members, bookings, payments).collect()[0].total_revenue == 0
    assert ha.member_statement_totals(members, bookings, payments).collect()[0].total_paid == Decimal("100.00")


def test_period_errors_and_same_day(spark):
    rooms = _rooms(spark)
    bookings = _bookings(spark, [(1, 1, dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 2), "CONFIRMED")])
    with pytest.raises(ha.ReportPeriodError):
        ha.room_nights(rooms, bookings, "2025-09-02", "2025-09-01")
    row = ha.type_occupancy(rooms, bookings, "2025-09-01 06:00:00", "2025-09-01 18:00:00").collect()[0]
    assert row.total_nights == 0.5 and row.occupancy_pct == 0.0


def test_overlap_pairs_hot_room_complete(spark):
    # One room holding many chained stays: every overlapping pair appears once.
    d0 = dt.datetime(2025, 1, 1)
    rows = [(i, 1, d0 + dt.timedelta(hours=12 * i), d0 + dt.timedelta(hours=12 * i + 60), "CONFIRMED")
            for i in range(1, 200)]
    got = {(r.booking_a, r.booking_b) for r in ha.room_overlap_pairs(_bookings(spark, rows), 86400).collect()}
    brute = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[2] < b[3] and b[2] < a[3]}
    assert got == brute
