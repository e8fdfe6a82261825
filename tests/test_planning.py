"""Planning views against independent SQL and on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from hearthbook.jobs import hotel, service
from hearthbook.plans import planning
from hearthbook.plans import planning_sql as q

D = dt.datetime


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd, folder):
    path = sf001 if folder == "sf0.01" else odd
    assert_same_rows(hotel.htl_revpar_monthly(spark, path), path, q.REVPAR_MONTHLY_SQL, ["month", "room_type"])
    assert_same_rows(service.svc_peak_load(spark, path), path, q.PEAK_LOAD_SQL, ["day"])


def test_payments_follow_the_nights(spark):
    rooms = spark.createDataFrame([(1, "A"), (2, "A")], "room_id long, room_type string")
    bookings = spark.createDataFrame(
        [(1, 1, D(2025, 1, 31), D(2025, 2, 4), "CONFIRMED"), (2, 2, D(2025, 4, 1), D(2025, 3, 1), "CHECKED_OUT"),
         (3, 2, D(2025, 5, 31), D(2025, 6, 1), "CONFIRMED"), (4, 2, D(2025, 7, 1), D(2025, 7, 2), "CANCELLED")],
        "booking_id long, room_id long, start_date timestamp_ntz, end_date timestamp_ntz, status string")
    payments = spark.createDataFrame([(i, b, Decimal(a), None, None) for i, b, a in [(1, 1, 100), (1, 1, 100), (2, 2, 60), (3, 4, 5)]],
                                     "payment_id long, booking_id long, amount decimal(10,2), paid_date timestamp_ntz, method string")
    got = {r.month: (r.available_nights, r.revenue) for r in planning.revpar_monthly(rooms, bookings, payments).collect()}
    assert got == {"2025-01": (62, 25.0), "2025-02": (56, 75.0), "2025-04": (60, 60.0), "2025-05": (62, 0.0)}


def test_peak_counts_what_is_carried_over(spark):
    rows = [(1, 1, D(2025, 1, 1, 22), D(2025, 1, 2, 1), "CONFIRMED"), (2, 1, D(2025, 1, 1, 23), D(2025, 1, 2), "COMPLETED"),
            (3, 1, D(2025, 1, 2, 9), D(2025, 1, 2, 10), "PENDING"), (4, 1, D(2025, 1, 2, 10), D(2025, 1, 2, 11), "PENDING"),
            (5, 1, D(2025, 1, 2, 10), D(2025, 1, 2, 11), "CANCELLED")]
    bookings = spark.createDataFrame(rows + rows[:1], "booking_id long, member_id long, start_time timestamp_ntz, end_time timestamp_ntz, status string")
    got = planning.peak_load(bookings).orderBy(F.col("day")).collect()
    assert [(r.starts, r.peak, r.peak_at) for r in got] == [(2, 2, D(2025, 1, 1, 23)), (2, 1, D(2025, 1, 2))]
