"""Report text on hand-built tables, and line numbering on the odd tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hearthbook.jobs import hotel as hjobs
from hearthbook.jobs import service as sjobs
from hearthbook.plans import reports

D = dt.datetime


def test_statement_layout(spark):
    members = spark.createDataFrame([(1, "Ann", "a@x", "GOLD", "ACTIVE", None), (2, "Bo", "b@x", None, None, None)],
                                    "member_id long, full_name string, email string, membership_level string, "
                                    "status string, created_at timestamp_ntz")
    bookings = spark.createDataFrame(
        [(10, 1, 5, D(2025, 9, 1), D(2025, 9, 3), 2, "CONFIRMED", None, None),
         (11, 1, 6, D(2025, 10, 1), D(2025, 10, 2), 1, "CANCELLED", None, None)],
        "booking_id long, member_id long, room_id long, start_date timestamp_ntz, end_date timestamp_ntz, "
        "num_guests int, status string, cancel_reason string, created_at timestamp_ntz")
    payments = spark.createDataFrame(
        [(21, 10, Decimal("100.00"), D(2025, 9, 2), "CASH", None), (20, 10, Decimal("5.555"), D(2025, 9, 1), None, None),
         (22, 11, Decimal("1234.50"), D(2025, 9, 5), "CARD", None)],
        "payment_id long, booking_id long, amount decimal(10,2), paid_date timestamp_ntz, method string, note string")
    lines = {(r.entity_id, r.line_no): r.line for r in reports.statement_lines(members, bookings, payments).collect()}
    assert [lines[("1", i)] for i in range(1, 7)] == [
        "Member 1: Ann [GOLD/ACTIVE]",
        "  Stay 11  Room 6  2025-10-01 to 2025-10-02  CANCELLED",
        "    Payment 22  2025-09-05  1,234.50  CARD",
        "  Stay 10  Room 5  2025-09-01 to 2025-09-03  CONFIRMED",
        "    Payment 20  2025-09-01  5.56  -",
        "    Payment 21  2025-09-02  100.00  CASH",
    ]
    assert lines[("1", 7)] == "  Total stays: 2  Total paid: 1,340.06"
    assert [lines[("2", 1)], lines[("2", 2)]] == ["Member 2: Bo [/]", "  Total stays: 0  Total paid: 0.00"]


def test_line_numbers_are_dense_per_entity(spark, odd):
    for job in (sjobs.svc_activity_report_lines, sjobs.svc_monthly_report_lines, hjobs.htl_statement_lines,
                hjobs.htl_occupancy_report_lines):
        df = job(spark, odd)
        stats = df.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"),
                                            F.max("line_no").alias("hi"), F.countDistinct("line_no").alias("d"))
        assert stats.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_statement_for_chosen_guests(spark, odd):
    from hearthbook.sources.tables import read_table

    members, bookings, payments = (read_table(spark, odd, f"htl_{t}") for t in ("members", "bookings", "payments"))
    known = members.orderBy("member_id").first().member_id
    lines = reports.statement_lines(members, bookings, payments, member_ids=[known, -5]).collect()
    assert {r.entity_id for r in lines} == {str(known), "-5"}
    assert [r.line for r in lines if r.entity_id == "-5"] == ["Member -5: No such member"]
    full = reports.statement_lines(members, bookings, payments).filter(F.col("entity_id") == str(known))
    assert sorted((r.line_no, r.line) for r in lines if r.entity_id == str(known)) == \
        sorted((r.line_no, r.line) for r in full.collect())
