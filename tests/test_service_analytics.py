"""Service analytics against independent SQL at sf0.01, plus hand-computed cases."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same_rows
from hearthbook.jobs import service as jobs
from hearthbook.plans import service_analytics as sa
from hearthbook.plans import service_analytics_sql as q

CASES = [
    (jobs.svc_booking_overview, q.BOOKING_OVERVIEW_SQL, ["booking_id"]),
    (jobs.svc_member_value, q.MEMBER_VALUE_SQL, ["member_id"]),
    (jobs.svc_revenue_by_segment, q.REVENUE_BY_SEGMENT_SQL, ["month", "value_segment"]),
    (jobs.svc_upcoming_daily, q.UPCOMING_DAILY_SQL, ["booking_date"]),
    (jobs.svc_member_activity_summary, q.MEMBER_ACTIVITY_SUMMARY_SQL, ["member_id"]),
    (jobs.svc_monthly_revenue, q.MONTHLY_REVENUE_SQL, ["month_start"]),
    (jobs.svc_monthly_top_members, q.MONTHLY_TOP_MEMBERS_SQL, ["month_start", "rank"]),
    (jobs.svc_service_revenue, q.SERVICE_REVENUE_SQL, ["month", "service_name"]),
    (jobs.svc_cancellation_rates, q.CANCELLATION_RATES_SQL, ["month", "value_segment"]),
    (jobs.svc_segment_transitions, q.SEGMENT_TRANSITIONS_SQL, ["member_id"]),
    (jobs.svc_cohort_retention, q.COHORT_RETENTION_SQL, ["cohort_month", "months_since"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert assert_same_rows(job(spark, sf001), sf001, sql, key) > 0


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd), odd, sql, key)


def _tables(spark):
    ts = dt.datetime
    members = spark.createDataFrame(
        [(1, "a@x", "Ann", None, "ACTIVE", ts(2024, 1, 1), None),
         (2, "b@x", " Bo", None, "ACTIVE", ts(2024, 1, 1), None),
         (3, "c@x", "Cy", None, "INACTIVE", ts(2024, 1, 1), None)],
        "member_id long, email string, full_name string, phone string, status string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")
    bookings = spark.createDataFrame(
        [(10, 1, ts(2025, 8, 10, 10), ts(2025, 8, 10, 11), "CONFIRMED", None, ts(2025, 1, 1), None),
         (10, 1, ts(2025, 8, 10, 10), ts(2025, 8, 10, 11), "CONFIRMED", None, ts(2025, 1, 1), None),
         (11, 1, ts(2025, 8, 11, 10), ts(2025, 8, 11, 11), "CANCELLED", None, ts(2025, 1, 1), None),
         (12, 2, ts(2025, 8, 12, 10), ts(2025, 8, 12, 11), "COMPLETED", None, ts(2025, 1, 1), None),
         (13, 9, ts(2025, 8, 12, 10), ts(2025, 8, 12, 11), "COMPLETED", None, ts(2025, 1, 1), None)],
        "booking_id long, member_id long, start_time timestamp_ntz, end_time timestamp_ntz, status string, "
        "cancellation_reason string, created_at timestamp_ntz, updated_at timestamp_ntz")
    items = spark.createDataFrame(
        [(100, 10, "Yoga", Decimal("3.00"), Decimal("19.99"), Decimal("12.50")),
         (101, 11, "Spa", Decimal("1.00"), Decimal("5000.00"), Decimal("0.00")),
         (102, 12, "Gym", Decimal("1.00"), Decimal("0.01"), Decimal("0.00")),
         (103, 99, "Gym", Decimal("1.00"), Decimal("7.00"), Decimal("0.00"))],
        "booking_item_id long, booking_id long, service_name string, quantity decimal(10,2), "
        "unit_price decimal(12,2), discount_pct decimal(5,2)")
    return members, bookings, items


def test_line_total_exact_and_segments(spark):
    members, bookings, items = _tables(spark)
    ov = {r.booking_id: r for r in sa.booking_overview(members, bookings, items).collect()}
    assert set(ov) == {10, 11, 12}  # unknown member's booking absent, copies once
    assert ov[10].booking_total == Decimal("52.47375000") and ov[10].item_count == 1
    mv = {r.member_id: r for r in sa.member_value(members, bookings, items).collect()}
    # Cancelled spend still counts towards the lifetime segment.
    assert mv[1].value_segment == "Gold" and mv[1].total_bookings == 2
    assert mv[2].value_segment == "Bronze"
    assert mv[3].value_segment == "New" and mv[3].last_booking_at is None and mv[3].lifetime_spend == 0


def test_activity_rank_uses_first_character(spark):
    members, bookings, items = _tables(spark)
    rows = sa.member_activity_summary(members, bookings, items, "2025-08-01", "2025-09-01").collect()
    ranks = {r.member_id: r.report_rank for r in rows}
    # member 1 spends 52.47; members 2 (0.01) then 3 (0): a leading blank sorts first among equals.
    assert ranks == {1: 1, 2: 2, 3: 3}


def test_monthly_revenue_empty_year(spark):
    members, bookings, items = _tables(spark)
    rows = sa.monthly_revenue(members, bookings, items, year=2030).collect()
    assert len(rows) == 12 and all(r.num_bookings == 0 and r.avg_value == 0.0 for r in rows)
    assert sa.monthly_top_members(members, bookings, items, year=2030).count() == 0


def test_revenue_window():
    assert sa.revenue_window("2025-09-01 12:00:00") == (dt.datetime(2024, 2, 1), dt.datetime(2025, 10, 1))


def test_approx_members_exact_when_small(spark, sf001):
    from compare import duck_rows
    got = {(r.month, r.value_segment): r.members_approx for r in jobs.svc_monthly_active_members_approx(spark, sf001).collect()}
    _, exp = duck_rows(sf001, q.REVENUE_BY_SEGMENT_SQL.replace(
        "COUNT(*) AS num_bookings", "COUNT(DISTINCT ov.member_id) AS num_bookings").replace(
        "AND ov.start_time >= TIMESTAMP '2024-02-01 00:00:00' AND ov.start_time < TIMESTAMP '2025-10-01 00:00:00'", ""))
    exact = {(r[0], r[1]): r[2] for r in exp}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, sf001):
    from compare import duck_rows
    got = {r.month: r for r in jobs.svc_booking_total_quantiles(spark, sf001).collect()}
    sql = q.BOOKING_OVERVIEW_SQL + " "
    _, rows = duck_rows(sf001, f"SELECT strftime(start_time, '%Y-%m'), CAST(booking_total AS DOUBLE) FROM ({sql}) "
                               "WHERE status IN ('CONFIRMED', 'COMPLETED')")
    by_month = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    assert set(by_month) == set(got)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[m].bookings == n
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = getattr(got[m], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
