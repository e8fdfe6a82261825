"""Plain SQL statements of the service analytics, written independently of the
DataFrame plans and run on another engine over the same tables to check them.
Parameters are the defaults of the matching functions (as_of 2025-09-01 12:00:00)."""

# Distinct bookings with their exact value and line count, and member segments.
_VALUED_BOOKINGS = """
b AS (SELECT DISTINCT booking_id, member_id, start_time, end_time, status FROM svc_bookings),
t AS (SELECT booking_id, SUM(quantity * unit_price * (100 - discount_pct) * 0.01) AS total, COUNT(*) AS n
      FROM svc_booking_items GROUP BY booking_id),
bv AS (SELECT b.*, COALESCE(t.total, 0) AS total, COALESCE(t.n, 0) AS n FROM b LEFT JOIN t USING (booking_id)),
ov AS (SELECT bv.*, m.full_name, m.email FROM bv JOIN svc_members m USING (member_id)),
r AS (SELECT member_id, SUM(total) AS spend, MAX(end_time) AS last_end, COUNT(*) AS cnt FROM bv GROUP BY member_id),
seg AS (SELECT m.member_id, COALESCE(r.spend, 0) AS spend, r.last_end, COALESCE(r.cnt, 0) AS cnt,
               CASE WHEN COALESCE(r.spend, 0) >= 5000 THEN 'Gold' WHEN COALESCE(r.spend, 0) >= 1000 THEN 'Silver'
                    WHEN COALESCE(r.spend, 0) > 0 THEN 'Bronze' ELSE 'New' END AS value_segment
        FROM svc_members m LEFT JOIN r USING (member_id))
"""

BOOKING_OVERVIEW_SQL = f"""WITH {_VALUED_BOOKINGS}
SELECT booking_id, member_id, start_time, end_time, status, full_name, email,
       total AS booking_total, n AS item_count FROM ov"""

MEMBER_VALUE_SQL = f"""WITH {_VALUED_BOOKINGS}
SELECT m.member_id, m.full_name, m.email, m.status, m.created_at, seg.spend AS lifetime_spend,
       seg.last_end AS last_booking_at, seg.cnt AS total_bookings, seg.value_segment
FROM svc_members m JOIN seg USING (member_id)"""

REVENUE_BY_SEGMENT_SQL = f"""WITH {_VALUED_BOOKINGS}
SELECT strftime(ov.start_time, '%Y-%m') AS month, seg.value_segment, COUNT(*) AS num_bookings,
       SUM(ov.total) AS revenue, CAST(SUM(ov.total) AS DOUBLE) / COUNT(*) AS avg_booking_value
FROM ov JOIN seg USING (member_id)
WHERE ov.status IN ('CONFIRMED', 'COMPLETED')
  AND ov.start_time >= TIMESTAMP '2024-02-01 00:00:00' AND ov.start_time < TIMESTAMP '2025-10-01 00:00:00'
GROUP BY 1, 2"""

UPCOMING_DAILY_SQL = f"""WITH {_VALUED_BOOKINGS}
SELECT strftime(ov.start_time, '%Y-%m-%d') AS booking_date, COUNT(*) AS num_bookings, SUM(ov.n) AS total_items,
       SUM(ov.total) AS revenue, CAST(SUM(ov.total) AS DOUBLE) / COUNT(*) AS avg_value,
       COUNT(DISTINCT CASE WHEN seg.value_segment = 'Gold' THEN ov.member_id END) AS gold_members,
       COUNT(DISTINCT CASE WHEN seg.value_segment = 'Silver' THEN ov.member_id END) AS silver_members,
       COUNT(DISTINCT CASE WHEN seg.value_segment = 'Bronze' THEN ov.member_id END) AS bronze_members,
       COUNT(DISTINCT CASE WHEN seg.value_segment = 'New' THEN ov.member_id END) AS new_members
FROM ov JOIN seg USING (member_id)
WHERE ov.status IN ('PENDING', 'CONFIRMED')
  AND ov.start_time >= TIMESTAMP '2025-09-01 00:00:00' AND ov.start_time < TIMESTAMP '2025-09-15 00:00:00'
GROUP BY 1"""

MEMBER_ACTIVITY_SUMMARY_SQL = f"""WITH {_VALUED_BOOKINGS},
a AS (SELECT member_id, COUNT(*) AS cnt, SUM(total) AS spend FROM ov
      WHERE status IN ('CONFIRMED', 'COMPLETED')
        AND start_time >= TIMESTAMP '2025-08-02 00:00:00' AND start_time < TIMESTAMP '2025-09-02 00:00:00'
      GROUP BY member_id)
SELECT m.member_id, m.full_name, m.status, COALESCE(a.cnt, 0) AS bookings_in_range,
       COALESCE(a.spend, 0) AS spend_in_range,
       ROW_NUMBER() OVER (ORDER BY COALESCE(a.spend, 0) DESC, substr(m.full_name, 1, 1),
                          m.member_id) AS report_rank
FROM svc_members m LEFT JOIN a USING (member_id)"""

MONTHLY_REVENUE_SQL = f"""WITH {_VALUED_BOOKINGS},
months AS (SELECT CAST(d AS DATE) AS month_start
           FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) g(d)),
a AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month_start, COUNT(*) AS cnt, SUM(total) AS rev
      FROM ov WHERE status IN ('CONFIRMED', 'COMPLETED') GROUP BY 1)
SELECT months.month_start, COALESCE(a.cnt, 0) AS num_bookings, COALESCE(a.rev, 0) AS revenue,
       COALESCE(CAST(a.rev AS DOUBLE) / a.cnt, 0) AS avg_value
FROM months LEFT JOIN a USING (month_start)"""

MONTHLY_TOP_MEMBERS_SQL = f"""WITH {_VALUED_BOOKINGS},
pm AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month_start, member_id, SUM(total) AS revenue
       FROM ov WHERE status IN ('CONFIRMED', 'COMPLETED')
         AND start_time >= TIMESTAMP '2025-01-01 00:00:00' AND start_time < TIMESTAMP '2026-01-01 00:00:00'
       GROUP BY 1, 2),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month_start ORDER BY revenue DESC, member_id) AS rank FROM pm)
SELECT rk.month_start, rk.rank, rk.member_id, m.full_name, seg.value_segment, rk.revenue
FROM rk JOIN svc_members m USING (member_id) JOIN seg USING (member_id) WHERE rk.rank <= 5"""

SERVICE_REVENUE_SQL = f"""WITH {_VALUED_BOOKINGS}
SELECT strftime(ov.start_time, '%Y-%m') AS month, i.service_name, COUNT(*) AS lines, SUM(i.quantity) AS quantity,
       SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS revenue,
       COUNT(DISTINCT i.booking_id) AS bookings
FROM svc_booking_items i JOIN ov USING (booking_id)
WHERE ov.status IN ('CONFIRMED', 'COMPLETED')
GROUP BY 1, 2"""

CANCELLATION_RATES_SQL = f"""WITH {_VALUED_BOOKINGS}
SELECT strftime(ov.start_time, '%Y-%m') AS month, seg.value_segment, COUNT(*) AS bookings,
       COUNT(*) FILTER (WHERE ov.status = 'CANCELLED') AS cancelled,
       CAST(COUNT(*) FILTER (WHERE ov.status = 'CANCELLED') AS DOUBLE) / COUNT(*) AS cancel_rate,
       COALESCE(SUM(CASE WHEN ov.status = 'CANCELLED' THEN ov.total END), 0) AS lost_value
FROM ov JOIN seg USING (member_id)
GROUP BY 1, 2"""

SEGMENT_TRANSITIONS_SQL = f"""WITH {_VALUED_BOOKINGS},
s AS (SELECT m.member_id,
             COALESCE(SUM(CASE WHEN bv.start_time < TIMESTAMP '2025-01-01 00:00:00' THEN bv.total END), 0) AS s1,
             COALESCE(SUM(CASE WHEN bv.start_time < TIMESTAMP '2025-09-01 12:00:00' THEN bv.total END), 0) AS s2
      FROM svc_members m LEFT JOIN bv USING (member_id) GROUP BY m.member_id),
g AS (SELECT member_id, s1, s2,
             CASE WHEN s1 >= 5000 THEN 'Gold' WHEN s1 >= 1000 THEN 'Silver' WHEN s1 > 0 THEN 'Bronze' ELSE 'New' END AS g1,
             CASE WHEN s2 >= 5000 THEN 'Gold' WHEN s2 >= 1000 THEN 'Silver' WHEN s2 > 0 THEN 'Bronze' ELSE 'New' END AS g2
      FROM s)
SELECT member_id, s1 AS spend_t1, g1 AS segment_t1, s2 AS spend_t2, g2 AS segment_t2 FROM g WHERE g1 <> g2"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT b.member_id, date_trunc('month', b.start_time) AS month
           FROM svc_bookings b JOIN svc_members m USING (member_id)
           WHERE b.status IN ('CONFIRMED', 'COMPLETED')),
f AS (SELECT member_id, MIN(month) AS cohort FROM a GROUP BY member_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort),
o AS (SELECT f.cohort, date_diff('month', f.cohort, a.month) AS months_since, COUNT(*) AS active_members
      FROM a JOIN f USING (member_id) GROUP BY 1, 2)
SELECT strftime(o.cohort, '%Y-%m') AS cohort_month, o.months_since, s.cohort_size, o.active_members,
       CAST(o.active_members AS DOUBLE) / s.cohort_size AS retention
FROM o JOIN s USING (cohort)"""
