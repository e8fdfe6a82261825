"""Plain SQL statements of the hotel analytics, written independently of the
DataFrame plans and run on another engine over the same tables to check them.
Parameters are the defaults of the matching functions."""

# Distinct payments summed per stay.
_PAID = """
p AS (SELECT DISTINCT payment_id, booking_id, amount, paid_date, method FROM htl_payments),
pb AS (SELECT booking_id, COUNT(*) AS np, SUM(COALESCE(amount, 0)) AS paid, MIN(paid_date) AS first_paid,
              MAX(paid_date) AS last_paid FROM p GROUP BY booking_id)
"""

_LTV = f"""{_PAID},
r AS (SELECT b.member_id, COUNT(*) AS n,
             SUM(CASE WHEN b.status IS NOT NULL AND b.status <> 'CANCELLED' THEN pb.paid END) AS rev,
             MAX(b.start_date) AS last_start
      FROM htl_bookings b LEFT JOIN pb USING (booking_id) GROUP BY b.member_id),
ltv AS (SELECT m.member_id, m.full_name AS member_name, m.membership_level, m.status AS member_status,
               COALESCE(r.n, 0) AS total_bookings, COALESCE(r.rev, 0) AS total_revenue,
               r.last_start AS last_booking_date
        FROM htl_members m LEFT JOIN r USING (member_id))
"""

MEMBER_LTV_SQL = f"WITH {_LTV} SELECT * FROM ltv"

TOP_MEMBERS_SQL = f"""WITH {_LTV}
SELECT ROW_NUMBER() OVER (ORDER BY total_revenue DESC, total_bookings DESC, member_id) AS rank, member_id,
       member_name, membership_level, member_status, total_bookings, total_revenue,
       strftime(last_booking_date, '%Y-%m-%d') AS last_booking_date
FROM ltv ORDER BY total_revenue DESC, total_bookings DESC, member_id LIMIT 10"""

_OUTLOOK = f"""{_PAID},
s AS (SELECT b.booking_id, b.status, r.room_type,
             GREATEST(date_diff('second', GREATEST(b.start_date, TIMESTAMP '2025-09-01 00:00:00'),
                                LEAST(b.end_date, TIMESTAMP '2025-10-01 00:00:00')), 0) / 86400.0 AS clipped
      FROM htl_bookings b JOIN htl_rooms r USING (room_id)
      WHERE b.end_date > TIMESTAMP '2025-09-01 00:00:00' AND b.start_date < TIMESTAMP '2025-10-01 00:00:00'),
x AS (SELECT room_type,
             SUM(CASE WHEN status IN ('CONFIRMED', 'CHECKED_IN') THEN clipped * GREATEST(COALESCE(np, 0), 1) ELSE 0 END) AS nights,
             SUM(CASE WHEN status IN ('CONFIRMED', 'CHECKED_IN') THEN clipped ELSE 0 END) AS nights_once,
             SUM(paid) AS rev
      FROM s LEFT JOIN pb USING (booking_id) GROUP BY room_type),
rt AS (SELECT room_type, COUNT(*) AS num_rooms FROM htl_rooms GROUP BY room_type)
"""

ROOM_TYPE_OUTLOOK_SQL = f"""WITH {_OUTLOOK}
SELECT rt.room_type, rt.num_rooms, COALESCE(x.nights, 0) AS booked_room_nights, COALESCE(x.rev, 0) AS booked_revenue
FROM rt LEFT JOIN x USING (room_type)"""

ROOM_TYPE_OUTLOOK_ONCE_SQL = f"""WITH {_OUTLOOK}
SELECT rt.room_type, rt.num_rooms, COALESCE(x.nights_once, 0) AS booked_room_nights,
       COALESCE(x.rev, 0) AS booked_revenue
FROM rt LEFT JOIN x USING (room_type)"""

OCCUPANCY_OUTLOOK_SQL = f"""WITH {_OUTLOOK}
SELECT rt.room_type, rt.num_rooms, COALESCE(x.nights, 0) AS booked_room_nights, COALESCE(x.rev, 0) AS booked_revenue,
       ROUND(CAST(COALESCE(x.nights, 0) / (rt.num_rooms * 30) * 100 AS DECIMAL(38, 10)), 2) AS occupancy_pct
FROM rt LEFT JOIN x USING (room_type)"""

MEMBER_STATEMENT_TOTALS_SQL = f"""WITH {_PAID}
SELECT m.member_id, COUNT(b.booking_id) AS total_bookings, COALESCE(SUM(pb.paid), 0) AS total_paid
FROM htl_members m LEFT JOIN htl_bookings b USING (member_id) LEFT JOIN pb USING (booking_id)
GROUP BY m.member_id"""

_ROOM_NIGHTS = """
rn AS (SELECT r.room_type, r.room_id, r.room_number,
              COALESCE(SUM(CASE WHEN b.booking_id IS NOT NULL THEN
                  GREATEST(date_diff('second', GREATEST(b.start_date, TIMESTAMP '2025-09-01 00:00:00'),
                                     LEAST(b.end_date, TIMESTAMP '2025-09-30 00:00:00')), 0) END), 0) / 86400.0
                AS booked_nights
       FROM htl_rooms r LEFT JOIN htl_bookings b
         ON b.room_id = r.room_id AND b.end_date > TIMESTAMP '2025-09-01 00:00:00'
        AND b.start_date < TIMESTAMP '2025-09-30 00:00:00'
       GROUP BY r.room_type, r.room_id, r.room_number)
"""

ROOM_NIGHTS_SQL = f"""WITH {_ROOM_NIGHTS}
SELECT room_type, room_id, room_number, booked_nights,
       ROW_NUMBER() OVER (ORDER BY room_type, room_number, room_id) AS report_rank
FROM rn"""

TYPE_OCCUPANCY_SQL = f"""WITH {_ROOM_NIGHTS}
SELECT room_type, COUNT(*) AS num_rooms, SUM(booked_nights) AS total_nights,
       ROUND(CAST(SUM(booked_nights) / (29 * COUNT(*)) * 100 AS DECIMAL(38, 10)), 2) AS occupancy_pct
FROM rn GROUP BY room_type"""

DAILY_OCCUPANCY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-11-30',
                                                                 INTERVAL 1 DAY) g(d)),
rt AS (SELECT room_type, COUNT(*) AS num_rooms FROM htl_rooms GROUP BY room_type),
occ AS (SELECT d.day, r.room_type, COUNT(DISTINCT b.room_id) AS occupied_rooms, COUNT(*) AS stays
        FROM days d JOIN htl_bookings b
          ON b.start_date < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY AND b.end_date > CAST(d.day AS TIMESTAMP)
        JOIN htl_rooms r ON r.room_id = b.room_id
        WHERE b.status IN ('CONFIRMED', 'CHECKED_IN', 'CHECKED_OUT')
        GROUP BY d.day, r.room_type)
SELECT days.day, rt.room_type, rt.num_rooms, COALESCE(occ.occupied_rooms, 0) AS occupied_rooms,
       COALESCE(occ.stays, 0) AS stays
FROM days CROSS JOIN rt LEFT JOIN occ ON occ.day = days.day AND occ.room_type = rt.room_type"""

BOOKING_PAID_TOTALS_SQL = f"""WITH {_PAID}
SELECT b.booking_id, b.status, date_diff('second', b.start_date, b.end_date) / 86400.0 AS nights,
       COALESCE(pb.np, 0) AS payments, COALESCE(pb.paid, 0) AS total_paid, pb.first_paid, pb.last_paid
FROM htl_bookings b LEFT JOIN pb USING (booking_id)"""

PAYMENTS_BY_METHOD_MONTH_SQL = f"""WITH {_PAID}
SELECT strftime(p.paid_date, '%Y-%m') AS month, p.method, COALESCE(b.status = 'CANCELLED', false) AS on_cancelled,
       COUNT(*) AS payments, SUM(p.amount) AS amount
FROM p LEFT JOIN htl_bookings b USING (booking_id)
WHERE p.paid_date IS NOT NULL
GROUP BY 1, 2, 3"""

STAY_LENGTH_HISTOGRAM_SQL = """
SELECT r.room_type, CAST(year(b.start_date) AS INTEGER) AS year,
       CAST(ceil(date_diff('second', b.start_date, b.end_date) / 86400.0) AS INTEGER) AS nights,
       COUNT(*) AS stays, SUM(b.num_guests) AS guests
FROM htl_bookings b JOIN htl_rooms r USING (room_id)
WHERE b.start_date < b.end_date AND (b.status IS NULL OR b.status <> 'CANCELLED')
GROUP BY 1, 2, 3"""

CAPACITY_VIOLATIONS_SQL = """
SELECT b.booking_id, 'dates' AS rule, -20010 AS error_code, b.room_id, b.num_guests, r.capacity
FROM htl_bookings b LEFT JOIN htl_rooms r USING (room_id) WHERE b.end_date <= b.start_date
UNION ALL
SELECT b.booking_id, 'room_not_found', NULL, b.room_id, b.num_guests, NULL
FROM htl_bookings b WHERE b.room_id NOT IN (SELECT room_id FROM htl_rooms)
UNION ALL
SELECT b.booking_id, 'capacity', -20011, b.room_id, b.num_guests, r.capacity
FROM htl_bookings b JOIN htl_rooms r USING (room_id) WHERE b.num_guests > r.capacity"""

ROOM_AVAILABILITY_SQL = """
WITH q AS (SELECT DISTINCT request_seq, room_id, start_date, end_date FROM htl_booking_requests WHERE action = 'CREATE')
SELECT q.request_seq, q.room_id, COUNT(b.booking_id) AS overlap_count, COUNT(b.booking_id) = 0 AS is_available
FROM q LEFT JOIN htl_bookings b
  ON b.room_id = q.room_id AND b.status IN ('CONFIRMED', 'CHECKED_IN')
 AND b.start_date < q.end_date AND b.end_date > q.start_date
GROUP BY q.request_seq, q.room_id"""

ROOM_OVERLAP_PAIRS_SQL = """
WITH s AS (SELECT * FROM htl_bookings WHERE status IN ('CONFIRMED', 'CHECKED_IN') AND start_date < end_date)
SELECT a.room_id, a.booking_id AS booking_a, b.booking_id AS booking_b,
       date_diff('second', GREATEST(a.start_date, b.start_date), LEAST(a.end_date, b.end_date)) / 86400.0
         AS overlap_days
FROM s a JOIN s b ON a.room_id = b.room_id AND a.booking_id < b.booking_id
 AND a.start_date < b.end_date AND b.start_date < a.end_date"""
