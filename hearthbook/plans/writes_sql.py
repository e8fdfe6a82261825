"""Plain SQL statements of the write rules that need no in-order replay, written
independently of the DataFrame plans to check them (as_of 2025-09-01 12:00:00)."""

VALIDATE_BOOKING_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_seq, member_id, start_time, end_time, status FROM svc_booking_requests),
x AS (SELECT r.request_seq,
             CASE WHEN r.start_time >= r.end_time THEN -20001
                  WHEN m.member_id IS NULL THEN -20006
                  WHEN r.status IN ('PENDING', 'CONFIRMED') AND m.status IS DISTINCT FROM 'ACTIVE' THEN -20001
             END AS error_code,
             CASE WHEN r.start_time >= r.end_time THEN 'Booking start_time must be before end_time.'
                  WHEN m.member_id IS NULL THEN 'Member does not exist for the booking.'
                  WHEN r.status IN ('PENDING', 'CONFIRMED') AND m.status IS DISTINCT FROM 'ACTIVE'
                    THEN 'Inactive/Suspended member cannot hold active bookings.'
                  WHEN r.status IS NULL OR r.status NOT IN ('PENDING', 'CONFIRMED', 'CANCELLED', 'COMPLETED')
                    THEN 'bookings_status_ck'
             END AS error_message
      FROM r LEFT JOIN svc_members m USING (member_id))
SELECT request_seq, error_message IS NULL AS accepted, error_code, error_message,
       CASE WHEN error_message IS NULL THEN TIMESTAMP '2025-09-01 12:00:00' END AS updated_at
FROM x"""

VALIDATE_BOOKING_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT request_seq, action, room_id, start_date, end_date, num_guests
           FROM htl_booking_requests WHERE action IN ('CREATE', 'UPDATE')),
x AS (SELECT r.request_seq, r.action,
             CASE WHEN r.end_date <= r.start_date THEN -20010
                  WHEN k.room_id IS NULL THEN NULL
                  WHEN COALESCE(r.num_guests, 1) > k.capacity THEN -20011 END AS error_code,
             CASE WHEN r.end_date <= r.start_date THEN 'End date must be after start date.'
                  WHEN k.room_id IS NULL THEN 'room_not_found'
                  WHEN COALESCE(r.num_guests, 1) > k.capacity THEN 'Guest count exceeds room capacity.' END
               AS error_message
      FROM r LEFT JOIN htl_rooms k USING (room_id))
SELECT request_seq, action, error_message IS NULL AS accepted, error_code, error_message FROM x"""

CANCEL_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, status, start_time FROM svc_bookings),
r AS (SELECT DISTINCT request_seq, booking_id, reason FROM svc_cancel_requests),
x AS (SELECT r.request_seq, r.booking_id, r.reason,
             CASE WHEN b.booking_id IS NULL THEN 'Booking not found.'
                  WHEN b.status = 'CANCELLED' THEN 'Booking is already cancelled.'
                  WHEN b.status = 'COMPLETED' THEN 'Completed bookings cannot be cancelled.'
                  WHEN b.start_time <= TIMESTAMP '2025-09-01 12:00:00' THEN 'Past/ongoing bookings cannot be cancelled.'
             END AS msg
      FROM r LEFT JOIN b USING (booking_id)),
y AS (SELECT *, MIN(CASE WHEN msg IS NULL THEN request_seq END) OVER (PARTITION BY booking_id) AS first_ok FROM x)
SELECT request_seq, booking_id,
       msg IS NULL AND request_seq = first_ok AS accepted,
       CASE WHEN msg IS NULL AND request_seq <> first_ok THEN -20003
            WHEN msg = 'Booking not found.' THEN -20004 WHEN msg IS NOT NULL THEN -20003 END AS error_code,
       CASE WHEN msg IS NULL AND request_seq <> first_ok THEN 'Booking is already cancelled.' ELSE msg END
         AS error_message,
       CASE WHEN msg IS NULL AND request_seq = first_ok THEN COALESCE(reason, 'Cancelled by user') END
         AS cancellation_reason
FROM y"""

ADD_PAYMENTS_SQL = """
WITH r AS (SELECT DISTINCT request_seq, booking_id, amount, method FROM htl_payment_requests),
b AS (SELECT booking_id, status FROM htl_bookings),
x AS (SELECT r.request_seq, r.method,
             CASE WHEN r.amount < 0 THEN -20006 WHEN b.booking_id IS NULL THEN -20008
                  WHEN b.status = 'CANCELLED' THEN -20007 END AS error_code,
             CASE WHEN r.amount < 0 THEN 'Amount cannot be negative.'
                  WHEN b.booking_id IS NULL THEN 'Booking does not exist.'
                  WHEN b.status = 'CANCELLED' THEN 'Cannot add payment to a CANCELLED booking.'
                  WHEN r.amount IS NULL THEN 'amount_not_null'
                  WHEN r.method IS NOT NULL AND r.method NOT IN ('CARD', 'CASH', 'TRANSFER', 'VOUCHER')
                    THEN 'payments_method_ck' END AS error_message
      FROM r LEFT JOIN b USING (booking_id)),
top AS (SELECT GREATEST((SELECT MAX(booking_id) FROM htl_bookings), (SELECT MAX(payment_id) FROM htl_payments)) AS m)
SELECT request_seq,
       CASE WHEN error_message IS NULL THEN (SELECT m FROM top)
            + ROW_NUMBER() OVER (PARTITION BY error_message IS NULL ORDER BY request_seq) END AS payment_id,
       error_message IS NULL AS accepted, error_code, error_message,
       CASE WHEN error_message IS NULL THEN COALESCE(method, 'CARD') END AS method
FROM x"""

MEMBER_OVERLAP_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT booking_id, member_id, start_time, end_time FROM svc_bookings
           WHERE status IN ('PENDING', 'CONFIRMED') AND start_time < end_time)
SELECT a.member_id, a.booking_id AS booking_a, b.booking_id AS booking_b,
       date_diff('second', GREATEST(a.start_time, b.start_time), LEAST(a.end_time, b.end_time)) AS overlap_seconds
FROM s a JOIN s b ON a.member_id = b.member_id AND a.booking_id < b.booking_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time"""
