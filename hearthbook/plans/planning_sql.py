"""Plain SQL for the planning views, used to cross-check them."""

REVPAR_MONTHLY_SQL = """
WITH p AS (SELECT booking_id, SUM(amount) AS paid FROM (SELECT DISTINCT payment_id, booking_id, amount FROM htl_payments) GROUP BY booking_id),
s AS (SELECT room_type, start_date AS a, end_date AS b, COALESCE(CAST(paid AS DOUBLE), 0) AS paid
      FROM htl_bookings JOIN htl_rooms USING (room_id) LEFT JOIN p USING (booking_id)
      WHERE htl_bookings.status IS NOT NULL AND htl_bookings.status <> 'CANCELLED'),
m AS (SELECT CAST(range AS TIMESTAMP) AS lo, CAST(range AS TIMESTAMP) + INTERVAL 1 MONTH AS hi
      FROM range((SELECT date_trunc('month', MIN(a)) FROM s)::TIMESTAMP, (SELECT MAX(GREATEST(a, b)) FROM s)::TIMESTAMP + INTERVAL 1 MONTH, INTERVAL 1 MONTH)),
x AS (SELECT strftime(lo, '%Y-%m') AS month, room_type, date_diff('day', lo, hi) AS days,
             CASE WHEN b > a THEN paid * epoch_us(LEAST(b, hi)) / (epoch_us(b) - epoch_us(a)) - paid * epoch_us(GREATEST(a, lo)) / (epoch_us(b) - epoch_us(a)) ELSE paid END AS part
      FROM s JOIN m ON a < hi AND (CASE WHEN b > a THEN b > lo ELSE a >= lo END))
SELECT month, x.room_type, MIN(days) * MIN(n) AS available_nights, SUM(part) AS revenue, SUM(part) / (MIN(days) * MIN(n)) AS revpar
FROM x JOIN (SELECT room_type, COUNT(*) AS n FROM htl_rooms GROUP BY room_type) r ON r.room_type = x.room_type GROUP BY month, x.room_type"""

# Appointments are counted anew at each midnight and each start: no running sums.
PEAK_LOAD_SQL = """
WITH b AS (SELECT DISTINCT booking_id, start_time AS a, end_time AS e FROM svc_bookings
           WHERE status IN ('PENDING', 'CONFIRMED', 'COMPLETED') AND start_time < end_time),
t AS (SELECT DISTINCT a AS moment FROM b UNION SELECT DISTINCT date_trunc('day', a) FROM b),
n AS (SELECT moment, COUNT(a) AS running FROM t LEFT JOIN b ON a <= moment AND e > moment GROUP BY moment),
s AS (SELECT CAST(a AS DATE) AS day, COUNT(*) AS starts FROM b GROUP BY 1)
SELECT day, ANY_VALUE(starts) AS starts, MAX(running) AS peak, ARG_MIN(moment, (-running, moment)) AS peak_at
FROM n JOIN s ON CAST(moment AS DATE) = day GROUP BY day"""
