"""Plain SQL for the detail tables, used to cross-check them."""

MEMBER_ACTIVITY_DETAIL_SQL = """
WITH b AS (SELECT DISTINCT booking_id, member_id, start_time, end_time, status FROM svc_bookings
           WHERE start_time >= TIMESTAMP '2025-08-02 00:00:00' AND start_time < TIMESTAMP '2025-09-02 00:00:00'),
i AS (SELECT *, CAST(quantity AS DECIMAL(18,2)) * unit_price * (100 - discount_pct) / 100 AS line_total FROM svc_booking_items),
t AS (SELECT booking_id, SUM(line_total) AS booking_total FROM i GROUP BY booking_id)
SELECT m.member_id,
       ROW_NUMBER() OVER (PARTITION BY m.member_id ORDER BY start_time, b.booking_id, service_name NULLS FIRST, booking_item_id) AS line_no,
       full_name, b.booking_id, start_time, end_time, b.status, COALESCE(booking_total, 0) AS booking_total,
       booking_item_id, service_name, quantity, unit_price, discount_pct, line_total
FROM b JOIN svc_members m ON m.member_id = b.member_id
LEFT JOIN i ON i.booking_id = b.booking_id LEFT JOIN t ON t.booking_id = b.booking_id"""

MEMBER_STATEMENT_SQL = """
WITH ids AS (SELECT member_id FROM htl_members UNION SELECT member_id FROM htl_bookings WHERE member_id IS NOT NULL),
p AS (SELECT DISTINCT payment_id, booking_id, amount, paid_date, method FROM htl_payments)
SELECT ids.member_id,
       ROW_NUMBER() OVER (PARTITION BY ids.member_id ORDER BY start_date DESC NULLS LAST, b.booking_id, paid_date NULLS LAST, payment_id) AS line_no,
       full_name AS member_name, b.booking_id, room_id, start_date, end_date, b.status, payment_id, amount, paid_date, method,
       CASE WHEN m.member_id IS NULL THEN 'No such member: ' || ids.member_id END AS message
FROM ids LEFT JOIN htl_members m ON m.member_id = ids.member_id
LEFT JOIN htl_bookings b ON b.member_id = m.member_id LEFT JOIN p ON p.booking_id = b.booking_id"""

_REFERENCES = [("svc_members", "member_id", "svc_bookings"), ("svc_bookings", "booking_id", "svc_booking_items"),
               ("htl_members", "member_id", "htl_bookings"), ("htl_rooms", "room_id", "htl_bookings"),
               ("htl_bookings", "booking_id", "htl_payments")]

PROTECTED_PARENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{parent}' AS parent_table, {key} AS parent_id, '{child}' AS child_table, COUNT(*) AS children "
    f"FROM (SELECT DISTINCT * FROM {child}) WHERE {key} IN (SELECT {key} FROM {parent}) GROUP BY {key}"
    for parent, key, child in _REFERENCES)
