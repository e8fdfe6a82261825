"""Plain SQL statements of the data-quality checks, written independently of the
DataFrame plans and run on another engine over the same tables to check them."""


def _violations(table: str, key: str, checks: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, {key} AS row_id, '{rule}' AS rule FROM (SELECT DISTINCT * FROM {table}) "
             f"WHERE {cond}" for rule, cond in checks]
    return "\nUNION\n".join(parts)


SVC_ROW_VIOLATIONS_SQL = "\nUNION\n".join([
    _violations("svc_members", "member_id", [
        ("email_not_null", "email IS NULL"), ("full_name_not_null", "full_name IS NULL"),
        ("status_not_null", "status IS NULL"), ("created_at_not_null", "created_at IS NULL"),
        ("email_length", "length(email) > 255"), ("full_name_length", "length(full_name) > 200"),
        ("phone_length", "length(phone) > 50"), ("status_length", "length(status) > 20"),
        ("status_allowed", "status NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED')")]),
    _violations("svc_bookings", "booking_id", [
        ("member_id_not_null", "member_id IS NULL"), ("start_time_not_null", "start_time IS NULL"),
        ("end_time_not_null", "end_time IS NULL"), ("status_not_null", "status IS NULL"),
        ("created_at_not_null", "created_at IS NULL"), ("status_length", "length(status) > 20"),
        ("cancellation_reason_length", "length(cancellation_reason) > 4000"),
        ("status_allowed", "status NOT IN ('PENDING', 'CONFIRMED', 'CANCELLED', 'COMPLETED')"),
        ("start_before_end", "start_time >= end_time")]),
    _violations("svc_booking_items", "booking_item_id", [
        ("booking_item_id_not_null", "booking_item_id IS NULL"), ("booking_id_not_null", "booking_id IS NULL"),
        ("service_name_not_null", "service_name IS NULL"), ("quantity_not_null", "quantity IS NULL"),
        ("unit_price_not_null", "unit_price IS NULL"), ("discount_pct_not_null", "discount_pct IS NULL"),
        ("service_name_length", "length(service_name) > 200"), ("quantity_range", "quantity <= 0"),
        ("unit_price_range", "unit_price < 0"), ("discount_pct_range", "discount_pct < 0 OR discount_pct > 100")]),
])

HTL_ROW_VIOLATIONS_SQL = "\nUNION\n".join([
    _violations("htl_members", "member_id", [
        ("full_name_not_null", "full_name IS NULL"), ("email_not_null", "email IS NULL"),
        ("full_name_length", "length(full_name) > 100"), ("email_length", "length(email) > 255"),
        ("membership_level_length", "length(membership_level) > 20"), ("status_length", "length(status) > 20"),
        ("membership_level_allowed", "membership_level NOT IN ('STANDARD', 'SILVER', 'GOLD', 'PLATINUM')"),
        ("status_allowed", "status NOT IN ('ACTIVE', 'INACTIVE')")]),
    _violations("htl_rooms", "room_id", [
        ("room_number_not_null", "room_number IS NULL"), ("room_type_not_null", "room_type IS NULL"),
        ("capacity_not_null", "capacity IS NULL"), ("base_rate_not_null", "base_rate IS NULL"),
        ("room_number_length", "length(room_number) > 10"), ("room_type_length", "length(room_type) > 20"),
        ("status_length", "length(status) > 20"),
        ("room_type_allowed", "room_type NOT IN ('STANDARD', 'DELUXE', 'SUITE')"),
        ("status_allowed", "status NOT IN ('AVAILABLE', 'MAINTENANCE', 'UNAVAILABLE')"),
        ("capacity_range", "capacity < 1 OR capacity > 10")]),
    _violations("htl_bookings", "booking_id", [
        ("member_id_not_null", "member_id IS NULL"), ("room_id_not_null", "room_id IS NULL"),
        ("start_date_not_null", "start_date IS NULL"), ("end_date_not_null", "end_date IS NULL"),
        ("num_guests_not_null", "num_guests IS NULL"), ("status_length", "length(status) > 20"),
        ("cancel_reason_length", "length(cancel_reason) > 200"),
        ("status_allowed", "status NOT IN ('CONFIRMED', 'CHECKED_IN', 'CHECKED_OUT', 'CANCELLED')"),
        ("num_guests_range", "num_guests < 1 OR num_guests > 10")]),
    _violations("htl_payments", "payment_id", [
        ("booking_id_not_null", "booking_id IS NULL"), ("amount_not_null", "amount IS NULL"),
        ("method_length", "length(method) > 20"), ("note_length", "length(note) > 200"),
        ("method_allowed", "method NOT IN ('CARD', 'CASH', 'TRANSFER', 'VOUCHER')"), ("amount_range", "amount < 0")]),
])


def _dups(table: str, key_name: str, expr: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key_name}' AS key_name, CAST({expr} AS VARCHAR) AS key_value, "
            f"COUNT(*) AS rows FROM (SELECT DISTINCT * FROM {table}) WHERE {expr} IS NOT NULL "
            f"GROUP BY {expr} HAVING COUNT(*) > 1")


SVC_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dups("svc_members", "member_id", "member_id"), _dups("svc_members", "email", "email"),
    _dups("svc_members", "email_normalized", "lower(trim(email))"),
    _dups("svc_bookings", "booking_id", "booking_id"), _dups("svc_booking_items", "booking_item_id", "booking_item_id"),
])

HTL_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dups("htl_members", "member_id", "member_id"), _dups("htl_members", "email", "email"),
    _dups("htl_rooms", "room_id", "room_id"), _dups("htl_rooms", "room_number", "room_number"),
    _dups("htl_bookings", "booking_id", "booking_id"), _dups("htl_payments", "payment_id", "payment_id"),
])

SVC_ORPHAN_REFERENCES_SQL = """
SELECT DISTINCT 'bookings_member_fk' AS relation, booking_id AS child_id, member_id AS parent_id
FROM svc_bookings WHERE member_id NOT IN (SELECT member_id FROM svc_members)
UNION ALL
SELECT DISTINCT 'booking_items_booking_fk', booking_item_id, booking_id
FROM svc_booking_items WHERE booking_id NOT IN (SELECT booking_id FROM svc_bookings)"""

HTL_ORPHAN_REFERENCES_SQL = """
SELECT DISTINCT 'bookings_member_fk' AS relation, booking_id AS child_id, member_id AS parent_id
FROM htl_bookings WHERE member_id NOT IN (SELECT member_id FROM htl_members)
UNION ALL
SELECT DISTINCT 'bookings_room_fk', booking_id, room_id FROM htl_bookings
WHERE room_id NOT IN (SELECT room_id FROM htl_rooms)
UNION ALL
SELECT DISTINCT 'payments_booking_fk', payment_id, booking_id FROM htl_payments
WHERE booking_id NOT IN (SELECT booking_id FROM htl_bookings)"""

CONFORM_MEMBER_REQUESTS_SQL = """
SELECT DISTINCT request_seq, member_id, NULLIF(email, '') AS email, NULLIF(full_name, '') AS full_name,
       NULLIF(phone, '') AS phone, COALESCE(NULLIF(status, ''), 'ACTIVE') AS status,
       COALESCE(length(NULLIF(email, '')) <= 255, true) AND COALESCE(length(NULLIF(full_name, '')) <= 200, true)
         AND COALESCE(length(NULLIF(phone, '')) <= 50, true) AS length_ok,
       NULLIF(email, '') IS NOT NULL AND NULLIF(full_name, '') IS NOT NULL AS not_null_ok
FROM svc_member_requests"""

