"""Write rules that need no replay, against independent SQL on both datasets."""

import pytest

from compare import assert_same_rows
from hearthbook.jobs import writes
from hearthbook.plans import writes_sql as q

CASES = [
    (writes.svc_validate_booking_requests, q.VALIDATE_BOOKING_REQUESTS_SQL, ["request_seq"]),
    (writes.htl_validate_booking_changes, q.VALIDATE_BOOKING_CHANGES_SQL, ["request_seq"]),
    (writes.svc_cancel_bookings, q.CANCEL_BOOKINGS_SQL, ["request_seq"]),
    (writes.htl_add_payments, q.ADD_PAYMENTS_SQL, ["request_seq"]),
    (writes.svc_member_overlap_pairs, q.MEMBER_OVERLAP_PAIRS_SQL, ["booking_a", "booking_b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd, job, sql, key, folder):
    path = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, path), path, sql, key)
