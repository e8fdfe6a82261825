"""Busy emails and members: settled by joins, equal to a one-at-a-time replay. All members are made up."""

import datetime as dt
import random

import pytest

import sequential
from hearthbook.plans import service_writes as sw
from hearthbook.plans.settling import settle_requests

MEMBERS = ("member_id long, email string, full_name string, phone string, status string, created_at timestamp_ntz, updated_at timestamp_ntz")
REQUESTS = ("request_seq long, member_id long, email string, full_name string, phone string, status string, received_at timestamp_ntz")
NOW = dt.datetime(2025, 9, 1)


def _tables(spark, members, requests):
    return (spark.createDataFrame([(m, e, "N", None, s, NOW, None) for m, e, s in members], MEMBERS),
            spark.createDataFrame([(q, m, e, "N", None, s, NOW) for q, m, e, s in requests], REQUESTS))


def _outcomes(members, requests, **options):
    outcomes, _ = sw.upsert_members(members, requests, **options)
    return {r.request_seq: (r.action, r.accepted, r.error_code, r.old_status) for r in outcomes.collect()}


def _replay(members, requests):
    return sequential.upsert([r.asDict() for r in requests.collect()], [r.asDict() for r in members.collect()])


@pytest.mark.parametrize("seed", range(4))
def test_random_feeds_match_sequential_replay(spark, seed):
    rng = random.Random(seed)
    emails = [f"e{i}" for i in range(12)]
    members = [(m, rng.choice(emails), rng.choice(["ACTIVE", "SUSPENDED", None])) for m in range(1, 9)]
    requests = [(q, rng.choice([None, *range(1, 14)]), rng.choice([*emails, "e1", "e1", "e1", "free", None]),
                 rng.choice(["ACTIVE", "INACTIVE", None, "WRONG"])) for q in range(1, 150)]
    members, requests = _tables(spark, members, requests)
    assert _outcomes(members, requests, busy_requests=3) == _replay(members, requests)


def test_few_requests_of_a_busy_email_or_member_are_replayed(spark):
    hot = [(q, q % 7 * 100 or None, "shared", "ACTIVE") for q in range(1, 2001)]  # taken once, then refused
    own = [(q, 2, "two", ["ACTIVE", "INACTIVE"][q % 2]) for q in range(2001, 3001)]  # a member who keeps the email
    handed_on = [(500, 1, "one-b", "ACTIVE"), (1500, 1, "one-c", "ACTIVE")]
    asked = [(q, None, "one", "ACTIVE") for q in range(4001, 5001)]
    taken = {q for q, *_ in handed_on}
    requests = [r for r in hot if r[0] not in taken] + own + handed_on + asked
    members, requests = _tables(spark, [(1, "one", "ACTIVE"), (2, "two", "SUSPENDED")], requests)
    settled = settle_requests(requests, members.select("member_id", "email", "status"), most=10)
    assert settled.count() == settled.distinct().count() >= requests.count() - 20
    assert _outcomes(members, requests, busy_requests=10) == _replay(members, requests)


def test_feeds_without_rows(spark):
    members, requests = _tables(spark, [(1, "one", "ACTIVE")], [])
    assert _outcomes(members, requests, busy_requests=0) == {}
    assert settle_requests(requests, members, most=0).count() == 0
