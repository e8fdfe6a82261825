"""Merging of duplicate members against a plain version that compares all pairs."""

import datetime as dt
import random

from hearthbook.jobs import writes
from hearthbook.plans.merging import clashing_groups, merge_duplicate_members
from hearthbook.sources.snapshot import latest_snapshot
from hearthbook.sources.tables import read_table

LIVE = ("PENDING", "CONFIRMED")


def overlap(a, b):
    return a.start_time < b.end_time and b.start_time < a.end_time


def replay(members, bookings):
    bookings = {b.booking_id: b for b in bookings}.values()
    groups = {}
    for m in {m.member_id: m for m in members}.values():
        if (m.email or "").strip(" "):
            groups.setdefault(m.email.strip(" ").lower(), []).append(m)
    out = {}
    for group in groups.values():
        if len(group) < 2:
            continue
        best = min(group, key=lambda m: (m.status != "ACTIVE", m.member_id))
        ids = {m.member_id for m in group}
        live = [b for b in bookings if b.member_id in ids and b.status in LIVE]
        apart = any(a.member_id != b.member_id and overlap(a, b) for a in live for b in live)
        apart = apart or (best.status != "ACTIVE" and any(b.member_id != best.member_id for b in live))
        for m in group:
            if m is not best:
                out[m.member_id] = (best.member_id, not apart, sum(b.member_id == m.member_id for b in bookings))
    return out


def test_equals_plain_version(spark, odd, tmp_path):
    members, bookings = read_table(spark, odd, "svc_members"), read_table(spark, odd, "svc_bookings")
    got = {r.member_id: (r.survivor_id, r.merged, r.bookings) for r in writes.svc_merge_duplicate_members(spark, odd, out=str(tmp_path)).collect()}
    assert got == replay(members.collect(), bookings.collect()) and got
    snap = latest_snapshot(spark, str(tmp_path), "svc_merge")
    gone = {i for i, (_, merged, _) in got.items() if merged}
    kept = {r.member_id for r in spark.read.parquet(f"{snap}/svc_members").collect()}
    assert kept == {r.member_id for r in members.collect()} - gone
    owners = {r.booking_id: r.member_id for r in spark.read.parquet(f"{snap}/svc_bookings").collect()}
    assert owners == {b.booking_id: got[b.member_id][0] if b.member_id in gone else b.member_id for b in bookings.collect()}


def test_many_small_groups(spark):
    """Members and bookings made up for the test, reversed and empty intervals among them."""
    random.seed(4)
    day = dt.datetime(2025, 1, 1)
    people = [(i, random.choice([" a{}@x.org", "A{}@X.org ", "a{}@x.org"]).format(i % 60), "n", None, random.choice(["ACTIVE"] * 3 + ["INACTIVE"]), day, None)
              for i in range(200)] + [(900, "  ", "n", None, "ACTIVE", day, None), (901, "", "n", None, "ACTIVE", day, None)]
    held = []
    for i in range(300):
        start = day + dt.timedelta(hours=random.randrange(400))
        held.append((i, random.randrange(200), start, start + dt.timedelta(hours=random.choice([-30, -1, 0, 1, 2, 50])), random.choice(["PENDING", "CONFIRMED", "CANCELLED"]), None, day, None))
    members = spark.createDataFrame(people, "member_id long, email string, full_name string, phone string, status string, created_at timestamp_ntz, updated_at timestamp_ntz")
    bookings = spark.createDataFrame(held, "booking_id long, member_id long, start_time timestamp_ntz, end_time timestamp_ntz, status string, cancellation_reason string, created_at timestamp_ntz, updated_at timestamp_ntz")
    outcomes, _, _ = merge_duplicate_members(members, bookings)
    got = {r.member_id: (r.survivor_id, r.merged, r.bookings) for r in outcomes.collect()}
    assert got == replay(members.collect(), bookings.collect()) and len({merged for _, merged, _ in got.values()}) == 2
    intervals = bookings.selectExpr("member_id % 40 as group_id", "member_id", "start_time", "end_time")
    rows = intervals.collect()
    expected = {a.group_id for a in rows for b in rows if a.group_id == b.group_id and a.member_id != b.member_id and overlap(a, b)}
    for width in (3600, 86400):
        assert {r.group_id for r in clashing_groups(intervals, width).collect()} == expected
