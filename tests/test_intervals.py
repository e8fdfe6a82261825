"""Overlap joins against comparing every pair, with intervals from seconds to millennia."""

import datetime as dt
import random

import pytest

from hearthbook.operators import intervals
from hearthbook.sources.tables import read_table

DAY = dt.datetime(2025, 1, 1)
FOREVER = dt.datetime(9999, 12, 31)


def made_up(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = DAY + dt.timedelta(minutes=rng.randrange(60 * 24 * 90))
        length = rng.choice([0, -45, 1, 30, 60, 90, 60 * 24 * 3, 60 * 24 * 40, 60 * 24 * 900])
        rows.append((i, rng.choice([1, 1, 1, 2, 3]), start, start + dt.timedelta(minutes=length)))
    return rows + [(n, 1, DAY, FOREVER), (n + 1, 2, dt.datetime(1, 1, 2), DAY + dt.timedelta(days=9)),
                   (n + 2, 1, None, FOREVER), (n + 3, 1, DAY, None), (n + 4, None, DAY, FOREVER)]


def frame(spark, rows, suffix):
    return spark.createDataFrame(rows, f"id{suffix} long, k long, s{suffix} timestamp_ntz, e{suffix} timestamp_ntz")


def meets(a, b):
    return None not in (*a, *b) and a[1] == b[1] and a[2] < b[3] and b[2] < a[3]


@pytest.mark.parametrize("width", [60, 86400, None])
def test_join_equals_comparing_every_pair(spark, width):
    left, right = made_up(1, 120), made_up(2, 150)
    found = intervals.overlap_join(frame(spark, left, "a"), frame(spark, right, "b"), "k", "sa", "ea", "sb", "eb", width)
    assert sorted((r.ida, r.idb) for r in found.collect()) == sorted((a[0], b[0]) for a in left for b in right if meets(a, b))


@pytest.mark.parametrize("width", [60, 86400, None])
def test_pairs_equal_comparing_every_pair(spark, width):
    rows = made_up(3, 150)
    found = intervals.self_overlap_pairs(frame(spark, rows, ""), "k", "id", "s", "e", width)
    assert sorted((r.id_a, r.id_b) for r in found.collect()) == sorted((a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and meets(a, b))


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_no_overlapping_row_is_left_out(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(intervals, "BROADCAST_ROWS", broadcast_rows)
    stored, feed = made_up(4, 300), made_up(5, 6)
    for asked in (feed, feed[:6], [(0, 3, DAY, DAY + dt.timedelta(hours=1))]):
        near = {r.id for r in intervals.near_rows(frame(spark, stored, ""), "k", "s", "e", frame(spark, asked, "b"), "sb", "eb").collect()}
        assert {a[0] for a in stored for b in asked if meets(a, b)} <= near
    assert len(near) < 40  # one short request: only rows of its key around that day
    assert intervals.near_rows(frame(spark, stored, ""), "k", "s", "e", frame(spark, [], "b"), "sb", "eb").count() == 0


def test_an_endless_interval_is_a_few_rows(spark):
    endless = frame(spark, [(1, 1, DAY, FOREVER)], "")
    level = intervals._level("s", "e", 60)
    top = endless.select(level).first()[0]
    assert top < intervals.LEVELS
    placed = intervals._place(endless, "s", "e", intervals._meeting_places(level, 60, 1, {top}, {0, top}))
    assert placed.count() <= 2 * (intervals.SPAN + 1)


def test_a_feed_with_far_ends_reads_few_stored_bookings(spark, sf001):
    bookings = read_table(spark, sf001, "svc_bookings").filter("status in ('PENDING', 'CONFIRMED') and start_time < end_time")
    ends = bookings.selectExpr("min(start_time) low", "max(end_time) high").first()
    hour = dt.timedelta(hours=1)
    feed = frame(spark, [(1, 1042, ends.low, ends.low + hour), (2, 1042, ends.high - hour, ends.high)], "b").withColumnRenamed("k", "member_id")
    near = intervals.near_rows(bookings, "member_id", "start_time", "end_time", feed, "sb", "eb")
    assert 0 < near.count() < bookings.count() / 100
