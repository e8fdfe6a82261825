"""Plan shape: no pair-everything joins or row-at-a-time Python, and results that
do not depend on how many partitions a shuffle uses."""

import pytest

from pyspark.sql import functions as F

from hearthbook.jobs import hotel, quality, service
from hearthbook.operators.dedupe import distinct_rows
from hearthbook.operators.intervals import within_reach
from hearthbook.plans import hotel_writes as hw
from hearthbook.plans import service_writes as sw
from hearthbook.sources.tables import read_table

ANALYTICS = [getattr(service, n) for n in dir(service) if n.startswith("svc_")] + \
            [getattr(hotel, n) for n in dir(hotel) if n.startswith("htl_") and n != "htl_cancellation_risk"] + \
            [quality.svc_row_violations, quality.htl_row_violations, quality.svc_duplicate_keys,
             quality.htl_duplicate_keys, quality.svc_orphan_references, quality.htl_orphan_references]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("job", ANALYTICS, ids=[j.__name__ for j in ANALYTICS])
def test_no_cartesian_or_row_udf(spark, sf0001, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [f for f in FORBIDDEN if f in plan]


def test_admission_independent_of_partition_count(spark, odd):
    reqs, members, bookings = (read_table(spark, odd, t) for t in
                               ("svc_booking_requests", "svc_members", "svc_bookings"))
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        outcomes, new = sw.admit_booking_requests(reqs, members, bookings)
        results.append((sorted(map(tuple, outcomes.collect())), sorted(map(tuple, new.collect()))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_range_of_a_feed_reaches_the_scan(spark, odd):
    bookings, feed = (read_table(spark, odd, t) for t in ("svc_bookings", "svc_booking_requests"))
    near = within_reach(bookings, "start_time", "end_time", feed, "start_time", "end_time")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = near._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "LessThan(start_time" in pushed and "GreaterThan(end_time" in pushed
    low, high = feed.selectExpr("min(start_time)", "max(end_time)").first()
    rows = bookings.select("start_time", "end_time").collect()
    assert near.count() == sum(r[0] is not None and r[1] is not None and r[0] < high and r[1] > low for r in rows)
    assert within_reach(bookings, "start_time", "end_time", feed.limit(0), "start_time", "end_time").count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_changes_are_applied_in_one_pass_over_the_stays(spark, odd):
    """One branch for each kind of change would put the ids of all stays into few tasks."""
    reqs, rooms, bookings, payments = (read_table(spark, odd, f"htl_{t}") for t in ("booking_requests", "rooms", "bookings", "payments"))
    changes, new = hw.apply_booking_changes(reqs, rooms, bookings, payments)
    assert _plan(new).count("FileScan parquet") == 1
    # A change set that creates, alters and deletes, against the same done by hand.
    rows = {r.booking_id: r for r in bookings.collect()}
    for c in sorted(changes.filter("applied").collect(), key=lambda c: c.request_seq):
        rows.pop(c.booking_id, None)
        if c.after is not None:
            rows[c.booking_id] = c.after
    assert {c.action for c in changes.filter("applied").collect()} == {"CREATE", "UPDATE", "DELETE"}
    assert sorted(map(repr, map(tuple, new.collect()))) == sorted(repr(tuple(r)) for r in rows.values())


def test_protected_parents_are_counted_without_joins(spark, odd):
    assert "Join" not in _plan(quality.protected_parents(spark, odd))


def test_distinct_rows_tell_null_columns_apart(spark):
    rows = [(1, None, "x", 2), (1, "x", None, 2), (1, "x", None, 2), (1, "", None, 2), (1, None, None, 2), (None, "x", None, 2), (2, "x", None, None)]
    df = spark.createDataFrame(rows, "k long, a string, b string, n int")
    got = distinct_rows(df, ["k"])
    assert got.columns == ["k"]
    assert sorted(got.groupBy("k").count().collect(), key=str) == sorted(df.distinct().groupBy("k").agg(F.count(F.lit(1))).collect(), key=str)
