"""Weekly cycles: each starts from what the one before published."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthbook.jobs import writes
from hearthbook.sources.tables import read_table

FEEDS = {"svc": {"members": "svc_member_requests", "bookings": "svc_booking_requests", "cancels": "svc_cancel_requests"},
         "htl": {"changes": "htl_booking_requests", "payments": "htl_payment_requests"}}


@pytest.fixture(scope="module", params=["svc", "htl"])
def cycles(request, spark, odd, tmp_path_factory):
    """The model, its weekly summary, and its snapshots in their order."""
    out = tmp_path_factory.mktemp(request.param)
    job = writes.svc_successive_cycles if request.param == "svc" else writes.htl_successive_cycles
    rows = job(spark, odd, out=str(out)).collect()
    return request.param, rows, [str(s) for s in sorted((out / request.param / "snapshots").iterdir())]


def test_every_request_is_decided_in_its_week(spark, odd, cycles):
    model, rows, snapshots = cycles
    assert len(rows) == len(snapshots) > 1 and [r.week_start for r in rows] == sorted({r.week_start for r in rows})
    for prefix, feed in FEEDS[model].items():
        weeks = {}
        for r in read_table(spark, odd, feed).select("request_seq", "received_at").distinct().collect():
            monday = r.received_at.date() - dt.timedelta(days=r.received_at.weekday())
            weeks[monday] = weeks.get(monday, 0) + 1
        done = "applied" if prefix == "changes" else "accepted"
        assert {r.week_start: r[f"{prefix}_{done}"] + r[f"{prefix}_rejected"] for r in rows if r.week_start in weeks} == weeks


def test_tables_continue_from_week_to_week(spark, odd, cycles):
    model, rows, snapshots = cycles
    read = lambda s, t: spark.read.parquet(f"{s}/{t}")
    if model == "svc":
        assert [r.bookings_rows for r in rows] == sorted(r.bookings_rows for r in rows)
        for before, after in zip(snapshots, snapshots[1:]):
            for table, key in (("svc_members", "member_id"), ("svc_bookings", "booking_id")):
                assert read(before, table).join(read(after, table), key, "left_anti").isEmpty()
        return
    grown = [r.audit_rows for r in rows]
    assert [b - a for a, b in zip([0, *grown], grown)] == [r.changes_applied for r in rows]
    for before, after in zip(snapshots, snapshots[1:]):
        assert read(before, "bookings_audit").exceptAll(read(after, "bookings_audit")).isEmpty()


def test_new_ids_are_never_used_or_named_elsewhere(spark, odd, cycles):
    model, rows, snapshots = cycles
    booking_ids = [read_table(spark, odd, f).select("booking_id") for f in FEEDS[model].values() if f != "svc_member_requests"]
    stored = read_table(spark, odd, f"{model}_bookings").select("booking_id")
    named = {r[0] for part in [stored, *booking_ids] for r in part.distinct().collect()} - {None}
    last = spark.read.parquet(f"{snapshots[-1]}/{model}_bookings")
    new = {r[0] for r in last.select("booking_id").collect()} - named
    assert new and min(new) > max(named)
    if model == "htl":
        used = [r[0] for s in snapshots for r in spark.read.parquet(f"{s}/htl_bookings").select("booking_id").distinct().collect()]
        payments = {r[0] for r in spark.read.parquet(f"{snapshots[-1]}/htl_payments").select("payment_id").collect()}
        audits = {r[0] for r in spark.read.parquet(f"{snapshots[-1]}/bookings_audit").select(F.col("audit_id")).collect()}
        assert not (set(used) & payments or set(used) & audits or payments & audits)
