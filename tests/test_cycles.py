"""Laws of the daily write cycles, read back from the published snapshots."""

from pyspark.sql import functions as F

from hearthbook.jobs import writes
from hearthbook.sources.snapshot import latest_snapshot
from hearthbook.sources.tables import read_table


def _distinct(spark, path, name):
    return read_table(spark, path, name).select("request_seq").distinct().count()


def test_hotel_cycle_laws(spark, odd, tmp_path):
    out = str(tmp_path)
    counts = {r.table_name: r.row_count for r in writes.htl_daily_write_cycle(spark, odd, out=out).collect()}
    snap = latest_snapshot(spark, out, "htl")
    read = lambda t: spark.read.parquet(f"{snap}/{t}")
    for name, n in counts.items():
        assert read(name).count() == n
    bookings, payments, audit = read("htl_bookings"), read("htl_payments"), read("bookings_audit")
    ids = (bookings.select(F.col("booking_id").alias("id"))
           .unionByName(payments.select(F.col("payment_id").alias("id")))
           .unionByName(audit.select(F.col("audit_id").alias("id"))))
    assert ids.count() == ids.distinct().count()
    assert bookings.count() == bookings.select("booking_id").distinct().count()
    # Accepted plus rejected equals distinct requests, per feed.
    booking_rejects = read("rejects_booking_requests").count()
    assert audit.count() + booking_rejects == _distinct(spark, odd, "htl_booking_requests")
    stored = read_table(spark, odd, "htl_payments").select("payment_id").distinct().count()
    assert (payments.count() - stored) + read("rejects_payment_requests").count() == \
        _distinct(spark, odd, "htl_payment_requests")


def test_cycles_continue_from_their_own_snapshot(spark, odd, tmp_path):
    """The same feeds once more, on the snapshot that the first cycle published."""
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    writes.htl_daily_write_cycle(spark, odd, out=first)
    before = latest_snapshot(spark, first, "htl")
    writes.htl_daily_write_cycle(spark, odd, out=second, state=before)
    after = latest_snapshot(spark, second, "htl")
    old, new = (spark.read.parquet(f"{s}/bookings_audit") for s in (before, after))
    assert new.count() > old.count() and old.exceptAll(new).isEmpty()
    counter = spark.read.json(f"{before}/_manifest").agg(F.max("next_id")).first()[0]
    added = new.join(old, "audit_id", "left_anti")
    assert added.agg(F.min("audit_id")).first()[0] >= counter
    read = lambda t, c: spark.read.parquet(f"{after}/{t}").select(F.col(c).alias("id"))
    ids = read("htl_bookings", "booking_id").unionByName(read("htl_payments", "payment_id")).unionByName(read("bookings_audit", "audit_id"))
    assert ids.count() == ids.distinct().count()
    out = str(tmp_path / "svc")
    writes.svc_daily_write_cycle(spark, odd, out=out)
    counts = writes.svc_daily_write_cycle(spark, odd, out=out, state=latest_snapshot(spark, out, "svc")).collect()
    assert all(r.row_count for r in counts)


def test_service_cycle_laws(spark, odd, tmp_path):
    out = str(tmp_path)
    counts = {r.table_name: r.row_count for r in writes.svc_daily_write_cycle(spark, odd, out=out).collect()}
    snap = latest_snapshot(spark, out, "svc")
    read = lambda t: spark.read.parquet(f"{snap}/{t}")
    assert counts == {t: read(t).count() for t in ("svc_members", "svc_bookings", "svc_booking_items")}
    bookings = read("svc_bookings")
    assert bookings.count() == bookings.select("booking_id").distinct().count()
    members = read("svc_members")
    assert members.count() == members.select("member_id").distinct().count()
    assert read("svc_booking_items").count() == read_table(spark, odd, "svc_booking_items").count()
    cancelled = read("deactivation_cancellations").select("booking_id")
    assert bookings.join(cancelled, "booking_id").filter(F.col("status") != "CANCELLED").count() == 0
