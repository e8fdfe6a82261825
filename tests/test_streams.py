"""Streams fed late, repeated and split across files, stopped and restarted,
against the batch result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.jobs import streams
from hearthbook.plans import hotel_writes as hw
from hearthbook.plans import service_writes as sw
from hearthbook.sources.tables import read_table


def _deliver(spark, path, name, folder, pieces=3):
    """Write the feed as arrival files in received_at order (which is not
    request_seq order), with every tenth row delivered twice."""
    df = read_table(spark, path, name)
    repeats = df.filter(F.col("request_seq") % 10 == 0)
    ordered = df.unionByName(repeats).withColumn(
        "_piece", F.ntile(pieces).over(Window.orderBy("received_at", "request_seq")))
    files = []
    for i in range(1, pieces + 1):
        target = f"{folder}/staging/part{i}"
        ordered.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(target)
        files.append(target)
    return files


def _arrive(spark, staged, inbox, i):
    spark.read.parquet(staged).coalesce(1).write.parquet(f"{inbox}/batch{i}")


@pytest.mark.parametrize("kind", ["payments", "bookings"])
def test_stream_restart_equals_batch(spark, odd, tmp_path, kind):
    name = "htl_payment_requests" if kind == "payments" else "svc_booking_requests"
    staged = _deliver(spark, odd, name, str(tmp_path))
    inbox = str(tmp_path / "inbox")
    state = str(tmp_path / "state")
    job = streams.htl_payment_stream if kind == "payments" else streams.svc_booking_request_stream
    for i in (0, 1):
        _arrive(spark, staged[i], inbox, i)
    job(spark, odd, source=f"{inbox}/*/*.parquet", state_root=state, finish=False)  # stops early
    _arrive(spark, staged[2], inbox, 2)
    got = job(spark, odd, source=f"{inbox}/*/*.parquet", state_root=state, finish=True)
    assert got.count() == got.select("request_seq").distinct().count()
    if kind == "payments":
        batch, _ = hw.add_payments(read_table(spark, odd, "htl_bookings"), read_table(spark, odd, "htl_payments"),
                                   read_table(spark, odd, name))
        cols = ["request_seq", "accepted", "error_code", "error_message", "method"]
        ids = got.filter("accepted").select("payment_id")
        assert ids.distinct().count() == ids.count()
        top = read_table(spark, odd, "htl_payments").agg(F.max("payment_id")).first()[0]
        assert ids.filter(F.col("payment_id") <= top).count() == 0
    else:
        batch, _ = sw.admit_booking_requests(read_table(spark, odd, name), read_table(spark, odd, "svc_members"),
                                             read_table(spark, odd, "svc_bookings"))
        cols = ["request_seq", "action", "accepted", "error_code", "error_message"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


@pytest.mark.parametrize("job, name", [
    (streams.htl_payment_stream, "htl_payment_requests"), (streams.svc_booking_request_stream, "svc_booking_requests"),
    (streams.svc_member_request_stream, "svc_member_requests"), (streams.htl_audit_stream, "htl_booking_requests")])
def test_resuming_after_the_end_decides_every_request(spark, sf0001, tmp_path, job, name):
    """The second half holds later requests and one that comes late, with the smallest number."""
    feed = read_table(spark, sf0001, name).dropDuplicates(["request_seq"])
    bounds = feed.agg(F.min("request_seq"), F.expr("percentile_disc(0.5) within group (order by request_seq)")).first()
    first = (F.col("request_seq") > bounds[0]) & (F.col("request_seq") <= bounds[1])
    inbox, state = str(tmp_path / "inbox"), str(tmp_path / "state")
    for part, rows in (("a", feed.filter(first)), ("b", feed.filter(~first))):
        rows.coalesce(1).write.parquet(f"{inbox}/{part}")
        got = job(spark, sf0001, source=f"{inbox}/*/*.parquet", state_root=state)
    decided = spark.read.parquet(f"{state}/v*/decided")
    assert sorted(decided.collect()) == sorted(feed.select("request_seq").collect())
    seqs = [r.request_seq for r in got.select("request_seq").collect()]
    assert len(seqs) == len(set(seqs)) and (job is streams.htl_audit_stream or len(seqs) == feed.count())


def _split(spark, path, name, folder, pieces=3):
    df = read_table(spark, path, name)
    col = df.columns[0]
    out = []
    for i in range(pieces):
        target = f"{folder}/{name}/part{i}"
        df.filter(F.abs(F.xxhash64(col)) % pieces == i).coalesce(1).write.parquet(target)
        out.append(target)
    return out


def test_member_value_incremental_equals_full(spark, odd, tmp_path):
    from hearthbook.plans import service_analytics as sa

    # Items arrive first, bookings later and partly twice.
    items = _split(spark, odd, "svc_booking_items", str(tmp_path))
    bookings = _split(spark, odd, "svc_bookings", str(tmp_path))
    inbox_b, inbox_i = str(tmp_path / "in_b"), str(tmp_path / "in_i")
    state = str(tmp_path / "state")
    sources = {"bookings": f"{inbox_b}/*/*.parquet", "items": f"{inbox_i}/*/*.parquet"}
    for i, p in enumerate(items[:2]):
        spark.read.parquet(p).write.parquet(f"{inbox_i}/{i}")
    spark.read.parquet(bookings[0]).write.parquet(f"{inbox_b}/0")
    streams.svc_member_value_incremental(spark, odd, sources, state)
    spark.read.parquet(items[2]).write.parquet(f"{inbox_i}/2")
    for i, p in enumerate(bookings[1:] + bookings[:1], start=1):
        spark.read.parquet(p).write.parquet(f"{inbox_b}/{i}")
    got = streams.svc_member_value_incremental(spark, odd, sources, state)
    full = sa.member_value(*(read_table(spark, odd, t) for t in ("svc_members", "svc_bookings", "svc_booking_items")))
    cols = ["member_id", "lifetime_spend", "last_booking_at", "total_bookings", "value_segment"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))


def test_member_ltv_incremental_cancellation(spark, odd, tmp_path):
    from hearthbook.plans import hotel_analytics as ha

    payments = _split(spark, odd, "htl_payments", str(tmp_path))
    bookings = read_table(spark, odd, "htl_bookings")
    inbox_b, inbox_p = str(tmp_path / "in_b"), str(tmp_path / "in_p")
    state = str(tmp_path / "state")
    sources = {"bookings": f"{inbox_b}/*/*.parquet", "payments": f"{inbox_p}/*/*.parquet"}
    # First every stay arrives as not cancelled; the real status arrives later.
    bookings.withColumn("status", F.when(F.col("status") == "CANCELLED", F.lit("CONFIRMED"))
                        .otherwise(F.col("status"))).write.parquet(f"{inbox_b}/0")
    for i, p in enumerate(payments):
        spark.read.parquet(p).write.parquet(f"{inbox_p}/{i}")
    streams.htl_member_ltv_incremental(spark, odd, sources, state)
    bookings.filter(F.col("status") == "CANCELLED").write.parquet(f"{inbox_b}/1")
    got = streams.htl_member_ltv_incremental(spark, odd, sources, state)
    full = ha.member_ltv(*(read_table(spark, odd, t) for t in ("htl_members", "htl_bookings", "htl_payments")))
    cols = ["member_id", "total_bookings", "total_revenue", "last_booking_date"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))


def test_later_row_of_a_stay_wins_within_one_file(spark, odd, tmp_path):
    from hearthbook.plans import hotel_analytics as ha

    # Every stay arrives as confirmed first, and with its real status later in the same file.
    stays = read_table(spark, odd, "htl_bookings")
    both = stays.withColumn("status", F.lit("CONFIRMED")).withColumn("n", F.lit(0)).unionByName(stays.withColumn("n", F.lit(1)))
    both.repartition(1).sortWithinPartitions("n").drop("n").write.parquet(str(tmp_path / "in"))
    got = streams.htl_member_ltv_incremental(
        spark, odd, {"bookings": str(tmp_path / "in"), "payments": streams.table_glob(odd, "htl_payments")}, str(tmp_path / "state"))
    full = ha.member_ltv(*(read_table(spark, odd, t) for t in ("htl_members", "htl_bookings", "htl_payments")))
    cols = ["member_id", "total_bookings", "total_revenue", "last_booking_date"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))


@pytest.mark.parametrize("kind", ["members", "audit"])
def test_more_streams_restart_equal_batch(spark, odd, tmp_path, kind):
    name = "svc_member_requests" if kind == "members" else "htl_booking_requests"
    staged = _deliver(spark, odd, name, str(tmp_path))
    inbox, state = str(tmp_path / "inbox"), str(tmp_path / "state")
    job = streams.svc_member_request_stream if kind == "members" else streams.htl_audit_stream
    _arrive(spark, staged[0], inbox, 0)
    job(spark, odd, source=f"{inbox}/*/*.parquet", state_root=state, finish=False)
    for i in (1, 2):
        _arrive(spark, staged[i], inbox, i)
    got = job(spark, odd, source=f"{inbox}/*/*.parquet", state_root=state, finish=True)
    assert got.count() == got.select("request_seq").distinct().count()
    if kind == "members":
        batch, _ = sw.upsert_members(read_table(spark, odd, "svc_members"), read_table(spark, odd, name))
        cols = ["request_seq", "action", "accepted", "error_code", "error_message", "old_status", "new_status"]
        given = read_table(spark, odd, name).filter(F.col("member_id").isNotNull()).select("request_seq").distinct()
        assert sorted(map(tuple, got.join(given, "request_seq").select("request_seq", "member_id").collect())) == \
            sorted(map(tuple, batch.join(given, "request_seq").select("request_seq", "member_id").collect()))
    else:
        changes, _ = hw.apply_booking_changes(read_table(spark, odd, name), read_table(spark, odd, "htl_rooms"),
                                              read_table(spark, odd, "htl_bookings"),
                                              read_table(spark, odd, "htl_payments"))
        batch = hw.audit_rows(changes, 10 ** 12)
        cols = ["request_seq", "action", "old_status", "new_status", "old_start_date", "old_end_date",
                "new_start_date", "new_end_date"]
        kept = got.filter(F.col("action") != "INSERT").select("request_seq", "booking_id")
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, batch.filter(F.col("action") != "INSERT")
                                                                 .select("request_seq", "booking_id").collect()))
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_small_files_share_a_batch_and_batches_store_only_what_arrived(spark, odd, tmp_path):
    bookings = read_table(spark, odd, "svc_bookings").dropDuplicates(["booking_id"])
    early = F.col("booking_id") % 10 != 0
    inbox, state = str(tmp_path / "in"), str(tmp_path / "state")
    sources = {"bookings": f"{inbox}/*/*.parquet", "items": streams.table_glob(odd, "svc_booking_items")}
    for part, rows in (("a", bookings.filter(early).repartition(5)), ("b", bookings.filter(~early).repartition(2))):
        rows.write.parquet(f"{inbox}/{part}")
        streams.svc_member_value_incremental(spark, odd, sources, state)
    folders = sorted(str(f) for f in (tmp_path / "state").glob("v*"))
    assert len(folders) == 2
    stored = [spark.read.parquet(f"{f}/booking_log").count() for f in folders]
    assert stored == [bookings.filter(early).count(), bookings.filter(~early).count()]


def test_stays_and_payments_in_many_small_files_take_one_batch(spark, odd, tmp_path):
    for name in ("htl_bookings", "htl_payments"):
        read_table(spark, odd, name).repartition(6).write.parquet(str(tmp_path / name))
    sources = {"bookings": f"{tmp_path}/htl_bookings/*.parquet", "payments": f"{tmp_path}/htl_payments/*.parquet"}
    streams.htl_member_ltv_incremental(spark, odd, sources, str(tmp_path / "state"))
    assert len(list((tmp_path / "state").glob("v*"))) == 1


@pytest.mark.parametrize("job, name", [
    (streams.htl_payment_stream, "htl_payment_requests"), (streams.svc_member_request_stream, "svc_member_requests"), (streams.svc_booking_request_stream, "svc_booking_requests")])
def test_a_feed_in_many_small_files_is_decided_at_once(spark, sf0001, tmp_path, job, name):
    read_table(spark, sf0001, name).repartition(6).write.parquet(str(tmp_path / "in"))
    job(spark, sf0001, source=f"{tmp_path}/in/*.parquet", state_root=str(tmp_path / "state"))
    assert len(list((tmp_path / "state").glob("v*/outcomes"))) == 1
