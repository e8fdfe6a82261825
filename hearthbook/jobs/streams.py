"""Streaming jobs: request feeds read with Structured Streaming and applied in
order with restartable state (see :mod:`hearthbook.streaming.ordered`).

``source`` may be any file path or glob the feed's files arrive under; by
default the feed's table under ``path`` is read. ``state_root`` holds the
stream's source checkpoint and versioned state; reusing it resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.plans import hotel_writes as hw
from hearthbook.plans import service_writes as sw
from hearthbook.session import new_run_dir
from hearthbook.sources.schemas import SPECS
from hearthbook.sources.tables import read_table
from hearthbook.streaming.ordered import OrderedRequestStream

AS_OF = "2025-09-01 12:00:00"

# A micro-batch takes in files up to this size in all. Every batch reads the stored tables, so
# batches follow the amount of data, not the number of files it arrives in.
BATCH_BYTES = 1 << 30


def table_glob(path: str, name: str) -> str:
    """A glob matching the table's Parquet file or folder, usable as a stream source."""
    return f"{path.rstrip('/')}/{name}.parque[t]"


def request_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.readStream.schema(SPECS[name].schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)


def _run(spark, runner: OrderedRequestStream, source_df: DataFrame, state_root: str, finish: bool) -> DataFrame:
    runner.run(source_df, f"{state_root}/_source")
    if finish:
        runner.finish()
    return runner.outcomes()


def svc_booking_request_stream(spark: SparkSession, path: str, as_of: str = AS_OF, source: str | None = None,
                               state_root: str | None = None, finish: bool = True) -> DataFrame:
    members = read_table(spark, path, "svc_members")
    state_root = state_root or new_run_dir(spark, "svc-booking-stream")

    def decide(state, todo):
        outcomes, bookings = sw.admit_booking_requests(todo, members, state["bookings"], as_of)
        return outcomes, {"bookings": bookings}

    runner = OrderedRequestStream(spark, state_root, {"bookings": read_table(spark, path, "svc_bookings")}, decide)
    src = request_stream(spark, source or table_glob(path, "svc_booking_requests"), "svc_booking_requests")
    return _run(spark, runner, src, state_root, finish)


def svc_member_request_stream(spark: SparkSession, path: str, as_of: str = AS_OF, source: str | None = None,
                              state_root: str | None = None, finish: bool = True) -> DataFrame:
    state_root = state_root or new_run_dir(spark, "svc-member-stream")

    def decide(state, todo):
        outcomes, members = sw.upsert_members(state["members"], todo, as_of)
        outcomes = outcomes.checkpoint()
        _, bookings = sw.deactivation_cancellations(outcomes, state["bookings"], as_of)
        result = outcomes.select("request_seq", "member_id", "action", "accepted", "error_code", "error_message",
                                 "old_status", "new_status")
        return result, {"members": members, "bookings": bookings}

    initial = {"members": read_table(spark, path, "svc_members"), "bookings": read_table(spark, path, "svc_bookings")}
    runner = OrderedRequestStream(spark, state_root, initial, decide)
    src = request_stream(spark, source or table_glob(path, "svc_member_requests"), "svc_member_requests")
    return _run(spark, runner, src, state_root, finish)


def htl_payment_stream(spark: SparkSession, path: str, as_of: str = AS_OF, source: str | None = None,
                       state_root: str | None = None, finish: bool = True) -> DataFrame:
    bookings = read_table(spark, path, "htl_bookings")
    state_root = state_root or new_run_dir(spark, "htl-payment-stream")

    def decide(state, todo):
        outcomes, payments = hw.add_payments(bookings, state["payments"], todo, as_of)
        return outcomes, {"payments": payments}

    runner = OrderedRequestStream(spark, state_root, {"payments": read_table(spark, path, "htl_payments")}, decide)
    src = request_stream(spark, source or table_glob(path, "htl_payment_requests"), "htl_payment_requests")
    return _run(spark, runner, src, state_root, finish)


def htl_audit_stream(spark: SparkSession, path: str, as_of: str = AS_OF, actor: str = "BATCH",
                     source: str | None = None, state_root: str | None = None, finish: bool = True) -> DataFrame:
    rooms = read_table(spark, path, "htl_rooms")
    payments = read_table(spark, path, "htl_payments")
    state_root = state_root or new_run_dir(spark, "htl-audit-stream")

    def decide(state, todo):
        floor = hw.id_floor((state["bookings"], "booking_id"), (payments, "payment_id"), (state["counter"], "next_id"))
        changes, bookings = hw.apply_booking_changes(todo, rooms, state["bookings"], payments, as_of, start_id=floor)
        floor = max(floor, hw.id_floor((changes.filter("applied"), "booking_id")))
        audit = hw.audit_rows(changes, floor, as_of, actor).checkpoint()
        top = audit.agg(F.max("audit_id")).first()[0]
        counter = spark.createDataFrame([(int(top if top is not None else floor - 1) + 1,)], "next_id long")
        return audit, {"bookings": bookings, "counter": counter}

    initial = {"bookings": read_table(spark, path, "htl_bookings"),
               "counter": spark.createDataFrame([(0,)], "next_id long")}
    runner = OrderedRequestStream(spark, state_root, initial, decide)
    src = request_stream(spark, source or table_glob(path, "htl_booking_requests"), "htl_booking_requests")
    out = _run(spark, runner, src, state_root, finish)
    return out.select("request_seq", "booking_id", "action", "old_status", "new_status", "old_start_date",
                      "old_end_date", "new_start_date", "new_end_date")


def svc_member_value_incremental(spark: SparkSession, path: str, sources: dict[str, str] | None = None,
                                 state_root: str | None = None) -> DataFrame:
    """The member value table maintained from streams of bookings and items."""
    from hearthbook.streaming.incremental import (BOOKING_INPUT, ITEM_INPUT, IncrementalView, changed_member_values,
                                                  member_value_initial, take_bookings_and_items, unified_stream)

    members = read_table(spark, path, "svc_members")
    sources = sources or {"bookings": table_glob(path, "svc_bookings"), "items": table_glob(path, "svc_booking_items")}
    state_root = state_root or new_run_dir(spark, "svc-member-value")
    stream = unified_stream({"bookings": request_stream(spark, sources["bookings"], "svc_bookings").select(*BOOKING_INPUT),
                             "items": request_stream(spark, sources["items"], "svc_booking_items").select(*ITEM_INPUT)})
    view = IncrementalView(spark, state_root, member_value_initial(members), take_bookings_and_items, changed_member_values(members))
    view.run(stream, f"{state_root}/_source")
    return view.table()


def htl_member_ltv_incremental(spark: SparkSession, path: str, sources: dict[str, str] | None = None,
                               state_root: str | None = None) -> DataFrame:
    """Guest lifetime value maintained from streams of stays and payments."""
    from hearthbook.streaming.incremental import (PAYMENT_INPUT, STAY_INPUT, IncrementalView, changed_member_ltv,
                                                  member_ltv_initial, take_stays_and_payments, unified_stream, with_arrival)

    members = read_table(spark, path, "htl_members")
    sources = sources or {"bookings": table_glob(path, "htl_bookings"), "payments": table_glob(path, "htl_payments")}
    state_root = state_root or new_run_dir(spark, "htl-member-ltv")
    stays = with_arrival(request_stream(spark, sources["bookings"], "htl_bookings")).select(*STAY_INPUT, "_arrival")
    stream = unified_stream({"bookings": stays, "payments": request_stream(spark, sources["payments"], "htl_payments").select(*PAYMENT_INPUT)})
    view = IncrementalView(spark, state_root, member_ltv_initial(members), take_stays_and_payments, changed_member_ltv(members))
    view.run(stream, f"{state_root}/_source")
    return view.table()
