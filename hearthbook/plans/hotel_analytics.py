"""Hotel-model analytics: guest lifetime value, forward and period occupancy,
statements and payment rollups.

Payments are de-duplicated by ``payment_id`` and summed per stay before they meet
any other table; stays are summed per room or member before they meet rooms or
members. Nights are fractional days computed from whole seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.functions.money import AMOUNT_SUM_TYPE, exact_sum, round_half_up, safe_ratio
from hearthbook.functions.statuses import HTL_OCCUPYING, HTL_STAYED
from hearthbook.functions.timecols import (SECONDS_PER_DAY, clipped_seconds, days_between, midnight, overlaps,
                                           to_datetime, ts_lit)
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.operators.intervals import overlap_join, self_overlap_pairs, within_reach
from hearthbook.operators.ranking import global_rank

DEFAULT_AS_OF = "2025-09-01 12:00:00"


class ReportPeriodError(ValueError):
    """A report period whose end is not after its start (code -20020)."""

    code = -20020

    def __init__(self) -> None:
        super().__init__("Report period end_date must be after start_date.")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments, one row per ``payment_id`` (re-extracted copies count once)."""
    return distinct_by_key(payments, "payment_id", ["booking_id", "amount", "paid_date", "method"])


def paid_per_booking(payments: DataFrame) -> DataFrame:
    """Per stay id: number of payments, exact total, first and last payment date.

    Copies of a payment share its stay id, so one hash partitioning by stay serves
    both the de-duplication and the per-stay sums: a single exchange.
    """
    distinct = (payments.select("payment_id", "booking_id", "amount", "paid_date", "method")
                .repartition("booking_id").dropDuplicates(["booking_id", "payment_id"]))
    return (distinct.groupBy("booking_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(F.coalesce("amount", F.lit(0))).cast(AMOUNT_SUM_TYPE).alias("total_paid"),
                 F.min("paid_date").alias("first_paid"), F.max("paid_date").alias("last_paid")))


def booking_paid_totals(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Every stay with its payment count, exact total paid (0 when none), first and
    last payment date and its length in fractional days."""
    return (bookings.select("booking_id", "status", "start_date", "end_date")
            .join(paid_per_booking(payments), "booking_id", "left")
            .select("booking_id", "status", days_between("start_date", "end_date").alias("nights"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    F.coalesce("total_paid", F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("total_paid"),
                    "first_paid", "last_paid"))


def _earns(status: str = "status"):
    return F.col(status).isNotNull() & (F.col(status) != "CANCELLED")


def member_ltv(members: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Every guest with stay count (all statuses), revenue from payments on stays
    not cancelled (a NULL status earns nothing) and latest stay start."""
    per_stay = (bookings.select("booking_id", "member_id", "start_date", "status")
                .join(paid_per_booking(payments).select("booking_id", "total_paid"), "booking_id", "left"))
    per_member = (per_stay.groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("total_bookings"),
                       F.sum(F.when(_earns(), F.col("total_paid"))).alias("rev"),
                       F.max("start_date").alias("last_booking_date")))
    return (members.select("member_id", F.col("full_name").alias("member_name"), "membership_level",
                           F.col("status").alias("member_status"))
            .join(per_member, "member_id", "left")
            .select("member_id", "member_name", "membership_level", "member_status",
                    F.coalesce("total_bookings", F.lit(0)).cast("long").alias("total_bookings"),
                    F.coalesce("rev", F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("total_revenue"),
                    "last_booking_date"))


def top_members(members: DataFrame, bookings: DataFrame, payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` guests with the highest revenue, then most stays, then lowest id;
    the latest stay date as ``YYYY-MM-DD`` text. A bounded top-k: each task keeps at
    most ``k`` rows before the final merge."""
    ltv = member_ltv(members, bookings, payments)
    order = [F.col("total_revenue").desc(), F.col("total_bookings").desc(), F.col("member_id").asc()]
    top = ltv.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "member_id", "member_name", "membership_level", "member_status", "total_bookings",
                    "total_revenue", F.date_format("last_booking_date", "yyyy-MM-dd").alias("last_booking_date")))


def outlook_window(as_of: str | dt.datetime, days: int) -> tuple[dt.datetime, dt.datetime]:
    lo = midnight(as_of)
    return lo, lo + dt.timedelta(days=days)


def room_type_outlook(rooms: DataFrame, bookings: DataFrame, payments: DataFrame,
                      as_of: str | dt.datetime = DEFAULT_AS_OF, days: int = 30,
                      count_stays_once: bool = False) -> DataFrame:
    """Forward view per room type over ``[midnight(as_of), +days)``: rooms, booked
    room-nights of occupying stays clipped to the window, and all payments of stays
    overlapping it (any status, not prorated).

    By default a stay's nights count once per payment it has (at least once), as
    the operational view computes them after joining payments; with
    ``count_stays_once`` each stay counts once.
    """
    lo, hi = outlook_window(as_of, days)
    lo_c, hi_c = ts_lit(lo), ts_lit(hi)
    stays = (bookings.filter(overlaps("start_date", "end_date", lo_c, hi_c))
             .select("booking_id", "room_id", "status", "start_date", "end_date"))
    # Only payments of stays in the window are shuffled and summed.
    in_window = payments.join(stays.select("booking_id"), "booking_id", "left_semi")
    paid = paid_per_booking(in_window).select("booking_id", "payments", "total_paid")
    fan_out = F.lit(1) if count_stays_once else F.greatest(F.coalesce("payments", F.lit(0)), F.lit(1))
    occupying_seconds = F.when(F.col("status").isin(*HTL_OCCUPYING),
                               clipped_seconds("start_date", "end_date", lo_c, hi_c)).otherwise(F.lit(0))
    per_room = (stays.join(paid, "booking_id", "left")
                .groupBy("room_id")
                .agg(F.sum(occupying_seconds.cast("long") * fan_out).alias("secs"),
                     F.sum("total_paid").alias("rev")))
    return (rooms.select("room_id", "room_type").join(per_room, "room_id", "left")
            .groupBy("room_type")
            .agg(F.count(F.lit(1)).alias("num_rooms"),
                 (F.coalesce(F.sum("secs"), F.lit(0)).cast("double") / SECONDS_PER_DAY).alias("booked_room_nights"),
                 exact_sum("rev", AMOUNT_SUM_TYPE).alias("booked_revenue")))


def occupancy_outlook(rooms: DataFrame, bookings: DataFrame, payments: DataFrame,
                      as_of: str | dt.datetime = DEFAULT_AS_OF, days: int = 30,
                      count_stays_once: bool = False) -> DataFrame:
    """The outlook plus ``occupancy_pct = nights / (rooms * days) * 100``, rounded
    half up to 2 decimals."""
    out = room_type_outlook(rooms, bookings, payments, as_of, days, count_stays_once)
    pct = F.col("booked_room_nights") / (F.col("num_rooms") * F.lit(days)) * 100
    return out.withColumn("occupancy_pct", round_half_up(pct, 2))


def member_statement_totals(members: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Statement footer per guest: stays of any status and the exact total of all
    their payments, payments on cancelled stays included."""
    per_stay = (bookings.select("booking_id", "member_id")
                .join(paid_per_booking(payments).select("booking_id", "total_paid"), "booking_id", "left"))
    per_member = per_stay.groupBy("member_id").agg(F.count(F.lit(1)).alias("total_bookings"),
                                                   F.sum("total_paid").alias("paid"))
    return (members.select("member_id").join(per_member, "member_id", "left")
            .select("member_id", F.coalesce("total_bookings", F.lit(0)).cast("long").alias("total_bookings"),
                    F.coalesce("paid", F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("total_paid")))


def _check_period(start, end) -> tuple[dt.datetime, dt.datetime]:
    s, e = to_datetime(start), to_datetime(end)
    if e <= s:
        raise ReportPeriodError()
    return s, e


def room_nights(rooms: DataFrame, bookings: DataFrame, start: str | dt.datetime = "2025-09-01 00:00:00",
                end: str | dt.datetime = "2025-09-30 00:00:00", statuses: tuple[str, ...] | None = None) -> DataFrame:
    """Every room with the fractional nights of its stays (any status, unless
    ``statuses`` narrows it) clipped to ``[start, end)``, numbered by room type and
    then room number as text."""
    rows = _nights_per_room(rooms, bookings, start, end, statuses)
    ranked = global_rank(rows, [F.col("room_type").asc(), F.col("room_number").asc(), F.col("room_id").asc()],
                         "report_rank")
    return ranked.select("room_type", "room_id", "room_number", "booked_nights",
                         F.col("report_rank").cast("int").alias("report_rank"))


def _nights_per_room(rooms: DataFrame, bookings: DataFrame, start, end, statuses: tuple[str, ...] | None = None) -> DataFrame:
    s, e = _check_period(start, end)
    lo, hi = ts_lit(s), ts_lit(e)
    stays = bookings.filter(overlaps("start_date", "end_date", lo, hi))
    if statuses is not None:
        stays = stays.filter(F.col("status").isin(*statuses))
    per_room = (stays.groupBy("room_id")
                .agg(F.sum(clipped_seconds("start_date", "end_date", lo, hi)).alias("secs")))
    return (rooms.select("room_type", "room_id", "room_number").join(per_room, "room_id", "left")
            .withColumn("booked_nights", F.coalesce("secs", F.lit(0)).cast("double") / SECONDS_PER_DAY)
            .drop("secs"))


def period_days(start, end) -> int:
    """Whole calendar days between the midnights of ``start`` and ``end`` (>= 0)."""
    return max((midnight(end) - midnight(start)).days, 0)


def type_occupancy(rooms: DataFrame, bookings: DataFrame, start: str | dt.datetime = "2025-09-01 00:00:00",
                   end: str | dt.datetime = "2025-09-30 00:00:00") -> DataFrame:
    """Per room type: rooms, nights of the per-room view and occupancy against
    whole calendar days of the period (0 when there are no days or rooms)."""
    nights = _nights_per_room(rooms, bookings, start, end)
    pdays = period_days(start, end)
    return (nights.groupBy("room_type")
            .agg(F.count(F.lit(1)).alias("num_rooms"), F.sum("booked_nights").alias("total_nights"))
            .withColumn("occupancy_pct",
                        round_half_up(safe_ratio(F.col("total_nights"), F.lit(pdays) * F.col("num_rooms")) * 100, 2)))


def daily_occupancy(rooms: DataFrame, bookings: DataFrame, start: str | dt.date = "2025-09-01",
                    end: str | dt.date = "2025-12-01") -> DataFrame:
    """Occupied rooms and stays per calendar day and room type in ``[start, end)``,
    zero-filled. Each staying booking is expanded only over the days it touches."""
    d0, d1 = to_datetime(start).date(), to_datetime(end).date()
    lo, hi = F.lit(d0), F.lit(d1)
    stayed = bookings.filter(F.col("status").isin(*HTL_STAYED)
                             & overlaps("start_date", "end_date", ts_lit(d0), ts_lit(d1)))
    first_day = F.greatest(F.to_date("start_date"), lo)
    # The last day d with d < end_date: the date of one microsecond before the end.
    last_day = F.least(F.to_date(F.col("end_date") - F.expr("INTERVAL 1 MICROSECOND")), F.date_sub(hi, 1))
    per_room_day = (stayed.filter(first_day <= last_day)
                    .select("room_id", F.explode(F.sequence(first_day, last_day)).alias("day"))
                    .groupBy("day", "room_id").agg(F.count(F.lit(1)).alias("stays")))
    per_type_day = (per_room_day.join(rooms.select("room_id", "room_type"), "room_id")
                    .groupBy("day", "room_type")
                    .agg(F.count(F.lit(1)).alias("occupied_rooms"), F.sum("stays").alias("stays")))
    # The zero-filled grid: room types (a handful of rows) times the period's days.
    grid = (rooms.groupBy("room_type").agg(F.count(F.lit(1)).alias("num_rooms"))
            .withColumn("day", F.explode(F.sequence(lo, F.date_sub(hi, 1)))))
    return (grid.join(per_type_day, ["day", "room_type"], "left")
            .select("day", "room_type", F.col("num_rooms").cast("long").alias("num_rooms"),
                    F.coalesce("occupied_rooms", F.lit(0)).cast("long").alias("occupied_rooms"),
                    F.coalesce("stays", F.lit(0)).cast("long").alias("stays")))


def payments_by_method_month(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payment count and exact amount per month, method (NULL kept) and whether the
    stay is cancelled (unknown stays count as not cancelled)."""
    pays = distinct_payments(payments).filter(F.col("paid_date").isNotNull())
    cancelled = bookings.filter(F.col("status") == "CANCELLED").select("booking_id", F.lit(True).alias("_c"))
    return (pays.join(cancelled, "booking_id", "left")
            .groupBy(F.date_format("paid_date", "yyyy-MM").alias("month"), "method",
                     F.coalesce("_c", F.lit(False)).alias("on_cancelled"))
            .agg(F.count(F.lit(1)).alias("payments"), exact_sum("amount", AMOUNT_SUM_TYPE).alias("amount")))


def stay_length_histogram(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Stays (not cancelled, dates in order, known rooms) per room type, arrival
    year and length in nights rounded up, with their guests."""
    stays = bookings.filter((F.col("start_date") < F.col("end_date"))
                            & (F.col("status").isNull() | (F.col("status") != "CANCELLED")))
    nights = F.ceil(days_between("start_date", "end_date")).cast("int")
    per_room = (stays.groupBy("room_id", F.year("start_date").alias("year"), nights.alias("nights"))
                .agg(F.count(F.lit(1)).alias("stays"), F.sum("num_guests").alias("guests")))
    return (per_room.join(rooms.select("room_id", "room_type"), "room_id")
            .groupBy("room_type", "year", "nights")
            .agg(F.sum("stays").cast("long").alias("stays"), F.sum("guests").cast("long").alias("guests")))


def member_ltv_quantiles(members: DataFrame, bookings: DataFrame, payments: DataFrame,
                         accuracy: int = 10000) -> DataFrame:
    """Guests, exact mean revenue and approximate 50th, 90th and 99th percentile of
    lifetime revenue per membership level (NULL level is its own group)."""
    ltv = member_ltv(members, bookings, payments)
    value = F.col("total_revenue").cast("double")
    return (ltv.groupBy("membership_level")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.avg(F.col("total_revenue").cast("decimal(38,2)")).cast("double").alias("mean_revenue"),
                 F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("membership_level", "members", "mean_revenue",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def capacity_violations(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Stored stays the insert-and-update rules would refuse now, one row per stay
    and rule: reversed dates, unknown room, more guests than the room holds."""
    joined = (bookings.select("booking_id", "room_id", "num_guests", "start_date", "end_date")
              .join(rooms.select("room_id", "capacity", F.lit(True).alias("_known")), "room_id", "left"))
    rules = F.array_compact(F.array(
        F.when(F.col("end_date") <= F.col("start_date"),
               F.struct(F.lit("dates").alias("rule"), F.lit(-20010).alias("error_code"))),
        F.when(F.col("_known").isNull(),
               F.struct(F.lit("room_not_found").alias("rule"), F.lit(None).cast("int").alias("error_code"))),
        F.when(F.col("num_guests") > F.col("capacity"),
               F.struct(F.lit("capacity").alias("rule"), F.lit(-20011).alias("error_code"))),
    ))
    return (joined.select("booking_id", "room_id", "num_guests", "capacity", F.explode(rules).alias("r"))
            .select("booking_id", F.col("r.rule").alias("rule"), F.col("r.error_code").alias("error_code"),
                    "room_id", "num_guests", "capacity"))


def room_availability(requests: DataFrame, bookings: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """For each distinct CREATE request: occupying stays of its room overlapping the
    requested interval, and whether the room is free. Requests are not checked
    against each other here."""
    creates = (distinct_by_key(requests.filter(F.col("action") == "CREATE"), "request_seq",
                               ["room_id", "start_date", "end_date"]))
    holders = (within_reach(bookings.filter(F.col("status").isin(*HTL_OCCUPYING)), "start_date", "end_date",
                            creates, "start_date", "end_date")
               .select("room_id", F.col("booking_id").alias("_bid"), F.col("start_date").alias("_s"),
                       F.col("end_date").alias("_e")))
    hits = (overlap_join(creates, holders, "room_id", "start_date", "end_date", "_s", "_e", bucket_seconds)
            .groupBy("request_seq").agg(F.count(F.lit(1)).alias("overlap_count")))
    return (creates.join(hits, "request_seq", "left")
            .select("request_seq", "room_id", F.coalesce("overlap_count", F.lit(0)).cast("long").alias("overlap_count"))
            .withColumn("is_available", F.col("overlap_count") == 0))


def room_overlap_pairs(bookings: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Double bookings: pairs of occupying stays of one room with overlapping dates,
    once each, with the shared length in fractional days."""
    stays = (bookings.filter(F.col("status").isin(*HTL_OCCUPYING) & (F.col("start_date") < F.col("end_date")))
             .select("room_id", "booking_id", "start_date", "end_date"))
    pairs = self_overlap_pairs(stays, "room_id", "booking_id", "start_date", "end_date", bucket_seconds)
    shared = days_between(F.greatest("start_date_a", "start_date_b"), F.least("end_date_a", "end_date_b"))
    return pairs.select("room_id", F.col("booking_id_a").alias("booking_a"), F.col("booking_id_b").alias("booking_b"),
                        shared.alias("overlap_days"))
