"""Service-model analytics: booking values, member lifetime value and the monthly,
daily and activity views built on them.

All functions take DataFrames typed as in :mod:`hearthbook.sources.schemas` and
return lazy DataFrames. Money stays exact (``decimal(38,8)``); only averages and
ratios are doubles. Booking rows are de-duplicated by ``booking_id`` (re-extracted
copies), and aggregation always happens at the finest useful grain *before* any
join, so a hot member (a house account holding a tenth of all bookings) collapses
to a handful of rows before it meets another table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.functions.money import LINE_TYPE, exact_sum, line_value, value_segment
from hearthbook.functions.statuses import SVC_ACTIVE, SVC_EARNING
from hearthbook.functions.timecols import (add_months, day_text, midnight, month_text, to_datetime, ts_lit)
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.operators.ranking import global_rank

DEFAULT_AS_OF = "2025-09-01 12:00:00"
BOOKING_COLUMNS = ["member_id", "start_time", "end_time", "status"]


def distinct_bookings(bookings: DataFrame, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Service bookings, one row per ``booking_id`` (copies of a row count once).

    ``where`` is applied before de-duplication: rows with equal ids are exact
    copies, so this is equivalent, and it lets the predicate reach the Parquet scan.
    """
    if where is not None:
        bookings = bookings.filter(where)
    return distinct_by_key(bookings, "booking_id", columns or BOOKING_COLUMNS)


def item_lines(items: DataFrame) -> DataFrame:
    """Item rows with their exact ``line_total``."""
    return items.withColumn("line_total", line_value())


def booking_totals(items: DataFrame) -> DataFrame:
    """Per booking: exact sum of line values and number of lines (map-side combined)."""
    return (item_lines(items).groupBy("booking_id")
            .agg(F.sum("line_total").cast(LINE_TYPE).alias("booking_total"),
                 F.count(F.lit(1)).alias("item_count")))


def booking_values(bookings: DataFrame, items: DataFrame, where: Column | None = None) -> DataFrame:
    """Distinct bookings with ``booking_total`` and ``item_count`` (0 and 0 without items).

    Both sides are hash-partitioned on ``booking_id`` by their own aggregation, so
    the join adds no further exchange.
    """
    totals = booking_totals(items)
    return (distinct_bookings(bookings, where=where).join(totals, "booking_id", "left")
            .withColumn("booking_total", F.coalesce("booking_total", F.lit(0)).cast(LINE_TYPE))
            .withColumn("item_count", F.coalesce("item_count", F.lit(0)).cast("long")))


def booking_overview(members: DataFrame, bookings: DataFrame, items: DataFrame,
                     where: Column | None = None) -> DataFrame:
    """One row per booking of a known member, with the member's name and email, the
    booking's exact value and its number of priced lines. Every status is kept
    unless ``where`` narrows the bookings."""
    people = members.select("member_id", "full_name", "email")
    return (booking_values(bookings, items, where).join(people, "member_id", "inner")
            .select("booking_id", "member_id", "start_time", "end_time", "status", "full_name", "email",
                    "booking_total", "item_count"))


def member_rollup(bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Per member id: lifetime spend over bookings of every status, latest end time
    and number of bookings. Partial aggregation collapses hot members map-side."""
    return (booking_values(bookings, items).groupBy("member_id")
            .agg(F.sum("booking_total").cast(LINE_TYPE).alias("lifetime_spend"),
                 F.max("end_time").alias("last_booking_at"),
                 F.count(F.lit(1)).alias("total_bookings")))


def member_value(members: DataFrame, bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Every member with lifetime spend, latest booking end, booking count and value
    segment (Gold >= 5000, Silver >= 1000, Bronze > 0, else New)."""
    rolled = member_rollup(bookings, items)
    return (members.select("member_id", "full_name", "email", "status", "created_at")
            .join(rolled, "member_id", "left")
            .withColumn("lifetime_spend", F.coalesce("lifetime_spend", F.lit(0)).cast(LINE_TYPE))
            .withColumn("total_bookings", F.coalesce("total_bookings", F.lit(0)).cast("long"))
            .withColumn("value_segment", value_segment("lifetime_spend"))
            .select("member_id", "full_name", "email", "status", "created_at", "lifetime_spend",
                    "last_booking_at", "total_bookings", "value_segment"))


def member_segments(members: DataFrame, bookings: DataFrame, items: DataFrame) -> DataFrame:
    """``member_id, value_segment`` for every member: one narrow row per member."""
    return member_value(members, bookings, items).select("member_id", "value_segment")


def _earning_between(lo=None, hi=None) -> Column:
    """Earning status and, when given, ``lo <= start_time < hi``."""
    cond = F.col("status").isin(*SVC_EARNING)
    if lo is not None:
        cond = cond & (F.col("start_time") >= ts_lit(lo))
    if hi is not None:
        cond = cond & (F.col("start_time") < ts_lit(hi))
    return cond


def revenue_window(as_of: str | dt.datetime = DEFAULT_AS_OF) -> tuple[dt.datetime, dt.datetime]:
    """The reporting window: 1 January of ``as_of``'s year minus 11 months, up to the
    first day of the month after ``as_of`` (half-open)."""
    t = to_datetime(as_of)
    return add_months(dt.datetime(t.year, 1, 1), -11), add_months(dt.datetime(t.year, t.month, 1), 1)


def revenue_by_segment(members: DataFrame, bookings: DataFrame, items: DataFrame,
                       as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue and bookings of earning bookings by lifetime value segment.

    Bookings are first summed per (member, month); only those small rows are joined
    to the members' segments, which are computed over all time and statuses.
    """
    lo, hi = revenue_window(as_of)
    monthly = (booking_values(bookings, items, _earning_between(lo, hi))
               .groupBy("member_id", month_text("start_time").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("booking_total").alias("rev")))
    return (monthly.join(member_segments(members, bookings, items), "member_id")
            .groupBy("month", "value_segment")
            .agg(F.sum("n").cast("long").alias("num_bookings"), exact_sum("rev").alias("revenue"))
            .withColumn("avg_booking_value", F.col("revenue").cast("double") / F.col("num_bookings"))
            .select("month", "value_segment", "num_bookings", "revenue", "avg_booking_value"))


def upcoming_daily(members: DataFrame, bookings: DataFrame, items: DataFrame,
                   as_of: str | dt.datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Active bookings starting in the next ``days`` calendar days from midnight of
    ``as_of``, per day, with distinct members per lifetime value segment."""
    lo = midnight(as_of)
    hi = lo + dt.timedelta(days=days)
    upcoming = (F.col("status").isin(*SVC_ACTIVE) & (F.col("start_time") >= ts_lit(lo))
                & (F.col("start_time") < ts_lit(hi)))
    per_member = (booking_values(bookings, items, upcoming)
                  .groupBy(day_text("start_time").alias("booking_date"), "member_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("item_count").alias("items"),
                       F.sum("booking_total").alias("rev")))
    seg = F.col("value_segment")
    return (per_member.join(member_segments(members, bookings, items), "member_id")
            .groupBy("booking_date")
            .agg(F.sum("n").cast("long").alias("num_bookings"),
                 F.sum("items").cast("long").alias("total_items"),
                 exact_sum("rev").alias("revenue"),
                 F.count_if(seg == "Gold").alias("gold_members"),
                 F.count_if(seg == "Silver").alias("silver_members"),
                 F.count_if(seg == "Bronze").alias("bronze_members"),
                 F.count_if(seg == "New").alias("new_members"))
            .withColumn("avg_value", F.col("revenue").cast("double") / F.col("num_bookings"))
            .select("booking_date", "num_bookings", "total_items", "revenue", "avg_value", "gold_members",
                    "silver_members", "bronze_members", "new_members"))


def member_activity_summary(members: DataFrame, bookings: DataFrame, items: DataFrame,
                            start: str | dt.datetime = "2025-08-02 00:00:00",
                            end: str | dt.datetime = "2025-09-02 00:00:00") -> DataFrame:
    """Every member with earning bookings and spend starting in ``[start, end)``,
    numbered in report order: spend descending, first character of the name as
    stored, member id."""
    in_range = (booking_values(bookings, items, _earning_between(start, end))
                .groupBy("member_id")
                .agg(F.count(F.lit(1)).alias("bookings_in_range"), F.sum("booking_total").alias("spend")))
    rows = (members.select("member_id", "full_name", "status")
            .join(in_range, "member_id", "left")
            .withColumn("bookings_in_range", F.coalesce("bookings_in_range", F.lit(0)).cast("long"))
            .withColumn("spend_in_range", F.coalesce("spend", F.lit(0)).cast(LINE_TYPE))
            .drop("spend"))
    ranked = global_rank(rows, [F.col("spend_in_range").desc(), F.substring("full_name", 1, 1).asc(),
                                F.col("member_id").asc()], "report_rank")
    return ranked.select("member_id", "full_name", "status", "bookings_in_range", "spend_in_range",
                         F.col("report_rank").cast("int").alias("report_rank"))


def _year_of(as_of: str | dt.datetime) -> int:
    return to_datetime(as_of).year


def monthly_revenue(members: DataFrame, bookings: DataFrame, items: DataFrame, year: int | None = None,
                    as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exactly twelve rows for ``year``: earning bookings, revenue and average value
    per month, zero-filled. The twelve month starts are generated, not scanned."""
    year = year or _year_of(as_of)
    spark: SparkSession = members.sparkSession
    lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    months = spark.range(12).select(
        F.make_date(F.lit(year), (F.col("id") + 1).cast("int"), F.lit(1)).alias("month_start"))
    agg = (booking_overview(members, bookings, items, _earning_between(lo, hi))
           .groupBy(F.trunc(F.col("start_time").cast("date"), "month").alias("month_start"))
           .agg(F.count(F.lit(1)).alias("num_bookings"), F.sum("booking_total").alias("revenue")))
    return (months.join(F.broadcast(agg), "month_start", "left")
            .select("month_start",
                    F.coalesce("num_bookings", F.lit(0)).cast("long").alias("num_bookings"),
                    F.coalesce("revenue", F.lit(0)).cast(LINE_TYPE).alias("revenue"),
                    F.coalesce(F.col("revenue").cast("double") / F.col("num_bookings"), F.lit(0.0))
                    .alias("avg_value")))


RANKED_BROADCAST = 100_000  # ranked members that are sent to every task at most


def monthly_top_members(members: DataFrame, bookings: DataFrame, items: DataFrame, year: int | None = None,
                        k: int = 5, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Top ``k`` members per month of ``year`` by earning revenue (ties by member id,
    cut at ``k``), with their lifetime segment, for which only the bookings of ranked
    members are valued. The ranking window is partitioned by month, and Spark limits each
    month's rows before the shuffle."""
    year = year or _year_of(as_of)
    lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    per_member = (booking_values(bookings, items, _earning_between(lo, hi))
                  .groupBy(F.trunc(F.col("start_time").cast("date"), "month").alias("month_start"), "member_id")
                  .agg(F.sum("booking_total").cast(LINE_TYPE).alias("revenue"))
                  .join(members.select("member_id"), "member_id", "left_semi"))
    w = Window.partitionBy("month_start").orderBy(F.col("revenue").desc(), F.col("member_id").asc())
    top = per_member.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    ranked = top.select("member_id").distinct()
    if 12 * k <= RANKED_BROADCAST:
        ranked = F.broadcast(ranked)
    names = (member_value(members.join(ranked, "member_id", "left_semi"), bookings.join(ranked, "member_id", "left_semi"), items)
             .select("member_id", "full_name", "value_segment"))
    return (top.join(names, "member_id", "left")
            .select("month_start", F.col("rank").cast("int").alias("rank"), "member_id", "full_name",
                    "value_segment", "revenue"))


def service_revenue(members: DataFrame, bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Lines, quantity, exact revenue and distinct bookings per (month, service name)
    over earning bookings of known members. Lines are first summed per booking and
    service, so the distinct booking count needs no expansion."""
    earning = (distinct_bookings(bookings, where=_earning_between())
               .join(members.select("member_id"), "member_id", "left_semi")
               .select("booking_id", month_text("start_time").alias("month")))
    per_booking = (item_lines(items).join(earning, "booking_id")
                   .groupBy("month", "service_name", "booking_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("line_total").alias("r")))
    return (per_booking.groupBy("month", "service_name")
            .agg(F.sum("n").cast("long").alias("lines"), F.sum("q").cast("decimal(38,2)").alias("quantity"),
                 exact_sum("r").alias("revenue"), F.count(F.lit(1)).alias("bookings")))


def cancellation_rates(members: DataFrame, bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Bookings, cancellations, cancellation rate and lost value per month of start
    and lifetime value segment."""
    cancelled = F.col("status") == "CANCELLED"
    per_member = (booking_values(bookings, items).groupBy(month_text("start_time").alias("month"), "member_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(cancelled).alias("c"),
                       F.sum(F.when(cancelled, F.col("booking_total"))).alias("lost")))
    return (per_member.join(member_segments(members, bookings, items), "member_id")
            .groupBy("month", "value_segment")
            .agg(F.sum("n").cast("long").alias("bookings"), F.sum("c").cast("long").alias("cancelled"),
                 exact_sum("lost").alias("lost_value"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))
            .select("month", "value_segment", "bookings", "cancelled", "cancel_rate", "lost_value"))


def segment_transitions(members: DataFrame, bookings: DataFrame, items: DataFrame,
                        t1: str | dt.datetime = "2025-01-01 00:00:00",
                        t2: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Members whose lifetime value segment at cut-off ``t1`` (bookings starting
    before it) differs from that at ``t2``, with both exact spends."""
    values = booking_values(bookings, items)
    spends = (values.groupBy("member_id")
              .agg(F.sum(F.when(F.col("start_time") < ts_lit(t1), F.col("booking_total"))).alias("s1"),
                   F.sum(F.when(F.col("start_time") < ts_lit(t2), F.col("booking_total"))).alias("s2")))
    return (members.select("member_id").join(spends, "member_id", "left")
            .select("member_id",
                    F.coalesce("s1", F.lit(0)).cast(LINE_TYPE).alias("spend_t1"),
                    F.coalesce("s2", F.lit(0)).cast(LINE_TYPE).alias("spend_t2"))
            .withColumn("segment_t1", value_segment("spend_t1"))
            .withColumn("segment_t2", value_segment("spend_t2"))
            .filter(F.col("segment_t1") != F.col("segment_t2"))
            .select("member_id", "spend_t1", "segment_t1", "spend_t2", "segment_t2"))


def booking_total_quantiles(members: DataFrame, bookings: DataFrame, items: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of earning booking value per month
    (relative rank error about ``1/accuracy``), with the exact booking count."""
    overview = booking_overview(members, bookings, items, _earning_between())
    value = F.col("booking_total").cast("double")
    return (overview.groupBy(month_text("start_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.percentile_approx(value, [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"))
            .select("month", "bookings", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]))


def monthly_active_members_approx(members: DataFrame, bookings: DataFrame, items: DataFrame,
                                  lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct members with earning bookings per month and segment.

    Each group keeps a mergeable HLL sketch (about 1.6% error at ``lg_config_k`` 12;
    small groups stay in the sketch's exact list mode). Bookings collapse to one row
    per member and month before they meet the members' segments.
    """
    active = (distinct_bookings(bookings, ["member_id", "start_time"], where=_earning_between())
              .select(month_text("start_time").alias("month"), "member_id").distinct())
    return (active.join(member_segments(members, bookings, items), "member_id")
            .groupBy("month", "value_segment")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).cast("long")
                 .alias("members_approx")))


def cohort_retention(members: DataFrame, bookings: DataFrame, horizon: int | None = None) -> DataFrame:
    """Monthly retention of service members: each known member belongs to the cohort
    of the month of its first earning booking; for every later month (up to
    ``horizon`` months on, if given) ``active_members`` counts cohort members with an earning
    booking starting in that month and ``retention`` divides by the cohort size.

    Bookings collapse to one row per (member, month) before any join, so a member
    with very many bookings costs one row per active month.
    """
    active = (distinct_bookings(bookings, ["member_id", "start_time"], where=_earning_between())
              .select("member_id", F.trunc(F.col("start_time").cast("date"), "month").alias("month"))
              .distinct().join(members.select("member_id"), "member_id", "left_semi"))
    firsts = active.groupBy("member_id").agg(F.min("month").alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(firsts, "member_id")
               .withColumn("months_since", F.months_between("month", "cohort").cast("int"))
               .filter(F.lit(True) if horizon is None else F.col("months_since") <= horizon)
               .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_members")))
    return (offsets.join(sizes, "cohort")
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size",
                    "active_members", (F.col("active_members") / F.col("cohort_size")).alias("retention")))
