"""Views for planning: room rates by month, coming arrivals, and the busiest moment of every day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.functions.timecols import seconds_between, ts_lit
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.plans.hotel_analytics import paid_per_booking
from hearthbook.plans.service_analytics import distinct_bookings

ATTENDED = ("PENDING", "CONFIRMED", "COMPLETED")


def revpar_monthly(rooms: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue per available room-night by month and room type. What was paid for a stay is
    spread evenly over its time, whenever it was paid, and each month gets its share; a
    stay whose end is not after its start counts in the month of its start."""
    micros = lambda a, b: F.timestamp_diff("MICROSECOND", a, b).cast("double")
    start, end = F.col("start_date"), F.col("end_date")
    timed = F.coalesce(end > start, F.lit(False))
    last = F.when(timed, end - F.expr("INTERVAL 1 MICROSECOND")).otherwise(start)
    stays = (bookings.filter((F.col("status") != "CANCELLED") & start.isNotNull())
             .select("booking_id", "room_id", "start_date", "end_date")
             .join(paid_per_booking(payments).select("booking_id", "total_paid"), "booking_id", "left")
             .withColumn("month_start", F.explode(F.sequence(F.trunc(start.cast("date"), "month"), F.trunc(last.cast("date"), "month"),
                                                             F.expr("INTERVAL 1 MONTH")))))
    first = F.col("month_start").cast("timestamp_ntz")
    next_ = F.add_months("month_start", 1).cast("timestamp_ntz")
    share = F.when(timed, micros(F.greatest(start, first), F.least(end, next_)) / micros(start, end)).otherwise(1.0)
    per_room = stays.groupBy("room_id", "month_start").agg(F.sum(F.coalesce("total_paid", F.lit(0)).cast("double") * share).alias("revenue"))
    sizes = rooms.groupBy("room_type").agg(F.count(F.lit(1)).alias("rooms"))
    nights = F.dayofmonth(F.last_day("month_start")) * F.col("rooms")
    return (per_room.join(rooms.select("room_id", "room_type"), "room_id")
            .groupBy("month_start", "room_type").agg(F.sum("revenue").alias("revenue")).join(sizes, "room_type")
            .select(F.date_format("month_start", "yyyy-MM").alias("month"), "room_type", nights.cast("long").alias("available_nights"),
                    "revenue", (F.col("revenue") / nights).alias("revpar")))


def arrivals_forecast(rooms: DataFrame, bookings: DataFrame, cutoff: str | dt.datetime = "2025-06-03 00:00:00", days: int = 90,
                      history_days: int = 182) -> DataFrame:
    """How many stays begin on each of the ``days`` from ``cutoff`` (a midnight) on, per room
    type: those on the books at the cutoff, the forecast, and what the table holds by now.

    A day that lies k days ahead still gets the stays that are booked at most k days before
    they begin. The forecast adds to the books how many such late stays a day got on average
    over the ``history_days`` before the cutoff, as far as they were known by then.

    Stays are counted per room before they meet the rooms, so a popular room is one row for
    each day."""
    start = ts_lit(cutoff)
    known = F.coalesce(F.col("created_at") < start, F.lit(False))
    ahead = F.datediff(F.col("start_date").cast("date"), start.cast("date"))
    lead = F.greatest(F.ceil(seconds_between("created_at", F.date_trunc("day", "start_date").cast("timestamp_ntz")) / 86400), F.lit(0))
    coming = (ahead >= 0) & (ahead < days)
    stays = distinct_by_key(bookings, "booking_id", ["room_id", "start_date", "created_at"]).filter(F.col("start_date").isNotNull())
    counted = (stays.filter(coming | (known & (ahead < 0) & (ahead >= -history_days) & (lead < days)))
               .groupBy("room_id", F.when(coming, ahead).otherwise(lead).cast("int").alias("offset"))
               .agg(F.count_if(coming & known).alias("on_books"), F.count_if(coming).alias("arrivals"), F.count_if(~coming).alias("late")))
    per_type = (counted.join(distinct_by_key(rooms, "room_id", ["room_type"]), "room_id").groupBy("room_type", "offset")
                .agg(*(F.sum(c).alias(c) for c in ("on_books", "arrivals", "late"))))
    calendar = rooms.select("room_type").distinct().withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    filled = calendar.join(per_type, ["room_type", "offset"], "left").fillna(0, ["on_books", "arrivals", "late"])
    still_to_come = F.sum("late").over(Window.partitionBy("room_type").orderBy("offset")) / history_days
    return filled.select(F.date_add(start.cast("date"), F.col("offset")).alias("day"), "room_type", "on_books",
                         (F.col("on_books") + still_to_come).alias("forecast"), "arrivals")


def peak_load(bookings: DataFrame) -> DataFrame:
    """For every day on which appointments start: how many start, the most that run at one
    moment, and when that is first reached.

    Starts and ends are summed per moment, so a busy day has at most one row for each of
    its moments; appointments that are carried over come from sums per day."""
    held = distinct_bookings(bookings, ["start_time", "end_time"],
                             F.col("status").isin(*ATTENDED) & (F.col("start_time") < F.col("end_time")))
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    moments = (held.select(F.inline(F.array(change("start_time", 1), change("end_time", -1))))
               .groupBy("at").agg(F.sum("by").alias("by"), F.count_if(F.col("by") > 0).alias("starts"))
               .withColumn("day", F.to_date("at")))
    # One row per calendar day, so a window over all days is small.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("day").agg(F.sum("by").alias("by"), F.sum("starts").alias("starts"))
            .select("day", "starts", F.coalesce(F.sum("by").over(before), F.lit(0)).alias("carried")).filter("starts > 0"))
    # What is carried over enters at midnight, together with the changes of that moment.
    changes = moments.join(days.select("day"), "day", "left_semi").select("day", "at", "by", "starts").unionByName(
        days.select("day", F.col("day").cast("timestamp_ntz").alias("at"), F.col("carried").alias("by"), F.lit(0).cast("long").alias("starts")))
    until = Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.withColumn("running", F.sum("by").over(until)).groupBy("day")
            .agg(F.sum("starts").alias("starts"), F.max("running").alias("peak"),
                 F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at")))
