"""Merging service member records that stand for one person.

Records belong together when their emails are equal after removing outer blanks and
lower-casing. A group is merged as a whole or not at all: not if bookings of two of its
members would clash, and not if a live booking would move to a member who may not hold one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.functions.statuses import SVC_ACTIVE
from hearthbook.functions.timecols import ts_lit
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.operators.intervals import bucket_width, with_buckets
from hearthbook.plans.service_writes import BOOKING_COLUMNS, DEFAULT_AS_OF
from hearthbook.session import ensure_checkpoint_dir


def clashing_groups(intervals: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Distinct ``group_id`` of the groups in which intervals (``group_id, member_id,
    start_time, end_time``) of two different members overlap.

    No pairs are made. Going through intervals by their start, it is enough to look at the one
    that ends last so far: were it of the same member as the present one while an earlier
    interval of another member reached it too, those two would have clashed before. An
    interval that ends before it starts clashes with those that hold both of its ends; it is
    looked at where it ends, and reaches no later one. Time buckets bound what one task sees."""
    forward = F.col("start_time") < F.col("end_time")
    placed = intervals.select("group_id", "member_id", "start_time", "end_time", forward.alias("forward"),
                              F.least("start_time", "end_time").alias("low"), F.greatest("start_time", "end_time").alias("high"))
    if bucket_seconds is None:
        bucket_seconds = bucket_width(intervals, "start_time", "end_time")
    bucketed = with_buckets(placed.withColumn("high", F.when(F.col("forward"), F.col("high")).otherwise(F.col("low"))), "low", "high", bucket_seconds)
    earlier = Window.partitionBy("group_id", "_bucket").orderBy("low", "forward", "member_id").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("forward"), F.struct("end_time", "member_id"))).over(earlier)
    return (bucketed.withColumn("last", last)
            .filter((F.col("last.end_time") > F.col("start_time")) & (F.col("last.member_id") != F.col("member_id")))
            .select("group_id").distinct())


def merge_duplicate_members(members: DataFrame, bookings: DataFrame,
                            as_of: str | dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns ``(outcomes, new_members, new_bookings)``. The survivor of a group is its ACTIVE
    member with the smallest id, or the smallest of all if none is ACTIVE. ``outcomes`` has
    one row per other member: its survivor, whether it was merged, and its bookings."""
    ensure_checkpoint_dir(members.sparkSession)
    people = distinct_by_key(members, "member_id")
    emails = people.select("member_id", "status", F.lower(F.trim("email")).alias("email")).filter("email != ''")
    active = F.col("status") == "ACTIVE"
    groups = (emails.groupBy("email").agg(F.count(F.lit(1)).alias("n"), F.min(F.when(active, F.col("member_id"))).alias("first_active"),
                                          F.min("member_id").alias("first"))
              .filter("n > 1").select("email", F.coalesce("first_active", "first").alias("survivor_id"),
                                      F.col("first_active").isNotNull().alias("survivor_active")).checkpoint())
    grouped = emails.join(groups, "email").select("member_id", "survivor_id", "survivor_active").checkpoint()

    state = distinct_by_key(bookings, "booking_id")
    held = state.select("booking_id", "member_id", "start_time", "end_time", "status").join(grouped, "member_id")
    live = held.filter(F.col("status").isin(*SVC_ACTIVE)).withColumnRenamed("survivor_id", "group_id").checkpoint()
    stranded = live.filter(~F.col("survivor_active") & (F.col("member_id") != F.col("group_id"))).select("group_id")
    unmerged = clashing_groups(live).unionByName(stranded).distinct().withColumnRenamed("group_id", "survivor_id")

    counts = held.groupBy("member_id").agg(F.count(F.lit(1)).alias("bookings"))
    outcomes = (grouped.filter("member_id != survivor_id")
                .join(unmerged.withColumn("kept_apart", F.lit(True)), "survivor_id", "left").join(counts, "member_id", "left")
                .select("member_id", "survivor_id", F.col("kept_apart").isNull().alias("merged"), F.coalesce("bookings", F.lit(0)).alias("bookings"))).checkpoint()
    gone = outcomes.filter("merged").select("member_id", "survivor_id")
    moved = F.col("survivor_id").isNotNull()
    new_bookings = (state.join(gone, "member_id", "left")
                    .withColumn("member_id", F.coalesce("survivor_id", "member_id"))
                    .withColumn("updated_at", F.when(moved, ts_lit(as_of)).otherwise(F.col("updated_at"))).select(*BOOKING_COLUMNS))
    return outcomes, people.join(gone, "member_id", "left_anti"), new_bookings
