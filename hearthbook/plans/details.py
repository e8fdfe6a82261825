"""Flat detail tables behind the printed reports: one row per booking line or payment.

Rows are numbered per member in report order without gathering a member in one task, so
a house account with a large share of all bookings is spread like any other rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.functions.money import LINE_TYPE
from hearthbook.functions.timecols import ts_lit
from hearthbook.operators.ranking import rank_within
from hearthbook.plans import hotel_analytics as ha
from hearthbook.plans import service_analytics as sa

ITEM_COLUMNS = ["booking_item_id", "service_name", "quantity", "unit_price", "discount_pct", "line_total"]
ACTIVITY_COLUMNS = ["member_id", "line_no", "full_name", "booking_id", "start_time", "end_time", "status",
                    "booking_total", *ITEM_COLUMNS]
STATEMENT_COLUMNS = ["member_id", "line_no", "member_name", "booking_id", "room_id", "start_date", "end_date",
                     "status", "payment_id", "amount", "paid_date", "method", "message"]


def member_activity_detail(members: DataFrame, bookings: DataFrame, items: DataFrame,
                           start: str | dt.datetime = "2025-08-02 00:00:00",
                           end: str | dt.datetime = "2025-09-02 00:00:00") -> DataFrame:
    """Bookings of every status that start in ``[start, end)``, one row per priced line (a
    booking without lines has one row), numbered per member by start, booking, service name
    and line. ``member_lines`` is the number of rows that the member has."""
    in_range = (F.col("start_time") >= ts_lit(start)) & (F.col("start_time") < ts_lit(end))
    overview = sa.booking_overview(members, bookings, items, in_range).drop("email", "item_count")
    lines = sa.item_lines(items).withColumn("line_total", F.col("line_total").cast(LINE_TYPE))
    rows = overview.join(lines.select("booking_id", *ITEM_COLUMNS), "booking_id", "left")
    order = [F.col(c).asc() for c in ("start_time", "booking_id", "service_name", "booking_item_id")]
    return rank_within(rows, "member_id", order, "line_no", "member_lines").select(*ACTIVITY_COLUMNS, "member_lines")


def _opened(record: Column, inner: str) -> Column:
    """A JSON object left open inside its last member, the array ``inner``."""
    return F.concat(F.regexp_replace(F.to_json(record), r"\}$", ""), F.lit(f', "{inner}": ['))


def activity_export(detail: DataFrame) -> DataFrame:
    """The detail table as JSON text in order: one record per member that nests its bookings and
    their lines. Each row is a piece of a record, so no member is ever held in one row; the
    text files of the result, read one after another, hold the whole records."""
    of_booking = Window.partitionBy("member_id", "booking_id").orderBy("line_no")
    marked = detail.withColumns({"_first": F.lag("line_no").over(of_booking).isNull(),
                                 "_last": F.lead("line_no").over(of_booking).isNull()})
    ends = F.col("line_no") == F.col("member_lines")
    piece = F.concat(
        F.when(F.col("line_no") == 1, _opened(F.struct("member_id", "full_name"), "bookings")).otherwise(""),
        F.when(F.col("_first"), _opened(F.struct("booking_id", "start_time", "end_time", "status", "booking_total"), "lines")).otherwise(""),
        F.when(F.col("booking_item_id").isNotNull(), F.to_json(F.struct(*ITEM_COLUMNS))).otherwise(""),
        F.when(~F.col("_last"), ",").when(ends, "]}]}").otherwise("]},"))
    return marked.select("member_id", "line_no", piece.alias("value")).orderBy("member_id", "line_no").select("value")


def member_statement(members: DataFrame, bookings: DataFrame, payments: DataFrame,
                     member_ids: list[int] | None = None) -> DataFrame:
    """The statement of chosen guests (by default of every id that a guest or a stay has): one
    row per payment, latest stay first; stays without payments and guests without stays
    have one row, and so have ids without a guest, with a ``message``."""
    if member_ids is None:
        wanted = members.select("member_id").unionByName(bookings.select("member_id")).filter("member_id is not null").distinct()
    else:
        wanted = members.sparkSession.createDataFrame([(int(i),) for i in set(member_ids)], "member_id long")
    guests = members.select("member_id", F.col("full_name").alias("member_name")).join(wanted, "member_id", "left_semi")
    stays = bookings.select("booking_id", "member_id", "room_id", "start_date", "end_date", "status").join(guests, "member_id")
    paid = stays.join(ha.distinct_payments(payments), "booking_id", "left")
    idle = guests.join(bookings.select("member_id").distinct(), "member_id", "left_anti")
    unknown = (wanted.join(members.select("member_id"), "member_id", "left_anti")
               .withColumn("message", F.concat(F.lit("No such member: "), F.col("member_id").cast("string"))))
    rows = paid.unionByName(idle, allowMissingColumns=True).unionByName(unknown, allowMissingColumns=True)
    order = [F.col("start_date").desc(), F.col("booking_id").asc(), F.col("paid_date").asc_nulls_last(), F.col("payment_id").asc()]
    return rank_within(rows, "member_id", order, "line_no").select(*STATEMENT_COLUMNS)
