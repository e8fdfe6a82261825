"""The printed reports as bulk text: one row per line, ``entity_id, line_no, line``.

Each report line is produced as its own row with a sort key; lines are numbered
by range partition, so numbering never gathers a member with very many bookings
into one array or one task. The text can be written with ``write.text``
after ordering by ``entity_id, line_no``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.statuses import SVC_EARNING
from hearthbook.functions.timecols import ts_lit
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.operators.integrity import union_all
from hearthbook.operators.ranking import rank_within
from hearthbook.plans import hotel_analytics as ha
from hearthbook.plans import service_analytics as sa

LINE_COLUMNS = ["entity_id", "line_no", "line"]


def money(col: str | Column) -> Column:
    """Amount as text with two decimals, rounded half up first."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(F.round(c.cast("decimal(38,10)"), 2), 2)


def stamp(col: str | Column, pattern: str = "yyyy-MM-dd HH:mm") -> Column:
    return F.date_format(F.col(col) if isinstance(col, str) else col, pattern)


def text(*parts: Column | str) -> Column:
    """Concatenation in which a NULL part reads as empty."""
    return F.concat_ws("", *[F.lit(p) if isinstance(p, str) else p for p in parts])


def number_lines(lines: DataFrame) -> DataFrame:
    """``lines`` has ``entity_id`` (string), a sortable ``_key`` struct and ``line``;
    returns ``entity_id, line_no, line`` with lines numbered from 1 per entity."""
    return rank_within(lines, "entity_id", [F.col("_key").asc()], "line_no").select("entity_id", "line_no", "line")


def _key(*cols: Column) -> Column:
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])


def _none(kind: str) -> Column:
    return F.lit(None).cast(kind)


def activity_report_lines(members: DataFrame, bookings: DataFrame, items: DataFrame,
                          start: str | dt.datetime = "2025-08-02 00:00:00",
                          end: str | dt.datetime = "2025-09-02 00:00:00") -> DataFrame:
    """Member activity: a header and totals per member (earning bookings in range),
    then every booking of any status starting in range by start time, each followed
    by its priced lines by service name."""
    summary = sa.member_activity_summary(members, bookings, items, start, end)
    lo, hi = ts_lit(start), ts_lit(end)
    in_range = (sa.booking_values(bookings, items, (F.col("start_time") >= lo) & (F.col("start_time") < hi))
                .join(members.select("member_id"), "member_id", "left_semi"))
    eid = F.col("member_id").cast("string")
    header = summary.select(eid.alias("entity_id"),
                            _key(F.lit(0), _none("timestamp_ntz"), _none("long"), F.lit(0), _none("string"),
                                 _none("long")).alias("_key"),
                            text("Member ", F.col("member_id").cast("string"), ": ", F.col("full_name"), " (",
                                 F.col("status"), ")").alias("line"))
    totals = summary.select(eid.alias("entity_id"),
                            _key(F.lit(1), _none("timestamp_ntz"), _none("long"), F.lit(0), _none("string"),
                                 _none("long")).alias("_key"),
                            text("  Earning bookings: ", F.col("bookings_in_range").cast("string"), "  Spend: ",
                                 money("spend_in_range"), "  Rank: ", F.col("report_rank").cast("string"))
                            .alias("line"))
    booking_lines = in_range.select(
        eid.alias("entity_id"),
        _key(F.lit(2), F.col("start_time"), F.col("booking_id"), F.lit(0), _none("string"), _none("long")).alias("_key"),
        text("  Booking ", F.col("booking_id").cast("string"), "  ", stamp("start_time"), " - ", stamp("end_time"),
             "  ", F.col("status"), "  Total: ", money("booking_total"), "  Lines: ",
             F.col("item_count").cast("string")).alias("line"))
    item_lines = (sa.item_lines(items)
                  .join(in_range.select("booking_id", "member_id", "start_time"), "booking_id")
                  .select(eid.alias("entity_id"),
                          _key(F.lit(2), F.col("start_time"), F.col("booking_id"), F.lit(1), F.col("service_name"),
                               F.col("booking_item_id")).alias("_key"),
                          text("    ", F.col("service_name"), "  x", F.col("quantity").cast("string"), " @ ",
                               money("unit_price"), "  -", F.col("discount_pct").cast("string"), "%  = ",
                               money("line_total")).alias("line")))
    return number_lines(union_all([header, totals, booking_lines, item_lines]))


def monthly_report_lines(members: DataFrame, bookings: DataFrame, items: DataFrame, year: int | None = None,
                         k: int = 5) -> DataFrame:
    """Monthly revenue: twelve month lines, each followed by its top members."""
    months = sa.monthly_revenue(members, bookings, items, year)
    top = sa.monthly_top_members(members, bookings, items, year, k)
    eid = F.date_format("month_start", "yyyy-MM")
    month_lines = months.select(
        eid.alias("entity_id"), _key(F.lit(0), F.lit(0)).alias("_key"),
        text(F.date_format("month_start", "yyyy-MMM"), "  Bookings: ", F.col("num_bookings").cast("string"),
             "  Revenue: ", money("revenue"), "  Average: ", money(F.col("avg_value"))).alias("line"))
    top_lines = top.select(
        eid.alias("entity_id"), _key(F.lit(1), F.col("rank")).alias("_key"),
        text("  #", F.col("rank").cast("string"), "  Member ", F.col("member_id").cast("string"), " ",
             F.col("full_name"), " [", F.col("value_segment"), "]  ", money("revenue")).alias("line"))
    return number_lines(month_lines.unionByName(top_lines))


def statement_lines(members: DataFrame, bookings: DataFrame, payments: DataFrame,
                    member_ids: list[int] | None = None) -> DataFrame:
    """Per guest: a header, one line per stay (latest start first), each followed by
    its payments by date, and the totals footer (payments on cancelled stays
    included). With ``member_ids`` only those guests are reported, and an id with
    no guest gets the single line ``No such member``."""
    unknown = None
    if member_ids is not None:
        spark = members.sparkSession
        wanted = spark.createDataFrame([(int(i),) for i in member_ids], "member_id long")
        unknown = wanted.join(members.select("member_id"), "member_id", "left_anti").distinct()
        members = members.join(wanted, "member_id", "left_semi")
        bookings = bookings.join(wanted, "member_id", "left_semi")
    totals = ha.member_statement_totals(members, bookings, payments)
    eid = F.col("member_id").cast("string")
    stays = bookings.select("booking_id", "member_id", "room_id", "start_date", "end_date", "status") \
        .join(members.select("member_id"), "member_id", "left_semi")
    # Later starts first: order by the negated epoch second.
    newest_first = -F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("start_date"))
    header = members.select(eid.alias("entity_id"), _key(F.lit(0), _none("long"), _none("long"), F.lit(0),
                                                         _none("timestamp_ntz"), _none("long")).alias("_key"),
                            text("Member ", F.col("member_id").cast("string"), ": ", F.col("full_name"), " [",
                                 F.col("membership_level"), "/", F.col("status"), "]").alias("line"))
    stay_lines = stays.select(
        eid.alias("entity_id"),
        _key(F.lit(1), newest_first, F.col("booking_id"), F.lit(0), _none("timestamp_ntz"), _none("long")).alias("_key"),
        text("  Stay ", F.col("booking_id").cast("string"), "  Room ", F.col("room_id").cast("string"), "  ",
             stamp("start_date", "yyyy-MM-dd"), " to ", stamp("end_date", "yyyy-MM-dd"), "  ",
             F.coalesce("status", F.lit("-"))).alias("line"))
    pays = ha.distinct_payments(payments).join(
        stays.select("booking_id", "member_id", F.col("start_date").alias("_start")), "booking_id")
    pay_newest = -F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("_start"))
    pay_lines = pays.select(
        eid.alias("entity_id"),
        _key(F.lit(1), pay_newest, F.col("booking_id"), F.lit(1), F.col("paid_date"), F.col("payment_id")).alias("_key"),
        text("    Payment ", F.col("payment_id").cast("string"), "  ", stamp("paid_date", "yyyy-MM-dd"), "  ",
             money("amount"), "  ", F.coalesce("method", F.lit("-"))).alias("line"))
    footer = totals.select(eid.alias("entity_id"), _key(F.lit(2), _none("long"), _none("long"), F.lit(0),
                                                        _none("timestamp_ntz"), _none("long")).alias("_key"),
                           text("  Total stays: ", F.col("total_bookings").cast("string"), "  Total paid: ",
                                money("total_paid")).alias("line"))
    parts = [header, stay_lines, pay_lines, footer]
    if unknown is not None:
        parts.append(unknown.select(eid.alias("entity_id"),
                                    _key(F.lit(0), _none("long"), _none("long"), F.lit(0), _none("timestamp_ntz"),
                                         _none("long")).alias("_key"),
                                    text("Member ", F.col("member_id").cast("string"), ": No such member")
                                    .alias("line")))
    return number_lines(union_all(parts))


def occupancy_report_lines(rooms: DataFrame, bookings: DataFrame, start: str | dt.datetime = "2025-09-01 00:00:00",
                           end: str | dt.datetime = "2025-09-30 00:00:00") -> DataFrame:
    """Per room type: a header, its rooms with booked nights by room number, the
    type's total nights and its occupancy percentage."""
    nights = ha.room_nights(rooms, bookings, start, end)
    types = ha.type_occupancy(rooms, bookings, start, end)
    eid = F.col("room_type")
    header = types.select(eid.alias("entity_id"), _key(F.lit(0), F.lit(0)).alias("_key"),
                          text("Room type ", F.col("room_type"), " (", F.col("num_rooms").cast("string"), " rooms)")
                          .alias("line"))
    room_lines = nights.select(eid.alias("entity_id"), _key(F.lit(1), F.col("report_rank")).alias("_key"),
                               text("  ", F.col("room_number"), ": ", money("booked_nights"), " nights").alias("line"))
    total = types.select(eid.alias("entity_id"), _key(F.lit(2), F.lit(0)).alias("_key"),
                         text("  Total nights: ", money("total_nights")).alias("line"))
    pct = types.select(eid.alias("entity_id"), _key(F.lit(3), F.lit(0)).alias("_key"),
                       text("  Occupancy: ", money("occupancy_pct"), "%").alias("line"))
    return number_lines(union_all([header, room_lines, total, pct]))
