"""Clearing double bookings by moving displaced guests to free rooms of the same kind.

Stays are served in a fixed order: guests who are in the house first, then by booking id.
First every stay keeps its room unless an earlier one that keeps it overlaps; then the
displaced ones look for another room, one after the other. Only stays that can affect each
other have to be decided in order, so both steps work on islands of overlapping stays: of one
room in the first step, of one hotel and room type in the second.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.functions.statuses import HTL_OCCUPYING
from hearthbook.functions.timecols import ts_lit
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.operators.intervals import overlap_join, self_overlap_pairs
from hearthbook.operators.islands import fold_islands, islands
from hearthbook.plans.hotel_writes import BOOKING_COLUMNS, DEFAULT_AS_OF, ROW_TYPE
from hearthbook.session import ensure_checkpoint_dir

DISPLACED_SCHEMA = T.StructType([T.StructField("booking_id", T.LongType())])
MOVED_SCHEMA = T.StructType([T.StructField("booking_id", T.LongType()), T.StructField("new_room_id", T.LongType())])


def _in_order(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda r: (not r["in_house"], r["booking_id"]))


def _displace(rows: list[dict]) -> list[tuple]:
    """The stays of one island that lose their room."""
    kept, displaced = [], []
    for r in _in_order(rows):
        if any(s < r["end_date"] and e > r["start_date"] for s, e in kept):
            displaced.append((r["booking_id"],))
        else:
            kept.append((r["start_date"], r["end_date"]))
    return displaced


def _rehouse(rows: list[dict]) -> list[tuple]:
    """Rooms for the displaced stays of one island; ``free`` holds the rooms without a kept stay."""
    taken: dict[int, list[tuple]] = {}
    moved = []
    for r in _in_order(rows):
        start, end = r["start_date"], r["end_date"]
        room = next((int(room) for room in r["free"] if not any(s < end and e > start for s, e in taken.get(int(room), ()))), None)
        if room is not None:
            taken.setdefault(room, []).append((start, end))
            moved.append((r["booking_id"], room))
    return moved


def _islands_of(stays: DataFrame, pairs: DataFrame) -> DataFrame:
    """``stays`` with the island that links of overlapping stays (``pairs``) put them in."""
    found = islands(stays.select(F.col("booking_id").alias("node")),
                    pairs.select(F.col("booking_id_a").alias("a"), F.col("booking_id_b").alias("b")))
    return stays.join(found.withColumnRenamed("node", "booking_id"), "booking_id")


def rehouse_double_bookings(bookings: DataFrame, rooms: DataFrame,
                            as_of: str | dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns ``(displaced, changes, new_bookings)``.

    ``displaced`` has one row per current or future stay that lost its room, with the room it
    moves to (NULL if none is free: it then stays as it is and blocks nobody). ``changes``
    holds the moved stays with their before and after images, for the audit trail.
    """
    ensure_checkpoint_dir(bookings.sparkSession)
    kinds = distinct_by_key(rooms, "room_id").select(
        "room_id", "capacity", F.struct(F.substring_index("room_number", "-", 1).alias("hotel"), "room_type").alias("kind"))
    state = distinct_by_key(bookings, "booking_id")
    current = (state.filter(F.col("status").isin(*HTL_OCCUPYING) & (F.col("start_date") < F.col("end_date")) & (F.col("end_date") > ts_lit(as_of)))
               .join(kinds.select("room_id"), "room_id", "left_semi")
               .select("booking_id", "room_id", "start_date", "end_date", F.coalesce("num_guests", F.lit(1)).alias("guests"),
                       (F.col("status") == "CHECKED_IN").alias("in_house"))).checkpoint()

    timed = current.select("room_id", "booking_id", "start_date", "end_date")
    pairs = self_overlap_pairs(timed, "room_id", "booking_id", "start_date", "end_date", None).select("booking_id_a", "booking_id_b").checkpoint()
    disputed = current.join(pairs.select(F.explode(F.array("booking_id_a", "booking_id_b")).alias("booking_id")).distinct(), "booking_id", "left_semi")
    lost = fold_islands(_islands_of(disputed, pairs), _displace, DISPLACED_SCHEMA).checkpoint()

    displaced = current.join(lost, "booking_id", "left_semi").join(kinds.select("room_id", "kind"), "room_id").checkpoint()
    kept = current.join(lost, "booking_id", "left_anti").select("room_id", F.col("start_date").alias("s"), F.col("end_date").alias("e"))
    suited = (displaced.select("booking_id", "start_date", "end_date", "guests", "kind")
              .join(kinds.withColumnRenamed("room_id", "other_room"), "kind").filter("capacity >= guests")
              .select("booking_id", "start_date", "end_date", F.col("other_room").alias("room_id")))
    blocked = overlap_join(suited, kept, "room_id", "start_date", "end_date", "s", "e", None).select("booking_id", "room_id").distinct()
    free = (suited.join(blocked, ["booking_id", "room_id"], "left_anti")
            .groupBy("booking_id").agg(F.sort_array(F.collect_list("room_id")).alias("free")))
    rivals = self_overlap_pairs(displaced.select("kind", "booking_id", "start_date", "end_date"), "kind", "booking_id", "start_date", "end_date", None)
    seeking = displaced.select("booking_id", "start_date", "end_date", "in_house").join(free, "booking_id", "left").withColumn(
        "free", F.coalesce("free", F.array().cast("array<long>")))
    moved = fold_islands(_islands_of(seeking, rivals), _rehouse, MOVED_SCHEMA).checkpoint()

    outcome = displaced.select("booking_id", "room_id").join(moved, "booking_id", "left").select("booking_id", "room_id", "new_room_id")
    merged = state.join(moved, "booking_id", "left")
    new_bookings = merged.withColumn("room_id", F.coalesce("new_room_id", "room_id")).select(*BOOKING_COLUMNS)
    after = F.struct(*(F.col("new_room_id").alias(c) if c == "room_id" else F.col(c) for c in BOOKING_COLUMNS))
    changes = merged.filter("new_room_id is not null").select(
        F.col("booking_id").alias("request_seq"), "booking_id", F.lit("UPDATE").alias("action"), F.lit(True).alias("applied"),
        F.struct(*BOOKING_COLUMNS).cast(ROW_TYPE).alias("before"), after.cast(ROW_TYPE).alias("after"))
    return outcome, changes, new_bookings
