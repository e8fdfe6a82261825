"""Double bookings are cleared as one stay after the other would be."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthbook.jobs import writes
from hearthbook.sources.snapshot import latest_snapshot
from hearthbook.sources.tables import read_table

AS_OF = dt.datetime(2025, 9, 1, 12)


def replay(bookings, rooms):
    """``{booking: (old room, new room)}`` of displaced stays, one stay at a time."""
    rooms = {r.room_id: r for r in rooms}
    stays = {b.booking_id: b for b in bookings if b.status in ("CONFIRMED", "CHECKED_IN") and b.room_id in rooms
             and b.start_date < b.end_date and b.end_date > AS_OF}
    order = sorted(stays.values(), key=lambda b: (b.status != "CHECKED_IN", b.booking_id))
    held, displaced, out = {}, [], {}

    def free(room, b):
        return not any(s < b.end_date and e > b.start_date for s, e in held.get(room, ()))
    for b in order:
        if free(b.room_id, b):
            held.setdefault(b.room_id, []).append((b.start_date, b.end_date))
        else:
            displaced.append(b)
    for b in displaced:
        old = rooms[b.room_id]
        kind = (old.room_number.split("-")[0], old.room_type)
        new = next((i for i in sorted(rooms) if (rooms[i].room_number.split("-")[0], rooms[i].room_type) == kind
                    and rooms[i].capacity >= (b.num_guests or 1) and free(i, b)), None)
        if new is not None:
            held.setdefault(new, []).append((b.start_date, b.end_date))
        out[b.booking_id] = (b.room_id, new)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_equals_one_stay_at_a_time(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    got = {r.booking_id: (r.room_id, r.new_room_id) for r in writes.htl_rehouse_double_bookings(spark, path, out=str(tmp_path)).collect()}
    expected = replay(read_table(spark, path, "htl_bookings").collect(), read_table(spark, path, "htl_rooms").collect())
    assert got == expected and any(new for _, new in got.values())
    snap = latest_snapshot(spark, str(tmp_path), "htl_rehouse")
    stored = {b.booking_id: b.room_id for b in read_table(spark, path, "htl_bookings").collect()}
    published = {b.booking_id: b.room_id for b in spark.read.parquet(f"{snap}/htl_bookings").collect()}
    assert published == stored | {i: new for i, (_, new) in got.items() if new}
    audit = spark.read.parquet(f"{snap}/bookings_audit")
    assert {r.booking_id for r in audit.filter(F.col("action") == "UPDATE").collect()} == {i for i, (_, new) in got.items() if new}
