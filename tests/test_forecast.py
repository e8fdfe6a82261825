"""The arrivals forecast: what it may depend on, and how close it comes."""

from pyspark.sql import functions as F

from hearthbook.plans.planning import arrivals_forecast
from hearthbook.sources.tables import read_table

KNOWN = "created_at < timestamp_ntz'2025-06-03 00:00:00'"


def test_later_stays_leave_the_forecast_as_it_is(spark, sf001):
    rooms, bookings = read_table(spark, sf001, "htl_rooms"), read_table(spark, sf001, "htl_bookings")
    columns = ["day", "room_type", "on_books", "forecast"]
    whole = arrivals_forecast(rooms, bookings)
    rows = whole.collect()
    known = arrivals_forecast(rooms, bookings.filter(KNOWN)).select(columns).collect()
    assert sorted(known) == sorted(r[:4] for r in rows)
    types = rooms.select("room_type").distinct().count()
    assert len(rows) == 90 * types == len({(r.day, r.room_type) for r in rows})
    assert all(r.forecast is not None and r.forecast >= r.on_books for r in rows)
    arrivals = bookings.join(rooms, "room_id").filter("start_date >= '2025-06-03' and start_date < '2025-09-01'").count()
    assert sum(r.arrivals for r in rows) == arrivals


def test_forecast_is_closer_than_the_books(spark, sf001):
    rooms, bookings = read_table(spark, sf001, "htl_rooms"), read_table(spark, sf001, "htl_bookings")
    sums = arrivals_forecast(rooms, bookings).groupBy("room_type").agg(*(F.sum(c).alias(c) for c in ("on_books", "forecast", "arrivals"))).collect()
    busy = [r for r in sums if r.arrivals >= 100]
    assert busy
    for r in busy:
        assert abs(r.forecast - r.arrivals) < abs(r.on_books - r.arrivals), r
