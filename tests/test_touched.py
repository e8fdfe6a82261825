"""Write cycles leave rows alone that no request can touch."""

import datetime as dt

from hearthbook.jobs import writes
from hearthbook.operators.touched import split_touched
from hearthbook.plans import service_writes as sw
from hearthbook.sources.schemas import SPECS


def test_parts_hold_every_row_once_and_none_is_shuffled(spark):
    rows = [(i, f"n{i % 50}") for i in range(1000)] + [(None, "n3"), (7, None), (None, None), (7, "n9")]
    df = spark.createDataFrame(rows, "id long, name string")
    ids = spark.createDataFrame([(7,), (7,), (5000,), (None,)], "asked long")
    touched, rest = split_touched(df, {"id": ids, "name": spark.createDataFrame([("n3",)], "name string")})
    found, left = ([tuple(r) for r in part.collect()] for part in (touched, rest))
    order = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted(found + left, key=order) == sorted(rows, key=order)
    assert {r for r in rows if r[0] == 7 or r[1] == "n3"} <= set(found) and len(found) < 40
    for part in (touched, rest):
        assert "Exchange hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()


def test_service_cycle_works_on_touched_bookings_only(spark, tmp_path, monkeypatch):
    """Made-up members and requests: a cancellation, a move onto a taken time and a deactivation."""
    day, t0 = dt.timedelta(days=1), dt.datetime(2025, 10, 1, 9)
    booking = lambda i, m, start, status="CONFIRMED": (i, m, start, start + dt.timedelta(hours=1), status, None, t0 - 90 * day, None)
    tables = {
        "svc_members": [(m, f"m{m}@example.com", f"M {m}", None, "ACTIVE", t0 - 99 * day, None) for m in range(1, 101)],
        "svc_bookings": [booking(i, i % 100 + 1, t0 + i * day) for i in range(1, 1001)] * 2,
        "svc_booking_items": [],
        "svc_member_requests": [(1, 50, "m50@example.com", "M 50", None, "INACTIVE", t0 - 20 * day)],
        "svc_booking_requests": [(1, 10, 11, t0 + 110 * day, t0 + 111 * day, "CONFIRMED", t0 - 20 * day),
                                 (2, None, 12, t0, t0 + dt.timedelta(hours=1), "CONFIRMED", t0 - 20 * day)],
        "svc_cancel_requests": [(1, 20, None, t0 - 20 * day)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SPECS[name].schema).write.parquet(f"{tmp_path}/{name}.parquet")
    given = []
    for step in ("deactivation_cancellations", "admit_booking_requests", "cancel_bookings"):
        def spy(*args, _step=getattr(sw, step), _place={"cancel_bookings": 0, "deactivation_cancellations": 1}.get(step, 2), **more):
            given.append(args[_place].count())
            return _step(*args, **more)
        monkeypatch.setattr(sw, step, spy)
    row, = writes.svc_successive_cycles(spark, str(tmp_path), out=f"{tmp_path}/out").collect()
    assert row.asDict() | {"week_start": None} == {
        "week_start": None, "members_accepted": 1, "members_rejected": 0, "auto_cancelled": 10, "bookings_accepted": 1, "bookings_rejected": 1,
        "cancels_accepted": 1, "cancels_rejected": 0, "members_rows": 100, "bookings_rows": 1001}
    assert len(given) == 3 and max(given) < 50
