"""Row-set comparison between a Spark result and rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["svc_members", "svc_bookings", "svc_booking_items", "svc_member_requests", "svc_booking_requests",
          "svc_cancel_requests", "htl_members", "htl_rooms", "htl_bookings", "htl_payments",
          "htl_booking_requests", "htl_payment_requests"]


def duck_rows(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        f = Path(path) / f"{t}.parquet"
        if f.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(df, path: str, sql: str, key: list[str]) -> int:
    """Compare a DataFrame with the SQL's rows by key; returns the row count."""
    cols, expected = duck_rows(path, sql)
    got = df.select(*cols).collect()
    index = {c: i for i, c in enumerate(cols)}
    kpos = [index[k] for k in key]

    def k(row):
        return tuple(str(_norm(row[i])) for i in kpos)

    exp = {k(r): r for r in expected}
    act = {k(tuple(r)): tuple(r) for r in got}
    assert len(exp) == len(expected), "expected rows repeat a key"
    assert len(act) == len(got), f"duplicate keys in result: {len(got) - len(act)}"
    missing = sorted(set(exp) - set(act))[:5]
    extra = sorted(set(act) - set(exp))[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    for key_val, e in exp.items():
        a = act[key_val]
        for c, i in index.items():
            assert _close(a[i], e[i]), f"{key_val} column {c}: got {a[i]!r} expected {e[i]!r}"
    return len(expected)
