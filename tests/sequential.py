"""One-request-at-a-time models of the write rules, used as a brute-force check.

They read whole tables into the test process, which is only reasonable for the
small test tables.
"""

from __future__ import annotations

ACTIVE = {"PENDING", "CONFIRMED"}
SVC_STATUSES = {"PENDING", "CONFIRMED", "CANCELLED", "COMPLETED"}
MEMBER_STATUSES = {"ACTIVE", "INACTIVE", "SUSPENDED"}


def _distinct(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r[key], r)
    return out


def admit(requests, members, bookings):
    people = {m["member_id"]: m["status"] for m in members}
    state = {k: dict(v) for k, v in _distinct(bookings, "booking_id").items()}
    out = {}
    for seq, r in sorted(_distinct(requests, "request_seq").items()):
        bid = r["booking_id"]
        exists = bid is not None and bid in state
        action = "UPDATE" if exists else "INSERT"
        if r["start_time"] >= r["end_time"]:
            out[seq] = (action, False, -20001)
        elif r["member_id"] not in people:
            out[seq] = (action, False, -20006)
        elif r["status"] in ACTIVE and people[r["member_id"]] != "ACTIVE":
            out[seq] = (action, False, -20001)
        elif r["status"] not in SVC_STATUSES:
            out[seq] = (action, False, None)
        elif r["status"] in ACTIVE and any(
                k != bid and b["member_id"] == r["member_id"] and b["status"] in ACTIVE
                and b["start_time"] < r["end_time"] and b["end_time"] > r["start_time"]
                for k, b in state.items()):
            out[seq] = (action, False, -20001)
        else:
            key = bid if bid is not None else ("new", seq)
            state[key] = {"member_id": r["member_id"], "start_time": r["start_time"], "end_time": r["end_time"],
                          "status": r["status"]}
            out[seq] = (action, True, None)
    return out


def upsert(requests, members):
    state = {m["member_id"]: dict(m) for m in members}
    out = {}
    for seq, r in sorted(_distinct(requests, "request_seq").items()):
        status = "ACTIVE" if r["status"] is None else r["status"]
        mid = r["member_id"]
        exists = mid is not None and mid in state
        action = "UPDATE" if exists else "INSERT"
        old = state[mid]["status"] if exists else None
        clash = any(k != (mid if exists else object()) and m["email"] == r["email"] for k, m in state.items())
        if clash:
            out[seq] = (action, False, -20002, old)
        elif status not in MEMBER_STATUSES:
            out[seq] = (action, False, None, old)
        else:
            state[mid if mid is not None else ("new", seq)] = {"email": r["email"], "status": status}
            out[seq] = (action, True, None, old)
    return out


OCCUPYING = {"CONFIRMED", "CHECKED_IN"}


def hotel_cycle(requests, members, rooms, bookings, creates_check_availability=True, only_creates=False):
    """Hotel booking requests one at a time: outcome per request seq as
    ``(applied, error_code, error_message)``; creates get ``("new", seq)`` ids."""
    people = {m["member_id"]: m["status"] for m in members}
    cap = {r["room_id"]: r["capacity"] for r in rooms}
    state = {b["booking_id"]: dict(b) for b in bookings}
    out = {}
    for seq, r in sorted(_distinct(requests, "request_seq").items()):
        act = r["action"]
        guests = r["num_guests"] if r["num_guests"] is not None else 1
        if only_creates and act != "CREATE":
            continue
        if act == "CREATE" and creates_check_availability:
            if r["member_id"] not in people:
                out[seq] = (False, -20005)
            elif people[r["member_id"]] is not None and people[r["member_id"]] != "ACTIVE":
                out[seq] = (False, -20001)
            elif r["room_id"] not in cap:
                out[seq] = (False, -20005)
            elif guests > cap[r["room_id"]]:
                out[seq] = (False, -20002)
            elif r["end_date"] <= r["start_date"]:
                out[seq] = (False, -20003)
            elif any(b["room_id"] == r["room_id"] and b["status"] in OCCUPYING and b["start_date"] < r["end_date"]
                     and b["end_date"] > r["start_date"] for b in state.values()):
                out[seq] = (False, -20004)
            else:
                state[("new", seq)] = {"room_id": r["room_id"], "start_date": r["start_date"],
                                       "end_date": r["end_date"], "status": "CONFIRMED"}
                out[seq] = (True, None)
            continue
        if act in ("UPDATE", "DELETE") and r["booking_id"] not in state:
            out[seq] = (False, "not_found")
            continue
        if act == "DELETE":
            del state[r["booking_id"]]
            out[seq] = (True, None)
            continue
        if r["end_date"] <= r["start_date"]:
            out[seq] = (False, -20010)
        elif r["room_id"] not in cap:
            out[seq] = (False, "room_not_found")
        elif guests > cap[r["room_id"]]:
            out[seq] = (False, -20011)
        else:
            key = r["booking_id"] if act == "UPDATE" else ("new", seq)
            state[key] = {"room_id": r["room_id"], "start_date": r["start_date"], "end_date": r["end_date"],
                          "status": r["status"] if act == "UPDATE" else (r["status"] or "CONFIRMED")}
            out[seq] = (True, None)
    return out
