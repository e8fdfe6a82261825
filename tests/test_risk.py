"""Cancellation risk: held-out quality on the tables and on a built table with a
planted signal."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from hearthbook.jobs import hotel as jobs
from hearthbook.plans import risk
from hearthbook.sources.tables import read_table


def _held_out(features):
    """Learn from the first 70 % of the stays and judge the later ones."""
    train = features.filter(F.col("role") == "train").withColumn("at", F.unix_seconds(F.col("start_date").cast("timestamp")))
    cut = train.approxQuantile("at", [0.7], 0.001)[0]
    a, b = train.filter(F.col("at") < cut), train.filter(F.col("at") >= cut)
    model = risk.fit(a.withColumn("role", F.lit("train")))
    scored = risk.probabilities(model, b).select("label", "cancel_probability").collect()
    rate = sum(r.label for r in a.select("label").collect()) / a.count()
    return scored, rate


def _log_loss(rows, p_of):
    eps = 1e-9
    return -sum(r.label * math.log(max(p_of(r), eps)) + (1 - r.label) * math.log(max(1 - p_of(r), eps))
                for r in rows) / len(rows)


def test_held_out_no_worse_than_base_rate(spark, sf001):
    t = {n: read_table(spark, sf001, f"htl_{n}") for n in ("members", "rooms", "bookings", "payments")}
    features = risk.stay_features(t["members"], t["rooms"], t["bookings"], t["payments"])
    scored, rate = _held_out(features)
    model_loss = _log_loss(scored, lambda r: r.cancel_probability)
    base_loss = _log_loss(scored, lambda r: rate)
    assert model_loss <= base_loss * 1.01
    mean_p = sum(r.cancel_probability for r in scored) / len(scored)
    assert abs(mean_p - rate) < 0.03


def test_learns_planted_signal(spark):
    # Made-up stays: long lead times cancel far more often than short ones.
    rng = random.Random(11)
    rows, d0 = [], dt.datetime(2024, 1, 1)
    for i in range(4000):
        lead = rng.randint(0, 300)
        start = d0 + dt.timedelta(days=rng.randint(0, 500))
        cancelled = rng.random() < (0.6 if lead > 150 else 0.05)
        rows.append((i, i % 50, i % 7, start, start + dt.timedelta(days=2), 1, "CANCELLED" if cancelled else "CHECKED_OUT",
                     None, start - dt.timedelta(days=lead)))
    bookings = spark.createDataFrame(rows, "booking_id long, member_id long, room_id long, start_date timestamp_ntz, "
                                           "end_date timestamp_ntz, num_guests int, status string, cancel_reason string, "
                                           "created_at timestamp_ntz")
    rooms = spark.createDataFrame([(r, f"R{r}", "STANDARD", 2, Decimal("1.00"), None) for r in range(7)],
                                  "room_id long, room_number string, room_type string, capacity int, "
                                  "base_rate decimal(10,2), status string")
    members = spark.createDataFrame([(m, "N", "e", None, "ACTIVE", None) for m in range(50)],
                                    "member_id long, full_name string, email string, membership_level string, "
                                    "status string, created_at timestamp_ntz")
    payments = spark.createDataFrame([], "payment_id long, booking_id long, amount decimal(10,2), "
                                         "paid_date timestamp_ntz, method string, note string")
    scored, _ = _held_out(risk.stay_features(members, rooms, bookings, payments, "2026-01-01 00:00:00"))
    pos = [r.cancel_probability for r in scored if r.label == 1]
    neg = [r.cancel_probability for r in scored if r.label == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.75


def test_features_know_nothing_of_later_days(spark):
    # Made-up stays of one guest: 1 is cancelled, 2 is judged a week before it starts, 3 comes later.
    day = lambda n: dt.datetime(2025, 3, 1) + dt.timedelta(days=n)
    bookings = spark.createDataFrame(
        [(1, 5, 1, day(0), day(1), 1, "CANCELLED", day(-30)), (2, 5, 1, day(20), day(22), 1, "CHECKED_OUT", day(-10)),
         (3, 5, 1, day(16), day(17), 1, "CANCELLED", day(-10)), (4, 5, 1, day(40), day(41), 1, "CHECKED_OUT", day(41))],
        "booking_id long, member_id long, room_id long, start_date timestamp_ntz, end_date timestamp_ntz, num_guests int, "
        "status string, created_at timestamp_ntz")
    payments = spark.createDataFrame([(1, 2, Decimal("5.00"), day(12)), (2, 2, Decimal("7.00"), day(13)), (3, 2, Decimal("9.00"), None)],
                                     "payment_id long, booking_id long, amount decimal(10,2), paid_date timestamp_ntz")
    rooms = spark.createDataFrame([(1, "STANDARD", 2)], "room_id long, room_type string, capacity int")
    members = spark.createDataFrame([(5, None, "ACTIVE")], "member_id long, membership_level string, status string")
    rows = {r.booking_id: r for r in risk.stay_features(members, rooms, bookings, payments).collect()}
    assert (rows[2].paid_count, rows[2].paid_amount, rows[2].past_stays, rows[2].past_cancel_rate) == (1, 5.0, 1, 1.0)
    assert (rows[1].past_stays, rows[1].past_cancel_rate) == (0, 0.0)
    assert (rows[4].past_stays, round(rows[4].past_cancel_rate, 3)) == (3, 0.667)


def test_scores_only_future_expected_stays(spark, odd):
    out = jobs.htl_cancellation_risk(spark, odd)
    stays = read_table(spark, odd, "htl_bookings")
    expected = stays.filter((F.col("start_date") >= F.lit("2025-09-01 12:00:00").cast("timestamp_ntz"))
                            & (F.col("status").isNull() | (F.col("status") == "CONFIRMED")))
    assert out.count() == expected.count()
    assert out.filter((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
