"""Cancellation risk of future hotel stays, learned from past stays.

Features are built with DataFrame expressions (stay length, lead time, party size
against room capacity, calendar, payments so far, room type, membership, and the
guest's own cancellation history); a logistic regression from Spark ML is fitted
on past stays whose outcome is known, with distributed optimisation, and scores
the stays still ahead. Every stay is judged by what was known ``JUDGED_DAYS`` before
it starts (or when it was booked, if later): payments and stays from then on do not count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.functions.timecols import days_between, ts_lit
from hearthbook.operators.dedupe import distinct_by_key

DEFAULT_AS_OF = "2025-09-01 12:00:00"
KNOWN_OUTCOMES = ("CANCELLED", "CHECKED_OUT", "CHECKED_IN")
PENDING = ("CONFIRMED",)
JUDGED_DAYS = 7
CATEGORICAL = ["room_type", "membership_level", "member_status"]
NUMERIC = ["nights", "lead_days", "num_guests", "guest_ratio", "start_month", "start_dow", "paid_count",
           "paid_amount", "past_stays", "past_cancel_rate"]


def stay_features(members: DataFrame, rooms: DataFrame, bookings: DataFrame, payments: DataFrame,
                  as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per stay with model features, ``label`` (1 cancelled, 0 stayed,
    NULL unknown) and ``role`` (``train`` for past known outcomes, ``score`` for
    future stays not yet cancelled)."""
    now = ts_lit(as_of)
    stays = bookings.select("booking_id", "member_id", "room_id", "start_date", "end_date", "num_guests", "status",
                            "created_at")
    past = F.col("start_date") < now
    label = F.when(past & (F.col("status") == "CANCELLED"), 1.0).when(
        past & F.col("status").isin("CHECKED_OUT", "CHECKED_IN"), 0.0)
    start_day = F.to_date("start_date")
    judged_on = F.least(F.to_date(now), start_day, F.greatest(F.date_sub(start_day, JUDGED_DAYS), F.to_date("created_at")))
    labelled = stays.withColumns({"label": label, "judged_on": judged_on})
    paid = (distinct_by_key(payments, "payment_id", ["booking_id", "amount", "paid_date"])
            .join(labelled.select("booking_id", "judged_on").distinct(), "booking_id")
            .filter(F.to_date("paid_date") < F.col("judged_on"))
            .groupBy("booking_id", "judged_on").agg(F.count(F.lit(1)).alias("paid_count"),
                                                    F.sum("amount").cast("double").alias("paid_amount")))
    rows = (labelled.join(paid, ["booking_id", "judged_on"], "left")
            .join(rooms.select("room_id", "room_type", "capacity"), "room_id", "left")
            .join(members.select("member_id", "membership_level", F.col("status").alias("member_status")),
                  "member_id", "left")
            .join(_history(labelled), ["member_id", "judged_on"], "left"))
    n, c = F.coalesce("_n", F.lit(0)), F.coalesce("_c", F.lit(0.0))
    role = F.when(F.col("label").isNotNull(), "train").when(
        (F.col("start_date") >= now) & (F.col("status").isNull() | F.col("status").isin(*PENDING)), "score")
    return rows.select(
        "booking_id", "member_id", "room_id", "start_date", "label", role.alias("role"),
        F.coalesce("room_type", F.lit("unknown")).alias("room_type"),
        F.coalesce("membership_level", F.lit("unknown")).alias("membership_level"),
        F.coalesce("member_status", F.lit("unknown")).alias("member_status"),
        days_between("start_date", "end_date").alias("nights"),
        F.coalesce(days_between("created_at", "start_date"), F.lit(0.0)).alias("lead_days"),
        F.coalesce("num_guests", F.lit(1)).cast("double").alias("num_guests"),
        F.coalesce(F.col("num_guests") / F.col("capacity"), F.lit(1.0)).alias("guest_ratio"),
        F.month("start_date").cast("double").alias("start_month"),
        F.dayofweek("start_date").cast("double").alias("start_dow"),
        F.coalesce("paid_count", F.lit(0)).cast("double").alias("paid_count"),
        F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"),
        n.cast("double").alias("past_stays"),
        F.coalesce(c / F.when(n > 0, n), F.lit(0.0)).alias("past_cancel_rate"))


def _history(labelled: DataFrame) -> DataFrame:
    """``member_id, judged_on, _n, _c``: how many stays of a guest with a known outcome began
    before each day on which one is judged, and how many of them were cancelled. Stays are
    summed by day first, so a guest has at most a row per day however many stays there are."""
    ended = labelled.filter("label is not null").select("member_id", F.to_date("start_date").alias("judged_on"), "label")
    asked = labelled.select("member_id", "judged_on", F.lit(None).cast("double").alias("label"))
    days = ended.unionByName(asked).groupBy("member_id", "judged_on").agg(F.count("label").alias("n"), F.sum("label").alias("c"))
    earlier = Window.partitionBy("member_id").orderBy("judged_on").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("member_id", "judged_on", F.sum("n").over(earlier).alias("_n"), F.sum("c").over(earlier).alias("_c"))


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORICAL], outputCol="raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def fit(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return risk_pipeline(reg_param).fit(features.filter(F.col("role") == "train"))


def probabilities(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("cancel_probability", vector_to_array("probability")[1])


def cancellation_risk(members: DataFrame, rooms: DataFrame, bookings: DataFrame, payments: DataFrame,
                      as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Future stays still expected, with their predicted chance of cancellation and
    a risk band relative to the cancellation rate of past stays."""
    features = stay_features(members, rooms, bookings, payments, as_of).checkpoint()
    model = fit(features)
    base = features.filter(F.col("role") == "train").agg(F.avg("label")).first()[0] or 0.0
    scored = probabilities(model, features.filter(F.col("role") == "score"))
    p = F.col("cancel_probability")
    band = F.when(p >= 2 * base, "high").when(p >= base, "elevated").otherwise("normal")
    return scored.select("booking_id", "member_id", "room_id", "start_date", "cancel_probability",
                         band.alias("risk_band"))
