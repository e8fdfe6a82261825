"""Member requests that are settled by who holds the email they ask for.

While a member is known to hold an email, requests of others for it are refused and the
member's own requests for it pass, whatever else happens in between. Joins can say so for any
number of requests at once. A hold lasts until the first request that moves its member to
another email. That one counts as done once nobody else can hold the new email; the old
email then goes to the next request for it. Each round of joins follows one such step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.sources.schemas import SVC_MEMBER_STATUSES

BUSY_REQUESTS = 20_000
ROUNDS = 20
_START, _END = -(1 << 63), (1 << 63) - 1


def is_busy(requests: DataFrame, most: int = BUSY_REQUESTS) -> bool:
    """Whether more than ``most`` requests ask for one email or name one member."""
    emails = requests.groupBy("email").count().select("count")
    named = requests.filter("member_id is not null").groupBy("member_id").count().select("count")
    return not emails.unionAll(named).filter(F.col("count") > most).isEmpty()


def settle_requests(requests: DataFrame, stored: DataFrame, most: int = BUSY_REQUESTS, rounds: int = ROUNDS) -> DataFrame:
    """``request_seq, held_by_other, valid`` of requests that need no replay. The others can be
    replayed without them, as none of these changes who holds an email.

    ``stored`` has the stored members that hold an email of the requests or are named by them.
    Rounds end when no email and no member has more than ``most`` open requests. An email that
    changes hands more often than there are ``rounds`` leaves its later requests open."""
    left = requests.select("request_seq", "member_id", F.struct("email").alias("email"),
                           F.coalesce(F.col("status").isin(*SVC_MEMBER_STATUSES), F.lit(False)).alias("valid"), F.lit(False).alias("took"))
    holds = stored.select(F.struct("email").alias("email"), F.col("member_id").alias("holder"), F.lit(_START).alias("since"))
    settled = left.select("request_seq", F.lit(False).alias("held_by_other"), "valid").limit(0)
    for _ in range(rounds):
        judged = left.join(_current_holds(holds, left), "email", "left")
        own = F.coalesce(F.col("member_id") == F.col("holder"), F.lit(False))
        held = (F.col("request_seq") > F.col("since")) & (F.col("request_seq") < F.col("until")) & (~own | F.col("alone"))
        judged = judged.select("*", (~F.col("took") & F.coalesce(held, F.lit(False))).alias("settled"), (~own).alias("held_by_other")).checkpoint()
        free = F.col("since").isNull() | (F.col("alone") & F.col("moved") & (F.col("request_seq") > F.col("until")))
        takers = (judged.filter(F.col("valid") & ~F.col("took") & free).groupBy("email")
                  .agg(F.min(F.struct("request_seq", "member_id")).alias("first"))
                  .select("email", F.col("first.member_id").alias("holder"), F.col("first.request_seq").alias("since")).checkpoint())
        done = judged.filter("settled").select("request_seq", "held_by_other", "valid")
        if done.isEmpty() and takers.isEmpty():
            break
        settled = settled.unionAll(done)
        holds = holds.join(takers, "email", "left_anti").unionByName(takers).checkpoint()
        left = (judged.filter("not settled").select("request_seq", "member_id", "email", "valid", "took")
                .join(takers.select(F.col("since").alias("request_seq"), F.lit(True).alias("_takes")), "request_seq", "left")
                .withColumn("took", F.col("took") | F.col("_takes").isNotNull()).drop("_takes"))
        if not is_busy(left.filter("not took"), most):
            break
    return settled


def _current_holds(holds: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per held email: the member who holds it longest, from which request until which,
    whether that last one surely moved the member, and whether the member holds it alone."""
    moves = requests.filter("valid and member_id is not null").select(
        F.col("member_id").alias("mover"), F.col("email").alias("new_email"), F.struct(F.col("request_seq").alias("until"), F.col("took").alias("moved")).alias("move"))
    leaves = (F.col("holder") == F.col("mover")) & (F.col("move.until") > F.col("since")) & (F.col("email") != F.col("new_email"))
    ends = holds.join(moves, leaves, "left").groupBy("email", "holder", "since").agg(F.min("move").alias("move"))
    longest = F.max(F.struct(F.coalesce("move.until", F.lit(_END)).alias("until"), F.coalesce("move.moved", F.lit(False)).alias("moved"), "holder", "since"))
    return ends.groupBy("email").agg((F.count("*") == 1).alias("alone"), longest.alias("hold")).select("email", "alone", "hold.*")


def with_old_status(decided: DataFrame, requests: DataFrame, stored: DataFrame) -> DataFrame:
    """``decided`` (``request_seq, accepted, error_code, error_message``) with ``action`` and the
    ``old_status`` that each request found: that of its member's last accepted request before it, or the stored one."""
    rows = requests.select("request_seq", "member_id", "status").join(decided, "request_seq")
    before = Window.partitionBy("member_id").orderBy("request_seq").rowsBetween(Window.unboundedPreceding, -1)
    known = stored.select("member_id", F.struct("status").alias("_stored")).dropDuplicates(["member_id"])
    named = (rows.filter("member_id is not null")
             .withColumn("_found", F.last(F.when(F.col("accepted"), F.struct("status")), ignorenulls=True).over(before))
             .join(known, "member_id", "left").withColumn("_found", F.coalesce("_found", "_stored")).drop("_stored"))
    unnamed = rows.filter("member_id is null").withColumn("_found", F.lit(None).cast("struct<status: string>"))
    return named.unionByName(unnamed).select(
        "request_seq", F.when(F.col("_found").isNull(), "INSERT").otherwise("UPDATE").alias("action"),
        "accepted", "error_code", "error_message", F.col("_found.status").alias("old_status"))
