"""Views kept current from streams of their source tables.

Each micro-batch appends the rows it has not seen before to logs, recomputes only
the members whose inputs changed, and upserts those rows into the maintained
table. A batch therefore writes what arrived and the members' rows, never the
whole history again. Logs live in :class:`VersionedState`, so a restart resumes
from the last committed batch and a replayed batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import AMOUNT_SUM_TYPE, LINE_TYPE, line_value, value_segment
from hearthbook.session import ensure_checkpoint_dir
from hearthbook.streaming.state import VersionedState

Tables = dict[str, DataFrame]
# take(arrived rows, logs so far) -> the rows to append to each log
Take = Callable[[DataFrame, Tables], Tables]
# changed(whole logs, rows just appended) -> output rows of all members these rows can
# change; None stands for appended rows that are the whole logs
Changed = Callable[[Tables, Tables | None], DataFrame]

OUTPUT = "output"


class IncrementalView:
    def __init__(self, spark: SparkSession, state_root: str, initial_output: DataFrame, take: Take, changed: Changed):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.store = VersionedState(spark, state_root)
        self.initial_output = initial_output
        self.take = take
        self.changed = changed

    def _step(self, batch_id: int, arrived: DataFrame) -> None:
        versions = self.store.versions()
        logs: Tables = {}
        output = self.initial_output
        if versions:
            last, folder, names = versions[-1]
            if last >= batch_id:
                return
            logs = {name: self.spark.read.parquet(*(f"{f}/{name}" for _, f, _ in versions)) for name in names if name != OUTPUT}
            output = self.store.table(folder, OUTPUT)
        target = self.store.new_folder(batch_id)
        new = {name: self.store.write(target, name, rows.withColumn("_batch", F.lit(batch_id).cast("long")))
               for name, rows in self.take(arrived, logs).items()}
        whole = {name: logs[name].unionByName(rows) for name, rows in new.items()} if logs else new
        changed = self.changed(whole, new if logs else None).checkpoint()
        self.store.write(target, OUTPUT, _upsert(output, changed, "member_id"))
        self.store.mark(target, batch_id, [*new, OUTPUT])

    def run(self, source: DataFrame, checkpoint: str) -> None:
        query = (source.writeStream.foreachBatch(lambda df, bid: self._step(int(bid), df))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def table(self) -> DataFrame:
        _, folder = self.store.latest()
        return self.initial_output if folder is None else self.store.table(folder, OUTPUT)


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add ``_arrival``, which orders the rows of a stream of files: by file, then by row."""
    return stream.withColumn("_arrival", F.struct(*(F.col(f"_metadata.{c}") for c in ("file_modification_time", "file_path", "row_index"))))


def unified_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """Several streams as one, tagged by ``_kind``, over the union of their columns."""
    columns: dict[str, object] = {}
    for df in streams.values():
        for f in df.schema.fields:
            columns.setdefault(f.name, f.dataType)
    parts = [df.select(F.lit(kind).alias("_kind"),
                       *[(F.col(c) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in columns.items()])
             for kind, df in streams.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _upsert(output: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    return output.join(changed.select(key), key, "left_anti").unionByName(changed)


def _unseen(rows: DataFrame, key: str, log: DataFrame | None) -> DataFrame:
    """One row per key that the log does not hold yet."""
    rows = rows.dropDuplicates([key])
    return rows if log is None else rows.join(log.select(key), key, "left_anti")


def _members_of(stored: DataFrame, new: Tables) -> DataFrame:
    """Members with a booking in ``stored`` that any of the new rows refers to."""
    touched = reduce(DataFrame.unionByName, [rows.select("booking_id") for rows in new.values()])
    return stored.join(touched, "booking_id", "left_semi").select("member_id").distinct()


# ---------------------------------------------------------------- service member value

BOOKING_INPUT = ["booking_id", "member_id", "end_time"]
ITEM_INPUT = ["booking_item_id", "booking_id", "quantity", "unit_price", "discount_pct"]


def take_bookings_and_items(arrived: DataFrame, logs: Tables) -> Tables:
    bookings = arrived.filter(F.col("_kind") == "bookings").select(*BOOKING_INPUT)
    items = arrived.filter(F.col("_kind") == "items").select("booking_item_id", "booking_id", line_value().alias("value"))
    return {"booking_log": _unseen(bookings, "booking_id", logs.get("booking_log")),
            "item_log": _unseen(items, "booking_item_id", logs.get("item_log"))}


def changed_member_values(members: DataFrame) -> Changed:
    def changed(logs: Tables, new: Tables | None) -> DataFrame:
        bookings = logs["booking_log"]
        if new is not None:
            bookings = bookings.join(_members_of(bookings, new), "member_id", "left_semi")
        totals = logs["item_log"].groupBy("booking_id").agg(F.sum("value").alias("total"))
        per_member = (bookings.join(totals, "booking_id", "left").groupBy("member_id")
                      .agg(F.coalesce(F.sum("total"), F.lit(0)).cast(LINE_TYPE).alias("lifetime_spend"),
                           F.max("end_time").alias("last_booking_at"),
                           F.count(F.lit(1)).alias("total_bookings")))
        return (members.select("member_id").join(per_member, "member_id")
                .withColumn("value_segment", value_segment("lifetime_spend")))

    return changed


def member_value_initial(members: DataFrame) -> DataFrame:
    return members.select("member_id", F.lit(0).cast(LINE_TYPE).alias("lifetime_spend"),
                          F.lit(None).cast("timestamp_ntz").alias("last_booking_at"),
                          F.lit(0).cast("long").alias("total_bookings"), F.lit("New").alias("value_segment"))


# ---------------------------------------------------------------- hotel guest lifetime value

STAY_INPUT = ["booking_id", "member_id", "status", "start_date"]
PAYMENT_INPUT = ["payment_id", "booking_id", "amount"]


def take_stays_and_payments(arrived: DataFrame, logs: Tables) -> Tables:
    """A stay that arrives again is logged again; the row that arrived last counts."""
    stays = (arrived.filter(F.col("_kind") == "bookings").groupBy("booking_id")
             .agg(F.max_by(F.struct(*STAY_INPUT[1:]), "_arrival").alias("last")).select("booking_id", "last.*"))
    payments = arrived.filter(F.col("_kind") == "payments").select(*PAYMENT_INPUT)
    return {"stay_log": stays, "payment_log": _unseen(payments, "payment_id", logs.get("payment_log"))}


def changed_member_ltv(members: DataFrame) -> Changed:
    """A stay's newest row replaces the earlier ones, so a later cancellation removes its
    payments from revenue, and a guest who loses a stay to another is recomputed too."""

    def changed(logs: Tables, new: Tables | None) -> DataFrame:
        stays = logs["stay_log"]
        affected = None
        if new is not None:
            affected = _members_of(stays, new)
            stays = (stays.groupBy("booking_id").agg(F.max_by(F.struct(*STAY_INPUT[1:]), "_batch").alias("last"))
                     .select("booking_id", "last.*").join(affected, "member_id", "left_semi"))
        paid = logs["payment_log"].groupBy("booking_id").agg(F.sum("amount").alias("paid"))
        earns = F.col("status").isNotNull() & (F.col("status") != "CANCELLED")
        per_member = (stays.join(paid, "booking_id", "left").groupBy("member_id")
                      .agg(F.count(F.lit(1)).alias("total_bookings"), F.sum(F.when(earns, F.col("paid"))).alias("total_revenue"),
                           F.max("start_date").alias("last_booking_date")))
        if affected is not None:
            per_member = affected.join(per_member, "member_id", "left")
        return members.select("member_id").join(per_member, "member_id").select(
            "member_id", F.coalesce("total_bookings", F.lit(0)).cast("long").alias("total_bookings"),
            F.coalesce("total_revenue", F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("total_revenue"), "last_booking_date")

    return changed


def member_ltv_initial(members: DataFrame) -> DataFrame:
    return members.select("member_id", F.lit(0).cast("long").alias("total_bookings"),
                          F.lit(0).cast(AMOUNT_SUM_TYPE).alias("total_revenue"),
                          F.lit(None).cast("timestamp_ntz").alias("last_booking_date"))
