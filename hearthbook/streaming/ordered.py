"""Applying a request feed that arrives as a stream, late and repeated.

Each micro-batch appends the sequence numbers it has not seen before to the
received log (repeated deliveries are dropped), then decides, in ``request_seq`` order, every
undecided request up to the *frontier*: the end of the gap-free run of received
sequence numbers. A request is therefore decided only after every smaller one.
When the input is exhausted, ``finish`` decides whatever remains. The stream may go on
after that: a request that arrives late, with a smaller number than some decided before, is
decided on arrival, so every received request gets its outcome. Deciding reuses
the batch operator on the current state, so the final outcomes equal a batch run
over the whole feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.session import ensure_checkpoint_dir
from hearthbook.streaming.state import VersionedState

# decide(state tables, requests to decide) -> (outcomes, new state tables)
Decide = Callable[[dict[str, DataFrame], DataFrame], tuple[DataFrame, dict[str, DataFrame]]]

# The newest version's place in the feed: how far requests are decided, and the last
# micro-batch of the source that it holds (versions have numbers of their own).
_META = T.StructType([T.StructField("decided_upto", T.LongType()), T.StructField("source_batch", T.LongType())])


def frontier(received: DataFrame, decided_upto: int) -> int:
    """The largest ``s`` such that every seq in ``(decided_upto, s]`` was received."""
    seqs = received.select("request_seq").filter(F.col("request_seq") > decided_upto).distinct()
    nxt = seqs.select((F.col("request_seq") - 1).alias("request_seq"))
    if seqs.filter(F.col("request_seq") == decided_upto + 1).isEmpty():
        return decided_upto
    ends = seqs.join(nxt, "request_seq", "left_anti")
    return int(ends.agg(F.min("request_seq")).first()[0])


class OrderedRequestStream:
    """Runs ``decide`` over a request stream with state under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str, initial_state: dict[str, DataFrame], decide: Decide,
                 first_seq: int = 1) -> None:
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.store = VersionedState(spark, state_root)
        self.initial_state = initial_state
        self.decide = decide
        self.first_seq = first_seq

    def _log(self, name: str) -> DataFrame | None:
        parts = self.store.parts(name)
        return self.spark.read.parquet(*parts) if parts else None

    def _step(self, source_batch: int | None, arrived: DataFrame | None) -> None:
        """Take in one micro-batch, or decide all that is left if there is none."""
        version, folder = self.store.latest()
        upto, seen = self.first_seq - 1, -1
        if folder is not None:
            upto, seen = self.store.table(folder, "meta").first()
        if source_batch is not None and source_batch <= seen:
            return
        received, decided = self._log("received"), self._log("decided")
        tables: dict[str, DataFrame] = {}
        log = received
        if arrived is not None:
            # The received log is append-only: this batch adds only sequence numbers not seen before.
            fresh = arrived.dropDuplicates(["request_seq"])
            if received is not None:
                fresh = fresh.join(received.select("request_seq"), "request_seq", "left_anti")
            tables["received"] = fresh = fresh.checkpoint(eager=True)
            log = fresh if received is None else received.unionByName(fresh)
        if log is None:
            return
        end = frontier(log, upto) if source_batch is not None else max(upto, log.agg(F.max("request_seq")).first()[0] or upto)
        todo = log.filter(F.col("request_seq") <= end)
        if decided is not None:
            todo = todo.join(decided, "request_seq", "left_anti")
        todo = todo.checkpoint(eager=True)
        if not todo.isEmpty():
            state = {name: self.state(name) for name in self.initial_state}
            tables["outcomes"], new_state = self.decide(state, todo)
            tables["decided"] = todo.select("request_seq")
            tables |= {f"state_{name}": df for name, df in new_state.items()}
        tables["meta"] = self.spark.createDataFrame([(end, seen if source_batch is None else source_batch)], _META)
        self.store.commit(0 if version is None else version + 1, tables)

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything available on ``source`` (a streaming DataFrame) and stop."""
        query = (source.writeStream.foreachBatch(lambda df, bid: self._step(int(bid), df))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def finish(self) -> None:
        """Decide every remaining received request: the input is complete."""
        self._step(None, None)

    def outcomes(self) -> DataFrame:
        parts = self.store.parts("outcomes")
        return self.spark.read.parquet(*parts)

    def state(self, name: str) -> DataFrame:
        """A state table as the newest version that changed it left it."""
        parts = self.store.parts(f"state_{name}")
        return self.spark.read.parquet(parts[-1]) if parts else self.initial_state[name]
