"""A trie of conversation openings: which turns conversations share from their start on.

A node is a distinct sequence of first turns (role and text); the root is the empty one.
Totals of whole subtrees are rolled up in bands of ``band`` levels:

1. A window over each conversation gives every turn the key of the opening that ends with
   it and the keys of the openings above it, up to the next band line (a depth that ``band``
   divides). Equal openings are combined before they are shuffled.
2. Every node hands its own numbers to the nodes above it, up to that line and no further.
3. Lines are completed from the deepest one up, one small aggregation for each line; their
   totals then go to the nodes of the band above.

A conversation of d turns makes at most d * ``band`` rows, and d / ``band`` rounds.

Defined results: null roles and texts count as empty ones; turns are read in the order of
``turn``, nulls first, and turns of equal ``turn`` in a fixed order of their content, so
repeated rows are turns of their own; rows without ``conv_id`` belong to no conversation and
are left out; an empty table has no conversations and gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearthbook.session import ensure_checkpoint_dir

BAND = 8
WORD = r"[^\x20\x09-\x0D]+"
RUN_BITS = 12  # ids of one run of 4,096 are joined to one text before they are hashed
PARENT_PARTS = 64


def _openings(turns: DataFrame, conversations: DataFrame | None, band: int) -> DataFrame:
    """``conv_id, depth, words, key, above, ends`` for every opening of every conversation.
    ``key`` is a 128-bit hash of the turns in their places, ``above`` the keys from the
    next band line down to the parent; ``ends`` is 1 where the conversation ends."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(True).alias("said"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ids = told.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    starts = ids.distinct().withColumn("said", F.lit(False)).withColumn("words", F.lit(0).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "a", "b")
    placed = (told.unionByName(starts, allowMissingColumns=True)
              .withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
              .withColumn("ends", F.lead("said").over(order).isNull().cast("long")))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def chained(turn: str) -> Column:
        return F.bit_xor(F.when(F.col("said"), F.xxhash64(turn, "depth")).otherwise(0)).over(so_far)
    keyed = placed.withColumn("key", F.struct(chained("a").alias("a"), chained("b").alias("b")))
    levels = F.when(F.col("depth") == 0, 0).otherwise(F.pmod(F.col("depth") - 1, F.lit(band)) + 1).cast("int")
    trail = F.collect_list("key").over(order.rowsBetween(-band, -1))
    return (keyed.withColumn("trail", trail)
            .select("conv_id", "depth", "words", "key", "ends", F.slice("trail", F.size("trail") - levels + 1, levels).alias("above")))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts, joined with commas. Rows come sorted by key and run; a
    key's state passes on from batch to batch, so no key is ever held as a whole."""
    key, digest = None, None
    for batch in batches:
        rows = {"a": [], "b": [], "ends_sha256": []}
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == key:
                digest.update(b",")
            else:
                if key:
                    for name, value in zip(rows, (*key, digest.hexdigest())):
                        rows[name].append(value)
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict(rows, schema=_DIGESTS)
    if key:
        yield pa.RecordBatch.from_pydict({"a": [key[0]], "b": [key[1]], "ends_sha256": [digest.hexdigest()]}, schema=_DIGESTS)


_DIGESTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _end_digests(openings: DataFrame) -> DataFrame:
    """Per key, a digest of the ids of the conversations that end there, in their order."""
    run = F.shiftright("conv_id", RUN_BITS)
    runs = (openings.filter("ends = 1").groupBy("key", run.alias("run"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    runs = runs.select("key.a", "key.b", "run", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "run")
    return (runs.mapInArrow(_hash_runs, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("key"), "ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the smallest member of their parents. A parent of very many nodes is
    looked up once for each of ``PARENT_PARTS`` parts of them, so they stay spread out."""
    parted = (nodes.withColumn("parent", F.try_element_at("above", F.lit(-1)))
              .withColumn("part", F.pmod(F.hash("key"), F.lit(PARENT_PARTS))))
    known = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    asked = parted.filter("depth > 0").select("parent", "part").distinct().join(known, "parent")
    return parted.join(asked, ["parent", "part"], "left").drop("parent", "part")


def _handed_up(rows: DataFrame) -> DataFrame:
    """The numbers of ``rows`` for each of the nodes above them."""
    return rows.select(F.explode("above").alias("key"), "n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the node's smallest member, which names it together with ``depth``;
    ``n_convs`` counts its members, ``n_children`` its children and ``n_leaves`` the childless
    nodes of its subtree. ``saved_tokens`` is what storing every shared turn of the subtree
    once would save, in words. ``ends_sha256`` hashes the ids that end at the node.
    ``conversations`` may name conversations (``conv_id``) that have no turns.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    openings = _openings(turns, conversations, band).checkpoint()
    members = openings.groupBy("key", "depth", "above", "words").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("ends").alias("n_ends"))
    nodes = members.select("key", "depth", "above", "n_convs", "conv_id", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")).checkpoint()

    on_line = F.pmod("depth", F.lit(band)) == 0
    own = nodes.select("key", "n_leaves", "saved_tokens").unionByName(_handed_up(nodes.filter(~on_line)))
    children = nodes.filter("depth > 0").select(F.try_element_at("above", F.lit(-1)).alias("key"), F.lit(1).cast("long").alias("n_children"))
    partial = _summed(own.unionByName(children, allowMissingColumns=True)).checkpoint()

    lines = nodes.filter(on_line).select("key", "depth", "above").join(partial, "key").checkpoint()
    deepest = lines.agg(F.max("depth")).first()[0] or 0
    complete = None
    for depth in range(deepest, 0, -band):
        level = lines.filter(F.col("depth") == depth)
        if complete is not None:
            below = complete.filter(F.col("depth") == depth + band).select(F.try_element_at("above", F.lit(1)).alias("key"), "n_leaves", "saved_tokens")
            sums = _summed(level.select("key", "n_leaves", "saved_tokens").unionByName(below))
            level = level.select("key", "depth", "above").join(sums, "key")
        level = level.select("key", "depth", "above", "n_leaves", "saved_tokens")
        complete = (level if complete is None else complete.unionByName(level)).checkpoint()
    totals = partial if complete is None else _summed(partial.unionByName(_handed_up(complete), allowMissingColumns=True))

    named = _with_parents(nodes.select("key", "depth", "above", "n_convs", "conv_id"))
    return (named.join(totals, "key").join(_end_digests(openings), "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def _summed(rows: DataFrame) -> DataFrame:
    names = [n for n in ("n_leaves", "saved_tokens", "n_children") if n in rows.columns]
    return rows.groupBy("key").agg(*(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names))
