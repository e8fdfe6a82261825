"""Similarity join on word n-grams with signature trees.

Two documents link when the Jaccard similarity of their sets of distinct five-word
shingles is at least 0.8. Documents are compared as follows:

1. Documents with equal sets form a class; only the smallest id of each is compared.
2. Min-hash keys (``BANDS`` keys of ``ROWS`` values) deal the classes into groups. Two
   texts that link share no group with a probability of (1 - 0.8**4)**40 = 7e-10 at most.
3. In every group each text is first compared with the group's leader that it meets most
   often. This joins large families of near copies at a cost in proportion to their size.
   In large groups, texts outside the largest component then meet members of it.
4. Groups that still hold several components get signature trees. A node holds the OR of
   the token bitmaps below it and the range of their set sizes; walking two trees together
   drops a pair of nodes when even the greatest overlap that its bitmaps and sizes allow
   is too small. A large group is cut into slices of at most ``SLICE_ROWS`` texts, and each
   pair of slices that may hold links is compared in a task of its own. Texts of the largest
   component only meet the texts outside it.
5. Every pair that is left is decided on the exact shingle sets.

Defined results: a text without words (null, empty or blank) has no shingles and links
with nothing; a text of under five words has its whole sequence as its one shingle;
repeated rows of one ``doc_id`` link like copies, and yield a row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.llm.shingles import mix, shingle_sets, text_slices
from hearthbook.llm.workers import map_arrow, replace_columns
from hearthbook.operators.components import connected_components
from hearthbook.session import ensure_checkpoint_dir

BANDS, ROWS = 40, 4
PERCENT = 80
SLICE_ROWS = 2000
BROADCAST_IDS = 1_000_000
LEAF = 16

_MULTIPLIERS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """``BANDS`` keys, each hashing ``ROWS`` minima of the set under random orders."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(short), 4096):
        np.minimum(low, np.multiply.outer(short[k:k + 4096], _MULTIPLIERS).min(axis=0), out=low)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).astype(np.uint64).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per shingle in a power of two of bits, four to eight times the set's size."""
    bits = 1 << max(6, int(4 * len(shingles) - 1).bit_length())
    flags = np.zeros(bits, dtype=np.uint8)
    flags[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little").view(np.uint64)


def _sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = {"n_shingles": [], "class_hash": [], "bands": [], "bitmap": []}
    for _, data, offsets in text_slices(batch.column("text")):
        for s in shingle_sets(data, offsets):
            rows["n_shingles"].append(len(s))
            sums = (mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            rows["class_hash"].append(np.array(sums, dtype=np.uint64).tobytes() if len(s) else None)
            rows["bands"].append(band_keys(s).view(np.int64) if len(s) else None)
            rows["bitmap"].append(bitmap(s).tobytes() if len(s) else None)
    yield replace_columns(batch, {
        "n_shingles": pa.array(rows["n_shingles"], pa.int64()), "class_hash": pa.array(rows["class_hash"], pa.binary()),
        "bands": pa.array(rows["bands"], pa.list_(pa.int64())), "bitmap": pa.array(rows["bitmap"], pa.binary())}).drop_columns(["text"])


def _sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_slices(batch.column("text")):
        part = batch.slice(row, len(offsets) - 1).drop_columns(["text"])
        yield replace_columns(part, {"shingles": pa.array([s.view(np.int64) for s in shingle_sets(data, offsets)], pa.list_(pa.int64()))})


class SignatureTree:
    """Documents in order of their set size. A node covers a run of them: the OR of their
    bitmaps, their range of sizes, and the most shingles that hide behind others of the
    same document in a bitmap."""

    def __init__(self, sizes: np.ndarray, maps: list[np.ndarray]):
        self.order = np.lexsort(([int(m[0]) for m in maps], sizes))
        self.sizes, self.maps = sizes[self.order], [maps[i] for i in self.order]
        self.nodes: dict[tuple[int, int, int], tuple[np.ndarray, int]] = {}

    def width(self, a: int, c: int) -> int:
        """Bitmap words that all documents from the first of two runs on have."""
        return min(len(self.maps[a]), len(self.maps[c]))

    def node(self, a: int, b: int, width: int) -> tuple[np.ndarray, int]:
        key = a, b, width
        if key not in self.nodes:
            if b - a == 1:
                bits = fold(self.maps[a], width)
                self.nodes[key] = bits, int(self.sizes[a]) - int(np.bitwise_count(bits).sum())
            else:
                left, right = self.node(a, (a + b) // 2, width), self.node((a + b) // 2, b, width)
                self.nodes[key] = left[0] | right[0], max(left[1], right[1])
        return self.nodes[key]

    def may_link(self, a: int, b: int, c: int, d: int) -> bool:
        """Whether some document of a..b could link with one of c..d."""
        if 100 * self.sizes[b - 1] < PERCENT * self.sizes[c] or 100 * self.sizes[d - 1] < PERCENT * self.sizes[a]:
            return False
        width = self.width(a, c)
        x, y = self.node(a, b, width), self.node(c, d, width)
        most = int(np.bitwise_count(x[0] & y[0]).sum()) + min(x[1], y[1])
        return most >= _overlap_needed(int(self.sizes[a]), int(self.sizes[c]))


def fold(bits: np.ndarray, width: int) -> np.ndarray:
    """The same tokens in a bitmap of ``width`` words: the low bits of a hash stay."""
    return bits if len(bits) == width else np.bitwise_or.reduce(bits.reshape(-1, width), axis=0)


def _overlap_needed(smaller: np.ndarray | int, larger: np.ndarray | int) -> np.ndarray | int:
    """The least intersection at which 100 * intersection >= PERCENT * union."""
    return -(-PERCENT * (smaller + larger) // (100 + PERCENT))


def tree_pairs(ids: np.ndarray, groups: np.ndarray, slices: np.ndarray, sizes: np.ndarray, maps: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of documents of different ``groups`` whose sketches allow a link. If there are
    two ``slices``, only pairs across them count; each slice is compared within itself elsewhere."""
    tree = SignatureTree(sizes, maps)
    ids, groups, slices = ids[tree.order], groups[tree.order], slices[tree.order]
    across = (slices != slices[0]).any()
    todo = [((0, len(ids)), (0, len(ids)))]
    while todo:
        (a, b), (c, d) = todo.pop()
        if b - a <= LEAF and d - c <= LEAF:
            yield from _leaf_pairs(tree, ids, groups, slices if across else None, a, b, c, d)
            continue
        if (a, b) != (c, d) and not tree.may_link(a, b, c, d):
            continue
        if any((of[a:b] == of[a]).all() and (of[c:d] == of[a]).all() for of in ((groups, slices) if across else (groups,))):
            continue
        m, n = (a + b) // 2, (c + d) // 2
        if (a, b) == (c, d):
            todo += [((a, m), (a, m)), ((m, b), (m, b)), ((a, m), (m, b))]
        elif b - a >= d - c:
            todo += [((a, m), (c, d)), ((m, b), (c, d))]
        else:
            todo += [((a, b), (c, n)), ((a, b), (n, d))]


def _leaf_pairs(tree, ids, groups, slices, a, b, c, d) -> Iterator[tuple[int, int]]:
    width = tree.width(a, c)
    left = np.stack([fold(m, width) for m in tree.maps[a:b]])
    right = np.stack([fold(m, width) for m in tree.maps[c:d]])
    small, large = tree.sizes[a:b, None], tree.sizes[None, c:d]
    # Every bit that only one side has is at least one token that the other side lacks.
    only_left = np.bitwise_count(left[:, None] & ~right[None]).sum(axis=2, dtype=np.int64)
    only_right = np.bitwise_count(right[None] & ~left[:, None]).sum(axis=2, dtype=np.int64)
    most = np.minimum(small - only_left, large - only_right)
    found = (most >= _overlap_needed(small, large)) & (groups[a:b, None] != groups[None, c:d])
    if slices is not None:
        found &= slices[a:b, None] != slices[None, c:d]
    for i, j in zip(*np.nonzero(found)):
        if (a, b) != (c, d) or i < j:
            x, y = int(ids[a + i]), int(ids[c + j])
            yield min(x, y), max(x, y)


def _block_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The trees of consecutive blocks; rows come sorted, and a block may span frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        key, block = frame["key"].to_numpy(), frame["block"].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (block[1:] != block[:-1]))))
        rest = frame.iloc[edges[-1]:]
        yield _pairs_of_blocks(frame, edges)
    if rest is not None:
        yield _pairs_of_blocks(rest, np.array([0, len(rest)]))


def _pairs_of_blocks(frame: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
    """Candidate pairs of every block. A pair that shares several keys is left to the
    group of the first of them, where it meets as well."""
    ids, groups, slices, sizes, keys, bands = (frame[c].to_numpy() for c in ("rep", "component", "slice", "n_shingles", "key", "bands"))
    maps = [np.frombuffer(m, dtype=np.uint64) for m in frame["bitmap"]]
    pairs = []
    for a, b in zip(edges[:-1], edges[1:]):
        own = dict(zip(ids[a:b].tolist(), bands[a:b]))
        for x, y in tree_pairs(ids[a:b], groups[a:b], slices[a:b], sizes[a:b], maps[a:b]):
            if own[x][(own[x] == own[y]).argmax()] == keys[a]:
                pairs.append((x, y))
    return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def _linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that link, decided on their exact shingle sets."""
    pairs = pairs.checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if 2 * pairs.count() <= BROADCAST_IDS:  # few enough to spare all other texts the shuffle
        needed = F.broadcast(needed)
    texts = documents.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = map_arrow(texts, _sets, {"shingles": T.ArrayType(T.LongType())}, keep=["doc_id"]).persist(StorageLevel.DISK_ONLY)
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"))
    common = F.size(F.array_intersect("left", "right"))
    found = (both.select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("total"))
             .filter(100 * F.col("common") >= PERCENT * (F.col("total") - F.col("common"))).select("a", "b").checkpoint())
    sets.unpersist()
    return found


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id``,
    ``text``): the size of its shingle set and the smallest id reachable by links."""
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    sketches = map_arrow(documents, _sketch, {
        "n_shingles": T.LongType(), "class_hash": T.BinaryType(), "bands": T.ArrayType(T.LongType()), "bitmap": T.BinaryType()},
        keep=["doc_id"]).checkpoint()
    # Equal sets have equal sketches, so any document's sketch will do for its class.
    classes = (sketches.filter("class_hash is not null").groupBy("class_hash")
               .agg(F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bitmap"))).checkpoint())
    reps = classes.drop("class_hash")

    keys = reps.select("rep", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("rep").alias("leader"), F.max("rep").alias("last")).filter("leader < last")
    members = keys.join(shared.select("key", "leader"), "key").checkpoint()

    first = members.filter("rep > leader").groupBy("rep").agg(F.mode("leader", True).alias("a")).select("a", F.col("rep").alias("b"))
    links = _linked(first, documents)
    nodes = members.select(F.col("rep").alias("node")).distinct()
    found = connected_components(nodes, links).checkpoint()

    links = links.unionByName(_linked(_anchor_pairs(*_open_groups(members, found)), documents))
    found = connected_components(nodes, links).checkpoint()
    links = links.unionByName(_linked(_tree_pairs(*_open_groups(members, found), reps), documents))
    found = connected_components(nodes, links)

    component = classes.select("class_hash", "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "class_hash", F.coalesce("component", "rep").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "class_hash").join(component, "class_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _open_groups(members: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All members with their components, and the groups that hold several components: their
    size, their largest component ``main``, its size ``n_main`` and some member of it."""
    placed = members.select("key", "rep").join(found.withColumnRenamed("node", "rep"), "rep")
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.hash("rep", "key"), "rep")).alias("first"))
    groups = (parts.groupBy("key").agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"), F.max(F.struct("n", "component", "first.rep")).alias("most"))
              .filter("parts > 1").select("key", "n", F.col("most.component").alias("main"), F.col("most.n").alias("n_main"), F.col("most.rep").alias("anchor")))
    return placed, groups


def _anchor_pairs(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """In large groups, every text outside the largest component with one inside."""
    return (placed.join(groups.filter(F.col("n") >= LEAF), "key").filter("component != main")
            .select(F.least("rep", "anchor").alias("a"), F.greatest("rep", "anchor").alias("b")).distinct())


def _tree_pairs(placed: DataFrame, groups: DataFrame, reps: DataFrame) -> DataFrame:
    """Pairs that share a group, lie in different components and pass the trees."""
    rows = (_in_blocks(placed.join(groups, "key"), SLICE_ROWS)
            .join(reps, "rep"))
    return (rows.repartition("key", "block").sortWithinPartitions("key", "block")
            .mapInPandas(_block_pairs, "a long, b long"))


def _in_blocks(members: DataFrame, slice_rows: int) -> DataFrame:
    """``key, rep, component, slice, block``: where the ``members`` of groups are compared.

    A group of at most two slices is one block. The ``n_main`` texts of the largest component
    of a larger one, and the other texts, are dealt into slices. Every slice of others meets
    itself, each other slice of others and each slice of the largest component, once each.
    Slices are numbered with those of the others first, and a block by its two slices."""
    inside = F.col("component") == F.col("main")
    whole = F.col("n") <= 2 * slice_rows
    # Slices are filled at random, so they are planned half full.
    others = F.ceil(2 * (F.col("n") - F.col("n_main")) / slice_rows).cast("int")
    mains = F.ceil(2 * F.col("n_main") / slice_rows).cast("int")
    place = F.pmod(F.xxhash64("rep", "key"), F.when(inside, mains).otherwise(others)).cast("int")
    number = F.when(whole, 0).when(inside, others + place).otherwise(place)
    partners = F.when(whole, F.array(F.lit(0))).when(inside, F.sequence(F.lit(0), others - 1)).otherwise(F.sequence(F.lit(0), others + mains - 1))
    return (members.select("key", "rep", "component", number.alias("slice"), F.explode(partners).alias("partner"))
            .select("key", "rep", "component", "slice", 
                    (F.shiftleft(F.least("slice", "partner").cast("long"), 32) + F.greatest("slice", "partner")).alias("block")))
