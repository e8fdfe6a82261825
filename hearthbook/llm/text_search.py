"""Exact top-k search by BM25 over an inverted index, with block-max pruning.

The texts are split into words once and kept as index blocks: for every term of some hundred
texts, which of them hold it and how often. Texts of a block are alike, so many queries have
little in common with all of them. Every task reads a share of the blocks. The greatest weights
in a block bound the score of each query there, and the block is scored only for the queries
whose bound reaches the k-th best score known so far. Terms that many of its texts hold are
scored as a matrix product in single precision, all others from their postings. Texts that may
be among the best are scored again in double precision. A small part of the blocks is searched
first, so every task begins with a k-th best score. Term weights use the document counts and
mean length of the whole table, so the tasks' best lists merge into the exact answer.

Queries reach the tasks in groups of bounded size, one scan of the index for each. The work
still grows with the number of queries times the number of texts.

Words are runs of bytes other than ASCII blanks, A-Z lower-cased. Defined results: texts and
queries without words match nothing; ties go to the smaller id; a repeated row of one id
counts as a text of its own in the statistics and yields one result; a text or query without
an id counts in the statistics as well, but is neither found nor answered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hearthbook.llm.bpe import gather_runs
from hearthbook.llm.shingles import text_slices, word_hashes, word_spans
from hearthbook.llm.workers import BATCH_BYTES, map_arrow
from hearthbook.session import ensure_checkpoint_dir, new_run_dir

K1, B = 1.2, 0.75
BLOCK, FEW = 512, 16  # texts of one index block, and those whose postings are added up at once
BUFFER, TEXT = 5_000_000, 256  # postings that are dealt into blocks at once; a text counts as so many more
GROUP_TERMS, GROUP_QUERIES = 2_000_000, 8192
COMMON, MOST_COMMON = 1 / 24, 1024  # terms in a larger share of a block's texts, up to so many, go into the matrix product
EARLY = 1 / 64  # the share of index blocks that is searched first
SLACK = 2e-4  # more than single precision can lose, relative to a score
PAIRS = 256  # pairs of a query and a text that are scored again at once

INDEX = "docs array<long>, lengths binary, terms binary, spread binary, rows binary, counts binary, texts long, words long"


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted ``keys``."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every distinct word of each text, by term, and the texts' lengths."""
    starts, ends, first = word_spans(data, offsets)
    terms, rows = word_hashes(data, starts, ends), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.argsort(terms, kind="stable")
    terms, rows = terms[order], rows[order]
    new = run_starts(terms, rows)
    return rows[new], terms[new], np.diff(np.append(new, len(terms))), np.diff(first)


class QueryGroup:
    """Queries by term, and the best texts found for each of them so far.

    ``queries``, ``terms`` and ``weights`` are sorted by term; ``floor`` is a score for every
    query that its ``k`` best texts reach."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.k, self.floor = ids, k, floor
        self.queries, self.weights = queries, weights
        self.first = run_starts(terms)
        self.terms, self.count = terms[self.first], np.diff(np.append(self.first, len(terms)))
        self.best = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, docs: np.ndarray, terms: np.ndarray, spread: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> None:
        """Search one index block: ``docs`` are its ids, and each of its ``terms`` has ``spread`` of the postings."""
        if not len(self.terms):
            return
        slot = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        asked = self.terms[slot] == terms
        wide = np.flatnonzero(asked & (spread > COMMON * len(docs)))
        wide = wide[np.argsort(-spread[wide], kind="stable")[:MOST_COMMON]]
        column = np.full(len(terms), -1)
        column[wide] = np.arange(len(wide))
        place = np.repeat(column, spread)
        index = np.zeros((len(docs), len(wide)))
        index[rows[place >= 0], place[place >= 0]] = weights[place >= 0]
        rest = np.flatnonzero(np.repeat(asked & (column < 0), spread))
        rest = rest[np.argsort(rows[rest].astype(np.uint16), kind="stable")]
        self._compare(docs, index, slot[wide], self._rare(rows[rest].astype(np.int64), np.repeat(slot, spread)[rest], weights[rest], len(docs)))

    def _compare(self, docs: np.ndarray, index: np.ndarray, slots: np.ndarray, rare: np.ndarray) -> None:
        known = np.maximum(self.best[:, -1], self.floor)
        # No text of the block scores more than this for a query.
        count = self.count[slots]
        column = np.repeat(np.arange(len(slots)), count)
        query, weight = (gather_runs(values, self.first[slots], count) for values in (self.queries, self.weights))
        bound = np.bincount(query, weight * index.max(axis=0)[column], minlength=len(self.ids)) + rare.max(axis=0)
        open_ = np.flatnonzero((bound > 0) & (bound * (1 + SLACK) >= known))
        if not len(open_):
            return
        place = np.full(len(self.ids), -1)
        place[open_] = np.arange(len(open_))
        place = place[query]
        by_query = np.zeros((len(open_), len(slots)))
        by_query[place[place >= 0], column[place >= 0]] = weight[place >= 0]
        known, rare = known[open_], rare[:, open_]
        rough = index.astype(np.float32) @ by_query.astype(np.float32).T
        rough += rare
        least = np.maximum(known * (1 - SLACK) - 1e-9, 1e-30).astype(np.float32)
        hit = rough >= least
        # The block's own k-th best score helps where little is known yet.
        many, once = np.flatnonzero(hit.sum(axis=0) > 2 * self.k), np.unique(docs, return_index=True)[1]
        if len(many) and len(once) >= self.k:
            some = rough[:, many]
            hit[:, many] &= some >= np.partition(some[once], -self.k, axis=0)[-self.k] * (1 - SLACK) - 1e-9
        row, query = np.nonzero(hit)
        score = rare[row, query]
        for i in range(0, len(row), PAIRS):
            score[i:i + PAIRS] += np.einsum("ij,ij->i", index[row[i:i + PAIRS]], by_query[query[i:i + PAIRS]])
        self._keep(open_[query], docs[row], score)

    def _rare(self, rows: np.ndarray, slots: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """What postings, sorted by text, add to the score of every one of ``n`` texts for every query."""
        scores = np.empty((n, len(self.ids)))
        cuts = np.searchsorted(rows, np.arange(0, n + FEW, FEW))
        for begin, a, b in zip(range(0, n, FEW), cuts[:-1], cuts[1:]):
            count, some = self.count[slots[a:b]], scores[begin:begin + FEW]
            at = np.repeat(self.first[slots[a:b]] - np.cumsum(count) + count, count)
            at += np.arange(len(at))
            cell = np.repeat((rows[a:b] - begin) * len(self.ids), count)
            cell += self.queries[at]
            some[:] = np.bincount(cell, self.weights[at] * np.repeat(weights[a:b], count), minlength=some.size).reshape(some.shape)
        return scores

    def _keep(self, query: np.ndarray, docs: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, self.k), query])
        docs = np.concatenate([self.found[touched].ravel(), docs])
        score = np.concatenate([self.best[touched].ravel(), score])
        # Of several rows with one id, only the best keeps a place.
        order = np.lexsort((-score, docs, query))
        order = order[run_starts(query[order], docs[order])]
        order = order[np.lexsort((docs[order], -np.round(score[order], 9), query[order]))]
        first = run_starts(query[order])
        rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.best[touched], self.found[touched] = -np.inf, np.iinfo(np.int64).max
        self.best[query[order], rank], self.found[query[order], rank] = score[order], docs[order]


def alike(rows: np.ndarray, terms: np.ndarray, frequent: np.ndarray, n: int, groups: int = 16) -> np.ndarray:
    """A group for each of ``n`` texts, by the ``frequent`` terms that they use. Texts of one
    language or subject mostly come together; results do not depend on it."""
    slot = np.minimum(np.searchsorted(frequent, terms), len(frequent) - 1)
    hit = frequent[slot] == terms
    used = np.zeros((n, len(frequent)), dtype=np.float32)
    used[rows[hit], slot[hit]] = 1
    used /= np.sqrt(np.maximum(used.sum(axis=1, keepdims=True), 1))
    centres = used[np.linspace(0, n - 1, min(groups, n)).astype(int)]
    for _ in range(5):
        group = np.argmax(used @ centres.T, axis=1)
        member = (group == np.arange(len(centres))[:, None]).astype(np.float32)
        centres = member @ used
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return group


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept, size = [], 0
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text"), BATCH_BYTES):
            rows, terms, counts, lengths = term_counts(data, offsets)
            kept.append((batch.column("doc_id").slice(row, len(lengths)).cast(pa.int64()), rows.astype(np.int32), terms, counts.astype(np.int32), lengths))
            size += len(terms) + TEXT * len(lengths)
            if size > BUFFER:
                yield from _blocks(kept)
                kept, size = [], 0
    if kept:
        yield from _blocks(kept)


def _blocks(kept: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Index blocks of texts that are alike."""
    frequent = [terms[first[np.argsort(-np.diff(np.append(first, len(terms))))[:64]]] for terms, first in ((k[2], run_starts(k[2])) for k in kept)]
    before = np.cumsum([0, *(len(k[4]) for k in kept)])
    docs = pa.concat_arrays([k[0] for k in kept])
    rows = np.concatenate([k[1] + np.int32(n) for k, n in zip(kept, before)])
    terms, counts, lengths = (np.concatenate([k[i] for k in kept]) for i in (2, 3, 4))
    group = alike(rows, terms, np.unique(np.concatenate(frequent)), len(lengths)) if len(terms) else np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(group, kind="stable")
    ends = np.append(run_starts(group[order]), len(order))
    cuts = [c for a, b in zip(ends[:-1], ends[1:]) for c in range(a, b, BLOCK)] + [len(order)]
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    rows = place[rows]
    block = np.searchsorted(cuts, rows, side="right") - 1
    postings = np.argsort(block.astype(np.uint16) if len(cuts) < 1 << 16 else block, kind="stable")
    ends = np.searchsorted(block[postings], np.arange(len(cuts)))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        some = postings[ends[i]:ends[i + 1]]
        some = some[np.argsort(terms[some], kind="stable")]
        first = run_starts(terms[some])
        packed = [lengths[order[a:b]].astype(np.int32), terms[some][first], np.diff(np.append(first, len(some))).astype(np.int32), (rows[some] - a).astype(np.int32), counts[some]]
        ids = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), docs.take(pa.array(order[a:b])))
        yield pa.RecordBatch.from_arrays([ids, *(pa.array([p.tobytes()], pa.binary()) for p in packed), pa.array([int(b - a)]), pa.array([int(lengths[order[a:b]].sum())])],
                                         ["docs", "lengths", "terms", "spread", "rows", "counts", "texts", "words"])


def _block_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms = np.concatenate([np.frombuffer(b.as_buffer(), np.int64) for b in batch.column("terms")])
    texts = np.concatenate([np.frombuffer(b.as_buffer(), np.int32) for b in batch.column("spread")])
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(texts.astype(np.int64))], ["term", "texts"])


def _query_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_slices(batch.column("text")):
        rows, terms, counts, _ = term_counts(data, offsets)
        ids = batch.column("query_id").slice(row, len(offsets) - 1).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows], pa.int64()), pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))], ["query_id", "term", "count"])


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best of ``documents`` (``doc_id, text``)
    for every row of ``queries`` (``query_id, text``)."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    long = T.LongType()
    asked = map_arrow(queries.select("query_id", "text").filter("query_id is not null").dropDuplicates(["query_id"]), _query_terms, {"query_id": long, "term": long, "count": long}, keep=[])
    folder = new_run_dir(spark, "text-index")
    blocks = documents.select("doc_id", "text").mapInArrow(_index_blocks, INDEX).withColumn("early", F.rand(1) < EARLY)
    blocks.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(folder)
    index = spark.read.schema(blocks.schema).parquet(folder)
    total = index.agg(F.sum("texts").alias("texts"), F.sum("words").alias("words")).first()
    n, mean = (total.texts, max(total.words / total.texts, 1e-9)) if total.texts else (0, 1.0)
    counts = map_arrow(index.select("terms", "spread"), _block_terms, {"term": long, "texts": long}, keep=[]).groupBy("term").agg(F.sum("texts").alias("texts"))
    idf = F.log(1 + (n - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    weighted = asked.join(counts, "term").select("query_id", "term", (F.col("count") * idf).alias("weight")).checkpoint()
    size = weighted.agg(F.count("*").alias("terms"), F.count_distinct("query_id").alias("queries")).first()
    groups = max(size.terms // GROUP_TERMS, size.queries // GROUP_QUERIES) + 1
    part = F.pmod(F.xxhash64("query_id"), F.lit(groups))
    results = []
    for group in range(groups):
        rows = weighted.filter(part == group).toPandas()
        ids, place = np.unique(rows["query_id"].to_numpy(dtype=np.int64), return_inverse=True)
        terms = rows["term"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(terms)
        shared = spark.sparkContext.broadcast((ids, place[order].astype(np.int32), terms[order], rows["weight"].to_numpy(dtype=np.float64)[order]))
        floor = np.full(len(ids), -np.inf)
        early = _best(_search(index.filter("early"), shared, spark.sparkContext.broadcast(floor), mean, k), k).filter(F.col("rank") == k).toPandas()
        floor = floor.copy()
        floor[np.searchsorted(ids, early["query_id"].to_numpy(dtype=np.int64))] = early["score"]
        results.append(_search(index, shared, spark.sparkContext.broadcast(floor), mean, k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return _best(found, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 9)), "doc_id")
    return (found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))


def _search(index: DataFrame, shared, floor, mean: float, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = None
        for batch in batches:
            group = group or QueryGroup(*shared.value, floor.value, k)
            for i in range(batch.num_rows):
                lengths, terms, spread, rows, counts = (np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in
                                                        (("lengths", np.int32), ("terms", np.uint64), ("spread", np.int32), ("rows", np.int32), ("counts", np.int32)))
                docs = batch.column("docs")[i].values
                weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[rows] / mean))
                # Texts without an id weigh nothing, so they are not found.
                weights *= docs.is_valid().to_numpy(zero_copy_only=False)[rows]
                group.add(docs.fill_null(0).to_numpy(), terms, spread, rows, weights)
        if group:
            query, place = np.nonzero(np.isfinite(group.best))
            yield pa.RecordBatch.from_arrays([pa.array(group.ids[query]), pa.array(group.found[query, place]), pa.array(group.best[query, place])], ["query_id", "doc_id", "score"])

    return index.select("docs", "lengths", "terms", "spread", "rows", "counts").mapInArrow(run, "query_id long, doc_id long, score double")
