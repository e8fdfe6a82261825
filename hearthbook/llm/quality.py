"""Text quality by a generalised additive model with pairwise interactions.

The score is a sum of table look-ups: one table of bins per feature and one per pair of
features that belong together. Cyclic boosting visits the features in turn and adds a
shallow tree, fitted on the errors that are left, to the table of that feature alone; then
the most telling pairs are found and boosted alike. Scoring adds the bins of all texts of a
batch at once.

Features describe the form of a text, not its words: lengths, shares of letters in
capitals, digits and signs, and how much it repeats itself. A null or empty text has zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.llm.labelled import FIT_ROWS, labelled_sample
from hearthbook.llm.shingles import text_slices, word_hashes, word_spans
from hearthbook.llm.workers import map_arrow, replace_columns

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAVES = 80, 0.2, 4
NAMES = ("log_words", "word_length", "capitals", "digits", "signs", "stops", "line_breaks", "wide", "repeats_last", "distinct_words")


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.float64)
    table[list(chars.encode())] = 1
    return table


_CLASSES = [_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789"), _table("#$%&*|!<>{}[]\\^~=+@_/"), _table(".,;:?"), _table("\n"),
            np.arange(256) >= 128]


def form_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``NAMES`` per text."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    starts, ends, first = word_spans(data, offsets)
    row = np.repeat(np.arange(n), np.diff(first))
    words = np.maximum(np.diff(first), 1)
    hashes = word_hashes(data, starts, ends)
    shares = []
    for table in _CLASSES:
        sums = np.concatenate(([0.0], np.cumsum(table[data], dtype=np.float64)))
        shares.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    again = np.zeros(len(row))
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((hashes, row))
    new = np.ones(len(row))
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    by_text = lambda values, rows: np.bincount(rows, values, minlength=n)
    return np.stack([np.log1p(np.diff(first)), by_text((ends - starts).astype(float), row) / words, *shares,
                     by_text(again, row) / words, by_text(new, row[order]) / words], axis=1)


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]  # of the bins of each feature
    tables: np.ndarray  # feature, bin
    base: float
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.base + self.tables[np.arange(b.shape[1]), b].sum(axis=1)
        for (f, g), table in zip(self.pairs, self.pair_tables):
            total += table[b[:, f] * PAIR_BINS // BINS, b[:, g] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int = LEAVES) -> np.ndarray:
    """The value of every bin under a tree of ``leaves`` leaves over ordered bins with
    error sums ``g`` and weights ``h``; each split is the one that gains most."""
    cuts, (sg, sh) = [0, len(g)], (np.concatenate(([0.0], np.cumsum(v))) for v in (g, h))
    worth = lambda a, b: (sg[b] - sg[a]) ** 2 / (sh[b] - sh[a] + 1.0)
    for _ in range(leaves - 1):
        gains = [(worth(a, m) + worth(m, b) - worth(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)]
        if not gains or max(gains)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(gains)[1]])
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (sg[b] - sg[a]) / (sh[b] - sh[a] + 1.0)
    return out


def fit_additive(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    edges = [np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS)) for f in range(x.shape[1])] if len(x) else [np.zeros(0)] * len(NAMES)
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    model = AdditiveModel(edges, np.zeros((len(edges), BINS)), float(np.log(share / (1 - share))))
    if len(x) == 0:
        return model
    b, total = model.bins(x), np.full(len(x), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(b.shape[1]):
            g, h = (np.bincount(b[:, f], v, minlength=BINS) for v in errors())
            step = RATE * _shallow_tree(g, h)
            model.tables[f] += step
            total += step[b[:, f]]
    coarse = b * PAIR_BINS // BINS

    def cells(f: int, g: int) -> np.ndarray:
        return coarse[:, f] * PAIR_BINS + coarse[:, g]

    def grid(f: int, g: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.bincount(cells(f, g), v, minlength=PAIR_BINS ** 2) for v in errors())

    gain = {(f, g): float((s ** 2 / (w + 1.0)).sum()) for f in range(b.shape[1]) for g in range(f) for s, w in [grid(f, g)]}
    model.pairs = sorted(gain, key=gain.get)[-PAIRS:]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS // 4):
        for (f, g), table in zip(model.pairs, model.pair_tables):
            s, w = (v.reshape(PAIR_BINS, PAIR_BINS) for v in grid(f, g))
            # A tree of two levels: one cut of the first feature, then one of the second on each side.
            cut = np.flatnonzero(np.diff(_shallow_tree(s.sum(axis=1), w.sum(axis=1), 2)))
            step = np.zeros((PAIR_BINS, PAIR_BINS))
            for rows in np.split(np.arange(PAIR_BINS), cut + 1):
                step[rows] = RATE * _shallow_tree(s[rows].sum(axis=0), w[rows].sum(axis=0), 2)
            table += step
            total += step.ravel()[cells(f, g)]
    return model


def _features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_slices(batch.column("text")):
        x = form_features(data, offsets)
        yield replace_columns(batch.slice(row, len(x)).drop_columns(["text"]), {"features": pa.array(list(x), pa.list_(pa.float64()))})


def is_held_out() -> Column:
    """A third of all ids, kept for measuring and never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> AdditiveModel:
    """Learn from at most ``rows`` documents with a ``quality`` label, none held out."""
    sample = labelled_sample(documents, labels.select("doc_id", "quality"), F.col("quality").isNotNull() & ~is_held_out(), rows)
    seen = map_arrow(sample, _features, {"features": T.ArrayType(T.DoubleType())}, keep=["quality"]).toPandas()
    x = np.array(seen["features"].tolist(), dtype=np.float64).reshape(-1, len(NAMES))
    return fit_additive(x, seen["quality"].to_numpy(dtype=np.float64))


def score(df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the chance that a text is of good quality."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in text_slices(batch.column("text")):
            s = model.score(form_features(data, offsets))
            yield replace_columns(batch.slice(row, len(s)), {"score": pa.array(s)})

    return map_arrow(df, run, {"score": T.DoubleType()})
