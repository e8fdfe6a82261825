"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered: 0 clean, 1 toxic, 2 severe; among the texts labelled toxic, those are
severe that hold more signs than half of them do. One weight per text feature is shared by all thresholds: P(grade > k) = sigmoid(w.x - threshold[k]), and the
expected severity is the sum of these chances. Features are the hashes of a text's distinct
words and of the words' first bytes, so inflected and compound forms count as well. Only those
that toxic texts hold far more often than clean ones stay in the model.

Defined results: a null or empty text has no features, hence the severity of a text
without any sign; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.llm.labelled import FIT_ROWS, labelled_sample
from hearthbook.llm.shingles import mix, text_slices, word_hashes, word_spans
from hearthbook.llm.workers import map_arrow, replace_columns
from hearthbook.session import ensure_checkpoint_dir

PREFIX_BYTES = 4
MAX_FEATURES = 2000
LEAST_SHARE = 0.005  # of the toxic texts that hold a feature
LEAST_RATIO = 20.0  # of a feature's share among toxic and clean texts
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning of the texts."""
    starts, ends, first = word_spans(data, offsets, _LETTERS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    begins = mix(word_hashes(data, starts, np.minimum(ends, starts + PREFIX_BYTES)))
    return np.concatenate([row, row]), np.concatenate([word_hashes(data, starts, ends), begins])


@dataclass
class OrdinalModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
        """P(grade > k) for each of ``n`` texts and each threshold k."""
        total = np.zeros(n)
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            hit = self.features[at] == hashes
            pairs = np.unique(rows[hit] * len(self.features) + at[hit])
            total = np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], minlength=n)
        return _sigmoid(total[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
                ridge: float = 2e-5, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and increasing thresholds that maximise the likelihood of ``grades``;
    ``rows`` and ``columns`` name the features that are present."""
    if not len(grades):
        return np.zeros(n_features), np.array([2.0])
    levels = max(int(grades.max()), 1)
    w, low, gaps = np.zeros(n_features), 2.0, np.full(levels - 1, 0.5)
    moments = [np.zeros(n_features + 1 + len(gaps)) for _ in range(2)]
    for t in range(1, steps + 1):
        thresholds = low + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        p = _sigmoid(np.bincount(rows, w[columns], minlength=len(grades))[:, None] - thresholds)
        # Chance of each grade is the difference of neighbouring cumulative chances.
        wide = np.concatenate([np.ones((len(p), 1)), p, np.zeros((len(p), 1))], axis=1)
        slope = wide * (1 - wide)
        g = np.arange(len(p)), grades
        chance = np.maximum(wide[g] - wide[g[0], grades + 1], 1e-9)
        by_text = (slope[g] - slope[g[0], grades + 1]) / chance
        by_threshold = np.zeros_like(p)
        for k in range(p.shape[1]):
            by_threshold[:, k] = np.where(grades == k, slope[:, k + 1], np.where(grades == k + 1, -slope[:, k + 1], 0)) / chance
        d_threshold = by_threshold.mean(axis=0)
        step = np.concatenate([np.bincount(columns, by_text[rows], minlength=n_features) / len(p) - ridge * w,
                               [d_threshold.sum()], np.cumsum(d_threshold[::-1])[::-1][1:] * np.exp(gaps)])
        moments[0] = 0.9 * moments[0] + 0.1 * step
        moments[1] = 0.999 * moments[1] + 0.001 * step ** 2
        move = 0.1 * (moments[0] / (1 - 0.9 ** t)) / (np.sqrt(moments[1] / (1 - 0.999 ** t)) + 1e-8)
        w, low, gaps = w + move[:n_features], low + move[n_features], gaps + move[n_features + 1:]
    return w, low + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))


def _present(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_slices(batch.column("text")):
        rows, hashes = text_features(data, offsets)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])))[:len(rows)]
        ends = np.searchsorted(rows[new], np.arange(len(offsets))).astype(np.int32)
        part = batch.slice(row, len(offsets) - 1).drop_columns(["text"])
        yield replace_columns(part, {"features": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[new].view(np.int64)))})


def fit(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel:
    """Learn the model from at most ``rows`` documents with a grade in ``labels``."""
    ensure_checkpoint_dir(documents.sparkSession)
    sample = labelled_sample(documents, labels.select("doc_id", "toxic"), F.col("toxic").isNotNull(), rows)
    seen = map_arrow(sample, _present, {"features": T.ArrayType(T.LongType())}, keep=["doc_id", "toxic"]).checkpoint()
    labelled = seen.select("doc_id", "toxic").distinct().toPandas()
    grades = (labelled["toxic"].to_numpy(dtype=np.int64) > 0).astype(np.int64)
    toxic, clean = int(grades.sum()), int((grades == 0).sum())
    with_feature = seen.select("toxic", F.explode("features").alias("feature"))
    ratio = (F.col("t") / max(toxic, 1)) / ((F.col("c") + 0.5) / max(clean, 1))
    kept = (with_feature.groupBy("feature").agg(F.sum((F.col("toxic") > 0).cast("int")).alias("t"), F.sum((F.col("toxic") == 0).cast("int")).alias("c"))
            .filter((F.col("t") >= max(3.0, LEAST_SHARE * toxic)) & (ratio >= LEAST_RATIO))
            .orderBy(F.desc("t"), "feature").limit(MAX_FEATURES).select("feature"))
    features = np.sort(np.array([r.feature for r in kept.collect()], dtype=np.int64).view(np.uint64))
    if not len(features):
        return OrdinalModel(features, *fit_ordinal(np.zeros(0, int), np.zeros(0, int), grades, 0))
    chosen = F.array(*[F.lit(int(x)) for x in features.view(np.int64)])
    held = seen.select("doc_id", F.explode(F.array_intersect("features", chosen)).alias("feature")).toPandas()
    place = {d: i for i, d in enumerate(labelled["doc_id"])}
    texts, columns = held["doc_id"].map(place).to_numpy(dtype=np.int64), np.searchsorted(features, held["feature"].to_numpy(dtype=np.int64).view(np.uint64))
    signs = np.bincount(texts, minlength=len(grades))
    grades[(grades > 0) & (signs > np.median(signs[grades > 0]))] = 2
    weights, thresholds = fit_ordinal(texts, columns, grades, len(features))
    return OrdinalModel(features, weights, thresholds)


def score(df: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``severity``, the expected grade, and ``toxic``, whether a grade above 0 is
    likelier than not."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in text_slices(batch.column("text")):
            p = model.chances(*text_features(data, offsets), len(offsets) - 1)
            yield replace_columns(batch.slice(row, len(p)), {"severity": pa.array(p.sum(axis=1)), "toxic": pa.array(p[:, 0] >= 0.5)})

    return map_arrow(df, run, {"severity": T.DoubleType(), "toxic": T.BooleanType()})
