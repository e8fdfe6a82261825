"""Quality rules whose cutoffs keep a promised share of good documents.

Each rule compares one measure of a text with a cutoff. The cutoffs are learned for every
stratum (language) from documents labelled good: moving a cutoff inward rejects more of them,
and it may only go as far as the exact binomial bound allows. With k of m good documents beyond
a cutoff, the cutoff is safe if that few would be seen with a probability of at most ``error``
were the true share above the rule's part of ``MAX_FALSE``. Cutoffs of one rule are tested from
the mildest one inward up to the first failure, which needs no correction; over all strata and
rules ``error`` is divided by their number. So with a probability of at least ``CONFIDENCE`` the
rules together reject at most ``MAX_FALSE`` of the good documents of every stratum. A stratum
with too few labels to show this has no cutoffs and rejects nothing by them.

Defined results: a null or empty text has no words and fails the fixed rules; a null language
is a stratum of its own; repeated rows are judged alike, one row each; a document is good if all
of its labels that are not null say so; without labels only the fixed rules decide; an empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hearthbook.llm.shingles import mix, run_hashes, text_slices, word_spans
from hearthbook.llm.workers import map_arrow
from hearthbook.session import ensure_checkpoint_dir, ship_package

MIN_WORDS = 20
MAX_REPEATED = 30  # percent of words in repeated windows
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MAX_FALSE, CONFIDENCE = 0.03, 0.95
STEPS = 400

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
# Rules by name: the measure, of which large values are bad.
RULES = {
    "symbols": "n_symbols / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "word_chars / n_words",
    "short_words": "n_words / word_chars",
    "few_words": "1 / n_words",
}


def _row_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[edges[1:]] - sums[edges[:-1]]


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` equal an earlier one, and which equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every row of a slice of UTF-8 texts."""
    n_rows = len(offsets) - 1
    starts, ends, first = word_spans(data, offsets)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    words_of = np.repeat(np.arange(n_rows), np.diff(first))

    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.sort(np.concatenate((offsets[:-1], breaks + 1))), np.sort(np.concatenate((breaks, offsets[1:])))
    lines_of = np.repeat(np.arange(n_rows), _row_sums(data == 10, offsets) + 1)
    with_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends, lines_of = line_starts[with_word], line_ends[with_word], lines_of[with_word]
    repeated, _ = _seen_before(mix(run_hashes(data, line_starts, line_ends) + mix(lines_of.astype(np.uint64))))

    words = run_hashes(data, starts, ends)
    full = np.zeros(max(len(words) - WINDOW + 1, 0), dtype=np.uint64)
    for j, factor in enumerate(mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)):
        full += words[j:j + len(full)] * factor
    whole = np.flatnonzero(words_of[:len(full)] == words_of[WINDOW - 1:])
    _, shared = _seen_before(mix(full[whole] + mix(words_of[whole].astype(np.uint64))))
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, whole[shared], 1)
    np.add.at(steps, whole[shared] + WINDOW, -1)

    return {"n_words": np.diff(first), "word_chars": _row_sums(chars[ends] - chars[starts], first),
            "n_symbols": _row_sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
            "n_dup_lines": np.bincount(lines_of[repeated], minlength=n_rows),
            "n_repeat_words": _row_sums(np.cumsum(steps[:-1]) > 0, first), "n_lines": np.bincount(lines_of, minlength=n_rows)}


def _count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_slices(batch.column("text")):
        part = batch.slice(row, len(offsets) - 1).select(["doc_id", "lang"])
        counts = text_counts(data, offsets)
        yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["doc_id", "lang", *COUNTS])


def few_seen_chance(k: int, m: int, share: float) -> float:
    """The chance of at most ``k`` hits in ``m`` trials of probability ``share``, for ``k``
    below their mean: terms are added downward from ``k`` until they no longer count."""
    if k >= m * share:
        return 1.0
    term = math.exp(math.lgamma(m + 1) - math.lgamma(k + 1) - math.lgamma(m - k + 1) + k * math.log(share) + (m - k) * math.log1p(-share))
    total = term
    while k > 0 and term > total * 1e-17:
        term *= k * (1 - share) / ((m - k + 1) * share)
        k -= 1
        total += term
    return total


def _level(measure: Column) -> Column:
    """A measure on a logarithmic scale of ``STEPS`` steps for each factor of e^10, so that
    cutoffs are whole numbers; 0 stands for measures below e^-10."""
    return F.when(measure > math.exp(-10), F.ceil((F.ln(measure) + 10) * (STEPS / 10))).otherwise(0).cast("int")


def _fails_fixed_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, max_false: float = MAX_FALSE, confidence: float = CONFIDENCE) -> DataFrame:
    """``stratum, rule, cutoff``: the lowest level above which a rule may reject. Uses every
    document of ``measured`` that is labelled good and passes the fixed rules; they are
    counted by level before anything else, so the rest works on a small table."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    levels = F.explode(F.create_map(*(c for rule in RULES for c in (F.lit(rule), F.col(rule))))).alias("rule", "level")
    counted = (measured.filter("not base_failed").join(good, "doc_id", "left_semi").select("stratum", levels)
               .groupBy("stratum", "rule", "level").agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy("stratum", "rule")
    beyond = F.coalesce(F.sum("n").over(whole.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tested = counted.select("stratum", "rule", "level", beyond.alias("k"), F.sum("n").over(whole).alias("m")).checkpoint()
    tests = tested.select("stratum", "rule").distinct().count()
    ship_package(measured.sparkSession)

    @F.pandas_udf(T.DoubleType())
    def chance(k: pd.Series, m: pd.Series) -> pd.Series:
        return pd.Series([few_seen_chance(int(a), int(b), max_false / len(RULES)) for a, b in zip(k, m)], dtype=float)

    safe = chance("k", "m") <= (1 - confidence) / max(tests, 1)
    return tested.filter(safe).groupBy("stratum", "rule").agg(F.min("level").alias("cutoff"))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of ``documents`` (``doc_id, text, lang``) with its ``COUNTS``, whether it fails
    the fixed rules (``base_failed``), the learned rules that reject it (``rejected_by``) and
    whether it is ``kept``. ``labels`` holds ``doc_id, quality`` with 1 for good documents."""
    ensure_checkpoint_dir(documents.sparkSession)
    counted = map_arrow(documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang")), _count_batch,
                        {c: T.LongType() for c in COUNTS}, keep=["doc_id", "lang"])
    some = F.col("n_words") > 0
    measured = (counted.withColumn("stratum", F.coalesce("lang", F.lit(""))).withColumn("base_failed", _fails_fixed_rules())
                .withColumns({rule: _level(F.when(some, F.expr(measure))) for rule, measure in RULES.items()}).checkpoint())
    cutoffs = (learn_cutoffs(measured, labels).groupBy("stratum")
               .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    # Only strata with hundreds of labelled documents have cutoffs, so they are few.
    judged = measured.join(F.broadcast(cutoffs), "stratum", "left")
    rejecting = F.array_compact(F.array(*(F.when(F.col(rule) > F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule in RULES)))
    return (judged.withColumn("rejected_by", rejecting)
            .select("doc_id", *COUNTS, "base_failed", "rejected_by", (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept")))
