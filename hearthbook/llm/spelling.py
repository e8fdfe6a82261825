"""Spelling variants: words that one inserted, deleted or replaced letter turns into others.

A word is a point whose coordinates count its letters. One replaced letter moves it by one up
and one down, one inserted letter by one up, so words that are near lie at an L1 distance of
at most two. For each word length a k-d tree halves the points again and again by one letter's
count, and a word only visits the boxes that it can reach with the steps it has:

1. The upper splits of large trees are chosen from a bounded sample and deal the words into
   cells of about ``CELL_WORDS``; where they lie changes the balance, never the result. Every
   word is sent to its own cell and to the other cells that it can reach.
2. Inside a cell the tree goes on down to leaves of at most ``LEAF`` words.
3. A word is compared letter by letter with the words of the leaves that it reaches.

Words of one length search their own tree, and that of the next length.

Defined results: a null text has no words; repeated rows count again; a text without words, or
an empty table, gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.llm.workers import map_arrow
from hearthbook.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 7, 2
TIMES_LARGER = 10
CELL_WORDS = 4096
SAMPLE_WORDS = 100_000
LEAF = 32
HOME, REPLACED, INSERTED = 0, 1, 2

_COMPARED_BYTES = 1 << 23


class Split(NamedTuple):
    """Words with at most ``most`` of ``letter`` are in ``few``, the others in ``many``; a
    branch is another split or the number of a cell or leaf."""
    letter: int
    most: int
    few: Split | int
    many: Split | int


def letter_matrix(words: np.ndarray) -> np.ndarray:
    """One row of letters (Latin-1 bytes) for each of ``words``, which have one length."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word holds each of the 256 letters."""
    rows = np.arange(len(letters))[:, None] * 256
    return np.bincount((rows + letters).ravel(), minlength=256 * len(letters)).reshape(-1, 256)


def build_tree(counts: np.ndarray, leaf: int) -> tuple[Split | int, list[np.ndarray]]:
    """A tree over ``counts`` and the rows of each of its leaves, which hold at most ``leaf``
    words unless their counts are all equal."""
    leaves: list[np.ndarray] = []

    def grow(rows: np.ndarray) -> Split | int:
        if len(rows) > leaf:
            points = counts[rows]
            letter = int(points.var(axis=0).argmax())
            values = np.sort(points[:, letter])
            if values[0] < values[-1]:
                middle = values[len(values) // 2]
                most = int(middle if middle < values[-1] else values[np.searchsorted(values, middle) - 1])
                few = points[:, letter] <= most
                return Split(letter, most, grow(rows[few]), grow(rows[~few]))
        leaves.append(rows)
        return len(leaves) - 1

    return grow(np.arange(len(counts))), leaves


def reachable(tree: Split | int, letters: np.ndarray, up: bool, down: bool) -> Iterator[tuple[int, np.ndarray]]:
    """``leaf, rows``: the words that reach each leaf when they may gain a letter (``up``)
    and lose one (``down``). A step that was needed to enter a box stays taken inside it."""
    none = np.full(len(letters), -1)
    todo = [(tree, np.arange(len(letters)), none if up else none - 1, none if down else none - 1)]
    while todo:
        node, rows, gained, lost = todo.pop()
        if not len(rows):
            continue
        if not isinstance(node, Split):
            yield node, rows
            continue
        held = (letters[rows] == node.letter).sum(axis=1) + (gained == node.letter) - (lost == node.letter)
        few = held <= node.most
        enter_many = (held == node.most) & (gained == -1)
        enter_few = (held == node.most + 1) & (lost == -1)
        to_few, to_many = few | enter_few, ~few | enter_many
        todo.append((node.few, rows[to_few], gained[to_few], np.where(enter_few, node.letter, lost)[to_few]))
        todo.append((node.many, rows[to_many], np.where(enter_many, node.letter, gained)[to_many], lost[to_many]))


def near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two letter matrices that are one replaced letter apart, or one letter
    inserted into the left word if the right ones are longer by one."""
    size = left.shape[1]
    same = left[:, None] == right[None, :, :size]
    if right.shape[1] == size:
        return np.nonzero(same.sum(axis=2) == size - 1)
    shifted = (left[:, None] == right[None, :, 1:])[:, :, ::-1]
    from_start = np.where(same.all(axis=2), size, same.argmin(axis=2))
    from_end = np.where(shifted.all(axis=2), size, shifted.argmin(axis=2))
    return np.nonzero(from_start + from_end >= size)


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each run of at least ``MIN_LENGTH`` letters occurs, A-Z
    lower-cased. Every batch of texts is counted before its words are shuffled."""
    runs = re.compile(f"[{LETTERS}]{{{MIN_LENGTH},}}")

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for text in batch.column("text"):
            found.update(runs.findall(text.as_py() or ""))
        # Lower-casing bytes leaves letters outside ASCII as they are.
        words = [w.encode().lower().decode() for w in found]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = map_arrow(documents.select("text"), count, {"word": T.StringType(), "n": T.LongType()}, keep=[])
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _cell_trees(words: DataFrame) -> dict[int, Split | int]:
    """The upper splits for each word length that needs more than one cell."""
    sizes = dict(words.groupBy(F.length("word")).count().filter(F.col("count") > CELL_WORDS).collect())
    if not sizes:
        return {}
    sample = (words.filter(F.length("word").isin(*sizes)).select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).toPandas()["word"])
    trees = {}
    for size, part in sample.groupby(sample.str.len()):
        cells = -(-sizes[size] // CELL_WORDS)
        trees[size] = build_tree(letter_counts(letter_matrix(part.to_numpy())), max(LEAF, -(-len(part) // cells)))[0]
    return trees


def _visits(words: DataFrame, trees: dict[int, Split | int]) -> DataFrame:
    """``size, cell, kind, word, n``: every word in its own cell and in those it can reach.
    Of two cells of one length, only the words of the lower one visit the other."""
    def deal(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        frame = batch.to_pandas()
        for size, part in frame.groupby(frame["word"].str.len()):
            own, longer = trees.get(size, 0), trees.get(size + 1, 0)
            if own == 0 and longer == 0:
                yield _visit_rows(part, size, 0, HOME)
                yield _visit_rows(part, size + 1, 0, INSERTED)
                continue
            letters = letter_matrix(part["word"].to_numpy())
            home = np.zeros(len(part), dtype=np.int64)
            for cell, rows in reachable(own, letters, up=False, down=False):
                home[rows] = cell
                yield _visit_rows(part.iloc[rows], size, cell, HOME)
            for cell, rows in reachable(own, letters, up=True, down=True):
                yield _visit_rows(part.iloc[rows[home[rows] < cell]], size, cell, REPLACED)
            for cell, rows in reachable(longer, letters, up=True, down=False):
                yield _visit_rows(part.iloc[rows], size + 1, cell, INSERTED)

    return map_arrow(words, deal, {"size": T.IntegerType(), "cell": T.IntegerType(), "kind": T.IntegerType()})


def _visit_rows(part: pd.DataFrame, size: int, cell: int, kind: int) -> pa.RecordBatch:
    columns = {name: pa.array(np.full(len(part), value, dtype=np.int32)) for name, value in (("size", size), ("cell", cell), ("kind", kind))}
    return pa.RecordBatch.from_pydict({"word": pa.array(part["word"], pa.string()), "n": pa.array(part["n"], pa.int64()), **columns})


def _cell_links(cell: pd.DataFrame) -> pd.DataFrame:
    """Near words of one cell's own words among them and among its visitors, each pair once."""
    home = cell[cell["kind"] == HOME]
    found = []
    if len(home):
        letters = letter_matrix(home["word"].to_numpy())
        tree, leaves = build_tree(letter_counts(letters), LEAF)
        step = max(1, _COMPARED_BYTES // (LEAF * letters.shape[1]))
        for kind, part in cell.groupby("kind"):
            visiting = letter_matrix(part["word"].to_numpy())
            pairs = [(np.zeros(0, dtype=int),) * 2]
            for leaf, rows in reachable(tree, visiting, up=True, down=kind != INSERTED):
                own = leaves[leaf]
                for k in range(0, len(rows), step):
                    i, j = near_pairs(visiting[rows[k:k + step]], letters[own])
                    pairs.append((rows[k:k + step][i], own[j]))
            i, j = (np.concatenate(side) for side in zip(*pairs))
            if kind == HOME:
                i, j = i[i < j], j[i < j]
            found.append(pd.concat([part[["word", "n"]].iloc[i].reset_index(drop=True),
                                    home[["word", "n"]].iloc[j].reset_index(drop=True).set_axis(["other", "other_n"], axis=1)], axis=1))
    return pd.concat(found) if found else pd.DataFrame(columns=["word", "n", "other", "other_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all pairs of ``words`` (distinct ``word``, ``n``) that
    are one edit apart, once in each direction."""
    visits = _visits(words, _cell_trees(words))
    pairs = visits.groupBy("size", "cell").applyInPandas(_cell_links, "word string, n long, other string, other_n long")
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a ``form``. Each round doubles how far a word looks, and
    no chain is longer than the digits of the largest count, as every step is ten times up."""
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(documents: DataFrame) -> DataFrame:
    """One row per word of ``documents`` (``text``) that occurs at least ``MIN_COUNT`` times.

    ``n`` counts it, ``n_near`` the words that are one edit away. Its ``form`` is the most
    frequent of those (of equal ones the first in code-point order), if that is at least
    ``TIMES_LARGER`` times as frequent, and ``form_n`` that word's count; ``root`` is where
    the forms lead in the end, the word itself if it has none.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = count_words(documents).filter(F.col("n") >= MIN_COUNT).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"), F.min("n").alias("own"))
    follows = -F.col("best.less") >= TIMES_LARGER * F.col("own")
    near = near.select("word", "n_near", F.when(follows, F.col("best.other")).alias("form"),
                       F.when(follows, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(near.filter("form is not null"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
