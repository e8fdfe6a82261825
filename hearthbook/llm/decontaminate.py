"""Finding benchmark items inside documents, edited copies included.

Items and texts are sequences of lower-cased words. A window of a text holds an item when
their edit distance is at most ``MAX_EDITS`` of the item's words.

1. Items are cut into pieces. The edits of a copy are spread over them, so one piece has at
   most its even share, ``PIECE_EDITS`` or fewer however long the item is.
2. A piece with f edits keeps one of its f + 1 stretches whole, so a text without any such
   stretch cannot hold one, and windows start only near those it has.
3. The CGK embedding walks along a window with shared random bits: it copies the word it
   stands on and then stays or moves on, as the bit for that word and step says. A
   small edit distance thus becomes a small Hamming distance.
4. Repeated bit sampling: each of ``tables_for`` tables compares ``SAMPLED`` steps of a walk
   of its own. Their number follows from the recall that is asked for and from how often
   walks along a piece and along a copy with all its edits stand on the same word.
5. Items with a piece that meets a window in a table are decided by their exact edit distance.

Defined results: null and empty texts and items hold nothing and are held by nothing; items of
one to three words must occur whole; repeated rows are reported once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.llm.shingles import mix, text_slices, word_hashes, word_spans
from hearthbook.llm.workers import map_arrow
from hearthbook.session import ensure_checkpoint_dir

MAX_EDITS = 0.15
RECALL = 0.99
SAMPLED = 3
ITEM_BLOCK_BYTES = 4 << 20
PIECE_EDITS = 4
_TRIALS = 128
_MATCHES = 1 << 20
_SHIFT = 1 << 31


def _walks(windows: np.ndarray, salts: np.ndarray) -> Iterator[np.ndarray]:
    """The words on which the walks along each window stand, step by step."""
    n, length = windows.shape
    words = np.concatenate([windows, np.zeros((n, 1), dtype=np.uint64)], axis=1)
    at = np.zeros((n, salts.shape[1]), dtype=np.int64)
    for salt in salts:
        word = np.take_along_axis(words, at, axis=1)
        yield word
        at = np.minimum(at + (mix(word ^ salt) & np.uint64(1)).astype(np.int64), length)


def walk_steps(length: int) -> int:
    """Steps taken along a piece. Later ones mostly stand past its end, where all pieces look alike."""
    return max(1, length * 3 // 2)


@lru_cache(maxsize=None)
def tables_for(length: int, edits: int, recall: float) -> int:
    """Tables in which a piece of ``length`` words meets its copy with chance ``recall``.

    Measured on random pieces that lost ``edits`` words, as walks part most when all edits
    shift the words the same way."""
    if not edits:
        return 1
    rng = np.random.default_rng(length)
    words = rng.integers(1, 1 << 62, size=(_TRIALS, length + edits), dtype=np.uint64)
    lost = np.zeros(words.shape, dtype=bool)
    np.put_along_axis(lost, rng.random((_TRIALS, length)).argsort(axis=1)[:, :edits], True, axis=1)
    copies = np.take_along_axis(words, np.argsort(lost, axis=1, kind="stable")[:, :length], axis=1)
    steps = walk_steps(length)
    salts = rng.integers(1 << 62, size=(steps, _TRIALS), dtype=np.uint64)
    same = sum((a == b).astype(np.int64) for a, b in zip(_walks(words[:, :length], salts), _walks(copies, salts)))
    chance = math.prod(np.maximum(same - i, 0) / (steps - i) for i in range(min(SAMPLED, steps))).mean(axis=1)
    tables = 1
    while ((1 - chance) ** tables).mean() > 1 - recall:
        tables += 1
    return tables


def edits_allowed(words: int) -> int:
    return int(MAX_EDITS * words)


def prefix_distances(a: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Word insertions, deletions and substitutions between ``a`` and the first 0, 1, 2, ...
    words of each window."""
    steps = np.arange(windows.shape[1] + 1)
    row = np.tile(steps, (len(windows), 1))
    for i, word in enumerate(a, 1):
        best = np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != word))
        row = np.minimum.accumulate(np.concatenate((np.full((len(windows), 1), i), best), axis=1) - steps, axis=1) + steps
    return row


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Word insertions, deletions and substitutions between two sequences."""
    return int(prefix_distances(a, b[None])[0, -1])


def pieces(words: int) -> Iterator[tuple[int, int, int]]:
    """First word, length and edits of the pieces of an item; any copy within the allowed
    edits has a piece with no more than these."""
    edits = edits_allowed(words)
    count = edits // (PIECE_EDITS + 1) + 1
    for i in range(count):
        begin = words * i // count
        yield begin, words * (i + 1) // count - begin, edits // count


class _Places:
    """Places of hashes inside their owners (items, or kinds of pieces), as arrays sorted by hash."""

    def __init__(self, hashes: list[np.ndarray], owners: list[np.ndarray], places: list[np.ndarray]):
        rows = np.zeros(sum(map(len, hashes)), dtype=[("hash", np.uint64), ("owner", np.int32), ("place", np.int32)])
        for name, parts in (("hash", hashes), ("owner", owners), ("place", places)):
            if parts:
                rows[name] = np.concatenate(parts)
        rows = rows[np.lexsort((rows["place"], rows["owner"], rows["hash"]))]
        rows = rows[np.append(True, rows[1:] != rows[:-1])[:len(rows)]]
        self.hashes, self.owners, self.places = (np.ascontiguousarray(rows[name]) for name in rows.dtype.names)

    def begins(self, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each owner with one of ``hashes``, which stand at ``at`` in a text, where it would begin there."""
        if not len(self.hashes):
            return
        first = np.searchsorted(self.hashes, hashes)
        known = np.flatnonzero(self.hashes[np.minimum(first, len(self.hashes) - 1)] == hashes)
        if not len(known):
            return
        first, at = first[known], at[known]
        count = np.searchsorted(self.hashes, hashes[known], side="right") - first
        total, met = np.cumsum(count), np.zeros(0, dtype=np.int64)
        for part in np.split(np.arange(len(known)), np.flatnonzero(np.diff(total // _MATCHES)) + 1):
            n = count[part]
            row = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            begin = np.repeat(at[part], n) - self.places[row] + _SHIFT
            met = np.union1d(met, self.owners[row].astype(np.int64) * (2 * _SHIFT) + begin)
        owner, begin = np.divmod(met, 2 * _SHIFT)
        for part in np.split(np.arange(len(met)), np.flatnonzero(np.diff(owner)) + 1):
            yield int(owner[part[0]]), begin[part] - _SHIFT


class ItemIndex:
    """Benchmark items by the whole stretches and by the walks of their pieces."""

    def __init__(self, ids: list[int], texts: list[str], recall: float = RECALL):
        self.items: list[tuple[int, np.ndarray]] = []
        for row, data, offsets in text_slices(pa.array(texts, pa.string())):
            starts, ends, first = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            self.items += [(ids[row + k], words[first[k]:first[k + 1]]) for k in range(len(offsets) - 1) if first[k + 1] > first[k]]
        self.recall = recall
        self.steps: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        cut = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            for begin, length, edits in pieces(len(words)):
                cut[length, edits].append((k, begin))
        self.kinds = sorted(cut)
        self.stretch = max(1, min([5, *(-(-(length - edits) // (edits + 1)) for length, edits in self.kinds)]))
        whole, walks = ([], [], []), ([], [], [])
        for kind, (length, edits) in enumerate(self.kinds):
            for some in np.array_split(np.array(cut[length, edits]), len(cut[length, edits]) * length // 100_000 + 1):
                windows = np.stack([self.items[k][1][begin:begin + length] for k, begin in some.tolist()])
                hashes = self._stretches(windows)
                keys = self._keys(windows, edits)
                for lists, arrays in ((whole, (hashes, np.full(hashes.shape, kind), np.tile(np.arange(hashes.shape[1]), (len(some), 1)))),
                                      (walks, (keys, *(np.repeat(some[:, i], keys.shape[1]) for i in (0, 1))))):
                    for parts, array in zip(lists, arrays):
                        parts.append(array.ravel())
        self.whole, self.walks = _Places(*whole), _Places(*walks)

    def _stretches(self, words: np.ndarray) -> np.ndarray:
        """Hashes of the stretches that begin at each word, along the last axis."""
        count = max(words.shape[-1] - self.stretch + 1, 0)
        out = np.zeros((*words.shape[:-1], count), dtype=np.uint64)
        for j in range(self.stretch):
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[..., j:j + count]
        return mix(out)

    def _keys(self, windows: np.ndarray, edits: int) -> np.ndarray:
        """For each window and table a hash of the table and of the words at the sampled steps of its walk."""
        sampled, salts = self._steps(windows.shape[1], edits)
        keys = np.tile(salts[0], (len(windows), 1))
        for taken, word in zip(sampled, _walks(windows, salts)):
            if taken.any():
                keys[:, taken] = mix(keys[:, taken] * np.uint64(31) + word[:, taken])
        return keys

    def _steps(self, length: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
        """Which tables sample which step of a walk, and each step's random bits."""
        if (length, edits) not in self.steps:
            rng = np.random.default_rng((length, edits))
            steps = walk_steps(length)
            sampled = np.zeros((steps, tables_for(length, edits, self.recall)), dtype=bool)
            for table in range(sampled.shape[1]):
                sampled[rng.choice(steps, min(SAMPLED, steps), replace=False), table] = True
            self.steps[length, edits] = sampled, rng.integers(1 << 62, size=sampled.shape, dtype=np.uint64)
        return self.steps[length, edits]

    def find(self, words: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """For each item that the text holds: distance, first word and words of its best window."""
        stretches = self._stretches(words)
        met: dict[int, set[int]] = defaultdict(set)
        for kind, near in self.whole.begins(stretches, np.arange(len(stretches))):
            length, edits = self.kinds[kind]
            near = _around(near, edits, len(words) - length + edits)
            padded = np.concatenate([words, np.zeros(length, dtype=np.uint64)])
            for part in np.array_split(near, len(near) * length // 20_000 + 1):
                keys = self._keys(padded[part[:, None] + np.arange(length)], edits)
                for k, begins in self.walks.begins(keys.ravel(), np.repeat(part, keys.shape[1])):
                    met[k].update(begins.tolist())
        found: dict[int, tuple[int, int, int]] = {}
        for k, near in met.items():
            item, sequence = self.items[k]
            best = _best_window(sequence, words, np.array(sorted(near)))
            if best and (item not in found or best < found[item]):
                found[item] = best
        return found


def _around(places: np.ndarray, reach: int, last: int) -> np.ndarray:
    """All places from 0 to ``last`` that are at most ``reach`` from one of ``places``."""
    near = np.unique((places[:, None] + np.arange(-reach, reach + 1)).ravel())
    return near[(near >= 0) & (near <= last)]


def _best_window(item: np.ndarray, words: np.ndarray, near: np.ndarray) -> tuple[int, int, int] | None:
    """Distance, first word and words of the window closest to ``item`` that starts near one
    of the given places, if it is within the allowed edits."""
    length, slack = len(item), edits_allowed(len(item))
    begins = _around(near, slack + PIECE_EDITS, len(words) - length + slack)
    padded = np.concatenate([words, np.zeros(length + slack, dtype=np.uint64)])
    best = None
    for part in np.array_split(begins, len(begins) * length // 200_000 + 1):
        windows = padded[part[:, None] + np.arange(length + slack)]
        # Each word of the item that a window lacks is an edit.
        part, windows = (x[np.isin(windows, item).sum(axis=1) >= length - slack] for x in (part, windows))
        if not len(part) or np.isin(item, windows).sum() < length - slack:
            continue
        apart = np.where(part + length <= len(words), (windows[:, :length] != item).sum(axis=1), length + 1)
        if apart.min() <= min(1, slack):  # up to one changed word, the edit distance is the same
            found = int(apart.min()), int(part[apart.argmin()]), length
        else:
            sizes = np.arange(max(1, length - slack), length + slack + 1)
            distances = np.where(part[:, None] + sizes <= len(words), prefix_distances(item, windows)[:, sizes], length + 1)
            row, size = np.unravel_index(distances.argmin(), distances.shape)
            found = int(distances[row, size]), int(part[row]), int(sizes[size])
        if found[0] <= slack and (best is None or found < best):
            best = found
    return best


def find_items(documents: DataFrame, items: DataFrame, recall: float = RECALL) -> DataFrame:
    """``doc_id, item_id, distance, first_word, n_words`` for every item of ``items``
    (``item_id, text``) that a text of ``documents`` holds.

    Items are sent to the tasks in blocks of about ``ITEM_BLOCK_BYTES``, one scan of the
    documents for each block. Only one block is held at a time, so a benchmark of any size fits."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    items = items.select("item_id", "text").filter("item_id is not null and text is not null").dropDuplicates()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BLOCK_BYTES + 1
    added = {"found": T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("item_id", "distance", "first_word", "n_words")]))}
    results = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], [r.text for r in rows], recall))
        found = map_arrow(documents.select("doc_id", "text"), _finder(shared), added, keep=["doc_id"])
        if blocks > 1:
            found = found.checkpoint()
            shared.destroy()
        results.append(found)
    union = results[0]
    for more in results[1:]:
        union = union.unionByName(more)
    return union.select("doc_id", F.inline("found")).distinct()


def _finder(shared):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        index, ids, found = shared.value, [], []
        for row, data, offsets in text_slices(batch.column("text")):
            starts, ends, first = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            for k in range(len(offsets) - 1):
                if hits := index.find(words[first[k]:first[k + 1]]):
                    ids.append(batch.column("doc_id")[row + k].as_py())
                    found.append([{"item_id": i, "distance": d, "first_word": b, "n_words": n} for i, (d, b, n) in hits.items()])
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "distance", "first_word", "n_words")]))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, kind)], ["doc_id", "found"])
    return run
