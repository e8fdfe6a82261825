"""Word and shingle hashes of UTF-8 text, computed on whole Arrow buffers.

Words are maximal runs of bytes other than the ASCII blanks 0x09-0x0D and 0x20, with
A-Z lower-cased. Every step works on the concatenated bytes of a batch, so no Python
object is made per word. Hashes have 64 bits: two different shingles of one pair of
documents collide with a probability of about 1e-12 for texts of thousands of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE_BYTES = 1 << 18
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n; grows to the longest slice seen."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, _SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 4 * _SLICE_BYTES:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, row offsets`` for consecutive rows of a string column, about
    ``max_bytes`` at a time; a longer text comes alone. Nulls read as empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset:]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, within: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the first word index of each row (one
    more entry than rows). ``within`` tells for each byte whether words may hold it."""
    word = within[data]
    before = np.empty_like(word)
    after = np.empty_like(word)
    if len(word):
        before[0], before[1:] = False, word[:-1]
        after[-1], after[:-1] = False, word[1:]
        edges = offsets[(offsets > 0) & (offsets < len(word))]
        before[edges] = False
        after[edges - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run ``data[start:end]``, the same wherever it stands."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words that differ at most in the case of A-Z are equal."""
    return run_hashes(_LOWER[data], starts, ends)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles. A row with
    fewer words has its whole sequence as one shingle; a row without words has none."""
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    full = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for j in range(size):
        full += words[j:j + len(full)] * factors[j]
    full = mix(full)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            row = np.sort(full[a:b - size + 1])
            yield row[np.concatenate(([True], row[1:] != row[:-1]))]
        elif b > a:
            short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
