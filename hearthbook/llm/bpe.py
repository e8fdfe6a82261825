"""Byte-level BPE encoding and decoding with reuse of content-defined chunks.

Texts are cut where a rolling hash of the bytes before a blank says so, hence equal
passages are cut alike in every document. Each distinct chunk of a task is encoded
once and its ids are copied to all its uses. Where a cut could fall inside a piece that
the tokenizer's own splitting keeps whole (a run of mixed blanks), the neighbouring
chunks are joined and encoded anew, until every join is one that no piece can span.
At last the ids of each text are turned back into bytes and compared with the text; a
text that differs, through a hash collision, is encoded as a whole.

Defined results: a null text encodes like an empty one (no ids); repeated rows are kept;
other columns of the input are passed on, except one with the name of an output.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.llm.shingles import mix, run_hashes, text_slices
from hearthbook.llm.workers import map_arrow, replace_columns

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# UTF-8 forms of the blanks outside ASCII: no cut is made after them.
_WIDE_BLANKS = np.array(sorted(int.from_bytes(chr(c).encode(), "big") for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every run, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def chunk_starts(data: np.ndarray, offsets: np.ndarray, cut_bits: int) -> np.ndarray:
    """Where chunks begin: at every text's start, and before blanks that follow a word
    when ``cut_bits`` bits of a hash of the last four bytes are zero."""
    edge = _BLANK[data]
    edge[1:] &= ~_BLANK[data[:-1]]
    edge[offsets[:-1][offsets[:-1] < len(data)]] = False
    cuts = np.flatnonzero(edge)
    last = [data[np.maximum(cuts - k, 0)].astype(np.int64) for k in (1, 2, 3, 4)]
    if cut_bits:
        rolled = mix((last[0] | last[1] << 8 | last[2] << 16 | last[3] << 24).astype(np.uint64))
        kept = (rolled & np.uint64((1 << cut_bits) - 1)) == 0
        cuts, last = cuts[kept], [x[kept] for x in last]
    # Joins that a run of blanks could span are repaired by taking the cut back.
    two, three = last[1] << 8 | last[0], last[2] << 16 | last[1] << 8 | last[0]
    spanned = (last[0] < 0x20) | np.isin(two, _WIDE_BLANKS) | np.isin(three, _WIDE_BLANKS)
    starts = np.sort(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], cuts[~spanned]]))
    return starts[np.diff(starts, prepend=-1) > 0]


class ByteTable:
    """The bytes that each id of a byte-level vocabulary stands for. Such vocabularies write
    printable bytes as themselves and the others as the characters from 256 on, in order."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("the tokenizer must be byte-level, without a normalizer or prefix space")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        added = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        pieces = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in added} | added
        in_order = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.length = np.array([len(p) for p in in_order], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(in_order), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return gather_runs(self.data, self.start[ids], self.length[ids])


class ByteLevelTokenizer:
    """A tokenizer definition file with its byte table and a bounded store of chunks."""

    def __init__(self, definition: str, table: ByteTable, cut_bits: int, max_chunks: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.decode, self.cut_bits, self.max_chunks = table.decode, cut_bits, max_chunks
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.start = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's first position (one entry more)."""
        starts = chunk_starts(data, offsets, self.cut_bits)
        ends = np.append(starts[1:], len(data))
        hashes = run_hashes(data, starts, ends)
        distinct, sample = np.unique(hashes, return_index=True)
        if len(self.known) + len(distinct) > self.max_chunks:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            got = self._ids_of([raw[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
            length = np.fromiter(map(len, got), dtype=np.int64, count=len(got))
            flat = np.fromiter((i for ids in got for i in ids), dtype=np.uint32, count=int(length.sum()))
            at = np.searchsorted(self.known, distinct[new])
            self.known = np.insert(self.known, at, distinct[new])
            self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(length) - length)
            self.length = np.insert(self.length, at, length)
            self.ids = np.concatenate([self.ids, flat])
        slot = np.searchsorted(self.known, hashes)
        ids = gather_runs(self.ids, self.start[slot], self.length[slot])
        first = np.concatenate(([0], np.cumsum(self.length[slot])))[np.searchsorted(starts, offsets)]
        back = self.decode(ids)
        if len(back) != len(data) or not np.array_equal(back, data):
            return self._encode_each(data, offsets, ids, first)
        return ids, first

    def _encode_each(self, data, offsets, ids, first) -> tuple[np.ndarray, np.ndarray]:
        """Keep the ids of texts that decode to themselves; encode the others whole."""
        rows = []
        for k in range(len(offsets) - 1):
            own, text = ids[first[k]:first[k + 1]], data[offsets[k]:offsets[k + 1]]
            if not np.array_equal(self.decode(own), text):
                own = np.array(self._ids_of([text.tobytes().decode()])[0], dtype=np.uint32)
            rows.append(own)
        return np.concatenate(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows])))


_loaded: dict[tuple[int, int, int], ByteLevelTokenizer] = {}


def _load(definition: str, table: ByteTable, cut_bits: int, max_chunks: int) -> ByteLevelTokenizer:
    """One tokenizer per Python worker, kept from task to task."""
    key = (hash(definition), cut_bits, max_chunks)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteLevelTokenizer(definition, table, cut_bits, max_chunks)
    return _loaded[key]


def _binary(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def encode_texts(df: DataFrame, definition: str, text: str = "text", output: str = "ids",
                 cut_bits: int = 0, max_chunks: int = 500_000) -> DataFrame:
    """Add ``output``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    ``definition`` is the content of a byte-level tokenizer file; strings of its special
    tokens in a text become those tokens, and none are added. With ``cut_bits`` b a chunk
    spans 2**b words on average; ``max_chunks`` bounds the chunks a task remembers.
    """
    shared = df.sparkSession.sparkContext.broadcast((definition, ByteTable(definition)))  # one file, a few MB

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(*shared.value, cut_bits, max_chunks)
        for row, data, offsets in text_slices(batch.column(text)):
            ids, first = tokenizer.encode(data, offsets)
            part = batch.slice(row, len(offsets) - 1)
            yield replace_columns(part, {output: _binary(ids.astype("<u4").view(np.uint8), first * 4, pa.binary())})

    return map_arrow(df, run, {output: T.BinaryType()})


def decode_ids(df: DataFrame, definition: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add ``output``: the text that the packed token ids stand for, special tokens
    included. Bytes that are no valid UTF-8 become replacement characters."""
    shared = df.sparkSession.sparkContext.broadcast(ByteTable(definition))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [shared.value.decode(np.frombuffer(x or b"", dtype="<u4")).tobytes().decode("utf-8", "replace") for x in batch.column(ids).to_pylist()]
        yield replace_columns(batch, {output: pa.array(texts, pa.string())})

    return map_arrow(df, run, {output: T.StringType()})


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
