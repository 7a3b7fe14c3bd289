"""Packing documents into training sequences in the order of a space-filling curve, so that
neighbours in a sequence are alike.

Each document's hashed words are projected to a few dimensions.  The documents are range-
partitioned and sorted by their place on a Hilbert curve through that space, then tokenised
and packed one after the other.
"""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from lakeward.llm import scan

SEQUENCE_TOKENS = 4096
#: Closes each document.
END_ID = 2
DIMENSIONS, LEVELS = 4, 12
#: Token ids that a worker remembers for words it has seen.
_REMEMBERED = 6 << 20
_VALUES, _EXACT = scan.byte_values(fold_case=True), scan.byte_values(fold_case=False)


def hilbert_key(points: np.ndarray, levels: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of integer coordinates below 2**levels.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the rotations from the
    coarsest level down, then Gray-decode and interleave the bits.
    """
    x = points.T.astype(np.int64).copy()
    for level in range(levels - 1, 0, -1):
        bit = 1 << level
        for axis in x:
            flip = (axis & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ axis) & (bit - 1))
            x[0] ^= np.where(flip, bit - 1, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(levels - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for level in range(levels - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def _place(batches):
    """Adds each text's place on the curve: its words' signs, summed in every dimension."""
    for batch in batches:
        keys = [np.zeros(0, np.int64)]
        for _, data, offsets in scan.text_slices(batch.column("text")):
            found = scan.words(data, offsets, scan.ALPHANUMERIC[data], _VALUES)
            vector = np.zeros((len(offsets) - 1, DIMENSIONS))
            for d in range(DIMENSIONS):
                part = (found.hashes >> np.uint64(16 * d) & np.uint64(0xFFFF)).astype(np.int64) - 0x7FFF
                total = np.concatenate([[0], np.cumsum(part)])
                vector[:, d] = total[found.first[1:]] - total[found.first[:-1]]
            vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
            keys.append(hilbert_key(((vector + 1) / 2 * ((1 << LEVELS) - 1)).astype(np.int64), LEVELS))
        yield pa.record_batch([*batch.columns, pa.array(np.concatenate(keys))], names=[*batch.schema.names, "place"])


class _WordTokens:
    """Token ids of texts whose tokeniser drops white space and case, so that each word can be
    tokenised once and remembered, in sorted arrays of hashes."""

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        self._letters = Tokenizer.from_file(path)
        # for lower-case letters alone, which no step before the merges changes or splits
        self._letters.normalizer = None
        self._letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self):
        self._hashes, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        low = [w.lower() for w in words]
        plain = np.array([w.isascii() and w.isalpha() for w in words], bool)
        found: list = [None] * len(words)
        for tokenizer, source, rows in ((self._letters, low, np.flatnonzero(plain)), (self._whole, words, np.flatnonzero(~plain))):
            for k, one in zip(rows.tolist(), tokenizer.encode_batch_fast([source[k] for k in rows], add_special_tokens=False), strict=True):
                found[k] = one.ids
        sizes = np.array([len(x) for x in found], np.int64)
        at = np.searchsorted(self._hashes, hashes)
        self._starts = np.insert(self._starts, at, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes, self._hashes = np.insert(self._sizes, at, sizes), np.insert(self._hashes, at, hashes)
        self._ids = np.concatenate([self._ids, np.fromiter((i for x in found for i in x), np.uint32, sizes.sum())])

    def texts(self, column: pa.Array):
        """The ids of each text."""
        for _, data, offsets in scan.text_slices(column):
            if len(self._ids) > _REMEMBERED:
                self._forget()
            raw = data.tobytes()
            starts, ends = _words_and_stops(data, offsets)
            # marks like <|endoftext|> are tokens of their own in one spelling only
            hashes = scan.range_hashes(data, starts, ends, _EXACT if b"<|" in raw else _VALUES) if len(starts) else np.zeros(0, np.uint64)
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            at = np.searchsorted(self._hashes, distinct)
            new = np.ones(len(distinct), bool)
            new[at < len(self._hashes)] = self._hashes[at[at < len(self._hashes)]] != distinct[at < len(self._hashes)]
            if new.any():
                spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
                self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
            slot = np.searchsorted(self._hashes, distinct)[which]
            sizes = self._sizes[slot]
            before = np.concatenate([[0], np.cumsum(sizes)])
            ids = self._ids[np.repeat(self._starts[slot] - before[:-1], sizes) + np.arange(before[-1])]
            edges = before[np.searchsorted(starts, offsets)].tolist()
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                yield ids[low:high]


def _words_and_stops(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of what white space separates; stops that close a word after an ASCII letter are
    a range of their own, as every tokeniser that splits words from symbols has it."""
    found = scan.words(data, offsets, scan.NOT_SPACE[data], _VALUES)
    if not len(found.starts):
        return found.starts, found.ends
    last = np.maximum.accumulate(np.where(_STOPS[data], -1, np.arange(len(data))))[found.ends - 1]
    split = (last >= found.starts) & (last < found.ends - 1) & _LETTERS[data[last]]
    starts = np.sort(np.concatenate([found.starts, last[split] + 1]))
    ends = np.sort(np.concatenate([found.ends, last[split] + 1]))
    return starts, ends


_STOPS, _LETTERS = np.zeros(256, bool), scan.byte_set((0x41, 0x5A), (0x61, 0x7A))
_STOPS[list(b".,;:!?")] = True


@functools.cache
def _word_tokens(path: str) -> _WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _WordTokens(path)


def _pack(path: str):
    def run(batches):
        tokens = _word_tokens(path)
        sequence = filled = 0
        open_pieces: list[tuple] = []  # of the sequence that is not full yet

        def written(pieces):
            names = ("doc_id", "start", "doc_tokens", "sequence", "offset")
            columns = {k: pa.array([p[j] for p in pieces], pa.int64()) for j, k in enumerate(names)}
            return pa.record_batch({**columns, "ids": pa.array([p[5].tobytes() for p in pieces], pa.binary())})

        for batch in batches:
            full: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.texts(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                start = 0
                while start < len(ids):
                    part = ids[start : start + SEQUENCE_TOKENS - filled]
                    open_pieces.append((doc_id, start, len(ids), sequence, filled, part))
                    start, filled = start + len(part), filled + len(part)
                    if filled == SEQUENCE_TOKENS:
                        full += open_pieces
                        open_pieces, sequence, filled = [], sequence + 1, 0
            if full:
                yield written(full)
        if open_pieces:
            yield written(_in_powers_of_two(open_pieces, sequence, filled))

    return run


def _in_powers_of_two(pieces: list[tuple], sequence: int, total: int) -> list[tuple]:
    """The last tokens of a task as sequences whose lengths are powers of two: no padding."""
    out, left, room, used = [], total, 1 << (total.bit_length() - 1), 0
    for doc_id, start, doc_tokens, _, _, ids in pieces:
        while len(ids):
            part = ids[: room - used]
            out.append((doc_id, start, doc_tokens, sequence, used, part))
            start, ids, used = start + len(part), ids[len(part) :], used + len(part)
            if used == room and left > room:
                left, sequence, used = left - room, sequence + 1, 0
                room = 1 << (left.bit_length() - 1)
    return out


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces ``(doc_id, start, doc_tokens, sequence_id, offset, ids)`` of all rows of ``docs``
    (``doc_id``, ``text``) in sequences of at most 4096 tokens.

    ``tokenizer`` is the path of a tokenizers file whose vocabulary ignores white space; it
    must exist on every executor.  A document is its text's ids and one end id; null is an
    empty text.  Its pieces follow each other from ``start``, and a sequence's from
    ``offset`` 0, without gaps.  ``ids`` holds little-endian 32-bit numbers.  Every sequence
    is full, but for the last ones of each task, whose lengths are powers of two.  Rows that
    repeat an id are packed each.
    """
    placed = docs.select("doc_id", "text").mapInArrow(_place, "doc_id long, text string, place long")
    ordered = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id").select("doc_id", "text")
    packed = ordered.mapInArrow(
        _pack(tokenizer), "doc_id long, start long, doc_tokens long, sequence long, offset long, ids binary")
    return packed.withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence")).select(
        "doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids")


def _checksums(batches):
    for batch in batches:
        crc = [zlib.crc32(x.as_buffer()) for x in batch.column("ids")]
        yield pa.record_batch([*batch.columns[:-1], pa.array(crc, pa.int64())], names=[*batch.schema.names[:-1], "ids_crc32"])


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    fields = ", ".join(f"{name} {kind}" for name, kind in pieces.drop("ids").dtypes)
    return pieces.select(*[c for c in pieces.columns if c != "ids"], "ids").mapInArrow(_checksums, f"{fields}, ids_crc32 long")
