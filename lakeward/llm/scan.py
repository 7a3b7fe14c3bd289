"""Vectorised scanning of text columns inside Arrow batches: words as byte ranges with
64-bit hashes, and hashes of word n-grams, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are scanned at once; a single longer text is scanned alone.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of consecutive rows: byte ranges, hashes, and each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; with ``fold_case`` A-Z share the values of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mixed((codes + np.uint64(1)) * _STEP)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the given inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


#: Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but the ASCII white space.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as ``(first row, bytes, row offsets)``; null is empty."""
    column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offset_buffer, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _power(which: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each range, the same wherever they are; no range may be empty."""
    parts = values[data] * _power("up", _BASE, len(data))
    total = np.cumsum(parts, dtype=np.uint64)
    hashes = (total[ends - 1] - total[starts] + parts[starts]) * _power("down", _BASE_INVERSE, len(data))[starts]
    return mixed(hashes + _STEP)


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, values: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``inside`` (one mask entry per byte of ``data``) holds,
    never across rows.  ``values`` gives each byte's part in the hash of its word."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, range_hashes(data, starts, ends, values), np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``n`` words and each row's first one.  With ``short`` a
    row of fewer words, but not none, has its whole sequence as its only one."""
    counts = np.diff(first)
    whole = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for j in range(n):
        whole = whole * _STEP + hashes[j : j + len(whole)]
    fits = np.ones(len(whole), bool)
    for j in range(1, n):
        last = first[1:] - j
        last = last[(last >= first[:-1]) & (last < len(fits))]
        fits[last] = False
    grams = mixed(whole[fits])
    per_row = np.maximum(counts - n + 1, 0)
    if short:
        for k in range(1, n):
            rows = np.flatnonzero(counts == k)
            if len(rows):
                one = np.full(len(rows), k, np.uint64)
                for j in range(k):
                    one = one * _STEP + hashes[first[rows] + j]
                at = np.cumsum(per_row)[rows]
                grams = np.insert(grams, at, mixed(one))
                per_row[rows] = 1
    return grams, np.concatenate([[0], np.cumsum(per_row)])
