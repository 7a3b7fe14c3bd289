"""Benchmark decontamination: which training documents repeat passages of test texts.

Each task sorts the suffixes of its training words into suffix arrays and finds every test
suffix in them by binary search.  That gives all verbatim occurrences with their places, so
overlapping ones merge into the words that a document shares with the benchmark and into
its longest verbatim match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm import scan

WINDOW_WORDS = 13
#: A document is contaminated when at least one in this many of its words is shared.
SHARED_ONE_IN = 20
#: Test text that is searched for at once, in bytes; a larger benchmark is searched in blocks.
BLOCK_BYTES = 32 << 20
#: Training suffixes in one suffix array.
_ARRAY = 1 << 19
_KEY = f"S{8 * WINDOW_WORDS}"
_BITS = 22

_VALUES = scan.byte_values(fold_case=True)


class TestSuffixes(NamedTuple):
    """Distinct test suffixes, cut to a window: search bounds, lengths, and whose they are."""

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item: np.ndarray
    place: np.ndarray
    suffix: np.ndarray
    names: list
    openings: np.ndarray
    single: np.ndarray


def _suffix_keys(hashes: np.ndarray, at: np.ndarray, ends: np.ndarray, fill: int = 0) -> np.ndarray:
    """The window of words from each place as one sortable key; past its end comes ``fill``."""
    table = np.full((len(at), WINDOW_WORDS), fill, ">u8")
    for j in range(WINDOW_WORDS):
        inside = at + j < ends
        table[inside, j] = hashes[at[inside] + j]
    return table.view(_KEY).ravel()


def _openings(hashes: np.ndarray) -> np.ndarray:
    """A small code of each word together with the next."""
    following = np.append(hashes[1:], np.uint64(0))
    return (scan.mixed(hashes + following * np.uint64(3)) >> np.uint64(64 - _BITS)).astype(np.int64)


def _test_suffixes(rows) -> TestSuffixes:
    names = sorted({"" if r.item_id is None else str(r.item_id) for r in rows})
    number = {name: k for k, name in enumerate(names)}
    owners = np.array([number["" if r.item_id is None else str(r.item_id)] for r in rows], np.int64)
    at, ends, lengths, items, places, hashes, base = [], [], [], [], [], [], 0
    for row, data, offsets in scan.text_slices(pa.array([r.text for r in rows], pa.large_string())):
        found = scan.words(data, offsets, scan.ALPHANUMERIC[data], _VALUES)
        for k, (low, high) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True)):
            if high > low:
                size = min(WINDOW_WORDS, high - low)
                starts = np.arange(low, high - size + 1)
                at.append(starts + base)
                ends.append(starts + base + size)
                lengths.append(np.full(len(starts), size))
                items.append(np.full(len(starts), owners[row + k]))
                places.append(starts - low)
        hashes.append(found.hashes)
        base += len(found.hashes)
    whole = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    at, ends, lengths, items, places = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (at, ends, lengths, items, places))
    low = _suffix_keys(whole, at, ends)
    high = _suffix_keys(whole, at, ends, (1 << 64) - 1)
    _, first, suffix = np.unique(high, return_index=True, return_inverse=True)
    openings, single = np.zeros(1 << _BITS, bool), np.zeros(1 << _BITS, bool)
    if len(at):
        openings[_openings(whole)[at[lengths > 1]]] = True
        single[(whole[at[lengths == 1]] >> np.uint64(64 - _BITS)).astype(np.int64)] = True
    order = np.argsort(suffix, kind="stable")
    return TestSuffixes(low[first], high[first], lengths[first], items[order], places[order], suffix[order], names, openings, single)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every integer of each range [low, high), with the number of its range."""
    counts = high - low
    which = np.repeat(np.arange(len(low)), counts)
    return which, np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]


def _by_document(keys, word, row, tests: list, first) -> dict:
    """Search one suffix array for all test suffixes and sum up what each row shares; ``first`` has
    the number of each row's first word."""
    rows = len(first)
    order = np.argsort(keys)
    keys, word, row = keys[order], word[order], row[order]
    starts, ends, owners, chains = [], [], [], []
    names: list[set] = [set() for _ in range(rows)]
    matches: list[set] = [set() for _ in range(rows)]
    longest = np.zeros(rows, np.int64)
    for handle in tests:
        test = handle.value
        which, place = _spread(np.searchsorted(keys, test.low), np.searchsorted(keys, test.high, side="right"))
        starts.append(word[place])
        ends.append(word[place] + test.length[which])
        owners.append(row[place])
        # rows and suffixes that meet several times count once for the item's name
        each, k = _spread(np.searchsorted(test.suffix, which), np.searchsorted(test.suffix, which, side="right"))
        at_row, at_word, item = row[place][each], word[place][each], test.item[k]
        for r, i in np.unique(np.stack([at_row, item], 1), axis=0).tolist():
            names[r].add(test.names[i])
        # windows that follow each other in the document and in the item are one longer match
        shift = at_word - test.place[k]
        chain = np.lexsort((at_word, shift, item))
        item, shift, at_word, at_row, size = item[chain], shift[chain], at_word[chain], at_row[chain], test.length[which][each][chain]
        new = np.ones(len(chain), bool)
        new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at_word[1:] != at_word[:-1] + 1)
        begin = np.flatnonzero(new)
        words = np.diff(np.append(begin, len(chain))) - 1 + size[begin]
        np.maximum.at(longest, at_row[begin], words)
        begin_row = at_row[begin]
        for r, i, start, n in zip(*(x.tolist() for x in (begin_row, item[begin], at_word[begin] - first[begin_row], words))):
            matches[r].add((start, n, test.names[i]))
    starts, ends, owners = (np.concatenate(x) for x in (starts, ends, owners))
    order = np.lexsort((ends, starts))
    starts, ends, owners = starts[order], ends[order], owners[order]
    covered = np.concatenate([[0], np.maximum.accumulate(ends)[:-1]]) if len(ends) else ends
    fresh = np.maximum(ends - np.maximum(starts, covered), 0)
    return {"n_hit": np.bincount(owners, fresh, rows).astype(np.int64), "items": [sorted(x) for x in names],
            "longest_match": longest, "matches": [sorted(x) for x in matches]}


_MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("item", pa.string())]))


def _search(tests: list):
    def run(batches):
        ids, sizes, firsts, keys, places, rows, held, base, row = [], [], [], [], [], [], 0, 0, 0

        def result():
            found = _by_document(np.concatenate(keys), np.concatenate(places), np.concatenate(rows), tests, np.concatenate(firsts))
            return pa.record_batch({
                "doc_id": pa.concat_arrays(ids), "n_words": np.concatenate(sizes), "n_hit": found["n_hit"],
                "items": pa.array(found["items"], pa.list_(pa.string())), "longest_match": found["longest_match"],
                "matches": pa.array(found["matches"], _MATCHES)})

        for batch in batches:
            for first_row, data, offsets in scan.text_slices(batch.column("text")):
                found = scan.words(data, offsets, scan.ALPHANUMERIC[data], _VALUES)
                pair, one = _openings(found.hashes), (found.hashes >> np.uint64(64 - _BITS)).astype(np.int64)
                at = np.flatnonzero(np.logical_or.reduce([t.value.openings[pair] | t.value.single[one] for t in tests]))
                owner = np.searchsorted(found.first, at, side="right") - 1
                keys.append(_suffix_keys(found.hashes, at, found.first[owner + 1]))
                places.append(at + base)
                rows.append(owner + row)
                n = len(offsets) - 1
                ids.append(batch.column("doc_id").slice(first_row, n))
                sizes.append(np.diff(found.first))
                firsts.append(found.first[:-1] + base)
                base, row, held = base + len(found.hashes), row + n, held + len(at)
                if held >= _ARRAY:
                    yield result()
                    ids, sizes, firsts, keys, places, rows, held, base, row = [], [], [], [], [], [], 0, 0, 0
        if row:
            yield result()

    return run


def shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, longest_match, matches, contaminated)`` for every row
    of ``docs`` (``doc_id``, ``text``) against ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  Thirteen
    consecutive words of an item, or all words of a shorter one, are shared where they occur
    verbatim.  ``n_hit`` counts the document's shared words, ``items`` has the sorted ids of
    the items they come from, ``longest_match`` the words of the longest verbatim match, 0 if nothing
    is shared.  ``matches`` has the place of each match, as long as it goes on: its first word,
    counted from 0, its number of words and its item.
    Null texts have no words; an item without an id has the empty one; items of one id are
    one item.  The benchmark is sent to the tasks in blocks of bounded size.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    tests = [context.broadcast(_test_suffixes(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()))
             for k in range(blocks)]
    found = docs.select("doc_id", "text").mapInArrow(
        _search(tests), "doc_id long, n_words long, n_hit long, items array<string>, longest_match long, "
        "matches array<struct<start: long, words: long, item: string>>")
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and {SHARED_ONE_IN} * n_hit >= n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``benchmark``."""
    found = shared_passages(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
