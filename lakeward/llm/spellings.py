"""Spelling variants: words of a corpus that differ by one letter from a more frequent one.

Words become vectors of letter counts.  One changed letter moves such a vector by a squared
distance of 2, one more or one less by 1.  Words are put in blocks by their length and by how
many of their letters fall into each of a few classes; an edit changes these numbers by one, so
similar words lie in the same or in adjacent blocks.  One matrix product of two blocks gives all
their squared distances, and only pairs within 2 are compared letter by letter.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.workspace import Scratch

WORD = r"[A-Za-z\x{C0}-\x{FF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters fall into so many classes.  More classes make more and smaller blocks.
CLASSES = 6
#: A class's weight in the number of a block; sums of counts times weights hardly ever meet.
_WEIGHTS = np.random.default_rng(7).integers(1 << 30, 1 << 31, CLASSES)
#: Letters are counted in so many columns; letters that share one only add candidates.
_COLUMNS = 64
#: Words of a block that are multiplied at once, and letters in one row.
_ROWS, _LETTERS = 1024, 1 << 20


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: the words of ``docs`` (``text``) with at least ``least_length`` letters and
    ``least_count`` occurrences.  Words are runs of Latin letters; only A-Z lose their case.
    Null texts have none."""
    text = F.translate("text", _UPPER, _LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _letters(words: str, length: int) -> np.ndarray:
    """Code points of joined words of one length, a row for each word."""
    return np.frombuffer(words.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def _block_numbers(batches):
    """Adds the number of each word's block."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        lengths = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) % CLASSES
        counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * CLASSES + codes, minlength=len(words) * CLASSES)
        yield batch.append_column("block", pa.array(counts.reshape(-1, CLASSES) @ _WEIGHTS, pa.int64()))


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one edit: one replaced, or one more in ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def _counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts, as floats that hold the squares of a word's length exactly."""
    rows, length = letters.shape
    places = np.arange(rows)[:, None] * _COLUMNS + letters % _COLUMNS
    exact = np.float32 if length <= 2048 else np.float64
    return np.bincount(places.ravel(), minlength=rows * _COLUMNS).reshape(rows, _COLUMNS).astype(exact)


def similar_words(words_a: str, length_a: int, words_b: str, length_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words one edit apart in two blocks of joined words; ``length_b`` is
    ``length_a`` or one more."""
    a, b = _letters(words_a, length_a), _letters(words_b, length_b)
    x, y = _counts(a), _counts(b)
    distances = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(distances <= 2)
    step = max(_LETTERS // length_b, 1)
    near = [_one_edit(a[i[k : k + step]], b[j[k : k + step]]) for k in range(0, len(i), step)]
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return i[near], j[near]


def _near_words(batches):
    """Both directions of each pair of similar words in two blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            i, j = similar_words(row["words"], row["length"], row["words_b"], row["length_b"])
            if row["same"]:
                i, j = i[i < j], j[i < j]
            if len(i) == 0:
                continue
            a, b = (np.array([w[k : k + n] for k in range(0, len(w), n)], object)
                    for w, n in ((row["words"], row["length"]), (row["words_b"], row["length_b"])))
            n, m = np.array(row["counts"]), np.array(row["counts_b"])
            yield pa.record_batch({"word": pa.array(np.concatenate([a[i], b[j]]), pa.string()),
                                   "near": pa.array(np.concatenate([b[j], a[i]]), pa.string()),
                                   "near_n": np.concatenate([m[j], n[i]])})


def _pairs(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, near, near_n)`` for all words one edit apart."""
    placed = scratch.write("placed", words.mapInArrow(_block_numbers, "word string, n long, block long").withColumn(
        "length", F.char_length("word")))
    # a large block is cut by hash into tiles of bounded size
    tiles = placed.groupBy("block", "length").agg(F.count("*").alias("size")).withColumn(
        "tiles", F.expr(f"1 + size div greatest(1, least({_ROWS}, {_LETTERS} div length))"))
    tile = F.expr("pmod(xxhash64(word), tiles)").alias("tile")
    blocks = scratch.write("blocks", placed.join(tiles, ["block", "length"]).groupBy("block", "length", tile).agg(
        F.collect_list(F.struct("word", "n")).alias("found")).select(
        "block", "length", "tile", F.array_join("found.word", "").alias("words"), F.col("found.n").alias("counts")))
    added = [(int(w), 1) for w in _WEIGHTS]
    replaced = [(int(v) - int(w), 0) for v, w in itertools.combinations(_WEIGHTS, 2)]
    steps = F.array(*[F.struct(F.lit(step).cast("long").alias("step"), F.lit(more).alias("more")) for step, more in [(0, 0), *added, *replaced]])
    first = blocks.withColumn("to", F.explode(steps))
    second = blocks.select(*[F.col(c).alias(f"{c}_b") for c in blocks.columns])
    facing = first.join(second, (F.col("block") + F.col("to.step") == F.col("block_b")) & (F.col("length") + F.col("to.more") == F.col("length_b")))
    own = F.col("block") == F.col("block_b")
    return facing.where(~own | (F.col("tile") <= F.col("tile_b"))).select(
        "words", "length", "counts", "words_b", "length_b", "counts_b", (own & (F.col("tile") == F.col("tile_b"))).alias("same")).mapInArrow(
        _near_words, "word string, near string, near_n long")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)``: where each word's chain of forms ends.  Every form is at least twice as
    frequent as its word, so chains are short; each round doubles the steps taken."""
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = scratch.write("roots", found.join(onward, "root", "left").select("word", "root", "next"))
        found = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return found


def spelling_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for distinct ``words`` with their counts ``n``.

    Words are near if one inserted, deleted or replaced letter turns one into the other.
    ``form`` is the most frequent near word, then the first in code-point order, if it is at
    least twice as frequent, else null; ``root`` is where following forms ends, or the word
    itself.  Words of any length and alphabet are compared; an empty table gives no rows.
    Null and empty words are left out.
    """
    scratch = Scratch(words.sparkSession, "spellings")
    words = scratch.write("words", words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = _pairs(words, scratch).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.order")
    enough = form_n >= 2 * F.col("n")
    formed = scratch.write("forms", words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, form_n).alias("form_n")))
    roots = _roots(formed.where("form is not null"), scratch)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
