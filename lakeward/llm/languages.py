"""Language identification with interpolated Kneser-Ney character models.

The models of all languages share sorted arrays of hashed character n-grams, one for each
length.  A text gets the language with the lowest cross-entropy per character.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm import scan
from lakeward.operators.file_ranges import opened
from lakeward.operators.files import object_uri
from lakeward.workspace import Scratch

ORDER = 4
_CHAR_BITS = 12
_CHAR = (1 << _CHAR_BITS) - 1
_DISCOUNT = 0.75
#: Probability mass of a letter that no training text has.
_UNSEEN = 1 / 4096
#: Distinct n-grams that a task counts before it sends them on.
_HELD = 1 << 21
#: N-grams that are scored at once, so that a very long text needs no more memory than others.
_SCORED = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """A number from 1 to 4095 for every letter, in lower case; 0 for all else."""
    low = [ord(c.lower()[0]) if (c := chr(k)).isalpha() else 0 for k in range(0x110000)]
    codes = np.array(low, np.int64)
    return np.where(codes == 0, 0, np.where(codes < 2048, codes, 2048 + codes % 2047)).astype(np.uint16)


def _grams(column: pa.Array):
    """For rows in turn ``(first row, n-gram codes, offsets)``: one n-gram ends at every letter
    and after every word.  The latest character has the lowest bits."""
    for row, data, offsets in scan.text_slices(column):
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        letters = _letters()[codes].astype(np.int64)
        before = np.append(0, letters[:-1]) if len(letters) else letters
        before[characters[:-1][characters[:-1] < len(letters)]] = 0
        keep = (letters > 0) | (before > 0)
        offsets = np.concatenate([[0], np.cumsum(keep)])[characters]
        letters = letters[keep]
        starts = np.repeat(offsets[:-1], np.diff(offsets))
        place = np.arange(len(letters)) - starts
        grams = letters.copy()
        for j in range(1, ORDER):
            grams[j:] |= np.where(place[j:] >= j, letters[:-j], 0) << (_CHAR_BITS * j)
        yield row, grams, offsets


def _count(batches):
    """``(lang, gram, n)`` of a task's texts."""
    held: dict[str, list] = {}

    def sums(parts):
        grams, which = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(which, np.concatenate([n for _, n in parts])).astype(np.int64)

    def rows(lang, parts):
        grams, counts = sums(parts)
        return pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, grams, offsets in _grams(batch.column("text")):
            own = langs[first : first + len(offsets) - 1]
            for lang in set(own.tolist()):
                found = grams[np.repeat(own == lang, np.diff(offsets))]
                parts = held.setdefault(lang, [])
                parts.append(np.unique(found, return_counts=True))
                if len(parts) >= 16:
                    held[lang] = [sums(parts)]
                    if len(held[lang][0][0]) > _HELD:
                        yield rows(lang, held.pop(lang))
    for lang, parts in held.items():
        yield rows(lang, parts)


class _Array:
    """Rows of values for codes, found by a hash of the code in a sorted array."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        hashes = scan.mixed(codes.astype(np.uint64))
        order = np.argsort(hashes)
        self._bits = max(1, int(len(codes)).bit_length())
        self._hashes = np.append(hashes[order], np.uint64((1 << 64) - 1))
        self._starts = np.searchsorted(self._hashes[:-1], np.arange(1 << self._bits, dtype=np.uint64) << np.uint64(64 - self._bits))
        self._values = np.concatenate([values[order], np.zeros((1, values.shape[1]), values.dtype)])

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each code is there, and the values of those that are."""
        hashes = scan.mixed(codes.astype(np.uint64))
        at = self._starts[(hashes >> np.uint64(64 - self._bits)).astype(np.int64)]
        behind = np.flatnonzero(self._hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self._hashes[at[behind]] < hashes[behind]]
        there = self._hashes[at] == hashes
        return there, self._values[at[there]]


class LanguageModels:
    """Log-probabilities of each n-gram's last character, for every language."""

    def __init__(self, langs: list[str], grams: dict[int, tuple], contexts: dict[int, tuple]):
        """For each length of n-grams their codes and a row of log-probabilities, and for each
        length what their contexts leave to shorter ones."""
        self.langs = langs
        self._grams = {order: _Array(*found) for order, found in grams.items()}
        self._contexts = {order: _Array(*found) for order, found in contexts.items()}

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        out = np.zeros((len(grams), len(self.langs)), np.float32)
        open_, codes = np.arange(len(grams)), grams
        for order in range(ORDER, 0, -1):
            there, values = self._grams[order].find(codes)
            out[open_[there]] += values
            open_, codes = open_[~there], codes[~there]
            if not len(open_):
                return out
            known, values = self._contexts[order].find(codes >> _CHAR_BITS)
            out[open_[known]] += values
            codes = codes & ((1 << _CHAR_BITS * (order - 1)) - 1)
        out[open_] += np.float32(np.log(_UNSEEN))
        return out


class StoredModels(NamedTuple):
    """Where a corpus's language models lie; each worker process reads them once."""

    langs: list[str]
    folder: str
    default: str

    def load(self) -> LanguageModels:
        if self not in _loaded:
            _loaded.clear()
            _loaded[self] = LanguageModels(self.langs, *(
                {order: self._rows(f"{kind}-{order}") for order in range(1, ORDER + 1)} for kind in ("grams", "contexts")))
        return _loaded[self]

    def __hash__(self):
        return hash(self.folder)

    def _rows(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        files, place = opened(f"{self.folder}/{name}", self.default)
        found = files.get_file_info(fs.FileSelector(place))
        tables = [pq.read_table(f.path, filesystem=files) for f in found if f.base_name.startswith("part-")]
        codes = np.concatenate([np.zeros(0, np.int64), *(t["code"].to_numpy() for t in tables)])
        values = [t["logs"].combine_chunks().flatten().to_numpy().reshape(-1, len(self.langs)) for t in tables if len(t)]
        return codes, np.concatenate([np.zeros((0, len(self.langs)), np.float32), *values]).astype(np.float32)


_loaded: dict[StoredModels, LanguageModels] = {}


def train_languages(labelled: DataFrame) -> StoredModels:
    """Models from all of ``labelled`` (``lang``, ``text``); rows without a language are left out.

    Every n-gram of every text counts, and none is left out of the models.  Counts and
    probabilities are computed by grouping and joining and are written to the shared folder;
    only the names of the languages come to the driver.  What a worker loads grows with the number
    of different n-grams.  Without any labelled text there is no language.
    """
    spark = labelled.sparkSession
    scratch = Scratch(spark, "languages")
    counted = labelled.where("lang is not null").select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    level = scratch.write("counts", counted.groupBy("lang", F.col("gram").alias("code")).agg(F.sum("n").alias("n")))
    langs = sorted(r.lang for r in level.select("lang").distinct().collect())
    models = StoredModels(langs, object_uri(spark, scratch.folder("models")), object_uri(spark, "/"))
    levels = {ORDER: level}
    for order in range(ORDER - 1, 0, -1):
        # a shorter n-gram counts once for each character that comes before it
        short = F.col("code").bitwiseAND((1 << _CHAR_BITS * order) - 1)
        levels[order] = scratch.write(f"counts-{order}", levels[order + 1].groupBy("lang", short.alias("code")).agg(F.count("*").alias("n")))
    everywhere = F.explode(F.array(*map(F.lit, langs)) if langs else F.array().cast("array<string>")).alias("lang")

    def store(name: str, rows: DataFrame, value: Column) -> None:
        """A row of logarithms for each code, in the order of the languages."""
        logs = F.sort_array(F.collect_list(F.struct("lang", F.log(value).cast("float").alias("log"))))["log"]
        rows.groupBy("code").agg(logs.alias("logs")).write.parquet(scratch.folder(f"models/{name}"))

    lower = None
    for order, level in sorted(levels.items()):
        context = F.shiftright("code", _CHAR_BITS).alias("code")
        used = level.groupBy("lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        left = scratch.write(f"left-{order}", used.select("code").distinct().select("code", everywhere).join(used, ["code", "lang"], "left").select(
            "code", "lang", "total", F.coalesce(_DISCOUNT * F.col("kinds") / F.col("total"), F.lit(1.0)).alias("left")))
        store(f"contexts-{order}", left, F.col("left"))
        grams = level.select("code").distinct().select("code", everywhere).join(level, ["code", "lang"], "left")
        grams = grams.withColumn("context", F.shiftright("code", _CHAR_BITS)).join(
            left.withColumnRenamed("code", "context"), ["context", "lang"])
        if lower is None:
            grams = grams.withColumn("short_p", F.lit(_UNSEEN))
        else:
            grams = grams.withColumn("short", F.col("code").bitwiseAND((1 << _CHAR_BITS * (order - 1)) - 1)).join(
                lower.select(F.col("code").alias("short"), "lang", F.col("p").alias("short_p")), ["short", "lang"])
        own = F.greatest(F.coalesce("n", F.lit(0)) - _DISCOUNT, F.lit(0.0)) / F.coalesce("total", F.lit(1))
        lower = scratch.write(f"p-{order}", grams.select("code", "lang", (own + F.col("left") * F.col("short_p")).alias("p")))
        store(f"grams-{order}", lower, F.col("p"))
    return models


def _predict(stored: StoredModels):
    def run(batches):
        models = stored.load()
        for batch in batches:
            names, scores, costs = [], [], []
            for _, grams, offsets in _grams(batch.column("text")):
                total = np.zeros((len(offsets) - 1, len(models.langs)))
                for low in range(0, len(grams), _SCORED):
                    logs = np.zeros((min(_SCORED, len(grams) - low) + 1, len(models.langs)))
                    np.cumsum(models.log_probabilities(grams[low : low + _SCORED]), axis=0, dtype=np.float64, out=logs[1:])
                    ends = np.clip(offsets - low, 0, len(logs) - 1)
                    total += logs[ends[1:]] - logs[ends[:-1]]
                sizes = np.diff(offsets)
                if not models.langs:
                    names += [None] * len(sizes)
                    scores += [0.0] * len(sizes)
                    costs += [None] * len(sizes)
                    continue
                cost = -total / np.maximum(sizes, 1)[:, None]
                best = cost.argmin(1)
                low = cost[np.arange(len(cost)), best]
                share = 1 / np.exp(-(cost - low[:, None]) * np.minimum(sizes, 50)[:, None]).sum(1)
                for k, size in enumerate(sizes.tolist()):
                    names.append(models.langs[best[k]] if size else None)
                    scores.append(float(share[k]) if size else 0.0)
                    costs.append(float(low[k]) if size else None)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang": pa.array(names, pa.string()),
                                   "score": pa.array(scores, pa.float64()), "cross_entropy": pa.array(costs, pa.float64())})

    return run


def predict_languages(docs: DataFrame, models: StoredModels) -> DataFrame:
    """``(doc_id, lang, score, cross_entropy)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``lang`` is null for a text that is null or has no letter.  ``score`` compares the
    language with the others, from 0 to 1.  ``cross_entropy`` is per character, in nats.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _predict(models), "doc_id long, lang string, score double, cross_entropy double")


def rejection_limits(labelled: DataFrame, models: StoredModels, keep: float = 0.995) -> dict[str, float]:
    """For each language the cross-entropy that the share ``keep`` of its own texts stays
    within.  ``labelled`` is ``(doc_id, lang, text)``, best of texts that the models did not learn
    from; a language that none of them has gets the limit of all together.  A text beyond the
    limit of its predicted language is probably in none of them."""
    found = predict_languages(labelled, models).where("lang is not null")
    rows = found.rollup("lang").agg(F.percentile_approx("cross_entropy", keep).alias("most")).collect()
    most = {r.lang: r.most for r in rows if r.most is not None}
    return {lang: most.get(lang, most[None]) for lang in models.langs} if most else {}
