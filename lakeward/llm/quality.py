"""A text quality classifier: logistic regression on hashed word n-grams, trained with
follow-the-regularised-leader updates and scored as sparse dot products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm import scan

#: Weights of the model; n-grams are hashed to them.
BITS = 20
_VALUES = scan.byte_values(fold_case=False)
_SYMBOL = scan.NOT_SPACE & ~scan.ALPHANUMERIC


def _features(column: pa.Array):
    """Weight numbers of each text's words, runs of symbols, and pairs of these, for rows in
    turn as ``(first row, numbers, offsets)``."""
    kind = np.where(scan.ALPHANUMERIC, 1, np.where(_SYMBOL, 2, 0)).astype(np.uint8)
    for row, data, offsets in scan.text_slices(column):
        kinds = kind[data]
        # words and runs of symbols are found apart and put back in their order
        parts = [scan.words(data, offsets, kinds == k, _VALUES) for k in (1, 2)]
        order = np.argsort(np.concatenate([p.starts for p in parts]), kind="stable")
        hashes = np.concatenate([p.hashes for p in parts])[order]
        first = parts[0].first + parts[1].first
        pairs, pair_first = scan.ngrams(hashes, first, 2)
        numbers = np.concatenate([hashes, pairs]) >> np.uint64(64 - BITS)
        owner = np.concatenate([np.repeat(np.arange(len(first) - 1), np.diff(f)) for f in (first, pair_first)])
        order = np.argsort(owner.astype(np.uint16) if len(first) < 65536 else owner, kind="stable")
        yield row, numbers[order].astype(np.int64), first + pair_first


def _extract(batches):
    for batch in batches:
        rows = [numbers[low:high].astype(np.int32).tobytes()
                for _, numbers, offsets in _features(batch.column("text"))
                for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.record_batch({"label": batch.column("label"), "numbers": pa.array(rows, pa.binary())})


def _train(epochs: int, alpha: float, beta: float, l1: float, l2: float):
    """Per-coordinate updates over the labelled texts, one text at a time."""

    def run(batches):
        found = [(y, x) for batch in batches
                 for y, x in zip(batch.column("label").to_pylist(), batch.column("numbers").to_pylist(), strict=True) if len(x)]
        # updates depend on their order, which must not depend on which task was done first
        rows = [(y, np.unique(np.frombuffer(x, np.int32), return_counts=True)) for y, x in sorted(found)]
        z, n, w = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(1 << BITS)
        offset, drawn = 0.0, np.random.default_rng(0)
        for epoch in range(epochs):
            for k in drawn.permutation(len(rows)):
                y, (at, counts) = rows[k]
                x = counts / np.sqrt(counts.sum())
                zi, ni = z[at], n[at]
                wi = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2), 0.0)
                error = 1 / (1 + np.exp(-np.clip(wi @ x + offset, -30, 30))) - y
                g = error * x
                z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * wi
                n[at] = ni + g * g
                offset -= 0.02 * error / (1 + epoch)
        w = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
        yield pa.record_batch({"weights": pa.array([w.astype(np.float32).tobytes()], pa.binary()), "offset": [offset]})

    return run


def train_quality(docs: DataFrame, labels: DataFrame, max_texts: int = 12_000, epochs: int = 3, alpha: float = 0.5,
                  beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and offset from ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``,
    ``label`` 0 or 1).

    Training is sequential, so it gets at most ``max_texts`` labels, drawn by the hash of their
    ids; fewer are used whole.  Rows without a label are left out, and without any label every
    text scores one half.
    """
    known = labels.where("label is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    # so many ids and labels at most, which is what makes them safe to broadcast
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_texts)
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")
    model = drawn.select("text", "label").mapInArrow(_extract, "label double, numbers binary").repartition(1).mapInArrow(
        _train(epochs, alpha, beta, l1, l2), "weights binary, offset double").first()
    if model is None:
        return np.zeros(1 << BITS, np.float32), 0.0
    return np.frombuffer(model.weights, np.float32), model.offset


def _score(shared):
    def run(batches):
        weights, offset = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for _, numbers, offsets in _features(batch.column("text")):
                total = np.concatenate([[0.0], np.cumsum(weights[numbers], dtype=np.float64)])
                sizes = np.maximum(np.diff(offsets), 1)
                scores.append(1 / (1 + np.exp(-np.clip((total[offsets[1:]] - total[offsets[:-1]]) / np.sqrt(sizes) + offset, -30, 30))))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": np.concatenate(scores)})

    return run


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs`` (``doc_id``, ``text``): how likely label 1
    is, from 0 to 1.  A text without words, or null, gets the score of the offset alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, score double")


def _accept(shared, least: float):
    score = _score(shared)

    def run(batches):
        for batch in batches:
            ids = pa.nulls(len(batch), pa.int64())
            scores = next(score([pa.record_batch({"doc_id": ids, "text": batch.column("text")})])).column("score")
            yield batch.filter(pa.compute.greater_equal(scores, least))

    return run


def without_low_quality(docs: DataFrame, model: tuple[np.ndarray, float], least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``least`` or more."""
    return docs.mapInArrow(_accept(docs.sparkSession.sparkContext.broadcast(model), least), docs.schema)
