import os

import pytest
from pyspark.sql import functions as F

from lakeward.llm import jobs
from lakeward.llm.mixing import mix_sources, permuted, source_targets, word_places
from lakeward.workspace import Scratch
from tests.conftest import data_root
from tests.helpers import plan_text


def plain_targets(sizes, weights, most=3.0):
    """Shares by weight; what exceeds a cap is shared again among the others until none does."""
    capped, left = {}, set(sizes)
    while True:
        rest = sum(sizes.values()) - sum(capped.values())
        total = sum(weights[s] for s in left)
        over = {s: most * sizes[s] for s in left if rest * weights[s] / total > most * sizes[s]}
        if not over:
            return capped | {s: rest * weights[s] / total for s in left}
        capped, left = capped | over, left - set(over)


def test_permuted_is_a_permutation(spark):
    sizes = [1, 2, 3, 5, 12, 257, 4096, 5000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", F.explode(F.expr("sequence(0L, n - 1)")).alias("i"))
    for turn in (1, 2):
        found = rows.select("n", "i", permuted(F.col("i"), F.col("n"), F.lit(turn)).alias("to")).collect()
        for n in sizes:
            assert sorted(r.to for r in found if r.n == n) == list(range(n))
        assert sum(r.to == r.i for r in found if r.n == 5000) < 20


def test_targets(spark):
    sizes = {"a": 10, "b": 1000, "c": 7, None: 300, "d": 0, "e": 5}
    weights = {"a": 5, "b": 2, "c": 1, None: 5, "d": 2, "e": 1}
    placed = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = {r.source: r.target for r in source_targets(placed, given).collect()}
    assert found == pytest.approx(plain_targets(sizes, weights))
    assert {r.source: r.target for r in source_targets(placed, given.where("source = 'b'")).collect()}["a"] == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_are_taken_by_weight(spark, scale):
    query = jobs.mixed_documents(spark, os.path.join(data_root(), scale))
    rows, again = query.collect(), jobs.mixed_documents(spark, os.path.join(data_root(), scale)).collect()
    assert sorted(rows) == sorted(again)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    taken = {}
    for r in rows:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(n - target) <= max(0.01 * target, 3) for (_, target), n in taken.items())
    assert "Python" not in plan_text(query) and "Pandas" not in plan_text(query) and "Arrow" not in plan_text(query)


def test_mix_in_detail(spark):
    texts = [("a", "w " * 1000), ("a", None), ("a", ""), ("b", "x"), (None, "y\x0bz " * 40), ("b", "q " * 5), ("c", " ")]
    docs = spark.createDataFrame([(k, s, t, 0) for k, (s, t) in enumerate(texts)] + [(0, "a", "w " * 3, 0)],
                                 "doc_id long, source string, text string, block int")
    scratch = Scratch(spark, "test-mix")
    placed = word_places(docs, scratch)
    assert {r.doc_id: r["size"] for r in placed.collect()} == {0: 1000, 1: 0, 2: 0, 3: 1, 4: 80, 5: 5, 6: 0}
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 1.0)], "source string, weight double")
    spans = mix_sources(placed, source_targets(placed, weights), scratch, block_words=16, shard_slots=8).collect()
    uses = {}
    for r in spans:
        for k in range(r.first_word, r.first_word + r.words):
            uses[r.doc_id, k] = uses.get((r.doc_id, k), 0) + 1
    assert {n for (d, _), n in uses.items() if d in (3, 4, 5)} == {3}  # small sources stop at three times their size
    assert {n for (d, _), n in uses.items() if d == 0} == {1}
    assert sum(r.words for r in spans) == pytest.approx(1086, abs=2)
    slots = {(r.shard, r.slot) for r in spans}
    assert slots == {(k // 8, k % 8) for k in range(len(slots))}
    assert len({r.shard for r in spans if r.source is None}) > 1
    empty = word_places(docs.where("doc_id < 0"), scratch)
    assert mix_sources(empty, source_targets(empty, weights), scratch).count() == 0
