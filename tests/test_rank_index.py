"""The index of a stream's values: what it returns has the true values at every rank that a
batch's medians can reach, and it opens few files however long the history is."""

import os
import random
from collections import Counter, defaultdict

from lakeward.streaming.rank_index import FAN, RankIndex, batches_in_run, runs_before
from lakeward.workspace import Scratch

LEAST, MOST = -(2**63), 2**63 - 1


def test_runs_hold_every_batch_once():
    for batch in range(1100):
        held = [b for run in runs_before(batch) for b in range(run + 1 - batches_in_run(run), run + 1)]
        assert sorted(held) == list(range(batch))
        assert len(runs_before(batch)) <= (FAN - 1) * 6


def _found(spark, index, batch, added):
    scratch = Scratch(spark, "test")
    found = defaultdict(list)
    rows = index.around_middle(spark.createDataFrame(list(added.items()), "_k string, b long"), batch, scratch).collect()
    for r in sorted(rows, key=lambda r: r.v):
        found[r._k] += [r.v] * r.n
    return found


def _add(spark, index, batch, values):
    counts = [(k, v, n) for (k, v), n in Counter(values).items()]
    index.add(spark.createDataFrame(counts, "_k string, v long, n long"), batch)


def test_values_at_reachable_ranks(spark, scratch):
    rnd = random.Random(4)
    index = RankIndex(spark, f"{scratch}/index", range_rows=3)
    history = defaultdict(list)
    for batch in range(10):
        added = {"hot": rnd.choice([0, 1, 6]), "rare": rnd.choice([0, 2]), "new": 1}
        found = _found(spark, index, batch, added)
        assert {k: len(v) for k, v in found.items()} == {k: len(history[k]) for k in added if history[k]}
        for key, b in added.items():
            h, true = len(history[key]), sorted(history[key])
            first, last = max(1, (h + b + 1) // 2 - b), min(h, (h + b) // 2 + 1)
            assert found[key][first - 1:last] == true[first - 1:last]
        values = [] if batch == 5 else [
            (rnd.choice(["hot", "hot", "hot", "rare", "other"]), rnd.choice([rnd.randint(-4, 4), rnd.randint(-99, 99), LEAST, MOST]))
            for _ in range(rnd.choice([1, 15, 40]))]
        _add(spark, index, batch, values)
        if batch in (2, 3):  # a replayed batch replaces its own values
            _add(spark, index, batch, values)
        for k, v in values:
            history[k].append(v)


def test_far_ranges_are_not_opened(spark, scratch):
    index = RankIndex(spark, f"{scratch}/index", range_rows=10)
    rnd = random.Random(8)
    for batch in range(5):
        _add(spark, index, batch, [("k", rnd.randint(0, 10**6)) for _ in range(300)])
    found = _found(spark, index, 5, {"k": 4})
    assert len(found["k"]) == 1500
    # of 1,500 different values only those of a few ranges come back, the others as two
    assert len(set(found["k"])) <= 60
    # runs that a later one has taken in are gone, but for those that a replay would need
    assert {name for name in os.listdir(f"{scratch}/index/values")} == {"upto=3", "upto=4"}
