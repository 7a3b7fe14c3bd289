import math
import random
import statistics

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.operators import median as M
from lakeward.plans import median_jobs as MJ
from lakeward.workspace import cut_lineage
from tests.helpers import duck


def brute(values):
    seen, out = [], []
    for v in values:
        if v is not None:
            seen.append(v)
        out.append(None if not seen else float(statistics.median(seen)) if len(seen) % 2 else (sorted(seen)[len(seen) // 2 - 1] + sorted(seen)[len(seen) // 2]) / 2)
    return out


CASES = [
    ([12, 4, 5, 3, 8, 7], [12.0, 8.0, 5.0, 4.5, 5.0, 6.0]),
    ([1, 2, 3, 4, 5], [1.0, 1.5, 2.0, 2.5, 3.0]),
    ([5, 4, 3, 2, 1], [5.0, 4.5, 4.0, 3.5, 3.0]),
    ([2, 2, 2, 2], [2.0, 2.0, 2.0, 2.0]),
    ([-3, -2, 10, 0], [-3.0, -2.5, -2.0, -1.0]),
    ([7], [7.0]),
    ([None, 4, None, 6], [None, 4.0, 4.0, 5.0]),
]


@pytest.mark.parametrize("values,expected", CASES)
def test_known_sequences(values, expected):
    assert M.running_medians(values) == expected


@given(st.lists(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), max_size=60))
@settings(max_examples=200, deadline=None)
def test_heaps_match_brute_force(values):
    assert M.running_medians(values) == brute(values)


def test_no_overflow():
    big = 9 * 10**18
    assert M.running_medians([big, big + 2]) == [float(big), float(big + 1)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, g string, v long")


def _random_rows(seed, n=1500):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "b", "B", None])
        v = rnd.choice([None, rnd.randint(-3, 3), rnd.randint(-10**9, 10**9), 2**63 - 1 - rnd.randint(0, 3), -(2**63)])
        rows.append((i * 3 + rnd.randint(0, 2), g, v))
    return rows


def _expected(rows, keyed):
    out = {}
    groups = {}
    for seq, g, v in sorted(rows):
        groups.setdefault(g if keyed else 0, []).append((seq, v))
    for items in groups.values():
        for (seq, _), m in zip(items, M.running_medians([v for _, v in items])):
            out[seq] = m
    return out


@pytest.mark.parametrize("block_rows", [1_000_000, 100])
@pytest.mark.parametrize("keyed", [True, False])
def test_blocks_match_two_heaps(spark, block_rows, keyed):
    rows = _random_rows(7)
    df = _frame(spark, rows)
    got = M.running_median(df, "v", "seq", ["g"] if keyed else [], block_rows=block_rows)
    got = {r.seq: r.median for r in got.collect()}
    assert got == _expected(rows, keyed)


def test_short_blocks(spark):
    rows = _random_rows(13, n=1200)
    got = M.running_median(_frame(spark, rows), "v", "seq", ["g"], block_rows=1)
    assert {r.seq: r.median for r in got.collect()} == _expected(rows, True)


@given(st.lists(st.one_of(st.none(), st.integers(-5, 5), st.integers(-(2**63), 2**63 - 1)), max_size=60), st.integers(0, 60))
@settings(max_examples=200, deadline=None)
def test_block_needs_only_the_middle_of_what_came_before(values, cut):
    earlier = sorted(v for v in values[:cut] if v is not None)
    bins = pd.DataFrame({"_v": [str(v) for v in earlier], "_n": 1, "_below": 0, "_h": len(earlier)})
    halves = M._earlier_halves(bins, sum(v is not None for v in values[cut:]))
    assert len(halves.low) + len(halves.high) <= len(values) - min(cut, len(values)) + 2
    assert M.running_medians(values[cut:], halves) == brute(values)[cut:]


def test_no_rows(spark):
    assert M.running_median(_frame(spark, []), "v", "seq", ["g"]).collect() == []
    assert M.exact_median(_frame(spark, []), "v", ["g"]).collect() == []


def test_exact_median_matches_sorting(spark):
    rows = _random_rows(11)
    got = {r.g: (r.n_values, r.median) for r in M.exact_median(_frame(spark, rows), "v", ["g"]).collect()}
    for g in {r[1] for r in rows}:
        vals = [v for _, gg, v in rows if gg == g and v is not None]
        s = sorted(vals)
        n = len(s)
        exp = None if n == 0 else float(s[n // 2]) if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
        assert got[g] == (n, exp)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (MJ.running_median_by_feed, MJ.RUNNING_MEDIAN_BY_FEED_SQL, "seq_no"),
        (MJ.running_median_sequence, MJ.RUNNING_MEDIAN_SEQUENCE_SQL, "seq_no"),
        (MJ.running_median_hot_feed, MJ.RUNNING_MEDIAN_HOT_FEED_SQL, "seq_no"),
        (MJ.running_median_event_order, MJ.RUNNING_MEDIAN_EVENT_ORDER_SQL, "seq_no"),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_jobs_match_sql(spark, job, sql, key, scale):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{scale}"
    got = {r[key]: r["median"] for r in job(spark, data_dir).collect()}
    position = 1 if sql.strip().startswith("SELECT feed") else 0
    exp = {r[position]: r[-1] for r in duck(data_dir, ["number_feed"], sql)}
    assert set(got) == set(exp)
    bad = [k for k in got if not _close(got[k], exp[k])]
    assert not bad, bad[:5]


def test_final_and_approx(spark, sf001):
    final = {r.feed: (r.n_values, r.median) for r in MJ.feed_median_final(spark, sf001).collect()}
    exp = {r[0]: (r[1], r[2]) for r in duck(sf001, ["number_feed"], MJ.FEED_MEDIAN_FINAL_SQL)}
    assert set(final) == set(exp)
    for f in final:
        assert final[f][0] == exp[f][0] and _close(final[f][1], exp[f][1])
    values = {}
    for feed, v in duck(sf001, ["number_feed"], "SELECT feed, v FROM number_feed WHERE v IS NOT NULL"):
        values.setdefault(feed, []).append(v)
    for r in MJ.feed_median_approx(spark, sf001).collect():
        s = sorted(values.get(r.feed, []))
        assert r.n_values == len(s)
        if not s:
            assert r.approx_median is None
            continue
        n = len(s)
        ranks = [i + 1 for i, x in enumerate(s) if x == r.approx_median]
        assert any(abs(rk - n / 2) <= 0.01 * n + 1 for rk in ranks)


def test_groups_of_one_and_of_many_blocks(spark):
    import random as rnd_mod

    rnd = rnd_mod.Random(21)
    rows = [(i, "big" if i % 7 else "small", rnd.choice([None, rnd.randint(-50, 50)])) for i in range(700)]
    df = _frame(spark, rows)
    got = M.running_median(df, "v", "seq", ["g"], block_rows=60)
    assert {r.seq: r.median for r in got.collect()} == _expected(rows, True)


def test_numbered_rows_are_read_three_times(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def store(df):
        stored = cut_lineage(df)
        return stored.mapInArrow(counted, stored.schema) if "_has" in df.columns else stored

    rows = _random_rows(5, n=1000)
    got = M.running_median(_frame(spark, rows), "v", "seq", ["g"], block_rows=100, store=store).collect()
    assert {r.seq: r.median for r in got} == _expected(rows, True)
    assert read.value == 3 * len(rows)  # for the sizes of blocks, for earlier values and for the medians


def test_values_that_no_later_block_needs_are_not_counted(spark):
    plans = []

    def store(df):
        if "_last" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(df)

    rows = _random_rows(6, n=600)
    got = M.running_median(_frame(spark, rows), "v", "seq", ["g"], block_rows=60, store=store).collect()
    assert {r.seq: r.median for r in got} == _expected(rows, True)
    assert len(plans) == 1 and plans[0].index("Aggregate") < plans[0].index("Join")  # left out first, then counted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checkpoints_match_sql(spark, scale):
    from tests.conftest import data_root
    from tests.helpers import assert_same_rows

    data_dir = f"{data_root()}/{scale}"
    got = MJ.feed_running_median_checkpoints(spark, data_dir).collect()
    assert_same_rows(got, duck(data_dir, ["number_feed"], MJ.FEED_RUNNING_MEDIAN_CHECKPOINTS_SQL))
