"""Streaming jobs equal their batch forms, also across a stop and a restart from the
checkpoint: the input arrives as two files, the second only after the first run."""

import gzip
import os

import pyarrow.parquet as pq
import pytest


def _split(data_dir, table, scratch, key):
    """Write the table as two files of a table folder; returns (folder, second_file_writer)."""
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    if key:
        t = t.sort_by(key)
    half = t.num_rows // 2
    folder = f"{scratch}/src/{table}.parquet"
    os.makedirs(folder)
    pq.write_table(t.slice(0, half), f"{folder}/part-0.parquet")

    def second():
        pq.write_table(t.slice(half), f"{folder}/part-1.parquet")

    return f"{scratch}/src", second


def _twice(spark, job, data_dir, table, scratch, key=None, **kw):
    src, second = _split(data_dir, table, scratch, key)
    first = job(spark, data_dir, source_dir=src, **kw).count()
    second()
    result = job(spark, data_dir, source_dir=src, **kw)
    assert first < result.count()
    return result


def test_global_median_many_batches(spark, scratch):
    import random

    import pyarrow as pa

    from lakeward.operators.median import running_medians
    from lakeward.streaming.windowed_median import read_medians, start_global_running_median

    rnd = random.Random(3)
    folder = f"{scratch}/feed"
    os.makedirs(folder)
    seq, expected_values = 0, []
    for part in range(5):
        rows = []
        for _ in range(rnd.choice([1, 40, 400])):
            v = rnd.choice([None, rnd.randint(-3, 3), rnd.randint(-10**12, 10**12), 2**63 - 1, -(2**63)])
            rows.append((seq, v))
            expected_values.append(v)
            seq += 1
        table = pa.table({"seq_no": [r[0] for r in rows], "v": pa.array([r[1] for r in rows], pa.int64())})
        pq.write_table(table, f"{folder}/part-{part}.parquet")
        os.utime(f"{folder}/part-{part}.parquet", (1_700_000_000 + part, 1_700_000_000 + part))
    sdf = spark.readStream.schema("seq_no long, v long").option("maxFilesPerTrigger", 1).parquet(folder)
    q = start_global_running_median(sdf, "v", ["seq_no"], f"{scratch}/out", f"{scratch}/hist", f"{scratch}/cp")
    q.awaitTermination()
    schema = spark.createDataFrame([], "seq_no long, v long, median double").schema
    got = {r.seq_no: r.median for r in read_medians(spark, f"{scratch}/out", schema).collect()}
    assert got == dict(enumerate(running_medians(expected_values)))


def _write_parts(folder, parts):
    import pyarrow as pa

    os.makedirs(folder)
    for i, rows in enumerate(parts):
        table = pa.table({
            "seq_no": pa.array([r[0] for r in rows], pa.int64()),
            "feed": pa.array([r[1] for r in rows], pa.string()),
            "v": pa.array([r[2] for r in rows], pa.int64()),
        })
        pq.write_table(table, f"{folder}/part-{i}.parquet")
        # files are picked up in modification-time order
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def _keyed_parts(seed):
    import random

    rnd = random.Random(seed)
    parts, seq = [], 0
    for _ in range(4):
        rows = []
        for _ in range(rnd.choice([5, 200])):
            feed = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "A", "b"])
            v = rnd.choice([None, rnd.randint(-5, 5), rnd.randint(-10**15, 10**15), 2**63 - 1])
            rows.append((seq, feed, v))
            seq += 1
        parts.append(rows)
    return parts


def _keyed_expected(parts):
    from lakeward.operators.median import running_medians

    by_feed = {}
    for rows in parts:
        for seq, feed, v in rows:
            by_feed.setdefault(feed, []).append((seq, v))
    out = {}
    for items in by_feed.values():
        for (seq, _), m in zip(items, running_medians([v for _, v in items])):
            out[seq] = m
    return out


def test_keyed_windowed_median_many_batches(spark, scratch):
    from lakeward.streaming.windowed_median import read_medians, start_windowed_running_median

    parts = _keyed_parts(5)
    _write_parts(f"{scratch}/feed", parts)
    sdf = spark.readStream.schema("seq_no long, feed string, v long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed")
    q = start_windowed_running_median(sdf, "v", ["seq_no"], ["feed"], f"{scratch}/out", f"{scratch}/hist", f"{scratch}/cp",
                                      range_rows=3)
    q.awaitTermination()
    schema = spark.createDataFrame([], "seq_no long, feed string, v long, median double").schema
    got = {r.seq_no: r.median for r in read_medians(spark, f"{scratch}/out", schema).collect()}
    assert got == _keyed_expected(parts)


def test_windowed_median_null_key(spark, scratch):
    from lakeward.streaming.windowed_median import read_medians, start_windowed_running_median

    parts = [[(0, None, 5), (1, "x", 1), (2, None, 3)], [(3, None, 4), (4, "x", None), (5, None, 10)]]
    _write_parts(f"{scratch}/feed", parts)
    sdf = spark.readStream.schema("seq_no long, feed string, v long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed")
    q = start_windowed_running_median(sdf, "v", ["seq_no"], ["feed"], f"{scratch}/out", f"{scratch}/hist", f"{scratch}/cp")
    q.awaitTermination()
    schema = spark.createDataFrame([], "seq_no long, feed string, v long, median double").schema
    got = {r.seq_no: r.median for r in read_medians(spark, f"{scratch}/out", schema).collect()}
    assert got == {0: 5.0, 1: 1.0, 2: 4.0, 3: 4.0, 4: 1.0, 5: 4.5}
