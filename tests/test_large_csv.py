"""Files cut into many byte ranges give the rows that reading them whole gives."""

import random

import pytest

from lakeward.operators.large_csv import read_large_csv
from lakeward.operators.reshape import read_wide_csv
from tests.helpers import assert_same_rows


@pytest.fixture()
def small_ranges(spark):
    """Byte ranges of a few dozen bytes, so that records lie across several."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "48")
    spark.conf.set(names[1], "1")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def _quoted(rnd):
    text = "".join(rnd.choice(['""', "\n", ",", "a", "é", " ", "\n\n"]) for _ in range(rnd.choice([0, 2, 9, 60])))
    return f'"{text}"'


def _plain(rnd):
    # a quote within a value that does not begin with one is text
    return rnd.choice(["", "7", " x ", "007", 'five" pipe', "a\"b\"c"])


def _file(path, seed, rows, end="\n"):
    rnd = random.Random(seed)
    lines = ['"device",note,"seen\nat"']
    for _ in range(rows):
        lines.append(",".join([str(rnd.randint(1, 9)), *(rnd.choice([_quoted, _plain])(rnd) for _ in range(2))]))
        if rnd.random() < 0.1:
            lines.append("")
    with open(path, "w", newline="") as f:
        f.write(end.join(lines) + rnd.choice(["", end]))


def test_same_rows_as_whole_files(spark, scratch, small_ranges):
    for i in range(4):
        _file(f"{scratch}/{i}.csv", i, [90, 1, 0, 40][i])
    got, expected = read_large_csv(spark, scratch), read_wide_csv(spark, scratch)
    assert got.columns == expected.columns
    assert expected.count() == 131
    assert_same_rows(got.collect(), expected.collect())


def test_carriage_returns_and_blank_lines(spark, scratch, small_ranges):
    with open(f"{scratch}/a.csv", "w", newline="") as f:
        f.write('\r\nid,note,at\r\n1,"two\r\nlines",x\r\n\r\n2,,"y"\r\n')
    rows = [tuple(r) for r in read_large_csv(spark, f"{scratch}/a.csv").collect()]
    assert sorted(rows) == [("1", "two\r\nlines", "x"), ("2", None, "y")]


def test_one_file_is_read_by_many_tasks(spark, scratch, small_ranges):
    _file(f"{scratch}/a.csv", 5, 60)
    assert spark.read.text(f"{scratch}/a.csv").rdd.getNumPartitions() > 8
    read = read_large_csv(spark, f"{scratch}/a.csv")
    read.collect()
    assert "ReusedExchange" in read._jdf.queryExecution().executedPlan().toString()
