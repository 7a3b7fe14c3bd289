import random

import pytest

from lakeward.llm.repeated_lines import _missed, _similar, repeated_lines, without_repeated_lines
from tests.helpers import plan_text


def shingles(line):
    return {line[k : k + 8] for k in range(len(line) - 7)} or {line}


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def made_up_line(r, length):
    words = ["".join(r.choice("abcdefghijklmnoprstu") for _ in range(r.randint(2, 9))) for _ in range(length)]
    return " ".join(words)[:length].strip()


def edited(r, line):
    """The line with one to three stretches replaced."""
    for _ in range(r.randint(1, 3)):
        at = r.randrange(len(line))
        line = line[:at] + made_up_line(r, r.randint(1, 6)) + line[at + r.randint(0, 6) :]
    return line.strip()


@pytest.mark.parametrize("low,high", [(30, 60), (60, 128), (128, 200), (200, 600)])
def test_similar_lines_are_found(spark, low, high):
    r = random.Random(low)
    pairs = []
    while len(pairs) < 300:
        a = made_up_line(r, r.randint(low, high))
        b = edited(r, a)
        if a != b and 0.8 <= similarity(a, b) < 0.93:
            pairs.append((a, b))
    docs = spark.createDataFrame([(k, "\n".join(p)) for k, p in enumerate(pairs)], "doc_id long, text string").repartition(4)
    rows = repeated_lines(docs).collect()
    groups = {(x.doc_id, x.line_no): x.group_id for x in rows}
    assert sum(groups[k, 0] == groups[k, 1] for k in range(len(pairs))) >= 0.95 * len(pairs)
    assert len(set(groups.values())) >= len(pairs)  # lines of different pairs stay apart
    assert sum(not x.kept for x in rows) == 2 * len(pairs) - len(set(groups.values()))


def test_groups_equal_comparing_all_pairs(spark):
    r = random.Random(9)
    lines = [made_up_line(r, 90) for _ in range(40)]
    lines += [edited(r, x) for x in lines for _ in range(3)] + ["0123456789abcdef" * 4 + x for x in ("aaaaaaaaaa", "bbbbbbbbbb")]
    root = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j in range(i):
            if similarity(a, lines[j]) >= 0.8:
                root = [root[j] if x == root[i] else x for x in root]
    expected = {k for k in range(len(lines)) if root.index(root[k]) != k}
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    gone = {x.doc_id for x in found.collect() if not x.kept}
    assert gone <= expected and len(gone) >= 0.95 * len(expected)
    assert "Python" not in plan_text(found) and "Pandas" not in plan_text(found)


def test_template_lines_do_not_meet_in_pairs(spark, monkeypatch):
    r = random.Random(2)
    template = made_up_line(r, 120)
    seen = []

    def watched(*args):
        pairs = _missed(*args)
        seen.append(pairs.count())
        return pairs

    monkeypatch.setattr("lakeward.llm.repeated_lines._missed", watched)
    for n in (300, 600):
        lines = [template + made_up_line(r, 60) for _ in range(n)]
        lines[7] = lines[3][:-1] + "#"
        found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
        assert [x.doc_id for x in found if not x.kept] == [7]
    assert seen[1] < 3 * seen[0] + 600


def test_no_pair_is_compared_twice(spark, monkeypatch):
    r = random.Random(5)
    template = made_up_line(r, 120)
    compared = []

    def watched(pairs, texts):
        compared.extend((x.a, x.b) for x in pairs.select("a", "b").collect())
        return _similar(pairs, texts)

    monkeypatch.setattr("lakeward.llm.repeated_lines._similar", watched)
    lines = [template + made_up_line(r, 50) for _ in range(12)]
    assert repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).where("not kept").count() == 0
    assert compared and len(compared) == len(set(compared))


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one line of text\nanother one", 1, "x"), (2, "One line of text ", 2, None)],
                                 "doc_id long, text string, gone_lines int, lines string")
    assert sorted(map(tuple, without_repeated_lines(docs).collect())) == [(1, "one line of text\nanother one", 1, "x"), (2, "", 2, None)]
    assert repeated_lines(docs.where("doc_id > 5")).count() == 0
