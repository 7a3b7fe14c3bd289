"""Shared passages against a plain search of every window."""

import random
import re

import pytest

from lakeward.llm.decontamination import shared_passages, without_contaminated


def words(text):
    fold = {c: c + 32 for c in range(65, 91)}
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))


def plain_search(docs, items):
    out = set()
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    for doc, text in docs:
        w = words(text)
        hit, names = set(), set()
        for size in range(1, 14):
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(w[i : i + size])]
        out.add((doc, len(w), len(hit), tuple(sorted(names)), bool(hit) and 20 * len(hit) >= len(w)))
    return out


def made_up_tables(seed):
    """Made-up items and documents that quote them in whole, in part and changed."""
    r = random.Random(seed)

    def text(n):
        return [r.choice(["Ab", "cd", "é", "F1", "gh", "ij", "kl", "mn"]) + str(r.randrange(9)) for _ in range(n)]

    items = [(k, " ".join(text(r.choice([1, 5, 12, 13, 14, 40, 80])))) for k in range(25)]
    items += [(3, items[4][1]), (90, items[5][1] + " end"), (91, None), (92, ""), (93, "?!")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "one")]
    for k in range(4, 150):
        w = text(r.choice([3, 20, 100, 600]))
        for _ in range(r.choice([0, 1, 2, 3])):
            quoted = words(r.choice(items)[1])
            a = r.randrange(len(quoted) + 1)
            w[r.randrange(len(w)) : 0] = quoted[a if r.random() < 0.4 else 0 :]
        docs.append((k, r.choice([" ", "-", ", "]).join(w)))
    return docs, items


def test_shared_words_equal_a_plain_search(spark):
    for seed in (1, 2):
        docs, items = made_up_tables(seed)
        found = shared_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                spark.createDataFrame(items, "item_id long, text string")).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found} == plain_search(docs, items)


def test_longest_match_spans_windows(spark):
    passage = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(["x"] * 30 + passage[5:35] + ["y"] * 9)), (2, " ".join(passage[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    assert {r.doc_id: r.longest_match for r in shared_passages(docs, items).collect()} == {1: 30, 2: 0}
    assert [r.doc_id for r in without_contaminated(docs, items).collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 2)], "doc_id long, text string, n_hit int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert without_contaminated(docs, none).collect() == [(1, "a b", 2)]
    assert shared_passages(docs.limit(0), none).count() == 0


def test_places_of_matches(spark):
    item, other = [f"w{i}" for i in range(40)], [f"v{i}" for i in range(13)]
    texts = {1: ["a", "b", *item[5:25], "c", *item[:13]], 2: item[:12], 3: ["x", *other, *item[20:40]], 4: None}
    docs = spark.createDataFrame([(i, w and " ".join(w)) for i, w in texts.items()], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([("long", " ".join(item)), ("short", " ".join(other))], "item_id string, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in shared_passages(docs, items).collect()}
    assert found == {1: [(2, 20, "long"), (23, 13, "long")], 2: [], 3: [(1, 13, "short"), (14, 20, "long")], 4: []}


def test_pseudonyms_need_a_key(spark, monkeypatch):
    from lakeward.llm.jobs import pseudonymised_documents

    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(KeyError):
        pseudonymised_documents(spark, "unread")
