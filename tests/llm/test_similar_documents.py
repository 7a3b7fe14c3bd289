"""Near-copy groups against a comparison of all pairs."""

import random
import re

from lakeward.llm.similar_documents import one_of_each_group, similar_documents


def shingles(text):
    fold = {c: c + 32 for c in range(65, 91)}
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(fold)) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compare_all(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {(i, len(s), find(i)) for i, s in sets}


def made_up_rows(seed, n=220):
    """Made-up documents: edited copies, shared passages, chains of versions and odd texts."""
    r = random.Random(seed)

    def word():
        return "".join(r.choice("abcdefgh") for _ in range(r.randint(1, 5)))

    passage = [word() for _ in range(60)]
    base = [[word() for _ in range(r.choice([3, 6, 20, 60, 150]))] for _ in range(20)]
    texts = [None, "", " \t\n", "one", "One", "a b c d", "A  B\tc d", "é É", "x " * 9000]
    while len(texts) < n:
        words = list(r.choice(base))
        for _ in range(r.choice([0, 0, 1, 1, 2, 3, 5])):
            words[r.randrange(len(words))] = word()
        if r.random() < 0.3:
            words += passage
        base.append(words)
        texts.append(r.choice([" ", "\n"]).join(words))
    ids = r.sample(range(10 * n), n)
    return list(zip(ids, texts, strict=True))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        assert {tuple(r) for r in similar_documents(docs).collect()} == compare_all(rows)


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, a long, n int, root int")
    assert similar_documents(docs).count() == 0
    assert one_of_each_group(docs).columns == docs.columns


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, 1), (7, text + " end", 2), (9, "other", None), (10, None, 4)], "doc_id long, text string, root int")
    assert sorted(one_of_each_group(docs).collect()) == [(3, text, 1), (9, "other", None), (10, None, 4)]
