import collections
import random

from lakeward.llm.spellings import count_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(counts):
    """The expected rows, from comparing all pairs of words."""
    found, form = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        form[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[w] = len(others)
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, found[w], counts.get(form[w])))
    return rows


def test_variants_equal_comparing_all_pairs(spark):
    r = random.Random(3)
    words = {"".join(r.choice("abcdé") for _ in range(r.randint(1, 7))): r.randint(1, 60) for _ in range(700)}
    long = "".join(r.choice("abcdefgh") for _ in range(5000))
    words |= {long: 9, long[:-1]: 4, long[1:]: 2, "x" + long[1:]: 1, "中文字": 5, "中文": 1, "😀a": 3, "a": 70, "ab": 140, "abc": 300}
    table = spark.createDataFrame([*words.items(), (None, 5), ("", 4)], "word string, n long").repartition(5)
    rows = spelling_variants(table).collect()
    assert len(rows) == len(words) and set(map(tuple, rows)) == plain_variants(words)
    assert spelling_variants(table.where("n < 0")).count() == 0


def test_large_blocks_are_cut(spark):
    words = {"".join(x): 1 + k % 7 for k, x in enumerate(
        (a, b, c, d, e) for a in "agm" for b in "agms" for c in "agmsy" for d in "agmsy" for e in "agmsy")}
    assert len(words) == 1500  # all letters are of one class, so these words share a block
    assert set(map(tuple, spelling_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect())) == plain_variants(words)


def test_count_words(spark):
    texts = ["Straße straße STRAßE", None, "", "Été été", "don't abcde1abcde ABCDE", "hello " * 3000, "éabcd ÉABCD"]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    assert dict(count_words(docs).collect()) == {"straße": 3, "abcde": 3, "hello": 3000}
    assert dict(count_words(docs, 3, 1).collect()) == collections.Counter(
        {"straße": 3, "abcde": 3, "hello": 3000, "Été": 1, "été": 1, "don": 1, "éabcd": 1, "Éabcd": 1})
