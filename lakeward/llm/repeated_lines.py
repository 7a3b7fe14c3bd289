"""Fuzzy line deduplication: of all lines that are nearly the same, one stays.

A line's features are its shingles of eight characters, one from each character on.  To find
candidates it is enough to hash some of them: those that begin with one of a few characters come
first in every line's signature, the others only where these are too few.  Lines with three
hashes in a row in common are candidates, the exact Jaccard similarity of all shingles decides,
and union-find groups the lines that links connect.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.graph import components, pairs_across
from lakeward.workspace import Scratch

SIMILAR_PERCENT = 80
#: A signature has this many hashes; a band starts at each one that two others follow.
SIGNATURE = 12
#: A band that more separate groups of lines share is not compared pair by pair.
CROWDED = 32
#: After its first line, each band's lines are compared with so many others drawn from it.
TURNS = 2

#: What a line needs to be compared at all: a letter or digit.
_WORDED = r"[0-9a-z\x{80}-\x{10FFFF}]"

#: SQL for the hashes of a line's shingles; a line of under eight characters is its own.
_HASHES = r"array_distinct(transform(regexp_extract_all({line}, r'(?s)(?=(.{{8}}|\A.{{1,7}}\z)).', 1), s -> xxhash64(s)))"
#: The same for the shingles that begin with a character that about every seventh letter is.
_SOME = r"array_distinct(transform(regexp_extract_all({line}, r'(?s)(?=([aou0-9\x{{250}}-\x{{10FFFF}}].{{7}}))', 1), s -> xxhash64(s)))"


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, id)`` with lines trimmed and in lower case; null has no lines."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        "doc_id", "line_no", F.lower(F.trim("line")).alias("line")).withColumn("id", F.xxhash64("line"))


def _bands(lines: DataFrame) -> DataFrame:
    """``(key, id)``: the hashes under which each line meets its candidates."""
    # as an array's only element, a value is computed once for all its uses
    least = f"""transform(array({_SOME.format(line='line')}), x -> slice(concat(sort_array(x),
        if(size(x) >= {SIGNATURE}, array(), sort_array(array_except({_HASHES.format(line='line')}, x)))), 1, {SIGNATURE}))"""
    keys = f"""transform({least}, x -> transform(sequence(0, greatest(size(x), 3) - 3),
        i -> xxhash64(get(x, i), get(x, i + 1), get(x, i + 2))))[0]"""
    return lines.select(F.explode(F.expr(keys)).alias("key"), "id")


def _shared(bands: DataFrame) -> DataFrame:
    """``(key, id, low)``: the bands of more than one line, with the smallest id among them."""
    band = Window.partitionBy("key")
    return bands.withColumns({"low": F.min("id").over(band), "high": F.max("id").over(band)}).where("low <> high").drop("high")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose lines in ``texts`` (``id``, ``line``, ``some``) are similar enough.  Those
    with less than half of some shingles in common are not compared on all."""
    def alike(a: str, b: str, percent: int) -> str:
        both = f"size(array_intersect({a}, {b}))"
        return f"{100 + percent} * {both} >= {percent} * (size({a}) + size({b}))"

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        first, second = (texts.select(F.col("id").alias(x), F.col(column).alias(f"{column}_{x}")) for x in "ab")
        return pairs.join(first, "a").join(second, "b")

    near = with_both(pairs.select("a", "b"), "some").where(alike("some_a", "some_b", 50)).select("a", "b")
    sets = f"array(named_struct('a', {_HASHES.format(line='line_a')}, 'b', {_HASHES.format(line='line_b')}))"
    return with_both(near, "line").where(f"exists({sets}, x -> {alike('x.a', 'x.b', SIMILAR_PERCENT)})").select("a", "b")


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """``(key, id)``: of each line's shingles, rarest first, so many that a similar line has one of
    them too.  Shingles of one line alone fill places but are no keys, so lines made from one
    template meet under none of its shingles once their own parts are long enough."""
    tokens = texts.select("id", F.expr(_HASHES.format(line="line")).alias("all")).select("id", F.size("all").alias("n"), F.explode("all").alias("key"))
    holders = tokens.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    sets = tokens.join(holders, "key").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("held"))
    room = f"greatest(0, size(held) - ({SIMILAR_PERCENT} * n + 99) div 100 + 1)"
    return sets.select(F.explode(F.expr(f"slice(held, 1, int({room}))")).alias("x"), "id").select("x.key", "id")


def _through_other_centres(shared: DataFrame, found: DataFrame, turn: int) -> DataFrame:
    """Pairs of each band's lines with one drawn for this ``turn``, where ``found`` has them in
    different groups; so a large family of similar lines grows together without all its pairs."""
    placed = shared.join(found, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    drawn = F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("rank"), "id", "root")).alias("centre")
    centres = placed.groupBy("key").agg(drawn, F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
    return placed.join(centres.where("n > 2 and least <> most"), "key").where("root <> centre.root").select(
        F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def _missed(shared: DataFrame, found: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Candidate pairs in different groups of ``found``."""
    placed = shared.join(found, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    groups = placed.select("key", "root").distinct().groupBy("key").agg(F.count("*").alias("groups")).where("groups > 1")
    placed = scratch.write("open", placed.join(groups, "key"))
    few = pairs_across(placed.where(F.col("groups") <= CROWDED).select("key", "id"), found)
    crowded = placed.where(F.col("groups") > CROWDED).select("id").distinct()
    rare = scratch.write("rare", _rare_shingles(texts.join(crowded, "id", "left_semi")))
    return few.unionByName(pairs_across(rare, found)).select("a", "b").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, group_id, kept)`` for every line of ``docs`` (``doc_id``, ``text``).

    Case and outer spaces do not count.  Lines of a group are equal, or linked by similarities
    of at least 0.8; the first by ``doc_id`` and ``line_no`` stays.  Lines without a letter
    or digit always stay, as do lines that resemble no other.  Null texts have no lines.  Rows
    that repeat a ``doc_id`` share the verdict on each line number.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    lines = _lines(docs.select("doc_id", "text"))
    worded = lines.where(F.col("line").rlike(_WORDED)).select("id", "line")
    shared = scratch.write("shared", _shared(_bands(worded.dropDuplicates(["id"]))))
    texts = worded.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = scratch.write("texts", texts.withColumn("some", F.expr(_SOME.format(line="line"))))
    compared = scratch.write("pairs", shared.where("id <> low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct())
    close = scratch.write("links", _similar(compared, texts))
    found = components(close, scratch)
    for turn in range(TURNS):
        drawn = scratch.write("pairs", _through_other_centres(shared, found, turn).join(compared, ["a", "b"], "left_anti"))
        compared = compared.unionByName(drawn)
        close = close.unionByName(scratch.write(f"links-{turn}", _similar(drawn, texts)))
        found = components(close, scratch)
    missed = _missed(shared, found, texts, scratch).join(compared, ["a", "b"], "left_anti")
    more = scratch.write("more", _similar(missed, texts))
    if not more.isEmpty():
        found = components(close.unionByName(more), scratch)
    worded = F.col("line").rlike(_WORDED).alias("worded")
    places = scratch.write("places", lines.select("doc_id", "line_no", "id", worded))
    place = F.struct("doc_id", "line_no")
    equal = places.where("worded").groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n")).join(found, "id", "left")
    groups = equal.where("root is not null").groupBy("root").agg(F.min("first").alias("lowest"))
    named = equal.where("root is not null or n > 1").join(groups, "root", "left").select(
        "id", F.coalesce("lowest", "first").alias("lowest"), F.coalesce("root", "id").alias("group_id"))
    return places.join(named, "id", "left").select(
        "doc_id", "line_no", F.coalesce("group_id", "id").alias("group_id"),
        (F.col("lowest").isNull() | place.eqNullSafe(F.col("lowest"))).alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each text reduced to its lines that stay; other columns may have any name."""
    gone = repeated_lines(docs).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("lines"))
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    rest = F.expr("array_join(filter(split(text, '\n'), (x, i) -> not array_contains(lines, i)), '\n')")
    packed = packed.join(gone, "doc_id", "left").withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(rest))
    return packed.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
