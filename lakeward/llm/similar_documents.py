"""Groups of near-copies: documents whose sets of five-word shingles have a Jaccard
similarity of at least 0.8, found exactly with prefix filters under several token orders.

Two similar sets share a token among the first few of each set under *any* common order of
all tokens, so a pair that lacks one under any of the orders used here is never compared.
All orders put rare tokens first.  A token that only one set holds cannot be shared: such
tokens fill most prefixes, and a set whose prefix holds nothing else has no candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm import scan
from lakeward.llm.graph import components, pairs_across, pairs_through_centres
from lakeward.llm.sharing import keys_of_several
from lakeward.workspace import Scratch

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Token orders whose prefixes a pair must share.
ORDERS = 3


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    values = scan.byte_values(fold_case=True)
    for _, data, offsets in scan.text_slices(column):
        found = scan.words(data, offsets, scan.NOT_SPACE[data], values)
        grams, first = scan.ngrams(found.hashes, found.first, SHINGLE_WORDS, short=True)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield np.unique(grams[low:high])


def _describe(batches):
    for batch in batches:
        sizes, names = [], []
        for tokens in _sets(batch.column("text")):
            sizes.append(len(tokens))
            names.append(xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                               "set_id": pa.array(names, pa.int64())})


def _distinct_sets(batches):
    """Every set that a batch has, once."""
    for batch in batches:
        told = set()
        for one in _sets(batch.column("text")):
            name = xxhash.xxh3_64_intdigest(one.tobytes()) - (1 << 63)
            if len(one) and name not in told:
                told.add(name)
                yield one, np.full(len(one), name)


def _shared_token_sets(texts: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, n, tokens)``: each distinct set's size and those of its tokens that other sets
    hold too, as ``(holders, token)``, rarest first."""
    shared = scratch.write("shared", keys_of_several(texts, _distinct_sets).select(
        F.col("key").alias("token"), F.col("id").alias("set_id")))
    holders = shared.groupBy("token").agg(F.count("*").alias("holders"))
    tokens = shared.join(holders, "token").groupBy("set_id").agg(
        F.sort_array(F.collect_set(F.struct("holders", "token"))).alias("tokens"))
    sizes = sets.groupBy("set_id").agg(F.first("n_shingles").alias("n"))
    return scratch.write("sets", tokens.join(sizes, "set_id").select(F.col("set_id").alias("id"), "n", "tokens"))


def _posts(sets: DataFrame) -> DataFrame:
    """``(key, id, rank, size, largest)``: the shared tokens in each set's prefix, under every order.

    A set of n tokens shares at least 0.8 n of them with any similar set, so one of the first
    n - ceil(0.8 n) + 1 is shared.  Tokens that no other set holds take the first places.
    The first order is by exact number of holders; the others draw a new order within each
    doubling of that number.  The set with the fewest tokens of its own ranks first.
    ``largest`` is the size of the largest set that can still be similar when this token is the
    first shared one.
    """
    alone = F.col("n") - F.size("tokens")
    room = F.greatest(F.lit(0), F.col("n") - F.expr(f"({SIMILAR_PERCENT} * n + 99) div 100") + 1 - alone).cast("int")
    orders = ["transform(tokens, t -> t.token)"] + [
        f"""transform(sort_array(transform(tokens, t -> struct(
                length(bin(t.holders)) AS doubling, xxhash64(t.token, {k}) AS drawn, t.token AS token))), t -> t.token)"""
        for k in range(1, ORDERS)
    ]
    keys = [F.expr(f"""transform(slice({tokens}, 1, room), (t, i) -> struct(struct({k} AS turn, t AS token) AS key,
                (100 + {SIMILAR_PERCENT}) * (size(tokens) - i) div {SIMILAR_PERCENT} - n AS largest))""")
            for k, tokens in enumerate(orders)]
    return sets.withColumn("room", room).where("room > 0").select(
        F.explode(F.concat(*keys)).alias("post"), "id", alone.alias("rank"), F.col("n").alias("size")).select("post.*", "id", "rank", "size")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar, by the exact size of their intersection."""
    held = F.transform("tokens", lambda t: t["token"])
    first = sets.select(F.col("id").alias("a"), F.col("n").alias("na"), held.alias("ta"))
    second = sets.select(F.col("id").alias("b"), F.col("n").alias("nb"), held.alias("tb"))
    both = F.size(F.array_intersect("ta", "tb"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").where(
        100 * both >= SIMILAR_PERCENT * (F.col("na") + F.col("nb") - both)).select("a", "b")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are what ASCII white space separates, A-Z lower-cased.  A text of fewer than five
    words is one shingle; a text without words, or null, has none and is similar to nothing.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included.  Repeated rows are copies of each other; other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "similar-documents")
    described = scratch.write("described", docs.select("doc_id", "text").mapInArrow(
        _describe, "doc_id long, n_shingles long, set_id long"))
    sets = _shared_token_sets(docs.select("text"), described, scratch)
    scratch.discard("shared")
    posts = scratch.write("posts", _posts(sets))
    close = scratch.write("links", _similar(pairs_through_centres(posts.where("key.turn = 0")), sets))
    placed = components(close, scratch)
    candidates = pairs_across(posts, placed).groupBy("a", "b").agg(
        F.count_distinct("key.turn").alias("turns")).where(F.col("turns") == ORDERS)
    more = scratch.write("more", _similar(candidates, sets))
    if not more.isEmpty():
        placed = components(close.unionByName(more), scratch)
    scratch.discard("sets", "posts")
    smallest = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"), F.count("*").alias("copies"))
    smallest = smallest.join(placed.withColumnRenamed("id", "set_id"), "set_id", "left")
    group = smallest.where("root is not null").groupBy("root").agg(F.min("low").alias("lowest"))
    named = smallest.where("root is not null or copies > 1").join(group, "root", "left").select(
        "set_id", F.coalesce("lowest", "low").alias("component_id"))
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that are near-copies of a document with a smaller id."""
    found = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")
