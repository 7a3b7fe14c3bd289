"""Grouping similar items without comparing all pairs: candidate pairs from shared keys,
and connected components of the verified links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.workspace import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, root)`` for every id in the links ``(a, b)``; ids that links connect, directly
    or through others, share a root.

    Distributed union-find by contraction: each round an id joins the neighbour (or itself)
    that comes first in an order drawn anew for the round, and the links between the merged
    ids go on to the next round.  The number of ids falls by a constant factor a round, also
    on long chains.  Minima are taken before the shuffle, so a much linked id costs its
    task one row for each other task.
    """
    edges = scratch.write("edges", links.select("a", "b").where("a <> b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(steps))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = F.min(F.struct(F.xxhash64("b", turn).alias("rank"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a", turn).alias("rank"), F.col("a").alias("id"))
        step = scratch.write("step", both.groupBy("a").agg(best.alias("best")).select(
            F.col("a").alias("id"), F.least("best", own)["id"].alias("root")))
        left = step.select(F.col("id").alias("a"), F.col("root").alias("ra"))
        right = step.select(F.col("id").alias("b"), F.col("root").alias("rb"))
        edges = scratch.write("edges", edges.join(left, "a").join(right, "b").where("ra <> rb").select(
            F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
        steps.append(step)
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root")).where(F.lit(False))
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("id").alias("root"), F.col("root").alias("end"))
        found = step.join(later, "root", "left").select("id", F.coalesce("end", "root").alias("root"))
    return scratch.write("components", found)


def pairs_through_centres(posts: DataFrame) -> DataFrame:
    """Candidate pairs ``(a, b)`` of ids that share a key, each id only with one centre of
    the key: the id with the smallest ``rank``.  As many pairs as posts at most.

    ``posts`` is ``(key, id, rank)``.
    """
    centres = posts.groupBy("key").agg(
        F.min(F.struct("rank", "id"))["id"].alias("centre"), F.count("*").alias("n")).where("n > 1")
    return posts.join(centres, "key").where("id <> centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def pairs_across(posts: DataFrame, found: DataFrame) -> DataFrame:
    """The candidate pairs ``(key, a, b)`` that can still join two components: both ids
    share the key and ``found`` (``(id, root)``) has them in different components.

    Where the posts have a ``size`` and the ``largest`` size of a partner, both must suit each
    other.  Within a component no pair is formed, so a large group of similar items that is
    already connected costs no more than its posts.
    """
    if "size" not in posts.columns:
        posts = posts.withColumns({"size": F.lit(0), "largest": F.lit(0)})
    placed = posts.join(found, "id", "left").select("key", "id", "size", "largest", F.coalesce("root", "id").alias("root"))
    smallest = posts.groupBy("key").agg(F.min("size").alias("least"))
    placed = placed.join(smallest, "key").where("least <= largest").drop("least")
    open_keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    placed = placed.join(open_keys.select("key"), "key", "left_semi")
    groups = placed.groupBy("key", "root").agg(F.min("size").alias("size"), F.max("largest").alias("largest"))
    other = groups.select("key", F.col("root").alias("root_b"), F.col("size").alias("size_b"), F.col("largest").alias("largest_b"))
    facing = groups.join(other, "key").where("root < root_b and size <= largest_b and size_b <= largest").select("key", "root", "root_b")
    first = placed.select("key", "root", F.col("id").alias("x"), "size", "largest")
    second = placed.select("key", F.col("root").alias("root_b"), F.col("id").alias("y"), F.col("size").alias("size_y"), F.col("largest").alias("largest_y"))
    return facing.join(first, ["key", "root"]).join(second, ["key", "root_b"]).where("size <= largest_y and size_y <= largest").select(
        "key", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
