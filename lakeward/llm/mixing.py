"""Mixing sources to target weights: how often each part of a corpus is trained on.

The words of each source are packed into blocks of one length.  The mix has as many slots as the
targets need blocks.  Its output shards draw their slots from all of them, so that each shard's
numbers of blocks by source are a multinomial draw under the condition that the totals meet the
targets.  A source's slots go round its blocks, each time in a new pseudorandom order, and a join
by block number brings the documents in.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.workspace import Scratch

#: Documents whose places are summed up in one sorted group.
_GROUP = 100_000
#: Slots that one row stands for until they are spread over the cluster.
_CHUNK = 1 << 16


def permuted(index: Column, size: Column, turn: Column) -> Column:
    """The place of ``index`` in a pseudorandom order of the numbers below ``size``; each
    ``turn`` has an order of its own.

    A number is two digits, ``index = high * low_size + low``, and each digit is shifted in turn
    by a hash of the other, which can be undone.  The digits cover a few numbers from ``size``
    on; those are permuted again until one below it comes.
    """
    high_size = F.ceil(F.sqrt(size)).cast("long")
    low_size = F.ceil(size / high_size).cast("long")

    def shifted(x: Column, digit: Column) -> Column:
        high, low = F.floor(x / low_size), x % low_size
        by_high = high * low_size + (low + F.pmod(F.xxhash64(high, turn, digit), low_size)) % low_size
        by_low = (high + F.pmod(F.xxhash64(low, turn, digit), high_size)) % high_size * low_size + low
        return F.when(digit % 2 == 0, by_high).otherwise(by_low)

    def once(x: Column) -> Column:
        return F.aggregate(F.array(*map(F.lit, range(6))), x, shifted)

    # fewer than sqrt(size) numbers lie outside: 64 in a row are possible only beyond a size of
    # 4,096, where each has a chance under 1/64
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), once(index), lambda x, _: F.when(x < size, x).otherwise(once(x)))


def word_places(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``(doc_id, source, size, start)``: each document's number of words and where it begins
    among the words of its source.  Rows that repeat an id are one document, the longest."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))
    longest = F.max(F.struct("size", "source")).alias("longest")
    sized = scratch.write("sizes", sized.groupBy("doc_id").agg(longest).select("doc_id", "longest.*"))
    groups = 1 + sized.count() // _GROUP
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("total")).select(
        F.col("source").alias("s"), F.col("part").alias("p"),
        F.coalesce(F.sum("total").over(earlier.partitionBy("source").orderBy("part")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("size").over(earlier.partitionBy("source", "part").orderBy("doc_id")), F.lit(0))
    placed = sized.withColumn("inside", inside).join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    return scratch.write("places", placed.select("doc_id", "source", "size", (F.col("base") + F.col("inside")).alias("start")))


def source_targets(placed: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)``: how many words of each source the mix should take.

    The targets share the size of all ``placed`` documents by the ``weights`` (``source``,
    ``weight``), but none exceeds ``most`` times its source; what that leaves goes to the
    others by weight.  Sources without a weight get 0.  All sources pass one task: one row each.
    """
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("s"), F.col("weight").cast("double").alias("weight"))
    found = sizes.join(given, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    cap = F.when(F.col("weight") > 0, most * F.col("source_size")).otherwise(0.0)
    found = found.withColumn("cap", cap).withColumn("filled", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(0.0))
    # sources reach their caps in this order; the share of one unit of weight rises until the first that does not
    order = Window.orderBy("filled", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy())
    spent = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    share = F.when(open_weight > 0, (total - spent) / open_weight)
    found = found.withColumn("share", share).withColumn("unit", F.max("share").over(Window.partitionBy()))
    target = F.coalesce(F.least("cap", F.col("unit") * F.col("weight")), F.lit(0.0))
    return found.select("source", "source_size", target.alias("target"))


def mix_sources(placed: DataFrame, targets: DataFrame, scratch: Scratch, block_words: int = 256, shard_slots: int = 1024,
                seed: int = 1) -> DataFrame:
    """``(shard, slot, source, doc_id, first_word, words)``: the mix as ranges of documents' words.

    ``placed`` comes from :func:`word_places`, ``targets`` from :func:`source_targets`.  Blocks
    have at most ``block_words`` words, and those of one source differ by one at most.  The last
    slot of a source takes only the part of its block that the target needs.  No word comes a
    second time before all others of its source have come once.  The same input and ``seed``
    give the same mix.  Documents without words are not in it.
    """
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    known = targets.where("source_size > 0").withColumn("blocks", blocks).withColumns({
        "short": F.expr("source_size div blocks"), "longer": F.expr("source_size % blocks"),
        "wanted": F.col("target") / F.col("source_size") * F.col("blocks")})
    known = known.withColumn("whole", F.floor("wanted")).withColumn(
        "rest", F.round((F.col("wanted") - F.col("whole")) * F.col("short")).cast("long"))
    known = known.withColumn("slots", F.col("whole") + (F.col("rest") > 0).cast("long"))
    before = Window.orderBy(F.col("source").asc_nulls_last())
    known = known.withColumn("number", F.row_number().over(before)).withColumn("upto", F.sum("slots").over(before)).withColumn(
        "all_slots", F.sum("slots").over(Window.partitionBy()))
    known = scratch.write("sources", known)

    chunks = known.where("slots > 0").select("*", F.explode(F.expr(f"sequence(0, (slots - 1) div {_CHUNK})")).alias("chunk"))
    spread = chunks.repartition(int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "chunk")
    drawn = spread.select("*", F.explode(F.expr(f"sequence(chunk * {_CHUNK}, least(slots, (chunk + 1) * {_CHUNK}) - 1)")).alias("i"))
    place = permuted(F.col("upto") - F.col("slots") + F.col("i"), F.col("all_slots"), F.lit(seed))
    turn = F.xxhash64("number", F.expr("i div blocks"), F.lit(seed))
    slots = drawn.select(
        "number", permuted(F.col("i") % F.col("blocks"), F.col("blocks"), turn).alias("block"), place.alias("place"),
        F.when(F.col("i") < F.col("whole"), F.col("short") + 1).otherwise(F.col("rest")).alias("most"))

    # the first blocks, as many as "longer" says, have one word more than the others
    def block_of(word: str) -> str:
        return f"if({word} < longer * (short + 1), {word} div (short + 1), longer + ({word} - longer * (short + 1)) div short)"

    texts = placed.where("size > 0").withColumnRenamed("source", "s").join(known, F.col("s").eqNullSafe(F.col("source")))
    pieces = texts.select("*", F.explode(F.expr(f"sequence({block_of('start')}, {block_of('(start + size - 1)')})")).alias("block"))
    pieces = pieces.withColumn("opens", F.expr("block * short + least(block, longer)"))
    pieces = pieces.withColumn("closes", F.expr("opens + short + if(block < longer, 1, 0)")).select(
        "number", "block", "source", "doc_id", F.expr("greatest(start, opens) - start").alias("first_word"),
        F.expr("greatest(start, opens) - opens").alias("skipped"),
        F.expr("least(start + size, closes) - greatest(start, opens)").alias("words"))
    return slots.join(pieces, ["number", "block"]).select(
        F.expr(f"place div {shard_slots}").alias("shard"), F.expr(f"place % {shard_slots}").alias("slot"), "source", "doc_id", "first_word",
        F.least("words", F.col("most") - F.col("skipped")).alias("words")).where("words > 0")
