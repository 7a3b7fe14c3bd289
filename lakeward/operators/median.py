"""Exact running and final medians of integer sequences, per key or over everything.

After every row, the running median is the median of the group's non-null values at or
before it in the given order: the middle value for an odd count, the mean of the two
middle values for an even count (computed exactly, then rounded once to a double, so two
values near the ``bigint`` limits cannot overflow).  A null value adds nothing and the
row gets the median so far, or null before the first value.

Each sequence is cut into blocks of consecutive rows.  A block that adds ``b`` values to
``h`` earlier ones can only need the earlier values of the ranks ``[a, z]``, with
``a = max(1, (h+b+1) div 2 - b)`` and ``z = min(h, (h+b) div 2 + 1)``: at most ``b + 2`` of
them.  They are found through bins of neighbouring values: counts per block and bin, summed
over the earlier blocks, tell which bins hold those ranks.  A task then holds one block and
its few bins.  A short sequence is simply one block without earlier values, and a stream's
history is a block before the first.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.positions import PLACE_BITS, integral_as_text, number_rows, sorted_slices
from lakeward.workspace import cut_lineage

#: Rows of a block at least.  Very long sequences get longer blocks, so that the counts per
#: block and bin stay fewer than the rows.
BLOCK_ROWS = 1 << 14
#: Tasks over which the values of one bin, or of one key, are spread in a join.
SPREAD = 16


# ------------------------------------------------------------------ within one block


def mean_of_two(a, b):
    """Exact mean of two integers rounded once to a double (Python integers do not overflow)."""
    return (int(a) + int(b)) / 2


class Halves:
    """The lower and upper half of all values so far, as two heaps.

    Of ``history`` earlier values only those in ``window`` (sorted) are held; ``below`` and
    ``above`` count the others on each side.
    """

    def __init__(self, window=(), below: int = 0, above: int = 0, history: int = 0):
        lower = (history + 1) // 2 - below
        self.low = [-v for v in window[:lower]]
        heapq.heapify(self.low)
        self.high = list(window[lower:])
        self.below, self.above = below, above

    def _sizes(self):
        return self.below + len(self.low), self.above + len(self.high)

    def add(self, v: int) -> None:
        if self.low and v <= -self.low[0]:
            heapq.heappush(self.low, -v)
        else:
            heapq.heappush(self.high, v)
        low, high = self._sizes()
        if low > high + 1:
            heapq.heappush(self.high, -heapq.heappop(self.low))
        elif high > low:
            heapq.heappush(self.low, -heapq.heappop(self.high))

    def median(self):
        low, high = self._sizes()
        if low + high == 0:
            return None
        return float(-self.low[0]) if low > high else mean_of_two(-self.low[0], self.high[0])


def running_medians(values, halves: Halves | None = None) -> list:
    """The running median of one ordered sequence, after what ``halves`` holds (None adds nothing)."""
    halves = halves or Halves()
    out = []
    for v in values:
        if v is not None:
            halves.add(int(v))
        out.append(halves.median())
    return out


def _earlier_halves(earlier: pd.DataFrame, added: int) -> Halves:
    """The state before a block that adds ``added`` values; ``earlier`` holds its bins' values."""
    if earlier.empty:
        return Halves()
    history, rank = int(earlier["_h"].iloc[0]), int(earlier["_below"].min())
    first = max(1, (history + added + 1) // 2 - added)
    last = min(history, (history + added) // 2 + 1)
    window: list[int] = []
    for v, n in sorted(zip(map(int, earlier["_v"]), map(int, earlier["_n"]), strict=True)):
        window += [v] * (min(rank + n, last) - max(rank + 1, first) + 1)
        rank += n
    return Halves(window, first - 1, history - first + 1 - len(window), history)


def _finish_block(value: str, out: str):
    def run(rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_id")
        values = [None if v is None or v != v else int(v) for v in rows[value]]
        halves = _earlier_halves(earlier, sum(v is not None for v in values))
        medians = pd.Series(running_medians(values, halves), index=rows.index, dtype="float64")
        return rows.drop(columns=["_grp", "_block", "_id"]).assign(**{out: medians})

    return run


# ------------------------------------------------------------------ between blocks


def _spread_join(large: DataFrame, small: DataFrame, keys: list, index: str) -> DataFrame:
    """Inner join in which the rows of one key in ``large`` are dealt to several tasks."""
    dealt = large.withColumn("_deal", F.col(index) % SPREAD)
    copies = small.withColumn("_deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return dealt.join(copies, [*keys, "_deal"]).drop("_deal")


def _in_blocks(rows: DataFrame, value: str, block_rows: int, store) -> tuple:
    """``rows`` with their ``_block``; ``(_grp, _block, _b)``, the number of values in each part of a
    block; and the bits of a block's length.

    One pass over the rows counts parts of ``block_rows`` rows.  Only then is it known how long
    the blocks must be, and each is a number of whole parts.
    """
    least = (block_rows - 1).bit_length()
    parts = store(rows.groupBy("_grp", F.shiftright("_id", least).alias("_part")).agg(
        F.min("_id").alias("_id"), F.count("*").alias("_rows"), F.count(value).alias("_b")))
    place = F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)
    total, longest = parts.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.max(place), F.lit(0))).first()
    bits = max(least, math.isqrt(total).bit_length())
    block = F.shiftright("_id", PLACE_BITS) * ((longest >> bits) + 1) + F.shiftright(place, bits)
    return rows.withColumn("_block", block), parts.select("_grp", block.alias("_block"), "_b"), bits


def _earlier_values(rows: DataFrame, parts: DataFrame, value: str, history: DataFrame | None, bits: int, store) -> DataFrame:
    """``(_grp, _block, _v, _n, _below, _h)``: for each block with earlier values, those of the
    bins that its medians can reach, the number of values below these bins and of all."""
    ends = parts.groupBy("_grp").agg((F.min("_block") - 1).alias("_before"), F.max("_block").alias("_last"))
    # nothing comes after a last block; short sequences drop out here.  Only one sequence can go on
    # after a block, so this table has at most a row for each block and stays small
    continued = parts.join(ends, "_grp").where("_block < _last").select("_grp", "_block", "_last").distinct()
    items = rows.where("_has").join(F.broadcast(continued), ["_grp", "_block"]).groupBy(
        "_grp", F.col("_block").alias("_from"), "_last", F.col(value).cast("long").alias("_v")).agg(F.count("*").alias("_n"))
    if history is not None:
        items = items.unionByName(history.join(ends, "_grp").select("_grp", F.col("_before").alias("_from"), "_last", "_v", "_n"))
    ranked = sorted_slices(items, ["_grp", "_v", "_from"], store).withColumn("_bin", F.shiftright("_id", bits))
    cells = ranked.groupBy("_grp", "_bin", "_from", "_last").agg(F.sum("_n").alias("_n"))
    onward = Window.partitionBy("_grp", "_bin").orderBy("_from")
    held = cells.select("_grp", "_bin", F.sum("_n").over(onward).alias("_held"), F.sequence(
        F.col("_from") + 1, F.coalesce(F.lead("_from").over(onward), "_last")).alias("_blocks"))
    block = Window.partitionBy("_grp", "_block")
    bins = held.select("_grp", "_bin", "_held", F.explode("_blocks").alias("_block")).select(
        "*", F.sum("_held").over(block.orderBy("_bin")).alias("_upto"), F.sum("_held").over(block).alias("_h"))
    added = parts.groupBy("_grp", "_block").agg(F.sum("_b").alias("_b"))
    reached = bins.join(added, ["_grp", "_block"]).where(
        "_upto >= greatest(1, (_h + _b + 1) div 2 - _b) AND _upto - _held < least(_h, (_h + _b) div 2 + 1)")
    reached = reached.select("_grp", "_block", "_bin", (F.col("_upto") - F.col("_held")).alias("_below"), "_h")
    return _spread_join(ranked, reached, ["_grp", "_bin"], "_id").where("_from < _block").select(
        "_grp", "_block", F.col("_v").cast("string").alias("_v"), "_n", "_below", "_h")


# ------------------------------------------------------------------ public


def group_text(group_cols) -> "F.Column":
    """The group as exact, null-safe text (JSON of the key columns), or '' without keys."""
    return F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("")


def _names(columns) -> list:
    return [columns] if isinstance(columns, str) else list(columns)


def running_median(df: DataFrame, value: str, order_by, partition_by=(), out: str = "median",
                   block_rows: int = BLOCK_ROWS, history: DataFrame | None = None, store=cut_lineage) -> DataFrame:
    """Every row of ``df`` plus ``out``: the exact running median of ``value`` within its
    ``partition_by`` group in ``order_by`` order (which must be unique within a group).

    ``history`` holds values that came before all rows, as ``(_grp, _v, _n)``: the group's
    :func:`group_text`, a value and how often it came.  ``store`` writes an intermediate table
    and returns it read back.
    """
    keyed = df.withColumn("_grp", group_text(_names(partition_by))).withColumn("_has", F.col(value).isNotNull())
    rows = sorted_slices(keyed, ["_grp", *_names(order_by)], store)
    rows, parts, bits = _in_blocks(rows, value, block_rows, store)
    earlier = _earlier_values(rows, parts, value, history, bits, store)
    text, _ = integral_as_text(rows.select(*df.columns, "_grp", "_block", "_id"), keep=["_block", "_id"])
    schema = T.StructType([text.schema[c] for c in df.columns] + [T.StructField(out, T.DoubleType())])
    blocks = text.groupBy("_grp", "_block").cogroup(earlier.groupBy("_grp", "_block"))
    done = blocks.applyInPandas(_finish_block(value, out), schema)
    return done.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields], out)


def exact_median(df: DataFrame, value: str, partition_by=(), out: str = "median") -> DataFrame:
    """Per group: ``n_values`` (non-null values) and the exact median of ``value``.

    Equal values are counted first.  A distributed sort of the distinct ones gives each the
    ranks that it covers, and those at the middle ranks make the median: no group is ever
    collected, however long it is or often a value repeats.
    """
    group_cols = _names(partition_by)
    keyed = df.withColumn("_grp", group_text(group_cols))
    groups = keyed.groupBy("_grp", *group_cols).agg(F.count(value).alias("n_values"))
    counts = keyed.where(F.col(value).isNotNull()).groupBy("_grp", F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    ranked = number_rows(counts, ["_grp"], [F.col("_v")], "_n", "_i", "_upto")
    middle = _spread_join(ranked, groups.select("_grp", "n_values"), ["_grp"], "_i").where(
        "_upto >= (n_values + 1) div 2 AND _upto - _n < n_values div 2 + 1")
    low, high = (f("_v").cast("decimal(20,0)") for f in (F.min, F.max))
    medians = middle.groupBy("_grp").agg(((low + high) / 2).cast("double").alias(out))
    return groups.join(medians, "_grp", "left").select(*group_cols, "n_values", out)


def approx_median(df: DataFrame, value: str, partition_by=(), size: int = 1024, out: str = "approx_median") -> DataFrame:
    """Per group: ``n_values`` and one of its values, never an average, whose rank is close to
    the middle: within about 0.4% of the group for a sketch of ``size`` 1024."""
    group_cols = _names(partition_by)
    sketches = df.groupBy(*group_cols).agg(
        F.count(value).alias("n_values"), F.kll_sketch_agg_bigint(F.col(value).cast("long"), F.lit(size)).alias("_sketch"))
    middle = F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_bigint("_sketch", F.lit(0.5)))
    return sketches.select(*group_cols, "n_values", middle.alias(out))
