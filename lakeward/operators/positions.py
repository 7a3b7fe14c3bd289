"""Positions of rows within groups in a given order, computed without putting a group in
one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside a single task, which
fails the moment one group holds a large share of the data.  Here the rows are range-
partitioned on ``(group, order)`` instead, so a large group spans many tasks; each task
numbers its own slice and a small table of per-slice totals turns the local numbers into
group-wide ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.workspace import cut_lineage


def _same(a: pd.Series, b: pd.Series) -> np.ndarray:
    both_null = (a.isna() & b.isna()).to_numpy()
    with np.errstate(invalid="ignore"):
        eq = (a == b).to_numpy(dtype=bool, na_value=False)
    return eq | both_null


def _slice_numbers(group_cols: list, flag_col: str | None):
    def run(batches):
        last, carry_i, carry_c = None, 0, 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            n = len(pdf)
            change = np.zeros(n, dtype=bool)
            for c in group_cols:
                change[1:] |= ~_same(pdf[c].iloc[1:].reset_index(drop=True), pdf[c].iloc[:-1].reset_index(drop=True))
            continues = last is not None and all(
                (pd.isna(last[c]) and pd.isna(pdf[c].iloc[0])) or last[c] == pdf[c].iloc[0] for c in group_cols
            )
            change[0] = not continues
            run_id = np.cumsum(change)
            idx = np.arange(n)
            starts = pd.Series(idx).groupby(run_id).transform("min").to_numpy()
            flags = pdf[flag_col].fillna(0).astype("int64").to_numpy() if flag_col else np.ones(n, "int64")
            csum = np.cumsum(flags)
            local_i = idx - starts
            local_c = csum - (csum - flags)[starts]
            if continues:
                first = run_id == run_id[0]
                local_i = local_i + np.where(first, carry_i, 0)
                local_c = local_c + np.where(first, carry_c, 0)
            last = {c: pdf[c].iloc[-1] for c in group_cols}
            carry_i, carry_c = int(local_i[-1]) + 1, int(local_c[-1])
            yield pdf.assign(_li=local_i.astype("int64"), _lc=local_c.astype("int64"))

    return run


_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def integral_as_text(df: DataFrame, keep=()):
    """Cast integral columns (except ``keep``) to text so they cross into pandas exactly.

    Arrow turns a nullable ``bigint`` into float64 in pandas, which silently rounds values
    beyond 2**53.  Returns the converted DataFrame and a function restoring the types.
    """
    original = {f.name: f.dataType for f in df.schema.fields}
    moved = [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGRAL) and f.name not in keep]
    converted = df.select(*[F.col(c).cast("string").alias(c) if c in moved else F.col(c) for c in df.columns])

    def restore(out: DataFrame) -> DataFrame:
        return out.select(*[F.col(c).cast(original[c]).alias(c) if c in moved else F.col(c) for c in out.columns])

    return converted, restore


def group_key(group_cols) -> "F.Column":
    """One column standing for the group: a struct of the group columns (null-safe in joins
    and windows), or a constant when there are none."""
    return F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0)


#: ``monotonically_increasing_id`` has the row's place within its slice in this many low bits.
PLACE_BITS = 33


def sorted_slices(df: DataFrame, order: list, store=cut_lineage) -> DataFrame:
    """``df`` sorted over the whole cluster, with ``_id`` rising in that order.

    Each task holds one slice, with a number of its own in the high bits of ``_id`` and the
    rows' places from 0 in the low :data:`PLACE_BITS`.  The slices are written once, since a
    second evaluation could draw other borders.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return store(ranged.withColumn("_id", F.monotonically_increasing_id()))


def number_rows(df: DataFrame, group_cols: list, order: list, flag_col: str | None = None,
                index_col: str = "_idx", count_col: str = "_cnt", partitions: int | None = None) -> DataFrame:
    """Adds ``index_col`` (0-based position of the row within its group by ``order``) and
    ``count_col`` (the sum of ``flag_col`` -- a boolean or a non-negative integer weight --
    over the rows at or before it; without ``flag_col`` the 1-based position).

    ``order`` must be unique within a group for positions to be deterministic.  The rows
    are range-partitioned on ``(group, order)``; each task numbers its slice in Arrow
    batches and per-slice totals (one row per task and group) become offsets.  The
    numbered slices are written to the shared checkpoint folder once, so reading the
    result again is a scan plus a broadcast join.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id())
    text, restore = integral_as_text(ranged, keep=[flag_col] if flag_col else [])
    schema = T.StructType(text.schema.fields + [T.StructField("_li", T.LongType()), T.StructField("_lc", T.LongType())])
    # The slices are written once: slice ids and local numbers then come from one range
    # exchange, whose sampled bounds a second evaluation would not be guaranteed to repeat.
    local = cut_lineage(restore(text.mapInPandas(_slice_numbers(list(group_cols), flag_col), schema)))
    local = local.withColumn("_gk", group_key(group_cols))
    totals = local.groupBy("_pid", "_gk").agg((F.max("_li") + 1).alias("_n"), F.max("_lc").alias("_c"))
    w = Window.partitionBy("_gk").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        "_gk",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_oc"),
    ).where(F.col("_on") > 0)
    # Only the first group of a slice can continue from earlier slices, so at most one
    # offset row per slice is non-zero: a bound of ``n`` rows, safe to broadcast.
    out = local.join(F.broadcast(offsets), ["_pid", "_gk"], "left")
    return out.withColumn(index_col, F.coalesce(F.col("_on"), F.lit(0)) + F.col("_li")).withColumn(
        count_col, F.coalesce(F.col("_oc"), F.lit(0)) + F.col("_lc")
    ).drop("_pid", "_li", "_lc", "_on", "_oc", "_gk")
