"""Top-k reports: global and per group, with ties broken by a stated order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once (TakeOrderedAndProject),
    so only k rows per partition ever move; numbering happens on those k rows.
    """
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", spread: int = 64, spread_key: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k within the group.

    A group can be large (one key holding a third of all rows), so rows are first ranked
    inside ``spread`` hash slices of each group and only each slice's top k go on to the
    final ranking: no task ever sorts more than one slice or ``spread * k`` rows of a group.
    """
    k = int(k)
    key = F.col(spread_key) if spread_key else F.concat_ws("\u0001", *[c for c in df.columns if c not in group])
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(int(spread))))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    pre = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
