"""Exact running medians of a stream, per key or over the whole stream, without a state
that holds a key's whole history in one task.

The history lies in an index of value ranges with counts (:mod:`lakeward.streaming.rank_index`).
A micro-batch reads from it only the ranges that its medians can reach, so its cost follows the
batch and not the history.  It is then an ordinary running median whose sequences begin with
that history (:mod:`lakeward.operators.median`).

Outputs and index are written per batch id with overwrite, so a batch replayed after a
failure replaces its own files; the stream's checkpoint keeps the source offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.median import BLOCK_ROWS, group_text, running_median
from lakeward.streaming.rank_index import RANGE_ROWS, RankIndex
from lakeward.streaming.sinks import trigger_of
from lakeward.workspace import Scratch


def median_batch(batch: DataFrame, batch_id: int, value: str, order_by: list, keys: list, index: RankIndex,
                 out_dir: str, block_rows: int = BLOCK_ROWS) -> None:
    """Emit the running medians of one micro-batch and add its values to the index."""
    scratch = Scratch(batch.sparkSession, "median-batch")
    keyed = batch.select(group_text(keys).alias("_k"), F.col(value).cast("long").alias("v"))
    history = index.around_middle(keyed.groupBy("_k").agg(F.count("v").alias("b")), batch_id, scratch)
    history = history.select(F.col("_k").alias("_grp"), F.col("v").alias("_v"), F.col("n").alias("_n"))
    done = running_median(batch, value, order_by, keys, block_rows=block_rows, history=history,
                          store=lambda df: scratch.write("numbered", df))
    done.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    index.add(keyed.where("v IS NOT NULL").groupBy("_k", "v").agg(F.count("*").alias("n")), batch_id)
    scratch.clear()


def start_windowed_running_median(sdf: DataFrame, value: str, order_by, keys, out_dir: str, hist_dir: str,
                                  checkpoint: str, every: str | None = None, range_rows: int = RANGE_ROWS):
    """Start the stream; each row is emitted once, on arrival, with its key's median so far
    (one sequence for the whole stream when ``keys`` is empty).  ``hist_dir`` keeps the index and
    belongs to the ``checkpoint``: both are new, or both from the same stream."""
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = [keys] if isinstance(keys, str) else list(keys)
    index = RankIndex(sdf.sparkSession, hist_dir, range_rows)

    def each(batch: DataFrame, batch_id: int) -> None:
        # one micro-batch is read several times; keep it for the batch's duration only
        batch.persist()
        try:
            median_batch(batch, batch_id, value, order_by, keys, index, out_dir)
        finally:
            batch.unpersist()

    return sdf.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger_of(every)).start()


def start_global_running_median(sdf: DataFrame, value: str, order_by, out_dir: str, hist_dir: str,
                                checkpoint: str, every: str | None = None):
    """:func:`start_windowed_running_median` over the whole stream as one sequence."""
    return start_windowed_running_median(sdf, value, order_by, [], out_dir, hist_dir, checkpoint, every)


def read_medians(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All emitted rows."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).parquet(out_dir).drop("batch")
