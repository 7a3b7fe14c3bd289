"""Jobs over integer feeds (``number_feed``: seq_no, feed, produced_at, v)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import median as M
from lakeward.sources.tables import read_table

FEED = "number_feed"

# final exact median per feed
FEED_MEDIAN_FINAL_SQL = f"""
SELECT feed, count(v) AS n_values, CAST(median(CAST(v AS HUGEINT)) AS DOUBLE) AS median FROM {FEED} GROUP BY feed
"""


def running_median_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every row, the exact median of its feed's values so far (seq_no order)."""
    rows = read_table(spark, data_dir, FEED, ["feed", "seq_no", "v"])
    return M.running_median(rows, "v", ["seq_no"], ["feed"]).select("feed", "seq_no", "v", "median")


def running_median_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every row, the exact median of all values so far, the whole table being one
    sequence in seq_no order."""
    rows = read_table(spark, data_dir, FEED, ["seq_no", "v"])
    return M.running_median(rows, "v", ["seq_no"]).select("seq_no", "v", "median")


def running_median_hot_feed(spark: SparkSession, data_dir: str, feed: str = "feed-main") -> DataFrame:
    """Running median of one heavily loaded feed, whose blocks are spread over the cluster."""
    rows = read_table(spark, data_dir, FEED, ["feed", "seq_no", "v"]).where(F.col("feed") == F.lit(feed))
    return M.running_median(rows.select("seq_no", "v"), "v", ["seq_no"]).select("seq_no", "v", "median")


def running_median_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running median per feed in event-time order (produced_at, then seq_no)."""
    rows = read_table(spark, data_dir, FEED, ["feed", "seq_no", "produced_at", "v"])
    return M.running_median(rows, "v", ["produced_at", "seq_no"], ["feed"]).select(
        "feed", "seq_no", "produced_at", "v", "median"
    )


def feed_running_median_checkpoints(spark: SparkSession, data_dir: str, step: int = 10_000) -> DataFrame:
    """An audit of the running medians in a few rows per feed.

    A row belongs to the first multiple of ``step`` at or after its ``seq_no``.  Per feed and
    such checkpoint: its rows, the median of the feed's values up to there, and the smallest
    and largest running median since the checkpoint before.
    """
    checkpoint = (F.col("seq_no") + F.pmod(-F.col("seq_no"), F.lit(step))).alias("checkpoint")
    return running_median_by_feed(spark, data_dir).groupBy("feed", checkpoint).agg(
        F.count("*").alias("n_rows"), F.max(F.struct("seq_no", "median"))["median"].alias("median"),
        F.min("median").alias("min_median"), F.max("median").alias("max_median"))


def feed_median_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of all values of each feed."""
    return M.exact_median(read_table(spark, data_dir, FEED, ["feed", "v"]), "v", ["feed"])


def feed_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """A value within rank error n/accuracy of the middle of each feed, plus the exact count."""
    return M.approx_median(read_table(spark, data_dir, FEED, ["feed", "v"]), "v", ["feed"], accuracy)


# running median per feed over an expanding row frame
RUNNING_MEDIAN_BY_FEED_SQL = f"""
SELECT feed, seq_no, v, CAST(median(CAST(v AS HUGEINT)) OVER (PARTITION BY feed ORDER BY seq_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS median FROM {FEED}
"""

# running median of the whole table as one sequence
RUNNING_MEDIAN_SEQUENCE_SQL = f"""
SELECT seq_no, v, CAST(median(CAST(v AS HUGEINT)) OVER (ORDER BY seq_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS median FROM {FEED}
"""

# running median of feed-main alone
RUNNING_MEDIAN_HOT_FEED_SQL = f"""
SELECT seq_no, v, CAST(median(CAST(v AS HUGEINT)) OVER (ORDER BY seq_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS median FROM {FEED} WHERE feed = 'feed-main'
"""

# running median per feed in event-time order
RUNNING_MEDIAN_EVENT_ORDER_SQL = f"""
SELECT feed, seq_no, produced_at, v, CAST(median(CAST(v AS HUGEINT)) OVER (PARTITION BY feed ORDER BY produced_at, seq_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS median FROM {FEED}
"""

# the last, smallest and largest running median of each feed per 10,000 sequence numbers
FEED_RUNNING_MEDIAN_CHECKPOINTS_SQL = f"""
SELECT feed, CAST(ceil(seq_no / 10000.0) * 10000 AS BIGINT) AS checkpoint, count(*) AS n_rows,
       max({{'s': seq_no, 'm': median}}).m AS median, min(median) AS min_median, max(median) AS max_median
FROM ({RUNNING_MEDIAN_BY_FEED_SQL}) GROUP BY 1, 2
"""
