"""Jobs over user records (``user_items``, keyed by ``userId``) and requested lookups
(``user_gets``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.times import utc_date
from lakeward.operators.distinct import distinct_estimate
from lakeward.operators.lookup import lookup_many, lookup_one
from lakeward.operators.ranking import top_k
from lakeward.sources.record_store import store_records, stored_records
from lakeward.sources.tables import read_table
from lakeward.workspace import new_output_dir

ITEMS, GETS = "user_items", "user_gets"
RECORD_COLUMNS = ["display_name", "email", "plan", "created_at", "credit", "attributes"]

# the record of user 0000000042
USER_LOOKUP_SINGLE_SQL = f"SELECT * FROM {ITEMS} WHERE userId = '0000000042'"

# every request with its record or a miss
USER_LOOKUP_BATCH_SQL = f"""
SELECT g.get_id, g.userId, i.userId IS NOT NULL AS found, i.display_name, i.email, i.plan,
       i.created_at, i.credit, i.attributes
FROM {GETS} g LEFT JOIN {ITEMS} i ON g.userId = i.userId
"""

# requests, hits, misses and null keys per UTC day
LOOKUP_HIT_RATE_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', g.requested_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE i.userId IS NOT NULL) AS found,
       count(*) FILTER (WHERE g.userId IS NOT NULL AND i.userId IS NULL) AS missing,
       count(*) FILTER (WHERE g.userId IS NULL) AS null_keys
FROM {GETS} g LEFT JOIN {ITEMS} i ON g.userId = i.userId GROUP BY 1
"""

# the twenty most requested keys and whether each exists
TOP_REQUESTED_USERS_SQL = f"""
WITH c AS (SELECT userId, count(*) AS requests FROM {GETS} WHERE userId IS NOT NULL GROUP BY 1
           ORDER BY requests DESC, userId LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, userId) AS INTEGER) AS rank, c.userId, requests,
       EXISTS (SELECT 1 FROM {ITEMS} i WHERE i.userId = c.userId) AS found
FROM c
"""


def user_lookup_single(spark: SparkSession, data_dir: str, key="0000000042") -> DataFrame:
    """The whole record of one user, or no rows."""
    return lookup_one(read_table(spark, data_dir, ITEMS), "userId", key)


def _requests_with_records(spark, data_dir, extra=()):
    gets = read_table(spark, data_dir, GETS, ["get_id", "userId", *extra])
    return lookup_many(gets, read_table(spark, data_dir, ITEMS), "userId", RECORD_COLUMNS)


def user_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested key with its record; misses and null keys kept with ``found`` false."""
    return _requests_with_records(spark, data_dir).select("get_id", "userId", "found", *RECORD_COLUMNS)


def user_lookup_stored(spark: SparkSession, data_dir: str, table: str | None = None, buckets: int = 16) -> DataFrame:
    """:func:`user_lookup_batch` from records that lie in buckets of their key.

    ``table`` names a catalog table that :func:`~lakeward.sources.record_store.store_records` wrote
    before, so that many batches of requests share it; without one the records are stored first.
    """
    if table is None:
        table = f"user_records_{uuid.uuid4().hex}"
        store_records(read_table(spark, data_dir, ITEMS), table, "userId", buckets, new_output_dir(spark, "user_records"))
    gets = read_table(spark, data_dir, GETS, ["get_id", "userId"])
    return stored_records(gets, table, "userId", RECORD_COLUMNS).select("get_id", "userId", "found", *RECORD_COLUMNS)


def lookup_hit_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day split into found, missing and null-key lookups."""
    gets = read_table(spark, data_dir, GETS, ["userId", "requested_at"])
    hits = lookup_many(gets, read_table(spark, data_dir, ITEMS, ["userId"]), "userId", [])
    return hits.groupBy(utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("found"), 1)).alias("found"),
        F.count(F.when(F.col("userId").isNotNull() & ~F.col("found"), 1)).alias("missing"),
        F.count(F.when(F.col("userId").isNull(), 1)).alias("null_keys"),
    )


def top_requested_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested keys (ties by key text) and whether a record exists.

    Only the k winners are checked against the records, through a broadcast of k keys.
    """
    gets = read_table(spark, data_dir, GETS, ["userId"]).where(F.col("userId").isNotNull())
    counts = gets.groupBy("userId").agg(F.count(F.lit(1)).alias("requests"))
    winners = top_k(counts, [F.col("requests").desc(), F.col("userId").asc()], k)
    existing = read_table(spark, data_dir, ITEMS, ["userId"]).join(
        F.broadcast(winners.select("userId")), "userId", "left_semi"
    ).withColumn("found", F.lit(True))
    return winners.join(existing, "userId", "left").select(
        "rank", "userId", "requests", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def requested_users_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day and an estimate of the distinct keys requested that day."""
    gets = read_table(spark, data_dir, GETS, ["userId", "requested_at"]).withColumn(
        "day", utc_date(F.col("requested_at"))
    )
    return distinct_estimate(gets, ["day"], "userId", "approx_users",
                             extra_aggs=[F.count(F.lit(1)).alias("requests")])
