"""Keyed record lookups: one key, a table of requested keys, or a stream of them.

Keys match exactly (case, leading zeros, white space and Unicode form all matter); a null
key never matches.  A batch lookup keeps every request, with ``found`` and null record
columns for misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_one(table: DataFrame, key_col: str, key) -> DataFrame:
    """The rows whose ``key_col`` equals ``key``; none for a missing or null key.

    An equality on a literal is pushed down to the Parquet scan, which skips row groups
    whose statistics exclude the key.
    """
    if key is None:
        return table.where(F.lit(False))
    return table.where(F.col(key_col) == F.lit(str(key)))


def lookup_many(requests: DataFrame, table: DataFrame, key_col: str, record_cols=None) -> DataFrame:
    """Every request row with ``found`` and the matching record's columns (null on a miss).

    ``table``'s key must be unique for one row per request.  Requests without a key go
    around the join, so that they never meet in one task; a key with very many requests is
    split by adaptive execution.  A streaming ``requests`` gives a stream-static join.
    """
    record_cols = [c for c in (record_cols or table.columns) if c != key_col]
    right = table.select(F.col(key_col).alias("_hit_key"), *record_cols)
    keyed = requests.where(F.col(key_col).isNotNull())
    joined = keyed.join(right, keyed[key_col] == right["_hit_key"], "left").select(
        *[keyed[c] for c in requests.columns], F.col("_hit_key").isNotNull().alias("found"), *[right[c] for c in record_cols])
    missing = requests.where(F.col(key_col).isNull()).select(
        *requests.columns, F.lit(False).alias("found"), *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in record_cols])
    return joined.union(missing)


def lookup(table: DataFrame, keys, on: str, record_cols=None) -> DataFrame:
    """Records by exact key: ``keys`` is one key value (rows of ``table``, none on a miss),
    or a DataFrame -- batch or streaming -- of requests with an ``on`` column (every
    request kept, with ``found``).  A streaming ``keys`` gives a stream-static join."""
    if isinstance(keys, DataFrame):
        return lookup_many(keys, table, on, record_cols)
    return lookup_one(table, on, keys)
