"""Records stored for lookups by key: a catalog table in buckets of the key, sorted within them.

One key is searched in one bucket, and there only in the row groups whose value range and Bloom
filter admit it.  Many keys are brought to the buckets; the records themselves are never shuffled,
however often they are searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.lookup import lookup_many, lookup_one


def store_records(records: DataFrame, table: str, key: str, buckets: int, path: str | None = None) -> None:
    """Write ``records`` as the new catalog table ``table``; fails if it exists.

    Choose so many ``buckets`` that one fits a task: each is one sorted file.  ``path`` is a folder
    on shared storage, by default the table's own in the warehouse.
    """
    writer = (
        records.repartition(buckets, key).write.format("parquet").mode("errorifexists")
        .bucketBy(buckets, key).sortBy(key)
        .option(f"parquet.bloom.filter.enabled#{key}", True)
        # as large as a row group's keys need, not a megabyte each
        .option("parquet.bloom.filter.adaptive.enabled", True)
    )
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def stored_record(spark: SparkSession, table: str, key: str, value) -> DataFrame:
    """The records whose ``key`` equals ``value``, from one bucket; none for a missing or null value."""
    return lookup_one(spark.table(table), key, value)


def stored_records(requests: DataFrame, table: str, key: str, record_cols=None) -> DataFrame:
    """:func:`~lakeward.operators.lookup.lookup_many` from the stored ``table``.

    Each requested key goes to its bucket once; only the records found there then meet the
    requests, so a key with very many requests burdens no bucket.
    """
    keys = requests.where(F.col(key).isNotNull()).select(key).distinct()
    records = requests.sparkSession.table(table)
    if record_cols is not None:
        records = records.select(key, *[c for c in record_cols if c != key])
    return lookup_many(requests, records.join(keys, key, "left_semi"), key, record_cols)
