"""Estimated distinct counts per group, in one pass that sends one sketch per group and task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The sketch has 2**16 buckets: about 0.4% standard error, exact for small groups.
LOG_BUCKETS = 16


def distinct_estimate(df: DataFrame, group: list, value: Column | str, out: str, extra_aggs=()) -> DataFrame:
    """Per group, a null one included: ``out``, about how many distinct non-null ``value``s it
    has, after any ``extra_aggs`` computed in the same pass."""
    value = F.col(value) if isinstance(value, str) else value
    told = F.concat(F.lit("="), value.cast("string"))  # the sketch would leave out empty strings
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(told, LOG_BUCKETS)), F.lit(0))
    return df.groupBy(*group).agg(*extra_aggs, estimate.cast("bigint").alias(out))
