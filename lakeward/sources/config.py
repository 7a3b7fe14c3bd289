"""Configuration files as small DataFrames: the proxy host map and the copy rules.

Both are JSON documents holding one array; file order matters for the host map (a later
entry for the same origin wins), so each entry keeps its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOST_MAP_SCHEMA = T.StructType(
    [
        T.StructField(
            "hostmapping",
            T.ArrayType(T.StructType([T.StructField("orig:port", T.StringType()), T.StructField("dest:port", T.StringType())])),
        )
    ]
)

COPY_RULES_SCHEMA = T.StructType(
    [
        T.StructField(
            "configelem",
            T.ArrayType(
                T.StructType([T.StructField(n, T.StringType()) for n in ("orig", "dest", "key", "compression", "filter")])
            ),
        )
    ]
)


def read_host_map_json(spark: SparkSession, path: str) -> DataFrame:
    """``(entry_no, orig_hostport, dest_hostport)`` from ``{"hostmapping": [{"orig:port": ..,
    "dest:port": ..}, ...]}``; ``entry_no`` is the 1-based position in the file."""
    doc = spark.read.schema(HOST_MAP_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.posexplode("hostmapping").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("entry_no"),
        F.col("e").getField("orig:port").alias("orig_hostport"),
        F.col("e").getField("dest:port").alias("dest_hostport"),
    )


def read_copy_rules_json(spark: SparkSession, path: str) -> DataFrame:
    """``(rule_id, orig, dest, key, compression, filter)`` from ``{"configelem": [...]}``;
    ``rule_id`` is the 1-based position in the file."""
    doc = spark.read.schema(COPY_RULES_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.posexplode("configelem").alias("pos", "r")).select(
        (F.col("pos") + 1).cast("int").alias("rule_id"),
        *[F.col("r").getField(n).alias(n) for n in ("orig", "dest", "key", "compression", "filter")],
    )
