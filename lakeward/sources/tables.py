"""Parquet tables under one data folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet``, projected to ``columns`` so that the scan reads only those."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger=None,
                 schema=None) -> DataFrame:
    """Read table ``name`` as a stream of arriving Parquet files with a declared schema.

    A table stored as a folder streams that folder; a table stored as one file streams the
    files of ``data_dir`` with exactly that name.  The schema is the table's current one
    (or ``schema``), fixed for the life of the stream, never inferred per batch.
    """
    path = table_path(data_dir, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
