"""Bulk file copying driven by rules: which listed files each rule picks up, where each
goes, and the copy itself, done by executors with one status row per file.

A listing is a DataFrame ``(path, modification_time, length[, content])`` such as the
``binaryFile`` source produces.  A rule is ``(rule_id, orig, dest, key, compression,
filter)``: files directly in folder ``orig`` whose base name matches ``filter`` (a Java
regular expression anchored at the start only) are copied to bucket ``dest`` under
``key/<name>``, gzipped when ``compression`` is exactly ``.gz``.
"""

from __future__ import annotations

import gzip
import hashlib
import logging
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


log = logging.getLogger(__name__)

# ---------------------------------------------------------------- listing and rules


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Listing of the files in ``folder`` as ``(path, modification_time, length, content)``.

    ``content`` is read only if a later step selects it.  Spark's file listing skips empty
    files and names starting with ``_`` or ``.``; ``sources.folder`` lists them all.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    df = reader.load(folder)
    return df.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def stream_folder(spark: SparkSession, folder: str, recursive: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New files arriving in ``folder`` as a stream of listing rows
    ``(path, modification_time, length, content)`` (the ``binaryFile`` stream source; each
    path is seen once, so later edits of a file are not picked up again)."""
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    )
    reader = spark.readStream.format("binaryFile").schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def folder_of(path: Column) -> Column:
    """Text of a path before its last slash ('' when it has none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def name_of(path: Column) -> Column:
    """Text of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def current_files(listing: DataFrame) -> DataFrame:
    """Per path, the listed version with the latest ``modification_time``.

    ``max`` over a ``(time, length)`` struct is a single aggregate with partial results on
    the map side; file bodies are not moved.
    """
    latest = listing.groupBy("path").agg(F.max(F.struct("modification_time", "length")).alias("_v"))
    return latest.select("path", F.col("_v.modification_time").alias("modification_time"), F.col("_v.length").alias("length"))


def pattern_is_valid(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression (checked in the JVM)."""
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def bucket_of(dest: Column) -> Column:
    """Text after the first ``//`` of ``dest`` with trailing slashes removed; null when
    there is no ``//`` or nothing is left."""
    pos = F.instr(dest, "//")
    b = F.regexp_replace(dest.substr(pos + 2, F.lit(1 << 30)), "/+$", "")
    return F.when((pos > 0) & (b != ""), b)


def prepared_rules(rules: DataFrame) -> DataFrame:
    """Rules with ``filter_valid``, ``bucket`` and ``gzip`` worked out once."""
    return rules.select(
        "rule_id",
        "orig",
        "dest",
        "key",
        "compression",
        "filter",
        pattern_is_valid(F.col("filter")).alias("filter_valid"),
        bucket_of(F.col("dest")).alias("bucket"),
        F.coalesce(F.col("compression") == ".gz", F.lit(False)).alias("gzip"),
    )


def match_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (rule, file) where the file sits directly in ``orig`` and its name matches.

    ``files`` is a listing of current files; ``rules`` the output of :func:`prepared_rules`.
    The filter is used as it is and its first match must begin the name; rules whose pattern
    does not compile match nothing.
    """
    f = files.withColumn("_folder", folder_of(F.col("path"))).withColumn("name", name_of(F.col("path")))
    r = rules.where(F.col("filter_valid"))
    joined = f.join(r, f["_folder"] == r["orig"])
    matched = F.when(F.col("filter_valid"), F.regexp_instr(F.col("name"), F.col("filter")) == 1)
    return joined.where(F.coalesce(matched, F.lit(False))).drop("_folder")


def plan_copies(matches: DataFrame) -> DataFrame:
    """Destination of each match: ``bucket`` and ``object_key = key/name[.gz]``."""
    return matches.select(
        "rule_id",
        "path",
        "name",
        "length",
        "bucket",
        F.concat(F.col("key"), F.lit("/"), F.col("name"), F.when(F.col("gzip"), F.lit(".gz")).otherwise(F.lit(""))).alias("object_key"),
        "gzip",
        *[c for c in ("modification_time",) if c in matches.columns],
    )


def destination_conflicts(plan: DataFrame) -> DataFrame:
    """Destinations that two or more distinct (rule, path) pairs would write."""
    pairs = plan.select("bucket", "object_key", "rule_id", "path").distinct()
    return (
        pairs.groupBy("bucket", "object_key")
        .agg(F.count(F.lit(1)).alias("sources"), F.sort_array(F.collect_set("path")).alias("paths"))
        .where(F.col("sources") >= 2)
    )


# ---------------------------------------------------------------- copying

COPY_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("gzip", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def object_uri(spark: SparkSession, root: str) -> str:
    """``root`` as executors open it: Hadoop's ``s3a`` is plain ``s3``, and a path without a scheme
    lies in the session's default file system."""
    if root.startswith("/"):
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).toString()
        return root if default.startswith("file:") else default.rstrip("/") + root
    return "s3://" + root.split("://", 1)[1] if root.startswith(("s3a://", "s3n://")) else root


def _target(root_path, bucket, key):
    return f"{root_path.rstrip('/')}/{bucket}/{key}"


def write_object(fs, final_path: str, data: bytes) -> None:
    """Write ``data`` to ``final_path`` through a unique temporary name and a rename, so a
    retried or concurrent task never leaves a half-written object in place."""
    parent = final_path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{final_path}.part-{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    fs.move(tmp, final_path)


def _copy_batches(target_root: str):
    def run(batches):
        from pyarrow import fs as pafs

        filesystem, root_path = pafs.FileSystem.from_uri(target_root)
        for pdf in batches:
            status, error = [], []
            for row in pdf.itertuples(index=False):
                try:
                    if row.blocked:
                        raise ValueError(row.blocked)
                    if row.bucket is None or row.object_key is None:
                        raise ValueError("rule names no bucket")
                    data = bytes(row.content) if row.content is not None else b""
                    if row.gzip:
                        data = gzip.compress(data, mtime=0)
                    write_object(filesystem, _target(root_path, row.bucket, row.object_key), data)
                    status.append("copied")
                    error.append(None)
                except Exception as err:  # one file's failure is recorded, the others go on
                    status.append("failed")
                    error.append(f"{type(err).__name__}: {err}")
            yield pd.DataFrame(
                {
                    "rule_id": pdf["rule_id"],
                    "path": pdf["path"],
                    "length": pdf["length"],
                    "bucket": pdf["bucket"],
                    "object_key": pdf["object_key"],
                    "gzip": pdf["gzip"],
                    "status": status,
                    "error": error,
                }
            )

    return run


def copy_files(manifest: DataFrame, target_root: str, partitions: int | None = None) -> DataFrame:
    """Copy every manifest row to ``target_root/bucket/object_key``; lazily returns statuses.

    ``manifest`` has the plan's columns plus ``content`` and ``blocked`` (a reason not to
    copy, or null).  Each destination must come from one unblocked row (see
    :func:`destination_conflicts`), so no object is written by two tasks.  The bytes travel
    inside executors, never through the driver; ``partitions`` re-spreads the rows by
    destination first when the manifest arrives in too few partitions.
    """
    rows = manifest.select(
        F.col("rule_id").cast("int"), "path", "length", "bucket", "object_key", "gzip", "content", "blocked"
    )
    if partitions:
        rows = rows.repartition(int(partitions), "bucket", "object_key")
    return rows.mapInPandas(_copy_batches(object_uri(manifest.sparkSession, target_root)), COPY_STATUS_SCHEMA)


def _digest_batches(target_root: str):
    def run(batches):
        from pyarrow import fs as pafs

        filesystem, root_path = pafs.FileSystem.from_uri(target_root)

        def digest(row):
            if row.bucket is None or row.object_key is None:
                return None, None
            place = _target(root_path, row.bucket, row.object_key)
            if filesystem.get_file_info(place).type != pafs.FileType.File:
                return None, None
            found, length = hashlib.md5(), 0
            with filesystem.open_input_stream(place, compression="gzip" if row.gzip else None) as source:
                while part := source.read(1 << 20):
                    found.update(part)
                    length += len(part)
            return found.hexdigest(), length

        for pdf in batches:
            found = pd.DataFrame([digest(row) for row in pdf.itertuples(index=False)], columns=["content_md5", "content_length"])
            yield pdf[["bucket", "object_key"]].reset_index(drop=True).join(found.astype({"content_length": "Int64"}))

    return run


def object_digests(plan: DataFrame, target_root: str) -> DataFrame:
    """``(bucket, object_key, content_md5, content_length)``: the MD5 and the number of bytes of
    what each planned object holds, uncompressed, or null without one."""
    return plan.select("bucket", "object_key", "gzip").distinct().mapInPandas(
        _digest_batches(object_uri(plan.sparkSession, target_root)), "bucket string, object_key string, content_md5 string, content_length long")


def with_content(plan: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach each planned version's bytes from the listing.

    Only listing rows of planned versions are kept before repeated listing rows (exact
    copies) are collapsed, so file bodies that are not copied never cross a shuffle.
    """
    keys = plan.select("path", "modification_time").distinct()
    bodies = (
        listing.select("path", "modification_time", "content")
        .join(keys, ["path", "modification_time"], "left_semi")
        .dropDuplicates(["path", "modification_time"])
    )
    return plan.join(bodies, ["path", "modification_time"], "left")


def report_invalid_rules(rules: DataFrame) -> list:
    """Log and return the ids of rules whose filter does not compile (rule lists are small)."""
    bad = [r["rule_id"] for r in rules.where(~F.col("filter_valid")).select("rule_id").collect()]
    if bad:
        log.warning("copy rules with an invalid filter match nothing: %s", bad)
    return bad
