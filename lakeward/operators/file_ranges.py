"""Copying files of any size by byte ranges.

Tasks read ranges of the source files where they lie, so no file body crosses a shuffle and no
task holds more than a few megabytes.  For a gzipped object each range first becomes a gzip
member of its own; members in a row are one ordinary gzip file.  The pieces of an object are then
written side by side into a file with a temporary name, which gets the object's name once it is
complete.  Object stores have no writes in the middle of an object: there one task sends an
object's pieces in turn.
"""

from __future__ import annotations

import contextlib
import os
import re
import uuid
import zlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.files import object_uri
from lakeward.workspace import Scratch

#: Bytes that are in memory at once.
PIECE = 8 << 20
RANGE = 128 << 20


def opened(place: str, default: str):
    """The file system of ``place`` and the path there; a place without a scheme lies in the
    file system of the URI or folder ``default``."""
    from pyarrow import fs

    scheme, path = re.fullmatch(r"(?s)([a-z][a-z0-9+.-]*://[^/]*|file:)?(.*)", place).groups()
    if scheme is None:
        scheme = re.match(r"([a-z][a-z0-9+.-]*://[^/]*)?", default)[0]
    files, base = fs.FileSystem.from_uri(f"{scheme or ''}/")
    return files, base.rstrip("/") + path


def _pieces(place: str, default: str, start: int, size: int):
    """The bytes of a range, a piece at a time."""
    files, path = opened(place, default)
    with files.open_input_file(path) as source:
        source.seek(start)
        while size:
            piece = source.read(min(PIECE, size))
            if not piece:
                raise EOFError(f"{path} ends {size} bytes before its listed length")
            size -= len(piece)
            yield piece


def _outcomes(work, rows: pd.DataFrame) -> list[tuple]:
    """For each row what the work returns and null, or null and the error."""
    found = []
    for row in rows.itertuples(index=False):
        try:
            found.append((work(row), None))
        except Exception as err:  # one file's failure is recorded, the others go on
            found.append((None, f"{type(err).__name__}: {err}"))
    return found


def _gzip_members(folder: str, default: str):
    """Writes each range as a gzip member and returns where that lies."""
    def work(row):
        member = f"{folder}/{uuid.uuid4().hex}"
        files, path = opened(member, default)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        packer, written = zlib.compressobj(wbits=31), 0
        with files.open_output_stream(path) as out:
            for piece in _pieces(row.path, default, row.start, row.size):
                written += out.write(packer.compress(piece))
            written += out.write(packer.flush())
        return member, written

    def run(batches):
        for rows in batches:
            found = _outcomes(work, rows)
            members = [member or (None, 0) for member, _ in found]
            yield rows.assign(path=[m[0] for m in members], start=0, size=[m[1] for m in members], error=[e for _, e in found])

    return run


@contextlib.contextmanager
def _written_at(place: str, default: str, offset: int):
    files, path = opened(place, default)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    if files.type_name == "local":
        with os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb", buffering=0) as out:
            out.seek(offset)
            yield out
    else:
        with files.open_output_stream(path) as out:
            yield out


def _fill(default: str):
    """Writes each row's ranges in turn to its temporary file, from the row's offset on."""
    def work(row):
        with _written_at(row.temporary, default, row.offset) as out:
            for part in row.ranges:
                for piece in _pieces(part["path"], default, part["start"], part["size"]):
                    view = memoryview(piece)
                    while len(view):
                        view = view[out.write(view) or len(view) :]

    def run(batches):
        for rows in batches:
            yield rows[["target", "temporary"]].assign(error=[e for _, e in _outcomes(work, rows)])

    return run


def _finish(default: str):
    """Gives complete files their names and removes incomplete ones."""
    def work(row):
        files, temporary = opened(row.temporary, default)
        if row.error is None:
            files.move(temporary, opened(row.target, default)[1])
        elif files.get_file_info(temporary).is_file:
            files.delete_file(temporary)

    def run(batches):
        for rows in batches:
            late = [e for _, e in _outcomes(work, rows)]
            yield rows[["target"]].assign(error=[first or e for first, e in zip(rows["error"], late, strict=True)])

    return run


def join_ranges(ranges: DataFrame, default: str, scratch: Scratch) -> DataFrame:
    """``(target, error)`` after each ``target`` file was written from its ``ranges``
    ``(target, part, path, start, size)`` in the order of ``part``; what was there is replaced.

    A target appears under its name only when it is complete.  All ranges of a local or mounted
    target are written at the same time.
    """
    tag, tasks = uuid.uuid4().hex, int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one = F.struct("path", "start", "size")
    remote = F.col("target").rlike("^(?!file:)[a-z][a-z0-9+.-]*:")
    earlier = Window.partitionBy("target").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    apart = placed.where(~remote).select("target", "offset", F.array(one).alias("ranges"))
    # an array here has one small entry for each range of a file, never its bytes
    whole = placed.where(remote).groupBy("target").agg(F.sort_array(F.collect_list(F.struct("part", one.alias("range")))).alias("all")).select(
        "target", F.lit(0).cast("long").alias("offset"), F.col("all.range").alias("ranges"))
    work = apart.unionByName(whole).withColumn("temporary", F.concat("target", F.lit(f".part-{tag}")))
    filled = scratch.write("filled", work.repartition(tasks).mapInPandas(_fill(default), "target string, temporary string, error string"))
    complete = filled.groupBy("target", "temporary").agg(F.max("error").alias("error"))
    return scratch.write("joined", complete.mapInPandas(_finish(default), "target string, error string"))


def copy_by_ranges(plan: DataFrame, target_root: str, range_bytes: int = RANGE) -> DataFrame:
    """Copies the planned files (``path``, ``length``, ``bucket``, ``object_key``, ``gzip``) to
    ``target_root/bucket/object_key`` and returns the plan with ``status`` and ``error``.

    ``copied`` says that the whole object is there.  Rows without a bucket, and those whose
    ``blocked`` column, if there is one, names a reason, fail; so does a file that has become shorter
    than its ``length``.  Each destination must come from one row at most.  The copy is done when
    this returns; its statuses are stored, so reading them copies nothing again.
    """
    spark = plan.sparkSession
    scratch, default = Scratch(spark, "copy-by-ranges"), object_uri(spark, "/")
    root = object_uri(spark, target_root).rstrip("/")
    blocked = F.col("blocked") if "blocked" in plan.columns else F.lit(None).cast("string")
    rows = scratch.write("plan", plan.withColumns({
        "reason": F.when(F.col("bucket").isNull() | F.col("object_key").isNull(), "rule names no bucket").otherwise(blocked),
        "target": F.concat(F.lit(f"{root}/"), "bucket", F.lit("/"), "object_key")}).drop("blocked"))
    last = F.greatest(F.ceil(F.col("length") / range_bytes).cast("long") - 1, F.lit(0))
    ranges = rows.where("reason is null").select("target", "gzip", "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part"))
    ranges = ranges.select("target", "gzip", "part", "path", (F.col("part") * range_bytes).alias("start"),
                           F.least(F.lit(range_bytes), F.col("length") - F.col("part") * range_bytes).alias("size"))
    plain, packed = ranges.where("not gzip").drop("gzip"), ranges.where("gzip").drop("gzip")
    schema = "target string, part long, path string, start long, size long"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = Scratch(spark, "gzip-members")
    packed = members.write("members", packed.repartition(tasks).mapInPandas(
        _gzip_members(object_uri(spark, members.folder("bytes")), default), f"{schema}, error string"))
    lost = packed.where("error is not null").groupBy("target").agg(F.max("error").alias("error"))
    ready = packed.drop("error").join(lost, "target", "left_anti")
    joined = join_ranges(plain.unionByName(ready), default, scratch).unionByName(lost)
    done = scratch.write("statuses", rows.join(joined, "target", "left").withColumn("error", F.coalesce("reason", "error")).withColumn(
        "status", F.when(F.col("error").isNull(), "copied").otherwise("failed")).drop("target", "reason"))
    members.clear()
    scratch.discard("plan", "filled", "joined")
    return done
