"""Exact copies by progressive refinement: texts are grouped by length, then by the hash of
their beginning, and only where several remain together by the hash of the whole text.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.workspace import Scratch

#: Characters of the normalised text that the second step compares.
HEAD_CHARS = 256


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def _repeated(keys: DataFrame, *columns: str) -> DataFrame:
    """The rows whose values in ``columns`` occur more than once."""
    several = keys.groupBy(*columns).agg(F.count("*").alias("rows_alike")).where("rows_alike > 1")
    return keys.join(several.select(*columns), list(columns), "left_semi")


def exact_copies(docs: DataFrame, all_digests: bool = False) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``
    (``doc_id``, ``text``).

    Texts are equal when they are identical without ASCII white space; null counts as empty.
    Of equal texts the one with the most characters stays, white space included, then the
    one with the smallest id.  ``text_sha256`` is the digest of the normalised text; unless
    ``all_digests`` asks for it everywhere, only texts that the first two steps could not
    tell apart are read again for one, and it is null for the others.  Rows that repeat an
    id are copies of each other and share its verdict.
    """
    scratch = Scratch(docs.sparkSession, "exact-copies")
    text = normalised(F.col("text"))
    read = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), text.alias("plain"))
    cheap = ["doc_id", "chars", F.char_length("plain").alias("length"), F.xxhash64(F.substring("plain", 1, HEAD_CHARS)).alias("head")]
    digest = F.sha2("plain", 256).alias("text_sha256")
    keys = scratch.write("keys", read.select(*cheap, *([digest] if all_digests else [])))
    alike = _repeated(_repeated(keys, "length"), "length", "head")
    if not all_digests:
        again = alike.select("doc_id").distinct()
        alike = scratch.write("alike", read.join(again, "doc_id", "left_semi").select("doc_id", "chars", digest))
        digests = alike.groupBy("doc_id").agg(F.first("text_sha256").alias("text_sha256"))
        keys = keys.join(digests, "doc_id", "left")
    first = F.min(F.struct((-F.col("chars")).alias("order"), "doc_id"))["doc_id"]
    groups = alike.groupBy("text_sha256").agg(first.alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    # as a stored table the groups are small enough to be sent to every task, or adaptive execution
    # splits the many copies of one text; behind an aggregate it could not
    groups = scratch.write("groups", groups)
    found = ["doc_id", F.coalesce("first_id", "doc_id").alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
             F.coalesce(F.col("first_id") == F.col("doc_id"), F.lit(True)).alias("kept"), "text_sha256"]
    alone = keys.where("text_sha256 is null").select("*", *[F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in ("first_id", "copies")])
    return keys.where("text_sha256 is not null").join(groups, "text_sha256", "left").select(*found).unionByName(alone.select(*found))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when exact copies of a text go."""
    gone = exact_copies(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
