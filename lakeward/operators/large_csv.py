"""CSV files of any size read by many tasks, though quoted values may hold line breaks.

Whether a line begins a record depends on all quotes before it in the file.  But a line can only do
one of four things to a quoted value: leave things as they are, swap open and closed, or end
open or closed in any case.  So each byte range is first read for what it does as a whole, the
few ranges of a file are chained, and then every range knows whether it begins within a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.reshape import read_wide_csv

#: A line of closed values up to a last one that opens and does not close.  Quotes count only at the
#: start of a value; two in a row within one are text.
_OPENS = r'\A(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\z'
_PARSING = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _open_after(rows: DataFrame, onward) -> DataFrame:
    """Adds ``if_closed`` and ``if_open``: whether a value is open after each row, if none or if one was
    open before the first row of the window ``onward``.  ``opens`` and ``stays`` say it of the row alone."""
    rows = rows.withColumn("swaps", F.sum(F.expr("int(opens AND NOT stays)")).over(onward))
    settled = F.last(F.expr("CASE WHEN opens = stays THEN int(opens) + swaps END"), ignorenulls=True).over(onward)
    return rows.withColumn("settled", settled).withColumns({
        "if_closed": F.expr("(coalesce(settled, 0) + swaps) % 2 = 1"),
        "if_open": F.expr("(coalesce(settled, 1) + swaps) % 2 = 1")}).drop("swaps", "settled")


def _within_ranges(lines: DataFrame) -> DataFrame:
    """Adds, for a range that begins closed or open: whether a value is open before and after each
    line, and the ``id`` of the last line up to it that begins a record."""
    order = Window.partitionBy("file", "range").orderBy("id")
    onward = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _open_after(lines, onward)
    for state in ("closed", "open"):
        rows = rows.withColumn(f"before_{state}", F.lag(f"if_{state}", 1, state == "open").over(order))
        rows = rows.withColumn(f"start_{state}", F.last(F.expr(f"CASE WHEN NOT before_{state} THEN id END"), ignorenulls=True).over(onward))
    return rows


def _range_starts(lines: DataFrame) -> DataFrame:
    """Per range of a file: whether it begins ``inside`` a value, the line that began the record
    ``carried`` into it, and the ``header`` line of its file."""
    ranges = _within_ranges(lines).groupBy("file", "range").agg(
        F.max_by("if_closed", "id").alias("opens"), F.max_by("if_open", "id").alias("stays"),
        F.max("start_closed").alias("start_closed"), F.max("start_open").alias("start_open"),
        F.min(F.when(F.col("filled"), F.col("id"))).alias("first"))
    order = Window.partitionBy("file").orderBy("range")
    ranges = _open_after(ranges, order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = ranges.withColumn("inside", F.lag("if_closed", 1, False).over(order))
    start = F.when(F.col("inside"), F.col("start_open")).otherwise(F.col("start_closed"))
    return ranges.withColumn("start", start).select(
        "file", "range", "inside",
        F.last("start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
        F.first("first", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("header"))


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of :func:`~lakeward.operators.reshape.read_wide_csv`, in any order, with each file
    read by as many tasks as it has byte ranges (``spark.sql.files.maxPartitionBytes``).

    Files are read twice, the first time for their quotes alone, and the lines are shuffled once
    by range.  Lines end with a line feed, with or without a carriage return.  A quote that is never
    closed makes the rest of its file one value.  Compressed files have one range each.
    """
    schema = schema or read_wide_csv(spark, path).schema
    line = F.col("line")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")).withColumns({
            "opens": line.rlike(_OPENS), "stays": F.concat(F.lit('"'), line).rlike(_OPENS), "filled": ~line.isin("", "\r")})
    placed = _within_ranges(lines).join(_range_starts(lines.drop("line")), ["file", "range"]).select(
        "range", "id", "line", "header",
        F.expr("if(inside, before_open, before_closed)").alias("before"), F.expr("if(inside, if_open, if_closed)").alias("after"),
        F.expr("coalesce(if(inside, start_open, start_closed), carried)").alias("record")).where("record <> header")
    # most records are one line; only the lines of the others meet again
    parts = placed.where("before OR after").groupBy("record").agg(F.sort_array(F.collect_list(F.struct("range", "id", "line"))).alias("parts"))
    joined = parts.select(F.array_join("parts.line", "\n").alias("text"))
    texts = placed.where("NOT before AND NOT after").select(line.alias("text")).unionByName(joined)
    texts = texts.select(F.regexp_replace("text", r"\r\z", "").alias("text")).where("text <> ''")
    fields = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(schema.fields))
    rows = texts.select(F.from_csv("text", fields, _PARSING).alias("row"))
    return rows.select(*[F.col(f"row.c{i}").alias(f.name) for i, f in enumerate(schema.fields)])
