"""Wide rows to entity-attribute-value rows, and profiles of the long form.

A wide table has the entity in its first column, the time in its last and attributes
between them.  ``to_long`` turns it into ``(entity, attribute, value, time)`` rows with one
``Expand`` inside whole-stage code generation: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.times import parse_utc_wall_time
from lakeward.operators.distinct import distinct_estimate

RESERVED = ("attribute", "value")


def read_wide_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan headered CSV as text: no type inference, so ``007`` stays ``007``.

    Quoted values may hold commas, quotes (doubled) and newlines; leading and trailing
    spaces are kept.  A declared ``schema`` skips the header scan (used for streams too).
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def stream_wide_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Headered CSV files arriving in ``folder`` as a stream, with a declared text schema
    (streams never infer one); parsed like :func:`read_wide_csv`."""
    return (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def text_schema(columns) -> T.StructType:
    """All-text schema for the given column names."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def wide_roles(columns, entity=None, time=None, attributes=None):
    """Resolve the entity, time and attribute columns, checking them.

    Defaults are positional: first column, last column, everything between.
    """
    columns = list(columns)
    if len(columns) < 3:
        raise ValueError(f"a wide table needs at least three columns, got {columns}")
    entity = entity or columns[0]
    time = time or columns[-1]
    for role, name in (("entity", entity), ("time", time)):
        if name not in columns:
            raise ValueError(f"{role} column {name!r} does not exist")
        if name in RESERVED:
            raise ValueError(f"{role} column may not be named {name!r}")
    if attributes is None:
        attributes = [c for c in columns if c not in (entity, time)]
    else:
        attributes = list(attributes)
        for a in attributes:
            if a not in columns:
                raise ValueError(f"attribute {a!r} does not exist")
            if a in (entity, time):
                raise ValueError(f"{a!r} is the entity or time column, not an attribute")
        if not attributes:
            raise ValueError("no attributes chosen")
    return entity, time, attributes


def to_long(df: DataFrame, entity=None, time=None, attributes=None) -> DataFrame:
    """``(entity, attribute, value, time)``: one row per input row and attribute.

    Values are cast to text and kept intact; a null cell gives a null value.  Duplicate
    input rows give duplicate output rows.  Choosing ``attributes`` prunes the expansion
    itself, which a later filter on ``attribute`` cannot do.
    """
    entity, time, attributes = wide_roles(df.columns, entity, time, attributes)
    typed = df.select(
        F.col(f"`{entity}`"),
        F.col(f"`{time}`"),
        *[F.col(f"`{a}`").cast("string").alias(a) for a in attributes],
    )
    long = typed.unpivot([f"`{entity}`", f"`{time}`"], [f"`{a}`" for a in attributes], "attribute", "value")
    return long.select(F.col(f"`{entity}`"), "attribute", "value", F.col(f"`{time}`"))


def write_long_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write CSV part files without a header; fails when ``path`` exists.

    Quoting uses doubled quotes so that commas, quotes and newlines read back intact, and
    no white space is trimmed.  ``num_files`` asks for that many part files.
    """
    if num_files:
        df = df.repartition(int(num_files))
    (
        df.write.mode("errorifexists")
        .option("header", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_long_csv(spark: SparkSession, path: str, names) -> DataFrame:
    """Read back a folder written by :func:`write_long_csv` with the given column names."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def attribute_profile(long: DataFrame) -> DataFrame:
    """Per attribute: cells, null cells, empty cells and exact distinct non-null values.

    The distinct count is planned as an aggregate on ``(attribute, value)`` followed by a
    count per attribute, so a few attributes over many rows still spread across tasks.
    """
    per_value = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("attribute").agg(
        F.sum("n").cast("bigint").alias("cells"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).cast("bigint").alias("empties"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )


def attribute_distinct_estimate(long: DataFrame) -> DataFrame:
    """Per attribute: the estimated number of distinct non-null values."""
    return distinct_estimate(long, ["attribute"], "value", "approx_distinct")


def latest_values(long: DataFrame, entity: str, time_text: str) -> DataFrame:
    """Per (entity, attribute): the newest non-null value and its time.

    Times are read as UTC from ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ``; rows
    without a readable time or with a null value are ignored.  Ties on the newest time go
    to the greatest value in binary order.  ``max`` of a ``(time, value)`` struct is one
    aggregate with map-side partial results, so a hot entity does not sit in one task.
    """
    rows = long.select(
        F.col(entity),
        "attribute",
        "value",
        parse_utc_wall_time(F.col(time_text)).alias("_at"),
    ).where(F.col("_at").isNotNull() & F.col("value").isNotNull())
    best = rows.groupBy(entity, "attribute").agg(F.max(F.struct("_at", "value")).alias("_m"))
    return best.select(
        F.col(entity),
        "attribute",
        F.col("_m.value").alias("latest_value"),
        F.col("_m._at").alias("latest_at"),
    )


def value_history(long: DataFrame, entity: str, time_text: str) -> DataFrame:
    """Per (entity, attribute): which ``value`` held from ``valid_from`` to ``valid_to`` (null for
    the last), and the number of distinct times at which it was read.

    Times and ties follow :func:`latest_values`.  Times have whole seconds, so after the first
    aggregate a busy entity has at most one row a second for each attribute in its window.
    """
    read = long.select(F.col(entity), "attribute", "value", parse_utc_wall_time(F.col(time_text)).alias("valid_from"))
    # most rows have a time of their own, so combining them before a shuffle saves little: one shuffle
    # by entity and attribute serves the aggregate and the windows
    series_rows = read.where("valid_from IS NOT NULL AND value IS NOT NULL").repartition(entity, "attribute")
    each = series_rows.groupBy(entity, "attribute", "valid_from").agg(F.max("value").alias("value"))
    series = Window.partitionBy(entity, "attribute")
    order = series.orderBy("valid_from")
    runs = each.select("*", F.lag("value").over(order).alias("_before"), F.row_number().over(order).alias("_nth"),
                       F.count("*").over(series).alias("_all")).where("_before IS NULL OR _before <> value")
    return runs.select(
        entity, "attribute", "value", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        (F.coalesce(F.lead("_nth").over(order), F.col("_all") + 1) - F.col("_nth")).cast("long").alias("readings"))
