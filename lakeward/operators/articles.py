"""The article table: load stored documents, append to a month-partitioned store, and
query it by tag and publication date.

Articles have five public fields: ``url, headline, author, published, tags``;
``published`` is an absolute timestamp and ``tags`` keeps order, repeats and blanks.
The store adds ``published_month`` ('YYYY-MM' of the UTC date), its partition column.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.times import parse_day_bound, parse_iso_offset, utc_month
from lakeward.sources.tables import is_folder

#: Folder of the tag index within a store; scans of the store pass over names like this.
TAG_INDEX = "_tags"
ARTICLE_FIELDS = ["url", "headline", "author", "published", "tags"]

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)
STORE_SCHEMA = T.StructType(ARTICLE_SCHEMA.fields + [T.StructField("published_month", T.StringType())])
STORE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORE_SCHEMA.fields)


def parse_documents(docs: DataFrame, keep=()) -> DataFrame:
    """Stored documents with text ``published`` as articles: the text is parsed as
    ``YYYY-MM-DDTHH:MM:SS`` plus ``Z``, ``+hhmm`` or ``+hh:mm``; anything else gives null.
    Columns in ``keep`` (such as ``doc_id``) are carried in front."""
    return docs.select(
        *[F.col(c) for c in keep],
        "url",
        "headline",
        "author",
        parse_iso_offset(F.col("published")).alias("published"),
        "tags",
    )


def with_month(articles: DataFrame) -> DataFrame:
    """Adds ``published_month``, the 'YYYY-MM' of the UTC date of ``published``."""
    return articles.withColumn("published_month", utc_month(F.col("published")))


def rows_to_store(articles: DataFrame) -> DataFrame:
    """The rows a load stores: every article except one whose five fields are all null."""
    all_null = F.lit(True)
    for c in ARTICLE_FIELDS:
        all_null = all_null & F.col(c).isNull()
    return with_month(articles.select(*ARTICLE_FIELDS)).where(~all_null)


def append_articles(articles: DataFrame, path: str, load: str | None = None) -> DataFrame:
    """Add articles to the store at ``path`` as one load, partitioned by ``published_month``.

    There is no upsert: loading the same rows twice stores them twice.  Every load has a
    folder of its own; repeating a named ``load`` replaces it, which makes a replayed
    stream batch harmless.  An index of the load's tags is written after it (see
    :func:`stored_with_tag`).  Returns the rows as stored.
    """
    name = f"load={load or 'batch-' + uuid.uuid4().hex}"
    rows_to_store(articles).write.mode("overwrite").partitionBy("published_month").parquet(f"{path}/{name}")
    stored = articles.sparkSession.read.schema(STORE_SCHEMA).parquet(f"{path}/{name}")
    held = stored.select(F.explode_outer("tags").alias("tag"), F.col("_metadata.file_path").alias("file")).distinct()
    held.repartitionByRange("tag").sortWithinPartitions("tag").write.mode("overwrite").parquet(f"{path}/{TAG_INDEX}/{name}")
    return stored


def read_articles(spark: SparkSession, path: str, keep_partitions: bool = False) -> DataFrame:
    """Full scan of the store, projected to the five article fields (plus
    ``published_month`` when ``keep_partitions``, so that a date filter can prune folders)."""
    df = spark.read.schema(STORE_SCHEMA).parquet(path)
    cols = ARTICLE_FIELDS + (["published_month"] if keep_partitions else [])
    return df.select(*cols)


def with_tag(articles: DataFrame, tag) -> DataFrame:
    """Articles with at least one tag exactly equal to ``tag`` (case and spaces matter).

    Each article appears once however often the tag repeats; a null tag matches nothing.
    """
    if tag is None:
        return articles.where(F.lit(False))
    return articles.where(F.coalesce(F.array_contains("tags", F.lit(str(tag))), F.lit(False)))


def _plain(file: str) -> str:
    """One spelling for a file's name; Spark gives local files one or three slashes."""
    return re.sub("^file:/+", "file:/", unquote(file))


def stored_with_tag(spark: SparkSession, path: str, tag, most_files: int = 10_000) -> DataFrame:
    """The rows of ``with_tag(read_articles(spark, path, keep_partitions=True), tag)``, read only from
    the data files that hold the tag.

    The index has the tags of every file.  Files that it lacks, as after a load that broke off
    before its index, are read too, and its entries for replaced files are passed over.  Only file
    names come to the driver; a tag in more than ``most_files`` files is searched in all of them.
    """
    everything = read_articles(spark, path, keep_partitions=True)
    if tag is None or not is_folder(spark, f"{path}/{TAG_INDEX}"):
        return with_tag(everything, tag)
    index = spark.read.schema("tag string, file string").parquet(f"{path}/{TAG_INDEX}")
    there = {_plain(f) for f in everything.inputFiles()}
    holding = index.where(F.col("tag") == F.lit(str(tag))).select("file").distinct().limit(most_files + 1).collect()
    if len(holding) > most_files:
        return with_tag(everything, tag)
    known = {_plain(r.file) for r in index.select("file").distinct().toLocalIterator()}
    files = sorted({_plain(r.file) for r in holding} & there | there - known)
    if not files:
        return everything.where(F.lit(False))
    found = spark.read.schema(STORE_SCHEMA).option("basePath", path).parquet(*files)
    return with_tag(found.select(everything.columns), tag)


def date_range(start: str, end: str, whole_end_day: bool = False):
    """Validated UTC bounds ``(lo, hi, hi_inclusive)`` for :func:`published_between`."""
    lo = parse_day_bound(start)
    hi = parse_day_bound(end)
    if whole_end_day:
        return lo, hi + _dt.timedelta(days=1), False
    return lo, hi, True


def published_between(articles: DataFrame, start: str, end: str, whole_end_day: bool = False) -> DataFrame:
    """``start 00:00 UTC <= published <= end 00:00 UTC``, or ``< end + 1 day`` with
    ``whole_end_day``.  Bounds are ``YYYY-MM-DD`` and are checked before anything is read.

    When ``published_month`` is present its range is added as well, so a store read with
    ``keep_partitions=True`` scans only the months in range.
    """
    lo, hi, inclusive = date_range(start, end, whole_end_day)
    lo_lit = F.lit(lo).cast("timestamp")
    hi_lit = F.lit(hi).cast("timestamp")
    cond = (F.col("published") >= lo_lit) & (
        (F.col("published") <= hi_lit) if inclusive else (F.col("published") < hi_lit)
    )
    if "published_month" in articles.columns:
        last = hi if inclusive else hi - _dt.timedelta(microseconds=1)
        cond = cond & F.col("published_month").between(lo.strftime("%Y-%m"), last.strftime("%Y-%m"))
    return articles.where(cond)


def write_articles_json(articles: DataFrame, path: str) -> None:
    """JSON Lines, one object per article with all five fields; nulls written as null and
    times as ISO-8601 in UTC."""
    (
        articles.select(*ARTICLE_FIELDS)
        .write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .json(path)
    )


def tag_counts(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per tag text: documents holding it and total occurrences.

    Tags are first counted per (document, tag), then per tag, both with map-side partial
    aggregation, so a tag on a large share of documents does not gather in one task.
    """
    per_doc = (
        docs.select(id_col, F.explode("tags").alias("tag"))
        .groupBy(id_col, "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_doc.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        F.sum("n").cast("bigint").alias("occurrences"),
    )


def revisions(fetched: DataFrame) -> DataFrame:
    """The fetches at which an article was new or had changed since the fetch before, numbered
    per ``url``; ``changed`` lists the fields that differ, none for the first.

    ``fetched`` has the article fields, ``fetch_id`` and ``fetched_at``.
    """
    fields = ["headline", "author", "published", "tags"]
    order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    before = fetched.withColumn("_before", F.lag(F.struct(*fields)).over(order))
    differs = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in fields]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    kept = before.withColumn("changed", changed).where("_before IS NULL OR size(changed) > 0")
    return kept.select("url", F.row_number().over(order).alias("revision"), "fetch_id", "fetched_at", "changed", *fields)
