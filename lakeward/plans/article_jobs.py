"""Jobs over the stored article documents (``article_docs``: doc_id, url, headline,
author, published as text, tags)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.times import parse_iso_offset
from lakeward.operators import articles as A
from lakeward.operators.ranking import top_k
from lakeward.sources.tables import read_table
from lakeward.workspace import new_output_dir

DOCS = "article_docs"

# the accepted publication-time forms, parsed to a UTC wall time; anything else is null
PUBLISHED_SQL = (
    "CASE WHEN regexp_full_match(published, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(Z|\\+\\d{2}:?\\d{2})') "
    "THEN timezone('UTC', try_strptime(regexp_replace(published, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z')) END"
)

# every document with its publication time parsed
ARTICLE_LISTING_JSON_SQL = f"SELECT url, headline, author, {PUBLISHED_SQL} AS published, tags FROM {DOCS}"

# the rows one load stores, with their month partition
ARTICLE_STORE_LOAD_SQL = f"""
SELECT *, strftime(published, '%Y-%m') AS published_month FROM ({ARTICLE_LISTING_JSON_SQL})
WHERE NOT (url IS NULL AND headline IS NULL AND author IS NULL AND published IS NULL AND tags IS NULL)
"""

# documents holding each tag, and all occurrences of it
TAG_ARTICLE_COUNTS_SQL = f"""
SELECT tag, count(DISTINCT doc_id) AS articles, count(*) AS occurrences
FROM (SELECT doc_id, unnest(tags) AS tag FROM {DOCS}) GROUP BY tag
"""

# the twenty tags on most documents
TOP_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY articles DESC, tag) AS INTEGER) AS rank, tag, articles
FROM ({TAG_ARTICLE_COUNTS_SQL}) ORDER BY articles DESC, tag LIMIT 20
"""

# documents and distinct urls per UTC publication month
ARTICLES_PER_MONTH_SQL = f"""
SELECT strftime(published, '%Y-%m') AS published_month, count(*) AS articles, count(DISTINCT url) AS distinct_urls
FROM ({ARTICLE_LISTING_JSON_SQL}) GROUP BY 1
"""

# documents per author with the span of their publication times
AUTHOR_ARTICLE_COUNTS_SQL = f"""
SELECT author, count(*) AS articles, min(published) AS first_published, max(published) AS last_published
FROM ({ARTICLE_LISTING_JSON_SQL}) GROUP BY author
"""

# urls stored more than once, with their document ids
ARTICLE_DUPLICATE_URLS_SQL = f"""
SELECT url, count(*) AS copies, list_sort(list(doc_id)) AS doc_ids FROM {DOCS}
GROUP BY url HAVING count(*) >= 2
"""

# documents whose publication time is missing or unreadable
ARTICLE_PUBLISHED_INVALID_SQL = f"""
SELECT doc_id, url, published, CASE WHEN published IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM {DOCS} WHERE ({PUBLISHED_SQL}) IS NULL
"""

# documents tagged harbour-news
ARTICLE_TAG_QUERY_JSON_SQL = f"""
SELECT * FROM ({ARTICLE_LISTING_JSON_SQL}) WHERE list_contains(tags, 'harbour-news')
"""

# documents published from 2026-04-01 00:00 to 2026-04-30 00:00 UTC
ARTICLE_DATE_QUERY_JSON_SQL = f"""
SELECT * FROM ({ARTICLE_LISTING_JSON_SQL})
WHERE published BETWEEN TIMESTAMP '2026-04-01 00:00:00' AND TIMESTAMP '2026-04-30 00:00:00'
"""

# both of the above
ARTICLES_BY_TAG_AND_DATE_SQL = f"""
SELECT * FROM ({ARTICLE_LISTING_JSON_SQL})
WHERE list_contains(tags, 'harbour-news')
  AND published BETWEEN TIMESTAMP '2026-04-01 00:00:00' AND TIMESTAMP '2026-04-30 00:00:00'
"""


def documents(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """The stored documents as articles (published parsed), projected at the scan."""
    cols = list(keep) + ["url", "headline", "author", "published", "tags"]
    return A.parse_documents(read_table(spark, data_dir, DOCS, cols), keep)


def article_store_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Append every stored document to a month-partitioned article store (no upsert)."""
    return A.append_articles(documents(spark, data_dir), store or new_output_dir(spark, "article_store"))


def article_listing_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every document as an article, exported as JSON Lines."""
    rows = documents(spark, data_dir)
    A.write_articles_json(rows, out_dir or new_output_dir(spark, "article_listing_json"))
    return rows


def article_tag_query_json(spark: SparkSession, data_dir: str, tag="harbour-news",
                           out_dir: str | None = None) -> DataFrame:
    """Articles carrying ``tag`` exactly, exported as JSON Lines."""
    rows = A.with_tag(documents(spark, data_dir), tag)
    A.write_articles_json(rows, out_dir or new_output_dir(spark, "article_tag_query_json"))
    return rows


def article_date_query_json(spark: SparkSession, data_dir: str, start="2026-04-01", end="2026-04-30",
                            whole_end_day=False, out_dir: str | None = None) -> DataFrame:
    """Articles published in ``[start, end]`` (UTC days), exported as JSON Lines."""
    A.date_range(start, end, whole_end_day)
    rows = A.published_between(documents(spark, data_dir), start, end, whole_end_day)
    A.write_articles_json(rows, out_dir or new_output_dir(spark, "article_date_query_json"))
    return rows


def articles_by_tag_and_date(spark: SparkSession, data_dir: str, tag="harbour-news", start="2026-04-01",
                             end="2026-04-30", whole_end_day=False) -> DataFrame:
    """Articles carrying ``tag`` and published in the range."""
    A.date_range(start, end, whole_end_day)
    return A.published_between(A.with_tag(documents(spark, data_dir), tag), start, end, whole_end_day)


def tag_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and occurrences per exact tag text."""
    return A.tag_counts(read_table(spark, data_dir, DOCS, ["doc_id", "tags"]))


def top_tags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tags on most documents, ties by tag text."""
    counts = tag_article_counts(spark, data_dir)
    return top_k(counts, [F.col("articles").desc(), F.col("tag").asc()], k).select("rank", "tag", "articles")


def articles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and distinct urls per UTC publication month (null month for unparsed)."""
    docs = A.with_month(documents(spark, data_dir))
    return docs.groupBy("published_month").agg(
        F.count(F.lit(1)).alias("articles"), F.countDistinct("url").alias("distinct_urls")
    )


def author_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per exact author text, with first and last parsed publication time."""
    return documents(spark, data_dir).groupBy("author").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    )


def article_duplicate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls stored two or more times, with their sorted document ids.

    Counting first and collecting ids only for repeated urls keeps the id lists to the
    duplicates themselves.
    """
    docs = read_table(spark, data_dir, DOCS, ["doc_id", "url"])
    repeated = docs.groupBy("url").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    ids = docs.join(repeated.select("url"), "url", "left_semi").groupBy("url").agg(
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids")
    )
    return repeated.join(ids, "url").select("url", "copies", "doc_ids")


def article_published_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose publication time is missing or unreadable, with the raw text."""
    docs = read_table(spark, data_dir, DOCS, ["doc_id", "url", "published"])
    return docs.where(parse_iso_offset(F.col("published")).isNull()).select(
        "doc_id",
        "url",
        "published",
        F.when(F.col("published").isNull(), F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"),
    )
