"""Stored web pages to articles and a link graph, domain and robots filtering of links,
and the crawl's reachable set.

Pages are rows ``(fetch_id, url, http_status, html)``; nothing here uses the network.
HTML is parsed once per page inside ``mapInPandas`` (Arrow batches on executors); all
later steps are DataFrame expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.html import compile_selector, first_attr, first_own_text, parse_html, select
from lakeward.functions.times import parse_iso_offset
from lakeward.functions.urls import in_domains, normalized_url, resolve_url, url_host, url_path_query
from lakeward.workspace import cut_lineage, new_output_dir


@dataclass(frozen=True)
class SiteProfile:
    """Where a site keeps each article field and which links a crawl follows.

    Selectors use the small syntax of :mod:`lakeward.functions.html`.  ``None`` leaves a
    field out; ``required`` lists the fields without which a page yields no article.
    """

    site_prefix: str = ""
    headline: str | None = ".content__headline"
    author: str | None = ".byline > span > a > span"
    published: str | None = ".content__dateline > time"
    published_attr: str = "datetime"
    tags: str | None = ".submeta__keywords .submeta__link"
    page_path: str | None = "html#js-context"
    page_path_attr: str = "data-page-path"
    seed_links: str | None = "a[data-link-name*=article]"
    related_links: str | None = ".u-underline"
    required: tuple = ("headline", "author", "published", "url")


def news_profile(site_prefix: str) -> SiteProfile:
    """The news-site layout: headline, byline, dateline, keyword tags and page path."""
    return SiteProfile(site_prefix=site_prefix)


def headline_and_nav_profile() -> SiteProfile:
    """A layout-agnostic profile: the first ``h1`` text and the links inside ``nav``."""
    return SiteProfile(headline="h1", author=None, published=None, tags=None, page_path=None,
                       seed_links=None, related_links="nav a", required=("headline",))


LINK = T.StructType([T.StructField("dst", T.StringType()), T.StructField("rule", T.StringType())])
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_url", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published_text", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("page_path", T.StringType()),
        T.StructField("links", T.ArrayType(LINK)),
    ]
)


def _strip(text):
    return None if text is None else text.strip()


def _parse_batches(profile: SiteProfile, want_fields: bool, want_links: bool):
    def run(batches):
        sel = {
            name: compile_selector(getattr(profile, name))
            for name in ("headline", "author", "published", "tags", "page_path", "seed_links", "related_links")
            if getattr(profile, name)
        }
        for pdf in batches:
            out = {k: [] for k in ("headline", "author", "published_text", "tags", "page_path", "links")}
            for url, html in zip(pdf["url"], pdf["html"]):
                root = parse_html(html)
                if want_fields:
                    out["headline"].append(_strip(first_own_text(select(root, sel["headline"]))) if "headline" in sel else None)
                    out["author"].append(_strip(first_own_text(select(root, sel["author"]))) if "author" in sel else None)
                    out["published_text"].append(
                        _strip(first_attr(select(root, sel["published"]), profile.published_attr)) if "published" in sel else None
                    )
                    tags = None
                    if "tags" in sel:
                        tags = [t.strip() for e in select(root, sel["tags"]) for t in e.own_texts()]
                    out["tags"].append(tags)
                    out["page_path"].append(
                        _strip(first_attr(select(root, sel["page_path"]), profile.page_path_attr)) if "page_path" in sel else None
                    )
                else:
                    for k in ("headline", "author", "published_text", "tags", "page_path"):
                        out[k].append(None)
                links = []
                if want_links:
                    for rule in ("seed_links", "related_links"):
                        if rule not in sel:
                            continue
                        for e in select(root, sel[rule]):
                            href = (e.attrs.get("href") or "").strip()
                            if not href:
                                continue
                            dst = resolve_url(url, href)
                            if dst is not None:
                                links.append({"dst": dst, "rule": rule.split("_")[0]})
                out["links"].append(links)
            yield pd.DataFrame({"fetch_id": pdf["fetch_id"], "fetched_url": pdf["url"], **out})

    return run


def parse_pages(pages: DataFrame, profile: SiteProfile, fields: bool = True, links: bool = True) -> DataFrame:
    """One row per page with its raw fields (stripped text, ``None`` when absent) and links.

    Only ``fetch_id, url, html`` go to the Python workers.
    """
    slim = pages.select(F.col("fetch_id").cast("long"), "url", "html")
    return slim.mapInPandas(_parse_batches(profile, fields, links), PARSED_SCHEMA)


def successful(pages: DataFrame) -> DataFrame:
    """Fetches with an HTTP status in 200-299."""
    return pages.where(F.col("http_status").between(200, 299))


def _missing(parsed: DataFrame, profile: SiteProfile) -> Column:
    checks = {
        "headline": F.col("headline").isNull(),
        "author": F.col("author").isNull(),
        "published": F.col("published_text").isNull(),
        "url": F.col("page_path").isNull(),
    }
    order = [f for f in ("headline", "author", "published", "url") if f in profile.required]
    return F.filter(
        F.array(*[F.when(checks[f], F.lit(f)) for f in order]) if order else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )


def article_rows(parsed: DataFrame, profile: SiteProfile) -> DataFrame:
    """Parsed pages with article columns and ``missing`` (required fields that are absent)."""
    return parsed.select(
        "fetch_id",
        "fetched_url",
        F.when(F.col("page_path").isNotNull(), F.concat(F.lit(profile.site_prefix), F.col("page_path"))).alias("url"),
        "headline",
        "author",
        parse_iso_offset(F.col("published_text")).alias("published"),
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        _missing(parsed, profile).alias("missing"),
    )


def extract_articles(pages: DataFrame, profile: SiteProfile, observation: Observation | None = None) -> DataFrame:
    """Zero or one article per successful page: ``fetch_id, url, headline, author, published, tags``.

    A page lacking a required field yields nothing; a present but unreadable date gives a
    null ``published`` and the article stays.  With ``observation``, the numbers of pages
    and of dropped pages are recorded as ``pages`` and ``dropped`` when the result runs.
    """
    rows = article_rows(parse_pages(successful(pages), profile, links=False), profile)
    if observation is not None:
        rows = rows.observe(
            observation,
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(F.size("missing") > 0, 1)).alias("dropped"),
        )
    return rows.where(F.size("missing") == 0).drop("missing")


def extraction_report(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    """One row: successful ``pages``, ``articles`` extracted and pages ``dropped`` for a
    missing required field, from a single aggregate over the parsed pages."""
    rows = article_rows(parse_pages(successful(pages), profile, links=False), profile)
    return rows.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.size("missing") == 0, 1)).alias("articles"),
        F.count(F.when(F.size("missing") > 0, 1)).alias("dropped"),
    )


def extraction_rejects(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    """Successful pages that yield no article, with the required fields each lacks."""
    rows = article_rows(parse_pages(successful(pages), profile, links=False), profile)
    return rows.where(F.size("missing") > 0).select("fetch_id", F.col("fetched_url").alias("url"), "missing")


def extract_links(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    """Edges ``(fetch_id, src, dst, rule)`` of every successful page, one per link occurrence.

    ``dst`` is resolved against the fetched address and normalised (fragment dropped,
    scheme and host lower-cased, query parameters sorted); ``src`` is the normalised
    fetched address.
    """
    return links_of(parse_pages(successful(pages), profile, fields=False))


def links_of(parsed: DataFrame) -> DataFrame:
    """The link edges of already parsed pages, both ends normalised in the JVM."""
    return parsed.select("fetch_id", "fetched_url", F.explode("links").alias("_l")).select(
        "fetch_id",
        normalized_url(F.col("fetched_url")).alias("src"),
        normalized_url(F.col("_l.dst")).alias("dst"),
        F.col("_l.rule").alias("rule"),
    )


def filter_domains(df: DataFrame, url_col: str, domains) -> DataFrame:
    """Rows whose URL host equals an allowed domain or is a subdomain of one.

    ``domains`` is a short list, or a DataFrame whose first column names domains, of any number.
    Then the parts of every distinct host that follow a dot are joined with the domains, and
    the allowed hosts with the rows; null domains allow nothing.
    """
    if not isinstance(domains, DataFrame):
        return df.where(in_domains(url_host(F.col(url_col)), list(domains)))
    host = F.lower(url_host(F.col(url_col)))
    ends = F.expr("transform(split(host, '[.]'), (x, i) -> array_join(slice(split(host, '[.]'), i + 1, size(split(host, '[.]'))), '.'))")
    allowed = domains.select(F.lower(F.col(domains.columns[0])).alias("domain")).distinct()
    hosts = df.select(host.alias("host")).distinct().select("host", F.explode(ends).alias("domain")).join(allowed, "domain", "left_semi")
    hosts = hosts.select(F.col("host").alias("_allowed_host")).distinct()
    return df.join(hosts, host == F.col("_allowed_host"), "left_semi")


def filter_robots(df: DataFrame, rules: DataFrame, url_col: str = "dst") -> DataFrame:
    """Drop rows whose URL the host's robots rules forbid.

    ``rules`` is ``(host, path_prefix, allow)``.  Rules apply when the lower-cased hosts are
    equal and the prefix starts the URL's path and query (case-sensitive, literal).  The
    longest applying prefix decides, allow wins a tie, and no applying rule means allowed.
    Rules are grouped into one small array per host , which Spark broadcasts while its
    size allows.
    """
    per_host = rules.groupBy(F.lower("host").alias("_rh")).agg(
        F.collect_list(F.struct(F.length("path_prefix").alias("n"), F.col("allow").alias("allow"),
                                F.col("path_prefix").alias("prefix"))).alias("_rules")
    )
    keyed = df.withColumn("_h", F.lower(url_host(F.col(url_col)))).withColumn(
        "_pq", F.coalesce(url_path_query(F.col(url_col)), F.lit(""))
    )
    joined = keyed.join(per_host, keyed["_h"] == per_host["_rh"], "left")
    applying = F.filter(F.col("_rules"), lambda r: F.col("_pq").startswith(r["prefix"]))
    decision = F.array_max(F.transform(applying, lambda r: F.struct(r["n"].alias("n"), r["allow"].alias("allow"))))
    allowed = F.coalesce(decision.getField("allow"), F.lit(True))
    return joined.where(allowed).select(*df.columns)


def latest_successful_fetch(pages: DataFrame) -> DataFrame:
    """``(url, fetch_id)``: per normalised URL, its latest 2xx fetch by time then id."""
    norm = successful(pages).select(
        normalized_url(F.col("url")).alias("url"), "fetched_at", F.col("fetch_id").cast("long").alias("fetch_id")
    )
    best = norm.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_b"))
    return best.select("url", F.col("_b.fetch_id").alias("fetch_id"))


def latest_fetch_status(pages: DataFrame) -> DataFrame:
    """``(url, last_status)``: status of each normalised URL's latest fetch of any status."""
    norm = pages.select(normalized_url(F.col("url")).alias("url"), "fetched_at", "fetch_id", "http_status")
    best = norm.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id", "http_status")).alias("_b"))
    return best.select("url", F.col("_b.http_status").alias("last_status"))


def reachable_pages(page_of_url: DataFrame, links: DataFrame, seed_fetch_ids: DataFrame,
                    max_depth: int | None = None) -> DataFrame:
    """``(url, depth, fetch_id)`` of every stored page a crawl reaches.

    Depth 1 is the targets of ``seed`` links from the seed fetches; depth d+1 the targets of
    ``related`` links from the pages at depth d.  Only URLs with a stored page are reached,
    each once at its smallest depth, until nothing new appears (cycles included).  Each
    round joins the frontier's pages to their links, anti-joins everything reached so far
    and writes the new frontier as partition ``depth=d`` of one table under the shared
    checkpoint folder: reading that table's folder is the visited set, so every round
    writes only its own frontier and plans never grow with the depth.
    """
    spark = page_of_url.sparkSession
    pages = cut_lineage(page_of_url.select("url", "fetch_id"))
    links = cut_lineage(links.select("fetch_id", "dst", "rule"))
    related = cut_lineage(
        links.where(F.col("rule") == "related")
        .join(pages.select("fetch_id"), "fetch_id", "left_semi")
        .select("fetch_id", "dst")
        .distinct()
    )
    table = new_output_dir(spark, "crawl_levels")
    frontier = (
        links.where(F.col("rule") == "seed")
        .join(seed_fetch_ids.select("fetch_id"), "fetch_id", "left_semi")
        .select(F.col("dst").alias("url"))
        .distinct()
        .join(pages, "url")
    )
    depth = 1
    while True:
        # the write reports how many URLs it added, so no extra job checks for an empty round
        written = Observation(f"crawl_depth_{depth}")
        frontier.observe(written, F.count(F.lit(1)).alias("urls")).write.parquet(f"{table}/depth={depth}")
        frontier = spark.read.parquet(f"{table}/depth={depth}")
        if written.get["urls"] == 0 or (max_depth is not None and depth >= max_depth):
            break
        visited = spark.read.parquet(table).select("url")
        frontier = (
            frontier.select("fetch_id")
            .join(related, "fetch_id")
            .select(F.col("dst").alias("url"))
            .distinct()
            .join(pages, "url")
            .join(visited, "url", "left_anti")
        )
        depth += 1
    return spark.read.parquet(table).select("url", F.col("depth").cast("int"), "fetch_id")
