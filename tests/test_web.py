"""Extraction, link normalisation, filtering and traversal on small invented pages."""

import datetime as dt

from pyspark.sql import functions as F

from lakeward.functions.html import first_own_text, parse_html, select
from lakeward.functions.urls import normalize_url, resolve_url
from lakeward.operators import web as W

SITE = "https://news.example.com"
PROFILE = W.news_profile(SITE)


def page(path, headline='<h1 class="content__headline"> Title </h1>',
         byline='<p class="byline"><span><a><span> Ann Author </span></a></span></p>',
         dateline='<p class="content__dateline"><time datetime="2017-06-01T08:30:00+1000"></time></p>',
         tags='<div class="submeta__keywords"><a class="submeta__link"> one </a><a class="submeta__link">two</a></div>',
         extra=""):
    # invented page markup in the news layout
    return (f'<html id="js-context" data-page-path="{path}"><body>{headline}{byline}{dateline}{tags}{extra}'
            "</body></html>")


def pages_df(spark, rows):
    t0 = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(i, url, t0 + dt.timedelta(minutes=i), 200 if status is None else status, html)
         for i, (url, html, status) in enumerate(rows)],
        "fetch_id long, url string, fetched_at timestamp, http_status int, html string",
    )


def test_field_rules(spark):
    rows = [
        (f"{SITE}/a/1", page("/a/1"), None),
        (f"{SITE}/a/2", page("/a/2", headline='<h1 class="content__headline">A<b>B</b>C</h1>'), None),
        (f"{SITE}/a/3", page("/a/3", headline='<h1 class="content__headline">  \n </h1>'), None),
        (f"{SITE}/a/4", page("/a/4", headline='<h1 class="content__headline-x">X</h1>'), None),
        (f"{SITE}/a/5", page("/a/5", byline='<p class="byline"><span><a><span>First</span></a></span>'
                                            '<span><a><span>Second</span></a></span></p>'), None),
        (f"{SITE}/a/6", page("/a/6", extra='<a class="submeta__link">stray</a>'), None),
        (f"{SITE}/a/7", page("/a/7", dateline='<p class="content__dateline"><time datetime="junk"></time></p>'), None),
        (f"{SITE}/a/8", page("/a/8", dateline='<p class="content__dateline"><time></time></p>'), None),
        (f"{SITE}/a/9", page("/a/9"), 404),
        (f"{SITE}/a/10", page("/a/10", tags='<div class="submeta__keywords"><a class="submeta__link"> x </a>'
                                            '<a class="submeta__link"> </a><a class="submeta__link">x</a></div>'), None),
        (f"{SITE}/a/11", "<html><body><p>unclosed <b>markup &amp; <script>var s='</p>';</script>", None),
    ]
    pages = pages_df(spark, rows)
    got = {r.fetch_id: r for r in W.extract_articles(pages, PROFILE).collect()}
    assert got[0].headline == "Title" and got[0].author == "Ann Author" and got[0].tags == ["one", "two"]
    assert got[0].url == f"{SITE}/a/1"
    assert got[0].published == dt.datetime(2017, 5, 31, 22, 30)
    assert got[1].headline == "A"
    assert got[2].headline == ""
    assert 3 not in got
    assert got[4].author == "First"
    assert got[5].tags == ["one", "two"]
    assert got[6].published is None
    assert 7 not in got and 8 not in got and 10 not in got
    assert got[9].tags == ["x", "", "x"]
    rejects = {r.fetch_id: r.missing for r in W.extraction_rejects(pages, PROFILE).collect()}
    assert rejects == {3: ["headline"], 7: ["published"], 10: ["headline", "author", "published", "url"]}


def test_url_rules():
    assert resolve_url("https://news.example.com/a/1", "../b/3#top") == "https://news.example.com/b/3#top"
    assert normalize_url("https://News.Example.COM/b/3?z=1&a=2#top") == "https://news.example.com/b/3?a=2&z=1"
    assert normalize_url("HTTPS://news.example.com/a") == "https://news.example.com/a"


def test_links_domains_and_robots(spark):
    html = page("/a/1", extra=(
        '<a class="u-underline" href="../b/3#top">x</a>'
        '<a class="u-underline" href="">empty</a>'
        '<a class="u-underline" href="https://notexample.com/x">off</a>'
        '<a class="u-underline" href="https://example.com.other.org/x">off</a>'
        '<a class="u-underline" href="https://M.EXAMPLE.COM/p?b=2&a=1">m</a>'
        '<a class="u-underline" data-link-name="lead article" href="/c/1">both</a>'
        '<a class="u-underline" href="/private/x">no</a>'
        '<a class="u-underline" href="/private/open/x">yes</a>'
    ))
    pages = pages_df(spark, [(f"{SITE}/a/1", html, None)])
    links = W.extract_links(pages, PROFILE)
    got = sorted((r.dst, r.rule) for r in links.collect())
    assert (f"{SITE}/b/3", "related") in got
    assert ("https://m.example.com/p?a=1&b=2", "related") in got
    assert (f"{SITE}/c/1", "seed") in got and (f"{SITE}/c/1", "related") in got
    assert len(got) == 8
    kept = {r.dst for r in W.filter_domains(links, "dst", ["example.com"]).collect()}
    assert "https://notexample.com/x" not in kept and "https://example.com.other.org/x" not in kept
    assert "https://m.example.com/p?a=1&b=2" in kept
    rules = spark.createDataFrame(
        [("NEWS.example.com", "/private", False), ("news.example.com", "/private/open", True),
         ("news.example.com", "/b/", False), ("news.example.com", "/b/", True)],
        "host string, path_prefix string, allow boolean",
    )
    allowed = {r.dst for r in W.filter_robots(links, rules).collect()}
    assert f"{SITE}/private/x" not in allowed
    assert f"{SITE}/private/open/x" in allowed
    assert f"{SITE}/b/3" in allowed


def test_reachable_with_cycles(spark):
    def art(i, related):
        rel = "".join(f'<a class="u-underline" href="/a/{j}">r</a>' for j in related)
        return (f"{SITE}/a/{i}", page(f"/a/{i}", extra=rel), None)

    seed = (f"{SITE}/", '<html><body><a data-link-name="lead article" href="/a/0">lead</a></body></html>', None)
    rows = [seed, art(0, [1, 2]), art(1, [3, 0]), art(2, [3]), art(3, [9]), (f"{SITE}/a/4", page("/a/4"), None)]
    pages = pages_df(spark, rows)
    links = W.extract_links(pages, PROFILE)
    seeds = pages.where(F.col("url") == f"{SITE}/").select("fetch_id")
    got = {r.url: r.depth for r in W.reachable_pages(W.latest_successful_fetch(pages), links, seeds).collect()}
    assert got == {f"{SITE}/a/0": 1, f"{SITE}/a/1": 2, f"{SITE}/a/2": 2, f"{SITE}/a/3": 3}


def test_html_reader_recovers():
    root = parse_html("<div><p>one<p>two<div class='k'>in</div></div><ul><li>a<li>b</ul>")
    assert [first_own_text([e]) for e in select(root, "li")] == ["a", "b"]
    assert [e.tag for e in select(root, "div > p")] == ["p", "p"]
    assert first_own_text(select(root, ".k")) == "in"


def test_column_normalisation_matches_python(spark, sf001):
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from lakeward.functions.urls import normalize_url, normalized_url

    urls = list(pq.read_table(f"{sf001}/crawled_pages.parquet").to_pandas().url)
    urls += ["HTTPS://User@Ex.COM:8080/P?b=2&a=1#f", "mailto:x@Y.com", "a?", "/rel?z&y", "http://h/?&b&a", "", "http://h#"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", normalized_url(F.col("u")).alias("n"))
    assert all(r.n == normalize_url(r.u) for r in rows.collect())
