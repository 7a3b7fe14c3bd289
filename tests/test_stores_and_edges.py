"""One store for batch and stream loads, shared copy destinations, and odd pages and filters."""

from lakeward.functions.html import parse_html
from lakeward.operators import files as FL
from lakeward.operators.median import approx_median


def test_unknown_marked_section_is_skipped():
    page = parse_html("<p>before</p><![foo bar]><p class='x'>after</p>")
    assert [e.children for e in page.iter() if e.tag == "p"] == [["before"], ["after"]]


def test_filter_with_an_open_quote(spark):
    rules = FL.prepared_rules(spark.createDataFrame(
        [(1, "/a", "s3://b", "k", "", "\\Qa.txt")], "rule_id int, orig string, dest string, key string, compression string, filter string"))
    files = spark.createDataFrame([("/a/a.txt",), ("/a/ba.txt",), ("/a/axtxt",)], "path string")
    assert [r.path for r in FL.match_files(files, rules).collect()] == ["/a/a.txt"]


def test_approximate_median_is_a_value(spark):
    rows = [("big", 9_000_000_000_000_000_123), ("none", None), (None, 5)]
    found = approx_median(spark.createDataFrame(rows, "g string, v long"), "v", "g").collect()
    assert {tuple(r) for r in found} == {("big", 1, 9_000_000_000_000_000_123), ("none", 0, None), (None, 1, 5)}
