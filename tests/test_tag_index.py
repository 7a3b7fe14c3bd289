"""Searches of the article store through its tag index, against full scans."""

from lakeward.operators import articles as A
from lakeward.plans import article_jobs
from tests.helpers import canon


def loaded(spark, store, load, tags):
    rows = [(f"{load}-{k}", "h", "a", None, t) for k, t in enumerate(tags)]
    A.append_articles(spark.createDataFrame(rows, A.ARTICLE_SCHEMA).coalesce(1), store, load)


def test_search_opens_only_files_with_the_tag(spark, scratch):
    store = f"{scratch}/a store"
    loaded(spark, store, "one", [["x", "x", ""], ["y"], None, []])
    loaded(spark, store, "two", [["y", "X"]])
    loaded(spark, store, "three", [None])

    def search(tag, **options):
        found = A.stored_with_tag(spark, store, tag, **options)
        assert canon(found.collect()) == canon(A.with_tag(A.read_articles(spark, store, keep_partitions=True), tag).collect())
        return sorted(r.url for r in found.collect()), len(found.inputFiles())

    assert search("x") == (["one-0"], 1)
    assert search("y") == (["one-1", "two-0"], 2)
    assert search("") == (["one-0"], 1)
    assert search("y", most_files=1)[0] == ["one-1", "two-0"]
    assert search("none")[0] == [] == search(None)[0]
    # a load that is replaced, and one that broke off before its index was written
    loaded(spark, store, "one", [["z"]])
    A.rows_to_store(spark.createDataFrame([("late", "h", "a", None, ["x"])], A.ARTICLE_SCHEMA)).write.partitionBy(
        "published_month").parquet(f"{store}/load=broken")
    assert search("x") == (["late"], 1)
    assert search("z") == (["one-0"], 2)


def test_whole_collection(spark, sf001, scratch):
    A.append_articles(article_jobs.documents(spark, sf001), f"{scratch}/store")
    found = A.stored_with_tag(spark, f"{scratch}/store", "harbour-news")
    assert canon(found.select(A.ARTICLE_FIELDS).collect()) == canon(A.with_tag(article_jobs.documents(spark, sf001), "harbour-news").select(A.ARTICLE_FIELDS).collect())
