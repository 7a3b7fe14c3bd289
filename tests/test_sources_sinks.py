"""Sources and sinks: JSON configuration files, CSV and JSON round trips, folder listings."""

import json
import os

from pyspark.sql import functions as F

from lakeward.operators import articles as A
from lakeward.operators import files as FL
from lakeward.operators import proxy as P
from lakeward.operators import reshape
from lakeward.operators.lookup import lookup
from lakeward.plans import article_jobs, reshape_jobs
from lakeward.sources.config import read_copy_rules_json, read_host_map_json
from tests.helpers import assert_same_rows


def test_host_map_json_last_entry_wins(spark, scratch):
    path = f"{scratch}/hostmap.json"
    with open(path, "w") as f:
        json.dump({"hostmapping": [{"orig:port": "h1:80", "dest:port": "b1:8080"},
                                   {"orig:port": "h2:80", "dest:port": "b2"},
                                   {"orig:port": "h1:80", "dest:port": "b9:9090"}]}, f, indent=2)
    m = {r.orig_hostport: r for r in P.effective_host_map(read_host_map_json(spark, path)).collect()}
    assert (m["h1:80"].dest_host, m["h1:80"].dest_port, m["h1:80"].entry_no) == ("b9", 9090, 3)
    assert (m["h2:80"].dest_host, m["h2:80"].dest_port) == ("b2", None)


def test_copy_rules_json(spark, scratch):
    path = f"{scratch}/rules.json"
    with open(path, "w") as f:
        json.dump({"configelem": [{"orig": "/in", "dest": "s3://b/", "key": "k", "compression": ".gz",
                                   "filter": "(.*).txt$"}]}, f)
    rules = FL.prepared_rules(read_copy_rules_json(spark, path)).collect()
    assert [(r.rule_id, r.bucket, r.gzip, r.filter_valid) for r in rules] == [(1, "b", True, True)]


def test_long_csv_reads_back(spark, sf001, scratch):
    out = f"{scratch}/long"
    written = reshape_jobs.wide_csv_to_long_csv(spark, sf001, out_dir=out).collect()
    back = reshape.read_long_csv(spark, out, ["device", "attribute", "value", "recorded_at"]).collect()

    def blank_as_null(rows):
        return [tuple(None if v == "" else v for v in r) for r in rows]

    assert_same_rows(blank_as_null(back), blank_as_null(written))


def test_articles_json_has_all_fields(spark, sf001, scratch):
    out = f"{scratch}/json"
    rows = article_jobs.article_listing_json(spark, sf001, out_dir=out)
    n = rows.count()
    lines = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
             for line in open(os.path.join(out, name))]
    assert len(lines) == n
    assert all(set(d) == {"url", "headline", "author", "published", "tags"} for d in lines)
    assert any(d["published"] is None for d in lines)


def test_store_appends_without_dedup(spark, sf001, scratch):
    store = f"{scratch}/store"
    docs = article_jobs.documents(spark, sf001)
    first = A.append_articles(docs, store).count()
    A.append_articles(docs, store)
    assert A.read_articles(spark, store).count() == 2 * first
    months = {r.published_month for r in A.read_articles(spark, store, keep_partitions=True).select("published_month").distinct().collect()}
    assert None in months and "2026-04" in months


def test_lookup_dispatch(spark):
    # invented user records and requests
    table = spark.createDataFrame([("007", "a"), ("usr-ø03-17", "b")], "userId string, name string")
    assert lookup(table, "007", "userId").count() == 1
    assert lookup(table, "7", "userId").count() == 0
    assert lookup(table, None, "userId").count() == 0
    keys = spark.createDataFrame([(1, "007"), (2, "7"), (3, None), (4, "usr-ø03-17"), (5, "007")], "get_id int, userId string")
    got = {r.get_id: (r.found, r.name) for r in lookup(table, keys, "userId").collect()}
    assert got == {1: (True, "a"), 2: (False, None), 3: (False, None), 4: (True, "b"), 5: (True, "a")}


def test_folder_listing_and_copy(spark, scratch):
    src = f"{scratch}/inbox"
    os.makedirs(src)
    # invented files, one of them binary
    for name, body in [("a.txt", b"alpha"), ("b.log", b"\x00\x01binary"), ("c.csv", b"x,y")]:
        with open(f"{src}/{name}", "wb") as f:
            f.write(body)
    files = FL.list_folder(spark, src)
    rules = FL.prepared_rules(spark.createDataFrame(
        [(1, src, "s3://dst", "t", "", r".*\.(txt|log)$")],
        "rule_id int, orig string, dest string, key string, compression string, filter string"))
    plan = FL.plan_copies(FL.match_files(FL.current_files(files), rules))
    manifest = FL.with_content(plan, files).withColumn(
        "blocked", F.lit(None).cast("string"))
    status = FL.copy_files(manifest, f"{scratch}/target").collect()
    assert sorted(s.path.rsplit("/", 1)[1] for s in status if s.status == "copied") == ["a.txt", "b.log"]
    with open(f"{scratch}/target/dst/t/b.log", "rb") as f:
        assert f.read() == b"\x00\x01binary"
    assert sorted(os.listdir(src)) == ["a.txt", "b.log", "c.csv"]


def test_wide_csv_stream(spark, scratch):
    folder = f"{scratch}/wide"
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w") as f:
        f.write('id,a,b,ts\ne1,007,"x,y",t1\ne2,,-5,t2\n')
    sdf = reshape.stream_wide_csv(spark, folder, reshape.text_schema(["id", "a", "b", "ts"]))
    q = reshape.to_long(sdf).writeStream.format("memory").queryName("wide_csv_stream").trigger(availableNow=True).start()
    q.awaitTermination()
    got = {tuple(r) for r in spark.sql("SELECT * FROM wide_csv_stream").collect()}
    assert got == {("e1", "a", "007", "t1"), ("e1", "b", "x,y", "t1"), ("e2", "a", None, "t2"), ("e2", "b", "-5", "t2")}


def test_lookup_hot_key_split(spark, sf001):
    from lakeward.operators.lookup import lookup_many
    from lakeward.sources.tables import read_table

    gets = read_table(spark, sf001, "user_gets", ["get_id", "userId"])
    items = read_table(spark, sf001, "user_items")
    plain = lookup_many(gets, items, "userId")
    split = lookup_many(gets.hint("merge"), items, "userId")
    assert_same_rows(split.collect(), plain.collect())
