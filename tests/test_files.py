"""Rule matching, destination planning and copying on small invented listings."""

import datetime as dt
import gzip
import os

from lakeward.operators import files as FL

T0 = dt.datetime(2026, 3, 1)


def listing(spark, names, folder="/in"):
    # invented listing rows: each file's content is its own name
    rows = [(f"{folder}/{n}", T0, len(n), n.encode()) for n in names]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def rules(spark, rows):
    df = spark.createDataFrame(rows, "rule_id int, orig string, dest string, key string, compression string, filter string")
    return FL.prepared_rules(df)


def test_matching_is_anchored_at_start_only(spark):
    names = ["a.txt", "atxt", "sp ace.txt", "txt", "a.TXT", "a.txt.gz", "a.csv", ".h.txt", "_u.txt", "e.txt"]
    files = listing(spark, names).unionByName(listing(spark, ["n.txt"], "/in/sub"))
    r = rules(spark, [(1, "/in", "s3://bucket/", "in", ".gz", "(.*).txt$")])
    plan = {row.name: row for row in FL.plan_copies(FL.match_files(files, r)).collect()}
    assert set(plan) == {"a.txt", "atxt", "sp ace.txt", ".h.txt", "_u.txt", "e.txt"}
    assert plan["atxt"].object_key == "in/atxt.gz" and plan["sp ace.txt"].object_key == "in/sp ace.txt.gz"
    assert plan["a.txt"].bucket == "bucket" and plan["a.txt"].gzip


def test_rule_details(spark):
    r = rules(spark, [
        (1, "/in", "s3://logs//", "k", "", "x"),
        (2, "/in", "s3://csv", "k", ".GZ", "x"),
        (3, "/in", "bucket-without-scheme", "k", "gzip", "x"),
        (4, "/in", "s3://b/", "k", ".gz", "*.tmp"),
    ]).collect()
    by_id = {row.rule_id: row for row in r}
    assert by_id[1].bucket == "logs" and by_id[2].bucket == "csv" and by_id[3].bucket is None
    assert [by_id[i].gzip for i in (1, 2, 3, 4)] == [False, False, False, True]
    assert [by_id[i].filter_valid for i in (1, 2, 3, 4)] == [True, True, True, False]


def test_conflicts_and_copy(spark, scratch):
    files = listing(spark, ["a.txt", "b.log"]).unionByName(listing(spark, ["a.txt"], "/other"))
    r = rules(spark, [(1, "/in", "s3://b/", "t", ".gz", ".*txt"), (2, "/other", "s3://b", "t", ".gz", "a"),
                      (3, "/in", "s3://c", "l", "", r".*\.log$")])
    plan = FL.plan_copies(FL.match_files(files, r))
    conflicts = FL.destination_conflicts(plan).collect()
    assert [(c.bucket, c.object_key, c.sources, c.paths) for c in conflicts] == [
        ("b", "t/a.txt.gz", 2, ["/in/a.txt", "/other/a.txt"])
    ]
    manifest = FL.with_content(plan, files).withColumn("blocked", FL.F.lit(None).cast("string"))
    status = {(s.rule_id, s.path): s for s in FL.copy_files(manifest, scratch).collect()}
    assert all(s.status == "copied" for s in status.values())
    with open(os.path.join(scratch, "b/t/a.txt.gz"), "rb") as f:
        assert gzip.decompress(f.read()) in (b"a.txt",)
    with open(os.path.join(scratch, "c/l/b.log"), "rb") as f:
        assert f.read() == b"b.log"


def test_failed_copy_does_not_stop_others(spark, scratch):
    files = listing(spark, ["a.txt", "b.txt"])
    r = rules(spark, [(1, "/in", "no-bucket", "t", "", ".*"), (2, "/in", "s3://ok", "t", "", ".*")])
    plan = FL.plan_copies(FL.match_files(files, r))
    manifest = FL.with_content(plan, files).withColumn("blocked", FL.F.lit(None).cast("string"))
    got = {(s.rule_id, s.path): (s.status, s.error) for s in FL.copy_files(manifest, scratch).collect()}
    assert got[(1, "/in/a.txt")][0] == "failed" and got[(1, "/in/a.txt")][1]
    assert got[(2, "/in/a.txt")] == ("copied", None) and got[(2, "/in/b.txt")] == ("copied", None)
