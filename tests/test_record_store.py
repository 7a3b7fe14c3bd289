"""Stored records: the same rows as lookups in any table, from one bucket or without moving records."""

import uuid

import pytest

from lakeward.operators.lookup import lookup_many
from lakeward.plans import lookup_jobs
from lakeward.sources.record_store import store_records, stored_record, stored_records
from tests.helpers import assert_same_rows, duck, plan_text

KEYS = ["7", "007", " 7", "é", "é", "", "A", "a", None, *[f"k{i}" for i in range(60)]]


@pytest.fixture()
def stored(spark, scratch):
    name = f"records_{uuid.uuid4().hex}"
    records = spark.createDataFrame([(k, i, f"n{i}") for i, k in enumerate(KEYS)], "id string, number long, name string")
    store_records(records, name, "id", 16, path=f"{scratch}/records")
    yield name
    spark.sql(f"DROP TABLE {name}")


def test_one_key_reads_one_bucket(spark, stored):
    for i, key in enumerate(KEYS[:8]):
        assert [tuple(r) for r in stored_record(spark, stored, "id", key).collect()] == [(key, i, f"n{i}")]
    assert stored_record(spark, stored, "id", "none").count() == 0
    assert stored_record(spark, stored, "id", None).count() == 0
    # with a task for every file, the number of tasks is the number of buckets read
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert spark.table(stored).rdd.getNumPartitions() > 10
        assert stored_record(spark, stored, "id", "k5").rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_requests_come_to_the_buckets(spark, stored):
    requests = spark.createDataFrame([(n, k) for n, k in enumerate([*KEYS, "none", *["k1"] * 50])], "n long, id string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = stored_records(requests, stored, "id", ["name"])
        # a scan by buckets is kept only where it spares a shuffle of the table
        assert "Bucketed: true" in plan_text(found)
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert_same_rows(rows, lookup_many(requests, spark.table(stored), "id", ["name"]).collect())
    assert len(rows) == requests.count()


def test_a_store_is_not_written_over(spark, stored):
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        store_records(spark.table(stored), stored, "id", 4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_lookups_match_sql(spark, sf001, scale):
    data_dir = sf001.replace("sf0.01", scale)
    got = lookup_jobs.user_lookup_stored(spark, data_dir).collect()
    assert_same_rows(got, duck(data_dir, ["user_items", "user_gets"], lookup_jobs.USER_LOOKUP_BATCH_SQL))
