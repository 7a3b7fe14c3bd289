"""The physical plans keep filters at the scan, prune partitions and avoid shuffles."""

from lakeward.operators import articles as A
from lakeward.plans import article_jobs, lookup_jobs, proxy_jobs, reshape_jobs
from tests.helpers import plan_text


def test_single_lookup_pushes_the_key(spark, sf001):
    plan = plan_text(lookup_jobs.user_lookup_single(spark, sf001))
    assert "EqualTo(userId,0000000042)" in plan


def test_routing_broadcasts_the_host_map(spark, sf001):
    plan = plan_text(proxy_jobs.proxy_route_requests(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<request_id:bigint,raw:string>" in plan


def test_date_query_prunes_months(spark, sf001, scratch):
    store = f"{scratch}/store"
    A.append_articles(article_jobs.documents(spark, sf001), store)
    q = A.published_between(A.read_articles(spark, store, keep_partitions=True), "2026-04-01", "2026-04-30")
    plan = plan_text(q)
    assert "PartitionFilters: [isnotnull(published_month" in plan and "2026-04" in plan
    assert "GreaterThanOrEqual(published" in plan


def test_unpivot_reads_only_chosen_columns(spark, sf001):
    plan = plan_text(reshape_jobs.wide_to_long_selected(spark, sf001))
    assert "ReadSchema: struct<device:string,temp_c:string,humidity:string,fw_version:string,recorded_at:string>" in plan
    assert "Exchange" not in plan


def test_malformed_bounds_fail_before_reading(spark, sf001):
    import pytest

    for bad in [("2026-4-01", "2026-04-30"), (None, "2026-04-30"), ("2026-04-01", "30/04/2026")]:
        with pytest.raises(ValueError):
            article_jobs.articles_by_tag_and_date(spark, "/nonexistent", start=bad[0], end=bad[1])
    assert article_jobs.articles_by_tag_and_date(spark, sf001, start="2026-05-01", end="2026-04-01").count() == 0


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from lakeward.plans import proxy_jobs

    jobs = [article_jobs.articles_per_month, article_jobs.article_date_query_json, proxy_jobs.proxy_status_hourly,
            lookup_jobs.lookup_hit_rate_daily, reshape_jobs.device_latest_attributes]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([sorted(map(repr, job(spark, sf001).collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
